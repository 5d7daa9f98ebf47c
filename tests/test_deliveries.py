"""Tests for CSV ingestion and validation. The malformed lines are synthetic."""

import os
from datetime import date

from journeylens.plans.deliveries import infer_schemas
from journeylens.queries import nightly, quality
from journeylens.sources.feeds import CLAIMS, MEMBERS, SURVEYS, read_input
from journeylens.sources.landing import (
    capture_lines,
    read_csv_inferred,
    read_pending_files,
    write_deliveries,
)
from journeylens.sources.tables import Table
from tests.builders import BASE_TIME, make_delivery, values


def test_malformed_field_becomes_null_without_affecting_other_fields(spark, tables):
    lines = [
        'C1,M1,2024-12-01,"Eye, ""routine""",$5,Approved,14.0, Late ',
        "C2,M1,2024-02-30",
        "",
        "   ",
        "C3,,2024-12-01,,-8.25,,3,,extra",
    ]
    claims = nightly.csv_typed_claims(
        spark, tables(feed_lines=make_delivery(CLAIMS, lines, BASE_TIME, "a b/é%.csv"))
    )
    assert values(claims.orderBy("claim_id"), *CLAIMS.columns) == [
        (
            "C1",
            "M1",
            date(2024, 12, 1),
            'Eye, "routine"',
            None,
            "Approved",
            None,
            " Late ",
        ),
        ("C2", "M1", *[None] * 6),
        ("C3", None, date(2024, 12, 1), None, -8.25, None, 3, None),
    ]
    assert set(values(claims, "ingestion_timestamp", "source_file")) == {
        (BASE_TIME, "a b/é%.csv")
    }


def test_preserves_tab_lines_repeated_headers_and_long_file_names(spark, tables):
    file_name = "請求書" * 100 + ",1.csv"
    lines = make_delivery(
        CLAIMS, ["\t", " \t\t", ",".join(CLAIMS.columns)], BASE_TIME, file_name
    )
    claims = nightly.csv_typed_claims(spark, tables(feed_lines=lines))
    assert sorted(values(claims, "claim_id", "source_file")) == [
        ("\t", file_name),
        (" \t\t", file_name),
        ("claim_id", file_name),
    ]


def test_plain_landing_file_skips_only_header_and_blank_lines(spark, tmp_path):
    (tmp_path / "claims.csv").write_text(
        "\ufeffClaim number, Member_ID\nC1,M1\n\t\n  \n"
    )
    (tmp_path / "claims without header.csv").write_text("C2,M1\n")
    assert sorted(
        values(read_pending_files(spark, str(tmp_path), CLAIMS), "claim_id")
    ) == ["\t", "C1", "C2"]


def test_large_file_is_split_into_parts_without_losing_lines(spark, tables, tmp_path):
    ids = [f"C{number:02d}" for number in range(25)]
    lines = read_input(
        spark, tables(feed_lines=make_delivery(CLAIMS, ids)), "feed_lines"
    )
    write_deliveries(lines, str(tmp_path), lines_per_piece=10)
    claims = read_pending_files(spark, str(tmp_path), CLAIMS)
    assert (len(claims.inputFiles()), sorted(values(claims, "claim_id"))) == (3, ids)


def test_plain_landing_file_derives_lineage_from_file_metadata(spark, tmp_path):
    csv_path = tmp_path / "members 2024+1.csv"
    csv_path.write_text(
        ",".join(MEMBERS.columns) + "\r\nM1,70,F,HMO,3,New,OH,01234,2024-01-05\r\n"
    )
    os.utime(csv_path, (BASE_TIME.timestamp(),) * 2)

    typed_df = read_pending_files(spark, str(tmp_path), MEMBERS)
    assert values(typed_df, "zip_code", "ingestion_timestamp", "source_file") == [
        ("01234", BASE_TIME, csv_path.name)
    ]
    assert read_pending_files(spark, str(tmp_path), CLAIMS).isEmpty()

    inferred_df = read_csv_inferred(spark, str(tmp_path))
    assert values(inferred_df, "zip_code", "join_date", "source_file") == [
        (1234, date(2024, 1, 5), csv_path.name)
    ]

    schema_drift_df = infer_schemas(capture_lines(spark, str(tmp_path))).filter(
        "drifted"
    )
    assert values(schema_drift_df, "column_name", "inferred_type", "declared_type") == [
        ("zip_code", "int", "string")
    ]


def test_lines_are_accepted_or_quarantined_with_all_violations(spark, tables, tmp_path):
    lines = [
        "S1,M1,2024-12-01,10,5,1,,annual",
        ",M1,someday,11,5,1,,annual",
        ",M1,someday",
        "",
    ]
    violations = quality.feed_validation(
        spark, tables(feed_lines=make_delivery(SURVEYS, lines)), str(tmp_path)
    )
    assert set(values(violations, "line_no", "violation", "column_name")) == {
        (3, "missing_key", "survey_id"),
        (3, "bad_type", "survey_date"),
        (3, "out_of_range", "nps_score"),
        (4, "field_count", None),
    }
    assert values(
        Table(spark, f"{tmp_path}/surveys_accepted").read(), "survey_id", "nps_score"
    ) == [("S1", 10)]
    assert sorted(
        values(Table(spark, f"{tmp_path}/quarantine").read(), "line_text")
    ) == sorted(lines[1:3])
