"""Tests for deduplication, SCD Type 2 member history and change data capture between mart snapshots."""

from collections import Counter
from datetime import date

from pyspark.sql import functions as F

from journeylens.jobs.changes import diff_snapshots
from journeylens.operators.versions import diff_by_key
from journeylens.plans.marts import LEAKAGE_KEYS
from journeylens.plans.records import Records
from journeylens.plans.silver import current_rows
from journeylens.queries import upkeep
from journeylens.queries.plain_sql import build_sql
from journeylens.rules import Period
from journeylens.sources.feeds import CALLS, DIGITAL, MEMBERS
from journeylens.sources.frames import create_small_df
from tests.builders import (
    DAY,
    HOUR,
    BASE_TIME,
    make_attempt,
    make_call,
    member,
    make_raw_df,
    values,
)
from tests.comparison import query_duckdb
from tests.messy import generate_messy_tables


def test_deduplication_keeps_latest_ingestion_and_breaks_ties_by_greatest_row(spark):
    versions = [
        member("M1", age=99),
        member("M1", age=None, state="ZZ", ingestion_timestamp=BASE_TIME + 2 * DAY),
        member("M1", age=66, state="B", ingestion_timestamp=BASE_TIME + 2 * DAY),
        member("M1", age=66, state="a", ingestion_timestamp=BASE_TIME + 2 * DAY),
        member(None, age=1),
        member(None, age=2),
    ]
    for rows in (versions, versions[::-1] * 2):
        current_df = current_rows(
            make_raw_df(spark, MEMBERS, rows).repartition(3), MEMBERS
        )
        assert values(current_df.orderBy("member_id"), "member_id", "age", "state") == [
            (None, 2, None),
            ("M1", 66, "a"),
        ]


def test_pruning_old_loads_handles_early_rows_and_corrections(spark, tables):
    old_timestamp = BASE_TIME - 100 * DAY
    calls = [
        make_call(old_timestamp - 30 * DAY, call_id="skipped"),
        make_call(old_timestamp, call_id="misdated", call_date=BASE_TIME.date()),
        make_call(call_id="moved out"),
        make_call(
            old_timestamp, call_id="moved out", ingestion_timestamp=BASE_TIME + 5 * DAY
        ),
    ]
    data_dir = tables(
        call_center=calls,
        digital_interactions=[make_attempt(old_timestamp - 23 * HOUR)],
    )
    period = Period(date(2024, 12, 31))
    recent = Records.in_folder(spark, data_dir).recent(period)
    assert "skipped" not in values(recent.raw(CALLS), "call_id")
    assert values(
        recent.flagged_calls(period.covers("call_date")),
        "call_id",
        "is_digital_leakage",
    ) == [("misdated", True)]


def test_scd2_adds_version_only_when_tracked_column_changes(spark, tables):
    load_times = [BASE_TIME + day * DAY for day in range(4)]
    changes = [{}, {"age": 71}, {"plan_type": None}, {}]
    data_dir = tables(
        members=[
            member(ingestion_timestamp=ts, **change)
            for ts, change in zip(load_times, changes, strict=True)
        ],
        call_center=[
            make_call(ts)
            for ts in (
                load_times[0] - HOUR,
                load_times[1],
                load_times[2],
                load_times[3],
            )
        ],
    )
    history_df = upkeep.member_history_scd2(spark, data_dir).orderBy("version_no")
    assert values(history_df, "plan_type", "valid_from", "valid_to", "is_current") == [
        ("HMO", load_times[0], load_times[2], False),
        (None, load_times[2], load_times[3], False),
        ("HMO", load_times[3], None, True),
    ]
    calls_df = upkeep.calls_with_member_history(spark, data_dir).orderBy(
        "call_timestamp"
    )
    assert values(calls_df, "version_no", "changed_since") == [
        (None, None),
        (1, False),
        (2, True),
        (3, False),
    ]


def test_diff_by_key_is_null_safe(spark):
    old_df = create_small_df(
        spark, [(None, 1), ("gone", 2), ("same", None)], "key string, n int"
    )
    new_df = create_small_df(
        spark, [(None, None), ("same", None), ("added", 3)], "key string, n int"
    )
    assert set(values(diff_by_key(old_df, new_df, ["key"], {"n": F.col("n")}))) == {
        (None, "update_preimage", 1),
        (None, "update_postimage", None),
        ("gone", "delete", 2),
        ("added", "insert", 3),
    }


def test_diff_without_keys_counts_duplicate_rows(spark):
    old_df, new_df = (
        create_small_df(spark, zip(numbers), "n int")
        for numbers in ([1, 1, 1, 2, None], [1, 2, None, None])
    )
    assert Counter(values(diff_snapshots(old_df, new_df))) == {
        ("delete", 1): 2,
        ("insert", None): 1,
    }
    assert (
        values(diff_snapshots(old_df.limit(0), new_df), "change_type") == ["insert"] * 4
    )
    assert diff_snapshots(new_df, new_df).isEmpty()


def test_mart_changes_match_difference_between_snapshots(spark, messy_dir, tables):
    def normalize_row(row: dict) -> tuple:
        exact_columns = (
            *LEAKAGE_KEYS,
            "leakage_count",
            "unique_members",
            "negative_sentiment_count",
            "resolved_count",
        )
        return (
            *map(row.get, exact_columns),
            row["total_cost"] and round(row["total_cost"], 6),
        )

    history = generate_messy_tables(seed=1)
    earlier_dir = tables(
        **{
            feed.name: [
                row
                for row in history[feed.name]
                if row["ingestion_timestamp"] < upkeep.MID_DECEMBER
            ]
            for feed in (MEMBERS, CALLS, DIGITAL)
        }
    )
    old_rows, new_rows = (
        set(
            map(
                normalize_row,
                query_duckdb(data_dir, build_sql("digital_call_leakage")).to_pylist(),
            )
        )
        for data_dir in (earlier_dir, messy_dir)
    )
    changes = upkeep.leakage_mart_changes(spark, messy_dir).toArrow().to_pylist()
    assert len({row["change_type"] for row in changes}) == 4
    assert {
        normalize_row(row)
        for row in changes
        if row["change_type"] in ("delete", "update_preimage")
    } == old_rows - new_rows
    assert {
        normalize_row(row)
        for row in changes
        if row["change_type"] in ("insert", "update_postimage")
    } == new_rows - old_rows
