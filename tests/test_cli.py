"""End-to-end CLI tests, from CSV input files to saved query results. All data is synthetic."""

import pytest

from journeylens.cli import main
from journeylens.queries import discover_queries
from journeylens.sources.feeds import CALLS, DIGITAL
from journeylens.sources.tables import Table
from journeylens.streaming.inbox import Inbox
from tests.builders import make_attempt, make_call, make_raw_df, values

CSV_LINES_BY_FEED = {
    CALLS: "CALL1,M1,2024-12-10,2024-12-10 12:00:00,Billing Question,10,negative,False,True,False,maybe",
    DIGITAL: "D1,M1,2024-12-10,2024-12-10 11:00:00,bill_pay,failure,Timeout,30",
}


@pytest.fixture
def landing(tmp_path_factory) -> str:
    landing_dir = tmp_path_factory.mktemp("landing")
    for feed, line in CSV_LINES_BY_FEED.items():
        (landing_dir / f"{feed.name}.csv").write_text(
            f"{','.join(feed.columns)}\n{line}\n"
        )
    return str(landing_dir)


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())


def test_nightly_output_can_be_queried_with_sql_and_diffed_after_cost_change(
    spark, landing, tmp_path
):
    warehouse_args = f"--warehouse {tmp_path} --layers landed cleaned summed told --as-of 2024-12-10".split()
    assert main(["nightly", "--landing", landing, *warehouse_args], spark) == 0
    spark.table("summed.top_opportunities").write.parquet(f"{tmp_path}/copy")
    assert (
        main(
            [
                "nightly",
                "--landing",
                landing,
                *warehouse_args,
                "--stages",
                "gold",
                "--cost-per-call",
                "100",
            ],
            spark,
        )
        == 0
    )

    for layer in ("summed", "told"):
        spark.sql(f"DROP NAMESPACE {layer} CASCADE")
    from_clause = "FROM told.costliest_journeys JOIN summed.current_week_leakage ON journey = call_topic"
    main(
        [
            "sql",
            f"SELECT estimated_savings, total_leakage {from_clause}",
            *warehouse_args,
            f"--save={tmp_path}/sql",
        ],
        spark,
    )
    assert values(spark.read.parquet(f"{tmp_path}/sql")) == [("$12", 1)]

    snapshot_paths = f"{tmp_path}/copy {tmp_path}/summed/top_opportunities"
    main(
        f"changes {snapshot_paths} --keys call_topic --save {tmp_path}/changes".split(),
        spark,
    )
    changes = values(
        spark.read.parquet(f"{tmp_path}/changes"), "change_type", "estimated_savings"
    )
    assert dict(changes) == {"update_preimage": 12.5, "update_postimage": 100}


def test_nightly_fails_on_missing_directories_or_tables(
    spark, landing, tmp_path, capsys
):
    command = f"nightly --warehouse {tmp_path}"
    assert (
        main(f"{command} --landing {tmp_path}/typo --stages bronze".split(), spark) == 1
    )
    assert (
        main(f"{command} --landing {landing} --history {tmp_path}/typo".split(), spark)
        == 1
    )
    assert main(f"{command} --landing {landing} --stages gold".split(), spark) == 1
    assert "missing tables: silver.members_clean" in capsys.readouterr().err


def test_load_infers_schema_for_new_feed(spark, landing, tmp_path, capsys):
    assert (
        main(
            f"load chats {landing}/digital_interactions.csv --warehouse {tmp_path}".split(),
            spark,
        )
        == 0
    )
    assert "session_duration_seconds: integer" in capsys.readouterr().out
    assert values(spark.table("bronze.chats_raw"), "interaction_id") == ["D1"]


def test_validate_fails_on_malformed_line(spark, landing, tmp_path, capsys):
    assert (
        main(f"validate --landing {landing} --output-dir {tmp_path}".split(), spark)
        == 1
    )
    assert "bad_type" in capsys.readouterr().out


def test_query_applies_period_options_and_saves_result(spark, tables, tmp_path):
    data_dir = tables(call_center=[make_call()])
    for lookback, expected_count in [(2, 1), (1, 0)]:
        output_path = f"{tmp_path}/{lookback}"
        main(
            f"query kpi_trend {data_dir} --as-of 2024-12-12 --lookback-days {lookback} --save {output_path}".split(),
            spark,
        )
        assert spark.read.parquet(output_path).count() == expected_count


def test_ingest_is_idempotent(spark, landing, tmp_path):
    for _ in range(2):
        assert (
            main(
                f"ingest call_center --landing {landing} --folder {tmp_path}".split(),
                spark,
            )
            == 0
        )
    assert values(
        spark.read.parquet(f"{tmp_path}/table"), "call_id", "source_file"
    ) == [("CALL1", "call_center.csv")]


def test_stream_writes_journey_status(spark, tmp_path):
    Inbox(spark, f"{tmp_path}/inbox").land(
        DIGITAL, make_raw_df(spark, DIGITAL, [make_attempt()])
    )
    assert (
        main(
            f"stream journey-monitor --inbox {tmp_path}/inbox --folder {tmp_path}".split(),
            spark,
        )
        == 0
    )
    assert values(Table(spark, f"{tmp_path}/table").read(), "journey_status") == [
        "stuck"
    ]


def test_closing_feeds_flushes_buffered_stream_rows(spark, tmp_path):
    Inbox(spark, f"{tmp_path}/inbox").land(
        CALLS, make_raw_df(spark, CALLS, [make_call()])
    )
    command = (
        f"stream leakage --inbox {tmp_path}/inbox --folder {tmp_path} --max-batch-mb 64"
    )
    for option, expected_count in [("--complete-until 2024-12-12", 0), ("--close", 1)]:
        assert main(f"{command} {option}".split(), spark) == 0
        assert spark.read.parquet(f"{tmp_path}/table").count() == expected_count
