"""Every query that plain SQL can state gives the same rows as that SQL in DuckDB."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from journeylens.operators.slices import SKEW_CHECK_SETTING
from journeylens.queries import clean, marts, nightly, discover_queries
from journeylens.queries.insights import insight_briefing
from journeylens.queries.plain_sql import has_sql, build_sql
from tests.comparison import assert_tables_equal, query_duckdb

QUERIES = discover_queries()
QUERIES_WITH_SQL = list(filter(has_sql, QUERIES))
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]
CORE_QUERIES = [
    name
    for name in QUERIES_WITH_SQL
    if QUERIES[name].__module__ in (clean.__name__, marts.__name__)
]

# One query for each way in which an empty table can trip up a plan or a job.
EMPTY_INPUT_QUERIES = [
    "csv_inferred_schemas",
    "daily_run",
    "fill_call_defaults",
    "ingestion_stats",
    "issue_chains",
    "journey_playback",
    "layer_reconciliation",
    "leakage_breakdown",
    "leakage_check",
    "leakage_summary",
    "metric_spikes",
    "orphan_report",
    "outreach_triggers",
    "refresh_call_marts",
    "refresh_kpis",
    "refresh_timeline",
    "stream_breakdown_alerts",
    "stream_dedup",
    "stream_ingest",
    "stream_journey_monitor",
    "stream_top_opportunities",
    "write_partitioned_calls",
]

CASES = [
    *[("messy_dir", name) for name in QUERIES_WITH_SQL],
    *[
        ("medium_dir", name)
        for name in (*CORE_QUERIES, "journey_outages", "refresh_kpis")
    ],
    *[("empty_dir", name) for name in (*EMPTY_INPUT_QUERIES, *QUERIES_WITHOUT_SQL)],
]

# The messy tables are read with big groups cut, in a zone whose offset is not even a whole hour.
SETTINGS_BY_DATASET = {
    "messy_dir": {
        SKEW_CHECK_SETTING: "0",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
}


@pytest.fixture(scope="module")
def results(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """The selected cases, running side by side because a small query leaves most cores idle.

    The nightly stages publish under the same SQL names, so they take turns.
    """

    def run(folder: str, data_dir: str, name: str) -> pa.Table:
        session = spark.newSession()
        for setting, value in SETTINGS_BY_DATASET.get(folder, {}).items():
            session.conf.set(setting, value)
        return QUERIES[name](session, data_dir).toArrow()

    selected = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as together, ThreadPoolExecutor(1) as in_turn:
        running = {}
        for case in selected:
            folder, name = case["folder"], case["name"]
            pool = in_turn if QUERIES[name].__module__ == nightly.__name__ else together
            running[folder, name] = pool.submit(
                run, folder, request.getfixturevalue(folder), name
            )
        yield running
        for future in running.values():
            future.cancel()


@pytest.mark.parametrize("folder", ["medium_dir", "messy_dir"])
def test_briefing_has_the_right_figures_and_names_them(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    briefing = insight_briefing(spark, data_dir).toArrow()
    assert briefing.num_rows
    assert_tables_equal(
        briefing.drop_columns("briefing"),
        query_duckdb(data_dir, build_sql("rising_failures")),
    )
    for line in briefing.to_pylist():
        increase = int(line["increase_pct"] + 0.5)
        cost = abs(line["incremental_call_cost"])
        for part in (
            line["interaction_type"],
            line["plan_type"],
            line["segment"],
            f"{increase}%",
            f"${cost:,.0f}",
        ):
            assert part in line["briefing"]
