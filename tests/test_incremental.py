"""Tests that an incremental refresh recomputes only affected dates or members and matches a full rebuild."""

from collections import defaultdict
from dataclasses import replace

import pytest

from journeylens.jobs.incremental import build_call_marts, build_kpi_mart
from journeylens.jobs.timeline import StoredTimeline
from journeylens.queries.plain_sql import build_sql
from journeylens.rules import Rules
from journeylens.sources.feeds import CALLS, DIGITAL, read_raw
from journeylens.sources.landing import landed_files, read_pending_files
from journeylens.sources.tables import Table
from tests.builders import (
    DAY,
    HOUR,
    BASE_TIME,
    make_attempt,
    make_call,
    member,
    make_raw_df,
)
from tests.comparison import assert_tables_equal, query_duckdb
from tests.messy import generate_messy_tables

LATE_INGESTION = {"ingestion_timestamp": BASE_TIME + 90 * DAY}


def dates_at_offsets(*offsets: int) -> set:
    return {(BASE_TIME + offset * DAY).date() for offset in offsets}


@pytest.fixture
def kpis(spark, tmp_path):
    return build_kpi_mart(spark, str(tmp_path))


@pytest.fixture
def refresh(spark, tables, tmp_path):
    """Provide a function that applies a batch, checks the marts against a full rebuild and returns what was recomputed."""
    accumulated_rows = defaultdict(list)

    def apply_batch(job, **batch):
        for name, rows in batch.items():
            accumulated_rows[name].extend(rows)
        recomputed = job.apply(
            {
                feed: make_raw_df(spark, feed, batch.get(feed.name, ()))
                for feed in job.current.feeds
            }
        )
        data_dir = tables(**accumulated_rows)
        for name in (
            ["member_journey_timeline"]
            if isinstance(job, StoredTimeline)
            else [mart.name for mart in job.marts]
        ):
            assert_tables_equal(
                Table(spark, f"{tmp_path}/{name}").read(),
                query_duckdb(data_dir, build_sql(name)),
            )
        return set(recomputed) if isinstance(recomputed, list) else recomputed

    return apply_batch


def test_each_change_type_recomputes_only_affected_dates(refresh, kpis):
    evening = BASE_TIME + 4 * DAY + 11 * HOUR
    calls = [
        make_call(BASE_TIME + day * DAY, call_id=f"day {day}") for day in range(10)
    ]
    attempts = [
        make_attempt(evening, interaction_id="withdrawn"),
        make_attempt(BASE_TIME - 50 * DAY - HOUR),
    ]
    assert refresh(kpis, call_center=calls, digital_interactions=attempts) is None

    assert refresh(
        kpis,
        call_center=[
            make_call(BASE_TIME + 20 * DAY, call_id="day 2", **LATE_INGESTION)
        ],
    ) == dates_at_offsets(2, 20)
    assert refresh(
        kpis,
        digital_interactions=[attempts[0] | {"outcome": "success"} | LATE_INGESTION],
    ) == dates_at_offsets(4, 5)
    assert refresh(
        kpis, call_center=[make_call(BASE_TIME - 50 * DAY, call_date=None)]
    ) == {None}
    assert refresh(
        kpis, call_center=[make_call(BASE_TIME + 30 * DAY), make_call(call_date=None)]
    ) == {None, *dates_at_offsets(30)}
    assert refresh(kpis, call_center=[calls[2], calls[3] | LATE_INGESTION]) == set()


def test_batch_of_landed_files_recomputes_only_affected_dates(spark, small_dir, kpis):
    landing_dir = landed_files(spark, small_dir, [CALLS, DIGITAL])
    kpis.apply({feed: read_raw(spark, small_dir, feed) for feed in (CALLS, DIGITAL)})
    recomputed_dates = kpis.apply(
        {
            feed: read_pending_files(spark, landing_dir, feed)
            for feed in (CALLS, DIGITAL)
        }
    )
    stored_df = kpis.table("executive_kpis").read()
    assert 3 <= len(recomputed_dates) < stored_df.count() / 10
    assert_tables_equal(stored_df, query_duckdb(small_dir, build_sql("refresh_kpis")))


def test_retry_rebuilds_mart_after_run_interrupted_before_write(refresh, kpis):
    def raise_interrupted(_):
        raise InterruptedError

    refresh(kpis, call_center=[make_call(call_id="moved"), make_call(BASE_TIME + DAY)])
    correction = make_call(BASE_TIME + 5 * DAY, call_id="moved", **LATE_INGESTION)
    with pytest.raises(InterruptedError):
        refresh(
            replace(kpis, marts=[replace(kpis.marts[0], finish=raise_interrupted)]),
            call_center=[correction],
        )
    assert refresh(kpis, call_center=[correction]) is None


def test_rule_change_triggers_full_rebuild(refresh, kpis):
    refresh(kpis, call_center=[make_call()])
    assert refresh(replace(kpis, rules=Rules(trend_recent_days=7))) is None


def test_out_of_order_messy_batches_match_full_rebuild(refresh, kpis):
    rows = generate_messy_tables(seed=2)
    for batch in (slice(0, 10), slice(60, None), slice(10, 60), slice(5, 15)):
        refresh(
            kpis, **{feed.name: rows[feed.name][batch] for feed in (CALLS, DIGITAL)}
        )


def test_plan_change_recomputes_all_call_dates_for_member(spark, refresh, tmp_path):
    marts = build_call_marts(spark, str(tmp_path))
    calls = [
        make_call(),
        make_call(BASE_TIME + 9 * DAY),
        make_call(BASE_TIME + 3 * DAY, member_id="M2"),
        make_call(BASE_TIME + 5 * DAY, member_id="M3"),
    ]
    refresh(
        marts,
        members=[member(), member("M2")],
        call_center=calls,
        digital_interactions=[make_attempt()],
    )
    changes = [
        member(plan_type="PPO", **LATE_INGESTION),
        member("M2", age=71, tenure_months=4, **LATE_INGESTION),
        member("M3"),
    ]
    assert refresh(marts, members=changes) == dates_at_offsets(0, 9, 5)


def test_reassigned_failure_recomputes_timeline_for_old_and_new_member_only(
    spark, refresh, tmp_path
):
    timeline = StoredTimeline(spark, str(tmp_path))
    failure = make_attempt()
    member_ids = ["M1", "M2", "M3"]
    calls = [make_call(member_id=member_id) for member_id in member_ids]
    assert (
        refresh(
            timeline,
            members=[*map(member, member_ids)],
            call_center=calls,
            digital_interactions=[failure, make_attempt()],
        )
        is None
    )
    original_files = set(timeline.table.read().inputFiles())
    assert (
        refresh(
            timeline,
            digital_interactions=[failure | {"member_id": "M2"} | LATE_INGESTION],
            call_center=calls,
        )
        == 2
    )
    assert len(original_files & set(timeline.table.read().inputFiles())) == 1
