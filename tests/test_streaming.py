"""Tests for late data, restarts, batch replays and state eviction in the streaming jobs."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from journeylens.queries import streams
from journeylens.queries.plain_sql import build_sql
from journeylens.session import temporary_settings
from journeylens.sources.feeds import (
    CALLS,
    DIGITAL,
    LOADED_AT,
    MEMBERS,
    PHARMACY,
    read_raw,
)
from journeylens.sources.tables import Table
from journeylens.streaming import jobs
from journeylens.streaming.inbox import REPLAY_SPAN, Inbox
from journeylens.streaming.live import MAX_DELAY
from journeylens.streaming.runner import StreamJob
from tests.builders import (
    DAY,
    HOUR,
    BASE_TIME,
    SECOND,
    make_attempt,
    make_call,
    make_raw_df,
    values,
)
from tests.comparison import assert_tables_equal, query_duckdb


@pytest.fixture
def inbox(spark, tmp_path) -> Inbox:
    return Inbox(spark, str(tmp_path / "inbox"))


@pytest.fixture
def land(spark, inbox):
    return lambda feed, *rows: inbox.land(feed, make_raw_df(spark, feed, rows))


@pytest.mark.parametrize(
    "name",
    [
        "stream_leakage",
        "stream_kpi_alerts",
        "stream_breakdown_alerts",
        "stream_repeat_episodes",
    ],
)
def test_batching_does_not_change_the_result(spark, messy_dir, name):
    assert_tables_equal(
        getattr(streams, name)(spark, messy_dir, span=7 * DAY),
        query_duckdb(messy_dir, build_sql(name)),
    )


def test_state_is_bounded_by_replay_span_and_watermark_delay_and_ends_empty(
    spark, tables, monkeypatch
):
    state_sizes = [0]
    original_catch_up = StreamJob.catch_up

    def catch_up_and_record_state_size(job: StreamJob, flush: bool = True) -> None:
        for (state,) in (
            batch.stateOperators
            for batch in original_catch_up(job, flush).recentProgress
        ):
            state_sizes.extend(
                [
                    state_sizes[-1] + state.numRowsUpdated,
                    state_sizes[-1] + state.numRowsUpdated - state.numRowsRemoved,
                ]
            )

    monkeypatch.setattr(StreamJob, "catch_up", catch_up_and_record_state_size)
    daily_attempts = [make_attempt(BASE_TIME + day * DAY) for day in range(200)]
    assert (
        streams.stream_dedup(spark, tables(digital_interactions=daily_attempts)).count()
        == 200
    )
    assert (
        0
        == state_sizes[-1]
        < max(state_sizes)
        <= (2 * REPLAY_SPAN + MAX_DELAY).days + 1
    )


def test_duplicates_are_dropped_across_restarts_and_expired_state_is_evicted(
    inbox, land, tmp_path
):
    event = make_attempt(BASE_TIME)
    job = jobs.dedup_job(inbox, str(tmp_path))
    ingested_at_cutoff = {"ingestion_timestamp": BASE_TIME + 7 * DAY}
    land(
        DIGITAL,
        event,
        make_attempt(BASE_TIME + 7 * DAY, outcome="newest", **ingested_at_cutoff),
    )
    job.catch_up()
    too_late_event = make_attempt(
        BASE_TIME, outcome="too late", ingestion_timestamp=BASE_TIME + 7 * DAY + SECOND
    )
    land(
        DIGITAL,
        event | ingested_at_cutoff,
        event | ingested_at_cutoff | {"outcome": "corrected"},
        too_late_event,
    )
    inbox.heartbeat(DIGITAL, BASE_TIME + 10 * DAY)
    progress = job.catch_up().recentProgress
    assert sorted(values(job.read(), "outcome")) == ["corrected", "failure", "newest"]
    assert (
        sum(
            state.numRowsRemoved for batch in progress for state in batch.stateOperators
        )
        == 2
    )


def test_calls_are_buffered_until_watermark_to_match_late_failures(
    inbox, land, tmp_path
):
    job = jobs.leakage_job(inbox, str(tmp_path))
    land(
        CALLS,
        make_call(call_id="linked"),
        make_call(call_id="unlinked", member_id="M2"),
    )
    land(DIGITAL, make_attempt(BASE_TIME + DAY, member_id="M3"))
    job.catch_up()
    assert job.read().isEmpty()

    land(DIGITAL, make_attempt(ingestion_timestamp=BASE_TIME + 6 * DAY))
    for feed in (CALLS, DIGITAL):
        inbox.heartbeat(feed, BASE_TIME + 10 * DAY)
    job.catch_up()
    assert sorted(values(job.read(), "call_id", "is_digital_leakage")) == [
        ("linked", True),
        ("unlinked", False),
    ]


def test_streaming_leakage_window_ignores_daylight_saving_time(spark, tables):
    after_dst_end = datetime(2024, 11, 3, 12, tzinfo=UTC)
    attempts = [make_attempt(after_dst_end - gap) for gap in (DAY, DAY + SECOND)]
    data_dir = tables(
        call_center=[make_call(after_dst_end)], digital_interactions=attempts
    )
    with temporary_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        linked_df = streams.stream_leakage(spark, data_dir)
    assert values(linked_df, "interaction_timestamp") == [after_dst_end - DAY]


def test_late_call_merges_two_episodes(inbox, land, tmp_path):
    job = jobs.repeat_episodes_job(inbox, str(tmp_path))
    land(CALLS, make_call(), make_call(BASE_TIME + 10 * DAY))
    job.catch_up()
    land(
        CALLS,
        make_call(BASE_TIME + 7 * DAY, ingestion_timestamp=BASE_TIME + 12 * DAY),
        make_call(BASE_TIME + 17 * DAY + SECOND),
    )
    inbox.heartbeat(CALLS)
    job.catch_up()
    assert values(
        job.read().orderBy("first_call_at"), "last_call_at", "call_count"
    ) == [
        (BASE_TIME + 10 * DAY, 3),
        (BASE_TIME + 17 * DAY + SECOND, 1),
    ]


@pytest.mark.parametrize(
    ("make_job", "column", "before", "after"),
    [
        (jobs.top_opportunities_job, "avoidable_calls", [1], [0]),
        (jobs.leakage_cost_job, "leaked_cost", [20], [0]),
        (jobs.breakdown_alerts_job, "bad_events", [0, 1], [0, 1, 1]),
        (jobs.journey_monitor_job, "journey_status", ["called"], ["stuck"]),
        (jobs.dedup_job, "outcome", ["failure"], ["failure", "failure", "success"]),
    ],
)
def test_batch_replay_after_crash_is_idempotent(
    inbox, land, tmp_path, make_job, column, before, after
):
    job = make_job(inbox, str(tmp_path))
    failure = make_attempt()
    land(CALLS, make_call())
    land(DIGITAL, failure)
    job.catch_up(flush=False)
    assert sorted(values(job.read(), column)) == before

    land(
        DIGITAL,
        failure | {"outcome": "success", "ingestion_timestamp": BASE_TIME + DAY},
        make_attempt(BASE_TIME + HOUR),
    )
    job.catch_up(flush=False)
    for commit_file in (tmp_path / "checkpoint" / "commits").glob("*1*"):
        commit_file.unlink()
    assert job.catch_up(flush=False).lastProgress.batchId == 1
    assert sorted(values(job.read(), column)) == after


@pytest.mark.parametrize(
    ("make_job", "stored", "name"),
    [
        (jobs.top_opportunities_job, "table", "stream_top_opportunities"),
        (jobs.leakage_cost_job, "leakage_cost", "stream_leakage_cost"),
        (jobs.journey_monitor_job, "table", "stream_journey_monitor"),
    ],
)
def test_stored_files_have_no_duplicate_keys_after_incremental_load(
    spark, medium_dir, inbox, tmp_path, make_job, stored, name
):
    job = make_job(inbox, str(tmp_path))
    is_last_load = F.col(LOADED_AT) >= datetime(2025, 1, 1, tzinfo=UTC)
    for load_filter in (~is_last_load, is_last_load):
        for feed in (MEMBERS, CALLS, DIGITAL, PHARMACY):
            inbox.land(feed, read_raw(spark, medium_dir, feed).filter(load_filter))
        job.catch_up()
    stored_df = spark.read.parquet(*Table(spark, f"{tmp_path}/{stored}").folders())
    assert_tables_equal(stored_df, query_duckdb(medium_dir, build_sql(name)))


def test_spike_alert_fires_immediately_and_is_retracted_when_late_rows_raise_baseline(
    inbox, land, tmp_path
):
    job = jobs.breakdown_alerts_job(inbox, str(tmp_path))
    baseline_time = BASE_TIME - 3 * DAY
    baseline_rows = [
        make_attempt(baseline_time, outcome="failure" if i < 4 else "success")
        for i in range(40)
    ]
    land(DIGITAL, *baseline_rows, *[make_attempt(BASE_TIME) for _ in range(8)])
    job.catch_up()
    assert values(
        job.read().filter("is_alert"), "window_start", "bad_pct", "baseline_pct"
    ) == [(BASE_TIME, 100, 10)]

    land(
        DIGITAL,
        *[
            row | {"outcome": "abandoned", "ingestion_timestamp": BASE_TIME + DAY}
            for row in baseline_rows[:30]
        ],
    )
    job.catch_up()
    assert values(
        job.read().orderBy("window_start"),
        "event_count",
        "bad_events",
        "baseline_pct",
        "is_alert",
    ) == [
        (40, 30, None, False),
        (8, 8, 75, False),
    ]


def test_job_can_keep_running_after_catching_up(inbox, land, tmp_path):
    job = jobs.kpi_alerts_job(inbox, str(tmp_path))
    first_call = make_call()
    land(CALLS, first_call, make_call(), make_call(), make_call())
    job.catch_up()
    query = job.start(processingTime="100 milliseconds")
    try:
        land(CALLS, first_call | {"is_repeat_call": True})
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(job.read(), "total_calls", "repeat_status") == [(4, "WATCH")] * 24
