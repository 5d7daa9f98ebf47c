"""Entry points for running the streaming jobs as backfills over historical data.

History is replayed in ingestion order, in batches covering at most ``span`` of ingestion time. After each batch, the
job resumes from its checkpoint, processes the available data and stops. Each query returns the job's output table.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from journeylens.plans.records import LAST_ANALYSED_COLUMN
from journeylens.rules import DEFAULT_RULES, Rules
from journeylens.sources.feeds import (
    CALLS,
    DIGITAL,
    LOADED_AT,
    MEMBERS,
    PHARMACY,
    Feed,
    read_raw,
)
from journeylens.sources.files import FileSystemClient, create_scratch_dir
from journeylens.sources.landing import get_deliveries_dir, landed_files
from journeylens.streaming import jobs
from journeylens.streaming.inbox import REPLAY_SPAN, Inbox
from journeylens.streaming.runner import StreamJob

# Jobs that keep all their state in tables rewrite some of those tables on every batch, so they use larger batches.
TABLE_SPAN = timedelta(days=63)

_CALL_KEY_COLUMNS = ("call_id", "member_id", "call_timestamp")
_ATTEMPT_COLUMNS = ("member_id", "interaction_timestamp", "interaction_type", "outcome")


def _replay_history(
    spark: SparkSession,
    data_dir: str,
    make_job: Callable[[Inbox, str], StreamJob],
    columns: Mapping[Feed, Sequence[str]],
    span: timedelta,
    has_state: bool = True,
) -> DataFrame:
    """Replay history through a job. If it is stateful, send final heartbeats to emit pending rows and evict state."""
    work_dir = create_scratch_dir(spark, "stream")
    inbox = Inbox(spark, f"{work_dir}/inbox")
    job = make_job(inbox, work_dir)
    history = {
        feed: read_raw(spark, data_dir, feed).select(
            *dict.fromkeys([*column_names, LOADED_AT])
        )
        for feed, column_names in columns.items()
    }
    for _ in inbox.replay(history, span):
        job.catch_up(flush=False)
    if has_state:
        for feed in history:
            inbox.heartbeat(feed)
        job.catch_up()
    return job.read()


def _find_shared_accounts(interactions_df: DataFrame) -> list[str]:
    """Return member IDs with over 2% of all interactions. Fewer than 50 can qualify, so collecting them is safe."""
    counts_df = interactions_df.dropna(subset="member_id").groupBy("member_id").count()
    return [
        row.member_id
        for row in counts_df.filter(
            50 * F.col("count") > interactions_df.count()
        ).collect()
    ]


def _get_analysed_columns(*feeds: Feed) -> dict[Feed, list[str]]:
    return {feed: feed.raw_through(LAST_ANALYSED_COLUMN[feed]) for feed in feeds}


def stream_ingest(spark: SparkSession, data_dir: str, waves: int = 3) -> DataFrame:
    """Ingest call files into a raw table as they arrive, processing each exactly once."""
    work_dir = create_scratch_dir(spark, "stream")
    fs = FileSystemClient(spark, work_dir)
    watched_dir = get_deliveries_dir(f"{work_dir}/landing", CALLS)
    pending = fs.matching(
        f"{get_deliveries_dir(landed_files(spark, data_dir, [CALLS]), CALLS)}/delivered=*"
    )
    pending.sort(key=lambda delivery: int(delivery.name.partition("=")[2]))
    fs.make_folder(watched_dir)
    job = jobs.ingest_job(spark, f"{work_dir}/landing", CALLS, work_dir)
    for batch_index in range(waves):
        for delivery in pending[
            batch_index
            * len(pending)
            // waves : (batch_index + 1)
            * len(pending)
            // waves
        ]:
            fs.rename(delivery.path, f"{watched_dir}/{delivery.name}")
        job.catch_up()
    return job.read()


def stream_dedup(
    spark: SparkSession, data_dir: str, span: timedelta = REPLAY_SPAN
) -> DataFrame:
    """Deduplicate digital events, dropping late arrivals."""
    return _replay_history(
        spark, data_dir, jobs.dedup_job, {DIGITAL: DIGITAL.columns}, span
    )


def stream_leakage(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    span: timedelta = REPLAY_SPAN,
) -> DataFrame:
    """Join each on-time call to every failed digital attempt in the preceding leakage window."""
    columns = {CALLS: _CALL_KEY_COLUMNS, DIGITAL: ("interaction_id", *_ATTEMPT_COLUMNS)}
    make_job = partial(
        jobs.leakage_job,
        rules=rules,
        shared_accounts=_find_shared_accounts(read_raw(spark, data_dir, DIGITAL)),
    )
    return _replay_history(spark, data_dir, make_job, columns, span)


def stream_kpi_alerts(
    spark: SparkSession, data_dir: str, span: timedelta = REPLAY_SPAN
) -> DataFrame:
    """Evaluate repeat-call and negative-sentiment alerts over a 24-hour window that slides hourly."""
    columns = {CALLS: ("call_id", "call_timestamp", "sentiment", "is_repeat_call")}
    return _replay_history(spark, data_dir, jobs.kpi_alerts_job, columns, span)


def stream_breakdown_alerts(
    spark: SparkSession, data_dir: str, span: timedelta = REPLAY_SPAN
) -> DataFrame:
    """Count hourly failures per journey and repeat calls per topic, alerting on spikes relative to the past week."""
    columns = {
        DIGITAL: (
            "interaction_id",
            "interaction_timestamp",
            "interaction_type",
            "outcome",
        ),
        CALLS: ("call_id", "call_timestamp", "call_topic", "is_repeat_call"),
    }
    return _replay_history(spark, data_dir, jobs.breakdown_alerts_job, columns, span)


def stream_repeat_episodes(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    span: timedelta = REPLAY_SPAN,
) -> DataFrame:
    """Sessionise on-time calls into episodes per member and topic."""
    make_job = partial(jobs.repeat_episodes_job, rules=rules)
    return _replay_history(
        spark, data_dir, make_job, {CALLS: (*_CALL_KEY_COLUMNS, "call_topic")}, span
    )


def stream_top_opportunities(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    span: timedelta = TABLE_SPAN,
) -> DataFrame:
    """Refresh the top five savings opportunities after every batch of calls, attempts and corrections."""
    make_job = partial(jobs.top_opportunities_job, rules=rules)
    return _replay_history(
        spark,
        data_dir,
        make_job,
        _get_analysed_columns(CALLS, DIGITAL),
        span,
        has_state=False,
    )


def stream_leakage_cost(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    span: timedelta = TABLE_SPAN,
) -> DataFrame:
    """Maintain the count and cost of calls that follow digital failures, by day, topic, plan, tenure and segment."""
    make_job = partial(jobs.leakage_cost_job, rules=rules)
    return _replay_history(
        spark,
        data_dir,
        make_job,
        _get_analysed_columns(MEMBERS, CALLS, DIGITAL),
        span,
        has_state=False,
    )


def stream_journey_monitor(
    spark: SparkSession, data_dir: str, span: timedelta = TABLE_SPAN
) -> DataFrame:
    """Track each member's current status across portal, phone and pharmacy."""
    columns = {
        DIGITAL: _ATTEMPT_COLUMNS,
        CALLS: ("member_id", "call_timestamp"),
        PHARMACY: ("member_id", "fill_date", "denied_flag"),
    }
    return _replay_history(
        spark, data_dir, jobs.journey_monitor_job, columns, span, has_state=False
    )
