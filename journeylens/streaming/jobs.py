"""Streaming job definitions. Each job stores its checkpoint and tables in ``folder`` and can resume from there."""

from collections.abc import Collection
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from journeylens.functions.time import utc_date
from journeylens.jobs.incremental import (
    DailyMarts,
    build_leakage_cost_mart,
    build_topic_mart,
)
from journeylens.operators.versions import latest_per_key
from journeylens.plans.journey_status import journey_signals, journey_status
from journeylens.plans.marts import rank_opportunities
from journeylens.plans.records import LAST_ANALYSED_COLUMN
from journeylens.plans.trends import grade_hourly_signals
from journeylens.rules import DEFAULT_RULES, Rules
from journeylens.sources.feeds import CALLS, DIGITAL, PHARMACY, Feed
from journeylens.sources.frames import union_all
from journeylens.sources.keyed import (
    KeyedTable,
    hash_partition,
    week_partition,
    collect_partitions,
)
from journeylens.sources.landing import read_deliveries_stream
from journeylens.sources.tables import Table
from journeylens.streaming import live
from journeylens.streaming.inbox import HEARTBEAT_COLUMN, Inbox
from journeylens.streaming.runner import StreamJob

_DASHBOARD_COLUMNS = (
    "opportunity_rank",
    "call_topic",
    "call_volume",
    "avoidable_calls",
    "estimated_savings",
    "total_cost",
    "trend_7d",
    "primary_lever",
)


def ingest_job(
    spark: SparkSession, landing_dir: str, feed: Feed, folder: str
) -> StreamJob:
    """Append each CSV delivery of ``feed`` to a raw table, exactly once and with lineage."""
    return StreamJob.appending(read_deliveries_stream(spark, landing_dir, feed), folder)


def dedup_job(inbox: Inbox, folder: str) -> StreamJob:
    """Write deduplicated portal events."""
    return StreamJob.appending(
        live.deduplicate_interactions(inbox.watch(DIGITAL)), folder
    )


def leakage_job(
    inbox: Inbox,
    folder: str,
    rules: Rules = DEFAULT_RULES,
    shared_accounts: Collection[str] = (),
) -> StreamJob:
    """Write each call joined to the failed attempts that preceded it."""
    leakage_df = live.live_leakage(
        inbox.watch(CALLS), inbox.watch(DIGITAL), rules, shared_accounts
    )
    return StreamJob.appending(leakage_df, folder)


def repeat_episodes_job(
    inbox: Inbox, folder: str, rules: Rules = DEFAULT_RULES
) -> StreamJob:
    """Write each call episode once its session window closes."""
    return StreamJob.appending(live.repeat_episodes(inbox.watch(CALLS), rules), folder)


def kpi_alerts_job(inbox: Inbox, folder: str) -> StreamJob:
    """Upsert one KPI status row per sliding 24-hour window. Counts only increase, so the highest are the latest."""
    keys = ["window_start"]
    get_latest = partial(
        latest_per_key,
        keys=keys,
        order=["total_calls", "repeat_calls", "negative_calls"],
    )
    kpi_table = KeyedTable(
        Table(inbox.spark, f"{folder}/table"),
        keys,
        get_latest,
        week_partition(utc_date("window_start")),
    )
    return StreamJob.upserting(
        live.sliding_call_kpis(inbox.watch(CALLS)), folder, kpi_table
    )


def breakdown_alerts_job(inbox: Inbox, folder: str) -> StreamJob:
    """Maintain one graded row per signal, subject and hour. Late data updates its hour and the following week."""
    table = Table(inbox.spark, f"{folder}/table")
    week = week_partition(utc_date("window_start"))

    def update_alerts(counts_df: DataFrame) -> None:
        week_starts = [
            date.fromisoformat(name) for name in collect_partitions(counts_df, week)
        ]
        affected_weeks = {
            str(week_start + timedelta(weeks=offset))
            for week_start in week_starts
            for offset in (0, 1)
        }
        weeks_to_read = affected_weeks | {
            str(week_start - timedelta(weeks=1)) for week_start in week_starts
        }
        if table.exists():
            counts_df = counts_df.unionByName(
                table.read_partitions(weeks_to_read).select(*counts_df.columns)
            )
        latest_df = latest_per_key(
            counts_df,
            ["signal", "subject", "window_start"],
            ["event_count", "bad_events"],
        )
        table.replace_partitions(
            grade_hourly_signals(latest_df).filter(week.isin(*affected_weeks)),
            week,
            affected_weeks,
        )

    hourly_df = live.hourly_signals(inbox.watch(DIGITAL), inbox.watch(CALLS))
    return StreamJob.for_each_batch(hourly_df, folder, update_alerts, table.read)


def journey_monitor_job(inbox: Inbox, folder: str) -> StreamJob:
    """Upsert one status row per member. The output table is the job's only state."""
    signals_df = journey_signals(
        inbox.watch(DIGITAL), inbox.watch(CALLS), inbox.watch(PHARMACY)
    )
    status_table = KeyedTable(
        Table(inbox.spark, f"{folder}/table"),
        ["member_id"],
        journey_status,
        hash_partition("member_id"),
    )
    return StreamJob.upserting(signals_df, folder, status_table)


def top_opportunities_job(
    inbox: Inbox, folder: str, rules: Rules = DEFAULT_RULES, top: int = 5
) -> StreamJob:
    """Maintain the top savings opportunities. A correction retracts the record's previous contribution."""
    topic_mart = build_topic_mart(inbox.spark, folder, rules)
    dashboard = Table(inbox.spark, f"{folder}/table")

    def refresh_dashboard(batch: DataFrame) -> None:
        _apply_microbatch(topic_mart, batch)
        dashboard.replace(
            rank_opportunities(
                topic_mart.table("topic_days").read(), rules, top
            ).select(*_DASHBOARD_COLUMNS)
        )

    return StreamJob.for_each_batch(
        _union_feed_streams(inbox, topic_mart),
        folder,
        refresh_dashboard,
        dashboard.read,
    )


def leakage_cost_job(
    inbox: Inbox, folder: str, rules: Rules = DEFAULT_RULES
) -> StreamJob:
    """Maintain the count and cost of leaked calls per day, topic and member group, including corrections."""
    cost_mart = build_leakage_cost_mart(inbox.spark, folder, rules)
    read_fn = cost_mart.table("leakage_cost").read
    return StreamJob.for_each_batch(
        _union_feed_streams(inbox, cost_mart),
        folder,
        partial(_apply_microbatch, cost_mart),
        read_fn,
    )


def _union_feed_streams(inbox: Inbox, stored: DailyMarts) -> DataFrame:
    """Union the marts' source feeds into one stream, tagging each row with a ``feed`` column."""

    def read_tagged_stream(feed: Feed) -> DataFrame:
        df = inbox.watch(feed).filter(F.isnull(HEARTBEAT_COLUMN))
        return df.select(
            F.lit(feed.name).alias("feed"),
            *feed.raw_through(LAST_ANALYSED_COLUMN[feed]),
        )

    return union_all(map(read_tagged_stream, stored.current.feeds), fill_missing=True)


def _apply_microbatch(stored: DailyMarts, batch: DataFrame) -> None:
    stored.apply(
        {
            feed: batch.filter(F.col("feed") == feed.name)
            for feed in stored.current.feeds
        }
    )
