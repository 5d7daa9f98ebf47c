"""Stateful transformations of streaming feeds.

Only on-time rows are processed: those ingested at most ``MAX_DELAY`` after their event time. Because data
arrives in ingestion order, an on-time row is never behind the watermark. Results are therefore independent of
micro-batch boundaries, and state older than the delay can be evicted safely.
"""

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journeylens.functions.bands import status
from journeylens.functions.numbers import is_true, pct
from journeylens.functions.time import bucket_start, to_micros
from journeylens.plans.silver import (
    is_negative_call,
    with_outcome,
    with_sentiment_and_cost,
)
from journeylens.rules import DEFAULT_RULES, Rules
from journeylens.sources.feeds import DIGITAL, LOADED_AT
from journeylens.streaming.inbox import HEARTBEAT_COLUMN

MAX_DELAY = timedelta(days=7)

_DST_MARGIN = timedelta(hours=2)
_SHARED_ACCOUNT_SALT_BUCKETS = 8


def _format_interval(duration: timedelta) -> str:
    return f"{to_micros(duration)} microseconds"


def deduplicate_with_watermark(
    stream_df: DataFrame,
    time_col: str,
    columns: list[str],
    max_delay: timedelta,
    condition: Column | None = None,
) -> DataFrame:
    """Select distinct ``columns`` from on-time rows matching ``condition``. ``columns`` must include ``time_col``."""
    delay = F.unix_micros(LOADED_AT) - F.unix_micros(time_col)
    is_eligible = delay.between(0, to_micros(max_delay)) & (
        F.lit(True) if condition is None else condition
    )
    return (
        stream_df.filter(is_eligible | F.isnotnull(HEARTBEAT_COLUMN))
        .withColumn(time_col, F.coalesce(HEARTBEAT_COLUMN, time_col))
        # Spark drops rows that are exactly on the watermark, hence the extra second.
        .withWatermark(time_col, _format_interval(max_delay + timedelta(seconds=1)))
        # Referencing the event time prevents filter pushdown below the watermark, which must see the heartbeats.
        .filter(~F.col(time_col).eqNullSafe(F.col(HEARTBEAT_COLUMN)))
        .select(*columns)
        .dropDuplicates()
    )


def deduplicate_interactions(
    interactions_df: DataFrame, max_delay: timedelta = MAX_DELAY
) -> DataFrame:
    """Drop exact duplicate portal events. Corrections differ in at least one column, so they are kept."""
    return deduplicate_with_watermark(
        interactions_df, "interaction_timestamp", DIGITAL.columns, max_delay
    )


def live_leakage(
    calls_df: DataFrame,
    interactions_df: DataFrame,
    rules: Rules = DEFAULT_RULES,
    shared_accounts: Collection[str] = (),
    max_delay: timedelta = MAX_DELAY,
) -> DataFrame:
    """Left join each call to the failed attempts in the preceding leakage window, regardless of arrival order.

    An unmatched call is emitted once the watermark rules out a match. The time bucket in the join key
    distributes a hot key's state across tasks and limits each lookup to two windows of failures.
    Calls from ``shared_accounts`` are also salted, with failures replicated to every salt value, to spread the
    skewed join output across tasks. That list must not change for the lifetime of a checkpoint.
    """
    window = rules.leakage_window
    called_at = F.col("call_timestamp")
    failed_at = F.col("interaction_timestamp")
    num_salts = F.when(
        F.col("member_id").isin(*shared_accounts), _SHARED_ACCOUNT_SALT_BUCKETS
    ).otherwise(1)
    deduped_calls_df = deduplicate_with_watermark(
        calls_df,
        "call_timestamp",
        ["call_id", "member_id", "call_timestamp"],
        max_delay,
    )
    salted_bucket = bucket_start(called_at, window) + F.pmod(
        F.xxhash64("call_id"), num_salts
    )
    call_bucket = F.when(F.isnull("member_id"), F.xxhash64("call_id")).otherwise(
        salted_bucket
    )

    failure_columns = [
        "interaction_id",
        "member_id",
        "interaction_timestamp",
        "interaction_type",
    ]
    failures_df = deduplicate_with_watermark(
        with_outcome(interactions_df),
        "interaction_timestamp",
        failure_columns,
        max_delay,
        F.col("is_failure"),
    )
    failure_bucket = bucket_start(failed_at, window) + F.col("lane")
    replicated_failures_df = (
        failures_df.withColumn("lane", F.explode(F.sequence(F.lit(0), num_salts - 1)))
        .withColumn(
            "reached_bucket",
            F.explode(F.array(failure_bucket, failure_bucket + to_micros(window))),
        )
        .withColumnRenamed("member_id", "failed_member")
    )

    join_condition = (
        (F.col("member_id") == F.col("failed_member"))
        & (F.col("bucket") == F.col("reached_bucket"))
        & (failed_at < called_at)
        & is_true(
            F.unix_micros(called_at) - F.unix_micros(failed_at) <= to_micros(window)
        )
        # Spark evicts state using this interval bound. Its days follow the session time zone, hence the DST margin.
        & (failed_at >= called_at - F.lit(window + _DST_MARGIN))
    )
    joined_df = deduped_calls_df.withColumn("bucket", call_bucket).join(
        replicated_failures_df, join_condition, "left"
    )
    return joined_df.select(
        *deduped_calls_df.columns,
        "interaction_id",
        "interaction_timestamp",
        F.col("interaction_type").alias("failed_interaction_type"),
        failed_at.isNotNull().alias("is_digital_leakage"),
    )


def sliding_call_kpis(
    calls_df: DataFrame,
    window_duration: timedelta = timedelta(hours=24),
    slide_duration: timedelta = timedelta(hours=1),
    max_delay: timedelta = MAX_DELAY,
) -> DataFrame:
    """Compute repeat and negative call rates and their statuses over a sliding window, updated as calls arrive.

    A call counts as repeat or negative if any of its versions does. Each version is exploded into up to
    three metric rows, which are deduplicated before counting so that arrival order does not affect the result.
    """
    metrics = {
        "total_calls": F.lit(True),
        "repeat_calls": F.col("is_repeat_call"),
        "negative_calls": is_negative_call(),
    }
    metric_index = F.explode(
        F.array(
            *[
                F.when(condition, index)
                for index, condition in enumerate(metrics.values())
            ]
        )
    )
    exploded_df = with_sentiment_and_cost(calls_df).withColumn("fact", metric_index)
    counts_df = (
        deduplicate_with_watermark(
            exploded_df,
            "call_timestamp",
            ["call_id", "call_timestamp", "fact"],
            max_delay,
            F.isnotnull("fact"),
        )
        .groupBy(
            F.window(
                "call_timestamp",
                _format_interval(window_duration),
                _format_interval(slide_duration),
            )
        )
        .agg(
            *[
                F.count_if(F.col("fact") == index).alias(name)
                for index, name in enumerate(metrics)
            ]
        )
    )
    rates_df = counts_df.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *metrics,
        pct("repeat_calls", "total_calls").alias("repeat_call_pct"),
        pct("negative_calls", "total_calls").alias("negative_emotion_pct"),
    )
    return rates_df.withColumns(
        {
            "repeat_status": status("repeat_call_pct"),
            "negative_status": status("negative_emotion_pct"),
        }
    )


def hourly_signals(
    interactions_df: DataFrame, calls_df: DataFrame, max_delay: timedelta = MAX_DELAY
) -> DataFrame:
    """Count hourly attempts and failures per journey, and calls and repeats per topic, updated as events arrive.

    An event counts as bad if any of its versions does. As in ``sliding_call_kpis``, the flag gets a separate row.
    """

    def explode_flags(
        signal: str, stream_df: DataFrame, key_columns: list[str], flag_col: str
    ) -> DataFrame:
        columns = ["event_id", "at", "subject", "signal", "is_bad"]
        flag = F.explode(F.array(F.lit(False), F.when(F.col(flag_col), True)))
        exploded_df = stream_df.select(
            *key_columns, F.lit(signal), flag, LOADED_AT, HEARTBEAT_COLUMN
        )
        exploded_df = exploded_df.toDF(*columns, LOADED_AT, HEARTBEAT_COLUMN)
        return deduplicate_with_watermark(
            exploded_df,
            "at",
            columns,
            max_delay,
            F.isnotnull("subject") & F.isnotnull("is_bad"),
        )

    attempt_columns = ["interaction_id", "interaction_timestamp", "interaction_type"]
    failures_df = explode_flags(
        "journey_failures", with_outcome(interactions_df), attempt_columns, "is_failure"
    )
    repeats_df = explode_flags(
        "repeat_demand",
        calls_df,
        ["call_id", "call_timestamp", "call_topic"],
        "is_repeat_call",
    )
    return (
        failures_df.unionByName(repeats_df)
        .groupBy("signal", "subject", F.window("at", "1 hour"))
        .agg(
            F.count_if(~F.col("is_bad")).alias("event_count"),
            F.count_if("is_bad").alias("bad_events"),
        )
        .select(
            "signal",
            "subject",
            F.col("window.start").alias("window_start"),
            "event_count",
            "bad_events",
        )
    )


def repeat_episodes(
    calls_df: DataFrame, rules: Rules = DEFAULT_RULES, max_delay: timedelta = MAX_DELAY
) -> DataFrame:
    """Sessionize calls by member and topic, with the repeat window as the gap. Emit each episode once it closes."""
    session_keys = ["member_id", "call_topic"]
    has_keys = F.isnotnull("member_id") & F.isnotnull("call_topic")
    return (
        deduplicate_with_watermark(
            calls_df,
            "call_timestamp",
            ["call_id", *session_keys, "call_timestamp"],
            max_delay,
            has_keys,
        )
        .groupBy(
            *session_keys,
            F.session_window("call_timestamp", _format_interval(rules.repeat_window)),
        )
        .agg(
            F.min("call_timestamp").alias("first_call_at"),
            F.max("call_timestamp").alias("last_call_at"),
            F.count("*").alias("call_count"),
            (F.count("*") > 1).alias("is_repeat_demand"),
        )
        .drop("session_window")
    )
