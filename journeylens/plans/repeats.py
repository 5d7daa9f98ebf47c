"""Repeat demand: detect calls on the same topic in quick succession and group related calls into issues."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from journeylens.functions.numbers import is_true, pct, sum_or_zero
from journeylens.functions.time import SECONDS_PER_HOUR, seconds_between
from journeylens.operators.components import connected_components
from journeylens.operators.joins import look_up
from journeylens.operators.ordering import Ordering
from journeylens.plans.leakage import attribute_last_touch
from journeylens.rules import DEFAULT_RULES, Rules
from journeylens.sources.frames import materialize

_THREAD_ORDERING = Ordering(
    ["member_id", "call_topic", "_alone"],
    ["call_timestamp", "call_id"],
    row_id="call_id",
)


def _with_thread_key(calls: DataFrame) -> DataFrame:
    """Add a partition key that isolates calls with a null member, topic or timestamp from member/topic threads."""
    is_incomplete = (
        F.isnull("member_id") | F.isnull("call_topic") | F.isnull("call_timestamp")
    )
    return calls.withColumn("_alone", F.when(is_incomplete, F.struct("call_id")))


def _with_previous_call(
    calls: DataFrame, rules: Rules, *extra_lag_cols: str
) -> DataFrame:
    lagged_df = _THREAD_ORDERING.scan(
        _with_thread_key(calls),
        totals={"calls_before": F.lit(1)},
        previous=[*_THREAD_ORDERING.order, *extra_lag_cols],
    )
    gap_seconds = seconds_between("previous_call_timestamp", "call_timestamp")
    return lagged_df.withColumns(
        {
            "hours_since_previous": gap_seconds / SECONDS_PER_HOUR,
            "is_detected_repeat": is_true(
                gap_seconds <= rules.repeat_window.total_seconds()
            ),
        }
    )


def detect_repeat_calls(calls: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Number calls per member and topic, and flag those within the repeat window of the previous call."""
    return _with_previous_call(calls, rules).select(
        "call_id",
        "member_id",
        "call_topic",
        "call_timestamp",
        "is_repeat_call",
        F.when(F.isnull("_alone"), F.col("calls_before") + 1)
        .cast("int")
        .alias("call_sequence"),
        "previous_call_id",
        "hours_since_previous",
        "is_detected_repeat",
    )


def reopened_calls(calls: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Summarize, per topic, the calls that were marked resolved but followed by a repeat call."""
    reopens_previous = F.col("is_detected_repeat") & F.col("previous_resolved")
    return (
        _with_previous_call(calls, rules, "resolved")
        .groupBy("call_topic")
        .agg(
            F.count_if("resolved").alias("resolved_calls"),
            F.count_if(reopens_previous).alias("reopened_calls"),
            pct(F.count_if(reopens_previous), F.count_if("resolved")).alias(
                "reopened_pct"
            ),
            sum_or_zero("estimated_call_cost", reopens_previous).alias(
                "follow_up_cost"
            ),
        )
    )


def repeat_hotspots(calls: DataFrame, min_calls: int = 10) -> DataFrame:
    """Return the topic, plan and segment groups whose repeat rate exceeds the overall rate."""
    aggregated_df = calls.groupBy("call_topic", "plan_type", "segment").agg(
        F.count("*").alias("total_calls"),
        F.count_if("is_repeat_call").alias("repeat_calls"),
        sum_or_zero("estimated_call_cost", F.col("is_repeat_call")).alias(
            "repeat_cost"
        ),
    )
    # An unpartitioned window is safe: the row count depends on grouping key cardinality, not call volume.
    global_window = Window.partitionBy()
    overall_rate_expr = pct(
        F.sum("repeat_calls").over(global_window),
        F.sum("total_calls").over(global_window),
    )
    rates_df = aggregated_df.withColumns(
        {
            "repeat_rate": pct("repeat_calls", "total_calls"),
            "overall_repeat_rate": overall_rate_expr,
        }
    )
    repeat_rate = F.col("repeat_rate")
    overall_rate = F.col("overall_repeat_rate")
    return rates_df.filter(
        (F.col("total_calls") >= min_calls) & (repeat_rate > overall_rate)
    ).select(
        *rates_df.drop("repeat_cost").columns,
        (repeat_rate / overall_rate).alias("lift"),
        "repeat_cost"
    )


def _with_episode(calls: DataFrame, rules: Rules) -> DataFrame:
    """Sessionize consecutive repeat calls into episodes, setting ``episode`` to the first call's ID.

    A call with a null ID cannot be referenced, so it ends the episode and is dropped from the output.
    """
    is_continuation = F.col("is_detected_repeat") & F.isnotnull("previous_call_id")
    episode_start = F.when(~is_continuation, F.struct(*_THREAD_ORDERING.order))
    scanned_df = _THREAD_ORDERING.scan(
        _with_previous_call(calls, rules), maxima={"last_opening": episode_start}
    )
    episode_id = F.coalesce(episode_start, "last_opening")["call_id"]
    return scanned_df.dropna(subset="call_id").select(
        *calls.columns, episode_id.alias("episode")
    )


def _link_episodes(calls: DataFrame) -> DataFrame:
    """Assign episodes that share a failure to an ``issue``, with the issue's distinct topic count in ``topics``."""
    attributed_df = calls.dropna(subset="failed_interaction_id").withColumn(
        "b", F.struct("episode", "call_topic")
    )
    hubs_df = (
        attributed_df.groupBy("failed_interaction_id")
        .agg(F.min("b").alias("a"), F.max("episode").alias("last"))
        .filter(F.col("a.episode") != F.col("last"))
    )
    # Link each episode to the lowest episode ID for its failure; a star graph avoids all-pairs edges.
    components_df = connected_components(
        look_up(attributed_df, hubs_df, "failed_interaction_id", "inner"), "member_id"
    )
    episodes_df = components_df.select(
        "node.*", F.col("component.episode").alias("issue")
    )
    topic_counts_df = episodes_df.groupBy("issue").agg(
        F.count_distinct("call_topic").alias("topics")
    )
    return look_up(episodes_df.drop("call_topic"), topic_counts_df, "issue")


def issue_chains(
    calls: DataFrame, digital: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Group repeat calls and calls attributed to the same failed attempt into issues, with each issue's cost.

    Consecutive repeats are sessionized into episodes in one ordered pass, so connected components only runs on
    the few failures that led to calls on different topics. Each issue's ID is its smallest call ID.
    """
    attributed_df = attribute_last_touch(
        _with_episode(calls, rules), digital, rules
    ).select(
        "call_id",
        "member_id",
        "call_topic",
        "episode",
        "failed_interaction_id",
        "estimated_call_cost",
    )
    materialized_df = materialize(attributed_df, "episodes")
    call_issues_df = look_up(
        materialized_df, _link_episodes(materialized_df), "episode"
    ).withColumn("issue", F.coalesce("issue", "episode"))
    issue_metrics_df = call_issues_df.groupBy("issue").agg(
        F.min("call_id").alias("issue_id"),
        F.count("*").alias("issue_calls"),
        F.max(F.coalesce("topics", F.isnotnull("call_topic").cast("long"))).alias(
            "issue_topics"
        ),
        F.sum("estimated_call_cost").alias("issue_cost"),
    )
    return look_up(
        call_issues_df.select("call_id", "member_id", "issue"),
        issue_metrics_df,
        "issue",
    ).drop("issue")
