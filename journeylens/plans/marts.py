"""The call marts: leakage, repeat demand and the topics with the most avoidable cost.

``calls`` is the clean call table, or its compact form with row weights in a ``copies`` column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from journeylens.functions.numbers import pct, round_stable, sum_or_zero
from journeylens.functions.time import year_month
from journeylens.operators.copies import (
    count_copies,
    mean_copies,
    sum_copies,
    with_copies,
)
from journeylens.operators.ordering import rank_descending
from journeylens.plans.silver import MEMBER_GROUP, is_negative_call
from journeylens.rules import DEFAULT_RULES, Rules
from journeylens.sources.frames import materialize

REPEAT_KEYS = ("call_date", "call_topic", *MEMBER_GROUP)
LEAKAGE_KEYS = (*REPEAT_KEYS, "failed_interaction_type")

TOP_TOPICS = 20

# Recommend a lever when its call category (leaked or repeat) exceeds this percentage of a topic's calls.
LEVER_THRESHOLD_PCT = 30


def aggregate_leakage(
    calls: DataFrame, keys: Sequence[str] = LEAKAGE_KEYS
) -> DataFrame:
    """Aggregate volume, cost, sentiment and resolution of leaked calls by ``keys``, which must include ``call_date``."""
    aggregated_df = (
        with_copies(calls)
        .filter("is_digital_leakage")
        .groupBy(*keys)
        .agg(
            count_copies().alias("leakage_count"),
            mean_copies("handle_time_minutes").alias("avg_handle_time"),
            sum_copies("estimated_call_cost").alias("total_cost"),
            F.count_distinct("member_id").alias("unique_members"),
            count_copies(is_negative_call()).alias("negative_sentiment_count"),
            count_copies(F.col("resolved")).alias("resolved_count"),
        )
    )
    return aggregated_df.withColumns(
        {
            "avg_cost_per_call": F.col("total_cost") / F.col("leakage_count"),
            "negative_sentiment_pct": pct("negative_sentiment_count", "leakage_count"),
            "resolution_rate": pct("resolved_count", "leakage_count"),
            "year_month": year_month("call_date"),
        }
    )


def digital_call_leakage(calls: DataFrame) -> DataFrame:
    """Build the leakage mart, ranked by descending total cost."""
    return with_cost_rank(aggregate_leakage(calls))


def with_cost_rank(cells: DataFrame) -> DataFrame:
    """Materialize the full output of ``aggregate_leakage`` once and rank it by descending total cost."""
    cells = materialize(cells, "leakage-cells")
    ranked_df = rank_descending(
        cells, round_stable("total_cost"), LEAKAGE_KEYS, "cost_rank"
    )
    return ranked_df.select(
        *cells.drop("year_month").columns, "cost_rank", "year_month"
    )


def repeat_calls_analysis(calls: DataFrame) -> DataFrame:
    """Compute repeat, sentiment, transfer and resolution rates by day, topic and member group.

    Repeats come from the agent-reported flag. A call counts as resolved unless explicitly marked unresolved.
    """
    aggregated_df = (
        with_copies(calls)
        .groupBy(*REPEAT_KEYS)
        .agg(
            count_copies().alias("total_calls"),
            count_copies(F.col("is_repeat_call")).alias("repeat_calls"),
            F.count_distinct("member_id").alias("unique_members"),
            count_copies(is_negative_call()).alias("negative_calls"),
            count_copies(F.col("sentiment_clean") == "positive").alias(
                "positive_calls"
            ),
            mean_copies("handle_time_minutes").alias("avg_handle_time"),
            sum_copies("estimated_call_cost").alias("total_cost"),
            count_copies(F.col("transferred")).alias("transferred_calls"),
            count_copies(~F.col("resolved")).alias("unresolved_calls"),
        )
    )
    return aggregated_df.withColumns(
        {
            "repeat_call_rate": pct("repeat_calls", "total_calls"),
            "negative_sentiment_pct": pct("negative_calls", "total_calls"),
            "avg_calls_per_member": F.try_divide("total_calls", "unique_members"),
            "transfer_rate": pct("transferred_calls", "total_calls"),
            "resolution_rate": pct(
                F.col("total_calls") - F.col("unresolved_calls"), "total_calls"
            ),
            "year_month": year_month("call_date"),
        }
    )


def union_call_marts(leakage: DataFrame, repeats: DataFrame) -> DataFrame:
    """Union the main columns of the leakage and repeat marts under a common schema; missing columns are null."""
    marts_by_name = {
        "digital_call_leakage": leakage.withColumnsRenamed(
            {"leakage_count": "call_rows", "negative_sentiment_count": "negative_calls"}
        ),
        "repeat_calls_analysis": repeats.withColumnRenamed("total_calls", "call_rows"),
    }
    leakage_mart_df, repeat_mart_df = (
        df.withColumn("mart", F.lit(name)) for name, df in marts_by_name.items()
    )
    count_cols = ("call_rows", "unique_members", "negative_calls", "repeat_calls")
    measure_cols = (
        *count_cols,
        "avg_handle_time",
        "total_cost",
        "resolution_rate",
        "cost_rank",
    )
    return leakage_mart_df.unionByName(repeat_mart_df, allowMissingColumns=True).select(
        "mart", *LEAKAGE_KEYS, *measure_cols
    )


def aggregate_daily_topics(calls: DataFrame) -> DataFrame:
    """Compute the additive totals per day and topic needed to rank opportunities."""
    return (
        with_copies(calls)
        .groupBy("call_date", "call_topic")
        .agg(
            count_copies().alias("calls"),
            count_copies(F.col("is_digital_leakage")).alias("leaked_calls"),
            count_copies(F.col("is_repeat_call")).alias("repeat_calls"),
            count_copies(is_negative_call()).alias("negative_calls"),
            count_copies(F.col("handle_time_minutes").isNotNull()).alias("timed_calls"),
            sum_copies("handle_time_minutes").alias("minutes"),
            sum_copies("estimated_call_cost").alias("cost"),
        )
    )


def _volume_trend(rules: Rules) -> Column:
    """Return the percent change in a topic's call volume between two adjacent periods ending on the latest date.

    The trend is 0 if the topic is null or has no calls in the prior period. Otherwise, it is null if there are
    no calls in the recent period.
    """
    age_days = F.col("days_before_latest")
    recent_days = rules.trend_recent_days
    prior_days = rules.trend_prior_days
    recent_calls = sum_or_zero("calls", age_days < recent_days)
    prior_calls = sum_or_zero(
        "calls", age_days.between(recent_days, recent_days + prior_days - 1)
    )
    is_flat = F.col("call_topic").isNull() | (prior_calls == 0)
    return F.when(is_flat, 0.0).when(
        recent_calls > 0, pct(recent_calls - prior_calls, prior_calls)
    )


def _primary_lever() -> Column:
    def exceeds_threshold(count_col: str) -> Column:
        return 100 * F.sum(count_col) > LEVER_THRESHOLD_PCT * F.sum("calls")

    return (
        F.when(exceeds_threshold("leaked_calls"), "Digital")
        .when(exceeds_threshold("repeat_calls"), "Operations")
        .otherwise("Communications")
    )


def rank_opportunities(
    daily_topics: DataFrame, rules: Rules = DEFAULT_RULES, top_n: int = TOP_TOPICS
) -> DataFrame:
    """Return the ``top_n`` topics from ``aggregate_daily_topics`` by estimated savings from avoiding leaked calls.

    Unpartitioned windows are safe here because their input is bounded by the number of dates and topics.
    """
    latest_date = F.max("call_date").over(Window.partitionBy())
    topic_metrics_df = (
        daily_topics.withColumn(
            "days_before_latest", F.datediff(latest_date, "call_date")
        )
        .groupBy("call_topic")
        .agg(
            F.sum("calls").alias("call_volume"),
            F.sum("leaked_calls").alias("avoidable_calls"),
            pct(F.sum("leaked_calls"), F.sum("calls")).alias("avoidable_calls_pct"),
            (F.sum("leaked_calls") * float(rules.cost_per_call)).alias(
                "estimated_savings"
            ),
            F.sum("cost").alias("total_cost"),
            F.try_divide(F.sum("minutes"), F.sum("timed_calls")).alias(
                "avg_handle_time"
            ),
            pct(F.sum("negative_calls"), F.sum("calls")).alias(
                "negative_sentiment_pct"
            ),
            _volume_trend(rules).alias("trend_7d"),
            _primary_lever().alias("primary_lever"),
        )
    )
    sort_order = (F.desc("estimated_savings"), F.asc("call_topic"))
    rank = F.row_number().over(Window.orderBy(*sort_order))
    return (
        topic_metrics_df.orderBy(*sort_order)
        .limit(top_n)
        .select(rank.alias("opportunity_rank"), "*")
    )


def top_opportunities(
    calls: DataFrame, rules: Rules = DEFAULT_RULES, top_n: int = TOP_TOPICS
) -> DataFrame:
    """Return the call topics with the highest avoidable cost, with their trend and recommended lever."""
    return rank_opportunities(aggregate_daily_topics(calls), rules, top_n)
