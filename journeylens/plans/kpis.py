"""Daily call center and portal KPIs, and their traffic-light statuses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from journeylens.functions.bands import STATUS_THRESHOLDS, status
from journeylens.functions.numbers import pct, round_stable
from journeylens.functions.time import weekday_name, year_month
from journeylens.operators.copies import COPIES, count_copies, sum_copies, with_copies
from journeylens.plans.silver import is_negative_call

MOVING_AVERAGES = {
    "avg_calls_7day": "total_calls",
    "avg_cost_7day": "estimated_daily_call_cost",
}


def _aggregate_daily_calls(calls: DataFrame) -> DataFrame:
    """Compute daily call totals, distinct callers and the top three topics by volume in a single scan."""
    agg_exprs = {
        "calls": count_copies(),
        "repeats": count_copies(F.col("is_repeat_call")),
        "negative": count_copies(is_negative_call()),
        "leaked": count_copies(F.col("is_digital_leakage")),
        "timed": count_copies(F.col("handle_time_minutes").isNotNull()),
        "minutes": sum_copies("handle_time_minutes"),
        "cost": sum_copies("estimated_call_cost"),
    }
    # Explode each call into a topic row and a caller row. Caller rows get zero weight to avoid shuffling totals
    # for the high-cardinality caller groups.
    is_topic = F.col("is_topic")
    topic = F.when(is_topic, F.col("call_topic"))
    caller = F.when(~is_topic, F.col("member_id"))
    by_topic_or_member = (
        with_copies(calls)
        .withColumn("is_topic", F.explode(F.lit([True, False])))
        .withColumn(COPIES, F.when(is_topic, F.col(COPIES)).otherwise(0))
        .groupBy(
            "call_date",
            "is_topic",
            topic.alias("call_topic"),
            caller.alias("member_id"),
        )
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
    )
    # Reduce each date to one row of totals per topic, plus one row with the distinct caller count.
    topic_totals = by_topic_or_member.groupBy(
        "call_date", "is_topic", "call_topic"
    ).agg(
        F.count("member_id").alias("callers"),
        *[F.sum(F.when(is_topic, F.col(name))).alias(name) for name in agg_exprs],
    )
    rank_window = Window.partitionBy("call_date").orderBy(F.desc("calls"), "call_topic")
    ranked_topic = F.when(
        is_topic & (F.col("place") <= 3), F.struct("place", "call_topic")
    )
    top_topics = F.array_join(
        F.sort_array(F.collect_list(ranked_topic))["call_topic"], ", "
    )
    return (
        topic_totals.withColumn("place", F.row_number().over(rank_window))
        .groupBy("call_date")
        .agg(
            F.sum("calls").alias("total_calls"),
            F.sum("repeats").alias("repeat_calls"),
            F.sum("negative").alias("negative_emotion_calls"),
            F.try_divide(F.sum("minutes"), F.sum("timed")).alias("avg_handle_time"),
            F.sum("cost").alias("estimated_daily_call_cost"),
            F.sum("leaked").alias("digital_leakage_calls"),
            F.sum("callers").alias("unique_calling_members"),
            F.when(F.col("call_date").isNotNull(), top_topics).alias("top_3_topics"),
        )
    )


def daily_indicators(calls: DataFrame, digital: DataFrame) -> DataFrame:
    """Compute the KPIs that depend only on a single date, with one row per date that has calls."""
    daily_digital = digital.groupBy(F.col("interaction_date").alias("call_date")).agg(
        F.count("*").alias("total_digital_interactions"),
        F.count_if(F.col("outcome_clean") == "success").alias("successful_digital"),
        F.count_if("is_failure").alias("failed_digital"),
    )
    daily_totals = _aggregate_daily_calls(calls).join(
        daily_digital, "call_date", "left"
    )
    return daily_totals.select(
        *daily_totals.drop("top_3_topics").columns,
        pct("repeat_calls", "total_calls").alias("repeat_call_pct"),
        pct("negative_emotion_calls", "total_calls").alias("negative_emotion_pct"),
        pct("successful_digital", "total_digital_interactions").alias(
            "digital_success_rate"
        ),
        pct("digital_leakage_calls", "total_calls").alias("digital_leakage_rate"),
        "top_3_topics",
        year_month("call_date").alias("year_month"),
        weekday_name("call_date").alias("day_of_week"),
    )


def with_moving_averages(days: DataFrame, calendar_week: bool = False) -> DataFrame:
    """Add moving averages of call volume and cost over the current row and the six preceding rows.

    Days without calls have no row, so seven rows can span more than a week; ``calendar_week`` limits the
    window to seven calendar days instead. The window is unpartitioned because its input is one row per date.
    """
    if calendar_week:
        window = Window.orderBy(F.unix_date("call_date")).rangeBetween(-6, 0)
    else:
        window = Window.orderBy("call_date").rowsBetween(-6, 0)
    return days.withColumns(
        {name: F.avg(column).over(window) for name, column in MOVING_AVERAGES.items()}
    )


def executive_kpis(
    calls: DataFrame, digital: DataFrame, calendar_week: bool = False
) -> DataFrame:
    """Build the daily KPI mart from clean calls and digital interactions."""
    return with_moving_averages(daily_indicators(calls, digital), calendar_week)


def with_health_status(kpis: DataFrame) -> DataFrame:
    """Add status columns for the daily repeat call, negative sentiment and digital success rates."""
    return kpis.withColumns(
        {
            "repeat_status": status("repeat_call_pct"),
            "negative_status": status("negative_emotion_pct"),
            "digital_status": status("digital_success_rate"),
        }
    )


def kpi_alerts(kpis: DataFrame) -> DataFrame:
    """Return one status row per date and monitored KPI, including cost relative to its moving average."""
    cost_trend = 100 * (F.try_divide("estimated_daily_call_cost", "avg_cost_7day") - 1)
    metric_statuses = [
        F.struct(
            F.lit(metric).alias("metric"),
            round_stable(metric).alias("metric_value"),
            status(metric).alias("status"),
        )
        for metric in STATUS_THRESHOLDS
    ]
    dated_kpis = kpis.filter(F.col("call_date").isNotNull()).withColumn(
        "cost_trend_pct", cost_trend
    )
    return dated_kpis.select("call_date", F.inline(F.array(*metric_statuses)))
