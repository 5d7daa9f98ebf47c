"""Executive reports and dashboard tiles over the marts.

Member group rates are unweighted averages of the mart's daily rows. With ``weighted=True``, each row is
weighted by its call count instead, which gives the rate across all of the group's calls.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from journeylens.functions.bands import TENURE_BANDS
from journeylens.functions.numbers import (
    format_dollars,
    is_true,
    round_one_decimal,
    pct,
    round_stable,
)
from journeylens.operators.copies import count_copies, sum_copies, with_copies
from journeylens.plans.kpis import with_health_status
from journeylens.rules import Period

NEW_MEMBERS = TENURE_BANDS.labels[0]
TENURED_MEMBERS = TENURE_BANDS.labels[-1]

# Percentage thresholds above which a member group is reported, needs root cause analysis, or needs intervention.
NEGATIVE_CONCERN_PCT = 30
REPEAT_CONCERN_PCT = 30
NEGATIVE_INTERVENTION_PCT = 40

# Maximum acceptable gaps between new and tenured members, in percentage points and dollars per call.
RATE_GAP_LIMIT = 5
COST_GAP_LIMIT = 2

_GROUP_KEYS = ("segment", "plan_type", "tenure_bucket")


def _filter_top_ranked(opportunities: DataFrame, top_n: int) -> DataFrame:
    return opportunities.filter(F.col("opportunity_rank") <= top_n).orderBy(
        "opportunity_rank"
    )


def costliest_journeys(opportunities: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the journeys with the highest avoidable call cost."""
    return _filter_top_ranked(opportunities, top_n).select(
        "opportunity_rank",
        F.col("call_topic").alias("journey"),
        F.col("call_volume").alias("total_calls"),
        "avoidable_calls",
        round_one_decimal("avoidable_calls_pct").alias("avoidable_pct"),
        format_dollars("estimated_savings").alias("estimated_savings"),
        format_dollars("total_cost").alias("total_cost"),
        round_one_decimal("avg_handle_time").alias("avg_handle_time_min"),
        round_one_decimal("negative_sentiment_pct").alias("negative_sentiment_pct"),
        round_one_decimal("trend_7d").alias("trend_7d_pct"),
        F.col("primary_lever").alias("recommended_action"),
    )


def savings_briefing(opportunities: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top opportunities with their trend direction and total estimated savings."""
    trend = F.col("trend_7d")
    return _filter_top_ranked(opportunities, top_n).select(
        "opportunity_rank",
        "call_topic",
        "estimated_savings",
        "avoidable_calls",
        "primary_lever",
        "trend_7d",
        F.when(trend > 0, "up")
        .when(trend < 0, "down")
        .when(trend == 0, "stable")
        .alias("trend_direction"),
        is_true(trend > 0).alias("is_urgent"),
        F.sum("estimated_savings").over(Window.partitionBy()).alias("total_savings"),
    )


def opportunity_board(opportunities: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top savings opportunities for a dashboard tile."""
    return _filter_top_ranked(opportunities, top_n).select(
        "opportunity_rank",
        "call_topic",
        "call_volume",
        round_one_decimal("avoidable_calls_pct").alias("avoidable_pct"),
        "estimated_savings",
        "primary_lever",
    )


def _aggregate_experience(
    repeat_calls: DataFrame, period: Period, keys: Sequence[str], weighted: bool
) -> DataFrame:
    """Filter the repeat calls mart to ``period`` and aggregate it by ``keys``."""

    def avg_rate(column: str) -> Column:
        if weighted:
            return F.sum(F.col(column) * F.col("total_calls")) / F.sum("total_calls")
        return F.avg(column)

    return (
        repeat_calls.filter(period.covers("call_date"))
        .groupBy(*keys)
        .agg(
            F.sum("total_calls").alias("total_calls"),
            F.sum("negative_calls").alias("negative_calls"),
            avg_rate("negative_sentiment_pct").alias("avg_negative_pct"),
            avg_rate("repeat_call_rate").alias("avg_repeat_rate"),
            avg_rate("resolution_rate").alias("avg_resolution_rate"),
            F.sum("total_cost").alias("total_cost"),
        )
    )


def _round_for_display(*columns: str) -> list[Column]:
    return [round_one_decimal(column).alias(column) for column in columns]


def negative_emotion_segments(
    repeat_calls: DataFrame, period: Period, top_n: int = 10, weighted: bool = False
) -> DataFrame:
    """Return the member groups with the highest negative sentiment rates above the concern threshold."""
    negative_pct = round_stable("avg_negative_pct")
    return (
        _aggregate_experience(repeat_calls, period, _GROUP_KEYS, weighted)
        .filter(negative_pct > NEGATIVE_CONCERN_PCT)
        .orderBy(negative_pct.desc(), F.desc("total_calls"), *_GROUP_KEYS)
        .limit(top_n)
        .select(
            *_GROUP_KEYS,
            "total_calls",
            "negative_calls",
            *_round_for_display("avg_negative_pct", "avg_repeat_rate"),
            format_dollars("total_cost").alias("total_cost"),
        )
    )


def segment_actions(
    repeat_calls: DataFrame, period: Period, top_n: int = 5, weighted: bool = False
) -> DataFrame:
    """Return the top member groups by negative sentiment, with root cause analysis and intervention flags."""
    negative_pct = round_stable("avg_negative_pct")
    return (
        _aggregate_experience(repeat_calls, period, _GROUP_KEYS, weighted)
        .filter(negative_pct > NEGATIVE_CONCERN_PCT)
        .orderBy(negative_pct.desc(), *_GROUP_KEYS)
        .limit(top_n)
        .select(
            *_GROUP_KEYS,
            "total_calls",
            "avg_negative_pct",
            "avg_repeat_rate",
            "total_cost",
            (round_stable("avg_repeat_rate") > REPEAT_CONCERN_PCT).alias(
                "needs_root_cause"
            ),
            (negative_pct > NEGATIVE_INTERVENTION_PCT).alias("needs_intervention"),
        )
    )


def segment_health(
    repeat_calls: DataFrame, period: Period, weighted: bool = False
) -> DataFrame:
    """Return repeat call and negative sentiment rates by segment and plan for a heat map, most negative first."""
    keys = ("segment", "plan_type")
    return (
        _aggregate_experience(repeat_calls, period, keys, weighted)
        .orderBy(F.desc("avg_negative_pct"), *keys)
        .select(
            *keys,
            "total_calls",
            *_round_for_display("avg_repeat_rate", "avg_negative_pct"),
        )
    )


def tenure_comparison(
    repeat_calls: DataFrame, period: Period, weighted: bool = False
) -> DataFrame:
    """Return call experience metrics by tenure bucket, in ascending order with unknown tenure first."""
    tenure_order = F.array_position(F.lit(TENURE_BANDS.labels), F.col("tenure_bucket"))
    return (
        _aggregate_experience(repeat_calls, period, ["tenure_bucket"], weighted)
        .select(
            "tenure_bucket",
            "total_calls",
            *_round_for_display(
                "avg_repeat_rate", "avg_negative_pct", "avg_resolution_rate"
            ),
            format_dollars("total_cost").alias("total_cost"),
            F.coalesce(tenure_order, F.lit(0)).cast("int").alias("tenure_order"),
        )
        .orderBy("tenure_order")
    )


def new_vs_tenured_gap(
    repeat_calls: DataFrame, period: Period, weighted: bool = False
) -> DataFrame:
    """Compute metric gaps between new and tenured members. The result is empty unless both cohorts have calls."""

    def cohort_gap(metric: Column) -> Column:
        new, tenured = (
            F.max(F.when(F.col("tenure_bucket") == cohort, metric))
            for cohort in (NEW_MEMBERS, TENURED_MEMBERS)
        )
        return round_stable(new - tenured)

    cohorts = repeat_calls.filter(
        F.col("tenure_bucket").isin(NEW_MEMBERS, TENURED_MEMBERS)
    )
    gaps = _aggregate_experience(cohorts, period, ["tenure_bucket"], weighted).agg(
        F.count("*").alias("cohorts"),
        cohort_gap(F.col("avg_repeat_rate")).alias("repeat_rate_gap"),
        cohort_gap(F.col("avg_negative_pct")).alias("negative_pct_gap"),
        cohort_gap(F.col("total_cost") / F.col("total_calls")).alias(
            "cost_per_call_gap"
        ),
    )
    has_repeat_gap = F.col("repeat_rate_gap") > RATE_GAP_LIMIT
    has_sentiment_gap = F.col("negative_pct_gap") > RATE_GAP_LIMIT
    flags = {
        "repeat_flag": has_repeat_gap,
        "negative_flag": has_sentiment_gap,
        "cost_flag": is_true(F.col("cost_per_call_gap") > COST_GAP_LIMIT),
        "recommend_onboarding": has_repeat_gap | has_sentiment_gap,
    }
    return gaps.filter(F.col("cohorts") == 2).drop("cohorts").withColumns(flags)


def _recent_leakage(leakage: DataFrame, period: Period) -> DataFrame:
    return leakage.filter(
        period.covers("call_date") & F.col("failed_interaction_type").isNotNull()
    )


def _top_leakage_by(
    leakage: DataFrame,
    period: Period,
    keys: Sequence[str],
    top_n: int,
    *measures: Column
) -> DataFrame:
    return (
        _recent_leakage(leakage, period)
        .groupBy(*keys)
        .agg(
            F.sum("leakage_count").alias("leakage_count"),
            F.sum("total_cost").alias("total_cost"),
            *measures,
        )
        .orderBy(F.desc("leakage_count"), *keys)
        .limit(top_n)
    )


def top_leaking_types(leakage: DataFrame, period: Period, top_n: int = 5) -> DataFrame:
    """Return the digital journeys whose failures lead to the most calls."""
    return _top_leakage_by(leakage, period, ["failed_interaction_type"], top_n)


def leakage_flows(leakage: DataFrame, period: Period, top_n: int = 10) -> DataFrame:
    """Return the top (failed journey, call topic) pairs by leakage count for a flow diagram."""
    return _top_leakage_by(
        leakage, period, ["failed_interaction_type", "call_topic"], top_n
    )


def leaking_journeys(leakage: DataFrame, period: Period, top_n: int = 15) -> DataFrame:
    """Report cost, handle time and sentiment for the (journey, call topic) pairs with the most leakage."""
    top_flows = _top_leakage_by(
        leakage,
        period,
        ["failed_interaction_type", "call_topic"],
        top_n,
        F.avg("avg_handle_time").alias("avg_handle_time_min"),
        F.avg("negative_sentiment_pct").alias("avg_negative_pct"),
        F.count_distinct("year_month").alias("months_active"),
    )
    return top_flows.select(
        F.col("failed_interaction_type").alias("digital_journey"),
        F.col("call_topic").alias("resulting_call_topic"),
        F.col("leakage_count").alias("total_leakage_calls"),
        format_dollars("total_cost").alias("total_cost"),
        *_round_for_display("avg_handle_time_min", "avg_negative_pct"),
        "months_active",
    )


def leakage_summary(leakage: DataFrame, kpis: DataFrame, period: Period) -> DataFrame:
    """Return one row with the leakage volume, cost and share of all calls in ``period``."""
    call_totals = kpis.filter(period.covers("call_date")).select("total_calls")
    combined = _recent_leakage(leakage, period).unionByName(
        call_totals, allowMissingColumns=True
    )
    return combined.agg(
        F.sum("leakage_count").alias("total_leakage"),
        F.sum("total_cost").alias("total_cost"),
        F.avg("avg_handle_time").alias("avg_handle_time"),
        F.count_distinct("failed_interaction_type").alias("unique_failure_types"),
        F.count_distinct("call_topic").alias("unique_call_topics"),
        F.sum("total_calls").alias("total_calls"),
        pct(F.sum("leakage_count"), F.sum("total_calls")).alias("leakage_rate"),
    )


def last_week_summary(kpis: DataFrame, period: Period) -> DataFrame:
    """Return the past week's daily KPIs, formatted for executives, newest first."""
    return (
        kpis.filter(period.past_week.covers("call_date"))
        .select(
            "call_date",
            "total_calls",
            *_round_for_display(
                "repeat_call_pct",
                "negative_emotion_pct",
                "digital_success_rate",
                "digital_leakage_rate",
            ),
            round_one_decimal("avg_handle_time").alias("avg_handle_time_min"),
            format_dollars("estimated_daily_call_cost").alias("daily_cost"),
            "top_3_topics",
        )
        .orderBy(F.desc("call_date"))
    )


def recent_kpis(kpis: DataFrame, days: int = 7) -> DataFrame:
    """Return the latest ``days`` KPI rows, regardless of the current date."""
    return kpis.orderBy(F.desc("call_date")).limit(days)


def latest_kpi_health(kpis: DataFrame) -> DataFrame:
    """Return the latest day's KPIs with their health statuses."""
    return with_health_status(recent_kpis(kpis, days=1))


def kpi_trend(kpis: DataFrame, period: Period) -> DataFrame:
    """Return daily call volume, rates and cost in ``period`` for a trend chart, oldest first."""
    return (
        kpis.filter(period.covers("call_date"))
        .select(
            "call_date",
            "total_calls",
            "repeat_call_pct",
            "negative_emotion_pct",
            "digital_success_rate",
            "estimated_daily_call_cost",
        )
        .orderBy("call_date")
    )


def costliest_topics(calls: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the call topics with the highest total cost, including unavoidable calls."""
    return (
        with_copies(calls)
        .groupBy("call_topic")
        .agg(
            sum_copies("estimated_call_cost").alias("total_cost"),
            count_copies().alias("call_count"),
        )
        .orderBy(round_stable("total_cost").desc(), "call_topic")
        .limit(top_n)
    )


def digital_outcomes(digital: DataFrame) -> DataFrame:
    """Count digital interactions by journey and raw outcome, highest count first."""
    keys = ("interaction_type", "outcome")
    counts = digital.groupBy(*keys).agg(F.count("*").alias("interaction_count"))
    return counts.orderBy(F.desc("interaction_count"), *keys)


def tenure_distribution(members: DataFrame) -> DataFrame:
    """Count members per tenure bucket."""
    return members.groupBy("tenure_bucket").agg(F.count("*").alias("member_count"))


def journey_playback(
    timeline: DataFrame, member_id: str, max_events: int = 50
) -> DataFrame:
    """Return a member's first ``max_events`` touchpoints across all channels."""
    return (
        timeline.filter(
            (F.col("member_id") == member_id) & (F.col("event_sequence") <= max_events)
        )
        .select(
            "member_id",
            "event_sequence",
            "event_type",
            "event_timestamp",
            "event_outcome",
        )
        .orderBy("event_sequence")
    )
