"""Queries that build the five marts, the event log and the three views directly from the raw tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from journeylens.operators.copies import flatten_copies
from journeylens.plans import events, kpis, marts, views
from journeylens.plans.records import Records
from journeylens.rules import DEFAULT_RULES, YEAR_END, Period, Rules


def recent_leakage_rows(records: Records, period: Period) -> DataFrame:
    """Build the leakage mart rows for ``period``, omitting the ranking because it requires the full mart."""
    calls_df = records.recent(period).attributed_calls(period.covers("call_date"))
    return marts.aggregate_leakage(records.with_member_group(calls_df))


def recent_repeat_rows(records: Records, period: Period) -> DataFrame:
    """Build the repeat-call mart rows for ``period``."""
    calls_df = records.recent(period).flagged_calls(period.covers("call_date"))
    return marts.repeat_calls_analysis(records.with_member_group(calls_df))


def digital_call_leakage(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate leaked calls by day, topic, member group and failed journey, ranked by cost."""
    records = Records.in_folder(spark, data_dir, rules)
    return marts.digital_call_leakage(
        records.with_member_group(records.attributed_calls())
    )


def repeat_calls_analysis(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute repeat, sentiment, transfer and resolution rates by day, topic and member group."""
    records = Records.in_folder(spark, data_dir, rules)
    return marts.repeat_calls_analysis(
        records.with_member_group(records.flagged_calls())
    )


def top_opportunities(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the top 20 call topics by avoidable cost."""
    return marts.top_opportunities(
        Records.in_folder(spark, data_dir, rules).flagged_calls(), rules
    )


def true_volume_opportunities(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return savings opportunities using last-touch attribution (one row per call) and a week-over-week trend."""
    return top_opportunities(
        spark, data_dir, replace(rules, attribution="latest", trend_recent_days=7)
    )


def executive_kpis(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute daily call and self-service KPIs, with the highest-volume topics and moving averages."""
    records = Records.in_folder(spark, data_dir, rules)
    return kpis.executive_kpis(records.flagged_calls(), records.attempts())


def member_events(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Union digital interactions, calls, surveys, claims and prescription fills into one event log."""
    return flatten_copies(Records.in_folder(spark, data_dir, rules).event_log())


def member_journey_timeline(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each known member's touchpoints in chronological order, with the time between them."""
    records = Records.in_folder(spark, data_dir, rules)
    return events.member_journey_timeline(records.event_log(), records.members())


def current_week_leakage(
    spark: SparkSession,
    data_dir: str,
    period: Period = YEAR_END,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate the past week's leaked calls and their cost by topic and plan."""
    leakage_df = recent_leakage_rows(
        Records.in_folder(spark, data_dir, rules), period.past_week
    )
    return views.CURRENT_WEEK_LEAKAGE.over(leakage_df, period)


def trending_up_opportunities(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the savings opportunities whose call volume increased by more than 10%."""
    return views.TRENDING_UP_OPPORTUNITIES.over(
        top_opportunities(spark, data_dir, rules)
    )


def high_risk_segments(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the plan and segment groups with high repeat-call or negative-sentiment rates."""
    return views.HIGH_RISK_SEGMENTS.over(repeat_calls_analysis(spark, data_dir, rules))
