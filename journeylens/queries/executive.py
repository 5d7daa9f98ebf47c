"""Executive reports and dashboard tiles, computed directly from the raw tables.

Each query builds only the subset of a mart that it needs. The nightly job produces the same rows from persisted marts.
"""

from pyspark.sql import DataFrame, SparkSession

from journeylens.plans import abandonment, events, kpis, marts, reports
from journeylens.plans.records import Records
from journeylens.plans.silver import filter_known_members
from journeylens.queries.marts import (
    executive_kpis,
    recent_leakage_rows,
    recent_repeat_rows,
    top_opportunities,
)
from journeylens.rules import DEFAULT_RULES, YEAR_END, Period, Rules
from journeylens.sources.feeds import CALLS, DIGITAL


def costliest_journeys(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the top three journeys by avoidable call cost."""
    return reports.costliest_journeys(top_opportunities(spark, data_dir, rules))


def savings_briefing(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the top three opportunities with their urgency and combined savings."""
    return reports.savings_briefing(top_opportunities(spark, data_dir, rules))


def opportunity_board(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the top ten savings opportunities for a dashboard tile."""
    return reports.opportunity_board(top_opportunities(spark, data_dir, rules))


def negative_emotion_segments(
    spark: SparkSession,
    data_dir: str,
    period: Period = YEAR_END,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the member groups with the most negative call sentiment in ``period``."""
    repeats_df = recent_repeat_rows(Records.in_folder(spark, data_dir, rules), period)
    return reports.negative_emotion_segments(repeats_df, period)


def segment_actions(
    spark: SparkSession,
    data_dir: str,
    period: Period = YEAR_END,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Recommend actions for the five member groups with the most negative sentiment."""
    repeats_df = recent_repeat_rows(Records.in_folder(spark, data_dir, rules), period)
    return reports.segment_actions(repeats_df, period)


def segment_health(
    spark: SparkSession,
    data_dir: str,
    period: Period = YEAR_END,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute recent repeat-call and negative-sentiment rates by segment and plan for a heat map."""
    repeats_df = recent_repeat_rows(Records.in_folder(spark, data_dir, rules), period)
    return reports.segment_health(repeats_df, period)


def weighted_segment_health(
    spark: SparkSession,
    data_dir: str,
    period: Period = YEAR_END,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the heat map rates weighted by call volume, so low-volume days are not overrepresented."""
    repeats_df = recent_repeat_rows(Records.in_folder(spark, data_dir, rules), period)
    return reports.segment_health(repeats_df, period, weighted=True)


def tenure_comparison(
    spark: SparkSession,
    data_dir: str,
    period: Period = YEAR_END,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compare recent call experience metrics across tenure buckets."""
    repeats_df = recent_repeat_rows(Records.in_folder(spark, data_dir, rules), period)
    return reports.tenure_comparison(repeats_df, period)


def new_vs_tenured_gap(
    spark: SparkSession,
    data_dir: str,
    period: Period = YEAR_END,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Report whether the experience gap between new and tenured members indicates an onboarding problem."""
    repeats_df = recent_repeat_rows(Records.in_folder(spark, data_dir, rules), period)
    return reports.new_vs_tenured_gap(repeats_df, period)


def leaking_journeys(
    spark: SparkSession,
    data_dir: str,
    period: Period = YEAR_END,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Report recent digital-to-call leakage by journey and call topic."""
    leakage_df = recent_leakage_rows(Records.in_folder(spark, data_dir, rules), period)
    return reports.leaking_journeys(leakage_df, period)


def leakage_summary(
    spark: SparkSession,
    data_dir: str,
    period: Period = YEAR_END,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Summarise overall leakage volume, cost and rate for ``period``."""
    records = Records.in_folder(spark, data_dir, rules)
    calls_df = records.recent(period).attributed_calls(period.covers("call_date"))
    volumes_df = marts.aggregate_daily_topics(calls_df).withColumnRenamed(
        "calls", "total_calls"
    )
    return reports.leakage_summary(
        marts.aggregate_leakage(records.with_member_group(calls_df)), volumes_df, period
    )


def _aggregate_recent_leakage(records: Records, period: Period) -> DataFrame:
    """Aggregate leakage without the member group dimensions, for reports that only need sums."""
    calls_df = records.recent(period).attributed_calls(period.covers("call_date"))
    return marts.aggregate_leakage(
        calls_df, ["call_date", "call_topic", "failed_interaction_type"]
    )


def top_leaking_types(
    spark: SparkSession,
    data_dir: str,
    period: Period = YEAR_END,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the top five digital journeys by leaked call volume in ``period``."""
    return reports.top_leaking_types(
        _aggregate_recent_leakage(Records.in_folder(spark, data_dir, rules), period),
        period,
    )


def leakage_flows(
    spark: SparkSession,
    data_dir: str,
    period: Period = YEAR_END,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the ten largest flows from a failed journey to a call topic in ``period``."""
    return reports.leakage_flows(
        _aggregate_recent_leakage(Records.in_folder(spark, data_dir, rules), period),
        period,
    )


def _calls_after_abandonment(records: Records, period: Period) -> DataFrame:
    recent_records = records.recent(period)
    calls_df = recent_records.flagged_calls(period.covers_instant("call_timestamp"))
    events_df = events.event_log({DIGITAL: recent_records.attempts(), CALLS: calls_df})
    return filter_known_members(
        abandonment.calls_after_abandonment(events_df, period), records.members()
    )


def abandon_then_call(
    spark: SparkSession,
    data_dir: str,
    period: Period = YEAR_END,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Report recently abandoned digital flows that were followed by a call within two hours."""
    calls_df = _calls_after_abandonment(
        Records.in_folder(spark, data_dir, rules), period
    )
    return abandonment.abandon_then_call(calls_df)


def abandonment_hotspots(
    spark: SparkSession,
    data_dir: str,
    period: Period = YEAR_END,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the ten most frequent abandon-then-call patterns."""
    calls_df = _calls_after_abandonment(
        Records.in_folder(spark, data_dir, rules), period
    )
    return abandonment.abandonment_hotspots(calls_df)


def last_week_summary(
    spark: SparkSession,
    data_dir: str,
    period: Period = YEAR_END,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the past week's daily KPIs, formatted for executives."""
    return reports.last_week_summary(
        _recent_daily_kpis(Records.in_folder(spark, data_dir, rules), period.past_week),
        period,
    )


def kpi_trend(
    spark: SparkSession,
    data_dir: str,
    period: Period = YEAR_END,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return recent daily volume, rates and cost for a trend chart."""
    return reports.kpi_trend(
        _recent_daily_kpis(Records.in_folder(spark, data_dir, rules), period), period
    )


def _recent_daily_kpis(records: Records, period: Period) -> DataFrame:
    recent_records = records.recent(period)
    return kpis.daily_indicators(
        recent_records.flagged_calls(period.covers("call_date")),
        recent_records.attempts(),
    )


def latest_kpi_health(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the latest day's KPIs with their health statuses."""
    return reports.latest_kpi_health(executive_kpis(spark, data_dir, rules))


def health_status(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return daily KPIs with health statuses and calendar-week moving averages."""
    records = Records.in_folder(spark, data_dir, rules)
    daily_kpis_df = kpis.executive_kpis(
        records.flagged_calls(), records.attempts(), calendar_week=True
    )
    return kpis.with_health_status(daily_kpis_df)


def recent_kpis(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return KPIs for the seven most recent days."""
    return reports.recent_kpis(executive_kpis(spark, data_dir, rules))


def kpi_alerts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Evaluate daily KPIs against their watch and alert thresholds."""
    return kpis.kpi_alerts(executive_kpis(spark, data_dir, rules))


def costliest_topics(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the top ten call topics by total cost."""
    return reports.costliest_topics(
        Records.in_folder(spark, data_dir, rules).flagged_calls()
    )


def digital_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count digital attempts by journey and outcome."""
    return reports.digital_outcomes(Records.in_folder(spark, data_dir).attempts())


def tenure_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members per tenure bucket."""
    return reports.tenure_distribution(Records.in_folder(spark, data_dir).members())


def journey_playback(
    spark: SparkSession,
    data_dir: str,
    member_id: str = "M00000042",
    limit: int = 50,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return a member's first ``limit`` touchpoints across all channels."""
    records = Records.in_folder(spark, data_dir, rules).touching_member(member_id)
    timeline_head_df = events.get_timeline_head(
        records.event_log(), records.members(), member_id, limit
    )
    return reports.journey_playback(timeline_head_df, member_id, limit)
