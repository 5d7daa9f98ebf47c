"""Build the reports for the five executive questions and the daily summary, using only the stored marts."""

from functools import partial

from pyspark.sql import DataFrame

from journeylens.jobs.gold import MARTS
from journeylens.jobs.steps import StepOutcome, run_steps
from journeylens.plans import abandonment, reports
from journeylens.rules import Period
from journeylens.sources.frames import materialize
from journeylens.sources.tables import Layer, Warehouse

SECTIONS = {
    "question_1": ("costliest_journeys", "savings_briefing"),
    "question_2": ("negative_emotion_segments", "segment_actions"),
    "question_3": ("leaking_journeys", "leakage_summary", "top_leaking_types"),
    "question_4": ("abandon_then_call", "abandonment_hotspots"),
    "question_5": ("tenure_comparison", "new_vs_tenured_gap"),
    "summary": ("last_week_summary", "latest_kpi_health"),
}


def build_executive_reports(gold: Layer, period: Period) -> dict[str, DataFrame]:
    """Build the thirteen reports, keyed by name.

    The timeline is the only large input, so its two reports share one materialized intermediate result.
    """
    tables = gold.require(MARTS)
    leakage_df, repeat_calls_df, opportunities_df, timeline_df, kpis_df = (
        tables[name].read() for name in MARTS
    )
    recent_events_df = timeline_df.filter(period.covers("event_date"))
    followup_calls_df = materialize(
        abandonment.calls_after_abandonment(recent_events_df, period), "abandonment"
    )
    return {
        "costliest_journeys": reports.costliest_journeys(opportunities_df),
        "savings_briefing": reports.savings_briefing(opportunities_df),
        "negative_emotion_segments": reports.negative_emotion_segments(
            repeat_calls_df, period
        ),
        "segment_actions": reports.segment_actions(repeat_calls_df, period),
        "leaking_journeys": reports.leaking_journeys(leakage_df, period),
        "leakage_summary": reports.leakage_summary(leakage_df, kpis_df, period),
        "top_leaking_types": reports.top_leaking_types(leakage_df, period),
        "abandon_then_call": abandonment.abandon_then_call(followup_calls_df),
        "abandonment_hotspots": abandonment.abandonment_hotspots(followup_calls_df),
        "tenure_comparison": reports.tenure_comparison(repeat_calls_df, period),
        "new_vs_tenured_gap": reports.new_vs_tenured_gap(repeat_calls_df, period),
        "last_week_summary": reports.last_week_summary(kpis_df, period),
        "latest_kpi_health": reports.latest_kpi_health(kpis_df),
    }


def publish_reports(warehouse: Warehouse, period: Period) -> list[StepOutcome]:
    """Write and publish every report to the reports layer. Each step outcome includes the report's ``row_count``."""
    layer = warehouse.reports

    def publish_report(name: str, df: DataFrame) -> dict[str, int]:
        table = layer.table(name)
        table.replace(df)
        layer.publish(name)
        return {"row_count": table.read().count()}

    report_dfs = build_executive_reports(warehouse.gold, period)
    return run_steps(
        layer.spark,
        {name: partial(publish_report, name, df) for name, df in report_dfs.items()},
    )
