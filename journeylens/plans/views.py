"""The three predefined views over the marts.

Each is a single SQL template used both as a catalog view over a stored mart and as a query on a DataFrame.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from journeylens.rules import YEAR_END, Period


@dataclass(frozen=True)
class View:
    """A SQL view over ``mart``, referenced in ``template`` by the ``{mart}`` placeholder."""

    name: str
    mart: str
    template: str

    def sql(self, table: str, period: Period) -> str:
        """Render the view's SQL with ``table`` as the source mart."""
        return self.template.format(
            mart=table, week_start=period.past_week.since.isoformat()
        )

    def over(self, mart: DataFrame, period: Period = YEAR_END) -> DataFrame:
        """Apply the view's query to a mart DataFrame."""
        return mart.sparkSession.sql(self.sql("{mart}", period), mart=mart)


CURRENT_WEEK_LEAKAGE = View(
    "current_week_leakage",
    mart="digital_call_leakage",
    template="""
        FROM {mart}
        |> WHERE call_date >= DATE '{week_start}'
        |> AGGREGATE sum(leakage_count) AS total_leakage,
                     sum(total_cost) AS total_cost,
                     avg(avg_handle_time) AS avg_handle_time
           GROUP BY call_topic, plan_type
        |> ORDER BY total_cost DESC, call_topic, plan_type
    """,
)

TRENDING_UP_OPPORTUNITIES = View(
    "trending_up_opportunities",
    mart="top_opportunities",
    template="""
        FROM {mart}
        |> WHERE round(trend_7d, 6) > 10
        |> ORDER BY trend_7d DESC, estimated_savings DESC, opportunity_rank
    """,
)

HIGH_RISK_SEGMENTS = View(
    "high_risk_segments",
    mart="repeat_calls_analysis",
    template="""
        FROM {mart}
        |> AGGREGATE count(*) AS call_count,
                     avg(repeat_call_rate) AS avg_repeat_rate,
                     avg(negative_sentiment_pct) AS avg_negative_pct,
                     sum(total_cost) AS total_cost
           GROUP BY plan_type, segment
        |> WHERE round(avg_repeat_rate, 6) > 30 OR round(avg_negative_pct, 6) > 40
        |> ORDER BY total_cost DESC, plan_type, segment
    """,
)

VIEWS = (CURRENT_WEEK_LEAKAGE, TRENDING_UP_OPPORTUNITIES, HIGH_RISK_SEGMENTS)
