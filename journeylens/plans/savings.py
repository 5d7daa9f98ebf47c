"""Savings estimates for call deflection and prioritised actions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from journeylens.functions.numbers import round_stable, sum_or_zero
from journeylens.rules import DEFAULT_RULES, Rules

DAYS_PER_YEAR = 365


def savings_scenarios(
    flagged_calls: DataFrame,
    rules: Rules = DEFAULT_RULES,
    reductions_pct: Sequence[int] = (5, 10),
) -> DataFrame:
    """Estimate savings per topic from deflecting a percentage of avoidable and repeat calls to self-service.

    Each call is counted once. Savings are annualised based on the date range from the first call to the last.
    """
    is_avoidable = F.col("is_digital_leakage")
    is_repeat = F.col("is_repeat_call")
    global_window = Window.partitionBy()
    min_date = F.min(F.min("call_date")).over(global_window)
    max_date = F.max(F.max("call_date")).over(global_window)
    topic_totals = flagged_calls.groupBy("call_topic").agg(
        F.count_if(is_avoidable).alias("avoidable_calls"),
        F.count_if(is_repeat & ~is_avoidable).alias("repeat_calls"),
        sum_or_zero("estimated_call_cost", is_avoidable | is_repeat).alias(
            "addressable_cost"
        ),
        (F.datediff(max_date, min_date) + 1).alias("observed_days"),
    )
    digital_cost = rules.cost_per_digital_interaction * (
        F.col("avoidable_calls") + F.col("repeat_calls")
    )
    net_savings = (
        F.col("reduction_pct") / 100 * (F.col("addressable_cost") - digital_cost)
    )
    return topic_totals.withColumn(
        "reduction_pct", F.explode(F.lit(list(reductions_pct)))
    ).select(
        "call_topic",
        "reduction_pct",
        "avoidable_calls",
        "repeat_calls",
        "addressable_cost",
        net_savings.alias("net_savings"),
        (net_savings * DAYS_PER_YEAR / F.col("observed_days")).alias("annual_savings"),
    )


def next_best_actions(opportunities: DataFrame, playbook: DataFrame) -> DataFrame:
    """Join opportunities to playbook actions on lever and rank by savings, experience gain, then time to impact.

    The ranked topics and the manually maintained playbook are both small, so an unpartitioned window is safe.
    """
    actions = opportunities.join(
        playbook.withColumnRenamed("lever", "primary_lever"), "primary_lever"
    ).select(
        "opportunity_rank",
        "call_topic",
        "primary_lever",
        "action_id",
        "action_text",
        (F.col("estimated_savings") * F.col("savings_share")).alias("expected_savings"),
        "experience_gain",
        "weeks_to_impact",
    )
    priority_window = Window.orderBy(
        round_stable("expected_savings").desc(),
        F.desc("experience_gain"),
        F.asc_nulls_last("weeks_to_impact"),
        "opportunity_rank",
        "action_id",
    )
    return actions.withColumns(
        {
            "topic_priority": F.row_number().over(
                priority_window.partitionBy("opportunity_rank")
            ),
            "overall_priority": F.row_number().over(priority_window),
        }
    )
