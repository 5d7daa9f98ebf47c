"""Self-service containment, failure and call leakage metrics by journey and member group."""

from collections.abc import Sequence
from datetime import timedelta
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from journeylens.functions.numbers import format_dollars, pct, round_stable, sum_or_zero
from journeylens.functions.time import utc_hour
from journeylens.operators.intervals import count_events_in_range
from journeylens.plans import leakage
from journeylens.plans.reports import NEW_MEMBERS, TENURED_MEMBERS
from journeylens.plans.silver import filter_known_members, with_member_attributes
from journeylens.rules import DEFAULT_RULES, Period, Rules

# Expected call topic after a failure in each digital journey.
JOURNEY_TO_INTENT = {
    "id_card_download": "ID Card Request",
    "bill_pay": "Billing Question",
    "claims_check": "Claims Status",
    "benefits_lookup": "Benefits Info",
    "pharmacy_lookup": "Pharmacy Coverage",
    "find_provider": "Provider Search",
}
DEFAULT_INTENT = "Technical Support"

BREAKDOWN_GROUP = ("plan_type", "tenure_bucket", "segment")

# Placeholder error labels for failures with no recorded reason.
ABANDONED = "(abandoned)"
UNEXPLAINED = "(no reason given)"


def map_journey_to_intent(journey: Column) -> Column:
    """Return the expected call topic for a failure in ``journey``."""
    intent_map = F.map_from_arrays(
        F.lit(list(JOURNEY_TO_INTENT)), F.lit(list(JOURNEY_TO_INTENT.values()))
    )
    return F.coalesce(F.try_element_at(intent_map, journey), F.lit(DEFAULT_INTENT))


def leakage_same_intent(
    calls: DataFrame, digital: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the leaked calls per topic that match the intent of a preceding digital failure."""
    failures = digital.filter("is_failure").withColumn(
        "call_topic", map_journey_to_intent(F.col("interaction_type"))
    )
    failure_counts = count_events_in_range(
        calls, failures, leakage.failures_before_call_spec(rules), alike="call_topic"
    )
    is_leaked = F.col("nearby") > 0
    is_same_intent = F.col("nearby_alike") > 0
    return failure_counts.groupBy("call_topic").agg(
        F.count("*").alias("total_calls"),
        F.count_if(is_leaked).alias("leaked_calls"),
        F.count_if(is_same_intent).alias("same_intent_calls"),
        pct(F.count_if(is_same_intent), F.count_if(is_leaked)).alias("same_intent_pct"),
        sum_or_zero("estimated_call_cost", is_same_intent).alias("same_intent_cost"),
    )


def leakage_breakdown(flagged_calls: DataFrame, members: DataFrame) -> DataFrame:
    """Build a cube of leaked calls and cost over topic, plan, tenure and segment, counting each call once.

    ``rolled_up`` is a bitmask of the rolled-up dimensions, so 15 is the grand total. Each member has one plan,
    tenure and segment, so distinct member counts are additive across those dimensions. They are computed only
    twice, with and without the topic, and all other subtotals are summed from that pre-aggregation.
    """
    is_leaked = F.col("is_digital_leakage")
    member_keys = [*BREAKDOWN_GROUP, "leaked_member"]
    per_member = (
        with_member_attributes(flagged_calls, members)
        .withColumn("leaked_member", F.when(is_leaked, F.col("member_id")))
        .groupingSets(
            [["call_topic", *member_keys], member_keys], "call_topic", *member_keys
        )
        .agg(
            F.grouping("call_topic").alias("all_topics"),
            F.count("*").alias("calls"),
            F.count_if(is_leaked).alias("leaked"),
            sum_or_zero("estimated_call_cost", is_leaked).alias("cost"),
        )
    )
    topic_keys = ["all_topics", "call_topic"]
    summary = per_member.groupBy(*topic_keys, *BREAKDOWN_GROUP).agg(
        F.count("leaked_member").alias("members"),
        *[F.sum(name).alias(name) for name in ("calls", "leaked", "cost")],
    )
    grouping_sets = [
        [*topic_keys, *dims]
        for size in range(4)
        for dims in combinations(BREAKDOWN_GROUP, size)
    ]
    subtotals = summary.groupingSets(grouping_sets, *topic_keys, *BREAKDOWN_GROUP).agg(
        (8 * F.col("all_topics") + F.grouping_id()).cast("int").alias("rolled_up"),
        F.sum("calls").alias("total_calls"),
        F.sum("leaked").alias("leaked_calls"),
        pct(F.sum("leaked"), F.sum("calls")).alias("leakage_pct"),
        F.sum("cost").alias("leaked_cost"),
        F.sum("members").alias("leaked_members"),
    )
    return subtotals.drop("all_topics")


def daily_leakage_cost(flagged_calls: DataFrame) -> DataFrame:
    """Aggregate leaked calls and cost by date, topic and member group, counting each call once."""
    is_leaked = F.col("is_digital_leakage")
    return flagged_calls.groupBy("call_date", "call_topic", *BREAKDOWN_GROUP).agg(
        F.count("*").alias("total_calls"),
        F.count_if(is_leaked).alias("leaked_calls"),
        pct(F.count_if(is_leaked), F.count("*")).alias("leakage_pct"),
        sum_or_zero("estimated_call_cost", is_leaked).alias("leaked_cost"),
    )


def self_service_containment(
    digital: DataFrame, calls: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the failure-to-call rate and containment rate for each digital journey."""
    # Only failures need to be matched to calls; other attempts are just counted.
    failures = leakage.flag_led_to_call(digital.filter("is_failure"), calls, rules)
    non_failures = digital.filter(~F.col("is_failure").eqNullSafe(True))
    attempt_count = F.count("*")
    failure_count = F.count_if("is_failure")
    led_to_call_count = F.count_if("led_to_call")
    return (
        failures.unionByName(non_failures, allowMissingColumns=True)
        .groupBy("interaction_type")
        .agg(
            attempt_count.alias("attempts"),
            failure_count.alias("failures"),
            led_to_call_count.alias("failures_then_call"),
            pct(led_to_call_count, failure_count).alias("failure_to_call_pct"),
            pct(attempt_count - led_to_call_count, attempt_count).alias(
                "containment_pct"
            ),
        )
    )


def new_member_failures(digital: DataFrame, members: DataFrame) -> DataFrame:
    """Compare the failure rates of new and tenured members for each digital journey."""
    cohorts = members.filter(F.col("tenure_bucket").isin(NEW_MEMBERS, TENURED_MEMBERS))
    is_new = F.col("tenure_bucket") == NEW_MEMBERS
    is_failure = F.col("is_failure")
    counts = (
        filter_known_members(digital, cohorts, ["tenure_bucket"])
        .groupBy("interaction_type")
        .agg(
            F.count_if(is_new).alias("new_attempts"),
            F.count_if(is_new & is_failure).alias("new_failures"),
            F.count_if(~is_new).alias("tenured_attempts"),
            F.count_if(~is_new & is_failure).alias("tenured_failures"),
        )
    )
    new_pct = pct("new_failures", "new_attempts")
    tenured_pct = pct("tenured_failures", "tenured_attempts")
    return counts.withColumns(
        {
            "new_failure_pct": new_pct,
            "tenured_failure_pct": tenured_pct,
            "failure_gap": round_stable(new_pct - tenured_pct),
        }
    )


def insight_briefing(
    digital: DataFrame,
    calls: DataFrame,
    members: DataFrame,
    period: Period,
    rules: Rules = DEFAULT_RULES,
    min_increase_pct: float = 10,
) -> DataFrame:
    """Generate a summary sentence for each journey, plan and segment whose failures rose week over week.

    The current week ends on the as-of date. Incremental cost is its attributed call cost minus the prior week's.
    """
    week = timedelta(days=7)
    event_date = F.col("interaction_date")
    failures = digital.filter("is_failure")
    events = leakage.union_attributed_calls(
        failures, calls, ["interaction_type", "interaction_date"], rules
    )
    two_week_events = events.filter(
        (event_date > period.as_of - 2 * week) & (event_date <= period.as_of)
    )

    keys = ("interaction_type", "plan_type", "segment")
    is_recent = event_date > period.as_of - week
    recent_count = F.count_if(F.col("is_failure") & is_recent)
    prior_count = F.count_if(F.col("is_failure") & ~is_recent)
    cost_delta = sum_or_zero("estimated_call_cost", is_recent) - sum_or_zero(
        "estimated_call_cost", ~is_recent
    )
    weekly_changes = (
        filter_known_members(two_week_events, members, ["plan_type", "segment"])
        .dropna(subset=["interaction_id", *keys])
        .groupBy(*keys)
        .agg(
            recent_count.alias("recent_failures"),
            prior_count.alias("prior_failures"),
            F.try_divide(100 * (recent_count - prior_count), prior_count).alias(
                "increase_pct"
            ),
            round_stable(cost_delta).alias("incremental_call_cost"),
        )
    )
    briefing = F.format_string(
        "Digital %s failures rose %.0f%% this week for %s members in the %s segment, %s about %s in call cost.",
        "interaction_type",
        "increase_pct",
        "plan_type",
        "segment",
        F.when(F.col("incremental_call_cost") < 0, "yet with a drop of").otherwise(
            "adding"
        ),
        format_dollars(F.abs("incremental_call_cost")),
    )
    return weekly_changes.filter(F.col("increase_pct") > min_increase_pct).withColumn(
        "briefing", briefing
    )


def extract_failure_reason() -> Column:
    """Extract the failure reason up to its first colon or line break, using a placeholder if it is missing."""
    reason = F.nullif(
        F.trim(F.regexp_extract("failure_reason", r"^[^:\r\n]*", 0)), F.lit("")
    )
    return F.coalesce(
        reason,
        F.when(F.col("outcome_clean") == "abandoned", ABANDONED).otherwise(UNEXPLAINED),
    )


def failure_reason_costs(
    digital: DataFrame, calls: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank all errors within each journey by attributed call cost to prioritise fixes."""
    error_keys = ["interaction_type", "error"]
    failures = digital.filter("is_failure").withColumn(
        "error", extract_failure_reason()
    )
    failure_count = F.count_if("is_failure")
    call_cost = sum_or_zero("estimated_call_cost")
    error_costs = (
        leakage.union_attributed_calls(failures, calls, error_keys, rules)
        .groupBy(*error_keys)
        .agg(
            failure_count.alias("failures"),
            F.count_if("is_call").alias("leaked_calls"),
            call_cost.alias("call_cost"),
            (call_cost / failure_count).alias("cost_per_failure"),
        )
    )
    journey_window = Window.partitionBy("interaction_type")
    rank = F.row_number().over(
        journey_window.orderBy(round_stable("call_cost").desc(), "error")
    )
    cost_pct = pct("call_cost", F.sum("call_cost").over(journey_window))
    return error_costs.withColumns(
        {"journey_cost_pct": cost_pct, "rank_in_journey": rank}
    )


def time_to_call(
    attributed_calls: DataFrame, hours: Sequence[int] = (1, 2, 6, 12)
) -> DataFrame:
    """Summarise the failure-to-call delay per journey, which is the time available to intervene.

    Expects the output of ``attribute_last_touch``.
    """
    minutes = F.col("minutes_since_failure")
    pct_cols = [
        pct(F.count_if(minutes <= 60 * limit), F.count("*")).alias(
            f"within_{limit}h_pct"
        )
        for limit in hours
    ]
    return (
        attributed_calls.filter("is_digital_leakage")
        .groupBy("failed_interaction_type")
        .agg(
            F.count("*").alias("leaked_calls"),
            F.avg(minutes).alias("avg_minutes"),
            *pct_cols,
        )
    )


def call_load_by_hour(flagged_calls: DataFrame) -> DataFrame:
    """Aggregate total and avoidable agent hours by day of week (Sunday is 1) and UTC hour."""
    is_leaked = F.col("is_digital_leakage")
    handle_time_col = "handle_time_minutes"
    return flagged_calls.groupBy(
        F.dayofweek("call_date").alias("call_day_of_week"),
        utc_hour("call_timestamp").alias("call_hour"),
    ).agg(
        F.count("*").alias("total_calls"),
        F.count_if(is_leaked).alias("leaked_calls"),
        (sum_or_zero(handle_time_col) / 60).alias("agent_hours"),
        (sum_or_zero(handle_time_col, is_leaked) / 60).alias("avoidable_agent_hours"),
    )
