"""Sessionize digital interactions and calls into journeys, and identify member outreach triggers."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeylens.functions.numbers import is_true, sum_or_zero
from journeylens.functions.time import to_micros
from journeylens.operators.chains import traverse_chains
from journeylens.operators.intervals import RangeJoinSpec, count_events_in_range
from journeylens.operators.ordering import Ordering
from journeylens.operators.slices import materialize_if_large
from journeylens.plans.events import JOURNEY_ORDERING
from journeylens.plans.silver import filter_known_members
from journeylens.rules import DEFAULT_RULES, Rules
from journeylens.sources.frames import materialize

_STEP_COLUMNS = ("member_id", "event_timestamp", "source_id", "step", "event_type")


def end_to_end_journeys(
    digital: DataFrame,
    calls: DataFrame,
    rules: Rules = DEFAULT_RULES,
    max_gap: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Sessionize each member's digital attempts and calls into one row per journey, splitting on gaps over ``max_gap``.

    The outcome is ``leaked`` if a call followed a failure within the leakage window, or ``called`` for any other call.
    A journey without calls is ``gave_up`` if its last attempt failed, and otherwise ``self_served``.
    """
    interaction_cols = (
        "member_id",
        "interaction_timestamp",
        "interaction_id",
        "interaction_type",
    )
    digital_steps = digital.select(*interaction_cols, F.lit("digital"), "is_failure")
    call_steps = calls.select(
        "member_id",
        "call_timestamp",
        "call_id",
        "call_topic",
        F.lit("call"),
        "estimated_call_cost",
    )
    steps = digital_steps.toDF(*_STEP_COLUMNS, "is_failure").unionByName(
        call_steps.toDF(*_STEP_COLUMNS, "call_cost"), allowMissingColumns=True
    )

    event_micros = F.unix_micros("event_timestamp")
    is_call = F.col("event_type") == "call"
    steps_with_previous = JOURNEY_ORDERING.scan(
        steps.dropna(subset=["member_id", "event_timestamp"]),
        maxima={"last_failure": F.when(F.col("is_failure"), event_micros)},
        previous=["event_timestamp", "event_type"],
    )
    is_same_journey = is_true(
        event_micros - F.unix_micros("previous_event_timestamp") <= to_micros(max_gap)
    )
    flagged_steps = steps_with_previous.select(
        *steps.columns,
        (~is_same_journey).cast("int").alias("opens"),
        (is_same_journey & (F.col("event_type") != F.col("previous_event_type"))).alias(
            "switches"
        ),
        (
            is_call
            & (event_micros - F.col("last_failure") <= to_micros(rules.leakage_window))
        ).alias("leaked"),
    )
    sessionized_steps = JOURNEY_ORDERING.scan(
        materialize_if_large(flagged_steps), totals={"opened_before": F.col("opens")}
    )

    sortable_step = F.struct(*JOURNEY_ORDERING.order, "step", "is_failure")
    first_step = F.min(sortable_step)
    last_step = F.max(sortable_step)
    outcome = (
        F.when(F.count_if("leaked") > 0, "leaked")
        .when(F.count_if(is_call) > 0, "called")
        .when(last_step["is_failure"], "gave_up")
        .otherwise("self_served")
    )
    digital_cost = F.count_if(~is_call) * float(rules.cost_per_digital_interaction)
    journey_no = (
        (F.col("opened_before") + F.col("opens")).cast("int").alias("journey_no")
    )
    return sessionized_steps.groupBy("member_id", journey_no).agg(
        first_step["event_timestamp"].alias("started_at"),
        last_step["event_timestamp"].alias("ended_at"),
        first_step["step"].alias("first_step"),
        last_step["step"].alias("last_step"),
        F.count_if(~is_call).alias("digital_attempts"),
        F.count_if("is_failure").alias("digital_failures"),
        F.count_if(is_call).alias("call_count"),
        F.count_if("switches").alias("channel_switches"),
        outcome.alias("journey_outcome"),
        (digital_cost + sum_or_zero("call_cost")).alias("journey_cost"),
    )


def outreach_triggers(
    events: DataFrame, members: DataFrame, cooldown: timedelta = timedelta(days=7)
) -> DataFrame:
    """Return the negative events that trigger outreach to a known member, more than ``cooldown`` apart.

    ``events`` is an event log with one row per call. Negative events during a trigger's cooldown are counted in its
    ``suppressed_events`` and do not extend the cooldown, so each trigger depends on all earlier ones. To resolve this,
    each candidate is linked to its successor using the number of events it would suppress, and the resulting chain
    is traversed from the member's first negative event.
    """
    negative_events = events.filter("is_negative_event").dropna(
        subset=["member_id", "event_timestamp"]
    )
    negative_events = materialize(
        negative_events.select("member_id", *JOURNEY_ORDERING.order, "event_subtype"),
        "setbacks",
    )
    timestamp_groups = negative_events.groupBy("member_id", "event_timestamp").agg(
        F.count("*").alias("at_once"),
        F.min(F.struct("event_type", "source_id", "event_subtype")).alias("first"),
    )
    time_ordering = Ordering(["member_id"], ["event_timestamp"], row_id="moment_id")
    timestamp_groups = timestamp_groups.withColumn(
        "moment_id", F.xxhash64("member_id", "event_timestamp")
    )
    cooldown_spec = RangeJoinSpec(
        key="member_id",
        row_id="moment_id",
        row_time="event_timestamp",
        event_id="source_id",
        event_time="event_timestamp",
        side="after",
        within=cooldown,
    )
    cooldown_counts = count_events_in_range(
        time_ordering.scan(timestamp_groups, totals={"before": F.col("at_once")}),
        negative_events,
        cooldown_spec,
    )
    covered_event_count = F.col("at_once") + F.col("nearby")
    candidates = cooldown_counts.select(
        F.struct("member_id", "before").alias("node"),
        F.struct(
            "member_id", (F.col("before") + covered_event_count).alias("before")
        ).alias("next"),
        (F.col("before") == 0).alias("is_start"),
        "event_timestamp",
        "first.*",
        (covered_event_count - 1).alias("suppressed_events"),
    )
    triggers = traverse_chains(materialize(candidates, "candidates")).withColumn(
        "member_id", F.col("node.member_id")
    )
    return filter_known_members(triggers, members, ["plan_type", "segment"]).select(
        "member_id",
        (F.col("step") + 1).cast("int").alias("trigger_no"),
        "event_timestamp",
        "event_type",
        "event_subtype",
        "source_id",
        "plan_type",
        "segment",
        "suppressed_events",
    )
