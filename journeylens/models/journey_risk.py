"""Estimate the probability that a digital journey ends in a call, using an absorbing Markov chain.

A state is an (interaction type, outcome) pair. Each interaction transitions to the member's next event if it
falls within the leakage window, and otherwise exits. Call and exit are the absorbing states.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeylens.functions.numbers import sum_or_zero
from journeylens.functions.text import normalize_label
from journeylens.functions.time import to_micros
from journeylens.operators.joins import look_up
from journeylens.plans.events import JOURNEY_ORDERING
from journeylens.rules import DEFAULT_RULES, Rules
from journeylens.sources.files import create_scratch_dir
from journeylens.sources.frames import materialize_at

_RELATIVE_ERROR = 1e-8


def count_transitions(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count transitions (``moves``) from each ``state`` to a ``target`` state, a call (``to_call``) or an exit.

    ``events`` is the deduplicated log of digital interactions and calls.
    """
    state = F.struct(
        F.col("event_subtype").alias("interaction_type"),
        normalize_label("event_outcome").alias("outcome_clean"),
    )
    with_state = events.dropna(subset=["member_id", "event_timestamp"]).withColumn(
        "state", F.when(F.col("event_type") == "digital", state)
    )
    gap_micros = F.unix_micros("event_timestamp") - F.unix_micros(
        "previous_event_timestamp"
    )
    origin = F.when(
        gap_micros <= to_micros(rules.leakage_window), F.col("previous_state")
    )
    by_transition = JOURNEY_ORDERING.scan(
        with_state, previous=["event_timestamp", "state"]
    ).groupBy(origin.alias("origin"), "state")

    # Count every visit as an exit, then subtract one exit from the origin state for each outgoing transition.
    deltas = by_transition.count().selectExpr(
        """stack(3, origin, state, state IS NULL, count,
                    state, NULL, false, count,
                    origin, NULL, false, -count) AS (state, target, to_call, moves)"""
    )
    return (
        deltas.dropna(subset="state")
        .groupBy("state", "target", "to_call")
        .agg(F.sum("moves").alias("moves"))
    )


def call_probabilities(transitions: DataFrame) -> DataFrame:
    """Return each state's visit count, direct call and exit shares, and probability of eventually reaching a call.

    Iterates over all states one transition at a time, until the unabsorbed probability mass has a negligible effect.
    """
    scratch_dir = create_scratch_dir(transitions.sparkSession, "journey-risk")
    transitions = materialize_at(transitions, f"{scratch_dir}/moves")
    visits = F.sum("moves")
    states = transitions.groupBy("state").agg(
        visits.alias("visits"),
        (sum_or_zero("moves", F.col("to_call")) / visits).alias("direct_call_share"),
        (sum_or_zero("moves", ~F.col("to_call") & F.isnull("target")) / visits).alias(
            "exit_share"
        ),
    )
    call_prob = F.col("call_probability")
    unabsorbed_prob = F.col("under_way")
    estimate = states.select(
        "state", F.lit(0.0).alias("call_probability"), F.lit(1.0).alias("under_way")
    )
    previous_nonzero_count = None
    for step in count():
        joined = look_up(
            transitions, estimate.withColumnRenamed("state", "target"), "target"
        )
        target_call_prob = F.when(F.col("to_call"), 1.0).otherwise(call_prob)
        next_estimate = joined.groupBy("state").agg(
            (sum_or_zero(F.col("moves") * target_call_prob) / visits).alias(
                "call_probability"
            ),
            (sum_or_zero(F.col("moves") * unabsorbed_prob) / visits).alias("under_way"),
        )
        estimate = materialize_at(next_estimate, f"{scratch_dir}/step-{step}")
        nonzero_count, unconverged_count = estimate.agg(
            F.count_if(call_prob > 0),
            F.count_if(
                (call_prob > 0) & (unabsorbed_prob > _RELATIVE_ERROR * call_prob)
            ),
        ).first()
        if nonzero_count == previous_nonzero_count and not unconverged_count:
            return states.join(estimate, "state").select(
                "state.*", "visits", "direct_call_share", "exit_share", call_prob
            )
        previous_nonzero_count = nonzero_count
