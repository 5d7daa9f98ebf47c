"""Leakage: phone calls that follow a member's failed attempt to do the same thing online."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeylens.functions.time import seconds_between
from journeylens.operators.copies import COPIES
from journeylens.operators.intervals import (
    RangeJoinSpec,
    count_events_in_range,
    count_events_in_range_by,
    asof_join,
)
from journeylens.rules import DEFAULT_RULES, Rules


def failures_before_call_spec(rules: Rules) -> RangeJoinSpec:
    """Build a range join spec matching each call to its member's online attempts in the preceding leakage window."""
    return RangeJoinSpec(
        key="member_id",
        row_id="call_id",
        row_time="call_timestamp",
        event_id="interaction_id",
        event_time="interaction_timestamp",
        side="before",
        within=rules.leakage_window,
    )


def calls_after_spec(
    id_col: str, timestamp_col: str, within: timedelta
) -> RangeJoinSpec:
    """Build a range join spec matching each row to its member's calls up to ``within`` after it."""
    return RangeJoinSpec(
        key="member_id",
        row_id=id_col,
        row_time=timestamp_col,
        event_id="call_id",
        event_time="call_timestamp",
        side="after",
        within=within,
    )


def _with_leakage_weights(failure_counts_df: DataFrame, rules: Rules) -> DataFrame:
    failure_count = F.col("nearby")
    weight = (
        F.greatest(failure_count, F.lit(1))
        if rules.attribution == "all"
        else F.lit(1).cast("long")
    )
    return failure_counts_df.withColumns(
        {"is_digital_leakage": failure_count > 0, COPIES: weight}
    ).drop("nearby")


def flag_leakage(
    calls: DataFrame, digital: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Each call once, with ``is_digital_leakage`` and the number of ``copies`` that it counts for."""
    return _with_leakage_weights(
        count_events_in_range(
            calls, digital.filter("is_failure"), failures_before_call_spec(rules)
        ),
        rules,
    )


def attribute_leakage(
    calls: DataFrame, digital: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """As ``flag_leakage``, with a leaked call's copies divided by ``failed_interaction_type``."""
    if rules.attribution == "latest":
        return attribute_last_touch(calls, digital, rules).select(
            *calls.columns,
            "failed_interaction_type",
            "is_digital_leakage",
            F.lit(1).cast("long").alias(COPIES),
        )
    failures_df = digital.filter("is_failure").withColumnRenamed(
        "interaction_type", "failed_interaction_type"
    )
    failure_counts_df = count_events_in_range_by(
        calls, failures_df, failures_before_call_spec(rules), "failed_interaction_type"
    )
    return _with_leakage_weights(failure_counts_df.drop("gap_seconds"), rules)


def _join_nearest_failure(
    calls: DataFrame, digital: DataFrame, failure_cols: Sequence[str], rules: Rules
) -> DataFrame:
    """As-of join each call to its ``nearest`` failure's timestamp, ID and ``failure_cols``; break ties by highest ID."""
    failures_df = digital.filter("is_failure")
    return asof_join(
        calls,
        failures_df,
        failures_before_call_spec(rules),
        ["interaction_id", *failure_cols],
    )


def union_attributed_calls(
    attempts: DataFrame,
    calls: DataFrame,
    failure_cols: Sequence[str],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Union ``attempts`` with one row per leaked call, populated with its nearest failure's ``failure_cols``.

    Only call rows have ``is_call`` and ``estimated_call_cost`` set. A single aggregation by ``failure_cols`` then
    yields both failure counts and call costs, avoiding a join on the failure ID.
    """
    attributed_df = _join_nearest_failure(calls, attempts, failure_cols, rules).dropna(
        subset="nearest"
    )
    call_costs_df = attributed_df.select(
        "member_id", "nearest.*", "estimated_call_cost", F.lit(True).alias("is_call")
    )
    return attempts.unionByName(call_costs_df, allowMissingColumns=True)


def attribute_last_touch(
    calls: DataFrame, digital: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per call, attributed to the latest preceding failure to avoid double counting."""
    attributed_df = _join_nearest_failure(calls, digital, ["interaction_type"], rules)
    minutes_since_failure = (
        seconds_between("nearest.interaction_timestamp", "call_timestamp") / 60
    )
    return attributed_df.select(
        *calls.columns,
        (F.col("nearby") > 0).alias("is_digital_leakage"),
        F.col("nearby").alias("failures_in_window"),
        F.col("nearest.interaction_id").alias("failed_interaction_id"),
        F.col("nearest.interaction_type").alias("failed_interaction_type"),
        minutes_since_failure.alias("minutes_since_failure"),
    )


def flag_led_to_call(
    attempts: DataFrame, calls: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per online attempt, with ``led_to_call`` true if the member called within the leakage window."""
    join_spec = calls_after_spec(
        "interaction_id", "interaction_timestamp", rules.leakage_window
    )
    return count_events_in_range(attempts, calls, join_spec).select(
        *attempts.columns, (F.col("nearby") > 0).alias("led_to_call")
    )
