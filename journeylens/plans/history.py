"""SCD Type 2 member history, point-in-time lookups and change detection between mart builds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from journeylens.functions.numbers import round_stable
from journeylens.operators.joins import look_up
from journeylens.operators.versions import (
    latest_per_key,
    build_scd2_history,
    diff_by_key,
)
from journeylens.plans.marts import LEAKAGE_KEYS
from journeylens.plans.silver import version_order
from journeylens.sources.feeds import LOADED_AT, MEMBERS

TRACKED_ATTRIBUTES = ("plan_type", "segment", "state", "zip_code")


def member_history(raw_members: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each member's plan, segment and address, versioned by load time."""
    valid_members = raw_members.filter(F.col("member_id").isNotNull())
    latest_per_load = latest_per_key(
        valid_members,
        ["member_id", LOADED_AT],
        version_order(MEMBERS, through="zip_code"),
    )
    return build_scd2_history(
        latest_per_load, "member_id", LOADED_AT, TRACKED_ATTRIBUTES
    )


def calls_with_member_history(calls: DataFrame, history: DataFrame) -> DataFrame:
    """Join each call to the member's plan and segment as of the call time, and flag whether they have since changed."""
    coverage = F.struct("plan_type", "segment")
    current_coverage = F.max(F.when(F.col("is_current"), coverage)).over(
        Window.partitionBy("member_id")
    )
    versions = history.withColumn("changed_since", coverage != current_coverage)
    called_at = F.col("call_timestamp")
    is_valid_at_call = (F.col("valid_from") <= called_at) & (
        F.col("is_current") | (called_at < F.col("valid_to"))
    )
    dated_calls = calls.select("call_id", "member_id", "call_timestamp")
    return look_up(dated_calls, versions, "member_id", where=is_valid_at_call).select(
        *dated_calls.columns, "version_no", "plan_type", "segment", "changed_since"
    )


def leakage_mart_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between two builds of the leakage mart."""
    count_cols = (
        "leakage_count",
        "unique_members",
        "negative_sentiment_count",
        "resolved_count",
    )
    compare_exprs = {
        **{name: F.col(name) for name in count_cols},
        "total_cost": round_stable("total_cost"),
    }
    return diff_by_key(old, new, LEAKAGE_KEYS, compare_exprs)
