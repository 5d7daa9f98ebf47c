"""Derive each member's journey status after their latest failed digital interaction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeylens.plans.silver import with_outcome
from journeylens.sources.frames import union_all


def journey_signals(
    interactions: DataFrame, calls: DataFrame, fills: DataFrame
) -> DataFrame:
    """Map each raw row with a member ID and event time to a partial status. Accepts batch or streaming input."""
    is_failure = F.col("is_failure")
    event_time = F.col("interaction_timestamp")
    signals = (
        with_outcome(interactions)
        .filter(event_time.isNotNull())
        .select(
            "member_id",
            F.when(is_failure, event_time).alias("last_failure_at"),
            F.when(is_failure, F.col("interaction_type")).alias("last_failed_journey"),
            F.when(F.col("outcome_clean") == "success", event_time).alias(
                "last_success_at"
            ),
        ),
        calls.dropna(subset="call_timestamp").select(
            "member_id", F.col("call_timestamp").alias("last_call_at")
        ),
        fills.dropna(subset="fill_date").select(
            "member_id",
            F.when(F.col("denied_flag"), F.col("fill_date")).alias("last_denied_fill"),
        ),
    )
    return union_all(signals, fill_missing=True).dropna(subset="member_id")


def journey_status(signals: DataFrame) -> DataFrame:
    """Aggregate signals into one status row per member.

    The status is ``ok`` if there is no failure, and otherwise ``called``, ``recovered`` or ``stuck`` based on activity
    since the latest one. Every aggregate is a maximum, so earlier results can be merged with new signals in any order.
    """
    last_failure = F.max(F.struct("last_failure_at", "last_failed_journey"))
    latest_signals = signals.groupBy("member_id").agg(
        last_failure["last_failure_at"].alias("last_failure_at"),
        last_failure["last_failed_journey"].alias("last_failed_journey"),
        *[
            F.max(name).alias(name)
            for name in ("last_success_at", "last_call_at", "last_denied_fill")
        ],
    )
    failed_at = F.col("last_failure_at")
    return latest_signals.withColumn(
        "journey_status",
        F.when(failed_at.isNull(), "ok")
        .when(F.col("last_call_at") > failed_at, "called")
        .when(F.col("last_success_at") > failed_at, "recovered")
        .otherwise("stuck"),
    )
