"""Find the online flows that members abandon shortly before calling."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeylens.functions.numbers import round_one_decimal
from journeylens.operators.copies import COPIES, collapse_copies
from journeylens.operators.intervals import RangeJoinSpec, count_events_in_range_by
from journeylens.rules import Period

_PATTERN_KEYS = ("abandoned_journey", "call_topic")


def calls_after_abandonment(
    events: DataFrame, period: Period, within: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Return each call in ``period`` once per journey abandoned shortly before it.

    ``events`` is an event log or timeline. ``pairs`` is the number of abandonment-call pairs that the row
    represents, weighted by ``copies``, and ``gap_minutes`` is the sum of their time gaps. The recorded outcome
    must match ``abandoned`` exactly.
    """
    recent = events.filter(period.covers_instant("event_timestamp"))
    calls = recent.filter(F.col("event_type") == "call").withColumnRenamed(
        "event_subtype", "call_topic"
    )
    call_keys = ("member_id", "event_timestamp", "call_topic")
    # A stored timeline has one row per copy of a call. Count them map-side so only one row is shuffled and sorted.
    calls = (
        calls.select(*call_keys, COPIES)
        if COPIES in calls.columns
        else collapse_copies(calls.select(*call_keys))
    )
    abandoned = recent.filter(
        (F.col("event_type") == "digital") & (F.col("event_outcome") == "abandoned")
    )
    journeys = abandoned.withColumnRenamed("event_subtype", "abandoned_journey")
    spec = RangeJoinSpec(
        key="member_id",
        row_id="event_timestamp",
        row_time="event_timestamp",
        event_id="event_timestamp",
        event_time="event_timestamp",
        side="before",
        within=within,
    )
    return (
        count_events_in_range_by(calls, journeys, spec, "abandoned_journey")
        .filter(F.col("nearby") > 0)
        .select(
            "member_id",
            *_PATTERN_KEYS,
            (F.col("nearby") * F.col(COPIES)).alias("pairs"),
            (F.col("gap_seconds") / 60 * F.col(COPIES)).alias("gap_minutes"),
        )
    )


def _frequent_patterns(calls: DataFrame, min_count: int, top_n: int) -> DataFrame:
    return (
        calls.groupBy(*_PATTERN_KEYS)
        .agg(
            F.sum("pairs").alias("occurrence_count"),
            (F.sum("gap_minutes") / F.sum("pairs")).alias("avg_minutes"),
            F.count_distinct("member_id").alias("unique_members"),
        )
        .filter(F.col("occurrence_count") >= min_count)
        .orderBy(F.desc("occurrence_count"), *_PATTERN_KEYS)
        .limit(top_n)
    )


def abandon_then_call(
    calls: DataFrame, min_count: int = 10, top_n: int = 15
) -> DataFrame:
    """Report the most frequent journey and call topic pairs in the output of ``calls_after_abandonment``."""
    return _frequent_patterns(calls, min_count, top_n).select(
        *_PATTERN_KEYS,
        "occurrence_count",
        round_one_decimal("avg_minutes").alias("avg_time_to_call_minutes"),
        "unique_members",
    )


def abandonment_hotspots(
    calls: DataFrame, min_count: int = 10, top_n: int = 10
) -> DataFrame:
    """Return the most frequent patterns in the output of ``calls_after_abandonment``, as a list of flows to fix."""
    return _frequent_patterns(calls, min_count, top_n).drop("unique_members")
