"""Range and as-of joins that match rows to events with the same key without generating row-event pairs.

A naive interval join compares every row of a key with every event of that key. These operators instead split
time into buckets as wide as the window, so that a row's matching events fall in its own bucket or the adjacent
one, and count them with running totals. The cost is linear in the input, and a hot key is spread over as
many tasks as it has buckets. Buckets that are still too large are split into slices.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from journeylens.functions.time import to_micros
from journeylens.operators.slices import find_split_points

# Bucketing already partitions a key's rows by time, so only much larger inputs are checked for skew.
_SKEW_CHECK_MULTIPLIER = 64

# ``_events`` is a weight: 0 for a row, 1 for an event, and the event count for a summary.
_IS_ROW = "_events = 0"

# Aggregate function for each measure in an event summary. All other columns are grouping keys.
_SUMMARY_AGGREGATES = {"_events": F.sum, "_seconds": F.sum, "_event": F.max}


@dataclass(frozen=True, kw_only=True)
class RangeJoinSpec:
    """Range join condition: events match a row if they share its ``key`` and are at most ``within`` away on ``side``.

    Equal timestamps, null keys and null timestamps never match. The ids only distribute work and need not be unique.
    """

    key: str
    row_id: str
    row_time: str
    event_id: str
    event_time: str
    side: Literal["before", "after"]
    within: timedelta

    def position(self, time_col: str) -> Column:
        """Return epoch microseconds, negated if necessary so that matching events always sort before their row."""
        return (
            F.unix_micros(time_col)
            if self.side == "before"
            else -F.unix_micros(time_col)
        )


def count_events_in_range(
    df: DataFrame, events: DataFrame, spec: RangeJoinSpec, alike: str | None = None
) -> DataFrame:
    """Return each row once, with its number of matching events in ``nearby``.

    If ``alike`` names a column on both sides, ``nearby_alike`` counts the events that also match on that column.
    """
    label_cols = [alike] if alike else []
    timeline = _Timeline.of(df, _bucket_events(events, spec, *label_cols), spec)
    counts = {"nearby": timeline.trailing_sum("_events")}
    if alike:
        counts["nearby_alike"] = timeline.trailing_sum("_events", alike)
    return (
        timeline.entries.withColumns(counts)
        .filter(_IS_ROW)
        .select(*df.columns, *counts)
    )


def asof_join(
    df: DataFrame, events: DataFrame, spec: RangeJoinSpec, columns: Sequence[str] = ()
) -> DataFrame:
    """Return each row once, with its number of matching events in ``nearby`` and the closest one in ``nearest``.

    ``nearest`` is a struct of the event's timestamp and ``columns``, or null if no event matches. Ties are broken
    by the greatest values of ``columns``.
    """
    details = F.struct(spec.event_time, *columns).alias("details")
    event = F.struct(spec.position(spec.event_time), details).alias("_event")
    timeline = _Timeline.of(df, _bucket_events(events, spec, event), spec)
    windowed = timeline.entries.withColumns(
        {
            "nearby": timeline.trailing_sum("_events"),
            "_last": F.max("_event").over(timeline.up_to(-1)),
        }
    )
    nearest = F.when(F.col("nearby") > 0, F.col("_last.details"))
    return windowed.filter(_IS_ROW).select(
        *df.columns, "nearby", nearest.alias("nearest")
    )


def count_events_in_range_by(
    df: DataFrame, events: DataFrame, spec: RangeJoinSpec, label_col: str
) -> DataFrame:
    """Return each row once per distinct ``label_col`` value among its matching events.

    ``nearby`` counts that label's events, and ``gap_seconds`` sums their time differences from the row. An
    unmatched row appears once, with a null label and zeros. Only the distinct labels of each key and bucket
    are collected, never the events themselves, and both passes share one shuffle.
    """
    labelled = _bucket_events(events, spec, F.struct(label_col).alias("_label"))
    timeline = _Timeline.of(
        df, labelled.withColumn("_seconds", _seconds_into_bucket(spec)), spec
    )
    bucket_window = timeline.window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    windowed = timeline.entries.withColumns(
        {
            "_any": timeline.trailing_sum("_events") > 0,
            "_labels": F.collect_set("_label").over(bucket_window),
            "_has_rows": F.min("_events").over(bucket_window) == 0,
        }
    )
    labels = F.when(F.isnotnull("_label"), F.array("_label")).when(
        F.col("_any"), F.col("_labels")
    )
    label_totals = (
        windowed.filter("_has_rows")
        .withColumn("_label", F.explode_outer(labels))
        .withColumns(
            {
                "nearby": timeline.trailing_sum("_events", "_label"),
                "_seconds": timeline.trailing_sum("_seconds", "_label"),
            }
        )
    )
    total_gap = F.col("nearby") * _seconds_into_bucket(spec) - F.col("_seconds")
    return label_totals.filter(f"{_IS_ROW} AND (nearby > 0 OR NOT _any)").select(
        *df.columns,
        f"_label.{label_col}",
        "nearby",
        F.coalesce(total_gap, F.lit(0)).alias("gap_seconds"),
    )


def _seconds_into_bucket(spec: RangeJoinSpec) -> Column:
    """Return whole epoch seconds relative to the bucket start, so that summing them does not overflow."""
    micros = F.col("_at") if spec.side == "before" else F.col("_at") + 999_999
    return F.unix_seconds(F.timestamp_micros(micros)) - F.floor(
        F.col("_bucket") / 1_000_000
    )


def _bucket_offset_micros(micros: Column, spec: RangeJoinSpec) -> Column:
    return F.pmod(micros, F.lit(to_micros(spec.within)))


def _bucket_rows(df: DataFrame, spec: RangeJoinSpec) -> DataFrame:
    """Assign rows to time buckets. Rows with a null key or timestamp are bucketed by id hash to avoid skew."""
    micros = spec.position(spec.row_time)
    can_match = F.isnotnull(spec.key) & F.isnotnull(spec.row_time)
    return df.withColumns(
        {
            "_key": F.when(can_match, F.col(spec.key)),
            "_bucket": F.when(
                can_match, micros - _bucket_offset_micros(micros, spec)
            ).otherwise(F.xxhash64(spec.row_id)),
            "_at": micros,
            "_id": F.xxhash64(spec.row_id),
            "_events": F.lit(0),
        }
    )


def _bucket_events(
    events: DataFrame, spec: RangeJoinSpec, *payload: Column | str
) -> DataFrame:
    """Assign each event to its own time bucket and replicate it into the next."""
    micros = spec.position(spec.event_time)
    bucket_start = micros - _bucket_offset_micros(micros, spec)
    return events.filter(F.isnotnull(spec.key) & F.isnotnull(spec.event_time)).select(
        F.col(spec.key).alias("_key"),
        F.explode(F.array(bucket_start, bucket_start + to_micros(spec.within))).alias(
            "_bucket"
        ),
        micros.alias("_at"),
        F.xxhash64(spec.event_id).alias("_id"),
        F.lit(1).alias("_events"),
        *payload,
    )


def _build_cross_slice_summaries(events: DataFrame) -> DataFrame:
    """For each slice of a split bucket, aggregate the events in other slices that match all of its rows.

    Slices are ranges of the time offset within a bucket. An event from the same bucket is in range for every
    later slice, and an event from the previous bucket is in range for every earlier one. Summaries are placed
    one microsecond before the bucket starts, which is in range for all of its rows.
    """
    measures = [
        agg_fn(name).alias(name)
        for name, agg_fn in _SUMMARY_AGGREGATES.items()
        if name in events.columns
    ]
    group_cols = events.drop("_at", "_phase", "_id", *_SUMMARY_AGGREGATES).columns
    in_own_bucket = F.col("_is_own")
    slice_id = F.col("_slice")
    last_slice = F.col("_last_slice")
    later = F.sequence(slice_id + 1, last_slice)
    earlier = F.sequence(F.lit(0), slice_id - 1)
    return (
        events.filter(last_slice > 0)
        .groupBy(*group_cols, (F.col("_at") >= F.col("_bucket")).alias("_is_own"))
        .agg(*measures)
        .withColumn(
            "_slice",
            F.explode(
                F.when(in_own_bucket & (slice_id < last_slice), later).when(
                    ~in_own_bucket & (slice_id > 0), earlier
                )
            ),
        )
        .withColumn("_at", F.col("_bucket") - 1)
    )


@dataclass(frozen=True)
class _Timeline:
    """The union of rows and events (``entries``). Partitioning by ``parts`` co-locates rows with matching events."""

    entries: DataFrame
    parts: Sequence[str]
    width: int

    @classmethod
    def of(cls, df: DataFrame, events: DataFrame, spec: RangeJoinSpec) -> "_Timeline":
        partition_cols = ["_key", "_bucket"]
        offset = _bucket_offset_micros(F.col("_at"), spec)
        entries = (
            _bucket_rows(df, spec)
            .unionByName(events, allowMissingColumns=True)
            .withColumn("_phase", offset)
        )
        if splits := find_split_points(
            entries,
            partition_cols,
            ["_phase", "_events", "_id"],
            "_id",
            _SKEW_CHECK_MULTIPLIER,
        ):
            summaries = _build_cross_slice_summaries(
                splits.assign(events.withColumn("_phase", offset))
            )
            entries = splits.assign(entries).unionByName(
                summaries, allowMissingColumns=True
            )
            partition_cols = [*partition_cols, "_slice"]
        return cls(entries, partition_cols, to_micros(spec.within))

    def window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.parts, *extra_keys).orderBy("_at")

    def up_to(self, offset: int, *extra_keys: str) -> WindowSpec:
        return self.window(*extra_keys).rangeBetween(Window.unboundedPreceding, offset)

    def trailing_sum(self, column: str, *extra_keys: str) -> Column:
        """Sum ``column`` over the events in range.

        This subtracts two running totals because Spark would recompute a sliding frame for every row.
        """
        running_total, expired_total = (
            F.coalesce(F.sum(column).over(self.up_to(offset, *extra_keys)), F.lit(0))
            for offset in (-1, -1 - self.width)
        )
        return running_total - expired_total
