"""Skew-tolerant running totals, lags and ranks.

A window function processes each group in a single task. ``Ordering`` first splits oversized groups into
slices. The window then runs per slice, and each slice is initialized with the totals and the last row of
the preceding slices. If no group is oversized, it uses a plain window.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from journeylens.operators.joins import null_safe_join
from journeylens.operators.slices import find_split_points


@dataclass(frozen=True)
class Ordering:
    """A window partitioned by ``keys`` and sorted by the ``order`` columns, ascending with nulls first.

    Rows are sampled by ``row_id`` to detect skewed groups. Omit it if all groups are known to be small.
    """

    keys: Sequence[str]
    order: Sequence[str]
    row_id: str | None = None

    def scan(
        self,
        df: DataFrame,
        totals: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
        previous: Sequence[str] = (),
        attributes: DataFrame | None = None,
    ) -> DataFrame:
        """Add running aggregates and lagged values computed over the preceding rows of each group.

        Each entry of ``totals`` adds a column with the sum of its expression over the preceding rows (0 for
        the first row), and each entry of ``maxima`` adds the maximum over those rows. Each name in ``previous``
        adds ``previous_<name>``, the value in the previous row. ``attributes``, with one row per key, is
        inner-joined without reshuffling ``df``.
        """
        scan_cols = _ScanColumns(totals or {}, maxima or {}, previous)
        splits = (
            find_split_points(df, self.keys, self.order, self.row_id)
            if self.row_id
            else None
        )
        sliced, partition_cols = (
            (splits.assign(df), [*self.keys, "_slice"])
            if splits
            else (df, [*self.keys])
        )

        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        window_cols = scan_cols.within(window)
        windowed = sliced.withColumns(
            {**window_cols, "_is_first": F.row_number().over(window) == 1}
        )
        if splits:
            start_exprs = scan_cols.at_slice_start(
                Window.partitionBy(*self.keys).orderBy("_slice"), self.order
            )
            # Safe to broadcast: one row per slice of a split group, at most twice the bounded number of split points.
            per_slice = F.broadcast(
                sliced.filter(F.col("_last_slice") > 0)
                .groupBy(*partition_cols)
                .agg(*start_exprs)
            )
            windowed = null_safe_join(
                windowed, per_slice, partition_cols, "left"
            ).withColumns(scan_cols.carried_over())

        if attributes is None:
            return windowed.select(*df.columns, *window_cols)
        joined = windowed.join(
            splits.replicate(attributes) if splits else attributes, partition_cols
        )
        return joined.select(
            *df.columns, *window_cols, *attributes.drop(*self.keys).columns
        )


@dataclass(frozen=True)
class _ScanColumns:
    """Column expressions for a scan: within a slice, over the preceding slices, and the two combined."""

    totals: Mapping[str, Column]
    maxima: Mapping[str, Column]
    previous: Sequence[str]

    def within(self, row_window: WindowSpec) -> dict[str, Column]:
        preceding = row_window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            **{
                name: F.coalesce(F.sum(value).over(preceding), F.lit(0))
                for name, value in self.totals.items()
            },
            **{
                name: F.max(value).over(preceding)
                for name, value in self.maxima.items()
            },
            **{
                f"previous_{name}": F.lag(name).over(row_window)
                for name in self.previous
            },
        }

    def at_slice_start(
        self, slice_window: WindowSpec, order: Sequence[str]
    ) -> list[Column]:
        preceding = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        last_row = F.max_by(F.struct(*self.previous), F.struct(*order))
        return [
            *[
                F.sum(F.sum(value)).over(preceding).alias(f"_start_{name}")
                for name, value in self.totals.items()
            ],
            *[
                F.max(F.max(value)).over(preceding).alias(f"_start_{name}")
                for name, value in self.maxima.items()
            ],
            F.lag(last_row).over(slice_window).alias("_row_before"),
        ]

    def carried_over(self) -> dict[str, Column]:
        def lag_across_slices(name: str) -> Column:
            return F.when(F.col("_is_first"), F.col(f"_row_before.{name}")).otherwise(
                F.col(f"previous_{name}")
            )

        return {
            **{
                name: F.col(name) + F.coalesce(f"_start_{name}", F.lit(0))
                for name in self.totals
            },
            **{name: F.greatest(name, f"_start_{name}") for name in self.maxima},
            **{f"previous_{name}": lag_across_slices(name) for name in self.previous},
        }


def rank_descending(
    df: DataFrame, value: Column, tiebreakers: Sequence[str], rank_col: str
) -> DataFrame:
    """Rank all rows from 1 by ``value`` descending (NaN first, null last), then by ``tiebreakers`` ascending.

    ``df`` is read more than once, so it should be materialized.
    """
    sort_keys = {
        "_is_null": value.isNull(),
        "_is_number": ~F.isnan(value),
        "_negated": -value,
    }
    keyed = df.withColumns({**sort_keys, "_id": F.xxhash64(*tiebreakers)})
    ranked = Ordering([], [*sort_keys, *tiebreakers], "_id").scan(
        keyed, totals={rank_col: F.lit(1)}
    )
    return ranked.select(*df.columns, (F.col(rank_col) + 1).cast("int").alias(rank_col))
