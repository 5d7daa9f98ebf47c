"""A table with one current row per key, upserted by rewriting only the partitions that a batch affects."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journeylens.operators.joins import broadcast_if_small, null_safe_join
from journeylens.operators.versions import resolve_duplicate_keys
from journeylens.sources.files import create_scratch_dir
from journeylens.sources.frames import materialize_at
from journeylens.sources.tables import Table

UNDATED = "undated"
HASH_PARTITIONS = 16


def week_partition(date_column: Column | str) -> Column:
    """Return a weekly partition expression: the Monday of the row's week, or ``UNDATED`` for a null date."""
    return F.coalesce(
        F.date_sub(date_column, F.weekday(date_column)).cast("string"), F.lit(UNDATED)
    )


def hash_partition(key: str) -> Column:
    """Return a hash partition expression on ``key``, for rows with no date to partition by."""
    return F.pmod(F.xxhash64(key), F.lit(HASH_PARTITIONS)).cast("string")


def collect_partitions(df: DataFrame, partition_expr: Column) -> set[str]:
    """Collect the distinct partition values of ``df``. The result is bounded by the date range or hash bucket count."""
    return {name for (name,) in df.select(partition_expr).distinct().collect()}


@dataclass(frozen=True)
class KeyedTable:
    """A table partitioned by ``partition`` and deduplicated by ``resolve`` to one row per key, such as the latest.

    ``resolve`` must be insensitive to row order and duplicates, which makes replaying a batch idempotent.
    Set ``picks`` if it selects one of a key's rows unmodified, so that keys with a single row skip its shuffle.
    """

    table: Table
    keys: Sequence[str]
    resolve: Callable[[DataFrame], DataFrame]
    partition: Column
    picks: bool = False

    def upsert(
        self, batch_df: DataFrame, scratch_dir: str | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Upsert a materialized batch, creating the table if needed. Return the rows for its keys before and after.

        A single scan of the key and partition columns locates those keys. Only their partitions and the batch's
        own are fully read and rewritten. The returned DataFrames are valid as long as ``scratch_dir`` exists.
        """
        scratch_dir = scratch_dir or create_scratch_dir(self.table.spark, "upsert")
        if not self.table.exists():
            self.table.replace_partitions(
                self._resolved(batch_df, scratch_dir), self.partition
            )
            created_df = self.table.read()
            return created_df.limit(0), created_df

        key_partitions_df = self.table.read().select(
            *self.keys, self.partition.alias("_place")
        )
        matched_df = null_safe_join(
            key_partitions_df,
            batch_df.select(*self.keys).distinct(),
            self.keys,
            "left_semi",
        )
        matched_df = materialize_at(matched_df, f"{scratch_dir}/known")
        affected_partitions = collect_partitions(
            matched_df.select("_place").union(batch_df.select(self.partition)),
            F.col("_place"),
        )
        target_df = self.table.read_partitions(affected_partitions)
        keys_df = broadcast_if_small(matched_df.select(*self.keys))
        before_df, unchanged_df = (
            null_safe_join(target_df, keys_df, self.keys, how)
            for how in ("left_semi", "left_anti")
        )
        before_df = materialize_at(before_df, f"{scratch_dir}/before")
        after_df = self._resolved(
            before_df.unionByName(batch_df, allowMissingColumns=True), scratch_dir
        )
        after_df = materialize_at(after_df, f"{scratch_dir}/after")
        if affected_partitions:
            self.table.replace_partitions(
                after_df, self.partition, affected_partitions, staying=unchanged_df
            )
        return before_df, after_df

    def _resolved(self, df: DataFrame, scratch_dir: str) -> DataFrame:
        if self.picks:
            return resolve_duplicate_keys(
                df, self.keys, self.resolve, f"{scratch_dir}/repeated"
            )
        return self.resolve(df)
