"""Equi-joins that handle skewed and null join keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 250_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows.

    This runs a count and ignores row width, so ``df`` should be materialized and have narrow rows.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def look_up(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join facts to a dimension on ``key`` and ``where``, in a form that allows Spark's skew join optimization.

    Adaptive query execution splits a skewed join only if both inputs come directly from a shuffle. A dimension
    that was just deduplicated is already partitioned on the key, so it would skip that shuffle and leave all
    facts of a hot key in one task. Also joining on the key's hash forces the shuffle. There is no broadcast
    hint because the dimension grows with the data; Spark broadcasts it only while its measured size is small.
    """
    keys_match = (F.xxhash64(key) == F.xxhash64("_found")) & (
        F.col(key) == F.col("_found")
    )
    condition = keys_match if where is None else keys_match & where
    return facts.join(dimension.withColumnRenamed(key, "_found"), condition, how).drop(
        "_found"
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_other_{key}" for key in keys}
    condition = reduce(
        and_,
        [F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()],
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )
