"""Detect skewed groups that are too large for one task, and split them by sort order into evenly sized slices.

Split points come from a sample, as in range partitioning. They only affect load balancing: operators that
work slice by slice return the same rows for any choice of split points.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from journeylens.operators.joins import null_safe_join
from journeylens.sources.frames import input_bytes, materialize

# Smaller inputs skip the skew check, because one task can quickly process even their largest group.
SKEW_CHECK_SETTING = "spark.journeylens.skewCheckBytes"
DEFAULT_SKEW_CHECK_BYTES = 16 * 2**20

# Maximum number of split points across all groups, which bounds everything that is collected or broadcast.
MAX_CUTS = 4096

_SMALL_INPUT_SLICES = 16
_SAMPLES_PER_SLICE = 64
_MIN_SAMPLES_PER_SLICE = 8

# Rows rarely exceed this size on disk, so a sampling rate based on it yields enough rows.
_MAX_ROW_BYTES = 128


@dataclass(frozen=True)
class Cuts:
    """Split points on the ``order`` columns.

    ``points`` has one row per skewed group of ``keys``, each with up to ``most`` split points.
    """

    keys: Sequence[str]
    order: Sequence[str]
    points: DataFrame
    most: int

    @classmethod
    def at(cls, spark: SparkSession, boundaries: pa.Table) -> "Cuts":
        """Create ungrouped split points from the sorted ``boundaries``, whose columns define the sort order."""
        points = pa.array(
            [boundaries.to_pylist()], pa.list_(pa.struct(boundaries.schema))
        )
        return cls(
            [],
            boundaries.column_names,
            spark.createDataFrame(pa.table({"_cuts": points})),
            len(boundaries),
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's ``_slice``, found by binary search, and the ``_last_slice`` of its group."""
        sliced = self._with_points(df).withColumns(
            {"_place": F.struct(*self.order), "_slice": F.lit(0)}
        )
        slice_id = F.col("_slice")
        for bit in reversed(range(self.most.bit_length())):
            reached_boundary = F.get("_cuts", slice_id + (2**bit - 1)) <= F.col(
                "_place"
            )
            sliced = sliced.withColumn(
                "_slice", slice_id + F.when(reached_boundary, 2**bit).otherwise(0)
            )
        # The explode stops Spark from inlining the search into filters and join keys, where the expression
        # would double in size with each step.
        return sliced.drop("_cuts", "_place").withColumn(
            "_slice", F.explode(F.array(slice_id))
        )

    def replicate(self, groups: DataFrame) -> DataFrame:
        """Replicate each row of ``groups`` once per ``_slice`` of its group."""
        slice_ids = F.explode(F.sequence(F.lit(0), "_last_slice"))
        return self._with_points(groups).select(
            *groups.columns, slice_ids.alias("_slice")
        )

    def _with_points(self, df: DataFrame) -> DataFrame:
        if self.keys:
            joined = null_safe_join(df, F.broadcast(self.points), self.keys, "left")
        else:
            joined = df.withColumn("_cuts", self.points.scalar())
        return joined.withColumn(
            "_last_slice", F.coalesce(F.array_size("_cuts"), F.lit(0))
        )


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` if it is large enough for skew handling, which reads it up to three times."""
    return materialize(df, "sliced") if is_large(df) else df


def is_large(df: DataFrame) -> bool:
    """Return whether the input of ``df`` is large enough to justify extra jobs that balance or shrink a shuffle."""
    return input_bytes(df) >= _skew_check_bytes(df.sparkSession)


def _skew_check_bytes(spark: SparkSession) -> int:
    return max(
        1, int(spark.conf.get(SKEW_CHECK_SETTING, str(DEFAULT_SKEW_CHECK_BYTES)))
    )


def sample_by_id(df: DataFrame, row_id: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by a hash of ``row_id``.

    Spark pushes the filter below a deduplication on the same id, so only the sample is shuffled.
    """
    id_hash = F.xxhash64(row_id, F.lit("sample"))
    modulus = max(1, input_bytes(df) // (max_rows * _MAX_ROW_BYTES))
    return (
        df.filter(F.pmod(id_hash, F.lit(modulus)) == 0).orderBy(id_hash).limit(max_rows)
    )


def find_split_points(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    row_id: str,
    threshold_multiplier: int = 1,
) -> Cuts | None:
    """Return split points for groups that exceed half of one core's share of ``df``, or None if there are none.

    This triggers a job unless the input is below ``threshold_multiplier`` times ``spark.journeylens.skewCheckBytes``.
    """
    spark = df.sparkSession
    size_bytes = input_bytes(df)
    threshold = _skew_check_bytes(spark)
    if size_bytes < threshold_multiplier * threshold:
        return None

    num_slices = min(
        2 * spark.sparkContext.defaultParallelism,
        _SMALL_INPUT_SLICES * size_bytes // threshold,
        MAX_CUTS,
    )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    stride = F.greatest(
        F.ceil(F.count("*").over(Window.partitionBy()) / num_slices),
        F.lit(_MIN_SAMPLES_PER_SLICE),
    )
    points = (
        sample_by_id(df, row_id, num_slices * _SAMPLES_PER_SLICE)
        .withColumn("_is_cut", row_number % stride == 0)
        .filter("_is_cut")
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct(*order))).alias("_cuts"))
        .toArrow()
    )
    max_points = pc.max(pc.list_value_length(points["_cuts"])).as_py()
    return (
        Cuts(keys, order, spark.createDataFrame(points), max_points)
        if max_points
        else None
    )
