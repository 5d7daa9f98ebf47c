"""Size output files and cluster their rows for data skipping."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from journeylens.functions.text import quoted
from journeylens.operators.bundles import repartition_in_batches
from journeylens.operators.copies import COPIES
from journeylens.operators.slices import MAX_CUTS, Cuts, sample_by_id

TARGET_FILE_BYTES = 128 * 2**20

# Sorting takes about twenty times the on-disk size, so a task that sorts more on-disk bytes than this would spill.
SORTED_FILE_BYTES = 16 * 2**20

# Rows whose ``copies`` count exceeds this threshold are written to separate files.
MANY_COPIES = 16

_MIN_FILE_BYTES = 4 * 2**20
_SAMPLES_PER_CELL = 64
_MIN_SAMPLES = 2048


def estimate_file_count(spark: SparkSession, size: int) -> int:
    """Return the number of files to write for ``size`` bytes.

    Files are as large as a task can sort, or smaller if cores would otherwise be idle.
    """
    parallel_files = min(
        spark.sparkContext.defaultParallelism, math.ceil(size / _MIN_FILE_BYTES)
    )
    return max(1, parallel_files, math.ceil(size / SORTED_FILE_BYTES))


def row_hash(df: DataFrame) -> Column:
    """Hash all columns into a final range-partitioning key, so that a hot value can span several files."""
    return F.expr(f"xxhash64({', '.join(map(quoted, df.columns))})")


def cluster(
    df: DataFrame,
    fine_col: str,
    coarse_col: str,
    row_id: str,
    num_files: int,
    sample_source: DataFrame,
    keep_id: bool = True,
) -> DataFrame:
    """Cluster ``df`` on two columns into ``num_files`` or somewhat more evenly sized partitions.

    ``coarse_col`` is split into about sqrt(num_files) stripes, and each stripe into ranges of ``fine_col``, so a
    lookup on either column reads about one in sqrt(num_files) files. A hot value spans several grid cells. Range
    partitioning would recompute ``df`` to sample it, so the split points are instead sampled from
    ``sample_source``, a cheaper DataFrame with the same three columns.

    Rows with many ``copies`` are spread over extra partitions, to be expanded there after the shuffle.
    If ``keep_id`` is false, ``row_id`` is only used to assign partitions and is dropped before the shuffle.
    """
    id_hash = F.xxhash64(row_id)
    files_per_cell = math.ceil(num_files / MAX_CUTS)
    num_cells = math.ceil(num_files / files_per_cell)
    num_stripes = math.isqrt(num_cells)
    num_ranges = math.ceil(num_cells / num_stripes)

    grid_df = df.withColumns({"_lot": id_hash, "_slice": F.lit(0)})
    if num_cells > 1:
        sample = sample_by_id(
            sample_source, row_id, max(_MIN_SAMPLES, num_cells * _SAMPLES_PER_CELL)
        )
        grid_df = _with_grid_cell(
            grid_df,
            sample.select(fine_col, coarse_col, id_hash.alias("_lot")).toArrow(),
            num_stripes,
            num_ranges,
        )

    num_partitions = num_stripes * num_ranges * files_per_cell
    partition_id = F.col("_slice") * files_per_cell + F.pmod(
        id_hash, F.lit(files_per_cell)
    )
    if COPIES in df.columns:
        num_extra = max(num_files, df.sparkSession.sparkContext.defaultParallelism)
        partition_id = F.when(
            F.col(COPIES) > MANY_COPIES,
            num_partitions + F.pmod(id_hash, F.lit(num_extra)),
        ).otherwise(partition_id)
        num_partitions += num_extra
    output_cols = df.columns if keep_id else df.drop(row_id).columns
    assigned_df = grid_df.select(*output_cols, partition_id.cast("int").alias("_file"))
    partitioned_df = repartition_in_batches(
        assigned_df,
        "_file",
        lambda batches: batches.repartitionById(num_partitions, "_file"),
    )
    return partitioned_df.drop("_file").sortWithinPartitions(fine_col, coarse_col)


def _with_grid_cell(
    df: DataFrame, sample: pa.Table, num_stripes: int, num_ranges: int
) -> DataFrame:
    """Set ``_slice`` to each row's cell index in a grid that divides ``sample`` evenly."""
    if sample.num_rows < num_stripes * num_ranges:
        return df
    spark, (fine_col, coarse_col, hash_col) = df.sparkSession, sample.column_names
    stripes = _split_evenly(sample, [coarse_col, hash_col], num_stripes)
    stripe_starts = pa.concat_tables(
        stripe.select([coarse_col, hash_col])[:1] for stripe in stripes
    )
    cell_starts = pa.concat_tables(
        cell[:1].add_column(0, "_stripe", pa.array([stripe_id], pa.int32()))
        for stripe_id, stripe in enumerate(stripes)
        for cell in _split_evenly(stripe, [fine_col, coarse_col, hash_col], num_ranges)
    )
    striped_df = (
        Cuts.at(spark, stripe_starts[1:])
        .assign(df)
        .withColumnRenamed("_slice", "_stripe")
    )
    return Cuts.at(spark, cell_starts[1:]).assign(striped_df)


def _split_evenly(
    sample: pa.Table, order: Sequence[str], num_parts: int
) -> list[pa.Table]:
    ordered = sample.sort_by(
        [(column, "ascending") for column in order], null_placement="at_start"
    )
    return [
        ordered[len(ordered) * i // num_parts : len(ordered) * (i + 1) // num_parts]
        for i in range(num_parts)
    ]
