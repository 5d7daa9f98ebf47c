"""Table maintenance: compaction and repartitioning that change the file layout but not the data."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeylens.jobs.steps import run_concurrently
from journeylens.operators.layout import TARGET_FILE_BYTES, row_hash
from journeylens.session import temporary_settings
from journeylens.sources.files import FolderSize
from journeylens.sources.tables import Table


def compact(
    table: Table, order: Sequence[str], target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Rewrite a table's small and oversized files into files of about ``target_bytes``.

    Only folders that need compaction are rewritten, so the cost of a nightly run scales with the recent loads.
    Files that are adjacent in ``order`` are merged, which preserves compression and data skipping. Tasks do not
    sort or buffer rows, and a file is shuffled only if it must be split into ranges of ``order``. The old files
    stay readable throughout.
    """
    partitions = _select_partitions_to_compact(table.folder_sizes(), target_bytes)
    if not partitions:
        return
    spark, df = table.spark, table.read(partitions)

    def rewrite_group(files: Mapping[str, int]) -> tuple[str, FolderSize]:
        group_df = df.filter(F.col("_metadata.file_path").isin(*files))
        size_ratio = sum(files.values()) / target_bytes
        if size_ratio < 1.5:
            return table.stage(group_df.coalesce(1))
        return table.stage(
            group_df.repartitionByRange(math.ceil(size_ratio), *order, row_hash(df))
        )

    file_groups = _group_adjacent_files(df, order, target_bytes) or [{}]
    staged = run_concurrently(
        spark, rewrite_group, file_groups, at_once=spark.sparkContext.defaultParallelism
    )
    table.append_staged(df.schema, staged, instead_of=partitions)


def _group_adjacent_files(
    df: DataFrame, order: Sequence[str], target_bytes: int
) -> list[dict[str, int]]:
    """Bin the files of ``df``, sorted by ``order``, into even ``{path: size}`` groups of about ``target_bytes``."""
    by_file = df.groupBy("_metadata.file_path", "_metadata.file_size")
    min_values = by_file.agg(*[F.min(name).alias(name) for name in order])
    files = (
        min_values.orderBy(*order, "file_path")
        .select("file_path", "file_size")
        .collect()
    )
    total_bytes = sum(size for _, size in files)
    offset = 0
    groups = defaultdict(dict)
    for path, size in files:
        groups[
            (offset + size // 2) * math.ceil(total_bytes / target_bytes) // total_bytes
        ][path] = size
        offset += size
    return list(groups.values())


def _select_partitions_to_compact(
    sizes: Mapping[str, FolderSize], target_bytes: int
) -> list[str]:
    """Return the folders with an oversized file or an average file size below half the target.

    A single-file folder larger than all other small folders combined is skipped until they reach its size. This
    avoids rewriting it after every small load (write amplification).
    """
    oversized = [
        folder for folder, size in sizes.items() if size.largest > 2 * target_bytes
    ]
    undersized = {
        folder: size.total
        for folder, size in sizes.items()
        if 2 * size.total < size.files * target_bytes and folder not in oversized
    }
    for folder in sorted(undersized, key=undersized.get, reverse=True):
        if sizes[folder].files == 1 and 2 * undersized[folder] > sum(
            undersized.values()
        ):
            del undersized[folder]
    return [*oversized, *undersized]


def write_partitioned(
    df: DataFrame, table: Table, partition_cols: Sequence[str]
) -> None:
    """Overwrite ``table`` with ``df``, partitioned by ``partition_cols``.

    The rebalance hint writes a small partition as one file and splits a large one across tasks. File creation
    overhead can dominate the write, so even a small table is spread over all cores.
    """
    with temporary_settings(
        df.sparkSession,
        {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"},
    ):
        table.replace(
            df.hint("rebalance", *partition_cols), partition_by=partition_cols
        )
