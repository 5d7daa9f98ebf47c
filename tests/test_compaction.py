"""Tests for compaction, which streams rows between files so that tasks do not buffer them in memory."""

from pyspark.sql import functions as F

from journeylens.jobs.maintenance import compact, write_partitioned
from journeylens.sources.tables import Table
from tests.builders import values
from tests.comparison import assert_tables_equal
from tests.traffic import measure_shuffle_bytes


def test_merges_small_files_in_load_order_without_shuffling_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path / "100% odd name"))
    df = spark.range(60_000).selectExpr(
        "xxhash64(id) AS noise", "timestamp_seconds(id % 12 * 86400) AS load"
    )
    write_partitioned(df, table, ["load"])
    (size,) = table.folder_sizes().values()
    assert (
        measure_shuffle_bytes(
            spark, lambda: compact(table, ["load"], size.total // 3 + 1)
        )
        < size.total / 10
    )
    assert_tables_equal(table.read(), df)

    file_ranges = values(
        table.read().groupBy("_metadata.file_path").agg(F.min("load"), F.max("load"))
    )
    assert [(max_load - min_load).days for _, min_load, max_load in file_ranges] == [
        3,
        3,
        3,
    ]


def test_splits_oversized_file_within_single_load(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    df = spark.range(50_000).selectExpr("1 AS load", "xxhash64(id) AS noise")
    table.append(df.coalesce(1))
    compact(table, ["load"], 100_000)
    assert max(size.largest for size in table.folder_sizes().values()) <= 200_000
    assert_tables_equal(table.read(), df)
