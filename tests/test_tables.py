"""Tests for stored tables: atomic writes, upserts, compaction and file layout."""

from collections import Counter, defaultdict
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from journeylens.jobs.maintenance import compact
from journeylens.operators import layout
from journeylens.operators.copies import flatten_copies
from journeylens.operators.versions import latest_per_key
from journeylens.queries import upkeep
from journeylens.queries.plain_sql import build_sql
from journeylens.sources import tables as stored_tables
from journeylens.sources.feeds import CLAIMS
from journeylens.sources.files import get_shared_dir, temporary_folder
from journeylens.sources.frames import materialize, create_small_df, materialize_at
from journeylens.sources.keyed import KeyedTable
from journeylens.sources.tables import Layer, Table
from tests.builders import (
    DAY,
    BASE_TIME,
    make_call,
    make_delivery,
    make_raw_row,
    member,
    values,
)
from tests.comparison import assert_tables_equal, query_duckdb


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "table"))


def file_sizes(table: Table) -> list[int]:
    return [
        Path(urlparse(file).path).stat().st_size for file in table.read().inputFiles()
    ]


def test_failed_write_preserves_previous_version(spark, table):
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(spark.range(100).filter(F.assert_true(F.col("id") < 90).isNull()))
    assert sorted(values(Table(spark, table.path).read())) == [0, 1, 2]


def test_table_can_be_overwritten_from_itself_with_new_schema(spark, table):
    table.replace(spark.range(3))
    old_folders = table.folders()
    snapshot_df = table.read()
    table.replace(table.read().agg(F.sum("id").cast("string").alias("total")))
    assert values(table.read(), "total") == ["3"]
    assert snapshot_df.count() == 3
    assert table.unused_folders() == old_folders


def test_append_creates_table_and_rejects_mismatched_columns(spark, table):
    for _ in range(3):
        table.append(spark.range(2))
    with pytest.raises(ValueError, match="columns"):
        table.append(spark.range(2).toDF("other"))
    assert (Table(spark, table.path).version, table.read().count()) == (3, 6)


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1), "test").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_temporary_folder_is_deleted_on_exit(spark):
    with temporary_folder(spark, "test") as folder:
        assert materialize_at(spark.range(3), f"{folder}/rows").count() == 3
    assert not Path(folder).exists() and Path(folder).parent.exists()


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def make_keyed_table(table: Table) -> KeyedTable:
    deduplicate = partial(latest_per_key, keys=["key"], order=["version"])
    return KeyedTable(table, ["key"], deduplicate, F.expr("string(version div 10)"))


def test_out_of_order_and_replayed_upserts_keep_only_latest_row_per_key(spark, table):
    batches = [
        [("a", 50), ("b", 1), (None, 1)],
        [("a", 2), (None, 30), ("c", 1), ("c", 2)],
        [("b", 90), ("c", 1)],
    ]
    latest_versions = {}
    for batch in [[], *batches, batches[1], []]:
        make_keyed_table(table).upsert(
            create_small_df(spark, batch, "key string, version int")
        )
        for key, version in batch:
            latest_versions[key] = max(version, latest_versions.get(key, 0))
        assert Counter(values(table.read())) == Counter(latest_versions.items())


def test_upsert_rewrites_only_affected_partitions(spark, table):
    keyed_table = make_keyed_table(table)
    schema = "key string, version int"
    keyed_table.upsert(
        create_small_df(spark, [("moves", 1), ("stays", 15), ("neighbour", 21)], schema)
    )
    files_before = {
        partition: table.read_partitions([partition]).inputFiles()
        for partition in "012"
    }
    replaced_df, upserted_df = keyed_table.upsert(
        create_small_df(spark, [("moves", 22)], schema)
    )
    files_after = {
        partition: table.read_partitions([partition]).inputFiles()
        for partition in "012"
    }
    assert (files_after["0"], files_after["1"]) == (
        [],
        files_before["1"],
    ) and files_after["2"] != files_before["2"]
    assert (values(replaced_df), values(upserted_df)) == (
        [("moves", 1)],
        [("moves", 22)],
    )


def test_claims_upsert_reports_merge_actions_and_is_idempotent(spark, tables, tmp_path):
    claims = [
        make_raw_row(claim_id=claim_id, member_id="M1", status="Pending")
        for claim_id in ("C1", "C2", "C3", None)
    ]
    lines = [
        *make_delivery(
            CLAIMS,
            [
                "C1,M1,,,,Approved,,",
                "C2,M1,,,,Pending,,",
                "C4,M1,,,,Denied,,",
                ",M1,,,,Denied,,",
            ],
        ),
        *make_delivery(CLAIMS, ["C3,M1,,,,Stale,,"], at=BASE_TIME - DAY),
    ]
    data_dir = tables(claims=claims, feed_lines=lines)
    merged_df = upkeep.claims_upsert(spark, data_dir, str(tmp_path))
    assert values(merged_df.orderBy("claim_id"), "status", "merge_action") == [
        ("Approved", "updated"),
        ("Pending", "unchanged"),
        ("Pending", "unchanged"),
        ("Denied", "inserted"),
    ]
    replayed_df = upkeep.claims_upsert(spark, data_dir, str(tmp_path))
    assert_tables_equal(
        replayed_df, merged_df.withColumn("merge_action", F.lit("unchanged"))
    )


def test_compaction_preserves_rows_and_bounds_file_sizes_with_skewed_loads(
    spark, table
):
    for load_id, num_rows in enumerate([40_000, *[2_000] * 4]):
        table.append(
            spark.range(num_rows, numPartitions=8).selectExpr(
                f"{load_id} AS load", "xxhash64(id) AS noise"
            )
        )
    original_df = table.read()
    original_bytes = sum(file_sizes(table))
    target_bytes = 100_000
    compact(table, ["load"], target_bytes)
    assert len(file_sizes(table)) <= 1 + 2 * original_bytes / target_bytes
    assert max(file_sizes(table)) <= 2 * target_bytes
    assert_tables_equal(table.read(), original_df)

    version = table.version
    compact(table, ["load"], target_bytes)
    assert table.version == version


def test_compaction_merges_small_files_without_rewriting_large_file(spark, table):
    for num_rows in (50_000, 10, 10, 10):
        table.append(spark.range(num_rows, numPartitions=1))
    large_folder = table.folders()[0]
    compact(table, ["id"])
    assert (table.folders()[0], len(file_sizes(table)), table.read().count()) == (
        large_folder,
        2,
        50_030,
    )


def test_nightly_load_lists_only_new_folders_and_publishes_single_scan_view(
    spark, tmp_path, monkeypatch
):
    layer = Layer(spark, str(tmp_path / "a,b"), "listed")
    listed_paths = []
    original_measure = stored_tables.measure_folder
    for num_rows in (50_000, 5000, 10):
        layer.table("loads").append(spark.range(num_rows, numPartitions=1))
    old_folders = layer.table("loads").folders()

    monkeypatch.setattr(
        stored_tables,
        "measure_folder",
        lambda _, path: listed_paths.append(path) or original_measure(spark, path),
    )
    table = layer.table("loads")
    table.append(spark.range(10, numPartitions=1))
    compact(table, ["id"])
    assert len(listed_paths) == 2 and not set(listed_paths) & set(old_folders)

    layer.publish("loads")
    view_df = spark.table("listed.loads")
    assert (len(table.folders()), view_df.count()) == (3, 55_020)
    assert view_df._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1


def test_clustered_files_are_balanced_and_allow_data_skipping_by_member_and_date(
    spark, medium_dir
):
    clustered_df = upkeep.cluster_interactions(spark, medium_dir)
    rows_per_file = Counter(values(clustered_df, "file_no"))
    assert len(rows_per_file) >= 16
    assert max(rows_per_file.values()) <= 2 * rows_per_file.total() / len(rows_per_file)

    for column in ("member_id", "interaction_date"):
        values_by_file = defaultdict(set)
        for file_no, value in values(
            clustered_df.dropna(subset=column), "file_no", column
        ):
            values_by_file[file_no].add(value)
        file_ranges, distinct_values = [
            (min(vals), max(vals)) for vals in values_by_file.values()
        ], set().union(*values_by_file.values())
        files_scanned = sum(
            low <= value <= high
            for value in distinct_values
            for low, high in file_ranges
        )
        assert files_scanned / len(distinct_values) <= 0.5 * len(rows_per_file)


def test_clustering_preserves_messy_rows_and_null_keys(spark, messy_dir, tmp_path):
    upkeep.cluster_interactions(spark, messy_dir, str(tmp_path))
    clustered_df = Table(spark, str(tmp_path / "digital_interactions_clean")).read()
    assert_tables_equal(
        clustered_df, query_duckdb(messy_dir, build_sql("silver_digital_interactions"))
    )


@pytest.mark.parametrize(("files", "max_cuts"), [(2, 4096), (7, 4096), (30, 9)])
def test_clustering_balances_partitions_with_skewed_member_and_day(
    spark, monkeypatch, files, max_cuts
):
    monkeypatch.setattr(layout, "MAX_CUTS", max_cuts)
    df = spark.range(30_000).selectExpr(
        "id", "if(id % 2 = 0, 7, id % 999) AS member", "id % 2 * id % 101 AS day"
    )
    partition_sizes = Counter(
        values(
            layout.cluster(df, "member", "day", "id", files, df).select(
                F.spark_partition_id()
            )
        )
    )
    assert (
        len(partition_sizes) >= files
        and max(partition_sizes.values()) < 1.5 * partition_sizes.total() / files
    )


def test_clustering_distributes_copy_expansion_across_tasks(spark):
    df = spark.range(1000).selectExpr(
        "id", "id div 200 AS member", "1 AS day", "if(id < 200, 500L, 1L) AS copies"
    )
    expanded_df = flatten_copies(layout.cluster(df, "member", "day", "id", 1, df))
    partition_sizes = Counter(values(expanded_df.select(F.spark_partition_id())))
    assert (
        partition_sizes.total() == 100_800
        and max(partition_sizes.values()) < partition_sizes.total() / 4
    )


def test_calls_are_partitioned_by_date_and_plan_and_overwritten_on_rerun(
    spark, tables, tmp_path
):
    data_dir = tables(
        members=[member()],
        call_center=[
            make_call(),
            make_call(),
            make_call(member_id="M2", call_date=None),
        ],
    )
    for _ in range(2):
        totals_df = upkeep.write_partitioned_calls(
            spark, data_dir, output_dir=str(tmp_path)
        )
        assert set(values(totals_df, "call_date", "plan_type", "row_count")) == {
            (BASE_TIME.date(), "HMO", 2),
            (None, None, 1),
        }
    assert any(Path(tmp_path).glob("*/*/call_date=2024-12-10/plan_type=HMO/*.parquet"))
