"""Large inputs are deduplicated and repartitioned with low shuffle volume and unchanged results."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from journeylens.jobs.silver import rebuild_clean_tables
from journeylens.jobs.steps import require_success
from journeylens.operators import bundles, sieves
from journeylens.plans import silver
from journeylens.sources.feeds import CALLS, DIGITAL, read_raw
from journeylens.sources.frames import create_small_df
from journeylens.sources.tables import Warehouse
from tests.comparison import assert_tables_equal
from tests.traffic import measure_shuffle_bytes

pytestmark = pytest.mark.usefixtures("eager_slicing")


def test_clean_table_rebuild_shuffles_less_than_full_repartition(
    spark, medium_dir, tmp_path
):
    warehouse = Warehouse.at(spark, str(tmp_path))
    raw_df = read_raw(spark, medium_dir, DIGITAL)
    warehouse.bronze.table(DIGITAL.raw_table).append(raw_df)
    full_shuffle_bytes = measure_shuffle_bytes(
        spark,
        raw_df.repartition(DIGITAL.key).write.format("noop").mode("overwrite").save,
    )
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: require_success(rebuild_clean_tables(warehouse, feeds=[DIGITAL])),
        )
        < full_shuffle_bytes
    )


def test_batched_repartition_preserves_edge_case_values_and_colocates_keys(
    spark, monkeypatch
):
    monkeypatch.setattr(bundles, "BUFFER_BYTES", 1)
    edge_cases = [
        (
            "a",
            "\x00é😀",
            float("nan"),
            date(1, 1, 1),
            datetime(9999, 12, 31, 1, 2, 3, 4, UTC),
            True,
            -(2**63),
        ),
        (
            "b",
            "",
            -0.0,
            date(1582, 10, 10),
            datetime(1500, 1, 1, tzinfo=UTC),
            False,
            2**63 - 1,
        ),
        (None,) * 7,
    ]
    df = create_small_df(
        spark,
        edge_cases * 50,
        "place string, a string, b double, c date, d timestamp, e boolean, f long",
    )
    repartitioned_df = bundles.repartition_in_batches(
        df, "place", lambda batches_df: batches_df.repartition(4, "place")
    )
    string_columns = [F.col(name).cast("string") for name in df.columns]
    assert repartitioned_df.schema == df.schema
    assert_tables_equal(
        repartitioned_df.select(*string_columns), df.select(*string_columns)
    )
    assert (
        repartitioned_df.select("place", F.spark_partition_id()).distinct().count() == 3
    )


@pytest.mark.parametrize("words", [1, sieves.MAX_WORDS])
def test_deduplication_is_independent_of_filter_saturation(
    spark, messy_dir, monkeypatch, words
):
    monkeypatch.setattr(sieves, "MAX_WORDS", words)
    raw_df = read_raw(spark, messy_dir, CALLS)
    assert_tables_equal(
        silver.current_stored_rows(raw_df, CALLS), silver.current_rows(raw_df, CALLS)
    )
