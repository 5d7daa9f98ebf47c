"""Tests that clustering a large table avoids spills and a row-level shuffle."""

import pytest

from journeylens.operators.layout import cluster, estimate_file_count
from journeylens.sources.feeds import CALLS, read_raw
from journeylens.sources.frames import materialize
from tests.traffic import measure_shuffle_bytes


def test_file_count_limits_each_sort_task_to_16_mb_of_stored_data(spark):
    assert [
        estimate_file_count(spark, gigabytes * 2**30) for gigabytes in (1, 100)
    ] == [64, 6400]


@pytest.mark.usefixtures("eager_slicing")
def test_clustering_shuffles_under_half_the_bytes_of_repartition(spark, medium_dir):
    calls_df = read_raw(spark, medium_dir, CALLS)
    clustered_df = cluster(calls_df, "member_id", "call_date", CALLS.key, 4, calls_df)
    baseline_bytes = measure_shuffle_bytes(
        spark, lambda: materialize(calls_df.repartition(4, "member_id"), "test")
    )
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: materialize(clustered_df, "test"))
        < baseline_bytes / 2
    )
