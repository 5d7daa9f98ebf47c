"""Check that the dashboard marts do not shuffle unnecessary data. All data is synthetic."""

import pytest
from pyspark.sql import DataFrame

from journeylens.jobs import gold
from journeylens.operators.copies import collapse_copies
from journeylens.operators.layout import cluster
from journeylens.plans import kpis
from journeylens.sources.frames import materialize
from tests.builders import values
from tests.comparison import assert_tables_equal
from tests.traffic import measure_shuffle_bytes

pytestmark = pytest.mark.usefixtures("eager_slicing")


@pytest.fixture(scope="module")
def calls(spark) -> DataFrame:
    df = spark.range(0, 10_000, numPartitions=1).selectExpr(
        "concat('C', id) AS call_id",
        "concat('M', id) AS member_id",
        "date_from_unix_date(int(id % 2)) AS call_date",
        "'Billing' AS call_topic",
        "'login' AS failed_interaction_type",
        "'negative' AS sentiment_clean",
        "true AS is_digital_leakage",
        "id % 3 = 0 AS is_repeat_call",
        "rand(1) AS handle_time_minutes",
        "rand(2) AS estimated_call_cost",
        "md5(string(id)) AS noise",
    )
    return materialize(df, "test")


def measure_query_shuffle_bytes(df: DataFrame) -> int:
    return measure_shuffle_bytes(
        df.sparkSession, df.write.format("noop").mode("overwrite").save
    )


def test_leaked_calls_without_duplicates_are_not_shuffled(spark, calls):
    input_df = materialize(calls.union(calls.filter("call_id LIKE '%00'")), "test")
    assert (
        measure_shuffle_bytes(spark, lambda: gold._collapse_duplicate_calls(input_df))
        < measure_query_shuffle_bytes(collapse_copies(input_df)) / 2
    )
    assert_tables_equal(
        gold._collapse_duplicate_calls(input_df), collapse_copies(input_df)
    )


def test_counts_distinct_callers_without_shuffling_per_caller_totals(calls):
    daily_df = kpis._aggregate_daily_calls(calls)
    assert measure_query_shuffle_bytes(daily_df) < 2 * measure_query_shuffle_bytes(
        calls.select("call_date", "member_id").distinct()
    )
    assert (
        values(daily_df, "total_calls", "repeat_calls", "unique_calling_members")
        == [(5000, 1667, 5000)] * 2
    )


def test_id_used_only_for_partitioning_is_not_shuffled(calls):
    df = calls.select("member_id", "call_date", "noise")
    with_id_df, without_id_df = (
        cluster(df, "member_id", "call_date", "noise", 4, df, keep_id)
        for keep_id in (True, False)
    )
    assert (
        measure_query_shuffle_bytes(without_id_df)
        < measure_query_shuffle_bytes(with_id_df.drop("noise")) / 2
    )
    assert_tables_equal(without_id_df, with_id_df.drop("noise"))
