"""Tests for running totals, ranking and row replication against plain Python results."""

import math
import random
from collections import Counter, defaultdict
from functools import partial

import pytest
from pyspark.sql import functions as F

from journeylens.operators.copies import expand_copies
from journeylens.operators.ordering import Ordering, rank_descending
from journeylens.operators.slices import MAX_CUTS, Cuts, find_split_points
from journeylens.sources.frames import create_small_df
from tests.builders import values


def nulls_first_key(value):
    return (value is not None, value)


@pytest.mark.usefixtures("with_and_without_slicing")
def test_scan_computes_sum_max_and_lag_over_preceding_rows(spark):
    rng = random.Random(3)
    keys = ["hot"] * 5 + [None] * 3 + ["a", "unknown"]
    rows = [
        (
            rng.choice(keys),
            rng.choice([None, *range(20)]),
            row_id,
            rng.choice([None, -1, row_id]),
        )
        for row_id in range(400)
    ]
    names = {"hot": "kiosk", "a": "ordinary", "unused": "absent"}

    expected, amounts = [], defaultdict(list)
    for key, row_time, row_id, amount in sorted(
        rows, key=lambda row: (nulls_first_key(row[1]), row[2])
    ):
        non_null_amounts = [value for value in amounts[key] if value is not None]
        expected.append(
            (
                key,
                row_time,
                row_id,
                amount,
                sum(non_null_amounts),
                max(non_null_amounts, default=None),
                [None, *amounts[key]][-1],
            )
        )
        amounts[key].append(amount)

    scan = partial(
        Ordering(["key"], ["at", "id"], "id").scan,
        create_small_df(spark, rows, "key string, at int, id int, amount int"),
        totals={"total": F.col("amount")},
        maxima={"peak": F.col("amount")},
        previous=["amount"],
    )
    assert Counter(values(scan())) == Counter(expected)

    enriched_df = scan(
        attributes=create_small_df(spark, names.items(), "key string, name string")
    )
    assert Counter(values(enriched_df)) == Counter(
        (*row, names[row[0]]) for row in expected if row[0] in names
    )


@pytest.mark.usefixtures("with_and_without_slicing")
def test_ranks_have_no_gaps_and_put_nan_first_and_null_last(spark):
    costs = [math.nan, math.inf, 7.5, 0.0, -2.0, None]
    sorted_rows = [
        (name, cost)
        for cost in costs
        for name in [None, *[f"{i:02d}" for i in range(30)]]
    ]
    rows = [(rank, *row) for rank, row in enumerate(sorted_rows, start=1)]
    random.Random(0).shuffle(rows)
    df = create_small_df(spark, rows, "place int, name string, cost double")
    ranked = values(
        rank_descending(df, F.col("cost"), ["name"], "rank"), "place", "rank"
    )
    assert sorted(ranked) == [(rank, rank) for rank in range(1, len(rows) + 1)]


@pytest.mark.usefixtures("eager_slicing")
def test_only_skewed_key_is_split_and_slices_are_balanced(spark):
    num_rows = 90_000
    df = spark.range(num_rows).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000)
    )
    splits = find_split_points(df, ["key"], ["id"], "id")
    assert values(splits.points, "key") == [-1]
    assert (
        max(values(splits.assign(df).groupBy("key", "_slice").count(), "count"))
        < num_rows / 10
    )


def test_assigns_correct_slices_with_max_split_points(spark):
    split_points_df = spark.range(10, 10 * MAX_CUTS + 1, 10).agg(
        F.sort_array(F.collect_list(F.struct("id"))).alias("_cuts")
    )
    sliced_df = Cuts([], ["id"], split_points_df, MAX_CUTS).assign(
        spark.range(10 * MAX_CUTS + 10)
    )
    assert sliced_df.filter("_slice != id div 10").isEmpty()


@pytest.mark.usefixtures("eager_slicing")
def test_uniformly_distributed_keys_are_not_split(spark):
    assert (
        find_split_points(
            spark.range(10_000).withColumn("key", F.col("id") % 500),
            ["key"],
            ["id"],
            "id",
        )
        is None
    )


def test_copies_are_numbered_across_blocks(spark):
    df = create_small_df(
        spark, [("one", 1), ("many", 10_000)], "name string, copies bigint"
    )
    stats_df = (
        expand_copies(df)
        .groupBy("name")
        .agg(F.count("*"), F.count_distinct("copy_no"), F.max("copy_no"))
    )
    assert set(values(stats_df)) == {("one", 1, 1, 0), ("many", 10_000, 10_000, 9_999)}
