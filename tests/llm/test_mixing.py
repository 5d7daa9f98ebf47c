import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from journeylens.llm.mixing import (
    Curriculum,
    schedules_by_source,
    round_robin_schedules,
)
from journeylens.session import temporary_settings
from journeylens.sources.frames import create_small_df

FLAT_WEIGHTS = [(5,), (2,), (1,)]


def make_word_counts_df(spark, doc_counts: dict[str | None, int]):
    rng = random.Random(1)
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, source, rng.randint(0, 20)) for doc_id, source in enumerate(sources)
    ]
    return create_small_df(spark, rows, "doc_id long, source string, words long")


def redistribute_budget(sizes: dict, weights: dict, budget: float) -> dict:
    """Allocate the budget by weight, iteratively capping sources at 3x their size and redistributing the excess."""
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        shares = {
            s: (budget - sum(capped.values()))
            * weights[s]
            / sum(map(weights.get, uncapped))
            for s in uncapped
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if shares[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


@pytest.mark.parametrize("budget_share", [0.2, 1.0, 5.0])
def test_allocates_capped_budget_share_to_each_source(spark, budget_share):
    docs_df = make_word_counts_df(
        spark, {"B": 3, "a": 400, "b": 40, "c": 45, "é": 1, None: 100}
    )
    scheduled = (
        Curriculum(round_robin_schedules(FLAT_WEIGHTS), budget_share)
        .place(docs_df, F.col("words"))
        .collect()
    )
    rows_by_source = defaultdict(list)
    for row in scheduled:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.words for row in rows)
        for source, rows in rows_by_source.items()
    }
    weights = dict(
        zip(["B", "a", "b", "c", "é", None], [5, 2, 1, 5, 2, 1], strict=True)
    )
    for source, target in redistribute_budget(
        sizes, weights, budget_share * sum(sizes.values())
    ).items():
        actual = {
            (row.source_size, round(row.target, 6)) for row in rows_by_source[source]
        }
        assert actual == {(sizes[source], round(target, 6))}
        assert abs(sum(row.taken for row in rows_by_source[source]) - target) <= 10
    assert all(
        row.taken == len(row.positions) * row.size <= 3 * row.size for row in scheduled
    )


def test_positions_follow_each_schedule_cdf(spark):
    schedules = {
        "fading": (4, 0),
        "late": (0, 0, 6),
        "steady": (2,),
        "gap": (3, 0, 0, 3),
    }
    docs_df = make_word_counts_df(spark, dict.fromkeys([*schedules, "unlisted"], 300))
    ordered_rows = (
        Curriculum(schedules_by_source(schedules))
        .training_order(docs_df, F.col("words"))
        .collect()
    )
    assert [row.position for row in ordered_rows] == sorted(
        row.position for row in ordered_rows
    )
    assert {row.source for row in ordered_rows} == set(schedules)

    grid = np.linspace(0, 1, 60_001)
    for source, weights in schedules.items():
        cum_weights = np.cumsum(
            np.interp(grid, np.linspace(0, 1, len(weights)), weights)
        )
        sizes, positions = np.array(
            [(row.words, row.position) for row in ordered_rows if row.source == source]
        ).T
        empirical_cdf = (np.cumsum(sizes) - sizes / 2) / sizes.sum()
        assert np.interp(
            positions, grid, cum_weights / cum_weights[-1]
        ) == pytest.approx(empirical_cdf, abs=0.005)


def test_mixing_is_independent_of_partitioning_and_uses_no_python_udfs(spark):
    docs_df = make_word_counts_df(spark, {"a": 200, "b": 30})
    curriculum = Curriculum(round_robin_schedules([(1, 3), (2, 1)]))
    base_df = curriculum.place(docs_df, F.col("words"))
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert sorted(
            curriculum.place(docs_df.repartition(5), F.col("words")).collect()
        ) == sorted(base_df.collect())
    plan = base_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )


def test_handles_duplicate_rows_nulls_and_column_name_conflicts(spark):
    rows = [(1, "a b", "s", "x", "y")] * 2 + [
        (None, "c d", "s", "x", "y"),
        (2, None, None, "x", "y"),
    ]
    docs_df = create_small_df(
        spark, rows, "doc_id long, text string, source string, lot string, size string"
    )
    mix_df = Curriculum(round_robin_schedules(FLAT_WEIGHTS), budget_share=2).place(
        docs_df
    )
    assert mix_df.columns == [
        "doc_id",
        "text",
        "source",
        "lot",
        "size",
        "source_size",
        "target",
        "taken",
        "positions",
    ]
    assert (
        sorted((row.lot, row.size, row.taken) for row in mix_df.collect())
        == [("x", 0, 0)] + [("x", 2, 4)] * 3
    )


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="none negative"):
        schedules_by_source({"a": (1, -1)})
