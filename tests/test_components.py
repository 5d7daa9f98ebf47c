"""Compare connected components with a pure Python reference implementation."""

import random
from itertools import pairwise

import pytest

from journeylens.operators.components import connected_components
from journeylens.sources.frames import create_small_df
from tests.builders import values


def reference_connected_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    component_ids = {node: node for edge in edges for node in edge}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


@pytest.mark.parametrize(
    "max_edges_per_row", [1000, 10], ids=["all within rows", "big groups by joins"]
)
def test_matches_reference_on_long_chain_random_graph_and_small_groups(
    spark, max_edges_per_row
):
    rng = random.Random(5)
    edges = [("chain", a, b) for a, b in pairwise(rng.sample(range(60), 60))]
    edges += [("tangle", *rng.sample(range(100, 160), 2)) for _ in range(45)]
    edges += [
        (str(start), *rng.sample(range(start, start + 7), 2))
        for start in range(200, 400, 10)
        for _ in range(4)
    ]
    duplicates_and_self_loops = [*edges[:5], ("chain", 7, 7)]

    edges_df = create_small_df(
        spark, edges + duplicates_and_self_loops, "owner string, a int, b int"
    )
    actual = values(connected_components(edges_df, "owner", max_edges_per_row))
    assert sorted(actual) == sorted(
        reference_connected_components([edge[1:] for edge in edges]).items()
    )
