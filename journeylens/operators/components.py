"""Compute the connected components of a graph from its edge list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journeylens.operators.joins import look_up
from journeylens.sources.frames import materialize

# Groups with at most this many edges are collected into a single row and solved locally.
MAX_EDGES_PER_ROW = 256


def connected_components(
    edges: DataFrame, group_col: str, max_edges_per_row: int = MAX_EDGES_PER_ROW
) -> DataFrame:
    """Return each edge endpoint (``a`` or ``b``) as ``node``, with its smallest connected node as ``component``.

    Edges must not cross ``group_col`` groups. Nearly all groups have few edges and are solved in one pass.
    The edges of larger groups are never collected; they are processed by ``contract_to_stars``.
    """
    deduped = materialize(
        edges.filter(F.col("a") != F.col("b")).select(group_col, "a", "b").distinct(),
        "edges",
    )
    large_groups = (
        deduped.groupBy(group_col)
        .count()
        .filter(F.col("count") > max_edges_per_row)
        .select(group_col)
    )
    if large_groups.isEmpty():
        return _find_local_components(deduped, group_col)
    small_group_edges, large_group_edges = (
        look_up(deduped, large_groups, group_col, how)
        for how in ("left_anti", "left_semi")
    )
    return _find_local_components(small_group_edges, group_col).unionByName(
        contract_to_stars(large_group_edges)
    )


def _find_local_components(edges: DataFrame, group_col: str) -> DataFrame:
    def add_edge(components: Column, edge: Column) -> Column:
        overlapping = F.filter(components, lambda nodes: F.arrays_overlap(nodes, edge))
        disjoint = F.filter(components, lambda nodes: ~F.arrays_overlap(nodes, edge))
        return F.array_append(disjoint, F.array_union(F.flatten(overlapping), edge))

    edge_lists = edges.groupBy(group_col).agg(
        F.collect_list(F.array("a", "b")).alias("edges")
    )
    components = edge_lists.select(
        F.explode(F.aggregate("edges", F.slice("edges", 1, 1), add_edge)).alias("nodes")
    )
    return components.select(
        F.explode("nodes").alias("node"), F.array_min("nodes").alias("component")
    )


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for the endpoints ``a`` and ``b``, using only joins and ignoring self-loops.

    Large-star and small-star steps alternate until every node points at its component's minimum, which takes a
    logarithmic number of steps; see Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    parent_edges = edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")
    )
    parent_edges = parent_edges.filter(F.col("node") != F.col("parent"))
    while True:
        parent_edges = materialize(_small_star(_large_star(parent_edges)), "stars")
        if _has_converged(parent_edges):
            roots = parent_edges.select(
                F.col("parent").alias("node"), "parent"
            ).distinct()
            return parent_edges.unionByName(roots).withColumnRenamed(
                "parent", "component"
            )


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    joined = look_up(
        edges, _get_min_parents(edges).withColumnRenamed("node", "parent"), "parent"
    )
    return joined.select(
        "node", F.coalesce("smallest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other parents to its smallest parent."""
    joined = look_up(edges, _get_min_parents(edges), "node")
    child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined.select(
        child.alias("node"), F.col("smallest").alias("parent")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("has_parent", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("has_parent").alias("has_parent"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("has_parent") == 1) & (F.col("links") > 1)).isEmpty()
