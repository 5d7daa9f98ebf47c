"""Find matching pairs within candidate groups of any size and compute their connected components.

Exact duplicates are first collapsed into a single *node*. Each candidate group is partitioned by ``band``, such that
only nodes in the same or adjacent bands can match, and a band too large for one task is split into *cells*. A *tile*
is a pair of cells, or a cell paired with itself. Each tile is prefiltered on compact signatures, and full content is
joined only for nodes that still have a candidate to verify. Pairs exist only as bits in a tile's adjacency matrix:
each tile emits one row per linked node, with its link count and the root of its component within the tile.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from journeylens.llm.tasks import Columns, map_groups, to_numpy_array
from journeylens.operators.components import contract_to_stars
from journeylens.operators.joins import broadcast_if_small, look_up, null_safe_join
from journeylens.sources.frames import materialize

# Maps a tile's left and right rows to a matrix of candidate pairs. A pair that occurs in several groups is assigned
# to the one with the smallest id, so a group with a negative id keeps all its pairs.
PrefilterFn = Callable[[pa.RecordBatch, pa.RecordBatch], np.ndarray]
# Maps rows and the square matrix of their candidate pairs to the matrix of verified matches.
VerifyFn = Callable[[pa.RecordBatch, np.ndarray], np.ndarray]

NODES_PER_CELL = 512
LARGE_GROUP_NODES = 8192

# Split large bands into more cells than memory requires, so even a moderately skewed group is spread over many tasks.
_BUSY_NODES = 256
_BUSY_CELLS = 20
_FEWEST_NODES = 48

_TILE_KEYS = ["group", "low_cell", "high_cell"]
_SORT_COLUMNS = ["is_right", "node"]
_CANDIDATES_SCHEMA = "group long, low_cell long, high_cell long, is_right boolean, node long, partners binary"
_LINKS_SCHEMA = "node long, root long, n_links long"


def find_exact_duplicates(items: DataFrame) -> DataFrame:
    """Map each ``row`` with a duplicate ``digest`` to the first such row (``node``) and the row count (``copies``).

    ``items`` must be materialized. Every other row is its own node, and null digests never match.
    """
    digests = items.filter(F.isnotnull("digest")).select("row", "digest")
    digest_groups = digests.groupBy("digest").agg(
        F.min("row").alias("node"), F.count("*").alias("copies")
    )
    duplicates = look_up(
        digests, digest_groups.filter(F.col("copies") > 1), "digest", "inner"
    )
    return broadcast_if_small(materialize(duplicates.drop("digest"), "copies"))


def select_representatives(items: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return one item per non-null digest, with its ``copies`` count and ``row`` renamed to ``node``."""
    items_with_nodes = _with_nodes(items.filter(F.isnotnull("digest")), duplicates)
    return items_with_nodes.filter(F.col("row") == F.col("node")).drop("row")


@dataclass(frozen=True)
class TileJoin:
    """Tiled similarity self-join over *members*: one row per ``node`` and ``group``, with its ``band`` and signature.

    ``contents`` maps the prefiltered rows to one row per node, with ``copies`` and the columns ``verify`` reads.
    ``cell_nodes`` limits the cell size and may depend on the band. Links are materialized as one row per tile and
    ``node``, with ``n_links`` (including the duplicates of matched nodes) and a ``root`` in the same component.
    """

    screen: PrefilterFn
    verify: VerifyFn
    contents: Callable[[DataFrame], DataFrame]
    cell_nodes: Column

    def all_links(self, members: DataFrame) -> DataFrame:
        """Find every link exactly once. The cost is quadratic in group size, but distributed over many tasks."""
        return self._links(members.withColumn("is_settled", F.lit(False)))

    def connecting_links(
        self, members: DataFrame, large_group_nodes: int = LARGE_GROUP_NODES
    ) -> DataFrame:
        """Find enough links to preserve the components, in near-linear time for well-connected groups of any size.

        A group larger than ``large_group_nodes`` is first split into small random subgroups, twice, which connects
        most of it. Members of its largest component are then flagged ``is_settled`` and compared only with the rest.
        """
        large_groups = (
            members.groupBy("group").count().filter(F.col("count") > large_group_nodes)
        )
        if large_groups.isEmpty():
            return self.all_links(members)
        large_group_members = look_up(members, large_groups, "group", "inner")
        subgroup_size = F.least(self.cell_nodes, F.lit(_FEWEST_NODES))
        bucket = F.pmod(
            F.xxhash64("node", "deal"), F.ceil(F.col("count") / subgroup_size)
        )
        replicated = large_group_members.withColumn("deal", F.explode(F.lit([0, 1])))
        negative_group_id = F.xxhash64("group", "deal", bucket).bitwiseOR(-(2**63))
        initial_links = self.all_links(
            replicated.withColumn("group", negative_group_id).select(members.columns)
        )

        connected = large_group_members.select("group", "node").join(
            _find_connected_components(initial_links), "node"
        )
        sizes = connected.groupBy("group", "component").count()
        largest = sizes.groupBy("group").agg(
            F.max(F.struct("count", "component"))["component"].alias("largest")
        )
        is_settled = (F.col("component") == F.col("largest")).alias("is_settled")
        settled = look_up(connected, largest, "group").select(
            "group", "node", is_settled
        )
        flagged = members.join(
            materialize(settled, "settled"), ["group", "node"], "left"
        ).fillna({"is_settled": False})
        return initial_links.unionByName(self._links(flagged))

    def _links(self, members: DataFrame) -> DataFrame:
        tiled = _replicate_to_tiles(members, self.cell_nodes)
        prefiltered = map_groups(
            tiled,
            _TILE_KEYS,
            _SORT_COLUMNS,
            partial(_prefilter_tile, self.screen),
            _CANDIDATES_SCHEMA,
        )
        candidates = materialize(prefiltered, "survivors")
        rows = look_up(candidates, self.contents(candidates), "node")
        return materialize(
            map_groups(
                rows,
                _TILE_KEYS,
                _SORT_COLUMNS,
                partial(_verify_tile, self.verify),
                _LINKS_SCHEMA,
            ),
            "links",
        )


def label_items(
    items: DataFrame, duplicates: DataFrame, links: DataFrame, id_column: str
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` columns to ``items``.

    ``n_links`` counts links to other rows, and ``component_id`` is the smallest id in the component. ``kept`` is true
    for exactly one row per component: the first with that id.
    """
    linked = (
        links.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(_find_connected_components(links), "node")
    )
    rows = _with_nodes(items, duplicates).join(
        broadcast_if_small(materialize(linked, "linked")), "node", "left"
    )
    rows = rows.withColumns(
        {
            "component": F.coalesce("component", "node"),
            "n_links": F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1,
        }
    )
    sort_key = F.struct(
        F.isnull(id_column).alias("has_no_id"), F.col(id_column).alias("id"), "row"
    )
    first_rows = (
        rows.filter(F.col("n_links") > 0)
        .groupBy("component")
        .agg(F.min(sort_key).alias("first"))
    )
    first_row = F.coalesce("first", sort_key)
    labelled = rows.join(
        broadcast_if_small(materialize(first_rows, "firsts")), "component", "left"
    )
    label_columns = [
        first_row["id"].alias("component_id"),
        (first_row["row"] == F.col("row")).alias("kept"),
    ]
    return labelled.select(*items.columns, "n_links", *label_columns)


def filter_kept_rows(
    df: DataFrame, key_columns: Sequence[Column], labelled: DataFrame
) -> DataFrame:
    """Return the full rows of ``df`` that are marked as kept in ``labelled``.

    The join is on ``key_columns``, an id and a content hash, which only duplicate rows share.
    """
    rows = df.select(F.struct("*").alias("whole"), *key_columns)
    join_keys = rows.columns[1:]
    linked_by_key = labelled.filter(F.col("n_links") > 0).groupBy(*join_keys)
    keep_flags = linked_by_key.agg(
        F.max("kept").alias("one_stays"), F.min("kept").alias("all_stay")
    )
    duplicate_keys = broadcast_if_small(
        materialize(keep_flags.filter(~F.col("all_stay")), "near-copies")
    )
    deduplicated = null_safe_join(rows, duplicate_keys, join_keys, "left_anti")
    keys_to_restore = duplicate_keys.filter("one_stays")
    if not keys_to_restore.isEmpty():
        deduplicated = deduplicated.unionByName(
            null_safe_join(
                rows, keys_to_restore, join_keys, "left_semi"
            ).dropDuplicates(join_keys)
        )
    return deduplicated.select("whole.*")


def _find_connected_components(links: DataFrame) -> DataFrame:
    return contract_to_stars(
        links.select(F.col("node").alias("a"), F.col("root").alias("b"))
    )


def _with_nodes(items: DataFrame, duplicates: DataFrame) -> DataFrame:
    joined = items.join(duplicates, "row", "left")
    return joined.withColumns(
        {"node": F.coalesce("node", "row"), "copies": F.coalesce("copies", F.lit(1))}
    )


def _replicate_to_tiles(members: DataFrame, nodes_per_cell: Column) -> DataFrame:
    """Replicate each member to every tile that includes its cell.

    Most bands are a single cell with no neighbours and are omitted from the cell lookup table.
    """
    first_cell = F.shiftleft(
        2 * F.col("band").cast("long") + F.col("is_settled").cast("long"), 32
    )
    cell_range = F.struct(
        first_cell.alias("first"), F.col("cells").alias("count"), "is_settled"
    )
    max_splits = F.least(F.ceil(F.col("count") / _FEWEST_NODES), F.lit(_BUSY_CELLS))
    skew_splits = F.when(F.col("count") > _BUSY_NODES, max_splits)
    bands = members.groupBy("group", "band", "is_settled").count()
    bands = bands.withColumn(
        "cells", F.greatest(F.ceil(F.col("count") / nodes_per_cell), skew_splits)
    )
    adjacent_ranges = F.collect_list(cell_range).over(
        Window.partitionBy("group").orderBy("band").rangeBetween(-1, 1)
    )
    cell_lookup = (
        bands.withColumn("around", adjacent_ranges)
        .filter((F.col("cells") > 1) | (F.size("around") > 1))
        .drop("count")
    )
    joined = members.join(
        broadcast_if_small(materialize(cell_lookup, "cells")),
        ["group", "band", "is_settled"],
        "left",
    )

    own_cell = first_cell + F.pmod(F.xxhash64("node"), F.col("cells"))
    with_neighbours = joined.fillna({"cells": 1}).withColumn(
        "near", F.explode(F.coalesce("around", F.array(cell_range)))
    )
    other_cells = F.sequence(
        "near.first", F.col("near.first") + F.col("near.count") - 1
    )
    to_compare = with_neighbours.filter(
        ~(F.col("is_settled") & F.col("near.is_settled"))
    )
    paired = to_compare.withColumns({"own": own_cell, "other": F.explode(other_cells)})
    return paired.select(
        *members.columns,
        F.least("own", "other").alias("low_cell"),
        F.greatest("own", "other").alias("high_cell"),
        (F.col("own") > F.col("other")).alias("is_right"),
    )


def _prefilter_tile(screen: PrefilterFn, tile: pa.RecordBatch) -> Iterator[Columns]:
    n_rows = tile.num_rows
    n_left = n_rows - tile["is_right"].true_count
    candidates = np.zeros((n_rows, n_rows), bool)
    if n_rows > 1 and tile["low_cell"][0] == tile["high_cell"][0]:
        candidates = np.triu(screen(tile, tile), 1)
    elif 0 < n_left < n_rows:
        candidates[:n_left, n_left:] = screen(tile[:n_left], tile[n_left:])
    if candidates.any():
        has_candidate = candidates.any(axis=0) | candidates.any(axis=1)
        candidate_bitmaps = np.packbits(
            candidates[has_candidate][:, has_candidate], axis=1
        )
        key_columns = {
            name: to_numpy_array(tile[name])[has_candidate]
            for name in (*_TILE_KEYS, *_SORT_COLUMNS)
        }
        yield {
            **key_columns,
            "partners": [bitmap.tobytes() for bitmap in candidate_bitmaps],
        }


def _verify_tile(verify: VerifyFn, tile: pa.RecordBatch) -> Iterator[Columns]:
    candidate_bitmaps = np.frombuffer(
        b"".join(tile["partners"].to_pylist()), np.uint8
    ).reshape(tile.num_rows, -1)
    adjacency = verify(
        tile, np.unpackbits(candidate_bitmaps, axis=1, count=tile.num_rows).view(bool)
    )
    adjacency = adjacency | adjacency.T
    nodes = to_numpy_array(tile["node"])
    n_links = adjacency @ to_numpy_array(tile["copies"])
    has_links = n_links > 0
    roots = _find_component_roots(nodes, adjacency)
    yield {
        "node": nodes[has_links],
        "root": roots[has_links],
        "n_links": n_links[has_links],
    }


def _find_component_roots(nodes: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, using breadth-first search."""
    roots = nodes.copy()
    unvisited = np.ones(len(nodes), bool)
    for start in np.argsort(nodes).tolist():
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = nodes[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
