"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Three filters prune candidate pairs before the exact intersection, with no false negatives:

1. Prefix filter: similar sets share one of their rarest shingles, which puts them in the same candidate group.
2. Length filter: similar sets have similar sizes, so a group is compared in tiles of equal or adjacent size bands.
3. Bitmap filter: each bit that differs between two hashed bitmaps implies a shingle found in only one of the sets,
   so the Hamming distance gives an upper bound on the overlap. See Sandes et al., "Bitmap Filter: Speeding up Exact
   Set Similarity Joins" (2020).
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from journeylens.llm import tiles
from journeylens.llm.shingles import Commonness, shingle_sets
from journeylens.llm.tasks import (
    Columns,
    to_list_array,
    map_batches,
    to_numpy_array,
    iter_text_slices,
)
from journeylens.operators.joins import broadcast_if_small, look_up, null_safe_join
from journeylens.sources.files import temporary_folder
from journeylens.sources.frames import materialize, materialize_at

_PROFILE_SCHEMA = (
    "row long, doc_id long, text_hash long, n_shingles long, digest binary, bitmap binary, "
    "prefix array<long>, spare int"
)
_IDENTITY_COLUMNS = ["doc_id", "text_hash"]
_SHINGLES_PER_CELL = 2**20
_SHINGLES_PER_SPARE = 64
_MIN_BITMAP_BITS = 128


@dataclass(frozen=True)
class JaccardJoin:
    """Link documents whose ``width``-word shingle sets have a Jaccard similarity of at least ``percent`` percent.

    ASCII letters are lowercased before comparison. A text with fewer than ``width`` words forms a single shingle.
    Null texts and texts without words are never linked. Each row is a separate document, so duplicate rows link to
    each other. Rows with a null id link normally, but a non-null id always takes precedence as the component id.
    Empty input gives empty output. The input is read three times and must not change between reads.
    """

    width: int = 5
    percent: int = 80
    cell_nodes: int = tiles.NODES_PER_CELL
    crowd_nodes: int = tiles.LARGE_GROUP_NODES

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent between 1 and 100")

    def components(self, docs: DataFrame) -> DataFrame:
        """Assign each row to a connected component. Columns other than ``doc_id`` and ``text`` are ignored.

        Returns ``doc_id``, ``n_shingles``, ``component_id`` (smallest id in the component), ``n_links`` (number of
        linked rows) and ``kept`` (true for one row per component).
        """
        return self._labelled(docs, count_links=True).select(
            "doc_id", "n_shingles", "component_id", "n_links", "kept"
        )

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Drop near-duplicates, keeping the row with the smallest id in each component, with all its columns.

        Link counts are not needed, so even very large near-duplicate clusters avoid an all-pairs comparison.
        """
        return tiles.filter_kept_rows(
            docs, _identity_columns(), self._labelled(docs, count_links=False)
        )

    def _labelled(self, docs: DataFrame, count_links: bool) -> DataFrame:
        spark = docs.sparkSession
        frequencies = spark.sparkContext.broadcast(Commonness.measure(docs, self.width))
        indexed_df = docs.select(
            F.monotonically_increasing_id().alias("row"), *_identity_columns(), "text"
        )
        with temporary_folder(spark, "profiles") as temp_dir:
            profiles = materialize_at(
                map_batches(
                    indexed_df, partial(self._profile, frequencies), _PROFILE_SCHEMA
                ),
                f"{temp_dir}/rows",
            )
            items = materialize(profiles.drop("bitmap", "prefix", "spare"), "documents")
            duplicates = tiles.find_exact_duplicates(items)
            memberships = self._candidate_groups(
                tiles.select_representatives(profiles, duplicates)
            )

        def fetch_texts(candidates: DataFrame) -> DataFrame:
            keys_df = tiles.select_representatives(items, duplicates).join(
                candidates.select("node").distinct(), "node"
            )
            keys_df = broadcast_if_small(
                materialize(
                    keys_df.select("node", "copies", *_IDENTITY_COLUMNS), "wanted"
                )
            )
            texts = null_safe_join(
                docs.select(*_identity_columns(), "text"),
                keys_df,
                _IDENTITY_COLUMNS,
                "inner",
            )
            return texts.select("node", "copies", "text").dropDuplicates(["node"])

        cell_capacity = F.ceil(
            _SHINGLES_PER_CELL / F.exp((F.col("band") + 1) * self._log_band_ratio)
        )
        join = tiles.TileJoin(
            self._screen,
            self._verify,
            fetch_texts,
            F.least(cell_capacity, F.lit(self.cell_nodes)),
        )
        links = (
            join.all_links(memberships)
            if count_links
            else join.connecting_links(memberships, self.crowd_nodes)
        )
        return tiles.label_items(items, duplicates, links, "doc_id")

    @property
    def _log_band_ratio(self) -> float:
        """Log width of a size band: the maximum size ratio of linked sets, plus a margin for rounding error."""
        return math.log(100 / self.percent) + 1e-6

    def _least_overlap(self, size: int) -> int:
        return -(-size * self.percent // 100)

    def _spare(self, size: int) -> int:
        """Return the number of extra shingles beyond the minimum prefix length. Non-decreasing in ``size``."""
        return min(self._least_overlap(size) - 1, 2 + size // _SHINGLES_PER_SPARE)

    def _profile(
        self, frequencies: Broadcast, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        """Compute the shingle count, digest, bitmap and prefix of each document.

        Prefix tokens keep just enough bits to make collisions rare, since a collision adds work but never loses a link.
        """
        token_bits = min(56, frequencies.value.total.bit_length() + 4)
        token_mask = np.uint64(2**token_bits - 1)

        def build_prefix(shingles: np.ndarray) -> np.ndarray:
            size = len(shingles)
            sort_keys = (
                frequencies.value.of(shingles).astype(np.uint64) << token_bits
                | shingles & token_mask
            )
            prefix_length = size - self._least_overlap(size) + 1 + self._spare(size)
            return (np.sort(sort_keys)[:prefix_length] & token_mask).view(np.int64)

        for batch in iter_text_slices(batches):
            sets = shingle_sets(batch["text"], self.width)
            yield {
                **{name: batch[name] for name in ("row", "doc_id", "text_hash")},
                "n_shingles": [len(shingles) for shingles in sets],
                "digest": [
                    xxh3_128_digest(shingles) if len(shingles) else None
                    for shingles in sets
                ],
                "bitmap": [_build_bitmap(shingles) for shingles in sets],
                "prefix": to_list_array([build_prefix(shingles) for shingles in sets]),
                "spare": [
                    self._spare(self._least_overlap(len(shingles))) for shingles in sets
                ],
            }

    def _candidate_groups(self, nodes: DataFrame) -> DataFrame:
        """Return one row per node and candidate ``group``. A token's group id is the smallest node with that token.

        The prefixes of linked nodes share more tokens than either node's ``spare`` count. Each node can therefore
        drop that many of its most frequent tokens, which removes nearly all spurious matches. Near-duplicates share
        most tokens, and so most group ids, which collapses their many tokens into a few groups.
        """
        postings = nodes.select("node", F.explode("prefix").alias("token"))
        token_stats = postings.groupBy("token").agg(
            F.count("*").alias("holders"), F.min("node").alias("group")
        )
        shared_postings = look_up(
            postings, token_stats.filter(F.col("holders") > 1), "token", "inner"
        )
        matches = shared_postings.groupBy("node").agg(
            F.collect_list(F.struct("holders", "group")).alias("matches")
        )
        matched_df = matches.join(
            nodes.select("node", "n_shingles", "bitmap", "spare"), "node"
        )
        n_tokens = F.size("matches") - F.col("spare")
        groups = F.array_distinct(
            F.slice(F.sort_array("matches"), 1, F.greatest(n_tokens, F.lit(0)))["group"]
        )
        band = F.floor(F.log("n_shingles") / self._log_band_ratio).alias("band")
        candidates = matched_df.filter(n_tokens > 0).select(
            "node", "n_shingles", band, "bitmap", groups.alias("groups")
        )
        return materialize(candidates, "candidates").withColumn(
            "group", F.explode("groups")
        )

    def _reaches_threshold(
        self, overlaps: np.ndarray, size_sums: np.ndarray
    ) -> np.ndarray:
        return 100 * overlaps >= self.percent * (size_sums - overlaps)

    def _screen(self, left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
        bitmaps = [
            np.frombuffer(bits, np.uint64)
            for side in (left, right)
            for bits in side["bitmap"].to_pylist()
        ]
        n_words = min(map(len, bitmaps))
        folded = np.array(
            [np.bitwise_xor.reduce(bitmap.reshape(-1, n_words)) for bitmap in bitmaps]
        )
        left_bitmaps = folded[: left.num_rows]
        right_bitmaps = folded[left.num_rows :]
        hamming = np.array(
            [
                np.bitwise_count(bitmap ^ right_bitmaps).sum(axis=1)
                for bitmap in left_bitmaps
            ],
            np.int64,
        )

        left_sizes = to_numpy_array(left["n_shingles"])[:, None]
        right_sizes = to_numpy_array(right["n_shingles"])
        size_sums = left_sizes + right_sizes
        max_overlap = np.minimum(
            (size_sums - hamming) // 2, np.minimum(left_sizes, right_sizes)
        )
        candidates = self._reaches_threshold(max_overlap, size_sums)
        return (
            candidates & ~_shares_earlier_group(left, right)
            if candidates.any()
            else candidates
        )

    def _verify(self, batch: pa.RecordBatch, candidates: np.ndarray) -> np.ndarray:
        sets = [
            shingles
            for chunk in iter_text_slices([batch])
            for shingles in shingle_sets(chunk["text"], self.width)
        ]
        sizes = np.array([len(shingles) for shingles in sets])
        is_linked = np.zeros_like(candidates)
        for row in np.flatnonzero(candidates.any(axis=1)):
            candidate_idx = np.flatnonzero(candidates[row])
            overlaps = _intersection_sizes(sets[row], [sets[i] for i in candidate_idx])
            is_linked[row, candidate_idx] = self._reaches_threshold(
                overlaps, sizes[row] + sizes[candidate_idx]
            )
        return is_linked


def _identity_columns() -> list[Column]:
    return [F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash")]


def _build_bitmap(shingles: np.ndarray) -> bytes:
    """Build an XOR bitmap in which each shingle flips one bit.

    The width is a power of two, so that a wider bitmap can be XOR-folded to match a narrower one.
    """
    width = max(_MIN_BITMAP_BITS, 2 << len(shingles).bit_length())
    flip_counts = np.bincount(shingles.view(np.int64) & width - 1, minlength=width)
    return np.packbits(flip_counts.astype(np.uint8) & 1).tobytes()


def _shares_earlier_group(left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
    """Flag the pairs that share an earlier group, so that each is verified and counted only in its first group."""
    current_group = left["group"][0].as_py()
    rows_by_group = defaultdict(lambda: ([], []))
    for side, batch in enumerate((left, right)):
        for row, groups in enumerate(batch["groups"].to_pylist()):
            for group in groups:
                if group < current_group:
                    rows_by_group[group][side].append(row)
    seen = np.zeros((left.num_rows, right.num_rows), bool)
    for left_rows, right_rows in filter(all, rows_by_group.values()):
        seen[np.ix_(left_rows, right_rows)] = True
    return seen


def _intersection_sizes(shingles: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Return the intersection size of the sorted ``shingles`` array with each of ``others``, using binary search.

    All arrays must be non-empty.
    """
    probes = np.concatenate(others)
    is_found = shingles.take(np.searchsorted(shingles, probes), mode="clip") == probes
    return np.add.reduceat(
        is_found, np.cumsum([0, *map(len, others[:-1])]), dtype=np.int64
    )
