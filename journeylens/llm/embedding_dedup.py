"""Cluster near-duplicate embeddings by cosine similarity, using random-hyperplane locality-sensitive hashing (LSH).

A vector's *signature* records which side of each of 512 random hyperplanes it lies on. Two vectors differ in a given
bit with probability angle / pi (Charikar, 2002). Each hash table is keyed on its own random subset of those bits.
Pairs that share a bucket are prefiltered by Hamming distance on their full signatures, and vectors are fetched to
compute the exact cosine similarity only for the remaining candidates.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from journeylens.llm import tiles
from journeylens.llm.tasks import Columns, to_list_array, map_batches, to_numpy_array
from journeylens.sources.frames import materialize

SIGNATURE_BITS = 512

_PROFILE_SCHEMA = (
    "row long, vec_id long, vector_hash long, digest binary, band long, vector array<double>, signature binary, "
    "groups array<long>"
)
_ITEM_COLUMNS = ("row", "vec_id", "vector_hash")
_FEWEST_KEY_BITS, _MOST_KEY_BITS = 2, 40
_PREFILTER_FALSE_NEGATIVE_RATE = 1e-9


@dataclass(frozen=True)
class HashTables:
    """LSH tables. ``key_bits`` has one row per table, listing the signature bit positions that form its key."""

    key_bits: np.ndarray
    max_distance: int

    @classmethod
    def design(
        cls, key_length: int, min_cosine: float, recall: float, seed: int
    ) -> "HashTables":
        """Build the fewest tables that achieve ``recall`` at ``min_cosine``. More similar pairs have higher recall."""
        p_flip = math.acos(min_cosine) / math.pi
        distances = range(SIGNATURE_BITS + 1)
        distance_probs = np.array(
            [
                math.comb(SIGNATURE_BITS, d)
                * p_flip**d
                * (1 - p_flip) ** (SIGNATURE_BITS - d)
                for d in distances
            ]
        )
        n_subsets = math.comb(SIGNATURE_BITS, key_length)
        miss_probs = np.array(
            [
                1 - math.comb(SIGNATURE_BITS - d, key_length) / n_subsets
                for d in distances
            ]
        )
        n_tables = 1
        while distance_probs @ miss_probs**n_tables > 1 - recall:
            n_tables += 1
        rng = np.random.default_rng(seed)
        key_bits = np.array(
            [
                rng.choice(SIGNATURE_BITS, key_length, replace=False)
                for _ in range(n_tables)
            ]
        )
        return cls(
            key_bits,
            int(
                np.searchsorted(
                    np.cumsum(distance_probs), 1 - _PREFILTER_FALSE_NEGATIVE_RATE
                )
            ),
        )

    def buckets(self, signs: np.ndarray) -> np.ndarray:
        """Return a bucket id for each row of ``signs`` and each table, encoding the table index and the hash key."""
        buckets = np.tile(
            np.arange(len(self.key_bits)) << _MOST_KEY_BITS, (len(signs), 1)
        )
        for shift, bit_indices in enumerate(self.key_bits.T):
            buckets |= signs[:, bit_indices].astype(np.int64) << shift
        return buckets

    def screen(self, left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
        """Return a mask of the candidate pairs whose signatures are within Hamming distance ``max_distance``.

        Pairs that share a bucket in an earlier table are excluded, so that each pair is verified once.
        """
        left_signs = _unpack_signatures(left)
        right_signs = _unpack_signatures(right)
        agreement = (2 * left_signs.astype(np.float32) - 1) @ (
            2 * right_signs.astype(np.float32) - 1
        ).T
        is_close = agreement >= SIGNATURE_BITS - 2 * self.max_distance
        left_idx, right_idx = np.nonzero(
            is_close
            & (to_numpy_array(left["node"])[:, None] != to_numpy_array(right["node"]))
        )
        left_words, right_words = (
            np.packbits(signs, axis=1).view(np.uint64)
            for signs in (left_signs, right_signs)
        )
        for mask in self._masks[: max(0, left["group"][0].as_py()) >> _MOST_KEY_BITS]:
            if not len(left_idx):
                break
            keys_differ = ((left_words[left_idx] ^ right_words[right_idx]) & mask).any(
                axis=1
            )
            left_idx = left_idx[keys_differ]
            right_idx = right_idx[keys_differ]
        candidates = np.zeros_like(is_close)
        candidates[left_idx, right_idx] = True
        return candidates

    @cached_property
    def _masks(self) -> np.ndarray:
        is_key_bit = np.zeros((len(self.key_bits), SIGNATURE_BITS), bool)
        np.put_along_axis(is_key_bit, self.key_bits, True, axis=1)
        return np.packbits(is_key_bit, axis=1).view(np.uint64)


@dataclass(frozen=True)
class EmbeddingDedup:
    """Deduplicate embeddings, linking only pairs whose double-precision cosine similarity is at least ``min_cosine``.

    A pair exactly at the threshold is found with probability ``recall``. Key length grows with the row count so
    that a bucket holds about ``bucket_vectors`` vectors, and the number of hash tables is derived from the recall.

    Null, empty and zero vectors, and those with null or non-finite elements, are never linked. Neither are vectors
    of different dimensions. Each row is a separate vector, so duplicate rows link to each other. Rows with a null
    id link normally, but a non-null id always takes precedence as the component id. Empty input gives empty output.
    """

    min_cosine: float = 0.9
    recall: float = 0.999
    bucket_vectors: int = 128
    cell_nodes: int = tiles.NODES_PER_CELL
    crowd_nodes: int = tiles.LARGE_GROUP_NODES
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.min_cosine <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "min_cosine must be above 0 and at most 1, and recall strictly between 0 and 1"
            )

    def components(self, vectors: DataFrame) -> DataFrame:
        """Assign each row to a connected component. Columns other than ``vec_id`` and ``embedding`` are ignored.

        Returns ``vec_id``, ``n_links`` (number of linked rows), ``component_id`` (smallest id in the component) and
        ``kept`` (true for one row per component).
        """
        return self._labelled(vectors, count_links=True).select(
            "vec_id", "n_links", "component_id", "kept"
        )

    def drop_near_copies(self, vectors: DataFrame) -> DataFrame:
        """Drop near-duplicates, keeping the row with the smallest id in each component, with all its columns.

        Link counts are not needed, so even very large near-duplicate clusters avoid an all-pairs comparison.
        """
        return tiles.filter_kept_rows(
            vectors, _identity_columns(), self._labelled(vectors, count_links=False)
        )

    def _labelled(self, vectors: DataFrame, count_links: bool) -> DataFrame:
        key_length = min(
            max(
                (vectors.count() // self.bucket_vectors).bit_length(), _FEWEST_KEY_BITS
            ),
            _MOST_KEY_BITS,
        )
        tables = HashTables.design(key_length, self.min_cosine, self.recall, self.seed)
        embedding = F.col("embedding").cast("array<double>")
        indexed_df = vectors.select(
            F.monotonically_increasing_id().alias("row"),
            *_identity_columns(),
            embedding
        )
        items = materialize(
            map_batches(indexed_df, partial(self._profile, tables), _PROFILE_SCHEMA),
            "vectors",
        )
        duplicates = tiles.find_exact_duplicates(items)
        nodes = tiles.select_representatives(items, duplicates)
        memberships = nodes.select(
            "node", "band", "signature", F.explode("groups").alias("group")
        )
        node_vectors = nodes.select("node", "copies", "vector")
        join = tiles.TileJoin(
            tables.screen, self._verify, lambda _: node_vectors, F.lit(self.cell_nodes)
        )
        links = (
            join.all_links(memberships)
            if count_links
            else join.connecting_links(memberships, self.crowd_nodes)
        )
        return tiles.label_items(
            items.select(*_ITEM_COLUMNS), duplicates, links, "vec_id"
        )

    def _profile(
        self, tables: HashTables, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        """Compute the digest, band, signature and LSH buckets of each vector, or nulls if the vector is invalid.

        The band is twice the dimension, so that vectors of different dimensions never share a tile.
        """
        for batch in batches:
            dims = to_numpy_array(pc.list_value_length(batch["embedding"]).fill_null(0))
            is_valid = np.zeros(batch.num_rows, bool)
            for dim in np.unique(dims[dims > 0]).tolist():
                indices = np.flatnonzero(dims == dim)
                vectors = _to_matrix(batch["embedding"].take(indices))
                is_valid[indices] = np.isfinite(vectors).all(axis=1) & vectors.any(
                    axis=1
                )
                indices, vectors = indices[is_valid[indices]], _rescale_vectors(
                    vectors[is_valid[indices]]
                )
                if len(indices):
                    hyperplanes = np.random.default_rng(
                        [self.seed, dim]
                    ).standard_normal((dim, SIGNATURE_BITS))
                    signs = vectors @ hyperplanes > 0
                    yield {
                        **{name: batch[name].take(indices) for name in _ITEM_COLUMNS},
                        "digest": [xxh3_128_digest(vector) for vector in vectors],
                        "band": np.full(len(indices), 2 * dim),
                        "vector": to_list_array(vectors),
                        "signature": [
                            bits.tobytes() for bits in np.packbits(signs, axis=1)
                        ],
                        "groups": to_list_array(tables.buckets(signs)),
                    }
            invalid = batch.filter(~is_valid)
            null_columns = dict.fromkeys(
                ("digest", "band", "vector", "signature", "groups"),
                [None] * invalid.num_rows,
            )
            yield {**{name: invalid[name] for name in _ITEM_COLUMNS}, **null_columns}

    def _verify(self, batch: pa.RecordBatch, candidates: np.ndarray) -> np.ndarray:
        vectors = _to_matrix(batch["vector"])
        dot_products = vectors @ vectors.T
        squared_norms = np.diagonal(dot_products)
        return candidates & (
            dot_products / np.sqrt(np.outer(squared_norms, squared_norms))
            >= self.min_cosine
        )


def _identity_columns() -> list[Column]:
    """Return the id and hash that identify a row. The array size is hashed because xxhash64 skips null elements."""
    return [
        F.col("vec_id").cast("long"),
        F.xxhash64("embedding", F.array_size("embedding")).alias("vector_hash"),
    ]


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list. Nulls become NaN."""
    return to_numpy_array(lists.flatten()).reshape(len(lists), -1)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to avoid overflow and underflow when squaring. Using a power of two avoids rounding error."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _unpack_signatures(batch: pa.RecordBatch) -> np.ndarray:
    packed = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint8)
    return np.unpackbits(packed).reshape(-1, SIGNATURE_BITS)
