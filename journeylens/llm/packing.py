"""Pack documents into as few training sequences as possible, using the minimum bin slack heuristic."""

import zlib
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from journeylens.llm.tasks import (
    Columns,
    to_list_array,
    map_batches,
    map_groups,
    to_numpy_array,
)
from journeylens.llm.tokenizing import Vocabulary
from journeylens.operators.joins import broadcast_if_small
from journeylens.sources.frames import materialize

PIECES_PER_POOL = 32_768

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_SEQUENCE_SCHEMA = "sequence_id long, input_ids array<int>, doc_ids array<long>, starts array<long>, lengths array<long>"
_SEQUENCE_BITS = 24
_TOKENS_PER_PART = 2**20
_ACCEPTED_SLACK_SHARES = (1 / 512, 1 / 256, 1 / 128, 1 / 64)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    phase: Column | None = None,
    pool_pieces: int = PIECES_PER_POOL,
) -> DataFrame:
    """Compute a packing layout that assigns every token to a sequence of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split: the first piece holds the remainder and the others are full.
    The result has one row per piece: ``doc_id``, a zero-based ``piece`` index, its ``start`` in the document,
    ``length``, ``ids_crc32`` (a checksum of its token ids as little-endian 32-bit integers), ``sequence_id``, its
    ``offset`` in that sequence (pieces are contiguous), and a ``row_id`` that distinguishes duplicate documents.

    Only lengths are shuffled, never tokens. Pieces are hash-partitioned into pools of about ``pool_pieces``, each
    packed by one task, with an overhead of about one partially filled sequence per pool. ``phase`` is an integer per
    document, such as a curriculum stage: sequences never mix phases, and their ids increase with the phase.

    A null or empty text yields only the end token. Duplicate rows and rows with a null id are each packed. A null
    phase defaults to 0. Pieces of equal length are placed in input order. Other columns are ignored, and empty input
    returns no rows.
    """
    pooled = _build_pooled_pieces(
        docs, vocabulary, capacity, phase, pool_pieces, with_ids=False
    )
    schema = f"{_PIECE_SCHEMA}, sequence_id long, offset long, row_id long"
    return map_groups(
        pooled, ["pool"], ["row_id", "piece"], partial(_pack_pool, capacity), schema
    )


def pack_token_ids(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    phase: Column | None = None,
    pool_pieces: int = PIECES_PER_POOL,
) -> DataFrame:
    """Build packed token sequences with the layout that ``pack_documents`` returns for the same arguments.

    The result has one row per ``sequence_id``, with its unpadded ``input_ids`` and parallel arrays describing its
    pieces in order: ``doc_ids``, ``starts`` within those documents, and ``lengths``. Nulls and duplicates are handled
    as in ``pack_documents``.

    Tokens are shuffled once. A task holds one pool in memory, at most about ``pool_pieces * capacity`` tokens.
    """
    pooled = _build_pooled_pieces(
        docs, vocabulary, capacity, phase, pool_pieces, with_ids=True
    )
    return map_groups(
        pooled,
        ["pool"],
        ["row_id", "piece"],
        partial(_fill_sequences, capacity),
        _SEQUENCE_SCHEMA,
    )


def _build_pooled_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    phase: Column | None,
    pool_pieces: int,
    with_ids: bool,
) -> DataFrame:
    """Split documents into pieces and assign each piece to a ``pool`` for packing."""
    if capacity < 1 or not 1 <= pool_pieces <= 2 ** (_SEQUENCE_BITS - 1):
        raise ValueError(
            "capacity must be positive, and pool_pieces between 1 and 8 million"
        )
    indexed_docs = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        F.coalesce(F.lit(phase).cast("long"), F.lit(0)).alias("phase"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    schema = f"{_PIECE_SCHEMA}, phase long, row_id long" + (
        ", ids array<int>" if with_ids else ""
    )
    pieces = materialize(
        map_batches(
            indexed_docs,
            partial(_split_documents, vocabulary, capacity, with_ids),
            schema,
        ),
        "pieces",
    )

    pools = pieces.groupBy("phase").agg(
        F.ceil(F.count("*") / pool_pieces).alias("pools")
    )
    pools = pools.withColumn(
        "first_pool", F.sum("pools").over(Window.orderBy("phase")) - F.col("pools")
    )
    pool_id = F.col("first_pool") + F.pmod(
        F.xxhash64("row_id", "piece"), F.col("pools")
    )
    with_pools = pieces.join(broadcast_if_small(materialize(pools, "pools")), "phase")
    return with_pools.select(*pieces.drop("phase").columns, pool_id.alias("pool"))


def pack_minimum_slack(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin and offset of each item. All ``lengths`` must be between 1 and ``capacity``.

    Each bin is seeded with the longest remaining item, which must be packed anyway, and filled with the combination
    that minimises slack. Exact fits can exhaust the short items too early, so if the bin count exceeds the lower bound
    set by the total length, packing is retried with small slack tolerances and the result with the fewest bins is
    returned (Fleszar and Hindi, 2002).
    """
    best = _fill_bins(lengths, capacity, 0)
    for accepted_slack in sorted(
        {int(fraction * capacity) for fraction in _ACCEPTED_SLACK_SHARES} - {0}
    ):
        if best[0].max(initial=0) * capacity >= lengths.sum():
            best = min(
                best,
                _fill_bins(lengths, capacity, accepted_slack),
                key=lambda packing: packing[0].max(initial=0),
            )
    return best


def _fill_bins(
    lengths: np.ndarray, capacity: int, accepted_slack: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one packing pass and return the bin and offset of each item.

    A combination of lengths remains the best fit until its items run out, so it is reused without another search.
    """
    sorted_indices = np.argsort(lengths, kind="stable")
    unique_lengths, first_indices, counts = np.unique(
        lengths[sorted_indices], return_index=True, return_counts=True
    )
    next_index = dict(zip(unique_lengths.tolist(), first_indices.tolist(), strict=True))
    available = dict(
        zip(unique_lengths[::-1].tolist(), counts[::-1].tolist(), strict=True)
    )

    bins = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    n_bins = 0
    while available:
        longest = next(iter(available))
        candidates = available | {longest: available[longest] - 1}
        combination = [
            longest,
            *find_best_subset_sum(candidates, capacity - longest, accepted_slack),
        ]
        repeats = min(
            available[length] // count for length, count in Counter(combination).items()
        )
        offset = 0
        for length in combination:
            items = sorted_indices[next_index[length] : next_index[length] + repeats]
            bins[items], offsets[items] = np.arange(n_bins, n_bins + repeats), offset
            offset += length
            next_index[length] += repeats
            available[length] -= repeats
            if not available[length]:
                del available[length]
        n_bins += repeats
    return bins, offsets


def find_best_subset_sum(
    length_counts: Mapping[int, int], capacity: int, accepted_slack: int = 0
) -> list[int]:
    """Return the lengths with the largest sum up to ``capacity``, given ``length_counts`` ordered longest first.

    Bit ``s`` of ``reachable`` is set if a subset of the items seen so far sums to ``s``. The search stops at the first
    sum within ``accepted_slack`` of ``capacity``, which saves short items for gaps that nothing else can fill.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in length_counts.items():
        if reachable >> max(1, capacity - accepted_slack):
            break
        for _ in range(min(count, capacity // length)):
            steps.append((length, reachable))
            reachable |= (reachable << length) & capacity_mask

    remaining = reachable.bit_length() - 1
    selected = []
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> remaining & 1:
            selected.append(length)
            remaining -= length
    return selected[::-1]


def _split_documents(
    vocabulary: Vocabulary,
    capacity: int,
    with_ids: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for batch, encoded_docs in vocabulary.encode(batches):
        pieces = [
            (
                row_index,
                token_ids[start:end],
                piece_index,
                start,
                end - start,
                zlib.crc32(token_ids[start:end]),
            )
            for row_index, token_ids in enumerate(encoded_docs)
            for piece_index, (start, end) in enumerate(
                pairwise(_split_offsets(len(token_ids), capacity))
            )
        ]
        row_indices, piece_tokens, *piece_metadata = zip(*pieces, strict=True)
        doc_metadata = batch.drop_columns("text").take(list(row_indices))
        yield {
            **dict(zip(doc_metadata.column_names, doc_metadata.columns, strict=True)),
            **dict(
                zip(
                    ("piece", "start", "length", "ids_crc32"),
                    piece_metadata,
                    strict=True,
                )
            ),
            "ids": to_list_array(piece_tokens) if with_ids else None,
        }


def _split_offsets(length: int, capacity: int) -> Sequence[int]:
    return [0, *range(length % capacity or capacity, length + 1, capacity)]


def _assign_positions(
    capacity: int, pool: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence id and offset of each piece in a pool."""
    bins, offsets = pack_minimum_slack(to_numpy_array(pool["length"]), capacity)
    # Bins are created longest piece first. Renumber them by their first piece to restore document order.
    first_pieces = np.unique(bins, return_index=True)[1]
    return (pool["pool"][0].as_py() << _SEQUENCE_BITS) + np.argsort(
        np.argsort(first_pieces)
    )[bins], offsets


def _pack_pool(capacity: int, pool: pa.RecordBatch) -> Iterator[Columns]:
    sequence_ids, offsets = _assign_positions(capacity, pool)
    yield {
        **dict(zip(pool.column_names, pool.columns, strict=True)),
        "sequence_id": sequence_ids,
        "offset": offsets,
    }


def _fill_sequences(capacity: int, pool: pa.RecordBatch) -> Iterator[Columns]:
    sequence_ids, offsets = _assign_positions(capacity, pool)
    order = np.lexsort((offsets, sequence_ids))
    batch_size = max(1, _TOKENS_PER_PART // capacity)
    for indices in np.split(
        order, np.flatnonzero(offsets[order] == 0)[batch_size::batch_size]
    ):
        pieces = pool.take(indices)
        bounds = np.append(np.flatnonzero(offsets[indices] == 0), len(indices)).astype(
            np.int32
        )
        yield {
            "sequence_id": sequence_ids[indices[bounds[:-1]]],
            "input_ids": pa.ListArray.from_arrays(
                to_numpy_array(pieces["ids"].offsets)[bounds], pieces["ids"].values
            ),
            "doc_ids": pa.ListArray.from_arrays(bounds, pieces["doc_id"]),
            "starts": pa.ListArray.from_arrays(bounds, pieces["start"]),
            "lengths": pa.ListArray.from_arrays(bounds, pieces["length"]),
        }
