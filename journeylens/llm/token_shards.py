"""Write documents as packed matrices of token ids that a trainer can memory-map.

A dataset is a directory with two NumPy files per shard, and a Parquet ``index`` with one row per document piece.

- ``shards/<shard>.ids.npy``: the token id matrix, with one right-padded sequence per row.
- ``shards/<shard>.segments.npz``: ``position_ids``, a matrix of the same shape that restarts from 0 with every piece
  and is 0 on padding, and ``cu_seqlens``. Row ``r`` has the cumulative lengths
  ``cu_seqlens[row_bounds[r]:row_bounds[r + 1]]``, from 0 up to its last non-padding token.

The index is committed by Spark and determines which shards belong to the dataset, so a failed task at worst leaves
orphaned files.
"""

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from journeylens.llm.tasks import Columns, map_batches, map_groups
from journeylens.llm.tokenizing import Vocabulary
from journeylens.sources.files import FileSystemClient
from journeylens.sources.frames import materialize_at

SHARD_TOKENS = 2**24
INDEX_SCHEMA = "doc_id long, piece int, start long, length long, shard string, row int, offset long"

_PIECES_PER_PART = 256


class _Piece(NamedTuple):
    doc_id: int | None
    number: int
    ids: np.ndarray


class CapacityTree:
    """Max segment tree of open bins, indexed by remaining capacity, for best-fit lookups in logarithmic time."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def put(self, bin_index: int, remaining: int) -> None:
        self._bins[remaining].append(bin_index)
        self._update(remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``length`` and return its index and remaining capacity, or None if no bin fits."""
        if self._greatest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._greatest[2 * node] < length)
        remaining = node - self._leaves
        bin_index = self._bins[remaining].pop()
        self._update(remaining)
        return bin_index, remaining

    def _update(self, remaining: int) -> None:
        node = self._leaves + remaining
        value = remaining if self._bins[remaining] else 0
        while node and self._greatest[node] != value:
            self._greatest[node] = value
            node, value = node // 2, max(value, self._greatest[node ^ 1])


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into bins using best-fit decreasing and return the item indices in each bin.

    ``lengths`` must be between 1 and ``capacity``.
    See Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
    """
    bins: list[list[int]] = []
    open_bins = CapacityTree(capacity)
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        bin_index, remaining = open_bins.take_tightest(lengths[item]) or (
            len(bins),
            capacity,
        )
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(item)
        if remaining > lengths[item]:
            open_bins.put(bin_index, remaining - lengths[item])
    return bins


def write_token_shards(
    docs: DataFrame,
    vocabulary: Vocabulary,
    output_dir: str,
    sequence_length: int,
    pad_id: int = 0,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Write ``docs`` as a new dataset in ``output_dir`` and return its index, with schema ``INDEX_SCHEMA``.

    No shuffle is needed: each task packs and writes a shard once it has buffered ``shard_tokens`` tokens. A document
    longer than a sequence is split into full-length pieces plus a remainder, without truncation. Token ids are stored
    as uint16 if they fit, otherwise as uint32. ``output_dir`` must be accessible to Arrow on the executors.

    A null or empty text encodes to just the end id. Duplicate rows and rows with a null id are all written. Pieces of
    equal length are packed in input order. Other columns are ignored, and empty input produces an empty index.
    """
    if sequence_length < 1 or pad_id < 0:
        raise ValueError("sequence_length must be positive, and pad_id not negative")
    fs_client = FileSystemClient(docs.sparkSession, output_dir)
    folder = fs_client.qualified(output_dir)
    fs_client.make_folder(f"{folder}/shards")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        id_dtype = np.dtype(
            "<u2" if max(vocabulary.largest_id, pad_id) < 2**16 else "<u4"
        )
        for shard_index, pieces in enumerate(
            _fill_shards(batches, vocabulary, id_dtype, sequence_length, shard_tokens)
        ):
            shard_prefix = f"{TaskContext.get().partitionId():07d}-{shard_index:04d}"
            yield _write_shard(pieces, folder, shard_prefix, sequence_length, pad_id)

    index = map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"), write_partition, INDEX_SCHEMA
    )
    return materialize_at(index, f"{folder}/index")


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read a dataset's index and add each piece's token ``ids`` from its shard, as little-endian uint32 bytes."""
    folder = FileSystemClient(spark, folder).qualified(folder)
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
    return map_groups(
        index,
        ["shard"],
        ["row", "offset"],
        partial(_read_shard, folder),
        f"{INDEX_SCHEMA}, ids binary",
    )


def _fill_shards(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    id_dtype: np.dtype,
    sequence_length: int,
    shard_tokens: int,
) -> Iterator[list[_Piece]]:
    pieces, n_tokens = [], 0
    for batch, encoded_docs in vocabulary.encode(batches):
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded_docs, strict=True):
            for piece_number, start in enumerate(range(0, len(ids), sequence_length)):
                pieces.append(
                    _Piece(
                        doc_id,
                        piece_number,
                        ids[start : start + sequence_length].astype(id_dtype),
                    )
                )
                n_tokens += len(pieces[-1].ids)
                if n_tokens >= shard_tokens:
                    yield pieces
                    pieces, n_tokens = [], 0
    if pieces:
        yield pieces


def _write_shard(
    pieces: Sequence[_Piece],
    folder: str,
    shard_prefix: str,
    sequence_length: int,
    pad_id: int,
) -> Columns:
    lengths = [len(piece.ids) for piece in pieces]
    sequences = sorted(best_fit_decreasing(lengths, sequence_length), key=min)
    positions = np.arange(
        sequence_length, dtype=np.min_scalar_type(sequence_length - 1)
    )
    ids = np.full((len(sequences), sequence_length), pad_id, pieces[0].ids.dtype)
    position_ids = np.zeros(ids.shape, positions.dtype)
    rows = [0] * len(pieces)
    offsets = [0] * len(pieces)
    cu_seqlens, row_bounds = [], [0]
    for row, piece_indices in enumerate(sequences):
        cu_seqlens.append(0)
        for piece_index in piece_indices:
            offset = cu_seqlens[-1]
            length = lengths[piece_index]
            ids[row, offset : offset + length] = pieces[piece_index].ids
            position_ids[row, offset : offset + length] = positions[:length]
            rows[piece_index], offsets[piece_index] = row, offset
            cu_seqlens.append(offset + length)
        row_bounds.append(len(cu_seqlens))

    segments = {
        "cu_seqlens": np.array(cu_seqlens, "<i4"),
        "row_bounds": np.array(row_bounds, "<i8"),
    }
    digest = xxhash.xxh3_64_hexdigest(
        ids, seed=xxhash.xxh3_64_intdigest(segments["cu_seqlens"])
    )
    shard_name = f"{shard_prefix}-{digest}"
    _write_atomically(
        f"{folder}/shards/{shard_name}.ids.npy", partial(np.save, arr=ids)
    )
    save_segments = partial(np.savez_compressed, position_ids=position_ids, **segments)
    _write_atomically(f"{folder}/shards/{shard_name}.segments.npz", save_segments)
    return {
        "doc_id": [piece.doc_id for piece in pieces],
        "piece": [piece.number for piece in pieces],
        "start": [piece.number * sequence_length for piece in pieces],
        "length": lengths,
        "shard": [shard_name] * len(pieces),
        "row": rows,
        "offset": offsets,
    }


def _read_shard(folder: str, index: pa.RecordBatch) -> Iterator[Columns]:
    file_system, path = _resolve_filesystem(
        f"{folder}/shards/{index['shard'][0].as_py()}.ids.npy"
    )
    with file_system.open_input_file(path) as file:
        matrix = np.load(file)
    for start in range(0, index.num_rows, _PIECES_PER_PART):
        batch = index[start : start + _PIECES_PER_PART].to_pydict()
        spans = zip(batch["row"], batch["offset"], batch["length"], strict=True)
        yield {
            **batch,
            "ids": [
                matrix[row, offset : offset + length].astype("<u4").tobytes()
                for row, offset, length in spans
            ],
        }


def _write_atomically(uri: str, write_fn: Callable[[BinaryIO], None]) -> None:
    """Write to a temporary file and move it into place, unless the target already exists.

    The file name includes a content hash, so a file from an earlier task attempt can be reused.
    """
    file_system, path = _resolve_filesystem(uri)
    if file_system.get_file_info(path).type == FileType.NotFound:
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        with file_system.open_output_stream(temp_path) as file:
            write_fn(file)
        file_system.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
