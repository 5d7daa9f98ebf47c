"""Build word shingle sets as sorted arrays of 64-bit hashes, and estimate each shingle's document frequency."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from journeylens.llm.tasks import Columns, map_batches, iter_text_slices
from journeylens.llm.texts import TextBuffer, sorted_unique, window_hashes
from journeylens.sources.frames import input_bytes

_FEWEST_COUNTER_BITS, _MOST_COUNTER_BITS = 14, 23
_INPUT_BYTES_PER_COUNTER = 256
_NUM_STRIPES = 256
_COUNTS_SCHEMA = "stripe long, counts binary"


def shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct hashes of each text's ``width``-word shingles, after lowercasing ASCII letters.

    A text with fewer than ``width`` words forms a single shingle. A text with no words has none.
    """
    texts = TextBuffer(column, lower=True)
    words = texts.words()
    hashes = texts.hashes(words)
    sets = []
    for word_hashes, windows in zip(
        words.by_text(hashes), words.by_text(window_hashes(hashes, width)), strict=True
    ):
        if len(word_hashes) >= width:
            sets.append(sorted_unique(windows[: len(word_hashes) - width + 1]))
        else:
            sets.append(
                window_hashes(word_hashes, len(word_hashes))
                if len(word_hashes)
                else word_hashes
            )
    return sets


@dataclass(frozen=True)
class Commonness:
    """Approximate shingle document frequencies, as log-scaled ``levels`` from 0 to 255.

    ``total`` is the sum of all shingle set sizes. Shingles are hashed into at most 8 million counters, so collisions
    can overestimate a frequency but never underestimate it.
    """

    levels: np.ndarray
    total: int

    @classmethod
    def measure(cls, docs: DataFrame, width: int) -> "Commonness":
        """Count the shingles in ``docs``. Each task's counters are split into stripes, then shuffled and summed."""
        bits = (input_bytes(docs) // _INPUT_BYTES_PER_COUNTER).bit_length()
        bits = min(max(bits, _FEWEST_COUNTER_BITS), _MOST_COUNTER_BITS)
        partial_counts_df = map_batches(
            docs.select("text"), partial(_count_shingles, width, bits), _COUNTS_SCHEMA
        )
        counts = np.zeros((_NUM_STRIPES, 2**bits // _NUM_STRIPES), np.uint32)
        merge_counts = partial(_merge_counts, counts.shape[1])
        for stripe, compressed in map_batches(
            partial_counts_df.repartition("stripe"), merge_counts, _COUNTS_SCHEMA
        ).collect():
            counts[stripe] = _decompress_counts(compressed, counts.shape[1])
        denoised_counts = (counts - counts.min()).astype(np.float32).ravel()
        return cls(
            (7 * np.log2(1 + denoised_counts)).astype(np.uint8),
            int(counts.sum(dtype=np.uint64)),
        )

    def of(self, shingles: np.ndarray) -> np.ndarray:
        return self.levels.take(
            _counter_indices(shingles, len(self.levels).bit_length() - 1)
        )


def _counter_indices(shingles: np.ndarray, bits: int) -> np.ndarray:
    return (shingles >> 64 - bits).view(np.int64)


def _count_shingles(
    width: int, bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    counts = np.zeros(2**bits, np.uint32)
    for batch in iter_text_slices(batches):
        np.add.at(
            counts,
            _counter_indices(np.concatenate(shingle_sets(batch["text"], width)), bits),
            np.uint32(1),
        )
    if counts.any():
        yield {
            "stripe": np.arange(_NUM_STRIPES),
            "counts": [
                _compress_counts(stripe) for stripe in counts.reshape(_NUM_STRIPES, -1)
            ],
        }


def _merge_counts(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for stripe, compressed in zip(
            batch["stripe"].to_pylist(), batch["counts"].to_pylist(), strict=True
        ):
            sums[stripe] = sums.get(stripe, 0) + _decompress_counts(
                compressed, length
            ).astype(np.uint64)
    yield {
        "stripe": list(sums),
        "counts": [
            _compress_counts(np.minimum(total, 2**32 - 1)) for total in sums.values()
        ],
    }


def _compress_counts(counts: np.ndarray) -> bytes:
    """Compress ``counts`` with zstd, splitting them into byte planes so the mostly zero high bytes compress well."""
    return pa.compress(
        counts.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(),
        "zstd",
        asbytes=True,
    )


def _decompress_counts(compressed: bytes, length: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(compressed, 4 * length, "zstd"), np.uint8
    ).reshape(4, -1)
    return np.ascontiguousarray(byte_planes.T).view("<u4").ravel()
