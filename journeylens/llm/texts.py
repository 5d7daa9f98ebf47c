"""Word tokenization and hashing utilities, as Spark expressions and vectorized NumPy operations."""

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_BLOCK_BYTES = 8
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(_BLOCK_BYTES + 1)], np.uint64
)


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def utf8_rows(column: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating null as empty."""
    return (
        column.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every output bit depends on all input bits."""
    mixed = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of each sliding window of ``width`` items, indexed by start position."""
    n_windows = max(0, len(hashes) - width + 1)
    combined = np.full(n_windows, width, np.uint64)
    for offset in range(width):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]


def indices_within_groups(counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(count)`` for each count: ``[2, 3]`` gives ``[0, 1, 0, 1, 2]``."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


class Spans(NamedTuple):
    """Byte ranges in a ``TextBuffer``. The spans of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """Row index of the text containing each span."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def by_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Split per-span ``values`` into one array per text."""
        return np.split(values, self.bounds[1:-1])


class TextBuffer:
    """A batch of texts in one contiguous UTF-8 byte array, with a line feed before and after each text."""

    def __init__(self, column: pa.Array, lower: bool = False):
        self.rows = utf8_rows(column)
        joined = b"\n".join([b"", *self.rows, b"\n" * _BLOCK_BYTES])
        self.data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
        self.bounds = np.cumsum([1, *[len(row) + 1 for row in self.rows]])

    def between(self, first: str, last: str) -> np.ndarray:
        """Return a mask of the bytes in the character range ``first`` to ``last``, inclusive."""
        return self.data - np.uint8(ord(first)) <= ord(last) - ord(first)

    def in_words(self) -> np.ndarray:
        """Return a mask of the word bytes, meaning everything except ASCII whitespace."""
        return (self.data != ord(" ")) & ~self.between("\t", "\r")

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text. The mask must exclude line feeds."""
        return np.array(
            [
                np.count_nonzero(row_mask)
                for row_mask in np.split(mask, self.bounds[1:-1])
            ],
            np.int64,
        )

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the contiguous spans of bytes selected by ``mask``. The mask must exclude line feeds."""
        edges = np.flatnonzero(mask[1:] != mask[:-1])
        starts, ends = edges[0::2] + 1, edges[1::2] + 1
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def words(self) -> Spans:
        return self.runs(self.in_words())

    def hashes(self, spans: Spans) -> np.ndarray:
        """Return a 64-bit hash of each span's full contents, read in 8-byte blocks."""
        blocks = np.ndarray(
            len(self.data) - _BLOCK_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        lengths = spans.ends - spans.starts
        first_blocks = (
            blocks[spans.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, _BLOCK_BYTES)]
        )
        hashes = mix64(first_blocks + lengths.astype(np.uint64) * GOLDEN_RATIO_64)

        long_spans = np.flatnonzero(lengths > _BLOCK_BYTES)
        n_extra_blocks = (lengths[long_spans] - 1) // _BLOCK_BYTES
        span_indices = np.repeat(long_spans, n_extra_blocks)
        offsets = (indices_within_groups(n_extra_blocks) + 1) * _BLOCK_BYTES
        byte_masks = _LOW_BYTE_MASKS[
            np.minimum(lengths[span_indices] - offsets, _BLOCK_BYTES)
        ]
        extra_blocks = blocks[spans.starts[span_indices] + offsets] & byte_masks
        np.add.at(
            hashes,
            span_indices,
            mix64(
                extra_blocks
                + offsets.astype(np.uint64) * GOLDEN_RATIO_64
                + hashes[span_indices]
            ),
        )
        return hashes
