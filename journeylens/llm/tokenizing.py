"""Encode whole documents as token ids using a ``tokenizers`` vocabulary file."""

import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from journeylens.llm.tasks import to_numpy_array, iter_text_slices
from journeylens.llm.texts import utf8_rows

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

_SLICE_BYTES = 2 * 2**20
_MAX_REMEMBERED_BYTES = 32 * 2**20
_FRAGMENTS_PER_CALL = 8192

# Bytes that never start a whitespace character: visible ASCII, and the UTF-8 lead bytes that no Unicode
# whitespace character uses.
_IS_VISIBLE_LEAD_BYTE = np.zeros(256, bool)
_IS_VISIBLE_LEAD_BYTE[[*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = (
    True
)


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and the ``end_id`` token appended to every document."""

    definition: Broadcast
    end_id: int
    special_tokens_as_text: bool

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        end_id: int,
        path: str | None = None,
        special_tokens_as_text: bool = True,
    ) -> "Vocabulary":
        """Read ``path`` on the driver and broadcast it. Defaults to the byte-level tokenizer in ``$TOKENIZER_DIR``.

        With ``special_tokens_as_text``, special tokens that appear in a document are encoded as ordinary text.
        """
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        return cls(
            spark.sparkContext.broadcast(file.read_text(encoding="utf-8")),
            end_id,
            special_tokens_as_text,
        )

    @property
    def largest_id(self) -> int:
        return max(self.end_id, self._encoder().tokenizer.get_vocab_size() - 1)

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
        """Yield batch slices along with the token ids of each row's ``text``, as little-endian uint32 arrays."""
        for batch in iter_text_slices(batches, _SLICE_BYTES):
            ids, end_offsets = self._encoder().encode(batch["text"])
            terminated_ids = np.insert(ids.astype("<u4"), end_offsets, self.end_id)
            yield batch, np.split(
                terminated_ids, end_offsets[:-1] + np.arange(1, len(end_offsets))
            )

    def _encoder(self) -> "Encoder":
        return _get_shared_encoder(self.definition.value, self.special_tokens_as_text)


class Encoder:
    """Tokenizer wrapper that caches the token ids of repeated text fragments without changing the output.

    A byte-level tokenizer never merges across pre-tokenizer boundaries, so texts are split wherever neighbouring
    bytes alone guarantee such a boundary. For other tokenizers, each text is a single fragment.
    """

    def __init__(self, definition: str, special_tokens_as_text: bool = True):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = special_tokens_as_text
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        self._may_cut = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not config.get("normalizer")
        )
        added_tokens = config.get("added_tokens") or []
        active_tokens = [
            token
            for token in added_tokens
            if not (token["special"] and special_tokens_as_text)
        ]
        self._uncuttable = [token["content"].encode() for token in active_tokens]
        id_type = (
            pa.uint16() if self.tokenizer.get_vocab_size() <= 2**16 else pa.uint32()
        )
        self._known = pa.schema(
            {"fragment": pa.binary(), "ids": pa.list_(id_type)}
        ).empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's end offset in that array."""
        rows = utf8_rows(texts)
        data = b"".join(rows)
        row_offsets = np.cumsum([0, *map(len, rows)])
        is_boundary = (
            _find_safe_boundaries(data)
            if self._may_cut
            else np.zeros(len(data) + 1, bool)
        )
        for row, start in zip(rows, row_offsets.tolist(), strict=False):
            if any(token in row for token in self._uncuttable):
                is_boundary[start : start + len(row)] = False
        is_boundary[row_offsets] = True

        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        fragments = pa.Array.from_buffers(
            pa.binary(),
            len(boundaries) - 1,
            [None, *map(pa.py_buffer, (boundaries, data))],
        )
        dict_encoded = fragments.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return (
            to_numpy_array(ids.values),
            to_numpy_array(ids.offsets)[
                np.searchsorted(boundaries, row_offsets[1:].astype(np.int32))
            ],
        )

    def _ids_of(self, fragments: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct ``fragments``, tokenizing only cache misses.

        A full cache evicts its newer half, since the older half holds the frequent fragments.
        """
        if self._known.nbytes > _MAX_REMEMBERED_BYTES:
            self._known = self._known[: self._known.num_rows // 2]
        match_indices = pc.index_in(self._known["fragment"], fragments)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(fragments)), hit_indices)
        ids = self._known["ids"].filter(match_indices.is_valid()).chunks
        for start in range(0, len(miss_indices), _FRAGMENTS_PER_CALL):
            uncached = fragments.take(miss_indices[start : start + _FRAGMENTS_PER_CALL])
            strings = [
                fragment.decode(errors="replace") for fragment in utf8_rows(uncached)
            ]
            encodings = self.tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            ids.append(
                pa.array(
                    [encoding.ids for encoding in encodings], self._known["ids"].type
                )
            )
            self._known = pa.concat_tables(
                [self._known, pa.table({"fragment": uncached, "ids": ids[-1]})]
            )
        input_order = np.argsort(np.concatenate([hit_indices, miss_indices]))
        return (
            pa.chunked_array(ids, self._known["ids"].type)
            .combine_chunks()
            .take(input_order)
        )


@lru_cache(maxsize=1)
def _get_shared_encoder(definition: str, special_tokens_as_text: bool) -> Encoder:
    """Return the per-process encoder, single-threaded by default since Spark already runs a task on every core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition, special_tokens_as_text)


def _find_safe_boundaries(data: bytes) -> np.ndarray:
    """Return a mask of the offsets from 0 to ``len(data)`` where the byte-level pre-tokenizer is guaranteed to split.

    It splits after a run of letters, before a word's leading space, and around a single line feed between words.
    """
    padded = np.frombuffer(b"\0" + data + b"\0\0", np.uint8)
    is_letter = (padded | 0x20) - np.uint8(ord("a")) < 26
    is_visible = _IS_VISIBLE_LEAD_BYTE.take(padded)
    current = padded[1:-1]
    visible_before = is_visible[:-2]
    visible_after = is_visible[2:]
    is_word_end = is_letter[:-2] & ~is_letter[1:-1] & (current < 0x80)
    is_single_newline = (current == ord("\n")) & visible_before & visible_after
    return (
        is_word_end
        | ((current == ord(" ")) & visible_after)
        | is_single_newline
        | np.roll(is_single_newline, 1)
    )
