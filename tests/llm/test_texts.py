"""Test vectorized word hashing, shingling, text statistics and tokenization against reference implementations."""

import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from journeylens.llm import tokenizing
from journeylens.llm.shingles import shingle_sets
from journeylens.llm.tasks import map_groups, slice_by_bytes
from journeylens.llm.text_stats import count_texts
from journeylens.llm.texts import TextBuffer
from journeylens.llm.tokenizing import Encoder
from journeylens.session import temporary_settings
from tests.llm.corpus import EDGE_CASE_TEXTS, ascii_lower, split_words

TEXT_FRAGMENTS = [
    "a",
    "B",
    "abcdefgh",
    "é",
    "🙂",
    "7",
    "'s",
    "'",
    ".",
    "#",
    " ",
    " ",
    "\n",
    "\t",
    "\x1c",
    "\u00a0",
    "\u2003",
    "\u0085",
]
TEXTS = st.lists(
    st.none()
    | st.lists(st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"]), max_size=40).map(
        "".join
    ),
    min_size=1,
)
REPETITIVE_TEXTS = st.lists(
    st.lists(st.sampled_from(["a ", "a ", "a\n", "b "]), max_size=60).map("".join),
    min_size=1,
)

property_test_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=150
)


def column(texts: list[str | None]) -> pa.Array:
    return pa.array(texts, pa.string())


@property_test_settings
@given(TEXTS)
@example(EDGE_CASE_TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    text_buffer = TextBuffer(column(texts))
    spans = text_buffer.words()
    words = [word for text in texts for word in split_words(text)]
    hashes = text_buffer.hashes(spans).tolist()
    assert spans.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


@property_test_settings
@given(TEXTS | REPETITIVE_TEXTS, st.integers(1, 5))
@example(EDGE_CASE_TEXTS, 4)
def test_hashed_shingle_overlap_matches_word_ngram_overlap(texts, width):
    words_by_doc = [split_words(ascii_lower(text or "")) for text in texts]
    ngrams = [
        {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} - {()}
        for w in words_by_doc
    ]
    hashed = [set(shingles.tolist()) for shingles in shingle_sets(column(texts), width)]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in ngrams for b in ngrams
    ]


@property_test_settings
@given(REPETITIVE_TEXTS)
@example(EDGE_CASE_TEXTS)
def test_repeated_words_are_counted_within_each_text(texts):
    for text, stats in zip(texts, count_texts(column(texts)).to_pylist(), strict=True):
        words = split_words(text)
        ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        ngram_counts = Counter(ngrams)
        repeated_positions = {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(8)
        }
        assert stats["n_repeat_words"] == len(repeated_positions)
        assert stats["n_echoes"] == sum(
            word == previous for word, previous in zip(words[1:], words, strict=False)
        )


@pytest.fixture(
    scope="module",
    params=[("byte_bpe_50k", True), ("byte_bpe_50k", False), ("word_bpe_49k", True)],
    ids=str,
)
def encoder(request) -> Encoder:
    name, special_tokens_as_text = request.param
    return Encoder(
        Path(os.environ["TOKENIZER_DIR"], f"{name}.json").read_text(encoding="utf-8"),
        special_tokens_as_text,
    )


def assert_token_ids_match(encoder: Encoder, texts: list[str | None]) -> None:
    token_ids, end_offsets = encoder.encode(column(texts))
    expected = [
        encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(token_ids, end_offsets[:-1])
    ] == expected


@property_test_settings
@given(TEXTS | st.lists(st.text(), min_size=1))
@example(EDGE_CASE_TEXTS)
def test_fragment_encoding_matches_full_text_encoding(encoder, texts):
    assert_token_ids_match(encoder, texts)


def test_token_ids_are_correct_after_cache_eviction(encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED_BYTES", 200)
    for text in EDGE_CASE_TEXTS * 2:
        assert_token_ids_match(encoder, [text, "one two"])


def test_slice_by_bytes_splits_texts_into_contiguous_batches():
    slices = slice_by_bytes(
        column(["aaaa", None, "bb", "c" * 50, "", "d", "e"]), size=5
    )
    assert slices == [slice(0, 3), slice(3, 4), slice(4, 7)]


def test_map_groups_preserves_groups_across_arrow_batches(spark):
    input_df = spark.range(100).selectExpr("id", "least(id div 3, 20) AS key")
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        groups_df = map_groups(
            input_df,
            ["key"],
            ["id"],
            lambda group: [{"ids": [group["id"].to_pylist()]}],
            "ids array<long>",
        )
        actual = sorted(row.ids for row in groups_df.collect())
    assert actual == [
        *[[start, start + 1, start + 2] for start in range(0, 60, 3)],
        list(range(60, 100)),
    ]
