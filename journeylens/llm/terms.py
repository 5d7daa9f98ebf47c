"""Extract terms from texts and select those that predict a label.

A *term* is a sequence of letters with ASCII letters lowercased, or its *stem*: a prefix of a few bytes. Terms are
identified by 64-bit hashes, which are odd for stems and even for whole words.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journeylens.functions.numbers import round_stable
from journeylens.llm.tasks import Columns, map_batches, to_numpy_array, iter_text_slices
from journeylens.llm.texts import Spans, TextBuffer, sorted_unique

_STEM_BYTES = (5, 6, 7, 8)
_SMOOTHING_WORDS = 50
_FILTER_BITS = 18
_COUNT_SLICE_BYTES = 2 * 2**20

# UTF-8 lead bytes of Latin-1 symbols and general punctuation, mapped to their number of continuation bytes.
_SYMBOL_LEAD_BYTES = {0xC2: 1, 0xE2: 2}


class Terms(NamedTuple):
    """The hash and row index (``owners``) of each term occurrence in a batch of texts. ``n_words`` is per text."""

    hashes: np.ndarray
    owners: np.ndarray
    n_words: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, each_word_once: bool = False) -> "Terms":
        """Extract the words and stems of each text.

        With ``each_word_once``, words are deduplicated per text, and a stem occurs once per distinct word that has it.
        """
        texts = TextBuffer(column, lower=True)
        is_letter = texts.between("a", "z") | (texts.data >= 0x80)
        for lead_byte, n_continuation_bytes in _SYMBOL_LEAD_BYTES.items():
            is_letter[
                np.flatnonzero(texts.data == lead_byte)[:, None]
                + np.arange(n_continuation_bytes + 1)
            ] = False
        words = texts.runs(is_letter)
        word_hashes = texts.hashes(words) & ~np.uint64(1)
        word_rows = words.owners
        selected = slice(None)
        if each_word_once:
            selected = np.sort(
                np.unique(word_hashes + word_rows.astype(np.uint64), return_index=True)[
                    1
                ]
            )
        starts = words.starts[selected]
        lengths = (words.ends - words.starts)[selected]

        term_hashes = [word_hashes[selected]]
        term_rows = [word_rows[selected]]
        for length in _STEM_BYTES:
            long_words = np.flatnonzero(lengths > length)
            stems = Spans(
                starts[long_words],
                starts[long_words] + length,
                np.searchsorted(starts[long_words], texts.bounds),
            )
            term_hashes.append(texts.hashes(stems) | 1)
            term_rows.append(term_rows[0][long_words])
        return cls(
            np.concatenate(term_hashes).view(np.int64),
            np.concatenate(term_rows),
            words.counts,
        )

    @property
    def occurrence_weights(self) -> np.ndarray:
        """Length-normalized weight of one occurrence in each text, so a term must recur to matter in a long text."""
        return (self.n_words + _SMOOTHING_WORDS) ** -0.5

    def find(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and vocabulary index of each occurrence of a term in the sorted ``vocabulary``."""
        prefilter = np.zeros(2**_FILTER_BITS, bool)
        prefilter[vocabulary & 2**_FILTER_BITS - 1] = True
        candidates = np.flatnonzero(prefilter.take(self.hashes & 2**_FILTER_BITS - 1))
        vocab_indices = np.minimum(
            np.searchsorted(vocabulary, self.hashes[candidates]), len(vocabulary) - 1
        )
        is_match = vocabulary[vocab_indices] == self.hashes[candidates]
        return self.owners[candidates[is_match]], vocab_indices[is_match]


def hash_words(words: Sequence[str]) -> np.ndarray:
    """Return the sorted, distinct hashes of ``words``, excluding stems."""
    hashes = Terms.of(pa.array([" ".join(words)])).hashes
    return sorted_unique(hashes[~is_stem(hashes)])


def is_stem(hashes: np.ndarray) -> np.ndarray:
    return hashes & 1 == 1


def select_predictive_terms(
    sample_df: DataFrame, min_precision: float, min_g_statistic: float, max_terms: int
) -> np.ndarray:
    """Return the terms most strongly associated with label 1, ordered by descending G-statistic.

    ``sample_df`` is materialized and has a ``text`` and a ``label`` from 0 to 1 per row. The mean label over a term's
    occurrences must close at least ``min_precision`` of the gap between the base rate and 1, and pass a G-test
    against the base rate.
    """
    base_rate = sample_df.agg(F.avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        return np.zeros(0, np.int64)
    texts_df = sample_df.select("text", F.col("label").cast("double"))
    partial_counts_df = map_batches(
        texts_df, _count_terms, "term long, uses long, yes double"
    )
    term_stats_df = partial_counts_df.groupBy("term").agg(
        F.sum("uses").alias("uses"), (F.sum("yes") / F.sum("uses")).alias("rate")
    )

    def kl_term(rate: Column, expected: float) -> Column:
        return F.coalesce(rate * F.log(rate / expected), F.lit(0.0))

    g_statistic = (
        2
        * F.col("uses")
        * (
            kl_term(F.col("rate"), base_rate)
            + kl_term(1 - F.col("rate"), 1 - base_rate)
        )
    )
    meets_min_precision = F.col("rate") >= base_rate + min_precision * (1 - base_rate)
    predictive_df = term_stats_df.filter(
        meets_min_precision & (g_statistic >= min_g_statistic)
    )
    ranked_df = predictive_df.orderBy(round_stable(g_statistic).desc(), "term")
    return np.array(
        [row.term for row in ranked_df.select("term").take(max_terms)], np.int64
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in iter_text_slices(batches, _COUNT_SLICE_BYTES):
        terms = Terms.of(batch["text"], each_word_once=True)
        encoded = pa.array(terms.hashes).dictionary_encode()
        codes = to_numpy_array(encoded.indices)
        labels = to_numpy_array(batch["label"])[terms.owners]
        yield {
            "term": encoded.dictionary,
            "uses": np.bincount(codes),
            "yes": np.bincount(codes, labels).astype(float),
        }
