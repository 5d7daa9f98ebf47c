"""Per-document text statistics used by the quality rules."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from journeylens.llm.tasks import make_text_udf
from journeylens.llm.texts import GOLDEN_RATIO_64, TextBuffer, window_hashes

COUNT_DESCRIPTIONS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters out of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a run of eight that the text has more than once, its first occurrence included",
    "n_lines": "lines with a word",
    "n_capitals": "letters from A to Z",
    "n_digits": "digits from 0 to 9",
    "n_marks": "exclamation and question marks",
    "n_echoes": "words that equal the word before",
}

_REPEAT_WINDOW = 8


def text_counts(spark: SparkSession, text: Column | str) -> Column:
    """Return a struct column of the counts in ``COUNT_DESCRIPTIONS``. All are 0 for null or empty ``text``."""
    return make_text_udf(
        spark, count_texts, ", ".join(f"{name} long" for name in COUNT_DESCRIPTIONS)
    )(text)


def count_texts(column: pa.Array) -> pa.StructArray:
    texts = TextBuffer(column)
    word_mask = texts.in_words()
    words = texts.runs(word_mask)
    hashes = texts.hashes(words)
    word_rows = words.owners
    lines = [[line for line in row.split(b"\n") if line.strip()] for row in texts.rows]
    repeats_previous_word = (hashes[1:] == hashes[:-1]) & (
        word_rows[1:] == word_rows[:-1]
    )
    starts_code_point = texts.data & 0xC0 != 0x80
    counts = {
        "n_words": words.counts,
        "word_chars": texts.count(word_mask & starts_code_point),
        "n_symbols": [
            len(row) - len(row.translate(None, b"#*$%&|<>")) for row in texts.rows
        ],
        "n_dup_lines": [len(row_lines) - len(set(row_lines)) for row_lines in lines],
        "n_repeat_words": np.bincount(
            word_rows[_in_repeated_window(hashes, word_rows)], minlength=len(column)
        ),
        "n_lines": [len(row_lines) for row_lines in lines],
        "n_capitals": texts.count(texts.between("A", "Z")),
        "n_digits": texts.count(texts.between("0", "9")),
        "n_marks": [row.count(b"!") + row.count(b"?") for row in texts.rows],
        "n_echoes": np.bincount(
            word_rows[1:][repeats_previous_word], minlength=len(column)
        ),
    }
    return pa.StructArray.from_arrays(
        [pa.array(counts[name], pa.int64()) for name in COUNT_DESCRIPTIONS],
        list(COUNT_DESCRIPTIONS),
    )


def _in_repeated_window(hashes: np.ndarray, word_rows: np.ndarray) -> np.ndarray:
    windows = window_hashes(hashes, _REPEAT_WINDOW)
    window_starts = np.flatnonzero(
        word_rows[: len(windows)] == word_rows[_REPEAT_WINDOW - 1 :]
    )
    salted_hashes = (
        windows[window_starts]
        + word_rows[window_starts].astype(np.uint64) * GOLDEN_RATIO_64
    )
    order = np.argsort(salted_hashes)
    duplicate_indices = np.flatnonzero(np.diff(salted_hashes[order]) == 0)
    repeated_starts = window_starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_repeated = np.zeros(len(hashes), bool)
    for offset in range(_REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return is_repeated
