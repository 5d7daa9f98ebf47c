import random
from collections import Counter

import numpy as np
import pytest

from journeylens.llm.line_dedup import LineIndex, drop_repeated_lines
from journeylens.llm.perfect_hash import CountTable, PerfectHash
from journeylens.sources.frames import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    generate_text,
    make_documents_df,
)


def random_keys(n_keys: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**64, (n_keys, 2), np.uint64)


@pytest.mark.parametrize("count", [0, 1, 2, 65, 20_000])
def test_hash_is_minimal_perfect_and_unknown_keys_have_zero_count(count):
    keys = random_keys(count, seed=1)
    counts = np.arange(count) + 1
    table = CountTable.from_bytes(CountTable.build(keys, counts).to_bytes())
    assert sorted(table.hashing.slots(keys)) == list(range(count))
    assert table.hashing.words.nbytes * 8 <= 3.5 * count + 256
    assert (table.look_up(keys) == counts).all()
    assert not table.look_up(random_keys(5000, seed=2)).any()


def test_perfect_hash_distinguishes_partially_equal_keys_and_rejects_duplicates():
    keys = np.array([[7, 1], [7, 2], [8, 2]], np.uint64)
    assert sorted(PerfectHash.build(keys).slots(keys)) == [0, 1, 2]
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(keys[[0, 0, 1]])


@pytest.mark.parametrize("max_broadcast_keys", [0, 1000], ids=["routed", "broadcast"])
def test_line_dedup_matches_reference_implementation(spark, max_broadcast_keys):
    rng = random.Random(6)
    line_pool = [*[generate_text(rng, 3) for _ in range(60)], "", " ", "é", "ab"]
    formatters = [str, str.upper, " {}\t".format, "{}\r".format]
    texts = [
        "\n".join(
            rng.choice(formatters)(line)
            for line in rng.choices(line_pool, range(1, 65), k=rng.randint(1, 9))
        )
        for _ in range(120)
    ] + EDGE_CASE_TEXTS

    def normalize_line(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    lines_by_doc = [(text or "").split("\n") for text in texts]
    doc_frequencies = Counter(
        key
        for lines in lines_by_doc
        for key in set(map(normalize_line, lines))
        if len(key) >= 2
    )
    docs_df = make_documents_df(spark, texts)
    index = LineIndex.build(docs_df, min_documents=3, min_length=2, shard_keys=8)
    assert (
        index.n_keys == sum(count >= 3 for count in doc_frequencies.values())
        and index.n_shards > 3
    )

    retained = [
        [line for line in lines if doc_frequencies[normalize_line(line)] < 9]
        for lines in lines_by_doc
    ]
    expected = [
        (i, "\n".join(retained[i]), len(lines), len(lines) - len(retained[i]))
        for i, lines in enumerate(lines_by_doc)
    ]
    assert (
        sorted(index.drop_lines(docs_df, 9, max_broadcast_keys).collect()) == expected
    )
    with pytest.raises(ValueError, match="at least 3"):
        index.drop_lines(docs_df, 2)


def test_counts_duplicate_rows_separately_and_preserves_extra_columns(spark):
    rows = [(1, "menu\nstory", "x", "y")] * 2 + [
        (None, "menu\nonce\nonce\nonce", "x", "y")
    ]
    docs_df = create_small_df(
        spark, rows, "doc_id long, text string, cleaned string, n_lines string"
    )
    assert Counter(drop_repeated_lines(docs_df, min_documents=3).collect()) == {
        (1, "story", "x", 2, 1): 2,
        (None, "once\nonce\nonce", "x", 4, 1): 1,
    }
