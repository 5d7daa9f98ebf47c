import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from journeylens.llm.packing import (
    find_best_subset_sum,
    pack_minimum_slack,
    pack_documents,
    pack_token_ids,
)
from journeylens.llm.token_shards import (
    best_fit_decreasing,
    read_token_shards,
    write_token_shards,
)
from journeylens.llm.tokenizing import Vocabulary
from journeylens.sources.frames import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, make_documents_df


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(2)
    exactly_two_sequences = " a" * 127
    return [
        *EDGE_CASE_TEXTS,
        exactly_two_sequences,
        *[generate_text(rng, rng.randint(1, 50)) for _ in range(200)],
    ]


def test_best_subset_sum_matches_brute_force():
    rng = random.Random(3)
    for _ in range(300):
        items, capacity = sorted(
            rng.choices(range(1, 25), k=rng.randint(0, 9)), reverse=True
        ), rng.randint(0, 60)
        subset_sums = [
            sum(subset)
            for size in range(len(items) + 1)
            for subset in combinations(items, size)
        ]
        best_subset = find_best_subset_sum(Counter(items), capacity)
        assert sum(best_subset) == max(
            total for total in subset_sums if total <= capacity
        )
        assert Counter(best_subset) <= Counter(items)


def test_minimum_slack_uses_fewer_bins_than_best_fit():
    lengths = [5, 4, 4, 3, 2, 2] * 20
    bin_ids, _ = pack_minimum_slack(np.array(lengths), 10)
    assert np.bincount(bin_ids, lengths).max() == 10
    assert bin_ids.max() + 1 < len(best_fit_decreasing(lengths, 10))


def test_segment_tree_best_fit_matches_linear_search():
    rng = random.Random(4)
    for capacity in (1, 7, 16, 100):
        lengths, loads = rng.choices(range(1, capacity + 1), k=300), []
        for length in sorted(lengths, reverse=True):
            best_fit_load = max(
                (load for load in loads if load + length <= capacity), default=0
            )
            if best_fit_load:
                loads.remove(best_fit_load)
            loads.append(best_fit_load + length)
        bins = best_fit_decreasing(lengths, capacity)
        assert sorted(sum(lengths[item] for item in items) for items in bins) == sorted(
            loads
        )
        assert sorted(item for items in bins for item in items) == list(range(300))


@pytest.mark.parametrize("pool_pieces", [150, 10_000])
def test_packs_every_token_exactly_once(spark, tokenizer, texts, pool_pieces):
    chunks = pack_documents(
        make_documents_df(spark, texts),
        Vocabulary.load(spark, 2),
        64,
        pool_pieces=pool_pieces,
    ).collect()
    chunks_by_doc = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for chunk in sorted(chunks):
        chunks_by_doc[chunk.doc_id].append(chunk[1:5])
        spans_by_sequence[chunk.sequence_id].append((chunk.offset, chunk.length))

    for doc_id, text in enumerate(texts):
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        spans = [
            (max(0, end - 64), end) for end in reversed(range(len(token_ids), 0, -64))
        ]
        expected = [
            (i, start, end - start, zlib.crc32(token_ids[start:end]))
            for i, (start, end) in enumerate(spans)
        ]
        assert chunks_by_doc[doc_id] == expected
    for sequence_spans in spans_by_sequence.values():
        offsets, lengths = zip(*sorted(sequence_spans), strict=True)
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)] and sum(
            lengths
        ) <= 64
    assert len(spans_by_sequence) <= 1.02 * sum(chunk.length for chunk in chunks) / 64


def test_packing_preserves_duplicate_rows_and_separates_phases(spark):
    rows = [
        (1, "a", 5, "x"),
        (1, "a", 5, "x"),
        (None, None, None, "x"),
        (2, "b", 9, "x"),
    ]
    docs_df = create_small_df(
        spark, rows, "doc_id long, text string, step int, sequence_id string"
    )
    chunks_df = pack_documents(
        docs_df, Vocabulary.load(spark, 2), 64, phase=F.col("step")
    ).orderBy("sequence_id", "offset")
    actual = [(row.doc_id, row.offset, row.length) for row in chunks_df.collect()]
    assert actual == [(None, 0, 1), (1, 0, 2), (1, 2, 2), (2, 0, 2)]


def test_packed_token_ids_match_packing_layout(spark, tokenizer, texts):
    rows = [*enumerate(texts), (5, texts[5]), (None, None)]
    docs_df = create_small_df(spark, rows, "doc_id long, text string").withColumn(
        "ids", F.lit("clash")
    )
    token_ids = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in rows
    }
    vocabulary = Vocabulary.load(spark, 2)
    expected = defaultdict(list)
    for chunk in sorted(
        pack_documents(docs_df, vocabulary, 64, pool_pieces=500).collect(),
        key=lambda row: row.offset,
    ):
        expected[chunk.sequence_id].append((chunk.doc_id, chunk.start, chunk.length))

    sequences = pack_token_ids(docs_df, vocabulary, 64, pool_pieces=500).collect()
    assert sorted(row.sequence_id for row in sequences) == sorted(expected)
    for row in sequences:
        chunks = list(zip(row.doc_ids, row.starts, row.lengths, strict=True))
        assert chunks == expected[row.sequence_id]
        assert row.input_ids == [
            token
            for doc_id, i, length in chunks
            for token in token_ids[doc_id][i : i + length]
        ]
    assert pack_token_ids(docs_df.limit(0), vocabulary, 64).collect() == []


@pytest.mark.parametrize(
    ("end_id", "id_type"), [(50256, np.uint16), (70_000, np.uint32)]
)
def test_shards_decode_to_original_texts(
    spark, tokenizer, texts, tmp_path, end_id, id_type
):
    output_dir = tmp_path / "a data set"
    docs_df = make_documents_df(spark, texts).withColumn("shard", F.lit("clash"))
    write_token_shards(
        docs_df,
        Vocabulary.load(spark, end_id),
        str(output_dir),
        64,
        pad_id=1,
        shard_tokens=3000,
    )
    chunks = sorted(read_token_shards(spark, str(output_dir)).collect())
    for doc_id, text in enumerate(texts):
        doc_chunks = [chunk for chunk in chunks if chunk.doc_id == doc_id]
        *token_ids, last = np.frombuffer(
            b"".join(chunk.ids for chunk in doc_chunks), "<u4"
        ).tolist()
        assert (tokenizer.decode(token_ids), last) == (text or "", end_id)
        assert [chunk.start for chunk in doc_chunks] == list(
            range(0, len(token_ids) + 1, 64)
        )

    lengths_by_shard = defaultdict(lambda: defaultdict(list))
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        lengths_by_shard[chunk.shard][chunk.row].append(chunk.length)
    assert len(list((output_dir / "shards").iterdir())) == 2 * len(lengths_by_shard) > 2
    for shard, lengths_by_row in lengths_by_shard.items():
        token_matrix = np.load(
            output_dir / "shards" / f"{shard}.ids.npy", mmap_mode="r"
        )
        segments = dict(np.load(output_dir / "shards" / f"{shard}.segments.npz"))
        assert (token_matrix.shape, token_matrix.dtype) == (
            (len(lengths_by_row), 64),
            id_type,
        )
        for row, lengths in lengths_by_row.items():
            first, last = segments["row_bounds"][row : row + 2]
            assert segments["cu_seqlens"][first:last].tolist() == [
                0,
                *accumulate(lengths),
            ]
            positions = [position for length in lengths for position in range(length)]
            assert segments["position_ids"][row].tolist() == positions + [0] * (
                64 - sum(lengths)
            )
            assert (token_matrix[row, sum(lengths) :] == 1).all()


def test_shards_preserve_duplicate_rows_and_null_ids(spark, tmp_path):
    docs_df = create_small_df(
        spark, [(1, "a"), (1, "a"), (None, None)], "doc_id long, text string"
    )
    index_df = write_token_shards(docs_df, Vocabulary.load(spark, 2), str(tmp_path), 8)
    assert Counter((row.doc_id, row.length) for row in index_df.collect()) == {
        (1, 2): 2,
        (None, 1): 1,
    }
