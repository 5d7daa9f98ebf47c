import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from journeylens.llm.embedding_dedup import EmbeddingDedup, HashTables
from journeylens.llm.jaccard import JaccardJoin
from journeylens.llm.tiles import TileJoin, label_items
from journeylens.sources.frames import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    brute_force_components,
    generate_text,
    make_documents_df,
    split_words,
)


def generate_near_duplicate_texts() -> list[str | None]:
    """Generate clusters of texts that differ by small edits, so many pairs fall near any similarity threshold."""
    rng = random.Random(7)
    texts = list(EDGE_CASE_TEXTS)
    footer = generate_text(rng, 40)
    for n_words, n_variants in [
        (3, 6),
        (9, 10),
        (25, 25),
        (60, 70),
        (150, 30),
        (700, 8),
    ]:
        cluster = [generate_text(rng, n_words).split()]
        for _ in range(n_variants):
            words = list(rng.choice(cluster))
            start = rng.choice([len(words), rng.randrange(len(words))])
            max_edit_words = 1 + n_words // 12
            replacement = generate_text(rng, rng.randint(0, max_edit_words)).split()
            words[
                start : start + rng.randint(0, min(max_edit_words, len(words) - 1))
            ] = replacement
            cluster.append(words)
        texts += [" ".join(words) for words in cluster]
    texts += [f"{generate_text(rng, rng.randint(0, 12))} {footer}" for _ in range(50)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(4, 85),
        JaccardJoin(5, 80, cell_nodes=7),
        JaccardJoin(1, 50),
        JaccardJoin(2, 100),
    ],
    ids=str,
)
def test_jaccard_join_matches_brute_force(spark, join):
    texts = generate_near_duplicate_texts()
    words_by_doc = [split_words(ascii_lower(text or "")) for text in texts]
    sets = [
        {tuple(w[i : i + join.width]) for i in range(max(1, len(w) - join.width + 1))}
        - {()}
        for w in words_by_doc
    ]
    expected = brute_force_components(
        len(texts),
        lambda a, b: bool(sets[a])
        and 100 * len(sets[a] & sets[b]) >= join.percent * len(sets[a] | sets[b]),
    )
    actual = sorted(join.components(make_documents_df(spark, texts)).collect())
    assert [(row.n_links, row.component_id) for row in actual] == expected
    assert [row.n_shingles for row in actual] == [len(shingles) for shingles in sets]
    assert all(row.kept == (row.doc_id == row.component_id) for row in actual)


def test_jaccard_threshold_is_inclusive_and_components_are_transitive(spark):
    words = [f"w{i}" for i in range(200)]
    chain = [" ".join(words[start : start + 37]) for start in range(0, 150, 3)]
    below_threshold = [
        " ".join(f"v{i}" for i in range(start, start + 36)) for start in (0, 3)
    ]
    actual = sorted(
        JaccardJoin(1, 85)
        .components(make_documents_df(spark, chain + below_threshold))
        .collect()
    )
    assert [row.component_id for row in actual] == [0] * 50 + [50, 51]
    assert [row.n_links for row in actual] == [1, *[2] * 48, 1, 0, 0]


def test_pruning_already_connected_pairs_in_large_buckets_preserves_components(spark):
    docs_df = make_documents_df(spark, generate_near_duplicate_texts())
    expected_df = JaccardJoin().components(docs_df).filter("kept").select("doc_id")
    deduplicated_df = (
        JaccardJoin(cell_nodes=6, crowd_nodes=12)
        .drop_near_copies(docs_df)
        .select("doc_id")
    )
    assert sorted(deduplicated_df.collect()) == sorted(expected_df.collect())


def test_connects_large_bucket_without_comparing_all_pairs(spark):
    comparison_count = spark.sparkContext.accumulator(0)

    def count_pairs(left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
        comparison_count.add(left.num_rows * right.num_rows)
        return np.ones((left.num_rows, right.num_rows), bool)

    members_df = spark.range(20_000).selectExpr(
        "id AS node", "0L AS group", "0 AS band"
    )
    join = TileJoin(
        count_pairs,
        lambda _, pairs: pairs,
        lambda _: members_df.selectExpr("node", "1L AS copies"),
        F.lit(50),
    )
    items_df = members_df.selectExpr("node AS row", "node AS id")
    empty_duplicates_df = items_df.selectExpr(
        "row", "row AS node", "1L AS copies"
    ).limit(0)
    components_df = label_items(
        items_df, empty_duplicates_df, join.connecting_links(members_df), "id"
    )
    assert components_df.groupBy("component_id").count().collect() == [(0, 20_000)]
    assert comparison_count.value < 150 * 20_000


def test_keeps_one_row_per_component_with_duplicate_and_null_ids(spark):
    rng = random.Random(8)
    text = generate_text(rng, 80)
    other_text = generate_text(rng, 80)
    rows = [
        (5, text),
        (5, text),
        (None, text),
        (7, text + " end"),
        (7, other_text),
        (8, None),
        (8, None),
        (None, "alone"),
    ]
    docs_df = create_small_df(
        spark,
        [(*row, "x") for row in rows],
        "doc_id long, text string, text_hash string",
    )
    actual = Counter(JaccardJoin().drop_near_copies(docs_df).collect())
    assert actual == {
        (5, text, "x"): 1,
        (7, other_text, "x"): 1,
        (8, None, "x"): 2,
        (None, "alone", "x"): 1,
    }


def make_embeddings_df(spark, vectors):
    return create_small_df(
        spark, enumerate(vectors), "vec_id long, embedding array<double>"
    )


def test_embedding_components_match_brute_force(spark):
    rng = np.random.default_rng(9)
    centroids = rng.standard_normal((12, 32))[
        rng.choice(12, 400, p=[0.34, *[0.06] * 11])
    ]
    vectors = centroids + rng.uniform(0, 0.6, (400, 1)) * rng.standard_normal((400, 32))
    vectors[:30] = vectors[30]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    dedup = EmbeddingDedup(recall=1 - 1e-9, bucket_vectors=8, cell_nodes=32)
    actual = sorted(
        dedup.components(make_embeddings_df(spark, vectors.tolist())).collect()
    )
    assert [
        (row.n_links, row.component_id) for row in actual
    ] == brute_force_components(400, lambda a, b: cosines[a, b] >= 0.9)


def test_high_recall_and_no_false_positives_near_cosine_threshold(spark):
    rng, vectors = np.random.default_rng(10), []
    for cosine in [0.9001] * 600 + [0.8999] * 200:
        base, orthogonal = np.linalg.qr(rng.standard_normal((64, 2)))[0].T
        vectors += [
            base.tolist(),
            (cosine * base + (1 - cosine**2) ** 0.5 * orthogonal).tolist(),
        ]
    actual = sorted(
        EmbeddingDedup(bucket_vectors=4)
        .components(make_embeddings_df(spark, vectors))
        .collect()
    )
    assert sum(row.n_links for row in actual[:1200]) >= 0.99 * 1200
    assert not any(row.n_links for row in actual[1200:])


def test_embeddings_match_by_direction_with_extreme_magnitudes_and_duplicate_ids(spark):
    rows = [
        (3, [1e300, 1e300]),
        (3, [1e300, 1e300]),
        (None, [1e-310, 1e-310]),
        (4, [-1.0, -1.0]),
    ]
    vectors_df = create_small_df(
        spark,
        [(*row, 0) for row in rows],
        "vec_id long, embedding array<double>, node int",
    )
    assert Counter(EmbeddingDedup().components(vectors_df).collect()) == Counter(
        [(3, 2, 3, True), (3, 2, 3, False), (None, 2, 3, False), (4, 0, 4, True)]
    )


def test_keeps_one_vector_per_component_in_large_buckets(spark):
    rng = np.random.default_rng(11)
    centroids = rng.standard_normal((3, 32))[rng.choice(3, 150, p=[0.7, 0.2, 0.1])]
    vectors = centroids + rng.uniform(0, 0.7, (150, 1)) * rng.standard_normal((150, 32))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    root_ids = {
        root_id
        for _, root_id in brute_force_components(
            150, lambda a, b: unit_vectors[a] @ unit_vectors[b] >= 0.9
        )
    }

    rows = list(enumerate(vectors.tolist()))
    rows += [
        rows[0],
        (None, rows[0][1]),
        (None, [*rows[0][1], None]),
        (200, None),
        (200, None),
    ]
    vectors_df = create_small_df(
        spark,
        [(*row, "x") for row in rows],
        "vec_id long, embedding array<double>, whole string",
    )
    deduplicated_df = EmbeddingDedup(
        recall=1 - 1e-9, cell_nodes=16, crowd_nodes=40
    ).drop_near_copies(vectors_df)
    assert deduplicated_df.dtypes == vectors_df.dtypes
    assert Counter(row.vec_id for row in deduplicated_df.collect()) == Counter(
        [*root_ids, None, 200, 200]
    )


def test_longer_lsh_keys_require_more_hash_tables():
    table_counts = [
        len(HashTables.design(key_length, 0.9, 0.99, seed=0).key_bits)
        for key_length in (4, 12, 20)
    ]
    assert table_counts == sorted(set(table_counts))
