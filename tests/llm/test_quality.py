"""Tests for the quality rules and classifier, using clean and deliberately corrupted synthetic text."""

import math
import random
import zlib

import pytest
from pyspark.sql import functions as F

from journeylens.llm.labels import Fold, binary_labels
from journeylens.llm.quality_rules import (
    POOLED_STRATUM,
    QualityRules,
    binomial_tail,
    binomial_upper_bound,
)
from journeylens.llm.subword_classifier import SubwordClassifier, TrainingConfig
from journeylens.sources.frames import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, make_documents_df

LABELS_SCHEMA = "doc_id long, label int"


def generate_text_with_symbols(rng: random.Random, n_symbols: int) -> str:
    return generate_text(rng, 100).replace(" ", "# ", n_symbols)


def test_drops_missing_and_conflicting_labels(spark):
    rows = [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (3, 0), (None, 1), (4, 7)]
    assert sorted(
        binary_labels(
            create_small_df(spark, rows, "doc_id long, quality int"), "quality"
        ).collect()
    ) == [(1, 1), (3, 0)]


def test_assigns_folds_by_crc32_of_doc_id(spark):
    held_out_ids = {
        row.doc_id
        for row in spark.range(-5, 40)
        .toDF("doc_id")
        .filter(Fold(4, 2).holds())
        .collect()
    }
    assert held_out_ids == {
        doc_id for doc_id in range(-5, 40) if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }


def test_binomial_bounds_are_exact():
    for errors, trials, rate in [
        (0, 59, 0.05),
        (3, 40, 0.2),
        (12, 12, 0.5),
        (40, 900, 0.05),
    ]:
        expected = sum(
            math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
            for k in range(errors + 1)
        )
        assert binomial_tail(errors, trials, rate) == pytest.approx(expected)
    assert binomial_upper_bound(0, 100, 0.05) == pytest.approx(1 - 0.05**0.01)
    assert binomial_tail(7, 200, binomial_upper_bound(7, 200, 0.01)) == pytest.approx(
        0.01
    )


def test_each_stratum_meets_false_rejection_bound_on_held_out_documents(spark):
    """Good source code has as many symbols as low-quality prose, so the prose threshold must be relaxed for code."""
    rng = random.Random(11)
    specs = [
        ("prose", 1, 0, 4, 900),
        ("prose", 0, 15, 40, 1500),
        ("code", 1, 0, 45, 700),
        ("code", 0, 85, 99, 60),
    ]
    rows = [
        (
            generate_text_with_symbols(rng, rng.randint(min_symbols, max_symbols)),
            stratum,
            label,
        )
        for stratum, label, min_symbols, max_symbols, n_docs in [
            *specs,
            ("rare", 1, 30, 60, 30),
            (None, 1, 30, 60, 10),
        ]
        for _ in range(n_docs)
    ]
    docs_df = create_small_df(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        "doc_id long, text string, kept string, label int",
    )
    results = (
        QualityRules()
        .judge(docs_df, docs_df.filter("doc_id % 2 = 0"), F.col("kept"))
        .filter("doc_id % 2 = 1")
        .collect()
    )

    def compute_rejection_rate(stratum: str | None, label: int) -> float:
        is_rejected = [
            not row.kept for row in results if rows[row.doc_id][1:] == (stratum, label)
        ]
        return sum(is_rejected) / len(is_rejected)

    assert (
        max(
            compute_rejection_rate(stratum, 1)
            for stratum in ("prose", "code", "rare", None)
        )
        <= 0.05
    )
    assert compute_rejection_rate("prose", 0) == compute_rejection_rate("code", 0) == 1
    assert {row.stratum for row in results} == {"prose", "code", POOLED_STRATUM}
    assert all(
        row.rejection_bound <= 0.05 and row.kept == (not row.broken_rules)
        for row in results
    )


def test_applies_only_base_rules_without_labels(spark):
    rng = random.Random(12)
    passage = " ".join(f"p{i}" for i in range(15))
    at_limit, over_limit = (
        f"{passage} {' '.join(map(str, range(count)))} {passage}" for count in (70, 69)
    )
    docs_df = make_documents_df(
        spark,
        [
            None,
            generate_text(rng, 19),
            generate_text(rng, 20),
            generate_text_with_symbols(rng, 99),
            at_limit,
            over_limit,
        ],
    )
    result_df = (
        QualityRules()
        .judge(
            docs_df.union(docs_df),
            create_small_df(spark, [], LABELS_SCHEMA),
            F.lit(None),
        )
        .orderBy("doc_id")
    )
    assert [row.kept for row in result_df.collect()][::2] == [
        False,
        False,
        True,
        True,
        True,
        False,
    ]


def test_classifier_detects_corrupted_text_and_is_deterministic(spark):
    rng = random.Random(13)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: " ".join(word for word in text.split()[:8] for _ in range(6)),
    ]
    labels = [int(rng.random() < 0.7) for _ in range(600)]
    texts = [
        (str if label else rng.choice(corruptions))(
            generate_text(rng, rng.randint(10, 80))
        )
        for label in labels
    ]
    docs_df = make_documents_df(spark, texts + EDGE_CASE_TEXTS)
    labels_df = create_small_df(spark, enumerate(labels[:400]), LABELS_SCHEMA)
    config = TrainingConfig(max_rows=300, steps=3000)
    classifier = SubwordClassifier.train(docs_df, labels_df, config)
    scores = [
        row.score
        for row in classifier.score(docs_df.withColumn("score", F.lit("old")))
        .orderBy("doc_id")
        .collect()
    ]
    assert (
        sum(
            (score >= 0.5) == label
            for score, label in zip(scores[400:], labels[400:], strict=False)
        )
        >= 196
    )
    assert all(0 <= score <= 1 for score in scores) and scores[600] == scores[601]

    retrained = SubwordClassifier.train(
        docs_df.union(docs_df).repartition(3), labels_df, config
    )
    assert [
        row.score
        for row in retrained.score(docs_df.repartition(7)).orderBy("doc_id").collect()
    ] == scores


def test_classifier_returns_neutral_scores_without_labels(spark):
    docs_df = make_documents_df(spark, ["some text", None])
    assert [
        row.score
        for row in SubwordClassifier.train(
            docs_df, create_small_df(spark, [], LABELS_SCHEMA)
        )
        .score(docs_df)
        .collect()
    ] == [0.5] * 2
