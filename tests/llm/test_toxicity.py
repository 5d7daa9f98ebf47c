"""Tests for weakly supervised toxicity classification. All abusive texts and slang terms are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from journeylens.llm.label_model import LabelModel
from journeylens.llm.terms import hash_words
from journeylens.llm.toxicity import ToxicityClassifier
from journeylens.llm.voters import Panel
from journeylens.sources.frames import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, make_documents_df

INSULTS = ["idiot", "moron", "scum", "worthless"]
SLANG = ["grulch", "zorbax", "quibnik", "fwumple"]


def generate_text_with_terms(
    rng: random.Random, terms: list[str], count: int = 4
) -> str:
    words = generate_text(rng, rng.randint(30, 120)).split() + (
        rng.choices(terms, k=count) if terms else []
    )
    rng.shuffle(words)
    return " ".join(words)


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(14)
    y_true = rng.random(200_000) < 0.2
    fire_rates = np.array([[0.02, 0.05, 0.01, 0.03, 0.2], [0.7, 0.6, 0.4, 0.8, 0.5]])
    votes = rng.random((len(y_true), 5)) < fire_rates[y_true.astype(int)]
    correlated_votes = votes[:, 4] ^ (rng.random(len(y_true)) < 0.02)
    vote_patterns, counts = np.unique(
        np.column_stack([votes, correlated_votes]), axis=0, return_counts=True
    )
    model = LabelModel.fit(vote_patterns, counts, np.zeros((len(vote_patterns), 2)))

    assert model.prevalence == pytest.approx(0.2, abs=0.01)
    assert model.fire_rates[:, :5] == pytest.approx(fire_rates, abs=0.015)
    assert model.accuracies[:5] == pytest.approx(
        [y_true[fired].mean() for fired in votes.T], abs=0.02
    )
    assert model.correlations[4, 5] > 0.9 > 0.02 > abs(model.correlations[0, 1])
    p_single, p_correlated = model.posterior(
        np.array([[0, 0, 0, 0, 1, 0], [0, 0, 0, 0, 1, 1]], bool)
    )
    assert p_correlated == pytest.approx(p_single, abs=0.02)


def test_labeling_functions_match_whole_words_ignoring_case_and_punctuation():
    panel = Panel.standard(hash_words(["grulch"]))
    texts = [
        None,
        "scumble the idiom",
        "“IDIOT”, he said",
        "Shut up, you are such a moron, moron###",
        "«grulch»",
    ]
    votes = panel.unpack(panel.vote(pa.array(texts)))
    assert [set(np.array(panel.names)[fired]) for fired in votes] == [
        set(),
        set(),
        {"name_calling_any"},
        {"name_calling_any", "name_calling_habitual", "direct_insult", "dismissal"},
        {"mined_words_1_any"},
    ]


def score_texts(
    spark, classifier: ToxicityClassifier, texts: list[str | None]
) -> np.ndarray:
    return np.array(
        [
            row.score
            for row in classifier.score(make_documents_df(spark, texts))
            .orderBy("doc_id")
            .collect()
        ]
    )


def test_classifier_learns_out_of_lexicon_slang_without_labels(spark):
    rng = random.Random(15)
    texts = [
        generate_text_with_terms(rng, INSULTS + SLANG if i % 6 == 0 else [], count=6)
        for i in range(900)
    ]
    classifier = ToxicityClassifier.train(
        make_documents_df(spark, texts),
        create_small_df(spark, [], "doc_id long, label int"),
    )
    assert (
        score_texts(
            spark,
            classifier,
            [generate_text_with_terms(rng, SLANG, count=6) for _ in range(20)],
        ).min()
        > 0.5
    )
    assert (
        score_texts(
            spark,
            classifier,
            [generate_text_with_terms(rng, []) for _ in range(200)] + EDGE_CASE_TEXTS,
        ).max()
        < 0.3
    )


def test_classifier_learns_toxicity_from_labels_without_lexicon_overlap(spark):
    rng = random.Random(16)
    labels = [int(i % 7 == 0) for i in range(900)]
    texts = [generate_text_with_terms(rng, SLANG if label else []) for label in labels]
    docs_df = make_documents_df(spark, texts + EDGE_CASE_TEXTS)
    classifier = ToxicityClassifier.train(
        docs_df.union(docs_df),
        create_small_df(spark, enumerate(labels[:300]), "doc_id long, label int"),
    )
    assert (
        (score_texts(spark, classifier, texts[300:]) >= 0.7) == labels[300:]
    ).mean() >= 0.99
