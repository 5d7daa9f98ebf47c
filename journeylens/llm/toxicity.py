"""Train a toxicity classifier with weak supervision; see Ratner et al., "Data Programming" (2016).

1. Mine lexicons from a sample to extend the built-in labelling functions (voters) to other languages and slang.
2. Apply the labelling functions to every document and fit a label model to estimate how reliable each one is.
3. Train a linear classifier, with one weight per term, on the label model's posterior probabilities.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journeylens.llm.label_model import LabelModel, sigmoid
from journeylens.llm.labels import sample_by_doc_id, with_texts
from journeylens.llm.tasks import (
    Columns,
    map_batches,
    to_numpy_array,
    make_text_udf,
    iter_text_slices,
)
from journeylens.llm.terms import Terms, select_predictive_terms
from journeylens.llm.voters import Panel
from journeylens.sources.frames import materialize, create_small_df

MAX_VOTERS = 20

_LEXICON_PRECISION = 0.6
_FEATURE_PRECISION = 0.3
_MIN_G_STATISTIC = 14.0
_DESCENT_STEPS = 400
_REGULARIZATION = 0.001
_FEATURES_SCHEMA = "doc_id long, label double, value double, places array<long>"


@dataclass(frozen=True)
class SupervisionConfig:
    """Sample and vocabulary size limits for training. Voting and scoring always cover all documents.

    Lexicons are mined from at most ``max_labelled_rows`` labelled documents. The classifier trains on at most
    ``max_training_rows``, half of them likely toxic, and uses at most ``max_terms`` terms besides those of the
    labelling functions. ``panel`` builds the labelling functions from the mined terms.
    """

    max_labelled_rows: int = 12_000
    max_training_rows: int = 12_000
    max_terms: int = 4000
    seed: int = 0
    panel: Callable[[np.ndarray], Panel] = Panel.standard


@dataclass(frozen=True)
class ToxicityClassifier:
    """Logistic regression with one weight for each term of the sorted ``vocabulary``."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float
    panel: Panel
    label_model: LabelModel

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: SupervisionConfig = SupervisionConfig(),
    ) -> "ToxicityClassifier":
        """Train on full document text only. ``labels`` has a ``label`` of 0 or 1 per ``doc_id`` and may be empty.

        Duplicate rows all contribute votes, but each id appears at most once in the training set. Rows with a null id
        only contribute votes, and other columns are ignored. Empty input produces a classifier that always scores 0.5.
        """
        gold_labels = labels.select("doc_id", "label")
        panel = config.panel(_mine_terms(docs, gold_labels, config))
        if len(panel.names) > MAX_VOTERS:
            raise ValueError(
                f"a panel may have at most {MAX_VOTERS} voters, which bounds the distinct ballots"
            )

        doc_votes = docs.select("doc_id", _compute_votes(docs, panel).alias("ballot"))
        votes_with_labels = materialize(
            doc_votes.join(gold_labels, "doc_id", "left"), "ballots"
        )
        label_model, posteriors = _fit_label_model(votes_with_labels, panel)
        soft_labels = votes_with_labels.filter(F.isnotnull("doc_id")).join(
            F.broadcast(posteriors), "ballot"
        )
        soft_labels = soft_labels.select(
            "doc_id", F.coalesce("label", "posterior").alias("label")
        )

        positives, negatives = (
            sample_by_doc_id(
                soft_labels.filter((F.col("label") >= 0.5) == is_positive),
                config.max_training_rows // 2,
                config.seed,
            )
            for is_positive in (True, False)
        )
        sample = _sample_texts(positives.unionByName(negatives), docs)
        predictive_terms = select_predictive_terms(
            sample, _FEATURE_PRECISION, _MIN_G_STATISTIC, config.max_terms
        )
        vocabulary = np.union1d(predictive_terms, panel.terms)
        return cls(vocabulary, *_fit_weights(sample, vocabulary), panel, label_model)

    def score(self, docs: DataFrame, output_column: str = "score") -> DataFrame:
        """Add or replace ``output_column`` with the probability that each document's full ``text`` is toxic.

        Null and empty texts get the lowest score. Rows are scored independently, without a shuffle.
        """
        score_fn = partial(_score_texts, self.vocabulary, self.weights, self.bias)
        return docs.withColumn(
            output_column, make_text_udf(docs.sparkSession, score_fn, "double")("text")
        )


def fit_logistic(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    n_features: int,
) -> tuple[np.ndarray, float]:
    """Fit logistic regression to a sparse COO matrix and ``labels`` in [0, 1], and return the weights and bias.

    Minimizes L2-regularized cross-entropy with Adam. Weights are constrained to be non-negative, so benign words
    cannot offset toxic ones and padding a text with them does little to lower its score.
    """
    parameters, first_moment, second_moment = (
        np.zeros(n_features + 1) for _ in range(3)
    )
    for step in range(1, _DESCENT_STEPS + 1):
        weights, bias = parameters[:-1], parameters[-1]
        errors = (
            sigmoid(np.bincount(rows, weights[columns] * values, len(labels)) + bias)
            - labels
        )
        gradient = np.append(
            np.bincount(columns, errors[rows] * values, n_features)
            + _REGULARIZATION * weights,
            errors.sum(),
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        parameters -= (
            (1 - step / _DESCENT_STEPS)
            * first_moment
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-9)
        )
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(parameters[-1])


def _compute_votes(docs: DataFrame, panel: Panel) -> Column:
    return make_text_udf(docs.sparkSession, panel.vote, "long")("text")


def _mine_terms(
    docs: DataFrame, gold_labels: DataFrame, config: SupervisionConfig
) -> np.ndarray:
    """Select terms that predict the gold labels, falling back to the built-in votes if no document is labelled."""
    sample = _sample_texts(
        sample_by_doc_id(gold_labels, config.max_labelled_rows, config.seed), docs
    )
    if sample.isEmpty():
        sampled_ids = sample_by_doc_id(
            docs.select("doc_id", F.lit(0).alias("label")),
            config.max_labelled_rows,
            config.seed,
        )
        is_flagged = _compute_votes(docs, config.panel(np.zeros(0, np.int64))) > 0
        sample = materialize(
            _sample_texts(sampled_ids, docs).withColumn(
                "label", is_flagged.cast("double")
            ),
            "flagged",
        )
    return select_predictive_terms(
        sample, _LEXICON_PRECISION, _MIN_G_STATISTIC, config.max_terms
    )


def _sample_texts(sampled_labels: DataFrame, docs: DataFrame) -> DataFrame:
    """Fetch and deduplicate the sampled texts, so rare words in heavily duplicated documents do not look predictive."""
    doc_id = F.min("doc_id").cast("long").alias("doc_id")
    label = F.max("label").cast("double").alias("label")
    return materialize(
        with_texts(sampled_labels, docs).groupBy("text").agg(doc_id, label), "sample"
    )


def _fit_label_model(
    votes_with_labels: DataFrame, panel: Panel
) -> tuple[LabelModel, DataFrame]:
    """Fit the label model and return it with the ``posterior`` of each distinct vote pattern (``ballot``).

    Each posterior is the model's estimate, updated with the gold labels observed for that pattern.
    """
    label_counts = [
        F.count_if(F.col("label").eqNullSafe(label)) for label in (None, 0, 1)
    ]
    counts = np.array(
        sorted(votes_with_labels.groupBy("ballot").agg(*label_counts).collect()),
        np.int64,
    ).reshape(-1, 4)
    votes = panel.unpack(counts[:, 0])
    model = LabelModel.fit(votes, counts[:, 1], counts[:, 2:])
    posteriors = (model.posterior(votes) + counts[:, 3]) / (
        1 + counts[:, 2:].sum(axis=1)
    )
    posterior_rows = zip(counts[:, 0].tolist(), posteriors.tolist(), strict=True)
    return model, create_small_df(
        votes_with_labels.sparkSession, posterior_rows, "ballot long, posterior double"
    )


def _fit_weights(sample: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, float]:
    """Extract sparse features in parallel, then fit the weights in one task. An empty sample gives zero weights."""
    features = map_batches(
        sample, partial(_extract_features, vocabulary), _FEATURES_SCHEMA
    )
    single_partition = features.repartition(1).sortWithinPartitions("doc_id", "label")
    fitted = map_batches(
        single_partition,
        partial(_fit_partition, len(vocabulary)),
        "weights array<double>, bias double",
    ).first()
    return (
        (np.array(fitted.weights), fitted.bias)
        if fitted
        else (np.zeros(len(vocabulary)), 0.0)
    )


def _extract_features(
    vocabulary: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in iter_text_slices(batches):
        terms = Terms.of(batch["text"])
        row_indices, term_indices = terms.find(vocabulary)
        order = np.argsort(row_indices, kind="stable")
        offsets = np.searchsorted(
            row_indices[order], np.arange(batch.num_rows + 1)
        ).astype(np.int32)
        terms_by_row = pa.ListArray.from_arrays(offsets, term_indices[order])
        yield {
            "doc_id": batch["doc_id"],
            "label": batch["label"],
            "value": terms.occurrence_weights,
            "places": terms_by_row,
        }


def _fit_partition(
    n_terms: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    rows = pa.concat_batches(list(batches))
    row_indices = to_numpy_array(rows["places"].value_parent_indices())
    term_indices = to_numpy_array(rows["places"].flatten())
    weights, bias = fit_logistic(
        row_indices,
        term_indices,
        to_numpy_array(rows["value"])[row_indices],
        to_numpy_array(rows["label"]),
        n_terms,
    )
    yield {"weights": [weights], "bias": [bias]}


def _score_texts(
    vocabulary: np.ndarray, weights: np.ndarray, bias: float, column: pa.Array
) -> np.ndarray:
    terms = Terms.of(column)
    row_indices, term_indices = terms.find(vocabulary)
    return sigmoid(
        np.bincount(row_indices, weights[term_indices], len(column))
        * terms.occurrence_weights
        + bias
    )
