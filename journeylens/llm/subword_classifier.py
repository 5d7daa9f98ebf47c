"""A fastText-style text classifier using learned embeddings of hashed words and character n-grams.

A document is represented by the mean of its feature embeddings, from which a softmax layer predicts the label. See
Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeylens.llm.labels import sample_by_doc_id, with_texts
from journeylens.llm.tasks import Columns, map_batches, make_text_udf, iter_text_slices
from journeylens.llm.texts import TextBuffer, window_hashes

_NUM_CLASSES = 2
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_REPEATED_WORD_HASH = 0
_WEIGHTS_SCHEMA = "embeddings binary, output binary, bias binary"


@dataclass(frozen=True)
class SubwordHasher:
    """Hashes words, word bigrams and n-grams of ``shortest`` to ``longest`` characters into ``2 ** bits`` buckets.

    All bigrams of two identical words share one bucket, so word repetition is learned as a single feature.
    """

    bits: int = 18
    shortest: int = 2
    longest: int = 4

    def of(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's feature buckets, including duplicates. Null or empty text has only the boundary bigram."""
        texts = TextBuffer(column)
        spans = texts.words()
        hashes = texts.hashes(spans)
        bigrams = np.where(
            hashes[1:] == hashes[:-1], _REPEATED_WORD_HASH, window_hashes(hashes, 2)
        )
        words, bigrams = (
            spans.by_text((values >> 64 - self.bits).astype(np.uint32))
            for values in (hashes, bigrams)
        )
        for row, row_words, row_bigrams in zip(texts.rows, words, bigrams, strict=True):
            yield np.concatenate(
                [
                    row_words,
                    row_bigrams[: max(0, len(row_words) - 1)],
                    *self._character_runs(row),
                ]
            )

    def _character_runs(self, row: bytes) -> Iterator[np.ndarray]:
        ngram_hashes = code_points = np.frombuffer(
            f" {row.decode(errors='replace')} ".encode("utf-32-le"), "<u4"
        )
        ngram_hashes = ngram_hashes * _HASH_MULTIPLIER
        for length in range(2, self.longest + 1):
            ngram_hashes = (
                ngram_hashes[:-1] + code_points[length - 1 :]
            ) * _HASH_MULTIPLIER
            if length >= self.shortest:
                yield ngram_hashes >> 32 - self.bits


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and sample limits for training.

    Training runs in a single task on a sample of untruncated labelled documents, capped at ``max_rows`` rows or
    approximately ``max_bytes`` bytes.
    """

    max_rows: int = 4000
    max_bytes: int = 64 * 2**20
    dimensions: int = 8
    steps: int = 8000
    output_rate: float = 0.05
    embedding_rate: float = 400.0
    seed: int = 0
    subwords: SubwordHasher = SubwordHasher()


class Example(NamedTuple):
    """A training example: a document's distinct feature buckets, their relative frequencies and its label."""

    buckets: np.ndarray
    shares: np.ndarray
    label: int

    @classmethod
    def of(cls, features: np.ndarray, label: int) -> "Example":
        buckets, counts = np.unique(features, return_counts=True)
        return cls(buckets, (counts / max(1, len(features))).astype(np.float32), label)


@dataclass(frozen=True)
class SubwordClassifier:
    subwords: SubwordHasher
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        training: TrainingConfig = TrainingConfig(),
    ) -> "SubwordClassifier":
        """Train a classifier deterministically, using only the full text of each document.

        ``labels`` has a ``label`` of 0 or 1 per ``doc_id``. Duplicate IDs count once. If no documents are labelled,
        every score is 0.5.
        """
        sample_df = with_texts(
            sample_by_doc_id(
                labels.select("doc_id", "label"), training.max_rows, training.seed
            ),
            docs,
        )
        single_partition_df = sample_df.repartition(1).sortWithinPartitions(
            F.xxhash64("doc_id")
        )
        weights = map_batches(
            single_partition_df, partial(_train, training), _WEIGHTS_SCHEMA
        ).first()
        if weights is None:
            return cls.fit([], training)
        embeddings, output, bias = (
            np.frombuffer(buffer, np.float32) for buffer in weights
        )
        return cls(
            training.subwords,
            embeddings.reshape(-1, training.dimensions),
            output.reshape(-1, _NUM_CLASSES),
            bias,
        )

    @classmethod
    def fit(
        cls, examples: Sequence[Example], training: TrainingConfig
    ) -> "SubwordClassifier":
        """Minimize cross-entropy by SGD, one document per step, with learning rates decaying linearly to 0."""
        rng = np.random.default_rng(training.seed)
        embeddings = np.zeros(
            (2**training.subwords.bits, training.dimensions), np.float32
        )
        output = rng.normal(
            0, training.dimensions**-0.5, (training.dimensions, _NUM_CLASSES)
        ).astype(np.float32)
        bias = np.zeros(_NUM_CLASSES, np.float32)
        example_indices = (
            (rng.permutation(training.steps) % len(examples)).tolist()
            if examples
            else []
        )
        for step, example_index in enumerate(example_indices):
            buckets, frequencies, label = examples[example_index]
            vectors = embeddings.take(buckets, axis=0)
            doc_embedding = frequencies @ vectors
            error = -_softmax(doc_embedding @ output + bias)
            error[label] += 1
            error *= 1 - step / training.steps
            embeddings[buckets] = vectors + np.outer(
                frequencies, training.embedding_rate * (output @ error)
            )
            output += training.output_rate * np.outer(doc_embedding, error)
            bias += training.output_rate * error
        return cls(training.subwords, embeddings, output, bias)

    def score(self, docs: DataFrame, name: str = "score") -> DataFrame:
        """Add or replace column ``name`` with the probability of label 1, computed from the full ``text``.

        Null and empty texts get the same score. Rows are scored independently, without a shuffle.
        """
        broadcast_scorer = docs.sparkSession.sparkContext.broadcast(self.scorer())
        score_udf = make_text_udf(
            docs.sparkSession, lambda texts: broadcast_scorer.value(texts), "double"
        )
        return docs.withColumn(name, score_udf("text"))

    def scorer(self) -> partial[np.ndarray]:
        """Return a function that scores texts. Mean pooling is linear, so each bucket's logits are precomputed."""
        return partial(
            _score_texts,
            self.subwords,
            np.ascontiguousarray((self.embeddings @ self.output).T),
            self.bias,
        )


def _train(
    training: TrainingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    examples, bytes_read = [], 0
    for batch in iter_text_slices(batches):
        if bytes_read < training.max_bytes:
            examples += map(
                Example.of,
                training.subwords.of(batch["text"]),
                batch["label"].to_pylist(),
            )
        bytes_read += batch["text"].nbytes
    model = SubwordClassifier.fit(examples, training)
    yield {
        name: [getattr(model, name).tobytes()]
        for name in ("embeddings", "output", "bias")
    }


def _score_texts(
    subwords: SubwordHasher,
    logits_by_class: np.ndarray,
    bias: np.ndarray,
    texts: pa.Array,
) -> np.ndarray:
    logits = [
        [
            bucket_logits.take(features).sum() / max(1, len(features))
            for bucket_logits in logits_by_class
        ]
        for features in (buckets.astype(np.intp) for buckets in subwords.of(texts))
    ]
    return _softmax(np.array(logits, np.float64) + bias)[:, 1]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
