"""Document label utilities: validation, holdout folds and size-limited training samples."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OVERSAMPLE_MARGIN = 100


@dataclass(frozen=True)
class Fold:
    """A hash-based fold: the documents where ``crc32(str(doc_id)) % modulus == remainder``."""

    modulus: int
    remainder: int

    def holds(self) -> Column:
        """Return a predicate for whether a row's ``doc_id`` is in the fold; false for null ids."""
        return (F.crc32(F.col("doc_id").cast("string")) % self.modulus).eqNullSafe(
            self.remainder
        )


def binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``label`` of 0 or 1 per ``doc_id``, dropping nulls, other values and ids with conflicting labels."""
    raw_labels = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    valid_labels = raw_labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.filter(F.col("label") == F.col("highest")).drop("highest")


def sample_by_doc_id(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, using a seeded hash of ``doc_id``.

    Rows whose hash is too high to be sampled are filtered out first. Otherwise every partition would send its top
    rows to the single task that applies the limit.
    """
    sample_hash = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 1)
    prefilter_fraction = min(
        1.0, (2 * max_rows + _OVERSAMPLE_MARGIN) / max(1, df.count())
    )
    return (
        df.filter(sample_hash <= prefilter_fraction * 2**63)
        .orderBy(sample_hash)
        .limit(max_rows)
    )


def with_texts(sample: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``sample`` to its ``text`` in ``docs``, taking the maximum text for duplicate ids.

    ``sample`` is broadcast, so it should come from ``sample_by_doc_id``, which limits its size.
    """
    joined = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return joined.groupBy(*sample.columns).agg(F.max("text").alias("text"))
