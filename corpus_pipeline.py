"""Filter, deduplicate, mix and pack raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output and the directory of corpus tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from journeylens.llm import recipe
from journeylens.llm.jaccard import JaccardJoin
from journeylens.llm.line_dedup import drop_repeated_lines
from journeylens.llm.packing import pack_documents
from journeylens.llm.texts import WORD_PATTERN
from journeylens.sources.files import create_scratch_dir
from journeylens.sources.frames import materialize_at

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter documents by quality classifier score. Null and empty texts get the same score."""
    scored_df = recipe.train_quality_classifier(spark, data_dir).score(
        docs.select(*DOCUMENT_COLUMNS)
    )
    return scored_df.filter(F.col("score") >= recipe.MIN_SCORE).select(
        *DOCUMENT_COLUMNS
    )


def remove_shared_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove lines that appear in ten or more documents and recompute ``n_chars``.

    Documents that lose all their words are dropped. Those that had none are kept, and null text becomes empty.
    """
    cleaned_df = drop_repeated_lines(docs.select(*DOCUMENT_COLUMNS), min_documents=10)
    filtered_df = cleaned_df.filter(
        (F.col("n_dropped") == 0) | F.col("text").rlike(WORD_PATTERN)
    )
    return filtered_df.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove near-duplicate documents, keeping the smallest id in each cluster.

    Clusters link documents with at least 80% Jaccard similarity on five-word shingles. Duplicate rows are reduced
    to one. Documents without words are not clustered and are kept.
    """
    return JaccardJoin(width=5, percent=80).drop_near_copies(
        docs.select(*DOCUMENT_COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample and order documents according to the training curriculum, excluding those without words."""
    return (
        recipe.build_curriculum()
        .training_order(docs.select(*DOCUMENT_COLUMNS))
        .select(*DOCUMENT_COLUMNS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign each chunk of each row a position in a training sequence. Null or empty text counts as one token.

    The input part files are numbered in curriculum order, so packing per file preserves that order.
    """
    file_number = F.regexp_extract(
        F.input_file_name(), r"/part-(\d+)[^/]*$", 1
    ).try_cast("long")
    return pack_documents(
        docs, recipe.vocabulary(spark), recipe.SEQUENCE_LENGTH, phase=file_number
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_shared_lines),
    ("ngram_jaccard_join", remove_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage's output is written as Parquet under ``output_dir`` and read back by the next stage.
    ``output_dir`` defaults to a scratch directory on shared storage.
    """
    base_dir = output_dir or create_scratch_dir(spark, "corpus")
    docs = recipe.read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_at(stage(spark, docs, data_dir), f"{base_dir}/{name}")
    return docs
