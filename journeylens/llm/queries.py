"""Predefined corpus queries. Each takes a Spark session and the directory containing the corpus tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from journeylens.llm import recipe
from journeylens.llm.embedding_dedup import EmbeddingDedup
from journeylens.llm.jaccard import JaccardJoin
from journeylens.llm.labels import Fold, binary_labels
from journeylens.llm.line_dedup import drop_repeated_lines
from journeylens.llm.packing import pack_documents
from journeylens.llm.quality_rules import QualityRules
from journeylens.llm.recipe import read_table
from journeylens.llm.texts import word_count
from journeylens.llm.token_shards import read_token_shards, write_token_shards
from journeylens.llm.tokenizing import Vocabulary
from journeylens.llm.toxicity import ToxicityClassifier
from journeylens.llm.url_filter import TemplateTree, looks_like_spam
from journeylens.sources.files import create_scratch_dir
from journeylens.sources.frames import materialize


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and position range in the training mix, ordered by first position."""
    sizes_df = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count("text").alias("size")
    )
    scheduled_df = recipe.build_curriculum().place(
        materialize(sizes_df, "sizes"), F.col("size")
    )
    first_position = F.get("positions", 0).alias("first_position")
    last_position = F.try_element_at("positions", F.lit(-1)).alias("last_position")
    mix_df = scheduled_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        first_position,
        last_position,
    )
    return mix_df.orderBy(F.col("first_position").asc_nulls_last(), "doc_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into as few training sequences as possible and return the position of each chunk."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(docs, recipe.vocabulary(spark), recipe.SEQUENCE_LENGTH).drop(
        "row_id"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules, calibrated per language."""
    labels = binary_labels(read_table(spark, data_dir, "labels"), "quality")
    return QualityRules().judge(
        read_table(spark, data_dir, "documents"), labels, F.col("lang")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with at least 85% Jaccard similarity on four-word shingles."""
    return JaccardJoin(width=4, percent=85).components(
        read_table(spark, data_dir, "documents")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality, excluding held-out labels from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return _select_predictions(
        recipe.train_quality_classifier(spark, data_dir).score(docs),
        recipe.QUALITY_HOLDOUT,
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of boilerplate lines dropped from each document and a digest of the remaining text."""
    cleaned_df = drop_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by the site rules, falling back to its host's path templates."""
    return TemplateTree().judge(
        read_table(spark, data_dir, "pages"), recipe.URL_RULES, looks_like_spam("html")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity with a weakly supervised classifier trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = recipe.load_training_labels(
        spark, data_dir, "toxic", recipe.TOXICITY_HOLDOUT
    )
    return _select_predictions(
        ToxicityClassifier.train(docs, labels).score(docs), recipe.TOXICITY_HOLDOUT
    )


def token_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as packed token ID matrices and return each chunk with a checksum of the written IDs."""
    shard_dir = output_dir or create_scratch_dir(spark, "token-shards")
    vocabulary = Vocabulary.load(spark, recipe.END_OF_TEXT_ID)
    write_token_shards(
        read_table(spark, data_dir, "documents"),
        vocabulary,
        shard_dir,
        recipe.SHARD_SEQUENCE_LENGTH,
    )
    return (
        read_token_shards(spark, shard_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of embeddings with cosine similarity of at least 0.9, and one to keep from each."""
    return EmbeddingDedup(min_cosine=0.9).components(
        read_table(spark, data_dir, "embeddings")
    )


def _select_predictions(scored_df: DataFrame, holdout: Fold) -> DataFrame:
    predicted = (F.col("score") >= recipe.MIN_SCORE).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", holdout.holds().alias("held_out"), "score", predicted
    )
