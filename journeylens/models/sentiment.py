"""Sentiment scoring for written feedback, using the accompanying NPS scores as training labels."""

from datetime import date

from pyspark.ml.feature import HashingTF, NGram, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeylens.functions.scores import is_detractor
from journeylens.functions.text import fold_case, words
from journeylens.models.classifier import predict_probability
from journeylens.rules import DEFAULT_RULES, Rules
from journeylens.sources.frames import materialize

_HASHED_TERMS = 2**16


def _with_term_features(comments: DataFrame) -> DataFrame:
    """Add hashed unigram and bigram features for the full text. Bigrams distinguish "not helpful" from "helpful".

    Term counts are L2-normalized so that long comments do not get more extreme scores than short ones.
    """
    tokenized = comments.withColumn("words", words(fold_case("feedback_text")))
    with_bigrams = NGram(n=2, inputCol="words", outputCol="pairs").transform(tokenized)
    hasher = HashingTF(inputCol="terms", outputCol="counts", numFeatures=_HASHED_TERMS)
    term_counts = hasher.transform(
        with_bigrams.withColumn("terms", F.concat("words", "pairs"))
    )
    return Normalizer(inputCol="counts", outputCol="features").transform(term_counts)


def feedback_sentiment(
    surveys: DataFrame, test_from: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Score each comment from -1 (detractor) to 1 (non-detractor), training on surveys before ``test_from``."""
    split = (
        F.when(is_detractor().isNull() | F.isnull("survey_date"), "unlabelled")
        .when(F.col("survey_date") < test_from, "train")
        .otherwise("test")
    )
    labelled = surveys.dropna(subset=["survey_id", "feedback_text"]).select(
        "survey_id",
        split.alias("data_split"),
        is_detractor().alias("is_detractor"),
        "feedback_text",
    )
    examples = _with_term_features(materialize(labelled, "comments"))
    train_df = examples.filter(F.col("data_split") == "train")
    score = 1 - 2 * F.col("detractor_probability")
    return predict_probability(
        train_df, examples, "is_detractor", "detractor_probability", penalty=1
    ).select(
        "survey_id",
        "data_split",
        "is_detractor",
        score.alias("sentiment_score"),
        (score < rules.negative_sentiment_below).alias("is_negative"),
    )
