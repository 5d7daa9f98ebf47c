"""Model scoring queries. Trained models persist their scores and write holdout metrics to ``<name>_quality``."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from journeylens.models import call_propensity as calling
from journeylens.models import churn, journey_risk, sentiment, themes
from journeylens.models.classifier import evaluate_predictions
from journeylens.plans.records import Records
from journeylens.rules import DEFAULT_RULES, YEAR_END, Period, Rules
from journeylens.sources.feeds import CALLS, DIGITAL, SURVEYS, read_input
from journeylens.sources.tables import output_table

log = logging.getLogger(__name__)


def _save_and_evaluate(
    scores_df: DataFrame,
    output_dir: str | None,
    name: str,
    label: str,
    probability: Column,
) -> DataFrame:
    spark = scores_df.sparkSession
    scores_table = output_table(spark, output_dir, name)
    metrics_table = output_table(spark, output_dir, f"{name}_quality")
    scores_table.replace(scores_df)
    scores_df = scores_table.read()
    eval_df = (
        scores_df.filter(F.col("data_split") == "test")
        if "data_split" in scores_df.columns
        else scores_df
    )
    metrics_table.replace(evaluate_predictions(eval_df, label, probability))
    if log.isEnabledFor(logging.INFO):
        log.info("%s: %s", name, metrics_table.read().first().asDict())
    return scores_df


def churn_features(
    spark: SparkSession, data_dir: str, period: Period = YEAR_END
) -> DataFrame:
    """Build per-member recency, frequency and negative-experience features across five channels."""
    records = Records.in_folder(spark, data_dir)
    return churn.build_churn_features(
        records.members(), records.event_log(calls_once=True), period
    )


def churn_propensity(
    spark: SparkSession,
    data_dir: str,
    period: Period = YEAR_END,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict each member's churn probability."""
    labels_df = read_input(spark, data_dir, "churn_labels")
    scores_df = churn.predict_churn_propensity(
        churn_features(spark, data_dir, period), labels_df
    )
    return _save_and_evaluate(
        scores_df, output_dir, "churn_propensity", "churned", F.col("churn_probability")
    )


def call_propensity(
    spark: SparkSession,
    data_dir: str,
    period: Period = YEAR_END,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict the probability of a call after each recent failed digital attempt."""
    records = Records.in_folder(spark, data_dir, rules)
    attempts_df = records.attempts(through="session_duration_seconds")
    failures_df = calling.failures_with_history(
        attempts_df, records.call_times(), rules
    )
    scores_df = calling.predict_call_propensity(
        failures_df, records.members(), period.start, rules
    )
    return _save_and_evaluate(
        scores_df,
        output_dir,
        "call_propensity",
        "led_to_call",
        F.col("call_probability"),
    )


def journey_call_risk(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the probability that each digital step leads to a call, directly or after any number of retries."""
    events_df = Records.in_folder(spark, data_dir, rules).event_log(
        [DIGITAL, CALLS], calls_once=True
    )
    return journey_risk.call_probabilities(
        journey_risk.count_transitions(events_df, rules)
    )


def feedback_sentiment(
    spark: SparkSession,
    data_dir: str,
    period: Period = YEAR_END,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict a sentiment score for each survey comment and flag the strongly negative ones."""
    surveys_df = Records.in_folder(spark, data_dir).current(
        SURVEYS, through="feedback_text"
    )
    scores_df = sentiment.feedback_sentiment(surveys_df, period.since, rules)
    detractor_probability = (1 - F.col("sentiment_score")) / 2
    return _save_and_evaluate(
        scores_df,
        output_dir,
        "feedback_sentiment",
        "is_detractor",
        detractor_probability,
    )


def feedback_themes(
    spark: SparkSession, data_dir: str, period: Period = YEAR_END
) -> DataFrame:
    """Extract recurring survey comment themes associated with lower loyalty and higher effort scores."""
    surveys_df = Records.in_folder(spark, data_dir).current(
        SURVEYS, through="feedback_text"
    )
    return themes.feedback_themes(surveys_df, period)
