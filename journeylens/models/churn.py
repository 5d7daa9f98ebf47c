"""Predict member churn from journey events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeylens.functions.time import utc_date
from journeylens.models.classifier import (
    log_scale,
    predict_probability,
    with_hashed_features,
)
from journeylens.rules import Period
from journeylens.sources.frames import materialize

TEST_FOLD = 0

# Name of the negative-event count column for each channel.
BAD_EXPERIENCES = {
    "digital": "digital_failures",
    "call": "negative_calls",
    "survey": "detractor_surveys",
    "claim": "denied_claims",
    "pharmacy": "denied_fills",
}
_COUNT_COLUMNS = (
    "digital_events",
    "call_events",
    *BAD_EXPERIENCES.values(),
    "total_events",
    "recent_events",
)


def build_churn_features(
    members: DataFrame, events: DataFrame, period: Period
) -> DataFrame:
    """Build per-member recency, frequency and negative-event features up to the as-of date. Each call counts once."""
    event_date = utc_date("event_timestamp")
    channel = F.col("event_type")
    activity = (
        events.filter(event_date <= period.as_of)
        .groupBy("member_id")
        .agg(
            F.count_if(channel == "digital").alias("digital_events"),
            F.count_if(channel == "call").alias("call_events"),
            *[
                F.count_if((channel == event_type) & F.col("is_negative_event")).alias(
                    name
                )
                for event_type, name in BAD_EXPERIENCES.items()
            ],
            F.count("*").alias("total_events"),
            F.count_if(period.covers_instant("event_timestamp")).alias("recent_events"),
            F.datediff(F.lit(period.as_of), F.max(event_date)).alias(
                "days_since_last_event"
            ),
        )
    )
    profiles = members.dropna(subset="member_id").select(
        "member_id", "plan_type", "segment", "tenure_months"
    )
    return profiles.join(activity, "member_id", "left").fillna(0, subset=_COUNT_COLUMNS)


def predict_churn_propensity(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Predict every member's churn probability, training on the labelled members outside the test fold."""
    split = (
        F.when(F.isnull("churned"), "unlabelled")
        .when(F.col("fold") == TEST_FOLD, "test")
        .otherwise("train")
    )
    labelled = materialize(
        features.join(labels, "member_id", "left").withColumn("data_split", split),
        "churn",
    )
    feature_columns = {
        "plan": F.col("plan_type"),
        "segment": F.col("segment"),
        "silent": F.isnull("days_since_last_event"),
        **{
            name: log_scale(name)
            for name in (*_COUNT_COLUMNS, "tenure_months", "days_since_last_event")
        },
    }
    examples = with_hashed_features(labelled, feature_columns)
    train_df = examples.filter(F.col("data_split") == "train")
    predictions = predict_probability(
        train_df, examples, "churned", "churn_probability", penalty=5
    )
    return predictions.select("member_id", "data_split", "churned", "churn_probability")
