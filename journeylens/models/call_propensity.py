"""Predict which failed digital interactions will lead to a call, to support proactive outreach."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeylens.functions.text import normalize_label
from journeylens.functions.time import seconds_between, utc_date, utc_hour
from journeylens.models.classifier import (
    log_scale,
    predict_probability,
    with_hashed_features,
)
from journeylens.operators.ordering import Ordering
from journeylens.plans.leakage import flag_led_to_call
from journeylens.plans.silver import MEMBER_GROUP, with_member_attributes
from journeylens.rules import DEFAULT_RULES, Rules
from journeylens.sources.frames import materialize

_FAILURE_COLUMNS = (
    "interaction_id",
    "member_id",
    "interaction_timestamp",
    "interaction_type",
    "outcome_clean",
    "session_duration_seconds",
)
_MEMBER_FEATURES = (*MEMBER_GROUP, "age_group")
_TOUCHPOINT_ORDERING = Ordering(
    ["member_id"], ["interaction_timestamp", "is_call", "touch_id"], row_id="touch_id"
)


def failures_with_history(
    digital: DataFrame, calls: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each failure that has an id, with the member's prior calls and failures and a ``led_to_call`` label."""
    failures = digital.filter("is_failure").dropna(subset="interaction_id")
    failure_touchpoints = failures.select(
        *_FAILURE_COLUMNS, F.xxhash64("failure_reason").alias("reason")
    )
    call_touchpoints = calls.select(
        "call_id", "member_id", F.col("call_timestamp").alias("interaction_timestamp")
    )
    touchpoints = (
        flag_led_to_call(failure_touchpoints, calls, rules)
        .unionByName(call_touchpoints, allowMissingColumns=True)
        .dropna(subset=["member_id", "interaction_timestamp"])
        .withColumns(
            {
                "is_call": F.isnull("interaction_id"),
                "touch_id": F.coalesce("interaction_id", "call_id"),
            }
        )
    )
    is_call = F.col("is_call")
    history = _TOUCHPOINT_ORDERING.scan(
        touchpoints,
        totals={
            "earlier_calls": is_call.cast("int"),
            "earlier_failures": (~is_call).cast("int"),
        },
        previous=["interaction_timestamp", "is_call"],
    )
    return history.filter(~is_call).drop("call_id", "touch_id", "is_call")


def predict_call_propensity(
    failures: DataFrame,
    members: DataFrame,
    score_from: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict the call probability for each ``failures_with_history`` row at or after ``score_from``.

    The training set ends one leakage window earlier, so that no label depends on the scoring period.
    """
    timestamp = F.col("interaction_timestamp")
    feature_columns = {
        "journey": normalize_label("interaction_type"),
        "outcome": F.col("outcome_clean"),
        "reason": F.col("reason").cast("string"),
        "hour": utc_hour(timestamp).cast("string"),
        "weekday": F.dayofweek(utc_date(timestamp)).cast("string"),
        "duration": log_scale("session_duration_seconds"),
        "calls": log_scale("earlier_calls"),
        "failures": log_scale("earlier_failures"),
        "calls_per_touch": (F.col("earlier_calls") + 1)
        / (F.col("earlier_calls") + F.col("earlier_failures") + 2),
        "pause": F.floor(
            log_scale(seconds_between("previous_interaction_timestamp", timestamp))
        ).cast("string"),
        "after_call": F.col("previous_is_call"),
        **{name: F.col(name) for name in _MEMBER_FEATURES},
    }
    enriched = materialize(
        with_member_attributes(failures, members, _MEMBER_FEATURES), "failures"
    )
    examples = with_hashed_features(enriched, feature_columns)
    train_df = examples.filter(timestamp < score_from - rules.leakage_window)
    scoring_df = examples.filter(timestamp >= score_from)
    predictions = predict_probability(
        train_df, scoring_df, "led_to_call", "call_probability", penalty=10
    )
    return predictions.select(
        "interaction_id",
        "member_id",
        "interaction_type",
        "led_to_call",
        "call_probability",
    )
