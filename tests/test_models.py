"""Tests for model invariants and accuracy on held-out data. All survey comments are synthetic."""

import random
from collections import Counter, defaultdict
from itertools import zip_longest
from statistics import fmean

from pyspark.sql import functions as F
from pytest import approx

from journeylens.models import churn, journey_risk
from journeylens.models.call_propensity import failures_with_history
from journeylens.plans.records import Records
from journeylens.queries import predictions
from journeylens.queries.plain_sql import build_sql
from journeylens.rules import YEAR_END
from journeylens.sources.feeds import CALLS, DIGITAL, read_input
from journeylens.sources.tables import Table
from tests.builders import (
    DAY,
    HOUR,
    BASE_TIME,
    make_attempt,
    make_call,
    make_raw_row,
    member,
    values,
)
from tests.comparison import query_duckdb

SUBJECTS = [
    "refill desk",
    "payment page",
    "doctor finder",
    "welcome packet",
    "hold queue",
    "ride service",
]


def compute_roc_auc(labeled_scores: list[tuple[bool, float]]) -> float:
    positives, negatives = (
        [score for label, score in labeled_scores if label == target]
        for target in (True, False)
    )
    return fmean(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )


def make_survey(number: int, text: str, nps: int | None, days_ago: int = 20) -> dict:
    survey_date = (BASE_TIME - days_ago * DAY).date()
    return make_raw_row(
        survey_id=f"S{number:04d}",
        survey_date=survey_date,
        feedback_text=text,
        nps_score=nps,
    )


def test_churn_model_meets_accuracy_thresholds_and_reports_correct_metrics(
    spark, medium_dir, tmp_path
):
    scores_df = predictions.churn_propensity(
        spark, medium_dir, output_dir=str(tmp_path)
    )
    held_out = values(
        scores_df.filter("data_split = 'test'"), "churned", "churn_probability"
    )
    assert compute_roc_auc(held_out) >= 0.65
    assert (
        abs(fmean(probability - churned for churned, probability in held_out)) <= 0.07
    )
    reported_metrics = values(
        Table(spark, f"{tmp_path}/churn_propensity_quality").read(),
        "held_out_rows",
        "roc_auc",
    )
    assert reported_metrics == [
        (len(held_out), approx(compute_roc_auc(held_out), abs=0.001))
    ]


def test_churn_model_learns_injected_signal_and_scores_members_with_null_features(
    spark, tables
):
    churned_by_member = {f"M{i:03d}": i % 3 == 0 for i in range(150)}
    labels = [
        {"member_id": member_id, "churned": churned_by_member[member_id], "fold": i % 5}
        for i, member_id in enumerate(churned_by_member)
    ]
    data_dir = tables(
        members=[
            *map(member, churned_by_member),
            member(None),
            make_raw_row(member_id="blank"),
        ],
        call_center=[
            make_call(
                member_id=member_id,
                sentiment="negative" if churned_by_member[member_id] else None,
            )
            for member_id in [*churned_by_member] * 3
        ],
        churn_labels=[
            *labels,
            {"member_id": "blank", "fold": 1},
            {"member_id": "unknown", "churned": True, "fold": 1},
        ],
    )
    scores_df = predictions.churn_propensity(spark, data_dir)
    assert Counter(values(scores_df, "data_split")) == {
        "train": 120,
        "test": 30,
        "unlabelled": 1,
    }
    assert all(
        0 < probability < 1 for probability in values(scores_df, "churn_probability")
    )
    assert (
        compute_roc_auc(
            values(
                scores_df.filter("data_split = 'test'"), "churned", "churn_probability"
            )
        )
        == 1
    )


def test_held_out_labels_do_not_influence_churn_scores(spark, small_dir):
    features_df = predictions.churn_features(spark, small_dir)
    labels_df = read_input(spark, small_dir, "churn_labels")
    flipped_labels_df = labels_df.withColumn(
        "churned", F.col("churned") != (F.col("fold") == churn.TEST_FOLD)
    )
    baseline_scores, flipped_scores = (
        dict(
            values(
                churn.predict_churn_propensity(features_df, df),
                "member_id",
                "churn_probability",
            )
        )
        for df in (labels_df, flipped_labels_df)
    )
    assert baseline_scores == approx(flipped_scores, abs=1e-6)


def test_call_propensity_meets_auc_threshold(spark, medium_dir):
    assert (
        compute_roc_auc(
            values(
                predictions.call_propensity(spark, medium_dir),
                "led_to_call",
                "call_probability",
            )
        )
        >= 0.65
    )


def test_all_recent_messy_failures_are_scored_and_labels_match_brute_force(
    spark, messy_dir
):
    timestamp_columns = {
        "current_calls": "call_timestamp",
        "silver_digital_interactions": "interaction_timestamp",
    }
    calls, attempts = (
        [
            row
            for row in query_duckdb(messy_dir, build_sql(name)).to_pylist()
            if None not in (row["member_id"], row[column])
        ]
        for name, column in timestamp_columns.items()
    )

    def led_to_call(failure: dict) -> bool:
        member_call_times = [
            row["call_timestamp"]
            for row in calls
            if row["member_id"] == failure["member_id"]
        ]
        return any(
            0 * DAY < called_at - failure["interaction_timestamp"] <= DAY
            for called_at in member_call_times
        )

    scores_df = predictions.call_propensity(spark, messy_dir)
    assert sorted(values(scores_df, "interaction_id", "led_to_call")) == sorted(
        (row["interaction_id"], led_to_call(row))
        for row in attempts
        if row["is_failure"]
        and row["interaction_id"]
        and row["interaction_timestamp"] >= YEAR_END.start
    )
    assert all(
        0 < probability < 1 for probability in values(scores_df, "call_probability")
    )


def test_failure_features_use_only_prior_events(spark, tables):
    attempts = [
        make_attempt(BASE_TIME + offset) for offset in (-2 * DAY, -DAY, 0 * DAY, HOUR)
    ]
    records = Records.in_folder(
        spark, tables(call_center=[make_call()], digital_interactions=attempts)
    )
    failures_df = failures_with_history(
        records.attempts(through="session_duration_seconds"), records.call_times()
    )
    assert values(
        failures_df.orderBy("interaction_id"),
        "earlier_failures",
        "earlier_calls",
        "led_to_call",
    ) == [
        (0, 0, False),
        (1, 0, True),
        (2, 0, False),
        (3, 1, False),
    ]


def test_sentiment_identifies_detractors(spark, medium_dir):
    scores_df = predictions.feedback_sentiment(spark, medium_dir).filter(
        "data_split = 'test'"
    )
    assert (
        compute_roc_auc(
            [
                (label, -score)
                for label, score in values(scores_df, "is_detractor", "sentiment_score")
            ]
        )
        >= 0.75
    )


def test_sentiment_is_case_insensitive_and_does_not_truncate_long_text(spark, tables):
    training_surveys = [
        make_survey(i, *[("not helpful", 2), ("very helpful", 10)][i % 2])
        for i in range(100)
    ]
    filler = " ".join(f"w{i}" for i in range(3000))
    unlabelled = [
        "not helpful",
        "  NOT Helpful ",
        f"{filler} not helpful",
        f"{filler} very helpful",
    ]
    data_dir = tables(
        surveys=training_surveys
        + [make_survey(900 + i, text, None) for i, text in enumerate(unlabelled)]
    )
    scores_df = (
        predictions.feedback_sentiment(spark, data_dir)
        .filter("data_split = 'unlabelled'")
        .orderBy("survey_id")
    )
    lowercase_score, mixed_case_score, long_negative_score, long_positive_score = (
        values(scores_df, "sentiment_score")
    )
    assert lowercase_score == mixed_case_score < -0.5
    assert long_negative_score < long_positive_score


def test_sentiment_scores_every_messy_comment(spark, messy_dir):
    scored_rows = values(
        predictions.feedback_sentiment(spark, messy_dir),
        "survey_id",
        "is_detractor",
        "sentiment_score",
    )
    assert sorted(row[:2] for row in scored_rows) == sorted(
        (
            row["survey_id"],
            row["nps_score"] <= 6 if row["nps_score"] in range(11) else None,
        )
        for row in query_duckdb(messy_dir, build_sql("silver_surveys")).to_pylist()
        if None not in (row["survey_id"], row["feedback_text"])
    )
    assert all(-1 <= score <= 1 for _, _, score in scored_rows)


def make_positive_surveys(count: int) -> list[dict]:
    rng = random.Random(4)
    positive_phrases = [
        "was quick",
        "felt easy",
        "went smoothly",
        "looked tidy",
        "saved time",
        "seemed fine",
    ]
    return [
        make_survey(
            i,
            f"The {rng.choice(SUBJECTS)} {rng.choice(positive_phrases)}.",
            rng.randint(7, 10),
        )
        for i in range(count)
    ]


def test_theme_is_linked_to_subject_only_when_overrepresented(spark, tables):
    complaints = [
        f"THE {subject} kept crashing!"
        for subject in SUBJECTS * 5 + ["payment page"] * 26
    ]
    complaints += [
        f"The {subject} made no sense"
        for subject in SUBJECTS * 6 + ["welcome packet"] * 2
    ]
    surveys = make_positive_surveys(1200) + [
        make_survey(2000 + i, text, 2, days_ago=0) for i, text in enumerate(complaints)
    ]
    surveys += [
        make_survey(3000 + i, text, None)
        for i, text in enumerate([None, "", " ", "???", "the", "😠 まあまあ"])
    ]
    top_theme, uniform_theme = (
        predictions.feedback_themes(spark, tables(surveys=surveys))
        .orderBy("theme_rank")
        .take(2)
    )
    assert (top_theme.theme, top_theme.often_about, top_theme.comments) == (
        "kept crashing",
        "payment page",
        56,
    )
    assert top_theme.nps_gap < -5 and top_theme.nps_shift == approx(
        top_theme.nps_gap * 56 / 94
    )
    assert (uniform_theme.theme, uniform_theme.often_about) == (
        "made no sense",
        None,
    ) and "about" not in uniform_theme.headline


def test_all_negative_themes_are_reported(spark, tables):
    faults = [f"fault{i} recurs{i}" for i in range(40)]
    complaints = [f"The {subject} {fault}" for fault in faults for subject in SUBJECTS]
    surveys = make_positive_surveys(600) + [
        make_survey(2000 + i, text, 1) for i, text in enumerate(complaints)
    ]
    ranks = dict(
        values(
            predictions.feedback_themes(spark, tables(surveys=surveys)),
            "theme",
            "theme_rank",
        )
    )
    assert ranks == {fault: rank for rank, fault in enumerate(sorted(faults), start=1)}


def test_journey_risk_matches_reference_markov_chain(spark, messy_dir):
    events_by_member = defaultdict(list)
    for row in query_duckdb(messy_dir, build_sql("current_calls")).to_pylist():
        events_by_member[row["member_id"]].append(
            (row["call_timestamp"], 0, row["call_id"] or "", "call")
        )
    for row in query_duckdb(
        messy_dir, build_sql("silver_digital_interactions")
    ).to_pylist():
        state = row["interaction_type"], row["outcome_clean"]
        events_by_member[row["member_id"]].append(
            (row["interaction_timestamp"], 1, row["interaction_id"] or "", state)
        )
    del events_by_member[None]

    transitions = defaultdict(Counter)
    for events in events_by_member.values():
        sorted_events = sorted(event for event in events if event[0])
        for event, next_event in zip_longest(sorted_events, sorted_events[1:]):
            transitions[event[3]][
                (
                    next_event[3]
                    if next_event and next_event[0] - event[0] <= DAY
                    else "exit"
                )
            ] += 1
    del transitions["call"]
    call_probability = defaultdict(float, call=1.0)
    for _ in range(500):
        for state, counts in transitions.items():
            call_probability[state] = (
                sum(
                    call_probability[target] * count for target, count in counts.items()
                )
                / counts.total()
            )

    actual = {
        tuple(row[:2]): row[2:]
        for row in values(predictions.journey_call_risk(spark, messy_dir))
    }
    assert actual == {
        state: approx(
            (
                counts.total(),
                counts["call"] / counts.total(),
                counts["exit"] / counts.total(),
                call_probability[state],
            )
        )
        for state, counts in transitions.items()
    }


def test_journey_risk_includes_retries_and_is_zero_when_call_is_unreachable(
    spark, tables
):
    # Of 20 failures, one is retried and one leads to a call, so the call probability is (1/20) / (1 - 1/20).
    attempts = [
        make_attempt(BASE_TIME - 2 * HOUR),
        make_attempt(),
        *[make_attempt(member_id=f"left {i}") for i in range(18)],
    ]
    attempts += [
        make_attempt(BASE_TIME - hours * HOUR, member_id="M2", outcome="success")
        for hours in (1, 2)
    ]
    records = Records.in_folder(
        spark, tables(call_center=[make_call()], digital_interactions=attempts)
    )
    transitions_df = journey_risk.count_transitions(
        records.event_log([DIGITAL, CALLS], calls_once=True)
    )
    probabilities = values(
        journey_risk.call_probabilities(transitions_df),
        "outcome_clean",
        "call_probability",
    )
    assert dict(probabilities) == {"failure": approx(1 / 19), "success": 0}
