"""Check business rules against hand-calculated results to catch errors shared by the code and its reference SQL."""

from datetime import date, timedelta

import pytest
from pytest import approx

from journeylens.plans import records
from journeylens.queries import clean, executive, insights, marts, quality
from journeylens.rules import Period, Rules
from tests.builders import (
    DAY,
    HOUR,
    BASE_TIME,
    SECOND,
    make_attempt,
    make_call,
    make_raw_row,
    member,
    values,
)


def test_leakage_window_excludes_start_and_includes_end(spark, tables):
    calls = [
        make_call(BASE_TIME + gap) for gap in (0 * SECOND, SECOND, DAY, DAY + SECOND)
    ]
    data_dir = tables(
        call_center=calls,
        digital_interactions=[make_attempt(BASE_TIME, outcome=" Abandoned ")],
    )

    def get_leakage_flags(rules):
        return values(
            clean.silver_call_center(spark, data_dir, rules).orderBy("call_id"),
            "is_digital_leakage",
        )

    assert get_leakage_flags(Rules()) == [False, True, True, False]
    assert get_leakage_flags(Rules(leakage_window=HOUR)) == [False, True, False, False]


def test_leakage_ignores_successes_other_members_null_members_and_superseded_failures(
    spark, tables
):
    attempts = [
        make_attempt(outcome="success"),
        make_attempt(member_id="m1"),
        make_attempt(member_id=None),
        make_attempt(interaction_id="corrected"),
        make_attempt(
            interaction_id="corrected",
            outcome="success",
            ingestion_timestamp=BASE_TIME + DAY,
        ),
    ]
    data_dir = tables(
        call_center=[make_call(), make_call(member_id=None)],
        digital_interactions=attempts,
    )
    assert values(clean.silver_call_center(spark, data_dir), "is_digital_leakage") == [
        False,
        False,
    ]


@pytest.mark.parametrize(
    ("attribution", "journeys", "totals"),
    [("all", ["bill_pay", "login"], (2, 40, 25)), ("latest", ["login"], (1, 20, 12.5))],
)
def test_attributes_call_to_all_failures_or_latest_failure(
    spark, tables, attribution, journeys, totals
):
    attempts = [
        make_attempt(BASE_TIME - 2 * HOUR),
        make_attempt(interaction_type="login"),
    ]
    data_dir = tables(call_center=[make_call()], digital_interactions=attempts)
    rules = Rules(attribution=attribution)
    assert (
        sorted(
            values(
                clean.silver_call_center(spark, data_dir, rules),
                "failed_interaction_type",
            )
        )
        == journeys
    )
    opportunities = marts.top_opportunities(spark, data_dir, rules)
    assert values(opportunities, "call_volume", "total_cost", "estimated_savings") == [
        totals
    ]


def test_claim_flags_are_never_null(spark, tables):
    cases = [("M1", 2), ("M2", 3), (None, 14), ("m1", 15), ("M1", None)]
    claims = [
        make_raw_row(claim_id=f"C{i}", member_id=member_id, approval_time_days=days)
        for i, (member_id, days) in enumerate(cases)
    ]
    cleaned_df = clean.silver_claims(
        spark, tables(members=[member(), member(None)], claims=claims)
    ).orderBy("claim_id")
    assert values(
        cleaned_df, "member_exists", "is_fast_approval", "is_delayed_approval"
    ) == [
        (True, True, False),
        (False, False, False),
        (False, False, False),
        (False, False, True),
        (True, False, False),
    ]


def test_trend_for_flat_inactive_and_new_topics(spark, tables):
    calls = [make_call(BASE_TIME - days * DAY, call_topic="flat") for days in range(15)]
    data_dir = tables(
        call_center=[
            *calls,
            make_call(BASE_TIME - 10 * DAY, call_topic="silent"),
            make_call(call_topic="new"),
        ]
    )

    def get_trends(rules):
        return dict(
            values(
                marts.top_opportunities(spark, data_dir, rules),
                "call_topic",
                "trend_7d",
            )
        )

    assert get_trends(Rules()) == {"flat": approx(100 / 7), "silent": None, "new": 0}
    assert get_trends(Rules(trend_recent_days=7))["flat"] == 0


def test_primary_lever_requires_rate_above_thirty_percent(spark, tables):
    counts_by_lever = {
        "Digital": (4, 9),
        "Operations": (3, 4),
        "Communications": (3, 3),
    }
    calls = [
        make_call(
            call_topic=lever,
            member_id="M1" if i < leakage_count else "M2",
            is_repeat_call=i < repeat_count,
        )
        for lever, (leakage_count, repeat_count) in counts_by_lever.items()
        for i in range(10)
    ]
    ranked_df = marts.top_opportunities(
        spark, tables(call_center=calls, digital_interactions=[make_attempt()])
    )
    assert values(ranked_df, "opportunity_rank", "call_topic", "primary_lever") == [
        (1, "Digital", "Digital"),
        (2, "Communications", "Communications"),
        (3, "Operations", "Operations"),
    ]


def test_lookback_has_inclusive_start_and_no_upper_bound(spark, tables):
    data_dir = tables(
        call_center=[make_call(BASE_TIME + days * DAY) for days in (-8, -7, 1)]
    )
    trend = executive.kpi_trend(
        spark, data_dir, Period(BASE_TIME.date(), lookback_days=7)
    )
    assert values(trend, "call_date") == [date(2024, 12, 3), date(2024, 12, 11)]


def test_segment_rates_average_daily_rates_unless_weighted(spark, tables):
    calls = [
        make_call(BASE_TIME - DAY, sentiment="negative"),
        *[make_call() for _ in range(9)],
    ]
    data_dir = tables(members=[member()], call_center=calls)
    assert values(
        marts.high_risk_segments(spark, data_dir), "call_count", "avg_negative_pct"
    ) == [(2, 50)]
    assert values(
        executive.weighted_segment_health(spark, data_dir),
        "total_calls",
        "avg_negative_pct",
    ) == [(10, 10)]


def test_moving_averages_span_rows_or_calendar_days(spark, tables):
    data_dir = tables(
        call_center=[
            make_call(BASE_TIME - 19 * DAY),
            make_call(),
            make_call(),
            make_call(),
        ]
    )
    assert values(marts.executive_kpis(spark, data_dir), "avg_calls_7day") == [1, 2]
    assert values(executive.health_status(spark, data_dir), "avg_calls_7day") == [1, 3]


def test_null_topic_is_ranked_in_top_topics_but_omitted_from_output(spark, tables):
    data_dir = tables(
        call_center=[
            make_call(call_topic=topic) for topic in ("z", "z", None, "b", "a")
        ]
    )
    assert values(
        marts.executive_kpis(spark, data_dir), "top_3_topics", "digital_success_rate"
    ) == [("z, a", None)]


def test_leakage_and_repeat_call_marts_count_null_resolution_differently(spark, tables):
    calls = [make_call(resolved=resolved) for resolved in (True, False, None)]
    data_dir = tables(call_center=calls, digital_interactions=[make_attempt()])
    assert values(marts.digital_call_leakage(spark, data_dir), "resolution_rate") == [
        approx(100 / 3)
    ]
    assert values(marts.repeat_calls_analysis(spark, data_dir), "resolution_rate") == [
        approx(200 / 3)
    ]


def test_timeline_orders_date_only_events_at_midnight_and_drops_unknown_members(
    spark, tables
):
    data_dir = tables(
        members=[member()],
        call_center=[
            make_call(BASE_TIME - timedelta(hours=10.5)),
            make_call(member_id="M2"),
        ],
        surveys=[
            make_raw_row(
                survey_id="S1",
                member_id="M1",
                survey_date=BASE_TIME.date(),
                nps_score=3,
            )
        ],
        claims=[
            make_raw_row(
                claim_id="C1",
                member_id="M1",
                claim_date=BASE_TIME.date(),
                claim_amount=80.0,
            )
        ],
    )
    timeline = marts.member_journey_timeline(spark, data_dir).orderBy("event_sequence")
    assert values(
        timeline, "event_sequence", "event_details", "time_since_last_event_hours"
    ) == [
        (1, "Amount: $80.0", None),
        (2, "NPS: 3", 0),
        (3, "Handle Time: 10.0 min", 1.5),
    ]


@pytest.mark.parametrize("max_lookup_ids", [100, 1], ids=["by filter", "by join"])
def test_playback_uses_member_id_from_latest_record_version(
    spark, tables, monkeypatch, max_lookup_ids
):
    monkeypatch.setattr(records, "MAX_LOOKUP_IDS", max_lookup_ids)
    later_ingestion = {"ingestion_timestamp": BASE_TIME + 9 * DAY}
    calls = [
        make_call(call_id="left"),
        make_call(call_id="left", member_id="M2", **later_ingestion),
        make_call(call_id="joined", member_id="M2"),
        make_call(call_id="joined", sentiment="positive", **later_ingestion),
    ]
    playback_df = executive.journey_playback(
        spark, tables(members=[member()], call_center=calls), "M1"
    )
    assert values(playback_df, "event_sequence", "event_outcome") == [(1, "positive")]


def test_abandonment_pattern_requires_ten_pairs_within_two_hours(spark, tables):
    gaps = {"login": [2 * HOUR] * 10, "bill_pay": [HOUR] * 9 + [2 * HOUR + SECOND]}
    visits = [
        (f"{journey}{i}", journey, gap)
        for journey in gaps
        for i, gap in enumerate(gaps[journey])
    ]
    data_dir = tables(
        members=[member(member_id) for member_id, _, _ in visits],
        call_center=[make_call(member_id=member_id) for member_id, _, _ in visits],
        digital_interactions=[
            make_attempt(
                BASE_TIME - gap,
                member_id=member_id,
                interaction_type=journey,
                outcome="abandoned",
            )
            for member_id, journey, gap in visits
        ],
    )
    assert values(executive.abandon_then_call(spark, data_dir)) == [
        ("login", "Billing Question", 10, 120, 10)
    ]


def test_issue_chain_links_topics_through_shared_failure(spark, tables):
    calls = [
        make_call(call_id="C2"),
        make_call(BASE_TIME + HOUR, call_id="C3", call_topic="Claims Status"),
        make_call(BASE_TIME + HOUR + 7 * DAY, call_id="C1", call_topic="Claims Status"),
        make_call(BASE_TIME + 7 * DAY + SECOND, call_id="C4"),
    ]
    issues = insights.issue_chains(
        spark, tables(call_center=calls, digital_interactions=[make_attempt()])
    )
    assert values(
        issues.orderBy("call_id"),
        "issue_id",
        "issue_calls",
        "issue_topics",
        "issue_cost",
    ) == [
        *[("C1", 3, 2, 60)] * 3,
        ("C4", 1, 1, 20),
    ]


def test_null_call_id_breaks_repeat_call_chain(spark, tables):
    calls = [
        make_call(BASE_TIME + hours * HOUR, call_id=call_id)
        for hours, call_id in enumerate(["C1", None, "C2", "C3"])
    ]
    issues = insights.issue_chains(spark, tables(call_center=calls))
    assert dict(values(issues, "call_id", "issue_id")) == {
        "C1": "C1",
        "C2": "C2",
        "C3": "C2",
    }


def test_outage_detection_flags_failure_spike_and_ignores_low_volume_journey(
    spark, tables
):
    def make_attempts(journey, event_time, failures, successes):
        outcomes = ["failure"] * failures + ["success"] * successes
        return [
            make_attempt(
                event_time, interaction_type=journey, outcome=outcome, member_id=journey
            )
            for outcome in outcomes
        ]

    attempts = [
        *make_attempts("login", BASE_TIME - 2 * DAY, 10, 90),
        *make_attempts("login", BASE_TIME - HOUR, 40, 10),
        *make_attempts("bill_pay", BASE_TIME - 2 * DAY, 1, 9),
        *make_attempts("bill_pay", BASE_TIME - HOUR, 2, 0),
    ]
    data_dir = tables(
        digital_interactions=attempts, call_center=[make_call(member_id="login")]
    )
    (outage,) = insights.journey_outages(spark, data_dir).collect()
    assert outage.interaction_type == "login"
    assert (outage.failure_pct, outage.usual_failure_pct, outage.call_cost) == (
        80,
        10,
        20,
    )


def test_reconciliation_detects_topics_truncated_from_top_opportunities(spark, tables):
    data_dir = tables(
        call_center=[make_call(call_topic=f"Topic {number}") for number in range(21)]
    )
    assert values(
        quality.layer_reconciliation(spark, data_dir).filter("NOT agrees"), "source"
    ) == ["top_opportunities"]


@pytest.mark.parametrize(
    "setting", [{"attribution": "first"}, {"leakage_window": timedelta(0)}]
)
def test_rules_reject_invalid_settings(setting):
    with pytest.raises(ValueError):
        Rules(**setting)
