"""Tests for the insight queries against hand-computed results. All members and events are synthetic."""

from datetime import timedelta

import pytest
from pytest import approx

from journeylens.operators.chains import traverse_chains
from journeylens.queries import insights, quality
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


def date_at_offset(offset: int = 0):
    return (BASE_TIME + offset * DAY).date()


def make_prescription_fill(
    offset: int, copay: float, member_id: str = "M1", **overrides
) -> dict:
    defaults = {
        "rx_id": f"{member_id} {offset}",
        "member_id": member_id,
        "drug_name": "Drug",
    }
    return (
        make_raw_row(**defaults, fill_date=date_at_offset(offset), copay_amount=copay)
        | overrides
    )


def make_survey(offset: int, nps: int, member_id: str = "M1") -> dict:
    return make_raw_row(
        survey_id=f"{member_id} {offset}",
        member_id=member_id,
        survey_date=date_at_offset(offset),
        nps_score=nps,
        effort_score=2,
    )


def make_enrollment(offset: int, **columns) -> dict:
    return make_raw_row(
        enrollment_id=f"E{offset}",
        member_id="M1",
        enrollment_date=date_at_offset(offset),
        **columns,
    )


def test_ranks_all_errors_per_journey_and_groups_stack_traces(spark, tables):
    attempts = [
        make_attempt(member_id="M9", failure_reason=f"Error {i:02d}") for i in range(25)
    ]
    attempts += [
        make_attempt(
            interaction_type="login",
            member_id=f"M{i}",
            failure_reason=f"Fault: step{i} < step0",
        )
        for i in (1, 2)
    ]
    attempts += [
        make_attempt(interaction_type="login", member_id="M3", outcome="abandoned")
    ]
    attempts += [make_attempt(interaction_type="login", member_id="M4")]
    calls = [make_call(member_id=member_id) for member_id in ("M1", "M2", "M2", "M3")]
    costs_df = insights.failure_reason_costs(
        spark, tables(digital_interactions=attempts, call_center=calls)
    )
    ranked = values(
        costs_df.orderBy("interaction_type", "rank_in_journey"),
        "rank_in_journey",
        "error",
        "failures",
        "journey_cost_pct",
    )
    assert ranked[:25] == [(i + 1, f"Error {i:02d}", 1, None) for i in range(25)]
    assert ranked[25:] == [
        (1, "Fault", 2, 75),
        (2, "(abandoned)", 1, 25),
        (3, "(no reason given)", 1, 0),
    ]


def test_transitions_order_survey_after_same_day_call_and_exclude_long_gaps(
    spark, tables
):
    data_dir = tables(
        digital_interactions=[make_attempt()],
        call_center=[make_call(), make_call(BASE_TIME + 9 * DAY)],
        surveys=[make_survey(0, 9)],
    )
    transitions = values(
        insights.channel_transitions(spark, data_dir),
        "from_channel",
        "after_bad_experience",
        "to_channel",
        "transitions",
    )
    assert sorted(transitions) == [
        ("call", False, "survey", 1),
        ("digital", True, "call", 1),
    ]


@pytest.mark.usefixtures("with_and_without_slicing")
def test_journeys_are_sessionized_on_gaps_over_one_day_and_classified_by_outcome(
    spark, tables
):
    second_start = BASE_TIME + 2 * DAY + SECOND
    third_start = BASE_TIME + 5 * DAY
    attempts = [
        make_attempt(),
        make_attempt(BASE_TIME + DAY, interaction_type="login", outcome="success"),
        make_attempt(second_start),
        make_attempt(third_start),
    ]
    attempts += [
        make_attempt(BASE_TIME + 9 * DAY + hours * HOUR, outcome="success")
        for hours in range(300)
    ]
    calls = [make_call(), make_call(second_start, handle_time_minutes=None)]
    journeys_df = insights.end_to_end_journeys(
        spark, tables(digital_interactions=attempts, call_center=calls)
    ).orderBy("journey_no")
    assert values(
        journeys_df,
        "first_step",
        "last_step",
        "digital_attempts",
        "channel_switches",
        "journey_outcome",
        "journey_cost",
    ) == [
        ("bill_pay", "login", 2, 2, "leaked", 20.5),
        ("Billing Question", "bill_pay", 1, 1, "called", 0.25),
        ("bill_pay", "bill_pay", 1, 0, "gave_up", 0.25),
        ("bill_pay", "bill_pay", 300, 0, "self_served", 75),
    ]


def test_suppressed_events_do_not_extend_outreach_cooldown(spark, tables):
    offsets = [timedelta(0), 5 * DAY, 7 * DAY, 7 * DAY + SECOND, 13 * DAY, 30 * DAY]
    attempts = [
        *[make_attempt(BASE_TIME + offset) for offset in offsets],
        make_attempt(member_id="unknown"),
    ]
    data_dir = tables(
        members=[member()],
        digital_interactions=attempts,
        call_center=[make_call(sentiment="negative")],
    )
    triggers_df = insights.outreach_triggers(spark, data_dir).orderBy("trigger_no")
    assert values(
        triggers_df, "trigger_no", "event_timestamp", "event_type", "suppressed_events"
    ) == [
        (1, BASE_TIME, "call", 3),
        (2, BASE_TIME + 7 * DAY + SECOND, "digital", 1),
        (3, BASE_TIME + 30 * DAY, "digital", 0),
    ]


def test_long_chain_is_fully_traversed(spark):
    nodes_df = spark.range(100).selectExpr(
        "id AS node", "id + 3 AS next", "id IN (1, 98) AS is_start"
    )
    assert dict(values(traverse_chains(nodes_df), "node", "step")) == {98: 0} | {
        1 + 3 * step: step for step in range(33)
    }


def test_detects_higher_call_rate_after_copay_increase(spark, tables):
    fills = [
        make_prescription_fill(-30, 10),
        make_prescription_fill(0, 25),
        make_prescription_fill(2, 30),
        make_prescription_fill(1, 99, denied_flag=True),
    ]
    fills += [
        make_prescription_fill(offset, 10, f"M{i}")
        for i in range(2, 6)
        for offset in (-30, 0)
    ]
    calls = [
        make_call(BASE_TIME + 3 * DAY),
        make_call(BASE_TIME + 10 * DAY),
        make_call(BASE_TIME + 7 * DAY, member_id="M2"),
    ]
    impact_df = insights.copay_change_impact(
        spark, tables(pharmacy=fills, call_center=calls)
    ).orderBy("direction")
    assert values(impact_df) == [
        ("Drug", "same", 4, 0, 1, 25, 1, 1, 20),
        ("Drug", "up", 2, 10, 2, 100, 4, 1, 20),
    ]


def test_demographics_include_members_without_events(spark, tables):
    data_dir = tables(
        members=[member(state="OH"), member("M2", state="OH"), member("M3", age=90)],
        call_center=[
            make_call(sentiment="negative"),
            make_call(BASE_TIME + 2 * DAY),
            make_call(member_id="unknown"),
        ],
        digital_interactions=[make_attempt(), make_attempt(outcome=None)],
        surveys=[make_survey(0, 4, "M3"), make_survey(1, 11, "M3")],
    )
    metrics_by_group = {
        row[:3]: row[3:]
        for row in values(insights.experience_by_demographics(spark, data_dir))
    }
    assert len(metrics_by_group) == 7
    assert metrics_by_group["65-74", "OH", 0] == (
        2,
        2,
        50,
        0,
        50,
        20,
        50,
        None,
        None,
        None,
    )
    assert (
        metrics_by_group["85+", None, 0]
        == metrics_by_group[None, None, 2]
        == (1, 0, None, None, None, 0, None, None, None, 4)
    )


def test_surveys_are_grouped_by_bad_experiences_in_prior_week(spark, tables):
    data_dir = tables(
        digital_interactions=[make_attempt(), make_attempt()],
        call_center=[make_call(BASE_TIME + 2 * DAY, sentiment="negative")],
        surveys=[make_survey(1, 6), make_survey(3, 2), make_survey(20, 9)],
    )
    scores = values(
        insights.loyalty_by_experience(spark, data_dir),
        "bad_experience_in",
        "surveys",
        "avg_nps",
    )
    assert scores == [("call", 1, 2), ("digital", 2, 4), ("none", 1, 9)]


def test_time_to_call_uses_latest_failure_and_call_load_groups_by_hour(spark, tables):
    calls = [
        make_call(),
        make_call(BASE_TIME + 4 * HOUR, handle_time_minutes=30.0),
        make_call(member_id="M2", handle_time_minutes=20.0),
    ]
    data_dir = tables(
        digital_interactions=[make_attempt(BASE_TIME - 9 * HOUR), make_attempt()],
        call_center=calls,
    )
    assert values(insights.time_to_call(spark, data_dir)) == [
        ("bill_pay", 2, 180, 50, 50, 100, 100)
    ]
    assert sorted(values(insights.call_load_by_hour(spark, data_dir))) == [
        (3, 12, 2, 1, 0.5, 10 / 60),
        (3, 16, 1, 1, 0.5, 0.5),
    ]


def test_calls_are_compared_before_and_after_plan_or_premium_change(spark, tables):
    changes = [
        make_enrollment(-200, premium_amount=0.0),
        make_enrollment(
            0, premium_amount=90.0, change_type="change", change_reason="Moved"
        ),
    ]
    calls = [
        make_call(
            BASE_TIME + offset * DAY, sentiment="negative" if offset == 29 else None
        )
        for offset in (-31, -30, 0, 29, 30)
    ]
    data_dir = tables(enrollment=changes, call_center=calls)
    assert values(insights.plan_change_impact(spark, data_dir)) == [
        ("Moved", 1, 1, 2, 0, 50, 100)
    ]
    assert [
        row[1:] for row in values(insights.premium_change_impact(spark, data_dir))
    ] == [(1, 1, 2, 0, 50, 100)]


def test_experiment_readout_compares_treatment_with_control(spark, tables):
    assignments = [
        {
            "assignment_id": i,
            "experiment": "chat",
            "member_id": f"M{i}",
            "arm": "control" if i < 50 else "bot",
            "assigned_at": BASE_TIME - DAY,
        }
        for i in range(100)
    ]
    calls = [make_call(member_id=f"M{i}") for i in range(25, 60)]
    readout_df = insights.experiment_readout(
        spark, tables(experiment_assignments=assignments, call_center=calls)
    ).orderBy("arm")
    z_score = (0.2 - 0.5) / (0.35 * 0.65 * 2 / 50) ** 0.5
    assert values(readout_df, "call_rate", "lift_pct", "z_score", "is_significant") == [
        (0.2, approx(-60), approx(z_score), True),
        (0.5, None, None, None),
    ]


def test_detects_spike_above_prior_week_baseline(spark, tables):
    calls = [
        make_call(BASE_TIME + offset * DAY)
        for offset, count in enumerate([1, 2, 3, 7])
        for _ in range(count)
    ]
    spikes_df = insights.metric_spikes(spark, tables(call_center=calls))
    assert values(
        spikes_df, "metric", "metric_date", "baseline_mean", "z_score", "direction"
    ) == [("topic_calls", date_at_offset(3), 2, 5, "up")]


def test_arrival_delay_uses_first_ingestion_timestamp(spark, tables):
    delays = [("prompt", 1), ("prompt", 30), ("late", 2), ("late", 2), ("stale", 9)]
    calls = [
        make_call(call_id=call_id, ingestion_timestamp=BASE_TIME + days * DAY)
        for call_id, days in delays
    ]
    assert values(quality.arrival_delays(spark, tables(call_center=calls))) == [
        ("call_center", 3, 4, 9, approx(200 / 3), approx(100 / 3))
    ]


def test_savings_are_net_of_digital_cost_and_determine_action_priority(spark, tables):
    calls = [
        make_call(is_repeat_call=True, resolved=True),
        make_call(BASE_TIME + 4 * DAY, is_repeat_call=True),
    ]
    estimates = [
        ("Digital", 0.5, 2),
        ("Digital", 0.5, 5),
        ("Digital", 0.8, 1),
        ("Operations", 1.0, 5),
    ]
    playbook = [
        {
            "action_id": action_id,
            "lever": lever,
            "action_text": "Fix",
            "savings_share": share,
            "experience_gain": gain,
        }
        for action_id, (lever, share, gain) in enumerate(estimates)
    ]
    data_dir = tables(
        call_center=calls,
        digital_interactions=[make_attempt()],
        action_playbook=playbook,
    )
    scenario_df = insights.savings_scenarios(spark, data_dir).filter(
        "reduction_pct = 10"
    )
    assert values(scenario_df) == [
        ("Billing Question", 10, 1, 1, 40, approx(3.95), approx(3.95 * 365 / 5))
    ]
    actions_df = insights.next_best_actions(spark, data_dir).orderBy("overall_priority")
    assert values(actions_df, "action_id", "expected_savings") == [
        (2, 10),
        (1, 6.25),
        (0, 6.25),
    ]
    assert values(insights.reopened_calls(spark, data_dir)) == [
        ("Billing Question", 1, 1, 100, 20)
    ]
