"""Cross-channel analysis of channel transitions, member experience and survey scores."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from journeylens.functions.numbers import is_true, pct, sum_or_zero
from journeylens.functions.scores import is_detractor, valid_score
from journeylens.functions.time import (
    SECONDS_PER_HOUR,
    to_micros,
    seconds_between,
    utc_midnight,
)
from journeylens.operators.intervals import RangeJoinSpec, count_events_in_range_by
from journeylens.plans.events import JOURNEY_ORDERING
from journeylens.plans.silver import is_negative_call
from journeylens.sources.feeds import CALLS, CLAIMS, DIGITAL, PHARMACY, SURVEYS, Feed
from journeylens.sources.frames import union_all

_DEMOGRAPHICS = ("age_group", "state")


def channel_transitions(
    events: DataFrame, within: timedelta = timedelta(days=7)
) -> DataFrame:
    """Count channel transitions between a member's consecutive events that are at most ``within`` apart.

    Transitions are split by whether the earlier event was negative. ``events`` is an event log with one row per
    call. Surveys, claims and fills have only a date, so they are assigned the last microsecond of the day. This
    sorts a survey after the call it refers to.
    """
    day_end = F.timestamp_micros(
        F.unix_micros("event_timestamp") + to_micros(timedelta(days=1)) - 1
    )
    adjusted_timestamp = F.when(
        F.col("event_type").isin("digital", "call"), F.col("event_timestamp")
    ).otherwise(day_end)
    adjusted_events = events.dropna(subset=["member_id", "event_timestamp"]).withColumn(
        "event_timestamp", adjusted_timestamp
    )
    steps = JOURNEY_ORDERING.scan(
        adjusted_events, previous=["event_type", "is_negative_event", "event_timestamp"]
    )
    gap_seconds = seconds_between("previous_event_timestamp", "event_timestamp")
    transitions = (
        steps.filter(gap_seconds <= within.total_seconds())
        .groupBy(
            F.col("previous_event_type").alias("from_channel"),
            is_true(F.col("previous_is_negative_event")).alias("after_bad_experience"),
            F.col("event_type").alias("to_channel"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.avg(gap_seconds / SECONDS_PER_HOUR).alias("avg_hours"),
        )
    )
    outgoing_total = F.sum("transitions").over(
        Window.partitionBy("from_channel", "after_bad_experience")
    )
    return transitions.withColumn("share_pct", pct("transitions", outgoing_total))


def experience_by_demographics(
    members: DataFrame, channels: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Aggregate experience metrics from the five ``channels`` by age group and state, with subtotals.

    Expects one row per call. ``rolled_up`` is the cube's grouping ID: 2 when age groups are rolled up, 1 when
    states are rolled up, and 3 for the grand total.
    """
    every_row = F.lit(True)
    nps = valid_score("nps_score")
    measures_by_feed = {
        CALLS: {
            "calls": every_row,
            "negative": is_negative_call(),
            "repeats": F.col("is_repeat_call"),
            "leaked": F.col("is_digital_leakage"),
            "cost": F.col("estimated_call_cost"),
        },
        DIGITAL: {"attempts": every_row, "failures": F.col("is_failure")},
        CLAIMS: {"claims": every_row, "denied_claims": F.col("status") == "Denied"},
        PHARMACY: {"fills": every_row, "denied_fills": F.col("denied_flag")},
        SURVEYS: {"answers": nps.isNotNull(), "nps": nps},
    }

    def cast_measure(name: str, value: Column) -> Column:
        return value.cast("double" if name == "cost" else "long").alias(name)

    measure_dfs = [
        channels[feed].select(
            "member_id", *map(cast_measure, measures, measures.values())
        )
        for feed, measures in measures_by_feed.items()
    ]
    sum_exprs = [
        sum_or_zero(name).alias(name)
        for measures in measures_by_feed.values()
        for name in measures
    ]
    member_totals = (
        union_all(measure_dfs, fill_missing=True).groupBy("member_id").agg(*sum_exprs)
    )
    enriched_members = (
        members.dropna(subset="member_id")
        .select("member_id", *_DEMOGRAPHICS)
        .join(member_totals, "member_id", "left")
    )
    demographic_totals = enriched_members.groupBy(*_DEMOGRAPHICS).agg(
        F.count("*").alias("members"), *sum_exprs
    )

    def aggregate_pct(numerator: str, denominator: str) -> Column:
        return pct(F.sum(numerator), F.sum(denominator))

    return demographic_totals.cube(*_DEMOGRAPHICS).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("members").alias("member_count"),
        F.sum("calls").alias("total_calls"),
        aggregate_pct("negative", "calls").alias("negative_pct"),
        aggregate_pct("repeats", "calls").alias("repeat_pct"),
        aggregate_pct("leaked", "calls").alias("leakage_pct"),
        (F.sum("cost") / F.sum("members")).alias("call_cost_per_member"),
        aggregate_pct("failures", "attempts").alias("digital_failure_pct"),
        aggregate_pct("denied_claims", "claims").alias("claim_denial_pct"),
        aggregate_pct("denied_fills", "fills").alias("fill_denial_pct"),
        F.try_divide(F.sum("nps"), F.sum("answers")).alias("avg_nps"),
    )


def loyalty_by_experience(
    surveys: DataFrame, events: DataFrame, within: timedelta = timedelta(days=7)
) -> DataFrame:
    """Aggregate survey scores by the channel of the member's negative events shortly before the survey date.

    A survey is counted once per matching channel, or under ``none`` if there is no match.
    """
    dated_surveys = surveys.dropna(subset=["member_id", "survey_date"]).withColumn(
        "at", utc_midnight("survey_date")
    )
    lookback_spec = RangeJoinSpec(
        key="member_id",
        row_id="survey_id",
        row_time="at",
        event_id="source_id",
        event_time="event_timestamp",
        side="before",
        within=within,
    )
    return (
        count_events_in_range_by(
            dated_surveys,
            events.filter("is_negative_event"),
            lookback_spec,
            "event_type",
        )
        .groupBy(F.coalesce("event_type", F.lit("none")).alias("bad_experience_in"))
        .agg(
            F.count("*").alias("surveys"),
            F.avg(valid_score("nps_score")).alias("avg_nps"),
            pct(F.count_if(is_detractor()), F.count(is_detractor())).alias(
                "detractor_pct"
            ),
            F.avg(valid_score("effort_score")).alias("avg_effort"),
        )
        .orderBy("avg_nps", "bad_experience_in")
    )
