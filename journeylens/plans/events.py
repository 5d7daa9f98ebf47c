"""Build a unified event log from five channels and an ordered timeline per member."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journeylens.functions import bands
from journeylens.functions.numbers import is_true
from journeylens.functions.text import format_value
from journeylens.functions.time import (
    SECONDS_PER_HOUR,
    seconds_between,
    utc_date,
    utc_midnight,
)
from journeylens.operators.copies import COPIES, COPY_NO, expand_copies, with_copies
from journeylens.operators.ordering import Ordering
from journeylens.operators.slices import materialize_if_large
from journeylens.plans.silver import MEMBER_GROUP, is_negative_call
from journeylens.sources.feeds import CALLS, CLAIMS, DIGITAL, PHARMACY, SURVEYS, Feed
from journeylens.sources.frames import union_all

EVENT_FEEDS = (DIGITAL, CALLS, SURVEYS, CLAIMS, PHARMACY)
EVENT_COLUMNS = (
    "member_id",
    "event_timestamp",
    "event_type",
    "event_subtype",
    "event_outcome",
    "is_negative_event",
    "event_details",
)
JOURNEY_ORDERING = Ordering(
    ["member_id"], ["event_timestamp", "event_type", "source_id"], row_id="source_id"
)
TIMELINE_ATTRIBUTES = (*MEMBER_GROUP, "age_group", "state")


@dataclass(frozen=True)
class _EventMapping:
    """Mapping from a feed's clean records to the event log schema."""

    event_type: str
    time: Column
    subtype: str
    outcome: Column
    is_negative: Column
    details: Column


def _get_event_mappings() -> dict[Feed, _EventMapping]:
    nps_band = bands.NPS_BANDS.of("nps_score")
    return {
        DIGITAL: _EventMapping(
            "digital",
            time=F.col("interaction_timestamp"),
            subtype="interaction_type",
            outcome=F.col("outcome"),
            is_negative=F.col("is_failure"),
            details=F.lit(None).cast("string"),
        ),
        CALLS: _EventMapping(
            "call",
            time=F.col("call_timestamp"),
            subtype="call_topic",
            outcome=F.col("sentiment_clean"),
            is_negative=is_true(is_negative_call()),
            details=format_value("Handle Time: ", "handle_time_minutes", " min"),
        ),
        SURVEYS: _EventMapping(
            "survey",
            time=utc_midnight("survey_date"),
            subtype="survey_type",
            outcome=nps_band,
            is_negative=nps_band == "Detractor",
            details=format_value("NPS: ", "nps_score"),
        ),
        CLAIMS: _EventMapping(
            "claim",
            time=utc_midnight("claim_date"),
            subtype="claim_type",
            outcome=F.col("status"),
            is_negative=is_true(F.col("status") == "Denied"),
            details=format_value("Amount: $", "claim_amount"),
        ),
        PHARMACY: _EventMapping(
            "pharmacy",
            time=utc_midnight("fill_date"),
            subtype="drug_name",
            outcome=F.when(F.col("denied_flag"), "Denied").otherwise("Filled"),
            is_negative=F.col("denied_flag"),
            details=format_value("Copay: $", "copay_amount"),
        ),
    }


def event_log(clean_tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union clean records from any of the five channels into a common schema, with ``source_id`` and ``copies``."""
    mappings = _get_event_mappings()
    return union_all(
        with_copies(df).select(
            "member_id",
            mappings[feed].time.alias("event_timestamp"),
            F.lit(mappings[feed].event_type).alias("event_type"),
            F.col(mappings[feed].subtype).alias("event_subtype"),
            mappings[feed].outcome.alias("event_outcome"),
            mappings[feed].is_negative.alias("is_negative_event"),
            mappings[feed].details.alias("event_details"),
            F.col(feed.key).alias("source_id"),
            COPIES,
        )
        for feed, df in clean_tables.items()
    )


def weighted_timeline(
    events: DataFrame, members: DataFrame, ordering: Ordering = JOURNEY_ORDERING
) -> DataFrame:
    """Build a compact timeline where each call appears once, with its ``copies`` and first sequence number.

    Gaps are kept as whole seconds, which compress much better in a shuffle than fractional hours.
    """
    sequenced_events = ordering.scan(
        events.filter(F.col("member_id").isNotNull()),
        totals={"events_before": F.col(COPIES)},
        previous=["event_timestamp"],
        attributes=members.select("member_id", *TIMELINE_ATTRIBUTES),
    )
    return sequenced_events.select(
        *EVENT_COLUMNS,
        *TIMELINE_ATTRIBUTES,
        (F.col("events_before") + 1).alias("event_sequence"),
        seconds_between("previous_event_timestamp", "event_timestamp").alias("gap"),
        utc_date("event_timestamp").alias("event_date"),
        "source_id",
        COPIES,
    )


def expand_timeline(timeline: DataFrame) -> DataFrame:
    """Expand a ``weighted_timeline`` to one row per copy, numbered consecutively with zero time between copies."""
    is_first_copy = F.col(COPY_NO) == 0
    gap_hours = F.col("gap") / SECONDS_PER_HOUR
    per_copy_columns = {
        "event_sequence": (F.col("event_sequence") + F.col(COPY_NO)).cast("int"),
        "gap": F.when(is_first_copy, gap_hours).otherwise(0.0),
    }
    expanded = (
        expand_copies(timeline).withColumns(per_copy_columns).drop("source_id", COPY_NO)
    )
    return expanded.withColumnRenamed("gap", "time_since_last_event_hours")


def member_journey_timeline(events: DataFrame, members: DataFrame) -> DataFrame:
    """Return each known member's events with a sequence number and the hours since the previous event."""
    return expand_timeline(weighted_timeline(materialize_if_large(events), members))


def get_timeline_head(
    events: DataFrame, members: DataFrame, member_id: str, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of a member's timeline without a full sort."""
    first_events = (
        events.filter(F.col("member_id") == member_id)
        .orderBy(*JOURNEY_ORDERING.order)
        .limit(limit)
    )
    capped_events = first_events.withColumn(COPIES, F.least(COPIES, F.lit(limit)))
    timeline = expand_timeline(
        weighted_timeline(
            capped_events,
            members,
            Ordering(JOURNEY_ORDERING.keys, JOURNEY_ORDERING.order),
        )
    )
    return timeline.filter(F.col("event_sequence") <= limit)
