"""The clean (silver) tables: each record's current version with its categories and flags."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journeylens.functions import bands
from journeylens.functions.numbers import is_true
from journeylens.functions.text import normalize_label
from journeylens.functions.time import utc_hour, year_month
from journeylens.operators.copies import COPIES, flatten_copies
from journeylens.operators.joins import look_up
from journeylens.operators.versions import latest_per_key, resolve_duplicate_keys
from journeylens.plans.leakage import attribute_leakage
from journeylens.rules import DEFAULT_RULES, Rules
from journeylens.sources import feeds
from journeylens.sources.feeds import LOADED_AT, Feed
from journeylens.sources.files import create_scratch_dir

# Outcomes that count as a failed attempt, and the journeys that matter most to the business.
FAILED_OUTCOMES = ("failure", "abandoned")
HIGH_VALUE_JOURNEYS = ("bill_pay", "id_card_download", "claims_check")

MEMBER_GROUP = ("plan_type", "segment", "tenure_bucket")

# How the current rows are taken from a feed's raw ones.
CurrentRecordsFn = Callable[[DataFrame, Feed], DataFrame]


def version_order(feed: Feed, through: str | None = None) -> list[str]:
    """The columns that decide which version of a record is current: load time, then the row itself."""
    return [
        LOADED_AT,
        *[
            column
            for column in feed.raw_through(through)
            if column not in (feed.key, LOADED_AT)
        ],
    ]


def current_rows(raw: DataFrame, feed: Feed, through: str | None = None) -> DataFrame:
    """The last loaded row of each id. Ties go to the greatest row, compared column by column.

    Later columns cannot change which values win in earlier ones. A caller that needs nothing after the
    column ``through`` can therefore leave the rest, such as long error traces, unread and unshuffled.
    """
    return latest_per_key(
        raw.select(*feed.raw_through(through)), [feed.key], version_order(feed, through)
    )


def current_stored_rows(
    raw: DataFrame, feed: Feed, through: str | None = None
) -> DataFrame:
    """The ``current_rows`` of a stored table. A job finds the repeated ids first, which spares the rest a shuffle."""
    rows = raw.select(*feed.raw_through(through))
    latest = partial(current_rows, feed=feed, through=through)
    return resolve_duplicate_keys(
        rows,
        [feed.key],
        latest,
        f"{create_scratch_dir(raw.sparkSession, 'repeated')}/ids",
    )


def with_member_attributes(
    facts: DataFrame, members: DataFrame, attributes: Sequence[str] = MEMBER_GROUP
) -> DataFrame:
    """Attach columns of the clean members; facts with a null or unknown member get nulls."""
    return look_up(facts, members.select("member_id", *attributes), "member_id")


def filter_known_members(
    facts: DataFrame, members: DataFrame, attributes: Sequence[str] = ()
) -> DataFrame:
    """Only the facts whose member is among the clean ``members``, with that member's ``attributes``."""
    return look_up(
        facts, members.select("member_id", *attributes), "member_id", "inner"
    )


def mark_member_exists(facts: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``member_exists``: the fact names a member that occurs in ``members``, clean or raw."""
    known = (
        members.select("member_id").distinct().withColumn("member_exists", F.lit(True))
    )
    return look_up(facts, known, "member_id").withColumn(
        "member_exists", is_true(F.col("member_exists"))
    )


def call_cost(minutes: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """A fixed cost for taking the call plus the agent's time."""
    return rules.cost_per_call + rules.cost_per_minute * minutes


def with_outcome(interactions: DataFrame) -> DataFrame:
    """Add the standardised ``outcome_clean`` and ``is_failure`` to online interactions."""
    outcome = normalize_label("outcome")
    return interactions.withColumns(
        {"outcome_clean": outcome, "is_failure": outcome.isin(*FAILED_OUTCOMES)}
    )


def with_sentiment_and_cost(
    calls: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add the standardised ``sentiment_clean`` and ``estimated_call_cost`` to calls."""
    return calls.withColumns(
        {
            "sentiment_clean": normalize_label("sentiment"),
            "estimated_call_cost": call_cost(F.col("handle_time_minutes"), rules),
        }
    )


def is_negative_call() -> Column:
    return F.col("sentiment_clean") == "negative"


def with_tenure_and_age_groups(members: DataFrame) -> DataFrame:
    """Add the ``tenure_bucket`` and ``age_group`` by which members are reported."""
    return members.withColumns(
        {
            "tenure_bucket": bands.TENURE_BANDS.of("tenure_months"),
            "age_group": bands.AGE_BANDS.of("age"),
        }
    )


def clean_members(
    raw: DataFrame, current: CurrentRecordsFn = current_rows
) -> DataFrame:
    """Each member's current record, with tenure and age groups and whether the profile is complete."""
    age, gender, plan, state = (
        F.col(name).isNotNull() for name in ("age", "gender", "plan_type", "state")
    )
    return with_tenure_and_age_groups(current(raw, feeds.MEMBERS)).withColumns(
        {
            "is_complete_profile": age & gender & plan & state,
            "member_since_date": F.col("join_date"),
        }
    )


def clean_claims(
    raw: DataFrame, members: DataFrame, current: CurrentRecordsFn = current_rows
) -> DataFrame:
    """Each claim's current state, with its size, its approval speed and whether its member is known."""
    days = F.col("approval_time_days")
    return mark_member_exists(current(raw, feeds.CLAIMS), members).withColumns(
        {
            "claim_amount_category": bands.CLAIM_AMOUNT_BANDS.of("claim_amount"),
            "is_fast_approval": is_true(days <= 2),
            "is_delayed_approval": is_true(days > 14),
            "claim_year_month": year_month("claim_date"),
        }
    )


def clean_digital(
    raw: DataFrame, current: CurrentRecordsFn = current_rows
) -> DataFrame:
    """Each online interaction's current record, with its standardised outcome, length and time of week."""
    return with_outcome(current(raw, feeds.DIGITAL)).withColumns(
        {
            "session_category": bands.SESSION_LENGTH_BANDS.of(
                "session_duration_seconds"
            ),
            "is_high_value_interaction": F.col("interaction_type").isin(
                *HIGH_VALUE_JOURNEYS
            ),
            "interaction_hour": utc_hour("interaction_timestamp"),
            "interaction_day_of_week": F.dayofweek("interaction_date"),
        }
    )


def weighted_calls(
    raw: DataFrame,
    members: DataFrame,
    digital: DataFrame,
    rules: Rules = DEFAULT_RULES,
    current: CurrentRecordsFn = current_rows,
) -> DataFrame:
    """The rows of ``clean_calls`` in compact form: identical rows appear once, with their number of ``copies``."""
    # Members come first, so that the copies are made where a busy account is spread out by day.
    calls = with_member_attributes(current(raw, feeds.CALLS), members)
    linked = with_sentiment_and_cost(attribute_leakage(calls, digital, rules), rules)
    is_long = F.col("handle_time_minutes") > rules.long_call_minutes
    return linked.select(
        *feeds.CALLS.raw_columns,
        *MEMBER_GROUP,
        "sentiment_clean",
        bands.HANDLE_TIME_BANDS.of("handle_time_minutes").alias("handle_time_category"),
        (is_long | is_negative_call() | F.col("is_repeat_call")).alias(
            "is_high_cost_call"
        ),
        utc_hour("call_timestamp").alias("call_hour"),
        F.dayofweek("call_date").alias("call_day_of_week"),
        "is_digital_leakage",
        "failed_interaction_type",
        "estimated_call_cost",
        COPIES,
    )


def clean_calls(
    raw: DataFrame, members: DataFrame, digital: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Each current call, priced and with its member's group, once per failed attempt that preceded it.

    A call without a preceding failure appears once. ``members`` and ``digital`` are clean tables.
    """
    return flatten_copies(weighted_calls(raw, members, digital, rules))


def clean_surveys(
    raw: DataFrame, current: CurrentRecordsFn = current_rows
) -> DataFrame:
    """Each survey's current answers, classified by loyalty, satisfaction and effort."""
    positive = (
        (F.col("nps_score") >= 7)
        & (F.col("csat_score") >= 3)
        & (F.col("effort_score") <= 4)
    )
    return current(raw, feeds.SURVEYS).withColumns(
        {
            "nps_category": bands.NPS_BANDS.of("nps_score"),
            "csat_category": bands.CSAT_BANDS.of("csat_score"),
            "effort_category": bands.EFFORT_BANDS.of("effort_score"),
            "is_positive_experience": positive,
        }
    )


def clean_pharmacy(
    raw: DataFrame, current: CurrentRecordsFn = current_rows
) -> DataFrame:
    """Each prescription fill's current record, classified by copay, supply and kind of pharmacy."""
    return current(raw, feeds.PHARMACY).withColumns(
        {
            "copay_category": bands.COPAY_BANDS.of("copay_amount"),
            "supply_category": bands.DAYS_SUPPLY_BANDS.of("days_supply"),
            "is_high_value_drug": F.col("copay_amount") > 50,
            "is_specialty": F.col("pharmacy_type") == "specialty",
        }
    )


def clean_enrollment(
    raw: DataFrame, current: CurrentRecordsFn = current_rows
) -> DataFrame:
    """Each enrollment's current record, with its premium level and whether it is a change of plan."""
    free = F.when(F.col("premium_amount") == 0, bands.ZERO_PREMIUM_LABEL)
    return current(raw, feeds.ENROLLMENT).withColumns(
        {
            "premium_category": free.otherwise(
                bands.PAID_PREMIUM_BANDS.of("premium_amount")
            ),
            "is_plan_change": F.col("change_type") == "change",
            "enrollment_year_month": year_month("enrollment_date"),
        }
    )
