"""Lazy access to the current records in a set of raw tables."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from journeylens.functions.numbers import is_one_of
from journeylens.functions.time import to_micros
from journeylens.operators.joins import look_up, null_safe_join
from journeylens.plans import events, leakage, silver
from journeylens.rules import DEFAULT_RULES, Period, Rules
from journeylens.sources import feeds
from journeylens.sources.feeds import CALLS, DIGITAL, LOADED_AT, MEMBERS, Feed, read_raw
from journeylens.sources.frames import union_all

# Maximum number of record IDs to push down as a scan filter; larger sets use a join.
MAX_LOOKUP_IDS = 5000

_EVENT_TIMES = {CALLS: "call_timestamp", DIGITAL: "interaction_timestamp"}

# The last column of each feed that the marts read.
LAST_ANALYSED_COLUMN = {
    MEMBERS: "state",
    CALLS: "resolved",
    DIGITAL: "outcome",
    feeds.SURVEYS: "survey_type",
    feeds.CLAIMS: "status",
    feeds.PHARMACY: "denied_flag",
}

# A record whose event timestamp precedes its date by more than this is treated as an outlier.
_USUAL_DRIFT = timedelta(days=1)


@dataclass(frozen=True)
class Records:
    """Analytics inputs derived from the raw tables without materializing the clean tables.

    ``raw`` returns a feed's raw table and is only called for the feeds that a result needs. The DataFrames
    have fewer columns than the clean tables, and calls keep ``copies`` as a row weight. If
    ``has_versions`` is false, the tables are assumed to hold only current rows and deduplication is skipped.
    """

    raw: Callable[[Feed], DataFrame]
    rules: Rules = DEFAULT_RULES
    has_versions: bool = True

    @classmethod
    def in_folder(
        cls, spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
    ) -> "Records":
        """Create an instance backed by the ``<feed>_raw.parquet`` tables in ``data_dir``."""
        return cls(partial(read_raw, spark, data_dir), rules)

    def loaded_before(self, cutoff: datetime) -> "Records":
        """Return a point-in-time view of the records loaded strictly before ``cutoff``."""
        return replace(
            self,
            raw=lambda feed: self.raw(feed).filter(F.col(LOADED_AT) < F.lit(cutoff)),
        )

    def recent(self, period: Period) -> "Records":
        """Prune call and interaction loads older than the first load needed to report on ``period``.

        A report needs every record dated in the period, plus a lookback of one leakage window. All later loads are
        kept so no correction is missed, while the scan can skip older files. For outliers (dated in the period but
        timestamped long before it), older records are included only for the affected members.
        """
        lookback = self.rules.leakage_window
        drift_cutoff = period.start - _USUAL_DRIFT
        versions_df = union_all(
            self.raw(feed).select(
                "member_id",
                F.col(feed.date_column).alias("day"),
                F.col(timestamp_col).alias("at"),
                LOADED_AT,
            )
            for feed, timestamp_col in _EVENT_TIMES.items()
        )
        is_outlier = period.covers("day") & (F.col("at") < F.lit(drift_cutoff))
        required_df = versions_df.filter(
            period.covers("day") | (F.col("at") >= F.lit(drift_cutoff - lookback))
        )
        min_exprs = F.min(LOADED_AT), F.min(F.when(is_outlier, F.col("at")))
        first_load_micros, first_outlier_micros = required_df.agg(
            *map(F.unix_micros, min_exprs)
        ).first()
        is_required_load = F.col(LOADED_AT) >= F.timestamp_micros(
            F.lit(first_load_micros).cast("long")
        )

        def read_pruned_feed(feed: Feed) -> DataFrame:
            raw_df = self.raw(feed)
            if feed not in _EVENT_TIMES:
                return raw_df
            if first_outlier_micros is None:
                return raw_df.filter(is_required_load)
            older_df = raw_df.filter(~is_required_load)
            outlier_members_df = (
                versions_df.filter(is_outlier).select("member_id").distinct()
            )
            is_in_lookback = F.col(_EVENT_TIMES[feed]) >= F.timestamp_micros(
                F.lit(first_outlier_micros - to_micros(lookback))
            )
            ids_df = (
                look_up(
                    older_df.filter(is_in_lookback),
                    outlier_members_df,
                    "member_id",
                    "left_semi",
                )
                .select(feed.key)
                .distinct()
            )
            return raw_df.filter(is_required_load).unionByName(
                null_safe_join(older_df, ids_df, [feed.key], "left_semi")
            )

        return replace(self, raw=read_pruned_feed)

    def touching_member(
        self, member_id: str, source_feeds: Iterable[Feed] = events.EVENT_FEEDS
    ) -> "Records":
        """Keep all versions of the records that ever referenced the member, so that only these are deduplicated.

        A correction can reassign a record to another member, so callers must filter again after deduplication.
        """
        is_member = F.col("member_id") == member_id
        ids_by_feed = {
            feed: self.raw(feed).filter(is_member).select(feed.key)
            for feed in source_feeds
        }
        distinct_ids_df = union_all(
            df.toDF("id") for df in ids_by_feed.values()
        ).distinct()
        lookup_ids = [
            row.id for row in distinct_ids_df.limit(MAX_LOOKUP_IDS + 1).collect()
        ]

        def read_member_versions(feed: Feed) -> DataFrame:
            if feed == MEMBERS:
                return self.raw(feed).filter(is_member)
            if len(lookup_ids) > MAX_LOOKUP_IDS:
                return null_safe_join(
                    self.raw(feed),
                    ids_by_feed[feed].distinct(),
                    [feed.key],
                    "left_semi",
                )
            return self.raw(feed).filter(is_one_of(feed.key, lookup_ids))

        return replace(self, raw=read_member_versions)

    def current(self, feed: Feed, through: str | None = None) -> DataFrame:
        """Return the latest version of each record, with the feed's columns up to ``through``."""
        raw_df = self.raw(feed)
        if self.has_versions:
            return silver.current_rows(raw_df, feed, through)
        return raw_df.select(*feed.raw_through(through))

    def members(self) -> DataFrame:
        """Return the current members with their grouping attributes."""
        return silver.with_tenure_and_age_groups(
            self.current(MEMBERS, LAST_ANALYSED_COLUMN[MEMBERS])
        )

    def attempts(self, through: str = LAST_ANALYSED_COLUMN[DIGITAL]) -> DataFrame:
        """Return the current online interactions with their member, type, timestamp and failure flag."""
        return silver.with_outcome(self.current(DIGITAL, through))

    def calls(self, where: Column | None = None) -> DataFrame:
        """Return one row per current call matching ``where``, with sentiment and cost."""
        calls_df = silver.with_sentiment_and_cost(
            self.current(CALLS, LAST_ANALYSED_COLUMN[CALLS]), self.rules
        )
        return calls_df if where is None else calls_df.filter(where)

    def call_times(self) -> DataFrame:
        """Return the member and timestamp of each current call."""
        return self.current(CALLS, through="call_timestamp")

    def flagged_calls(self, where: Column | None = None) -> DataFrame:
        """``calls`` with ``is_digital_leakage`` and ``copies``."""
        return leakage.flag_leakage(self.calls(where), self.attempts(), self.rules)

    def attributed_calls(self, where: Column | None = None) -> DataFrame:
        """``flagged_calls`` with the copies divided by ``failed_interaction_type``."""
        return leakage.attribute_leakage(self.calls(where), self.attempts(), self.rules)

    def with_member_group(self, facts: DataFrame) -> DataFrame:
        """Enrich ``facts`` with each member's plan, segment and tenure bucket."""
        return silver.with_member_attributes(facts, self.members())

    def event_log(
        self, channels: Iterable[Feed] = events.EVENT_FEEDS, calls_once: bool = False
    ) -> DataFrame:
        """Build the event log for ``channels``. If ``calls_once`` is true, calls are not weighted by prior failures."""

        def get_feed_records(feed: Feed) -> DataFrame:
            if feed == CALLS:
                return self.calls() if calls_once else self.flagged_calls()
            return (
                self.attempts()
                if feed == DIGITAL
                else self.current(feed, LAST_ANALYSED_COLUMN[feed])
            )

        return events.event_log({feed: get_feed_records(feed) for feed in channels})
