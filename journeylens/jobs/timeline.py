"""Incrementally refresh the journey timeline, recomputing only the members affected by new rows."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from journeylens.jobs.current import CurrentRecords
from journeylens.operators.sieves import ExactSieve
from journeylens.operators.slices import materialize_if_large
from journeylens.plans import events
from journeylens.plans.records import Records
from journeylens.rules import DEFAULT_RULES, Rules
from journeylens.sources.feeds import CALLS, MEMBERS, Feed
from journeylens.sources.files import temporary_folder
from journeylens.sources.frames import materialize_at, union_all
from journeylens.sources.keyed import hash_partition, collect_partitions
from journeylens.sources.tables import Table


@dataclass(frozen=True)
class StoredTimeline:
    """The persisted timeline and its current source records, co-partitioned by member.

    Each member's timeline depends only on their own records, so a changed record affects only the members
    referenced by its old and new versions.
    """

    spark: SparkSession
    folder: str
    rules: Rules = DEFAULT_RULES

    @property
    def table(self) -> Table:
        return Table(self.spark, f"{self.folder}/member_journey_timeline")

    @property
    def current(self) -> CurrentRecords:
        return CurrentRecords(
            self.spark,
            f"{self.folder}/by_member",
            (MEMBERS, *events.EVENT_FEEDS),
            by_member=True,
        )

    def apply(self, updates: Mapping[Feed, DataFrame]) -> int | None:
        """Upsert a persisted raw batch per feed, refresh the timeline and return the number of recomputed members.

        Falls back to a full rebuild and returns None only on the first run, after a rule change, or after an
        interrupted run.
        """
        current = self.current
        partition = hash_partition("member_id")
        if self.table.notes() != current.basis(self.rules):
            current.upsert(updates)
            full_timeline = self._timeline(lambda feed: current.table(feed).read())
            self.table.replace_partitions(
                full_timeline, partition, notes=current.basis(self.rules)
            )
            return None

        with temporary_folder(self.spark, "refresh") as temp_dir:
            changes = current.upsert_and_compare(updates, temp_dir)
            member_ids = union_all(df.select("member_id") for df in changes.values())
            affected_ids = materialize_at(
                member_ids.dropna().distinct(), f"{temp_dir}/affected"
            )
            partition_ids = collect_partitions(affected_ids, partition)
            # The timeline contains only known members, so the filter only needs to be exact for their ids.
            member_filter = ExactSieve.of(
                affected_ids,
                current.table(MEMBERS).read_partitions(partition_ids),
                f"{temp_dir}/sieve",
            )
            _, unchanged_df = member_filter.split(
                self.table.read_partitions(partition_ids)
            )
            updated_df = self._timeline(
                lambda feed: member_filter.split(
                    current.table(feed).read_partitions(partition_ids)
                )[0]
            )
            self.table.replace_partitions(
                updated_df,
                partition,
                partition_ids,
                current.basis(self.rules),
                staying=unchanged_df,
            )
            return affected_ids.count()

    def _timeline(self, read_feed: Callable[[Feed], DataFrame]) -> DataFrame:
        """Build the timeline from the records returned by ``read_feed``.

        Ordering reads the events several times. Only calls cost more than a scan, so only they are materialized.
        """
        records = Records(read_feed, self.rules, has_versions=False)
        non_call_events = records.event_log(
            feed for feed in events.EVENT_FEEDS if feed != CALLS
        )
        event_log = non_call_events.unionByName(
            materialize_if_large(records.event_log([CALLS]))
        )
        return events.expand_timeline(
            events.weighted_timeline(event_log, records.members())
        )
