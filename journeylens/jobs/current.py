"""Current-state tables used by incremental jobs."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from journeylens.jobs.steps import run_concurrently
from journeylens.operators.joins import broadcast_if_small, null_safe_join
from journeylens.plans import silver
from journeylens.plans.records import LAST_ANALYSED_COLUMN
from journeylens.rules import Rules
from journeylens.sources.feeds import LOADED_AT, MEMBERS, Feed
from journeylens.sources.files import temporary_folder
from journeylens.sources.frames import materialize_at
from journeylens.sources.keyed import KeyedTable, hash_partition, week_partition
from journeylens.sources.tables import Table


@dataclass(frozen=True)
class CurrentRecords:
    """Stores the current version of each record in ``feeds``, partitioned by week, or by member if ``by_member``."""

    spark: SparkSession
    folder: str
    feeds: tuple[Feed, ...]
    by_member: bool = False

    def table(self, feed: Feed) -> Table:
        return Table(self.spark, f"{self.folder}/{feed.name}_current")

    def basis(self, rules: Rules) -> dict[str, object]:
        """Return the rules and table versions to store with a mart, so later runs can detect whether it is stale."""
        return {
            "rules": repr(rules),
            **{feed.name: self.table(feed).version for feed in self.feeds},
        }

    def upsert(self, updates: Mapping[Feed, DataFrame]) -> None:
        """Upsert each feed's newly ingested raw rows into its current-state table."""
        with temporary_folder(self.spark, "upsert") as scratch_dir:
            run_concurrently(
                self.spark,
                lambda feed: self._upsert(feed, updates[feed], scratch_dir),
                self.feeds,
            )

    def upsert_and_compare(
        self, updates: Mapping[Feed, DataFrame], scratch_dir: str
    ) -> dict[Feed, DataFrame]:
        """Upsert ``updates`` and return the before and after images of each feed's changed records.

        The results are backed by files in ``scratch_dir``. Redelivered records and updates older than the current
        version change nothing and are excluded.
        """

        def upsert_and_diff(feed: Feed) -> DataFrame:
            before_df, after_df = (
                df.drop(LOADED_AT)
                for df in self._upsert(feed, updates[feed], scratch_dir)
            )
            unchanged_df = null_safe_join(
                after_df, broadcast_if_small(before_df), after_df.columns, "left_semi"
            )
            unchanged_df = broadcast_if_small(
                materialize_at(
                    unchanged_df.select(feed.key), f"{scratch_dir}/{feed.name}/same"
                )
            )
            return null_safe_join(
                before_df.unionByName(after_df), unchanged_df, [feed.key], "left_anti"
            )

        return dict(
            zip(
                self.feeds,
                run_concurrently(self.spark, upsert_and_diff, self.feeds),
                strict=True,
            )
        )

    def _upsert(
        self, feed: Feed, updates_df: DataFrame, scratch_dir: str
    ) -> tuple[DataFrame, DataFrame]:
        last_column = LAST_ANALYSED_COLUMN[feed]
        partition = (
            hash_partition("member_id")
            if self.by_member or feed == MEMBERS
            else week_partition(feed.date_column)
        )
        select_latest = partial(silver.current_rows, feed=feed, through=last_column)
        keyed_table = KeyedTable(
            self.table(feed), [feed.key], select_latest, partition, picks=True
        )
        return keyed_table.upsert(
            updates_df.select(*feed.raw_through(last_column)),
            f"{scratch_dir}/{feed.name}",
        )
