"""Incrementally refresh the daily call marts, recomputing only the dates affected by new rows."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from journeylens.functions.numbers import is_one_of, is_true
from journeylens.functions.time import bucket_start, to_micros
from journeylens.jobs.current import CurrentRecords
from journeylens.jobs.steps import run_concurrently
from journeylens.operators.joins import look_up
from journeylens.plans import kpis, marts, self_service, silver
from journeylens.plans.leakage import attribute_leakage, flag_leakage
from journeylens.rules import DEFAULT_RULES, Rules
from journeylens.sources.feeds import CALLS, DIGITAL, MEMBERS, Feed
from journeylens.sources.files import temporary_folder
from journeylens.sources.frames import materialize_at, union_all
from journeylens.sources.tables import Table

_DAY = timedelta(days=1)


@dataclass(frozen=True)
class Mart:
    """Definition of a daily aggregate table with a ``call_date`` column.

    ``summarise`` aggregates the linked calls and digital interactions for the dates being refreshed. The optional
    ``finish`` step then runs on the full mart to compute columns that depend on other dates.
    """

    name: str
    summarise: Callable[[DataFrame, DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame] | None = None


@dataclass(frozen=True)
class DailyMarts:
    """Persisted ``marts`` and their ``current`` source records. ``link`` joins calls to preceding digital failures.

    If the members feed is included, each call is enriched with its member's current group.
    """

    current: CurrentRecords
    marts: Sequence[Mart]
    rules: Rules = DEFAULT_RULES
    link: Callable[[DataFrame, DataFrame, Rules], DataFrame] = flag_leakage

    def table(self, name: str) -> Table:
        return Table(self.current.spark, f"{self.current.folder}/{name}")

    def exist(self) -> bool:
        return all(self.table(mart.name).exists() for mart in self.marts)

    def apply(self, updates: Mapping[Feed, DataFrame]) -> list[date | None] | None:
        """Upsert a persisted raw batch of any size per feed, refresh the marts and return the recomputed dates.

        Falls back to a full rebuild and returns None only when there is no valid previous state: on the first run,
        after a rule change, or after a run was interrupted between writing the records and the marts.
        """
        basis = self.current.basis(self.rules)
        with temporary_folder(self.current.spark, "refresh") as temp_dir:
            if all(self.table(mart.name).notes() == basis for mart in self.marts):
                days = self._affected_days(
                    self.current.upsert_and_compare(updates, temp_dir)
                )
            else:
                self.current.upsert(updates)
                days = None
            self._recompute(days, temp_dir)
        return days

    def _affected_days(self, changes: Mapping[Feed, DataFrame]) -> list[date | None]:
        """Return the dates of changed records, calls after a changed failure, and calls whose member group changed."""
        calls = self.current.table(CALLS).read()
        failures = silver.with_outcome(changes[DIGITAL]).filter("is_failure")
        candidate_calls = calls.filter(
            self._within_reach("call_timestamp", failures, "interaction_timestamp")
        )
        affected_dfs = [
            changes[CALLS],
            changes[DIGITAL].withColumnRenamed("interaction_date", "call_date"),
            self._among(
                candidate_calls,
                "call_timestamp",
                failures,
                self._buckets("interaction_timestamp", 0, 1),
            ),
        ]
        if MEMBERS in changes:
            groups = silver.with_tenure_and_age_groups(changes[MEMBERS]).groupBy(
                "member_id", *silver.MEMBER_GROUP
            )
            regrouped_members = (
                groups.count().filter(F.col("count") == 1).select("member_id")
            )
            affected_dfs.append(
                look_up(calls, regrouped_members, "member_id", "left_semi")
            )
        return [
            row.call_date
            for row in union_all(df.select("call_date") for df in affected_dfs)
            .distinct()
            .collect()
        ]

    def _recompute(self, days: Sequence[date | None] | None, temp_dir: str) -> None:
        calls = silver.with_sentiment_and_cost(
            self.current.table(CALLS).read(), self.rules
        )
        attempts = prior_attempts = silver.with_outcome(
            self.current.table(DIGITAL).read()
        )
        if days is not None:
            calls = calls.filter(is_one_of("call_date", days))
            prior_attempts = self._failures_before(calls, attempts.filter("is_failure"))
            attempts = attempts.filter(
                is_one_of("interaction_date", [day for day in days if day])
            )
        if MEMBERS in self.current.feeds:
            members = silver.with_tenure_and_age_groups(
                self.current.table(MEMBERS).read()
            )
            calls = silver.with_member_attributes(calls, members)
        linked_calls = self.link(calls, prior_attempts, self.rules)
        if len(self.marts) > 1:
            linked_calls = materialize_at(
                linked_calls.drop("call_id", "call_timestamp"), f"{temp_dir}/linked"
            )
        basis = self.current.basis(self.rules)

        def write_mart(mart: Mart) -> None:
            table = self.table(mart.name)
            mart_df = mart.summarise(linked_calls, attempts)
            if days is not None:
                unchanged_df = table.read().filter(
                    ~is_true(is_one_of("call_date", days))
                )
                mart_df = unchanged_df.select(*mart_df.columns).unionByName(mart_df)
            table.replace(mart.finish(mart_df) if mart.finish else mart_df, notes=basis)

        run_concurrently(self.current.spark, write_mart, self.marts)

    def _failures_before(self, calls: DataFrame, failures: DataFrame) -> DataFrame:
        """Select candidate failures by time range around the dated calls.

        Calls with a null date can have any timestamp, so their failures are matched by member and time bucket.
        """
        in_range = self._within_reach(
            "interaction_timestamp", calls.dropna(subset="call_date"), "call_timestamp"
        )
        undated_calls = calls.filter(F.isnull("call_date"))
        call_buckets = self._buckets("call_timestamp", -1, 0)
        extra_failures = self._among(
            failures.filter(~in_range),
            "interaction_timestamp",
            undated_calls,
            call_buckets,
        )
        return failures.filter(in_range).unionByName(extra_failures)

    def _within_reach(
        self, timestamp_col: str, other_df: DataFrame, other_timestamp_col: str
    ) -> Column:
        """Build a filter for ``timestamp_col`` values within one leakage window of any day in ``other_df``.

        Uses range predicates so that scans can apply data skipping.
        """
        window = to_micros(self.rules.leakage_window)
        ranges = []
        for (day,) in sorted(
            other_df.select(bucket_start(other_timestamp_col, _DAY))
            .dropna()
            .distinct()
            .collect()
        ):
            start = (
                ranges.pop()[0]
                if ranges and day - window <= ranges[-1][1]
                else day - window
            )
            ranges.append((start, day + to_micros(_DAY) + window))
        bounds = [
            [F.timestamp_micros(F.lit(bound)) for bound in pair] for pair in ranges
        ]
        return reduce(
            or_, [F.col(timestamp_col).between(*pair) for pair in bounds], F.lit(False)
        )

    def _among(
        self,
        df: DataFrame,
        timestamp_col: str,
        other_df: DataFrame,
        other_buckets: Column,
    ) -> DataFrame:
        """Semi-join ``df`` to ``other_df`` on member and time bucket, using ``other_buckets`` for the right side."""
        bucketed_df = df.withColumn(
            "bucket", bucket_start(timestamp_col, self.rules.leakage_window)
        )
        join_keys = other_df.select("member_id", other_buckets).distinct()
        return bucketed_df.join(join_keys, ["member_id", "bucket"], "left_semi").drop(
            "bucket"
        )

    def _buckets(self, timestamp_col: str, *offsets: int) -> Column:
        """Explode to one row per leakage-window bucket at ``offsets`` from the bucket of ``timestamp_col``."""
        window = self.rules.leakage_window
        base_bucket = bucket_start(timestamp_col, window)
        return F.explode(
            F.array(*[base_bucket + offset * to_micros(window) for offset in offsets])
        ).alias("bucket")


def build_kpi_mart(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DailyMarts:
    """Define the ``executive_kpis`` mart. Moving averages use the stored daily rows, so calls are not rescanned."""
    kpi_mart = Mart("executive_kpis", kpis.daily_indicators, kpis.with_moving_averages)
    return DailyMarts(
        CurrentRecords(spark, folder, (CALLS, DIGITAL)), [kpi_mart], rules
    )


def build_topic_mart(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DailyMarts:
    """Define the ``topic_days`` mart: daily totals per topic, used to rank savings opportunities."""
    topic_mart = Mart(
        "topic_days", lambda calls, _: marts.aggregate_daily_topics(calls)
    )
    return DailyMarts(
        CurrentRecords(spark, folder, (CALLS, DIGITAL)), [topic_mart], rules
    )


def build_call_marts(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DailyMarts:
    """Define the ``digital_call_leakage`` (re-ranked on every refresh) and ``repeat_calls_analysis`` marts."""
    call_marts = [
        Mart(
            "digital_call_leakage",
            lambda calls, _: marts.aggregate_leakage(calls),
            marts.with_cost_rank,
        ),
        Mart(
            "repeat_calls_analysis", lambda calls, _: marts.repeat_calls_analysis(calls)
        ),
    ]
    return DailyMarts(
        CurrentRecords(spark, folder, (MEMBERS, CALLS, DIGITAL)),
        call_marts,
        rules,
        attribute_leakage,
    )


def build_leakage_cost_mart(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DailyMarts:
    """Define the ``leakage_cost`` mart: the count and cost of leaked calls per day, topic and member group."""
    cost_mart = Mart(
        "leakage_cost", lambda calls, _: self_service.daily_leakage_cost(calls)
    )
    return DailyMarts(
        CurrentRecords(spark, folder, (MEMBERS, CALLS, DIGITAL)), [cost_mart], rules
    )
