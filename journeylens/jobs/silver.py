"""Rebuild the clean (silver) tables from the raw (bronze) tables."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeylens.jobs.steps import StepOutcome, run_steps
from journeylens.operators.copies import flatten_copies
from journeylens.operators.layout import cluster, estimate_file_count
from journeylens.plans import silver
from journeylens.plans.quality import null_profile
from journeylens.rules import DEFAULT_RULES, Rules
from journeylens.sources import feeds as all_feeds
from journeylens.sources.feeds import CALLS, CLAIMS, DIGITAL, FEEDS, MEMBERS, Feed
from journeylens.sources.frames import input_bytes, create_small_df
from journeylens.sources.tables import Layer, Warehouse

PROCESSED_AT = "silver_processed_timestamp"
COUNTS = ("bronze_records", "silver_records", "null_cells")
NULL_COUNTS_TABLE = "null_counts"

_NULL_COUNT_PREFIX = "nulls."

# Upstream silver tables read by each feed's cleaning function, in argument order.
DEPENDS_ON = {CLAIMS: (MEMBERS,), CALLS: (MEMBERS, DIGITAL)}


def rebuild_clean_tables(
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
    feeds: Sequence[Feed] = FEEDS,
    processed_at: datetime | None = None,
    profile: bool = True,
) -> list[StepOutcome]:
    """Overwrite and publish each feed's silver table, clustered by member and date.

    If ``profile`` is set, each table is read back and its outcome includes the ``COUNTS`` and ``nulls.<column>``
    metrics. Per-column null counts are also written to ``null_counts`` in the reports layer.
    """
    warehouse.bronze.require(feed.raw_table for feed in feeds)
    processed_at = processed_at or datetime.now(UTC)

    def publish(feed: Feed) -> dict[str, int] | None:
        warehouse.silver.publish(feed.clean_table)
        return _profile(warehouse, feed) if profile else None

    # Write and publish in separate steps so that downstream tables do not wait for upstream profiling.
    steps = {}
    dependencies = {}
    write_steps = {feed: f"writing {feed.clean_table}" for feed in feeds}
    for feed in sorted(feeds, key=lambda feed: feed in DEPENDS_ON):
        steps[write_steps[feed]] = partial(_write, warehouse, feed, rules, processed_at)
        dependencies[write_steps[feed]] = [
            write_steps[dep] for dep in DEPENDS_ON.get(feed, ()) if dep in feeds
        ]
        steps[feed.clean_table] = partial(publish, feed)
        dependencies[feed.clean_table] = [write_steps[feed]]
    outcomes = {
        outcome.name: outcome
        for outcome in run_steps(warehouse.silver.spark, steps, dependencies)
    }
    publish_outcomes = [outcomes[feed.clean_table] for feed in feeds]
    if profile:
        _store_null_counts(warehouse.reports, publish_outcomes)
    return publish_outcomes


def _get_cleaner(feed: Feed, rules: Rules) -> Callable[..., DataFrame]:
    return {
        MEMBERS: silver.clean_members,
        CLAIMS: silver.clean_claims,
        CALLS: partial(silver.weighted_calls, rules=rules),
        DIGITAL: silver.clean_digital,
        all_feeds.SURVEYS: silver.clean_surveys,
        all_feeds.PHARMACY: silver.clean_pharmacy,
        all_feeds.ENROLLMENT: silver.clean_enrollment,
    }[feed]


def _write(
    warehouse: Warehouse, feed: Feed, rules: Rules, processed_at: datetime
) -> None:
    layer = warehouse.silver
    raw_df = warehouse.bronze.table(feed.raw_table).read()
    upstream_dfs = [
        layer.table(dep.clean_table).read() for dep in DEPENDS_ON.get(feed, ())
    ]
    coarse_col = "segment" if feed == MEMBERS else feed.date_column
    num_files = estimate_file_count(layer.spark, input_bytes(raw_df))
    proxy_df = silver.current_rows(raw_df, feed, through=coarse_col)
    clean_df = _get_cleaner(feed, rules)(
        raw_df, *upstream_dfs, current=silver.current_stored_rows
    )
    clustered_df = cluster(
        clean_df, "member_id", coarse_col, feed.key, num_files, proxy_df
    )
    layer.table(feed.clean_table).replace(
        flatten_copies(clustered_df).withColumn(PROCESSED_AT, F.lit(processed_at))
    )


def _profile(warehouse: Warehouse, feed: Feed) -> dict[str, int]:
    stats = null_profile(warehouse.silver.table(feed.clean_table).read()).collect()
    null_counts = {
        _NULL_COUNT_PREFIX + row.column_name: row.null_count for row in stats
    }
    raw_count = warehouse.bronze.table(feed.raw_table).read().count()
    return (
        dict(
            zip(
                COUNTS,
                (raw_count, stats[0].total_records, sum(null_counts.values())),
                strict=True,
            )
        )
        | null_counts
    )


def _store_null_counts(reports: Layer, outcomes: Sequence[StepOutcome]) -> None:
    rows = [
        (
            outcome.name,
            name.removeprefix(_NULL_COUNT_PREFIX),
            count,
            outcome.counts["silver_records"],
        )
        for outcome in outcomes
        for name, count in outcome.counts.items()
        if name.startswith(_NULL_COUNT_PREFIX)
    ]
    schema = (
        "table_name string, column_name string, null_count bigint, total_records bigint"
    )
    reports.table(NULL_COUNTS_TABLE).replace(
        create_small_df(reports.spark, rows, schema).coalesce(1)
    )
    reports.publish(NULL_COUNTS_TABLE)
