"""Ingest pending CSV files into the append-only raw (bronze) tables."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeylens.jobs.maintenance import compact
from journeylens.jobs.steps import StepOutcome, run_steps
from journeylens.plans.quality import null_profile
from journeylens.sources.feeds import FEEDS, LINEAGE, LOADED_AT, Feed
from journeylens.sources.files import FileSystemClient
from journeylens.sources.landing import read_csv_inferred, read_pending_files
from journeylens.sources.tables import Layer

COUNT_COLUMNS = (
    "loaded_records",
    "loaded_null_cells",
    "total_records",
    "ingestion_batches",
)

# A landing directory, or a callable that fetches a feed's files and returns their directory.
LandingPath = str | Callable[[Feed], str]


def bootstrap_raw_tables(
    bronze: Layer, data_dir: str, feeds: Sequence[Feed] = FEEDS
) -> None:
    """Initialize each missing raw table from ``<data_dir>/<feed>_raw.parquet``, if that path exists."""
    fs = FileSystemClient(bronze.spark, data_dir)
    fs.require(data_dir)
    for feed in feeds:
        table = bronze.table(feed.raw_table)
        history_path = f"{data_dir}/{feed.raw_table}.parquet"
        if not table.exists() and fs.exists(history_path):
            table.adopt(history_path, feed.raw_schema)


def ingest_feeds(
    bronze: Layer,
    landing: LandingPath,
    feeds: Sequence[Feed] = FEEDS,
    skip_loaded: bool = False,
) -> list[StepOutcome]:
    """Append each feed's files in ``landing`` to its raw table, then compact it and publish it with a preview.

    No rows are rejected or deduplicated. With ``skip_loaded``, files whose name and delivery time are
    already in the table are skipped, so the landing directory does not need to be cleared between runs.
    """
    steps = {
        feed.name: partial(_ingest_feed, bronze, landing, feed, skip_loaded)
        for feed in feeds
    }
    return run_steps(bronze.spark, steps)


def ingest_with_inferred_schema(bronze: Layer, feed_name: str, path: str) -> DataFrame:
    """Append CSV files to ``<feed_name>_raw`` using schema inference, and return the table's contents.

    The first load sets the schema. Later loads with schema drift are rejected.
    """
    table = bronze.table(f"{feed_name}_raw")
    table.append(read_csv_inferred(bronze.spark, path))
    bronze.publish(f"{feed_name}_raw")
    return table.read()


def _ingest_feed(
    bronze: Layer, landing: LandingPath, feed: Feed, skip_loaded: bool
) -> dict[str, int]:
    table = bronze.table(feed.raw_table)
    pending_df = read_pending_files(
        bronze.spark, landing(feed) if callable(landing) else landing, feed
    )
    if skip_loaded and table.exists():
        pending_df = pending_df.join(
            table.read().select(*LINEAGE).distinct(), list(LINEAGE), "left_anti"
        )
    table.append(pending_df.select(*feed.raw_columns))

    profile = null_profile(table.read(table.folders()[-1:])).collect()
    batch_counts = (profile[0].total_records, sum(row.null_count for row in profile))
    compact(table, [LOADED_AT])
    table_counts = table.read().agg(F.count("*"), F.count_distinct(LOADED_AT)).first()
    bronze.publish(feed.raw_table)
    bronze.publish_preview(feed.raw_table)
    return dict(zip(COUNT_COLUMNS, (*batch_counts, *table_counts), strict=True))
