"""Entry points for running the nightly job and its stages on a directory of raw tables and captured CSV lines.

``output_dir`` is the warehouse root. Each stage builds its upstream layers if they do not already exist.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from journeylens.jobs import bronze, dashboard, gold, silver
from journeylens.jobs.daily import run_nightly
from journeylens.jobs.steps import require_success, build_status_report
from journeylens.rules import DEFAULT_RULES, LAST_DELIVERY, YEAR_END, Period, Rules
from journeylens.sources.feeds import CLAIMS
from journeylens.sources.frames import create_small_df
from journeylens.sources.landing import landed_files, read_pending_files
from journeylens.sources.tables import LAYER_NAMES, Warehouse


def _make_landing(spark: SparkSession, data_dir: str) -> bronze.LandingPath:
    """Return a callback that stages a feed's files in its own step, so a failure does not block other feeds."""
    return lambda feed: landed_files(spark, data_dir, [feed])


def csv_typed_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pending claims files with an explicit schema and lineage columns."""
    return read_pending_files(spark, landed_files(spark, data_dir, [CLAIMS]), CLAIMS)


def bronze_ingestion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all pending files into the raw tables and return one status row per feed."""
    layer = Warehouse.at(spark, output_dir).bronze
    bronze.bootstrap_raw_tables(layer, data_dir)
    return build_status_report(
        spark,
        bronze.ingest_feeds(layer, _make_landing(spark, data_dir)),
        "feed",
        bronze.COUNT_COLUMNS,
    )


def silver_transformation(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the seven silver tables and return one status row per table."""
    warehouse = Warehouse.at(spark, output_dir)
    bronze.bootstrap_raw_tables(warehouse.bronze, data_dir)
    return build_status_report(
        spark,
        silver.rebuild_clean_tables(warehouse, rules),
        "table_name",
        silver.COUNTS,
    )


def _build_silver_warehouse(
    spark: SparkSession, data_dir: str, rules: Rules, output_dir: str | None
) -> Warehouse:
    warehouse = Warehouse.at(spark, output_dir)
    missing_feeds = [
        feed
        for feed in gold.INPUT_FEEDS
        if not warehouse.silver.table(feed.clean_table).exists()
    ]
    bronze.bootstrap_raw_tables(warehouse.bronze, data_dir, missing_feeds)
    require_success(
        silver.rebuild_clean_tables(warehouse, rules, missing_feeds, profile=False)
    )
    return warehouse


def gold_analytics(
    spark: SparkSession,
    data_dir: str,
    period: Period = YEAR_END,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the five marts, publish the three views and return the row count of each."""
    results = gold.rebuild_marts(
        _build_silver_warehouse(spark, data_dir, rules, output_dir), period, rules
    )
    rows = [
        (
            result.name,
            "table" if result.name in gold.MARTS else "view",
            result.counts["row_count"],
        )
        for result in require_success(results)
    ]
    return create_small_df(
        spark, rows, "object_name string, object_kind string, row_count bigint"
    )


def executive_dashboard(
    spark: SparkSession,
    data_dir: str,
    period: Period = YEAR_END,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the 13 executive reports from the persisted marts and return the row count of each."""
    warehouse = _build_silver_warehouse(spark, data_dir, rules, output_dir)
    if not all(warehouse.gold.table(name).exists() for name in gold.MARTS):
        require_success(gold.rebuild_marts(warehouse, period, rules))
    results = require_success(dashboard.publish_reports(warehouse, period))
    row_counts = {result.name: result.counts["row_count"] for result in results}
    rows = [
        (name, section, row_counts[name])
        for section, names in dashboard.SECTIONS.items()
        for name in names
    ]
    return create_small_df(
        spark, rows, "report string, section string, row_count bigint"
    )


def daily_run(
    spark: SparkSession,
    data_dir: str,
    period: Period = LAST_DELIVERY,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
    layer_names: Sequence[str] = LAYER_NAMES,
) -> DataFrame:
    """Run the full nightly job on the pending files and return the persisted savings opportunities."""
    warehouse = Warehouse.at(spark, output_dir, layer_names)
    bronze.bootstrap_raw_tables(warehouse.bronze, data_dir)
    run_nightly(warehouse, _make_landing(spark, data_dir), period, rules)
    return warehouse.gold.table("top_opportunities").read()
