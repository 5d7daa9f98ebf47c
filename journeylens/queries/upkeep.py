"""Table maintenance jobs: incremental refreshes and file layout optimization. Each reads back and returns its table."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from journeylens.jobs.incremental import build_call_marts, build_kpi_mart
from journeylens.jobs.maintenance import compact, write_partitioned
from journeylens.jobs.steps import run_concurrently
from journeylens.jobs.timeline import StoredTimeline
from journeylens.operators.layout import TARGET_FILE_BYTES, cluster, estimate_file_count
from journeylens.operators.versions import with_merge_action
from journeylens.plans import history, marts, silver
from journeylens.plans.records import Records
from journeylens.queries.clean import silver_call_center
from journeylens.rules import DEFAULT_RULES, Rules
from journeylens.sources.feeds import (
    CLAIMS,
    DIGITAL,
    LOADED_AT,
    MEMBERS,
    PHARMACY,
    Feed,
    read_raw,
)
from journeylens.sources.files import create_scratch_dir
from journeylens.sources.frames import input_bytes, materialize
from journeylens.sources.keyed import KeyedTable, week_partition
from journeylens.sources.landing import landed_files, read_pending_files
from journeylens.sources.tables import output_table

MID_DECEMBER = datetime(2024, 12, 15, tzinfo=UTC)

# With fewer files than this, lookups gain little from data skipping.
MIN_CLUSTERED_FILES = 16


def _read_raw_feeds(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed]
) -> dict[Feed, DataFrame]:
    return {feed: read_raw(spark, data_dir, feed) for feed in feeds}


def _load_deliveries(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed]
) -> dict[Feed, DataFrame]:
    """Parse each feed's pending files once and materialize the result."""
    landing_dir = landed_files(spark, data_dir, feeds)
    dfs = run_concurrently(
        spark,
        lambda feed: materialize(
            read_pending_files(spark, landing_dir, feed), "loaded"
        ),
        feeds,
    )
    return dict(zip(feeds, dfs, strict=True))


def claims_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert pending claims into the current claims table and return each claim with its merge action."""
    table = output_table(spark, output_dir, "claims_current")
    claims = KeyedTable(
        table,
        [CLAIMS.key],
        partial(silver.current_rows, feed=CLAIMS),
        week_partition(CLAIMS.date_column),
    )
    if not table.exists():
        claims.upsert(read_raw(spark, data_dir, CLAIMS).dropna(subset=CLAIMS.key))
    before_df, after_df = claims.upsert(
        _load_deliveries(spark, data_dir, [CLAIMS])[CLAIMS].dropna(subset=CLAIMS.key)
    )
    actions_df = with_merge_action(
        before_df, after_df, CLAIMS.key, CLAIMS.columns
    ).select(CLAIMS.key, "merge_action")
    return (
        table.read()
        .join(actions_df, CLAIMS.key, "left")
        .fillna({"merge_action": "unchanged"})
    )


def member_history_scd2(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each member's plan, segment and address."""
    table = output_table(spark, output_dir, "member_history")
    table.replace(history.member_history(read_raw(spark, data_dir, MEMBERS)))
    return table.read()


def calls_with_member_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call with the member's plan and segment as of the call time."""
    records = Records.in_folder(spark, data_dir)
    return history.calls_with_member_history(
        records.call_times(), history.member_history(records.raw(MEMBERS))
    )


def leakage_mart_changes(
    spark: SparkSession,
    data_dir: str,
    since: datetime = MID_DECEMBER,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the leakage mart changes caused by loads from ``since`` onward, for downstream consumers."""
    records = Records.in_folder(spark, data_dir, rules)
    old_mart_df, new_mart_df = (
        marts.aggregate_leakage(snapshot.with_member_group(snapshot.attributed_calls()))
        for snapshot in (records.loaded_before(since), records)
    )
    table = output_table(spark, output_dir, "digital_call_leakage_changes")
    table.replace(history.leakage_mart_changes(old_mart_df, new_mart_df))
    return table.read()


def refresh_kpis(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally refresh the daily KPIs from pending files, recomputing only affected days."""
    kpi_mart = build_kpi_mart(
        spark, output_dir or create_scratch_dir(spark, "kpis"), rules
    )
    if not kpi_mart.exist():
        kpi_mart.apply(_read_raw_feeds(spark, data_dir, kpi_mart.current.feeds))
    kpi_mart.apply(_load_deliveries(spark, data_dir, kpi_mart.current.feeds))
    return kpi_mart.table("executive_kpis").read()


def refresh_call_marts(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally refresh the leakage and repeat-call marts from pending files, recomputing only affected days."""
    call_marts = build_call_marts(
        spark, output_dir or create_scratch_dir(spark, "call-marts"), rules
    )
    if not call_marts.exist():
        call_marts.apply(_read_raw_feeds(spark, data_dir, call_marts.current.feeds))
    call_marts.apply(_load_deliveries(spark, data_dir, call_marts.current.feeds))
    return marts.union_call_marts(
        *[call_marts.table(mart.name).read() for mart in call_marts.marts]
    )


def refresh_timeline(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally refresh the journey timeline from pending files, recomputing only affected members."""
    timeline = StoredTimeline(
        spark, output_dir or create_scratch_dir(spark, "timeline"), rules
    )
    if not timeline.table.exists():
        timeline.apply(_read_raw_feeds(spark, data_dir, timeline.current.feeds))
    timeline.apply(_load_deliveries(spark, data_dir, timeline.current.feeds))
    return timeline.table.read()


def compact_bronze(
    spark: SparkSession,
    data_dir: str,
    target_bytes: int = TARGET_FILE_BYTES,
    output_dir: str | None = None,
) -> DataFrame:
    """Compact the raw pharmacy table, which is seeded with one or more files per load to mirror daily appends."""
    table = output_table(spark, output_dir, PHARMACY.raw_table)
    if not table.exists():
        write_partitioned(read_raw(spark, data_dir, PHARMACY), table, [LOADED_AT])
    compact(table, [LOADED_AT], target_bytes)
    return table.read()


def cluster_interactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned interactions clustered by member and date, and return each row with its file number."""
    raw_df = read_raw(spark, data_dir, DIGITAL)
    num_files = max(
        MIN_CLUSTERED_FILES, estimate_file_count(spark, input_bytes(raw_df))
    )
    keys_df = silver.current_rows(raw_df, DIGITAL, through="interaction_date")
    table = output_table(spark, output_dir, DIGITAL.clean_table)
    table.replace(
        cluster(
            silver.clean_digital(raw_df),
            "member_id",
            "interaction_date",
            DIGITAL.key,
            num_files,
            keys_df,
        )
    )
    file_no = F.regexp_extract("_metadata.file_name", "^part-([0-9]+)", 1).cast("int")
    return table.read().select(
        "interaction_id", "member_id", "interaction_date", file_no.alias("file_no")
    )


def write_partitioned_calls(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the cleaned calls partitioned by date and plan, and return one row of totals per partition."""
    partition_cols = ("call_date", "plan_type")
    table = output_table(spark, output_dir, "calls_by_date_and_plan")
    write_partitioned(silver_call_center(spark, data_dir, rules), table, partition_cols)
    return (
        table.read()
        .groupBy(*partition_cols)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("is_digital_leakage").alias("leakage_rows"),
            F.sum("estimated_call_cost").alias("total_cost"),
        )
    )
