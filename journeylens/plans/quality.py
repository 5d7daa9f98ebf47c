"""Data-quality reports on the raw tables, the clean tables and the marts."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from journeylens.functions.numbers import pct, sum_or_zero
from journeylens.functions.text import quoted
from journeylens.functions.time import utc_date
from journeylens.operators.copies import COPIES, with_copies
from journeylens.plans.silver import mark_member_exists
from journeylens.sources.feeds import LOADED_AT, Feed
from journeylens.sources.frames import create_small_df, union_all

# Default values for nulls in call records. Handle time is imputed with the mean across all calls.
CALL_DEFAULTS = {
    "call_topic": "unknown",
    "sentiment": "unknown",
    "is_repeat_call": False,
    "prior_digital_attempt": False,
    "transferred": False,
    "resolved": False,
}

# Each mart's columns for call count, leaked call count and total cost of all calls.
MART_TOTALS = {
    "executive_kpis": (
        "total_calls",
        "digital_leakage_calls",
        "estimated_daily_call_cost",
    ),
    "top_opportunities": ("call_volume", "avoidable_calls", "total_cost"),
    "repeat_calls_analysis": ("total_calls", None, "total_cost"),
    "digital_call_leakage": (None, "leakage_count", None),
}
COST_TOLERANCE = 1e-6


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each named table."""
    return union_all(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Compute each column's null count and percentage in a single scan, weighting rows by ``copies``."""
    null_counts_sql = ", ".join(
        f"{name!r}, coalesce(sum({COPIES}) FILTER (WHERE {quoted(name)} IS NULL), 0)"
        for name in df.columns
        if name != COPIES
    )
    agg_exprs = (
        f"map({null_counts_sql}) AS nulls",
        f"coalesce(sum({COPIES}), 0) AS total_records",
    )
    exploded_counts = F.explode("nulls").alias("column_name", "null_count")
    null_counts_df = (
        with_copies(df).selectExpr(*agg_exprs).select(exploded_counts, "total_records")
    )
    return null_counts_df.withColumn("null_pct", pct("null_count", "total_records"))


def columns_with_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``null_profile`` of each named table, filtered to columns that contain nulls."""
    profiles_df = union_all(
        null_profile(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
    return profiles_df.filter(F.col("null_count") > 0)


def _union_with_label(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union all tables, storing each row's source table name in ``label_col``."""
    return union_all(
        df.withColumn(label_col, F.lit(name)) for name, df in tables.items()
    )


def _add_placeholder_rows(
    df: DataFrame, label_col: str, names: Iterable[str]
) -> DataFrame:
    """Append a placeholder row for each name so that empty tables still appear in the report."""
    placeholders_df = create_small_df(
        df.sparkSession, [(name,) for name in names], f"{label_col} string"
    )
    return df.unionByName(placeholders_df, allowMissingColumns=True)


def ingestion_stats(raw_tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return one row per raw table with its counts of records, ingestion batches and superseded records."""
    versions_by_table = {
        feed.raw_table: df.select(F.col(feed.key).alias("id"), LOADED_AT)
        for feed, df in raw_tables.items()
    }
    versions_df = _union_with_label(versions_by_table, "table_name")
    batch_counts_df = versions_df.groupBy("table_name", LOADED_AT).agg(
        F.count("*").alias("records")
    )
    distinct_ids_df = (
        versions_df.select("table_name", "id")
        .distinct()
        .select("table_name", F.lit(1).alias("ids"))
    )
    return (
        _add_placeholder_rows(
            batch_counts_df.unionByName(distinct_ids_df, allowMissingColumns=True),
            "table_name",
            versions_by_table,
        )
        .groupBy("table_name")
        .agg(
            sum_or_zero("records").alias("total_records"),
            F.count(LOADED_AT).alias("ingestion_batches"),
            F.count("ids").alias("distinct_ids"),
            (sum_or_zero("records") - F.count("ids")).alias("superseded_records"),
            F.max(LOADED_AT).alias("last_ingestion"),
        )
    )


def arrival_delays(
    raw_tables: Mapping[Feed, DataFrame],
    late_after_days: int = 1,
    stale_after_days: int = 7,
) -> DataFrame:
    """Summarize ingestion lag per feed, in days from a record's earliest date to its first load.

    Records delayed by more than ``late_after_days`` change dates that were already reported. Those delayed by
    more than ``stale_after_days`` arrive too late for the live monitors.
    """
    versions_by_feed = {
        feed.name: df.select(feed.key, feed.date_column, utc_date(LOADED_AT)).toDF(
            "id", "day", "loaded_on"
        )
        for feed, df in raw_tables.items()
    }
    delay = F.col("delay")
    return (
        _union_with_label(versions_by_feed, "feed")
        .dropna()
        .groupBy("feed", "id")
        .agg(F.datediff(F.min("loaded_on"), F.min("day")).alias("delay"))
        .groupBy("feed")
        .agg(
            F.count("*").alias("dated_records"),
            F.avg(delay).alias("avg_delay_days"),
            F.max(delay).alias("max_delay_days"),
            pct(F.count_if(delay > late_after_days), F.count("*")).alias("late_pct"),
            pct(F.count_if(delay > stale_after_days), F.count("*")).alias("stale_pct"),
        )
    )


def orphan_report(
    fact_tables: Mapping[str, DataFrame], members: DataFrame
) -> DataFrame:
    """Count the records in each fact table whose ``member_id`` is null or missing from ``members``."""
    member_refs_df = _union_with_label(
        {feed: df.select("member_id") for feed, df in fact_tables.items()}, "feed"
    )
    member_counts_df = _add_placeholder_rows(
        member_refs_df.groupBy("feed", "member_id").count(), "feed", fact_tables
    )
    is_null_member = F.col("member_id").isNull()
    is_unknown_member = ~is_null_member & ~F.col("member_exists")
    return (
        mark_member_exists(member_counts_df, members)
        .groupBy("feed")
        .agg(
            sum_or_zero("count").alias("total_records"),
            sum_or_zero("count", is_null_member).alias("null_member_records"),
            sum_or_zero("count", is_unknown_member).alias("unknown_member_records"),
            F.count_if(is_unknown_member).alias("unknown_members"),
            pct(sum_or_zero("count", ~F.col("member_exists")), F.sum("count")).alias(
                "orphan_pct"
            ),
        )
    )


def leakage_check(flagged_calls: DataFrame) -> DataFrame:
    """Compare weighted and unweighted leakage counts with the agent-reported ``prior_digital_attempt`` flag."""
    is_leaked = F.col("is_digital_leakage")
    is_agent_flagged = F.col("prior_digital_attempt")
    return flagged_calls.agg(
        sum_or_zero(COPIES).alias("call_rows"),
        sum_or_zero(COPIES, is_leaked).alias("leakage_rows"),
        F.count("*").alias("total_calls"),
        F.count_if(is_leaked).alias("leaked_calls"),
        F.count_if(is_agent_flagged).alias("flagged_calls"),
        F.count_if(is_agent_flagged & is_leaked).alias("flagged_and_leaked_calls"),
    )


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls with a default value or expression per column, and count replacements in ``filled_count``."""
    fill_exprs = {
        name: F.coalesce(name, F.lit(default)) for name, default in defaults.items()
    }
    null_count = sum(F.isnull(name).cast("int") for name in defaults)
    return df.withColumns({**fill_exprs, "filled_count": null_count})


def fill_call_defaults(calls: DataFrame) -> DataFrame:
    """Impute nulls in the current calls so that none are excluded from rate or cost calculations."""
    mean_handle_time = calls.agg(
        F.coalesce(F.avg("handle_time_minutes"), F.lit(0.0))
    ).scalar()
    defaults = {**CALL_DEFAULTS, "handle_time_minutes": mean_handle_time}
    selected_cols = [
        name for name in calls.columns if name in ("call_id", "member_id", *defaults)
    ]
    return fill_nulls(calls.select(*selected_cols), defaults)


def _aggregate_totals(
    source: str, df: DataFrame, measure_cols: Sequence[str | None]
) -> DataFrame:
    sum_exprs = [
        F.lit(None) if column is None else sum_or_zero(column)
        for column in measure_cols
    ]
    agg_exprs = [
        total.alias(name)
        for total, name in zip(
            sum_exprs, ("call_rows", "leakage_rows", "total_cost"), strict=True
        )
    ]
    return df.agg(F.lit(source).alias("source"), *agg_exprs)


def reconcile_layers(calls: DataFrame, marts: Mapping[str, DataFrame]) -> DataFrame:
    """Reconcile each call mart's volume, leakage and cost totals against the clean ``calls``.

    Totals that a mart does not provide are null and excluded from the comparison.
    """
    silver_source = "silver_call_center"
    weighted_df = with_copies(calls).select(
        COPIES,
        F.when(F.col("is_digital_leakage"), F.col(COPIES)).alias("leaked"),
        (F.col(COPIES) * F.col("estimated_call_cost")).alias("cost"),
    )
    source_totals = [_aggregate_totals(silver_source, weighted_df, weighted_df.columns)]
    source_totals += [
        _aggregate_totals(name, marts[name], measure_cols)
        for name, measure_cols in MART_TOTALS.items()
    ]

    def matches_silver(measure_col: str, rel_tolerance: float = 0) -> Column:
        actual = F.col(measure_col)
        expected = F.max(F.when(F.col("source") == silver_source, actual)).over(
            Window.partitionBy()
        )
        return actual.isNull() | (
            F.abs(actual - expected) <= rel_tolerance * F.abs(expected)
        )

    return union_all(source_totals).withColumn(
        "agrees",
        matches_silver("call_rows")
        & matches_silver("leakage_rows")
        & matches_silver("total_cost", COST_TOLERANCE),
    )
