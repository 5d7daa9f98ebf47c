"""Data quality checks for pending files, raw tables, silver tables and marts."""

from pyspark.sql import DataFrame, SparkSession

from journeylens.jobs.validation import validate_lines
from journeylens.plans import deliveries, kpis, marts, quality, silver
from journeylens.plans.records import Records
from journeylens.queries import clean
from journeylens.rules import DEFAULT_RULES, Rules
from journeylens.sources import feeds
from journeylens.sources.feeds import FACT_FEEDS, FEEDS, read_input, read_raw
from journeylens.sources.files import create_scratch_dir
from journeylens.sources.frames import materialize


def csv_inferred_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the inferred and declared column types of each pending delivery."""
    return deliveries.infer_schemas(read_input(spark, data_dir, "feed_lines"))


def feed_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split pending lines into the ``<feed>_accepted`` and ``quarantine`` tables and return the violations."""
    lines_df = read_input(spark, data_dir, "feed_lines")
    return validate_lines(
        lines_df, output_dir or create_scratch_dir(spark, "validation")
    )


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each raw table as a post-load sanity check."""
    return quality.row_counts(
        {feed.raw_table: read_raw(spark, data_dir, feed) for feed in FEEDS}
    )


def ingestion_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records, loads and superseded rows in each raw table."""
    return quality.ingestion_stats(
        {feed: read_raw(spark, data_dir, feed) for feed in FEEDS}
    )


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion latency and late-arriving record counts for each fact feed."""
    return quality.arrival_delays(
        {feed: read_raw(spark, data_dir, feed) for feed in FACT_FEEDS}
    )


def orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report current records with a missing or unknown ``member_id`` for each fact feed."""
    records = Records.in_folder(spark, data_dir)
    facts = {
        feed.name: records.current(feed, through="member_id") for feed in FACT_FEEDS
    }
    return quality.orphan_report(facts, records.raw(feeds.MEMBERS))


def silver_null_profile(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report the columns that contain nulls across the seven silver tables."""
    members_df = clean.silver_members(spark, data_dir)
    digital_df = clean.silver_digital_interactions(spark, data_dir)
    tables = {
        feeds.MEMBERS: members_df,
        feeds.CLAIMS: clean.silver_claims(spark, data_dir),
        feeds.CALLS: silver.weighted_calls(
            read_raw(spark, data_dir, feeds.CALLS), members_df, digital_df, rules
        ),
        feeds.DIGITAL: digital_df,
        feeds.SURVEYS: clean.silver_surveys(spark, data_dir),
        feeds.PHARMACY: clean.silver_pharmacy(spark, data_dir),
        feeds.ENROLLMENT: clean.silver_enrollment(spark, data_dir),
    }
    return quality.columns_with_nulls(
        {feed.clean_table: df for feed, df in tables.items()}
    )


def fill_call_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest call records with missing values replaced by defaults."""
    return quality.fill_call_defaults(Records.in_folder(spark, data_dir).calls())


def leakage_check(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Measure detected leakage and its agreement with the agent-reported flag."""
    return quality.leakage_check(
        Records.in_folder(spark, data_dir, rules).flagged_calls()
    )


def layer_reconciliation(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile the four call marts against the silver calls on volume, leakage and cost."""
    records = Records.in_folder(spark, data_dir, rules)
    enriched_df = records.with_member_group(records.attributed_calls())
    calls_df = materialize(
        enriched_df.drop("call_id", "call_timestamp", feeds.LOADED_AT), "calls"
    )
    marts_by_name = {
        "executive_kpis": kpis.executive_kpis(calls_df, records.attempts()),
        "top_opportunities": marts.top_opportunities(calls_df, rules),
        "repeat_calls_analysis": marts.repeat_calls_analysis(calls_df),
        "digital_call_leakage": marts.aggregate_leakage(calls_df),
    }
    return quality.reconcile_layers(calls_df, marts_by_name)
