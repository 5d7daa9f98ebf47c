"""Queries that build the seven silver tables directly from the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from journeylens.plans import silver
from journeylens.plans.records import Records
from journeylens.rules import DEFAULT_RULES, Rules
from journeylens.sources import feeds
from journeylens.sources.feeds import read_raw


def silver_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each member, with tenure and age buckets."""
    return silver.clean_members(read_raw(spark, data_dir, feeds.MEMBERS))


def silver_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each claim, with claim size, approval speed and member validation."""
    return silver.clean_claims(
        read_raw(spark, data_dir, feeds.CLAIMS),
        read_raw(spark, data_dir, feeds.MEMBERS),
    )


def silver_digital_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each digital interaction, with a standardised outcome."""
    return silver.clean_digital(read_raw(spark, data_dir, feeds.DIGITAL))


def silver_call_center(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return calls with estimated cost: one row per preceding failed digital attempt, or one row if there is none."""
    records = Records.in_folder(spark, data_dir)
    return silver.clean_calls(
        records.raw(feeds.CALLS), records.members(), records.attempts(), rules
    )


def silver_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each survey, classified by loyalty, satisfaction and effort."""
    return silver.clean_surveys(read_raw(spark, data_dir, feeds.SURVEYS))


def silver_pharmacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each prescription fill, classified by copay and supply."""
    return silver.clean_pharmacy(read_raw(spark, data_dir, feeds.PHARMACY))


def silver_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each enrollment, classified by premium and change type."""
    return silver.clean_enrollment(read_raw(spark, data_dir, feeds.ENROLLMENT))
