"""Definitions of the seven feeds and readers for the Parquet tables that hold their load history."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

LOADED_AT = "ingestion_timestamp"
SOURCE_FILE = "source_file"
LINEAGE = {LOADED_AT: "timestamp", SOURCE_FILE: "string"}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from column names and their SQL types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


@dataclass(frozen=True)
class Feed:
    """A daily CSV feed. ``types`` lists its columns in file order; the first is the record key."""

    name: str
    date_column: str
    types: Mapping[str, str] = field(compare=False, repr=False)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def raw_table(self) -> str:
        return f"{self.name}_raw"

    @property
    def clean_table(self) -> str:
        return f"{self.name}_clean"

    @property
    def raw_columns(self) -> list[str]:
        return [*self.types, *LINEAGE]

    @property
    def raw_schema(self) -> str:
        return to_ddl({**self.types, **LINEAGE})

    def raw_through(self, last_column: str | None) -> list[str]:
        """Return the raw columns through ``last_column`` plus the ingestion timestamp, or all of them if None."""
        if last_column is None:
            return self.raw_columns
        return [*self.columns[: self.columns.index(last_column) + 1], LOADED_AT]


# The file schema of each feed.
MEMBERS = Feed(
    "members",
    date_column="join_date",
    types={
        "member_id": "string",
        "age": "int",
        "gender": "string",
        "plan_type": "string",
        "tenure_months": "int",
        "segment": "string",
        "state": "string",
        "zip_code": "string",
        "join_date": "date",
    },
)
CLAIMS = Feed(
    "claims",
    date_column="claim_date",
    types={
        "claim_id": "string",
        "member_id": "string",
        "claim_date": "date",
        "claim_type": "string",
        "claim_amount": "double",
        "status": "string",
        "approval_time_days": "int",
        "denial_reason": "string",
    },
)
CALLS = Feed(
    "call_center",
    date_column="call_date",
    types={
        "call_id": "string",
        "member_id": "string",
        "call_date": "date",
        "call_timestamp": "timestamp",
        "call_topic": "string",
        "handle_time_minutes": "double",
        "sentiment": "string",
        "is_repeat_call": "boolean",
        "prior_digital_attempt": "boolean",
        "transferred": "boolean",
        "resolved": "boolean",
    },
)
DIGITAL = Feed(
    "digital_interactions",
    date_column="interaction_date",
    types={
        "interaction_id": "string",
        "member_id": "string",
        "interaction_date": "date",
        "interaction_timestamp": "timestamp",
        "interaction_type": "string",
        "outcome": "string",
        "failure_reason": "string",
        "session_duration_seconds": "int",
    },
)
SURVEYS = Feed(
    "surveys",
    date_column="survey_date",
    types={
        "survey_id": "string",
        "member_id": "string",
        "survey_date": "date",
        "nps_score": "int",
        "csat_score": "int",
        "effort_score": "int",
        "feedback_text": "string",
        "survey_type": "string",
    },
)
PHARMACY = Feed(
    "pharmacy",
    date_column="fill_date",
    types={
        "rx_id": "string",
        "member_id": "string",
        "fill_date": "date",
        "drug_name": "string",
        "copay_amount": "double",
        "days_supply": "int",
        "pharmacy_type": "string",
        "denied_flag": "boolean",
        "denied_reason": "string",
    },
)
ENROLLMENT = Feed(
    "enrollment",
    date_column="enrollment_date",
    types={
        "enrollment_id": "string",
        "member_id": "string",
        "enrollment_date": "date",
        "plan_type": "string",
        "premium_amount": "double",
        "change_type": "string",
        "change_reason": "string",
    },
)

FEEDS = (MEMBERS, CLAIMS, CALLS, DIGITAL, SURVEYS, PHARMACY, ENROLLMENT)
FACT_FEEDS = FEEDS[1:]

INPUT_SCHEMAS = {
    **{feed.raw_table: feed.raw_schema for feed in FEEDS},
    "feed_lines": (
        "line_id bigint, feed string, file_name string, delivered_at timestamp, line_no bigint, "
        "line_text string"
    ),
    "churn_labels": "member_id string, churned boolean, fold int",
    "experiment_assignments": (
        "assignment_id bigint, experiment string, member_id string, arm string, assigned_at timestamp"
    ),
    "action_playbook": (
        "action_id bigint, lever string, action_text string, savings_share double, experience_gain int, "
        "weeks_to_impact int"
    ),
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_raw(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the full load history of ``feed``, including lineage columns."""
    return read_input(spark, data_dir, feed.raw_table)
