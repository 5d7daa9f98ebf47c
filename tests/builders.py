"""Build small input tables for tests. All members, calls and comments are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from journeylens.sources.feeds import INPUT_SCHEMAS, Feed

BASE_TIME = datetime(2024, 12, 10, 12, tzinfo=UTC)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_id_counter = count(1)


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of input table ``name``. Omitted columns are null."""
    columns = [column.split() for column in INPUT_SCHEMAS[name].split(", ")]
    return pa.Table.from_pylist(
        list(rows),
        pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in columns),
    )


def write_tables(folder: Path, **rows: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet. Pass a raw table's rows under its feed name."""
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.pop(name.removesuffix("_raw"), [])),
            folder / f"{name}.parquet",
        )
    assert not rows, f"unknown tables: {list(rows)}"
    return str(folder)


def make_raw_df(spark: SparkSession, feed: Feed, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(feed.raw_table, rows))


def values(df: DataFrame, *columns: str) -> list:
    """Collect the rows in order as tuples, or as scalars for a single column."""
    table = (df.select(*columns) if columns else df).toArrow()
    column_values = [column.to_pylist() for column in table.columns]
    return (
        column_values[0]
        if len(column_values) == 1
        else list(zip(*column_values, strict=True))
    )


def make_raw_row(at: datetime = BASE_TIME + DAY, **columns) -> dict:
    return {"ingestion_timestamp": at, "source_file": "load.csv", **columns}


def member(member_id: str | None = "M1", **columns) -> dict:
    return (
        make_raw_row(
            member_id=member_id, age=70, plan_type="HMO", tenure_months=3, segment="New"
        )
        | columns
    )


def make_call(at: datetime = BASE_TIME, **columns) -> dict:
    """Build a call row, by default a ten-minute call that costs 20 dollars."""
    defaults = {
        "call_topic": "Billing Question",
        "handle_time_minutes": 10.0,
        "sentiment": "neutral",
    }
    ids = {"call_id": f"CALL{next(_id_counter):06d}", "member_id": "M1"}
    return (
        make_raw_row(
            at + HOUR, **ids, call_date=at.date(), call_timestamp=at, **defaults
        )
        | columns
    )


def make_attempt(at: datetime = BASE_TIME - HOUR, **columns) -> dict:
    """Build an interaction row, by default a failed bill payment one hour before the default call."""
    defaults = {"interaction_type": "bill_pay", "outcome": "failure"}
    ids = {"interaction_id": f"D{next(_id_counter):06d}", "member_id": "M1"}
    return (
        make_raw_row(
            at + HOUR,
            **ids,
            interaction_date=at.date(),
            interaction_timestamp=at,
            **defaults,
        )
        | columns
    )


def make_delivery(
    feed: Feed,
    lines: Iterable[str],
    at: datetime = BASE_TIME + 5 * DAY,
    name: str | None = None,
) -> list[dict]:
    """Build one row per line of a delivered CSV file, starting with the feed's header."""
    file_metadata = {
        "feed": feed.name,
        "file_name": name or f"{feed.name}_{at:%Y%m%d}.csv",
        "delivered_at": at,
    }
    return [
        {
            "line_id": next(_id_counter),
            **file_metadata,
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in enumerate([",".join(feed.columns), *lines], start=1)
    ]
