"""Tests for the query plan properties that determine scalability on a cluster."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeylens.operators.joins import look_up
from journeylens.operators.versions import latest_per_key
from journeylens.plans.abandonment import calls_after_abandonment
from journeylens.plans.leakage import attribute_leakage, flag_leakage
from journeylens.plans.records import Records
from journeylens.queries import clean, executive, insights, marts
from journeylens.rules import YEAR_END
from journeylens.session import temporary_settings
from tests.builders import DAY, HOUR, BASE_TIME, make_attempt, make_call, values

HIGH_PARALLELISM_SETTINGS = {
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def max_task_row_share(df: DataFrame) -> float:
    rows_per_task = values(
        df.groupBy(F.spark_partition_id()).agg(F.count("*"), F.sum("copies"))
    )
    return max(row_count for _, row_count, _ in rows_per_task) / sum(
        row_count for _, row_count, _ in rows_per_task
    )


def make_single_account_events(
    spark, num_calls: int, step: timedelta, member_id: str | None = "M1"
) -> tuple[DataFrame, DataFrame]:
    """Return calls spaced ``step`` apart and a failed interaction one microsecond before each."""
    call_micros = F.unix_micros(F.lit(BASE_TIME)) + F.col("id") * (
        step // timedelta(microseconds=1)
    )
    base_df = spark.range(num_calls).withColumn(
        "member_id", F.lit(member_id).cast("string")
    )
    failure_columns = {
        "interaction_id": F.col("id"),
        "interaction_timestamp": F.timestamp_micros(call_micros - 1),
        "interaction_type": (F.col("id") % 2).cast("string"),
        "is_failure": F.lit(True),
    }
    calls_df = base_df.withColumns(
        {"call_id": F.col("id"), "call_timestamp": F.timestamp_micros(call_micros)}
    )
    return calls_df, base_df.withColumns(failure_columns)


@pytest.mark.parametrize(
    "query",
    [
        clean.silver_call_center,
        marts.executive_kpis,
        marts.member_journey_timeline,
        executive.abandon_then_call,
        insights.denial_then_call,
        insights.leakage_breakdown,
    ],
)
def test_plan_has_no_python_udfs_or_nested_loop_joins(spark, small_dir, plan_of, query):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop", plan_of(query(spark, small_dir))
    )


def test_plan_deduplicates_before_shuffle_and_prunes_failure_reason(
    spark, small_dir, plan_of
):
    plan = plan_of(marts.top_opportunities(spark, small_dir))
    assert len(re.findall(r"row_number\(\), 1, Partial", plan)) == 2
    assert "failure_reason" not in plan


def test_recent_report_pushes_ingestion_filter_down_to_both_scans(
    spark, small_dir, plan_of
):
    plan = plan_of(executive.leakage_flows(spark, small_dir))
    assert plan.count("GreaterThanOrEqual(ingestion_timestamp,") == 2


@pytest.mark.usefixtures("eager_slicing")
@pytest.mark.parametrize("link", [flag_leakage, attribute_leakage])
@pytest.mark.parametrize(
    "step", [timedelta(milliseconds=10), timedelta(0)], ids=["one hour", "one instant"]
)
def test_pair_counting_for_skewed_account_is_distributed_across_tasks(
    spark, link, step
):
    num_calls = 100_000
    with temporary_settings(spark, HIGH_PARALLELISM_SETTINGS):
        linked_df = link(*make_single_account_events(spark, num_calls, step))
        assert values(linked_df.agg(F.sum("copies"))) == [
            num_calls * (num_calls + 1) // 2 if step else num_calls * num_calls
        ]
        assert max_task_row_share(linked_df) < 0.3


@pytest.mark.parametrize(
    ("member_id", "step"), [("M1", timedelta(minutes=10)), (None, timedelta(0))]
)
def test_steadily_active_account_and_null_members_are_distributed_without_sampling(
    spark, member_id, step
):
    with temporary_settings(spark, HIGH_PARALLELISM_SETTINGS):
        assert (
            max_task_row_share(
                flag_leakage(
                    *make_single_account_events(spark, 20_000, step, member_id)
                )
            )
            < 0.1
        )


def test_lookup_allows_aqe_to_split_skewed_join_key(spark, plan_of):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    }
    with temporary_settings(spark, settings | HIGH_PARALLELISM_SETTINGS):
        skewed_key = F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 5000)
        members_df = latest_per_key(
            spark.range(5000).selectExpr("id AS key", "id AS version"),
            ["key"],
            ["version"],
        )
        joined_df = look_up(
            spark.range(60_000).withColumn("key", skewed_key), members_df, "key"
        )
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in plan_of(joined_df)


def test_duplicate_calls_are_matched_to_abandonments_as_one_row(spark):
    def make_events(count: int, event_type: str, timestamp: datetime) -> DataFrame:
        row = {
            "member_id": "M1",
            "event_timestamp": timestamp,
            "event_type": event_type,
            "event_subtype": "x",
            "event_outcome": "abandoned",
        }
        return spark.range(count).select(
            *[F.lit(value).alias(name) for name, value in row.items()]
        )

    timeline_df = make_events(100_000, "call", BASE_TIME).union(
        make_events(2, "digital", BASE_TIME - HOUR)
    )
    assert values(calls_after_abandonment(timeline_df, YEAR_END), "pairs") == [200_000]


@pytest.mark.usefixtures("eager_slicing")
def test_sliced_timeline_computes_leakage_once(spark, small_dir, plan_of):
    assert "call_center_raw" not in plan_of(
        marts.member_journey_timeline(spark, small_dir)
    )


def test_late_arriving_call_reads_old_loads_only_for_its_member(spark, tables):
    july = BASE_TIME - 150 * DAY
    attempts = [
        make_attempt(july - HOUR),
        make_attempt(july - HOUR, member_id="M2"),
        make_attempt(july - HOUR, interaction_id="moved"),
    ]
    attempts.append(
        attempts[-1] | {"member_id": "M3", "ingestion_timestamp": july + DAY}
    )
    late_call = make_call(
        july, call_date=BASE_TIME.date(), ingestion_timestamp=BASE_TIME
    )
    recent_records = Records.in_folder(
        spark, tables(call_center=[late_call], digital_interactions=attempts)
    ).recent(YEAR_END)
    assert sorted(values(recent_records.attempts(), "member_id")) == ["M1", "M3"]
    assert values(recent_records.flagged_calls(), "is_digital_leakage", "copies") == [
        (True, 1)
    ]
