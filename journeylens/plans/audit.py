"""Reconcile the daily volume and cost of each mart against the clean tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journeylens.functions.numbers import sum_or_zero
from journeylens.functions.time import utc_date
from journeylens.plans import events
from journeylens.plans.marts import TOP_TOPICS
from journeylens.plans.quality import COST_TOLERANCE
from journeylens.plans.silver import filter_known_members
from journeylens.rules import DEFAULT_RULES, Rules
from journeylens.sources.feeds import CALLS, MEMBERS, Feed
from journeylens.sources.frames import materialize, union_all

OK = "ok"

# SQL expressions for each mart's date, volume and cost.
_MART_MEASURES = {
    "digital_call_leakage": ("call_date", "leakage_count", "total_cost"),
    "repeat_calls_analysis": ("call_date", "total_calls", "total_cost"),
    "top_opportunities": ("NULL", "call_volume", "total_cost"),
    "member_journey_timeline": ("event_date", "1", "0"),
    "executive_kpis": ("call_date", "total_calls", "estimated_daily_call_cost"),
}


def audit_marts(
    clean_tables: Mapping[Feed, DataFrame],
    marts: Mapping[str, DataFrame],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compare stored and expected volume and cost per mart and date.

    ``status`` is ``missing`` if the stored volume is zero, ``surplus`` if the expected volume is zero, and otherwise
    ``ok`` or ``differs``. Expected values are aggregated from the clean tables without rebuilding any mart.
    """
    stored = [
        _aggregate_measures(name, marts[name], *map(F.expr, measures))
        for name, measures in _MART_MEASURES.items()
    ]
    sides = {
        "stored": union_all(stored),
        "expected": _compute_expected_measures(clean_tables, rules),
    }
    totals = (
        union_all(df.withColumn("side", F.lit(side)) for side, df in sides.items())
        .groupBy("mart", "mart_date")
        .agg(
            *[
                sum_or_zero(measure, F.col("side") == side).alias(f"{side}_{measure}")
                for measure in ("volume", "cost")
                for side in sides
            ]
        )
    )
    costs_match = _is_close(F.col("stored_cost"), F.col("expected_cost"))
    totals_match = (F.col("stored_volume") == F.col("expected_volume")) & costs_match
    status = F.when(F.col("stored_volume") == 0, "missing").when(
        F.col("expected_volume") == 0, "surplus"
    )
    return totals.withColumn(
        "status", status.when(totals_match, OK).otherwise("differs")
    )


def _compute_expected_measures(
    clean_tables: Mapping[Feed, DataFrame], rules: Rules
) -> DataFrame:
    call_totals = clean_tables[CALLS].groupBy(
        "call_date", "call_topic", "is_digital_leakage"
    )
    agg_exprs = F.count("*").alias("calls"), F.sum("estimated_call_cost").alias("cost")
    call_totals = materialize(call_totals.agg(*agg_exprs), "call-totals")
    call_date = F.col("call_date")
    calls = F.col("calls")
    cost = F.col("cost")
    savings = sum_or_zero(calls, F.col("is_digital_leakage")) * float(
        rules.cost_per_call
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("calls", "cost")]
    topic_totals = call_totals.groupBy("call_topic").agg(
        savings.alias("savings"), *sum_exprs
    )
    top_topics = topic_totals.orderBy(F.desc("savings"), "call_topic").limit(TOP_TOPICS)
    log = events.event_log({feed: clean_tables[feed] for feed in events.EVENT_FEEDS})
    member_events = filter_known_members(
        log.select("member_id", utc_date("event_timestamp").alias("event_date")),
        clean_tables[MEMBERS],
    )
    return union_all(
        [
            _aggregate_measures(
                "digital_call_leakage",
                call_totals.filter("is_digital_leakage"),
                call_date,
                calls,
                cost,
            ),
            _aggregate_measures(
                "repeat_calls_analysis", call_totals, call_date, calls, cost
            ),
            _aggregate_measures(
                "top_opportunities", top_topics, F.lit(None), calls, cost
            ),
            _aggregate_measures(
                "member_journey_timeline",
                member_events,
                F.col("event_date"),
                F.lit(1),
                F.lit(0),
            ),
            _aggregate_measures("executive_kpis", call_totals, call_date, calls, cost),
        ]
    )


def _aggregate_measures(
    mart: str, df: DataFrame, mart_date: Column, volume: Column, cost: Column
) -> DataFrame:
    measures = df.select(
        F.lit(mart), mart_date.cast("date"), volume.cast("long"), cost.cast("double")
    )
    return measures.toDF("mart", "mart_date", "volume", "cost")


def _is_close(actual: Column, expected: Column) -> Column:
    """Check whether two values are equal or within the relative ``COST_TOLERANCE``.

    Spark treats NaN as equal to itself and greater than any number, so non-finite values match only by equality.
    """
    return (actual == expected) | (
        F.abs(F.try_divide(actual - expected, expected)) <= COST_TOLERANCE
    )
