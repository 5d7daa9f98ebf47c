"""Rebuild the marts (gold tables) from the silver tables and publish the views over them."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeylens.functions.time import utc_date
from journeylens.jobs.steps import StepOutcome, run_steps
from journeylens.operators.copies import COPIES, collapse_copies, with_copies
from journeylens.operators.layout import cluster, estimate_file_count
from journeylens.operators.versions import resolve_duplicate_keys
from journeylens.plans import events, kpis, marts
from journeylens.plans.views import VIEWS, View
from journeylens.rules import DEFAULT_RULES, Period, Rules
from journeylens.sources.feeds import CALLS, DIGITAL, MEMBERS, Feed
from journeylens.sources.files import create_scratch_dir
from journeylens.sources.frames import input_bytes, materialize
from journeylens.sources.tables import Layer, Warehouse

INPUT_FEEDS = (MEMBERS, *events.EVENT_FEEDS)
MARTS = (
    "digital_call_leakage",
    "repeat_calls_analysis",
    "top_opportunities",
    "member_journey_timeline",
    "executive_kpis",
)


def rebuild_marts(
    warehouse: Warehouse, period: Period, rules: Rules = DEFAULT_RULES
) -> list[StepOutcome]:
    """Rebuild the five marts and three views. Each step outcome includes the ``row_count`` read via the catalog."""
    gold = warehouse.gold
    builders = _mart_builders(warehouse.silver, rules)

    def count_published_rows(name: str) -> dict[str, int]:
        return {"row_count": gold.spark.table(gold.sql_name(name)).count()}

    def rebuild_mart(name: str) -> dict[str, int]:
        gold.table(name).replace(builders[name]())
        gold.publish(name)
        return count_published_rows(name)

    def rebuild_view(view: View) -> dict[str, int]:
        publish_view(gold, view, period)
        return count_published_rows(view.name)

    steps = {name: partial(rebuild_mart, name) for name in MARTS} | {
        view.name: partial(rebuild_view, view) for view in VIEWS
    }
    return run_steps(
        gold.spark, steps, needs={view.name: [view.mart] for view in VIEWS}
    )


def publish_view(gold: Layer, view: View, period: Period) -> None:
    """Create or replace ``view`` over its published mart."""
    gold.publish_view(view.name, view.sql(gold.sql_name(view.mart), period))


def _mart_builders(silver: Layer, rules: Rules) -> dict[str, Callable[[], DataFrame]]:
    """Map each mart name to a function that builds its DataFrame in the target storage layout."""
    tables = silver.require(feed.clean_table for feed in INPUT_FEEDS)
    silver_dfs = {feed: tables[feed.clean_table].read() for feed in INPUT_FEEDS}
    calls_df = silver_dfs[CALLS] = _collapse_duplicate_calls(silver_dfs[CALLS])
    # Repartition by the grouping keys first. Otherwise the distinct member count would shuffle all the partial
    # aggregates twice, at nearly one row per call.
    partitioned_df = calls_df.repartition(*marts.REPEAT_KEYS)
    return {
        "digital_call_leakage": lambda: _cluster_by_date_and_topic(
            marts.digital_call_leakage(partitioned_df)
        ),
        "repeat_calls_analysis": lambda: _cluster_by_date_and_topic(
            marts.repeat_calls_analysis(partitioned_df)
        ),
        "top_opportunities": lambda: marts.top_opportunities(calls_df, rules),
        "member_journey_timeline": lambda: _build_clustered_timeline(silver_dfs),
        "executive_kpis": lambda: kpis.executive_kpis(calls_df, silver_dfs[DIGITAL]),
    }


def _collapse_duplicate_calls(calls_df: DataFrame) -> DataFrame:
    """Collapse the duplicates of each digital leakage call into weighted rows, once for all marts.

    Most leakage calls follow a single journey failure, so they have no duplicates and skip the shuffle.
    """
    weighted_df = with_copies(calls_df)
    is_leakage = F.col("is_digital_leakage")
    keys = [CALLS.key, "failed_interaction_type"]
    path = f"{create_scratch_dir(calls_df.sparkSession, 'copied')}/ids"
    collapsed_df = resolve_duplicate_keys(
        weighted_df.filter(is_leakage),
        keys,
        lambda df: collapse_copies(df.drop(COPIES)),
        path,
    )
    return weighted_df.filter(~is_leakage).unionByName(
        materialize(collapsed_df, "leaked-calls")
    )


def _cluster_by_date_and_topic(df: DataFrame) -> DataFrame:
    return df.repartitionByRange("call_date", "call_topic").sortWithinPartitions(
        "call_date", "call_topic"
    )


def _build_clustered_timeline(silver_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Build the timeline clustered by member and date. Collapsed calls are expanded only after the last shuffle."""
    events_df = events.event_log(
        {feed: silver_dfs[feed] for feed in events.EVENT_FEEDS}
    )
    timeline_df = events.weighted_timeline(events_df, silver_dfs[MEMBERS])
    reference_df = events_df.withColumn("event_date", utc_date("event_timestamp"))
    num_files = estimate_file_count(events_df.sparkSession, input_bytes(events_df))
    return events.expand_timeline(
        cluster(
            timeline_df,
            "member_id",
            "event_date",
            "source_id",
            num_files,
            reference_df,
            keep_id=False,
        )
    )
