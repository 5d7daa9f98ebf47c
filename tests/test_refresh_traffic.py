"""Incremental refreshes do not shuffle unaffected rows."""

from functools import partial

import pytest

from journeylens.jobs.timeline import StoredTimeline
from journeylens.operators import sieves
from journeylens.operators.versions import latest_per_key
from journeylens.queries.plain_sql import build_sql
from journeylens.sources.keyed import KeyedTable, hash_partition
from journeylens.sources.tables import Table
from tests.builders import make_raw_df, values
from tests.comparison import assert_tables_equal, query_duckdb
from tests.messy import generate_messy_tables
from tests.traffic import measure_shuffle_bytes

pytestmark = pytest.mark.usefixtures("eager_slicing")


def test_upsert_shuffles_only_keys_of_unchanged_rows(spark, tmp_path):
    deduplicate = partial(latest_per_key, keys=["id"], order=["version"])
    keyed_table = KeyedTable(
        Table(spark, str(tmp_path)), ["id"], deduplicate, hash_partition("id")
    )
    keyed_table.upsert(
        spark.range(20_000).selectExpr(
            "id", "1 AS version", "sha2(string(id), 512) AS noise"
        )
    )
    table_bytes = sum(size.total for size in keyed_table.table.folder_sizes().values())
    batch_df = spark.range(19_900, 20_100).selectExpr(
        "id", "2 AS version", "'' AS noise"
    )
    assert (
        measure_shuffle_bytes(spark, lambda: keyed_table.upsert(batch_df))
        < table_bytes / 2
    )
    assert dict(values(keyed_table.table.read().groupBy("version").count())) == {
        1: 19_900,
        2: 200,
    }


def test_exact_filter_has_no_false_positives_when_nearly_saturated(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sieves, "MAX_WORDS", 4)
    df = spark.range(1000)
    matched_df, unmatched_df = sieves.ExactSieve.of(
        spark.range(100), df, str(tmp_path)
    ).split(df)
    assert (sorted(values(matched_df)), sorted(values(unmatched_df))) == (
        list(range(100)),
        list(range(100, 1000)),
    )


def test_timeline_refresh_with_saturated_filter_matches_full_rebuild(
    spark, tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(sieves, "MAX_WORDS", 1)
    timeline = StoredTimeline(spark, str(tmp_path))
    rows_by_table = generate_messy_tables(seed=2)
    for batch in (slice(3, None), slice(0, 3)):
        timeline.apply(
            {
                feed: make_raw_df(spark, feed, rows_by_table[feed.name][batch])
                for feed in timeline.current.feeds
            }
        )
    assert_tables_equal(
        timeline.table.read(),
        query_duckdb(tables(**rows_by_table), build_sql("member_journey_timeline")),
    )
