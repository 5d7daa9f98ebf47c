"""Tests that marts built from large silver tables use few shuffles and match the reference SQL."""

import pytest

from journeylens.jobs import gold
from journeylens.jobs.bronze import bootstrap_raw_tables
from journeylens.jobs.silver import rebuild_clean_tables
from journeylens.jobs.steps import require_success
from journeylens.queries.plain_sql import build_sql
from journeylens.rules import DEFAULT_RULES
from journeylens.sources.tables import Warehouse
from tests.comparison import assert_tables_equal, query_duckdb


@pytest.mark.usefixtures("eager_slicing")
def test_repeat_calls_uses_one_hash_shuffle_and_marts_match_sql(
    spark, messy_dir, tmp_path, capsys
):
    warehouse = Warehouse.at(spark, str(tmp_path))
    bootstrap_raw_tables(warehouse.bronze, messy_dir)
    require_success(
        rebuild_clean_tables(warehouse, feeds=gold.INPUT_FEEDS, profile=False)
    )
    builders = gold._mart_builders(warehouse.silver, DEFAULT_RULES)
    builders["repeat_calls_analysis"]().explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    for name in ("repeat_calls_analysis", "member_journey_timeline"):
        assert_tables_equal(builders[name](), query_duckdb(messy_dir, build_sql(name)))
