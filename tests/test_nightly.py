"""Tests for the nightly job's outputs, failure handling and recovery."""

import pytest

from journeylens.jobs import bronze, dashboard, gold, silver
from journeylens.jobs.steps import FAILED, SUCCESS
from journeylens.plans import marts
from journeylens.plans.views import VIEWS
from journeylens.queries import nightly
from journeylens.sources.feeds import CLAIMS, FEEDS, MEMBERS
from journeylens.sources.landing import landed_files
from journeylens.sources.tables import Warehouse
from tests.builders import values

PUBLISHED_TABLES = {
    **{f"clean.{feed.clean_table}": f"silver_{feed.name}" for feed in FEEDS},
    **{f"marts.{name}": name for name in (*gold.MARTS, *[view.name for view in VIEWS])},
    **{
        f"answers.{name}": name
        for names in dashboard.SECTIONS.values()
        for name in names
    },
}


def raise_storage_error(*_, **__):
    raise OSError("storage is unreachable")


def get_failed_names(outcomes) -> set[str]:
    return {outcome.name for outcome in outcomes if outcome.status == FAILED}


def test_previously_loaded_files_can_be_skipped(spark, messy_dir):
    landing_dir = landed_files(spark, messy_dir, [CLAIMS])
    layer = Warehouse.at(spark).bronze
    (first_run,), (second_run,) = (
        bronze.ingest_feeds(layer, landing_dir, [CLAIMS], skip_loaded=True)
        for _ in range(2)
    )
    assert first_run.counts["loaded_records"] == second_run.counts["total_records"] > 0
    assert second_run.counts["loaded_records"] == 0


def test_failed_feed_does_not_block_other_feeds(spark, tmp_path):
    layer = Warehouse.at(spark).bronze
    layer.table(CLAIMS.raw_table).replace(spark.range(1))
    assert get_failed_names(
        bronze.ingest_feeds(layer, str(tmp_path), [CLAIMS, MEMBERS])
    ) == {"claims"}
    assert layer.table(MEMBERS.raw_table).exists()


def test_landing_error_fails_only_affected_feed(spark, messy_dir, monkeypatch):
    monkeypatch.setattr(
        nightly,
        "landed_files",
        lambda *args: (
            raise_storage_error() if args[2] == [CLAIMS] else landed_files(*args)
        ),
    )
    statuses = dict(
        values(nightly.bronze_ingestion(spark, messy_dir), "feed", "status")
    )
    assert statuses == {
        feed.name: FAILED if feed == CLAIMS else SUCCESS for feed in FEEDS
    }
