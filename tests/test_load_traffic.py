"""Tests that ingesting a feed does not shuffle or sort the rows of its raw table."""

from journeylens.jobs.bronze import ingest_feeds
from journeylens.jobs.steps import require_success
from journeylens.sources.feeds import DIGITAL, read_raw
from journeylens.sources.landing import landed_files, read_pending_files
from journeylens.sources.tables import Warehouse
from tests.traffic import measure_shuffle_bytes


def test_ingestion_compacts_table_without_shuffling_existing_rows(
    spark, medium_dir, tmp_path
):
    layer = Warehouse.at(spark, str(tmp_path)).bronze
    landing_dir = landed_files(spark, medium_dir, [DIGITAL])
    table = layer.table(DIGITAL.raw_table)
    history_df = read_raw(spark, medium_dir, DIGITAL)
    table.append(history_df.repartition(4))
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: require_success(ingest_feeds(layer, landing_dir, [DIGITAL]))
    )
    (size,) = table.folder_sizes().values()
    assert size.files == 1 and shuffle_bytes < size.total / 10
    assert (
        table.read().count()
        == history_df.count() + read_pending_files(spark, landing_dir, DIGITAL).count()
    )
