"""Streaming jobs compress their files with ZSTD and delete temporary files after each batch."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq

from journeylens.plans.silver import current_rows
from journeylens.sources.feeds import CALLS
from journeylens.sources.files import get_shared_dir
from journeylens.sources.keyed import KeyedTable, week_partition
from journeylens.sources.tables import Table
from journeylens.streaming.inbox import Inbox
from journeylens.streaming.runner import StreamJob
from tests.builders import DAY, BASE_TIME, make_call, make_raw_df


def test_replay_batches_use_zstd_and_upserts_clean_up_temp_files(spark, tmp_path):
    inbox = Inbox(spark, str(tmp_path / "inbox"))
    table = Table(spark, str(tmp_path / "table"))
    calls_table = KeyedTable(
        table,
        [CALLS.key],
        partial(current_rows, feed=CALLS),
        week_partition(CALLS.date_column),
    )
    job = StreamJob.upserting(inbox.watch(CALLS), str(tmp_path), calls_table)
    shared_dir = Path(get_shared_dir(spark))
    initial_paths = set(shared_dir.iterdir())
    for _ in inbox.replay(
        {
            CALLS: make_raw_df(
                spark, CALLS, [make_call(), make_call(BASE_TIME + 40 * DAY)]
            )
        }
    ):
        job.catch_up()
    codecs = {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in tmp_path.rglob("*.parquet")
    }
    assert (codecs, table.version, table.read().count()) == ({"ZSTD"}, 2, 2)
    assert set(shared_dir.iterdir()) == initial_paths
