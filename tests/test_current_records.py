"""Check that change detection during an upsert does not reshuffle the batch."""

from journeylens.jobs.current import CurrentRecords
from journeylens.plans.records import LAST_ANALYSED_COLUMN
from journeylens.plans.silver import current_rows
from journeylens.sources.feeds import CALLS, LOADED_AT, read_raw
from journeylens.sources.frames import materialize
from tests.comparison import assert_tables_equal
from tests.traffic import measure_shuffle_bytes


def test_change_detection_reuses_rows_resolved_by_upsert(spark, medium_dir, tmp_path):
    current_records = CurrentRecords(spark, str(tmp_path / "tables"), (CALLS,))
    raw_df = read_raw(spark, medium_dir, CALLS)
    initial_df, updates_df = (
        raw_df.filter(f"{LOADED_AT} {op} '2024-08-01'") for op in ("<", ">=")
    )
    current_records.upsert({CALLS: initial_df})
    changes = {}
    scratch_dir = str(tmp_path / "scratch")
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: changes.update(
            current_records.upsert_and_compare({CALLS: updates_df}, scratch_dir)
        ),
    )

    old_df, new_df = (
        current_rows(df, CALLS, LAST_ANALYSED_COLUMN[CALLS]).drop(LOADED_AT)
        for df in (initial_df, raw_df)
    )
    assert shuffle_bytes < 3 * measure_shuffle_bytes(
        spark, lambda: materialize(new_df, "test")
    )
    assert_tables_equal(
        changes[CALLS], old_df.subtract(new_df).union(new_df.subtract(old_df))
    )
