"""Snapshot-based change data capture (CDC) for downstream consumers that replicate a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeylens.functions.numbers import round_stable
from journeylens.jobs.silver import PROCESSED_AT
from journeylens.operators.versions import diff_rows, diff_by_key


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the row-level changes from ``old_df`` to ``new_df``, each with its ``change_type``.

    ``keys`` must uniquely identify a row. Without keys, an update appears as a delete and an insert. The silver
    processing timestamp is excluded from the comparison.
    """
    old_df, new_df = old_df.drop(PROCESSED_AT), new_df.drop(PROCESSED_AT)
    if not keys:
        return diff_rows(old_df, new_df)
    compare_cols = {
        name: round_stable(name) if dtype == "double" else F.col(name)
        for name, dtype in new_df.drop(*keys).dtypes
    }
    return diff_by_key(old_df, new_df, keys, compare_cols)
