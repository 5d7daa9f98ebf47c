"""Represent duplicate rows as a single weighted row.

A call counts once for each failed online attempt before it. The number of such pairs grows quadratically with
an account's activity, so they are kept as one row with a ``copies`` count. Aggregations use the count as a
weight. Only outputs that must list every copy expand it, as their last step.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COPIES = "copies"
COPY_NO = "copy_no"

_BLOCK_SIZE = 4096


def with_copies(df: DataFrame) -> DataFrame:
    """Add a ``copies`` column set to 1, unless ``df`` already has one."""
    return df if COPIES in df.columns else df.withColumn(COPIES, F.lit(1).cast("long"))


def expand_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times (at least once), with a zero-based index in ``copy_no``.

    Rows are exploded in blocks, so that a large count does not need an equally large array in memory.
    """
    last_index = F.col(COPIES) - 1
    block_start = F.col("_block")
    blocks = df.withColumn(
        "_block", F.explode(F.sequence(F.lit(0), last_index, F.lit(_BLOCK_SIZE)))
    )
    exploded = blocks.withColumn(
        COPY_NO,
        F.explode(
            F.sequence(block_start, F.least(block_start + _BLOCK_SIZE - 1, last_index))
        ),
    )
    return exploded.drop("_block", COPIES)


def flatten_copies(df: DataFrame) -> DataFrame:
    """Return one row per copy, or ``df`` unchanged if it has no ``copies`` column."""
    return expand_copies(df).drop(COPY_NO) if COPIES in df.columns else df


def collapse_copies(df: DataFrame) -> DataFrame:
    """Deduplicate rows and record their counts in ``copies``. This is the inverse of ``flatten_copies``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias(COPIES))


def count_copies(condition: Column | None = None) -> Column:
    """Count the rows that satisfy ``condition``, weighted by ``copies``."""
    return F.sum(
        COPIES if condition is None else F.when(condition, F.col(COPIES)).otherwise(0)
    )


def sum_copies(column: str) -> Column:
    """Return the sum of ``column`` weighted by ``copies``, or null if there are no values."""
    return F.sum(F.col(column) * F.col(COPIES))


def mean_copies(column: str) -> Column:
    """Return the mean of ``column`` weighted by ``copies``, or null if there are no values."""
    return F.try_divide(sum_copies(column), count_copies(F.col(column).isNotNull()))
