"""Deduplication, SCD Type 2 history and change data capture for versioned records."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from journeylens.functions.text import quoted
from journeylens.operators.copies import COPIES, expand_copies
from journeylens.operators.sieves import Sieve
from journeylens.operators.slices import is_large


def latest_per_key(
    versions: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, sorting by the ``order`` columns descending with nulls last.

    Spark plans the first-row filter as a window group limit on both sides of the shuffle, so each map task emits
    a single row even for a key with millions of versions. Null is treated like any other key.
    """
    partition_by = ", ".join(map(quoted, keys))
    order_by = ", ".join(f"{quoted(column)} DESC" for column in order)
    row_number_expr = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS _recency"
    return (
        versions.selectExpr("*", row_number_expr)
        .filter("_recency = 1")
        .drop("_recency")
    )


def resolve_duplicate_keys(
    df: DataFrame,
    keys: Sequence[str],
    resolve: Callable[[DataFrame], DataFrame],
    path: str,
) -> DataFrame:
    """Apply ``resolve`` to the materialized ``df``. ``resolve`` must leave rows with a unique key unchanged.

    Most records have no duplicates. For large inputs, the duplicate keys are first stored as a Bloom filter in the
    new directory ``path``, so that few other rows are shuffled.
    """
    if not is_large(df):
        return resolve(df)
    duplicate_keys = df.groupBy(*keys).count().filter(F.col("count") > 1).select(*keys)
    candidates_df, unique_df = Sieve.of(duplicate_keys, path).split(df)
    return unique_df.unionByName(resolve(candidates_df))


def with_merge_action(
    before: DataFrame, after: DataFrame, key: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Add ``merge_action`` to ``after``: inserted, updated (in any of ``compare_cols``) or unchanged."""
    values = F.struct(*compare_cols)
    action = F.when(F.isnull("_before"), "inserted").when(
        F.col("_before") != values, "updated"
    )
    joined = after.join(before.select(key, values.alias("_before")), key, "left")
    return joined.select(
        *after.columns, action.otherwise("unchanged").alias("merge_action")
    )


def build_scd2_history(
    versions: DataFrame, key: str, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history, with one row per period in which a key's ``tracked_cols`` did not change.

    ``versions`` has one row per key and ``time_col``, so no key has more rows than there were loads.
    ``valid_to`` is exclusive, and null for the current period.
    """
    window = Window.partitionBy(key).orderBy(time_col)
    values = F.struct(*tracked_cols)
    flagged = versions.withColumn(
        "_opens", ~values.eqNullSafe(F.lag(values).over(window))
    )
    periods = flagged.filter("_opens").select(
        key,
        F.row_number().over(window).alias("version_no"),
        *tracked_cols,
        F.col(time_col).alias("valid_from"),
        F.lead(time_col).over(window).alias("valid_to"),
    )
    return periods.withColumn("is_current", F.col("valid_to").isNull())


def diff_by_key(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    compare_exprs: Mapping[str, Column],
) -> DataFrame:
    """Return the change records that turn ``old`` into ``new``. Both must have one row per key.

    ``compare_exprs`` maps each returned value column to the expression used to compare it. ``change_type``
    is ``insert``, ``delete``, or the pair ``update_preimage`` and ``update_postimage``. Comparisons are
    null-safe for both keys and values.
    """

    def pack_snapshot(df: DataFrame, side: str) -> DataFrame:
        state = F.struct(
            *[value.alias(column) for column, value in compare_exprs.items()]
        )
        image = F.struct(F.struct(*compare_exprs).alias("row"), state.alias("state"))
        return df.select(F.struct(*keys).alias("key"), image.alias(side))

    def build_change(change_type: str, side: str) -> Column:
        return F.struct(
            F.lit(change_type).alias("change_type"), F.col(f"{side}.row").alias("row")
        )

    changes = (
        F.when(F.col("old").isNull(), F.array(build_change("insert", "new")))
        .when(F.col("new").isNull(), F.array(build_change("delete", "old")))
        .when(
            F.col("old.state") != F.col("new.state"),
            F.array(
                build_change("update_preimage", "old"),
                build_change("update_postimage", "new"),
            ),
        )
    )
    joined = pack_snapshot(old, "old").join(pack_snapshot(new, "new"), "key", "full")
    return joined.select("key.*", F.inline(changes)).select(
        *keys, "change_type", "row.*"
    )


def diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the inserts and deletes that turn ``old`` into ``new`` for tables without a key, counting duplicates."""
    signed = new.withColumn("_surplus", F.lit(1)).unionByName(
        old.withColumn("_surplus", F.lit(-1))
    )
    net_count = F.sum("_surplus")
    differences = signed.groupBy(*new.columns).agg(
        F.when(net_count > 0, "insert").otherwise("delete").alias("change_type"),
        F.abs(net_count).alias(COPIES),
    )
    return expand_copies(differences.filter(F.col(COPIES) > 0)).select(
        "change_type", *new.columns
    )
