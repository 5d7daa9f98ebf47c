"""Validate delivered CSV lines and detect schema drift before loading.

``lines`` has one row per line, with ``feed``, ``file_name``, ``delivered_at``, ``line_no`` and ``line_text``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journeylens.functions.fields import parse_field, split_fields
from journeylens.functions.scores import SCORE_RANGES
from journeylens.sources.feeds import FEEDS, Feed
from journeylens.sources.landing import is_data_line, is_header, with_fields

# Maps each type to the types it can be widened to, including itself. Ordered from narrowest to widest.
COMPATIBLE_TYPES = {
    "int": ("int", "bigint", "double"),
    "bigint": ("bigint", "double"),
    "double": ("double",),
    "date": ("date", "timestamp"),
    "timestamp": ("timestamp",),
    "boolean": ("boolean",),
}


def _case_by_feed(
    build_expr: Callable[[Feed], Column], feeds: Sequence[Feed] = FEEDS
) -> Column:
    return F.coalesce(
        *[F.when(F.col("feed") == feed.name, build_expr(feed)) for feed in feeds]
    )


def _field_violation(feed: Feed, position: int) -> Column:
    """Return a field's violation code, or null if valid. Scores must be in range and other numbers non-negative."""
    name = feed.columns[position]
    data_type = feed.types[name]
    text = F.get("fields", position)
    if name == feed.key:
        return F.when(text == "", "missing_key")
    value = parse_field(text, data_type)
    violation = F.when((text != "") & value.isNull(), "bad_type")
    if name in SCORE_RANGES:
        return violation.when(~value.between(*SCORE_RANGES[name]), "out_of_range")
    return (
        violation.when(value < 0, "out_of_range")
        if data_type in ("int", "double")
        else violation
    )


def _rejection_reasons(feed: Feed) -> Column:
    def build_reason(violation: Column, column_name: str | None) -> Column:
        return F.struct(
            violation.alias("violation"),
            F.lit(column_name).cast("string").alias("column_name"),
        )

    field_reasons = [
        build_reason(_field_violation(feed, position), name)
        for position, (name, data_type) in enumerate(feed.types.items())
        if name == feed.key or data_type != "string"
    ]
    field_count_reason = F.array(build_reason(F.lit("field_count"), None))
    return F.when(
        F.array_size("fields") != len(feed.columns), field_count_reason
    ).otherwise(F.array(*field_reasons))


def check_lines(lines: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Validate the data lines of ``feeds``, adding their ``fields`` and any rejection ``reasons``."""
    data_lines = lines.filter(
        is_data_line() & F.col("feed").isin([feed.name for feed in feeds])
    )
    reasons = F.filter(
        _case_by_feed(_rejection_reasons, feeds),
        lambda reason: reason["violation"].isNotNull(),
    )
    return with_fields(data_lines).withColumn("reasons", reasons)


def list_violations(rejected_lines: DataFrame) -> DataFrame:
    """Explode rejected lines into one row per rejection reason."""
    return rejected_lines.select(
        "line_id", "feed", "file_name", "line_no", F.inline("reasons")
    )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type of each header column per delivery and flag drift from the declared type."""
    delivery_keys = ("feed", "delivered_at")
    fields = F.posexplode(split_fields(F.col("line_text"))).alias("position", "text")
    first_headers = (
        lines.filter(is_header())
        .groupBy(*delivery_keys)
        .agg(F.min(F.struct("file_name", "line_text"))["line_text"].alias("line_text"))
    )

    # Encode each value's compatible types as a bitmask, then AND the masks per column to find the common types.
    type_bits = {
        data_type: 1 << index for index, data_type in enumerate(COMPATIBLE_TYPES)
    }
    text = F.col("text")
    type_masks = [
        F.when(
            parse_field(text, data_type).isNotNull(),
            sum(map(type_bits.get, COMPATIBLE_TYPES[data_type])),
        )
        for data_type in COMPATIBLE_TYPES
    ]
    column_masks = (
        lines.filter(is_data_line())
        .select(*delivery_keys, fields)
        .filter(text != "")
        .groupBy(*delivery_keys, "position")
        .agg(F.bit_and(F.coalesce(*type_masks, F.lit(0))).alias("fits"))
    )

    candidate_types = [
        F.when(F.col("fits").bitwiseAND(bit) > 0, data_type)
        for data_type, bit in type_bits.items()
    ]
    inferred_type = F.coalesce(*candidate_types, F.lit("string"))
    declared_type = F.get(
        _case_by_feed(lambda feed: F.lit(list(feed.types.values()))), "position"
    )
    return (
        first_headers.select(*delivery_keys, fields)
        .join(column_masks, [*delivery_keys, "position"], "left")
        .select(
            *delivery_keys,
            (F.col("position") + 1).alias("column_position"),
            text.alias("column_name"),
            inferred_type.alias("inferred_type"),
            declared_type.alias("declared_type"),
            (~inferred_type.eqNullSafe(declared_type)).alias("drifted"),
        )
    )
