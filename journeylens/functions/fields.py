"""CSV field splitting and strict type parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = "[+-]?[0-9]+"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# The only formats allowed in the feeds. A plain cast would also accept "2024", "Y" or "NaN".
PATTERNS_BY_TYPE = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?",
    "date": _DATE_PATTERN,
    "timestamp": _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}",
    "boolean": "(?i:true|false)",
}

_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+"'


def parse_field(text: Column, data_type: str) -> Column:
    """Parse ``text`` as the SQL type ``data_type``, returning null if empty or invalid. Timestamps are read as UTC."""
    if data_type == "string":
        return F.when(text != "", text)
    cast_input = F.concat(text, F.lit("Z")) if data_type == "timestamp" else text
    return F.when(
        text.rlike(rf"\A{PATTERNS_BY_TYPE[data_type]}\z"),
        cast_input.try_cast(data_type),
    )


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Unlike ``from_csv``, this distinguishes missing from empty fields."""

    def unquote(field: Column) -> Column:
        unquoted = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unquoted).otherwise(
            field
        )

    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_QUOTED_FIELD_PATTERN}|[^,]*+),"), 1
    )
    return F.when(line.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(line, ",")
    )
