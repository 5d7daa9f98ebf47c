"""Normalization, formatting and tokenization of labels and free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a run of letters, marks and digits with optional inner apostrophes or hyphens, or a single emoji.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+(?:['’-][\p{L}\p{M}\p{N}]+){0,4}|\p{So}"


def quoted(identifier: str) -> str:
    """Escape and backtick-quote a SQL identifier."""
    return "`" + identifier.replace("`", "``") + "`"


def normalize_label(label: Column | str) -> Column:
    """Lowercase ``label`` and trim leading and trailing spaces. Tabs and non-breaking spaces are preserved."""
    return F.lower(F.trim(label))


def format_value(prefix: str, column: str, suffix: str = "") -> Column:
    """Format a numeric column with a prefix and suffix, preserving nulls."""
    return F.concat(F.lit(prefix), F.col(column).cast("string"), F.lit(suffix))


def fold_case(text: Column | str) -> Column:
    """Case-fold ``text`` so that variants such as ``Straße`` and ``STRASSE`` compare equal."""
    return F.lower(F.upper(F.lower(text)))


def words(text: Column | str) -> Column:
    """Tokenize ``text`` into an ordered array of words and emoji."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
