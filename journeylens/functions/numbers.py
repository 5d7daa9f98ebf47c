"""Percentages, stable comparisons and display formats."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

STABLE_DECIMALS = 6


def pct(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if ``denominator`` is zero or null."""
    return F.try_divide(numerator, denominator) * 100


def two_proportion_z(
    successes_a: Column, n_a: Column, successes_b: Column, n_b: Column
) -> Column:
    """Return the pooled two-proportion z-score of rate A minus rate B, or null if the pooled variance is zero."""
    pooled_rate = F.try_divide(successes_a + successes_b, n_a + n_b)
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * (F.try_divide(F.lit(1), n_a) + F.try_divide(F.lit(1), n_b))
    )
    return F.try_divide(
        F.try_divide(successes_a, n_a) - F.try_divide(successes_b, n_b),
        F.sqrt(variance),
    )


def round_stable(value: Column | str) -> Column:
    """Round ``value`` to six decimal places.

    Sums of doubles depend on the order in which partitions are merged. Rounding off the floating-point
    error before comparing, ranking or displaying values keeps results deterministic.
    """
    return F.round(value, STABLE_DECIMALS)


def round_one_decimal(value: Column | str) -> Column:
    """Round ``value`` to one decimal place for display, with ties rounded away from zero."""
    return F.round(round_stable(value), 1)


def format_dollars(value: Column | str) -> Column:
    """Format ``value`` as whole dollars, such as ``$1,234``, using half-even rounding."""
    return F.concat(F.lit("$"), F.format_number(F.bround(round_stable(value)), 0))


def sum_or_zero(value: Column | str, condition: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning zero instead of null if there are no values."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(
        F.sum(value if condition is None else F.when(condition, value)), F.lit(0)
    )


def is_true(condition: Column) -> Column:
    """Evaluate ``condition``, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def is_one_of(column: str, values: Collection) -> Column:
    """Apply a null-safe ``isin``, where a None in ``values`` matches null."""
    in_values = F.col(column).isin([value for value in values if value is not None])
    return in_values | F.isnull(column) if None in values else in_values
