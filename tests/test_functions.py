"""Edge case tests for column expressions."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from journeylens.functions import bands
from journeylens.functions.fields import parse_field, split_fields
from journeylens.functions.numbers import (
    format_dollars,
    is_one_of,
    round_one_decimal,
    pct,
)
from journeylens.functions.text import format_value, fold_case, normalize_label, words
from journeylens.functions.time import utc_date, utc_hour, utc_midnight
from journeylens.session import temporary_settings
from journeylens.sources.frames import create_small_df
from tests.builders import values


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression for each input value of column ``x``."""
    return lambda expression, dtype, inputs: values(
        create_small_df(spark, zip(inputs), f"x {dtype}").select(expression)
    )


@pytest.mark.parametrize(
    ("scale", "inputs"),
    [
        (bands.TENURE_BANDS, [5, 6, 12, 24, 36]),
        (bands.AGE_BANDS, [64, 65, 75, 85]),
        (bands.CLAIM_AMOUNT_BANDS, [99.99, 100, 1000, 10000]),
        (bands.SESSION_LENGTH_BANDS, [59, 60, 300, 600]),
        (bands.HANDLE_TIME_BANDS, [4.99, 5, 10, 20]),
        (bands.NPS_BANDS, [9, 7, 6]),
        (bands.CSAT_BANDS, [4, 3, 2]),
        (bands.EFFORT_BANDS, [2, 4, 5]),
        (bands.COPAY_BANDS, [9.99, 10, 25, 50]),
        (bands.DAYS_SUPPLY_BANDS, [30, 60, 90, 31]),
        (bands.PAID_PREMIUM_BANDS, [-1, 100, 200]),
        (bands.PREMIUM_CHANGE_BANDS, [50.01, 50, 0, -0.01]),
    ],
)
def test_band_boundaries_map_to_labels_and_null_maps_to_default(
    evaluate, scale, inputs
):
    assert evaluate(scale.of("x"), "double", [*inputs, None]) == [
        *scale.labels,
        scale.otherwise,
    ]


def test_bands_support_custom_null_label(evaluate):
    assert evaluate(
        bands.AGE_BANDS.of("x", null_label="Unknown"), "int", [90, None]
    ) == ["85+", "Unknown"]


@pytest.mark.parametrize(
    ("metric", "inputs"),
    [
        ("repeat_call_pct", [20.0000001, 25, 25.1]),
        ("digital_success_rate", [80, 70, 69.9]),
    ],
)
def test_status_thresholds_are_exclusive_at_six_decimal_places(spark, metric, inputs):
    rates = create_small_df(spark, zip([*inputs, None]), f"{metric} double")
    assert values(rates.select(bands.status(metric))) == [
        "GOOD",
        "WATCH",
        "ALERT",
        None,
    ]


def test_format_dollars_rounds_half_to_even_and_ignores_floating_point_error(evaluate):
    amounts = [1012.5, 1013.5, 1012.5000000001, 1234567.89, None]
    assert evaluate(format_dollars("x"), "double", amounts) == [
        "$1,012",
        "$1,014",
        "$1,012",
        "$1,234,568",
        None,
    ]


def test_round_one_decimal_rounds_half_away_from_zero(evaluate):
    assert evaluate(
        round_one_decimal("x"), "double", [0.25, -0.25, 0.2499999999, 0.24]
    ) == [0.3, -0.3, 0.3, 0.2]


def test_pct_returns_null_for_zero_or_null_denominator(evaluate):
    assert evaluate(pct(F.lit(1), "x"), "int", [4, 0, None]) == [25, None, None]


def test_is_one_of_matches_null_when_list_contains_none(evaluate):
    assert evaluate(is_one_of("x", [1, None]), "int", [1, 2, None]) == [
        True,
        False,
        True,
    ]


def test_normalize_label_lowercases_and_trims_only_ascii_spaces(evaluate):
    labels = [" Failure ", "FAILURE\t", " failure"]
    assert evaluate(normalize_label("x"), "string", labels) == [
        "failure",
        "failure\t",
        " failure",
    ]


def test_format_value_adds_prefix_and_suffix(evaluate):
    formatted = evaluate(format_value("$", "x", "!"), "double", [12, 8.25, 1e7, None])
    assert formatted == ["$12.0!", "$8.25!", "$1.0E7!", None]


def test_tokenization_preserves_inner_punctuation_and_emoji(evaluate):
    tokens = evaluate(
        words(fold_case("x")), "string", ["Sign-in DIDN'T work😠, Straße 5", ""]
    )
    assert tokens == [["sign-in", "didn't", "work", "😠", "strasse", "5"], []]


@pytest.mark.parametrize(
    ("kind", "text", "parsed", "invalid"),
    [
        ("int", "-3", -3, ["14.0", "3000000000", "1,204"]),
        ("double", "-8.25", -8.25, ["$1,204.50", "12,5", "NaN", "7d"]),
        (
            "date",
            "2024-02-29",
            date(2024, 2, 29),
            ["2023-02-29", "2024", "02/29/2024", "0000-01-01"],
        ),
        (
            "timestamp",
            "2024-03-10 02:30:00",
            datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
            ["2024-03-10 25:00:00"],
        ),
        ("boolean", "tRUE", True, ["Y", "1"]),
        ("string", " a ", " a ", []),
    ],
)
def test_fields_parse_strictly(spark, evaluate, kind, text, parsed, invalid):
    with temporary_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        valid_result, *other_results = evaluate(
            parse_field(F.col("x"), kind), "string", [text, "", None, *invalid]
        )
    assert (valid_result, set(other_results)) == (parsed, {None})


def test_lines_split_at_unquoted_commas(evaluate):
    fields = evaluate(
        split_fields(F.col("x")), "string", ["a,,b,", '"x, y","say ""hi""",""']
    )
    assert fields == [["a", "", "b", ""], ["x, y", 'say "hi"', ""]]


def test_utc_functions_ignore_session_time_zone_and_handle_pre_epoch_timestamps(
    spark, evaluate
):
    timestamps = [
        datetime(2024, 12, 31, 23, 59, 59, 999999, UTC),
        datetime(1969, 12, 31, 1, tzinfo=UTC),
    ]
    with temporary_settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        assert evaluate(utc_date("x"), "timestamp", timestamps) == [
            timestamp.date() for timestamp in timestamps
        ]
        assert evaluate(utc_hour("x"), "timestamp", timestamps) == [23, 1]
        assert evaluate(utc_midnight("x"), "date", [date(2024, 7, 1)]) == [
            datetime(2024, 7, 1, tzinfo=UTC)
        ]
