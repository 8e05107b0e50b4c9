"""Test column expressions on hand-picked values."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fundloom.functions import dates, numbers, text
from fundloom.sources.tables import create_local_table


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(spark, settings, request):
    """Yield a helper that maps each input to an expression's result, with ANSI mode on and off."""

    def evaluate_expression(expression, inputs, data_type="string"):
        df = create_local_table(spark, [(value,) for value in inputs], f"x {data_type}")
        return dict(
            zip(
                inputs, df.select(expression("x")).toArrow()[0].to_pylist(), strict=True
            )
        )

    with settings({"spark.sql.ansi.enabled": request.param}):
        yield evaluate_expression


def utc_datetime(*parts):
    return dt.datetime(*parts, tzinfo=dt.UTC)


def test_parse_day_accepts_only_valid_iso_dates(evaluate):
    malformed = ["2024-2-9", "2024", " 2024-02-09", "2024-02-09\n", "2024-02-09T"]
    invalid = [None, "", "2023-02-29", *malformed]
    expected = {"2024-02-29": dt.date(2024, 2, 29), **dict.fromkeys(invalid)}
    assert evaluate(dates.parse_day, expected) == expected


def test_parse_instant_defaults_to_utc_without_offset(evaluate):
    invalid = [
        None,
        "",
        "now",
        "2024",
        "10:00:00",
        "2024-02-30T10:00:00Z",
        "2024-01-05T10:00:00 PST",
    ]
    expected = {
        "2024-01-05": utc_datetime(2024, 1, 5),
        "2024-01-05 10:20": utc_datetime(2024, 1, 5, 10, 20),
        "2024-01-05T10:20Z": utc_datetime(2024, 1, 5, 10, 20),
        "2024-01-05T10:20:30": utc_datetime(2024, 1, 5, 10, 20, 30),
        "2024-01-05T10:20:30,25+01": utc_datetime(2024, 1, 5, 9, 20, 30, 250000),
        "2024-01-05T10:20:30.123456789+0530": utc_datetime(
            2024, 1, 5, 4, 50, 30, 123456
        ),
        **dict.fromkeys(invalid),
    }
    assert evaluate(dates.parse_instant, expected) == expected


def test_to_utc_date_ignores_session_time_zone(evaluate):
    expected = {
        "2025-11-03T23:30:00-05:00": dt.date(2025, 11, 4),
        "2025-11-04T00:00:00Z": dt.date(2025, 11, 4),
        "1969-12-31T23:59:59.5Z": dt.date(1969, 12, 31),
    }
    assert (
        evaluate(lambda x: dates.to_utc_date(dates.parse_instant(x)), expected)
        == expected
    )


@pytest.mark.parametrize(
    "value", ["", "20240105", "2024-1-5", "2024-02-30", "31/03/2025"]
)
def test_as_day_rejects_invalid_dates(value):
    with pytest.raises(ValueError):
        dates.as_day(value)


def test_as_day_accepts_string_date_or_datetime():
    inputs = ("2024-01-05", dt.date(2024, 1, 5), dt.datetime(2024, 1, 5, 23))
    assert {dates.as_day(value) for value in inputs} == {dt.date(2024, 1, 5)}


def test_undefined_ratios_are_null(evaluate):
    expected = {2.0: 5e299, 0.0: None, 1e-300: None, math.nan: None, None: None}
    assert (
        evaluate(lambda x: numbers.ratio(F.lit(1e300), x), expected, "double")
        == expected
    )


def test_has_content_treats_unicode_whitespace_as_blank(evaluate):
    expected = {
        "": False,
        " \t\r\n\u00a0\u2003\u3000\x85": False,
        "\u200b": True,
        " . ": True,
    }
    assert evaluate(text.has_content, expected) == expected


def test_counts_non_overlapping_occurrences(evaluate):
    expected = {"ééééé": 2, "é é": 0, "": 0}
    assert (
        evaluate(lambda x: text.count_occurrences(x, F.lit("éé")), expected) == expected
    )


def test_parse_json_object_requires_a_single_complete_object(evaluate):
    # The malformed payloads are synthetic test data.
    non_objects = [None, "", "null", "5", "[{}]"]
    invalid = [
        *non_objects,
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'a':1}",
        '{"a":NaN}',
    ]
    expected = {
        "{}": True,
        ' {"_end": [1],\n"a": 2} ': True,
        **dict.fromkeys(invalid, False),
    }
    parsed = evaluate(
        lambda x: text.parse_json_object(x, "a string").isNotNull(), expected
    )
    assert parsed == expected


def test_outlet_name_uses_json_name_field_or_raw_text(evaluate):
    expected = {
        '{"name":"W"}': "W",
        "Bare": "Bare",
        '{"id":1}': None,
        "{half": "{half",
        None: None,
    }
    assert evaluate(text.outlet_name, expected) == expected


def test_article_text_replaces_nulls_with_empty_string_or_placeholder(evaluate):
    assert evaluate(lambda x: text.article_text(x, x), [None, "a"]) == {
        None: " ",
        "a": "a a",
    }
    assert evaluate(lambda x: text.article_text(x, x, "nan"), [None]) == {
        None: "nan nan"
    }
