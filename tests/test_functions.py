"""Test the column expression helpers."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from starforge.functions.columns import column, string_literal
from starforge.functions.parsing import parse_field, parse_instant, try_parse_instant
from starforge.schemas import BIGINT, BOOLEAN, TIMESTAMP
from starforge.session import scoped_settings
from tests.support import assert_rows, frame


def assert_expression_results(spark, expression, expected: dict) -> None:
    df = frame(spark, "text string", zip(expected))
    assert_rows(df.select("text", expression.alias("result")), expected.items())


def test_parse_instant_returns_utc_with_microsecond_precision(spark):
    expected = {
        "2020-05-27T21:47:00.694941Z": datetime(2020, 5, 27, 21, 47, 0, 694941, UTC),
        "2020-05-27T21:47:00": datetime(2020, 5, 27, 21, 47, tzinfo=UTC),
        "2024-02-29T00:30:00.5+02:00": datetime(2024, 2, 28, 22, 30, 0, 500000, UTC),
        "2024-12-31T23:00:00-05:30": datetime(2025, 1, 1, 4, 30, tzinfo=UTC),
        "2025-01-01T20:00:00.25+19:30": datetime(2025, 1, 1, 0, 30, 0, 250000, UTC),
        "2025-01-01T00:00:00-18:01": datetime(2025, 1, 1, 18, 1, tzinfo=UTC),
        None: None,
    }
    assert_expression_results(spark, parse_instant("text"), expected)


def test_try_parse_instant_returns_null_for_invalid_input(spark):
    invalid_inputs = [
        "",
        "unknown",
        "2020-05-27",
        "2020-05-27 21:47:00",
        " 2020-05-27T21:47:00Z",
        "2020-05-27T21:47:00Z\n",
        "2020-05-27T21:47:00.1234567Z",
        "2020-05-27T21:47:00+0200",
        "2023-02-29T00:00:00Z",
        "2020-05-27T24:00:00Z",
        "2020-05-27T23:59:60Z",
    ]
    assert_expression_results(
        spark, try_parse_instant("text"), dict.fromkeys(invalid_inputs)
    )


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (BIGINT, {"4": 4, "40.0": 40, "-7.00": -7, "1e+16": 10**16, None: None}),
        (
            BIGINT,
            {"9223372036854775807.0": 2**63 - 1, "-9223372036854775808.00": -(2**63)},
        ),
        (BOOLEAN, {"True": True, "t": True, "FALSE": False, "f": False, None: None}),
        (
            TIMESTAMP,
            {"2020-05-27 21:47:00+01:00": datetime(2020, 5, 27, 20, 47, tzinfo=UTC)},
        ),
    ],
)
def test_parse_field_accepts_alternate_formats(spark, data_type, expected):
    assert_expression_results(spark, parse_field("text", data_type), expected)


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("text", "data_type"),
    [
        ("4.5", BIGINT),
        ("9223372036854775808", BIGINT),
        ("maybe", BOOLEAN),
        ("soon", TIMESTAMP),
    ],
)
def test_parse_field_raises_on_invalid_input(spark, ansi, text, data_type):
    with scoped_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = frame(spark, "text string", [[text]]).select(
            parse_field("text", data_type)
        )
        with pytest.raises(Exception, match=rf"Cannot read \[{text}\]"):
            parsed.collect()


def test_escapes_special_characters_in_column_names_and_literals(spark):
    name, text = "a.`b`", "it's \\ here"
    df = spark.range(1).select(F.expr(string_literal(text)).alias(name))
    assert_rows(df.select(column(name)), [[text]])
