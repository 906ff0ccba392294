from datetime import date, datetime
from decimal import Decimal

import numpy as np

from starloom.functions.conversion import convert, too_long
from starloom.functions.time import month_starts, seconds_between, timestamp
from starloom.runtime import create_small_df


def assert_expression_results(
    spark, expression: str, expected: dict, input_type: str = "string"
) -> None:
    result_df = create_small_df(
        spark, [(value,) for value in expected], f"x {input_type}"
    ).selectExpr(expression)
    assert (
        dict(zip(expected, (row[0] for row in result_df.collect()), strict=True))
        == expected
    )


def test_ids_are_signed_ascii_digits_within_64_bits(spark):
    valid = {
        "007": 7,
        " +7 ": 7,
        "-3": -3,
        "0" * 30 + "1": 1,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid = [
        "",
        " ",
        "abc",
        "1.5",
        "2.0",
        "1e3",
        "0x1F",
        "7\n",
        "\t7",
        "٧",
        "1 2",
        str(2**63),
        None,
    ]
    assert_expression_results(
        spark, convert("x", "bigint"), valid | dict.fromkeys(invalid)
    )


def test_quantities_fit_32_bits(spark):
    assert_expression_results(
        spark, convert("x", "int"), {str(-(2**31)): -(2**31), str(2**31): None}
    )


def test_float_conversion_rejects_overflow_underflow_and_malformed_input(spark):
    valid = [
        "19.99",
        " +19.990 ",
        "1999e-2",
        ".5",
        "5.",
        "0",
        "-0.0e99",
        "3.4e38",
        "1e-45",
    ]
    invalid = [
        "",
        ".",
        "1.5f",
        "1d",
        "1e39",
        "1e-50",
        "NaN",
        "Infinity",
        "12,50",
        "$4",
        "0x1p3",
        None,
    ]
    expected = {text: float(np.float32(text)) for text in valid} | dict.fromkeys(
        invalid
    )
    assert_expression_results(spark, convert("x", "float"), expected)


def test_only_excess_trailing_spaces_are_truncated(spark):
    at_limit = "x" * 255
    expected = {at_limit: False, at_limit + "   ": False, "😀" * 255: False}
    expected |= {
        at_limit + "x": True,
        at_limit + "\t": True,
        at_limit + "  x": True,
        "é" * 128: True,
    }
    assert_expression_results(spark, too_long("x"), expected)
    assert_expression_results(
        spark, convert("x", "string"), {at_limit + "  ": at_limit, " a ": " a ", "": ""}
    )


def test_durations_ignore_daylight_saving(spark):
    start = timestamp(datetime(2024, 3, 31, 1))
    dst_gap_ts = datetime(2024, 3, 31, 2, 30, 0, 1)
    expected = {dst_gap_ts: Decimal("5400.000001")}
    assert_expression_results(
        spark, seconds_between(start, "x"), expected, "timestamp_ntz"
    )


def test_month_starts_span_year_boundary():
    months = month_starts(date(2023, 12, 9), date(2024, 1, 2))
    assert months == [datetime(2023, 12, 1), datetime(2024, 1, 1)]
