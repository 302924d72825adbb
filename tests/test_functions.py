"""Check numeric and datetime column expressions against their plain Python equivalents."""

import re
import sys
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from quotemill.functions import numbers, times
from tests.awkward import RAW_PRICES
from tests.building import at, create_df

_FINITE = st.floats(allow_nan=False, allow_infinity=False)
_HALF_CENTS = st.integers(-(10**7), 10**7).map(lambda n: n / 200)

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)


def _parse_matched_number(match: re.Match | None) -> float | None:
    return float(match[0]) if match else None


@few_examples
@given(
    st.lists(st.text("0123456789.,+- e(d\n ٣", max_size=8), min_size=30, max_size=60)
)
@example(
    [text for text in RAW_PRICES if text is not None]
    + ["Infinity", "12d", "1.", "1.2.3"]
)
def test_number_parsers_match_python_reference(spark, texts):
    parsers = numbers.printed_number, numbers.decimal_comma_number, numbers.plain_number
    parsed_df = create_df(spark, "text STRING", zip(texts)).select(
        "text", *(parser("text") for parser in parsers)
    )
    decimal_pattern = re.compile(r"[-+]?[0-9]*\.?[0-9]+")
    for text, printed, decimal_comma, plain in parsed_df.collect():
        assert printed == _parse_matched_number(
            decimal_pattern.search(re.sub("[ ,]", "", text))
        )
        assert decimal_comma == _parse_matched_number(
            decimal_pattern.fullmatch(text.replace(" ", "").replace(",", "."))
        )
        assert plain == _parse_matched_number(
            decimal_pattern.fullmatch(text.strip(" "))
        )


@few_examples
@given(
    st.lists(_FINITE | st.floats(-1e19, 1e19) | _HALF_CENTS, min_size=30, max_size=60)
)
@example(
    [
        9100000000000002048.0,
        -(2.0**63),
        2.0**64,
        1e23,
        2.0**1000 * (1 - 2.0**-53),
        sys.float_info.max,
    ]
)
@example(
    [
        2.675,
        0.125,
        0.375,
        0.005,
        -0.005,
        0.995,
        -0.001,
        5e-4,
        1e15 + 0.125,
        -1e15 - 0.375,
        1e12 + 0.999,
        2.0**62,
    ]
)
def test_format_two_decimals_rounds_exact_binary_value(spark, values):
    formatted_df = create_df(spark, "x DOUBLE", zip([*values, None])).select(
        "x", numbers.format_two_decimals("x")
    )
    for value, text in formatted_df.collect():
        assert text == (None if value is None else f"{value:.2f}")


def test_datetime_arithmetic_ignores_time_zone(spark):
    origin = at("2024-03-09 12:00:00.000001")
    timestamps = [
        at(text)
        for text in (
            "2024-03-10 02:30:00.5",
            "2024-11-03 01:30",
            "1969-12-31 23:59:59.999999",
            "9999-12-31",
        )
    ]
    result_df = create_df(
        spark,
        "t TIMESTAMP_NTZ, origin TIMESTAMP_NTZ",
        [(timestamp, origin) for timestamp in timestamps],
    ).select(
        "t",
        times.format_day("t"),
        times.format_month("t"),
        times.hour_start("t"),
        times.seconds_between("origin", "t"),
    )
    for timestamp, day, month, hour, seconds in result_df.collect():
        assert (day, month) == (f"{timestamp:%Y-%m-%d}", f"{timestamp:%Y-%m}")
        assert hour == timestamp.replace(minute=0, second=0, microsecond=0)
        assert (
            seconds
            == Decimal((timestamp - origin) // timedelta(microseconds=1)) / 10**6
        )


def test_parses_only_first_date_in_basename(spark):
    expected = {
        "a/x 2024-03-10 02:30:00.025.bz2": (
            at("2024-03-10 02:30:00.025"),
            at("2024-03-10"),
        ),
        "a/x 2024-05-02 09:00:00.bz2": (None, at("2024-05-02")),
        "a/x 2024-05-02 24:00:00.1": (None, at("2024-05-02")),
        "a/x 2024-05-02 23:59:60.1": (None, at("2024-05-02")),
        "a/2023-02-29 09:00:00.1 2024-05-02 09:00:00.1": (None, None),
        "a/0000-01-01 09:00:00.1": (None, None),
        "2024-05-02 09:00:00.1/x": (None, None),
    }
    paths_df = create_df(spark, "path STRING", zip(expected))
    paths_df = paths_df.select(
        "path", times.parse_file_timestamp("path"), times.parse_file_date("path")
    )
    assert {
        path: (timestamp, day) for path, timestamp, day in paths_df.collect()
    } == expected


def test_timezone_aware_datetime_is_rejected():
    with pytest.raises(ValueError, match="wall-clock"):
        times.as_datetime(datetime(2024, 1, 1, tzinfo=UTC))
