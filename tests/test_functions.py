from datetime import datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import stamps, text
from tallyhouse.functions.numbers import fraction_sort_keys
from tallyhouse.functions.ranges import range_number
from tallyhouse.model import BIRTH_PARTITION_BOUNDARIES
from tallyhouse.sources.feeds import extract_file_year


@pytest.fixture
def assert_maps(table):
    """Return a helper that checks an expression over column ``x`` against a dict of inputs to expected outputs."""

    def check(data_type, expression, expected):
        result = table(f"x {data_type}", *([value] for value in expected)).select(
            "x", expression
        )
        assert dict(result.collect()) == expected

    return check


def test_name_key_ignores_only_case_and_trailing_spaces(assert_maps):
    expected = {
        "ANN  ": "ann",
        " Ann": " ann",
        "Ann\t": "ann\t",
        "ZOË": "zoë",
        None: None,
    }
    assert_maps("string", text.name_key("x"), expected)


def test_text_length_counts_code_points_without_trailing_spaces(assert_maps):
    assert_maps(
        "string", text.text_length("x"), {"Ann  ": 3, " Ann": 4, "𝒜da": 3, "  ": 0}
    )


def test_parse_int32_accepts_only_optional_minus_and_ascii_digits(assert_maps):
    valid = {
        "5": 5,
        "-0": 0,
        "007": 7,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    invalid = ["", "-", "+5", " 5", "5\n", "5.0", "1e2", "٥", "2147483648"]
    assert_maps("string", text.parse_int32(F.col("x")), valid | dict.fromkeys(invalid))


def test_extract_file_year_requires_full_filename_match(assert_maps):
    invalid = [
        "YOB1999.txt",
        "yob1999.txt.bak",
        "yob1999.txt\n",
        "yob199.txt",
        "yob1999xtxt",
        "a/yob1999.txt",
    ]
    assert_maps(
        "string", extract_file_year("x"), {"yob1999.txt": 1999} | dict.fromkeys(invalid)
    )


def test_minute_offset_is_exact(assert_maps):
    assert_maps(
        "int",
        stamps.minute_offset(F.col("x")),
        {1: 5, 9: 45, 10: 51, 50: 255, 2**31 - 1: 10_952_166_599},
    )
    assert_maps(
        "int", stamps.minute_offset(F.col("x"), Fraction("0.29")), {3: 0, 100: 29}
    )


@pytest.mark.parametrize(
    ("year", "expected"),
    [
        (
            1966,
            {103_058: datetime(1966, 12, 31, 23, 55), 103_059: datetime(1967, 1, 1)},
        ),
        (
            1968,
            {
                103_341: datetime(1968, 12, 31, 23, 59),
                103_342: datetime(1969, 1, 1, 0, 4),
            },
        ),
        (2015, {18_665: datetime(2015, 3, 8, 2, 31)}),
    ],
)
def test_birth_timestamp_rolls_over_to_next_year_and_ignores_dst(
    assert_maps, year, expected
):
    assert_maps("int", stamps.birth_stamp(F.lit(year), F.col("x")), expected)


def test_births_within_year_handles_leap_years(assert_maps):
    assert_maps(
        "int",
        stamps.births_within_year(F.col("x")),
        {1966: 103_058, 1968: 103_341, 1900: 103_058},
    )


def test_timestamps_in_dst_gap_are_not_shifted(assert_maps):
    gap_time = datetime(2020, 3, 8, 2, 31, 7)
    formatted = {
        gap_time: "2020-03-08 02:31:07.0",
        gap_time.replace(microsecond=990_000): "2020-03-08 02:31:07.9",
    }
    assert_maps("timestamp_ntz", stamps.format_timestamp_tenths(F.col("x")), formatted)
    one_hour_later = F.expr("TIMESTAMP_NTZ '2020-03-08 03:31:07'")
    assert_maps(
        "timestamp_ntz",
        stamps.seconds_between(F.col("x"), one_hour_later),
        {gap_time: 3600},
    )


def test_decade_rounds_down(assert_maps):
    assert_maps("int", stamps.decade(F.col("x")), {1999: 1990, 2000: 2000, -1: -10})


def test_range_lower_bound_is_inclusive(assert_maps):
    expected = {
        datetime(1965, 12, 31, 23, 59, 59): 1,
        datetime(1966, 1, 1): 2,
        datetime(2019, 12, 31, 23, 59, 59): 55,
        datetime(2020, 1, 1): 56,
        datetime(2062, 1, 1): 56,
        None: None,
    }
    assert_maps(
        "timestamp_ntz", range_number("x", BIRTH_PARTITION_BOUNDARIES), expected
    )


def test_range_number_counts_duplicate_boundaries(assert_maps):
    assert_maps("int", range_number("x", [3, 3, 3, 8]), {2: 1, 3: 4, 8: 5})


def test_fraction_sort_keys_order_fractions_beyond_double_precision(table):
    large = 10**17
    fractions = [
        (large, 3 * large + 1),
        (1, 3),
        (large + 1, 3 * large + 2),
        (large, 3 * large - 1),
        (7, 7),
    ]
    df = table("part bigint, whole bigint", *reversed(fractions))
    assert (
        df.orderBy(*fraction_sort_keys(F.col("part"), F.col("whole"))).collect()
        == fractions
    )
