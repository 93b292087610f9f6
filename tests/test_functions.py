from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from rxmart.functions import dates, numbers, text


@pytest.fixture
def check(spark):
    """Assert that an expression maps each input in `cases` (scalar or tuple) to its expected value."""

    def assert_cases(column_fn, schema, cases):
        inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
        df = spark.createDataFrame(inputs, schema)
        results = df.select(column_fn(*map(col, df.columns))).collect()
        assert dict(zip(cases, (value for (value,) in results))) == cases

    return assert_cases


def test_medication_text(check):
    cases = {
        " ácido\t space ": "ÁCIDO SPACE",
        "a\r\n\x0b\x0cb": "A B",
        "a\xa0b\xa0": "A\xa0B\xa0",
        "": "NAO_INFORMADO",
        " \t": "NAO_INFORMADO",
        None: "NAO_INFORMADO",
        "💊" * 300: "💊" * 255,
        "x" * 254 + "  tail": "X" * 254 + " ",
    }
    check(text.medication_text, "text string", cases)


def test_without_dose(check):
    cases = {
        "B12 5MG X 2": "B12",
        "A B": "A B",
        "5 A": "5 A",
        "A 1 B": "A",
        "A ½": "A ½",
    }
    check(text.without_dose, "text string", cases)


def test_is_yes_requires_exact_match(check):
    cases = {"S": True, "s": False, " S": False, "": False, None: False}
    check(lambda _: text.is_yes("flag"), "flag string", cases)


def test_known_state(check):
    check(
        text.known_state, "state string", {"XA": "XA", "BR": "--", None: "--", "": ""}
    )


def test_strip_removes_leading_and_trailing_unicode_whitespace(check):
    check(text.strip, "text string", {"\xa0\t a  b\r\n\x85": "a  b", None: ""})


def test_registry_date_parsing(check):
    march = date(2027, 3, 1)
    cases = {
        "5/3/2024": date(2024, 3, 5),
        "032027": march,
        "32027": march,
        "03/2027": march,
    }
    cases["12019"] = date(2019, 1, 1)
    invalid = [
        "31/02/2024",
        "132027",
        "02027",
        "1/1/24",
        "2024-03-05",
        "1/1/0000",
        "",
        "3/2027x",
    ]
    check(dates.registry_date, "text string", {**cases, **dict.fromkeys(invalid)})


def test_timestamp_ntz_conversions_preserve_times_in_dst_gap(check):
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 0, 999_999)
    format_cases = {
        dst_gap_time: "2025-03-09 02:30:00.999",
        datetime(2025, 1, 1): "2025-01-01 00:00:00.000",
    }
    check(dates.millisecond_text, "at timestamp_ntz", format_cases)
    timestamps = [
        dst_gap_time,
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime(9999, 12, 31),
    ]
    check(
        lambda column: dates.from_micros(dates.to_micros(column)),
        "at timestamp_ntz",
        {timestamp: timestamp for timestamp in timestamps},
    )


def test_floor_division_is_exact_over_full_long_range(check):
    pairs = [(7, 2), (-7, 2), (-8, 2), (0, 5), (2**63 - 1, 10), (-(2**63), 10)]
    check(numbers.floor_div, "a long, b long", {(a, b): a // b for a, b in pairs})


def test_nearest_quotient_rounds_half_towards_positive_infinity(check):
    cases = {(5, 2): 3, (-5, 2): -2, (-8, 3): -3, (1, 0): None, (1, -1): None}
    check(numbers.nearest_quotient, "a long, b long", cases)


def test_percent_avoids_floating_point_rounding_errors(check):
    cases = {(201, 20_000): 1.01, (1, 3): 33.33, (3, 2): 150.0, (0, 0): None}
    check(lambda part, total: numbers.percent(part, total, 2), "a long, b long", cases)
