"""Tests for strict timestamp and number parsing, and for rounding based on exact values.

The malformed cell values are synthetic.
"""

from datetime import datetime
from decimal import Decimal
from fnmatch import fnmatchcase
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from glucolake.functions import dates, numbers, paths
from glucolake.settings import Rules


def evaluate(spark, schema: str, rows: list[tuple], expression) -> list:
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_parse_number_accepts_commas_signs_and_exponents_and_rejects_other_formats(
    spark,
):
    valid = {
        "1,5": 1.5,
        " 12\t": 12,
        "1e3": 1000,
        "+7": 7,
        ".5": 0.5,
        "5.": 5,
        "-1,5E-1": -0.15,
        "1e300": 1e300,
    }
    invalid = [
        None,
        "",
        " ",
        "nan",
        "NA",
        "inf",
        "1e999",
        "1.234,5",
        "1d",
        "5.0f",
        "0x1p3",
        "1e",
        "1_0",
        "\x0112",
    ]
    cells = [(cell,) for cell in (*valid, *invalid)]
    parsed = evaluate(spark, "cell string", cells, numbers.parse_number(F.col("cell")))
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_parses_only_valid_timestamps_in_device_format(spark):
    cases = {
        ("2026/1/5", "7:8:9"): datetime(2026, 1, 5, 7, 8, 9),
        ("2024/02/29", "23:59:59"): datetime(2024, 2, 29, 23, 59, 59),
        ("2026/03/29", "02:30:00"): datetime(2026, 3, 29, 2, 30),
        ("2026/02/29", "07:08:09"): None,
        ("0000/01/01", "07:08:09"): None,
        ("2026-01-05", "07:08:09"): None,
        ("2026/01/05", "24:00:00"): None,
        ("2026/01/05", "07:08:60"): None,
        ("2026/01/05", "07:08:09 "): None,
        ("2026/01/05", "07:08:09\n"): None,
        ("2026/01/05", None): None,
    }
    parsed = evaluate(
        spark,
        "d string, t string",
        list(cases),
        dates.parse_record_timestamp(F.col("d"), F.col("t")),
    )
    assert parsed == list(cases.values())


def test_half_hour_bins_are_right_closed_and_ignore_seconds(spark):
    timestamps = [
        (datetime(2026, 1, 5, minute // 60, minute % 60, 59),) for minute in range(1440)
    ]
    bins = evaluate(
        spark, "dt timestamp_ntz", timestamps, dates.half_hour_bin(F.col("dt"))
    )
    assert bins == [
        next(n for n in range(48) if minute <= 30 * (n + 1)) for minute in range(1440)
    ]


def test_month_label_passes_through_non_month_values(spark):
    keys = [("2026-02",), ("2025-12",), ("GLOBAL",), ("2026-13",), ("2026-00",)]
    labels = evaluate(spark, "month string", keys, dates.month_label(F.col("month")))
    assert labels == ["février 2026", "décembre 2025", "GLOBAL", "2026-13", "2026-00"]


@pytest.mark.parametrize("digits", [0, 1, 2])
def test_rounded_ratio_rounds_exact_value_half_to_even(spark, digits):
    cases = [
        (Decimal(numerator) / 1000, denominator)
        for numerator in range(-3000, 3001, 25)
        for denominator in (1, 2, 3, 7)
    ]
    cases += [(Decimal("118.5") * 10**12 + offset, 10**12) for offset in (-1, 0, 1)]
    ratio = numbers.rounded_ratio(F.col("top"), F.col("bottom"), digits)
    expected = [
        float(round(Fraction(numerator) / denominator, digits))
        for numerator, denominator in cases
    ]
    assert evaluate(spark, "top decimal(30,3), bottom bigint", cases, ratio) == expected


def test_sums_of_readings_are_exact(spark):
    rng = Random(3)
    values = [
        Decimal(rng.randrange(40 * 10**12, 400 * 10**12)) / 10**12 for _ in range(500)
    ]
    total = evaluate(
        spark,
        "sg double",
        [(float(value),) for value in values],
        numbers.exact_sum(F.col("sg")),
    )
    assert total == [sum(values)]


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([0.3, 0.275], 0.58),
        ([1e300, 2.0], 1e300),
        ([1e15, -1e15, 1.225], 1.22),
        ([1.2250000000001], 1.23),
    ],
)
def test_sum_amounts_handles_any_magnitude(spark, values, expected):
    total = numbers.sum_amounts(numbers.to_amount(F.col("bolus")))
    rows = [(value,) for value in values]
    assert evaluate(
        spark, "bolus double", rows, numbers.rounded_amount(total, F.lit(1), 2)
    ) == [expected]


def test_glob_to_regex_matches_fnmatch_within_a_path_segment(spark):
    rng = Random(5)
    tokens = [
        *"ab.*?[]\\(",
        "[ab]",
        "[!a]",
        "[a-c]",
        "[c-a]",
        "[]]",
        "[!]]",
        "[^a]",
        "[a-]",
    ]
    patterns = {"".join(rng.choices(tokens, k=rng.randint(1, 3))) for _ in range(400)}
    names = [
        "a",
        "b",
        "c",
        "^",
        "-",
        "[",
        "]",
        "\\",
        "(",
        "ab",
        "a.",
        "[a",
        "a]",
        "b\n",
        "abc",
        "a.b",
    ]
    cases = [(pattern, name) for pattern in sorted(patterns) for name in names]
    cases += [("*a" * 30 + "*b", "a" * 200 + suffix) for suffix in "bc"] + [
        ("*a*ab", "aaab"),
        ("*ab*b", "ab"),
    ]
    regex = paths.glob_to_regex(F.col("pattern"))
    separator_cases = [
        (pattern, "a/b") for pattern in ("*", "a?b", "a[!x]b", "a[+-9]b")
    ]
    matched = evaluate(
        spark,
        "pattern string, name string",
        cases + separator_cases,
        F.regexp_like("name", regex),
    )
    assert (
        matched == [fnmatchcase(name, pattern) for pattern, name in cases] + [False] * 4
    )


def test_rules_reject_invalid_target_range():
    with pytest.raises(ValueError):
        Rules(target_low=200, target_high=100)
