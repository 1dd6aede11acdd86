"""Tests for exact rounding, calendar attributes and strict parsing."""

import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from gradehouse.functions.dates import age_on, school_year
from gradehouse.functions.exact import to_cents, rounded_quotient, rounded_ratio
from gradehouse.functions.text import folded, parse_date, parse_integer, parse_number
from gradehouse.operators.staging import create_small_df


def evaluate(spark, function, schema, input_rows):
    df = create_small_df(spark, input_rows, schema)
    return [row[0] for row in df.select(function(*map(F.col, df.columns))).collect()]


def test_to_cents_is_exact_for_all_grade_values(spark):
    grades_df = spark.range(-99_999, 100_000).withColumn("grade", F.expr("id * 0.01"))
    assert grades_df.where(
        to_cents(F.col("grade").cast("decimal(5,2)")) != F.col("id")
    ).isEmpty()


def test_rounded_quotient_rounds_half_away_from_zero(spark):
    rng = random.Random(0)
    cases = [
        (total, count) for total in range(-30, 31) for count in range(-8, 9) if count
    ]
    for _ in range(200):
        cases.append((rng.randrange(-(10**18), 10**18), rng.randrange(1, 10**13)))
    expected = [
        int((Decimal(a) / b).to_integral_value(ROUND_HALF_UP)) for a, b in cases
    ]
    assert evaluate(spark, rounded_quotient, "a long, b long", cases) == expected


def test_rounded_ratio_rounds_half_up_and_is_null_when_undefined(spark):
    cases = [(1, 32), (1, 160), (730, 23_940), (0, 0), (None, 3)]
    rates = evaluate(
        spark, lambda a, b: rounded_ratio(a, b, 4), "a long, b long", cases
    )
    assert rates == [0.0313, 0.0063, 0.0305, None, None]


def test_age_increments_on_birthday(spark):
    leap_day = date(2004, 2, 29)
    days = [
        date(2025, 2, 28),
        date(2025, 3, 1),
        date(2024, 2, 29),
        date(2004, 2, 28),
        None,
    ]
    ages = evaluate(
        spark, age_on, "day date, birth date", [(day, leap_day) for day in days]
    )
    assert ages == [20, 21, 20, -1, None]


def test_school_year_starts_on_september_first(spark):
    days = [date(2025, 8, 31), date(2025, 9, 1), date(2026, 1, 1), None]
    assert evaluate(spark, school_year, "day date", zip(days)) == [
        2024,
        2025,
        2025,
        None,
    ]


@pytest.mark.parametrize(
    ("function", "accepted", "refused"),
    [
        (
            parse_integer,
            {"+007": 7, "-0": 0, str(2**63 - 1): 2**63 - 1},
            [str(2**63), "1.0", "1e3", "1L", "+", "1\n", " 1", "１"],
        ),
        (
            parse_number,
            {"12": 12.0, "-04.850": -4.85},
            ["12,5", "12.", ".5", "1e1", "1d", "NaN", "Infinity", "0x1p3", "9" * 400],
        ),
        (
            parse_date,
            {"2024-02-29": date(2024, 2, 29)},
            [
                "2023-02-29",
                "2026-9-30",
                "2026-09",
                "2026-09-30T10:00",
                "0000-01-01",
                "30/09/2026",
            ],
        ),
        (folded, {" ÉPREUVE ": "épreuve", "\tA": "\ta"}, ["  "]),
    ],
)
def test_parses_valid_formats_and_returns_null_otherwise(
    spark, function, accepted, refused
):
    expected = accepted | dict.fromkeys([*refused, "", None])
    assert evaluate(spark, function, "text string", zip(expected)) == list(
        expected.values()
    )
