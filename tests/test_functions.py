"""Edge-case tests for column expressions."""

import math
import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    TimestampNTZType,
)

from lakemart.errors import ParameterError
from lakemart.functions import dates, labels, measures
from lakemart.functions.parsing import parse_as
from lakemart.parameters import Batch, DateRange, as_datetime, validate_identifier
from tests.support import make_df, session_settings


def evaluate(spark, schema, expression, *rows):
    return [
        row[0] for row in make_df(spark, schema, *rows).select(expression).collect()
    ]


def exact_percent(numerator: Decimal, denominator: Decimal) -> Decimal:
    basis_points = Fraction(numerator) * 10_000 / Fraction(denominator)
    rounded = math.floor(abs(basis_points) + Fraction(1, 2))
    return Decimal(rounded if basis_points >= 0 else -rounded).scaleb(-2)


def test_percent_of_avoids_double_rounding(spark):
    rng = random.Random(7)

    def random_amount() -> int:
        return rng.choice([-1, 1]) * rng.randint(1, 10 ** rng.randint(1, 18))

    cents = [(random_amount(), random_amount()) for _ in range(3000)]
    for _ in range(1000):
        scale, odd_factor = (
            rng.randint(1, 10 ** rng.randint(1, 15)),
            2 * rng.randint(-9999, 9999) + 1,
        )
        cents += [
            (odd_factor * scale + offset, 20_000 * scale) for offset in (-1, 0, 1)
        ]
    pairs = [
        (Decimal(num).scaleb(-2), Decimal(denom).scaleb(-2)) for num, denom in cents
    ]
    schema = "part decimal(28,2), whole decimal(28,2)"
    actual = evaluate(spark, schema, measures.percent_of("part", "whole"), *pairs)
    assert actual == [exact_percent(*pair) for pair in pairs]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("money", ["decimal(18,2)", "double"])
def test_margin_is_null_for_zero_revenue_or_null_inputs(spark, ansi, money):
    rows = [(800, 799), (0, 5), (50, None), (None, 1), (-20, 10)]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        margin = measures.profit_margin_pct("revenue", "cost")
        actual = evaluate(spark, f"revenue {money}, cost {money}", margin, *rows)
    assert actual == [Decimal("0.13"), None, None, None, Decimal("150")]


def test_growth_pct_preserves_sign_of_negative_base(spark):
    growth = measures.growth_pct("now", "before")
    assert evaluate(spark, "now int, before int", growth, (10, -10), (0, 900)) == [
        -200,
        -100,
    ]


def test_retail_amounts_use_half_even_rounding_on_scaled_doubles(spark):
    net_revenue = measures.revenue_after_discount("sales", "discount")
    rows = [(0.125, 0), (1.015, 0), (10, "NaN"), (10, None), (-0.001, 0)]
    actual = evaluate(spark, "sales double, discount double", net_revenue, *rows)
    assert actual == [0.12, 1.01, None, None, 0.0]
    assert math.copysign(1, actual[-1]) == 1

    margin = measures.retail_margin_pct("profit", "sales")
    assert evaluate(spark, "profit double, sales double", margin, (1, 0), (1, 3)) == [
        None,
        33.33,
    ]


def test_parse_date_requires_full_match_and_valid_date(spark):
    valid = {"1/5/2016": datetime(2016, 1, 5), "02/29/2024": datetime(2024, 2, 29)}
    invalid = [
        "2/30/2024",
        "13/1/2024",
        "1/5/16",
        "001/5/2016",
        " 1/5/2016",
        "1/5/2016\n",
        "x",
        "",
    ]
    invalid += ["1/1/0000", "١/٥/٢٠١٦", None]
    rows = [(text,) for text in [*valid, *invalid]]
    actual = evaluate(spark, "text string", dates.parse_date("text"), *rows)
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_parse_date_accepts_date_skipped_by_session_time_zone(spark):
    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        actual = evaluate(
            spark, "text string", dates.parse_date("text"), ("12/30/2011",)
        )
    assert actual == [datetime(2011, 12, 30)]


def test_parse_date_with_month_names_and_times(spark):
    valid = {
        "1/5/2024 09:30": datetime(2024, 1, 5, 9, 30),
        "2024-03-10 02:30:15": datetime(2024, 3, 10, 2, 30, 15),
        "29-fEB-2024": datetime(2024, 2, 29),
        "MAY 05, 2024 23:59:59": datetime(2024, 5, 5, 23, 59, 59),
    }
    invalid = [
        "1/5/2024 24:00",
        "1/5/2024 9:30",
        "1/5/2024 09:30:60",
        "1/5/2024 ",
        "2024-1-5",
        "",
    ]
    invalid += [
        "30-Feb-2024",
        "5-January-2024",
        "Jan 5, 2024",
        "2024-01-05T09:30",
        None,
    ]
    rows = [(text,) for text in [*valid, *invalid]]
    actual = evaluate(
        spark, "text string", dates.parse_date("text", dates.COMMON_DATE_FORMATS), *rows
    )
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_parse_date_with_custom_format(spark):
    parsed = dates.parse_date("text", "dd.MM.yyyy")
    actual = evaluate(spark, "text string", parsed, ("05.01.2016",), ("05x01x2016",))
    assert actual == [datetime(2016, 1, 5), None]


def test_shipping_days_count_elapsed_time_and_ignore_daylight_saving(spark):
    rows = [
        ("2024-01-01 23:00", "2024-01-02 01:00"),
        ("2024-01-02 10:00", "2024-01-02 09:00"),
        ("2024-03-09 00:00", "2024-03-11 00:00"),
        ("2024-03-09 00:00", None),
    ]
    schema = "a timestamp_ntz, b timestamp_ntz"
    assert evaluate(spark, schema, dates.shipping_days("a", "b"), *rows) == [
        0,
        -1,
        2,
        None,
    ]


def test_labels_use_exact_match_and_are_never_null(spark):
    rows = [("completed",), ("Completed",), ("completed ",), ("Corporate",), (None,)]
    assert evaluate(spark, "t string", labels.is_completed("t"), *rows) == [
        1,
        0,
        0,
        0,
        0,
    ]
    flags = evaluate(spark, "t string", labels.is_enterprise("t"), *rows)
    assert flags == [False, False, False, True, False]
    names = [("a", None), (None, None), ("", "b")]
    actual = evaluate(spark, "a string, b string", labels.full_name("a", "b"), *names)
    assert actual == ["a", "", " b"]


@pytest.mark.parametrize(
    ("data_type", "valid", "invalid"),
    [
        (LongType(), {"-007": -7}, ["+1", "1.0", "1e3", "١٢٣", "1" * 19, "1\n"]),
        (IntegerType(), {"2147483647": 2147483647}, ["2147483648"]),
        (BooleanType(), {"YES": True, "f": False, "0": False}, ["maybe", "2", "yeſ"]),
        (
            DateType(),
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-1-5", "2024"],
        ),
        (
            DecimalType(18, 2),
            {"-1.5": Decimal("-1.5")},
            ["1.005", "1,000", ".5", "1" * 17],
        ),
        (
            TimestampNTZType(),
            {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)},
            [
                "2024-01-01T00:00:00",
                "2024-01-01 24:00:00",
                "2024-01-01 23:59:60",
                "2024-01-01",
            ],
        ),
    ],
)
def test_parse_as_enforces_strict_format_per_type(spark, data_type, valid, invalid):
    rows = [(text,) for text in [*valid, *invalid]]
    actual = evaluate(spark, "t string", parse_as(col("t"), data_type), *rows)
    assert actual == [*valid.values(), *[None] * len(invalid)]


@pytest.mark.parametrize(
    "build",
    [
        lambda: DateRange.of("", "2024-01-01"),
        lambda: DateRange.of("2024-01-01", "tomorrow"),
        lambda: DateRange.of("2024-01-02", "2024-01-01"),
        lambda: as_datetime("2024-01-01T00:00:00+02:00"),
        lambda: validate_identifier("a; DROP TABLE b"),
        lambda: Batch.of("../accounts", "2024-01-01"),
        lambda: Batch.of("accounts", "2024-01-01", "Full_Load"),
        lambda: Batch.of("accounts", None),
        lambda: dates.parse_date("text", "d MMM yy"),
    ],
)
def test_rejects_invalid_parameters(build):
    with pytest.raises(ParameterError):
        build()
