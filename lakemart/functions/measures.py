"""Monetary and percentage measures. Division by zero returns null regardless of ANSI mode."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    isnan,
    lit,
    rint,
    try_divide,
    try_mod,
    when,
)

from lakemart.functions.columns import column

TOTAL_TYPE = "decimal(28,2)"
PERCENT_TYPE = "decimal(28,2)"

# Up to this magnitude, floating-point division error is far smaller than the rounding tie margin.
_LARGEST_SAFE_QUOTIENT = 1e10
_TIE_MARGIN = 1e-4


def profit(revenue: str | Column, cost: str | Column) -> Column:
    """Return revenue minus cost, or null if either is null."""
    return column(revenue) - column(cost)


def percent_of(numerator: str | Column, denominator: str | Column) -> Column:
    """Return ``numerator * 100 / denominator``, rounded once to two places, ties away from zero.

    Spark's decimal division rounds its result, so rounding again would turn 199.0449997 into
    199.05. To avoid this, values that are not near a tie (nearly all of them) use a floating-point
    fast path, and the rest fall back to exact decimal arithmetic.
    """
    numerator = column(numerator)
    denominator = column(denominator)
    basis_points = try_divide(
        numerator.cast("double") * 10_000, denominator.cast("double")
    )
    rounded = rint(basis_points)
    is_safe_to_round = (F.abs(basis_points) < _LARGEST_SAFE_QUOTIENT) & (
        F.abs(basis_points - rounded) < 0.5 - _TIE_MARGIN
    )
    fast_pct = (rounded.cast("bigint") * lit(Decimal("0.01"))).cast(PERCENT_TYPE)
    return when(is_safe_to_round, fast_pct).otherwise(
        _exact_percent(numerator, denominator)
    )


def _exact_percent(numerator: Column, denominator: Column) -> Column:
    """Compute a decimal percentage, subtracting the remainder so only the final cast rounds."""
    scaled = numerator.try_cast("decimal(32,6)") * 100_000
    divisor = denominator.try_cast("decimal(32,6)")
    thousandths = try_divide(scaled - try_mod(scaled, divisor), divisor)
    return (thousandths * lit(Decimal("0.001"))).cast(PERCENT_TYPE)


def profit_margin_pct(revenue: str | Column, cost: str | Column) -> Column:
    """Return profit as a percentage of revenue."""
    return percent_of(profit(revenue, cost), revenue)


def growth_pct(value: str | Column, base: str | Column) -> Column:
    """Return the percentage change from ``base`` to ``value``. A negative base keeps its sign."""
    return percent_of(column(value) - column(base), base)


def total(amount: str | Column) -> Column:
    """Sum a monetary column and cast it to the type that all reports use for totals."""
    return F.sum(column(amount)).cast(TOTAL_TYPE)


def zero_if_null(amount: str | Column) -> Column:
    """Coalesce a null monetary total to 0."""
    return coalesce(column(amount), lit(0)).cast(TOTAL_TYPE)


def exact_mean(value: str | Column) -> Column:
    """Aggregate to the mean as a double. ``avg`` would limit a decimal mean to six places."""
    value = column(value)
    return try_divide(F.sum(value).cast("double"), count(value))


def round_cents_half_even(amount: Column) -> Column:
    """Round a double to cents by scaling, as NumPy does. Adding 0.0 normalizes -0.0 to 0.0."""
    return rint(amount * 100) / 100 + 0.0


def nan_to_null(value: str | Column) -> Column:
    """Replace NaN with null, since exported files use NaN for missing values."""
    value = column(value)
    return when(~isnan(value), value)


def retail_margin_pct(line_profit: str | Column, sales: str | Column) -> Column:
    """Return profit as a percentage of sales, using doubles and half-even rounding."""
    return round_cents_half_even(try_divide(column(line_profit), column(sales)) * 100)


def revenue_after_discount(sales: str | Column, discount: str | Column) -> Column:
    """Return sales net of a fractional discount, or null if the discount is null or NaN."""
    return round_cents_half_even(column(sales) * (1 - nan_to_null(discount)))
