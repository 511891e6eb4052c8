"""Decimal arithmetic for monetary amounts. Rounding is always half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, rint, try_divide, when

PRICE_TYPE = "decimal(12,2)"
MONEY_TYPE = "decimal(22,2)"
_KOPECK = Decimal("0.01")


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def to_money(value: Column | str) -> Column:
    """Cast an amount to two decimal places for reporting, replacing null with 0."""
    return or_zero(value).cast(MONEY_TYPE)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return or_zero(F.sum(value))


def sum_where(condition: Column, column: str) -> Column:
    """Sum a column over rows matching `condition`. Other rows contribute 0."""
    return F.sum(when(condition, col(column)).otherwise(0))


def sum_money(amount: Column | str, where: Column | None = None) -> Column:
    """Compute the exact sum of two-decimal amounts, each below 10**13. Rows not matching `where` contribute 0.

    Spark sums decimals in a wide aggregation buffer that it unpacks for every row; summing integer kopecks is
    several times faster. Converting via double is fastest and preserves all 15 digits of such an amount.
    """
    kopecks = rint((col(amount) if isinstance(amount, str) else amount) * 100.0).cast(
        "bigint"
    )
    total_kopecks = F.sum(
        kopecks if where is None else when(where, kopecks).otherwise(0)
    )
    return (total_kopecks * _KOPECK).cast(MONEY_TYPE)


def precise_divide(amount: Column, divisor: Column) -> Column:
    """Divide an amount with up to two decimals by an integer, to 12 decimal places. Division by zero returns null.

    Spark's `avg` and any product of wide decimals keep only six decimal places, which can change the result of
    later rounding. Multiply first, then divide once with this function.
    """
    return try_divide(amount.cast("decimal(28,2)"), divisor.cast("decimal(20,0)")).cast(
        "decimal(34,12)"
    )


def mean(amount: Column | str) -> Column:
    """Average the non-null amounts with the precision of `precise_divide`."""
    return precise_divide(sum_money(amount), count(amount))


def round_to_integer(value: Column | str) -> Column:
    """Round to an integer, first to nine decimals so that a sum like 1/3 + 1/3 + 5/6 is treated as exactly 1.5."""
    return F.round(F.round(value, 9)).cast("bigint")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return a floating-point ratio, or null if the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def net_of_fees(
    amount: Column, tax_percent: Decimal, commission_percent: Decimal
) -> Column:
    """Deduct tax and commission from `amount` without rounding the result."""
    net_fraction = (
        100 - Decimal(str(tax_percent)) - Decimal(str(commission_percent))
    ) / 100
    return amount.cast(MONEY_TYPE) * lit(net_fraction)


def margin_percent(profit: Column, revenue: Column) -> Column:
    """Return profit as a percentage of revenue to two decimal places, or 0 if either is null or revenue is zero."""
    percent = try_divide((profit * 100).cast("decimal(18,0)"), revenue)
    return or_zero(F.round(percent, 2))
