"""Aggregates and arithmetic for report metrics, designed so that results don't depend on summation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

MONEY = DecimalType(38, 10)
# At or above this amount a double loses cent precision, and sums could overflow MONEY.
LARGE_AMOUNT = 1e14
# Wide enough for the product of any two row counts.
WIDE_COUNT = DecimalType(38, 0)
MONTHS_PER_YEAR = 12


def sum_if(condition: Column, count: Column | str) -> Column:
    """Sum `count` over the rows that match `condition`, returning 0 if none match."""
    count = col(count) if isinstance(count, str) else count
    return coalesce(F.sum(when(condition, count)), lit(0))


def money_sum(amount: Column) -> Column:
    """Sum finite amounts into a `money_struct`. A plain sum of doubles drifts by cents on large tables."""
    is_large = F.abs(amount) >= LARGE_AMOUNT
    exact_sum = F.sum(when(is_large, 0.0).otherwise(amount).cast(MONEY))
    return money_struct(exact_sum, F.sum(when(is_large, amount).otherwise(0.0)))


def money_struct(exact: Column, large: Column) -> Column:
    """Build a two-part total: regular amounts as a decimal (null for empty input) and large amounts as a double."""
    return struct(exact.alias("exact"), large.alias("large"))


def to_double(total: Column) -> Column:
    """Convert a `money_struct` to an unrounded double."""
    return total["exact"].cast("double") + total["large"]


def round_to_cents(total: Column, multiplier: int = 1) -> Column:
    """Multiply a `money_struct` and return a double rounded to two decimal places, half away from zero."""
    exact = total["exact"] if multiplier == 1 else total["exact"] * multiplier
    return F.round(exact, 2).cast("double") + total["large"] * multiplier


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division without the precision loss of dividing doubles."""
    return call_function("div", dividend, divisor)


def percent(part: Column, whole: Column) -> Column:
    """Return one count as a percentage of another, rounding the exact ratio half up to one decimal place."""
    return (
        integer_divide(part.cast(WIDE_COUNT) * 2000 + whole, whole.cast(WIDE_COUNT) * 2)
        / 10
    )


def ratio_or_zero(dividend: Column, divisor: Column) -> Column:
    """Divide two columns, returning 0 if the divisor is zero or either input is null."""
    return coalesce(try_divide(dividend, divisor), lit(0.0))
