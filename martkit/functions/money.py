"""Money and strict number expressions.

Prices are stored as doubles, but every sum of money is taken to the cent and added as a
decimal, so that totals do not depend on the order in which rows reach an aggregate.
Ratios of money are rounded half up on the exact decimal value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each amount is taken to the cent before it is summed.
CENTS = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(c: Column | str, decimal_type: str = CENTS) -> Column:
    """An amount rounded half up to the cent, as a decimal."""
    return _col(c).cast(decimal_type)


def exact_sum(c: Column | str, decimal_type: str = CENTS) -> Column:
    """Sum of the non-NULL amounts, each taken to the cent, as double; NULL if all are NULL."""
    return F.sum(cents(c, decimal_type)).cast("double")


def ratio_half_up(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """numerator / denominator rounded half up to ``scale`` places, as double; NULL on zero.

    The numerator is an amount in cents or a count. As ``decimal(20,2)`` divided by a count,
    Spark keeps 20 decimal places, so the single rounding to ``scale`` places is exact."""
    quotient = F.try_divide(numerator.cast("decimal(20,2)"), denominator.cast("bigint"))
    return F.round(quotient, scale).cast("double")


def strict_cast(c: Column | str, type_name: str, what: str) -> Column:
    """Cast text to a number, failing the job on text that is not a valid number.

    NULL stays NULL. Unlike ``try_cast`` alone, garbage such as ``abc`` (or ``2.0`` for an
    integer) is not silently turned into a missing value, and unlike a plain cast the
    behaviour does not depend on the session's ANSI setting."""
    c = _col(c)
    converted = c.try_cast(type_name)
    return F.when(
        c.isNotNull() & converted.isNull(),
        F.raise_error(F.concat(F.lit(f"not a valid {what}: '"), c.cast("string"), F.lit("'"))),
    ).otherwise(converted)
