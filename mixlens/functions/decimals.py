"""Exact decimal arithmetic.

Sums of sums widen to precision 38, and Spark then trims a quotient to six
decimals, which can round a value twice (49999 / 10000000 would become 0.01
instead of 0.00).  Narrowing operands first keeps 16 or more decimals in the
quotient, so the final cast rounds once, half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_WORK = "decimal(22,4)"  # money sums: 18 integer digits, more than any stored column holds
COUNT_WORK = "decimal(20,0)"  # counts and day totals


def _col(value) -> Column:
    return F.col(value) if isinstance(value, str) else value


def money(value) -> Column:
    return _col(value).cast(MONEY_WORK)


def count(value) -> Column:
    return _col(value).cast(COUNT_WORK)


def ratio(numerator: Column, denominator: Column, target: str | None = None) -> Column:
    """numerator / denominator, NULL when the divisor is 0 or NULL, rounded once to ``target``."""
    quotient = F.try_divide(numerator, denominator)
    return quotient.cast(target) if target else quotient


def round2(value) -> Column:
    return _col(value).cast("decimal(15,2)")


def text2(value) -> Column:
    """A number as text with exactly two decimals, a minus sign and no grouping."""
    return _col(value).cast("decimal(15,2)").cast("string")
