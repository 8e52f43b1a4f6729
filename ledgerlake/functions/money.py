"""Exact money arithmetic and currency conversion."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    nullif,
    trim,
    try_divide,
    when,
)

from ledgerlake.schemas import MONEY, MONEY_TOTAL

CENT = Decimal("0.01")
AMOUNT_LIMIT = 10**12

_AMOUNT_PATTERN = r"\A\d{1,12}(?:\.\d\d?)?\z"


def positive_money(number: Column) -> Column:
    """Round half up to cents; null unless the result is positive and below ``AMOUNT_LIMIT``."""
    amount = number.try_cast(MONEY)
    return when((amount > 0) & (amount < lit(AMOUNT_LIMIT).cast(MONEY)), amount)


def parse_amount(text: Column | str) -> Column:
    """Parse a positive amount of plain digits with at most two decimals; null if invalid."""
    trimmed = trim(text)
    amount = when(trimmed.rlike(_AMOUNT_PATTERN), trimmed.try_cast(MONEY))
    return nullif(amount, lit(0).cast(MONEY))


def money_sum(amount: Column | str) -> Column:
    """Aggregate function: return the exact sum of the amounts, or zero if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def floor_divide(amount: Column, divisor: Column) -> Column:
    """Return the integer quotient of ``amount`` and ``divisor``, avoiding decimal rounding."""
    return call_function("div", amount, divisor)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as an unrounded double; null if ``denominator`` is null or zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def monthly_emi(principal: Column, apr_pct: Column, term_months: Column) -> Column:
    """Compute a flat-rate loan's monthly instalment; interest is charged once regardless of term.

    The exact quotient is rounded only once, half up, to cents.
    """
    total_cents = principal * (apr_pct + 100)
    emi_cents = floor_divide(total_cents * 2 + term_months, term_months * 2)
    return when(term_months > 0, (emi_cents * lit(CENT)).cast(MONEY))


def convert_currency(
    amount: Column, from_rate: Column, to_rate: Column | float = 1.0
) -> Column:
    """Convert an amount to another currency, given both rates in units per US dollar.

    The default target is the US dollar. Returns null if ``from_rate`` is null or zero.
    """
    return ratio(amount, from_rate) * to_rate


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``convert_currency(amount, from_rate[, to_rate])`` as a temporary SQL function."""
    spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION convert_currency(
            amount DOUBLE, from_rate DOUBLE, to_rate DOUBLE DEFAULT 1
        ) RETURNS DOUBLE
        RETURN try_divide(amount, from_rate) * to_rate
        """)
