"""Repayment schedules: instalment due dates and amounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    datediff,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from ledgerlake.functions.dates import month_index
from ledgerlake.schemas import MONEY


def due_date(instalment_number: Column) -> Column:
    """Return the due date of a loan's nth instalment.

    It is always computed from the origination date, so a short month does not shift later dates.
    """
    return add_months("origination_date", instalment_number.cast("int"))


def cumulative_amount_due(instalment_number: Column) -> Column:
    """Return the sum of a loan's first n instalments."""
    return (col("monthly_emi") * instalment_number.cast("int")).cast(MONEY)


def total_due() -> Column:
    """Return the sum of all of a loan's instalments."""
    return cumulative_amount_due(col("term_months"))


def instalments_due_before(day: Column) -> Column:
    """Return the number of a loan's instalments that are due before ``day``."""
    months_elapsed = month_index(day) - month_index("origination_date")
    due_count = months_elapsed - (due_date(months_elapsed) >= day).cast("int")
    return least(greatest(due_count, lit(0)), col("term_months"))


def days_from_nearest_due(day: Column) -> Column:
    """Return the absolute number of days between ``day`` and a loan's nearest due date."""
    months_elapsed = month_index(day) - month_index("origination_date")
    candidates = (
        least(greatest(months_elapsed + offset, lit(1)), "term_months")
        for offset in (-1, 0, 1)
    )
    return least(*(F.abs(datediff(day, due_date(number))) for number in candidates))


def explode_instalments(loans: DataFrame, first: Column | None = None) -> DataFrame:
    """Return one row per loan and ``instalment_number``, with its ``due_date``.

    Instalments start at ``first``, which defaults to 1.
    """
    first = lit(1) if first is None else first
    last = col("term_months")
    instalment_numbers = when(first <= last, sequence(first.cast("int"), last))
    return loans.withColumn(
        "instalment_number", explode(instalment_numbers)
    ).withColumn("due_date", due_date(col("instalment_number")))


def build_repayment_schedule(loans: DataFrame) -> DataFrame:
    """Return all past and future instalments of each loan."""
    return explode_instalments(loans).select(
        "loan_id",
        "instalment_number",
        "due_date",
        "currency",
        col("monthly_emi").alias("amount_due"),
        cumulative_amount_due(col("instalment_number")).alias("cumulative_due"),
    )
