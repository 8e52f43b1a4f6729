"""Currency conversion using the exchange rate in effect on each amount's date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from ledgerlake.functions.money import convert_currency
from ledgerlake.operators.joins import lookup_join
from ledgerlake.rates.daily import BASE_CURRENCY


def attach_rate(
    df: DataFrame,
    calendar: DataFrame,
    date_col: Column,
    currency_col: Column | None = None,
    name: str = "rate",
    spread_by: str | None = None,
) -> DataFrame:
    """Add the exchange rate (units per USD) as ``name`` and its quote date as ``<name>_date``.

    ``currency_col`` defaults to the ``currency`` column. The USD rate is always 1, and rows
    without a rate are kept with nulls. The calendar has a row for every date, so this is a plain
    equi-join. For input that is not aggregated by day, pass its id column as ``spread_by`` to
    mitigate skew when one date and currency dominate.
    """
    rate_date_col = f"{name}_date"
    keyed_df = df.withColumns(
        {
            "_currency": col("currency") if currency_col is None else currency_col,
            "_day": date_col,
        }
    )
    rates_df = calendar.select("currency", "calendar_date", "rate", "rate_date").toDF(
        "_currency", "_day", name, rate_date_col
    )
    if spread_by:
        joined_df = lookup_join(
            keyed_df, rates_df, ["_currency", "_day"], "left", [spread_by]
        )
    else:
        joined_df = keyed_df.join(rates_df, ["_currency", "_day"], "left")
    is_base = col("_currency") == BASE_CURRENCY
    return joined_df.select(
        *df.columns,
        when(is_base, 1.0).otherwise(col(name)).alias(name),
        when(is_base, col("_day")).otherwise(col(rate_date_col)).alias(rate_date_col),
    )


def to_usd(amount_col: str, rate_col: str = "rate") -> Column:
    """Convert an amount column to USD using a rate column added by :func:`attach_rate`."""
    return convert_currency(col(amount_col), col(rate_col))


def payments_in_usd(payments: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return every payment with the rate on its payment date and its amount in USD."""
    selected_df = payments.select(
        "transaction_id",
        "loan_reference_id",
        "payment_date",
        "payment_channel",
        "status",
        "currency",
        "amount",
    )
    with_rate_df = attach_rate(
        selected_df, calendar, col("payment_date"), spread_by="transaction_id"
    )
    return with_rate_df.withColumn("amount_usd", to_usd("amount"))


def convert_payments(
    payments: DataFrame, calendar: DataFrame, target_currency: str
) -> DataFrame:
    """Convert every payment to ``target_currency`` via USD.

    A payment already in that currency keeps its amount, even if no rate is available.
    """
    payment_date = col("payment_date")
    selected_df = payments.select(
        "transaction_id", "loan_reference_id", payment_date, "currency", "amount"
    )
    with_rates_df = selected_df
    for rate_col, currency_col in (
        ("from_rate", col("currency")),
        ("to_rate", lit(target_currency)),
    ):
        with_rates_df = attach_rate(
            with_rates_df,
            calendar,
            payment_date,
            currency_col,
            rate_col,
            spread_by="transaction_id",
        )
    converted_amount = when(
        col("currency") == target_currency, col("amount").cast("double")
    ).otherwise(convert_currency(col("amount"), col("from_rate"), col("to_rate")))
    return with_rates_df.select(
        *selected_df.columns,
        "from_rate",
        "to_rate",
        converted_amount.alias("converted_amount"),
    )
