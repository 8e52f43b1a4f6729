"""Payment monitoring: duplicate charges, hot loan references and changes in volume."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    sequence,
    trunc,
    unix_seconds,
)

from ledgerlake.functions.text import blank_to_null
from ledgerlake.operators.frequent import find_frequent_values
from ledgerlake.operators.sessions import with_close_predecessor
from ledgerlake.payments.cleaning import PAYMENT_KEY, settled

# A HyperLogLog sketch with 2^14 registers has a standard error below 1%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_SKETCHES_PER_GROUP = 4_096
_QUANTILES = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}


def duplicate_charges(payments: DataFrame, max_gap_seconds: int = 600) -> DataFrame:
    """Return settled payments that repeat a loan, currency and amount within the maximum gap."""
    charges = settled(payments).select(
        *PAYMENT_KEY, "currency", "amount", "transaction_timestamp"
    )
    duplicates = with_close_predecessor(
        charges,
        ["loan_reference_id", "currency", "amount"],
        "transaction_timestamp",
        "transaction_id",
        max_gap_seconds,
    )
    gap = unix_seconds("transaction_timestamp") - unix_seconds(
        "previous.transaction_timestamp"
    )
    return duplicates.select(
        *charges.columns,
        col("previous.transaction_id").alias("previous_transaction_id"),
        gap.alias("gap_seconds"),
    )


def find_hot_references(
    records: DataFrame, min_share: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Return loan references found in at least ``min_share`` of the raw rows with a reference."""
    references = records.select(
        blank_to_null("loan_reference_id").alias("loan_reference_id")
    )
    frequent_values = find_frequent_values(references, "loan_reference_id", min_share)
    return frequent_values.withColumnRenamed("rows", "estimated_rows")


def paying_loans(payments: DataFrame, window_days: int = 30) -> DataFrame:
    """Count settled payments and estimate the distinct paying loans over a trailing window.

    Payments are scanned once into daily HyperLogLog sketches, which are merged for each window.
    """
    daily_sketches = (
        settled(payments)
        .groupBy("currency", "payment_date")
        .agg(
            count("*").alias("payments"),
            hll_sketch_agg("loan_reference_id", _SKETCH_BITS).alias("loans"),
        )
    )
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy("currency", date_add("payment_date", col("age")).alias("payment_date"))
        .agg(
            F.sum("payments").alias("payments"),
            hll_sketch_estimate(hll_union_agg("loans")).alias("paying_loans"),
            (F.min("age") == 0).alias("paid_that_day"),
        )
        .filter("paid_that_day")
        .drop("paid_that_day")
    )


def estimate_size_quantiles(usd_payments: DataFrame) -> DataFrame:
    """Estimate percentiles of settled payment amounts in US dollars, per channel and month.

    Every input partition holds a few rows of every group, so a single task would have to merge many
    barely compressed sketches. Repartitioning each group into a fixed number of hash buckets first
    limits the number of sketches to merge.
    """
    group_cols = ["payment_channel", "payment_month"]
    quantiles = percentile_approx(
        "amount_usd", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        settled(usd_payments)
        .filter(col("amount_usd").isNotNull())
        .withColumn("payment_month", trunc("payment_date", "month"))
        .withColumn("part", pmod(F.hash("transaction_id"), lit(_SKETCHES_PER_GROUP)))
        .repartition(*group_cols, "part")
        .groupBy(*group_cols)
        .agg(
            count("*").alias("payments"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )
