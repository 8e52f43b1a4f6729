"""Join the loan and payment streams to find each new loan's first settled payment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff

from ledgerlake.lakehouse import Lakehouse, tables
from ledgerlake.loans.cleaning import validate_loans
from ledgerlake.operators.timeseries import collect_distinct_days, pad_days
from ledgerlake.payments.cleaning import check_payments
from ledgerlake.servicing.ledger import select_settled_payments
from ledgerlake.sources.storage import cached

FIRST_PAYMENT_DAYS = 45


def build_loan_events(loan_records: DataFrame, payment_records: DataFrame) -> DataFrame:
    """Union originations and settled payments, filling missing columns with null."""
    originations = validate_loans(loan_records).valid.select(
        "loan_id", "origination_date"
    )
    settled_payments = select_settled_payments(
        check_payments(payment_records).valid
    ).select("loan_id", "payment_date", col("transaction_timestamp").alias("paid_at"))
    return originations.unionByName(settled_payments, allowMissingColumns=True)


def match_first_payments(
    originations: DataFrame, daily_payments: DataFrame
) -> DataFrame:
    """Join each origination to its earliest payment within the first 45 days, if any."""
    loan_age_days = datediff("payment_date", "origination_date")
    join_condition = (col("loan_id") == col("paid_loan")) & loan_age_days.between(
        0, FIRST_PAYMENT_DAYS
    )
    return (
        originations.join(
            daily_payments.withColumnRenamed("loan_id", "paid_loan"),
            join_condition,
            "left",
        )
        .groupBy("loan_id", "origination_date")
        .agg(
            F.min("paid_at").alias("first_paid_at"),
            F.min(loan_age_days).alias("days_to_first_payment"),
        )
    )


def track_first_payments(
    lake: Lakehouse, loan_records: DataFrame, payment_records: DataFrame
) -> DataFrame:
    """Join the two streams regardless of arrival order, upsert the result and return the table.

    Spark's stream-stream outer join requires a watermark and delays unmatched loans. This job
    instead stores the first payment per loan and day, which also reduces a high-volume pooled loan
    to one row per day.
    """
    paid_days_table = lake.table(tables.PAID_DAYS)
    first_payments_table = lake.open_for_update(tables.FIRST_PAYMENTS)
    key_columns = first_payments_table.spec.key

    def process_batch(batch: DataFrame) -> None:
        daily_events = batch.groupBy(*key_columns, "payment_date").agg(
            F.min("paid_at").alias("paid_at")
        )
        with cached(daily_events) as events:
            payments = events.drop("origination_date").dropna()
            paid_days_table.append(payments)
            loans = events.select(*key_columns).dropna()
            if first_payments_table.exists():
                payment_dates = collect_distinct_days(payments, col("payment_date"))
                recent_loans = first_payments_table.read_days(
                    pad_days(payment_dates, before=FIRST_PAYMENT_DAYS)
                )
                loans = loans.union(
                    recent_loans.join(payments, "loan_id", "left_semi").select(
                        *key_columns
                    )
                )
            origination_dates = collect_distinct_days(loans, col("origination_date"))
            candidate_payments = paid_days_table.read_days(
                pad_days(origination_dates, after=FIRST_PAYMENT_DAYS)
            )
            first_payments_table.upsert(match_first_payments(loans, candidate_payments))

    events = build_loan_events(loan_records, payment_records)
    return lake.follow(events, first_payments_table, process_batch)
