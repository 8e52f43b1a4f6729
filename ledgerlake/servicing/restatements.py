"""Restatements of reported month-end balances caused by late-arriving data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    date_sub,
    desc,
    explode,
    greatest,
    last_day,
    lead,
    least,
    lit,
    struct,
    when,
)

from ledgerlake.functions.dates import month_end_range, utc_date
from ledgerlake.loans.cleaning import validate_loans
from ledgerlake.operators.ranking import deduplicate
from ledgerlake.schemas import DELIVERY_ORDER, MONEY_TOTAL
from ledgerlake.servicing.journal import (
    prepare_payment_reports,
    build_journal_entries,
    get_end_of_day_versions,
)
from ledgerlake.servicing.ledger import ACCOUNT_KEY, TERM_COLUMNS
from ledgerlake.servicing.state import with_loan_state

_COMPARISON_SIDES = ("reported", "restated")
_COMPARED_COLUMNS = ("currency", "outstanding", "status")


def month_end_restatements(
    loan_records: DataFrame,
    payment_records: DataFrame,
    as_of: date,
    grace_days: int = 1,
) -> DataFrame:
    """Return loans whose reported and restated states differ at a month end through ``as_of``.

    The reported state uses the rows that had landed by ``grace_days`` after the month end; the
    restated state uses all rows. Instead of replaying the archive month by month, each loan version
    and credit change is tagged with the month ends it was visible at, so both feeds are read once.
    """
    month_end = col("month_end")
    eligible_credits = F.filter(
        "credits",
        lambda credit: (credit["paid_by"] <= month_end)
        & (col("is_final") | (credit["seen_by"] <= month_end)),
    )
    zero = lit(0).cast(MONEY_TOTAL)
    total_paid = aggregate(
        eligible_credits,
        zero,
        lambda acc, credit: (acc + credit["paid"]).cast(MONEY_TOTAL),
    )
    snapshots = (
        _build_loan_versions(loan_records, as_of, grace_days)
        .join(
            _aggregate_monthly_credits(payment_records, grace_days), ACCOUNT_KEY, "left"
        )
        .withColumn("month_end", explode("month_ends"))
        .withColumn("paid", coalesce(total_paid, zero))
    )
    state = struct("currency", "outstanding", col("loan_status").alias("status"))
    reported, restated = map(col, _COMPARISON_SIDES)
    change_type = (
        when(reported.isNull(), "added")
        .when(restated.isNull(), "removed")
        .when(reported["status"] != restated["status"], "status")
        .otherwise("balance")
    )
    return (
        with_loan_state(snapshots, month_end)
        .groupBy(month_end, "loan_id")
        .agg(
            F.max(when(~col("is_final"), state)).alias("reported"),
            F.max(when(col("is_final"), state)).alias("restated"),
        )
        .filter(~reported.eqNullSafe(restated))
        .select(
            month_end,
            "loan_id",
            *(
                col(side)[name].alias(f"{side}_{name}")
                for side in _COMPARISON_SIDES
                for name in _COMPARED_COLUMNS
            ),
            change_type.alias("change_type"),
        )
    )


def _build_loan_versions(
    loan_records: DataFrame, as_of: date, grace_days: int
) -> DataFrame:
    """Return each loan version with the ``month_ends`` at which it was reported.

    The latest version gets a second row, flagged ``is_final``, that covers all month ends.
    """
    known_from = date_sub(utc_date("landed_at"), grace_days).alias("known_from")
    versions = deduplicate(
        validate_loans(loan_records).valid.select(
            *ACCOUNT_KEY, *TERM_COLUMNS, *DELIVERY_ORDER, known_from
        ),
        ["loan_id", "known_from"],
        [desc(name) for name in DELIVERY_ORDER],
    )
    replaced_on = lead("known_from").over(
        Window.partitionBy("loan_id").orderBy("known_from")
    )
    is_final = col("is_final")
    start_date = greatest("origination_date", when(~is_final, col("known_from")))
    end_date = least(date_sub("replaced_on", 1), lit(as_of))
    return (
        versions.withColumn("replaced_on", replaced_on)
        .withColumn("is_final", explode(lit([False, True])))
        .filter(~is_final | col("replaced_on").isNull())
        .select(
            *ACCOUNT_KEY,
            *TERM_COLUMNS,
            is_final,
            month_end_range(start_date, end_date).alias("month_ends"),
        )
    )


def _aggregate_monthly_credits(
    payment_records: DataFrame, grace_days: int
) -> DataFrame:
    """Collect each account's net ``credits`` by effective month end and first visible month end."""
    return (
        build_journal_entries(
            get_end_of_day_versions(prepare_payment_reports(payment_records))
        )
        .groupBy(
            *ACCOUNT_KEY,
            last_day(utc_date("event_time")).alias("paid_by"),
            last_day(date_sub("posting_date", grace_days)).alias("seen_by"),
        )
        .agg(F.sum(-col("amount")).alias("paid"))
        .groupBy(*ACCOUNT_KEY)
        .agg(collect_list(struct("paid_by", "seen_by", "paid")).alias("credits"))
    )
