"""Incremental maintenance of loan state and status history, without a full portfolio scan.

A loan's state changes only when its terms or credits change, or on a date known in advance: its
origination date, the date of a future-dated credit, or the date it would default. A timer table
indexes each loan by the next such date. Advancing to a new reporting date therefore recomputes
only the loans that changed and those whose timers expired.

Stored payments are not needed, because every loan reference has an *account*: its terms plus its
credits aggregated by day and currency. Even for a pooled loan, the account's size is bounded by
the number of calendar days.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    element_at,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType

from ledgerlake.concurrency import run_concurrently
from ledgerlake.functions.dates import END_OF_TIME
from ledgerlake.functions.money import money_sum
from ledgerlake.lakehouse import tables
from ledgerlake.lakehouse.changes import WEIGHT, added, consolidate_changes, with_weight
from ledgerlake.lakehouse.upkeep import StepContext
from ledgerlake.operators.history import build_scd2_history
from ledgerlake.schemas import MONEY_TOTAL
from ledgerlake.servicing.ledger import (
    ACCOUNT_KEY,
    TERM_COLUMNS,
    select_settled_payments,
)
from ledgerlake.servicing.state import (
    STATE_COLUMNS,
    expand_spans_to_checkpoints,
    with_loan_state,
)

TABLES = (tables.LOAN_ACCOUNTS, tables.LOAN_STATE, tables.LOAN_STATUS_HISTORY)

_SUBTOTAL_COLUMNS = ("currency", "payment_date", "credits", "amount")


def extract_subtotals(accounts: DataFrame, *carried: str) -> DataFrame:
    """Return the count and sum of settled payments per loan reference, currency and day."""
    return accounts.select("loan_id", inline("subtotals"), *carried)


def get_account_state(accounts: DataFrame, day: date) -> DataFrame:
    """Return the state as of ``day`` of each loan originated by then. Requires no shuffle."""
    credits_to_date = F.filter(
        "subtotals",
        lambda subtotal: (subtotal["currency"] == col("currency"))
        & (subtotal["payment_date"] <= day),
    )
    zero = lit(0).cast(MONEY_TOTAL)
    total_paid = aggregate(
        credits_to_date["amount"], zero, lambda acc, x: (acc + x).cast(MONEY_TOTAL)
    )
    loans = accounts.filter(col("origination_date") <= day)
    loans_with_paid = loans.withColumn("paid", coalesce(total_paid, zero))
    return with_loan_state(loans_with_paid, lit(day)).select(*STATE_COLUMNS)


def get_account_status_checkpoints(accounts: DataFrame) -> DataFrame:
    """Return each loan's state on every ``day`` on which its status can change.

    An account's credits are already sorted by date within each currency, so no shuffle is needed.
    """

    def append_running_total(totals: Column, amount: Column) -> Column:
        return array_append(totals, (element_at(totals, -1) + amount).cast(MONEY_TOTAL))

    loan_credits = F.filter(
        "subtotals", lambda subtotal: subtotal["currency"] == col("currency")
    )
    loans = accounts.filter(col("origination_date").isNotNull())
    loans = loans.select(
        *ACCOUNT_KEY, *TERM_COLUMNS, coalesce(loan_credits, array()).alias("own")
    )
    payment_dates = col("own.payment_date")
    origination_date = col("origination_date")
    initial_totals = array(lit(0)).cast(ArrayType(MONEY_TOTAL))
    span_array = arrays_zip(
        array_prepend(payment_dates, origination_date),
        array_append(payment_dates, lit(END_OF_TIME)),
        aggregate("own.amount", initial_totals, append_running_total),
    )
    spans = loans.select(
        *ACCOUNT_KEY,
        *TERM_COLUMNS,
        inline(span_array).alias("span_from", "span_to", "paid"),
    )
    spans = spans.withColumn("span_from", greatest("span_from", origination_date))
    return expand_spans_to_checkpoints(spans.filter(col("span_from") < col("span_to")))


def advance(step: StepContext, since: date | None, as_of: date) -> DataFrame:
    """Advance accounts, states and histories from one reporting date to the same or a later one.

    Returns the change set for the recomputed accounts.
    """
    terms = step.changes["loans"].select(*ACCOUNT_KEY, *TERM_COLUMNS, WEIGHT)
    payment_deltas = select_settled_payments(step.changes["payments"]).select(
        *ACCOUNT_KEY,
        "payment_date",
        col(WEIGHT).alias("credits"),
        (col("amount") * col(WEIGHT)).alias("amount"),
    )
    if step.is_fresh:
        accounts = step.scratch.keep(_build_accounts(added(terms), payment_deltas))
        old = accounts.withColumn("turns_on", lit(None).cast("date")).limit(0)
    else:
        old = _read_affected_accounts(
            step,
            terms.select("loan_id").union(payment_deltas.select("loan_id")),
            since,
            as_of,
        )
        terms = consolidate_changes(terms.unionByName(with_weight(_extract_loans(old))))
        accounts = step.scratch.keep(
            _build_accounts(
                added(terms), payment_deltas.unionByName(extract_subtotals(old))
            )
        )

    checkpoints = step.scratch.keep(
        get_account_status_checkpoints(accounts).select("loan_id", "day", "loan_status")
    )
    is_effective = col("day") <= as_of
    timers = (
        checkpoints.filter(~is_effective)
        .groupBy("loan_id")
        .agg(F.min("day").alias("turns_on"))
    )
    history = build_scd2_history(
        checkpoints.filter(is_effective), ["loan_id"], "day", "loan_status"
    )
    # days_past_due changes daily for every overdue loan, so the view computes it at read time.
    state = get_account_state(accounts, as_of).withColumn(
        "days_past_due", lit(None).cast("int")
    )
    computed_columns = {
        "days_past_due": f"greatest(datediff(DATE '{as_of}', next_due_date), 0)"
    }

    affected_keys = old.select("loan_id")
    writes = [
        partial(step.revise, tables.LOAN_STATE, affected_keys, state, computed_columns),
        partial(step.revise, tables.LOAN_STATUS_HISTORY, affected_keys, history),
        partial(_store_accounts, step, old, accounts, timers),
    ]
    run_concurrently(step.lake.spark, writes)
    return with_weight(old.drop("turns_on"), -1).unionByName(with_weight(accounts))


def _read_affected_accounts(
    step: StepContext, changed_keys: DataFrame, since: date, as_of: date
) -> DataFrame:
    """Read the stored accounts of loans that changed or whose timers expired after ``since``."""
    timers = step.lake.table(tables.LOAN_TIMERS)
    expired_timers = timers.read_days(
        [day for day in timers.partitions() if since < day <= as_of]
    )
    candidates = changed_keys.withColumn("is_changed", lit(True)).unionByName(
        expired_timers, True
    )
    candidate_keys = step.scratch.keep(
        candidates.groupBy("loan_id").agg(F.max("is_changed").alias("is_changed"))
    )
    stored_accounts = step.lake.table(tables.LOAN_ACCOUNTS).read_matching(
        candidate_keys.select("loan_id")
    )
    # Timers are never deleted, so check the account in case a payment has postponed the date.
    is_affected = col("is_changed") | (col("turns_on") <= as_of)
    return step.scratch.keep(
        stored_accounts.join(candidate_keys, "loan_id")
        .filter(is_affected)
        .drop("is_changed")
    )


def _store_accounts(
    step: StepContext, old: DataFrame, accounts: DataFrame, timers: DataFrame
) -> None:
    """Write accounts and their new timers. Duplicate timers are harmless."""
    accounts_with_timers = accounts.join(timers, "loan_id", "left")
    step.revise(tables.LOAN_ACCOUNTS, old.select("loan_id"), accounts_with_timers)
    if step.is_fresh:
        step.lake.table(tables.LOAN_TIMERS).overwrite(timers)
    else:
        step.lake.table(tables.LOAN_TIMERS).append(
            timers.join(old, timers.columns, "left_anti")
        )


def _build_accounts(loans: DataFrame, payment_deltas: DataFrame) -> DataFrame:
    """Build one row per loan or loan reference with payments; unknown loans have null terms."""
    subtotals = (
        payment_deltas.groupBy(*ACCOUNT_KEY, "payment_date")
        .agg(F.sum("credits").alias("credits"), money_sum("amount").alias("amount"))
        .filter(col("credits") > 0)
        .groupBy("loan_id")
        .agg(sort_array(collect_list(struct(*_SUBTOTAL_COLUMNS))).alias("subtotals"))
    )
    return loans.join(subtotals, "loan_id", "full")


def _extract_loans(accounts: DataFrame) -> DataFrame:
    return accounts.filter(col("origination_date").isNotNull()).select(
        *ACCOUNT_KEY, *TERM_COLUMNS
    )
