"""The core system's end-of-day snapshots and their reconciliation against the ledger."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, desc, explode, lit, when

from ledgerlake.functions.money import CENT
from ledgerlake.operators.history import build_scd2_history
from ledgerlake.operators.ranking import deduplicate
from ledgerlake.operators.timeseries import collect_distinct_days
from ledgerlake.schemas import LATE_SNAPSHOT, MONEY_TOTAL
from ledgerlake.servicing.state import snapshot_loans_on_dates

MATCHED = "matched"

_BALANCE_KEY = ["balance_date", "loan_id"]


def to_status_reports(df: DataFrame) -> DataFrame:
    """Convert trial balances or late snapshots to status reports; only the latter have an id."""
    if "snapshot_id" not in df.columns:
        df = df.withColumn("snapshot_id", lit(None).cast("long"))
    return df.select(*LATE_SNAPSHOT.fieldNames())


def snapshots(reports: DataFrame) -> DataFrame:
    """Deduplicate to the latest export per loan and date, which supersedes earlier ones.

    Ties on export time are broken by the highest ``snapshot_id``.
    """
    latest_first = [
        desc(name) for name in ("exported_at", "snapshot_id") if name in reports.columns
    ]
    return deduplicate(reports, ["loan_id", "balance_date"], latest_first)


def reconcile(
    loans: DataFrame,
    payments: DataFrame,
    trial_balances: DataFrame,
    tolerance: Decimal = CENT,
) -> DataFrame:
    """Reconcile each loan's core system balance with its derived balance on every balance date."""
    balance_dates = collect_distinct_days(trial_balances, col("balance_date"))
    return compare(
        trial_balances,
        snapshot_loans_on_dates(loans, payments, balance_dates),
        tolerance,
    )


def compare(
    trial_balances: DataFrame, states: DataFrame, tolerance: Decimal = CENT
) -> DataFrame:
    """Compare the core system's balances with each loan's ``outstanding`` amount per ``day``."""
    core_balances = snapshots(trial_balances).select(
        *_BALANCE_KEY,
        lit(True).alias("in_core"),
        (col("principal_balance") + col("charges_balance")).alias("core_balance"),
    )
    derived_balances = states.select(
        col("day").alias("balance_date"),
        "loan_id",
        col("outstanding").alias("derived_balance"),
    )
    difference = col("core_balance") - col("derived_balance")
    outcome = (
        when(col("in_core").isNull(), "missing_in_core")
        .when(col("derived_balance").isNull(), "missing_in_ledger")
        .when(col("core_balance").isNull(), "no_core_balance")
        .when(F.abs(difference) <= lit(tolerance), MATCHED)
        .otherwise("drifted")
    )
    return core_balances.join(derived_balances, _BALANCE_KEY, "full").select(
        *_BALANCE_KEY,
        col("core_balance").cast(MONEY_TOTAL),
        col("derived_balance").cast(MONEY_TOTAL),
        difference.cast(MONEY_TOTAL).alias("difference"),
        outcome.alias("outcome"),
    )


def build_status_versions(
    trial_balances: DataFrame, open_rows: DataFrame | None = None
) -> DataFrame:
    """Build SCD Type 2 rows for the core status, continuing from an existing history's open rows.

    An open row also has ``checked_through``, the date of its loan's last snapshot. Snapshots up
    to that date are already merged into the history, so reprocessing them is a no-op.
    """
    observations = snapshots(trial_balances).select(
        "loan_id", "core_status", "balance_date"
    )
    if open_rows is not None:
        observations = (
            _mark_merged(observations, open_rows)
            .filter(~col("is_merged"))
            .drop("is_merged")
        )
        boundary_dates = explode(array_distinct(array("valid_from", "checked_through")))
        observations = observations.union(
            open_rows.select("loan_id", "core_status", boundary_dates)
        )
    history = build_scd2_history(
        observations,
        ["loan_id"],
        "balance_date",
        "core_status",
        last_observed="checked_through",
    )
    return history.drop("version")


def find_restated_loans(trial_balances: DataFrame, open_rows: DataFrame) -> DataFrame:
    """Return the loans with a snapshot for a date that their history already covers."""
    earliest_dates = trial_balances.groupBy("loan_id").agg(
        F.min("balance_date").alias("balance_date")
    )
    return _mark_merged(earliest_dates, open_rows).filter("is_merged").select("loan_id")


def _mark_merged(df: DataFrame, open_rows: DataFrame) -> DataFrame:
    is_merged = (col("balance_date") <= col("checked_through")).eqNullSafe(True)
    joined = df.join(open_rows.select("loan_id", "checked_through"), "loan_id", "left")
    return joined.select(*df.columns, is_merged.alias("is_merged"))
