"""Read-only reports built solely from an environment's stored gold tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    to_date,
    trunc,
    try_divide,
    zeroifnull,
)

from ledgerlake.lakehouse import Lakehouse, TableSpec, tables
from ledgerlake.marts.markets import with_market
from ledgerlake.marts.originations import rollup_by_market

INPUT_TABLES = (
    tables.DIM_CURRENCY,
    tables.FCT_NEW_LOANS,
    tables.FCT_COLLECTIONS_DAILY,
    tables.FCT_SETTLEMENTS,
)


class MissingTable(LookupError):
    """Raised when a report needs a table that has not been built in the environment."""


def monthly_dashboard(lake: Lakehouse, as_of: date) -> DataFrame:
    """Summarise lending, collections and settlements through ``as_of`` by month and market.

    The three fact tables are unioned rather than joined, so each row is counted exactly once.
    """
    currencies, loans, collections, settlements = load_gold_tables(lake, *INPUT_TABLES)
    facts = [
        loans.select(
            _origination_date().alias("day"),
            "currency",
            lit(1).alias("new_loans"),
            "principal_usd",
            isnull("principal_usd").cast("int").alias("unconverted_rows"),
        ),
        collections.select(
            col("collection_date").alias("day"),
            "currency",
            "instalments_due",
            "collected_usd",
            isnull("collected_usd").cast("int").alias("unconverted_rows"),
        ),
        settlements.select(
            col("payment_date").alias("day"),
            "currency",
            "settled_count",
            sum(map(col, ("settled_count", "failed_count", "pending_count"))).alias(
                "payments"
            ),
        ),
    ]
    all_facts = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), facts)
    sum_exprs = [zeroifnull(F.sum(name)).alias(name) for name in all_facts.columns[2:]]
    by_currency = (
        all_facts.filter(col("day") <= lit(as_of))
        .groupBy(trunc("day", "month").alias("report_month"), "currency")
        .agg(*sum_exprs)
    )
    return (
        with_market(by_currency, currencies)
        .groupBy("report_month", "market")
        .agg(*sum_exprs)
        .select(
            "report_month",
            "market",
            "new_loans",
            "principal_usd",
            "instalments_due",
            "collected_usd",
            "payments",
            try_divide("settled_count", "payments").alias("settled_share"),
            "unconverted_rows",
        )
    )


def lending_by_market(lake: Lakehouse, as_of: date) -> DataFrame:
    """Roll up new lending through ``as_of`` by month, currency and market."""
    currencies, loans = load_gold_tables(
        lake, tables.DIM_CURRENCY, tables.FCT_NEW_LOANS
    )
    return rollup_by_market(loans.filter(_origination_date() <= lit(as_of)), currencies)


REPORTS: dict[str, Callable[[Lakehouse, date], DataFrame]] = {
    "dashboard": monthly_dashboard,
    "lending": lending_by_market,
}


def _origination_date() -> Column:
    return to_date(col("date_key").cast("string"), "yyyyMMdd")


def load_gold_tables(lake: Lakehouse, *specs: TableSpec) -> list[DataFrame]:
    """Read the given tables, raising :class:`MissingTable` with the names of any missing ones."""
    if missing := [spec.name for spec in specs if not lake.table(spec).exists()]:
        raise MissingTable(f"{lake.environment} has no table {', '.join(missing)}")
    return [lake.read(spec) for spec in specs]
