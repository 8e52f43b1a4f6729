"""Consolidate loans from the origination database and branch uploads into one table.

Both sources deliver full snapshots: each extract replaces the previous one, and each upload
replaces earlier versions of the same file. All loans are therefore reprocessed on every run, so the
result is independent of load order. Only changed rows are written and propagated to the marts.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from ledgerlake.book import StoredTableProvider
from ledgerlake.lakehouse import Lakehouse, TableSpec, tables
from ledgerlake.loans.cleaning import validate_flat_loans
from ledgerlake.loans.documents import parse_uploads
from ledgerlake.marts.originations import build_new_loans_fact
from ledgerlake.marts.pipeline import publish
from ledgerlake.operators.conform import flatten_structs
from ledgerlake.operators.ranking import (
    deduplicate,
    deduplicate_by_key,
    resolving_repeats,
)
from ledgerlake.schemas import LINEAGE
from ledgerlake.sources.uploads import get_latest_uploads, with_lineage

DATABASE, BRANCH = "database", "branch"

# Unique key of a line. Deduplication sorts by it descending, so "database" outranks "branch".
_LINEAGE_COLUMNS = ("source", "landed_at", "upload_id", "source_file", "line_number")


def build_silver(
    lake: Lakehouse, central_spec: TableSpec = tables.LOANS_DATABASE_BRONZE
) -> DataFrame:
    """Clean both bronze tables into one row per loan, and quarantine invalid or corrupt lines.

    The ``central_spec`` table may have a nested or flat loan schema; missing fields are filled with
    null. If the table does not exist yet, the result contains only branch loans.
    """
    lines = with_lineage(
        parse_uploads(get_latest_uploads(lake.read(tables.LOAN_UPLOADS_BRONZE)))
    )
    lines = lines.withColumn("source", lit(BRANCH))
    metadata_columns = ["source", "upload_id", *LINEAGE.fieldNames()]
    records = flatten_structs(
        lines.filter(~col("corrupt")).select("loan", *metadata_columns)
    )
    if lake.table(central_spec).exists():
        database_records = flatten_structs(lake.read(central_spec)).withColumn(
            "source", lit(DATABASE)
        )
        records = records.unionByName(
            database_records, allowMissingColumns=True
        ).select(records.columns)

    valid, invalid = validate_flat_loans(records)
    corrupt = lines.filter("corrupt").select(
        *metadata_columns, "text", lit("corrupt").alias("reason")
    )
    rejected = invalid.unionByName(corrupt, allowMissingColumns=True)
    lake.store(
        tables.ALL_LOANS_QUARANTINE, deduplicate_by_key(rejected, _LINEAGE_COLUMNS)
    )
    silver = lake.open_for_update(tables.ALL_LOANS)
    deduplicate_loans = partial(
        deduplicate, keys=["loan_id"], order=[*map(desc, _LINEAGE_COLUMNS)]
    )
    with resolving_repeats(valid, ["loan_id"], deduplicate_loans) as deduplicated:
        silver.mirror(deduplicated)
    return silver.read()


def build_fact(lake: Lakehouse) -> DataFrame:
    """Rebuild the all-sources origination fact table from the stored loans and rate quotes."""
    provider = StoredTableProvider(lake)
    provider.store_rates()
    facts = build_new_loans_fact(
        provider.with_retained_keys(lake.read(tables.ALL_LOANS)),
        provider.rates,
        "source",
    )
    return publish(lake, tables.FCT_ALL_NEW_LOANS, facts)
