"""The stages of the payment pipeline."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ledgerlake.functions.dates import utc_date
from ledgerlake.functions.text import empty_to_null
from ledgerlake.lakehouse import Lakehouse, tables
from ledgerlake.lakehouse.silver import SilverLoad
from ledgerlake.operators.conform import with_audit_time, with_source_file
from ledgerlake.operators.timeseries import collect_distinct_days, filter_by_days
from ledgerlake.payments import cleaning
from ledgerlake.payments.uploads import (
    OK,
    get_latest_upload_records,
    parse_lines,
    parse_valid_records,
)
from ledgerlake.schemas import LINEAGE, PAYMENT, PAYMENT_RECORD
from ledgerlake.sources.drops import read_payment_drop
from ledgerlake.sources.files import CSV_WRITE_OPTIONS, read_csv_stream, write_csv
from ledgerlake.sources.storage import materialize, scratch_space
from ledgerlake.sources.uploads import (
    get_first_uploads,
    get_latest_uploads,
    find_reuploaded_files,
)
from ledgerlake.streaming.runner import drain_to_files

SILVER_LOAD = SilverLoad(
    tables.PAYMENTS_BRONZE,
    tables.PAYMENTS_SILVER,
    tables.PAYMENTS_QUARANTINE,
    cleaning.check_payments,
    cleaning.winning_reports,
)
BRANCH_LOAD = replace(
    SILVER_LOAD,
    bronze=tables.BRANCH_PAYMENTS_BRONZE,
    silver=tables.BRANCH_PAYMENTS,
    quarantine=tables.BRANCH_PAYMENTS_QUARANTINE,
)

_FEED = "payments"
# A multiline CSV file is not splittable and is read by a single task, so keep landed files small.
_RECORDS_PER_FILE = 1_000_000


def land(lake: Lakehouse, records: DataFrame) -> None:
    """Write a payment stream to the landing folder as CSV files with a header, exactly once."""
    writer = records.writeStream.format("csv").options(
        **CSV_WRITE_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE
    )
    drain_to_files(writer, lake.landing(_FEED), lake.checkpoint("payments_landing"))


def landed_records(lake: Lakehouse) -> DataFrame:
    """Read the CSV files in the landing folder as a stream of payment records."""
    return read_csv_stream(lake.spark, lake.landing(_FEED).path, PAYMENT_RECORD)


def load_bronze(lake: Lakehouse, records: DataFrame) -> DataFrame:
    """Append a file stream to bronze as strings with lineage columns, and return the table."""
    raw_records = with_source_file(records).select(
        *(empty_to_null(name).alias(name) for name in PAYMENT.fieldNames()),
        *LINEAGE.fieldNames(),
        utc_date("landed_at").alias("landing_date"),
        "source_path",
    )
    return lake.append_stream(
        tables.PAYMENTS_BRONZE, with_audit_time(raw_records, "ingestion_timestamp")
    )


def load_drop(lake: Lakehouse, path: str) -> DataFrame:
    """Load a single CSV file of any size into bronze, and return its stored records.

    ``line_number`` is a record's position and ``start_line`` is the line on which it begins.
    Malformed records are quarantined with their raw text. The load is idempotent: existing records
    are skipped, so an interrupted load can safely be rerun.
    """
    bronze = lake.open_for_update(tables.PAYMENT_DROPS_BRONZE)
    lineage_cols = [*LINEAGE.fieldNames(), "start_line"]
    is_valid = col("reason").isNull()
    with scratch_space(lake.spark) as scratch:
        lines = scratch.keep(read_payment_drop(lake.spark, path, scratch))
        malformed = lines.filter(~is_valid).select(*lineage_cols, "reason", "text")
        lake.open_for_update(tables.PAYMENT_DROPS_QUARANTINE).add_missing(malformed)
        records = lines.filter(is_valid).select("record.*", *lineage_cols)
        bronze.add_missing(with_audit_time(records, "ingestion_timestamp"))
        delivery_key = materialize(lines.select("landed_at", "source_file").limit(1))
    return bronze.read_matching(delivery_key)


def load_silver(lake: Lakehouse) -> DataFrame:
    """Merge new bronze records into the silver and quarantine tables, and return silver."""
    return SILVER_LOAD.run(lake)


def archive_uploads(lake: Lakehouse, uploads: DataFrame) -> None:
    """Insert new uploaded files, unparsed, into the uploads bronze table."""
    audited_uploads = with_audit_time(uploads, "ingestion_timestamp")
    lake.open_for_update(tables.PAYMENT_UPLOADS_BRONZE).add_missing(audited_uploads)


def load_uploads(lake: Lakehouse, uploads: DataFrame) -> DataFrame:
    """Parse and store uploaded payment lines, quarantine invalid ones, and return all lines."""
    lines = lake.store(tables.PAYMENT_UPLOAD_LINES, parse_lines(uploads))
    invalid_lines = lines.filter(col("outcome") != OK).drop(*PAYMENT.fieldNames())
    lake.store(tables.PAYMENT_UPLOADS_QUARANTINE, invalid_lines)
    return lines


def load_first_versions(lake: Lakehouse, uploads: DataFrame) -> DataFrame:
    """Store the records of each uploaded file's first version, partitioned by landing date."""
    records = parse_valid_records(get_first_uploads(uploads)).withColumn(
        "reloaded", lit(False)
    )
    return lake.store(tables.UPLOADED_PAYMENTS, records)


def backfill(
    lake: Lakehouse, uploads: DataFrame, days: Collection[date] | None = None
) -> DataFrame:
    """Overwrite landing date partitions from each file's latest version, and return the table.

    ``days`` defaults to the dates with a re-uploaded file. Other partitions are left unchanged.
    """
    if days is None:
        days = collect_distinct_days(
            find_reuploaded_files(uploads), col("landing_date")
        )
    latest_uploads = get_latest_uploads(
        filter_by_days(uploads, col("landing_date"), days)
    )
    table = lake.open_for_update(tables.UPLOADED_PAYMENTS)
    table.replace_days(
        days, parse_valid_records(latest_uploads).withColumn("reloaded", lit(True))
    )
    return table.read()


def backfill_new_uploads(
    lake: Lakehouse, new_uploads: DataFrame, uploads: DataFrame
) -> DataFrame:
    """Backfill each landing date that receives a new file or version from the upload stream."""

    def backfill_batch(batch: DataFrame) -> None:
        days = collect_distinct_days(batch, col("landing_date"))
        # The micro-batch may contain files that arrived after ``uploads`` was listed.
        backfill(lake, uploads.unionByName(batch), days)

    return lake.follow(
        new_uploads, lake.table(tables.UPLOADED_PAYMENTS), backfill_batch
    )


def load_branch_payments(lake: Lakehouse, uploads: DataFrame) -> DataFrame:
    """Clean and load each uploaded file's latest version into the branch table, and return it.

    Unparseable lines go to the uploads quarantine, and invalid records to the branch quarantine.
    """
    return BRANCH_LOAD.replace(
        lake, get_latest_upload_records(load_uploads(lake, uploads), uploads)
    )


def export(lake: Lakehouse, payments: DataFrame) -> str:
    """Overwrite the environment's CSV export of clean payments, and return the output path."""
    output_path = lake.export("payments_csv").path
    write_csv(
        payments,
        output_path,
        PAYMENT.fieldNames(),
        "overwrite",
        timestampFormat="yyyy-MM-dd HH:mm:ss",
    )
    return output_path
