"""Builders for small raw test feeds. All personal details, IDs and amounts are synthetic."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlake.loans.cleaning import clean_loans
from ledgerlake.payments.cleaning import clean_payments
from ledgerlake.schemas import LOAN, LOAN_RECORD, PAYMENT
from ledgerlake.sources.feeds import FEED_SCHEMAS

PAYMENT_HEADER = ",".join(PAYMENT.fieldNames())

_id_counter = count(1)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_loan(
    loan_id: str | None = "L1", origination_date: str | None = "2024-01-31", **fields
) -> dict:
    """Build a loan with three instalments of 400. Override any leaf field or struct by name."""
    values = {
        "loan_id": loan_id,
        "origination_date": origination_date,
        "currency": "PHP",
        "status": "Active",
        "principal_amount": 1000.0,
        "apr_pct": 20.0,
        "term_months": 3,
        "monthly_emi": 400.0,
        "source_file": "loans.json",
        "line_number": next(_id_counter),
        "landed_at": utc("2024-02-01"),
        **fields,
    }
    return _build_nested_record(LOAN_RECORD, values)


def make_payment(
    amount: str | None = "400.00", at: str | None = "2024-02-29 10:00:00", **fields
) -> dict:
    """Build a settled payment record for loan L1 with a unique transaction ID."""
    sequence_number = next(_id_counter)
    return {
        "transaction_id": f"TXN-{sequence_number:010X}",
        "loan_reference_id": "L1",
        "amount": amount,
        "currency": "PHP",
        "customer_location": "Philippines",
        "payment_channel": "Wallet",
        "status": "SETTLED",
        "transaction_timestamp": at,
        "source_file": "payments.csv",
        "line_number": sequence_number,
        "landed_at": utc("2024-03-01"),
        **fields,
    }


def response(
    body: str | None, fetched_at: str = "2024-03-01", status: int | None = 200
) -> dict:
    return {
        "fetch_id": next(_id_counter),
        "fetched_at": utc(fetched_at),
        "status_code": status,
        "body": body,
    }


def make_quote_response(
    at: str, rates: dict | None, base: str | None = "USD", fetched_at: str = ""
) -> dict:
    """Build a successful FX response with rates quoted at the given time."""
    payload = {
        "base_code": base,
        "time_last_update_unix": int(utc(at).timestamp()),
        "rates": rates,
    }
    return response(json.dumps(payload), fetched_at or at)


def make_balance(loan_id: str, day: str, principal: str | None = "0", **fields) -> dict:
    return {
        "loan_id": loan_id,
        "balance_date": date.fromisoformat(day),
        "currency": "PHP",
        "principal_balance": None if principal is None else Decimal(principal),
        "charges_balance": Decimal(0),
        "core_status": "Active",
        "exported_at": utc(f"{day} 23:00"),
        **fields,
    }


def make_upload(
    content: str | None, day: str = "2024-03-01", name: str = "a", hour: int = 9
) -> dict:
    return {
        "upload_id": next(_id_counter),
        "landing_date": date.fromisoformat(day),
        "file_name": name,
        "uploaded_at": utc(f"{day} {hour:02}:00"),
        "content": content,
    }


def make_loan_ndjson(*records: dict) -> str:
    """Serialize loan records as newline-delimited JSON."""
    return "\n".join(
        json.dumps({name: record[name] for name in LOAN.names}) for record in records
    )


def make_payment_csv_line(
    transaction_id: str, amount: str = "400.00", location: str = ""
) -> str:
    """Build a CSV line for a settled payment on loan L1."""
    return f"{transaction_id},L1,{amount},PHP,{location},Wallet,SETTLED,2024-02-01 10:00:00"


def make_feed_df(spark: SparkSession, feed: str, records: Sequence[dict]) -> DataFrame:
    """Create a DataFrame from records using the feed's schema."""
    return spark.createDataFrame(_to_arrow_table(feed, records), FEED_SCHEMAS[feed])


def make_clean_loans_df(spark: SparkSession, *records: dict) -> DataFrame:
    return clean_loans(make_feed_df(spark, "loan_records", records))


def make_clean_payments_df(spark: SparkSession, *records: dict) -> DataFrame:
    return clean_payments(make_feed_df(spark, "payment_records", records))


def write_feed_file(source: Path | str, feed: str, records: Sequence[dict]) -> Path:
    """Write records to a new Parquet file in the feed's directory and return its path."""
    feed_dir = Path(source, f"{feed}.parquet")
    feed_dir.mkdir(parents=True, exist_ok=True)
    path = feed_dir / f"{uuid.uuid4().hex}.parquet"
    pq.write_table(_to_arrow_table(feed, records), path)
    return path


def write_source(source: Path, **feeds: Sequence[dict]) -> str:
    """Write every feed to a source directory and return its path. Omitted feeds are empty."""
    for feed in FEED_SCHEMAS:
        write_feed_file(source, feed, feeds.get(feed, []))
    return str(source)


def _to_arrow_table(feed: str, records: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(FEED_SCHEMAS[feed]))


def _build_nested_record(schema: StructType, values: dict) -> dict:
    record = {}
    for field in schema:
        if isinstance(field.dataType, StructType) and field.name not in values:
            record[field.name] = _build_nested_record(field.dataType, values)
        else:
            record[field.name] = values.get(field.name)
    return record
