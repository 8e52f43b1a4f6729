"""Explicit schemas for all data ingested into the lakehouse."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
PERCENT = DecimalType(5, 2)

_TEXT = StringType()


def _build_struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


LOAN = _build_struct(
    loan_id=_TEXT,
    origination_date=_TEXT,
    currency=_TEXT,
    customer_location=_TEXT,
    status=_TEXT,
    borrower_details=_build_struct(
        personal_info=_build_struct(
            first_name=_TEXT, last_name=_TEXT, psn=_TEXT, dob=_TEXT
        ),
        contact=_build_struct(email=_TEXT, phone=_TEXT),
    ),
    loan_terms=_build_struct(
        product_type=_TEXT,
        principal_amount=DoubleType(),
        apr_pct=DoubleType(),
        term_months=IntegerType(),
        monthly_emi=DoubleType(),
    ),
    risk_profile=_build_struct(
        internal_credit_score=IntegerType(),
        risk_tier=_TEXT,
        decision_latency_ms=IntegerType(),
        liveness_check_status=_TEXT,
    ),
    device_metadata=_build_struct(
        device_os=_TEXT,
        app_version=_TEXT,
        ip_address=_TEXT,
        gps_coordinates=_build_struct(lat=DoubleType(), lon=DoubleType()),
    ),
    funding_status=_build_struct(disbursement_method=_TEXT, destination_bank=_TEXT),
)

PAYMENT = _build_struct(
    transaction_id=_TEXT,
    loan_reference_id=_TEXT,
    amount=_TEXT,
    currency=_TEXT,
    customer_location=_TEXT,
    payment_channel=_TEXT,
    status=_TEXT,
    transaction_timestamp=_TEXT,
)

LINEAGE = _build_struct(
    source_file=_TEXT, line_number=LongType(), landed_at=TimestampType()
)

# Identifies a source line; rows with the same key are duplicates.
LINE_KEY = ("source_file", "line_number")
# Sort order for deliveries of the same record; the greatest is the most recent.
DELIVERY_ORDER = ("landed_at", "source_file", "line_number")

LOAN_RECORD = StructType(LOAN.fields + LINEAGE.fields)
PAYMENT_RECORD = StructType(PAYMENT.fields + LINEAGE.fields)

FX_RESPONSE = _build_struct(
    fetch_id=LongType(),
    fetched_at=TimestampType(),
    status_code=IntegerType(),
    body=_TEXT,
)
LANDED_PAYLOAD = _build_struct(
    fetch_id=LongType(), payload=_TEXT, landing_date=DateType()
)

TRIAL_BALANCE = _build_struct(
    loan_id=_TEXT,
    balance_date=DateType(),
    currency=_TEXT,
    principal_balance=MONEY,
    charges_balance=MONEY,
    core_status=_TEXT,
    exported_at=TimestampType(),
)

LATE_SNAPSHOT = _build_struct(
    snapshot_id=LongType(),
    loan_id=_TEXT,
    balance_date=DateType(),
    core_status=_TEXT,
    exported_at=TimestampType(),
)

UPLOAD = _build_struct(
    upload_id=LongType(),
    landing_date=DateType(),
    file_name=_TEXT,
    uploaded_at=TimestampType(),
    content=_TEXT,
)

CURRENCY = _build_struct(currency=_TEXT, customer_location=_TEXT, market=_TEXT)
