"""Specs for all lakehouse tables, grouped by layer."""

from ledgerlake.lakehouse.table import TableSpec
from ledgerlake.schemas import DELIVERY_ORDER

_LOAN_KEY = ("loan_id",)
_PAYMENT_KEY = ("transaction_id", "loan_reference_id")
_PAIR_DAY_KEY = ("exchange_date", "source_currency", "target_currency")
_CHANNEL_DAY_KEY = ("payment_date", "payment_channel", "currency")
_LOAN_VERSION_KEY = ("loan_id", "valid_from")
_LOAN_BALANCE_KEY = ("balance_date", "loan_id")
_BORROWER_DAY_KEY = ("borrower_key", "origination_date")
_UPLOAD_LINE_KEY = ("landing_date", "upload_id", "line_number")
# Layout for large tables where each load upserts a small number of rows by key.
_MERGE_OPTIONS = {"daily": True, "indexed": True}

# Bronze: raw data with ingestion metadata.
FX_FAILED_FETCHES = TableSpec("bronze", "fx_failed_fetches", ("fetch_id",))
FX_BRONZE = TableSpec("bronze", "fx_bronze", ("fetch_id",))
FX_PAYLOAD_SCHEMA = TableSpec(
    "bronze", "fx_payload_schema", ("parent", "field_name"), "first_landing_date"
)
FX_INFERRED_BRONZE = TableSpec(
    "bronze", "fx_inferred", ("landing_date", "fetch_id"), "landing_date"
)
LOANS_BRONZE = TableSpec("bronze", "loans_bronze", erasable=True)
LOANS_DATABASE_BRONZE = TableSpec("bronze", "loans_database_bronze")
LOAN_UPLOADS_BRONZE = TableSpec(
    "bronze", "loan_uploads_bronze", ("upload_id",), erasable=True
)
LOAN_UPLOAD_LINES = TableSpec(
    "bronze", "loan_upload_lines", ("upload_id", "line_number")
)
PAYMENTS_BRONZE = TableSpec("bronze", "payments_bronze")
PAYMENT_UPLOADS_BRONZE = TableSpec(
    "bronze", "payment_uploads_bronze", ("landing_date", "upload_id"), "landing_date"
)
PAYMENT_UPLOAD_LINES = TableSpec(
    "bronze", "payment_upload_lines", ("upload_id", "line_number")
)
UPLOADED_PAYMENTS = TableSpec(
    "bronze",
    "uploaded_payments",
    ("landing_date", "file_name", "line_number"),
    "landing_date",
    daily=True,
)
BRANCH_LOANS_BRONZE = TableSpec("bronze", "branch_loans_bronze")
BRANCH_PAYMENTS_BRONZE = TableSpec("bronze", "branch_payments_bronze")
PAYMENT_DROPS_BRONZE = TableSpec(
    "bronze",
    "payment_drops_bronze",
    DELIVERY_ORDER,
    "landed_at",
    daily=True,
    arrives_dated=True,
)
TRIAL_BALANCE_BRONZE = TableSpec(
    "bronze", "trial_balance_bronze", dated_by="balance_date", daily=True
)

# Silver: typed, validated records, and quarantine tables for those that failed validation.
CURRENCY_LOOKUP = TableSpec("silver", "currency_lookup", ("currency",))
FX_SILVER = TableSpec("silver", "fx_silver")
FX_INFERRED_SILVER = TableSpec(
    "silver",
    "fx_inferred_silver",
    ("landing_date", "fetch_id", "target_currency"),
    "landing_date",
)
LOANS_SILVER = TableSpec(
    "silver", "loans_silver", _LOAN_KEY, "origination_date", **_MERGE_OPTIONS
)
LOANS_QUARANTINE = TableSpec("silver", "loans_quarantine", DELIVERY_ORDER, "landed_at")
LOAN_UPLOADS_QUARANTINE = TableSpec(
    "silver", "loan_uploads_quarantine", ("upload_id", "line_number")
)
PAYMENTS_SILVER = TableSpec(
    "silver", "payments_silver", _PAYMENT_KEY, "payment_date", **_MERGE_OPTIONS
)
PAYMENTS_QUARANTINE = TableSpec(
    "silver", "payments_quarantine", DELIVERY_ORDER, "landed_at"
)
PAYMENT_UPLOADS_QUARANTINE = TableSpec(
    "silver", "payment_uploads_quarantine", ("upload_id", "line_number")
)
PAYMENT_DROPS_QUARANTINE = TableSpec(
    "silver", "payment_drops_quarantine", DELIVERY_ORDER, "landed_at"
)
BRANCH_LOANS = TableSpec("silver", "branch_loans", _LOAN_KEY, "origination_date")
BRANCH_LOANS_QUARANTINE = TableSpec("silver", "branch_loans_quarantine", DELIVERY_ORDER)
BRANCH_PAYMENTS = TableSpec("silver", "branch_payments", _PAYMENT_KEY, "payment_date")
BRANCH_PAYMENTS_QUARANTINE = TableSpec(
    "silver", "branch_payments_quarantine", DELIVERY_ORDER
)
PAYMENT_REPORTS = TableSpec("silver", "payment_reports")
CORE_SNAPSHOTS = TableSpec(
    "silver", "core_snapshots", _LOAN_BALANCE_KEY, "balance_date"
)

# Silver tables that combine branch uploads with records from the central systems.
ALL_LOANS = TableSpec(
    "silver", "all_loans", _LOAN_KEY, "origination_date", indexed=True
)
ALL_LOANS_QUARANTINE = TableSpec("silver", "all_loans_quarantine")
ALL_PAYMENTS = TableSpec(
    "silver", "all_payments", _PAYMENT_KEY, "payment_date", **_MERGE_OPTIONS
)
BRANCH_REPORTS = TableSpec("silver", "branch_reports", _UPLOAD_LINE_KEY, "landing_date")
BRANCH_REPORTS_QUARANTINE = TableSpec(
    "silver", "branch_reports_quarantine", _UPLOAD_LINE_KEY, "landing_date"
)

# Gold: business-level facts, dimensions and reports.
FX_GOLD = TableSpec("gold", "fx_gold", _PAIR_DAY_KEY)
FX_RATE_CALENDAR = TableSpec("gold", "fx_rate_calendar", ("currency", "calendar_date"))
PAYMENTS_CURRENCY_ADJUSTED = TableSpec(
    "gold",
    "int_payments_currency_adjusted",
    _PAYMENT_KEY,
    "payment_date",
    daily=True,
    arrives_dated=True,
)
DIM_CURRENCY = TableSpec("gold", "dim_currency", ("currency",))
DIM_DATE = TableSpec("gold", "dim_date", ("date_key",))
DIM_BORROWER = TableSpec("gold", "dim_borrower", ("borrower_key",), revised=True)
FCT_NEW_LOANS = TableSpec(
    "gold", "fct_new_loans", _LOAN_KEY, revised=True, totalled="principal_usd"
)
FCT_ALL_NEW_LOANS = TableSpec("gold", "fct_all_new_loans", _LOAN_KEY)
FCT_COLLECTIONS_DAILY = TableSpec(
    "gold", "fct_collections_daily", ("collection_date", "currency")
)
FCT_SETTLEMENTS = TableSpec("gold", "fct_settlements", _CHANNEL_DAY_KEY, "payment_date")
SETTLEMENT_TOTALS = TableSpec(
    "gold", "settlement_totals", _CHANNEL_DAY_KEY, "payment_date"
)
LOAN_LEDGER = TableSpec("gold", "loan_ledger", ("loan_id", "event_type", "event_id"))
CREDIT_JOURNAL = TableSpec(
    "gold",
    "credit_journal",
    ("loan_id", "transaction_id", "posting_date", "entry_type"),
    "posting_date",
)
LOAN_STATE = TableSpec("gold", "loan_state", _LOAN_KEY, revised=True)
LOAN_STATUS_HISTORY = TableSpec(
    "gold", "loan_status_history", _LOAN_VERSION_KEY, revised=True
)
CORE_STATUS_HISTORY = TableSpec(
    "gold", "core_status_history", _LOAN_VERSION_KEY, "valid_to"
)
RECONCILIATION = TableSpec(
    "gold", "balance_reconciliation", _LOAN_BALANCE_KEY, "balance_date"
)
RECONCILIATION_ALERTS = TableSpec(
    "gold", "balance_alerts", _LOAN_BALANCE_KEY, "balance_date", arrives_dated=True
)
DATA_QUALITY_REPORT = TableSpec("gold", "data_quality_report", ("rule_name",))
CLOSING_RECONCILIATION = TableSpec("gold", "closing_reconciliation", _LOAN_BALANCE_KEY)
CONTROL_LOG = TableSpec("gold", "control_log", ("as_of", "control"), "as_of")
CLOSING_ALERTS = TableSpec("gold", "closing_alerts", dated_by="as_of", daily=True)

# Gold tables maintained by streaming queries.
FX_DAILY_RANGES = TableSpec("gold", "fx_daily_ranges", _PAIR_DAY_KEY, "exchange_date")
CHANNEL_HEALTH = TableSpec(
    "gold", "channel_health", ("window_start", "payment_channel"), "window_start"
)
LOAN_BALANCES = TableSpec("gold", "loan_balances", _LOAN_KEY, revised=True)
PENDING_PAYMENTS = TableSpec(
    "gold", "pending_payments", _PAYMENT_KEY, "decided_at", **_MERGE_OPTIONS
)
RETRY_SESSIONS = TableSpec(
    "gold", "retry_sessions", ("loan_reference_id", "session_start"), "session_end"
)
LINE_SCORES = TableSpec("gold", "line_scores", ("feed", *DELIVERY_ORDER), "landed_at")
FIRST_PAYMENTS = TableSpec(
    "gold", "first_payments", ("loan_id", "origination_date"), "origination_date"
)

# State: intermediate data that streams and incremental loads persist between batches.
FX_DAY_SUMMARIES = TableSpec(
    "state", "fx_day_summaries", _PAIR_DAY_KEY, "exchange_date"
)
CHANNEL_OUTCOMES = TableSpec(
    "state", "channel_outcomes", dated_by="transaction_timestamp"
)
PAYMENT_WINNERS = TableSpec(
    "state", "payment_winners", _PAYMENT_KEY, "payment_date", **_MERGE_OPTIONS
)
LOAN_SUBTOTALS = TableSpec("state", "loan_subtotals", _LOAN_KEY, revised=True)
LOAN_ACCOUNTS = TableSpec("state", "loan_accounts", _LOAN_KEY, revised=True)
LOAN_TIMERS = TableSpec("state", "loan_timers", dated_by="turns_on", daily=True)
BORROWER_DAYS = TableSpec("state", "borrower_days", _BORROWER_DAY_KEY, revised=True)
DAILY_TOTALS = TableSpec(
    "state", "daily_totals", ("collection_date", "currency"), revised=True
)
PAYMENT_PROGRESS = TableSpec(
    "state", "payment_progress", _PAYMENT_KEY, "last_landed_at", **_MERGE_OPTIONS
)
PAYMENT_ATTEMPTS = TableSpec(
    "state", "payment_attempts", dated_by="transaction_timestamp"
)
PAID_DAYS = TableSpec("state", "paid_days", dated_by="payment_date")
POSTED_PAYMENTS = TableSpec(
    "state", "posted_payments", _PAYMENT_KEY, "posting_date", **_MERGE_OPTIONS
)
LOADED_PAYMENT_UPLOADS = TableSpec("state", "loaded_payment_uploads")

# Audit: operations performed on an environment and discrepancies found in it.
ERASED_LOANS = TableSpec("audit", "erased_loans", _LOAN_KEY, "expired_on")
GOLD_DIFFERENCES = TableSpec("audit", "gold_differences", ("table_name", "row_key"))
