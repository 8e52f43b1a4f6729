"""Predefined jobs. Each takes a SparkSession and a source folder of raw feeds and returns a result.

Jobs that need only the clean tables also accept a :class:`~ledgerlake.book.StoredTableProvider`
instead of the folder, in which case they skip cleaning.

Jobs that write tables use their own temporary lakehouse in shared scratch space. To keep an
environment up to date, use :mod:`ledgerlake.daily_run` or the stages that these jobs call.
"""

from datetime import date

# Default as-of date for reporting jobs.
REPORTING_DATE = date(2024, 7, 28)
