"""Pipeline stages that train both classifiers in an environment and score new records."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, trim

from ledgerlake.book import TableProvider
from ledgerlake.concurrency import run_concurrently
from ledgerlake.lakehouse import Lakehouse, tables
from ledgerlake.loans.cleaning import validate_loans
from ledgerlake.ml import classifier, default_risk, payment_failure
from ledgerlake.operators.ranking import deduplicate_by_key
from ledgerlake.payments.cleaning import check_payments
from ledgerlake.schemas import LINE_KEY


def train(lake: Lakehouse, book: TableProvider, as_of: date, test_from: date) -> None:
    """Fit and save a new version of both models. Payments from ``test_from`` on are held out."""
    loans, payments = book.loans, book.payments
    default_risk_dir = lake.model(default_risk.NAME)
    failure_dir = lake.model(payment_failure.NAME)
    training_tasks = [
        partial(default_risk.score_book, loans, payments, as_of, default_risk_dir),
        partial(
            payment_failure.score_attempts,
            payments,
            loans,
            test_from,
            failure_dir,
            book.references,
        ),
    ]
    run_concurrently(lake.spark, training_tasks)


def score_new_records(
    lake: Lakehouse,
    loan_records: DataFrame,
    payment_records: DataFrame,
    loans: DataFrame,
) -> DataFrame:
    """Score new valid records from both streams with the latest models; return the scores table.

    No training is done, and a missing model raises before any record is read. Writes are
    insert-only, so a record keeps its first score. ``loans`` is read in every micro-batch and
    should be a stored table.
    """
    default_risk_model, failure_model = (
        classifier.load_latest_model(lake.model(module.NAME))
        for module in (default_risk, payment_failure)
    )
    scores_table = lake.open_for_update(tables.LINE_SCORES)

    def prepare_payments(batch: DataFrame) -> DataFrame:
        references = batch.select(trim("loan_reference_id").alias("loan_reference_id"))
        enriched = payment_failure.with_credit_columns(
            check_payments(batch).valid, loans, references
        )
        return enriched.withColumnRenamed("loan_reference_id", "loan_id")

    def score_stream(
        feed: str,
        records: DataFrame,
        prepare: Callable[[DataFrame], DataFrame],
        model: PipelineModel,
    ) -> None:
        def score_batch(batch: DataFrame) -> None:
            scored = classifier.score(prepare(batch), model, "probability").select(
                lit(feed).alias("feed"),
                *LINE_KEY,
                "loan_id",
                "probability",
                "landed_at",
            )
            scores_table.add_missing(deduplicate_by_key(scored, LINE_KEY))

        lake.follow(records, scores_table, score_batch, name=f"{feed}_scores")

    score_stream(
        "loans",
        loan_records,
        lambda batch: validate_loans(batch).valid,
        default_risk_model,
    )
    score_stream("payments", payment_records, prepare_payments, failure_model)
    return scores_table.read()
