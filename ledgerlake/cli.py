"""Load and report on a lender's exchange rates, loans and payments."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from typing import get_type_hints

from pyspark.sql import DataFrame

from ledgerlake import daily_run, end_of_day
from ledgerlake.book import TableSource, StoredTableProvider
from ledgerlake.functions.dates import yesterday
from ledgerlake.lakehouse import DEFAULT_ENVIRONMENT, Lakehouse
from ledgerlake.loans.erasure import erase_expired
from ledgerlake.loans.pipeline import extract_database
from ledgerlake.marts.branches import branch_cash_effect
from ledgerlake.marts.comparison import compare_environments
from ledgerlake.marts.dashboard import REPORTS
from ledgerlake.payments import pipeline as payments
from ledgerlake.plans.registry import JOBS
from ledgerlake.rates.inferred import compute_field_coverage, read_bronze
from ledgerlake.session import build_session
from ledgerlake.sources import drops
from ledgerlake.sources.database import Connection
from ledgerlake.stages import STAGES, StageContext

_COLLECTORS = {
    "rates": drops.collect_rate_drops,
    "loans": drops.collect_loan_drops,
    "payments": drops.collect_payment_drops,
}
_REPORTS = REPORTS | {
    "branch-cash": branch_cash_effect,
    "rate-fields": lambda lake, _: compute_field_coverage(read_bronze(lake)),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.command(options)


def _run_daily(options: Namespace) -> None:
    """Incrementally load all feeds and refresh the marts."""
    lake = _build_lakehouse(options)
    daily_run.run(lake, options.source, options.as_of, options.all_sources)
    counts_df = daily_run.get_row_counts(lake, options.all_sources)
    counts_df.orderBy("layer", "table_name").show(truncate=False)


def _run_end_of_day(options: Namespace) -> None:
    """Run the daily pipeline, then reconcile balances, check data quality and raise alerts."""
    log_df = end_of_day.close(
        _build_lakehouse(options), options.source, options.as_of, options.all_sources
    )
    log_df.filter(log_df.as_of == options.as_of).orderBy("passed", "control").show(
        100, truncate=False
    )


def _run_stages(options: Namespace) -> None:
    """Run individual stages in the given order, stopping at the first failure."""
    context = StageContext(
        _build_lakehouse(options), options.source, options.as_of, options.all_sources
    )
    for name in options.stages:
        STAGES[name](context)


def _run_job(options: Namespace) -> None:
    """Run one job on raw feeds or an environment's cleaned tables, and show or save the result."""
    job = JOBS[options.job]
    parameters = inspect.signature(job).parameters
    date_kwargs = {
        name: day
        for name, day in (("as_of", options.as_of), ("cutoff", options.cutoff))
        if day and name in parameters
    }
    if options.root and get_type_hints(job)["source"] != TableSource:
        raise SystemExit(
            f"{options.job} reads raw feeds, so it needs --source instead of --root"
        )
    source = options.source or StoredTableProvider(
        _build_lakehouse(options), options.all_sources
    )
    _write_or_show(
        job(build_session(options.master), source, **date_kwargs), options.output
    )


def _run_report(options: Namespace) -> None:
    """Run a report on an environment's stored tables, and show or save it."""
    _write_or_show(
        _REPORTS[options.report](_build_lakehouse(options), options.as_of),
        options.output,
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _list_jobs(_: Namespace) -> None:
    """List the available jobs."""
    for name, job in JOBS.items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _collect_files(options: Namespace) -> None:
    """Ingest new files from an upstream drop folder into a raw feed."""
    _COLLECTORS[options.feed](
        build_session(options.master), options.drops, options.source
    )


def _extract_table(options: Namespace) -> None:
    """Extract a table from the origination database into bronze using partitioned JDBC reads."""
    properties = (
        json.loads(options.properties.read_text()) if options.properties else {}
    )
    connection = Connection(options.url, properties)
    extract_database(
        _build_lakehouse(options),
        connection,
        options.table,
        options.split,
        options.ranges,
    )


def _load_payment_file(options: Namespace) -> None:
    """Load one payment CSV file of any size into bronze and merge it into silver."""
    lake = _build_lakehouse(options)
    payments.SILVER_LOAD.merge(lake, payments.load_drop(lake, options.file))


def _compare_gold_tables(options: Namespace) -> None:
    """Compare an environment's gold tables with those of a baseline, row by row."""
    candidate = _build_lakehouse(options)
    baseline = Lakehouse(candidate.spark, options.root, options.baseline)
    counts_df = compare_environments(baseline, candidate)
    _write_or_show(
        counts_df.orderBy(counts_df.changed_values.desc(), "table_name"), options.output
    )


def _erase_personal_data(options: Namespace) -> None:
    """Permanently erase the personal data of borrowers who repaid all loans by the cutoff date."""
    erased_df = erase_expired(
        _build_lakehouse(options), options.cutoff, options.all_sources
    )
    print(f"{erased_df.count()} loans are erased")


def _build_lakehouse(options: Namespace) -> Lakehouse:
    return Lakehouse(build_session(options.master), options.root, options.environment)


def _build_parser() -> ArgumentParser:
    spark_args = ArgumentParser(add_help=False)
    spark_args.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    feed_args = ArgumentParser(add_help=False, parents=[spark_args])
    feed_args.add_argument("--source", required=True, help="folder of the raw feeds")
    date_args = ArgumentParser(add_help=False)
    date_args.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=yesterday(),
        help="default: yesterday in UTC",
    )
    branch_args = ArgumentParser(add_help=False)
    branch_args.add_argument(
        "--all-sources",
        action="store_true",
        help="count the branches' loans and payments too",
    )
    env_args = ArgumentParser(add_help=False)
    env_args.add_argument(
        "--environment", default=DEFAULT_ENVIRONMENT, help="default: %(default)s"
    )
    lake_args = ArgumentParser(add_help=False, parents=[env_args])
    lake_args.add_argument(
        "--root", required=True, help="folder that holds the environments"
    )
    output_args = ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="new folder to write the result to, as Parquet"
    )

    parser = ArgumentParser(prog="ledgerlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(command=handler)
        return subparser

    add_command("daily", _run_daily, feed_args, lake_args, date_args, branch_args)
    add_command("close", _run_end_of_day, feed_args, lake_args, date_args, branch_args)
    stage = add_command(
        "stage", _run_stages, feed_args, lake_args, date_args, branch_args
    )
    stage.add_argument(
        "stages", nargs="+", choices=STAGES, metavar="STAGE", help="%(choices)s"
    )
    report = add_command(
        "report", _run_report, spark_args, lake_args, date_args, output_args
    )
    report.add_argument("report", choices=_REPORTS)
    job = add_command(
        "job", _run_job, spark_args, env_args, date_args, output_args, branch_args
    )
    job_input = job.add_mutually_exclusive_group(required=True)
    job_input.add_argument("--source", help="folder of the raw feeds")
    job_input.add_argument("--root", help="folder that holds the environments")
    job.add_argument("job", choices=JOBS, metavar="JOB", help="see the jobs command")
    job.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        help="where a job splits earlier from later data",
    )
    add_command("jobs", _list_jobs)
    collect = add_command("collect", _collect_files, feed_args)
    collect.add_argument("feed", choices=_COLLECTORS)
    collect.add_argument("--drops", required=True, help="folder of the dropped files")
    load_drop = add_command("load-drop", _load_payment_file, spark_args, lake_args)
    load_drop.add_argument("file", help="path of the CSV file")
    compare = add_command(
        "compare", _compare_gold_tables, spark_args, lake_args, output_args
    )
    compare.add_argument(
        "--baseline", required=True, help="environment to compare with"
    )
    erase = add_command(
        "erase", _erase_personal_data, spark_args, lake_args, branch_args
    )
    erase.add_argument("--cutoff", type=date.fromisoformat, required=True)
    extract = add_command("extract", _extract_table, spark_args, lake_args)
    extract.add_argument("--url", required=True, help="JDBC address")
    extract.add_argument(
        "--properties", type=Path, help="JSON file with the user and password"
    )
    extract.add_argument("--table", required=True)
    extract.add_argument(
        "--split", required=True, help="numeric or time column to cut ranges in"
    )
    extract.add_argument(
        "--ranges", type=int, default=8, help="connections; default: %(default)s"
    )
    return parser
