"""Data quality controls on the stored tables, maintained incrementally to avoid full scans.

* Row-level rules are updated by the weighted count of changed rows that violate them.
* Key rules maintain a count per value. Violations are observed while those counts are written.
* Quotes are append-only, so their row-level rules accumulate counts across micro-batches.
* Revised gold tables record their totals on write; date-partitioned ones are counted per partition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    greatest,
    isnull,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from ledgerlake.book import StoredTableProvider
from ledgerlake.concurrency import run_concurrently
from ledgerlake.lakehouse import Lakehouse, TableSpec, tables
from ledgerlake.lakehouse.changes import WEIGHT, with_weight
from ledgerlake.lakehouse.upkeep import StepContext, upkeep
from ledgerlake.operators.quality import (
    Rule,
    may_violate_key,
    build_quality_report,
    evaluate_row_rules,
)
from ledgerlake.sources.storage import JsonStateStore
from ledgerlake.streaming.runner import drain_stream

CONTROL_SCHEMA = "control string, checked_rows long, violations long, total_usd double"


class ControlResult(NamedTuple):
    """A control's checked row count, violation count and, for table controls, USD total."""

    control: str
    checked_rows: int
    violations: int
    total_usd: float | None = None


def table_control(lake: Lakehouse, spec: TableSpec) -> ControlResult:
    """Return a gold table's row count, count of rows with a null or duplicate key, and USD total.

    For a date-partitioned table, only partitions written since the last call are re-aggregated.
    Keys are checked within each partition, as the silver table keeps them unique across days.
    """
    table = lake.table(spec)
    if spec.revised:
        stats = table.revision()
        return ControlResult(
            spec.name,
            stats.rows,
            stats.keyless_rows,
            stats.total if stats.values else None,
        )
    if spec.dated_by:
        state_store = JsonStateStore(lake.checkpoint(f"{spec.name}_counts"))
        state = state_store.read() or {"versions": {}, "counts": {}}
        versions = {
            day.isoformat(): version for day, version in table.versions().items()
        }
        stale_days = {day for day, _ in versions.items() ^ state["versions"].items()}
        df = table.read_partitions([date.fromisoformat(day) for day in stale_days])
        counts = {
            day: day_counts
            for day, day_counts in state["counts"].items()
            if day not in stale_days
        }
        counts |= _compute_key_counts(df, spec, spec.partition(df))
        state_store.save({"versions": versions, "counts": counts})
    else:
        counts = _compute_key_counts(table.read(), spec, lit("all"))
    row_counts, violations, usd_totals = zip(
        (0, 0, None), *(counts[partition] for partition in sorted(counts))
    )
    usd_totals = [amount for amount in usd_totals if amount is not None]
    return ControlResult(
        spec.name,
        sum(row_counts),
        sum(violations),
        sum(usd_totals) if usd_totals else None,
    )


def _compute_key_counts(
    df: DataFrame, spec: TableSpec, partition: Column
) -> dict[str, list]:
    """Collect the row count, key violations and USD total per partition (at most one per day)."""
    usd_col = next((name for name in df.columns if name.endswith("_usd")), lit(None))
    partition = partition.cast("string").alias("part")
    if may_violate_key(df, spec.key):
        per_key = df.groupBy(partition, *spec.key).agg(
            count("*").alias("rows"), F.sum(usd_col).alias("usd")
        )
        is_violation = greatest(col("rows") > 1, *(isnull(name) for name in spec.key))
        violation_count = zeroifnull(F.sum(when(is_violation, col("rows"))))
        per_partition = per_key.groupBy("part").agg(
            F.sum("rows"), violation_count, F.sum("usd")
        )
    else:
        per_partition = df.groupBy(partition).agg(count("*"), lit(0), F.sum(usd_col))
    return {name: counts for name, *counts in per_partition.collect()}


def rule_controls(
    book: StoredTableProvider, rules: Sequence[Rule]
) -> list[ControlResult]:
    """Refresh the stored data quality report and return its results.

    Rules on loans and payments, and row-level rules on quotes, read only changed rows. Rules on
    the currency lookup and cross-row rules on quotes scan their tables in full.
    """
    incremental_rules = [rule for rule in rules if rule.table in book.specs]
    quote_rules = [
        rule for rule in rules if rule.table == "quotes" and not rule.compares_rows
    ]
    full_scan_rules = [
        rule for rule in rules if rule not in incremental_rules + quote_rules
    ]
    controls = _evaluate_rules_incrementally(book, incremental_rules)
    if quote_rules:
        controls += run_quote_controls(book.lake, quote_rules)
    if full_scan_rules:
        inputs = {
            name: getattr(book, name) for name in (*book.specs, "quotes", "currencies")
        }
        controls += [
            ControlResult(*row[:3])
            for row in build_quality_report(inputs, full_scan_rules).collect()
        ]
    report = book.lake.spark.createDataFrame(controls, CONTROL_SCHEMA).select(
        col("control").alias("rule_name"),
        "checked_rows",
        "violations",
        (col("violations") == 0).alias("passed"),
    )
    book.lake.store(tables.DATA_QUALITY_REPORT, report)
    return controls


def run_quote_controls(lake: Lakehouse, rules: Sequence[Rule]) -> list[ControlResult]:
    """Evaluate row-level rules on new quotes and return the cumulative counts.

    A different rule set gets its own checkpoint and starts from the first quote. Counts are saved
    with their batch ID, so replaying a batch is idempotent.
    """
    checkpoint = lake.checkpoint(f"quote_rules_{_short_digest(repr(list(rules)))}")
    state_store = JsonStateStore(checkpoint / "counts")

    def load_state() -> dict:
        return state_store.read() or {
            "batch": -1,
            "counts": {rule.name: (0, 0) for rule in rules},
        }

    def process_batch(quotes: DataFrame, batch_id: int) -> None:
        state = load_state()
        if batch_id > state["batch"]:
            _accumulate_outcomes(
                state["counts"], evaluate_row_rules(quotes, rules, lit(1))
            )
            state_store.save(state | {"batch": batch_id})

    new_quotes = lake.table(tables.FX_SILVER).read_stream()
    drain_stream(new_quotes.writeStream.foreachBatch(process_batch), checkpoint)
    return [
        ControlResult(name, *counts) for name, counts in load_state()["counts"].items()
    ]


def _accumulate_outcomes(counts: dict[str, Sequence[int]], outcomes: DataFrame) -> None:
    """Add the checked rows and violations in ``outcomes`` (one row per rule) to ``counts``."""
    for name, *deltas in outcomes.collect():
        counts[name] = [sum(pair) for pair in zip(counts.get(name, (0, 0)), deltas)]


def _short_digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:12]


def _evaluate_rules_incrementally(
    book: StoredTableProvider, rules: Sequence[Rule]
) -> list[ControlResult]:
    key_rules = [rule for rule in rules if rule.compares_rows]
    row_rules = [rule for rule in rules if not rule.compares_rows]
    # Reference tables without a change log are counted once; changed values force a full rebuild.
    static_refs = {
        rule.name: getattr(book, rule.argument[0]).select(rule.argument[1]).distinct()
        for rule in key_rules
        if rule.test == "references" and rule.argument[0] not in book.specs
    }
    digests = [df.agg(bit_xor(xxhash64("*"))).first()[0] for df in static_refs.values()]
    fingerprint = repr([rules, digests])

    count_specs = [_get_counts_table_spec(rule) for rule in key_rules]
    with upkeep(
        book.lake,
        "rules",
        book.specs,
        count_specs,
        lambda state: state["terms"] == fingerprint,
    ) as step:
        counts = dict(step.earlier["counts"]) if step.earlier else {}
        for source, changes in step.changes.items():
            if source_rules := [rule for rule in rules if rule.table == source]:
                _accumulate_outcomes(
                    counts, evaluate_row_rules(changes, source_rules, col(WEIGHT))
                )
        step.notes.update(terms=fingerprint, counts=counts)
        tasks = [
            partial(_update_value_counts, step, rule, static_refs.get(rule.name))
            for rule in key_rules
        ]
        run_concurrently(book.lake.spark, tasks)
    return [ControlResult(rule.name, *counts[rule.name]) for rule in row_rules] + [
        ControlResult(
            rule.name, counts[rule.name][0], book.lake.table(spec).revision().total
        )
        for rule, spec in zip(key_rules, count_specs)
    ]


def _get_counts_table_spec(rule: Rule) -> TableSpec:
    name = f"rule_tally_{_short_digest(rule.name)}"
    return TableSpec("state", name, ("value",), revised=True, totalled="violations")


def _update_value_counts(
    step: StepContext, rule: Rule, fixed: DataFrame | None
) -> None:
    """Update the per-value row counts for the checked table and any referenced table."""

    def to_count_deltas(changes: DataFrame, column: str, count_name: str) -> DataFrame:
        weighted_values = changes.select(
            col(column).cast("string"), col(WEIGHT).cast("long")
        )
        return weighted_values.toDF("value", count_name).dropna()

    deltas = to_count_deltas(step.changes[rule.table], rule.column, "rows")
    is_violation = col("rows") > 1
    if rule.test == "references":
        ref_table, ref_column = rule.argument
        if fixed is None:
            ref_changes = step.changes[ref_table]
        else:
            ref_changes = with_weight(fixed if step.is_fresh else fixed.limit(0))
        deltas = deltas.unionByName(
            to_count_deltas(ref_changes, ref_column, "known"), allowMissingColumns=True
        )
        is_violation = col("known") == 0
    step.add(
        _get_counts_table_spec(rule),
        deltas,
        {"violations": when(is_violation, col("rows"))},
    )
