"""Parallel reader for CSV files of any size whose quoted fields may contain line breaks.

Spark splits a file into lines, and this module groups them into records. Only a line with an odd
number of quotes (an "odd line") can open or close a multiline record. Odd lines divide the file
into *segments*, numbered in the ``stretch`` column. Each segment plus the next odd line is a
candidate record. A candidate is accepted if it parses into the expected number of well-formed
fields, unless its first line already closed the previous accepted candidate. Every other line is
treated as a single-line record, so a stray quote invalidates only its own line.

All positions come from prefix scans: each split is scanned independently and then offset by the
totals of the preceding splits. Spark's input splits grow with the file, so they are subdivided into
splits with a fixed number of lines. No group is larger than one such split or one record.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    least,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from ledgerlake.functions.csv_text import count_separators, split_csv_line, unquote
from ledgerlake.functions.text import snake_case
from ledgerlake.operators.conform import with_columns_once
from ledgerlake.operators.joins import lookup_join
from ledgerlake.sources.storage import WorkFolder

_SPLIT_KEY = ["file_name", "split"]
_SEGMENT_KEY = ["file_name", "stretch"]
_LINES_PER_SPLIT = 1 << 14


def read_csv_records(
    paths: list[str], field_names: Sequence[str], scratch: WorkFolder
) -> DataFrame:
    """Read CSV files with the header ``field_names`` into one row per record, skipping blank lines.

    Each row has the ``file_name``, the record ``number`` (from 1 after the header) and the 1-based
    ``start_line``. Valid rows have their fields in ``record``, with empty strings as null; rejected
    rows have a ``reason`` and the raw ``text``. The reason is bad_shape, or bad_header for every
    row of a file whose header does not match after conversion to snake_case. A mismatched header
    may be a data record, so it is also returned, as number 0.
    """
    lines = _read_numbered_lines(paths, scratch)
    is_header = transform(split(_line_text(), ","), snake_case) == lit(
        list(field_names)
    )
    headers = lines.filter(col("starts_file") & (col("line") == 1))
    headers = scratch.keep(headers.select("file_name", is_header.alias("good_header")))
    segments = lookup_join(
        _resolve_segments(lines, len(field_names), scratch), headers, ["file_name"]
    )
    records = _assemble_records(lines, scratch.keep(segments))

    text = col("text")
    fields = col("fields")
    has_valid_header = col("good_header")
    data_records = records.filter(
        (text != "") & ((col("number") > 0) | ~has_valid_header)
    )
    parsed_columns = {
        "fields": when(has_valid_header, split_csv_line(text, len(field_names)))
    }
    record = struct(
        *(unquote(fields[i]).alias(name) for i, name in enumerate(field_names))
    )
    return with_columns_once(data_records, parsed_columns).select(
        "file_name",
        "number",
        "start_line",
        when(fields.isNotNull(), record).alias("record"),
        when(~has_valid_header, "bad_header")
        .when(fields.isNull(), "bad_shape")
        .alias("reason"),
        when(fields.isNull(), text).alias("text"),
    )


def _line_text() -> Column:
    """Return the text of a line that ends a record, stripping the CR of a CRLF."""
    value = col("value")
    return when(value.endswith("\r"), left(value, length(value) - 1)).otherwise(value)


def _read_numbered_lines(paths: list[str], scratch: WorkFolder) -> DataFrame:
    """Read each line's ``value``, ``line`` number and ``stretch`` (running count of odd lines)."""
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    raw_lines = scratch.spark.read.text(paths, lineSep="\n").select(
        "value",
        "_metadata.file_name",
        "_metadata.file_block_start",
        "_metadata.file_block_length",
        monotonically_increasing_id().alias("position"),
    )
    # The lower 33 bits of a position are the row index within the task. Each split is identified
    # by a byte offset inside its block, so that split IDs sort in file order.
    split_index = floor(col("position") % 2**33 / _LINES_PER_SPLIT)
    block_start = col("file_block_start")
    block_length = col("file_block_length")
    lines = raw_lines.select(
        "value",
        "file_name",
        (block_start + least(split_index, block_length - 1)).alias("split"),
        (block_start == 0).alias("starts_file"),
        "position",
        (quote_count % 2 == 1).alias("is_odd"),
    )
    increments = {"line": lit(1), "stretch": col("is_odd").cast("int")}
    return _scan(lines, "position", increments, scratch)


def _assign_record_candidates(lines: DataFrame) -> DataFrame:
    """Assign lines to candidates, duplicating each odd line so it ``closes`` the previous one."""
    closes_flags = when(col("is_odd"), lit([False, True])).otherwise(lit([False]))
    exploded = lines.withColumn("closes", explode(closes_flags))
    return exploded.withColumn("stretch", col("stretch") - col("closes").cast("int"))


def _resolve_segments(lines: DataFrame, width: int, scratch: WorkFolder) -> DataFrame:
    """Flag each segment that is accepted as a record (``taken``) or ``follows`` an accepted one.

    ``joined`` is the number of continuation lines merged into earlier records of the file.
    """
    value = col("value")
    quote = lit('"')
    closes = col("closes")
    # Add the quotes that adjacent lines would supply, so each line parses as complete fields.
    balanced_line = (
        when(closes, concat(quote, _line_text()))
        .when(col("is_odd"), concat(value, quote))
        .otherwise(concat(quote, value, quote))
    )
    separator_count = when(
        value.contains('"'), coalesce(count_separators(balanced_line), lit(width))
    )
    segment_id = col("stretch")
    candidates = (
        _assign_record_candidates(lines)
        .groupBy(_SEGMENT_KEY)
        .agg(
            F.min("split").alias("split"),
            count_if(~closes).alias("lines"),
            (
                (segment_id > 0) & F.max(closes) & (F.sum(separator_count) == width - 1)
            ).alias("is_record"),
        )
    )
    # Adjacent candidates share a line, so accept every other one in a run of valid candidates.
    last_failed = {"failed": when(col("is_record"), 0).otherwise(segment_id)}
    runs = _scan(candidates, "stretch", last_failed, scratch, F.max, greatest)
    flagged = runs.withColumn("taken", (segment_id - col("failed")) % 2 == 1)
    continuation_count = col("lines") * col("taken").cast("int")
    segments = _scan(flagged, "stretch", {"joined": continuation_count}, scratch)
    successors = segments.filter("taken").select("file_name", segment_id + 1, lit(True))
    return segments.join(
        successors.toDF(*_SEGMENT_KEY, "follows"), _SEGMENT_KEY, "left"
    ).select(
        *_SEGMENT_KEY,
        "taken",
        col("follows").isNotNull().alias("follows"),
        (col("joined") - continuation_count).alias("joined"),
    )


def _assemble_records(lines: DataFrame, segments: DataFrame) -> DataFrame:
    """Return each record's ``text``, ``start_line`` and ``number``. The header is number 0."""
    is_accepted = col("taken")
    common_columns = ["file_name", "good_header", "joined"]
    single_line_records = (
        lookup_join(
            lines, segments.filter(~is_accepted), _SEGMENT_KEY, spread_by=["line"]
        )
        .filter(~(col("is_odd") & col("follows")))
        .select(
            *common_columns, col("line").alias("start_line"), _line_text().alias("text")
        )
    )
    part = when(col("closes"), _line_text()).otherwise(col("value")).alias("part")
    sorted_parts = sort_array(collect_list(struct("line", part)))["part"]
    multiline_records = (
        lookup_join(
            _assign_record_candidates(lines),
            segments.filter(is_accepted),
            _SEGMENT_KEY,
            spread_by=["line"],
        )
        .groupBy(*common_columns, "stretch")
        .agg(
            F.min("line").alias("start_line"),
            array_join(sorted_parts, "\n").alias("text"),
        )
        .drop("stretch")
    )
    record_number = col("start_line") - 1 - col("joined")
    return single_line_records.unionByName(multiline_records).withColumn(
        "number", record_number
    )


def _scan(
    df: DataFrame,
    order: str,
    values: Mapping[str, Column],
    scratch: WorkFolder,
    aggregate: Callable[[Column | str], Column] = F.sum,
    combine: Callable[[Column, Column], Column] = add,
) -> DataFrame:
    """Add a per-file running sum or maximum of each of ``values``, which must be non-negative."""
    start = Window.unboundedPreceding
    split_window = (
        Window.partitionBy(_SPLIT_KEY)
        .orderBy(order)
        .rowsBetween(start, Window.currentRow)
    )
    running_columns = {
        name: aggregate(value).over(split_window) for name, value in values.items()
    }
    scanned = scratch.keep(df.withColumns(running_columns))
    preceding_window = (
        Window.partitionBy("file_name").orderBy("split").rowsBetween(start, -1)
    )
    offset_columns = [
        zeroifnull(aggregate(name).over(preceding_window)).alias(name)
        for name in values
    ]
    split_totals = scanned.groupBy(_SPLIT_KEY).agg(
        *(F.max(name).alias(name) for name in values)
    )
    offsets = scratch.keep(
        split_totals.select(*_SPLIT_KEY, struct(*offset_columns).alias("carried"))
    )
    combined_columns = {
        name: combine(col(name), col("carried")[name]) for name in values
    }
    return (
        scanned.join(offsets, _SPLIT_KEY).withColumns(combined_columns).drop("carried")
    )
