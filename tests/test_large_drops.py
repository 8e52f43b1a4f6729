"""Tests that CSV parsing is independent of input split boundaries. Malformed input is synthetic."""

from __future__ import annotations

import csv
import io
import re
from random import Random

import pytest

from ledgerlake.cli import main
from ledgerlake.lakehouse import Lakehouse, Table, tables
from ledgerlake.payments.pipeline import load_drop
from ledgerlake.sources.csv_records import _read_numbered_lines, read_csv_records
from ledgerlake.sources.storage import scratch_space
from tests.builders import PAYMENT_HEADER, make_payment_csv_line
from tests.compare import rows
from tests.settings import cut_off, session_settings

FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"\r\n]*+)'
RECORD_PATTERN = re.compile(
    rf"(?:({FIELD_PATTERN},{FIELD_PATTERN},{FIELD_PATTERN})|([^\n]*?))(?:\r?\n|\Z)"
)


def parse_csv_sequentially(file_name, content):
    """Parse in file order as a reference: read a three-field record, or else reject one line."""
    for record_number, match in enumerate(RECORD_PATTERN.finditer(content)):
        start_line = content.count("\n", 0, match.start()) + 1
        if record_number and match[1]:
            (fields,) = csv.reader(io.StringIO(match[1], newline=""))
            yield file_name, record_number, start_line, tuple(
                field or None for field in fields
            ), None, None
        elif match[2]:
            yield file_name, record_number, start_line, None, "bad_shape", match[2]


def random_csv(rng):
    fields = [
        "",
        "x",
        "ñ😀",
        '"\n"',
        '"a\r\n\r\nb,c"',
        '""""',
        '",\n,"',
        '"\n"",x,""\n"',
    ]
    malformed_lines = ['"', 'a,"b', '",x', '",x,"', ',,"', "", "x,y", 'a"b,c,d']
    lines = [
        (
            rng.choice(malformed_lines)
            if rng.random() < 0.3
            else ",".join(rng.choices(fields, k=3))
        )
        for _ in range(60)
    ]
    last_line = rng.choice(["1,2,3", "1,2,3\n"])
    return rng.choice(["\n", "\r\n"]).join(["A,b,C", *lines, last_line])


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("split_bytes", ["61", "1m"])
def test_records_match_sequential_parser_for_any_split_size(
    spark, tmp_path, split_bytes
):
    files = {f"{seed}.csv": random_csv(Random(seed)) for seed in range(8)}
    # Every data line in this file is ambiguous: it could either start or end a multiline record.
    files["chain.csv"] = "a,b,c\n" + ',",\n' * 81
    files["long.csv"] = 'a,b,c\n1,"' + "line\n" * 200 + '",3\n4,5,6'
    files |= {"empty.csv": "", "header.csv": "a,b,c"}
    for file_name, content in files.items():
        (tmp_path / file_name).write_bytes(content.encode())
    split_conf = {"spark.sql.files.maxPartitionBytes": split_bytes}
    with scratch_space(spark) as scratch:
        original_keep = scratch.keep

        def keep_with_small_text_splits(df):
            with session_settings(
                spark, split_conf if "position" in df.columns else {}
            ):
                return original_keep(df)

        scratch.keep = keep_with_small_text_splits
        actual = rows(read_csv_records([str(tmp_path)], ["a", "b", "c"], scratch))
    assert actual == [
        record
        for file in sorted(files.items())
        for record in parse_csv_sequentially(*file)
    ]


def test_interrupted_drop_loads_exactly_once_and_reaches_silver(spark, tmp_path):
    lake = Lakehouse(spark, str(tmp_path), "dropped")
    lines = [
        PAYMENT_HEADER,
        make_payment_csv_line("A", location='"two\nlines"'),
        '"cut',
        make_payment_csv_line("B"),
    ]
    (tmp_path / "other.csv").write_text("wrong,header\n1,2")
    (tmp_path / "day [1].csv").write_text("\r\n".join(lines))
    assert load_drop(lake, str(tmp_path / "other.csv")).count() == 0
    with cut_off(Table, "_append", tables.PAYMENT_DROPS_BRONZE):
        load_drop(lake, str(tmp_path / "day [1].csv"))
    load_drop(lake, str(tmp_path / "day [1].csv"))
    main(
        [
            "load-drop",
            f"{tmp_path}/day [1].csv",
            "--root",
            str(tmp_path),
            "--environment=dropped",
        ]
    )

    bronze_df = lake.read(tables.PAYMENT_DROPS_BRONZE)
    assert rows(bronze_df, "line_number", "start_line", "customer_location") == [
        (1, 2, "two\nlines"),
        (3, 5, None),
    ]
    assert rows(
        lake.read(tables.PAYMENT_DROPS_QUARANTINE), "start_line", "reason", "text"
    ) == [
        (1, "bad_header", "wrong,header"),
        (2, "bad_header", "1,2"),
        (4, "bad_shape", '"cut'),
    ]
    assert rows(lake.read(tables.PAYMENTS_SILVER), "transaction_id") == [("A",), ("B",)]


def test_large_split_is_scanned_in_bounded_chunks(spark, tmp_path):
    (tmp_path / "long.csv").write_text(
        "".join(f'{line_number}"\n' for line_number in range(1, 35_001))
    )
    with scratch_space(spark) as scratch:
        lines_df = _read_numbered_lines([str(tmp_path)], scratch)
        assert (
            max(size for _, size in lines_df.groupBy("split").count().collect())
            <= 1 << 14
        )
        assert (
            lines_df.filter("value = concat(line, chr(34)) AND stretch = line").count()
            == 35_000
        )
