"""Tests for CSV ingestion. The malformed lines are synthetic."""

import csv
import gzip
import math
import re

import pytest

from ledgerhawk.errors import MissingInputError
from ledgerhawk.jobs.ingestion import ingest_csv_files, ingest_csv_folder
from ledgerhawk.jobs.profiling import fraud_by_type
from ledgerhawk.schema import PAYMENT_FIELDS
from tests.support import (
    append_table_file,
    assert_same_rows,
    collect_sorted_rows,
    read_table_rows,
)

HEADER = ",".join(PAYMENT_FIELDS)
NUMBER_PATTERNS = {
    "int": r"[+-]?\d+",
    "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
}


def line(step="1", amount="9.5", sender="C1") -> str:
    return f"{step},PAYMENT,{amount},{sender},10,0.5,M1,0,0,0,0"


def reference_parse_line(header: str, text: str) -> dict:
    """Parse one line with Python's ``csv`` module and return its status and fields."""
    columns, values = csv.reader([header, text], strict=True)
    if any(columns.count(name) != 1 for name in PAYMENT_FIELDS):
        return {"status": "bad_header"}
    if len(values) != len(columns):
        return {"status": "bad_shape"}
    fields = {name: values[columns.index(name)] or None for name in PAYMENT_FIELDS}
    for name, data_type in PAYMENT_FIELDS.items():
        if data_type in NUMBER_PATTERNS and (value := fields[name]):
            if not re.fullmatch(NUMBER_PATTERNS[data_type], value) or math.isinf(
                float(value)
            ):
                return {"status": "bad_number"}
            fields[name] = int(value) if data_type == "int" else float(value)
    return {"status": "ok", **fields}


def test_parsed_sample_lines_match_reference_parser(spark, medium_tables):
    lines = read_table_rows(medium_tables, "txn_csv_lines")
    headers = {row["file_id"]: row["line_text"] for row in lines if row["line_no"] == 1}
    expected = [
        dict(file_id=row["file_id"], line_no=row["line_no"], status=None)
        | dict.fromkeys(PAYMENT_FIELDS)
        | reference_parse_line(headers[row["file_id"]], row["line_text"])
        for row in lines
        if row["line_no"] > 1 and row["line_text"]
    ]
    assert_same_rows(
        collect_sorted_rows(ingest_csv_files(spark, medium_tables)), expected
    )


def test_assigns_first_matching_status_to_each_line(spark, tmp_path, out):
    status_by_line = {
        line(): "ok",
        line(step="", amount='""', sender='" a,""b"""'): "ok",
        line(sender='"open'): "bad_shape",
        line(step="x") + ",": "bad_shape",
        line(step="2147483648"): "bad_number",
        line(amount=" 9.5"): "bad_number",
        line(amount="NaN"): "bad_number",
        HEADER: "bad_number",
    }
    lines_by_file = {
        1: [HEADER, *status_by_line, "", None],
        2: [HEADER + ",step", line() + ",1"],
        3: [None, line()],
    }
    lines = [
        dict(file_id=file_id, line_no=line_no, line_text=text)
        for file_id, texts in lines_by_file.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    headerless_line = dict(file_id=4, line_no=2, line_text=line())
    data_dir = append_table_file(tmp_path, "txn_csv_lines", [*lines, headerless_line])

    for _ in range(2):
        ingested_rows = collect_sorted_rows(
            ingest_csv_files(spark, data_dir, str(out)), "file_id", "line_no"
        )
        assert [row["status"] for row in ingested_rows] == [
            *status_by_line.values(),
            *["bad_header"] * 3,
        ]
    assert [ingested_rows[1][name] for name in ("step", "amount", "nameOrig")] == [
        None,
        None,
        ' a,"b"',
    ]
    assert spark.read.parquet(str(out / "ledger")).count() == 2
    quarantined_rows = collect_sorted_rows(
        spark.read.parquet(str(out / "quarantine")), "file_id", "line_no"
    )
    assert len(quarantined_rows) == 9
    assert quarantined_rows[0]["reason"] == "bad_shape"
    assert quarantined_rows[0]["line_text"] == line(sender='"open')


def test_preserves_line_order_across_partitions_and_file_ids_across_runs(
    spark, tmp_path, out, setting
):
    setting("spark.sql.files.maxPartitionBytes", "2000")
    input_dir = tmp_path / "exports"
    input_dir.mkdir()
    (input_dir / "b.csv").write_text(
        "\r\n".join([HEADER, *(line(step=n) for n in range(2, 500))])
    )
    (input_dir / "notes.txt").write_text("not an export")
    ingest_csv_folder(spark, str(input_dir), str(out))

    (input_dir / "a.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n\n{line(step=3)}\n".encode())
    )
    ingest_csv_folder(spark, str(input_dir), str(out))

    transactions_df = spark.read.parquet(str(out / "txn_history.parquet")).orderBy(
        "row_id"
    )
    ingested_rows = transactions_df.select("file_id", "line_no", "step").collect()
    assert ingested_rows == [(1, n, n) for n in range(2, 500)] + [(2, 3, 3)]
    assert fraud_by_type(spark, str(out)).first().total_rows == len(ingested_rows)


def test_missing_input_directory_raises(spark, tmp_path):
    with pytest.raises(MissingInputError):
        ingest_csv_folder(spark, str(tmp_path / "absent"))
