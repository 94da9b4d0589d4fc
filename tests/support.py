"""Test helpers for building small input tables and comparing results."""

import csv
import json
import math
import os
import shutil
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerhawk.schema import to_ddl
from ledgerhawk.sources.tables import TABLE_SCHEMAS

BASE_TIME = datetime(2025, 3, 6, 12, tzinfo=UTC)


def at(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def payment(row_id: int | None = None, **changes) -> dict:
    """Build a valid, non-fraudulent synthetic payment, with ``changes`` overriding its fields."""
    defaults = {
        "step": 1,
        "type": "PAYMENT",
        "amount": 100.0,
        "nameOrig": "C1",
        "oldbalanceOrg": 1000.0,
        "newbalanceOrig": 900.0,
        "nameDest": "M1",
        "oldbalanceDest": 0.0,
        "newbalanceDest": 0.0,
        "isFraud": 0,
        "isFlaggedFraud": 0,
    }
    return ({} if row_id is None else {"row_id": row_id}) | defaults | changes


def theft(row_id: int | None = None, **changes) -> dict:
    """Build a synthetic fraudulent transfer extreme enough for every model to flag."""
    fraud_fields = dict(
        type="TRANSFER", amount=9e6, oldbalanceOrg=1.8e7, newbalanceOrig=9e6, isFraud=1
    )
    receiver_fields = dict(nameDest="C2", oldbalanceDest=3e7, newbalanceDest=3.9e7)
    return payment(row_id, **(fraud_fields | receiver_fields | changes))


def make_message(
    offset: int, payload: dict | str | None, second: float = 0, partition: int = 0
) -> dict:
    """Build a message with a broker timestamp ``second`` seconds after ``BASE_TIME``."""
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    return dict(
        partition_id=partition, msg_offset=offset, broker_time=at(second), payload=text
    )


def append_table_file(data_dir: Path, table: str, rows: list[dict]) -> str:
    """Append rows to a table as its newest Parquet part file and return the data directory."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    staging_path = table_dir / "_draft"
    schema = to_arrow_schema(StructType.fromDDL(to_ddl(TABLE_SCHEMAS[table])))
    pq.write_table(pa.Table.from_pylist(rows, schema), staging_path)
    os.utime(staging_path, (at(part_number).timestamp(),) * 2)
    staging_path.rename(table_dir / f"part-{part_number}.parquet")
    return str(data_dir)


def copy_models(source_dir: str, data_dir: Path) -> None:
    for table in ("stored_models", "stored_trees"):
        shutil.copyfile(f"{source_dir}/{table}.parquet", data_dir / f"{table}.parquet")


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_sorted_rows(df: DataFrame, *sort_columns: str) -> list[dict]:
    rows = df.toArrow().to_pylist()
    return sorted(rows, key=lambda row: [row[name] for name in sort_columns])


def collect_by_key(
    df: DataFrame, key_column: str, value_column: str | None = None
) -> dict:
    """Collect rows, or only ``value_column``, into a dict keyed by a column that must be unique."""
    rows = collect_sorted_rows(df)
    by_key = {
        row[key_column]: row[value_column] if value_column else row for row in rows
    }
    assert len(by_key) == len(rows)
    return by_key


def read_csv_rows(folder: Path) -> list[dict]:
    files = sorted(folder.glob("*.csv"))
    assert files, f"no CSV files in {folder}"
    return [
        row
        for file in files
        for row in csv.DictReader(file.read_text().splitlines(True))
    ]


def read_json(path: Path):
    return json.loads(path.read_text())


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = f"{table}/*.parquet" if table.is_dir() else table
            connection.execute(f"CREATE VIEW {table.stem} AS FROM '{files}'")
        return pa.table(connection.sql(query))


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> int:
    """Assert that ``df`` matches the DuckDB result of ``query`` and return the row count."""
    expected = run_sql(data_dir, query)
    assert df.columns == expected.column_names
    assert_same_rows(collect_sorted_rows(df), expected.to_pylist())
    return expected.num_rows


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, with a rounding tolerance for floats only."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert actual_row.keys() == expected_row.keys()
        mismatched_columns = [
            name
            for name in expected_row
            if not _values_match(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n{actual_row}\n{expected_row}"


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected


def _row_sort_key(row: dict) -> list:
    def normalize_value(value) -> str:
        if isinstance(value, datetime):
            return value.astimezone(UTC).isoformat()
        return f"{value + 0.0:.9g}" if isinstance(value, float) else repr(value)

    return [normalize_value(value) for value in row.values()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of a DataFrame that has not been executed."""
    return df._jdf.queryExecution().executedPlan().toString()


def compute_pairwise_auc(rows: list[dict]) -> float:
    fraud_scores, normal_scores = (
        np.array([row["anomaly_score"] for row in rows if row["isFraud"] == label])
        for label in (1, 0)
    )
    return (fraud_scores[:, np.newaxis] < normal_scores).mean()


def f1_score(rows: list[dict]) -> float:
    true_positives = sum(row["isFraud"] == 1 and row["prediction"] == 1 for row in rows)
    return (
        2
        * true_positives
        / sum((row["isFraud"] == 1) + row["prediction"] for row in rows)
    )
