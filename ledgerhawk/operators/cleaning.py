"""Deduplicate rows, forward-fill nulls, and profile duplicate and missing value counts."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from ledgerhawk.functions.numbers import total
from ledgerhawk.functions.shaping import explode_records
from ledgerhawk.operators.running import (
    RunningAggregate,
    RangePartitioner,
    with_running,
)
from ledgerhawk.schema import PAYMENT_FIELDS


def deduplicate(df: DataFrame, fields: Iterable[str] = PAYMENT_FIELDS) -> DataFrame:
    """Deduplicate on ``fields``, keeping the first row and treating nulls as equal.

    Returns ``fields``, the minimum ``row_id`` and the group size as ``copies``. Duplicates are
    partially aggregated before the shuffle, so heavily duplicated rows do not cause skew.
    """
    return df.groupBy(*fields).agg(
        F.min("row_id").alias("row_id"), count("*").alias("copies")
    )


def forward_fill(
    df: DataFrame,
    columns: Sequence[str],
    order_by: str = "row_id",
    slicer: RangePartitioner | None = None,
) -> DataFrame:
    """Fill nulls with the previous non-null value in each column. Leading nulls are unchanged."""
    return with_running(
        df,
        [],
        order_by,
        {name: RunningAggregate.last(name) for name in columns},
        slicer,
    )


def profile_aggregates(fields: Iterable[str] = PAYMENT_FIELDS) -> dict[str, Column]:
    """Return the aggregate expressions used by ``profile_columns``, keyed by name."""
    copies = col("copies")
    missing = {
        f"missing_{name}": total(when(col(name).isNull(), copies)) for name in fields
    }
    return {"total_rows": total(copies), "duplicate_rows": total(copies - 1), **missing}


def profile_columns(
    distinct: DataFrame,
    fields: Iterable[str] = PAYMENT_FIELDS,
    totals: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return each field's data type and null count, with the total and duplicate row counts.

    Takes the output of ``deduplicate`` and profiles the rows as they were before deduplication.
    Pass precomputed ``profile_aggregates`` results as ``totals`` to avoid rescanning the data.
    """
    dtypes, fields = dict(distinct.dtypes), list(fields)
    stats = totals or profile_aggregates(fields)
    per_field = explode_records(
        {
            "column_name": name,
            "column_no": position,
            "data_type": dtypes[name],
            "missing_values": stats[f"missing_{name}"],
            "total_rows": stats["total_rows"],
            "duplicate_rows": stats["duplicate_rows"],
        }
        for position, name in enumerate(fields, start=1)
    )
    if totals:
        return distinct.sparkSession.range(1, numPartitions=1).select(per_field)
    return distinct.agg(per_field)


def profile_report(
    distinct: DataFrame, totals: Mapping[str, int] | None = None
) -> dict[str, Any]:
    """Collect the ``profile_columns`` statistics into a dictionary for a job report."""
    columns = profile_columns(distinct, totals=totals).collect()
    return {
        "input_rows": columns[0].total_rows,
        "duplicate_rows": columns[0].duplicate_rows,
        "column_types": {column.column_name: column.data_type for column in columns},
        "missing_values": {
            column.column_name: column.missing_values for column in columns
        },
    }
