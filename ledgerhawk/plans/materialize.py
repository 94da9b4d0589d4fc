"""Helpers for materializing columns and DataFrames to avoid recomputation."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import array, broadcast, explode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerhawk.errors import TooLargeError
from ledgerhawk.functions.shaping import alias_columns
from ledgerhawk.plans.scratch import new_scratch_folder
from ledgerhawk.plans.sessions import clone_session, bind_to_session

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 << 20


def evaluate_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, preventing predicate pushdown from re-evaluating it.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference. It does not push the filter below a generator.
    """
    return rows.withColumn(name, explode(array(value)))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def stage(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch space as Parquet and read it back.

    This truncates the lineage, survives executor loss and allows column pruning on
    later reads.
    """
    spark = rows.sparkSession
    path = str(new_scratch_folder(spark))
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stage_with_totals(
    rows: DataFrame,
    totals: Mapping[str, Column],
    keep: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    kept_totals: Mapping[str, Column] | None = None,
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage a DataFrame and collect aggregate metrics in the same pass.

    ``keep`` selects the rows and columns to stage. ``totals`` are observed before it is applied
    and ``kept_totals`` after. Both sets of metrics are returned in one dict, keyed by name.
    """
    spark = rows.sparkSession
    input_obs = Observation()
    output_obs = Observation()
    # In Spark 4.1, newly fitted MLlib models cannot score in a session that used an observation.
    output_df = keep(
        bind_to_session(rows, clone_session(spark)).observe(
            input_obs, *alias_columns(totals)
        )
    )
    if kept_totals:
        output_df = output_df.observe(output_obs, *alias_columns(kept_totals))
    staged_df = bind_to_session(stage(output_df), spark)
    return staged_df, input_obs.get | (output_obs.get if kept_totals else {})


def pin(summary: DataFrame) -> DataFrame:
    """Eagerly materialize a summary so that it is cheap to join.

    A small summary gets a broadcast hint. A larger one is staged instead, because joining a
    plain table lets adaptive query execution (AQE) split skewed keys on the other side.
    """
    head = summary.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if head.num_rows > MAX_BROADCAST_ROWS or head.nbytes > MAX_BROADCAST_BYTES:
        return stage(summary)
    return broadcast(summary.sparkSession.createDataFrame(head, summary.schema))


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small table, such as settings; raise ``TooLargeError`` above ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise TooLargeError(f"there are more than {limit} {description}")
    return collected


def create_local_dataframe(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
