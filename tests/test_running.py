"""Test range-partitioned running aggregates against a sequential reference."""

from itertools import accumulate

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, when

from ledgerhawk.operators import running
from ledgerhawk.operators.cleaning import forward_fill
from ledgerhawk.operators.running import (
    RunningAggregate,
    RangePartitioner,
    with_running,
)
from ledgerhawk.plans.materialize import create_local_dataframe
from tests.support import collect_sorted_rows

ENTRIES = st.tuples(st.sampled_from("aab"), st.none() | st.integers(-99, 99))


def compute_running_aggregate(values: list, aggregate) -> list:
    prefixes = (
        [x for x in values[: end + 1] if x is not None] for end in range(len(values))
    )
    return [aggregate(prefix) if prefix else None for prefix in prefixes]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(ENTRIES, min_size=30, max_size=80), st.sets(st.integers(-5, 90)))
def test_running_aggregates_match_reference_for_any_boundaries(
    spark, entries, boundaries
):
    records = [
        dict(key=key, place=index, x=x) for index, (key, x) in enumerate(entries)
    ]
    df = create_local_dataframe(spark, records[::-1], "key string, place int, x int")
    aggregates = {
        "sum": RunningAggregate.sum("x"),
        "min": RunningAggregate.min("x"),
        "last": RunningAggregate.last("x"),
    }
    partitioner = RangePartitioner(tuple(sorted(map(float, boundaries))))
    actual = collect_sorted_rows(
        with_running(df, ["key"], "place", aggregates, partitioner), "place"
    )

    assert len(actual) == len(records)
    for key in "ab":
        group_rows = [row for row in actual if row["key"] == key]
        values = [row["x"] for row in group_rows]
        assert [row["sum"] for row in group_rows] == list(
            accumulate(x or 0 for x in values)
        )
        assert [row["min"] for row in group_rows] == compute_running_aggregate(
            values, min
        )
        assert [row["last"] for row in group_rows] == compute_running_aggregate(
            values, lambda prefix: prefix[-1]
        )


def test_forward_fill_spans_partitions_and_preserves_leading_nulls(spark):
    sparse_col = when(col("id").isin(10, 4_990), col("id"))
    df = (
        spark.range(5_000)
        .select(col("id").alias("row_id"), sparse_col.alias("x"))
        .repartition(5)
    )
    filled = [
        row["x"] for row in collect_sorted_rows(forward_fill(df, ["x"]), "row_id")
    ]
    assert filled == [None] * 10 + [10] * 4_980 + [4_990] * 10


def test_range_partition_size_is_bounded_for_skewed_data(spark, monkeypatch):
    monkeypatch.setattr(running, "ROWS_PER_SLICE", 1_000)
    df = spark.range(100_000).select(exp(col("id") / 2_000).alias("x"))
    sizes_df = (
        RangePartitioner.fit(df, "x").assign(df, "x", "slice").groupBy("slice").count()
    )
    assert sizes_df.agg(F.max("count")).first()[0] < 2_000
