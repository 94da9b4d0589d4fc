"""Tests for query plan properties that determine how jobs scale on a large cluster."""

import re

from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit

from ledgerhawk.functions.payments import is_predicted_fraud, is_valid
from ledgerhawk.jobs import (
    error_analysis,
    evaluation,
    monitoring,
    preparation,
    profiling,
    scoring,
)
from ledgerhawk.jobs.investigation import trace_forwarded_funds
from ledgerhawk.operators.cleaning import forward_fill
from ledgerhawk.operators.messages import decode
from ledgerhawk.plans import materialize, parallelism
from ledgerhawk.plans.materialize import pin
from ledgerhawk.sources.output import JobOutput
from ledgerhawk.sources.tables import read_ledger, read_table
from tests.support import append_table_file, get_physical_plan, theft

SHUFFLE_PATTERN = re.compile(r"\bExchange\b")


def capture_write_plans(monkeypatch) -> list[str]:
    """Return a list that collects the physical plan of every subsequent Parquet write."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return plans


def test_well_partitioned_table_is_scored_once_without_shuffle(
    spark, medium_tables, out, monkeypatch
):
    monkeypatch.setattr(parallelism, "_LEAST_BYTES_PER_TASK", 1)
    n_partitions = spark.sparkContext.defaultParallelism
    ledger_df = read_table(spark, medium_tables, "txn_history").repartition(
        n_partitions
    )
    ledger_df.write.parquet(str(out / "txn_history.parquet"))
    scored_df = scoring.score_history(spark, str(out), model_dir=medium_tables)
    plan = get_physical_plan(scored_df.filter(is_predicted_fraud()))
    assert not SHUFFLE_PATTERN.search(plan)
    assert plan.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in plan


def test_filters_on_decoded_fields_do_not_reparse_json(spark, small_tables):
    decoded_df = decode(read_table(spark, small_tables, "txn_messages"))
    filtered_df = decoded_df.filter(is_valid() & col("is_object"))
    parsing_nodes = [
        node
        for node in get_physical_plan(filtered_df).splitlines()
        if "from_json" in node
    ]
    assert len(parsing_nodes) == 1
    assert parsing_nodes[0].count("from_json") == get_physical_plan(decoded_df).count(
        "from_json"
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_tables, setting):
    setting("spark.sql.maxMetadataStringLength", "5000")
    plan = get_physical_plan(profiling.risk_summary_by_type(spark, small_tables))
    assert "In(type," in plan and "GreaterThanOrEqual(amount,0.0)" in plan
    assert "nameOrig" not in plan
    assert "ReadSchema: struct<row_id:bigint,isFraud:int>" in get_physical_plan(
        evaluation.confusion_matrix(spark, small_tables)
    )


def test_windows_are_partitioned_by_slice(spark, small_tables):
    filled_df = forward_fill(read_ledger(spark, small_tables), ["amount"])
    for result_df in (filled_df, monitoring.batch_progress(spark, small_tables)):
        windows = re.findall(
            r"windowspecdefinition\((.*?)specifiedwindowframe",
            get_physical_plan(result_df),
        )
        assert windows and all("_slice" in window for window in windows)


def test_forward_fill_avoids_sort_aggregate(spark, small_tables, monkeypatch):
    plans = capture_write_plans(monkeypatch)
    preparation.prepare_supervised_data(spark, small_tables)
    (fill_plan,) = (plan for plan in plans if "_slice" in plan)
    assert "SortAggregate" not in fill_plan


def test_top_suspicious_skips_full_table_join_with_enough_candidates(
    spark, medium_tables
):
    assert "FileScan" not in get_physical_plan(
        error_analysis.top_suspicious(spark, medium_tables)
    )


def test_incremental_append_pushes_down_key_range_filter(
    spark, out, setting, monkeypatch
):
    setting("spark.sql.maxMetadataStringLength", "5000")
    output = JobOutput(spark, str(out))
    plans = capture_write_plans(monkeypatch)
    output.append_new("log", spark.range(100), ["id"])
    assert output.append_new("log", spark.range(90, 120), ["id"]).count() == 120
    assert "GreaterThanOrEqual(id,90), LessThanOrEqual(id,119)" in plans[-1]


def test_fund_tracing_pushes_down_step_filter_on_later_hops(
    spark, tmp_path, setting, monkeypatch
):
    setting("spark.sql.maxMetadataStringLength", "5000")
    transfer_chain = [
        theft(
            n, step=40 + n, nameOrig=f"C{n}", nameDest=f"C{n + 1}", isFraud=int(n == 0)
        )
        for n in range(3)
    ]
    plans = capture_write_plans(monkeypatch)
    assert (
        trace_forwarded_funds(
            spark, append_table_file(tmp_path, "txn_history", transfer_chain)
        ).count()
        == 3
    )
    assert "In(step, [42,43])" in plans[-1]


def test_summary_is_broadcast_only_within_size_limits(spark, setting, monkeypatch):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(materialize, "MAX_BROADCAST_ROWS", 10)
    monkeypatch.setattr(materialize, "MAX_BROADCAST_BYTES", 1_000)
    wide_df = spark.range(2).withColumn("text", lit("x" * 600))
    for summary_df, should_broadcast in (
        (spark.range(10), True),
        (spark.range(11), False),
        (wide_df, False),
    ):
        joined_df = spark.range(100).join(pin(summary_df), "id")
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == should_broadcast
        assert joined_df.count() == summary_df.count()
