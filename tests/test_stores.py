"""Test the alert store with replayed batches, out-of-order delivery and write failures."""

import pytest
from pyspark.sql.functions import col, raise_error, when

from ledgerhawk.location import Location
from ledgerhawk.operators.alerts import latest_alert_store
from ledgerhawk.plans.materialize import create_local_dataframe
from ledgerhawk.schema import to_ddl
from ledgerhawk.sources.stores import with_retries
from ledgerhawk.sources.tables import TABLE_SCHEMAS
from tests.support import at, collect_by_key, get_physical_plan

# Each tuple is (alert ID, transaction ID, detection time in seconds).
ALERTS = [
    (1, "a", 5),
    (2, "a", 9),
    (3, "a", 9),
    (4, "a", 1),
    (5, None, 1),
    (6, None, 1),
]
ALERTS += [(7, "unknown", 1), (8, "unknown", 2), (9, "A", 1)]
EXPECTED_ALERT_IDS = {3, 5, 6, 7, 8, 9}


@pytest.fixture
def store(spark, out):
    return latest_alert_store(Location(spark, out))


def alerts(spark, entries):
    records = [
        dict(
            alert_id=alert_id, transaction_id=transaction_id, detection_time=at(second)
        )
        for alert_id, transaction_id, second in entries
    ]
    return create_local_dataframe(spark, records, to_ddl(TABLE_SCHEMAS["fraud_alerts"]))


@pytest.mark.parametrize(
    "deliveries",
    [
        [ALERTS * 2],
        [ALERTS[3:], [], ALERTS[:3]],
        [ALERTS[::2], ALERTS[1::2], ALERTS[1::2]],
    ],
)
def test_upsert_is_independent_of_batching_order_and_duplicates(
    spark, store, deliveries
):
    assert store.read().isEmpty()
    for batch_id, entries in enumerate(deliveries):
        store.upsert(alerts(spark, entries), f"batch/{batch_id}")
    assert collect_by_key(store.read(), "alert_id").keys() == EXPECTED_ALERT_IDS


def test_read_shuffles_only_keys_with_multiple_versions(spark, store, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    store.upsert(alerts(spark, ALERTS[::2]), "first")
    store.upsert(alerts(spark, ALERTS[1::2]), "second")
    merge_inputs, original_merge = [], store.merge
    store.merge = lambda df: merge_inputs.append(df) or original_merge(df)

    stored_df = store.read()
    assert get_physical_plan(stored_df).count("Exchange hashpartitioning") == 1
    assert collect_by_key(merge_inputs[0], "alert_id").keys() == {2, 3}
    assert collect_by_key(stored_df, "alert_id").keys() == EXPECTED_ALERT_IDS


def test_upsert_skips_replayed_batch(spark, store, out):
    for _ in range(2):
        store.upsert(alerts(spark, ALERTS), "only")
    assert spark.read.parquet(str(out)).count() == len(EXPECTED_ALERT_IDS)


def test_upsert_fails_after_three_attempts_and_can_be_rerun(spark, store, waits):
    store.upsert(alerts(spark, ALERTS[:1]), "first")
    failing_col = when(col("alert_id") == 9, raise_error("made-up failure")).otherwise(
        1.0
    )
    with pytest.raises(Exception, match="made-up failure"):
        store.upsert(
            alerts(spark, ALERTS).repartition(3).withColumn("amount", failing_col),
            "second",
        )
    assert waits == [1, 2]
    assert collect_by_key(store.read(), "alert_id").keys() == {1}

    store.upsert(alerts(spark, ALERTS), "second")
    assert collect_by_key(store.read(), "alert_id").keys() == EXPECTED_ALERT_IDS


def test_retries_stop_after_successful_write(waits):
    failures = [OSError("made-up failure")]

    def write() -> None:
        if failures:
            raise failures.pop()

    with_retries(write)
    assert waits == [1]


def test_compaction_preserves_data_and_limits_partition_count(spark, store, out):
    store.fold_after = 4
    for entry in ALERTS:
        store.upsert(alerts(spark, [entry]), str(entry[0]))
    store.upsert(alerts(spark, ALERTS[:1]), "1")
    assert len(list(out.glob("part=*"))) == 4
    assert collect_by_key(store.read(), "alert_id").keys() == EXPECTED_ALERT_IDS

    store.compact()
    assert (
        collect_by_key(spark.read.parquet(str(out)), "alert_id").keys()
        == EXPECTED_ALERT_IDS
    )
