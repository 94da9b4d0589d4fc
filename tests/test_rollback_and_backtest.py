"""Tests for model lifecycle changes: rollback and backtesting of periodic retraining."""

import pytest

from ledgerhawk.errors import MissingInputError
from ledgerhawk.jobs.rollback import rollback_and_rescore
from ledgerhawk.jobs.rollback_sql import ROLLBACK_AND_RESCORE
from ledgerhawk.models import registry
from ledgerhawk.streaming.alerting import stream_fraud_alerts
from tests.support import (
    assert_matches_sql,
    read_json,
)


def test_interrupted_rollback_of_live_store_can_be_retried(
    spark, small_tables, out, monkeypatch
):
    def crash(*_):
        raise OSError("made-up crash")

    stream_fraud_alerts(spark, small_tables, str(out))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(registry, "save_package", crash)
        rollback_and_rescore(spark, small_tables, str(out))
    changes_df = rollback_and_rescore(spark, small_tables, str(out))

    assert assert_matches_sql(changes_df, small_tables, ROLLBACK_AND_RESCORE)
    stored_df = spark.read.parquet(str(out / "alerts")).select(
        "msg_offset", "anomaly_score"
    )
    expected_df = changes_df.select("msg_offset", "new_score").dropna()
    assert sorted(stored_df.collect()) == sorted(expected_df.collect())
    assert read_json(out / "production" / "metadata.json")["model_id"] == "legacy"


def test_rollback_to_missing_model_raises_without_writing(spark, small_tables, out):
    with pytest.raises(MissingInputError):
        rollback_and_rescore(spark, small_tables, str(out), target_id="never trained")
    assert not out.exists()
