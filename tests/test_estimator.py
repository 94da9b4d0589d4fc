"""Tests for the isolation forest as a ``pyspark.ml`` pipeline stage."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql.functions import col, cos, sin, when

from ledgerhawk.models.estimator import IsolationForest
from tests.support import collect_by_key


def test_flags_injected_outliers_before_and_after_model_reload(spark, out):
    row_id = col("row_id")
    outlier_ids = {100, 700, 1_500, 1_999}
    amount = when(row_id.isin(outlier_ids), 1e6 * row_id).when(
        row_id > 0, 50 + sin(row_id)
    )
    df = (
        spark.range(2_000)
        .toDF("row_id")
        .withColumns({"amount": amount, "noise": cos(row_id)})
    )
    stages = [
        SQLTransformer(statement="SELECT *, ln(amount) AS size FROM __THIS__"),
        IsolationForest(
            inputCols=["size", "noise"], maxSamples=2_000, contamination=0.002
        ),
    ]
    model = Pipeline(stages=stages).fit(df)
    scores = collect_by_key(model.transform(df), "row_id", "anomaly_score")
    assert scores[0] is None
    assert {
        record_id for record_id, score in scores.items() if record_id and score < 0
    } == outlier_ids

    model.save(str(out))
    assert (
        collect_by_key(
            PipelineModel.load(str(out)).transform(df), "row_id", "anomaly_score"
        )
        == scores
    )
