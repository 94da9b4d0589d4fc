"""Batch scoring of the ledger with a stored model.

``model_dir`` points to a model package or another directory containing the model tables; by
default the model is read from the tables in ``data_dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerhawk.functions.payments import type_flags
from ledgerhawk.models.registry import PRODUCTION_MODEL, load_model
from ledgerhawk.sources.tables import read_table, read_valid_payments

SQL_FUNCTION = "fraud_score"


def score_history(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    model_id: str = PRODUCTION_MODEL,
) -> DataFrame:
    """Score the historical payments in the ledger with the anomaly model.

    Returns the unrounded score and prediction for each valid payment; invalid ones are dropped.
    """
    model = load_model(spark, model_dir or data_dir, model_id)
    scored_df = model.score(read_valid_payments(spark, data_dir, spread=True))
    return scored_df.select("row_id", "anomaly_score", "prediction")


def score_from_sql(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    model_id: str = PRODUCTION_MODEL,
) -> DataFrame:
    """Register the model as the SQL function ``fraud_score`` and apply it to every ledger row.

    The function takes the ten unscaled features and stays registered in the session. It returns
    null fields for rows with a missing numeric feature.
    """
    model = load_model(spark, model_dir or data_dir, model_id)
    model.register(spark, SQL_FUNCTION)
    score_expr = (
        f"{SQL_FUNCTION}({', '.join(f'`{name}`' for name in model.scaler.features)})"
    )
    ledger_df = read_table(spark, data_dir, "txn_history", spread=True).withColumns(
        type_flags()
    )
    return spark.sql(
        f"SELECT row_id, answer.* FROM (SELECT row_id, {score_expr} AS answer FROM {{ledger}})",
        ledger=ledger_df,
    )
