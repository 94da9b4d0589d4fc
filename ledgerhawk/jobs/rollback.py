"""Roll back to an earlier model and rebuild the alert store with it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from ledgerhawk.functions.payments import is_valid, type_flags
from ledgerhawk.models import registry
from ledgerhawk.models.anomaly import AnomalyModel
from ledgerhawk.operators.alerts import (
    UNKNOWN_ID,
    first_arrival_store,
    build_message_alerts,
    transaction_key,
)
from ledgerhawk.operators.messages import decode
from ledgerhawk.schema import MESSAGE_KEY
from ledgerhawk.sources.output import JobOutput
from ledgerhawk.sources.tables import read_table


def rollback_and_rescore(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target_id: str = "legacy",
    model_dir: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Roll production back to an earlier model and rescore the stored messages with it.

    ``output_dir`` is the output directory of the stopped streaming job. Its ``alerts`` store is
    replaced with the target model's alerts, and the target is saved as the ``production`` package;
    previous versions of both are retained. If no store exists, the stored production model's
    alerts are used as the baseline. Restart the streaming job on that package with a new
    checkpoint, because the old checkpoint's state still includes withdrawn alerts.

    ``rollbacks/<name>``, named after the target by default, holds a ``before`` snapshot of the
    alerts and a ``reconciliation`` table marking each as kept, withdrawn or newly raised. Reruns
    start from that snapshot, so the job is idempotent even after an interruption.
    """
    target_model = registry.load_model(spark, model_dir or data_dir, target_id)
    messages_df = read_table(spark, data_dir, "txn_messages", spread=True)
    payments_df = decode(messages_df).filter(is_valid()).withColumns(type_flags())

    def generate_alerts(model: AnomalyModel) -> DataFrame:
        return build_message_alerts(model.score(payments_df))

    output = JobOutput(spark, output_dir)
    rescored_df = generate_alerts(target_model)
    store = first_arrival_store(output / "alerts", rescored_df.schema)
    audit_output = JobOutput(
        spark, str(output / "rollbacks" / (name or registry.package_name(target_model)))
    )
    if not (audit_output / "before").exists():
        if store.location.exists():
            audit_output.table("before", store.read())
        else:
            audit_output.table(
                "before",
                store.merge(generate_alerts(registry.load_model(spark, data_dir))),
            )

    with store.location.publishing() as staging_dir:
        first_arrival_store(staging_dir, rescored_df.schema).append(
            store.merge(rescored_df), "rollback"
        )
    changes_df = _reconcile_alerts(
        audit_output.read("before", like=rescored_df), store.read()
    )
    reconciliation_df = audit_output.table("reconciliation", changes_df)
    registry.save_package(target_model, output / "production", {"stage": "production"})
    return reconciliation_df


def _reconcile_alerts(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    join_key = struct(*transaction_key()).alias("key")
    alert = struct(*MESSAGE_KEY, "anomaly_score", "severity")
    old, new = col("old"), col("new")
    outcome = (
        when(old.isNull(), "raised").when(new.isNull(), "withdrawn").otherwise("kept")
    )
    return (
        before_df.select(join_key, alert.alias("old"))
        .join(after_df.select(join_key, alert.alias("new")), "key", "full")
        .select(
            *(coalesce(new[name], old[name]).alias(name) for name in MESSAGE_KEY),
            coalesce("key.transaction_id", lit(UNKNOWN_ID)).alias("transaction_id"),
            outcome.alias("outcome"),
            old["anomaly_score"].alias("old_score"),
            new["anomaly_score"].alias("new_score"),
            old["severity"].alias("old_severity"),
            new["severity"].alias("new_severity"),
        )
    )
