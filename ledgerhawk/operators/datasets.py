"""Build the datasets used for model training."""

from pyspark.sql import DataFrame

from ledgerhawk.functions.payments import is_labelled, is_valid, type_flags
from ledgerhawk.operators.cleaning import deduplicate, forward_fill
from ledgerhawk.operators.running import RangePartitioner
from ledgerhawk.operators.sampling import DEFAULT_SEED, stratified_split
from ledgerhawk.plans.materialize import stage
from ledgerhawk.schema import LABEL, NUMERIC_FEATURES, REQUEST_FIELDS

SUPERVISED_FIELDS = (*REQUEST_FIELDS, LABEL)


def build_anomaly_dataset(ledger: DataFrame) -> DataFrame:
    """Deduplicate and stage valid payments; return ``row_id``, the ten features and the label."""
    deduplicated = deduplicate(ledger.filter(is_valid()))
    staged = stage(deduplicated.select("row_id", "type", *NUMERIC_FEATURES, LABEL))
    return staged.withColumns(type_flags()).drop("type")


def split_anomaly_dataset(ledger: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Run ``build_anomaly_dataset`` on the labelled rows and hold out 20% of each class."""
    return stratified_split(
        build_anomaly_dataset(ledger.filter(is_labelled())), LABEL, seed=seed
    )


def build_supervised_dataset(
    deduplicated: DataFrame, partitioner: RangePartitioner | None = None
) -> DataFrame:
    """Select the request fields and label from deduplicated payments and forward-fill them."""
    selected = deduplicated.select("row_id", *SUPERVISED_FIELDS)
    return forward_fill(selected, SUPERVISED_FIELDS, slicer=partitioner)
