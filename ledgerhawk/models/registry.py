"""Load anomaly models from the model tables, and save and load model packages.

A package is a self-contained directory::

    trees/          the forest, as Parquet
    scaler.json     means and scales
    features.json   the feature order
    metadata.json   model ID, version, parameters and any job-specific metadata
"""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import partial
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from ledgerhawk.errors import MissingInputError, SchemaError
from ledgerhawk.location import Location
from ledgerhawk.models.anomaly import AnomalyModel
from ledgerhawk.models.forest import Forest
from ledgerhawk.operators.scaling import Scaler
from ledgerhawk.plans.concurrency import run_concurrently
from ledgerhawk.plans.materialize import collect_bounded
from ledgerhawk.schema import TREE_NODES_TYPE
from ledgerhawk.sources.tables import read_table

BASELINE_MODEL = "baseline"
PRODUCTION_MODEL = "optimized"

# Every executor holds all of a job's loaded models in memory at once.
MAX_MODELS_AT_ONCE = 64


def load_model(
    spark: SparkSession, source: str, model_id: str = PRODUCTION_MODEL
) -> AnomalyModel:
    """Load the package at ``source``, or the model ``model_id`` if it is a data directory."""
    location = Location(spark, source)
    if (location / "metadata.json").exists():
        return load_package(location)
    return load_stored_models(spark, source, [model_id])[0]


def load_stored_models(
    spark: SparkSession, data_dir: str, model_ids: Sequence[str] | None = None
) -> list[AnomalyModel]:
    """Load the given models (all by default) from ``stored_models`` and ``stored_trees``."""
    headers = _load_model_metadata(spark, data_dir, model_ids)
    trees = read_table(spark, data_dir, "stored_trees").withColumnRenamed(
        "tree_id", "tree_no"
    )
    return run_concurrently(
        spark, *[partial(_model_from_metadata, header, trees) for header in headers]
    )


def load_scaler(
    spark: SparkSession, source: str, model_id: str = PRODUCTION_MODEL
) -> Scaler:
    """Load ``scaler.json`` from ``source``, falling back to the stored model's scaler."""
    scaler_path = Location(spark, source) / "scaler.json"
    if scaler_path.exists():
        return Scaler.load(scaler_path)
    return _scaler_from_metadata(_load_model_metadata(spark, source, [model_id])[0])


def _load_model_metadata(
    spark: SparkSession, data_dir: str, model_ids: Sequence[str] | None
) -> list[Row]:
    models_df = read_table(spark, data_dir, "stored_models")
    if model_ids is not None:
        models_df = models_df.filter(col("model_id").isin(*model_ids))
    rows_by_id = {
        row.model_id: row
        for row in collect_bounded(models_df, MAX_MODELS_AT_ONCE, "models")
    }
    if missing := [
        model_id for model_id in model_ids or () if model_id not in rows_by_id
    ]:
        raise MissingInputError(
            f"no stored model named {', '.join(missing)} in {data_dir}"
        )
    return [rows_by_id[model_id] for model_id in model_ids or sorted(rows_by_id)]


def _scaler_from_metadata(header: Row) -> Scaler:
    return Scaler(
        *map(tuple, (header.feature_names, header.feature_means, header.feature_scales))
    )


def _model_from_metadata(header: Row, trees: DataFrame) -> AnomalyModel:
    model_trees = trees.filter(col("model_id") == header.model_id)
    return AnomalyModel(
        model_id=header.model_id,
        version=header.model_version,
        trained_at=header.trained_at.astimezone(UTC),
        forest=Forest(model_trees, header.sample_size, _scaler_from_metadata(header)),
        contamination=header.contamination,
        score_offset=header.score_offset,
    )


def package_name(model: AnomalyModel) -> str:
    """Return a path-safe directory name by URL-encoding the model ID and version."""
    return quote(f"model-{model.model_id}@{model.version}", safe="@")


def save_package(
    model: AnomalyModel,
    package_dir: Location,
    extra_metadata: Mapping[str, Any] | None = None,
) -> None:
    """Save a model package atomically, with optional ``extra_metadata`` such as metrics."""
    forest = model.forest
    with package_dir.publishing() as staging_dir:
        forest.trees.write.parquet(str(staging_dir / "trees"))
        model.scaler.save(staging_dir / "scaler.json")
        (staging_dir / "features.json").write_json(model.scaler.features)
        (staging_dir / "metadata.json").write_json(
            {
                "algorithm": "isolation_forest",
                "model_id": model.model_id,
                "model_version": model.version,
                "trained_at": model.trained_at.isoformat(),
                "contamination": model.contamination,
                "score_offset": model.score_offset,
                "sample_size": forest.sample_size,
                "n_trees": forest.n_trees,
                "n_nodes": forest.n_nodes,
                "feature_names": model.scaler.features,
                **(extra_metadata or {}),
            }
        )


def load_package(package_dir: Location) -> AnomalyModel:
    """Load a model package, raising an error if its files are missing or inconsistent."""
    metadata = (package_dir / "metadata.json").require("model metadata").read_json()
    features = (package_dir / "features.json").require("feature order").read_json()
    scaler = Scaler.load(package_dir / "scaler.json")
    if not features == list(scaler.features) == metadata["feature_names"]:
        raise SchemaError(f"the pieces of {package_dir} disagree on the feature order")

    reader = package_dir.spark.read.schema(f"tree_no bigint, nodes {TREE_NODES_TYPE}")
    trees = reader.parquet(str((package_dir / "trees").require("model trees")))
    forest = Forest(trees, metadata["sample_size"], scaler)
    if (forest.n_trees, forest.n_nodes) != (metadata["n_trees"], metadata["n_nodes"]):
        raise MissingInputError(
            f"the trees in {package_dir} are not those its metadata describes"
        )
    return AnomalyModel(
        model_id=metadata["model_id"],
        version=metadata["model_version"],
        trained_at=datetime.fromisoformat(metadata["trained_at"]),
        forest=forest,
        contamination=metadata["contamination"],
        score_offset=metadata["score_offset"],
    )
