"""Isolation forest as a ``pyspark.ml`` pipeline stage for arbitrary numeric columns."""

import operator
from functools import reduce
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasSeed
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from ledgerhawk.functions.numbers import is_finite
from ledgerhawk.location import Location
from ledgerhawk.models.anomaly import AnomalyModel, fit_anomaly_model
from ledgerhawk.models.forest_training import BASELINE, ForestSettings
from ledgerhawk.models.registry import load_package, save_package
from ledgerhawk.schema import MODEL_FEATURES, require_columns


class IsolationForestModel(Model, MLWritable, MLReadable):
    """Adds ``anomaly_score`` and ``prediction``, both null if a feature is null or non-finite."""

    def __init__(self, anomaly_model: AnomalyModel):
        super().__init__()
        self.anomaly_model = anomaly_model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.anomaly_model.score(dataset)

    def write(self) -> MLWriter:
        return _PackageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _PackageReader()


class IsolationForest(
    Estimator, HasInputCols, HasSeed, DefaultParamsWritable, DefaultParamsReadable
):
    """Trains on rows whose ``inputCols`` are all finite. Requires a unique integer ``row_id``."""

    numTrees = Param(
        Params._dummy(), "numTrees", "number of trees", TypeConverters.toInt
    )
    maxSamples = Param(
        Params._dummy(), "maxSamples", "rows per tree", TypeConverters.toInt
    )
    maxFeatures = Param(
        Params._dummy(),
        "maxFeatures",
        "share of features per tree",
        TypeConverters.toFloat,
    )
    contamination = Param(
        Params._dummy(),
        "contamination",
        "share of training rows to flag",
        TypeConverters.toFloat,
    )

    def __init__(self, **params: Any):
        super().__init__()
        self._setDefault(
            inputCols=list(MODEL_FEATURES),
            numTrees=BASELINE.n_trees,
            maxSamples=BASELINE.max_samples,
            maxFeatures=BASELINE.max_features,
            contamination=BASELINE.contamination,
            seed=BASELINE.seed,
        )
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> IsolationForestModel:
        features = self.getInputCols()
        require_columns(dataset, ["row_id", *features], "the forest's training table")
        settings = ForestSettings(
            n_trees=self.getOrDefault(self.numTrees),
            max_samples=self.getOrDefault(self.maxSamples),
            max_features=self.getOrDefault(self.maxFeatures),
            contamination=self.getOrDefault(self.contamination),
            seed=self.getSeed(),
        )
        valid_df = dataset.filter(reduce(operator.and_, map(is_finite, features)))
        model, _ = fit_anomaly_model(valid_df, settings, self.uid, features=features)
        return IsolationForestModel(model)


class _PackageWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        save_package(
            self.instance.anomaly_model, Location(self.sparkSession, path) / "package"
        )


class _PackageReader(MLReader):
    def load(self, path: str) -> IsolationForestModel:
        return IsolationForestModel(
            load_package(Location(self.sparkSession, path) / "package")
        )
