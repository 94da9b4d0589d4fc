"""Feature standardisation using the mean and population standard deviation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop, when

from ledgerhawk.errors import SchemaError
from ledgerhawk.location import Location
from ledgerhawk.schema import MODEL_FEATURES, require_columns


def mean_and_scale(value: Column | str) -> tuple[Column, Column]:
    """Return mean and population stddev aggregates; a constant column yields its value and 1."""
    is_constant = F.min(value) == F.max(value)
    return (
        when(is_constant, F.min(value).cast("double")).otherwise(avg(value)),
        when(is_constant, 1.0).otherwise(stddev_pop(value)),
    )


@dataclass(frozen=True)
class Scaler:
    """A fitted standard scaler. Its statistics are applied as literals, so it supports streaming.

    MLlib's ``StandardScaler`` is not used because it divides by the sample standard deviation.
    """

    features: tuple[str, ...]
    means: tuple[float | None, ...]
    scales: tuple[float | None, ...]
    n_rows: int | None = None

    def __post_init__(self) -> None:
        if not len(self.features) == len(self.means) == len(self.scales):
            raise SchemaError("a scaler needs one mean and one scale for each feature")

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> Scaler:
        """Compute means and standard deviations in one pass.

        Constant features get a scale of 1. They are detected by comparing min and max, since
        floating-point error can produce a tiny nonzero standard deviation.
        """
        require_columns(df, features, "the scaler's input")
        means, scales = map(list, zip(*map(mean_and_scale, features), strict=True))
        n_rows, means, scales = df.agg(count("*"), array(means), array(scales)).first()
        return cls(tuple(features), tuple(means), tuple(scales), n_rows)

    @property
    def divisors(self) -> tuple[float, ...]:
        """The effective scales, with zero or missing values replaced by 1."""
        return tuple(scale or 1.0 for scale in self.scales)

    @property
    def output_columns(self) -> list[str]:
        return [f"scaled_{name}" for name in self.features]

    def scaled(self) -> list[Column]:
        """Return the standardised column expressions in feature order."""
        return [
            (col(name) - lit(mean).cast("double")) / divisor
            for name, mean, divisor in zip(
                self.features, self.means, self.divisors, strict=True
            )
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``scaled_<feature>`` for every feature; raise ``SchemaError`` if any is missing."""
        require_columns(df, self.features, "the scaler's input")
        return df.withColumns(
            dict(zip(self.output_columns, self.scaled(), strict=True))
        )

    def save(self, file: Location) -> None:
        file.write_json(asdict(self))

    @classmethod
    def load(cls, file: Location) -> Scaler:
        params = file.require("scaler").read_json()
        features, means, scales = (
            tuple(params[key]) for key in ("features", "means", "scales")
        )
        return cls(features, means, scales, params["n_rows"])
