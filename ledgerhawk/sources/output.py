"""Writers for the tables, CSV exports and reports in a job's output folder."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerhawk.location import Location, TemporaryFolder
from ledgerhawk.plans.concurrency import run_concurrently
from ledgerhawk.plans.scratch import new_scratch_folder
from ledgerhawk.plans.sessions import clone_session, bind_to_session

logger = logging.getLogger(__name__)

# Use standard quoting and preserve whitespace and microseconds so that exports round-trip.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


class JobOutput:
    """Named outputs of a job. Reusing a name overwrites the output; see ``Location.publishing``."""

    def __init__(self, spark: SparkSession, output_dir: str | None):
        self.spark = spark
        self.folder = (
            Location(spark, output_dir) if output_dir else new_scratch_folder(spark)
        )

    def __truediv__(self, name: str) -> Location:
        return self.folder / name

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a Parquet table and read it back."""
        with (self / name).publishing() as staging_dir:
            df.write.parquet(str(staging_dir))
        return self.read(name, like=df)

    def append_new(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Append rows whose key is not yet in the table, and return the full table.

        The table is created on first use. Calls are idempotent, even after a partial failure.
        Parquet statistics are used to skip existing rows outside the batch's range of the first
        key column, so historical data is not scanned when keys increase monotonically.
        """
        new_df = df
        if (self / name).exists():
            min_key, max_key = df.agg(F.min(keys[0]), F.max(keys[0])).first()
            existing_df = self.read(name, like=df).filter(
                col(keys[0]).between(min_key, max_key)
            )
            new_df = df.join(existing_df, list(keys), "left_anti")
        writer = new_df.select(*df.columns).write.mode("append")
        writer.partitionBy(*partition_by).parquet(str(self / name))
        return self.read(name, like=df)

    def read(self, name: str, like: DataFrame) -> DataFrame:
        """Read a table using the schema of ``like``. The table may have no data files yet."""
        return (
            self.spark.read.schema(like.schema)
            .parquet(str(self / name))
            .select(*like.columns)
        )

    def csv(
        self,
        name: str,
        df: DataFrame,
        places: int | None = None,
        splits: Sequence[str] = (),
    ) -> None:
        """Export ``df`` as a folder of CSVs with headers, rounding doubles to ``places`` decimals.

        If ``splits`` lists the values of the ``split`` column, the remaining columns are instead
        written to one ``<split>_<name>`` folder per value, in a single pass.
        """
        if places is not None:
            double_cols = [column for column, dtype in df.dtypes if dtype == "double"]
            df = df.withColumns(
                {column: F.round(column, places) for column in double_cols}
            )
        if splits:
            self._csv_per_split(name, df, splits)
            return
        with (self / name).publishing() as staging_dir:
            df.write.options(**CSV_OPTIONS).csv(str(staging_dir))

    def _csv_per_split(self, name: str, df: DataFrame, splits: Sequence[str]) -> None:
        # Allow more concurrent file writers than splits, or Spark sorts each task's rows first.
        session = clone_session(self.spark)
        session.conf.set("spark.sql.maxConcurrentOutputFileWriters", len(splits) + 1)
        writer = (
            bind_to_session(df, session)
            .write.options(**CSV_OPTIONS)
            .partitionBy("split")
        )
        staging_dir = TemporaryFolder(self.folder)
        try:
            writer.csv(str(staging_dir / name))
            for split in splits:
                partition_dir = staging_dir / name / f"split={split}"
                if partition_dir.exists():
                    (self / f"{split}_{name}").publish_part(partition_dir)
                else:
                    # An empty split has no partition folder but still needs a header-only CSV.
                    self.csv(f"{split}_{name}", df.drop("split").limit(0))
        finally:
            staging_dir.remove()

    def csvs(
        self,
        exports: Mapping[str, DataFrame],
        places: int | None = None,
        splits: Sequence[str] = (),
    ) -> None:
        """Write several CSV exports concurrently."""
        writes = [
            partial(self.csv, name, df, places, splits) for name, df in exports.items()
        ]
        run_concurrently(self.spark, *writes)

    def report(self, name: str, metrics: Mapping[str, Any]) -> None:
        """Log metrics and save them as ``<name>.json``."""
        logger.info("%s: %s", name, dict(metrics))
        (self / f"{name}.json").write_json(dict(metrics))
