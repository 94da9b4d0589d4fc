"""Persistent Parquet tables that tolerate failed, retried and duplicate batch writes."""

import logging
import uuid
from collections.abc import Callable, Sequence
from time import sleep
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64
from pyspark.sql.types import StructType

from ledgerhawk.location import Location
from ledgerhawk.plans.materialize import create_local_dataframe, pin, stage

logger = logging.getLogger(__name__)

# Backoff in seconds before the second and third write attempts.
RETRY_WAITS = (1.0, 2.0)

_DELIVERY = "part=delivery-"
_MERGED = "part=merged-"


def with_retries(
    write: Callable[[], None], on_failure: Callable[[], None] = lambda: None
) -> None:
    """Attempt a write up to three times, re-raising the last error to avoid silent data loss."""
    for delay in (*RETRY_WAITS, None):
        try:
            return write()
        except Exception as error:
            on_failure()
            if delay is None:
                raise
            logger.warning("write failed, trying again in %g s: %s", delay, error)
            sleep(delay)


class AppendOnlyTable:
    """An append-only table that commits each batch atomically to its own folder.

    Batches are identified by a ``delivery`` ID. ``on_failure`` is called after each failed
    write attempt.
    """

    def __init__(self, location: Location, schema: StructType):
        self.location = location
        self.schema = schema
        self.on_failure: Callable[[], None] = lambda: None

    def has(self, delivery: str) -> bool:
        """Return whether a batch with this delivery ID exists."""
        return self._folder_of(delivery).exists()

    def append(self, df: DataFrame, delivery: str) -> None:
        """Append a batch unless one with the same delivery ID already exists."""
        target = self._folder_of(delivery)
        if target.exists():
            # A replayed micro-batch must still be executed to update the streaming state.
            df.write.format("noop").mode("append").save()
        else:
            with_retries(lambda: self._write(df, target), self.on_failure)

    def read(self) -> DataFrame:
        """Read all stored rows."""
        if not self.location.exists():
            return create_local_dataframe(
                self.location.spark, [], self.schema.toNullable().toDDL()
            )
        return self._read(self.location)

    def read_delivery(self, delivery: str) -> DataFrame:
        """Read the batch with the given delivery ID."""
        return self._read(self._folder_of(delivery))

    def _folder_of(self, delivery: str) -> Location:
        return self.location / f"{_DELIVERY}{quote(delivery, safe='')}"

    def _write(self, df: DataFrame, target: Location) -> None:
        with target.publishing() as staging_dir:
            df.select(*self.schema.names).write.parquet(str(staging_dir))

    def _read(self, *folders: Location) -> DataFrame:
        reader = self.location.spark.read.schema(self.schema)
        return reader.parquet(*map(str, folders)).select(*self.schema.names)


class KeyedStore(AppendOnlyTable):
    """A merge-on-read table with one row per key, selected by ``wins``.

    Versions are merged at read time, so write cost depends on the batch size rather than the
    table size. ``wins`` is an aggregate that selects one row struct per key. If it depends only
    on the row values, the table's contents are independent of how batches were split, ordered
    or replayed.

    ``append`` expects rows that are already unique per key, such as the updates of a streaming
    aggregation; ``upsert`` deduplicates its input. To keep reads fast, every ``fold_after``
    batches are compacted into one folder. Compacted folders are merged at the same threshold.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType,
        key: Sequence[Column | str],
        wins: Callable[[Column], Column],
        fold_after: int = 100,
    ):
        super().__init__(location, schema)
        self.key = key
        self.wins = wins
        self.fold_after = fold_after

    def upsert(self, df: DataFrame, delivery: str) -> None:
        """Insert new keys, and update existing keys where ``wins`` selects the new row."""
        if not df.isEmpty():
            self.append(self.merge(df), delivery)

    def append(self, df: DataFrame, delivery: str) -> None:
        if not self.has(delivery):
            for prefix in (_DELIVERY, _MERGED):
                if len(self._parts(prefix)) >= self.fold_after:
                    self._fold(prefix)
        super().append(df, delivery)

    def read(self) -> DataFrame:
        """Read the table, deduplicated by key.

        Few keys have multiple versions, so they are identified first from the key columns alone
        and only their rows are shuffled. Hash collisions do not affect the result.
        """
        df = super().read()
        if len(self._parts(_DELIVERY, _MERGED)) < 2:
            return df
        if not self.key:
            return self.merge(df)
        key_hash = xxhash64(*self.key)
        version_counts_df = df.groupBy(key_hash.alias("_contested")).count()
        duplicate_hashes_df = pin(
            stage(version_counts_df.filter("count > 1").select("_contested"))
        )
        join_condition = key_hash == col("_contested")
        deduped_df = self.merge(
            df.join(duplicate_hashes_df, join_condition, "left_semi")
        )
        return df.join(duplicate_hashes_df, join_condition, "left_anti").unionByName(
            deduped_df
        )

    def merge(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df`` by key using ``wins``. The input must have the store's columns."""
        selected_row = self.wins(struct(*self.schema.names))
        return (
            df.groupBy(*self.key).agg(selected_row.alias("winner")).select("winner.*")
        )

    def compact(self) -> None:
        """Rewrite the store with one row per key, so that it can be read as a plain table."""
        self._fold(_DELIVERY, _MERGED)

    def _fold(self, *prefixes: str) -> None:
        """Compact the partition folders matching ``prefixes`` into one.

        Safe to interrupt: any duplicate rows left behind are deduplicated on read.
        """
        partition_dirs = [self.location / name for name in self._parts(*prefixes)]
        if len(partition_dirs) < 2:
            return
        merged_df = self.merge(self._read(*partition_dirs))
        with_retries(
            lambda: self._write(
                merged_df, self.location / f"{_MERGED}{uuid.uuid4().hex}"
            )
        )
        for partition_dir in partition_dirs:
            partition_dir.archive()

    def _parts(self, *prefixes: str) -> list[str]:
        return [
            name
            for prefix in prefixes
            for name in self.location.child_names(f"{prefix}*")
        ]
