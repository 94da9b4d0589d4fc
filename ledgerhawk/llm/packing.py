"""Pack documents into fixed-length training sequences using best-fit bin packing with conflicts."""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from ledgerhawk.errors import ConfigurationError
from ledgerhawk.llm.tasks.bins import pack_shards
from ledgerhawk.llm.token_counts import count_tokens
from ledgerhawk.llm.tokenizer import PreparedTokenizer
from ledgerhawk.plans.materialize import stage
from ledgerhawk.plans.parallelism import fixed_task_count

_CHUNK_COLUMNS = ("doc_id", "copy", "first_token", "n_tokens", "source", "cluster")


@dataclass(frozen=True)
class PackingConfig:
    """Constraints for sequence packing.

    A sequence holds up to ``capacity`` tokens, at most ``max_per_source`` chunks per source, and
    at most one chunk per duplicate cluster. Chunks are hash-partitioned into shards of about
    ``pieces_per_shard``, each packed independently; larger shards pack slightly more efficiently.
    """

    capacity: int = 4096
    max_per_source: int = 4
    pieces_per_shard: int = 8192

    def __post_init__(self):
        if min(self.capacity, self.max_per_source, self.pieces_per_shard) < 1:
            raise ConfigurationError("all packing limits must be at least 1")


def pack_documents(
    documents: DataFrame,
    tokenizer: PreparedTokenizer,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Pack documents by token count, with identical texts as a cluster; see ``pack_sequences``."""
    passthrough_columns = ["doc_id", "source", xxhash64("text").alias("cluster")]
    return pack_sequences(
        count_tokens(documents, tokenizer, passthrough_columns), config
    )


def pack_sequences(
    items: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack (doc_id, n_tokens, source, cluster) rows into sequences, returning one row per chunk.

    A chunk covers ``n_tokens`` of a document starting at ``first_token``, and is placed at
    ``offset`` in sequence ``sequence_id``. Only documents longer than a sequence are split, into
    full chunks plus a remainder. Packing is best-fit decreasing with ties broken by id, skipping
    sequences that conflict. Large sources and clusters are spread evenly across shards.

    Duplicate rows are all packed and distinguished by ``copy``. Null sources and ids are treated
    as ordinary values, and a null cluster never conflicts. A row with a zero, negative or null
    token count is returned as an empty chunk with a null ``sequence_id`` and ``offset``.
    """
    chunks = stage(_split_into_chunks(items, config.capacity))
    non_empty = chunks.filter("n_tokens > 0")
    empty = chunks.filter("n_tokens = 0")
    n_shards = max(math.ceil(non_empty.count() / config.pieces_per_shard), 1)
    sharded = (
        non_empty.withColumn("shard", pmod(xxhash64(*_CHUNK_COLUMNS), lit(n_shards)))
        .repartition(fixed_task_count(items.sparkSession), "shard")
        .sortWithinPartitions("shard", desc("n_tokens"), *_CHUNK_COLUMNS)
    )
    schema = StructType(
        [*sharded.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )
    pack_fn = partial(pack_shards, config.capacity, config.max_per_source, n_shards)
    packed = sharded.mapInArrow(pack_fn, schema).unionByName(
        empty, allowMissingColumns=True
    )
    return packed.select("sequence_id", "offset", *_CHUNK_COLUMNS)


def _split_into_chunks(items: DataFrame, capacity: int) -> DataFrame:
    length = greatest(col("n_tokens").cast("long"), lit(0)).alias("length")
    doc_lengths = items.select("doc_id", "source", "cluster", length)
    chunk_starts = sequence(lit(0), greatest(col("length") - 1, lit(0)), lit(capacity))
    return (
        doc_lengths.groupBy(*doc_lengths.columns)
        .count()
        .withColumn("copy", explode(sequence(lit(0), col("count") - 1)))
        .withColumn("first_token", explode(chunk_starts))
        .withColumn(
            "n_tokens", least(col("length") - col("first_token"), lit(capacity))
        )
        .select(*_CHUNK_COLUMNS)
    )
