"""Exact top-k inner product search, using a pivot table to prune candidates.

Uses LAESA (Micó, Oncina and Vidal, 1994). Pruning works best on vectors that are clustered or
have low intrinsic dimension. Otherwise it approaches a full scan, but results are still exact.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from ledgerhawk.errors import ConfigurationError
from ledgerhawk.functions.numbers import is_finite
from ledgerhawk.llm.tasks.pivots import (
    add_distances,
    as_matrix,
    distances,
    search_tiles,
)
from ledgerhawk.plans.materialize import stage

_INDEX_SCHEMA = "vec_id long, vector array<long>, distances array<double>"


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize (vec_id, embedding) to (vec_id, vector) with ``floor(scale * x)`` per component.

    Drops rows with a null id, a null vector, or any null or non-finite component.
    Deduplicates by id, keeping the vector that sorts first.
    """
    is_valid = col("vec_id").isNotNull() & forall("embedding", lambda x: is_finite(x))
    valid_embeddings = embeddings.filter(is_valid)
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    vectors = valid_embeddings.select(
        col("vec_id").cast("long"), vector.alias("vector")
    )
    return vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


@dataclass(frozen=True, eq=False)
class PivotIndex:
    """Vectors and their distances to a small set of pivots, materialized in shared storage."""

    pivots: np.ndarray
    table: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, n_pivots: int = 32, sample_size: int = 2048
    ) -> PivotIndex:
        """Build an index over the output of ``quantize``.

        Well-separated pivots are chosen from ``sample_size`` rows. They affect speed, not results.
        """
        if min(n_pivots, sample_size) < 1:
            raise ConfigurationError("n_pivots and pivot_sample must be at least 1")
        vectors = stage(vectors.select("vec_id", "vector"))
        sample = vectors.orderBy(xxhash64("vec_id")).limit(sample_size).toArrow()
        pivots = _select_pivots(as_matrix(sample["vector"].combine_chunks()), n_pivots)
        return cls(pivots, _with_distances(vectors, pivots))

    def search(
        self, queries: DataFrame, k: int = 10, block_rows: int = 8192
    ) -> DataFrame:
        """Return each query's top ``k`` matches by inner product: (query_id, rank, vec_id, score).

        ``queries`` must have the output schema of ``quantize``. Matches with the query's own id
        are excluded, ties are broken by ascending id, and shorter vectors are zero-padded.
        Components and scores are clamped to the int64 range.

        Queries and vectors are hash-partitioned into blocks of about ``block_rows``. A task holds
        one block of each at a time, so neither side has to fit in memory and nothing is broadcast.
        """
        if min(k, block_rows) < 1:
            raise ConfigurationError("k and block_rows must be at least 1")
        queries = _with_distances(queries.select("vec_id", "vector"), self.pivots)
        n_query_blocks, n_vector_blocks = (
            max(math.ceil(df.count() / block_rows), 1) for df in (queries, self.table)
        )
        query_blocks = _assign_blocks(
            queries,
            _hash_block_id(n_query_blocks),
            _explode_block_ids(n_vector_blocks),
            True,
        )
        vector_blocks = _assign_blocks(
            self.table,
            _explode_block_ids(n_query_blocks),
            _hash_block_id(n_vector_blocks),
            False,
        )
        tile_keys = ["query_block", "vector_block"]
        hits = (
            query_blocks.unionByName(vector_blocks)
            .repartition(*tile_keys)
            .sortWithinPartitions(*tile_keys)
            .mapInArrow(
                partial(search_tiles, k), "query_id long, vec_id long, score long"
            )
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        ranked = hits.withColumn("rank", row_number().over(rank_window))
        return ranked.filter(col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )


def _select_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, starting with the origin."""
    pivots = np.zeros((1, sample.shape[1]), np.int64)
    for _ in range(min(n_pivots - 1, len(sample))):
        pivots = np.vstack(
            [pivots, sample[distances(sample, pivots).min(axis=1).argmax()]]
        )
    return pivots


def _with_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    return stage(vectors.mapInArrow(partial(add_distances, pivots), _INDEX_SCHEMA))


def _hash_block_id(n_blocks: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))


def _assign_blocks(
    df: DataFrame, query_block: Column, vector_block: Column, is_query: bool
) -> DataFrame:
    return df.withColumns(
        {
            "query_block": query_block,
            "vector_block": vector_block,
            "is_query": lit(is_query),
        }
    )
