"""Exact maximum inner product search within a block of vectors, with pivot-based pruning."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerhawk.llm.tasks.batches import iter_sorted_groups

# Upper bounds are padded by this fraction of the squared norms, well above any rounding error.
_TOLERANCE = 1e-5
_INITIAL_STEP_SIZE = 32
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


def as_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert a list array to a matrix with one row per list, zero-padding shorter lists."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Compute the Euclidean distance from each vector to each pivot."""
    vectors = vectors.astype(float)
    pivots = pivots.astype(float)
    n_dims = min(vectors.shape[1], pivots.shape[1])
    products = vectors[:, :n_dims] @ pivots[:, :n_dims].T
    squared_norms = np.square(vectors).sum(axis=1)[:, None] + np.square(pivots).sum(
        axis=1
    )
    return np.sqrt(np.maximum(squared_norms - 2 * products, 0))


def add_distances(
    pivots: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append a ``distances`` column with the distance from each ``vector`` to every pivot."""
    for batch in batches:
        pivot_distances = distances(as_matrix(batch["vector"]), pivots)
        offsets = np.arange(len(pivot_distances) + 1, dtype=np.int32) * len(pivots)
        yield batch.append_column(
            "distances", pa.ListArray.from_arrays(offsets, pivot_distances.ravel())
        )


class Block:
    """A searchable block of integer vectors with their ids and pivot distances."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, pivot_distances: np.ndarray
    ):
        self._ids, self._vectors = ids, vectors
        self._by_pivot = np.ascontiguousarray(pivot_distances.T)
        self._squares = np.square(vectors.astype(float)).sum(axis=1)

    def score_bounds(
        self, query: np.ndarray, query_distances: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on each vector's score.

        By the triangle inequality, a vector's distance to the query is at least the largest
        difference between their distances to a pivot, and 2 q.x = |q|^2 + |x|^2 - distance^2.
        """
        min_distance = np.abs(self._by_pivot - query_distances[:, None]).max(axis=0)
        squared_norms = self._squares + np.square(query.astype(float)).sum()
        slack = _TOLERANCE * (squared_norms + query_distances.max() ** 2)
        return np.maximum((squared_norms - min_distance**2) / 2 + slack, _LOWEST)

    def scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Compute exact inner products; if int64 might overflow, use Python ints and clamp."""
        if self._squares[rows].max() * np.square(query.astype(float)).sum() < 2.0**124:
            return self._vectors[rows] @ query
        products = self._vectors[rows].astype(object) @ query.astype(object)
        return products.clip(_LOWEST, _HIGHEST).astype(np.int64)

    def search(
        self, query_id: int, query: np.ndarray, query_distances: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` ids and scores, and the number of vectors scored.

        Vectors are scored by descending upper bound, in batches that double in size, until the
        next bound is below the k-th score. An equal bound could still be a tie with a smaller id.
        """
        bounds = self.score_bounds(query, query_distances)
        pending = np.argsort(-bounds)
        pending = pending[self._ids[pending] != query_id]
        ids = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        n_scored = 0
        while len(pending):
            rows, pending = np.split(pending, [max(n_scored, k, _INITIAL_STEP_SIZE)])
            n_scored += len(rows)
            new_scores = self.scores(rows, query)
            if len(scores) == k:
                rows = rows[new_scores >= scores[-1]]
                new_scores = new_scores[new_scores >= scores[-1]]
            ids = np.append(ids, self._ids[rows])
            scores = np.append(scores, new_scores)
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            pending = pending[bounds[pending] >= scores[-1]]
        return ids, scores, n_scored


def search_tiles(k: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` per query in each tile (a query block paired with a vector block)."""
    for _, slices in iter_sorted_groups(batches, ["query_block", "vector_block"]):
        tile = pa.concat_batches(list(slices))
        is_query = tile["is_query"].to_numpy(zero_copy_only=False)
        columns = (
            tile["vec_id"].to_numpy(),
            as_matrix(tile["vector"]),
            as_matrix(tile["distances"]),
        )
        block = Block(*(column[~is_query] for column in columns))
        queries = [column[is_query] for column in columns]
        if results := [block.search(*query, k) for query in zip(*queries, strict=True)]:
            ids, scores, _ = zip(*results, strict=True)
            query_ids = np.repeat(queries[0], [len(result_ids) for result_ids in ids])
            yield pa.record_batch(
                [query_ids, np.concatenate(ids), np.concatenate(scores)],
                ["query_id", "vec_id", "score"],
            )
