"""A trained isolation forest for scoring batch and streaming DataFrames."""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, count, size, when

from ledgerhawk.errors import MissingInputError, TooLargeError
from ledgerhawk.functions.numbers import total
from ledgerhawk.models.tasks import tree_scoring
from ledgerhawk.operators.scaling import Scaler

# Every executor holds the compiled forest in memory, at about 20 bytes per node.
MAX_NODES = 30_000_000
MAX_FEATURES = 256


class Forest:
    """Isolation trees (``tree_no``, ``nodes``) and the scaler applied to their input features.

    Scoring requires no shuffle. The trees are size-checked, compiled and broadcast once, and only
    the feature columns are sent to Python workers, as Arrow batches. Pass ``n_trees``, if known,
    to skip counting trees and nodes when the sample size already guarantees the node limit.
    """

    def __init__(
        self,
        trees: DataFrame,
        sample_size: int,
        scaler: Scaler,
        n_trees: int | None = None,
    ):
        self.trees = trees.select(col("tree_no").cast("bigint"), "nodes")
        self.sample_size = sample_size
        self.scaler = scaler
        self.n_trees = n_trees or self._size[0]
        if not self.n_trees:
            raise MissingInputError("the model has no trees")
        within_limit = (
            n_trees and 2 * sample_size * n_trees <= MAX_NODES
        ) or self.n_nodes <= MAX_NODES
        if not within_limit or len(scaler.features) > MAX_FEATURES:
            raise TooLargeError(
                f"a forest may have {MAX_NODES} nodes and {MAX_FEATURES} features; "
                f"this one has {self.n_nodes} and {len(scaler.features)}"
            )

    @cached_property
    def _size(self) -> tuple[int, int]:
        return tuple(self.trees.agg(count("*"), total(size("nodes"))).first())

    @property
    def n_nodes(self) -> int:
        return self._size[1]

    @cached_property
    def batch_scorer(self) -> Callable[..., pa.Array]:
        """An executor-side function that maps unscaled feature arrays to raw scores.

        Raw scores are in [-1, 0), and lower is more anomalous. The score is null if any feature
        is null or non-finite.
        """
        tree_nodes = self.trees.toArrow().sort_by("tree_no")["nodes"].combine_chunks()
        compiled = tree_scoring.compile_forest(tree_nodes, len(self.scaler.features))
        broadcast_forest = self.trees.sparkSession.sparkContext.broadcast(compiled)
        means = np.vstack(self.scaler.means)
        divisors = np.vstack(self.scaler.divisors)
        expected_sum = self.n_trees * float(
            tree_scoring.expected_path_length(self.sample_size)
        )

        def raw_score(*arrays: pa.Array) -> pa.Array:
            features = np.array(
                [values.to_numpy(zero_copy_only=False) for values in arrays], float
            )
            is_valid = np.isfinite(features).all(axis=0)
            # A forest trained on one row is uninformative, so the normalized length defaults to 1.
            normalized_length = np.ones(len(is_valid))
            if expected_sum:
                scaled = (features[:, is_valid] - means) / divisors
                path_sums = tree_scoring.sum_path_lengths(
                    broadcast_forest.value, scaled
                )
                normalized_length[is_valid] = path_sums / expected_sum
            return pa.array(-np.exp2(-normalized_length), mask=~is_valid)

        return raw_score

    def raw_score(self, only_if: Column | None = None) -> Column:
        """Return the raw score column, resolving feature columns by name.

        Rows that do not match ``only_if`` get a null score at negligible cost.
        """
        first_col, *other_cols = (
            col(name).cast("double") for name in self.scaler.features
        )
        if only_if is not None:
            first_col = when(only_if, first_col)
        # The UDF is marked nondeterministic only to stop Catalyst inlining it into every filter.
        return arrow_udf(self.batch_scorer, "double").asNondeterministic()(
            first_col, *other_cols
        )
