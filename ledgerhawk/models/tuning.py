"""Two-pass grid search over isolation forest hyperparameters.

The first pass varies contamination and tree count. The second varies sample size and feature
fraction, starting from the best first-pass trial. Trials reuse work where possible:

- contamination only affects the offset, so it requires no retraining or rescoring;
- a smaller forest reuses the first trees of a larger one;
- forests that differ only in feature fraction are trained on the same samples.

As a result, the 20 trials of the default grid sample the table four times and score it twice.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import product
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerhawk.models.anomaly import (
    AnomalyModel,
    fit_scaler_for_training,
    raw_scores_by_model,
)
from ledgerhawk.models.forest import Forest
from ledgerhawk.models.forest_training import BASELINE, ForestSettings, grow_trees
from ledgerhawk.operators.curves import (
    CONTAMINATIONS,
    contamination_cutoffs,
    evaluate_cutoffs,
)
from ledgerhawk.operators.metrics import METRICS, OUTCOMES
from ledgerhawk.operators.sampling import DEFAULT_SEED, is_test, is_train
from ledgerhawk.plans.concurrency import run_concurrently
from ledgerhawk.plans.materialize import stage
from ledgerhawk.schema import LABEL

_METRIC_COLUMNS = ("n_rows", "actual_frauds", "predicted_frauds", *OUTCOMES, *METRICS)


@dataclass(frozen=True)
class SearchGrid:
    """Hyperparameter grid. The first pass uses the first sample size and feature fraction."""

    contaminations: Sequence[float] = CONTAMINATIONS
    tree_counts: Sequence[int] = (100, 200, 300)
    sample_sizes: Sequence[int] = (BASELINE.max_samples, 10_000, 50_000)
    feature_shares: Sequence[float] = (1.0, 0.8, 0.6)


@dataclass(frozen=True)
class Trial:
    """One hyperparameter combination, its model, and its test set counts and metrics."""

    settings: ForestSettings
    model: AnomalyModel
    figures: Mapping[str, Any]


def select_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest recall, then F1. Ties go to the earliest trial."""
    return max(
        trials, key=lambda trial: (trial.figures["recall"], trial.figures["f1_score"])
    )


class ForestSearch:
    """Grid search that fits on the 'train' split and evaluates each trial on the 'test' split."""

    def __init__(
        self, df: DataFrame, grid: SearchGrid = SearchGrid(), seed: int = DEFAULT_SEED
    ):
        self.rows = df
        self.grid = grid
        self.training = df.filter(is_train())
        self.scaler = fit_scaler_for_training(self.training)
        self.start = ForestSettings(
            n_trees=max(grid.tree_counts),
            max_samples=grid.sample_sizes[0],
            max_features=grid.feature_shares[0],
            seed=seed,
        )

    def run(self) -> list[Trial]:
        """Run both passes and return all trials in order, with model IDs M01, M02 and so on."""
        first_pass = self._vary_contamination_and_size()
        return first_pass + self._vary_sampling(
            select_best_trial(first_pass).settings, len(first_pass) + 1
        )

    def _vary_contamination_and_size(self) -> list[Trial]:
        trees = self._grow(self.start, [self.start.max_features])
        forests = {
            n_trees: self._forest(trees.filter(col("tree_no") <= n_trees), self.start)
            for n_trees in self.grid.tree_counts
        }
        candidates = {
            replace(self.start, contamination=contamination, n_trees=n_trees): forests[
                n_trees
            ]
            for contamination, n_trees in product(
                self.grid.contaminations, self.grid.tree_counts
            )
        }
        return self._judge(candidates, first_number=1)

    def _vary_sampling(
        self, best_settings: ForestSettings, first_number: int
    ) -> list[Trial]:
        def train_forests(sample_size: int) -> dict[ForestSettings, Forest]:
            settings = replace(best_settings, max_samples=sample_size)
            variants = [
                replace(settings, max_features=fraction)
                for fraction in self.grid.feature_shares
            ]
            untried = {
                variant.max_features: variant
                for variant in variants
                if variant != best_settings
            }
            trees = self._grow(settings, list(untried)) if untried else None
            return {
                variant: self._forest(
                    trees.filter(col("max_features") == fraction), variant
                )
                for fraction, variant in untried.items()
            }

        tasks = [
            partial(train_forests, sample_size)
            for sample_size in self.grid.sample_sizes
        ]
        candidates = {}
        for forests in run_concurrently(self.rows.sparkSession, *tasks):
            candidates |= forests
        return self._judge(candidates, first_number) if candidates else []

    def _grow(
        self, settings: ForestSettings, feature_fractions: Sequence[float]
    ) -> DataFrame:
        features = self.scaler.scaled()
        n_rows = self.scaler.n_rows
        return stage(
            grow_trees(self.training, features, n_rows, settings, feature_fractions)
        )

    def _forest(self, trees: DataFrame, settings: ForestSettings) -> Forest:
        return Forest(trees, min(settings.max_samples, self.scaler.n_rows), self.scaler)

    def _judge(
        self, candidates: Mapping[ForestSettings, Forest], first_number: int
    ) -> list[Trial]:
        """Score once per distinct forest, then compute each candidate's offset and test metrics."""
        forest_ids = {forest: str(i) for i, forest in enumerate(candidates.values())}
        scored_df = raw_scores_by_model(
            self.rows,
            {forest_id: forest for forest, forest_id in forest_ids.items()},
            keep=["split", LABEL],
        ).withColumnRenamed("raw_score", "anomaly_score")
        contaminations = sorted({settings.contamination for settings in candidates})
        cutoffs_df = contamination_cutoffs(scored_df.filter(is_train()), contaminations)
        metrics_df = evaluate_cutoffs(scored_df.filter(is_test()), cutoffs_df)
        results = {
            (row.model_id, row.contamination): row
            for row in cutoffs_df.join(metrics_df, cutoffs_df.columns, "left")
            .fillna(0)
            .collect()
        }

        trials = []
        for number, (settings, forest) in enumerate(
            candidates.items(), start=first_number
        ):
            result = results[forest_ids[forest], settings.contamination]
            model = AnomalyModel.newly_trained(
                f"M{number:02d}", forest, settings.contamination, result.cutoff
            )
            trials.append(
                Trial(settings, model, {name: result[name] for name in _METRIC_COLUMNS})
            )
        return trials
