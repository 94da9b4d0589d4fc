"""A toxicity classifier regularised with counterfactual logit pairing (Garg et al., 2019).

In labelled data, identity terms occur mostly in abusive text, so a naive classifier learns to flag
any mention of them. Here each identity term in a labelled sentence is swapped for others in its
family, and the squared logit difference is added to the logistic loss.

The model has one weight per word or stem. Weights are non-negative and features are binary, so
padding toxic text with benign content cannot lower its score.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    lit,
    log,
    try_divide,
    xxhash64,
)

from ledgerhawk.errors import ConfigurationError
from ledgerhawk.functions.numbers import zero_if_null
from ledgerhawk.llm.corpus import drop_null_doc_ids, limit_text_batches, text_bytes
from ledgerhawk.llm.identity_terms import IDENTITY_FAMILIES
from ledgerhawk.llm.tasks.terms import count_terms, encode_examples, score_texts
from ledgerhawk.location import Location
from ledgerhawk.plans.materialize import stage

THRESHOLD = 0.3

# Feature selection thresholds: a term's minimum lift in toxic over clean texts, and the minimum
# G-test statistic for that difference (a p-value of about 0.001).
_MIN_LIFT = 3.0
_MIN_LIKELIHOOD_RATIO = 10.8

# The L2 penalty spreads weight across toxic terms that tend to co-occur.
_L1, _L2 = 0.1, 0.05
_MAX_SWEEPS, _TOLERANCE = 60, 1e-3


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training size limits and the counterfactual penalty weight.

    At most ``max_examples`` labelled documents are sampled by id hash, and the model has at most
    ``max_terms`` terms. ``fairness`` weights one swap's penalty relative to one document's loss;
    0 disables the penalty.
    """

    max_examples: int = 30_000
    max_terms: int = 4096
    fairness: float = 1.0

    def __post_init__(self):
        if min(self.max_examples, self.max_terms) < 1 or self.fairness < 0:
            raise ConfigurationError(
                "the bounds must be at least 1, and fairness at least 0"
            )


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic toxicity model. A text's log-odds are ``bias`` plus the weights of its terms."""

    weights: Mapping[str, float]
    bias: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
        identity_families: Sequence[Sequence[str]] = IDENTITY_FAMILIES,
    ) -> Self:
        """Train on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

        Other labels, including null, are ignored. Ids with conflicting labels are treated as toxic,
        and duplicate texts count once. With no toxic examples, every text scores close to 0.
        """
        limit_text_batches(documents.sparkSession)
        examples = _sample_examples(documents, labels, config.max_examples)
        terms = _select_predictive_terms(examples, config.max_terms)
        term_to_id = {term: term_id for term_id, term in enumerate(terms)}
        encode_fn = partial(
            encode_examples,
            term_to_id,
            _build_identity_substitutions(identity_families),
        )
        schema = "toxic boolean, gained array<int>, lost array<int>, weight long"
        group_keys = ["toxic", "gained", "lost"]
        encoded = examples.mapInArrow(encode_fn, schema).groupBy(*group_keys)
        encoded = encoded.agg(
            F.sum("weight").alias("weight"), xxhash64(*group_keys).alias("order")
        )
        weights, bias = _fit_coordinate_descent(
            encoded.toArrow().sort_by("order"), len(terms), config.fairness
        )
        return cls(
            {term: w for term, w in zip(terms, weights.tolist(), strict=True) if w},
            bias,
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the toxicity probability of each text. Null and empty texts score lowest."""
        weights, bias = dict(self.weights), self.bias

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return score_texts(weights, bias, texts)

        return toxicity(text_bytes(text))

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows scoring below ``threshold``, unchanged. Only ``text`` is scored."""
        limit_text_batches(documents.sparkSession)
        return documents.filter(self.score() < threshold)

    def save(self, file: Location) -> None:
        """Save the model as human-readable JSON."""
        file.write_json(asdict(self))

    @classmethod
    def load(cls, file: Location) -> Self:
        """Load a saved model."""
        return cls(**file.require("toxicity model").read_json())


def _sample_examples(documents: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    valid_labels = drop_null_doc_ids(labels).filter(col("toxic").cast("int").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("boolean").alias("toxic")
    )
    matched_labels = doc_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = stage(matched_labels.orderBy(xxhash64("doc_id")).limit(limit))
    examples = documents.select("doc_id", text_bytes()).join(
        broadcast(sampled_labels), "doc_id"
    )
    return stage(examples.select("text", "toxic").distinct())


def _select_predictive_terms(examples: DataFrame, limit: int) -> list[str]:
    """Return the terms most predictive of toxicity, by descending G statistic."""
    toxic = col("toxic")
    n_toxic, n_clean = examples.agg(count_if(toxic), count_if(~toxic)).first()
    if not n_toxic or not n_clean:
        return []
    partial_counts = examples.mapInArrow(
        count_terms, "term string, toxic boolean, n long"
    )
    counts = partial_counts.groupBy("term").agg(
        F.sum(col("n") * toxic.cast("int")).alias("in_toxic"),
        F.sum(col("n") * (~toxic).cast("int")).alias("in_clean"),
    )
    in_toxic = col("in_toxic")
    in_clean = col("in_clean")
    g_statistic = 2 * (
        _log_likelihood(in_toxic, in_clean)
        + _log_likelihood(n_toxic - in_toxic, n_clean - in_clean)
        - _log_likelihood(lit(n_toxic), lit(n_clean))
    )
    meets_min_lift = in_toxic / n_toxic >= _MIN_LIFT * in_clean / n_clean
    candidates = counts.filter(meets_min_lift & (g_statistic >= _MIN_LIKELIHOOD_RATIO))
    return [
        row.term
        for row in candidates.orderBy(g_statistic.desc(), "term").limit(limit).collect()
    ]


def _log_likelihood(n_positive: Column, n_negative: Column) -> Column:
    """Return the Bernoulli log-likelihood of the label counts at their empirical rate."""
    return sum(
        zero_if_null(n * log(try_divide(n, n_positive + n_negative)))
        for n in (n_positive, n_negative)
    )


def _build_identity_substitutions(
    families: Sequence[Sequence[str]],
) -> dict[str, list[str]]:
    """Map each identity term to the other words in its families."""
    return {
        term: sorted(
            {word for family in families if term in family for word in family} - {term}
        )
        for source_family in families
        for term in source_family[:-1]
    }


def _fit_coordinate_descent(
    rows: pa.Table, n_terms: int, fairness: float
) -> tuple[np.ndarray, float]:
    """Fit the model to ``encode_examples`` rows by coordinate descent with damped Newton steps."""
    is_swap = rows["toxic"].is_null().to_numpy()
    labels = rows["toxic"].fill_null(False).to_numpy()
    sample_weights = rows["weight"].to_numpy()
    margins = np.zeros(len(rows))

    def compute_derivatives(
        row_ids: np.ndarray, signs: np.ndarray | int
    ) -> tuple[float, float]:
        probs = (1 + np.tanh((margins[row_ids] + bias) / 2)) / 2
        gradients = np.where(
            is_swap[row_ids], 2 * fairness * margins[row_ids], probs - labels[row_ids]
        )
        hessians = np.where(is_swap[row_ids], 2 * fairness, probs * (1 - probs))
        return (
            sample_weights[row_ids] @ (gradients * signs),
            sample_weights[row_ids] @ hessians + _L2,
        )

    # Weakly regularise the bias toward a prior that classifies texts with no known terms as clean.
    weights, bias = np.zeros(n_terms), (bias_prior := -4.0)
    inverted_index = _build_inverted_index(rows, n_terms)
    labelled_row_ids = np.flatnonzero(~is_swap)
    for _ in range(_MAX_SWEEPS):
        prev_params = np.append(weights, bias)
        for term_id, (row_ids, signs) in enumerate(inverted_index):
            gradient, hessian = compute_derivatives(row_ids, signs)
            step = np.clip(
                -(gradient + _L1 + _L2 * weights[term_id]) / hessian,
                max(-weights[term_id], -1),
                1,
            )
            weights[term_id] += step
            margins[row_ids] += step * signs
        gradient, hessian = compute_derivatives(labelled_row_ids, 1)
        bias -= float(np.clip((gradient + _L2 * (bias - bias_prior)) / hessian, -1, 1))
        if np.abs(np.append(weights, bias) - prev_params).max() < _TOLERANCE:
            break
    return weights, bias


def _build_inverted_index(
    rows: pa.Table, n_terms: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each term's row indices and their signs: 1 if gained, -1 if lost."""
    columns = [rows[name].combine_chunks() for name in ("gained", "lost")]
    term_ids = np.concatenate([column.flatten().to_numpy() for column in columns])
    row_ids = np.concatenate(
        [pc.list_parent_indices(column).to_numpy() for column in columns]
    )
    signs = np.repeat(np.int8([1, -1]), [len(column.flatten()) for column in columns])
    groups = np.split(
        term_ids.argsort(kind="stable"),
        np.bincount(term_ids, minlength=n_terms).cumsum(),
    )
    return [(row_ids[group], signs[group]) for group in groups[:n_terms]]
