"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source with a sampling rate of 2.4 contributes every document twice. For the remaining 0.4, its
documents are ranked by random odds divided by inclusion odds and selected in that order until the
target is met. The sample therefore has a fixed size in words, while each document's inclusion
probability follows its priority. Only one rank cutoff is stored per source, so the mix can be
applied row by row without shuffling text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    explode,
    floor,
    least,
    lit,
    log,
    log2,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ledgerhawk.errors import ConfigurationError
from ledgerhawk.functions.numbers import zero_if_null
from ledgerhawk.llm.corpus import wrap_in_struct, word_count
from ledgerhawk.operators.running import RunningAggregate, with_row_index, with_running
from ledgerhawk.plans.joins import null_safe_join
from ledgerhawk.plans.materialize import evaluate_once, pin, stage


def favour_longer(size: Column) -> Column:
    """Return the default priority, logarithmic in size so short documents are sampled less often."""
    return log2(size + 2)


@dataclass(frozen=True)
class MixConfig:
    """Sampling config: ``share`` times the corpus word count, up to ``max_repeats`` per document.

    ``priority`` maps a document's size to a positive number. Within a source, the probability of
    one extra copy beyond the guaranteed copies is proportional to it.
    """

    share: float = 1.0
    max_repeats: int = 3
    seed: int = 0
    priority: Callable[[Column], Column] = favour_longer

    def __post_init__(self):
        if self.share < 0 or self.max_repeats < 1:
            raise ConfigurationError(
                "share must be at least 0 and max_repeats at least 1"
            )


def document_sizes(documents: DataFrame) -> DataFrame:
    """Return a staged (doc_id, source, size) table; size is the word count, or 0 for null text."""
    return stage(documents.select("doc_id", "source", word_count("text").alias("size")))


def cycled_weights(df: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigned round-robin to sources in code point order, nulls last."""
    if not weight_cycle:
        raise ConfigurationError("there must be at least one weight")
    indexed_sources = with_row_index(
        df.select("source").distinct(), asc_nulls_last("source"), "place"
    )
    weights = lit([float(weight) for weight in weight_cycle])
    return indexed_sources.select(
        "source", weights[col("place") % len(weight_cycle)].alias("weight")
    )


@dataclass(frozen=True)
class SourceMix:
    """A sampling plan. ``sources`` holds the target word count and rank cutoff for each source.

    Random draws depend only on the seed and id, so results are independent of partitioning.
    Null sources and ids are treated as ordinary values. Duplicate rows all count towards their
    source's size and get the same number of copies. Documents without words can be sampled too,
    but add nothing to the word count.
    """

    sources: DataFrame
    rules: MixConfig

    @classmethod
    def plan(
        cls, sizes: DataFrame, weights: DataFrame, rules: MixConfig = MixConfig()
    ) -> SourceMix:
        """Build a sampling plan from ``document_sizes`` output and a (source, weight) table.

        The word budget is split by weight. Any amount a source cannot supply within ``max_repeats``
        is redistributed to the others, and sources without a positive weight contribute nothing.
        Each source is off target by at most half of one document or group of duplicate rows.
        """
        targets = pin(_compute_source_targets(sizes, weights, rules))
        ranked_docs = _add_sampling_columns(
            null_safe_join(sizes, targets, ["source"]), rules
        )
        return cls(
            pin(
                null_safe_join(
                    targets, _compute_rank_cutoffs(ranked_docs), ["source"], "left"
                )
            ),
            rules,
        )

    def copies(self, sizes: DataFrame) -> DataFrame:
        """Add ``source_size``, ``target`` and ``copies`` to rows of (doc_id, source, size)."""
        ranked_docs = _add_sampling_columns(
            null_safe_join(sizes, self.sources, ["source"], "left"), self.rules
        )
        extra_copy = when(col("rank") <= col("cutoff"), 1).otherwise(0)
        copies = (col("certain") + extra_copy).alias("copies")
        return ranked_docs.select(*sizes.columns, "source_size", "target", copies)

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the mixed corpus with one row per sampled copy, preserving all columns."""
        df = wrap_in_struct(documents).select("row", "row.doc_id", "row.source")
        copy_counts = self.copies(evaluate_once(df, "size", word_count("row.text")))
        repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
        return copy_counts.select("row", repeats).select("row.*")


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, rules: MixConfig
) -> DataFrame:
    size, weight = col("size"), col("weight")
    # Decimal sums are exact, so the mean does not depend on row order.
    priority_sum = F.sum((size * rules.priority(size)).cast("decimal(28, 6)")).cast(
        "double"
    )
    totals = sizes.groupBy("source").agg(
        F.sum(size).alias("source_size"),
        try_divide(priority_sum, F.sum(size)).alias("mean_priority"),
    )
    valid_weights = weights.filter((weight > 0) & (weight < float("inf")))
    valid_weights = valid_weights.groupBy("source").agg(
        F.max(weight).cast("double").alias("weight")
    )
    sources = stage(null_safe_join(totals, valid_weights, ["source"], "left"))
    max_words = col("source_size") * rules.max_repeats
    target = least(
        zero_if_null(weight) * _words_per_weight(sources, max_words, rules.share),
        max_words,
    )
    return sources.select(
        "source", "source_size", "mean_priority", target.alias("target")
    )


def _words_per_weight(sources: DataFrame, max_words: Column, share: float) -> float:
    """Compute words per unit weight by water-filling, redistributing any excess over ``max_words``."""
    level = 0.0
    while True:
        is_capped = col("weight") * level >= max_words
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            zero_if_null(F.sum(when(is_capped, max_words))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (next_level := (share * total_words - capped_words) / uncapped_weight)
            <= level
        ):
            return level
        level = next_level


def _add_sampling_columns(df: DataFrame, rules: MixConfig) -> DataFrame:
    """Add guaranteed copies (``certain``) and, if an extra is possible, the log Pareto ``rank``."""
    rate = zero_if_null(try_divide("target", "source_size"))
    relative_priority = zero_if_null(
        try_divide(rules.priority(col("size")), "mean_priority")
    )
    inclusion_prob = least((rate - floor(rate)) * relative_priority, lit(1.0))
    seeded_hash = xxhash64(lit("mix"), lit(rules.seed), col("doc_id").cast("long"))
    uniform = (shiftrightunsigned(seeded_hash, 12) + 0.5) / 2.0**52
    rank = when(
        (inclusion_prob > 0) & (inclusion_prob < 1),
        log(_odds(uniform) / _odds(inclusion_prob)),
    )
    return df.withColumns(
        {"certain": floor(rate) + floor(inclusion_prob), "rank": rank}
    )


def _odds(probability: Column) -> Column:
    return try_divide(probability, 1 - probability)


def _compute_rank_cutoffs(ranked_docs: DataFrame) -> DataFrame:
    """Return the rank cutoff that brings each source's sampled word count closest to its target."""
    remaining_words = F.max("target") - F.sum(col("certain") * col("size"))
    budgets = pin(ranked_docs.groupBy("source").agg(remaining_words.alias("budget")))
    candidates = ranked_docs.filter(col("rank").isNotNull())
    # The running sum requires non-null keys, so wrap the nullable source in a struct.
    candidates = candidates.select(struct("source").alias("key"), "rank", "size")
    running_totals = with_running(
        candidates, ["key"], "rank", {"words": RunningAggregate.sum("size")}
    )
    candidate_cutoffs = null_safe_join(
        running_totals.select("key.source", "rank", "words"), budgets, ["source"]
    )
    abs_error = F.abs(col("words") - col("budget"))
    best_cutoff = F.min(struct(abs_error, "rank"))["rank"].alias("cutoff")
    return (
        candidate_cutoffs.filter(abs_error <= col("budget"))
        .groupBy("source")
        .agg(best_cutoff)
    )
