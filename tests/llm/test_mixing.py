"""Tests for source mixing that check the sampled output against reference targets."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import avg, concat

from ledgerhawk.llm import jobs
from ledgerhawk.llm.mixing import SourceMix, MixConfig, cycled_weights, document_sizes
from ledgerhawk.plans.materialize import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents,
    prose,
    split_words,
)
from tests.support import collect_by_key, collect_sorted_rows, read_table_rows


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[n % 3] for n, name in enumerate(names)}
    capped_targets = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        if not (
            sources_over_cap := [
                name for name in targets if targets[name] > 3 * sizes[name]
            ]
        ):
            return targets | capped_targets
        for name in sources_over_cap:
            capped_targets[name] = 3 * sizes[name]
            del weights[name]


def assert_meets_targets(rows):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row["source"]].append(row)
    sizes = {
        name: sum(row["size"] for row in source_rows)
        for name, source_rows in rows_by_source.items()
    }
    for name, target in reference_targets(sizes).items():
        source_rows, base_copies = rows_by_source[name], target // max(sizes[name], 1)
        assert {row["source_size"] for row in source_rows} == {sizes[name]}
        assert source_rows[0]["target"] == pytest.approx(target)
        assert {row["copies"] for row in source_rows} <= {
            base_copies,
            min(base_copies + 1, 3),
        }
        sampled_size = sum(row["copies"] * row["size"] for row in source_rows)
        assert (
            abs(sampled_size - target)
            <= max(row["size"] for row in source_rows) / 2 + 1e-6
        )


def test_job_meets_targets_on_sample_corpus(spark, medium_tables):
    rows_by_id = collect_by_key(jobs.mix_sources(spark, medium_tables), "doc_id")
    assert_meets_targets(rows_by_id.values())
    for document in read_table_rows(medium_tables, "documents"):
        row = rows_by_id[document["doc_id"]]
        assert row["taken"] == row["copies"] * len(split_words(document["text"]))


def test_caps_upsampling_of_small_sources_and_handles_edge_case_rows(spark):
    rows = [(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(100 + n, prose(n, 20 + n), "Zéa🙂￿"[n % 5]) for n in range(100)]
    rows += [(300, prose(0, 9_000), "long"), (301, "", "empty"), (None, "no id", "a")]
    rows += [(302, "twice the same", "tiny")] * 2
    documents_df = make_documents(spark, rows, clashing=True)
    sizes_df = document_sizes(documents_df)
    mix = SourceMix.plan(sizes_df, cycled_weights(sizes_df, jobs.SOURCE_WEIGHTS))

    planned_rows = collect_sorted_rows(mix.copies(sizes_df))
    assert_meets_targets(planned_rows)
    mixed_df = mix.apply(documents_df.repartition(5))
    assert mixed_df.columns == documents_df.columns
    expected = Counter(
        (row["doc_id"],) for row in planned_rows for _ in range(row["copies"])
    )
    assert to_multiset(mixed_df, "doc_id") == expected and expected[302,] == 6


def test_sampling_rate_is_proportional_to_priority(spark):
    sizes_df = spark.range(9_000).selectExpr(
        "id AS doc_id",
        "if(id < 8000, 'a', 'unweighted') AS source",
        "1 + id % 2 * 2 AS size",
    )
    weights_df = create_local_dataframe(
        spark, [{"source": "a", "weight": 1}], "source string, weight int"
    )
    mix = SourceMix.plan(
        sizes_df, weights_df, MixConfig(share=4 / 9, priority=lambda size: size)
    )
    groups = mix.copies(sizes_df).groupBy(concat("source", "size").alias("kind"))
    sampling_rates = collect_by_key(
        groups.agg(avg("copies").alias("share")), "kind", "share"
    )
    expected = {"a1": 0.2, "a3": 0.6, "unweighted1": 0, "unweighted3": 0}
    assert sampling_rates == pytest.approx(expected, abs=0.02)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    documents_df = make_documents(spark, rows)
    sizes_df = document_sizes(documents_df)
    assert (
        SourceMix.plan(sizes_df, cycled_weights(sizes_df, [1]))
        .apply(documents_df)
        .isEmpty()
    )
