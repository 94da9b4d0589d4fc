"""Tests for near-duplicate detection against exact all-pairs Jaccard similarity."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ledgerhawk.llm import components, jobs, jobs_sql
from ledgerhawk.llm.components import connected_components
from ledgerhawk.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_components,
)
from ledgerhawk.llm.tasks import sketches
from ledgerhawk.llm.tasks.links import rarest_shingles
from ledgerhawk.plans.materialize import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents,
    replace_random_words,
    connected_component_labels,
    reference_components,
    prose,
    shingles_of,
)
from tests.support import assert_matches_sql, collect_by_key


def make_overlapping_sketches(rng, n_common, n_unique):
    """Sketch two random sets, each with ``n_common`` shared and ``n_unique`` unique hashes."""
    common, *unique_parts = (
        rng.integers(0, 2**64, n, np.uint64) for n in (n_common, n_unique, n_unique)
    )
    return [
        sketches.compute_registers(np.sort(np.append(common, part)))
        for part in unique_parts
    ]


def mean_jaccard_estimate(n_common, n_unique, n_trials):
    rng = np.random.default_rng(0)
    probabilities = sketches.leading_zero_probabilities(np.full(2, n_common + n_unique))
    pairs = (
        np.array(make_overlapping_sketches(rng, n_common, n_unique))
        for _ in range(n_trials)
    )
    return np.mean(
        [sketches.estimate_jaccard(pair, probabilities, 0, [1])[0] for pair in pairs]
    )


def test_register_encodes_leading_zeros_and_mantissa():
    min_hash = 5 << 56 | 0b0001_1000000001 << 42
    registers = sketches.compute_registers(
        np.array([min_hash, min_hash + (1 << 54)], np.uint64)
    )
    assert registers[5] == 4 << 10 | 0b1000000001 and np.count_nonzero(registers) == 1


@pytest.mark.parametrize(
    "n_common, n_own", [(8, 1), (200, 100), (0, 3_000), (3_000, 300)]
)
def test_jaccard_estimates_are_unbiased_even_with_short_registers(
    n_common, n_own, monkeypatch
):
    # With a 2-bit mantissa, large disjoint sets collide in about 4% of their registers.
    monkeypatch.setattr(sketches, "MANTISSA_BITS", 2 if not n_common else 10)
    exact_jaccard = n_common / (n_common + 2 * n_own)
    assert mean_jaccard_estimate(n_common, n_own, 300) == pytest.approx(
        exact_jaccard, abs=0.01
    )


@pytest.mark.parametrize("scale", [1, 6, 50])
def test_pairs_at_threshold_share_lsh_band(scale):
    rng = np.random.default_rng(scale)
    band_hasher = sketches.LSHBandHasher(SimilarityConfig(0.85).band_rows)
    for _ in range(2_000):
        left_keys, right_keys = band_hasher.keys(
            make_overlapping_sketches(rng, 34 * scale, 3 * scale)
        )
        assert (left_keys == right_keys).any()


def test_job_matches_reference_sql(spark, medium_tables):
    result_df = jobs.group_near_duplicates(spark, medium_tables)
    assert assert_matches_sql(result_df, medium_tables, jobs_sql.GROUP_NEAR_DUPLICATES)


@pytest.mark.parametrize("max_outer_blocks", [0, 1_000])
def test_components_match_reference_when_groups_exceed_block_size(
    spark, max_outer_blocks, monkeypatch
):
    monkeypatch.setattr(components, "MAX_OUTER_BLOCKS", max_outer_blocks)
    base, borderline, passage, chain = map(prose, range(4), [200, 150, 90, 400])
    texts = [replace_random_words(base, 1, n) for n in range(60)] + [base.upper()] * 30
    texts += [replace_random_words(borderline, 2 + n % 2, n) for n in range(80)]
    texts += [f"{passage} {prose(100 + n // 2, 20)} {n}" for n in range(60)]
    texts += [" ".join(chain.split()[6 * n : 6 * n + 100]) for n in range(40)]
    texts += [" ".join(f"w{n}" for n in range(size)) for size in (21, 24, 28)]
    left, right = map(shingles_of, texts[-3:-1])
    assert Fraction(len(left & right), len(left | right)) == Fraction("0.85")
    random.Random(0).shuffle(texts)
    corpus = {
        7 * n - 500: text
        for n, text in enumerate([*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS])
    }

    documents_df = make_documents(spark, corpus.items(), clashing=True)
    actual = collect_by_key(
        near_duplicate_components(
            documents_df, SimilarityConfig(0.85, block_documents=12)
        ),
        "doc_id",
    )
    assert {
        n: row["component_id"] for n, row in actual.items()
    } == reference_components(corpus, 0.85)
    assert all(
        actual[n]["n_shingles"] == len(shingles_of(text)) for n, text in corpus.items()
    )


def test_shared_passage_does_not_trigger_all_pairs_block_comparison(spark, monkeypatch):
    cross_block_counts = []
    original_crossing_blocks = components._crossing_blocks

    def spy_crossing_blocks(members_df):
        cross_block_counts.append(original_crossing_blocks(members_df).count())
        return original_crossing_blocks(members_df)

    monkeypatch.setattr(components, "_crossing_blocks", spy_crossing_blocks)
    texts = [f"{prose(0, 120)} own{n} {prose(100 + n, 19)}" for n in range(600)]
    corpus = dict(enumerate([*texts, *(f"{text} more" for text in texts[::20])]))
    documents_df = make_documents(spark, corpus.items())
    components_df = near_duplicate_components(
        documents_df, SimilarityConfig(0.85, block_documents=12)
    )
    assert collect_by_key(
        components_df, "doc_id", "component_id"
    ) == reference_components(corpus, 0.85)
    assert components_df.filter("kept").count() == len(texts) and sum(
        cross_block_counts
    ) < len(corpus)


@pytest.mark.parametrize(
    "threshold", [Fraction(percent, 100) for percent in (50, 80, 85, 100)]
)
@pytest.mark.parametrize("n_sampled", [0, 20])
def test_similar_sets_share_rare_shingle_regardless_of_sample(threshold, n_sampled):
    rng = random.Random(0)
    universe = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(18))]
    shingle_sets = sorted(
        (set(rng.sample(universe, rng.randint(1, 20))) for _ in range(200)), key=len
    )
    rows = [
        dict(
            group=-7,
            block=0,
            node=n,
            label=n,
            shingles=np.uint64(sorted(shingles)).tobytes(),
        )
        for n, shingles in enumerate(shingle_sets)
    ]
    batch_rows = [row | {"is_sample": False} for row in rows]
    batch_rows += [row | {"is_sample": True} for row in rng.sample(rows, n_sampled)]
    (result_batch,) = rarest_shingles(
        threshold, [pa.RecordBatch.from_pylist(batch_rows)]
    )
    keys = result_batch["keys"].to_pylist()
    prefix_lengths = result_batch["n_leading"].to_pylist()
    for (i, smaller), (j, larger) in combinations(enumerate(shingle_sets), 2):
        if Fraction(len(smaller & larger), len(smaller | larger)) >= threshold:
            assert set(keys[i][: prefix_lengths[i]]) & set(keys[j])


def test_keeps_one_row_per_component_with_all_columns(spark):
    long_text = prose(0, 60_000)
    retained_rows = [
        (1, long_text),
        (3, None),
        (4, None),
        (5, ""),
        (6, "few words"),
        (8, long_text[:200_000]),
    ]
    dropped_rows = [
        (2, replace_random_words(long_text, 900, 0)),
        (6, "few words"),
        (7, "Few  WORDS"),
        (None, "no id"),
    ]
    deduped_df = drop_near_duplicates(
        make_documents(spark, retained_rows + dropped_rows, clashing=True)
    )
    assert to_multiset(deduped_df, "*") == to_multiset(
        make_documents(spark, retained_rows, clashing=True), "*"
    )
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()


def test_components_are_merged_across_tasks(spark):
    nodes = random.Random(0).sample(range(-500, 500), 300)
    edges = [
        *zip(nodes[:120], nodes[1:121]),
        *((nodes[150], node) for node in nodes[151:]),
    ]
    edges_df = create_local_dataframe(
        spark, [{"node": a, "root": b} for a, b in edges], "node long, root long"
    )
    expected = {
        node: root
        for node, root in connected_component_labels(nodes, edges).items()
        if node != root
    }
    assert (
        collect_by_key(
            connected_components(edges_df, links_per_task=70), "node", "root"
        )
        == expected
    )
