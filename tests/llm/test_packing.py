"""Tests for bin packing with conflict constraints against an exhaustive best-fit search."""

import random
from collections import Counter, defaultdict

import pytest

from ledgerhawk.llm import jobs
from ledgerhawk.llm.packing import PackingConfig, pack_documents, pack_sequences
from ledgerhawk.llm.tasks.bins import pack_best_fit
from ledgerhawk.llm.tokenizer import prepare_tokenizer
from ledgerhawk.plans.materialize import create_local_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, to_multiset, make_documents
from tests.support import collect_by_key, collect_sorted_rows


def reference_best_fit(chunks, capacity, max_per_source):
    bins = []
    for length, source, cluster in chunks:
        candidates = [
            (-sum(chunk[0] for chunk in bin_chunks), bin_index)
            for bin_index, bin_chunks in enumerate([*bins, []])
            if sum(chunk[0] for chunk in bin_chunks) + length <= capacity
            and sum(chunk[1] == source for chunk in bin_chunks) < max_per_source
            and (cluster is None or all(chunk[2] != cluster for chunk in bin_chunks))
        ]
        negated_load, bin_index = min(candidates)
        bins += [[]] * (bin_index == len(bins))
        bins[bin_index].append((length, source, cluster))
        yield bin_index, -negated_load


def collect_validated_sequences(packed_df, config):
    """Collect chunks by sequence, asserting that they are contiguous and meet the constraints."""
    sequences = defaultdict(list)
    for chunk in collect_sorted_rows(packed_df.dropna(subset="sequence_id"), "offset"):
        sequence = sequences[chunk["sequence_id"]]
        assert chunk["offset"] == sum(other["n_tokens"] for other in sequence)
        assert chunk["offset"] + chunk["n_tokens"] <= config.capacity
        assert (
            sum(other["source"] == chunk["source"] for other in sequence)
            < config.max_per_source
        )
        assert chunk["cluster"] not in {other["cluster"] for other in sequence} - {None}
        sequence.append(chunk)
    return sequences


@pytest.mark.parametrize("max_per_source", [1, 2, 99])
def test_best_fit_matches_reference(max_per_source):
    rng = random.Random(max_per_source)
    chunks = [
        (rng.randint(1, 30), rng.choice([0, 0, 1, 70]), rng.choice([None, 0, 0, n]))
        for n in range(300)
    ]
    expected = list(reference_best_fit(chunks, 40, max_per_source))
    assert list(pack_best_fit(chunks, 40, max_per_source)) == expected


def test_packs_each_token_once_regardless_of_partitioning(spark):
    rng = random.Random(0)
    sources = ["a", "b", None]
    rows = [
        (n, rng.randint(1, 250), rng.choice(sources), n % 3 and n) for n in range(400)
    ]
    rows += [
        rows[1],
        rows[1],
        (None, 100, "a", None),
        (500, 0, "a", 1),
        (501, None, "a", 1),
    ]
    schema = "doc_id long, n_tokens long, source string, cluster long"
    records = [
        dict(zip(["doc_id", "n_tokens", "source", "cluster"], row)) for row in rows
    ]
    df = create_local_dataframe(spark, records, schema)
    config = PackingConfig(100, 2, pieces_per_shard=200)
    packed_df = pack_sequences(df, config)

    collect_validated_sequences(packed_df, config)
    assert to_multiset(packed_df, "doc_id", "first_token", "n_tokens") == Counter(
        (doc_id, first_token, min((length or 0) - first_token, 100))
        for doc_id, length, _, _ in rows
        for first_token in range(0, length or 1, 100)
    )
    assert collect_by_key(packed_df.filter("sequence_id IS NULL"), "doc_id").keys() == {
        500,
        501,
    }
    assert to_multiset(packed_df, "*") == to_multiset(
        pack_sequences(df.repartition(5), config), "*"
    )


def test_packing_handles_edge_case_rows_and_empty_input(spark):
    tokenizer = prepare_tokenizer(jobs.COUNTING_TOKENIZER)
    rows = [*enumerate(EDGE_CASE_TEXTS), (20, "one", None), (21, "long " * 20_000)]
    packed_df = pack_documents(make_documents(spark, rows, clashing=True), tokenizer)
    collect_validated_sequences(packed_df, PackingConfig())
    assert to_multiset(packed_df, "doc_id").keys() == {row[:1] for row in rows}
    assert pack_documents(make_documents(spark, []), tokenizer).isEmpty()


def test_packing_efficiency_exceeds_95_percent_on_sample_corpus(spark, medium_tables):
    sequences = collect_validated_sequences(
        jobs.pack_training_sequences(spark, medium_tables), PackingConfig()
    )
    n_tokens = sum(
        chunk["n_tokens"] for sequence in sequences.values() for chunk in sequence
    )
    assert n_tokens / (4096 * len(sequences)) > 0.95
