"""Tests for SimHash and Hamming distance search against brute-force reference implementations."""

import random
from collections import Counter
from itertools import combinations

import pytest
import regex
import xxhash

from ledgerhawk.llm import jobs
from ledgerhawk.llm.fingerprints import HammingSearch, simhash
from ledgerhawk.plans.materialize import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    prose,
)
from tests.support import collect_by_key, get_physical_plan


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text):
    terms = set(
        regex.findall(r"[\p{L}\p{M}\p{N}]+|[^\x20\x09-\x0D]", (text or "").lower())
    )
    weighted_hashes = [
        (xxhash.xxh64_intdigest(term.encode(), 42), min(len(term), 12))
        for term in terms
    ]
    bit_sums = (
        sum(w if term_hash >> n & 1 else -w for term_hash, w in weighted_hashes)
        for n in range(64)
    )
    return to_signed_int64(
        sum(1 << n for n, bit_sum in enumerate(bit_sums) if bit_sum > 0)
    )


def test_simhash_matches_reference_without_python_udfs(spark):
    texts = dict(enumerate([*EDGE_CASE_TEXTS, "ab cd", prose(0, 50_000)])) | {
        None: "no id"
    }
    fingerprints_df = simhash(
        make_documents(spark, [*texts.items(), (4, texts[4])], clashing=True)
    )
    assert not any(
        keyword in get_physical_plan(fingerprints_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    expected = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    assert collect_by_key(fingerprints_df, "doc_id", "fingerprint") == expected


def test_small_edit_flips_few_bits(spark):
    text = prose(1, 2_000)
    documents_df = make_documents(
        spark, enumerate([text, replace_random_words(text, 5, 0), prose(2, 2_000)])
    )
    fingerprints = collect_by_key(simhash(documents_df), "doc_id", "fingerprint")
    assert (
        distance(fingerprints[0], fingerprints[1]) <= 6
        and distance(fingerprints[0], fingerprints[2]) >= 16
    )


@pytest.mark.parametrize(
    "search", [HammingSearch(chunk_size=16), HammingSearch(5, n_blocks=7)]
)
def test_hamming_search_finds_each_pair_within_radius_once(spark, search):
    rng = random.Random(0)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    bit_flips = [rng.sample(range(64), rng.randrange(5)) for _ in range(400)]
    values = [
        to_signed_int64(rng.choice(centres) ^ sum(1 << n for n in bits))
        for bits in bit_flips
    ]
    df = create_local_dataframe(
        spark, [{"fingerprint": n} for n in [*values, None]], "fingerprint long"
    )
    pairs = ((*pair, distance(*pair)) for pair in combinations(sorted(set(values)), 2))
    expected_pairs = [pair for pair in pairs if pair[2] <= search.radius]
    assert sorted(search.pairs(df).collect()) == expected_pairs
    counts = collect_by_key(search.neighbour_counts(df), "fingerprint", "n_neighbours")
    assert counts == Counter(value for pair in expected_pairs for value in pair[:2])


def test_job_matches_brute_force_pairs_on_sample_corpus(spark, medium_tables, out):
    pairs = (
        jobs.fingerprint_documents(spark, medium_tables, str(out))
        .drop("distance")
        .collect()
    )
    fingerprints = collect_by_key(
        spark.read.parquet(str(out / "fingerprints")), "doc_id", "fingerprint"
    ).values()
    expected_pairs = [
        pair
        for pair in combinations(sorted(set(fingerprints)), 2)
        if distance(*pair) <= 3
    ]
    assert expected_pairs and sorted(pairs) == expected_pairs


def test_empty_input_returns_no_fingerprints_or_pairs(spark):
    fingerprints_df = simhash(make_documents(spark, []))
    assert (
        fingerprints_df.isEmpty() and HammingSearch().pairs(fingerprints_df).isEmpty()
    )
