"""Tests for the secret scanner. All credentials here are random, synthetic test values."""

import random
import string

import pytest

from ledgerhawk.functions.shaping import alias_columns
from ledgerhawk.llm import jobs
from ledgerhawk.llm.secret_scan import SecretFilter, candidate_features, find_candidates
from ledgerhawk.location import Location
from ledgerhawk.plans.materialize import create_local_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, prose
from tests.support import collect_by_key, get_physical_plan, collect_sorted_rows

FINDING_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)


def generate_labelled_sentences(seed, count):
    """Yield (doc_id, text, path) rows with one candidate each; even IDs contain a credential."""
    rng = random.Random(seed)
    for doc_id in range(count):
        token = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
        )
        digest = "".join(rng.choices("0123456789abcdef", k=40))
        word = prose(rng.random(), 14).replace(" ", "")[: rng.randint(20, 40)]
        secrets = [
            (token, "app.py"),
            (f"token = {digest}", "app.py"),
            (f"pwd={token[:9]}", ".env"),
        ]
        non_secrets = [
            (word, "app.py"),
            (f"commit = {digest}", "app.py"),
            (token, "yarn.lock"),
        ]
        snippet, path = rng.choice(non_secrets if doc_id % 2 else secrets)
        yield doc_id, f"{prose(rng.random(), 8)} {snippet} {prose(rng.random(), 8)}", path


@pytest.fixture(scope="module")
def scan(spark, tmp_path_factory):
    """Run the scan job on held-out documents and return its findings and saved filter."""
    work_dir = tmp_path_factory.mktemp("secrets")
    candidates_df = find_candidates(
        make_documents(spark, generate_labelled_sentences(0, 600))
    )
    labelled_df = candidates_df.selectExpr("*", "doc_id % 2 = 0 AS is_secret")
    labelled_df.write.parquet(f"{work_dir}/findings.parquet")
    make_documents(spark, generate_labelled_sentences(1, 400)).write.parquet(
        f"{work_dir}/documents.parquet"
    )
    findings_df = jobs.scan_for_secrets(spark, str(work_dir), str(work_dir))
    return findings_df, SecretFilter.load(
        Location(spark, work_dir / "secret_filter.json")
    )


def test_finds_candidates_at_exact_offsets(spark):
    pem_block = (
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    )
    values = ["hunter22", "madeUp", "A1b2" * 6, "A1b2" * 6, pem_block]
    values += ["a_very_long_setting_name", "bWFkZSB1cCB0b28=", "c3D4" * 5]
    template = "🙂 é pwd = '{}' db://me:{}@host {} and {}\n{} {}={} {} {}"
    text = template.format(*values[:-1], prose(0, 30_000), values[-1])
    candidates = collect_sorted_rows(
        find_candidates(make_documents(spark, [(1, text), (1, text)])), "start"
    )
    assert [row["value"] for row in candidates] == values
    for row in candidates:
        assert text[row["start"] :].startswith(row["value"] + row["after"])
        assert text[: row["start"]].endswith(row["before"])


def test_computes_candidate_features(spark):
    finding = {"value": "houseAB12zz", "before": "API_KEY = '", "path": "tests/x.py"}
    features = alias_columns(candidate_features(["hou", "house", "tree"]))
    row = (
        create_local_dataframe(spark, [finding], FINDING_SCHEMA)
        .select(*features)
        .first()
    )
    assert row[:3] == pytest.approx([11, 3 / 11, 1 / 11])
    assert row.dictionary_coverage == pytest.approx(5 / 11)
    assert (row.secret_word_next, row.harmless_word_next, row.sample_path) == (1, 0, 1)


def test_random_forest_filters_false_positives_on_held_out_data(scan):
    findings_df, _ = scan
    assert not any(
        keyword in get_physical_plan(findings_df)
        for keyword in ("Python", "Arrow", "Pandas", "UDF")
    )
    hints_by_doc_id = collect_by_key(findings_df, "doc_id", "hint")
    assert len(hints_by_doc_id.keys() ^ set(range(0, 400, 2))) <= 8
    assert max(map(len, hints_by_doc_id.values())) == 4


def test_scan_handles_edge_case_rows_and_empty_input(spark, scan):
    _, secret_filter = scan
    rows = [*enumerate(EDGE_CASE_TEXTS[:-1]), (None, "pwd=x7Kq2Lm9Z", None)]
    findings_df = secret_filter.scan(make_documents(spark, rows, clashing=True))
    assert findings_df.drop("score").collect() == [(None, "", 4, 9, "x")]
    assert secret_filter.scan(make_documents(spark, [])).isEmpty()


@pytest.mark.parametrize("labels, n_upheld", [([], 1), ([True, None], 1), ([False], 0)])
def test_filter_predicts_constant_when_trained_without_both_classes(
    spark, labels, n_upheld
):
    labelled_df = create_local_dataframe(
        spark, [{"is_secret": label} for label in labels], FINDING_SCHEMA
    )
    documents_df = make_documents(spark, [(1, "pwd=x7Kq2Lm9Z")])
    assert SecretFilter.fit(labelled_df).scan(documents_df).count() == n_upheld
