"""Tests for the toxicity model on held-out rows. The abusive sentences are synthetic."""

import zlib

import numpy as np
import pytest

from ledgerhawk.llm import jobs
from ledgerhawk.llm.toxicity import THRESHOLD, ToxicityModel, ToxicityTrainingConfig
from ledgerhawk.location import Location
from ledgerhawk.plans.materialize import create_local_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, to_multiset, make_documents, prose
from tests.support import collect_by_key, read_table_rows


def create_labels_df(spark, labels):
    records = [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in labels]
    return create_local_dataframe(spark, records, "doc_id long, toxic int")


def score_texts(spark, model, *texts):
    scored_df = make_documents(spark, enumerate(texts)).withColumn(
        "score", model.score()
    )
    return [
        score
        for _, score in sorted(collect_by_key(scored_df, "doc_id", "score").items())
    ]


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels in which two identity terms appear only in toxic examples."""
    insults = ["vile", "rotten", "useless", "dimwitted", "loathsome"]
    identity_terms = ["gay", "muslim"]
    toxic_texts = [
        f"{prose(n, 9)}. That {identity_terms[n % 2]} cook is {insults[n % 5]}"
        for n in range(100)
    ]
    clean_texts = [f"{prose(n, 9)}. That cook is kind" for n in range(100, 500)]
    labels_df = create_labels_df(spark, [(n, int(n < 100)) for n in range(500)])
    return (
        make_documents(spark, enumerate(toxic_texts + clean_texts), clashing=True),
        labels_df,
    )


@pytest.fixture(scope="module")
def model(biased):
    return ToxicityModel.fit(*biased)


def test_counterfactuals_prevent_false_positives_on_neutral_mentions(
    spark, biased, model
):
    neutral_texts = ["That gay cook is kind", "A Muslim family moved in"]
    baseline_model = ToxicityModel.fit(*biased, ToxicityTrainingConfig(fairness=0))
    assert min(score_texts(spark, baseline_model, *neutral_texts)) >= THRESHOLD
    assert max(score_texts(spark, model, *neutral_texts)) < 0.05
    toxic_scores = score_texts(
        spark, model, "That gay cook is vile", "That straight cook is vile"
    )
    assert min(toxic_scores) > 0.8 and toxic_scores[0] == pytest.approx(
        toxic_scores[1], abs=0.01
    )


def test_detects_insult_at_end_of_long_text(spark, model):
    padding = prose(1, 100_000)
    clean_score, toxic_score = score_texts(
        spark, model, padding, f"{padding} LOATHSOME!"
    )
    assert clean_score < THRESHOLD <= toxic_score


def test_model_round_trips_and_filter_preserves_edge_case_rows(spark, model, out):
    model.save(Location(spark, out / "model.json"))
    assert ToxicityModel.load(Location(spark, out / "model.json")) == model
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id", None), (4, "one")]
    documents_df = make_documents(
        spark, [*clean_rows, (50, "vile"), (50, "vile")], clashing=True
    )
    expected_df = make_documents(spark, clean_rows, clashing=True)
    assert to_multiset(model.drop_toxic(documents_df), "*") == to_multiset(
        expected_df, "*"
    )


@pytest.mark.parametrize("n_texts", [0, len(EDGE_CASE_TEXTS)])
def test_model_trained_without_toxic_examples_flags_nothing(spark, n_texts):
    labels_df = create_labels_df(
        spark, [(0, 0), (0, 0), (1, None), (2, 7), (None, 1), (99, 1)]
    )
    fitted_model = ToxicityModel.fit(
        make_documents(spark, enumerate(EDGE_CASE_TEXTS[:n_texts])), labels_df
    )
    assert 0 <= max(score_texts(spark, fitted_model, None, "", "anything")) < 0.05


def test_holdout_recall_and_false_positive_rate_meet_targets(spark, medium_tables):
    predictions = collect_by_key(jobs.score_toxicity(spark, medium_tables), "doc_id")
    for doc_id, row in predictions.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert row["predicted"] == (row["score"] >= 0.3)
    labels = read_table_rows(medium_tables, "labels")
    labels = [row for row in labels if predictions[row["doc_id"]]["held_out"]]
    recall, false_positive_rate = (
        np.mean(
            [
                predictions[row["doc_id"]]["predicted"]
                for row in labels
                if row["toxic"] == toxic
            ]
        )
        for toxic in (1, 0)
    )
    assert recall >= 0.6 and false_positive_rate <= 0.03
