"""End-to-end pipeline tests on a fully synthetic corpus with injected data quality issues."""

from collections import Counter

import pytest

import corpus_pipeline
from ledgerhawk.catalog import get_module_jobs
from ledgerhawk.cli import build_parser, get_job_kwargs
from ledgerhawk.llm import jobs
from ledgerhawk.llm.corpus import DOCUMENT_COLUMNS
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents,
    replace_random_words,
    prose,
)
from tests.support import collect_by_key

FOOTER = "All rights reserved by the made-up owner of this page."
TOXIC_DOC_IDS = range(0, 200, 10)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    texts = {n: prose(n, 120) for n in range(200)}
    texts |= {n: f"{texts[n]} numbskull" for n in TOXIC_DOC_IDS}
    texts |= {n: f"{texts[n]}\n{FOOTER}" for n in range(1, 8)}
    texts |= {
        201: texts[11],
        202: replace_random_words(texts[11], 1, 0),
        **dict(enumerate(EDGE_CASE_TEXTS, 300)),
    }
    rows = [(n, text, ["a", "b", "b", "b", None][n % 5]) for n, text in texts.items()]
    documents_df = make_documents(
        spark, [*rows, rows[12], (None, "no id")], clashing=True
    )
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents_df.write.parquet(str(corpus_dir / "documents.parquet"))
    labels_df = spark.range(150).selectExpr("id AS doc_id", "int(id % 10 = 0) AS toxic")
    labels_df.write.parquet(str(corpus_dir / "labels.parquet"))
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, data_dir, out):
    packed_df = corpus_pipeline.run(spark, data_dir, str(out))
    stage_dfs = [
        spark.read.parquet(str(out / name)) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    non_toxic_df, line_deduped_df, near_deduped_df, mixed_df = stage_dfs
    assert {tuple(df.columns) for df in stage_dfs} == {DOCUMENT_COLUMNS}

    input_ids = to_multiset(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )
    assert input_ids - to_multiset(non_toxic_df, "doc_id") == Counter(
        (n,) for n in TOXIC_DOC_IDS
    )
    assert collect_by_key(
        line_deduped_df.filter(line_deduped_df.text.contains(FOOTER)), "doc_id"
    ).keys() == {7}
    dropped_ids = to_multiset(non_toxic_df, "doc_id") - to_multiset(
        near_deduped_df, "doc_id"
    )
    assert dropped_ids == Counter([(201,), (202,), (12,), (None,)])

    copy_counts = to_multiset(mixed_df, "doc_id")
    assert (
        copy_counts.keys() < to_multiset(near_deduped_df, "doc_id").keys()
        and max(copy_counts.values()) == 3
    )
    assert to_multiset(packed_df.filter("first_token = 0"), "doc_id") == copy_counts
    assert (
        max(
            to_multiset(
                packed_df.dropna(subset="sequence_id"), "sequence_id", "doc_id"
            ).values()
        )
        == 1
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_empty_input_with_conflicting_columns(
    spark, data_dir, name, stage
):
    assert stage(spark, make_documents(spark, [], clashing=True), data_dir).isEmpty()


def test_jobs_are_exposed_as_cli_commands():
    argv = ["group_near_duplicates", "/corpus", "--threshold", "0.9"]
    args = build_parser(get_module_jobs(jobs)).parse_args(argv)
    assert get_job_kwargs(args)["likeness"].threshold == 0.9
