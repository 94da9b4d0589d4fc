"""Tests for line deduplication against a reference implementation, and the index run lifecycle."""

import random
from collections import Counter

import pytest

from ledgerhawk.errors import ConfigurationError
from ledgerhawk.llm import jobs, jobs_sql, line_dedup
from ledgerhawk.llm.line_dedup import (
    LineIndex,
    LineDedupConfig,
    hash_lines,
    remove_lines,
)
from ledgerhawk.location import Location
from ledgerhawk.plans.materialize import stage
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents,
    reference_line_dedup,
)
from tests.support import assert_matches_sql, get_physical_plan

FOOTER = "É" + "x" * 39


def expected_deduplicated_texts(rows, *thresholds):
    retained_lines = reference_line_dedup(rows, *thresholds)
    return Counter(
        (doc_id, "\n".join(lines)) for (doc_id, _), lines in zip(rows, retained_lines)
    )


def test_job_matches_reference_sql(spark, medium_tables):
    report_df = jobs.report_repeated_lines(spark, medium_tables)
    assert assert_matches_sql(report_df, medium_tables, jobs_sql.REPORT_REPEATED_LINES)


def test_removes_only_duplicate_lines_from_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, FOOTER),
        (21, f"\t{FOOTER.upper()}\r\nown\n"),
    ]
    rows += [
        (None, FOOTER),
        (22, f"a\n{FOOTER}"),
        (22, f"a\n{FOOTER}"),
        (22, f"{FOOTER}\nb"),
    ]
    rows += [
        (23, f"{FOOTER}\nline\n" * 20_000),
        (24, f"{FOOTER}\n{FOOTER}"),
        (25, FOOTER.lower()),
    ]
    rows += [
        (30 + n, f"{FOOTER[:39]}\n" + "four times only " * 3 * (n > 1))
        for n in range(6)
    ]
    documents_df = make_documents(spark, rows, clashing=True)
    result_df = remove_lines(
        documents_df, line_dedup.find_duplicate_lines(documents_df)
    )
    assert to_multiset(
        result_df, "row.doc_id", "kept_text"
    ) == expected_deduplicated_texts(rows)

    deduped_df = line_dedup.rebuild_documents(result_df)
    assert deduped_df.columns == documents_df.columns
    expected = (
        expected_deduplicated_texts(rows)
        - Counter([(20, ""), (0, "")])
        + Counter([(0, None)])
    )
    assert to_multiset(deduped_df, "doc_id", "text") == expected
    assert deduped_df.filter("n_chars != length(text)").isEmpty()


def test_empty_input_returns_no_rows(spark):
    assert line_dedup.drop_repeated_lines(make_documents(spark, [])).isEmpty()


def test_index_compacts_runs_and_handles_restarts_and_replays(spark, out):
    rng = random.Random(0)
    config = LineDedupConfig(min_chars=3, min_documents=4)
    line_ids_by_doc = [
        [int(rng.paretovariate(0.6)) for _ in range(6)] for _ in range(70)
    ]
    rows = [
        (n, "\n".join(f"line {line_id}" for line_id in line_ids))
        for n, line_ids in enumerate(line_ids_by_doc)
    ]
    documents_df = make_documents(spark, rows)
    index_location = Location(spark, out / "line index")
    lines_df = stage(hash_lines(documents_df, config))
    for batch in (3, 0, 4, 0, 1, 2, 3):
        index = LineIndex(index_location, config, fanout=2)
        index.add(f"batch {batch}", lines_df.filter(f"doc_id % 5 = {batch}"))

    assert [run["level"] for run in index.runs] == [2, 0]
    result_df = remove_lines(documents_df, index.surplus(lines_df))
    assert to_multiset(
        result_df, "row.doc_id", "kept_text"
    ) == expected_deduplicated_texts(rows, 3, 4)

    older_lines_df = stage(
        hash_lines(make_documents(spark, [(-1, "line 1\nnew line")]), config)
    )
    assert index.unsettled(older_lines_df).count() == 1
    plan = get_physical_plan(index.unsettled(older_lines_df))
    assert plan.count("SortMergeJoin") == plan.count("Bucketed: true") == 2
    with pytest.raises(ConfigurationError):
        LineIndex(index_location, LineDedupConfig())
