"""Check every job whose result can be expressed in SQL against its reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerhawk.sources.tables import TABLE_SCHEMAS
from tests.awkward_tables import write_edge_case_tables
from tests.specifications import JOBS, SPECIFICATIONS
from tests.support import (
    append_table_file,
    assert_matches_sql,
    copy_models,
    get_physical_plan,
    read_table_rows,
)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, spark, small_tables, tmp_path_factory) -> str:
    if request.param == "sample":
        return small_tables
    tables_dir = tmp_path_factory.mktemp(request.param)
    copy_models(small_tables, tables_dir)
    if request.param == "awkward":
        write_edge_case_tables(tables_dir)
    else:
        for table in TABLE_SCHEMAS.keys() - {"stored_models", "stored_trees"}:
            append_table_file(tables_dir, table, [])
    return str(tables_dir)


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected comparisons concurrently, since each mostly waits on tiny Spark stages."""

    def compare_with_sql(name: str) -> None:
        query, excluded_columns = SPECIFICATIONS[name]
        result_df = JOBS[name](spark, data_dir).drop(*excluded_columns)
        assert not any(
            join in get_physical_plan(result_df)
            for join in ("CartesianProduct", "NestedLoopJoin")
        )
        n_rows = assert_matches_sql(result_df, data_dir, query)
        assert n_rows or not read_table_rows(
            data_dir, "txn_history"
        ), "nothing was compared"

    module_tests = (
        test for test in request.session.items if test.module is request.module
    )
    job_names = dict.fromkeys(test.callspec.params["name"] for test in module_tests)
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(compare_with_sql, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SPECIFICATIONS)
def test_job_matches_sql_specification(comparisons, name):
    comparisons[name].result()
