"""Check each job that has equivalent SQL against the DuckDB result of that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from deskspark.catalog import jobs
from deskspark.equivalent_sql import sql_files
from tests.awkward import make_edge_case_tables
from tests.support import SCHEMAS, assert_same_rows, run_sql, write_tables

JOBS = [name for name in jobs() if name in sql_files()]
JOBS_REQUIRING_ROWS = {"chronological_split", "feature_matrix"}


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    return {
        "typical": str(data_root / "sf0.01"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
        ),
        "empty": write_tables(
            tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ())
        ),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected jobs concurrently, since query planning dominates the runtime of small jobs."""

    def run_job_and_sql(tables: str, name: str):
        return jobs()[name](spark, folders[tables]).toArrow(), run_sql(
            name, folders[tables]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            (case["tables"], case["name"]): pool.submit(run_job_and_sql, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", ["typical", "awkward", "empty"])
def test_job_matches_equivalent_sql(results, tables, name):
    if tables == "empty" and name in JOBS_REQUIRING_ROWS:
        assert isinstance(results[tables, name].exception(), ValueError)
    else:
        assert_same_rows(*results[tables, name].result())
