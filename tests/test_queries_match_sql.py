"""Compare each dataset query with its reference SQL, where available, on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward import write_edge_case_dataset
from tests.support import assert_matches_sql, write_dataset
from tillhouse.catalog import get_dataset_queries
from tillhouse.duckdb_sql import SQL_FILES, statement

QUERIES = {
    name: query for name, query in get_dataset_queries().items() if name in SQL_FILES
}


@pytest.fixture(scope="module")
def comparisons(request, spark, samples, tmp_path_factory):
    """Yield futures for the selected comparisons, run concurrently because each leaves most cores idle."""
    dataset_dirs = {
        "sample": f"{samples}/sf0.001",
        "awkward": write_edge_case_dataset(tmp_path_factory.mktemp("awkward")),
        "empty": write_dataset(tmp_path_factory.mktemp("empty")),
    }

    def compare(name, dataset):
        assert_matches_sql(
            QUERIES[name](spark, dataset_dirs[dataset]),
            statement(name),
            dataset_dirs[dataset],
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["dataset"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(comparisons, name, dataset):
    comparisons[name, dataset].result()
