"""Test that jobs handle empty tables and match the schema and rows of their equivalent SQL."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, run_duckdb_query, to_normalised_arrow
from tickloom import catalog

WITH_SQL = [name for name in catalog.JOBS if catalog.get_equivalent_sql(name)]


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected cases concurrently, since each uses only one core on tables this small."""

    def run_job(job_name: str, data_dir: str) -> pa.Table:
        return to_normalised_arrow(catalog.JOBS[job_name](spark, data_dir))

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("tables", ["recorded", "awkward"])
def test_job_matches_equivalent_sql(request, results, tables, name):
    expected = to_normalised_arrow(
        run_duckdb_query(
            request.getfixturevalue(tables), catalog.get_equivalent_sql(name)
        )
    )
    result = results[name, tables].result()

    assert result.column_names == expected.column_names
    assert result.schema.types == expected.schema.types
    assert expected.num_rows > 0
    assert_same_rows(result, expected)


@pytest.mark.parametrize("name", catalog.JOBS)
@pytest.mark.parametrize("tables", ["empty"])
def test_job_accepts_empty_tables(results, tables, name):
    assert results[name, tables].result().num_rows == 0
