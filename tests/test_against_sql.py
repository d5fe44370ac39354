"""Check that every job with a SQL equivalent exactly matches the DuckDB result.

Spark query planning dominates runtime on data this small, so the jobs for each input run concurrently.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from tallyhouse.catalog import JOBS, REPORTS
from tallyhouse.functions.money import MEASURE
from tallyhouse.plain_sql import STATEMENT_PATHS, load_sql
from tallyhouse.plans.warehouse import run_warehouse
from tallyhouse.sources.landing import Landing
from tallyhouse.store.warehouse import Warehouse
from tests.compare import LARGE_DATA_CONF, assert_rows_match_sql, rows

JOBS_WITH_SQL = [name for name in JOBS if name in STATEMENT_PATHS]


def run_selected_jobs(request, fixture_name, spark, source):
    """Run the jobs that the selected tests need from `fixture_name`; return a (columns, rows) future per job."""

    def run_job(name):
        result_df = JOBS[name](spark, source)
        assert MEASURE not in dict(result_df.dtypes).values()
        return result_df.columns, rows(result_df)

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if fixture_name in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in dict.fromkeys(job_names)}


@pytest.fixture(scope="module")
def sample_dir(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module", params=["sample_dir", "messy_dir", "empty_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def from_feeds(request, spark, source_dir, messy_dir):
    session = spark.newSession()
    for setting in LARGE_DATA_CONF.items() if source_dir == messy_dir else ():
        session.conf.set(*setting)
    return run_selected_jobs(request, "from_feeds", session, source_dir)


@pytest.fixture(scope="module")
def loaded_in_two_runs(spark, sample_dir, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("loaded")))
    for as_of in (date(2024, 4, 1), None):
        run_warehouse(warehouse, Landing(spark, sample_dir, as_of))
    return warehouse


@pytest.fixture(scope="module")
def from_stored_tables(request, spark, loaded_in_two_runs):
    return run_selected_jobs(request, "from_stored_tables", spark, loaded_in_two_runs)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_feeds(source_dir, from_feeds, name):
    assert_rows_match_sql(*from_feeds[name].result(), source_dir, load_sql(name))


@pytest.mark.parametrize("name", [name for name in JOBS_WITH_SQL if name in REPORTS])
def test_report_matches_sql_on_stored_tables(sample_dir, from_stored_tables, name):
    assert_rows_match_sql(
        *from_stored_tables[name].result(), sample_dir, load_sql(name)
    )


@pytest.mark.parametrize(
    "name", [name for name in REPORTS if name not in JOBS_WITH_SQL]
)
def test_estimates_have_same_schema_and_keys_on_feeds_and_stored_tables(
    spark, sample_dir, loaded_in_two_runs, name
):
    stored_df, raw_df = (
        REPORTS[name](spark, source) for source in (loaded_in_two_runs, sample_dir)
    )
    key_columns = [
        column for column, dtype in raw_df.dtypes if dtype in ("string", "date")
    ]
    assert stored_df.dtypes == raw_df.dtypes
    assert rows(stored_df, *key_columns) == rows(raw_df, *key_columns) != []
