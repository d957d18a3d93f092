"""Check that every job with an exact result matches its reference SQL."""

import pytest

from tagloom import catalog
from tests.support import (
    assert_same_rows,
    check_jobs_concurrently,
    batch_job_params,
    collect_dicts,
    run_reference_sql,
)

EXACT_JOBS = sorted(filter(catalog.has_sql, catalog.jobs()))

# JSON string columns, compared ignoring key order and whitespace.
JSON_COLUMNS = {"tag_table_publish": "value", "cdc_table_mirror": "image"}


def assert_job_matches_sql(spark, folder, name):
    expected = run_reference_sql(folder, name)
    assert expected, "the input gives this job nothing to do"
    actual = collect_dicts(catalog.jobs()[name](spark, folder))
    assert_same_rows(actual, expected, JSON_COLUMNS.get(name))


@pytest.mark.parametrize("names", batch_job_params(EXACT_JOBS))
def test_jobs_match_sql_on_sample_data(spark, data_dir, names):
    check_jobs_concurrently(spark, assert_job_matches_sql, data_dir / "sf0.01", names)


@pytest.mark.parametrize("names", batch_job_params(EXACT_JOBS))
def test_jobs_match_sql_on_edge_case_data(spark, awkward_dir, names):
    check_jobs_concurrently(spark, assert_job_matches_sql, awkward_dir, names)
