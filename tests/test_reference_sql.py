"""Every job with reference SQL returns exactly the rows the SQL states (as multisets)."""

from __future__ import annotations

import pytest

from cleanmart import jobs
from cleanmart.plans.reference_sql import REFERENCE_SQL
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    assert_same_rows(df, sf0001, REFERENCE_SQL[name])


@pytest.mark.parametrize(
    "name",
    ["stage_timesheets", "timesheet_dispositions", "quarantine_timesheets", "run_source_checks",
     "project_economics", "dimension_conflicts", "conflicting_duplicates", "check_cleaner_disagreements"],
)
def test_odd_rows_match_reference_sql(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    assert_same_rows(df, odd_dir, REFERENCE_SQL[name])
