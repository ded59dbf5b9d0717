"""The delivery stream equals the reference SQL, however deliveries are split, interleaved or interrupted."""

from __future__ import annotations

import os

import pytest

from cleanmart import jobs
from cleanmart.plans.analysis import read_timesheets_with_row_id
from cleanmart.sources.tables import read_raw_tables
from cleanmart.streaming import reference_sql as ref
from tests.conftest import assert_same_rows, multiset

CASES = {
    "stream_timesheet_ingest": ref.STREAM_TIMESHEET_INGEST_SQL,
    "stream_accept_timesheets": ref.STREAM_ACCEPT_TIMESHEETS_SQL,
    "stream_hours_per_project": ref.STREAM_HOURS_PER_PROJECT_SQL,
    "stream_monthly_hours": ref.STREAM_MONTHLY_HOURS_SQL,
    "stream_check_counts": ref.STREAM_CHECK_COUNTS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_streams_match_reference_sql(spark, sf0001, odd_dir, name):
    for folder in (sf0001, odd_dir):
        first = getattr(jobs, name)(spark, folder)
        assert_same_rows(first, folder, CASES[name])


def test_every_streamed_row_is_staged_or_quarantined(spark, odd_dir):
    staged = jobs.stream_timesheet_ingest(spark, odd_dir)
    quarantine = jobs.stream_timesheet_quarantine(spark, odd_dir)
    raw = spark.read.parquet(os.path.join(odd_dir, "timesheets.parquet"))
    assert staged.count() + quarantine.count() == raw.count()
    duplicates = quarantine.where("reason = 'duplicate'").count()
    assert duplicates == raw.count() - raw.select("employee_id", "project_id", "date").distinct().count()


def _raw(spark, folder):
    return read_raw_tables(spark, folder) | {"timesheets": read_timesheets_with_row_id(spark, folder)}
