"""Approximate queries stay within their error bounds; plans avoid the slow shapes."""

from __future__ import annotations

import io
import os
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from cleanmart import jobs
from cleanmart.plans.build import Models
from tests.conftest import data_root


@pytest.fixture(scope="module")
def sf001():
    return os.path.join(data_root(), "sf0.01")


def test_approx_distinct_employees_within_bounds(spark, sf001):
    approx = {r.project_id: r.approx_employees for r in jobs.approx_distinct_employees_per_project(spark, sf001).collect()}
    exact = {r.project_id: r.distinct_employees for r in Models.from_dir(spark, sf001).agg_hours_per_project.collect()}
    assert approx.keys() == exact.keys()
    for pid, n in exact.items():
        if n <= 100:
            assert approx[pid] == n, pid
        else:
            assert abs(approx[pid] - n) <= 0.05 * n, pid


def test_approx_percentiles_within_rank_bounds(spark, sf001):
    fact = Models.from_dir(spark, sf001).fct_timesheets
    approx = {r.project_id: (r.p50_hours, r.p90_hours) for r in jobs.approx_hours_percentiles_per_project(spark, sf001).collect()}
    values = fact.groupBy("project_id").agg(F.sort_array(F.collect_list("hours")).alias("h")).collect()
    for r in values:
        hs = r.h
        n = len(hs)
        for q, got in zip((0.5, 0.9), approx[r.project_id]):
            assert got in hs
            exact_rank = next(i for i, v in enumerate(hs, 1) if i >= q * n)
            lo = sum(1 for v in hs if v < got) + 1
            hi = sum(1 for v in hs if v <= got)
            assert lo - 0.01 * n <= exact_rank <= hi + 0.01 * n


def test_approx_column_profile_within_bounds(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "timesheets.parquet"))
    prof = {r.column_name: r for r in jobs.approx_raw_column_profile(spark, sf001).collect()}
    n = raw.count()
    for c in raw.columns:
        exact = raw.where(F.col(c).isNotNull()).select(c).distinct().count()
        assert prof[c].rows == n
        assert prof[c].nulls == raw.where(F.col(c).isNull()).count()
        assert abs(prof[c].approx_distinct - exact) <= 0.05 * exact


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "name",
    ["stage_timesheets", "hours_per_project", "hours_per_project_monthly", "timesheet_dispositions",
     "late_rows_by_month", "check_cleaner_disagreements", "conflicting_duplicates"],
)
def test_plans_have_no_python_or_cartesian_steps(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for bad in ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)
    assert "PushedFilters" in plan or "ReadSchema" in plan
