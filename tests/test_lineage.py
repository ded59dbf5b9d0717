"""Stored tables are rebuilt when something they are built from has changed, and only then."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from cleanmart import jobs
from cleanmart.plans import lineage, refresh
from cleanmart.plans.build import BUILT_TABLES, Models
from cleanmart.session import warehouse_dir
from cleanmart.sources.store import superseded_versions
from cleanmart.sources.tables import read_raw_tables
from tests.conftest import multiset
from tests.test_edge_fixture import TIMESHEETS, make_inputs


def files_below(folder: str) -> set[str]:
    return {os.path.join(d, f) for d, _, files in os.walk(folder) for f in files}


def test_only_tables_behind_a_change_are_built(spark, tmp_path):
    raw = read_raw_tables(spark, make_inputs(spark, str(tmp_path / "in")))
    target = str(tmp_path / "warehouse")
    actions, counts = refresh.refresh_changed(spark, raw, target)
    assert set(actions) == set(BUILT_TABLES) and set(actions.values()) == {"built"}
    before = files_below(target)
    shuffled = {k: df.orderBy(F.rand(3)).repartition(3) for k, df in raw.items()}
    assert refresh.refresh_changed(spark, shuffled, target) == (dict.fromkeys(actions, "kept"), counts)
    assert files_below(target) == before
    twice = raw | {"employees": raw["employees"].unionByName(raw["employees"].limit(1))}
    actions, counts = refresh.refresh_changed(spark, twice, target)
    assert {n for n, a in actions.items() if a == "kept"} == {"stg_projects", "stg_timesheets", "dim_projects"}
    models = Models(twice)
    for name in BUILT_TABLES:
        assert multiset(refresh.stored(spark, target, name).collect()) == multiset(models.table(name).collect()), name


def test_a_changed_definition_changes_what_follows(spark):
    own = lineage.signatures(spark, dict.fromkeys(["projects", "employees", "timesheets"], "x"))
    other = lineage.signatures(
        spark, dict.fromkeys(["projects", "employees", "timesheets"], "x"),
        lambda raw: lineage.staging.stage_timesheets(raw).where("hours > 1"),
    )
    assert {n for n in own if own[n] == other[n]} == {"stg_projects", "stg_employees", "dim_projects", "dim_employees"}


def test_a_withheld_table_is_not_tried_again(spark, tmp_path):
    rows = TIMESHEETS + [("E1", "P1", "2023-03-05", "8")]  # one day spelled two ways breaks the fact's key
    raw = read_raw_tables(spark, make_inputs(spark, str(tmp_path / "in"), timesheets=rows))
    first, _ = refresh.refresh_changed(spark, raw, str(tmp_path / "w"))
    before = files_below(str(tmp_path / "w"))
    second, counts = refresh.refresh_changed(spark, raw, str(tmp_path / "w"))
    withheld = {n for n, a in second.items() if a == "withheld"}
    assert withheld == {n for n, a in first.items() if a == "withheld"} == set(BUILT_TABLES) - set(counts)
    assert "fct_timesheets" in withheld and files_below(str(tmp_path / "w")) == before


def test_reading_queries_write_nothing(spark, tmp_path):
    folder = make_inputs(spark, str(tmp_path))
    target = warehouse_dir(spark, folder)
    lazily = multiset(jobs.approx_distinct_employees_per_project(spark, folder).collect())
    assert not files_below(target)
    jobs.hours_per_project(spark, folder)
    before = files_below(target)
    for job in random.Random(2).sample([jobs.rank_projects_by_hours, jobs.idle_projects, jobs.reconcile_marts, jobs.hours_per_project], 4):
        job(spark, folder).collect()
    assert multiset(jobs.approx_distinct_employees_per_project(spark, folder).collect()) == lazily
    assert files_below(target) == before


def test_reruns_leave_one_version_and_those_still_read(spark, tmp_path):
    folder = make_inputs(spark, str(tmp_path))
    target = warehouse_dir(spark, folder)
    held = jobs.build_fact_timesheets(spark, folder)
    rows = held.count()
    for _ in range(3):
        jobs.refresh_warehouse(spark, folder)
    assert len(superseded_versions(spark, target, "marts", "fct_timesheets")) == 1
    assert held.count() == rows
    assert superseded_versions(spark, target, "staging", "stg_timesheets") == []


def test_mart_checks_cover_a_withheld_fact(spark, odd_dir):
    found = {r.table_name: (r.checks, r.failed) for r in jobs.audit_warehouse(spark, odd_dir).collect()}
    assert len(found) == 5 and sum(n for n, _ in found.values()) == 19
    assert found["fct_timesheets"] == (2, 0)


def test_restated_months_equal_a_build_for_each_month(spark, sf0001):
    raw = read_raw_tables(spark, sf0001)
    found = {(r.project_id, r.month): tuple(r)[2:] for r in jobs.restated_project_months(spark, sf0001).collect()}
    now = Models(raw).int_timesheets_validated.withColumn("month", F.trunc("date", "month")).checkpoint()
    months = [r[0] for r in now.select("month").distinct().orderBy("month").collect()]
    for month in [months[0], months[len(months) // 2], months[-1]]:
        closed = F.date_add(F.add_months(F.lit(month), 1), 7).cast("timestamp")
        then = Models({k: df.where(F.col("loaded_at") < closed) for k, df in raw.items()}).int_timesheets_validated
        sums = [
            {r[0]: (r[1], r[2]) for r in rows.where(F.trunc("date", "month") == F.lit(month)).groupBy("project_id").agg(F.count("*"), F.sum("hours")).collect()}
            for rows in (then, now)
        ]
        expected = {p: (*sums[0].get(p, (0, 0)), *sums[1].get(p, (0, 0))) for p in sums[0].keys() | sums[1].keys() if sums[0].get(p) != sums[1].get(p)}
        assert {p: v for (p, m), v in found.items() if m == month} == expected
