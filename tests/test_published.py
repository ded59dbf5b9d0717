"""Jobs over published tables: mart checks, gated reports, builds from delivered files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cleanmart import jobs
from cleanmart.plans import marts, refresh
from cleanmart.session import warehouse_dir
from cleanmart.sources.store import current_version, publish_table, scan_table
from tests.test_approx_and_plans import _plan
from tests.test_edge_fixture import TIMESHEETS, make_inputs


def test_stored_orphan_fails_its_check(spark, tmp_path):
    folder = make_inputs(spark, str(tmp_path))
    target = warehouse_dir(spark, folder)
    assert {r.status for r in jobs.run_mart_checks(spark, folder).collect()} == {"pass"}
    fact = scan_table(spark, target, "marts", "fct_timesheets")
    stray = fact.limit(1).withColumn("employee_id", F.lit("nobody"))
    publish_table(fact.unionByName(stray), target, "marts", "fct_timesheets")
    assert [r.from_field for r in jobs.check_fact_employee_known(spark, folder).collect()] == ["nobody"]
    graded = {r.check_name: r.status for r in jobs.run_mart_checks(spark, folder).collect()}
    assert graded["check_fact_employee_known"] == "error"


def test_broken_fact_key_keeps_earlier_tables(spark, tmp_path):
    folder = make_inputs(spark, str(tmp_path))
    target = warehouse_dir(spark, folder)
    built = {r.table_name: r.row_count for r in jobs.refresh_warehouse(spark, folder).collect()}
    assert built["fct_timesheets"] == 5 and len(built) == 10
    held = jobs.hours_per_project(spark, folder)
    before = {n: current_version(spark, target, "marts", n) for n in ("fct_timesheets", "agg_hours_per_project")}
    make_inputs(spark, folder, timesheets=TIMESHEETS + [("E1", "P1", "2023-03-05", "8")])
    built = {r.table_name for r in jobs.refresh_warehouse(spark, folder).collect()}
    assert {"dim_projects", "dim_employees"} <= built
    assert not built & {"fct_timesheets", "agg_hours_per_project", "rpt_project_economics"}
    jobs.hours_per_project(spark, folder).collect()
    assert before == {n: current_version(spark, target, "marts", n) for n in before}
    assert held.count() == 3
    bad = jobs.primary_key_violations(spark, folder).collect()
    assert [(r.table_name, r.rows) for r in bad] == [("fct_timesheets", 2)]
    gate = {r.table_name: r for r in jobs.publish_contracted_marts(spark, folder).collect()}
    assert gate["dim_projects"].published
    assert not gate["fct_timesheets"].key_ok and not gate["fct_timesheets"].published
    assert not gate["agg_hours_per_project"].published


def test_project_totals_are_combined_before_rows_move(spark, tmp_path):
    fact = jobs.build_fact_timesheets(spark, make_inputs(spark, str(tmp_path)))
    plan = _plan(marts.agg_hours_per_project(fact)).split("\n\n", 1)[1]
    assert plan.index("partial_sum") < plan.index("hashpartitioning(project_id")


def test_build_from_csv_files(spark, tmp_path):
    files = {
        "projects": "project_id,project_name,budget\nP1,Atlas,1000\n",
        "employees": "employee_id,name,role\nE1,Ann,Data Engineer\n",
        "timesheets": "employee_id,project_id,date,hours\nE1,P1,05/03/2023,8\nE1,P9,06/03/2023,8\n",
    }
    for kind, text in files.items():
        (tmp_path / f"{kind}.csv").write_text(text)
    built = {r.table_name: r.row_count for r in jobs.build_from_csv(spark, str(tmp_path)).collect()}
    assert (built["stg_timesheets"], built["fct_timesheets"], built["rpt_project_economics"]) == (2, 1, 1)


def test_build_from_extracts(spark, sf0001):
    built = {r.table_name: r.row_count for r in jobs.build_from_extracts(spark, sf0001).collect()}
    target = os.path.join(warehouse_dir(spark, sf0001), "from_extracts")
    assert built["stg_timesheets"] == scan_table(spark, target, "staging", "stg_timesheets").count() > 0
    assert set(built) == set(refresh.BUILT_TABLES)


def test_descriptions_are_stored_with_tables(spark, tmp_path):
    folder = make_inputs(spark, str(tmp_path))
    rows = jobs.describe_warehouse(spark, folder).collect()
    assert {r.table_name for r in rows} == set(refresh.BUILT_TABLES)
    assert all(r.table_description and r.column_description for r in rows)
    budget = next(r for r in rows if (r.table_name, r.column_name) == ("dim_projects", "budget"))
    assert (budget.position, budget.data_type, budget.null_rows) == (3, "decimal(12,2)", 3)
    assert {r.null_rows for r in rows if r.table_name == "fct_timesheets" and r.column_name == "timesheet_id"} == {0}


def test_warehouse_from_files_keeps_every_landed_project(spark, sf0001):
    report = jobs.build_warehouse_from_files(spark, sf0001)
    target = os.path.join(warehouse_dir(spark, sf0001), "from_files")
    landed = scan_table(spark, target, "raw", "projects").where("project_id IS NOT NULL")
    assert report.count() == landed.select("project_id").distinct().count() > 0
    hours = scan_table(spark, target, "marts", "fct_timesheets").agg(F.sum("hours")).first()[0]
    assert report.agg(F.sum("total_hours")).first()[0] == hours > 0
