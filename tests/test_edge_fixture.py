"""The cleaning, check and report rules on a small hand-made fixture with one case per rule."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cleanmart import jobs
from cleanmart.operators.contracts import publish_contracted
from cleanmart.plans.build import CONTRACTS, Models
from cleanmart.plans import marts
from cleanmart.sources.store import scan_table

LOADED = dt.datetime(2023, 4, 1, 12, 0, 0)

PROJECTS = [
    ("P1", "Atlas", "1000"),
    ("P1", "Atlas", "1000"),
    ("P2", None, "10-20"),
    ("P3", "Comet", "-1"),
    ("P4", "Delta", None),
    ("P5", "Echo", "0"),
    (None, "Ghost", "5"),
]
EMPLOYEES = [
    ("E1", "Ann", "Data Engineer"),
    ("E1", "Ann", "Data Engineer"),
    ("E2", None, "Intern"),
    ("E3", "Zoë", None),
    (None, "Nobody", "Data Analyst"),
]
TIMESHEETS = [
    ("E1", "P1", "05/03/2023", "8"),
    ("E1", "P1", "05/03/2023", "8"),
    ("E2", "P1", "2023-03-06", "24"),
    ("E1", "P1", "12-Feb-98", "0.005"),
    ("E3", "P2", "7/3/2023", "7.5"),
    ("E1", "P5", "08/03/2023", "24.004"),
    ("E1", "P1", "09/03/2023", "0.004"),
    ("E1", "P1", "10/03/2023", "0"),
    ("E1", "P1", "11/03/2023", "n/a"),
    ("E1", "P1", "30/02/2023", "8"),
    (None, "P1", "12/03/2023", "8"),
    ("E1", None, "09/03/2023", "8"),
    ("E9", "P1", "13/03/2023", "8"),
    ("E1", "P9", "14/03/2023", "8"),
    ("E2", "P2", "15/03/2023", "-1"),
    ("E2", "P2", "15/03/2023", "6"),
]


def _write(spark, folder, name, rows, cols):
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    df = df.withColumn("source_file", F.lit(f"{name}.csv")).withColumn("loaded_at", F.lit(LOADED))
    df.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def make_inputs(spark, folder, timesheets=TIMESHEETS, projects=PROJECTS, employees=EMPLOYEES):
    _write(spark, folder, "projects", projects, ["project_id", "project_name", "budget"])
    _write(spark, folder, "employees", employees, ["employee_id", "name", "role"])
    _write(spark, folder, "timesheets", timesheets, ["employee_id", "project_id", "date", "hours"])
    return folder


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    return make_inputs(spark, str(tmp_path_factory.mktemp("edge")))


def test_staged_and_accepted_rows(spark, edge):
    staged = {(r.employee_id, r.project_id, r.date): r for r in jobs.stage_timesheets(spark, edge).collect()}
    assert len(staged) == 8
    first = staged[("E1", "P1", dt.date(2023, 3, 5))]
    assert first.timesheet_id == "13292a7d92a436d15a4d437f275d5193"
    assert staged[("E1", "P1", dt.date(1998, 2, 12))].hours == Decimal("0.01")
    assert staged[("E1", "P5", dt.date(2023, 3, 8))].hours == Decimal("24.00")
    assert staged[("E1", None, dt.date(2023, 3, 9))].timesheet_id == "2a35bc94f6d074cbf228eea82d0948fa"
    assert ("E2", "P2", dt.date(2023, 3, 15)) not in staged
    assert jobs.accept_timesheets(spark, edge).count() == 5
    assert jobs.hours_per_project_monthly(spark, edge).count() == 4


def test_dedup_after_parsing_keeps_the_valid_twin(spark, edge):
    rows = jobs.stage_timesheets_dedup_parsed(spark, edge).collect()
    kept = [r for r in rows if (r.employee_id, r.project_id) == ("E2", "P2")]
    assert [r.hours for r in kept] == [Decimal("6.00")]


def test_source_check_counts(spark, edge):
    got = {r.check_name: r.failures for r in jobs.run_source_checks(spark, edge).collect()}
    order = [
        "check_project_id_unique", "check_project_id_not_null", "check_project_name_not_null",
        "check_project_budget_valid", "check_employee_id_unique", "check_employee_id_not_null",
        "check_employee_name_not_null", "check_employee_role_not_null", "check_employee_role_accepted",
        "check_timesheet_key_unique", "check_timesheet_employee_not_null", "check_timesheet_employee_known",
        "check_timesheet_project_not_null", "check_timesheet_project_known", "check_timesheet_date_parseable",
        "check_timesheet_hours_in_range",
    ]
    assert [got[n] for n in order] == [1, 1, 1, 3, 1, 1, 1, 1, 1, 2, 1, 1, 1, 1, 1, 4]


def test_economics_report(spark, edge):
    rows = {r.project_id: r for r in jobs.project_economics(spark, edge).collect()}
    assert sorted(rows) == ["P1", "P2", "P3", "P4", "P5"]
    want = {
        "P1": (Decimal("1000.00"), Decimal("32.01"), 2, Decimal("31.2402")),
        "P2": (None, Decimal("7.50"), 1, None),
        "P3": (None, Decimal("0.00"), 0, None),
        "P4": (None, Decimal("0.00"), 0, None),
        "P5": (Decimal("0.00"), Decimal("24.00"), 1, Decimal("0.0000")),
    }
    for pid, (budget, hours, emps, bph) in want.items():
        r = rows[pid]
        assert (r.budget, r.total_hours, r.distinct_employees, r.budget_per_hour) == (budget, hours, emps, bph)
    idle = {r.project_id for r in jobs.idle_projects(spark, edge).collect()}
    assert idle == {"P3", "P4"}


def test_stored_order_of_reports(spark, edge):
    hours = [r.total_hours for r in jobs.hours_per_project(spark, edge).collect()]
    assert hours == sorted(hours, reverse=True)
    keys = [r.project_id for r in jobs.project_economics(spark, edge).collect()]
    assert keys == sorted(keys)


def test_one_day_spelled_twice_breaks_the_fact_key(spark, tmp_path):
    folder = make_inputs(spark, str(tmp_path), timesheets=TIMESHEETS + [("E1", "P1", "2023-03-05", "8")])
    assert {r.check_name: r.failures for r in jobs.run_source_checks(spark, folder).collect()}[
        "check_timesheet_key_unique"
    ] == 2
    with pytest.raises(jobs.ContractViolation):
        jobs.build_fact_timesheets(spark, folder)
    collisions = jobs.surrogate_key_collisions(spark, folder).collect()
    assert [(r.rows, r.accepted_rows) for r in collisions] == [(2, 2)]


def test_failed_contract_keeps_the_earlier_table(spark, tmp_path):
    m = Models.from_dir(spark, make_inputs(spark, str(tmp_path / "in")))
    target = str(tmp_path / "wh")
    assert publish_contracted(m.dim_projects, target, CONTRACTS["dim_projects"]).published
    broken = m.dim_projects.unionByName(m.dim_projects.limit(1))
    status = publish_contracted(broken, target, CONTRACTS["dim_projects"])
    assert not status.published and not status.key_ok
    assert scan_table(spark, target, "marts", "dim_projects").count() == 5
    wrong_type = m.dim_projects.withColumn("budget", F.col("budget").cast("double"))
    assert not publish_contracted(wrong_type, target, CONTRACTS["dim_projects"]).schema_ok


def test_exact_rate_rounds_half_up(spark):
    df = spark.createDataFrame([(Decimal("0.57"), Decimal("8"))], "b decimal(12,2), h decimal(12,2)")
    from cleanmart.functions import safe_ratio

    assert df.select(safe_ratio("b", "h")).first()[0] == Decimal("0.0713")


def test_clean_and_header_only_inputs_pass_every_check(spark, tmp_path):
    clean = make_inputs(
        spark,
        str(tmp_path / "clean"),
        timesheets=[("E1", "P1", "05/03/2023", "8")],
        projects=[("P1", "Atlas", "1000")],
        employees=[("E1", "Ann", "Data Engineer")],
    )
    assert {r.status for r in jobs.run_source_checks(spark, clean).collect()} == {"pass"}
    assert jobs.validation_issues_report(spark, clean).count() == 0
    empty = make_inputs(spark, str(tmp_path / "empty"), timesheets=[], projects=[], employees=[])
    assert {r.failures for r in jobs.run_source_checks(spark, empty).collect()} == {0}


def test_check_rejects_lenient_spellings_spark_would_accept(spark, tmp_path):
    folder = make_inputs(
        spark,
        str(tmp_path),
        timesheets=[
            ("E1", "P1", "2023-03-05 junk", "8d"),
            ("E1", "P1", "2023-03-06 09:00:00", "0x1p3"),
            ("E1", "P1", "2022/07/14", "NaN"),
        ],
    )
    dates = {r.date for r in jobs.check_timesheet_date_parseable(spark, folder).collect()}
    assert dates == {"2023-03-05 junk"}
    hours = {r.hours for r in jobs.check_timesheet_hours_in_range(spark, folder).collect()}
    assert hours == {"8d", "0x1p3", "NaN"}


# CSV sources and sinks --------------------------------------------------------------------------


def test_fact_and_its_rollups_balance(spark, edge):
    m = Models.from_dir(spark, edge)
    fact = m.fct_timesheets
    total = fact.agg(F.sum("hours")).first()[0]
    assert m.agg_hours_per_project.agg(F.sum("total_hours")).first()[0] == total
    assert m.agg_hours_per_project_monthly.agg(F.sum("total_hours")).first()[0] == total
    assert marts.rank_projects_by_hours(m.agg_hours_per_project).agg(F.sum("share")).first()[0] == pytest.approx(1.0)


def test_a_result_stays_readable_when_its_table_is_stored_again(spark, edge):
    first = jobs.check_timesheet_employee_not_null(spark, edge)
    rows = sorted(map(str, first.collect()))
    jobs.run_source_checks(spark, edge)
    assert sorted(map(str, first.collect())) == rows
