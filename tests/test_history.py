"""Versions of dimension values over time, and repairs of mistyped ids, on small hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cleanmart.plans import history, recovery


def _at(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2023, 4, day, hour)


def test_values_return_and_apply_by_the_end_of_the_day(spark):
    projects = spark.createDataFrame(
        [("P", "A", "10", _at(1)), ("P", "A", "10.00", _at(2)), ("P", "B", None, _at(3, 8)), ("P", "A", "-1", _at(3, 9)),
         ("P", "A", "10", _at(5)), ("P", "Z", "10", _at(5)), (None, "N", "1", _at(1))],
        "project_id string, project_name string, budget string, loaded_at timestamp",
    )
    employees = spark.createDataFrame(
        [("E", None, None, _at(4)), ("E", None, None, _at(6))],
        "employee_id string, name string, role string, loaded_at timestamp",
    )
    versions = history.dimension_history(projects, employees)
    found = {(r.entity_id, r.valid_from.day, r.valid_from.hour): r for r in versions.collect()}
    assert {k: (r["name"], r.budget) for k, r in found.items()} == {
        ("P", 1, 12): ("A", Decimal("10.00")), ("P", 3, 8): ("B", None), ("P", 3, 9): ("A", None),
        ("P", 5, 12): ("A", Decimal("10.00")), ("E", 4, 12): (None, None),
    }
    assert found["P", 3, 8].valid_to == found["P", 3, 9].valid_from and found["P", 5, 12].valid_to is None
    days = [dt.date(2023, 3, 1), dt.date(2023, 4, 2), dt.date(2023, 4, 3), dt.date(2023, 4, 9)]
    accepted = spark.createDataFrame(
        [("t", "E", "P", d, Decimal("1.00")) for d in days + days[:1]],
        "timesheet_id string, employee_id string, project_id string, date date, hours decimal(5,2)",
    )
    fact = history.fact_as_of_work_date(accepted, versions).orderBy("date").collect()
    ten = Decimal("10.00")
    assert [(r.project_name, r.project_budget) for r in fact] == [("A", ten), ("A", ten), ("A", ten), ("A", None), ("A", ten)]


def test_only_unmistakable_ids_are_repaired(spark):
    rows = [
        ("e1 ", "P1", "2023-04-01", "8"),  # repaired
        ("E1", "p1\t", "01/04/2023", "7"),  # the same day again; its date text comes first
        ("E1", "p1", "2023-04-02", "8"),  # already accepted below
        ("E1", "P1", "2/4/2023", "8"),
        ("e2", "P1", "2023-04-01", "8"),  # fits two employees
        ("E9", "P1", "2023-04-01", "8"),
        ("e1", None, "2023-04-01", "8"),
    ]
    raw = spark.createDataFrame(
        [(*r, "f", _at(1)) for r in rows],
        "employee_id string, project_id string, date string, hours string, source_file string, loaded_at timestamp",
    )
    employees = spark.createDataFrame([("E1",), ("E2",), ("E2 ",)], "employee_id string")
    projects = spark.createDataFrame([("P1",)], "project_id string")
    found = recovery.recover_mistyped_timesheets(raw, employees, projects).collect()
    assert [(r.employee_id, r.project_id, r.date, r.hours, r.raw_project_id) for r in found] == [
        ("E1", "P1", dt.date(2023, 4, 1), Decimal("7.00"), "p1\t")
    ]
