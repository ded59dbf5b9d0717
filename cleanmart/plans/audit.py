"""The warehouse's declared checks: sixteen on the raw tables, three on the published marts.

Source checks read the raw tables, and no model reads an audit table, so detecting problems and
cleaning them are independent.  Checks grade pass, warn or error; they never block a build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanmart.functions import format_sample, show_null
from cleanmart.operators.checks import (
    Check,
    check_accepted_values,
    check_date_parseable,
    check_hours_in_range,
    check_invalid_budget,
    check_not_null,
    check_relationships,
    check_unique,
    check_unique_natural_key,
    date_parseable_predicate,
    evaluate_checks,
    hours_in_range_predicate,
    invalid_budget_predicate,
    not_null_predicate,
    run_checks,
)
from cleanmart.operators.report import validation_report
from cleanmart.plans.staging import ALLOWED_ROLES, GROUPING_KEY, NATURAL_KEY

_DROP_STG = "dropped in staging"
_REVIEW = "kept in the dimension and flagged for review"


def _not_null(name: str, table: str, column: str, severity: str, id_col: str, note: str) -> Check:
    return Check(
        name=name,
        kind="not_null",
        table=table,
        column=column,
        severity=severity,
        offenders=lambda t: check_not_null(t[table], column),
        sample=lambda df: show_null(id_col),
        how_handled=note,
        predicate=lambda: not_null_predicate(column),
    )


def _unique(name: str, table: str, column: str, note: str) -> Check:
    return Check(
        name=name,
        kind="unique",
        table=table,
        column=column,
        severity="error",
        offenders=lambda t: check_unique(t[table], column),
        sample=lambda df: show_null("unique_field"),
        how_handled=note,
    )


def _known(name: str, table: str, column: str, parent: str, note: str) -> Check:
    return Check(
        name=name,
        kind="relationships",
        table=table,
        column=f"{column} -> {parent}",
        severity="error",
        offenders=lambda t: check_relationships(t[table], column, t[parent], column),
        sample=lambda df: show_null("from_field"),
        how_handled=note,
    )


SOURCE_CHECKS: list[Check] = [
    _unique("check_project_id_unique", "projects", "project_id", "one survivor kept per project id in staging"),
    _not_null("check_project_id_not_null", "projects", "project_id", "error", "project_id", _DROP_STG),
    _not_null("check_project_name_not_null", "projects", "project_name", "warn", "project_id", _REVIEW),
    Check(
        name="check_project_budget_valid",
        kind="invalid_budget",
        table="projects",
        column="budget",
        severity="warn",
        offenders=lambda t: check_invalid_budget(t["projects"], "budget"),
        sample=lambda df: format_sample("%s(%s)", "project_id", "budget"),
        how_handled="kept in the dimension with a NULL budget and flagged for review",
        predicate=lambda: invalid_budget_predicate("budget"),
    ),
    _unique("check_employee_id_unique", "employees", "employee_id", "one survivor kept per employee id in staging"),
    _not_null("check_employee_id_not_null", "employees", "employee_id", "error", "employee_id", _DROP_STG),
    _not_null("check_employee_name_not_null", "employees", "name", "warn", "employee_id", _REVIEW),
    _not_null("check_employee_role_not_null", "employees", "role", "warn", "employee_id", _REVIEW),
    Check(
        name="check_employee_role_accepted",
        kind="accepted_values",
        table="employees",
        column="role",
        severity="error",
        offenders=lambda t: check_accepted_values(t["employees"], "role", ALLOWED_ROLES),
        sample=lambda df: show_null("value_field"),
        how_handled="kept in the dimension with the role as delivered",
    ),
    Check(
        name="check_timesheet_key_unique",
        kind="unique_natural_key",
        table="timesheets",
        column="+".join(NATURAL_KEY),
        severity="error",
        offenders=lambda t: check_unique_natural_key(t["timesheets"], GROUPING_KEY).select(*NATURAL_KEY),
        sample=lambda df: format_sample("%s/%s/%s", *NATURAL_KEY),
        how_handled="one row kept per employee, project and date text in staging",
    ),
    _not_null(
        "check_timesheet_employee_not_null", "timesheets", "employee_id", "error", "employee_id", _DROP_STG
    ),
    _known(
        "check_timesheet_employee_known",
        "timesheets",
        "employee_id",
        "employees",
        "dropped when timesheets are accepted (unknown employee)",
    ),
    _not_null(
        "check_timesheet_project_not_null",
        "timesheets",
        "project_id",
        "error",
        "project_id",
        "dropped when timesheets are accepted (no project)",
    ),
    _known(
        "check_timesheet_project_known",
        "timesheets",
        "project_id",
        "projects",
        "dropped when timesheets are accepted (unknown project)",
    ),
    Check(
        name="check_timesheet_date_parseable",
        kind="date_parseable",
        table="timesheets",
        column="date",
        severity="error",
        offenders=lambda t: check_date_parseable(t["timesheets"], "date"),
        sample=lambda df: show_null("date"),
        how_handled="dropped in staging when no accepted spelling reads the date",
        predicate=lambda: date_parseable_predicate("date"),
    ),
    Check(
        name="check_timesheet_hours_in_range",
        kind="hours_in_range",
        table="timesheets",
        column="hours",
        severity="error",
        offenders=lambda t: check_hours_in_range(t["timesheets"], "hours"),
        sample=lambda df: show_null("hours"),
        how_handled="dropped in staging unless the rounded hours fall in (0, 24]",
        predicate=lambda: hours_in_range_predicate("hours"),
    ),
]


def _mart_known(name: str, child: str, key: str, parent: str) -> Check:
    return Check(
        name=name,
        kind="relationships",
        table=child,
        column=f"{key} -> {parent}",
        severity="error",
        offenders=lambda t: check_relationships(t[child], key, t[parent], key),
        sample=lambda df: show_null("from_field"),
        how_handled="none expected: accepted rows always resolve",
    )


MART_CHECKS: list[Check] = [
    _mart_known("check_fact_employee_known", "fct_timesheets", "employee_id", "dim_employees"),
    _mart_known("check_fact_project_known", "fct_timesheets", "project_id", "dim_projects"),
    _mart_known("check_monthly_project_known", "agg_hours_per_project_monthly", "project_id", "dim_projects"),
]

CHECKS_BY_NAME = {c.name: c for c in SOURCE_CHECKS + MART_CHECKS}


def run_source_checks(spark: SparkSession, raw: dict[str, DataFrame], target: str):
    """Store the sixteen source audit tables and grade them; returns (results, stored offenders)."""
    return evaluate_checks(spark, raw, SOURCE_CHECKS, target)


def run_mart_checks(spark: SparkSession, marts: dict[str, DataFrame], target: str):
    """Store and grade the three foreign-key checks on the marts."""
    return evaluate_checks(spark, marts, MART_CHECKS, target)


def validation_issues_report(results: DataFrame, offenders: dict[str, DataFrame], sample_size: int = 10) -> DataFrame:
    """One summary row per failing source check (see ``operators.report``)."""
    return validation_report(SOURCE_CHECKS, results, offenders, sample_size=sample_size)


CHECKED_TABLES = {
    "check_project_": "projects",
    "check_employee_": "employees",
    "check_timesheet_": "timesheets",
    "check_fact_": "fct_timesheets",
    "check_monthly_": "agg_hours_per_project_monthly",
}
"""Tables by the beginning of their checks' names."""


def summarize_checks(results: DataFrame) -> DataFrame:
    """Per checked table: how many checks passed, warned and failed, and the exit status that follows."""
    table = F.lit(None).cast("string")
    for prefix, name in CHECKED_TABLES.items():
        table = F.when(F.startswith("check_name", F.lit(prefix)), name).otherwise(table)
    counts = {"passed": "pass", "warned": "warn", "failed": "error"}
    out = results.groupBy(table.alias("table_name")).agg(
        F.count(F.lit(1)).cast("int").alias("checks"),
        *[F.count_if(F.col("status") == status).cast("int").alias(c) for c, status in counts.items()],
    )
    return out.withColumn("exit_status", (F.col("failed") > 0).cast("int"))


def run_single_check(spark: SparkSession, tables: dict[str, DataFrame], name: str, target: str) -> DataFrame:
    """Run one declared check, store its audit table and return the stored offenders."""
    chk = CHECKS_BY_NAME[name]
    return run_checks(spark, tables, [chk], target)[name]


def tables_of(name: str) -> list[str]:
    """The tables that a relationship check reads: child and parent."""
    chk = CHECKS_BY_NAME[name]
    return [chk.table, chk.column.rpartition(" -> ")[2]]


def severity_of(name: str) -> str:
    return CHECKS_BY_NAME[name].severity


__all__ = [
    "CHECKS_BY_NAME",
    "MART_CHECKS",
    "SOURCE_CHECKS",
    "run_mart_checks",
    "run_single_check",
    "run_source_checks",
    "severity_of",
    "tables_of",
    "validation_issues_report",
]
