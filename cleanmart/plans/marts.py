"""Marts: the accepted fact set, two dimensions, the fact and the reports built on it.

Shapes kept on purpose for scale:

* the fact is resolved and enriched with two inner joins to the dimensions (whose key sets equal
  the staged ones), instead of two semi-joins followed by two left joins;
* every report aggregates the fact and never joins it again: rollups carry the dimension
  attributes that the fact already holds;
* the economics report joins the per-project rollup, not the fact, to the project dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cleanmart.functions import month_start, safe_ratio
from cleanmart.operators.clean import nullify_negative
from cleanmart.operators.ranking import global_rank
from cleanmart.operators.star import attach_rollup, enrich_fact, fill_measures, keep_resolved, rollup
from cleanmart.plans.staging import STAGED_COLUMNS

FACT_COLUMNS = [
    "timesheet_id",
    "employee_id",
    "employee_name",
    "employee_role",
    "project_id",
    "project_name",
    "project_budget",
    "date",
    "hours",
]

EMPLOYEE_ATTRS = {"employee_name": "name", "employee_role": "role"}
PROJECT_ATTRS = {"project_name": "project_name", "project_budget": "budget"}


def accept_timesheets(staged: DataFrame, stg_employees: DataFrame, stg_projects: DataFrame) -> DataFrame:
    """Staged rows whose employee and project exist (exact text); a NULL project never matches."""
    return keep_resolved(staged, [(stg_employees, "employee_id"), (stg_projects, "project_id")]).select(
        *STAGED_COLUMNS
    )


def dim_projects(stg_projects: DataFrame) -> DataFrame:
    """Staged projects with negative budgets made NULL (zero is a valid budget)."""
    return nullify_negative(stg_projects.select("project_id", "project_name", "budget"), "budget")


def dim_employees(stg_employees: DataFrame) -> DataFrame:
    return stg_employees.select("employee_id", "name", "role")


def fct_timesheets(accepted: DataFrame, dim_emp: DataFrame, dim_proj: DataFrame) -> DataFrame:
    """Accepted rows with employee name and role and project name and budget (left joins)."""
    out = enrich_fact(
        accepted,
        [(dim_emp, "employee_id", EMPLOYEE_ATTRS), (dim_proj, "project_id", PROJECT_ATTRS)],
        how="left",
    )
    return out.select(*FACT_COLUMNS)


def resolve_and_enrich(staged: DataFrame, dim_emp: DataFrame, dim_proj: DataFrame) -> DataFrame:
    """The fact straight from staged rows: two inner joins both resolve and enrich.

    Equal to ``fct_timesheets(accept_timesheets(...))`` because each dimension holds exactly the
    staged key set, one row per key.
    """
    out = enrich_fact(
        staged,
        [(dim_emp, "employee_id", EMPLOYEE_ATTRS), (dim_proj, "project_id", PROJECT_ATTRS)],
        how="inner",
    )
    return out.select(*FACT_COLUMNS)


def agg_hours_per_project(fact: DataFrame) -> DataFrame:
    """Per active project: entries, exact hours total and distinct employees.

    The project name depends on the project id in the fact, so it is a grouping column rather than
    an aggregate: every aggregation buffer stays numeric and Spark can aggregate by hashing.
    """
    out = rollup(
        fact,
        ["project_id", "project_name"],
        count_as="timesheet_count",
        sums={"total_hours": "hours"},
        distinct_counts={"distinct_employees": "employee_id"},
    )
    return out.select("project_id", "project_name", "timesheet_count", "total_hours", "distinct_employees")


def agg_hours_per_project_monthly(fact: DataFrame) -> DataFrame:
    """Per project and calendar month (first day); months without hours are absent."""
    out = rollup(
        fact,
        [F.col("project_id"), F.col("project_name"), month_start("date").alias("month")],
        count_as="timesheet_count",
        sums={"total_hours": "hours"},
        distinct_counts={"distinct_employees": "employee_id"},
    )
    return out.select(
        "project_id", "project_name", "month", "timesheet_count", "total_hours", "distinct_employees"
    )


def rpt_project_economics(dim_proj: DataFrame, per_project: DataFrame) -> DataFrame:
    """Every dimension project with budget, hours, headcount and budget per hour.

    ``budget_per_hour`` is the exact quotient rounded half-up to 4 places, NULL when the budget is
    NULL or there are no hours.  The rate assumes the whole budget is labour.
    """
    measures = per_project.select("project_id", "total_hours", "distinct_employees")
    joined = fill_measures(
        attach_rollup(dim_proj, measures, "project_id"),
        {"total_hours": "decimal(12,2)", "distinct_employees": "int"},
    )
    return joined.select(
        "project_id",
        "project_name",
        "budget",
        "total_hours",
        "distinct_employees",
        safe_ratio("budget", "total_hours").alias("budget_per_hour"),
    )


def hours_per_employee(fact: DataFrame) -> DataFrame:
    out = rollup(
        fact,
        ["employee_id", "employee_name", "employee_role"],
        count_as="timesheet_count",
        sums={"total_hours": "hours"},
        distinct_counts={"distinct_projects": "project_id"},
        extra=[F.min("date").alias("first_date"), F.max("date").alias("last_date")],
    )
    return out.select(
        "employee_id",
        "employee_name",
        "employee_role",
        "timesheet_count",
        "total_hours",
        "distinct_projects",
        "first_date",
        "last_date",
    )


def hours_per_employee_monthly(fact: DataFrame) -> DataFrame:
    out = rollup(
        fact,
        [F.col("employee_id"), month_start("date").alias("month")],
        count_as="timesheet_count",
        sums={"total_hours": "hours"},
        distinct_counts={"distinct_projects": "project_id"},
    )
    return out.select("employee_id", "month", "timesheet_count", "total_hours", "distinct_projects")


def hours_per_role_monthly(fact: DataFrame) -> DataFrame:
    """Per role text (NULL and unlisted roles are groups of their own) and month."""
    out = rollup(
        fact,
        [F.col("employee_role"), month_start("date").alias("month")],
        count_as="timesheet_count",
        sums={"total_hours": "hours"},
        distinct_counts={"distinct_employees": "employee_id"},
    )
    return out.select("employee_role", "month", "timesheet_count", "total_hours", "distinct_employees")


def project_burn_down(monthly: DataFrame, dim_proj: DataFrame) -> DataFrame:
    """Per project and active month: the month's hours and the running total, beside the budget.

    The window is partitioned by project and holds one row per active month, so its size is
    bounded by the calendar span, not by the number of timesheets.
    """
    w = Window.partitionBy("project_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    cum = monthly.select(
        "project_id",
        "month",
        "total_hours",
        F.sum("total_hours").over(w).cast("decimal(12,2)").alias("cumulative_hours"),
    )
    budgets = dim_proj.select("project_id", "budget")
    return cum.join(budgets, on="project_id", how="left").select(
        "project_id", "month", "total_hours", "cumulative_hours", "budget"
    )


def rank_projects_by_hours(per_project: DataFrame) -> DataFrame:
    """Rank by total hours (ties share a rank, the next rank skips) and share of all hours."""
    base = per_project.select("project_id", "total_hours")
    ranked = global_rank(base, "total_hours", descending=True, rank_col="hours_rank")
    # The grand total is one row: joined on a constant key, it is broadcast at a fixed size.
    grand = base.agg(F.sum("total_hours").cast("double").alias("_grand")).withColumn("_k", F.lit(0))
    out = ranked.withColumn("_k", F.lit(0)).join(F.broadcast(grand), on="_k", how="inner")
    share = F.when(F.col("_grand") != 0, F.col("total_hours").cast("double") / F.col("_grand"))
    return out.select("project_id", "total_hours", F.col("hours_rank").cast("int"), share.alias("share"))


def idle_projects(economics: DataFrame) -> DataFrame:
    """Dimension projects with no accepted hours at all."""
    return economics.where(F.col("total_hours") == 0).select("project_id", "project_name", "budget")
