"""Staging models: one typed, deduplicated row per key, single-source rejects removed.

Survivor rules (deterministic, independent of file order):

* projects and employees: per non-NULL id, the first row by the remaining CSV columns compared as
  text by code point, NULL last (delivery lineage plays no part);
* timesheets: per raw ``(employee_id, project_id, date text)``, NULLs equal, the first by hours text
  by code point, NULL last; equal hours are settled by the earliest load, then file name.

Timesheets are deduplicated *before* they are typed and filtered, so an invalid copy can win and
take its valid twin with it; ``stage_timesheets_dedup_parsed`` is the variant that filters first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanmart.functions import parse_date, safe_decimal, surrogate_key
from cleanmart.operators.clean import dedup_by_key, drop_null_keys, text_order

# The eight accepted employee roles, exact text.
ALLOWED_ROLES = [
    "Data Engineer",
    "Data Analyst",
    "Backend Engineer",
    "Data Scientist",
    "Product Manager",
    "Analytics Engineer",
    "DevOps Engineer",
    "Project Manager",
]

NATURAL_KEY = ["employee_id", "project_id", "date"]
# The same key in the order used for grouping: sorts spread best when the most varied text leads
# (ids share long prefixes such as 'E000'), so the date text comes first.
GROUPING_KEY = ["date", "employee_id", "project_id"]
STAGED_COLUMNS = ["timesheet_id", "employee_id", "project_id", "date", "hours"]
HOURS_LOW, HOURS_HIGH = 0, 24

# Rejection reasons of a raw timesheet row, in the order they are tested.
OUTCOMES = [
    "duplicate",
    "null_employee",
    "bad_date",
    "bad_hours",
    "null_project",
    "unknown_employee",
    "unknown_project",
    "accepted",
]


# projects and employees ----------------------------------------------------------------------


def project_survivors(raw: DataFrame) -> DataFrame:
    """One raw row per non-NULL project id, raw text kept (``project_id, project_name, budget``)."""
    base = drop_null_keys(raw, ["project_id"]).select("project_id", "project_name", "budget")
    return dedup_by_key(base, ["project_id"], text_order("project_name", "budget"))


def employee_survivors(raw: DataFrame) -> DataFrame:
    """One raw row per non-NULL employee id (``employee_id, name, role``)."""
    base = drop_null_keys(raw, ["employee_id"]).select("employee_id", "name", "role")
    return dedup_by_key(base, ["employee_id"], text_order("name", "role"))


def stage_projects(raw: DataFrame) -> DataFrame:
    """``project_id, project_name, budget decimal(12,2)``; negative budgets survive this step."""
    s = project_survivors(raw)
    return s.select("project_id", "project_name", safe_decimal("budget", 12, 2).alias("budget"))


def stage_employees(raw: DataFrame) -> DataFrame:
    """``employee_id, name, role`` as delivered; unknown and NULL roles stay."""
    return employee_survivors(raw)


# timesheets ----------------------------------------------------------------------------------


def timesheet_survivors(raw: DataFrame, copies_col: str | None = "copies", row_id: list[str] | None = None) -> DataFrame:
    """One raw row per natural key, NULLs equal, with ``copies`` = raw rows sharing the key.

    Keeps every raw column; ``row_id`` names extra columns that identify a raw row and settle
    remaining ties (so that a survivor can be matched back to exactly one raw row).
    """
    order = text_order("hours") + ["loaded_at", "source_file", *(row_id or [])]
    return dedup_by_key(raw, GROUPING_KEY, order, copies_col)


def typed_hours(c: str | Column = "hours") -> Column:
    return safe_decimal(c, 5, 2)


def hours_ok(c: Column) -> Column:
    return (c > F.lit(HOURS_LOW)) & (c <= F.lit(HOURS_HIGH))


def with_typed(df: DataFrame) -> DataFrame:
    """Add ``work_date`` and ``hours_value``: the cleaner's reading of the raw text."""
    return df.withColumn("work_date", parse_date("date")).withColumn("hours_value", typed_hours("hours"))


def staging_filter(df: DataFrame) -> Column:
    """Kept when the employee is known, the date was read and hours are in (0, 24]."""
    return F.col("employee_id").isNotNull() & F.col("work_date").isNotNull() & hours_ok(F.col("hours_value"))


def staged_columns(df: DataFrame) -> DataFrame:
    return df.select(
        surrogate_key("employee_id", "project_id", "work_date").alias("timesheet_id"),
        "employee_id",
        "project_id",
        F.col("work_date").alias("date"),
        F.col("hours_value").alias("hours"),
    )


def stage_timesheets(raw: DataFrame) -> DataFrame:
    """Dedup on the raw natural key, type, filter, add the surrogate key (a NULL project stays).

    Copies with equal hours text are staged alike, so their load time and file need not settle the survivor and
    are not moved or sorted.  Most keys have one row, so grouping them before they move would save little, and
    would sort all rows that a task reads, which are many: raw files are well compressed.
    """
    rows = raw.select(*NATURAL_KEY, "hours").repartition(*GROUPING_KEY)
    typed = with_typed(dedup_by_key(rows, GROUPING_KEY, text_order("hours")))
    return staged_columns(typed.where(staging_filter(typed)))


def stage_timesheets_dedup_parsed(raw: DataFrame) -> DataFrame:
    """Type and filter every raw row first, then keep one row per employee, project and typed date.

    The survivor is the first by raw date text, then raw hours text, so one day spelled two ways
    gives one row and an invalid copy never removes its valid twin.
    """
    typed = with_typed(raw.select(*NATURAL_KEY, "hours"))
    kept = typed.where(staging_filter(typed))
    survivors = dedup_by_key(
        kept.select("employee_id", "project_id", "work_date", "hours_value", "date", "hours"),
        ["work_date", "employee_id", "project_id"],
        text_order("date", "hours"),
    )
    return staged_columns(survivors)


def classify_survivors(
    survivors: DataFrame,
    stg_employees: DataFrame,
    stg_projects: DataFrame,
) -> DataFrame:
    """Survivors with ``work_date``, ``hours_value`` and their ``outcome`` (never 'duplicate').

    The first failing rule names the outcome; unknown ids are those missing from the staged
    dimensions, compared as exact text.
    """
    typed = with_typed(survivors)
    emps = stg_employees.select("employee_id", F.lit(True).alias("_emp_known"))
    projs = stg_projects.select("project_id", F.lit(True).alias("_proj_known"))
    joined = typed.join(emps, on="employee_id", how="left").join(projs, on="project_id", how="left")
    outcome = (
        F.when(F.col("employee_id").isNull(), "null_employee")
        .when(F.col("work_date").isNull(), "bad_date")
        .when(F.col("hours_value").isNull() | ~hours_ok(F.col("hours_value")), "bad_hours")
        .when(F.col("project_id").isNull(), "null_project")
        .when(F.col("_emp_known").isNull(), "unknown_employee")
        .when(F.col("_proj_known").isNull(), "unknown_project")
        .otherwise("accepted")
    )
    return joined.withColumn("outcome", outcome).select(*survivors.columns, "work_date", "hours_value", "outcome")


def timesheet_dispositions(raw: DataFrame, stg_employees: DataFrame, stg_projects: DataFrame) -> DataFrame:
    """``outcome, rows`` for every raw timesheet row; lost dedup copies count as 'duplicate'."""
    surv = timesheet_survivors(raw.select(*NATURAL_KEY, "hours", "loaded_at", "source_file"))
    classified = classify_survivors(surv, stg_employees, stg_projects)
    kept = classified.groupBy("outcome").agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("copies") - 1).alias("lost"))
    # Each survivor also answers for the copies that lost to it.
    both = F.array(F.struct("outcome", "rows"), F.struct(F.lit("duplicate").alias("outcome"), F.col("lost").alias("rows")))
    out = kept.select(F.inline(both)).groupBy("outcome").agg(F.sum("rows").alias("rows"))
    return out.where(F.col("rows") > 0)


RAW_ROW_ID = ["_file", "_row"]


def quarantine_timesheets(raw_with_id: DataFrame, stg_employees: DataFrame, stg_projects: DataFrame) -> DataFrame:
    """Every rejected raw row, unchanged, with ``reason`` (its outcome).

    ``raw_with_id`` carries ``_file`` and ``_row`` identifying each raw row.  The survivors keep
    that identity, so each raw row is matched to its own outcome by a join on a unique key; a
    heavily repeated natural key therefore never gathers in one task.
    """
    raw_cols = [c for c in raw_with_id.columns if c not in RAW_ROW_ID]
    surv = timesheet_survivors(raw_with_id, None, row_id=RAW_ROW_ID)
    classified = classify_survivors(surv, stg_employees, stg_projects).select(*RAW_ROW_ID, "outcome")
    labelled = raw_with_id.join(classified, on=RAW_ROW_ID, how="left")
    reason = F.coalesce(F.col("outcome"), F.lit("duplicate"))
    return labelled.where(reason != "accepted").select(*raw_cols, reason.alias("reason"))
