"""Recover timesheets that were rejected only because an id was mistyped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanmart.functions import surrogate_key
from cleanmart.operators.clean import dedup_by_key, text_order
from cleanmart.plans.staging import NATURAL_KEY, staging_filter, timesheet_survivors, with_typed


def folded_id(c: str) -> Column:
    """The id without surrounding blanks, tabs and line breaks, A-Z as a-z."""
    trimmed = F.btrim(F.col(c), F.lit(" \t\n\r"))
    return F.translate(trimmed, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _with_staged_id(rows: DataFrame, key: str, staged: DataFrame) -> DataFrame:
    """Add ``_<key>``: the id itself if staged, else the only staged id that folds to the same text."""
    known = staged.select(key, F.lit(True).alias("_known"))
    only = staged.groupBy(folded_id(key).alias("_folded")).agg(F.min(key).alias("_only"), F.count("*").alias("_n"))
    joined = rows.join(known, key, "left")
    # Known ids are kept out of the second join, so that a frequent one does not travel again for nothing.
    joined = joined.withColumn("_folded", F.when(F.col("_known").isNull(), folded_id(key)))
    joined = joined.join(only.where("_n = 1").drop("_n"), "_folded", "left")
    return joined.withColumn(f"_{key}", F.when(F.col("_known"), F.col(key)).otherwise(F.col("_only"))).drop(
        "_known", "_folded", "_only"
    )


def recover_mistyped_timesheets(raw: DataFrame, stg_employees: DataFrame, stg_projects: DataFrame) -> DataFrame:
    """Rejected timesheets whose ids fit exactly one known employee and project after all.

    Ids are compared without regard to case and surrounding white space.  A day that the accepted
    timesheets already hold for the repaired ids is not recovered.  Accepted and repaired rows are
    grouped together, the accepted first, so both questions are answered by one aggregate.
    """
    typed = with_typed(timesheet_survivors(raw.select(*NATURAL_KEY, "hours", "loaded_at", "source_file"), None))
    valid = typed.where(staging_filter(typed) & F.col("project_id").isNotNull()).drop("loaded_at", "source_file")
    fixed = _with_staged_id(_with_staged_id(valid, "employee_id", stg_employees), "project_id", stg_projects)
    fixed = fixed.where("_employee_id IS NOT NULL AND _project_id IS NOT NULL").withColumn(
        "_repaired", (F.col("_employee_id") != F.col("employee_id")) | (F.col("_project_id") != F.col("project_id"))
    )
    order = ["_repaired", *text_order("date", "hours", "employee_id", "project_id")]
    first = dedup_by_key(fixed, ["work_date", "_employee_id", "_project_id"], order)
    return first.where("_repaired").select(
        surrogate_key("_employee_id", "_project_id", "work_date").alias("timesheet_id"),
        F.col("_employee_id").alias("employee_id"),
        F.col("_project_id").alias("project_id"),
        F.col("work_date").alias("date"),
        F.col("hours_value").alias("hours"),
        F.col("employee_id").alias("raw_employee_id"),
        F.col("project_id").alias("raw_project_id"),
    )
