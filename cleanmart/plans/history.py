"""Versions of projects and employees over load time, and the fact as it stood on each work date.

The dimension tables hold one current row per id.  Reports on past periods need the name, role and
budget that were delivered by then, so these models keep every change as an interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cleanmart.functions import safe_decimal
from cleanmart.operators.clean import dedup_by_key, nullify_negative, text_order
from cleanmart.plans.analysis import utc_date
from cleanmart.plans.marts import EMPLOYEE_ATTRS, FACT_COLUMNS

VALUES = ["name", "budget", "role"]


def dimension_history(projects: DataFrame, employees: DataFrame) -> DataFrame:
    """One row per version of a project or employee: its values and when they were in force.

    At each load time an id has the values of its first row by text.  Loads that change nothing extend
    a version; a return to earlier values starts a new one.  The last version has no ``valid_to``.
    Repeated rows are combined before the window, which then holds one row per id and load time.
    """
    p = projects.where("project_id IS NOT NULL").select("project_id", "loaded_at", "project_name", "budget")
    p = dedup_by_key(p, ["project_id", "loaded_at"], text_order("project_name", "budget"))
    p = nullify_negative(p.withColumn("budget", safe_decimal("budget", 12, 2)), "budget").select(
        F.lit("project").alias("entity"), F.col("project_id").alias("entity_id"), F.col("project_name").alias("name"),
        "budget", F.lit(None).cast("string").alias("role"), "loaded_at",
    )
    e = employees.where("employee_id IS NOT NULL").select("employee_id", "loaded_at", "name", "role")
    e = dedup_by_key(e, ["employee_id", "loaded_at"], text_order("name", "role")).select(
        F.lit("employee").alias("entity"), F.col("employee_id").alias("entity_id"), "name",
        F.lit(None).cast("decimal(12,2)").alias("budget"), "role", "loaded_at",
    )
    in_time = Window.partitionBy("entity", "entity_id").orderBy("loaded_at")
    values = F.struct(*VALUES)
    loads = p.unionByName(e).withColumn("_same", F.lag(values).over(in_time).eqNullSafe(values))
    return loads.where(~F.col("_same")).select(
        "entity", "entity_id", *VALUES, F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(in_time).alias("valid_to"),
    )


def _valid_on(days: DataFrame, key: str, versions: DataFrame) -> DataFrame:
    """Add ``_v``, the values in force at the end of ``date`` (UTC), to distinct pairs of ``key`` and ``date``.

    Days before the first version get that one.
    """
    ends = versions.groupBy(F.col("entity_id").alias(key), utc_date("valid_from").alias("_from")).agg(
        F.max_by(F.struct(*VALUES), "valid_from").alias("_v")
    )
    in_time = Window.partitionBy(key).orderBy("_from")
    spans = ends.withColumns(
        {"_until": F.lead("_from").over(in_time), "_first": F.lag("_from").over(in_time).isNull()}
    )
    begun = F.col("_first") | (F.col("date") >= F.col("_from"))
    open_ = F.col("_until").isNull() | (F.col("date") < F.col("_until"))
    return days.join(spans, key).where(begun & open_).select(key, "date", "_v")


def fact_as_of_work_date(accepted: DataFrame, history: DataFrame) -> DataFrame:
    """Accepted timesheets with the employee and project attributes valid on the work date.

    Versions are looked up once for each id and date, not for each row; joining back on both spreads a
    project that holds many rows over its dates.
    """
    out = accepted
    attributes = {
        "employee": ("employee_id", EMPLOYEE_ATTRS),
        "project": ("project_id", {"project_name": "name", "project_budget": "budget"}),
    }
    for entity, (key, names) in attributes.items():
        versions = history.where(F.col("entity") == entity)
        valid = _valid_on(accepted.select(key, "date").distinct(), key, versions)
        valid = valid.select(key, "date", *[F.col(f"_v.{source}").alias(name) for name, source in names.items()])
        out = out.join(valid, [key, "date"])
    return out.select(*FACT_COLUMNS)
