"""Problems over time: review issues that escalate when nobody resolves them, and months restated after closing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cleanmart.functions import month_start, parse_date
from cleanmart.operators.clean import dedup_by_key, text_order
from cleanmart.plans.analysis import WARN_CHECKS
from cleanmart.plans.marts import accept_timesheets
from cleanmart.plans.staging import stage_timesheets

ESCALATION_DAYS = 30
"""A warning that stays unresolved for so long is an error."""

CLOSING_DAYS = 7
"""A month closes so many days after its last one."""


def review_issues(projects: DataFrame, employees: DataFrame, escalation_days: int = ESCALATION_DAYS) -> DataFrame:
    """One row per issue: when a project or employee began to fail a review check, and when it no longer did.

    At each load an id has the values of its first row by text.  An issue opens with a load that a check flags
    and is resolved by the id's next load that it does not.  ``age_days`` counts whole days up to then, or up to
    the latest load of all while the issue is open; ``severity`` follows from it.
    """
    raw = {"projects": (projects, ["project_name", "budget"]), "employees": (employees, ["name", "role"])}
    parts = []
    for table, (df, values) in raw.items():
        checks = [(name, key, flag) for name, own, key, flag in WARN_CHECKS if own == table]
        key = checks[0][1]
        loads = dedup_by_key(df.where(F.col(key).isNotNull()).select(key, "loaded_at", *values), [key, "loaded_at"], text_order(*values))
        flags = F.array(*[F.struct(F.lit(name).alias("check_name"), flag().alias("flagged")) for name, _, flag in checks])
        parts.append(loads.select(F.col(key).alias("entity_id"), "loaded_at", F.inline(flags)))
    in_time = Window.partitionBy("check_name", "entity_id").orderBy("loaded_at")  # a row for each load of one id
    before = F.coalesce(F.lag("flagged").over(in_time), F.lit(False))
    changes = parts[0].unionByName(parts[1]).withColumn("_before", before).where("flagged != _before")
    issues = changes.withColumn("resolved_at", F.lead("loaded_at").over(in_time)).where("flagged")
    latest = max((df.agg(F.unix_micros(F.max("loaded_at"))).first()[0] or 0 for df, _ in raw.values()), default=0)
    until = F.coalesce(F.unix_micros("resolved_at"), F.lit(latest))
    age = F.floor((until - F.unix_micros("loaded_at")) / 86_400_000_000).cast("int")
    severity = F.when(F.col("age_days") >= escalation_days, "error").otherwise("warn")
    return issues.select("check_name", "entity_id", F.col("loaded_at").alias("opened_at"), "resolved_at", age.alias("age_days")).withColumn("severity", severity)


def _closing(month: Column, days: int) -> Column:
    """The first moment after a month has closed (UTC), in microseconds."""
    return F.unix_date(F.date_add(F.add_months(month, 1), days)).cast("long") * 86_400_000_000


def restated_project_months(
    timesheets: DataFrame, employees: DataFrame, projects: DataFrame, closing_days: int = CLOSING_DAYS
) -> DataFrame:
    """Project months whose accepted timesheets or hours differ now from when the month closed.

    All copies of a timesheet name the same day, so each row can be held against the closing of its own month:
    one pass gives what every month reported, without a build for each.
    """

    def known(table: DataFrame, key: str) -> DataFrame:
        return table.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("loaded_at").alias(f"_{key}"))

    def rollup(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("project_id", month_start("date").alias("month")).agg(
            F.count(F.lit(1)).cast("int").alias(f"{name}_timesheets"), F.sum("hours").cast("decimal(12,2)").alias(f"{name}_hours")
        )

    emps, projs = known(employees, "employee_id"), known(projects, "project_id")
    closing = _closing(month_start(parse_date("date")), closing_days)
    early = stage_timesheets(timesheets.where(F.unix_micros("loaded_at") < closing))
    in_time = F.unix_micros(F.greatest("_employee_id", "_project_id")) < _closing(month_start("date"), closing_days)
    reported = rollup(early.join(emps, "employee_id").join(projs, "project_id").where(in_time), "reported")
    current = rollup(accept_timesheets(stage_timesheets(timesheets), emps, projs), "current")
    both = reported.join(current, ["project_id", "month"], "full_outer")
    columns = {f"{n}_{m}": t for n in ("reported", "current") for m, t in (("timesheets", "int"), ("hours", "decimal(12,2)"))}
    filled = both.select("project_id", "month", *[F.coalesce(c, F.lit(0)).cast(t).alias(c) for c, t in columns.items()])
    return filled.where("reported_timesheets != current_timesheets OR reported_hours != current_hours")
