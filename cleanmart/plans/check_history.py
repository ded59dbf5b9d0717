"""What the source checks would have reported at the end of every day with a delivery.

Running all checks again for each day would read the raw tables once a day.  Instead each check says on which day
a failure began, and on which it ended, if it can; adding these up over time gives every day's count in one pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cleanmart.operators.checks import Check
from cleanmart.plans.audit import SOURCE_CHECKS
from cleanmart.plans.staging import ALLOWED_ROLES, GROUPING_KEY

# The columns behind the checks that look at more than one row.
UNIQUE_KEYS = {
    "check_project_id_unique": ["project_id"],
    "check_employee_id_unique": ["employee_id"],
    "check_timesheet_key_unique": GROUPING_KEY,
}
ACCEPTED_VALUES = {"check_employee_role_accepted": ("role", ALLOWED_ROLES)}
PARENTS = {
    "check_timesheet_employee_known": ("employee_id", "employees"),
    "check_timesheet_project_known": ("project_id", "projects"),
}


def _load_date() -> Column:
    """The UTC day of ``loaded_at``, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / F.lit(86_400_000_000)).cast("int"))


def _row_failures(rows: DataFrame, checks: list[Check]) -> DataFrame:
    """Rows that fail by themselves, for all such checks of a table in one scan."""
    counts = rows.groupBy("load_date").agg(*[F.count_if(c.predicate()).alias(c.name) for c in checks])
    each = F.array(*[F.struct(F.lit(c.name).alias("check_name"), F.col(c.name).alias("change")) for c in checks])
    return counts.select("load_date", F.inline(each))


def _repeated_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """A key fails from the day on which its second row arrives.  NULL ids do not count; within a combination NULLs are equal.

    Rows are counted by key and day first, so a window holds one row for each day at most.
    """
    given = rows.where(F.col(keys[0]).isNotNull()) if len(keys) == 1 else rows
    daily = given.groupBy(*keys, "load_date").agg(F.count(F.lit(1)).alias("_n"))
    so_far = F.sum("_n").over(Window.partitionBy(*keys).orderBy("load_date"))
    began = daily.withColumn("_all", so_far).where("_all > 1 AND _all - _n <= 1")
    return began.groupBy("load_date").agg(F.count(F.lit(1)).alias("change"))


def _other_values(rows: DataFrame, column: str, values: list[str]) -> DataFrame:
    """A value outside the list fails from the day on which it first arrives."""
    other = rows.where(F.col(column).isNotNull() & ~F.col(column).isin(values))
    return other.groupBy(column).agg(F.min("load_date").alias("load_date")).groupBy("load_date").agg(F.count(F.lit(1)).alias("change"))


def _orphans(rows: DataFrame, key: str, parents: DataFrame) -> DataFrame:
    """A row whose parent is missing fails until the day on which the parent arrives."""
    daily = rows.where(F.col(key).isNotNull()).groupBy(key, "load_date").agg(F.count(F.lit(1)).alias("_n"))
    first = parents.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("load_date").alias("_known"))
    early = daily.join(first, key, "left").where("_known IS NULL OR _known > load_date")
    begin = F.struct("load_date", F.col("_n").alias("change"))
    end = F.struct(F.col("_known").alias("load_date"), (-F.col("_n")).alias("change"))
    both = early.select(F.inline(F.array(begin, end))).where("load_date IS NOT NULL")
    return both.groupBy("load_date").agg(F.sum("change").alias("change"))


def source_check_history(raw: dict[str, DataFrame]) -> DataFrame:
    """``load_date, check_name, severity, failures, status``: sixteen rows for each UTC day with a delivery.

    Each day's rows are what ``run_source_checks`` gives for all rows loaded until its end.  Rows without a load
    time were never loaded and do not count.
    """
    rows = {t: df.where(F.col("loaded_at").isNotNull()).withColumn("load_date", _load_date()) for t, df in raw.items()}
    parts = []
    for table, df in rows.items():
        if single := [c for c in SOURCE_CHECKS if c.table == table and c.predicate is not None]:
            parts.append(_row_failures(df, single))
    for check in SOURCE_CHECKS:
        df = rows[check.table]
        if check.name in UNIQUE_KEYS:
            found = _repeated_keys(df, UNIQUE_KEYS[check.name])
        elif check.name in ACCEPTED_VALUES:
            found = _other_values(df, *ACCEPTED_VALUES[check.name])
        elif check.name in PARENTS:
            key, parent = PARENTS[check.name]
            found = _orphans(df, key, rows[parent])
        else:
            continue
        parts.append(found.withColumn("check_name", F.lit(check.name)))
    # Each day with a delivery has a row for every check, also if nothing changed on it.
    days = reduce(DataFrame.union, [df.select("load_date").distinct() for df in rows.values()]).distinct()
    names = F.array(*[F.struct(F.lit(c.name).alias("check_name"), F.lit(0).cast("long").alias("change")) for c in SOURCE_CHECKS])
    changes = reduce(DataFrame.unionByName, parts, days.select("load_date", F.inline(names)))
    daily = changes.groupBy("check_name", "load_date").agg(F.sum("change").alias("change"))
    failures = F.sum("change").over(Window.partitionBy("check_name").orderBy("load_date"))  # one row a day
    severity = F.create_map(*[F.lit(v) for c in SOURCE_CHECKS for v in (c.name, c.severity)])[F.col("check_name")]
    out = daily.select("load_date", "check_name", severity.alias("severity"), failures.alias("failures"))
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise(F.col("severity")))
