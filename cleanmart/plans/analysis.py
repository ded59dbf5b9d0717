"""Data-quality analysis over the raw deliveries: where rows go, why, and how the data is spelled.

Every function here aggregates before it joins: per-key or per-value summaries are built with
partial aggregation first, so a heavily repeated key or value costs one row per task, not one
task for all its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanmart.functions import date_spelling, month_start, parse_date, parse_date_lenient
from cleanmart.operators.checks import hours_in_range_predicate, invalid_budget_predicate
from cleanmart.plans.staging import (
    GROUPING_KEY,
    NATURAL_KEY,
    RAW_ROW_ID,
    classify_survivors,
    employee_survivors,
    hours_ok,
    project_survivors,
    timesheet_survivors,
    typed_hours,
)
from cleanmart.session import path_join
from cleanmart.sources.tables import raw_schema


DAY_HOURS = 24


def read_timesheets_with_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw timesheets plus ``_file`` and ``_row``: the Parquet file and row index of each row."""
    df = spark.read.parquet(path_join(data_dir, "timesheets.parquet"))
    return df.select(
        *raw_schema("timesheets").fieldNames(),
        F.col("_metadata.file_path").alias(RAW_ROW_ID[0]),
        F.col("_metadata.row_index").alias(RAW_ROW_ID[1]),
    )


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))


def _classified(raw_ts: DataFrame, stg_employees: DataFrame, stg_projects: DataFrame) -> DataFrame:
    surv = timesheet_survivors(raw_ts.select(*NATURAL_KEY, "hours", "loaded_at", "source_file"))
    return classify_survivors(surv, stg_employees, stg_projects)


def late_rows_by_month(raw_ts: DataFrame, stg_employees: DataFrame, stg_projects: DataFrame) -> DataFrame:
    """Per work month: accepted rows, those loaded after the month ended, their hours, max delay."""
    acc = _classified(raw_ts, stg_employees, stg_projects).where(F.col("outcome") == "accepted")
    load_day = utc_date("loaded_at")
    month = month_start("work_date")
    late = load_day > F.last_day(F.col("work_date"))
    out = acc.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.coalesce(F.sum(F.when(late, F.col("hours_value"))), F.lit(0)).cast("decimal(12,2)").alias("late_hours"),
        F.max(F.datediff(load_day, F.col("work_date"))).cast("int").alias("max_delay_days"),
    )
    return out.select(
        "month", F.col("rows").cast("bigint"), F.col("late_rows").cast("bigint"), "late_hours", "max_delay_days"
    )


def delivery_file_quality(raw_ts: DataFrame, stg_employees: DataFrame, stg_projects: DataFrame) -> DataFrame:
    """Per delivery file: rows, accepted, duplicates (lost the dedup) and other rejects.

    A survivor carries its own file, so accepted and rejected counts come from the survivors;
    duplicates are the file's remaining rows.
    """
    per_file = raw_ts.groupBy("source_file").agg(
        F.min("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("rows")
    )
    surv = _classified(raw_ts, stg_employees, stg_projects).groupBy("source_file").agg(
        F.count_if(F.col("outcome") == "accepted").alias("accepted"),
        F.count_if(F.col("outcome") != "accepted").alias("rejected"),
    )
    joined = per_file.join(surv, on="source_file", how="left")
    acc = F.coalesce(F.col("accepted"), F.lit(0))
    rej = F.coalesce(F.col("rejected"), F.lit(0))
    return joined.select(
        "source_file",
        "loaded_at",
        F.col("rows").cast("bigint"),
        acc.cast("bigint").alias("accepted"),
        (F.col("rows") - acc - rej).cast("bigint").alias("duplicate"),
        rej.cast("bigint").alias("rejected"),
    )


def conflicting_duplicates(raw_ts: DataFrame) -> DataFrame:
    """Natural keys delivered with more than one hours text (NULL counts), with the kept value."""
    by_hours = raw_ts.groupBy(*GROUPING_KEY, "hours").agg(F.count(F.lit(1)).alias("n"))
    stats = by_hours.groupBy(*GROUPING_KEY).agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("n").alias("rows"),
        F.min(F.struct(F.col("hours").isNull(), "hours")).alias("_first"),
    )
    return stats.where(F.col("variants") > 1).select(
        *NATURAL_KEY, "variants", "rows", F.col("_first.hours").alias("kept_hours")
    )


def overbooked_employee_days(staged: DataFrame, stg_employees: DataFrame, stg_projects: DataFrame) -> DataFrame:
    """Employees and days with more than 24 accepted hours over all projects.

    ``staged`` holds one row per employee, project and day, however often or in whatever spelling the
    day was delivered.
    """
    accepted = staged.join(stg_employees, "employee_id", "left_semi").join(stg_projects, "project_id", "left_semi")
    days = accepted.groupBy("employee_id", "date").agg(
        F.count(F.lit(1)).cast("int").alias("timesheets"), F.sum("hours").cast("decimal(12,2)").alias("total_hours")
    )
    return days.where(F.col("total_hours") > DAY_HOURS)


def surrogate_key_collisions(staged: DataFrame, accepted: DataFrame) -> DataFrame:
    """Staged ids held by several staged rows, with how many of them were accepted."""
    st = staged.groupBy("timesheet_id").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    acc = accepted.groupBy("timesheet_id").agg(F.count(F.lit(1)).alias("accepted_rows"))
    out = st.join(acc, on="timesheet_id", how="left")
    return out.select(
        "timesheet_id",
        F.col("rows").cast("bigint"),
        F.coalesce(F.col("accepted_rows"), F.lit(0)).cast("bigint").alias("accepted_rows"),
    )


def date_format_profile(raw_ts: DataFrame) -> DataFrame:
    """Rows and distinct days per recognised date spelling ('none' for the rest)."""
    by_value = raw_ts.groupBy("date").agg(F.count(F.lit(1)).alias("n"))
    typed = by_value.select(date_spelling("date").alias("format"), parse_date("date").alias("d"), "n")
    out = typed.groupBy("format").agg(
        F.sum("n").alias("rows"),
        F.count_distinct("d").alias("distinct_dates"),
        F.min("d").alias("first_date"),
        F.max("d").alias("last_date"),
    )
    return out.select(
        "format", F.col("rows").cast("bigint"), F.col("distinct_dates").cast("bigint"), "first_date", "last_date"
    )


def check_cleaner_disagreements(raw_ts: DataFrame) -> DataFrame:
    """Raw date and hours values that the audit check and the staging cleaner judge differently."""
    dates = raw_ts.groupBy(F.col("date").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    dates = dates.select(
        F.lit("date").alias("field"),
        "value",
        parse_date_lenient("value").isNotNull().alias("check_passes"),
        parse_date("value").isNotNull().alias("cleaner_keeps"),
        "rows",
    )
    hours = raw_ts.groupBy(F.col("hours").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    hv = typed_hours("value")
    hours = hours.select(
        F.lit("hours").alias("field"),
        "value",
        (~hours_in_range_predicate("value")).alias("check_passes"),
        F.coalesce(hours_ok(hv), F.lit(False)).alias("cleaner_keeps"),
        "rows",
    )
    out = dates.unionByName(hours)
    return out.where(F.col("check_passes") != F.col("cleaner_keeps")).select(
        "field", "value", "check_passes", "cleaner_keeps", F.col("rows").cast("bigint")
    )


def _orphans(child: DataFrame, key: str, parent: DataFrame, kind: str) -> DataFrame:
    stats = child.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("value")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )
    parents = parent.select(F.col(key).alias("value")).where(F.col("value").isNotNull()).distinct()
    return stats.join(parents, on="value", how="left_anti").select(
        F.lit(kind).alias("id_kind"), "value", F.col("rows").cast("bigint"), "first_loaded", "last_loaded"
    )


def orphan_key_summary(raw_ts: DataFrame, raw_emp: DataFrame, raw_proj: DataFrame) -> DataFrame:
    """Timesheet employee and project ids missing from every raw parent row."""
    return _orphans(raw_ts, "employee_id", raw_emp, "employee").unionByName(
        _orphans(raw_ts, "project_id", raw_proj, "project")
    )


def _conflicts(raw: DataFrame, entity: str, key: str, name: str, attr: str, survivors: DataFrame) -> DataFrame:
    stats = raw.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count_distinct(F.struct(name, attr)).alias("variants"),
        F.count(F.lit(1)).alias("rows"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    ).where(F.col("variants") > 1)
    kept = survivors.select(key, F.col(name).alias("kept_name"), F.col(attr).alias("kept_attribute"))
    out = stats.join(kept, on=key, how="inner")
    return out.select(
        F.lit(entity).alias("entity"),
        F.col(key).alias("entity_id"),
        F.col("variants").cast("bigint"),
        F.col("rows").cast("bigint"),
        "kept_name",
        "kept_attribute",
        "first_loaded",
        "last_loaded",
    )


def dimension_conflicts(raw_proj: DataFrame, raw_emp: DataFrame) -> DataFrame:
    """Ids delivered with disagreeing (name, attribute) pairs, and the values the dedup kept."""
    p = _conflicts(raw_proj, "project", "project_id", "project_name", "budget", project_survivors(raw_proj))
    e = _conflicts(raw_emp, "employee", "employee_id", "name", "role", employee_survivors(raw_emp))
    return p.unionByName(e)


# (check name, table, id column, flag) for the warn-level dimension checks.
WARN_CHECKS = [
    ("check_project_name_not_null", "projects", "project_id", lambda: F.col("project_name").isNull()),
    ("check_project_budget_valid", "projects", "project_id", lambda: invalid_budget_predicate("budget")),
    ("check_employee_name_not_null", "employees", "employee_id", lambda: F.col("name").isNull()),
    ("check_employee_role_not_null", "employees", "employee_id", lambda: F.col("role").isNull()),
]


def review_issue_aging(raw_proj: DataFrame, raw_emp: DataFrame) -> DataFrame:
    """Per warn check and flagged id: first and last flagged load, count, and whether still open."""
    raw = {"projects": raw_proj, "employees": raw_emp}
    survivors = {"projects": project_survivors(raw_proj), "employees": employee_survivors(raw_emp)}
    parts = []
    for name, table, key, flag in WARN_CHECKS:
        flagged = raw[table].where(F.col(key).isNotNull() & flag())
        stats = flagged.groupBy(F.col(key).alias("entity_id")).agg(
            F.min("loaded_at").alias("first_seen"),
            F.max("loaded_at").alias("last_seen"),
            F.count(F.lit(1)).alias("flagged_rows"),
        )
        still = survivors[table].select(F.col(key).alias("entity_id"), flag().alias("open"))
        parts.append(
            stats.join(still, on="entity_id", how="left").select(
                F.lit(name).alias("check_name"),
                "entity_id",
                "first_seen",
                "last_seen",
                F.col("flagged_rows").cast("bigint"),
                F.coalesce(F.col("open"), F.lit(False)).alias("open"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# approximate profiles ----------------------------------------------------------------------------

# DataSketches HLL with 2^14 buckets: about 0.8% relative standard error.  Small sets stay in the
# sketch's exact coupon list, so counts in the low hundreds come out exact.
HLL_LG_K = 14


def approx_distinct_employees_per_project(fact: DataFrame) -> DataFrame:
    """Approximate distinct employees per active project from mergeable HLL sketches.

    Each task keeps one compact sketch per project, so a project holding a large share of the
    rows costs one sketch per task in the shuffle rather than one row per distinct employee.
    """
    out = fact.groupBy("project_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("employee_id", HLL_LG_K)).alias("approx_employees")
    )
    return out.select("project_id", F.col("approx_employees").cast("bigint"))


def approx_hours_percentiles_per_project(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of hours per project (values taken from the data).

    ``accuracy`` bounds the rank error to ``1/accuracy`` of a project's rows.
    """
    q = F.percentile_approx("hours", [0.5, 0.9], accuracy)
    out = fact.groupBy("project_id").agg(q.alias("q"))
    return out.select(
        "project_id",
        F.col("q")[0].cast("decimal(5,2)").alias("p50_hours"),
        F.col("q")[1].cast("decimal(5,2)").alias("p90_hours"),
    )


def approx_raw_column_profile(raw_ts: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Rows, exact NULLs and approximate distinct non-NULL values per raw timesheet column.

    One scan computes every column's measures with mergeable sketches (values compared as text);
    the single result row is then unpivoted to one row per column.
    """
    cols = raw_schema("timesheets").fieldNames()
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"_n{i}"),
            F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c).cast("string"), lg_k)).alias(f"_d{i}"),
        ]
    wide = raw_ts.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col("_rows").alias("rows"),
                    F.col(f"_n{i}").alias("nulls"),
                    F.col(f"_d{i}").alias("approx_distinct"),
                )
                for i, c in enumerate(cols)
            ]
        )
    ).alias("s")
    out = wide.select(stacked).select("s.*")
    return out.select(
        "column_name",
        F.col("rows").cast("bigint"),
        F.col("nulls").cast("bigint"),
        F.col("approx_distinct").cast("bigint"),
    )
