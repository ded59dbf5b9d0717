"""Full rebuild of the warehouse, its exports and its audit.

``refresh_warehouse`` lands nothing; it reads the raw tables and publishes, in dependency order:
staging (``staging`` layer), the accepted set (``intermediate``), dimensions, fact and reports
(``marts``); then it runs the source and mart checks (``audit``), writes the validation report and
exports the fact and the three reports as CSV (``exports``).

Each step reads the stored output of the step before, so every model is computed once and the
query plans stay short.  A table whose contract fails is not written (its earlier version stays),
and the models that depend on it are skipped; check failures never block anything.
"""

from __future__ import annotations

import os
import subprocess
import sys
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanmart.operators.contracts import (
    ContractStatus,
    contract_status,
    enforce_check,
    enforce_primary_key,
    key_text,
    publish_contracted,
    schema_matches,
)
from cleanmart.operators.star import as_lookup
from cleanmart.plans import audit, lineage, staging
from cleanmart.plans.build import BUILT_TABLES, CONTRACTS, Models, stored_order
from cleanmart.plans.lineage import MODELS
from cleanmart.session import WAREHOUSE_CONF, path_join, run_together
from cleanmart.sources.catalog import CATALOG, describe_table
from cleanmart.sources.csvfiles import export_csv, export_single_csv
from cleanmart.sources.store import (
    current_version,
    is_current,
    publish_table,
    read_version,
    scan_table,
    table_exists,
    was_rejected,
)

# Exported tables and their row order; the fact has none.
EXPORTS = {
    "fct_timesheets": None,
    "agg_hours_per_project": "agg_hours_per_project",
    "agg_hours_per_project_monthly": "agg_hours_per_project_monthly",
    "rpt_project_economics": "rpt_project_economics",
}

REPORT_FILE = "validation_issues.csv"

BUILT, KEPT, WITHHELD, PASSED_ON = "built", "kept", "withheld", "passed on"


@dataclass
class RefreshResult:
    target: str
    statuses: dict[str, ContractStatus] = field(default_factory=dict)
    skipped: list[str] = field(default_factory=list)
    actions: dict[str, str] = field(default_factory=dict)
    """For each table whether it was built, kept as stored, withheld, or just passed on to the one that reads it."""

    @property
    def available(self) -> list[str]:
        """Tables that this run leaves up to date."""
        return [n for n in BUILT_TABLES if self.actions.get(n) in (BUILT, KEPT)]


def _layer(name: str) -> str:
    return MODELS[name].layer


def stored(spark: SparkSession, target: str, name: str, lasting: bool = True) -> DataFrame:
    return scan_table(spark, target, _layer(name), name, lasting)


def build_all(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    target: str,
    stage_timesheets: Callable[[DataFrame], DataFrame] = staging.stage_timesheets,
    fingerprints: dict[str, str] | None = None,
    only_changed: bool = False,
    names: set[str] | None = None,
) -> RefreshResult:
    """Publish every model, or those in ``names`` and what their contracts rest on; says what became of each.

    Tables that do not read one another are built side by side.  A table whose contract fails is withheld, and
    so are those built from it.  ``fingerprints`` of the raw tables are stored with what is built from them.
    With ``only_changed``, a table stays as stored if neither they nor its definition have changed.
    """
    res = RefreshResult(target)
    given = fingerprints or {kind: "" for kind in raw}
    signs = lineage.signatures(spark, given, stage_timesheets) if fingerprints else {}
    passing = dict.fromkeys(lineage.passed_on(names) if names else ())

    def rows_of(name: str) -> DataFrame:
        if name in raw:
            return raw[name]
        return stored(spark, target, name, lasting=False) if passing.get(name) is None else passing[name]

    def build(name: str) -> None:
        model, sign = MODELS[name], signs.get(name, "")
        if any(res.actions.get(i) == WITHHELD for i in model.inputs):
            res.actions[name] = WITHHELD
            res.skipped.append(name)
        elif only_changed and is_current(spark, target, model.layer, name, sign):
            res.actions[name] = KEPT
        elif only_changed and was_rejected(spark, target, model.layer, name, sign):
            res.actions[name] = WITHHELD
        else:
            rows, *others = [rows_of(i) for i in model.inputs]
            df = (stage_timesheets if name == "stg_timesheets" else model.build)(rows, *map(as_lookup, others))
            if name in passing and (name not in CONTRACTS or schema_matches(df, CONTRACTS[name])):
                passing[name], res.actions[name] = df, PASSED_ON
                return
            if name in CONTRACTS:
                res.statuses[name] = publish_contracted(df, target, CONTRACTS[name], stored_order(name), sign)
            else:
                publish_table(df, target, model.layer, name, signature=sign)
            res.actions[name] = BUILT if name not in CONTRACTS or res.statuses[name].published else WITHHELD

    left = lineage.with_inputs(names or set(MODELS))
    while left:
        ready = [n for n in left if not set(MODELS[n].inputs) & set(left)]
        run_together([lambda n=n: build(n) for n in ready])
        left = [n for n in left if n not in ready]
    return res


def refresh_changed(spark: SparkSession, raw: dict[str, DataFrame], target: str) -> tuple[dict[str, str], dict[str, int]]:
    """Rebuild only what a change of the raw rows, or of a definition, affects; writes nothing if there is none.

    Raw tables are compared by content, so the same rows in other files are no change.  Returns for each table
    whether it was built, kept or withheld, and the rows stored of those that are up to date.
    """
    kinds = list(raw)
    prints = dict(zip(kinds, run_together([lambda k=k: lineage.content_fingerprint(raw[k]) for k in kinds])))
    res = build_all(spark, raw, target, fingerprints=prints, only_changed=True)
    return res.actions, {r.table_name: r.row_count for r in table_counts(spark, target, res.available).collect()}


def current_models(spark: SparkSession, raw: dict[str, DataFrame], target: str, fingerprints: Callable[[], dict[str, str]]) -> Models:
    """The models over the raw tables, each read from its stored table where that is up to date; writes nothing."""
    models = Models(raw)
    if names := stored_names(spark, target):
        signs = lineage.signatures(spark, fingerprints())
        for name in names:
            if is_current(spark, target, _layer(name), name, signs[name]):
                setattr(models, name, stored(spark, target, name))
    return models


CHECKED_MARTS = ["fct_timesheets", "dim_employees", "dim_projects", "agg_hours_per_project_monthly"]


def export_marts(spark: SparkSession, tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Write the given ones of the fact and three reports as headered CSV folders; ``table_name, rows_written``.

    Rows written are counted from the exported files themselves.
    """
    exports = {name: order_name for name, order_name in EXPORTS.items() if name in tables}
    for name, order_name in exports.items():
        export_csv(
            tables[name],
            path_join(target, "exports", name),
            CONTRACTS[name].columns,
            order_by=stored_order(order_name) if order_name else None,
            count=False,
        )
    tags = []
    for name in exports:
        back = spark.read.option("header", "true").option("multiLine", "true").csv(path_join(target, "exports", name))
        tags.append(back.select(F.lit(name).alias("table_name")))
    allrows = tags[0]
    for t in tags[1:]:
        allrows = allrows.unionByName(t)
    counts = allrows.groupBy("table_name").agg(F.count(F.lit(1)).cast("bigint").alias("rows_written"))
    names = spark.createDataFrame([(n,) for n in exports], "table_name string")
    return names.join(counts, "table_name", "left").select(
        "table_name", F.coalesce(F.col("rows_written"), F.lit(0)).cast("bigint").alias("rows_written")
    )


def write_report(spark: SparkSession, report: DataFrame, target: str) -> DataFrame:
    """Store the validation report and write it as one CSV file; ``file_name, rows_written``."""
    publish_table(report, target, "audit", "validation_issues")
    stored_report = scan_table(spark, target, "audit", "validation_issues")
    order = [F.col("check_name"), F.col("source_table"), F.col("column")]
    n = export_single_csv(stored_report, path_join(target, "exports", REPORT_FILE), stored_report.columns, order)
    return spark.createDataFrame([(REPORT_FILE, n)], "file_name string, rows_written bigint")


def describe_warehouse(spark: SparkSession, raw: dict[str, DataFrame], target: str) -> DataFrame:
    """Rebuild the warehouse and list every column of the tables built, with descriptions as stored."""
    res = build_all(spark, raw, target)
    return spark.createDataFrame([row for n in res.available for row in describe_table(stored(spark, target, n), n)], CATALOG)


def stored_names(spark: SparkSession, target: str, names: list[str] = BUILT_TABLES) -> list[str]:
    """The tables of ``names`` that are stored below ``target``."""
    return [n for n in names if table_exists(spark, target, _layer(n), n)]


def table_counts(spark: SparkSession, target: str, names: list[str] = BUILT_TABLES) -> DataFrame:
    """``table_name, row_count`` of the stored tables (those present), counted in one query, here and now."""
    names = stored_names(spark, target, names)
    if not names:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    tags = [stored(spark, target, n, lasting=False).select(F.lit(n).alias("table_name")) for n in names]
    allrows = tags[0]
    for t in tags[1:]:
        allrows = allrows.unionByName(t)
    counts = dict(allrows.groupBy("table_name").count().collect())
    return spark.createDataFrame([(n, counts.get(n, 0)) for n in names], "table_name string, row_count bigint")


def refresh_warehouse(
    spark: SparkSession, raw: dict[str, DataFrame], target: str, fingerprints: dict[str, str] | None = None
) -> DataFrame:
    """Rebuild, check, report and export; returns ``table_name, row_count`` per table this run built.

    A table that its contract kept from being published is neither counted nor exported, although an
    earlier version of it may be stored.  The source checks run beside the build.
    """
    res, (results, offenders) = run_together(
        [
            lambda: build_all(spark, raw, target, fingerprints=fingerprints),
            lambda: audit.run_source_checks(spark, raw, target),
        ]
    )
    tables = {n: stored(spark, target, n, lasting=False) for n in res.available}
    steps = [lambda: write_report(spark, audit.validation_issues_report(results, offenders), target)]
    if set(CHECKED_MARTS) <= set(tables):
        steps.append(lambda: audit.run_mart_checks(spark, tables, target))
    if exported := {n: tables[n] for n in EXPORTS if n in tables}:
        steps.append(lambda: export_marts(spark, exported, target))
    run_together(steps)
    return table_counts(spark, target, res.available)


# contract gate and declared rules -------------------------------------------------------------

CONTRACTED = list(CONTRACTS)


def publish_contracted_marts(
    spark: SparkSession, models: Models, target: str, fingerprints: dict[str, str] | None = None
) -> DataFrame:
    """Evaluate each contracted model and publish those whose contract holds, also for all it is built from.

    One row per model: ``table_name, schema_ok, key_ok, not_null_ok, published``.
    """
    res = build_all(spark, models.raw, target, fingerprints=fingerprints)
    rows = []
    for name in CONTRACTED:
        s = res.statuses.get(name)
        if s is None:
            s = contract_status(models.table(name), CONTRACTS[name])
            s = ContractStatus(s.table, s.schema_ok, s.key_ok, s.not_null_ok)
        rows.append((name, s.schema_ok, s.key_ok, s.not_null_ok, s.published and name not in res.skipped))
    return spark.createDataFrame(
        rows, "table_name string, schema_ok boolean, key_ok boolean, not_null_ok boolean, published boolean"
    )


def primary_key_violations(models: Models) -> DataFrame:
    """Key values with a NULL part or repeated, per keyed mart: ``table_name, key_value, rows``."""
    parts = []
    for name, c in CONTRACTS.items():
        if not c.key:
            continue
        bad = enforce_primary_key(models.table(name).select(*c.key), c.key)
        parts.append(
            bad.select(
                F.lit(name).alias("table_name"),
                key_text(list(c.key)).alias("key_value"),
                F.col("rows").cast("bigint"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _plain(c: str) -> F.Column:
    return F.col(c).cast("string")


def declared_check_constraints(models: Models) -> DataFrame:
    """Rows breaking the declared value rules: budgets not negative, hours in (0, 24]."""
    rules = [
        ("dim_projects", "budget", "project_id", F.col("budget") >= 0),
        ("rpt_project_economics", "budget", "project_id", F.col("budget") >= 0),
        ("fct_timesheets", "project_budget", "timesheet_id", F.col("project_budget") >= 0),
        ("fct_timesheets", "hours", "timesheet_id", (F.col("hours") > 0) & (F.col("hours") <= 24)),
    ]
    parts = []
    for table, column, key, rule in rules:
        bad = enforce_check(models.table(table).select(key, column), rule)
        parts.append(
            bad.select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.col(key).alias("key_value"),
                _plain(column).alias("value"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


FOREIGN_KEYS = [
    ("fct_timesheets", "employee_id", "dim_employees"),
    ("fct_timesheets", "project_id", "dim_projects"),
    ("agg_hours_per_project", "project_id", "dim_projects"),
    ("agg_hours_per_project_monthly", "project_id", "dim_projects"),
    ("rpt_project_economics", "project_id", "dim_projects"),
]


def declared_foreign_keys(models: Models) -> DataFrame:
    """Child values of the declared foreign keys with no parent: ``child_table, child_column, value, rows``."""
    parts = []
    for child, column, parent in FOREIGN_KEYS:
        values = models.table(child).where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
            F.count(F.lit(1)).alias("rows")
        )
        parents = models.table(parent).select(F.col(column).alias("value")).distinct()
        missing = values.join(parents, on="value", how="left_anti")
        parts.append(
            missing.select(
                F.lit(child).alias("child_table"), F.lit(column).alias("child_column"), "value",
                F.col("rows").cast("bigint"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile_marts(spark: SparkSession, models: Models) -> DataFrame:
    """Internal balances of a build, one row per invariant: ``invariant, holds``.

    Each invariant is a small aggregate (a few rows), collected to decide true or false.
    """
    acc = models.int_timesheets_validated
    fact = models.fct_timesheets
    pp = models.agg_hours_per_project
    mo = models.agg_hours_per_project_monthly
    econ = models.rpt_project_economics
    dim = models.dim_projects

    def totals(df: DataFrame, count_col: str | None, hours_col: str) -> tuple:
        cnt = F.sum(count_col) if count_col else F.count(F.lit(1))
        r = df.agg(cnt.alias("n"), F.sum(hours_col).alias("h")).first()
        return (int(r["n"] or 0), r["h"] or 0)

    fact_t = totals(fact, None, "hours")
    checks = {
        "fact_matches_accepted": totals(acc, None, "hours") == fact_t,
        "project_rollup_matches_fact": totals(pp, "timesheet_count", "total_hours") == fact_t,
    }
    per = mo.groupBy("project_id").agg(F.sum("timesheet_count").alias("n"), F.sum("total_hours").alias("h"))
    cmp = per.join(pp.select("project_id", F.col("timesheet_count").alias("n2"), F.col("total_hours").alias("h2")),
                   on="project_id", how="full_outer")
    bad = cmp.where(~(F.col("n").eqNullSafe(F.col("n2")) & F.col("h").eqNullSafe(F.col("h2"))))
    checks["monthly_rollup_matches_project"] = bad.limit(1).count() == 0
    e_ids = econ.groupBy("project_id").agg(F.count(F.lit(1)).alias("n"))
    d_ids = dim.select("project_id", F.lit(1).alias("in_dim"))
    cover = e_ids.join(d_ids, on="project_id", how="full_outer")
    checks["economics_covers_dimension"] = (
        cover.where(F.col("n").isNull() | (F.col("n") != 1) | F.col("in_dim").isNull()).limit(1).count() == 0
    )
    eh = econ.select("project_id", F.col("total_hours").alias("eh")).join(
        pp.select("project_id", F.col("total_hours").alias("ph")), on="project_id", how="left"
    )
    checks["economics_hours_match"] = (
        eh.where(F.col("eh") != F.coalesce(F.col("ph"), F.lit(0))).limit(1).count() == 0
    )
    return spark.createDataFrame(list(checks.items()), "invariant string, holds boolean")


# reruns -----------------------------------------------------------------------------------------


def stored_versions(spark: SparkSession, target: str, names: list[str] = BUILT_TABLES) -> dict[str, str]:
    """The folder of each stored table's version in force."""
    return {n: current_version(spark, target, _layer(n), n) for n in stored_names(spark, target, names)}


def unmatched_rows(a: DataFrame, b: DataFrame) -> tuple[int, int]:
    """How many rows of each table have no match in the other; both are grouped together, once."""
    both = a.withColumn("_n", F.lit(1)).union(b.withColumn("_n", F.lit(-1)))
    surplus = both.groupBy(*a.columns).agg(F.sum("_n").alias("_n"))
    more, less = surplus.agg(*[F.sum(F.greatest(sign * F.col("_n"), F.lit(0))) for sign in (1, -1)]).first()
    return more or 0, less or 0


def multiset_diff(spark: SparkSession, first: dict[str, str], second: dict[str, str], names: list[str] = BUILT_TABLES) -> DataFrame:
    """``table_name, only_first, only_second``: rows of one run unmatched in the other, with multiplicity.

    Both runs are given as ``stored_versions``.  A row stored twice in one run and once in the other counts once.
    A table neither run stored (its contract failed both times) compares as two empty tables.
    """
    rows = []
    for n in names:
        runs = [read_version(spark, versions[n]) if n in versions else None for versions in (first, second)]
        there = next((df for df in runs if df is not None), None)
        a, b = (df if df is not None or there is None else there.limit(0) for df in runs)
        rows.append((n, *unmatched_rows(a, b)) if there is not None else (n, 0, 0))
    return spark.createDataFrame(rows, "table_name string, only_first bigint, only_second bigint")


def refresh_in_new_application(spark: SparkSession, data_dir: str, warehouse_root: str) -> None:
    """Run ``refresh_warehouse`` for ``data_dir`` as a separate Spark application and wait for it."""
    conf = {
        "spark.master": spark.conf.get("spark.master", "local[*]"),
        "spark.sql.shuffle.partitions": spark.conf.get("spark.sql.shuffle.partitions"),
        WAREHOUSE_CONF: warehouse_root,
        "spark.ui.enabled": "false",
    }
    ckpt = spark.conf.get("spark.checkpoint.dir", None)
    if ckpt:
        conf["spark.checkpoint.dir"] = ckpt
    args = [sys.executable, "-m", "cleanmart", "refresh", data_dir]
    for k, v in conf.items():
        args += ["--conf", f"{k}={v}"]
    # The Spark gateway of this application is not for the new one.
    env = {k: v for k, v in os.environ.items() if not k.startswith("PYSPARK_GATEWAY")}
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env["PYTHONPATH"] = os.pathsep.join([os.path.dirname(root), env.get("PYTHONPATH", "")]).rstrip(os.pathsep)
    ended = subprocess.run(args, env=env, capture_output=True, text=True)
    if ended.returncode:
        raise RuntimeError(f"the second application ended with status {ended.returncode}: {ended.stderr[-4000:]}")
