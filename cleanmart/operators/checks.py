"""Data-quality checks: each is a query returning its offenders; empty means pass.

The failure count of a check is the number of rows it returns, so grouping checks (unique,
accepted values, natural key) count groups, not input rows.

``evaluate_checks`` runs a list of ``Check`` definitions, stores each one's offenders as its own
audit table (replaced on every run, also when empty) and grades the counts.  Row-level checks on
the same table are evaluated in one shared scan.  Check failures never raise: the caller decides
what an error means.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanmart.functions import parse_date_lenient, safe_decimal, safe_double
from cleanmart.sources.store import publish_table, scan_table


def duplicate_groups(df: DataFrame, keys: Sequence[str], count_as: str = "n_records") -> DataFrame:
    """Key combinations held by more than one row, with their row count (NULLs group together)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_as)).where(F.col(count_as) > 1)


def find_orphans(child: DataFrame, key: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Child rows whose non-NULL ``key`` matches no ``field_name`` of the parent (all child columns).

    The distinct child keys are resolved against the parent first (both sides pre-aggregated), and
    the child rows are then selected with a semi-join on that usually small orphan-key set, so the
    large child table itself is only scanned, not shuffled, unless the orphan set is large.
    """
    child_keys = child.where(F.col(key).isNotNull()).select(key).distinct()
    parent_keys = parent.select(F.col(field_name).alias(key)).where(F.col(key).isNotNull()).distinct()
    orphan_keys = child_keys.join(parent_keys, on=key, how="left_anti")
    return child.join(orphan_keys, on=key, how="left_semi").select(*child.columns)


# Q1 .. Q8 ------------------------------------------------------------------------------------


def not_null_predicate(column: str) -> Column:
    return F.col(column).isNull()


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Whole rows in which ``column`` is NULL."""
    return df.where(not_null_predicate(column))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """``(unique_field, n_records)`` per non-NULL value held by more than one row."""
    vals = df.where(F.col(column).isNotNull()).select(F.col(column).alias("unique_field"))
    return duplicate_groups(vals, ["unique_field"])


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """``(value_field, n_records)`` per non-NULL value outside ``values`` (exact text)."""
    c = F.col(column)
    bad = df.where(c.isNotNull() & ~c.isin(list(values))).select(c.alias("value_field"))
    return bad.groupBy("value_field").agg(F.count(F.lit(1)).alias("n_records"))


def check_relationships(df: DataFrame, column: str, to: DataFrame, field_name: str) -> DataFrame:
    """``from_field`` once per child row whose non-NULL value has no parent; NULL passes."""
    return find_orphans(df.select(column), column, to, field_name).select(F.col(column).alias("from_field"))


def check_unique_natural_key(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The key columns of each combination held by more than one row; NULLs group together.

    Rows move before they are counted: few share a key, and all that a task reads may not fit its memory.
    """
    return duplicate_groups(df.select(*columns).repartition(*columns), columns).select(*columns)


def hours_in_range_predicate(column: str, low: float = 0, high: float = 24) -> Column:
    """NULL, not a plain/exponent number, ``<= low`` or ``> high``, compared as doubles (NaN is high)."""
    d = safe_double(column)
    return d.isNull() | F.isnan(d) | (d <= F.lit(float(low))) | (d > F.lit(float(high)))


def check_hours_in_range(df: DataFrame, column: str, low: float = 0, high: float = 24) -> DataFrame:
    """Whole rows whose value fails ``hours_in_range_predicate``; no rounding is applied."""
    return df.where(hours_in_range_predicate(column, low, high))


def date_parseable_predicate(column: str) -> Column:
    return parse_date_lenient(column).isNull()


def check_date_parseable(df: DataFrame, column: str) -> DataFrame:
    """Whole rows whose date is NULL or readable in none of the accepted spellings."""
    return df.where(date_parseable_predicate(column))


def invalid_budget_predicate(column: str, precision: int = 12, scale: int = 2) -> Column:
    d = safe_decimal(column, precision, scale)
    return d.isNull() | (d < 0)


def check_invalid_budget(df: DataFrame, column: str) -> DataFrame:
    """Whole rows whose value is NULL, not a decimal(12,2) after rounding, or negative."""
    return df.where(invalid_budget_predicate(column))


# Q9: running and grading ---------------------------------------------------------------------


@dataclass(frozen=True)
class Check:
    """One declared check.

    ``offenders`` builds the offending rows from the named input tables.  A row-level check also
    gives its ``predicate`` (a function building the flag column) so that checks on the same
    table share one scan.  ``sample`` renders an
    offender for the validation report; ``column`` is the report's column label.
    """

    name: str
    kind: str
    table: str
    column: str
    severity: str
    offenders: Callable[[dict[str, DataFrame]], DataFrame]
    sample: Callable[[DataFrame], Column]
    how_handled: str = ""
    predicate: Callable[[], Column] | None = field(default=None, compare=False)


SEVERITY_LABEL = {"error": "hard", "warn": "soft"}
DISPOSITION = {"error": "rejected", "warn": "review"}


def run_checks(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    checks: Sequence[Check],
    target: str,
    parallel_checks: int = 4,
) -> dict[str, DataFrame]:
    """Store every check's offenders as ``<target>/audit/<check name>`` and return them, read back.

    Row-level checks (those with a ``predicate``) on one table are computed from a single scan:
    the rows failing any of them are kept once (they are few) and each audit table is cut from
    that set.
    """
    stored: dict[str, DataFrame] = {}
    shared: dict[str, list[Check]] = {}
    for chk in checks:
        if chk.predicate is not None:
            shared.setdefault(chk.table, []).append(chk)
    for table, group in shared.items():
        src = tables[table]
        flags = [chk.predicate().alias(f"_f{i}") for i, chk in enumerate(group)]
        any_flag = F.lit(False)
        for i in range(len(group)):
            any_flag = any_flag | F.col(f"_f{i}")
        flagged = src.select("*", *flags).where(any_flag).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for i, chk in enumerate(group):
                publish_table(flagged.where(F.col(f"_f{i}")).select(*src.columns), target, "audit", chk.name)
        finally:
            flagged.unpersist()
        for chk in group:
            stored[chk.name] = scan_table(spark, target, "audit", chk.name)
    grouped = [chk for chk in checks if chk.predicate is None]
    # Each remaining check is its own small job; submitting them from a few threads lets the
    # scheduler run them side by side instead of leaving cores idle between them.
    with ThreadPoolExecutor(max_workers=max(1, min(parallel_checks, len(grouped)))) as pool:
        for _ in pool.map(lambda c: publish_table(c.offenders(tables), target, "audit", c.name), grouped):
            pass
    for chk in grouped:
        stored[chk.name] = scan_table(spark, target, "audit", chk.name)
    return {chk.name: stored[chk.name] for chk in checks}


def grade(checks: Sequence[Check], offenders: dict[str, DataFrame]) -> DataFrame:
    """One row per check: ``check_name, severity, failures, status`` (pass, warn or error).

    All audit tables are counted in one query: each contributes its check name per row, and one
    grouped count (partial counts per task) gives every failure count at once.
    """
    spark = next(iter(offenders.values())).sparkSession
    tags = [offenders[c.name].select(F.lit(c.name).alias("check_name")) for c in checks]
    allrows = tags[0]
    for t in tags[1:]:
        allrows = allrows.unionByName(t)
    counts = allrows.groupBy("check_name").agg(F.count(F.lit(1)).alias("failures"))
    names = spark.createDataFrame([(c.name, c.severity, i) for i, c in enumerate(checks)],
                                  "check_name string, severity string, _i int")
    out = names.join(counts, "check_name", "left").orderBy("_i")
    failures = F.coalesce(F.col("failures"), F.lit(0)).cast("bigint")
    status = F.when(failures == 0, F.lit("pass")).otherwise(F.col("severity"))
    return out.select("check_name", "severity", failures.alias("failures"), status.alias("status"))


def evaluate_checks(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    checks: Sequence[Check],
    target: str,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Run, store and grade checks; returns the graded results and the stored offenders."""
    offenders = run_checks(spark, tables, checks, target)
    return grade(checks, offenders), offenders
