"""Entry points: one function per published result, each taking ``(spark, data_dir)``.

``data_dir`` holds the raw tables as Parquet (``projects``, ``employees``, ``timesheets``,
``extract_lines``).  Jobs that store tables write them below ``cleanmart.session.warehouse_dir``
for that input and return what they stored, read back; the others return a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanmart.plans import analysis, audit, check_history, history, incremental, issues, lineage, marts, recovery, refresh, staging
from cleanmart.plans.build import Models
from cleanmart.session import path_join, run_together, state_dir, warehouse_dir, warehouse_root
from cleanmart.sources.store import is_current, publish_table, scan_table
from cleanmart.sources import extracts
from cleanmart.sources.csvfiles import land_raw
from cleanmart.sources.tables import RAW_TABLES, read_extract_lines, read_raw, read_raw_tables
from cleanmart.streaming import deliveries, ingest


class ContractViolation(RuntimeError):
    """A contracted table failed its schema, key or not-null rules and was not published."""


def _fingerprints(spark: SparkSession, data_dir: str) -> dict[str, str]:
    return lineage.raw_file_fingerprints(spark, data_dir)


def _models(spark: SparkSession, data_dir: str) -> Models:
    """All models; those whose stored tables are up to date with the raw files are read from there."""
    target = warehouse_dir(spark, data_dir)
    return refresh.current_models(spark, read_raw_tables(spark, data_dir), target, lambda: _fingerprints(spark, data_dir))


def _build(spark: SparkSession, data_dir: str, names: set[str] | None = None) -> refresh.RefreshResult:
    """Bring stored tables up to date with the raw files; those that are stay as they are."""
    target, raw = warehouse_dir(spark, data_dir), read_raw_tables(spark, data_dir)
    return refresh.build_all(
        spark, raw, target, fingerprints=_fingerprints(spark, data_dir), only_changed=True, names=names
    )


def _publish(spark: SparkSession, data_dir: str, name: str, fail: bool = False) -> DataFrame:
    """Bring one stored table up to date and read it.

    A table that breaks its contract, or is built from one that does, is not published.  Its rows are returned
    all the same, unless that should ``fail``.
    """
    built = _build(spark, data_dir, {name})
    if name in built.available:
        return refresh.stored(spark, built.target, name)
    if fail:
        raise ContractViolation(f"{name} not published: {built.statuses.get(name, 'it or a table it reads breaks its contract')}")
    return _models(spark, data_dir).table(name)


# staging ---------------------------------------------------------------------------------------


def stage_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).stg_projects


def stage_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).stg_employees


def stage_timesheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).stg_timesheets


def stage_timesheets_dedup_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_timesheets_dedup_parsed(read_raw(spark, data_dir, "timesheets"))


# accepted set, dimensions, fact -----------------------------------------------------------------


def accept_timesheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(spark, data_dir, "int_timesheets_validated")


def build_dim_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(spark, data_dir, "dim_projects")


def build_dim_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(spark, data_dir, "dim_employees")


def build_fact_timesheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact; raises ``ContractViolation`` (publishing nothing) if its key breaks."""
    return _publish(spark, data_dir, "fct_timesheets", fail=True)


# reports ---------------------------------------------------------------------------------------


def hours_per_project(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(spark, data_dir, "agg_hours_per_project")


def hours_per_project_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(spark, data_dir, "agg_hours_per_project_monthly")


def project_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(spark, data_dir, "rpt_project_economics")


def hours_per_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.hours_per_employee(_models(spark, data_dir).fct_timesheets)


def hours_per_employee_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.hours_per_employee_monthly(_models(spark, data_dir).fct_timesheets)


def hours_per_role_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.hours_per_role_monthly(_models(spark, data_dir).fct_timesheets)


def project_burn_down(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _models(spark, data_dir)
    return marts.project_burn_down(m.agg_hours_per_project_monthly, m.dim_projects)


def rank_projects_by_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.rank_projects_by_hours(_models(spark, data_dir).agg_hours_per_project)


def idle_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.idle_projects(_models(spark, data_dir).rpt_project_economics)


# checks ----------------------------------------------------------------------------------------


def _source_check(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        raw = read_raw_tables(spark, data_dir)
        return audit.run_single_check(spark, raw, name, warehouse_dir(spark, data_dir))

    job.__name__ = name
    job.__doc__ = f"Run and store the audit check ``{name}``; returns its offending rows."
    return job


def _published_marts(spark: SparkSession, data_dir: str, names: list[str] = refresh.CHECKED_MARTS) -> dict[str, DataFrame]:
    """The published tables that mart checks read; those that the warehouse lacks are built first.

    A table that its contract keeps from being published is checked as built from the present raw tables.
    """
    target = warehouse_dir(spark, data_dir)
    if refresh.stored_names(spark, target, names) != names:
        _build(spark, data_dir, set(names))
    there = refresh.stored_names(spark, target, names)
    models = _models(spark, data_dir) if there != names else None
    return {n: refresh.stored(spark, target, n) if n in there else models.table(n) for n in names}


def _mart_check(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        tables = _published_marts(spark, data_dir, audit.tables_of(name))
        return audit.run_single_check(spark, tables, name, warehouse_dir(spark, data_dir))

    job.__name__ = name
    job.__doc__ = f"Run and store the mart check ``{name}``; returns its offending rows."
    return job


check_project_id_unique = _source_check("check_project_id_unique")
check_project_id_not_null = _source_check("check_project_id_not_null")
check_project_name_not_null = _source_check("check_project_name_not_null")
check_project_budget_valid = _source_check("check_project_budget_valid")
check_employee_id_unique = _source_check("check_employee_id_unique")
check_employee_id_not_null = _source_check("check_employee_id_not_null")
check_employee_name_not_null = _source_check("check_employee_name_not_null")
check_employee_role_not_null = _source_check("check_employee_role_not_null")
check_employee_role_accepted = _source_check("check_employee_role_accepted")
check_timesheet_key_unique = _source_check("check_timesheet_key_unique")
check_timesheet_employee_not_null = _source_check("check_timesheet_employee_not_null")
check_timesheet_employee_known = _source_check("check_timesheet_employee_known")
check_timesheet_project_not_null = _source_check("check_timesheet_project_not_null")
check_timesheet_project_known = _source_check("check_timesheet_project_known")
check_timesheet_date_parseable = _source_check("check_timesheet_date_parseable")
check_timesheet_hours_in_range = _source_check("check_timesheet_hours_in_range")
check_fact_employee_known = _mart_check("check_fact_employee_known")
check_fact_project_known = _mart_check("check_fact_project_known")
check_monthly_project_known = _mart_check("check_monthly_project_known")


def run_source_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, data_dir)
    results, _ = audit.run_source_checks(spark, raw, warehouse_dir(spark, data_dir))
    return results


def source_check_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the source checks would have reported at the end of each day with a delivery."""
    return check_history.source_check_history(read_raw_tables(spark, data_dir))


def run_mart_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _published_marts(spark, data_dir)
    results, _ = audit.run_mart_checks(spark, tables, warehouse_dir(spark, data_dir))
    return results


def audit_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all source and mart checks; one row per checked table, with exit status 1 if an error was found.

    Every check's failing rows are stored first.  Run as a command, the job ends with that status.
    """
    return audit.summarize_checks(run_source_checks(spark, data_dir).unionByName(run_mart_checks(spark, data_dir)))


def validation_issues_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the source checks, then write and return the validation report table."""
    raw = read_raw_tables(spark, data_dir)
    target = warehouse_dir(spark, data_dir)
    results, offenders = audit.run_source_checks(spark, raw, target)
    report = audit.validation_issues_report(results, offenders)
    publish_table(report, target, "audit", "validation_issues")
    return scan_table(spark, target, "audit", "validation_issues")


# row accounting and data-quality analysis --------------------------------------------------------


def timesheet_dispositions(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _models(spark, data_dir)
    return staging.timesheet_dispositions(m.raw["timesheets"], m.stg_employees, m.stg_projects)


def quarantine_timesheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every rejected raw timesheet row with its reason; returns the stored rows."""
    m = _models(spark, data_dir)
    raw = analysis.read_timesheets_with_row_id(spark, data_dir)
    q = staging.quarantine_timesheets(raw, m.stg_employees, m.stg_projects)
    target = warehouse_dir(spark, data_dir)
    publish_table(q, target, "quarantine", "timesheets")
    return scan_table(spark, target, "quarantine", "timesheets")


def late_rows_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _models(spark, data_dir)
    return analysis.late_rows_by_month(m.raw["timesheets"], m.stg_employees, m.stg_projects)


def delivery_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _models(spark, data_dir)
    return analysis.delivery_file_quality(m.raw["timesheets"], m.stg_employees, m.stg_projects)


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.conflicting_duplicates(read_raw(spark, data_dir, "timesheets"))


def overbooked_employee_days(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _models(spark, data_dir)
    return analysis.overbooked_employee_days(stage_timesheets_dedup_parsed(spark, data_dir), m.stg_employees, m.stg_projects)


def recover_mistyped_timesheets(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _models(spark, data_dir)
    return recovery.recover_mistyped_timesheets(m.raw["timesheets"], m.stg_employees, m.stg_projects)


def dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, data_dir)
    return history.dimension_history(raw["projects"], raw["employees"])


def fact_as_of_work_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.fact_as_of_work_date(accept_timesheets(spark, data_dir), dimension_history(spark, data_dir))


def surrogate_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _models(spark, data_dir)
    return analysis.surrogate_key_collisions(m.stg_timesheets, m.int_timesheets_validated)


def date_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.date_format_profile(read_raw(spark, data_dir, "timesheets"))


def check_cleaner_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.check_cleaner_disagreements(read_raw(spark, data_dir, "timesheets"))


def orphan_key_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, data_dir)
    return analysis.orphan_key_summary(raw["timesheets"], raw["employees"], raw["projects"])


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, data_dir)
    return analysis.dimension_conflicts(raw["projects"], raw["employees"])


def review_issue_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, data_dir)
    return analysis.review_issue_aging(raw["projects"], raw["employees"])


def escalate_review_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the stored registry of review issues up to date with all loads and return it.

    Run as a command, the job ends with status 1 while an open issue has become an error.
    """
    raw, target = read_raw_tables(spark, data_dir), warehouse_dir(spark, data_dir)
    sign = "|".join(_fingerprints(spark, data_dir)[k] for k in ("projects", "employees"))
    if not is_current(spark, target, "audit", "review_issues", sign):
        registry = issues.review_issues(raw["projects"], raw["employees"])
        publish_table(registry, target, "audit", "review_issues", signature=sign)
    return scan_table(spark, target, "audit", "review_issues")


def restated_project_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which months have other hours now than when they closed?"""
    raw = read_raw_tables(spark, data_dir)
    return issues.restated_project_months(raw["timesheets"], raw["employees"], raw["projects"])


def approx_distinct_employees_per_project(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.approx_distinct_employees_per_project(_models(spark, data_dir).fct_timesheets)


def approx_hours_percentiles_per_project(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.approx_hours_percentiles_per_project(_models(spark, data_dir).fct_timesheets)


def approx_raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.approx_raw_column_profile(read_raw(spark, data_dir, "timesheets"))



# full rebuild, exports, contracts and reruns -----------------------------------------------------


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every table, run all checks, write the report and exports; row count per table."""
    raw, target = read_raw_tables(spark, data_dir), warehouse_dir(spark, data_dir)
    return refresh.refresh_warehouse(spark, raw, target, _fingerprints(spark, data_dir))


def describe_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every table and list its columns: type, stored descriptions, number of NULLs."""
    return refresh.describe_warehouse(spark, read_raw_tables(spark, data_dir), warehouse_dir(spark, data_dir))


def export_mart_csvs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact and its reports and export them; fails if the fact breaks its contract."""
    built = _build(spark, data_dir, set(refresh.EXPORTS))
    if missing := set(refresh.EXPORTS) - set(built.available):
        raise ContractViolation(f"not published: {sorted(missing)}")
    tables = {n: refresh.stored(spark, built.target, n) for n in refresh.EXPORTS}
    return refresh.export_marts(spark, tables, warehouse_dir(spark, data_dir))


def export_validation_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, data_dir)
    target = warehouse_dir(spark, data_dir)
    results, offenders = audit.run_source_checks(spark, raw, target)
    return refresh.write_report(spark, audit.validation_issues_report(results, offenders), target)


def publish_contracted_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    models, target = Models.from_dir(spark, data_dir), warehouse_dir(spark, data_dir)
    return refresh.publish_contracted_marts(spark, models, target, _fingerprints(spark, data_dir))


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.primary_key_violations(_models(spark, data_dir))


def declared_check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.declared_check_constraints(_models(spark, data_dir))


def declared_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.declared_foreign_keys(_models(spark, data_dir))


def reconcile_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.reconcile_marts(spark, _models(spark, data_dir))


def rerun_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh here, refresh again in a new application, and compare the tables that the two stored."""
    target = warehouse_dir(spark, data_dir)
    refresh_warehouse(spark, data_dir)
    first = refresh.stored_versions(spark, target)
    refresh.refresh_in_new_application(spark, data_dir, warehouse_root(spark))
    return refresh.multiset_diff(spark, first, refresh.stored_versions(spark, target))


# landing delivered CSV files ------------------------------------------------------------------------


def land_raw_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every file in ``extract_lines`` into the raw table of its kind; one report row per file."""
    return extracts.land_extracts(read_extract_lines(spark, data_dir), warehouse_dir(spark, data_dir))


def build_from_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the files in ``extract_lines`` and rebuild a warehouse from all rows landed so far.

    It has a folder of its own beside the one built from the raw tables.  Row count per table.
    """
    target = path_join(warehouse_dir(spark, data_dir), "from_extracts")
    extracts.land_extracts(read_extract_lines(spark, data_dir), target)
    raw = {kind: extracts.read_landed(spark, target, kind) for kind in RAW_TABLES}
    return refresh.refresh_warehouse(spark, raw, target)


def build_warehouse_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the files in ``extract_lines``, build a warehouse from them alone, return the economics report.

    Files spell one day in several ways, so timesheets are deduplicated after their dates are read.  The
    report on each file, failed ones included, is stored beside the landed rows.
    """
    target = path_join(warehouse_dir(spark, data_dir), "from_files")
    files = extracts.land_extracts(read_extract_lines(spark, data_dir), target)
    files = files.select(F.col("file_name").alias("source_file"))
    for kind in RAW_TABLES:
        landed = extracts.read_landed(spark, target, kind).join(files, "source_file", "left_semi")
        publish_table(landed, target, "raw", kind)
    raw = {kind: scan_table(spark, target, "raw", kind) for kind in RAW_TABLES}
    built = refresh.build_all(spark, raw, target, staging.stage_timesheets_dedup_parsed)
    if "rpt_project_economics" not in built.available:
        raise ContractViolation(f"the economics report was not published: {built.statuses}")
    return refresh.stored(spark, target, "rpt_project_economics")


def build_from_csv(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Land ``projects.csv``, ``employees.csv`` and ``timesheets.csv`` and rebuild the warehouse from them."""
    target = warehouse_dir(spark, csv_dir)
    land_raw(spark, {kind: path_join(csv_dir, f"{kind}.csv") for kind in RAW_TABLES}, target)
    return refresh.refresh_warehouse(spark, {k: scan_table(spark, target, "raw", k) for k in RAW_TABLES}, target)


def parse_timesheet_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return extracts.parse_timesheet_extracts(read_extract_lines(spark, data_dir))


# incremental maintenance ------------------------------------------------------------------------


def _merge_all(spark: SparkSession, data_dir: str) -> tuple[str, Models]:
    m = _models(spark, data_dir)
    state = state_dir(spark, data_dir, "incremental_fact")
    incremental.merge_deliveries(spark, m.raw["timesheets"], m.dim_employees, m.dim_projects, state)
    return state, m


def incremental_fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every delivery not merged before, in load order; returns the maintained fact."""
    state, m = _merge_all(spark, data_dir)
    return incremental.incremental_fact(spark, state, m.dim_employees, m.dim_projects)


def incremental_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending deliveries and return the monthly project rollup kept alongside the fact."""
    state, m = _merge_all(spark, data_dir)
    return incremental.incremental_rollup(spark, state, m.dim_projects)


def headcount_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending deliveries and count distinct employees by project and period from the stored teams."""
    state, _ = _merge_all(spark, data_dir)
    return incremental.headcounts(spark, state)


# streams of deliveries --------------------------------------------------------------------------------


def _run_stream(spark: SparkSession, data_dir: str) -> str:
    """Announce the deliveries that are new in the raw tables and process them; returns the stream's folder."""
    raw = read_raw_tables(spark, data_dir) | {"timesheets": analysis.read_timesheets_with_row_id(spark, data_dir)}
    folder, target = (state_dir(spark, data_dir, name) for name in ("announcements", "deliveries"))
    run_together([lambda kind=kind: deliveries.announce(spark, kind, raw[kind], folder) for kind in ingest.KINDS])
    ingest.run_stream(raw, folder, target).awaitTermination()
    return target


def stream_timesheet_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged timesheets, deduplicated over all deliveries in the order they came."""
    return ingest.staged_timesheets(spark, _run_stream(spark, data_dir))


def stream_timesheet_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The timesheet rows that the stream rejected, with the reason."""
    return ingest.quarantined_timesheets(spark, _run_stream(spark, data_dir))


def stream_accept_timesheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged timesheets from when their project and employee have been delivered too."""
    return ingest.accepted_timesheets(spark, _run_stream(spark, data_dir))


def stream_hours_per_project(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.project_totals(spark, _run_stream(spark, data_dir), _models(spark, data_dir).dim_projects)


def stream_monthly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.monthly_totals(spark, _run_stream(spark, data_dir), _models(spark, data_dir).dim_projects)


def stream_check_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.check_counts(spark, _run_stream(spark, data_dir))
