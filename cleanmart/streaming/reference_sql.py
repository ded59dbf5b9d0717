"""Reference SQL (DuckDB) for the stream queries: the final state after the whole stream."""

from __future__ import annotations

from cleanmart.plans.reference_sql import STAGING_DIMS_CTE, hours_ok_sql, lenient_date_ok_sql, parse_date_sql

_STREAM = (
    "WITH "
    + STAGING_DIMS_CTE
    + """,
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY employee_id, project_id, date
                                 ORDER BY loaded_at ASC, source_file ASC, hours ASC NULLS LAST) AS rn
    FROM timesheets
),
typed AS (
    SELECT *, """
    + parse_date_sql("date")
    + """ AS work_date, TRY_CAST(trim(hours) AS DECIMAL(5,2)) AS hours_value
    FROM ranked WHERE rn = 1
),
staged AS (
    SELECT md5(coalesce(employee_id, '') || '|' || coalesce(project_id, '') || '|'
               || CAST(work_date AS VARCHAR)) AS timesheet_id,
           employee_id, project_id, work_date AS date, hours_value AS hours, loaded_at
    FROM typed
    WHERE employee_id IS NOT NULL AND work_date IS NOT NULL AND hours_value > 0 AND hours_value <= 24
),
accepted AS (
    SELECT * FROM staged
    WHERE employee_id IN (SELECT employee_id FROM stg_employees)
      AND project_id IN (SELECT project_id FROM stg_projects)
)
"""
)

STREAM_TIMESHEET_INGEST_SQL = _STREAM + " SELECT * FROM staged"
STREAM_HOURS_PER_PROJECT_SQL = (
    _STREAM
    + """ SELECT a.project_id, d.project_name, CAST(count(*) AS INTEGER) AS timesheet_count,
        CAST(sum(a.hours) AS DECIMAL(12,2)) AS total_hours,
        CAST(count(DISTINCT a.employee_id) AS INTEGER) AS distinct_employees
    FROM accepted a LEFT JOIN dim_projects d USING (project_id)
    GROUP BY a.project_id, d.project_name"""
)
STREAM_MONTHLY_HOURS_SQL = (
    _STREAM
    + """ SELECT a.project_id, d.project_name, CAST(date_trunc('month', a.date) AS DATE) AS month,
        CAST(count(*) AS INTEGER) AS timesheet_count, CAST(sum(a.hours) AS DECIMAL(12,2)) AS total_hours,
        CAST(count(DISTINCT a.employee_id) AS INTEGER) AS distinct_employees
    FROM accepted a LEFT JOIN dim_projects d USING (project_id)
    GROUP BY a.project_id, d.project_name, CAST(date_trunc('month', a.date) AS DATE)"""
)
STREAM_CHECK_COUNTS_SQL = f"""
WITH flags AS (
    SELECT 'check_timesheet_employee_not_null' AS check_name, loaded_at FROM timesheets WHERE employee_id IS NULL
    UNION ALL
    SELECT 'check_timesheet_project_not_null', loaded_at FROM timesheets WHERE project_id IS NULL
    UNION ALL
    SELECT 'check_timesheet_date_parseable', loaded_at FROM timesheets
    WHERE date IS NULL OR NOT {lenient_date_ok_sql("date")}
    UNION ALL
    SELECT 'check_timesheet_hours_in_range', loaded_at FROM timesheets
    WHERE hours IS NULL OR NOT coalesce({hours_ok_sql("hours")}, false)),
names AS (
    SELECT * FROM (VALUES ('check_timesheet_employee_not_null'), ('check_timesheet_project_not_null'),
                          ('check_timesheet_date_parseable'), ('check_timesheet_hours_in_range')) t(check_name))
SELECT n.check_name, CAST(count(f.check_name) AS BIGINT) AS failures, max(f.loaded_at) AS last_loaded
FROM names n LEFT JOIN flags f USING (check_name) GROUP BY n.check_name
"""

STREAM_ACCEPT_TIMESHEETS_SQL = (
    _STREAM
    + """ SELECT s.timesheet_id, s.employee_id, s.project_id, s.date, s.hours, s.loaded_at,
        greatest(s.loaded_at, e.first_loaded, p.first_loaded) AS accepted_at
    FROM staged s
    JOIN (SELECT employee_id, min(loaded_at) AS first_loaded FROM employees GROUP BY employee_id) e USING (employee_id)
    JOIN (SELECT project_id, min(loaded_at) AS first_loaded FROM projects GROUP BY project_id) p USING (project_id)"""
)
