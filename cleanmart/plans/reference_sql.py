"""Reference SQL (DuckDB dialect) stating what each warehouse query returns.

These statements are an independent second formulation of the same rules, used by the tests to
check the Spark jobs.  They run over views named after the raw tables (``projects``,
``employees``, ``timesheets``).  The shared steps are common table expressions; each constant
below is one complete statement.  Survivor ties are settled as in the Spark code (hours text,
then load time, then file name), and a decimal quotient is rounded half-up in integer cents.
"""

from __future__ import annotations

# Staged projects and employees: one survivor per non-NULL id, first by the remaining columns as
# text (NULL last).
_STAGING_DIMS = r"""
stg_projects AS (
    SELECT project_id, project_name, TRY_CAST(trim(budget) AS DECIMAL(12,2)) AS budget
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY project_id
            ORDER BY project_name ASC NULLS LAST, budget ASC NULLS LAST) AS rn
        FROM projects WHERE project_id IS NOT NULL)
    WHERE rn = 1
),
stg_employees AS (
    SELECT employee_id, name, role
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY employee_id
            ORDER BY name ASC NULLS LAST, role ASC NULLS LAST) AS rn
        FROM employees WHERE employee_id IS NOT NULL)
    WHERE rn = 1
),
dim_projects AS (
    SELECT project_id, project_name, CASE WHEN budget >= 0 THEN budget END AS budget FROM stg_projects
),
dim_employees AS (SELECT employee_id, name, role FROM stg_employees)
"""

# The cleaner's date reading, written as a macro-like expression over a column named ``d``.
_PARSE_DATE = r"""
CASE
    WHEN regexp_full_match(trim(d), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         AND try_strptime(trim(d), '%d/%m/%Y') IS NOT NULL
        THEN CAST(try_strptime(trim(d), '%d/%m/%Y') AS DATE)
    WHEN regexp_full_match(trim(d), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         AND try_strptime(trim(d), '%Y-%m-%d') IS NOT NULL
        THEN CAST(try_strptime(trim(d), '%Y-%m-%d') AS DATE)
    WHEN regexp_full_match(trim(d), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}')
        THEN CAST(try_strptime(trim(d), '%d-%b-%y') AS DATE)
END
"""


def _parse_date(col: str) -> str:
    return _PARSE_DATE.replace("trim(d)", f"trim({col})")


# Raw timesheets with the dedup rank, their typed reading and the staging filter.
_TIMESHEET_STEPS = rf"""
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY employee_id, project_id, date
        ORDER BY hours ASC NULLS LAST, loaded_at ASC, source_file ASC) AS rn,
        count(*) OVER (PARTITION BY employee_id, project_id, date) AS copies
    FROM timesheets
),
typed AS (
    SELECT *, {_parse_date("date")} AS work_date,
           TRY_CAST(trim(hours) AS DECIMAL(5,2)) AS hours_value
    FROM ranked
),
survivors AS (SELECT * FROM typed WHERE rn = 1),
stg_timesheets AS (
    SELECT md5(coalesce(employee_id, '') || '|' || coalesce(project_id, '') || '|'
               || coalesce(CAST(work_date AS VARCHAR), '')) AS timesheet_id,
           employee_id, project_id, work_date AS date, hours_value AS hours
    FROM survivors
    WHERE employee_id IS NOT NULL AND work_date IS NOT NULL
      AND hours_value > 0 AND hours_value <= 24
),
accepted AS (
    SELECT * FROM stg_timesheets s
    WHERE s.employee_id IN (SELECT employee_id FROM stg_employees)
      AND s.project_id IN (SELECT project_id FROM stg_projects)
),
fct AS (
    SELECT a.timesheet_id, a.employee_id, e.name AS employee_name, e.role AS employee_role,
           a.project_id, p.project_name, p.budget AS project_budget, a.date, a.hours
    FROM accepted a
    JOIN dim_employees e USING (employee_id)
    JOIN dim_projects p USING (project_id)
),
per_project AS (
    SELECT project_id, min(project_name) AS project_name, CAST(count(*) AS INTEGER) AS timesheet_count,
           CAST(sum(hours) AS DECIMAL(12,2)) AS total_hours,
           CAST(count(DISTINCT employee_id) AS INTEGER) AS distinct_employees
    FROM fct GROUP BY project_id
),
monthly AS (
    SELECT project_id, min(project_name) AS project_name, CAST(date_trunc('month', date) AS DATE) AS month,
           CAST(count(*) AS INTEGER) AS timesheet_count,
           CAST(sum(hours) AS DECIMAL(12,2)) AS total_hours,
           CAST(count(DISTINCT employee_id) AS INTEGER) AS distinct_employees
    FROM fct GROUP BY project_id, CAST(date_trunc('month', date) AS DATE)
),
economics AS (
    SELECT d.project_id, d.project_name, d.budget,
           CAST(coalesce(r.total_hours, 0) AS DECIMAL(12,2)) AS total_hours,
           CAST(coalesce(r.distinct_employees, 0) AS INTEGER) AS distinct_employees,
           CASE WHEN d.budget IS NOT NULL AND coalesce(r.total_hours, 0) <> 0 THEN
               CAST(((2 * CAST(d.budget * 100 AS HUGEINT) * 10000 + CAST(r.total_hours * 100 AS HUGEINT))
                     // (2 * CAST(r.total_hours * 100 AS HUGEINT))) AS DECIMAL(38,0)) / 10000
           END AS bph
    FROM dim_projects d LEFT JOIN per_project r USING (project_id)
),
classified AS (
    SELECT s.*,
        CASE
            WHEN employee_id IS NULL THEN 'null_employee'
            WHEN work_date IS NULL THEN 'bad_date'
            WHEN hours_value IS NULL OR NOT (hours_value > 0 AND hours_value <= 24) THEN 'bad_hours'
            WHEN project_id IS NULL THEN 'null_project'
            WHEN employee_id NOT IN (SELECT employee_id FROM stg_employees) THEN 'unknown_employee'
            WHEN project_id NOT IN (SELECT project_id FROM stg_projects) THEN 'unknown_project'
            ELSE 'accepted'
        END AS outcome
    FROM survivors s
)
"""

_WITH = "WITH " + _STAGING_DIMS + "," + _TIMESHEET_STEPS

STAGE_PROJECTS_SQL = "WITH " + _STAGING_DIMS + " SELECT * FROM stg_projects"
STAGE_EMPLOYEES_SQL = "WITH " + _STAGING_DIMS + " SELECT * FROM stg_employees"
BUILD_DIM_PROJECTS_SQL = "WITH " + _STAGING_DIMS + " SELECT * FROM dim_projects"
BUILD_DIM_EMPLOYEES_SQL = "WITH " + _STAGING_DIMS + " SELECT * FROM dim_employees"
STAGE_TIMESHEETS_SQL = _WITH + " SELECT * FROM stg_timesheets"
ACCEPT_TIMESHEETS_SQL = _WITH + " SELECT * FROM accepted"
BUILD_FACT_TIMESHEETS_SQL = _WITH + " SELECT * FROM fct"
HOURS_PER_PROJECT_SQL = _WITH + " SELECT * FROM per_project"
HOURS_PER_PROJECT_MONTHLY_SQL = _WITH + " SELECT * FROM monthly"
PROJECT_ECONOMICS_SQL = (
    _WITH
    + """ SELECT project_id, project_name, budget, total_hours, distinct_employees,
        CAST(bph AS DECIMAL(18,4)) AS budget_per_hour FROM economics"""
)
IDLE_PROJECTS_SQL = _WITH + " SELECT project_id, project_name, budget FROM economics WHERE total_hours = 0"

HOURS_PER_EMPLOYEE_SQL = (
    _WITH
    + """ SELECT employee_id, min(employee_name) AS employee_name, min(employee_role) AS employee_role,
        CAST(count(*) AS INTEGER) AS timesheet_count, CAST(sum(hours) AS DECIMAL(12,2)) AS total_hours,
        CAST(count(DISTINCT project_id) AS INTEGER) AS distinct_projects,
        min(date) AS first_date, max(date) AS last_date
    FROM fct GROUP BY employee_id"""
)
HOURS_PER_EMPLOYEE_MONTHLY_SQL = (
    _WITH
    + """ SELECT employee_id, CAST(date_trunc('month', date) AS DATE) AS month,
        CAST(count(*) AS INTEGER) AS timesheet_count, CAST(sum(hours) AS DECIMAL(12,2)) AS total_hours,
        CAST(count(DISTINCT project_id) AS INTEGER) AS distinct_projects
    FROM fct GROUP BY 1, 2"""
)
HOURS_PER_ROLE_MONTHLY_SQL = (
    _WITH
    + """ SELECT employee_role, CAST(date_trunc('month', date) AS DATE) AS month,
        CAST(count(*) AS INTEGER) AS timesheet_count, CAST(sum(hours) AS DECIMAL(12,2)) AS total_hours,
        CAST(count(DISTINCT employee_id) AS INTEGER) AS distinct_employees
    FROM fct GROUP BY 1, 2"""
)
PROJECT_BURN_DOWN_SQL = (
    _WITH
    + """ SELECT m.project_id, m.month, m.total_hours,
        CAST(sum(m.total_hours) OVER (PARTITION BY m.project_id ORDER BY m.month
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(12,2)) AS cumulative_hours,
        d.budget
    FROM monthly m LEFT JOIN dim_projects d USING (project_id)"""
)
RANK_PROJECTS_BY_HOURS_SQL = (
    _WITH
    + """ SELECT project_id, total_hours,
        CAST(rank() OVER (ORDER BY total_hours DESC) AS INTEGER) AS hours_rank,
        CAST(total_hours AS DOUBLE) / sum(CAST(total_hours AS DOUBLE)) OVER () AS share
    FROM per_project"""
)
TIMESHEET_DISPOSITIONS_SQL = (
    _WITH
    + """ SELECT outcome, CAST(count(*) AS BIGINT) AS rows FROM (
        SELECT CASE WHEN r.rn > 1 THEN 'duplicate' ELSE c.outcome END AS outcome
        FROM ranked r LEFT JOIN classified c
          ON r.rn = 1 AND c.rn = 1
         AND r.employee_id IS NOT DISTINCT FROM c.employee_id
         AND r.project_id IS NOT DISTINCT FROM c.project_id
         AND r.date IS NOT DISTINCT FROM c.date)
    GROUP BY outcome"""
)
QUARANTINE_TIMESHEETS_SQL = (
    _WITH
    + """ SELECT r.employee_id, r.project_id, r.date, r.hours, r.source_file, r.loaded_at,
        CASE WHEN r.rn > 1 THEN 'duplicate' ELSE c.outcome END AS reason
    FROM ranked r LEFT JOIN classified c
      ON r.rn = 1
     AND r.employee_id IS NOT DISTINCT FROM c.employee_id
     AND r.project_id IS NOT DISTINCT FROM c.project_id
     AND r.date IS NOT DISTINCT FROM c.date
    WHERE r.rn > 1 OR c.outcome <> 'accepted'"""
)
LATE_ROWS_BY_MONTH_SQL = (
    _WITH
    + """ SELECT CAST(date_trunc('month', work_date) AS DATE) AS month,
        CAST(count(*) AS BIGINT) AS rows,
        CAST(count(*) FILTER (WHERE CAST(timezone('UTC', loaded_at) AS DATE) > last_day(work_date)) AS BIGINT)
            AS late_rows,
        CAST(coalesce(sum(hours_value) FILTER (
            WHERE CAST(timezone('UTC', loaded_at) AS DATE) > last_day(work_date)), 0) AS DECIMAL(12,2)) AS late_hours,
        CAST(max(CAST(timezone('UTC', loaded_at) AS DATE) - work_date) AS INTEGER) AS max_delay_days
    FROM classified WHERE outcome = 'accepted' GROUP BY 1"""
)
DELIVERY_FILE_QUALITY_SQL = (
    _WITH
    + """ SELECT r.source_file, min(r.loaded_at) AS loaded_at, CAST(count(*) AS BIGINT) AS rows,
        CAST(count(*) FILTER (WHERE r.rn = 1 AND c.outcome = 'accepted') AS BIGINT) AS accepted,
        CAST(count(*) FILTER (WHERE r.rn > 1) AS BIGINT) AS duplicate,
        CAST(count(*) FILTER (WHERE r.rn = 1 AND c.outcome <> 'accepted') AS BIGINT) AS rejected
    FROM ranked r LEFT JOIN classified c
      ON r.rn = 1
     AND r.employee_id IS NOT DISTINCT FROM c.employee_id
     AND r.project_id IS NOT DISTINCT FROM c.project_id
     AND r.date IS NOT DISTINCT FROM c.date
    GROUP BY r.source_file"""
)
CONFLICTING_DUPLICATES_SQL = (
    _WITH
    + """ SELECT r.employee_id, r.project_id, r.date,
        CAST(count(DISTINCT coalesce(r.hours, chr(0) || 'null')) AS BIGINT) AS variants,
        CAST(count(*) AS BIGINT) AS rows,
        max(CASE WHEN r.rn = 1 THEN r.hours END) AS kept_hours
    FROM ranked r GROUP BY r.employee_id, r.project_id, r.date
    HAVING count(DISTINCT coalesce(r.hours, chr(0) || 'null')) > 1"""
)
SURROGATE_KEY_COLLISIONS_SQL = (
    _WITH
    + """ SELECT s.timesheet_id, CAST(count(*) AS BIGINT) AS rows,
        CAST((SELECT count(*) FROM accepted a WHERE a.timesheet_id = s.timesheet_id) AS BIGINT) AS accepted_rows
    FROM stg_timesheets s GROUP BY s.timesheet_id HAVING count(*) > 1"""
)
DATE_FORMAT_PROFILE_SQL = r"""
WITH f AS (
    SELECT CASE
        WHEN regexp_full_match(trim(date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             AND try_strptime(trim(date), '%d/%m/%Y') IS NOT NULL THEN 'dmy'
        WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
             AND try_strptime(trim(date), '%Y-%m-%d') IS NOT NULL THEN 'iso'
        WHEN regexp_full_match(trim(date), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}')
             AND try_strptime(trim(date), '%d-%b-%y') IS NOT NULL THEN 'dmon'
        ELSE 'none' END AS format,
        """ + _parse_date("date") + r""" AS d
    FROM timesheets)
SELECT format, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT d) AS BIGINT) AS distinct_dates,
       min(d) AS first_date, max(d) AS last_date
FROM f GROUP BY format
"""

# The audit check's wider date reading and the check's hours reading.
_LENIENT_DATE = r"""
(CASE WHEN regexp_full_match(trim(d),
        '[0-9]{4}(-[0-9]{1,2}-[0-9]{1,2}|/[0-9]{1,2}/[0-9]{1,2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?')
      THEN try_strptime(regexp_extract(trim(d), '^([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2})', 1) || '-'
                     || regexp_extract(trim(d), '^([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2})', 2) || '-'
                     || regexp_extract(trim(d), '^([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2})', 3), '%Y-%m-%d')
END IS NOT NULL
 AND (NOT regexp_full_match(trim(d), '.*[ T].*')
      OR (TRY_CAST(regexp_extract(trim(d), '[ T]([0-9]{1,2}):([0-9]{2})', 1) AS INTEGER) <= 23
          AND TRY_CAST(regexp_extract(trim(d), '[ T]([0-9]{1,2}):([0-9]{2})', 2) AS INTEGER) <= 59
          AND (NOT regexp_full_match(trim(d), '.*:[0-9]{2}:[0-9]{2}.*')
               OR TRY_CAST(regexp_extract(trim(d), ':[0-9]{2}:([0-9]{2})', 1) AS INTEGER) <= 59))))
"""


def _lenient_ok(col: str) -> str:
    return "(" + _LENIENT_DATE.replace("trim(d)", f"trim({col})") + " OR " + _parse_date(col) + " IS NOT NULL)"


def _hours_ok(col: str) -> str:
    v = f"TRY_CAST(trim({col}) AS DOUBLE)"
    return (
        f"(regexp_full_match(trim({col}), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')"
        f" AND {v} > 0 AND {v} <= 24)"
    )


CHECK_TIMESHEET_DATE_PARSEABLE_SQL = "SELECT * FROM timesheets WHERE date IS NULL OR NOT " + _lenient_ok("date")
CHECK_TIMESHEET_HOURS_IN_RANGE_SQL = (
    "SELECT * FROM timesheets WHERE hours IS NULL OR NOT coalesce(" + _hours_ok("hours") + ", false)"
)
CHECK_CLEANER_DISAGREEMENTS_SQL = (
    """
WITH d AS (
    SELECT 'date' AS field, date AS value,
           coalesce(date IS NOT NULL AND """
    + _lenient_ok("date")
    + """, false) AS check_passes,
           """
    + _parse_date("date")
    + """ IS NOT NULL AS cleaner_keeps, CAST(count(*) AS BIGINT) AS rows
    FROM timesheets GROUP BY date),
h AS (
    SELECT 'hours' AS field, hours AS value,
           coalesce(hours IS NOT NULL AND """
    + _hours_ok("hours")
    + """, false) AS check_passes,
           coalesce(TRY_CAST(trim(hours) AS DECIMAL(5,2)) > 0
                    AND TRY_CAST(trim(hours) AS DECIMAL(5,2)) <= 24, false) AS cleaner_keeps,
           CAST(count(*) AS BIGINT) AS rows
    FROM timesheets GROUP BY hours)
SELECT * FROM d WHERE check_passes <> cleaner_keeps
UNION ALL
SELECT * FROM h WHERE check_passes <> cleaner_keeps
"""
)

ALLOWED_ROLES_SQL = (
    "('Data Engineer', 'Data Analyst', 'Backend Engineer', 'Data Scientist', "
    "'Product Manager', 'Analytics Engineer', 'DevOps Engineer', 'Project Manager')"
)

CHECK_PROJECT_ID_UNIQUE_SQL = """SELECT project_id AS unique_field, CAST(count(*) AS BIGINT) AS n_records
FROM projects WHERE project_id IS NOT NULL GROUP BY project_id HAVING count(*) > 1"""
CHECK_PROJECT_ID_NOT_NULL_SQL = "SELECT * FROM projects WHERE project_id IS NULL"
CHECK_PROJECT_NAME_NOT_NULL_SQL = "SELECT * FROM projects WHERE project_name IS NULL"
CHECK_PROJECT_BUDGET_VALID_SQL = """SELECT * FROM projects
WHERE TRY_CAST(trim(budget) AS DECIMAL(12,2)) IS NULL OR TRY_CAST(trim(budget) AS DECIMAL(12,2)) < 0"""
CHECK_EMPLOYEE_ID_UNIQUE_SQL = """SELECT employee_id AS unique_field, CAST(count(*) AS BIGINT) AS n_records
FROM employees WHERE employee_id IS NOT NULL GROUP BY employee_id HAVING count(*) > 1"""
CHECK_EMPLOYEE_ID_NOT_NULL_SQL = "SELECT * FROM employees WHERE employee_id IS NULL"
CHECK_EMPLOYEE_NAME_NOT_NULL_SQL = "SELECT * FROM employees WHERE name IS NULL"
CHECK_EMPLOYEE_ROLE_NOT_NULL_SQL = "SELECT * FROM employees WHERE role IS NULL"
CHECK_EMPLOYEE_ROLE_ACCEPTED_SQL = f"""SELECT role AS value_field, CAST(count(*) AS BIGINT) AS n_records
FROM employees WHERE role IS NOT NULL AND role NOT IN {ALLOWED_ROLES_SQL} GROUP BY role"""
CHECK_TIMESHEET_KEY_UNIQUE_SQL = """SELECT employee_id, project_id, date FROM timesheets
GROUP BY employee_id, project_id, date HAVING count(*) > 1"""
CHECK_TIMESHEET_EMPLOYEE_NOT_NULL_SQL = "SELECT * FROM timesheets WHERE employee_id IS NULL"
CHECK_TIMESHEET_PROJECT_NOT_NULL_SQL = "SELECT * FROM timesheets WHERE project_id IS NULL"
CHECK_TIMESHEET_EMPLOYEE_KNOWN_SQL = """SELECT employee_id AS from_field FROM timesheets t
WHERE employee_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = t.employee_id)"""
CHECK_TIMESHEET_PROJECT_KNOWN_SQL = """SELECT project_id AS from_field FROM timesheets t
WHERE project_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM projects p WHERE p.project_id = t.project_id)"""
CHECK_FACT_EMPLOYEE_KNOWN_SQL = (
    _WITH + " SELECT employee_id AS from_field FROM fct WHERE employee_id NOT IN (SELECT employee_id FROM dim_employees)"
)
CHECK_FACT_PROJECT_KNOWN_SQL = (
    _WITH + " SELECT project_id AS from_field FROM fct WHERE project_id NOT IN (SELECT project_id FROM dim_projects)"
)
CHECK_MONTHLY_PROJECT_KNOWN_SQL = (
    _WITH
    + " SELECT project_id AS from_field FROM monthly WHERE project_id NOT IN (SELECT project_id FROM dim_projects)"
)

# (check name, severity, offender statement) for the sixteen source checks.
SOURCE_CHECK_SQL = [
    ("check_project_id_unique", "error", CHECK_PROJECT_ID_UNIQUE_SQL),
    ("check_project_id_not_null", "error", CHECK_PROJECT_ID_NOT_NULL_SQL),
    ("check_project_name_not_null", "warn", CHECK_PROJECT_NAME_NOT_NULL_SQL),
    ("check_project_budget_valid", "warn", CHECK_PROJECT_BUDGET_VALID_SQL),
    ("check_employee_id_unique", "error", CHECK_EMPLOYEE_ID_UNIQUE_SQL),
    ("check_employee_id_not_null", "error", CHECK_EMPLOYEE_ID_NOT_NULL_SQL),
    ("check_employee_name_not_null", "warn", CHECK_EMPLOYEE_NAME_NOT_NULL_SQL),
    ("check_employee_role_not_null", "warn", CHECK_EMPLOYEE_ROLE_NOT_NULL_SQL),
    ("check_employee_role_accepted", "error", CHECK_EMPLOYEE_ROLE_ACCEPTED_SQL),
    ("check_timesheet_key_unique", "error", CHECK_TIMESHEET_KEY_UNIQUE_SQL),
    ("check_timesheet_employee_not_null", "error", CHECK_TIMESHEET_EMPLOYEE_NOT_NULL_SQL),
    ("check_timesheet_employee_known", "error", CHECK_TIMESHEET_EMPLOYEE_KNOWN_SQL),
    ("check_timesheet_project_not_null", "error", CHECK_TIMESHEET_PROJECT_NOT_NULL_SQL),
    ("check_timesheet_project_known", "error", CHECK_TIMESHEET_PROJECT_KNOWN_SQL),
    ("check_timesheet_date_parseable", "error", CHECK_TIMESHEET_DATE_PARSEABLE_SQL),
    ("check_timesheet_hours_in_range", "error", CHECK_TIMESHEET_HOURS_IN_RANGE_SQL),
]

MART_CHECK_SQL = [
    ("check_fact_employee_known", "error", CHECK_FACT_EMPLOYEE_KNOWN_SQL),
    ("check_fact_project_known", "error", CHECK_FACT_PROJECT_KNOWN_SQL),
    ("check_monthly_project_known", "error", CHECK_MONTHLY_PROJECT_KNOWN_SQL),
]


def _graded(checks: list[tuple[str, str, str]]) -> str:
    parts = [
        f"SELECT '{name}' AS check_name, '{sev}' AS severity, CAST(count(*) AS BIGINT) AS failures "
        f"FROM ({sql}) AS q_{i}"
        for i, (name, sev, sql) in enumerate(checks)
    ]
    body = "\nUNION ALL\n".join(parts)
    return (
        "SELECT check_name, severity, failures, "
        "CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status FROM (" + body + ")"
    )


RUN_SOURCE_CHECKS_SQL = _graded(SOURCE_CHECK_SQL)
RUN_MART_CHECKS_SQL = _graded(MART_CHECK_SQL)



def withdrawal_sql(source_file: str) -> str:
    """Accepted timesheets lost and gained without the file that ``source_file``, a statement, names."""
    before = _WITH + " SELECT * FROM accepted"
    after = before.replace("FROM timesheets", "FROM (SELECT * FROM timesheets WHERE source_file IS DISTINCT FROM (SELECT * FROM withdrawn))")
    return f"""WITH withdrawn AS ({source_file}), before AS ({before}), after AS ({after})
SELECT 'removed' AS change, * FROM (SELECT * FROM before EXCEPT ALL SELECT * FROM after)
UNION ALL SELECT 'restored', * FROM (SELECT * FROM after EXCEPT ALL SELECT * FROM before)"""


_LOAD_DATE = "CAST(timezone('UTC', loaded_at) AS DATE)"
_REPEATED = {
    "check_project_id_unique": ("projects", "project_id", "project_id IS NOT NULL"),
    "check_employee_id_unique": ("employees", "employee_id", "employee_id IS NOT NULL"),
    "check_timesheet_key_unique": ("timesheets", "employee_id, project_id, date", "true"),
}
_ORPHANED = {"check_timesheet_employee_known": ("employee_id", "employees"), "check_timesheet_project_known": ("project_id", "projects")}


def _failing_days(name: str, offenders: str) -> str:
    """One row per failure of a check: the day from which it counts, and the one from which it no longer does."""
    if name in _REPEATED:
        table, key, kept = _REPEATED[name]
        return f"""SELECT '{name}' AS check_name, day AS since, CAST(NULL AS DATE) AS until FROM (
            SELECT {_LOAD_DATE} AS day, row_number() OVER (PARTITION BY {key} ORDER BY loaded_at) AS place
            FROM {table} WHERE {kept}) WHERE place = 2"""
    if name in _ORPHANED:
        key, parent = _ORPHANED[name]
        return f"""SELECT '{name}', {_LOAD_DATE}, known FROM timesheets
            LEFT JOIN (SELECT {key}, min({_LOAD_DATE}) AS known FROM {parent} GROUP BY {key}) USING ({key})
            WHERE {key} IS NOT NULL"""
    if name == "check_employee_role_accepted":
        return f"""SELECT '{name}', min({_LOAD_DATE}), NULL FROM employees
            WHERE role IS NOT NULL AND role NOT IN {ALLOWED_ROLES_SQL} GROUP BY role"""
    return f"SELECT '{name}', {_LOAD_DATE}, NULL FROM ({offenders})"


SOURCE_CHECK_HISTORY_SQL = (
    "WITH failing AS ("
    + "\nUNION ALL\n".join(_failing_days(name, sql) for name, _, sql in SOURCE_CHECK_SQL)
    + f"""), days AS (
    SELECT {_LOAD_DATE} AS load_date FROM projects UNION SELECT {_LOAD_DATE} FROM employees UNION SELECT {_LOAD_DATE} FROM timesheets),
checks AS (SELECT * FROM (VALUES {", ".join(f"('{name}', '{severity}')" for name, severity, _ in SOURCE_CHECK_SQL)}) AS c(check_name, severity)),
spans AS (SELECT check_name, since, until, count(*) AS n FROM failing WHERE until IS NULL OR until > since GROUP BY ALL),
counted AS (
    SELECT load_date, c.check_name, severity, CAST(coalesce(sum(n), 0) AS BIGINT) AS failures
    FROM days CROSS JOIN checks c
    LEFT JOIN spans s ON s.check_name = c.check_name AND since <= load_date AND (until IS NULL OR until > load_date)
    GROUP BY ALL)
SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status FROM counted"""
)

ORPHAN_KEY_SUMMARY_SQL = """
SELECT 'employee' AS id_kind, employee_id AS value, CAST(count(*) AS BIGINT) AS rows,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM timesheets t WHERE employee_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = t.employee_id)
GROUP BY employee_id
UNION ALL
SELECT 'project', project_id, CAST(count(*) AS BIGINT), min(loaded_at), max(loaded_at)
FROM timesheets t WHERE project_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM projects p WHERE p.project_id = t.project_id)
GROUP BY project_id
"""

DIMENSION_CONFLICTS_SQL = """
WITH ps AS (
    SELECT project_id, project_name, budget, row_number() OVER (
        PARTITION BY project_id ORDER BY project_name ASC NULLS LAST, budget ASC NULLS LAST) AS rn
    FROM projects WHERE project_id IS NOT NULL),
es AS (
    SELECT employee_id, name, role, row_number() OVER (
        PARTITION BY employee_id ORDER BY name ASC NULLS LAST, role ASC NULLS LAST) AS rn
    FROM employees WHERE employee_id IS NOT NULL),
pc AS (
    SELECT project_id, count(DISTINCT [project_name, budget]) AS variants, count(*) AS rows,
           min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
    FROM projects WHERE project_id IS NOT NULL GROUP BY project_id
    HAVING count(DISTINCT [project_name, budget]) > 1),
ec AS (
    SELECT employee_id, count(DISTINCT [name, role]) AS variants, count(*) AS rows,
           min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
    FROM employees WHERE employee_id IS NOT NULL GROUP BY employee_id
    HAVING count(DISTINCT [name, role]) > 1)
SELECT 'project' AS entity, pc.project_id AS entity_id, CAST(variants AS BIGINT) AS variants,
       CAST(rows AS BIGINT) AS rows, ps.project_name AS kept_name, ps.budget AS kept_attribute,
       first_loaded, last_loaded
FROM pc JOIN ps ON ps.project_id = pc.project_id AND ps.rn = 1
UNION ALL
SELECT 'employee', ec.employee_id, CAST(variants AS BIGINT), CAST(rows AS BIGINT), es.name, es.role,
       first_loaded, last_loaded
FROM ec JOIN es ON es.employee_id = ec.employee_id AND es.rn = 1
"""

REVIEW_ISSUE_AGING_SQL = """
WITH ps AS (
    SELECT project_id, project_name, budget, row_number() OVER (
        PARTITION BY project_id ORDER BY project_name ASC NULLS LAST, budget ASC NULLS LAST) AS rn
    FROM projects WHERE project_id IS NOT NULL),
es AS (
    SELECT employee_id, name, role, row_number() OVER (
        PARTITION BY employee_id ORDER BY name ASC NULLS LAST, role ASC NULLS LAST) AS rn
    FROM employees WHERE employee_id IS NOT NULL),
flags AS (
    SELECT 'check_project_name_not_null' AS check_name, project_id AS entity_id, loaded_at
    FROM projects WHERE project_id IS NOT NULL AND project_name IS NULL
    UNION ALL
    SELECT 'check_project_budget_valid', project_id, loaded_at FROM projects
    WHERE project_id IS NOT NULL AND (TRY_CAST(trim(budget) AS DECIMAL(12,2)) IS NULL
                                      OR TRY_CAST(trim(budget) AS DECIMAL(12,2)) < 0)
    UNION ALL
    SELECT 'check_employee_name_not_null', employee_id, loaded_at FROM employees
    WHERE employee_id IS NOT NULL AND name IS NULL
    UNION ALL
    SELECT 'check_employee_role_not_null', employee_id, loaded_at FROM employees
    WHERE employee_id IS NOT NULL AND role IS NULL),
still AS (
    SELECT 'check_project_name_not_null' AS check_name, project_id AS entity_id, project_name IS NULL AS open
    FROM ps WHERE rn = 1
    UNION ALL
    SELECT 'check_project_budget_valid', project_id,
           TRY_CAST(trim(budget) AS DECIMAL(12,2)) IS NULL OR TRY_CAST(trim(budget) AS DECIMAL(12,2)) < 0
    FROM ps WHERE rn = 1
    UNION ALL
    SELECT 'check_employee_name_not_null', employee_id, name IS NULL FROM es WHERE rn = 1
    UNION ALL
    SELECT 'check_employee_role_not_null', employee_id, role IS NULL FROM es WHERE rn = 1)
SELECT f.check_name, f.entity_id, min(loaded_at) AS first_seen, max(loaded_at) AS last_seen,
       CAST(count(*) AS BIGINT) AS flagged_rows, coalesce(bool_or(s.open), false) AS open
FROM flags f LEFT JOIN still s USING (check_name, entity_id)
GROUP BY f.check_name, f.entity_id
"""

STAGE_TIMESHEETS_DEDUP_PARSED_SQL = (
    """
WITH typed AS (
    SELECT employee_id, project_id, date, hours, """
    + _parse_date("date")
    + """ AS work_date, TRY_CAST(trim(hours) AS DECIMAL(5,2)) AS hours_value
    FROM timesheets),
kept AS (
    SELECT *, row_number() OVER (PARTITION BY employee_id, project_id, work_date
                                 ORDER BY date ASC, hours ASC) AS rn
    FROM typed
    WHERE employee_id IS NOT NULL AND work_date IS NOT NULL AND hours_value > 0 AND hours_value <= 24)
SELECT md5(coalesce(employee_id, '') || '|' || coalesce(project_id, '') || '|'
           || CAST(work_date AS VARCHAR)) AS timesheet_id,
       employee_id, project_id, work_date AS date, hours_value AS hours
FROM kept WHERE rn = 1
"""
)

OVERBOOKED_EMPLOYEE_DAYS_SQL = (
    "WITH staged AS (" + STAGE_TIMESHEETS_DEDUP_PARSED_SQL + """)
SELECT employee_id, date, CAST(count(*) AS INTEGER) AS timesheets, CAST(sum(hours) AS DECIMAL(12,2)) AS total_hours
FROM staged
WHERE employee_id IN (SELECT employee_id FROM employees) AND project_id IN (SELECT project_id FROM projects)
GROUP BY employee_id, date HAVING sum(hours) > 24
"""
)

# Every change of a project or employee over load time.
_HISTORY = """
loads AS (
    SELECT 'project' AS entity, project_id AS entity_id, project_name AS name,
           CASE WHEN TRY_CAST(trim(budget) AS DECIMAL(12,2)) >= 0 THEN TRY_CAST(trim(budget) AS DECIMAL(12,2)) END AS budget,
           CAST(NULL AS VARCHAR) AS role, loaded_at,
           row_number() OVER (PARTITION BY project_id, loaded_at
                              ORDER BY project_name ASC NULLS LAST, projects.budget ASC NULLS LAST) AS rn
    FROM projects WHERE project_id IS NOT NULL
    UNION ALL
    SELECT 'employee', employee_id, name, NULL, role, loaded_at,
           row_number() OVER (PARTITION BY employee_id, loaded_at ORDER BY name ASC NULLS LAST, role ASC NULLS LAST)
    FROM employees WHERE employee_id IS NOT NULL
),
compared AS (
    SELECT *, lag(loaded_at) OVER w IS NULL OR lag(name) OVER w IS DISTINCT FROM name
              OR lag(budget) OVER w IS DISTINCT FROM budget OR lag(role) OVER w IS DISTINCT FROM role AS starts
    FROM loads WHERE rn = 1 WINDOW w AS (PARTITION BY entity, entity_id ORDER BY loaded_at)
),
history AS (
    SELECT entity, entity_id, name, budget, role, loaded_at AS valid_from,
           lead(loaded_at) OVER (PARTITION BY entity, entity_id ORDER BY loaded_at) AS valid_to
    FROM compared WHERE starts
)
"""
DIMENSION_HISTORY_SQL = "WITH " + _HISTORY + " SELECT * FROM history"
FACT_AS_OF_WORK_DATE_SQL = (
    _WITH
    + ","
    + _HISTORY
    + """, wanted AS (
    SELECT 'project' AS entity, project_id AS entity_id, date FROM accepted
    UNION SELECT 'employee', employee_id, date FROM accepted),
placed AS (
    SELECT w.date, h.*, timezone('UTC', h.valid_from) < CAST(w.date AS TIMESTAMP) + INTERVAL 1 DAY AS begun
    FROM wanted w JOIN history h USING (entity, entity_id)),
valid AS (
    SELECT *, row_number() OVER (PARTITION BY entity, entity_id, date ORDER BY begun DESC,
        CASE WHEN begun THEN -epoch_us(valid_from) ELSE epoch_us(valid_from) END) AS rn FROM placed)
SELECT a.timesheet_id, a.employee_id, e.name AS employee_name, e.role AS employee_role, a.project_id,
       p.name AS project_name, p.budget AS project_budget, a.date, a.hours
FROM accepted a
JOIN valid e ON e.entity = 'employee' AND e.entity_id = a.employee_id AND e.date = a.date AND e.rn = 1
JOIN valid p ON p.entity = 'project' AND p.entity_id = a.project_id AND p.date = a.date AND p.rn = 1"""
)


def _folded(col: str) -> str:
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return f"translate(trim({col}, ' ' || chr(9) || chr(10) || chr(13)), '{upper}', '{lower}')"


RECOVER_MISTYPED_TIMESHEETS_SQL = (
    _WITH
    + f""", one_employee AS (
    SELECT {_folded("employee_id")} AS k, min(employee_id) AS id FROM stg_employees GROUP BY 1 HAVING count(*) = 1),
one_project AS (
    SELECT {_folded("project_id")} AS k, min(project_id) AS id FROM stg_projects GROUP BY 1 HAVING count(*) = 1),
repaired AS (
    SELECT c.date AS raw_date, c.hours AS raw_hours, c.work_date, c.hours_value,
           c.employee_id AS raw_employee_id, c.project_id AS raw_project_id,
           CASE WHEN c.employee_id IN (SELECT employee_id FROM stg_employees) THEN c.employee_id ELSE e.id END AS employee_id,
           CASE WHEN c.project_id IN (SELECT project_id FROM stg_projects) THEN c.project_id ELSE p.id END AS project_id
    FROM classified c
    LEFT JOIN one_employee e ON e.k = {_folded("c.employee_id")}
    LEFT JOIN one_project p ON p.k = {_folded("c.project_id")}
    WHERE c.rn = 1 AND c.outcome IN ('unknown_employee', 'unknown_project')),
chosen AS (
    SELECT *, row_number() OVER (PARTITION BY employee_id, project_id, work_date
                                 ORDER BY raw_date, raw_hours, raw_employee_id, raw_project_id) AS place
    FROM repaired WHERE employee_id IS NOT NULL AND project_id IS NOT NULL)
SELECT md5(employee_id || '|' || project_id || '|' || CAST(work_date AS VARCHAR)) AS timesheet_id,
       employee_id, project_id, work_date AS date, hours_value AS hours, raw_employee_id, raw_project_id
FROM chosen c
WHERE place = 1 AND NOT EXISTS (
    SELECT 1 FROM accepted a
    WHERE a.employee_id = c.employee_id AND a.project_id = c.project_id AND a.date = c.work_date)"""
)

AUDIT_WAREHOUSE_SQL = f"""
SELECT CASE WHEN starts_with(check_name, 'check_project_') THEN 'projects'
            WHEN starts_with(check_name, 'check_employee_') THEN 'employees'
            WHEN starts_with(check_name, 'check_timesheet_') THEN 'timesheets'
            WHEN starts_with(check_name, 'check_fact_') THEN 'fct_timesheets'
            ELSE 'agg_hours_per_project_monthly' END AS table_name,
       CAST(count(*) AS INTEGER) AS checks,
       CAST(count(*) FILTER (WHERE status = 'pass') AS INTEGER) AS passed,
       CAST(count(*) FILTER (WHERE status = 'warn') AS INTEGER) AS warned,
       CAST(count(*) FILTER (WHERE status = 'error') AS INTEGER) AS failed,
       CAST(bool_or(status = 'error') AS INTEGER) AS exit_status
FROM (SELECT * FROM ({RUN_SOURCE_CHECKS_SQL}) UNION ALL SELECT * FROM ({RUN_MART_CHECKS_SQL}))
GROUP BY 1
"""

ESCALATE_REVIEW_ISSUES_SQL = """
WITH p AS (SELECT *, row_number() OVER (PARTITION BY project_id, loaded_at
                                        ORDER BY project_name ASC NULLS LAST, budget ASC NULLS LAST) AS rn
           FROM projects WHERE project_id IS NOT NULL),
e AS (SELECT *, row_number() OVER (PARTITION BY employee_id, loaded_at ORDER BY name ASC NULLS LAST, role ASC NULLS LAST) AS rn
      FROM employees WHERE employee_id IS NOT NULL),
flags AS (
    SELECT 'check_project_name_not_null' AS check_name, project_id AS entity_id, loaded_at, project_name IS NULL AS bad
    FROM p WHERE rn = 1
    UNION ALL
    SELECT 'check_project_budget_valid', project_id, loaded_at, coalesce(TRY_CAST(trim(budget) AS DECIMAL(12,2)), -1) < 0
    FROM p WHERE rn = 1
    UNION ALL SELECT 'check_employee_name_not_null', employee_id, loaded_at, name IS NULL FROM e WHERE rn = 1
    UNION ALL SELECT 'check_employee_role_not_null', employee_id, loaded_at, role IS NULL FROM e WHERE rn = 1),
opened AS (SELECT *, lag(bad, 1, false) OVER (PARTITION BY check_name, entity_id ORDER BY loaded_at) AS was FROM flags),
issues AS (
    SELECT check_name, entity_id, loaded_at AS opened_at,
           (SELECT min(f.loaded_at) FROM flags f WHERE f.check_name = o.check_name AND f.entity_id = o.entity_id
              AND f.loaded_at > o.loaded_at AND NOT f.bad) AS resolved_at
    FROM opened o WHERE bad AND NOT was),
latest AS (SELECT greatest((SELECT max(loaded_at) FROM projects), (SELECT max(loaded_at) FROM employees)) AS at),
aged AS (
    SELECT i.*, CAST(epoch_us(coalesce(resolved_at, latest.at)) - epoch_us(opened_at) AS BIGINT) // 86400000000 AS days
    FROM issues i, latest)
SELECT check_name, entity_id, opened_at, resolved_at, CAST(days AS INTEGER) AS age_days,
       CASE WHEN days >= 30 THEN 'error' ELSE 'warn' END AS severity
FROM aged"""


# Query name -> statement, for every query whose result this module states.
REFERENCE_SQL = {
    "source_check_history": SOURCE_CHECK_HISTORY_SQL,
    "stage_projects": STAGE_PROJECTS_SQL,
    "stage_employees": STAGE_EMPLOYEES_SQL,
    "stage_timesheets": STAGE_TIMESHEETS_SQL,
    "stage_timesheets_dedup_parsed": STAGE_TIMESHEETS_DEDUP_PARSED_SQL,
    "accept_timesheets": ACCEPT_TIMESHEETS_SQL,
    "build_dim_projects": BUILD_DIM_PROJECTS_SQL,
    "build_dim_employees": BUILD_DIM_EMPLOYEES_SQL,
    "build_fact_timesheets": BUILD_FACT_TIMESHEETS_SQL,
    "hours_per_project": HOURS_PER_PROJECT_SQL,
    "hours_per_project_monthly": HOURS_PER_PROJECT_MONTHLY_SQL,
    "project_economics": PROJECT_ECONOMICS_SQL,
    "idle_projects": IDLE_PROJECTS_SQL,
    "hours_per_employee": HOURS_PER_EMPLOYEE_SQL,
    "hours_per_employee_monthly": HOURS_PER_EMPLOYEE_MONTHLY_SQL,
    "hours_per_role_monthly": HOURS_PER_ROLE_MONTHLY_SQL,
    "project_burn_down": PROJECT_BURN_DOWN_SQL,
    "rank_projects_by_hours": RANK_PROJECTS_BY_HOURS_SQL,
    "timesheet_dispositions": TIMESHEET_DISPOSITIONS_SQL,
    "quarantine_timesheets": QUARANTINE_TIMESHEETS_SQL,
    "late_rows_by_month": LATE_ROWS_BY_MONTH_SQL,
    "delivery_file_quality": DELIVERY_FILE_QUALITY_SQL,
    "conflicting_duplicates": CONFLICTING_DUPLICATES_SQL,
    "surrogate_key_collisions": SURROGATE_KEY_COLLISIONS_SQL,
    "date_format_profile": DATE_FORMAT_PROFILE_SQL,
    "check_cleaner_disagreements": CHECK_CLEANER_DISAGREEMENTS_SQL,
    "orphan_key_summary": ORPHAN_KEY_SUMMARY_SQL,
    "dimension_conflicts": DIMENSION_CONFLICTS_SQL,
    "review_issue_aging": REVIEW_ISSUE_AGING_SQL,
    "escalate_review_issues": ESCALATE_REVIEW_ISSUES_SQL,
    "overbooked_employee_days": OVERBOOKED_EMPLOYEE_DAYS_SQL,
    "dimension_history": DIMENSION_HISTORY_SQL,
    "fact_as_of_work_date": FACT_AS_OF_WORK_DATE_SQL,
    "recover_mistyped_timesheets": RECOVER_MISTYPED_TIMESHEETS_SQL,
    "audit_warehouse": AUDIT_WAREHOUSE_SQL,
    "run_source_checks": RUN_SOURCE_CHECKS_SQL,
    "run_mart_checks": RUN_MART_CHECKS_SQL,
    **{name: sql for name, _, sql in SOURCE_CHECK_SQL + MART_CHECK_SQL},
}

# Last-writer-wins fact over deliveries each staged on its own (the incremental merge's final state).
_INCREMENTAL = (
    "WITH "
    + _STAGING_DIMS
    + ",\n"
    + """
per_delivery AS (
    SELECT *, row_number() OVER (PARTITION BY source_file, employee_id, project_id, date
                                 ORDER BY hours ASC NULLS LAST) AS rn
    FROM timesheets
),
typed_d AS (
    SELECT *, """
    + _parse_date("date")
    + """ AS work_date, TRY_CAST(trim(hours) AS DECIMAL(5,2)) AS hours_value
    FROM per_delivery WHERE rn = 1
),
staged_d AS (
    SELECT md5(coalesce(employee_id, '') || '|' || coalesce(project_id, '') || '|'
               || CAST(work_date AS VARCHAR)) AS timesheet_id,
           employee_id, project_id, work_date AS date, hours_value AS hours,
           source_file, loaded_at, hours AS hours_text
    FROM typed_d
    WHERE employee_id IS NOT NULL AND work_date IS NOT NULL AND hours_value > 0 AND hours_value <= 24
),
picked AS (
    SELECT s.timesheet_id, s.employee_id, e.name AS employee_name, e.role AS employee_role,
           s.project_id, p.project_name, p.budget AS project_budget, s.date, s.hours, s.loaded_at,
           row_number() OVER (PARTITION BY s.timesheet_id
                              ORDER BY s.loaded_at DESC, s.source_file DESC, s.hours_text ASC) AS rn2
    FROM staged_d s
    JOIN dim_employees e USING (employee_id)
    JOIN dim_projects p USING (project_id)
),
merged AS (
    SELECT timesheet_id, employee_id, employee_name, employee_role, project_id, project_name,
           project_budget, date, hours, loaded_at
    FROM picked WHERE rn2 = 1
)
"""
)
INCREMENTAL_FACT_MERGE_SQL = _INCREMENTAL + " SELECT * FROM merged"
INCREMENTAL_MONTHLY_ROLLUP_SQL = (
    _INCREMENTAL
    + """ SELECT project_id, min(project_name) AS project_name, CAST(date_trunc('month', date) AS DATE) AS month,
        CAST(count(*) AS INTEGER) AS timesheet_count, CAST(sum(hours) AS DECIMAL(12,2)) AS total_hours,
        CAST(count(DISTINCT employee_id) AS INTEGER) AS distinct_employees
    FROM merged GROUP BY project_id, CAST(date_trunc('month', date) AS DATE)"""
)
HEADCOUNT_BY_PERIOD_SQL = (
    _INCREMENTAL
    + """ SELECT CASE WHEN one THEN project_id END AS project_id, period,
        CAST(CASE period WHEN 'month' THEN date_trunc('month', date) WHEN 'quarter' THEN date_trunc('quarter', date)
                         WHEN 'year' THEN date_trunc('year', date) END AS DATE) AS period_start,
        CAST(count(DISTINCT employee_id) AS INTEGER) AS employees
    FROM merged, (VALUES ('month'), ('quarter'), ('year'), ('total')) AS p(period), (VALUES (true), (false)) AS o(one)
    GROUP BY ALL"""
)
REFERENCE_SQL["headcount_by_period"] = HEADCOUNT_BY_PERIOD_SQL
REFERENCE_SQL["incremental_fact_merge"] = INCREMENTAL_FACT_MERGE_SQL
REFERENCE_SQL["incremental_monthly_rollup"] = INCREMENTAL_MONTHLY_ROLLUP_SQL

# Shared fragments for statements kept beside other entry points.
STAGING_DIMS_CTE = _STAGING_DIMS


def parse_date_sql(column: str) -> str:
    """The cleaner's date reading over ``column``, as a DuckDB expression."""
    return _parse_date(column)


def lenient_date_ok_sql(column: str) -> str:
    """The audit check's date test over ``column``, as a DuckDB expression."""
    return _lenient_ok(column)


def hours_ok_sql(column: str) -> str:
    """The audit check's hours test over ``column``, as a DuckDB expression."""
    return _hours_ok(column)

# Key, value-rule and foreign-key listings over the built marts; all empty for a correct build.
PRIMARY_KEY_VIOLATIONS_SQL = (
    _WITH
    + """ SELECT * FROM (
        SELECT 'dim_projects' AS table_name, coalesce(project_id, '') AS key_value, CAST(count(*) AS BIGINT) AS rows
        FROM dim_projects GROUP BY project_id HAVING count(*) > 1 OR project_id IS NULL
        UNION ALL
        SELECT 'dim_employees', coalesce(employee_id, ''), CAST(count(*) AS BIGINT)
        FROM dim_employees GROUP BY employee_id HAVING count(*) > 1 OR employee_id IS NULL
        UNION ALL
        SELECT 'fct_timesheets', coalesce(timesheet_id, ''), CAST(count(*) AS BIGINT)
        FROM fct GROUP BY timesheet_id HAVING count(*) > 1 OR timesheet_id IS NULL
        UNION ALL
        SELECT 'agg_hours_per_project', coalesce(project_id, ''), CAST(count(*) AS BIGINT)
        FROM per_project GROUP BY project_id HAVING count(*) > 1 OR project_id IS NULL
        UNION ALL
        SELECT 'agg_hours_per_project_monthly',
               coalesce(project_id, '') || '|' || coalesce(CAST(month AS VARCHAR), ''), CAST(count(*) AS BIGINT)
        FROM monthly GROUP BY project_id, month HAVING count(*) > 1 OR project_id IS NULL OR month IS NULL
        UNION ALL
        SELECT 'rpt_project_economics', coalesce(project_id, ''), CAST(count(*) AS BIGINT)
        FROM economics GROUP BY project_id HAVING count(*) > 1 OR project_id IS NULL)"""
)
DECLARED_CHECK_CONSTRAINTS_SQL = (
    _WITH
    + """ SELECT 'dim_projects' AS table_name, 'budget' AS column_name, project_id AS key_value,
        CAST(budget AS VARCHAR) AS value FROM dim_projects WHERE budget < 0
    UNION ALL
    SELECT 'rpt_project_economics', 'budget', project_id, CAST(budget AS VARCHAR) FROM economics WHERE budget < 0
    UNION ALL
    SELECT 'fct_timesheets', 'project_budget', timesheet_id, CAST(project_budget AS VARCHAR)
    FROM fct WHERE project_budget < 0
    UNION ALL
    SELECT 'fct_timesheets', 'hours', timesheet_id, CAST(hours AS VARCHAR) FROM fct WHERE NOT (hours > 0 AND hours <= 24)"""
)
DECLARED_FOREIGN_KEYS_SQL = (
    _WITH
    + """ SELECT 'fct_timesheets' AS child_table, 'employee_id' AS child_column, employee_id AS value,
        CAST(count(*) AS BIGINT) AS rows
    FROM fct WHERE employee_id NOT IN (SELECT employee_id FROM dim_employees) GROUP BY employee_id
    UNION ALL
    SELECT 'fct_timesheets', 'project_id', project_id, CAST(count(*) AS BIGINT)
    FROM fct WHERE project_id NOT IN (SELECT project_id FROM dim_projects) GROUP BY project_id
    UNION ALL
    SELECT 'agg_hours_per_project', 'project_id', project_id, CAST(count(*) AS BIGINT)
    FROM per_project WHERE project_id NOT IN (SELECT project_id FROM dim_projects) GROUP BY project_id
    UNION ALL
    SELECT 'agg_hours_per_project_monthly', 'project_id', project_id, CAST(count(*) AS BIGINT)
    FROM monthly WHERE project_id NOT IN (SELECT project_id FROM dim_projects) GROUP BY project_id
    UNION ALL
    SELECT 'rpt_project_economics', 'project_id', project_id, CAST(count(*) AS BIGINT)
    FROM economics WHERE project_id NOT IN (SELECT project_id FROM dim_projects) GROUP BY project_id"""
)
RECONCILE_MARTS_SQL = (
    _WITH
    + """ SELECT 'fact_matches_accepted' AS invariant,
        (SELECT count(*) FROM fct) = (SELECT count(*) FROM accepted)
        AND (SELECT sum(hours) FROM fct) IS NOT DISTINCT FROM (SELECT sum(hours) FROM accepted) AS holds
    UNION ALL
    SELECT 'project_rollup_matches_fact',
        (SELECT sum(timesheet_count) FROM per_project) = (SELECT count(*) FROM fct)
        AND (SELECT sum(total_hours) FROM per_project) IS NOT DISTINCT FROM (SELECT sum(hours) FROM fct)
    UNION ALL
    SELECT 'monthly_rollup_matches_project', NOT EXISTS (
        SELECT 1 FROM (SELECT project_id, sum(timesheet_count) AS n, sum(total_hours) AS h
                       FROM monthly GROUP BY project_id) m
        FULL OUTER JOIN per_project p USING (project_id)
        WHERE m.n IS DISTINCT FROM p.timesheet_count OR m.h IS DISTINCT FROM p.total_hours)
    UNION ALL
    SELECT 'economics_covers_dimension',
        (SELECT count(*) FROM economics) = (SELECT count(*) FROM dim_projects)
        AND (SELECT count(DISTINCT project_id) FROM economics) = (SELECT count(*) FROM economics)
        AND NOT EXISTS (SELECT 1 FROM dim_projects WHERE project_id NOT IN (SELECT project_id FROM economics))
    UNION ALL
    SELECT 'economics_hours_match', NOT EXISTS (
        SELECT 1 FROM economics e LEFT JOIN per_project p USING (project_id)
        WHERE e.total_hours <> coalesce(p.total_hours, 0))"""
)
REFRESH_WAREHOUSE_SQL = (
    _WITH
    + """ SELECT 'stg_projects' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM stg_projects
    UNION ALL SELECT 'stg_employees', count(*) FROM stg_employees
    UNION ALL SELECT 'stg_timesheets', count(*) FROM stg_timesheets
    UNION ALL SELECT 'int_timesheets_validated', count(*) FROM accepted
    UNION ALL SELECT 'dim_projects', count(*) FROM dim_projects
    UNION ALL SELECT 'dim_employees', count(*) FROM dim_employees
    UNION ALL SELECT 'fct_timesheets', count(*) FROM fct
    UNION ALL SELECT 'agg_hours_per_project', count(*) FROM per_project
    UNION ALL SELECT 'agg_hours_per_project_monthly', count(*) FROM monthly
    UNION ALL SELECT 'rpt_project_economics', count(*) FROM economics"""
)
EXPORT_MART_CSVS_SQL = (
    _WITH
    + """ SELECT 'fct_timesheets' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM fct
    UNION ALL SELECT 'agg_hours_per_project', count(*) FROM per_project
    UNION ALL SELECT 'agg_hours_per_project_monthly', count(*) FROM monthly
    UNION ALL SELECT 'rpt_project_economics', count(*) FROM economics"""
)
EXPORT_VALIDATION_REPORT_CSV_SQL = (
    "SELECT 'validation_issues.csv' AS file_name, CAST(count(*) AS BIGINT) AS rows_written FROM ("
    + RUN_SOURCE_CHECKS_SQL
    + ") WHERE failures > 0"
)
RERUN_DIFF_SQL = """
SELECT table_name, CAST(0 AS BIGINT) AS only_first, CAST(0 AS BIGINT) AS only_second
FROM (VALUES ('stg_projects'), ('stg_employees'), ('stg_timesheets'), ('int_timesheets_validated'),
             ('dim_projects'), ('dim_employees'), ('fct_timesheets'), ('agg_hours_per_project'),
             ('agg_hours_per_project_monthly'), ('rpt_project_economics')) t(table_name)
"""
REFERENCE_SQL.update(
    {
        "primary_key_violations": PRIMARY_KEY_VIOLATIONS_SQL,
        "declared_check_constraints": DECLARED_CHECK_CONSTRAINTS_SQL,
        "declared_foreign_keys": DECLARED_FOREIGN_KEYS_SQL,
        "reconcile_marts": RECONCILE_MARTS_SQL,
        "refresh_warehouse": REFRESH_WAREHOUSE_SQL,
        "export_mart_csvs": EXPORT_MART_CSVS_SQL,
        "export_validation_report_csv": EXPORT_VALIDATION_REPORT_CSV_SQL,
        "rerun_diff": RERUN_DIFF_SQL,
    }
)
