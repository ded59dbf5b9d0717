"""Descriptions of the warehouse's tables and columns, stored with every version of a table.

They travel as column metadata in the Parquet files, so whoever reads a table gets them with its schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLES = {
    "stg_projects": "One row per delivered project id, cleaned and typed.",
    "stg_employees": "One row per delivered employee id, as delivered.",
    "stg_timesheets": "One row per employee, project and delivered date text with a readable date and valid hours.",
    "int_timesheets_validated": "One row per staged timesheet whose employee and project are known.",
    "dim_projects": "One row per project.",
    "dim_employees": "One row per employee.",
    "fct_timesheets": "One row per accepted timesheet, with its employee's and project's attributes.",
    "agg_hours_per_project": "One row per project with accepted timesheets: its totals.",
    "agg_hours_per_project_monthly": "One row per project and month of work: the month's totals.",
    "rpt_project_economics": "One row per project: its budget against the hours worked.",
}

COLUMNS = {
    "timesheet_id": "Key of the timesheet: a hash of its employee, project and date.",
    "employee_id": "Employee as named by the deliveries; case matters.",
    "employee_name": "Name of the employee.",
    "employee_role": "Role of the employee.",
    "name": "Name of the employee.",
    "role": "Role of the employee.",
    "project_id": "Project as named by the deliveries; case matters.",
    "project_name": "Name of the project.",
    "project_budget": "Budget of the project; empty if unknown or negative.",
    "budget": "Budget of the project; empty if unknown.",
    "date": "Day of the work.",
    "month": "First day of the month of the work.",
    "hours": "Hours worked on that day, above 0 and up to 24.",
    "timesheet_count": "Number of accepted timesheets.",
    "total_hours": "Sum of the accepted hours.",
    "distinct_employees": "Number of different employees with accepted hours.",
    "budget_per_hour": "Budget divided by the hours worked; empty without budget or hours.",
}

TABLE_COMMENT = "table_comment"


def with_comments(df: DataFrame, table: str) -> DataFrame:
    """Attach the descriptions of a warehouse table; other tables stay as they are."""
    if table not in TABLES:
        return df
    notes = {c: {"comment": COLUMNS[c], TABLE_COMMENT: TABLES[table]} for c in df.columns if c in COLUMNS}
    return df.select(*[F.col(c).alias(c, metadata=notes[c]) if c in notes else F.col(c) for c in df.columns])


def describe_table(df: DataFrame, table: str) -> list[tuple]:
    """One tuple per column of a stored table: its place, name, type, both descriptions and number of NULLs."""
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]).first()
    return [
        (table, place, f.name, f.dataType.simpleString(), f.metadata.get(TABLE_COMMENT), f.metadata.get("comment"),
         nulls[f.name])
        for place, f in enumerate(df.schema.fields, 1)
    ]


CATALOG = (
    "table_name string, position int, column_name string, data_type string, table_description string, "
    "column_description string, null_rows bigint"
)
