"""The warehouse's models as lazy DataFrames over one set of raw tables.

``Models`` composes the staging, accepted, dimension, fact and report models by plain function
composition; nothing but a count of the dimensions runs until a result is written or collected.  ``refresh`` (in
``cleanmart.plans.refresh``) publishes them in dependency order and reads each stored table back
for the next step, so every model is computed once per refresh.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType, StringType, StructField, StructType

from cleanmart.operators.contracts import Contract
from cleanmart.operators.star import as_lookup
from cleanmart.plans import marts, staging
from cleanmart.sources.tables import read_raw_tables


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


_S, _D, _I = StringType(), DateType(), IntegerType()
_DEC52, _DEC122, _DEC184 = DecimalType(5, 2), DecimalType(12, 2), DecimalType(18, 4)

# The seven contracted models: table name, layer, columns and types, primary key, not-null rules.
CONTRACTS: dict[str, Contract] = {
    c.table: c
    for c in [
        Contract(
            "int_timesheets_validated",
            "intermediate",
            _schema(("timesheet_id", _S), ("employee_id", _S), ("project_id", _S), ("date", _D), ("hours", _DEC52)),
        ),
        Contract(
            "dim_projects",
            "marts",
            _schema(("project_id", _S), ("project_name", _S), ("budget", _DEC122)),
            key=("project_id",),
        ),
        Contract(
            "dim_employees",
            "marts",
            _schema(("employee_id", _S), ("name", _S), ("role", _S)),
            key=("employee_id",),
        ),
        Contract(
            "fct_timesheets",
            "marts",
            _schema(
                ("timesheet_id", _S),
                ("employee_id", _S),
                ("employee_name", _S),
                ("employee_role", _S),
                ("project_id", _S),
                ("project_name", _S),
                ("project_budget", _DEC122),
                ("date", _D),
                ("hours", _DEC52),
            ),
            key=("timesheet_id",),
        ),
        Contract(
            "agg_hours_per_project",
            "marts",
            _schema(
                ("project_id", _S),
                ("project_name", _S),
                ("timesheet_count", _I),
                ("total_hours", _DEC122),
                ("distinct_employees", _I),
            ),
            key=("project_id",),
            not_null=("total_hours",),
        ),
        Contract(
            "agg_hours_per_project_monthly",
            "marts",
            _schema(
                ("project_id", _S),
                ("project_name", _S),
                ("month", _D),
                ("timesheet_count", _I),
                ("total_hours", _DEC122),
                ("distinct_employees", _I),
            ),
            key=("project_id", "month"),
        ),
        Contract(
            "rpt_project_economics",
            "marts",
            _schema(
                ("project_id", _S),
                ("project_name", _S),
                ("budget", _DEC122),
                ("total_hours", _DEC122),
                ("distinct_employees", _I),
                ("budget_per_hour", _DEC184),
            ),
            key=("project_id",),
        ),
    ]
}

# How each stored table is ordered: (column, descending) pairs.
STORED_ORDER = {
    "agg_hours_per_project": [("total_hours", True), ("project_id", False)],
    "agg_hours_per_project_monthly": [("project_id", False), ("month", False)],
    "rpt_project_economics": [("project_id", False)],
}


def stored_order(name: str) -> list | None:
    """Sort columns for a stored table, or None when its rows are unordered."""
    spec = STORED_ORDER.get(name)
    if not spec:
        return None
    return [F.col(c).desc() if desc else F.col(c).asc() for c, desc in spec]

STAGING_TABLES = ["stg_projects", "stg_employees", "stg_timesheets"]
BUILT_TABLES = STAGING_TABLES + list(CONTRACTS)


class Models:
    """Lazy models over raw tables ``{'projects', 'employees', 'timesheets'}``."""

    def __init__(self, raw: dict[str, DataFrame]):
        self.raw = raw

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> Models:
        return cls(read_raw_tables(spark, data_dir))

    @cached_property
    def stg_projects(self) -> DataFrame:
        return staging.stage_projects(self.raw["projects"])

    @cached_property
    def stg_employees(self) -> DataFrame:
        return staging.stage_employees(self.raw["employees"])

    @cached_property
    def stg_timesheets(self) -> DataFrame:
        return staging.stage_timesheets(self.raw["timesheets"])

    @cached_property
    def int_timesheets_validated(self) -> DataFrame:
        return marts.accept_timesheets(
            self.stg_timesheets,
            as_lookup(self.stg_employees, self.raw["employees"]),
            as_lookup(self.stg_projects, self.raw["projects"]),
        )

    @cached_property
    def dim_projects(self) -> DataFrame:
        return marts.dim_projects(self.stg_projects)

    @cached_property
    def dim_employees(self) -> DataFrame:
        return marts.dim_employees(self.stg_employees)

    @cached_property
    def fct_timesheets(self) -> DataFrame:
        return marts.resolve_and_enrich(
            self.stg_timesheets,
            as_lookup(self.dim_employees, self.raw["employees"]),
            as_lookup(self.dim_projects, self.raw["projects"]),
        )

    @cached_property
    def agg_hours_per_project(self) -> DataFrame:
        return marts.agg_hours_per_project(self.fct_timesheets)

    @cached_property
    def agg_hours_per_project_monthly(self) -> DataFrame:
        return marts.agg_hours_per_project_monthly(self.fct_timesheets)

    @cached_property
    def rpt_project_economics(self) -> DataFrame:
        return marts.rpt_project_economics(self.dim_projects, self.agg_hours_per_project)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)
