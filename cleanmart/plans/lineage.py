"""What each table of the warehouse is built from, and how to tell that it is up to date.

A table's signature covers its definition and the signatures of its inputs, down to the raw tables.  It is the
same in every application as long as neither changes, and is stored with each version.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanmart.plans import marts, staging
from cleanmart.plans.build import CONTRACTS
from cleanmart.session import path_join, run_together
from cleanmart.sources.tables import RAW_TABLES, raw_schema


@dataclass(frozen=True)
class Model:
    """A table, the tables it reads, and the function that builds it from those."""

    name: str
    inputs: tuple[str, ...]
    build: Callable[..., DataFrame]

    @property
    def layer(self) -> str:
        return CONTRACTS[self.name].layer if self.name in CONTRACTS else "staging"


# In an order in which each table comes after those it reads.
MODELS: dict[str, Model] = {
    m.name: m
    for m in [
        Model("stg_projects", ("projects",), staging.stage_projects),
        Model("stg_employees", ("employees",), staging.stage_employees),
        Model("stg_timesheets", ("timesheets",), staging.stage_timesheets),
        Model(
            "int_timesheets_validated", ("stg_timesheets", "stg_employees", "stg_projects"), marts.accept_timesheets
        ),
        Model("dim_projects", ("stg_projects",), marts.dim_projects),
        Model("dim_employees", ("stg_employees",), marts.dim_employees),
        Model("fct_timesheets", ("int_timesheets_validated", "dim_employees", "dim_projects"), marts.fct_timesheets),
        Model("agg_hours_per_project", ("fct_timesheets",), marts.agg_hours_per_project),
        Model("agg_hours_per_project_monthly", ("fct_timesheets",), marts.agg_hours_per_project_monthly),
        Model("rpt_project_economics", ("dim_projects", "agg_hours_per_project"), marts.rpt_project_economics),
    ]
}


def with_inputs(names: set[str]) -> list[str]:
    """The given tables and all they are built from, in the order to build them."""
    wanted = set(names)
    for name in reversed(MODELS):
        if name in wanted:
            wanted.update(i for i in MODELS[name].inputs if i in MODELS)
    return [name for name in MODELS if name in wanted]


def passed_on(wanted: set[str]) -> set[str]:
    """Tables that need not be stored to build the ``wanted`` ones: one table reads them, and no rule is on their rows."""
    read = Counter(i for model in MODELS.values() for i in model.inputs)
    ruled = {name for name, c in CONTRACTS.items() if c.key or c.not_null}
    return {name for name in MODELS if read[name] == 1} - ruled - wanted


def _combined(*hashes: Column) -> Column:
    """One text for a set of rows, whatever their order; a repeated row changes it."""
    return F.concat_ws(":", F.count(F.lit(1)), *[F.sum(h.cast("decimal(20,0)")).cast("string") for h in hashes])


def content_fingerprint(df: DataFrame) -> str:
    """Stands for a table's rows: their order and the layout of files do not matter, one more copy of a row does."""
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in df.columns])
    return df.agg(_combined(*[F.xxhash64(F.lit(seed), nulls, *df.columns) for seed in (1, 2)])).first()[0]


def file_fingerprint(spark: SparkSession, path: str) -> str:
    """Stands for the files of a Parquet table, by their names, sizes and times; reads no rows."""
    facts = [f"_metadata.{f}" for f in ("file_path", "file_size", "file_modification_time")]
    files = spark.read.parquet(path).select(*facts).distinct()
    return "files:" + files.agg(_combined(F.xxhash64(*files.columns))).first()[0]


def raw_file_fingerprints(spark: SparkSession, data_dir: str) -> dict[str, str]:
    paths = [path_join(data_dir, f"{kind}.parquet") for kind in RAW_TABLES]
    return dict(zip(RAW_TABLES, run_together([lambda p=p: file_fingerprint(spark, p) for p in paths])))


def _plan_text(df: DataFrame) -> str:
    """The normalised plan behind ``df``, without the numbers that differ between applications.

    Normalised columns are called ``none`` and told apart by their places, which stay.
    """
    return re.sub(r"(?<!\bnone)#\d+L?|(?<=\b[a-z])_\d+\b", "", df._jdf.queryExecution().analyzed().canonicalized().toString())


@lru_cache
def _definitions(spark: SparkSession, stage_timesheets: Callable[..., DataFrame]) -> dict[str, str]:
    """The plan of every model over empty tables; it changes with any function that the model uses."""
    empty = {kind: spark.range(0, 0, 1, 1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in raw_schema(kind)]) for kind in RAW_TABLES}
    found = {}
    for name, model in MODELS.items():
        build = stage_timesheets if name == "stg_timesheets" else model.build
        df = build(*[empty[i] for i in model.inputs])
        found[name] = _plan_text(df)
        empty[name] = spark.range(0, 0, 1, 1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema])
    return found


def signatures(
    spark: SparkSession,
    raw_fingerprints: dict[str, str],
    stage_timesheets: Callable[..., DataFrame] = staging.stage_timesheets,
) -> dict[str, str]:
    """The signature that each table has when built from raw tables of these fingerprints."""
    known = dict(raw_fingerprints)
    definitions = _definitions(spark, stage_timesheets)
    for name, model in MODELS.items():
        parts = [definitions[name], *[known[i] for i in model.inputs]]
        known[name] = hashlib.sha256("\n".join(parts).encode()).hexdigest()
    return {name: known[name] for name in MODELS}
