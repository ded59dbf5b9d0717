"""Contracts on published tables: a violated contract blocks the write of that table.

Parquet tables enforce no schema, key or check constraints, and ``DataFrame.to(schema)`` casts
silently, so every rule is a Spark query run before a version is put in force.  Column names, order and types are
compared directly (nullability ignored).  A table that fails keeps its earlier stored version.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cleanmart.operators.checks import find_orphans
from cleanmart.sources.store import commit_version, reject_version, write_version


@dataclass(frozen=True)
class Contract:
    """Declared shape of a published table."""

    table: str
    layer: str
    schema: StructType
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


def schema_matches(df: DataFrame, contract: Contract) -> bool:
    """Names, order and types equal the contract's; nullability is ignored."""
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in contract.schema.fields]
    return got == want


def key_text(parts: Sequence[str | Column]) -> Column:
    """Key parts as text joined by '|', a NULL part empty (dates render as yyyy-MM-dd)."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.concat_ws("|", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])


def enforce_primary_key(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Key values with a NULL part or occurring more than once: ``(key columns..., rows)``."""
    any_null = F.lit(False)
    for c in columns:
        any_null = any_null | F.col(c).isNull()
    counted = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows"))
    return counted.where((F.col("rows") > 1) | any_null)


def enforce_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: the number of NULLs per column (``<column>`` holds the count)."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])


def enforce_check(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows breaking a declared value rule; a NULL outcome passes, as in SQL CHECK constraints."""
    return df.where(~F.coalesce(predicate, F.lit(True)))


def enforce_foreign_key(df: DataFrame, column: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row; empty when the key holds."""
    return find_orphans(df, column, parent, field_name)


@dataclass(frozen=True)
class ContractStatus:
    table: str
    schema_ok: bool
    key_ok: bool
    not_null_ok: bool
    path: str | None = None

    @property
    def published(self) -> bool:
        return self.schema_ok and self.key_ok and self.not_null_ok


def placed_by_hash(df: DataFrame, key: Sequence[str], others: Sequence[str] = ()) -> DataFrame:
    """``_hash`` of each row's key, NULL if a part is, and the row's ``_place`` among those of that hash.

    Hardly any hash repeats, so they are sorted where they meet and not grouped, which takes less memory.
    """
    whole = F.lit(True)
    for c in key:
        whole = whole & F.col(c).isNotNull()
    place = F.row_number().over(Window.partitionBy("_hash").orderBy("_hash"))
    return df.select(F.when(whole, F.xxhash64(*key)).alias("_hash"), *others).withColumn("_place", place)


def contract_status(df: DataFrame, contract: Contract) -> ContractStatus:
    """Evaluate schema, key and not-null rules; key and not-null rules share one aggregate job.

    Keys are counted by a hash of 8 bytes, which moves far less than the keys.  Only those whose hash repeats are
    compared themselves.
    """
    schema_ok = schema_matches(df, contract)
    if not contract.key and not contract.not_null:
        return ContractStatus(contract.table, schema_ok, True, True)
    nulls = [F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(contract.not_null)]
    if contract.key:
        placed = placed_by_hash(df, contract.key, contract.not_null)
        is_second = (F.col("_place") == 2) & F.col("_hash").isNotNull()
        row = placed.agg(
            F.count_if(is_second).alias("_repeated"), F.count_if(F.col("_hash").isNull()).alias("_no_key"), *nulls
        ).first()
        key_ok = not row["_no_key"]
        if key_ok and row["_repeated"]:
            repeated = placed.where(is_second).select("_hash")
            suspects = df.withColumn("_hash", F.xxhash64(*contract.key)).join(repeated, "_hash", "left_semi")
            key_ok = enforce_primary_key(suspects, contract.key).isEmpty()
    else:
        row = df.agg(*nulls).first()
        key_ok = True
    not_null_ok = all((row[f"_null_{i}"] or 0) == 0 for i in range(len(contract.not_null)))
    return ContractStatus(contract.table, schema_ok, key_ok, not_null_ok)


def publish_contracted(
    df: DataFrame, target: str, contract: Contract, order_by: list | None = None, signature: str = ""
) -> ContractStatus:
    """Write ``df`` as a version of ``contract.table``, in force only if its contract holds.

    The rules run over the written files, so the rows are computed once.  A version that breaks a rule
    stays in its folder for inspection (``path`` of the status) while readers get the earlier one.
    Rows of a wrong schema are not written at all.
    """
    if not schema_matches(df, contract):
        return contract_status(df, contract)
    spark = df.sparkSession
    path = write_version(df, target, contract.layer, contract.table, order_by)
    status = replace(contract_status(spark.read.parquet(path), contract), path=path)
    if status.published:
        commit_version(spark, path, signature)
    else:
        reject_version(spark, path, signature)
    return status
