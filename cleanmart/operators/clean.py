"""Row-level cleaning operators: projection, key and range filters, deterministic dedup.

Deduplication keeps one survivor per key chosen by an explicit ordering.  It is an aggregation
(``min`` over a struct whose leading fields are the ordering), not a ``row_number`` window, so a key
holding a large share of the rows is collapsed on the map side before any shuffle instead of
landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_rename(df: DataFrame, mapping: dict[str, str] | Sequence[str]) -> DataFrame:
    """Select, order and alias columns (``{output: input}``); anything not named is dropped."""
    if isinstance(mapping, dict):
        return df.select(*[F.col(src).alias(out) for out, src in mapping.items()])
    return df.select(*mapping)


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Reject rows with a NULL identifier; NULLs in other columns stay."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def drop_unparsed(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Reject rows whose typed columns did not convert (are NULL)."""
    return drop_null_keys(df, columns)


def filter_range(df: DataFrame, column: str, low, high) -> DataFrame:
    """Keep ``low < x <= high`` (``between`` would wrongly admit ``low``)."""
    c = F.col(column)
    return df.where((c > F.lit(low)) & (c <= F.lit(high)))


def nullify_negative(df: DataFrame, column: str) -> DataFrame:
    """Keep the row but turn a negative value into NULL; zero is valid."""
    c = F.col(column)
    return df.withColumn(column, F.when(c >= 0, c))


def text_order(*columns: str) -> list[Column | str]:
    """Ordering 'compared as text by code point, NULL last' over the given columns.

    Spark compares strings by their UTF-8 bytes, which orders them by code point.  Each column is
    preceded by its NULL flag so that NULLs sort after every value.  Plain column names are kept as
    names so that ``dedup_by_key`` carries each column only once.
    """
    out: list[Column | str] = []
    for c in columns:
        out += [F.col(c).isNull(), c]
    return out


def dedup_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    copies_col: str | None = None,
) -> DataFrame:
    """Keep one row per key: the first by ``order_by`` (ascending; build it with ``text_order``).

    ``order_by`` holds column names or expressions; a named column is both a sort field and part of
    the kept row.  NULL keys form one group, as in SQL ``GROUP BY``.  With ``copies_col`` the number
    of rows that shared the key is kept too.  Output columns are the input's, in order.
    """
    fields: list[Column] = []
    named: list[str] = []
    for i, o in enumerate(order_by):
        if isinstance(o, str):
            fields.append(F.col(o).alias(o))
            named.append(o)
        else:
            fields.append(o.alias(f"_o{i}"))
    payload = [c for c in df.columns if c not in keys and c not in named]
    best = F.min(F.struct(*fields, *[F.col(c) for c in payload])).alias("_best")
    aggs = [best] + ([F.count(F.lit(1)).alias(copies_col)] if copies_col else [])
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in df.columns]
    return out.select(*cols, *([F.col(copies_col)] if copies_col else []))
