"""Star-schema operators: resolving and enriching facts, rollups and their ordering.

Joins are single-column equi-joins on string keys in which NULL never matches.  The dimensions grow with the
data, so no join strategy is fixed: ``as_lookup`` counts a dimension and has it broadcast while it is small beside
the memory of a task, so that the fact stays where it is.  Beyond that, adaptive execution decides, and splits a
skewed key on the fact side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanmart.functions import month_start, zero_fill


LOOKUP_ROWS = 2_000_000
"""Rows of the largest dimension that is sent to every executor, some hundred bytes each."""


def as_lookup(dim: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """``dim`` for joins to a much larger table: broadcast if it, or the ``source`` it is made from, has few rows."""
    return F.broadcast(dim) if (source or dim).count() <= LOOKUP_ROWS else dim


def keep_resolved(fact: DataFrame, parents: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Keep fact rows whose key exists in every parent (``(parent, key)`` pairs): semi-joins.

    Adds no columns and never multiplies rows, even if a parent repeated a key.
    """
    out = fact
    for parent, key in parents:
        out = out.join(parent.select(key), on=key, how="left_semi")
    return out


def enrich_fact(
    fact: DataFrame,
    dimensions: Sequence[tuple[DataFrame, str, dict[str, str]]],
    how: str = "left",
) -> DataFrame:
    """Copy renamed dimension attributes onto the fact: ``(dim, key, {new_name: dim_column})``.

    Dimensions must be unique on their key so the fact keeps its row count.  With ``how='inner'``
    the join also drops facts whose key is missing, resolving and enriching in one join.
    """
    out = fact
    for dim, key, attrs in dimensions:
        d = dim.select(F.col(key), *[F.col(src).alias(dst) for dst, src in attrs.items()])
        out = out.join(d, on=key, how=how)
    return out


def attach_rollup(dim: DataFrame, rollup: DataFrame, key: str) -> DataFrame:
    """Left join from the dimension, so members without rollup rows remain (measures NULL)."""
    return dim.join(rollup, on=key, how="left")


def rollup(
    df: DataFrame,
    keys: Sequence[str | Column],
    count_as: str | None = None,
    sums: dict[str, str] | None = None,
    distinct_counts: dict[str, str] | None = None,
    extra: Sequence[Column] = (),
    sum_type: str = "decimal(12,2)",
) -> DataFrame:
    """Group and measure: row count (int), exact decimal sums and exact distinct counts (int).

    ``sums`` and ``distinct_counts`` map an output name to the measured column.  A NULL key value
    is a group of its own.  Partial aggregation runs before the shuffle; the distinct counts are
    planned by Spark as a two-level aggregate on (keys, value), which spreads a hot key over many
    tasks.
    """
    aggs: list[Column] = []
    if count_as:
        aggs.append(F.count(F.lit(1)).cast("int").alias(count_as))
    for out, c in (sums or {}).items():
        aggs.append(F.sum(c).cast(sum_type).alias(out))
    for out, c in (distinct_counts or {}).items():
        aggs.append(F.count_distinct(c).cast("int").alias(out))
    aggs += list(extra)
    return df.groupBy(*keys).agg(*aggs)


def group_count(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    return rollup(df, keys, count_as=name)


def group_sum(df: DataFrame, keys: Sequence[str], measure: str, name: str | None = None) -> DataFrame:
    return rollup(df, keys, sums={name or f"sum_{measure}": measure})


def group_count_distinct(df: DataFrame, keys: Sequence[str], column: str, name: str | None = None) -> DataFrame:
    return rollup(df, keys, distinct_counts={name or f"distinct_{column}": column})


def rollup_by_month(
    df: DataFrame,
    keys: Sequence[str],
    date: str,
    month_col: str = "month",
    **measures,
) -> DataFrame:
    """``rollup`` per key and calendar month (first day); empty months are absent, not cumulative."""
    return rollup(df, [*[F.col(k) for k in keys], month_start(date).alias(month_col)], **measures)


def fill_measures(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Missing rollup measures (after ``attach_rollup``) become zero of their type."""
    return df.select(*[zero_fill(c, types[c]).alias(c) if c in types else F.col(c) for c in df.columns])


def sort_by_measure(df: DataFrame, measure: str, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Measure descending, then the tie-break columns ascending."""
    return df.orderBy(F.col(measure).desc(), *tiebreak)


def sort_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.orderBy(*keys)
