"""Deal rows out so that partitions hold consecutive ranges of an id, each sorted.

Operators that need a row's successor, or a running position over all rows, work through such
partitions one after the other instead of sorting everything in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = "__key"
PART = "__part"
NEXT = "__next"
_FIRST = -(2**63)


def _part_of(key: Column, bounds: list[int]) -> Column:
    if not bounds:
        return F.lit(0)
    return F.size(F.filter(F.array(*[F.lit(b).cast("long") for b in bounds]), lambda b: b <= key))


def in_order(rows: DataFrame, id_column: str, text_column: str, with_successor: bool = False) -> DataFrame:
    """Rows by ascending id (null first, then by text) over ``spark.sql.shuffle.partitions`` partitions.

    The id must be whole numbers.  Only the id column is read to choose the ranges, and only one bound
    for each partition reaches the driver.  ``with_successor`` ends each partition with a copy of the
    row that follows its last one (``__next`` is true there); after the last row comes the first.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn(KEY, F.coalesce(F.col(id_column).cast("long"), F.lit(_FIRST)))
    cuts = rows.agg(F.percentile_approx(KEY, [i / parts for i in range(1, parts)] or [0.5], 20 * parts)).first()[0]
    bounds = sorted(set(cuts or []))[: parts - 1]
    rows = rows.withColumn(PART, _part_of(F.col(KEY), bounds)).withColumn(NEXT, F.lit(False))
    if with_successor:
        heads = [tuple(r) for r in rows.groupBy(PART).agg(F.min(KEY)).orderBy(PART).collect()]
        before = {key: heads[i - 1][0] for i, (_, key) in enumerate(heads)}
        if before:
            own = F.struct(F.col(PART), F.col(NEXT))
            target = F.element_at(F.create_map(*[F.lit(x) for pair in before.items() for x in pair]), F.col(KEY))
            copy = F.struct(target.alias(PART), F.lit(True).alias(NEXT))
            places = F.when(F.col(KEY).isin(list(before)), F.array(own, copy)).otherwise(F.array(own))
            rows = rows.withColumn("__place", F.explode(places)).withColumns(
                {PART: F.col("__place")[PART], NEXT: F.col("__place")[NEXT]}
            )
            rows = rows.drop("__place")
    return rows.repartitionById(parts, F.col(PART).cast("int")).sortWithinPartitions(NEXT, KEY, text_column)
