"""Remove passages that earlier documents already hold, line by line.

From every line on, the fewest lines that hold 50 words form a window; so do the fewest that end with
it.  The least line hash of a window is its fingerprint.  Equal passages hold equal windows, and thus
equal fingerprints, wherever they stand.  Windows whose fingerprint occurs once are set aside; the
others are compared as a whole.  As windows reach from every line in both directions, those that
repeat cover a repeated run from its first line to its last.  The earliest occurrence stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

RUN_WORDS = 50
"""A run of lines must hold so many words to be removed."""

DOC = ("__key", "__hash")
"""A document's place in the order of all: its id, then a hash of its text."""


def _windows(docs: DataFrame, run_words: int) -> DataFrame:
    """Two windows for each line that has words: the least run from it on, and the least up to it."""
    lines = docs.select(*DOC, F.posexplode(F.split("text", "\n", -1)).alias("pos", "line"))
    lines = lines.select(
        *DOC, "pos", F.xxhash64("line").alias("h"), F.regexp_count("line", F.lit(r"\S+")).cast("long").alias("words")
    ).where("words > 0")
    lines = lines.repartition(*DOC).dropDuplicates([*DOC, "pos"])
    whole = Window.partitionBy(*DOC)
    lines = lines.withColumn("end", F.sum("words").over(whole.orderBy("pos")))
    lines = lines.withColumn("start", F.col("end") - F.col("words"))
    onward = whole.orderBy("start").rangeBetween(0, run_words - 1)
    back = whole.orderBy("end").rangeBetween(1 - run_words, 0)

    def over(frame) -> Column:
        return F.struct(
            F.min("pos").over(frame).alias("first"),
            F.max("pos").over(frame).alias("last"),
            F.sum("words").over(frame).alias("n"),
            F.min(F.struct("h", "pos")).over(frame).alias("least"),
            # Two hashes: among very many windows, one of 64 bits would match by chance.
            F.transform(
                F.array(F.collect_list("h").over(frame)),
                lambda hashes: F.struct(F.xxhash64(hashes).alias("a"), F.xxhash64(F.lit(1), hashes).alias("b")),
            )[0].alias("content"),
        )

    both = lines.select(*DOC, F.array(over(onward), over(back)).alias("windows"))
    windows = both.select(*DOC, F.explode("windows").alias("w")).select(*DOC, "w.*")
    return windows.where(F.col("n") >= run_words).distinct()


def _repeated(windows: DataFrame) -> DataFrame:
    """Runs of lines, ``first`` to ``last``, that occur earlier."""
    place = F.struct(*DOC, "least.pos")
    marks = windows.groupBy(F.col("least.h").alias("mark")).agg(F.min(place).alias("a"), F.max(place).alias("b"))
    shared = windows.withColumn("mark", F.col("least.h")).join(marks.where("a != b").select("mark"), "mark", "left_semi")
    place = F.struct(*DOC, "first", "last")
    origins = shared.groupBy("content", "n").agg(F.min(place).alias("origin"), F.max(place).alias("final"))
    later = shared.join(origins.where("origin != final"), ["content", "n"]).where(place > F.col("origin"))
    same = (F.col("origin.__key") == F.col("__key")) & (F.col("origin.__hash") == F.col("__hash"))
    # A passage that runs into its own repetition keeps its first occurrence whole.
    begin = F.when(same, F.greatest("first", F.col("origin.last") + 1)).otherwise(F.col("first"))
    return later.select(*DOC, begin.alias("first"), "last").where("first <= last").distinct()


def _kept_runs(removed: DataFrame) -> DataFrame:
    """For each document that loses lines: the runs between those, and the last line lost."""
    before = Window.partitionBy(*DOC).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.max("last").over(before), F.lit(-1)) + 1
    runs = removed.select(*DOC, "last", start.alias("start"), (F.col("first") - start).alias("n"))
    run = F.when(F.col("n") > 0, F.struct("start", "n"))
    return runs.groupBy(*DOC).agg(F.array_sort(F.collect_list(run)).alias("__runs"), F.max("last").alias("__last"))


def remove_repeated_lines(docs: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """Delete runs of whole lines, of ``run_words`` words or more, that occur earlier.

    Earlier means in a document of lower ``doc_id``, or higher up in the same one.  Returns all rows
    and columns with ``text`` shortened, and ``lines_removed``.  Lines without words go only inside a
    run.  A null text stays null.  Rows without a ``doc_id`` come first; rows that share one follow a
    hash of their texts, and rows that are equal in both count as one document.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    keyed = docs.withColumns({"__key": key, "__hash": F.xxhash64("text")})
    runs = _kept_runs(_repeated(_windows(keyed.select(*DOC, "text").where("text IS NOT NULL"), run_words)))
    joined = keyed.join(runs, list(DOC), "left")
    lines = F.split("text", "\n", -1)
    tail = F.slice(lines, F.col("__last") + 2, F.size(lines))
    kept = F.concat(F.flatten(F.transform("__runs", lambda r: F.slice(lines, r["start"] + 1, r["n"]))), tail)
    joined = joined.withColumn("__kept", F.when(F.col("__last").isNotNull(), kept))
    text = F.when(F.col("__last").isNull(), F.col("text")).otherwise(F.array_join("__kept", "\n"))
    removed = F.when(F.col("__last").isNull(), 0).otherwise(F.size(lines) - F.size("__kept"))
    others = [text.alias(c) if c == "text" else F.col(c) for c in docs.columns if c != "lines_removed"]
    return joined.select(*others, removed.cast("long").alias("lines_removed"))
