"""Find benchmark passages in training documents.

Every run of ten words of a benchmark item is hashed.  The hashes go to all tasks, which scan each
document's own runs, hold hits against the words themselves, and mark the words they cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cleanmart.llm.text import alphanumeric_words, forgetting, utf8, window_hashes, word_hashes

WINDOW = 10
"""Consecutive words that make a hit.  A shorter item counts as one window of its own length."""

BROADCAST_BYTES = 64_000_000
"""Benchmark text up to this size is sent to every task; a larger one is joined."""

FOUND = "n_words long, n_hit long, item_ids array<string>"


class Passages:
    """The windows of some benchmark items, by their length."""

    def __init__(self, items: list[tuple[str, bytes]]):
        self.by_length: dict[int, dict[tuple[bytes, ...], list[str]]] = {}
        for item, text in items:
            words = alphanumeric_words(text)
            length = min(WINDOW, len(words))
            windows = self.by_length.setdefault(length, {}) if length else {}
            for i in range(len(words) - length + 1 if length else 0):
                windows.setdefault(tuple(words[i : i + length]), []).append(item)
        self.hashes = {
            length: np.unique(np.concatenate([window_hashes(word_hashes(list(w)), length) for w in windows]))
            for length, windows in self.by_length.items()
        }

    def find(self, data: bytes) -> tuple[int, int, list[str]]:
        """Words of the text, words inside any window found there, and the items those come from."""
        words = alphanumeric_words(data)
        hashes = word_hashes(words)
        hit = np.zeros(len(words), bool)
        items: set[str] = set()
        for length, known in self.hashes.items():
            own = window_hashes(hashes, length)
            place = np.minimum(np.searchsorted(known, own), len(known) - 1)
            for i in np.flatnonzero(known[place] == own):
                if found := self.by_length[length].get(tuple(words[i : i + length])):
                    hit[i : i + length] = True
                    items.update(found)
        return len(words), int(hit.sum()), sorted(items)


def _scan(docs: DataFrame, passages: Passages) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(passages)

    @F.pandas_udf(FOUND)
    @forgetting
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [shared.value.find(data) for data in texts]
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "item_ids"])

    return docs.withColumn("__found", find(utf8("text")))


def _words(text: Column) -> Column:
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"))


def _windows(rows: DataFrame, length: Column) -> DataFrame:
    """Rows for all windows of ``length`` words: ``__at``, ``__window``."""
    places = F.size("__words") - length
    starts = F.when((length > 0) & (places >= 0), F.sequence(F.lit(0), places)).otherwise(F.array().cast("array<int>"))
    rows = rows.withColumn("__at", F.explode(starts))
    return rows.withColumn("__window", F.concat_ws(" ", F.slice("__words", F.col("__at") + 1, length)))


def _join(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The same result as a scan, by joining the windows of both sides; for very large benchmarks."""
    items = items.withColumn("__words", _words(F.col("text")))
    items = items.withColumn("__length", F.least(F.size("__words"), F.lit(WINDOW)))
    known = _windows(items, F.col("__length")).select("__window", "__length", "item").distinct()
    key = F.struct("doc_id", "text")
    rows = docs.select(key.alias("__doc")).distinct().withColumn("__words", _words(F.coalesce("__doc.text", F.lit(""))))
    rows = rows.withColumn("__length", F.explode(F.sequence(F.lit(1), F.lit(WINDOW))))
    hits = _windows(rows, F.col("__length")).join(known, ["__window", "__length"])
    # Overlapping windows cover a word once: each adds what lies beyond the ends before it.
    spans = hits.groupBy("__doc", "__at").agg(F.max("__length").alias("__length"), F.collect_set("item").alias("i"))
    earlier = Window.partitionBy("__doc").orderBy("__at").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("__at") + F.col("__length")
    reached = F.greatest(F.coalesce(F.max(end).over(earlier), F.lit(0)), F.col("__at"))
    spans = spans.withColumn("__new", F.greatest(end - reached, F.lit(0)))
    found = spans.groupBy("__doc").agg(
        F.sum("__new").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("i")))).alias("item_ids")
    )
    same = docs["doc_id"].eqNullSafe(F.col("__doc.doc_id")) & docs["text"].eqNullSafe(F.col("__doc.text"))
    n_words = F.size(_words(F.coalesce(docs["text"], F.lit("")))).cast("long")
    item_ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    result = F.struct(n_words.alias("n_words"), F.coalesce("n_hit", F.lit(0)).alias("n_hit"), item_ids.alias("item_ids"))
    return docs.join(found, same, "left").select(*[docs[c] for c in docs.columns], result.alias("__found"))


def find_passages(docs: DataFrame, benchmark: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Add ``__found``: each document's ``n_words``, ``n_hit`` and the ``item_ids`` found in it.

    A null text, in either table, has no words; an item without an id is reported as an empty string.
    All columns and rows of ``docs`` stay as they are.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text").na.drop()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > broadcast_bytes:
        return _join(docs, items)
    return _scan(docs, Passages([(r["item"], r["text"].encode()) for r in items.collect()]))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Report for each document how much of it comes from the benchmark, and from which items."""
    found = find_passages(docs.select("doc_id", "text"), benchmark).select("doc_id", "__found.*")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, unchanged."""
    return find_passages(docs, benchmark).where("__found.n_hit = 0").select(*docs.columns)
