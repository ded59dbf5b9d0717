"""Find word sequences that stick together, with a weighted de Bruijn graph of the corpus.

Texts are cut into pieces at punctuation and line ends.  From every word of a piece, an edge holds that word
and those after it, up to ``LONGEST``; near a piece's end it is shorter.  Equal edges are counted together.
They join nodes that overlap in all but one word, so no other phrase has to be counted in the texts:
as many occurrences as flow out of a node over its edges, plus those cut short by a piece's end, is how
often the node's own phrase occurs.

Where a node has one way in or out that carries its whole flow, the two lie on one path without branches.
Such a path is compacted to its longest phrase, so a part that only ever occurs inside it is not reported.

Only frequent phrases matter.  A first pass counts neighbouring words in a table of fixed size, by hash.
An edge ends before a pair whose place in that table stays below the least count, as no frequent phrase
holds that pair.  If many pairs share a place, fewer edges are cut short and the result is the same.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cleanmart.llm.text import forgetting, mix, utf8, word_hashes
from cleanmart.session import checkpoint_root

LONGEST = 5
LEAST_COUNT = 100
KEPT = 2000
"""Phrases reported for each language."""

PLACES = 1 << 24
"""Counters for pairs of words; one bit of each goes to every task (2 MB)."""

UNKNOWN = "und"
SHARES = 64
"""Parts in which each language's phrases are ranked before the final ranking."""

_EDGES_HELD = 300_000
_CUT = b"."
_LETTERS = bytes(_CUT[0] if b in b".,;:!?\n\v\f\r" else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


def tokens(data: bytes) -> list[bytes]:
    """The text's words, A-Z lower-cased, with ``.`` between pieces."""
    return data.translate(_LETTERS).replace(_CUT, b" . ").split()


def _pairs(words: list[bytes], lang: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A place in the table of ``size`` for each two neighbours, and whether both are words of one piece."""
    hashes = word_hashes(words)
    inside = hashes != word_hashes([_CUT])[0]
    seed = np.uint64(xxhash.xxh3_64_intdigest(lang))
    places = mix((hashes[:-1] ^ seed) * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]) % np.uint64(size)
    return places.astype(np.int64), inside[:-1] & inside[1:]


def _count_pairs(least: int, size: int):
    @forgetting
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts of this task's pairs by place, none above ``least``."""
        counts = np.zeros(size, np.uint32)
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                places, inside = _pairs(tokens(text.as_py()), lang.as_py(), size)
                unique, n = np.unique(places[inside], return_counts=True)
                counts[unique] = np.minimum(counts[unique] + n, least)
        filled = np.flatnonzero(counts)
        for start in range(0, len(filled), 1 << 18):
            part = filled[start : start + (1 << 18)]
            yield pa.record_batch({"place": part.astype(np.int32), "n": counts[part].astype(np.int32)})

    return run


def frequent_places(texts: DataFrame, least: int, size: int = PLACES) -> np.ndarray:
    """One bit for each place of the table: whether its pairs occur ``least`` times or more together."""
    counts = texts.mapInArrow(_count_pairs(least, size), "place int, n int").groupBy("place").agg(F.sum("n").alias("n"))
    bit = F.expr("shiftleft(1L, place & 63)")
    words = counts.where(F.col("n") >= least).groupBy(F.shiftright("place", 6).alias("at")).agg(F.bit_or(bit).alias("bits"))
    found = words.toArrow()  # one row for 64 places at most
    table = np.zeros(size // 64, np.int64)
    table[found["at"].to_numpy()] = found["bits"].to_numpy()
    return table


def edges(words: list[bytes], goes_on: np.ndarray) -> Iterator[bytes]:
    """The edge from every word: the word and those after it, as far as each pair on the way goes on."""
    size, reach = np.ones(len(words), np.int64), np.ones(len(words), bool)
    goes_on = np.append(goes_on, np.zeros(LONGEST, bool))
    for k in range(LONGEST - 1):
        reach &= goes_on[k : k + len(words)]
        size += reach
    yield from compress(words, size == 1)
    for start in np.flatnonzero(size > 1).tolist():
        yield b" ".join(words[start : start + int(size[start])])


def _collect_edges(shared):
    @forgetting
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        counts: dict[str, Counter] = {}

        def full() -> Iterator[pa.RecordBatch]:
            for lang, own in counts.items():
                yield pa.record_batch(
                    {"lang": pa.array([lang] * len(own)), "phrase": pa.array(own.keys(), pa.binary()), "n": pa.array(own.values(), pa.int64())}
                )
            counts.clear()

        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"].to_pylist()):
                if words := tokens(text.as_py()):
                    places, inside = _pairs(words, lang, 64 * len(table))
                    goes_on = inside & (table[places >> 6] >> (places & 63) & 1).astype(bool)
                    counts.setdefault(lang, Counter()).update(edges(words, goes_on))
                    del counts[lang][_CUT]
                if sum(map(len, counts.values())) > _EDGES_HELD:
                    yield from full()
        yield from full()

    return run


def weigh_edges(docs: DataFrame, least: int = LEAST_COUNT, places: int = PLACES) -> DataFrame:
    """The graph's edges with their weights: ``lang``, ``phrase``, ``n``."""
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), utf8("text").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(frequent_places(texts, least, places))
    found = texts.mapInArrow(_collect_edges(shared), "lang string, phrase binary, n long")
    return found.groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("n"))


def _words(phrase: Column | str) -> Column:
    return F.split(phrase, " ", -1)


def _first_words(phrase: Column | str, count: Column) -> Column:
    return F.array_join(F.slice(_words(phrase), F.lit(1), count), " ")


def node_counts(weighed: DataFrame) -> DataFrame:
    """How often each node's phrase occurs: the weights of all edges that begin with it, or are it."""
    starts = F.transform(F.sequence(F.lit(1), F.size(_words("phrase"))), lambda k: _first_words("phrase", k))
    return weighed.select("lang", F.explode(starts).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.sum("n").alias("f"))


def _cuts(nodes: DataFrame) -> DataFrame:
    """Each phrase of two words or more, cut after each of its words, with the counts of both parts."""
    size = F.size(_words("phrase"))
    cut = nodes.where(size > 1).select("lang", "phrase", F.col("f").alias("a"), size.alias("size"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    rest = F.array_join(F.slice(_words("phrase"), F.col("k") + 1, F.col("size")), " ")
    cut = cut.withColumns({"first": _first_words("phrase", F.col("k")), "rest": rest})
    firsts = nodes.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    rests = nodes.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    return cut.join(firsts, ["lang", "first"]).join(rests, ["lang", "rest"])


def _inside_longer(cuts: DataFrame) -> DataFrame:
    """Phrases all of whose occurrences go on, or begin, with one and the same word."""
    head = F.when((F.col("k") == F.col("size") - 1) & (F.col("l") == F.col("a")), F.col("first"))
    tail = F.when((F.col("k") == 1) & (F.col("r") == F.col("a")), F.col("rest"))
    parts = cuts.where("size > 2").select("lang", F.explode(F.array(head, tail)).alias("phrase"))
    return parts.where("phrase IS NOT NULL").distinct()


def mine_collocations(
    docs: DataFrame, least: int = LEAST_COUNT, kept: int = KEPT, places: int = PLACES
) -> DataFrame:
    """The ``kept`` phrases of each language whose words occur together most beyond chance.

    Phrases have 2 to 5 words and occur ``least`` times or more (``a``).  ``score`` is 1000 times ``a`` over what
    chance would give two parts that occur ``l`` and ``r`` times among ``n`` words, for the cut where that is lowest,
    the first of equals.  Phrases that never occur outside one longer phrase are left out.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``, by falling score, then
    falling ``a``, then phrase.  ``places`` is the size of the table of pairs, a multiple of 64.  A null ``lang`` is ``und``; a null text has no words.  Repeated rows count each.
    """
    checkpoint_root(docs.sparkSession)
    weighed = weigh_edges(docs, least, places).checkpoint()
    totals = weighed.groupBy("lang").agg(F.sum("n").alias("n"))
    nodes = node_counts(weighed).where(F.col("f") >= least).checkpoint()
    cuts = _cuts(nodes).checkpoint()
    exact = {c: F.col(c).cast("decimal(19,0)") for c in "alrn"}
    together = (exact["a"] * exact["n"]).cast("decimal(35,0)") * F.lit(1000).cast("decimal(4,0)")
    scored = cuts.join(F.broadcast(totals), "lang")  # one row for each language
    scored = scored.withColumns({"together": together.cast("decimal(38,0)"), "apart": (exact["l"] * exact["r"]).cast("decimal(38,0)")})
    scored = scored.withColumn("score", F.expr("together div apart").cast("long"))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    left = lowest.join(_inside_longer(cuts), ["lang", "phrase"], "left_anti")
    left = left.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SHARES))).orderBy(*order)
    best = left.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= kept)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    ranked = best.withColumn("rank", rank).where(F.col("rank") <= kept)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
