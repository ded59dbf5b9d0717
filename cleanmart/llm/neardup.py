"""Near-duplicate documents by b-bit MinHash over word shingles.

Every distinct set of shingles gets 190 minimum hashes.  Bands of five of them bring similar sets
together: two sets of similarity 0.8 share a band but for one pair in three million.  Among the sets
that share a band, kept low bits of the minima estimate similarities, corrected for chance matches.
Likely pairs gather families, so pages that only share a template stay apart.  Inside a family, likely
pairs that are not connected yet are compared on their full sets.

A band's sets and a family can be many, so both are cut into blocks, and each task gets two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanmart.llm.graph import components
from cleanmart.llm.text import forgetting, mix, plain_words, utf8, window_hashes, word_hashes
from cleanmart.session import checkpoint_root

SHINGLE = 5
SIMILARITY = 85
"""Least similarity of a link, in hundredths, unless another is given.  The bands are made for 80 and more."""

BANDS, ROWS = 38, 5
KEPT_BITS = 4
BAND_BLOCK = 10_000
BLOCK_DOCS = 500
BLOCK_SHINGLES = 1_000_000

_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 2**31, BANDS * ROWS, np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _random.integers(0, 2**32, BANDS * ROWS, np.uint32)

SIGNATURES = "n_shingles long, set_hash binary, bands array<long>, bits binary"


def shingles(data: bytes) -> np.ndarray:
    """The text's distinct shingles, as sorted 64-bit hashes; with fewer words, the whole sequence."""
    words = plain_words(data)
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(window_hashes(word_hashes(words), min(SHINGLE, len(words))))


def minima(hashes: np.ndarray) -> np.ndarray:
    """The least value of a set under each of ``BANDS * ROWS`` orders."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    for start in range(0, len(short), 2048):
        part = short[start : start + 2048]
        np.minimum(least, (_FACTORS[:, None] * part + _OFFSETS[:, None]).min(axis=1), out=least)
    return least


def kept_bits(least: np.ndarray) -> np.ndarray:
    """The minima's low bits: one row of packed bits for each bit kept."""
    bits = (mix(least.astype(np.uint64))[None, :] >> np.arange(KEPT_BITS, dtype=np.uint64)[:, None]) & np.uint64(1)
    return np.packbits(bits.astype(np.uint8), axis=1)


def estimate(bits: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of one set to others, from their kept bits as 64-bit words."""
    differing = np.bitwise_count(np.bitwise_or.reduce(bits ^ others, axis=-2)).sum(axis=-1)
    by_chance = 2.0**-KEPT_BITS
    return (1 - differing / (BANDS * ROWS) - by_chance) / (1 - by_chance)


def _likely(bits: np.ndarray, sizes: np.ndarray, others: np.ndarray, other_sizes: np.ndarray, similarity: int) -> np.ndarray:
    """Whether sets may be similar, going by their kept bits and sizes; a similar pair in a few million is missed."""
    share = similarity / 100
    margin = 5 * (share * (1 - share) / (BANDS * ROWS)) ** 0.5 * 1.1
    near = estimate(bits, others) >= share - margin
    return near & (100 * np.minimum(sizes, other_sizes) >= similarity * np.maximum(sizes, other_sizes))


def _unpacked(bits: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(bits), np.uint64).reshape(len(bits), KEPT_BITS, -1)


def _reach(bits: np.ndarray, sizes: np.ndarray, similarity: int) -> np.ndarray:
    """For each set, the first one it is connected with over likely pairs.

    Sets are compared only with those not reached yet, so a family of copies takes one pass.
    """
    first = np.arange(len(bits))
    left = first.copy()
    while len(left):
        start, left = left[0], left[1:]
        waiting = [start]
        while waiting and len(left):
            i = waiting.pop()
            near = _likely(bits[i], sizes[i], bits[left], sizes[left], similarity)
            first[left[near]] = start
            waiting.extend(left[near])
            left = left[~near]
    return first


def _tie(rows: pd.DataFrame, similarity: int) -> pd.DataFrame:
    """Ties that connect the likely pairs within each ``part``; its rows follow one another."""
    part, nodes, sizes = (rows[c].to_numpy() for c in ("part", "node", "n_shingles"))
    bits = _unpacked(rows["bits"])
    starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
    ends = np.append(starts[1:], len(part))
    first = np.repeat(starts, ends - starts)
    near = _likely(bits, sizes, bits[first], sizes[first], similarity)
    for g in np.flatnonzero(np.logical_or.reduceat(~near, starts)):
        own = slice(starts[g], ends[g])
        first[own] = starts[g] + _reach(bits[own], sizes[own], similarity)
    tied = first != np.arange(len(first))
    return pd.DataFrame({"a": nodes[tied], "b": nodes[first[tied]]})


def _tie_batches(batches: Iterator[pd.DataFrame], similarity: int) -> Iterator[pd.DataFrame]:
    held = None
    for rows in batches:
        rows = rows if held is None else pd.concat([held, rows])
        unfinished = (rows["part"] == rows["part"].iloc[-1]).to_numpy() if len(rows) else np.empty(0, bool)
        held = rows[unfinished]
        if not unfinished.all():
            yield _tie(rows[~unfinished], similarity)
    if held is not None and len(held):
        yield _tie(held, similarity)


def _sign(data: bytes) -> tuple[int, bytes, list[int], bytes]:
    hashes = shingles(data)
    if not len(hashes):
        return 0, b"", [], b""
    least = minima(hashes)
    bands = least.reshape(BANDS, ROWS).astype(np.uint64)
    keys = np.full(BANDS, 1, np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for row in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, row])
    return len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()), keys.view(np.int64), kept_bits(least).tobytes()


@forgetting
def _sign_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        rows = [_sign(data) for data in texts]
        yield pd.DataFrame(rows, columns=["n_shingles", "set_hash", "bands", "bits"])


def _link_blocks(rows: pd.DataFrame, similarity: int) -> pd.DataFrame:
    """Links that connect all similar sets of two blocks of a family: no more than there are sets."""
    rows = rows.sort_values(["block", "node"])
    nodes = rows["node"].to_numpy()
    sets = [set(shingles(data).tolist()) for data in rows["text"]]
    sizes = np.array([len(s) for s in sets])
    bits = _unpacked(rows["bits"])
    blocks = rows["block"].to_numpy()
    second = int(np.searchsorted(blocks, blocks[-1])) if blocks[0] != blocks[-1] else 0
    alone = rows["first_block"].iloc[0] == rows["second_block"].iloc[0]
    root = list(range(len(nodes)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = []
    for i in range(len(nodes) if alone else second):
        start = i + 1 if alone else second
        near = _likely(bits[i], sizes[i], bits[start:], sizes[start:], similarity)
        for j in (np.flatnonzero(near) + start).tolist():
            if find(i) != find(j):
                common = len(sets[i] & sets[j])
                if 100 * common >= similarity * (len(sets[i]) + len(sets[j]) - common):
                    root[find(j)] = find(i)
                    links.append((nodes[i], nodes[j]))
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _two_blocks(rows: DataFrame, blocks: Column) -> DataFrame:
    """Each row once for every pair of blocks (``first_block``, ``second_block``) that its own ``block`` is in."""
    rows = rows.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return rows.withColumns({"first_block": F.least("block", "other"), "second_block": F.greatest("block", "other")})


def families(nodes: DataFrame, similarity: int) -> DataFrame:
    """``node`` and ``component`` of sets connected over likely pairs, given ``node, n_shingles, bands, bits``."""
    banded = nodes.select("node", F.explode("bands").alias("band"))
    members = (F.count("*").alias("n"), F.min("node").alias("least"), F.max("node").alias("greatest"))
    shared = banded.groupBy("band").agg(*members, F.bit_xor(F.xxhash64("node")).alias("mark")).where("n > 1")
    # Similar sets share many bands.  Of bands that hold the same sets, one is enough.
    shared = shared.groupBy("n", "least", "greatest", "mark").agg(F.min("band").alias("band")).select("band", "n")
    placed = _two_blocks(banded.join(shared, "band"), F.ceil(F.col("n") / BAND_BLOCK))
    placed = placed.select("node", F.xxhash64("band", "first_block", "second_block").alias("part"))
    placed = placed.join(nodes.select("node", "n_shingles", "bits"), "node")
    placed = placed.repartition("part").sortWithinPartitions("part")
    return components(placed.mapInPandas(lambda batches: _tie_batches(batches, similarity), "a long, b long"))


def _family_links(families: DataFrame, texts: DataFrame, similarity: int) -> DataFrame:
    """Links between the sets of each family, given their nodes and all texts."""
    sized = families.groupBy("family").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("s"))
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK_DOCS), F.ceil(F.col("s") / BLOCK_SHINGLES))
    placed = families.join(sized.select("family", blocks.alias("__blocks")), "family").join(texts, ["node", "text_hash"])
    members = _two_blocks(placed, F.col("__blocks"))
    link = lambda rows: _link_blocks(rows, similarity)
    return members.groupBy("family", "first_block", "second_block").applyInPandas(link, "a long, b long")


def near_duplicates(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Group documents that are linked, directly or over others, by similar sets of 5-word shingles.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the least ``doc_id`` of the group) and
    ``kept`` (whether the document is that one).  Two documents are linked if their sets' common part
    is at least ``similarity`` hundredths of their union.

    A null text, or one without words, has no shingles and is linked with nothing.  Rows that share a
    ``doc_id`` count as one document, but return a row each.  Rows without a ``doc_id`` are kept and
    have no component.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select("doc_id", utf8("text").alias("text")).withColumn("text_hash", F.xxhash64("text"))
    signature = F.pandas_udf(_sign_batches, SIGNATURES)
    signed = texts.select("doc_id", "text_hash", signature("text").alias("s"))
    signed = signed.select("doc_id", "text_hash", "s.*").checkpoint()
    known = signed.where("doc_id IS NOT NULL AND n_shingles > 0")
    # Equal sets need no comparison: the least document of each stands for all.
    alike = known.groupBy("set_hash").agg(F.min("doc_id").alias("node"))
    copies = known.join(alike, "set_hash").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    nodes = known.join(alike.withColumnRenamed("node", "doc_id"), ["set_hash", "doc_id"])
    nodes = nodes.dropDuplicates(["doc_id", "set_hash"]).withColumnRenamed("doc_id", "node")
    related = families(nodes, similarity).withColumnRenamed("component", "family")
    related = related.join(nodes.select("node", "text_hash", "n_shingles", "bits"), "node").checkpoint()
    links = _family_links(related, texts.withColumnRenamed("doc_id", "node"), similarity)
    groups = components(links.union(copies)).withColumnRenamed("node", "doc_id")
    found = signed.select("doc_id", "n_shingles").join(groups, "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    kept = F.coalesce(component == F.col("doc_id"), F.lit(True))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), kept.alias("kept"))


def drop_near_duplicates(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """One document of each group of near duplicates, and all that have none, unchanged."""
    dropped = near_duplicates(docs.select("doc_id", "text"), similarity).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
