"""Judge URLs by rules, and by a list of hosts held in a cascade of Bloom filters.

The first filter of a cascade encodes the listed keys.  The second encodes the keys that the first
takes for listed though they are not, the third those listed ones that the second takes for mistakes,
and so on until no mistake is left.  Built over all keys that occur, a cascade answers for each of
them exactly, in little space and without a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARD_KEYS = 100_000
"""Keys are dealt by hash over cascades of about this size, each built in one task."""

BROADCAST_BYTES = 128_000_000
"""Cascades up to this size together are sent to every task; beyond it the listed keys are joined."""


class Rule(NamedTuple):
    """Allow or block a host, with its subdomains, from a path on."""

    verdict: str
    host: str
    path: str


class Bloom:
    """``hashes`` bits for each key.  ``salt`` keeps the levels of a cascade independent."""

    def __init__(self, bits: bytes, hashes: int, salt: int):
        self.bits, self.hashes, self.salt = np.frombuffer(bits, np.uint8), hashes, salt

    def _places(self, keys: np.ndarray) -> np.ndarray:
        mixed = (keys ^ np.uint64(self.salt * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xFF51AFD7ED558CCD)
        first, step = mixed >> np.uint64(32), (mixed & np.uint64(0xFFFFFFFF)) | np.uint64(1)
        return (first + np.arange(self.hashes, dtype=np.uint64)[:, None] * step) % np.uint64(8 * len(self.bits))

    @classmethod
    def of(cls, keys: np.ndarray, hashes: int, salt: int) -> Bloom:
        size = int(len(keys) * hashes * 1.45) // 8 + 1
        empty = cls(bytes(size), hashes, salt)
        filled = np.zeros(8 * size, bool)
        filled[empty._places(keys).ravel()] = True
        return cls(np.packbits(filled, bitorder="little").tobytes(), hashes, salt)

    def __contains__(self, key: int) -> bool:
        return bool(self.holds(np.array([key], np.uint64))[0])

    def holds(self, keys: np.ndarray) -> np.ndarray:
        places = self._places(keys)
        byte, bit = (places >> np.uint64(3)).astype(np.int64), (places & np.uint64(7)).astype(np.uint8)
        return (self.bits[byte] >> bit & 1).all(axis=0)


def build_cascade(listed: np.ndarray, others: np.ndarray) -> list[Bloom]:
    """Filters that together tell ``listed`` from ``others``, two sets of distinct 64-bit keys."""
    levels: list[Bloom] = []
    while len(listed):
        level = Bloom.of(listed, 1 if levels else 6, len(levels))
        levels.append(level)
        listed, others = others[level.holds(others)], listed
    return levels


def is_listed(levels: list[Bloom], key: int) -> bool:
    depth = next((i for i, level in enumerate(levels) if key not in level), len(levels))
    return depth % 2 == 1


def _cascades(keys: DataFrame, shards: int) -> DataFrame:
    """``shard`` and the filters of its cascade, from distinct ``key`` and whether it is ``listed``."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        hashes = np.array([xxhash.xxh3_64_intdigest(k) for k in rows["key"]], np.uint64)
        levels = build_cascade(hashes[rows["listed"]], hashes[~rows["listed"]])
        filters = [{"bits": x.bits.tobytes(), "hashes": x.hashes} for x in levels]
        return pd.DataFrame({"shard": [rows["shard"].iloc[0]], "levels": [filters]})

    sharded = keys.withColumn("shard", F.pmod(F.crc32(F.col("key").cast("binary")), F.lit(shards)))
    return sharded.groupBy("shard").applyInPandas(build, "shard long, levels array<struct<bits:binary,hashes:int>>")


def flag_listed(rows: DataFrame, key: str, listed: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Add ``__listed``: whether the row's ``key`` is among ``listed``, exactly.

    ``listed`` has one column.  An empty or null key is never listed.
    """
    universe = rows.select(F.col(key).alias("key"), F.lit(False).alias("listed"))
    named = listed.toDF("key").withColumn("listed", F.lit(True))
    keys = universe.union(named).where("key != ''").groupBy("key").agg(F.max("listed").alias("listed"))
    shards = keys.count() // SHARD_KEYS + 1
    cascades = _cascades(keys, shards).persist()
    size = cascades.select(F.explode("levels.bits").alias("b")).agg(F.sum(F.octet_length("b"))).first()[0] or 0
    if size > broadcast_bytes:
        cascades.unpersist()
        named = named.where("key != ''").distinct().toDF("__named", "__listed")
        joined = rows.join(named, rows[key] == named["__named"], "left").drop("__named")
        return joined.withColumn("__listed", F.coalesce("__listed", F.lit(False)))
    found = {r["shard"]: [(bytes(x["bits"]), x["hashes"]) for x in r["levels"]] for r in cascades.collect()}
    cascades.unpersist()
    shared = rows.sparkSession.sparkContext.broadcast(found)

    @F.pandas_udf("boolean")
    def test(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        levels = {s: [Bloom(*x, salt) for salt, x in enumerate(parts)] for s, parts in shared.value.items()}
        for names, places in batches:
            distinct = {
                name: bool(name) and is_listed(levels.get(shard, []), xxhash.xxh3_64_intdigest(name))
                for name, shard in set(zip(names, places))
            }
            yield names.map(distinct).astype(bool)

    name = F.coalesce(key, F.lit(""))
    return rows.withColumn("__listed", test(name, F.pmod(F.crc32(name.cast("binary")), F.lit(shards))))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path; both empty for a null URL or one without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)([^?#]*)", i), F.lit(""))
    lower = F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lower, part(2)


def _longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The rule that fits and is longest, as a struct; null if none fits."""
    best = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        named = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        best = F.when(fits, named).otherwise(best)
    return best


def judge_pages(pages: DataFrame, rules: list[Rule], broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Allow or block every page.

    The longest rule that fits a URL decides.  Where none fits, a page is blocked if its host is
    listed: a host is listed as soon as a rule blocks any of its pages.  Returns ``page_id``,
    ``host``, ``path``, ``rule`` and ``verdict`` for each row; a URL without a host is allowed.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    parts = parts.withColumn("__rule", _longest_rule(F.col("host"), F.col("path"), rules))
    blocked = parts.where("__rule.verdict = 'block'").select("host").distinct()
    flagged = flag_listed(parts, "host", blocked, broadcast_bytes)
    verdict = F.coalesce("__rule.verdict", F.when(F.col("__listed"), "block").otherwise("allow"))
    return flagged.select("page_id", "host", "path", F.col("__rule.rule").alias("rule"), verdict.alias("verdict"))
