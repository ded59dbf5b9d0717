"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is split into pre-tokens.  One that is in the vocabulary as a whole is resolved by a minimal
perfect hash; any other is a linked list of bytes whose lowest-ranked neighbours a heap merges until
none are left.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanmart.llm.text import Memo, utf8

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""Pre-tokens of the byte-level vocabularies."""

_CUT = re.compile(
    rb" (?![\t-\r ]|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80|\Z)"
)
"""A space before a visible character always begins a pre-token, so a text can be cut there."""


class PerfectHash:
    """Maps each of a fixed set of keys to a slot of its own among as many slots as keys.

    Keys are dealt into buckets.  Largest first, each bucket gets the first seed that puts its keys on
    free slots; a bucket of one key names its slot directly.
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        self.seeds = np.zeros(max(1, self.size), np.int64).tolist()
        self.keys: list[bytes] = [b""] * self.size
        buckets: dict[int, list[bytes]] = {}
        for key in keys:
            buckets.setdefault(xxhash.xxh3_64_intdigest(key) % self.size, []).append(key)
        free = [True] * self.size
        lone = []
        for bucket, members in sorted(buckets.items(), key=lambda x: -len(x[1])):
            if len(members) == 1:
                lone.append((bucket, members[0]))
                continue
            seed = 1
            while len(slots := {xxhash.xxh3_64_intdigest(k, seed) % self.size for k in members}) < len(
                members
            ) or not all(free[s] for s in slots):
                seed += 1
            self.seeds[bucket] = seed
            for key in members:
                slot = xxhash.xxh3_64_intdigest(key, seed) % self.size
                free[slot], self.keys[slot] = False, key
        left = (slot for slot, is_free in enumerate(free) if is_free)
        for (bucket, key), slot in zip(lone, left):
            self.seeds[bucket], self.keys[slot] = -slot - 1, key

    def slot(self, key: bytes) -> int:
        """The key's slot, or -1 for a key not in the set."""
        if not self.size:
            return -1
        seed = self.seeds[xxhash.xxh3_64_intdigest(key) % self.size]
        slot = -seed - 1 if seed < 0 else xxhash.xxh3_64_intdigest(key, seed) % self.size
        return slot if self.keys[slot] == key else -1


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """A rank file's tokens and ids: one base64 token and its id to a line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of ``word`` after merging its lowest-ranked neighbours, the leftmost of equals first."""
    size = len(word)
    end = list(range(1, size + 1))  # of the part that begins at a place; 0 when merged into another
    before = list(range(-1, size - 1))
    heap = [(ranks[word[i : i + 2]], i, i + 2) for i in range(size - 1) if word[i : i + 2] in ranks]
    heapq.heapify(heap)
    while heap:
        _, left, stop = heapq.heappop(heap)
        middle = end[left]
        if not middle or middle >= size or end[middle] != stop:
            continue  # one of the two has changed since
        end[left], end[middle] = stop, 0
        if stop < size:
            before[stop] = left
            if (rank := ranks.get(word[left : end[stop]])) is not None:
                heapq.heappush(heap, (rank, left, end[stop]))
        if left and (rank := ranks.get(word[before[left] : stop])) is not None:
            heapq.heappush(heap, (rank, before[left], stop))
    ids, place = [], 0
    while place < size:
        ids.append(ranks[word[place : end[place]]])
        place = end[place]
    return ids


class BytePairs(Memo):
    """Encoder and decoder of one vocabulary; remembers the ids of pieces it has met."""

    def __init__(self, content: bytes, pattern: str = SPLIT):
        self.ranks = parse_ranks(content)
        self.whole = PerfectHash(list(self.ranks))
        self.slot_ids = [self.ranks[k] for k in self.whole.keys]
        self.tokens = {i: token for token, i in self.ranks.items()}
        self.split = regex.compile(pattern)

    def _piece(self, piece: bytes) -> bytes:
        words = [m.encode() for m in self.split.findall(piece.decode())]
        return b"".join(map(self._word, words))

    def _word(self, word: bytes) -> bytes:
        slot = self.whole.slot(word)
        return array("I", [self.slot_ids[slot]] if slot >= 0 else merge(word, self.ranks)).tobytes()

    def __missing__(self, piece: bytes) -> bytes:
        """Ids of a piece that follows a space."""
        if piece.isalpha():  # ASCII letters after a space are one pre-token
            ids = self._word(b" " + piece)
        elif piece[-1:] in (b".", b",") and piece[-2:-1].isalpha():  # as is a stop between a letter and a space
            ids = self[piece[:-1]] + self._word(piece[-1:])
        else:
            ids = self._piece(b" " + piece)
        return self.remember(piece, ids, len(ids))

    def encode(self, data: bytes) -> np.ndarray:
        first, *pieces = _CUT.split(data)
        return np.frombuffer(self._piece(first) + b"".join(map(self.__getitem__, pieces)), np.uint32)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def encode_column(docs: DataFrame, text: Column | str, rank_file: bytes) -> Column:
    """The text's ids as ``array<int>``; a null or empty text has none."""
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = BytePairs(shared.value)
        for texts in batches:
            yield pd.Series([codec.encode(data).astype(np.int32) for data in texts], dtype=object)

    return encode(utf8(text))


def decode_column(docs: DataFrame, ids: Column | str, rank_file: bytes) -> Column:
    """The bytes that ``array<int>`` ids stand for."""
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = BytePairs(shared.value)
        for rows in batches:
            yield pd.Series([codec.decode(ids) for ids in rows], dtype=object)

    return decode(ids)


def checked_column(docs: DataFrame, text: Column | str, rank_file: bytes) -> Column:
    """A struct of the text's ``token_ids`` and whether they decode to the same text again (``intact``).

    One worker does both, so the ids do not travel twice.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    @F.pandas_udf("token_ids array<int>, intact boolean")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = BytePairs(shared.value)
        for texts in batches:
            ids = [codec.encode(data).astype(np.int32) for data in texts]
            intact = [codec.decode(own) == data for own, data in zip(ids, texts)]
            yield pd.DataFrame({"token_ids": ids, "intact": intact})

    return encode(utf8(text))


def round_trip(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Encode every whole text, decode the ids again, and return digests of both.

    ``ids_sha256`` is over the decimal ids joined by spaces, ``decoded_sha256`` over the decoded
    bytes.  A null text is empty; each row stands for itself, whatever its ``doc_id``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = BytePairs(shared.value)
        names = {i: str(i) for i in codec.tokens}
        for texts in batches:
            rows = []
            for data in texts:
                ids = codec.encode(data)
                listed = " ".join(map(names.__getitem__, ids.tolist())).encode()
                decoded = codec.decode(ids)
                rows.append((len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digest(utf8("text")).alias("d")).select("doc_id", "d.*")
