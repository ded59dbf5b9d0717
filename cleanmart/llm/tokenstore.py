"""Token ids stored as directly addressable codes.

An id is cut into 8-bit chunks.  The lowest chunks of all ids form the first level, and one bit for
each tells whether the id goes on; the next chunks of those that do form the second level, and so on.
Counts of the set bits at regular places tell where an id's next chunk lies, so any id can be read on
its own, without decoding its neighbours.  Frequent (small) ids take one byte and a bit.

A store is a Parquet table of segments: consecutive documents, by ascending ``doc_id``.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cleanmart.llm.ordered import in_order
from cleanmart.llm.text import ENTRY_BYTES, Memo, utf8

SEGMENT_IDS = 1_000_000
"""A segment ends with the document that reaches so many ids."""

WORDS_BYTES = 160 << 20
"""Memory that an encoder's known words may take; beyond it, it starts anew."""

RANK_BYTES = 64
"""Bytes of a continuation bitmap between two entries of its rank directory."""

SEGMENTS = (
    "part int, segment int, first_id long, n_ids long, doc_ids array<long>, ends array<long>, "
    "levels array<binary>, bitmaps array<binary>, ranks array<binary>"
)


class DirectCodes:
    """Ids in chunk levels; ``codes[i]`` reads one of them, ``all()`` every one."""

    def __init__(self, levels: list[bytes], bitmaps: list[bytes], ranks: list[bytes]):
        self.levels, self.bitmaps = levels, bitmaps
        self.ranks = [np.frombuffer(r, "<u4") for r in ranks]

    @classmethod
    def of(cls, ids: np.ndarray) -> DirectCodes:
        levels, bitmaps, ranks = [], [], []
        rest = ids.astype(np.uint32)
        while len(rest):
            goes_on = rest > 0xFF
            levels.append((rest & np.uint32(0xFF)).astype(np.uint8).tobytes())
            bits = np.packbits(goes_on, bitorder="little")
            counts = np.add.reduceat(np.bitwise_count(bits), np.arange(0, len(bits), RANK_BYTES), dtype=np.uint32)
            bitmaps.append(bits.tobytes())
            ranks.append((np.cumsum(counts, dtype=np.uint32) - counts).astype("<u4").tobytes())
            rest = rest[goes_on] >> np.uint32(8)
        return cls(levels, bitmaps, ranks)

    def __getitem__(self, i: int) -> int:
        value = shift = 0
        for level, bitmap, ranks in zip(self.levels, self.bitmaps, self.ranks):
            value |= level[i] << shift
            byte, bit = divmod(i, 8)
            if not bitmap[byte] >> bit & 1:
                break
            start = byte // RANK_BYTES * RANK_BYTES
            before = int.from_bytes(bitmap[start:byte], "little").bit_count()
            i = int(ranks[byte // RANK_BYTES]) + before + (bitmap[byte] & ((1 << bit) - 1)).bit_count()
            shift += 8
        return value

    def all(self) -> np.ndarray:
        value = np.empty(0, np.uint32)
        for level, bitmap in zip(reversed(self.levels), reversed(self.bitmaps)):
            chunks = np.frombuffer(level, np.uint8).astype(np.uint32)
            goes_on = np.unpackbits(np.frombuffer(bitmap, np.uint8), count=len(chunks), bitorder="little").astype(bool)
            chunks[goes_on] |= value << np.uint32(8)
            value = chunks
        return value


class WordEncoder(Memo):
    """Ids of white-space separated pieces, as packed 32-bit integers; known pieces are remembered.

    For byte-level vocabularies whose tokenizer lower-cases, drops white space, and joins neither across
    it nor letters with what follows them.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True  # a special token's spelling in a text is plain text
        self.tokenize = self.tokenizer.model.tokenize
        self.stops = {stop: self._whole([stop])[0] for stop in (b".", b",")}

    def _whole(self, pieces: list[bytes]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast([p.decode() for p in pieces], add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in encoded]

    def _learn(self, pieces: set[bytes]) -> None:
        """A stop after ASCII letters is a token of its own, so the word before it is looked up alone."""
        stopped = {p for p in pieces if p[-1:] in self.stops and p[-2:-1].isalpha()}
        words = [w for w in pieces - stopped | {p[:-1] for p in stopped} if w not in self]
        others = [w for w in words if not w.isalpha()]
        for word, ids in zip(others, self._whole(others)):
            self._keep(word, ids)
        for word in filter(bytes.isalpha, words):  # ASCII letters reach the model as they are
            self._keep(word, array("I", [t.id for t in self.tokenize(word.decode())]).tobytes())
        for piece in stopped:
            self._keep(piece, self[piece[:-1]] + self.stops[piece[-1:]])

    def _keep(self, piece: bytes, ids: bytes) -> None:
        self[piece] = ids
        self.held += len(piece) + len(ids) + ENTRY_BYTES

    def encode(self, data: bytes) -> bytes:
        pieces = data.lower().split()
        if new := {p for p in set(pieces) if p not in self}:
            if self.held > WORDS_BYTES:
                self.forget()
                new = set(pieces)
            self._learn(new)
        return b"".join(map(self.__getitem__, pieces))


_encoders: dict[str, WordEncoder] = {}


def _encoder(vocabulary: str) -> WordEncoder:
    """One for each worker process, kept over tasks: learning words anew takes longer than reading the text."""
    if vocabulary not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        _encoders.clear()
        _encoders[vocabulary] = WordEncoder(vocabulary)
    return _encoders[vocabulary]


def _segment(part: int, number: int, first: int, docs: list[tuple[int | None, bytes]]) -> pd.DataFrame:
    ids = np.frombuffer(b"".join(b for _, b in docs), np.uint32)
    codes = DirectCodes.of(ids)
    row = {
        "part": part, "segment": number, "first_id": first, "n_ids": len(ids),
        "doc_ids": [d for d, _ in docs], "ends": np.cumsum([len(b) // 4 for _, b in docs]),
        "levels": codes.levels, "bitmaps": codes.bitmaps, "ranks": [r.tobytes() for r in codes.ranks],
    }
    return pd.DataFrame([row])


def write_store(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Encode every whole text and write the ids, each document's followed by ``end_id``.

    ``vocabulary`` is the content of a tokenizer file whose tokenizer lower-cases and drops white
    space.  A null text is empty.  Rows that share a ``doc_id`` follow the order of their texts; rows without one come
    first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    end = array("I", [end_id]).tobytes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = _encoder(shared.value), TaskContext.get().partitionId()
        held: list[tuple[int | None, bytes]] = []
        number = first = size = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.encode(text) + end
                held.append((None if pd.isna(doc_id) else int(doc_id), ids))
                size += len(ids) // 4
                if size >= SEGMENT_IDS:
                    yield _segment(part, number, first, held)
                    number, first, size, held = number + 1, first + size, 0, []
        if held:
            yield _segment(part, number, first, held)

    rows = in_order(docs.select("doc_id", utf8("text").alias("text")), "doc_id", "text")
    rows.select("doc_id", "text").mapInPandas(encode, SEGMENTS).write.parquet(path)


def _first_ids(store: DataFrame) -> dict[int, int]:
    """Ids before each part of the store; there are as many parts as tasks wrote it."""
    starts, total = {}, 0
    for part, count in store.groupBy("part").agg(F.sum("n_ids")).orderBy("part").collect():
        starts[part], total = total, total + count
    return starts


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Each stored document's place and size in the store, and a checksum of its ids as read back.

    ``ids_crc32`` is over little-endian unsigned 32-bit integers.
    """
    store = spark.read.parquet(path)
    before = _first_ids(store)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = DirectCodes(list(row.levels), list(row.bitmaps), list(row.ranks)).all().astype("<u4")
                begins = np.concatenate([[0], row.ends[:-1]]).astype(np.int64)
                crc = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(begins, row.ends)]
                yield pd.DataFrame(
                    {
                        "doc_id": pd.array([None if pd.isna(d) else int(d) for d in row.doc_ids], "Int64"),
                        "start": begins + (before[row.part] + row.first_id),
                        "n_tokens": row.ends - begins,
                        "ids_crc32": crc,
                    }
                )

    return store.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_at(spark: SparkSession, path: str, position: int) -> int:
    """The id at ``position`` among all ids of the store; reads one segment and decodes nothing else."""
    store = spark.read.parquet(path)
    part, before = max((x for x in _first_ids(store).items() if x[1] <= position), key=lambda x: (x[1], x[0]))
    place = position - before
    inside = (F.col("part") == part) & (F.col("first_id") <= place) & (place < F.col("first_id") + F.col("n_ids"))
    row = store.where(inside).select("first_id", "levels", "bitmaps", "ranks").first()
    if position < 0 or row is None:
        raise IndexError(position)
    return DirectCodes(row["levels"], row["bitmaps"], row["ranks"])[place - row["first_id"]]
