"""Words and hashes of UTF-8 text, shared by the operators.

Texts reach Python as ``binary`` columns.  Lower-casing and splitting bytes touches ASCII only, which
is what the operators' word rules ask for, and skips decoding.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanmart.session import path_join

MEMO_BYTES = 32 << 20
"""Memory that the entries of one memo may take; a full memo starts anew."""

ENTRY_BYTES = 180
"""What a short key and value take in a memo, apart from their own length."""

_WORD_BYTES = bytes(
    ord(chr(b).lower()) if b < 0x80 and chr(b).isalnum() else b if b >= 0x80 else 0x20 for b in range(256)
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(path_join(data_dir, f"{name}.parquet"))


def utf8(column: Column | str) -> Column:
    """The text's bytes; a null text is empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit("")).cast("binary")


def alphanumeric_words(data: bytes) -> list[bytes]:
    """Runs of ASCII letters and digits and of all characters beyond ASCII, A-Z lower-cased."""
    return data.translate(_WORD_BYTES).split()


def plain_words(data: bytes) -> list[bytes]:
    """Runs of anything but ASCII white space, A-Z lower-cased."""
    return data.lower().split()


class Memo(dict):
    """Remembers the values of byte keys in bounded memory.  Subclasses compute missing ones."""

    held = 0

    def remember(self, key: bytes, value, size: int = 0):
        """Keep ``value``, which takes ``size`` bytes; returns it."""
        self.held += len(key) + size + ENTRY_BYTES
        if self.held > MEMO_BYTES:
            self.forget()
        self[key] = value
        return value

    def forget(self) -> None:
        self.clear()
        self.held = 0


class _WordHashes(Memo):
    def __missing__(self, word: bytes) -> int:
        return self.remember(word, xxhash.xxh3_64_intdigest(word))


_hashes = _WordHashes()


def forgetting(function: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Free the memory of ``word_hashes`` when a task's batches end: Spark keeps workers for later tasks."""

    @functools.wraps(function)
    def run(batches):
        try:
            yield from function(batches)
        finally:
            _hashes.forget()

    return run


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word; the same on every machine."""
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return values ^ (values >> np.uint64(33))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive words, given the words' hashes."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:count].copy()
    for k in range(1, length):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += hashes[k : k + count]
    return mix(out)
