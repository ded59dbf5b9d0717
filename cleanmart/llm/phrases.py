"""Compression-like similarity of documents from their Lempel-Ziv phrases.

Each text is parsed into dictionary phrases, every phrase being the shortest piece not met before.
Texts that would compress well together share phrases.  The set of phrases is hashed and its smallest
hashes kept as the fingerprint, from which the Jaccard similarity of two phrase sets is estimated.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanmart.llm.ordered import NEXT, in_order

MINIMA = 128
"""Hashes kept for each text; the standard error of a similarity is at most 0.5 / sqrt(MINIMA)."""

FINGERPRINTS = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def parse(text: str, start: int, end: int, seen: set[str]) -> tuple[list[str], int]:
    """Parse ``text`` from a phrase beginning at ``start``, of which ``end`` characters are read.

    Adds the new phrases to ``seen``; returns them and where the unfinished last phrase begins.
    """
    new = []
    for stop in range(end + 1, len(text) + 1):
        piece = text[start:stop]
        if piece not in seen:
            seen.add(piece)
            new.append(piece)
            start = stop
    return new, start


def _hashes(phrases: list[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh32_intdigest, phrases), np.uint32, len(phrases))


def _smallest(hashes: np.ndarray) -> np.ndarray:
    if len(hashes) > 4 * MINIMA:
        hashes = np.partition(hashes, 2 * MINIMA)[: 2 * MINIMA]
    return np.unique(hashes)[:MINIMA]


def fingerprint_pair(text: str, other: str) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of ``text`` and of ``other``, which begins with the first half of ``text``.

    The shared beginning is parsed once.
    """
    half = len(text) - len(text) // 2
    seen: set[str] = set()
    shared, start = parse(text[:half], 0, 0, seen)
    common = _hashes(shared)
    own, begun = parse(text, start, half, set(seen))
    changed, begun_other = parse(other, start, half, seen)
    # The unfinished last phrase repeats a known one, so the sets are complete without it.
    return _smallest(np.concatenate([common, _hashes(own)])), _smallest(np.concatenate([common, _hashes(changed)]))


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard similarity of two phrase sets; two empty texts are alike."""
    together = np.union1d(a, b)[:MINIMA]
    if not len(together):
        return 1.0
    return float(np.isin(together, np.intersect1d(a, b, assume_unique=True)).mean())


def _packed(fingerprint: np.ndarray) -> str:
    return base64.b64encode(fingerprint.astype("<u4").tobytes()).decode()


def _compared(rows: Iterator[tuple[int | None, str, bool]]) -> Iterator[tuple]:
    """One result for each row but the closing copy, which only ends the comparison."""
    previous = result = None
    for doc_id, text, copy in rows:
        if previous:
            own_id, own = previous
            half = len(own) // 2
            edited = own[: len(own) - half] + text[:half]
            fingerprint, changed = fingerprint_pair(own, edited)
            if result:
                yield *result[:-1], similarity(result[-1], fingerprint)
            digest = hashlib.sha256(edited.encode()).hexdigest()
            near = similarity(fingerprint, changed)
            result = own_id, len(own), digest, _packed(fingerprint), _packed(changed), near, fingerprint
        if copy:
            if result:
                yield *result[:-1], similarity(result[-1], fingerprint_pair(text, text)[0])
            return
        previous = doc_id, text


def _compare_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = (
        (None if pd.isna(doc_id) else int(doc_id), text, copy)
        for batch in batches
        for doc_id, text, copy in zip(batch["doc_id"], batch["text"], batch[NEXT])
    )
    columns = [field.split()[0] for field in FINGERPRINTS.split(", ")]
    results = _compared(rows)
    while part := list(itertools.islice(results, 1000)):
        yield pd.DataFrame(part, columns=columns).astype({"doc_id": "Int64"})


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every whole text, and hold it against an edited text and against the next document.

    The edited text is the document's own with its last half replaced by the beginning of the next
    document, by ascending ``doc_id``; the first one follows the last.  ``near_edited`` and
    ``near_next`` are estimated similarities between 0 and 1.

    A null text counts as empty and has an empty fingerprint.  Rows that share a ``doc_id`` are taken
    in the order of their texts, rows without one come first.  Other columns are ignored.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ordered = in_order(rows, "doc_id", "text", with_successor=True)
    return ordered.select("doc_id", "text", NEXT).mapInPandas(_compare_batches, FINGERPRINTS)
