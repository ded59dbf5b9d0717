"""Score documents by cross-entropy difference between a target and a background language model.

Both models are word bigram models, smoothed alike, over all words and pairs of all documents.  A
document's score is how much better, per word, the background model predicts it: the lower, the more
it resembles the target.  Its own words are first taken out of the model that was trained on them;
otherwise words that no other document has would tell only which model that was.

Texts are dealt into parts of a few megabytes.  Each part counts its own words and pairs, and asks how often all
other parts hold them.  Questions go to ranges of the 64-bit keys, so that one range's task sees every part that
has a key.  Keys are sorted and sent as differences; an answer is only a count for each, in the same order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from cleanmart.llm.text import alphanumeric_words, utf8, window_hashes

PART_BYTES = 8 << 20
"""Text in one part, about; a part's words and pairs take some ten times as much memory."""

PRIOR = 100.0
"""Weight of the unigram probability, in observed pairs."""

COMMON = 0.1
"""Part of a unigram probability that is the word's share of all documents, the same in both models."""

QUESTIONS = "range int, part int, keys binary, target binary, background binary"
ANSWERS = "range int, part int, target binary, background binary"


def _pack(values: np.ndarray) -> bytes:
    """64-bit values with all first bytes together, then all second ones, and so on: small values compress well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and the place of each value among them."""
    order = np.argsort(values)
    ordered = values[order]
    is_new = np.ones(len(values), bool)
    is_new[1:] = ordered[1:] != ordered[:-1]
    place = np.empty(len(values), np.int64)
    place[order] = np.cumsum(is_new) - 1
    return ordered[is_new], place


def _sums(place: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(place, values, size).astype(np.int64)


def _apart(table: pa.Table) -> tuple[pa.ChunkedArray, pa.Table]:
    """The ids of good texts that lie in a part, and its texts."""
    is_text = table["text"].is_valid()
    return table.filter(pc.invert(is_text))["doc_id"], table.filter(is_text)


@dataclass
class Part:
    """The words of some texts, then their pairs of neighbouring words, as places among the distinct ones."""

    sizes: np.ndarray
    """Words of each text."""
    follows: np.ndarray
    """Whether a word, from the second on, is in the same text as the one before it."""
    owner: np.ndarray
    """The text of each word and pair."""
    is_target: np.ndarray
    keys: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Part:
        good, table = _apart(table)
        found = [alphanumeric_words(text) for text in table["text"].to_pylist()]
        sizes = np.array([len(words) for words in found], np.int64)
        hashes = (xxhash.xxh3_64_intdigest(word) for words in found for word in words)
        words = np.fromiter(hashes, np.uint64, int(sizes.sum()))
        text = np.repeat(np.arange(len(sizes)), sizes)
        follows = text[1:] == text[:-1]
        keys, place = _distinct(np.concatenate([words, window_hashes(words, 2)[follows]]))
        owner = np.concatenate([text, text[1:][follows]])
        return cls(sizes, follows, owner, pc.is_in(table["doc_id"], good).to_numpy(), keys, place)

    def counts(self) -> list[np.ndarray]:
        """How often the target texts and the background texts of this part hold each key."""
        flags = self.is_target[self.owner]
        return [_sums(self.place, side, len(self.keys)) for side in (flags, ~flags)]

    def losses(self, others: list[np.ndarray], sizes: np.ndarray) -> list[np.ndarray]:
        """Each text's mean loss in nats under both models; not a number for a text without words.

        ``others`` are the counts of this part's keys in all other parts, ``sizes`` the words of each model.
        """
        pairs, pair = _distinct(self.place * len(self.sizes) + self.owner)
        own = np.bincount(pair, minlength=len(pairs))[pair]
        totals = [mine + rest for mine, rest in zip(self.counts(), others)]
        n = int(self.sizes.sum())
        common = (totals[0] + totals[1])[self.place[:n]] / max(sizes.sum(), 1)
        second = np.flatnonzero(self.follows) + 1
        found = []
        for total, size, is_own in zip(totals, sizes, (self.is_target, ~self.is_target)):
            counts = total[self.place] - own * is_own[self.owner]
            left = np.maximum(size - self.sizes * is_own, 1)[self.owner[:n]]
            chance = (1 - COMMON) * counts[:n] / left + COMMON * common
            chance[second] = (counts[n:] + PRIOR * chance[second]) / (counts[second - 1] + PRIOR)
            loss = np.bincount(self.owner[:n], -np.log(chance), len(self.sizes))
            found.append(np.divide(loss, self.sizes, out=np.full(len(loss), np.nan), where=self.sizes > 0))
        return found


@F.pandas_udf(LongType())
def _words(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: len(alphanumeric_words(text))).astype("int64")


def _ask(bits: int):
    def run(table: pa.Table) -> pa.Table:
        """A part's keys with its own counts, for each of the ``2 ** bits`` ranges that has some."""
        part = Part.of(table)
        bounds = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
        ends = np.append(np.searchsorted(part.keys, bounds), len(part.keys))
        starts = np.append(0, ends[:-1])
        filled = np.flatnonzero(ends > starts)
        pieces = [slice(starts[r], ends[r]) for r in filled]
        columns = [[_pack(np.diff(part.keys[p], prepend=np.uint64(0))) for p in pieces]]
        columns += [[_pack(side[p]) for p in pieces] for side in part.counts()]
        number = table["part"][0].as_py()
        return pa.table(
            [
                pa.array(filled, pa.int32()),
                pa.array([number] * len(filled), pa.int32()),
                *[pa.array(column, pa.binary()) for column in columns],
            ],
            ["range", "part", "keys", "target", "background"],
        )

    return run


def _answer(table: pa.Table) -> pa.Table:
    """For every part that asks in this range, how often the others hold its keys."""
    asked = [np.cumsum(_unpack(keys).view(np.uint64), dtype=np.uint64) for keys in table["keys"].to_pylist()]
    keys, place = _distinct(np.concatenate(asked))
    ends = np.cumsum([len(a) for a in asked])[:-1]
    found = table.select(["range", "part"])
    for side in ("target", "background"):
        own = np.concatenate([_unpack(counts) for counts in table[side].to_pylist()])
        others = _sums(place, own, len(keys))[place] - own
        found = found.append_column(side, pa.array(map(_pack, np.split(others, ends)), pa.binary()))
    return found


def _score(sizes: np.ndarray):
    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        part, answers = Part.of(table), answers.sort_by("range")
        none = np.empty(0, np.int64)
        others = [np.concatenate([none, *map(_unpack, answers[side].to_pylist())]) for side in ("target", "background")]
        target, background = (pa.array(loss, from_pandas=True) for loss in part.losses(others, sizes))
        return pa.table([_apart(table)[1]["doc_id"], pa.array(part.sizes), target, background], ["doc_id", "n_words", "target_loss", "background_loss"])

    return run


def score_documents(docs: DataFrame, labels: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Score every whole text against the documents labelled as of good quality.

    The target are the texts whose ``doc_id`` has ``quality`` 1 in ``labels``, the background all
    others.  ``score`` is ``target_loss - background_loss``, per word.  A text without words (or null)
    has null losses and a null score.  Rows that share a ``doc_id`` are scored each.
    """
    good = labels.where("quality = 1 AND doc_id IS NOT NULL").select(F.col("doc_id").cast(docs.schema["doc_id"].dataType)).distinct()
    texts = docs.select("doc_id", utf8("text").alias("text"))
    lengths = texts.select("doc_id", _words("text").alias("words"), F.octet_length("text").alias("size"))
    lengths = lengths.join(good.withColumn("is_target", F.lit(True)), "doc_id", "left")
    sums = [F.sum(F.when(F.col("is_target"), F.col("words"))), F.sum(F.when(F.col("is_target").isNull(), F.col("words"))), F.sum("size")]
    target, background, size = (n or 0 for n in lengths.agg(*sums).first())
    bits = (size // part_bytes).bit_length()
    # The good ids go where their texts go, as rows without a text, so that texts move only once.
    rows = texts.unionByName(good.withColumn("text", F.lit(None).cast("binary")))
    parts = rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(1 << bits)).cast("int")).groupBy("part")
    answers = parts.applyInArrow(_ask(bits), QUESTIONS).groupBy("range").applyInArrow(_answer, ANSWERS)
    schema = StructType([docs.schema["doc_id"]]).add("n_words", LongType())
    schema = schema.add("target_loss", DoubleType()).add("background_loss", DoubleType())
    scored = parts.cogroup(answers.groupBy("part")).applyInArrow(_score(np.array([target, background])), schema)
    return scored.withColumn("score", F.col("target_loss") - F.col("background_loss"))
