"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text into a fixed number of buckets for each language.
The table of log-probabilities, one row per bucket, goes to all tasks, which look up a text's
n-grams and sum their rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 15
LENGTHS = (1, 2, 3)
"""Characters of the n-grams counted."""

SMOOTHING = 0.5
UNKNOWN = "und"
"""The language of texts without a letter."""

_LETTER = regex.compile(r"\p{L}")
_PIECE = 1 << 20


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """The buckets of the lower-cased text's n-grams, for each length and piece of a long text."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    for start in range(0, len(codes), _PIECE):
        part = codes[start : start + _PIECE + max(LENGTHS) - 1]
        for length in LENGTHS:
            count = min(_PIECE, len(part) - length + 1)
            if count <= 0:
                continue
            gram = np.full(count, length, np.uint32)
            for k in range(length):
                gram = (gram ^ part[k : k + count]) * np.uint32(0x9E3779B1)
                gram ^= gram >> np.uint32(15)
            yield gram % np.uint32(BUCKETS)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """N-grams by language and bucket, and documents as bucket -1."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch["text"], batch["lang"]):
            own = counts.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
            own[-1] += 1
            if buckets := list(ngram_buckets(text)):
                own[:-1] += np.bincount(np.concatenate(buckets), minlength=BUCKETS)
    for lang, own in counts.items():
        filled = np.flatnonzero(own)
        yield pd.DataFrame({"lang": lang, "bucket": np.where(filled < BUCKETS, filled, -1), "n": own[filled]})


@dataclass
class LanguageModel:
    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray
    """Log-probabilities, a row for each bucket and a column for each language."""

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        if not text or not self.languages or not _LETTER.search(text):
            return UNKNOWN, 0.0
        total = self.prior.copy()
        for buckets in ngram_buckets(text):
            total += self.weights[buckets].sum(axis=0, dtype=np.float64)
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def train(labelled: DataFrame) -> LanguageModel:
    """Learn from every row that has a ``text`` and a ``lang``.

    The driver gets one number for each language and bucket.
    """
    counts = labelled.select("text", "lang").na.drop().mapInPandas(_count, "lang string, bucket int, n long")
    table = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table["lang"].unique())
    grams = np.zeros((BUCKETS + 1, len(languages)))
    grams[table["bucket"], [languages.index(x) for x in table["lang"]]] = table["n"]
    docs, grams = grams[-1], grams[:-1] + SMOOTHING
    weights = np.log(grams / grams.sum(axis=0)) if languages else grams
    return LanguageModel(languages, np.log(docs / docs.sum()) if languages else docs, weights.astype(np.float32))


def predict_column(spark: SparkSession, model: LanguageModel, text: Column | str) -> Column:
    """``lang_pred`` and ``score`` of a text column, as a struct."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predict(text)


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept from training: a third of all ids, by their checksum."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def identify(docs: DataFrame) -> DataFrame:
    """Predict every document's language with a model learnt from those not held out.

    Only texts enter a prediction.  A document without an id is not held out.  A null text, or one
    without letters, is ``und`` with score 0; so is everything when no row has a language to learn.
    """
    spark = docs.sparkSession
    model = train(docs.where(~held_out("doc_id")))
    predicted = docs.select("doc_id", predict_column(spark, model, "text").alias("p"))
    return predicted.select("doc_id", held_out("doc_id").alias("held_out"), "p.lang_pred", "p.score")


def keep_identified(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """The documents whose language is told with at least ``least_score``, unchanged."""
    model = train(docs.where(~held_out("doc_id")))
    predicted = docs.withColumn("__language", predict_column(docs.sparkSession, model, "text"))
    sure = (F.col("__language.lang_pred") != UNKNOWN) & (F.col("__language.score") >= least_score)
    return predicted.where(sure).select(*docs.columns)
