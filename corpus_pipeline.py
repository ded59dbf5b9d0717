"""Prepare a training corpus from a table of documents.

``STAGES`` names the steps in order.  Each takes the session, the documents its predecessor kept, and
the folder of the other tables.  All but the last return documents with their columns; the last
returns their token ids.  ``run`` stores every stage's result below ``spark.checkpoint.dir`` and reads
it for the next, so a lost executor costs no more than the stage at hand.  Only the last result stays.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanmart.llm import bytepairs, decontaminate, language, linedup, neardup
from cleanmart.llm.jobs import vocabulary_file
from cleanmart.llm.text import read_table
from cleanmart.session import checkpoint_root, path_join
from cleanmart.sources.store import remove_folder


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return language.keep_identified(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete passages that an earlier document holds, and documents of which nothing is left."""
    cleaned = linedup.remove_repeated_lines(docs)
    left = (F.col("lines_removed") == 0) | F.col("text").rlike(r"\S")
    if "n_chars" in docs.columns:
        changed = F.when(F.col("lines_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", changed.cast("long"))
    return cleaned.where(left).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its shingles."""
    return neardup.drop_near_duplicates(docs, similarity=80)


def decontaminate_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Byte-level token ids of every document, checked by decoding them."""
    ranks = vocabulary_file("byte_bpe_50k.tiktoken")
    encoded = docs.select("doc_id", bytepairs.checked_column(docs, "text", ranks).alias("e"))
    return encoded.select("doc_id", "e.token_ids", F.size("e.token_ids").cast("long").alias("n_tokens"), "e.intact")


STAGES = [
    ("identify_language", identify_language),
    ("remove_repeated_lines", remove_repeated_lines),
    ("drop_near_duplicates", drop_near_duplicates),
    ("decontaminate_benchmark", decontaminate_benchmark),
    ("encode_documents", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = path_join(checkpoint_root(spark), "corpus", uuid.uuid4().hex)
    before = None
    for name, stage in STAGES:
        path = path_join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            remove_folder(spark, before)  # written by the last turn, and no longer needed
        before = path
    return docs
