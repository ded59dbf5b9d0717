"""The text operators applied to the tables of a folder: each job takes ``(spark, data_dir)``.

Tables: ``documents`` (doc_id, text, lang, ...), ``labels`` (doc_id, quality), ``benchmark`` (item_id,
text) and ``pages`` (page_id, url).  Vocabulary files are read on the driver, from the folder that
``TOKENIZER_DIR`` names unless one is given, and sent to the tasks.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from cleanmart.llm import (
    bytepairs,
    collocations,
    decontaminate,
    entropy,
    language,
    linedup,
    neardup,
    personal,
    phrases,
    tokenstore,
    urlfilter,
)
from cleanmart.llm.text import read_table
from cleanmart.session import checkpoint_root, path_join

STORE_END_ID = 1
"""Ends each document in a token store."""

URL_RULES = [
    urlfilter.Rule("allow", "com", "/"),
    urlfilter.Rule("block", "example.com", "/en/"),
    urlfilter.Rule("allow", "www.example.com", "/en/"),
    urlfilter.Rule("block", "net", "/es/"),
    urlfilter.Rule("block", "net", "/fr/"),
]


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alike are neighbouring documents, and a document and its half-edited copy?"""
    return phrases.fingerprint_documents(read_table(spark, data_dir, "documents"))


def store_tokens(spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Encode all documents into a new token store and list them as read back from its files."""
    path = path_join(checkpoint_root(spark), "token-stores", uuid.uuid4().hex)
    vocabulary = vocabulary_file("word_bpe_49k.json", vocabulary_dir).decode()
    tokenstore.write_store(read_table(spark, data_dir, "documents"), path, vocabulary, STORE_END_ID)
    return tokenstore.read_documents(spark, path)


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where do documents hold addresses, card or phone numbers?"""
    return personal.find_personal_data(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how much of them?"""
    documents, benchmark = (read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    return decontaminate.contamination(documents, benchmark)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which language is each document in?"""
    return language.identify(read_table(spark, data_dir, "documents"))


def score_by_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much does each document read like those labelled as good?"""
    return entropy.score_documents(*(read_table(spark, data_dir, t) for t in ("documents", "labels")))


def encode_bytes(spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Digests of every document's byte-level token ids and of the text decoded from them."""
    ranks = vocabulary_file("byte_bpe_50k.tiktoken", vocabulary_dir)
    return bytepairs.round_trip(read_table(spark, data_dir, "documents"), ranks)


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return linedup.remove_repeated_lines(documents)


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may be used, by their addresses?"""
    return urlfilter.judge_pages(read_table(spark, data_dir, "pages"), URL_RULES)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of one another, and which of each group is kept?"""
    return neardup.near_duplicates(read_table(spark, data_dir, "documents"))


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words belong together in each language?"""
    return collocations.mine_collocations(read_table(spark, data_dir, "documents"))
