"""Every stage of the corpus pipeline, and all in a row, on a small corpus made up for the tests."""

from __future__ import annotations

import random

import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from cleanmart.llm import bytepairs
from cleanmart.llm.jobs import vocabulary_file

WORDS = {"en": ["the", "of", "which", "thing", "where", "with"], "de": ["der", "und", "über", "nicht", "schön", "zwar"]}


def prose(rng: random.Random, lang: str, lines: int = 8) -> list[str]:
    return [" ".join(rng.choice(WORDS[lang]) + str(rng.randrange(99)) for _ in range(12)) for _ in range(lines)]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(8)
    texts = {i: prose(rng, "de" if i % 3 == 0 else "en") for i in range(40)}
    passage, exam = prose(rng, "en", 6), prose(rng, "en", 1)[0]
    texts[50] = prose(rng, "en") + passage
    texts[51] = prose(rng, "en", 3) + passage + prose(rng, "en", 3)
    texts[60] = prose(rng, "en", 12)
    texts[61] = [line.replace(" ", "  ") if i else line + " end" for i, line in enumerate(texts[60])]
    texts[70] = [*prose(rng, "en"), "so " + exam]
    rows = [(i, "\n".join(t), "de" if i < 40 and i % 3 == 0 else "en", "web", 0) for i, t in texts.items()]
    rows += [(80, "12 ½ ...", "en", "web", 8), (81, None, None, None, None), (82, "", "de", "web", 0)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.withColumn("n_chars", F.char_length("text").cast("long")).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("exam", exam)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, {i: "\n".join(t) for i, t in texts.items()}, "\n".join(passage)


EXPECTED = {
    "identify_language": {80, 81, 82},
    "remove_repeated_lines": set(),
    "drop_near_duplicates": {61},
    "decontaminate_benchmark": {70},
}


@pytest.mark.parametrize("name", list(EXPECTED))
def test_filtering_stages_drop_what_they_should(spark, corpus, name):
    folder, texts, passage = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert left.columns == docs.columns
    found = {r["doc_id"]: r["text"] for r in left.collect()}
    assert {r[0] for r in docs.select("doc_id").collect()} - found.keys() == EXPECTED[name]
    if name == "remove_repeated_lines":
        assert found[50] == texts[50] and found[51] == texts[51].replace(passage + "\n", "")


def test_the_last_stage_gives_the_ids_of_the_library(spark, corpus):
    folder, texts, _ = corpus
    content = vocabulary_file("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=bytepairs.SPLIT, mergeable_ranks=bytepairs.parse_ranks(content), special_tokens={})
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for r in corpus_pipeline.encode_documents(spark, docs, folder).collect():
        assert r["intact"] and list(r["token_ids"]) == library.encode_ordinary(texts.get(r["doc_id"]) or {80: "12 ½ ..."}.get(r["doc_id"], ""))
    ids = docs.select("text", bytepairs.encode_column(docs, "text", content).alias("ids"))
    back = ids.select("text", bytepairs.decode_column(docs, "ids", content).cast("string").alias("back")).collect()
    assert all((r["text"] or "") == r["back"] for r in back)


def test_the_whole_pipeline(spark, corpus):
    folder, texts, _ = corpus
    found = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()}
    assert found == texts.keys() - {61, 70}
