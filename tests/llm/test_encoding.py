"""Token stores, byte pairs and fingerprints against the tokenizer libraries and plain Python."""

from __future__ import annotations

import hashlib
import os
import uuid
import zlib

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from cleanmart.llm import bytepairs, phrases, tokenstore
from cleanmart.llm.jobs import vocabulary_file


def in_order(rows):
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))


def test_direct_codes_read_any_id():
    ids = np.random.default_rng(1).choice([0, 5, 255, 256, 49407, 70_000, 2**32 - 1], 5_000).astype(np.uint32)
    codes = tokenstore.DirectCodes.of(ids)
    assert (codes.all() == ids).all()
    assert [codes[i] for i in range(len(ids))] == ids.tolist()
    assert len(tokenstore.DirectCodes.of(ids[:0]).all()) == 0


def test_store_holds_what_the_tokenizer_gives(spark, odd_docs, tmp_path):
    vocabulary = vocabulary_file("word_bpe_49k.json").decode()
    path = str(tmp_path / uuid.uuid4().hex)
    tokenstore.write_store(odd_docs, path, vocabulary, 1)
    found = sorted(tokenstore.read_documents(spark, path).collect(), key=lambda r: r["start"])
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    everything: list[int] = []
    for row, (doc_id, text) in zip(found, in_order(odd_docs.select("doc_id", "text").collect()), strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert row == (doc_id, len(everything), len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        everything += ids
    for place in (0, 7, len(everything) // 2, len(everything) - 1):
        assert tokenstore.token_at(spark, path, place) == everything[place]


def test_an_empty_store(spark, odd_docs, tmp_path):
    path = str(tmp_path / uuid.uuid4().hex)
    tokenstore.write_store(odd_docs.limit(0), path, vocabulary_file("word_bpe_49k.json").decode(), 1)
    assert tokenstore.read_documents(spark, path).count() == 0


def test_byte_pairs_equal_the_library(spark, odd_docs):
    content = vocabulary_file("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=bytepairs.SPLIT, mergeable_ranks=bytepairs.parse_ranks(content), special_tokens={})
    own = bytepairs.BytePairs(content)
    random = np.random.default_rng(2)
    alphabet = list("aetns'dl  \n\t.,!12é語\u00a0\u2003\u3000\x1c\x85🙂")
    texts = ["".join(random.choice(alphabet, random.integers(0, 60))) for _ in range(3_000)]
    for text in texts:
        ids = own.encode(text.encode())
        assert ids.tolist() == library.encode_ordinary(text), repr(text)
        assert own.decode(ids) == text.encode()
    rows = {(r["doc_id"], r["ids_sha256"], r["decoded_sha256"], r["n_tokens"]) for r in bytepairs.round_trip(odd_docs, content).collect()}
    for doc_id, text in odd_docs.select("doc_id", "text").collect():
        ids = library.encode_ordinary(text or "")
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), text or "")]
        assert (doc_id, *digests, len(ids)) in rows


def test_perfect_hash_has_a_slot_for_each_key():
    keys = [str(i).encode() for i in range(2_000)]
    table = bytepairs.PerfectHash(keys)
    assert sorted(table.slot(k) for k in keys) == list(range(2_000))
    assert table.slot(b"other") == -1 and bytepairs.PerfectHash([]).slot(b"x") == -1


def test_fingerprints_follow_the_order_of_ids(spark, odd_docs):
    found = phrases.fingerprint_documents(odd_docs).collect()
    rows = in_order(odd_docs.select("doc_id", "text").collect())
    expected = []
    for i, (doc_id, text) in enumerate(rows):
        text, following = text or "", rows[(i + 1) % len(rows)][1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        expected.append((doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest()))
    assert sorted(map(str, expected)) == sorted(str(tuple(r[:3])) for r in found)
    by_id = {r["doc_id"]: r for r in found}
    assert by_id[8]["fingerprint"] == by_id[9]["fingerprint"] and by_id[8]["near_next"] == 1
    assert by_id[3]["near_next"] == 0 and by_id[6]["fingerprint"] == ""
    assert all(0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1 for r in found)
    assert phrases.fingerprint_documents(odd_docs.limit(0)).count() == 0


def test_fingerprints_estimate_shared_phrases(spark, data_root):
    text = " ".join(r[0] for r in spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).select("text").limit(9).collect())
    other = text[: len(text) // 2] + text[: len(text) // 2 : -1]
    sets = [set(), set()]
    phrases.parse(text, 0, 0, sets[0]), phrases.parse(other, 0, 0, sets[1])
    exact = len(sets[0] & sets[1]) / len(sets[0] | sets[1])
    own, changed = phrases.fingerprint_pair(text, text[: len(text) - len(text) // 2] + other[len(text) - len(text) // 2 :])
    assert abs(phrases.similarity(own, changed) - exact) < 0.15
