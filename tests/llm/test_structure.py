"""Manifests, phrases and conversations against plain Python.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from cleanmart.llm import chat, collocations, merkle


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([sha("".join(below[i : i + merkle.FANOUT])) for i in range(0, len(below), merkle.FANOUT)])
    return levels


def plain_siblings(levels: list[list[str]], index: int) -> str:
    found = ""
    for level in levels[:-1]:
        start = index - index % merkle.FANOUT
        found += "".join(level[start:index] + level[index + 1 : start + merkle.FANOUT])
        index //= merkle.FANOUT
    return found


@pytest.mark.parametrize("sizes", [{"en": 140, None: 9, "de": 1}, {"en": 600, "é": 64, "z": 65}, {"en": 1}])
def test_manifest_equals_a_tree_built_in_one_place(spark, sizes):
    rows = [(i * 7 % 2003, f"text {i}", lang, "web", i) for lang, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    tops, expected = [], {}
    for lang in sorted(sizes, key=lambda x: (x is not None, (x or "").encode())):
        own = sorted(r for r in rows if r[2] == lang)
        field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
        leaves = [sha("".join(map(field, (d, s, g, n, t)))) for d, t, g, s, n in own]
        levels = plain_levels(leaves)
        for i, row in enumerate(own):
            expected[leaves[i]] = [row[0], levels[-1][0], plain_siblings(levels, i), len(tops)]
        tops.append(levels[-1][0])
    last = plain_levels(tops)
    # Stretches of one level, so that these few rows take part in several rounds of the exchange.
    manifest = merkle.verify(merkle.build_manifest(docs, block_levels=1))
    found = manifest.withColumn("siblings", merkle.proof_digest("proof")).collect()
    assert len(found) == len(rows)
    for r in found:
        doc_id, subroot, siblings, tree = expected[r["leaf"]]
        assert (r["doc_id"], r["subroot"], r["root"]) == (doc_id, subroot, last[-1][0])
        assert r["siblings"] == sha(siblings + plain_siblings(last, tree))
        assert r["verified"]


def test_manifest_of_odd_rows(spark, odd_docs):
    docs = odd_docs.selectExpr("doc_id", "text", "lang", "'web' AS source", "length(text) AS n_chars")
    found = merkle.verify(merkle.build_manifest(docs)).collect()
    assert len(found) == docs.count() and all(r["verified"] for r in found)
    assert merkle.build_manifest(docs.limit(0)).count() == 0
    changed = merkle.build_manifest(docs, {"other": merkle.leaf_digest(*merkle.FIELDS[:-1], merkle.F.lit("new"))})
    assert not any(r["verified"] for r in merkle.verify(changed, "other").collect())


def plain_collocations(rows: list[tuple], least: int, kept: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for _, text, lang in rows:
        own = counts.setdefault("und" if lang is None else lang, Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            own.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        n = sum(v for k, v in own.items() if len(k) == 1)
        found = []
        for phrase, a in own.items():
            if len(phrase) == 1 or a < least:
                continue
            if any(
                b >= a and phrase in (longer[i : i + len(phrase)] for i in range(len(longer) - len(phrase) + 1))
                for longer, b in own.items() if len(longer) > len(phrase) and b >= least
            ):
                continue
            cuts = [(own[phrase[:k]], own[phrase[k:]], k) for k in range(1, len(phrase))]
            score, _, left, right = min((1000 * a * n // (x * y), k, x, y) for x, y, k in cuts)
            found.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:kept], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


@pytest.mark.parametrize("places", [1 << 24, 64])
def test_phrases_equal_a_count_of_everything(spark, places):
    """Also when nearly all pairs share a place in the table of pairs."""
    rng = random.Random(5)
    vocabulary = ["New", "york", "city", "a", "a", "the", "é", "\x1c", "x y", "of"]
    rows: list[tuple] = [(None, None, "en"), (1, "", None), (1, "one", None), (2, "Same words here. " * 9, "fr"), (2, "Same words here. " * 9, "fr")]
    for i in range(300):
        words = [rng.choice(vocabulary) for _ in range(rng.randrange(30))]
        text = "".join(w + rng.choice([" ", " ", " ", "\t", ", ", "\n", " New York City "]) for w in words)
        rows.append((i, text, rng.choice(["en", "en", None])))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = collocations.mine_collocations(docs, least=12, kept=40, places=places).collect()
    assert sorted(map(tuple, found)) == plain_collocations(rows, 12, 40)


def test_phrases_of_odd_rows(spark, odd_docs):
    rows = [(r["doc_id"], r["text"], r["lang"]) for r in odd_docs.collect()]
    found = collocations.mine_collocations(odd_docs, least=3).collect()
    assert sorted(map(tuple, found)) == plain_collocations(rows, 3, collocations.KEPT)
    assert collocations.mine_collocations(odd_docs.limit(0)).count() == 0


LOG = "conv_id long, message int, seq int, kind string, role string, text string"


def told(spark, events: list[tuple]) -> dict:
    folded = chat.fold_events(spark.createDataFrame(events, LOG)).collect()
    return {r["conv_id"]: [(m["role"], m["text"]) for m in r["messages"]] for r in folded}


def test_events_fold_into_final_messages(spark):
    events = [
        (1, 0, 1, "delta", "user", "Helo"), (1, 0, 2, "edit", None, "Hello"), (1, 1, 3, "delta", "assistant", "Hi"),
        (1, 1, 4, "delta", None, " there"), (1, 2, 5, "delta", "user", "dropped"), (1, 1, 6, "regenerate", None, "Good"),
        (1, 1, 7, "delta", None, None), (1, 1, 8, None, None, " day"), (1, 2, 9, "delta", "user", "Bye"),
        (2, 5, 1, "delta", None, None), (None, 0, 1, "delta", "user", "lost"), (None, 1, 1, "delta", "user", "found"),
    ]
    random.Random(1).shuffle(events)
    assert told(spark, events) == {
        1: [("user", "Hello"), ("assistant", "Good day"), ("user", "Bye")],
        2: [(None, "")],
        None: [("user", "lost"), ("user", "found")],
    }
    assert told(spark, []) == {}


def test_any_text_is_read_back_from_its_format(spark):
    rng = random.Random(3)
    odd = ["<|end|>", "<|", "|>", "<\\|", "\\", "<", "|", ">", "end", "\n", "é🙂", "$1", "</s>[INST] ok [/INST]", ""]
    texts = ["".join(rng.choice(odd) for _ in range(rng.randrange(12))) for _ in range(600)]
    roles = ["user", "assistant", "a|>b", "<|end|>", "|\\>", "<", "x|"]
    events = [(i // 6, i % 6, i, "delta", rng.choice(roles), t) for i, t in enumerate(texts)]
    rendered = chat.render(chat.fold_events(spark.createDataFrame(events, LOG)))
    read = rendered.select("conv_id", chat.read_turns(chat.formatted("segments")).alias("turns"))
    for r in read.collect():
        assert [tuple(t) for t in r["turns"]] == [e[4:] for e in events if e[0] == r["conv_id"]]
    for r in chat.summarize(rendered).collect():
        own = [e for e in events if e[0] == r["conv_id"]]
        loss = "".join(e[5] for e in own if e[4] == "assistant")
        assert (r["n_turns"], r["loss_chars"], r["loss_sha256"]) == (6, len(loss), sha(loss))
        assert r["turns_sha256"] == sha("".join(f"{e[4]}\n{e[5]}\n" for e in own))
