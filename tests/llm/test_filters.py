"""Personal data, benchmark passages, languages, entropy and URLs against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import zlib
import os
import re
from collections import Counter
from math import log

import numpy as np
import pytest

from cleanmart.llm import decontaminate, entropy, language, personal, urlfilter
from cleanmart.llm.jobs import URL_RULES
from tests.test_approx_and_plans import _plan

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text: str) -> list[str]:
    spans = []
    for kind, pattern in PLAIN.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            good = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in match[0].split(".")),
                "card": 16 <= len(digits) <= 19 and luhn(digits),
                "phone": 8 <= len(digits) <= 15,
            }
            if good[kind]:
                spans.append(f"{kind}:{match.start()}:{match.end()}")
    return spans


def test_personal_data_equals_plain_patterns(spark, odd_docs):
    """Random strings of the characters that matter, and made-up addresses and numbers."""
    random = np.random.default_rng(3)
    alphabet = list("ab1234567890@@..--++() _é🙂\n")
    texts = ["".join(random.choice(alphabet, random.integers(1, 80))) for _ in range(1_500)]
    texts += ["é x.y@mail.example.org, 4111 1111 1111 1111 10.0.0.256 10.0.0.25.7", "+1 (555) 010-2345 call 555-010-2345", "1" * 20_000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in personal.find_personal_data(docs).collect()}
    for i, text in enumerate(texts):
        spans = plain_spans(text)
        assert found[i]["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest(), (text, spans, found[i])
        assert found[i]["spans"].split(",")[: len(spans)] == (spans or [""])[: len(spans)]
        assert found[i]["n_email"] == sum(s.startswith("email") for s in spans)
    assert personal.find_personal_data(odd_docs).count() == odd_docs.count()
    assert personal.find_personal_data(odd_docs.limit(0)).count() == 0


def test_labelers_are_weighed_by_agreement():
    """Three labelers agree; the fourth votes at random and is not believed."""
    votes = {(1, 1, 1, 1): 50, (1, 1, 1, -1): 50, (-1, -1, -1, 1): 200, (-1, -1, -1, -1): 200}
    chance = personal.estimate_reliability(votes)
    assert min(chance[1, 1, 1, 1], chance[1, 1, 1, -1]) > 0.9
    assert max(chance[-1, -1, -1, 1], chance[-1, -1, -1, -1]) < 0.1


def test_local_phone_numbers_are_learnt(spark):
    """Made-up numbers: those after phone words train the classifier, which then knows their form."""
    rows = [f"call ({200 + i}) 555-01{i:02d} now" for i in range(60)] + [f"order {10_000_000 + i} shipped" for i in range(200)]
    rows += ["reach (321) 555-0199 today"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "doc_id long, text string")
    found = {r["doc_id"]: r["spans"] for r in personal.find_personal_data(docs).collect()}
    assert found[260] == "local_phone:6:20" and found[3].startswith("local_phone") and found[100] == ""


@pytest.mark.parametrize("orders, phones", [(2_000, 40), (40, 2_000)], ids=["many orders", "many phones"])
def test_numbers_of_equal_form_are_told_apart(spark, orders, phones):
    """Made-up phone and order numbers, all of ten bare digits, beside grouped numbers."""
    rows = ["Tel 0612345678", "order 4512345678"]
    rows += [f"order {4_500_000_000 + 7 * i} shipped" for i in range(orders)]
    rows += [f"Tel 06{10_000_000 + 7 * i} at work" for i in range(phones)]
    rows += [f"call ({200 + i}) 555-01{i:02d} now" for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r["doc_id"]: r["spans"] for r in personal.find_personal_data(docs).collect()}
    assert (found[0], found[1]) == ("local_phone:4:14", "")


def test_names_addresses_and_identity_numbers(spark):
    """Made-up people, streets and numbers, each beside others of the same look."""
    people = ["Mary Johnson", "Peter Miller", "Anna K. Schmidt", "Carlos Ruiz", "Sophie Bernard", "Susan Clark"]
    rows = []
    for i in range(60):
        rows += [f"please ask Mr {people[i % 6]} about it", f"signed {people[i % 6]} yesterday"]
        rows += ["we went to Green Valley by bus", "the town near Silver Lake was quiet"]
        rows += [f"ship to {i + 1} Oak Street, 9021{i % 10} soon", f"my address is {i + 1} Maple Avenue"]
        rows += [f"met on {i % 28 + 1} January Morning there", f"chapter {i} Results follow"]
        rows += [f"my SSN is 12{i % 10}-4{i % 10}-67{i % 90 + 10} ok", f"order number AB{1_000_000 + i} shipped", f"part 000-4{i % 10}-1234 fits"]
    wanted = {
        "ask Mr Mary Johnson now": "person:7:19",
        "they met Thomas Weber again": "person:9:21",
        "back to Green Valley": "",
        "sent to 7 Elm Road today": "address:8:18",
        "lives at Hauptstraße 12, 10115 Berlin": "address:9:30",
        "on 7 January Morning": "",
        "IBAN DE89 3704 0044 0532 0130 00": "identity:5:32",
        "code DE88 3704 0044 0532 0130 00": "",  # its check digits are wrong
        "SSN 123-45-6789": "identity:4:15",
        "part 000-45-1234": "",
    }
    docs = spark.createDataFrame(list(enumerate([*wanted, *rows])), "doc_id long, text string")
    found = {r["doc_id"]: r["spans"] for r in personal.find_personal_data(docs).collect()}
    assert {text: found[i] for i, text in enumerate(wanted)} == wanted


def test_many_matches_in_one_text(spark):
    """Made-up addresses and numbers; every one keeps its place."""
    one, n = "🙂 a@b.de 0123456789 ", 30_000
    docs = spark.createDataFrame([(1, one * n)], "doc_id long, text string")
    row = personal._with_spans(docs).selectExpr("size(email) AS n", "email[29999].start AS mail", "size(local_phone) AS m", "local_phone[29999].end AS number").first()
    assert tuple(row) == (n, len(one) * (n - 1) + 2, n, len(one) * n - 1)


def plain_contamination(text: str | None, items: list[tuple]) -> tuple[int, int, list[str]]:
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, ids = split(text), set(), set()
    for item_id, item in items:
        own = split(item)
        size = min(10, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                ids.add("" if item_id is None else str(item_id))
    return len(words), len(hit), sorted(ids)


@pytest.mark.parametrize("limit", [10**9, 0], ids=["broadcast", "joined"])
def test_passages_equal_a_plain_search(spark, odd_docs, limit):
    random = np.random.default_rng(4)
    some = lambda n: " ".join(random.choice(["a", "B", "c", "é"], n))
    items = [(1, some(14)), (2, some(30)), (3, "Only, three words!"), (4, None), (5, "..."), (None, some(12)), (10, some(14))]
    texts = [some(random.integers(0, 60)) for _ in range(80)] + [f"x {items[i][1]} y" for i in (0, 1, 2, 5)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    docs = docs.union(odd_docs.select("doc_id", "text").where("doc_id IS NULL"))
    found = decontaminate.find_passages(docs, benchmark, limit).collect()
    assert len(found) == docs.count()
    for row in found:
        assert tuple(row["__found"]) == plain_contamination(row["text"], items), row
    clean = decontaminate.drop_contaminated(odd_docs, benchmark)
    assert clean.columns == odd_docs.columns and clean.count() == odd_docs.count()
    assert decontaminate.contamination(docs.limit(0), benchmark.limit(0)).count() == 0


def test_languages_are_told_on_texts_not_learnt_from(spark, data_root, odd_docs):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    rows = language.identify(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert len(rows) > 250 and np.mean([r["lang_pred"] == r["lang"] for r in rows]) > 0.95
    odd = {r["doc_id"]: r for r in language.identify(odd_docs).collect()}
    assert odd[5]["lang_pred"] == odd[6]["lang_pred"] == odd[12]["lang_pred"] == "und" and odd[8]["lang_pred"] == "en"
    assert language.identify(odd_docs.limit(0)).count() == 0
    assert language.keep_identified(odd_docs).columns == odd_docs.columns


def test_entropy_prefers_texts_like_the_target(spark, odd_docs):
    """Two made-up vocabularies; one is labelled good."""
    random = np.random.default_rng(5)
    text = lambda stem: " ".join(f"{stem}{i}" for i in random.integers(0, 40, 80))
    docs = spark.createDataFrame([(i, text("ab"[i % 2])) for i in range(60)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 2 == 0)) for i in range(40)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in entropy.score_documents(docs, labels).collect()}
    assert max(scores[i] for i in range(0, 60, 2)) < 0 < min(scores[i] for i in range(1, 60, 2))
    odd = {r["doc_id"]: r for r in entropy.score_documents(odd_docs, labels).collect()}
    assert odd[5]["score"] is None and odd[6]["n_words"] == 0 and odd[8]["score"] is not None
    assert entropy.score_documents(odd_docs.limit(0), labels.limit(0)).count() == 0


def plain_scores(docs: dict[int, str], good: set[int]) -> dict[int, float]:
    """Scores from counts of all words and pairs, the text's own taken out of its model."""
    texts = {d: text.split() for d, text in docs.items()}
    tally = lambda words: Counter(words) + Counter(zip(words, words[1:]))
    counts, sizes, scores = {True: Counter(), False: Counter()}, Counter(), {}
    for d, words in texts.items():
        counts[d in good].update(tally(words))
        sizes[d in good] += len(words)
    for d, words in texts.items():
        loss, own = {}, tally(words)
        for side in (True, False):
            mine = side == (d in good)
            left = {x: counts[side][x] - mine * n for x, n in own.items()}
            size = max(sizes[side] - mine * len(words), 1)
            alone = {x: 0.9 * left[x] / size + 0.1 * (counts[True][x] + counts[False][x]) / sizes.total() for x in own}
            loss[side] = -log(alone[words[0]])
            for a, b in zip(words, words[1:]):
                loss[side] -= log((left[a, b] + 100 * alone[b]) / (left[a] + 100))
        scores[d] = (loss[True] - loss[False]) / len(words)
    return scores


def test_rare_words_count_in_a_large_corpus(spark):
    """Made-up texts of two rare subjects, one of them labelled good, among many of common words."""
    random = np.random.default_rng(11)
    docs = {i: " ".join(f"w{x}" for x in random.integers(0, 300, 40_000)) for i in range(28)}
    docs |= {100 + i: " ".join(f"{'ab'[i % 2]}{x}" for x in random.permutation(40)) for i in range(12)}
    good = {*range(0, 28, 2), 100, 102, 104, 106}
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in good], "doc_id long, quality int")
    found = {r["doc_id"]: r["score"] for r in entropy.score_documents(frame, labels).collect()}
    assert max(found[108], found[110]) < 0 < min(found[i] for i in range(101, 112, 2))
    assert found == pytest.approx(plain_scores(docs, good), abs=1e-9)


def test_scores_are_the_same_however_texts_are_dealt(spark):
    """Made-up texts in about a hundred parts; what moves between them are counts, not a row for every word."""
    random = np.random.default_rng(12)
    docs = {i: " ".join(f"w{x}" for x in random.zipf(1.4, 60)) for i in range(90)}
    good = set(range(0, 90, 3))
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    scored = entropy.score_documents(frame, spark.createDataFrame([(i, 1) for i in good], "doc_id int, quality int"), part_bytes=300)
    assert {r["doc_id"]: r["score"] for r in scored.collect()} == pytest.approx(plain_scores(docs, good), abs=1e-9)
    assert "Generate" not in _plan(scored)


def test_cascade_answers_exactly():
    keys = np.unique(np.random.default_rng(6).integers(0, 2**63, 20_000).astype(np.uint64))
    for share in (0, 1, 300, 19_000, len(keys)):
        levels = urlfilter.build_cascade(keys[:share], keys[share:])
        assert [urlfilter.is_listed(levels, int(k)) for k in keys] == [True] * share + [False] * (len(keys) - share)


@pytest.mark.parametrize("limit", [10**9, -1], ids=["broadcast", "joined"])
def test_pages_are_judged_by_the_longest_rule(spark, limit):
    cases = {
        "https://a.example.com/en/1": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "https://WWW.Example.com/en/1?x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://a.example.com/de#/en/": ("a.example.com", "/de", "com/", "allow"),
        "http://b.net/fr/": ("b.net", "/fr/", "net/fr/", "block"),
        "http://b.net/de/": ("b.net", "/de/", None, "block"),
        "http://c.net/de/": ("c.net", "/de/", None, "allow"),
        "x://notcom?u=://b.net/fr/": ("notcom", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate([*cases, *cases])], "page_id long, url string, rule string")
    found = sorted(urlfilter.judge_pages(pages, URL_RULES, limit).collect())
    assert [tuple(r)[1:] for r in found] == [*cases.values(), *cases.values()]
    assert urlfilter.judge_pages(pages.limit(0), URL_RULES).count() == 0


def test_languages_equal_plain_naive_bayes(spark):
    """Weights over counted n-grams, worked out one by one.  Texts without letters have no language."""
    rng = random.Random(4)
    words = {"aa": ["lo", "mi", "sol", "é"], "bb": ["ter", "gra", "mi", "ß1"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=rng.randrange(1, 9))), lang) for i in range(60) for lang in [rng.choice("ab") * 2]]
    rows += [(100, "²", "aa"), (101, "½ 12 _", "bb"), (102, None, "aa"), (103, "", "aa"), (104, "lo", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    counts = {lang: np.full(language.BUCKETS, language.SMOOTHING) for lang in words}
    learnt = [(t, lang) for i, t, lang in rows if zlib.crc32(str(i).encode()) % 3 != 1 and t is not None and lang]
    for text, lang in learnt:
        for bucket in np.concatenate([*language.ngram_buckets(text), np.empty(0, np.uint32)]).astype(int):
            counts[lang][bucket] += 1
    expected = {}
    for i, text, _ in rows:
        chances = {lang: math.log(sum(x == lang for _, x in learnt) / len(learnt)) for lang in words}
        for bucket in np.concatenate([*language.ngram_buckets(text or ""), np.empty(0, np.uint32)]).astype(int):
            for lang in words:
                chances[lang] += math.log(counts[lang][bucket] / counts[lang].sum())
        expected[i] = max(chances, key=chances.get) if any(c.isalpha() for c in text or "") else "und"
    assert {r["doc_id"]: r["lang_pred"] for r in language.identify(docs).collect()} == expected
