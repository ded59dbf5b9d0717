"""Repeated lines and near duplicates against plain Python."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

import corpus_pipeline
from cleanmart.llm import linedup, neardup
from cleanmart.llm.graph import components


def plain_repeats(docs: dict[int, str], least: int) -> dict[int, set[int]]:
    """Lines that lie in a run of at least ``least`` words that occurs earlier, found by trying all runs."""
    seen: dict[tuple, tuple] = {}
    removed: dict[int, set[int]] = {d: set() for d in docs}
    runs = []
    for d, text in sorted(docs.items()):
        lines = [(i, x) for i, x in enumerate(text.split("\n")) if x.strip()]
        for a in range(len(lines)):
            for b in range(a, len(lines)):
                if sum(len(x.split()) for _, x in lines[a : b + 1]) >= least:
                    runs.append(((d, lines[a][0], lines[b][0]), tuple(x for _, x in lines[a : b + 1])))
    for place, content in sorted(runs):
        if content not in seen:
            seen[content] = place
            continue
        d, first, last = place
        origin = seen[content]
        removed[d].update(range(max(first, origin[2] + 1) if origin[0] == d else first, last + 1))
    return removed


def test_repeated_runs_of_lines_go(spark):
    random = np.random.default_rng(7)
    passages = ["\n".join(" ".join(random.choice(list("abcdefgh"), random.integers(1, 6))) for _ in range(5)) for _ in range(4)]
    docs = {}
    for d in range(60):
        parts = [passages[random.integers(4)] if random.random() < 0.4 else f"own {d} {i}\n" for i in range(4)]
        docs[d] = "\n".join(parts)
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    found = {r["doc_id"]: r for r in linedup.remove_repeated_lines(frame, 8).collect()}
    for d, gone in plain_repeats(docs, 8).items():
        lines = docs[d].split("\n")
        assert found[d]["text"] == "\n".join(x for i, x in enumerate(lines) if i not in gone), d
        assert found[d]["lines_removed"] == len(gone)


def test_line_removal_on_odd_documents(spark, odd_docs):
    found = linedup.remove_repeated_lines(odd_docs)
    assert found.columns == [*odd_docs.columns, "lines_removed"]
    by_id = {r["doc_id"]: r for r in found.collect()}
    assert found.count() == odd_docs.count() and by_id[5]["text"] is None
    assert by_id[8]["lines_removed"] == 0 and by_id[9]["text"] == "" and by_id[3]["lines_removed"] == 0
    assert linedup.remove_repeated_lines(odd_docs.limit(0)).count() == 0


def plain_groups(docs: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {}
    for d, text in docs.items():
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").lower()) if w]
        size = min(5, len(words))
        sets[d] = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if size else set()
    group = {d: d for d in docs}
    for a in docs:
        for b in docs:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {d: (len(sets[d]), group[d]) for d in docs}


def edited(random: np.random.Generator, words: list[str], edits: int) -> str:
    words = list(words)
    for place in random.integers(0, len(words), edits):
        words[place] = f"new{random.integers(10**6)}"
    return " ".join(words)


def test_near_duplicates_equal_all_pairs(spark, monkeypatch):
    """Families of copies with few to many edits, cut into small blocks."""
    monkeypatch.setattr(neardup, "BLOCK_DOCS", 20)
    random = np.random.default_rng(8)
    docs: dict[int, str | None] = {0: None, 1: "", 2: "one two", 3: "One  two", 4: "one two three"}
    for _ in range(6):
        words = [f"w{x}" for x in random.integers(0, 5_000, 150)]
        for _ in range(45):
            docs[len(docs)] = edited(random, words, random.integers(0, 6))
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(4)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in neardup.near_duplicates(frame).collect()}
    assert found == plain_groups(docs)


def test_pages_of_one_template_form_no_family(spark, monkeypatch):
    """Pages made up of a shared half and words of their own, and a near copy of every hundredth."""
    monkeypatch.setattr(neardup, "BAND_BLOCK", 300)
    template = [f"t{x}" for x in range(100)]
    pages = {i: template + [f"p{i}x{k}" for k in range(50)] for i in range(2_000)}
    pages |= {10_000 + i: [*pages[i][:-1], "end"] for i in range(0, 2_000, 100)}
    signed = [(i, *neardup._sign(" ".join(words).encode())) for i, words in pages.items()]
    rows = [(i, n, [int(b) for b in bands], bits) for i, n, _, bands, bits in signed]
    nodes = spark.createDataFrame(rows, "node long, n_shingles long, bands array<long>, bits binary")
    found = {r["node"]: r["component"] for r in neardup.families(nodes, 85).collect()}
    sizes = Counter(found.values())
    assert max(sizes.values()) <= 4
    assert all(found[i] == found[10_000 + i] for i in range(0, 2_000, 100))


def test_the_pipeline_drops_copies_from_four_fifths_up(spark):
    """A text and its start: 96 shingles, of which the shorter holds 79, 78 (0.81) or 76 (0.79)."""
    words = {i: [f"w{i}x{k}" for k in range(100)] for i in (1, 2, 3)}
    docs = [(i, " ".join(w)) for i, w in words.items()]
    docs += [(10 + i, " ".join(words[i][: n + 4])) for i, n in ((1, 79), (2, 78), (3, 76))]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, frame, "")
    assert {r["doc_id"] for r in kept.collect()} == {1, 2, 3, 13}
    assert neardup.drop_near_duplicates(frame).count() == 6


def test_near_duplicates_on_odd_documents(spark, odd_docs):
    rows = neardup.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    group = {r["doc_id"]: r["component_id"] for r in rows}
    assert group[8] == group[9] == group[3] == 3 and group[14] == 13 and group[5] == 5 and group[None] is None
    kept = neardup.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns and kept.where("doc_id IN (8, 9, 14)").count() == 0
    assert neardup.near_duplicates(odd_docs.limit(0)).count() == 0


def test_estimates_are_close_to_exact_similarities():
    random = np.random.default_rng(9)
    words = [f"w{x}" for x in random.integers(0, 5_000, 600)]
    a, b = (neardup.shingles(edited(random, words, n).encode()) for n in (0, 10))
    exact = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    bits = [neardup.kept_bits(neardup.minima(x)).reshape(-1).view(np.uint64).reshape(neardup.KEPT_BITS, -1) for x in (a, b)]
    assert abs(neardup.estimate(bits[0], bits[1][None])[0] - exact) < 0.12


def test_components_of_a_long_path(spark):
    path = [(i, i + 1) for i in range(0, 300)] + [(500, 501), (7, 7), (600, 600)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(path, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(301)}, 500: 500, 501: 500}
