"""Overlap with benchmark items against a plain search for every window."""

from __future__ import annotations

import random
import re

import pytest

from tallyhall.llm import benchmark_overlap
from tallyhall.llm.suffixes import suffix_order

# Made up for the test: few different words, so that passages repeat often.
RANDOM = random.Random(3)
SAY = lambda n: RANDOM.choices(["Red", "green", "blue", "ünï", "x1"], [5, 4, 3, 1, 1], k=n)
ITEMS = [("b", " ".join(SAY(30))), ("a", "-".join(SAY(12))), ("a", "red  GREEN"), (None, " ".join(SAY(11))), ("c", ""), ("d", None), ("e", "absent"), ("f", " ".join(SAY(120)))]
DOCS = [None, "", " .,! ", "red", "red, green blue", *[" ".join(SAY(n)) for n in (9, 200, 2000)]]
DOCS += [f"before {ITEMS[0][1]} after", f"{ITEMS[0][1]} {ITEMS[0][1]}", ITEMS[7][1][:300], DOCS[6]]


def plain(text, items):
    words = lambda t: re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    doc, hit, found = words(text), set(), set()
    for item, wanted in items:
        wanted = words(wanted)
        size = min(10, len(wanted))
        for window in {tuple(wanted[i : i + size]) for i in range(len(wanted) - size + 1)} if size else ():
            for i in range(len(doc) - size + 1):
                if tuple(doc[i : i + size]) == window:
                    hit.update(range(i, i + size))
                    found.add(item or "")
    return len(doc), len(hit), sorted(found)


@pytest.mark.parametrize("sent, part, shard", [(2_000_000, 10_000, 1 << 20), (30, 7, 100)])
def test_overlap_equals_a_plain_search(spark, monkeypatch, sent, part, shard):
    monkeypatch.setattr(benchmark_overlap, "SENT_WORDS", sent)
    monkeypatch.setattr(benchmark_overlap, "_PART_WORDS", part)
    monkeypatch.setattr(benchmark_overlap, "SHARD_WORDS", shard)
    docs = spark.createDataFrame([(i or None, t, "clash") for i, t in enumerate(DOCS)], "doc_id long, text string, items string").repartition(2)
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    got = {r["doc_id"]: tuple(r)[1:4] for r in benchmark_overlap.overlap(docs, items).collect()}
    assert got == {i or None: plain(t, ITEMS) for i, t in enumerate(DOCS)}
    left = {r["doc_id"] for r in benchmark_overlap.decontaminated(docs, items).collect()}
    assert left == {i or None for i, t in enumerate(DOCS) if not plain(t, ITEMS)[1]}


def test_matches_tell_where_a_passage_lies(spark):
    passage = " ".join(f"w{i}" for i in range(15))
    docs = spark.createDataFrame([(1, f"some words, {passage}.")], "doc_id long, text string")
    items = spark.createDataFrame([(7, f"{passage} and more"), (8, "other words")], "item_id long, text string")
    assert [tuple(m) for m in benchmark_overlap.overlap(docs, items).first()["matches"]] == [("7", 0, 2, 15)]


def test_empty_tables(spark):
    none, one = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert benchmark_overlap.overlap(none, items).count() == 0
    assert tuple(benchmark_overlap.overlap(one, items.limit(0)).first()) == (1, 2, 0, [], [])


def test_suffixes_are_in_order():
    import numpy as np

    drawn = np.random.default_rng(1)
    for n in (0, 1, 2, 7, 60, 300):
        for kinds in (1, 2, 6, 2**40):
            words = drawn.integers(0, kinds, n)
            assert suffix_order(words).tolist() == sorted(range(n), key=lambda i: words[i:].tolist())
