"""Collocations against plain counting of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tallyhall.llm import collocations

# Made up for the test: few different words, signs and breaks of all kinds, two languages that share words.
RANDOM = random.Random(5)
WORDS = ["the", "The", "new", "york", "York", "times", "(a)", "ünï", "x\x1cy", "\xa0"]
ENDS = [" ", " ", " ", " ", "  ", "\t", ", ", ".\n", "\n\n", "!?"]
TEXTS = [("".join(RANDOM.choice(WORDS) + RANDOM.choice(ENDS) for _ in range(n)), lang) for n in (3, 40, 900, 300) for lang in ("en", "de", None)]
TEXTS += [("new york times " * 30, "en"), (None, "en"), ("", "fr"), ("...", "fr"), ("new new new new " * 5, "und")]


def plain(rows, longest, least, hidden, top):
    counts, sizes = Counter(), Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    inside = lambda a, b: len(b) > len(a) and any(b[i : i + len(a)] == a for i in range(len(b)))
    kept = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    ranked = []
    for (lang, *words), a in kept.items():
        if any(q[0] == lang and inside(words, list(q[1:])) and 100 * f >= hidden * a for q, f in kept.items()):
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[lang, *words[:k]], counts[lang, *words[k:]]
            cuts.append((10**6 * a * a // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        ranked.append((lang, -score, -a, " ".join(words).encode(), left, right))
    places, out = Counter(), set()
    for lang, score, a, phrase, left, right in sorted(ranked):
        places[lang] += 1
        if places[lang] <= top:
            out.add((lang, places[lang], phrase.decode(), -a, left, right, sizes[lang], -score))
    return out


@pytest.mark.parametrize("shard, options", [(1 << 21, (3, 10, 50, 2000)), (50, (3, 10, 50, 5)), (200, (4, 2, 80, 2000))])
def test_collocations_equal_plain_counting(spark, monkeypatch, shard, options):
    monkeypatch.setattr(collocations, "SHARD_WORDS", shard)
    docs = spark.createDataFrame([(*t, 7) for t in TEXTS], "text string, lang string, phrase int").repartition(3)
    got = [tuple(r) for r in collocations.collocations(docs, *options).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(TEXTS, *options)


def test_no_words_give_no_rows(spark):
    docs = spark.createDataFrame([(None, "en"), (" . ", None)], "text string, lang string")
    assert collocations.collocations(docs).count() == 0
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_only_phrases_to_extend_keep_their_places(spark, monkeypatch):
    placed, frequent = [], collocations._frequent
    monkeypatch.setattr(collocations, "_frequent", lambda rows, key, least: placed.append(key) or frequent(rows, key, least))
    docs = spark.createDataFrame(TEXTS, "text string, lang string")
    lengths = {len(r.words) for r in collocations.phrases(docs, 3, 10).collect()}
    assert lengths == {1, 2, 3} and len(placed) == 2
