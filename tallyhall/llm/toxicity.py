"""Toxicity scores from a weighted lexicon.

The lexicon is learned from labelled documents: word beginnings that occur in
toxic ones far more often than in others, weighted by how much more often. All
texts are folded first, so that look-alike letters and digits written for
letters match the plain word. One Aho-Corasick automaton finds all entries in a
single pass over a text; phrases that clean documents use are exceptions, and
an entry inside one doesn't count. The weights found, divided by the text's
length, give the score.
"""

from __future__ import annotations

import math
import unicodedata
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.llm.common import materialise

# Cyrillic and Greek letters that look like the Latin letter beside them.
_LOOK_ALIKES = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o",
    "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o",
    "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i",
}
# Digits and signs written for letters. 1 stands for i and for l, so l becomes i too.
_WRITTEN_FOR = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "l": "i"}
_SPACES = {chr(c): " " for c in range(128) if not chr(c).isalnum()}
_FOLD = str.maketrans(_SPACES | _LOOK_ALIKES | _WRITTEN_FOR)

#: Labelled documents that a lexicon is fitted on, at most, per label.
SAMPLE_TOXIC, SAMPLE_CLEAN = 2_000, 4_000
_STEM = range(4, 13)  # letters of a word's beginning
_CANDIDATES = 4_000
_EVIDENCE = 15.0  # log-likelihood ratio, about one false entry in ten thousand
_ENOUGH = 3  # entries that explain a toxic document
_LEAST_GAIN = 0.01  # share of the toxic documents that a further entry must help to explain


def fold(text: str) -> str:
    """Lower-case text with look-alikes replaced and ASCII signs as spaces, a space in front."""
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text)
    return " " + text.lower().translate(_FOLD)


@dataclass(frozen=True)
class Lexicon:
    """Weights of word beginnings, exception phrases, and a logistic curve from density to score."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()
    slope: float = 2.0
    offset: float = -3.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for stem, weight in self.weights.items():
            found.add_word(" " + stem, (len(stem), weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 1, 0.0))
        found.make_automaton()
        return found


def density(folded: str, automaton: ahocorasick.Automaton) -> float:
    """Weight found per hundred words, on a logarithmic scale; short texts count as 20 words longer."""
    if not len(automaton):
        return 0.0
    hits, excepted = {}, []
    for end, (length, weight) in automaton.iter(folded + " "):
        if weight:
            hits[end - length] = max(weight, hits.get(end - length, 0.0))  # the strongest entry of a word
        else:
            excepted.append((end - length, end))
    excepted.sort()
    starts, reach = [a for a, _ in excepted], [0, *accumulate((b for _, b in excepted), max)]
    # A hit is excepted if a phrase that starts at or before it goes on past it.
    total = sum(w for at, w in hits.items() if reach[bisect_right(starts, at)] <= at)
    return math.log1p(100 * total / (len(folded.split()) + 20)) if total else 0.0


def _stems(folded: str) -> set[str]:
    return {w[:n] for w in set(folded.split()) for n in _STEM if n <= len(w)}


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each label that hold a stem, summed per task."""
    toxic, clean = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch.column(1), batch.column(2), strict=True):
            (toxic if label.as_py() else clean).update(_stems(fold(text.as_py())))
    terms = list(toxic)  # a stem must occur in toxic documents of some task to matter
    rest = [t for t in clean if t not in toxic]
    columns = [terms + rest, [toxic[t] for t in terms + rest], [clean[t] for t in terms + rest]]
    yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), *(pa.array(c, pa.int64()) for c in columns[1:])], ["stem", "toxic", "clean"])


def _choose(docs: list[tuple[int, frozenset[str]]]) -> list[str]:
    """Stems that explain the toxic documents, each time the one that most still unexplained ones have."""
    clean = Counter(s for label, stems in docs if not label for s in stems)
    open_ = [[stems, _ENOUGH] for label, stems in docs if label and stems]
    gain = Counter(s for stems, _ in open_ for s in stems)
    chosen, least = [], max(2.0, _LEAST_GAIN * len(open_))
    while gain:
        best = max(gain, key=lambda s: (gain[s] - 5 * clean[s], len(s), s))
        if gain[best] - 5 * clean[best] < least:
            break
        chosen.append(best)
        for doc in open_:
            if doc[1] and best in doc[0]:
                doc[1] -= 1
                if not doc[1]:
                    gain.subtract(doc[0])
        for s in [s for s in gain if gain[s] <= 0 or s.startswith(best) or best.startswith(s)]:
            del gain[s]
    return chosen


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a slightly regularised logistic regression."""
    design, w = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ w))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        w -= np.linalg.solve(hessian, design.T @ (p - y) + 0.1 * w)
    return float(w[0]), float(w[1])


def fit(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Learns a lexicon from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, toxic`` 0 or 1).

    At most SAMPLE_TOXIC toxic and SAMPLE_CLEAN clean labelled documents are
    used, drawn by a hash of their ids; of equal texts one is. Labels that are
    NULL or have no document are ignored. Without enough evidence the lexicon is
    empty, and every text scores the same.
    """
    known = labels.select(F.col("doc_id").alias("its"), "toxic").where("toxic is not null and its is not null").dropDuplicates(["its"])
    some = lambda label, n: known.where(F.col("toxic") == label).orderBy(F.xxhash64("its"), "its").limit(n)
    ids = some(1, SAMPLE_TOXIC).unionByName(some(0, SAMPLE_CLEAN))
    sample = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(ids), F.col("doc_id") == F.col("its"))
    sample = materialise(sample.select("doc_id", "text", "toxic").dropDuplicates(["text"]), "toxicity-sample")

    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n1, n0 = sizes.get(1, 0), sizes.get(0, 0)
    if not n1 or not n0:
        return Lexicon({})
    a, b = F.col("a"), F.col("b")
    rate, share = (a + b) / (n1 + n0), lambda k, n: F.greatest(k / n, F.lit(1e-12))
    ratio = 2 * (a * F.log(share(a, n1) / rate) + b * F.log(share(b, n0) / rate))
    stems = (
        sample.mapInArrow(_counts, "stem string, toxic long, clean long")
        .groupBy("stem").agg(F.sum("toxic").alias("a"), F.sum("clean").alias("b"))
        .where((a / n1 > 8 * b / n0) & (ratio >= _EVIDENCE))
        .orderBy(ratio.desc(), "stem").limit(_CANDIDATES).collect()
    )
    weight = {r.stem: math.log((r.a + 0.5) / (n1 + 1)) - math.log((r.b + 0.5) / (n0 + 1)) for r in stems}
    candidates = frozenset(weight)

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, phrases, words = [], [], []
            for text, label in zip(batch.column(1), batch.column(2), strict=True):
                split = fold(text.as_py()).split()
                hit = [any(w[:n] in candidates for n in _STEM) for w in split]
                found.append(sorted(_stems(" ".join(w for w, h in zip(split, hit, strict=True) if h)) & candidates))
                pairs = {f"{v} {w}" for v, w, h, k in zip(split, split[1:], hit, hit[1:], strict=False) if h != k}
                phrases.append([] if label.as_py() else sorted(pairs))
                words.append(len(split))
            lists = (pa.array(x, pa.list_(pa.string())) for x in (found, phrases))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2).cast(pa.int32()), *lists], ["doc_id", "toxic", "stems", "phrases"])

    seen = sample.mapInArrow(evidence, "doc_id long, toxic int, stems array<string>, phrases array<string>").orderBy("doc_id").collect()
    chosen = _choose([(r.toxic, frozenset(r.stems)) for r in seen])
    phrases = Counter(p for r in seen for p in r.phrases)
    starts = tuple(chosen)
    exceptions = tuple(sorted(p for p, n in phrases.items() if n >= 3 and any(w.startswith(starts) for w in p.split())) if starts else ())
    lexicon = Lexicon({s: weight[s] for s in chosen}, exceptions)

    points = sample.select("toxic", _per_text(F.col("text"), lexicon, curve=False).alias("x")).collect()
    slope, offset = _logistic(np.array([p.x for p in points]), np.array([p.toxic for p in points], float))
    return Lexicon(lexicon.weights, exceptions, slope, offset)


def _per_text(text: Column, lexicon: Lexicon, curve: bool) -> Column:
    @F.arrow_udf("double")
    def value(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = lexicon.automaton()
        for batch in texts:
            x = np.array([density(fold(t.as_py() or ""), automaton) for t in batch], float)
            yield pa.array(1 / (1 + np.exp(-(lexicon.slope * x + lexicon.offset))) if curve else x)

    return value(text)


def score(text: Column, lexicon: Lexicon) -> Column:
    """Score from 0 to 1 of every whole text, higher if likelier toxic; NULL counts as empty."""
    return _per_text(text, lexicon, curve=True)
