"""Judges documents by how much of their text is content.

A linear-chain conditional random field labels every line as content or
boilerplate: features of a line speak for either, and neighbouring lines tend to
be alike. The Viterbi algorithm finds the likeliest labels, and a document is
kept if at least half of its words are in lines of content. The field is fitted
on labelled documents, whose lines take the document's label. So that it learns
where labels change, runs of lines of low quality are also set into good texts.

Repetition, symbols and length are counted as well, and reject the plainest
cases.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents of low and of good quality that the field is fitted on, at most.
SAMPLE_DOCS = (500, 2_000)
#: Lines in a training sequence, at most; longer texts make several.
SEQUENCE_LINES = 32
#: Documents with fewer words, or a larger share of words in repeated three-word windows, are rejected.
LEAST_WORDS, MOST_REPEATED = 50, 0.5
CONTENT_SHARE = 0.5

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
_KINDS = np.stack([
    _SYMBOLS,
    np.isin(np.arange(256), range(65, 91)),
    np.isin(np.arange(256), range(48, 58)),
    np.isin(np.arange(256), list(b"!?")),
    np.isin(np.arange(256), list(b"/\\{}[]()=_;:\"@")),
]).astype(np.float64)
_FEATURES = 2 * len(_KINDS) + 7


def repeated_words(words: list[bytes]) -> int:
    """Words in three-word windows that occur at least twice, the first occurrence included."""
    if len(words) < 4:
        return 0
    known: dict[bytes, int] = {}
    ids = np.array([known.setdefault(w, len(known)) for w in words])
    pairs = np.unique(ids[:-1] * len(known) + ids[1:], return_inverse=True)[1]
    windows, counts = np.unique(pairs[:-1] * len(known) + ids[2:], return_inverse=True, return_counts=True)[1:]
    again = counts[windows] > 1
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[i : len(words) - 2 + i] |= again
    return int(covered.sum())


def lines(text: bytes) -> tuple[np.ndarray, np.ndarray, int]:
    """Features and numbers of words of a text's lines with a word, and how many of them repeat an earlier one."""
    seen: set[bytes] = set()
    rows, words, repeats = [], [], 0
    for line in text.split(b"\n"):
        split = line.split()
        if split:
            n, same = len(split), sum(map(eq, split, split[1:]))
            again = line in seen
            seen.add(line)
            repeats += again
            counts = np.bincount(np.frombuffer(line, np.uint8), minlength=256)
            rows.append((counts, same, again))
            words.append(n)
    if not rows:
        return np.zeros((0, _FEATURES)), np.zeros(0), 0
    counts = np.array([r[0] for r in rows])
    sizes, n = counts[:, ~_SPACE].sum(axis=1), np.array(words)
    shares = (counts @ _KINDS.T) / sizes[:, None]
    length = sizes / n
    same = np.array([r[1] for r in rows]) / n
    extra = np.stack([np.ones(len(n)), [r[2] for r in rows], n < 5, length > 15, length < 3, same > 0.15, same > 0.5], 1)
    return np.hstack([shares > 0.08, shares > 0.3, extra]).astype(float), n, repeats


@dataclass(frozen=True)
class LineField:
    """Weights of line features, and of moving between labels; label 1 is content."""

    weights: np.ndarray
    moves: np.ndarray

    def labels(self, features: np.ndarray) -> np.ndarray:
        """The likeliest sequence of labels (Viterbi)."""
        speaks = (features @ self.weights).tolist()
        (m00, m01), (m10, m11) = self.moves.tolist()
        bad, good, back = 0.0, speaks[0], []
        for s in speaks[1:]:
            from_good = (good + m10 > bad + m00, good + m11 >= bad + m01)
            back.append(from_good)
            bad, good = (good + m10 if from_good[0] else bad + m00), (good + m11 if from_good[1] else bad + m01) + s
        label = good >= bad
        out = [label]
        for from_good in reversed(back):
            label = from_good[label]
            out.append(label)
        return np.array(out[::-1])


def _with_insertions(texts: list[tuple[np.ndarray, int]], seed: int = 7) -> list[tuple[np.ndarray, np.ndarray]]:
    """Training sequences with a label for each line: all texts in parts, and the parts of
    low quality once more, cut into runs of any length, each somewhere inside a part of good quality."""
    parts = [(x[i : i + SEQUENCE_LINES], label) for x, label in texts for i in range(0, len(x), SEQUENCE_LINES)]
    found = [(x, np.full(len(x), label)) for x, label in parts]
    good, rng = [x for x, label in parts if label], np.random.default_rng(seed)
    for x, label in parts:
        while not label and good and len(x):
            host, n = good[rng.integers(len(good))], rng.integers(1, SEQUENCE_LINES)
            at = rng.integers(len(host) + 1)
            labels = np.ones(len(host) + len(x[:n]), int)
            labels[at : at + len(x[:n])] = 0
            found.append((np.concatenate([host[:at], x[:n], host[at:]]), labels))
            x = x[n:]
    return found


def _train(sequences: list[tuple[np.ndarray, np.ndarray]], steps: int = 150, rate: float = 0.1, penalty: float = 1.0) -> LineField:
    """Maximises the likelihood of the lines' labels, by gradient steps of adaptive size."""
    longest = max(len(x) for x, _ in sequences)
    x, inside = np.zeros((len(sequences), longest, _FEATURES)), np.zeros((len(sequences), longest), bool)
    y, given = np.zeros(inside.shape), np.zeros((2, 2))
    for i, (rows, labels) in enumerate(sequences):
        x[i, : len(rows)], inside[i, : len(rows)], y[i, : len(rows)] = rows, True, labels
        np.add.at(given, (labels[:-1], labels[1:]), 1)
    values = np.zeros(_FEATURES + 4)
    first, second = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        moves = values[_FEATURES:].reshape(2, 2)
        speaks = np.stack([np.zeros(inside.shape), x @ values[:_FEATURES]], 2)
        forward, backward = np.zeros_like(speaks), np.zeros_like(speaks)
        forward[:, 0] = speaks[:, 0]
        for t in range(1, longest):
            forward[:, t] = np.logaddexp.reduce(forward[:, t - 1, :, None] + moves, axis=1) + speaks[:, t]
        for t in range(longest - 2, -1, -1):
            ahead = np.logaddexp.reduce(moves + (speaks[:, t + 1] + backward[:, t + 1])[:, None], axis=2)
            backward[:, t] = np.where(inside[:, t + 1, None], ahead, 0)
        both = forward + backward
        total = np.logaddexp.reduce(both, axis=2)
        share = np.where(inside, np.exp(both[:, :, 1] - total), 0)
        pair = forward[:, :-1, :, None] + moves + (speaks[:, 1:] + backward[:, 1:])[:, :, None] - total[:, 1:, None, None]
        expected = np.exp(pair)[inside[:, 1:]].sum(axis=0)
        slope = np.concatenate([((y - share)[:, :, None] * x).sum(axis=(0, 1)), (given - expected).ravel()])
        slope = (slope - penalty * values) / len(sequences)
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        values = values + rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return LineField(values[:_FEATURES], values[_FEATURES:].reshape(2, 2))


def fit(docs: DataFrame, labels: DataFrame) -> LineField:
    """Fits the field on ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, quality`` 0 or 1).

    At most SAMPLE_DOCS documents are used, drawn by a hash of their ids, with all
    of their lines. Without documents of both labels, the field takes every line
    for content.
    """
    known = labels.select(F.col("doc_id").alias("its"), "quality").where("quality is not null and its is not null").dropDuplicates(["its"])
    some = lambda label: known.where(F.col("quality") == label).orderBy(F.xxhash64("its"), "its").limit(SAMPLE_DOCS[label])
    sample = docs.join(F.broadcast(some(0).unionByName(some(1))), F.col("doc_id") == F.col("its")).select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary"), F.col("quality").cast("int")
    )

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [lines(t.as_py() or b"")[0].astype(np.float32).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary()), batch.column(2)], ["doc_id", "rows", "label"])

    rows = sample.mapInArrow(features, "doc_id long, rows binary, label int").where("length(rows) > 0").orderBy("doc_id", "rows").collect()
    if len({r.label for r in rows}) < 2:
        return LineField(np.eye(1, _FEATURES, 2 * len(_KINDS))[0], np.zeros((2, 2)))
    return _train(_with_insertions([(np.frombuffer(r.rows, np.float32).reshape(-1, _FEATURES), r.label) for r in rows]))


def judge(docs: DataFrame, field: LineField) -> DataFrame:
    """Counts and verdict for every document (``doc_id, text``; other columns are ignored).

    ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` (long),
    ``base_failed``, ``content_share`` of the words, and ``kept``. A NULL, empty
    or blank text has no words and is rejected. Texts are read whole, however long;
    repeated rows are judged alike, and an empty table gives an empty result.
    """
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    schema = "doc_id long, " + ", ".join(f"{n} long" for n in names) + ", content_share double"

    def counts(text: bytes) -> tuple:
        words, data = text.split(), np.frombuffer(text, np.uint8)
        features, sizes, repeats = lines(text)
        chars = np.count_nonzero(((data & 0xC0) != 0x80) & ~_SPACE[data])
        share = float(sizes[field.labels(features)].sum() / len(words)) if words else 0.0
        return len(words), chars, np.count_nonzero(_SYMBOLS[data]), repeats, repeated_words(words), share

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [counts(t.as_py() or b"") for t in batch.column(1)]
            columns = [pa.array([r[i] for r in rows], pa.int64() if i < 5 else pa.float64()) for i in range(6)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *names, "content_share"])

    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(judged, schema)
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("content_share") >= CONTENT_SHARE))
