"""Removes passages that repeat across documents.

Every run of three consecutive sentences is hashed; runs that occur again, in
another document or later in the same one, are repeats of their first
occurrence (in the document with the smallest id), and every sentence that such
a repeat covers is cut out. Where three sentences have under ten words, the run
goes on until it has ten.

A sentence of more than 16 words counts as several, so that long ones need not
repeat as a whole. Where it is split depends on the words around the place
alone, so that equal passages are split alike wherever they begin. A run that
ends inside a sentence, or holds such a split, has at least 16 words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.llm.common import materialise

RUN, SENTENCE_WORDS, LEAST_WORDS = 3, 16, 10
#: Of so many consecutive words in a long sentence, one at least begins a part.
PART_WORDS = 8

_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
_END = np.isin(np.arange(256), list(b".!?"))
# A random value for every byte, A-Z as a-z, and another one where it begins a word.
_VALUES = np.random.default_rng(11).integers(1, 2**63, (2, 256), dtype=np.uint64)
_VALUES[:, 65:91] = _VALUES[:, 97:123]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1), modulo 2**64."""
    out = np.ones(1, np.uint64)
    while len(out) < n:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), 2**64))])
    return out[:n]


class Sentences:
    """Splits texts into sentences and hashes runs of them, with one pass of array operations per text.

    The hash of a run is taken from running sums of byte values times powers of
    a base, so that its cost doesn't depend on the run's length. Case and the
    kind of white space don't count.
    """

    def __init__(self) -> None:
        self._up = self._down = np.ones(1, np.uint64)

    def split(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The byte at which each sentence begins, the number of the sentence before which its run ends, and the run's hash.

        The hash is 0 where the text ends before the run is complete.
        """
        data = np.frombuffer(text, np.uint8)
        space = _SPACE[data]
        first = ~space
        first[1:] &= space[:-1]
        words = np.flatnonzero(first)
        if not len(words):
            return words, words, np.empty(0, np.uint64)
        # A word begins a sentence after a word with an end sign, or after a line end.
        last = np.flatnonzero(~space & np.append(space[1:], True))
        lines = np.cumsum(data == 10)[words]
        opens = np.append(True, _END[data[last[:-1]]] | (np.diff(lines) > 0))
        heads = np.flatnonzero(opens)
        sizes = np.diff(heads, append=len(words))
        long = np.repeat(sizes > SENTENCE_WORDS, sizes)
        if len(heads) < RUN and not long.any():
            return words[heads], np.arange(len(heads)), np.zeros(len(heads), np.uint64)

        kept = ~space
        values = _VALUES[first[kept].astype(np.intp), data[kept]]
        if len(values) >= len(self._up):
            self._up, self._down = (_powers(x, 2 * len(values) + 1) for x in (_BASE, _INVERSE))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * self._up[: len(values)], dtype=np.uint64)])
        at = np.append(np.cumsum(kept)[words] - 1, len(values))
        if long.any():
            # The least hash of two words in every window begins a part.
            pairs = (sums[at[2:]] - sums[at[:-2]]) * self._down[at[:-2]]
            windows = np.lib.stride_tricks.sliding_window_view(pairs, PART_WORDS)
            parts = np.zeros(len(words), bool)
            parts[np.arange(len(windows)) + windows.argmin(axis=1)] = True
            parts &= long & ~opens
            opens = opens | parts
        else:
            parts = np.zeros(len(words), bool)
        units = np.flatnonzero(opens)
        starts = words[units]
        at = at[np.append(units, len(words))]
        word = np.append(units, len(words))
        ends = np.maximum(np.arange(len(units)) + RUN, np.searchsorted(word, units + LEAST_WORDS))
        # Runs with a split after their beginning.
        splits = np.cumsum(np.append(parts[units], [False, False]))
        inside = splits[np.minimum(ends, len(units))] > splits[:-2]
        ends = np.where(inside, np.maximum(ends, np.searchsorted(word, units + SENTENCE_WORDS)), ends)
        whole = ends <= len(units)
        ends = np.minimum(ends, len(units))
        begin = at[:-1]
        hashes = np.where(whole, (sums[at[ends]] - sums[begin]) * self._down[begin], np.uint64(0))
        return starts, ends, hashes

    def without(self, text: bytes, repeated: np.ndarray) -> tuple[bytes, int, int]:
        """A text without the sentences of repeated runs, and how many sentences and words that cut.

        ``repeated`` has the runs whose first occurrence is in another document.
        """
        starts, upto, hashes = self.split(text)
        _, firsts = np.unique(hashes, return_index=True)
        again = np.isin(hashes.astype(np.int64), repeated)
        again |= ~np.isin(np.arange(len(hashes)), firsts)
        again &= hashes != 0
        if not again.any():
            return text, 0, 0
        n = len(starts) + 1
        cut = np.cumsum(np.bincount(np.flatnonzero(again), minlength=n) - np.bincount(upto[again], minlength=n))[:-1] > 0
        ends = [*starts[1:].tolist(), len(text)]
        kept, gone = [text[: starts[0]]], []
        for a, b, c in zip(starts.tolist(), ends, cut.tolist(), strict=True):
            (gone if c else kept).append(text[a:b])
        return b"".join(kept), len(gone), len(b"".join(gone).split())


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id, text`` and any others) without repeated passages.

    Other columns stay as they are. ``removed_sentences`` and ``removed_words``
    are added, or replaced where the table has them. NULL, empty and short texts
    are unchanged. Rows sharing a doc_id count as one document. A row without
    doc_id loses all passages that other documents have.
    """
    schema = "doc_id long, runs array<long>"

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = Sentences().split
        for batch in batches:
            found = []
            for text in batch.column(1):
                own = np.unique(split(text.as_py() or b"")[2])
                found.append(own[own > 0].astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["doc_id", "runs"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    spans = materialise(texts.mapInArrow(hashed, schema), "passages-runs").select("doc_id", F.explode("runs").alias("run"))
    often = spans.groupBy("run").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first")).where("n > 1").drop("n")
    later = spans.join(often, "run").where(~F.col("doc_id").eqNullSafe(F.col("first")))
    later = later.groupBy(F.col("doc_id").alias("__in")).agg(F.collect_set("run").alias("__runs"))

    @F.arrow_udf("struct<text:binary,sentences:long,words:long>")
    def cleaned(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        without = Sentences().without
        for texts, repeated in batches:
            for at in range(0, len(texts), 256):
                some = zip(texts.slice(at, 256), repeated.slice(at, 256), strict=True)
                none = np.empty(0, np.int64)
                rows = [without(t.as_py(), r.values.to_numpy() if r.is_valid else none) if t.is_valid else (None, 0, 0) for t, r in some]
                columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.binary(), pa.int64(), pa.int64()))]
                yield pa.StructArray.from_arrays(columns, ["text", "sentences", "words"])

    joined = docs.join(later, F.col("doc_id").cast("long").eqNullSafe(F.col("__in")), "left")
    # Called nondeterministic, the function runs once for a row whatever is done with its results.
    cleaned = cleaned.asNondeterministic()
    new = joined.withColumn("__new", cleaned(F.col("text").cast("binary"), "__runs"))
    changed = {"text": F.col("__new.text").cast("string"), "removed_sentences": F.col("__new.sentences"), "removed_words": F.col("__new.words")}
    return new.withColumns(changed).drop("__in", "__runs", "__new")
