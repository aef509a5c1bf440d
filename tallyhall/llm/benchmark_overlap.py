"""Verbatim overlap of a corpus with benchmark items.

The documents are indexed in shards: the words of some thousand documents in a
row, and an array of all their suffixes in order. Every suffix of every item is
looked up in each shard by binary search, which gives the places that share its
first ten words; from there, matches are followed to their ends. A document
that holds ten words in a row of an item (or the whole of a shorter item) is
contaminated.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.llm.common import materialise
from tallyhall.llm.suffixes import suffix_order

#: Words in a row that an item and a document must share.
WINDOW = 10
#: Words in a shard, about; a longer document is a shard of its own.
SHARD_WORDS = 1 << 20
#: Item words (about 16 MB) that are sent to the tasks at a time.
SENT_WORDS = 2_000_000
#: Longer items are sent in parts, which overlap by a window less one word.
_PART_WORDS = 10_000

_SIGNS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
_INDEX = "shard long, doc_ids array<long>, doc_words binary, dictionary binary, words binary, suffixes binary"
_MATCHES = "array<struct<item_id: string, item_word: long, doc_word: long, n_words: long>>"


def words(text: bytes | None) -> list[bytes]:
    """Runs of digits, letters (A-Z as a-z) and non-ASCII signs."""
    return (text or b"").translate(_SIGNS).split()


def index(docs: DataFrame) -> DataFrame:
    """Suffix arrays over the words of ``docs`` (``doc_id, text``), one row per shard.

    The words are numbers: places in the shard's dictionary. Each document is
    followed by a number of its own, so that no match goes on into the next.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        kinds = [pa.int64(), pa.list_(pa.int64()), *[pa.binary()] * 4]
        schema = pa.schema(zip(["shard", "doc_ids", "doc_words", "dictionary", "words", "suffixes"], kinds, strict=True))
        numbers = count(TaskContext.get().partitionId() << 32)
        ids, codes, taken, known = [], [], 0, defaultdict(count().__next__)

        def shard() -> pa.RecordBatch:
            joined = np.concatenate([part for c in codes for part in (c, [-1])])
            joined[joined < 0] = len(known) + np.arange(len(codes))
            lengths = np.array([len(c) for c in codes], np.uint32)
            packed = joined.astype(np.uint32).tobytes(), suffix_order(joined).astype(np.uint32).tobytes()
            row = next(numbers), ids, lengths.tobytes(), b" ".join(known), *packed
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True))], schema)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                found = words(text.as_py())
                ids.append(doc_id.as_py())
                codes.append(np.fromiter(map(known.__getitem__, found), np.int64, len(found)))
                taken += len(found)
                if taken >= SHARD_WORDS:
                    yield shard()
                    ids, codes, taken, known = [], [], 0, defaultdict(count().__next__)
        if ids:
            yield shard()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(shards, _INDEX)


def places(corpus: np.ndarray, suffixes: np.ndarray, wanted: np.ndarray, starts: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes that begin with ``wanted[start : start + least]``, as a range of ``suffixes`` for each start."""
    low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(suffixes))
    for depth in range(least.max(initial=0)):
        open_ = np.flatnonzero((low < high) & (depth < least))
        word = wanted[starts[open_] + depth]
        bounds = []
        for right in (False, True):
            a, b = low[open_], high[open_]
            while (going := a < b).any():
                middle = (a + b) // 2
                at = corpus[np.minimum(suffixes[np.minimum(middle, len(suffixes) - 1)] + depth, len(corpus) - 1)]
                before = going & ((at <= word) if right else (at < word))
                a, b = np.where(before, middle + 1, a), np.where(going & ~before, middle, b)
            bounds.append(a)
        low[open_], high[open_] = bounds
    return low, high


def _matches(corpus: np.ndarray, suffixes: np.ndarray, wanted: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Matches that go on to neither side: start in ``wanted``, start in ``corpus``, words.

    ``wanted`` holds items that end at ``ends``.
    """
    lengths = np.diff(ends, prepend=0)
    own_start, own_end = np.repeat(ends - lengths, lengths), np.repeat(ends, lengths)
    least = np.minimum(WINDOW, own_end - own_start)
    starts = np.flatnonzero(np.arange(len(wanted)) + least <= own_end)
    low, high = places(corpus, suffixes, wanted, starts, least[starts])
    n = high - low
    start = np.repeat(starts, n)
    at = suffixes[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
    # What the word before also matches belongs to a match that began earlier.
    first = (start == own_start[start]) | (at == 0) | (wanted[start - 1] != corpus[at - 1])
    start, at = start[first], at[first]
    length, going = least[start], np.arange(len(start))
    while len(going):
        more = start[going] + length[going] < own_end[start[going]]
        going = going[more]
        going = going[wanted[start[going] + length[going]] == corpus[at[going] + length[going]]]
        length[going] += 1
    return start, at, length


def _parts(items: DataFrame) -> DataFrame:
    """``item_id, first, n, text``: the items' words, long items in several parts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(batch.column(0), batch.column(1), strict=True):
                found = words(text.as_py())
                for i in range(0, max(len(found) - WINDOW + 1, min(len(found), 1)), _PART_WORDS):
                    part = found[i : i + _PART_WORDS + WINDOW - 1]
                    rows.append((item.as_py(), i, len(part), b" ".join(part)))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            kinds = pa.string(), pa.int64(), pa.int64(), pa.binary()
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["item_id", "first", "n", "text"])

    named = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.col("text").cast("binary"))
    return named.mapInArrow(cut, "item_id string, first long, n long, text binary")


def _search(shards: DataFrame, parts: list[tuple[str, int, bytes]]) -> DataFrame:
    """``shard, place, doc_id, n_words, matches`` of every document with the given parts of items."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [text.split() for _, _, text in parts]
        ends = np.cumsum([len(w) for w in found], dtype=np.int64)
        begins = ends - [len(w) for w in found] if found else ends
        for batch in batches:
            for row in batch.to_pylist():
                known = {w: i for i, w in enumerate(row["dictionary"].split())}
                wanted = np.array([known.get(w, -1) for ws in found for w in ws], np.int64)
                corpus, suffixes, lengths = (np.frombuffer(row[c], np.uint32).astype(np.int64) for c in ("words", "suffixes", "doc_words"))
                starts, at, n = _matches(corpus, suffixes, wanted, ends)
                stops = np.cumsum(lengths + 1)
                doc, part = np.searchsorted(stops, at, side="right"), np.searchsorted(ends, starts, side="right")
                matches = [[] for _ in lengths]
                begin = stops - lengths - 1
                for d, p, s, a, k in zip(doc.tolist(), part.tolist(), (starts - begins[part]).tolist(), (at - begin[doc]).tolist(), n.tolist(), strict=True):
                    matches[d].append({"item_id": parts[p][0], "item_word": parts[p][1] + s, "doc_word": a, "n_words": k})
                kind = pa.list_(pa.struct([("item_id", pa.string()), ("item_word", pa.int64()), ("doc_word", pa.int64()), ("n_words", pa.int64())]))
                columns = [np.full(len(lengths), row["shard"]), np.arange(len(lengths)), pa.array(row["doc_ids"], pa.int64()), lengths, pa.array(matches, kind)]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], ["shard", "place", "doc_id", "n_words", "matches"])

    return shards.mapInArrow(search, f"shard long, place long, doc_id long, n_words long, matches {_MATCHES}")


def _covered(matches: Column) -> Column:
    """Document words inside any of the matches."""
    ranges = F.array_sort(F.transform(matches, lambda m: F.struct(m["doc_word"].alias("a"), (m["doc_word"] + m["n_words"]).alias("b"))))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("to"))
    longer = lambda so_far, r: F.struct(
        (so_far["n"] + F.greatest(r["b"] - F.greatest(r["a"], so_far["to"]), F.lit(0))).alias("n"), F.greatest(r["b"], so_far["to"]).alias("to")
    )
    return F.aggregate(ranges, start, longer, lambda total: total["n"])


def overlap(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_hit, items, matches`` for every row of ``docs`` (``doc_id, text``).

    ``items`` (``item_id, text``) are the benchmark's. ``matches`` lists the
    stretches that a document shares with an item and that go on to neither
    side, if they hold ten words or the item's all: ``item_id, item_word,
    doc_word, n_words``, counted from 0. (Items of over 10,000 words are matched
    in parts of so many.) ``n_hit`` counts the words inside of them, ``items``
    holds the item_ids in order.

    NULL, empty and blank texts have no words and match nothing. Rows with one
    item_id are one item, those without have the id ''. Every row of ``docs``
    gives one row, repeated ones too; other columns are ignored. Without items,
    nothing matches; without documents, the result is empty.
    """
    parts = materialise(_parts(items), "benchmark-parts")
    turns = int((parts.agg(F.sum("n")).first()[0] or 0) // SENT_WORDS) + 1
    shards = index(docs) if turns == 1 else materialise(index(docs), "benchmark-index", 16)
    turn = F.pmod(F.xxhash64("item_id", "first"), F.lit(turns))
    found = None
    for i in range(turns):
        sent = [(r["item_id"], r["first"], bytes(r["text"])) for r in parts.where(turn == i).collect()]
        some = _search(shards, sent)
        found = found.unionByName(some) if found else some
    if turns > 1:
        found = found.groupBy("shard", "place").agg(
            F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches")
        )
    held = F.array_sort(F.array_distinct("matches.item_id"))
    return found.select("doc_id", "n_words", _covered(F.col("matches")).alias("n_hit"), held.alias("items"), "matches")


def decontaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that share no stretch with an item; those without doc_id stay."""
    return docs.join(overlap(docs, items).where("n_hit > 0").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
