"""Phrases whose words occur together far more often than apart.

The documents' words are indexed in shards, each by the Burrows-Wheeler
transform of its words: for every suffix in order, the word before it. In that
order, the occurrences of a phrase are one interval, and those of the phrase
with a word before it are found from the transform alone. So a shard counts all
phrases of a length at once, from those of one word less.

The counts are summed over all shards after each length. Only phrases that are
frequent in the whole corpus go back to the shards to be extended, to the left
and to the right: a longer one cannot be more frequent than its parts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.llm.common import materialise, pack, unpack
from tallyhall.llm.suffixes import suffix_order

#: Words in a shard, about; a longer document is a shard of its own.
SHARD_WORDS = 1 << 20
#: A phrase is known by the first shard that has it and its place there, in one
#: number: 20 bits for the task, 12 for its shards, 31 for the place.
_SHARD_BITS, _PLACE_BITS = 12, 31
_PARTS = 64

_BREAK = b"A"  # stands for punctuation and line ends, as texts are in lower case by then
_SIGNS = bytes(65 if c in b".,;:!?\n\v\f\r" else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))
_SCHEMA = pa.schema([
    ("shard", pa.int64()), ("bwt", pa.binary()), ("words", pa.list_(pa.binary())), ("langs", pa.list_(pa.string())), ("counts", pa.list_(pa.int64())),
])


def transform(words: np.ndarray, kinds: int) -> np.ndarray:
    """The word before each suffix of ``words``, by the suffixes' order.

    Negative numbers are breaks; they count as ``kinds``, which no word reaches.
    """
    apart = words.copy()
    apart[words < 0] = kinds + np.arange(np.count_nonzero(words < 0))
    return np.minimum(apart[suffix_order(apart) - 1], kinds)


def _index(docs: DataFrame) -> DataFrame:
    """One row per shard: its transform, and each word with its language and count."""

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, number = TaskContext.get().partitionId(), count()
        codes, taken, ids, known = [], 0, count(), {}

        def shard() -> pa.RecordBatch:
            n = next(number)
            if n >> _SHARD_BITS:
                raise ValueError(f"One task has over {1 << _SHARD_BITS} shards; repartition the documents first")
            joined = np.concatenate(codes)
            joined = joined[(joined >= 0) | (np.append(0, joined[:-1]) >= 0)]  # one break is enough
            rows = sorted((i, word, lang) for lang, words in known.items() for word, i in words.items() if i >= 0)
            row = {
                "shard": task << _SHARD_BITS | n, "bwt": pack(transform(joined, len(rows))),
                "words": [w for _, w, _ in rows], "langs": [lang for _, _, lang in rows],
                "counts": np.bincount(joined[joined >= 0], minlength=len(rows)),
            }
            return pa.RecordBatch.from_pylist([row], _SCHEMA)

        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1), strict=True):
                found = (text.as_py() or b"").translate(_SIGNS).replace(_BREAK, b" A ").split()
                if (lang := lang.as_py()) not in known:
                    known[lang] = defaultdict(ids.__next__, {_BREAK: -1})
                codes.append(np.fromiter(map(known[lang].__getitem__, found), np.int64, len(found)))
                codes.append(np.array([-1]))
                taken += len(found)
                if taken >= SHARD_WORDS:
                    yield shard()
                    codes, taken, ids, known = [], 0, count(), {}
        if taken:
            yield shard()

    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    schema = "shard long, bwt binary, words array<binary>, langs array<string>, counts array<long>"
    return docs.select(F.col("text").cast("binary"), lang.alias("lang")).mapInArrow(shards, schema)


def intervals(bwt: np.ndarray, longest: int, places: np.ndarray, phrases: np.ndarray) -> tuple[np.ndarray, ...]:
    """Phrases of ``longest + 1`` words whose parts of ``longest`` words are frequent: place, prefix, rest and count.

    A phrase's place counts the intervals of its length. ``places`` are those of
    the frequent phrases of ``longest`` words, and ``phrases`` the numbers they
    are known by; ``prefix`` and ``rest`` are such numbers, of the phrase
    without its last and without its first word.
    """
    kinds = int(bwt.max(initial=0))  # stands for breaks
    counts = np.bincount(bwt, minlength=kinds + 1)[:kinds]
    word = np.repeat(np.arange(kinds, dtype=np.int32), counts)  # that each suffix begins with; breaks come last
    after = np.argsort(bwt, kind="stable")[: len(word)].astype(np.int32)  # the suffix after that word
    interval = np.full(len(bwt), -1, np.int32)
    interval[: len(word)] = word
    for length in range(1, longest + 1):
        follows = interval[after]
        starts = np.append(True, (word[1:] != word[:-1]) | (follows[1:] != follows[:-1]))[: len(word)]
        if length < longest:
            interval[: len(word)] = np.cumsum(starts) - 1
    del word, follows
    known = np.full(int(interval.max(initial=-1)) + 2, -1)  # the last one is for suffixes that begin with a break
    known[places] = phrases
    first = np.flatnonzero(starts)
    prefix, rest = known[interval[first]], known[interval[after[first]]]
    found = (prefix >= 0) & (rest >= 0)
    return np.flatnonzero(found), prefix[found], rest[found], np.diff(np.append(first, len(after)))[found]


def _extended(index: DataFrame, known: DataFrame, longest: int) -> DataFrame:
    """Phrases of one word more than the ``known`` ones in each shard: ``shard, place, prefix, rest, n``."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                places, phrases = (batch.column(2)[row].values.field(i).to_numpy() for i in range(2))
                found = intervals(unpack(batch.column(1)[row].as_py()), longest, places, phrases)
                shard = np.full(len(found[0]), batch.column(0)[row].as_py())
                for i in range(0, len(shard), 100_000):
                    yield pa.RecordBatch.from_arrays([pa.array(c[i : i + 100_000]) for c in (shard, *found)], ["shard", "place", "prefix", "rest", "n"])

    given = known.groupBy("shard").agg(F.collect_list(F.struct("place", "phrase")).alias("known"))
    return index.select("shard", "bwt").join(given, "shard").mapInArrow(extend, "shard long, place long, prefix long, rest long, n long")


def _frequent(rows: DataFrame, key: list[str], least: int) -> DataFrame:
    """Those of the shards' phrases that occur ``least`` times in all, with their total ``f`` and number ``phrase``."""
    same = Window.partitionBy(*key)
    number = F.shiftleft("shard", _PLACE_BITS).bitwiseOR(F.col("place"))
    summed = rows.withColumn("f", F.sum("n").over(same)).withColumn("phrase", F.min(number).over(same)).where(F.col("f") >= least)
    return materialise(summed.select("shard", "place", *key, "f", "phrase"), "frequent-phrases")


def _counted(rows: DataFrame, least: int) -> DataFrame:
    """Like :func:`_frequent` for phrases that are not extended any more: each
    once and without its places, so that shards' counts are summed before they are dealt out."""
    summed = rows.groupBy("prefix", "rest").agg(F.sum("n").alias("f")).where(F.col("f") >= least)
    return summed.withColumn("phrase", F.monotonically_increasing_id())


def phrases(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """All phrases of up to ``longest`` words that occur ``least`` times in their language.

    ``phrase, lang, words, f, prefix, rest, heads, tails, n``: ``f`` counts the
    phrase; ``heads`` and ``tails`` its first and last 1, 2, ... words;
    ``n`` all words of the language; ``prefix`` and ``rest`` are the
    ``phrase`` numbers of those without its last and without its first word.
    Numbers are unique among phrases of one length.
    """
    index = materialise(_index(docs), "phrase-index", 8)
    listed = index.select("shard", F.posexplode(F.arrays_zip("langs", "words", "counts")).alias("place", "w"))
    listed = listed.select("shard", "place", F.col("w.langs").alias("lang"), F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
    sizes = listed.groupBy("lang").agg(F.sum("n").alias("n"))
    known = _frequent(listed, ["lang", "word"], least)
    once = lambda df: df.where(F.shiftleft("shard", _PLACE_BITS).bitwiseOR(F.col("place")) == F.col("phrase"))
    alone = F.array("f")
    none = F.lit(None).cast("long")
    shorter = once(known).join(sizes, "lang").select(
        "phrase", "lang", F.array(F.col("word").cast("string")).alias("words"), "f",
        none.alias("prefix"), none.alias("rest"), alone.alias("heads"), alone.alias("tails"), "n",
    )
    found = shorter
    for length in range(2, longest + 1):
        extended = _extended(index, known, length - 1)
        if length < longest:
            known = _frequent(extended, ["prefix", "rest"], least)
            counted = once(known)
        else:
            counted = _counted(extended, least)
        before = shorter.select(F.col("phrase").alias("prefix"), "lang", "words", "heads", "n")
        after = shorter.select(F.col("phrase").alias("rest"), F.element_at("words", -1).alias("last"), "tails")
        shorter = counted.join(before, "prefix").join(after, "rest").select(
            "phrase", "lang", F.array_append("words", F.col("last")).alias("words"), "f", "prefix", "rest",
            F.array_append("heads", F.col("f")).alias("heads"), F.array_append("tails", F.col("f")).alias("tails"), "n",
        )
        shorter = materialise(shorter, "phrases")
        found = found.unionByName(shorter)
    return found


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, hidden: int = 50, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words by how firmly their words belong together.

    Reads ``text`` and ``lang`` of ``docs``; other columns are ignored. A-Z
    count as a-z; punctuation and line ends break phrases. A phrase that occurs
    ``a`` times is cut after each of its words, into parts that occur ``l`` and
    ``r`` times; the lowest ``1000000 * a * a / (l * r)``, rounded down, is its
    score. Phrases that occur fewer than ``least`` times are left out, and those
    that belong to a longer one in at least ``hidden`` percent of cases.

    ``lang, rank, phrase, a, l, r, n, score``, by score, then ``a``, then phrase;
    ``n`` counts the language's words. NULL texts are empty, a NULL lang is
    ``und``; repeated rows count each time; without words the result is empty.
    """
    found = materialise(phrases(docs, longest, least), "phrases-found")
    wider = found.select(F.explode(F.array("prefix", "rest")).alias("phrase"), (F.size("words") - 1).alias("length"), F.col("f").alias("longer"))
    wider = wider.where("phrase is not null").groupBy("phrase", "length").agg(F.max("longer").alias("longer"))
    exact = lambda c: c.cast("decimal(38,0)")

    def cut(k):
        left, right = F.element_at("heads", k), F.element_at("tails", F.size("words") - k)
        whole = exact(F.lit(1_000_000)) * exact(F.col("f")) * exact(F.col("f"))
        return F.struct(F.call_function("div", whole, exact(left) * exact(right)).alias("score"), k.alias("k"), left.alias("l"), right.alias("r"))

    scored = (
        found.where(F.size("words") > 1).withColumn("length", F.size("words")).join(wider, ["phrase", "length"], "left")
        .where(F.coalesce(100 * F.col("longer") < hidden * F.col("f"), F.lit(True)))
        .withColumn("cut", F.array_min(F.transform(F.sequence(F.lit(1), F.size("words") - 1), cut)))
        .select("lang", F.array_join("words", " ").alias("phrase"), F.col("f").alias("a"), "cut.l", "cut.r", "n", "cut.score")
    )
    # First within parts of each language, so that a large one is not ranked by a single task.
    ranked = scored
    for within in ([F.pmod(F.xxhash64("phrase"), F.lit(_PARTS))], []):
        place = F.row_number().over(Window.partitionBy("lang", *within).orderBy(F.desc("score"), F.desc("a"), "phrase"))
        ranked = ranked.withColumn("rank", place).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
