"""Mixing sources to target weights.

The words of each source, its documents laid end to end, are packed into blocks
of a fixed length. The mix is a list of slots, each filled with one block:

1. a source's target says how many slots it fills; their numbers in the output
   shards are drawn from a multinomial distribution, whose total is fixed by
   the target, so that shards vary and the whole mix doesn't;
2. a source's slots run through its blocks in the order of a pseudorandom
   permutation of the block numbers, a new one for every pass;
3. slots and blocks meet in a join on source and block number;
4. the slots of a shard, whatever their sources, take their places in it by
   another permutation.

A shard is written as the list of its blocks, each with the pieces of documents
that it holds, in order: training reads a shard from front to back.

Everything depends on ids, sizes and the seed alone, so that a rerun, or a task
repeated after a lost executor, gives the same mix. Documents are dealt into
buckets of bounded expected size before their offsets are summed, so that no
source, however large, is ordered in one task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.llm.common import materialise, word_count
from tallyhall.session import scratch_path

_DOCS_PER_BUCKET = 5_000
#: Slots that a task makes, about, and slots that are stored together in order.
_SLOTS_PER_TASK, _RUN = 65_536, 1_024


def water_fill(sizes: Sequence[float], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Shares of ``total`` by weight, none above ``most`` times its size; what
    that cuts off is shared again by weight among the others."""
    shares, open_, left = [0.0] * len(sizes), set(range(len(sizes))), total
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] >= most * sizes[i]]
        for i in full or open_:
            shares[i] = float(most * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        left -= sum(shares[i] for i in full)
        open_ -= set(full)
    return shares


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Images of ``index`` under a pseudorandom permutation of 0..size-1 for each key.

    A four-round Feistel network permutes the next power of four; values that
    fall outside are sent through again until they fall inside.
    """
    size, key = size.astype(np.uint64), key.astype(np.uint64)
    half = np.maximum(1, np.ceil(np.log2(np.maximum(2, size.astype(np.float64) + 1)) / 2)).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        h, m, k = half[todo], mask[todo], key[todo]
        left, right = out[todo] >> h, out[todo] & m
        for step in range(1, 5):
            mixed = (right + k * np.uint64(2 * step + 1)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & m)
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= size[todo]]
    return out.astype(np.int64)


def source_targets(docs: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """One row per source: ``source, source_size, n_docs, src, target``.

    Sources in code-point order, NULL last, take the weights in turn. The
    driver sees one row per source.
    """
    sums = docs.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    rows = sorted(sums, key=lambda r: (r.source is None, r.source or ""))
    targets = water_fill(
        [r["size"] for r in rows],
        [weights[i % len(weights)] for i in range(len(rows))],
        share * sum(r["size"] for r in rows),
        most,
    )
    return docs.sparkSession.createDataFrame(
        [(r.source, r["size"], r.n, i, t) for i, (r, t) in enumerate(zip(rows, targets, strict=True))],
        "source string, source_size long, n_docs long, src int, target double",
    )


def _slots(targets: DataFrame, block: int, shard_slots: int, seed: int) -> DataFrame:
    """One row per slot: ``shard, slot`` (its place there), ``src, pass, block, most`` (words it may take)."""
    total = targets.select(F.sum(F.ceil(F.col("target") / block))).first()[0] or 0
    shards = max(1, -(-int(total) // shard_slots))

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                if r.source_size and round(r.target):
                    passes, rest = divmod(round(r.target), r.source_size)
                    blocks, more = -(-r.source_size // block), -(-rest // block)
                    drawn = np.random.default_rng([seed, r.src]).multinomial(passes * blocks + more, [1 / shards] * shards)
                    yield pd.DataFrame(
                        {
                            "shard": np.arange(shards),
                            "src": r.src,
                            "blocks": blocks,
                            "first": np.cumsum(drawn) - drawn,
                            "n": drawn,
                            "last": passes * blocks + more - 1 if more else -1,
                            "last_words": rest - (more - 1) * block if more else block,
                        }
                    )

    @F.arrow_udf("long")
    def image(index: pa.Array, size: pa.Array, key: pa.Array) -> pa.Array:
        return pa.array(permuted(*(x.to_numpy(zero_copy_only=False) for x in (index, size, key))))

    drawn = (
        targets.mapInPandas(counts, "shard long, src int, blocks long, first long, n long, last long, last_words long")
        .where("n > 0")
        .withColumn("upto", F.sum("n").over(Window.partitionBy("shard").orderBy("src")))
        .withColumn("held", F.sum("n").over(Window.partitionBy("shard")))
        # These few rows become many: a stated number of tasks isn't merged.
        .repartition(int(total) // _SLOTS_PER_TASK + 1, "shard", "src")
        .withColumn("of_source", F.explode(F.expr("sequence(first, first + n - 1)")))
        .withColumn("pass", F.expr("cast(of_source div blocks as int)"))
    )
    key = lambda *parts: F.xxhash64(*parts, F.lit(seed)).bitwiseAND(F.lit((1 << 62) - 1))
    return drawn.select(
        "shard", image(F.expr("upto - n + of_source - first"), "held", key("shard")).alias("slot"), "src", "pass",
        image(F.col("of_source") % F.col("blocks"), "blocks", key("src", "pass")).alias("block"),
        F.when(F.col("of_source") == F.col("last"), F.col("last_words")).otherwise(block).alias("most"),
    )


def pack(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    block: int = 128,
    shard_slots: int = 65_536,
    seed: int = 7,
) -> tuple[DataFrame, DataFrame]:
    """Mixes documents (``doc_id, source, size`` in words) to target weights.

    Returns the targets (see :func:`source_targets`) and the filled slots:
    ``shard, slot, src, pass, pieces``, where ``slot`` counts from 0 in each shard and
    ``pieces`` lists ``doc_id, start, words`` in the order of the block; ``start``
    counts words from the document's beginning. The mix holds
    ``share`` times all words; no source is taken more than ``most`` times
    (2 at most). Each source's placed words differ from its target by less than
    one block. A NULL or negative size counts 0; documents of size 0 and an
    empty table fill no slots; rows sharing a doc_id are placed one by one
    under that id.
    """
    size = F.greatest(F.coalesce(F.col("size"), F.lit(0)), F.lit(0)).cast("long")
    docs = materialise(docs.select("doc_id", F.col("source").cast("string").alias("source"), size.alias("size")), "mix-sizes")
    targets = source_targets(docs, weights, share, most)
    known = targets.select(F.col("source").alias("its"), "src", "n_docs")
    dealt = docs.where("size > 0").join(F.broadcast(known), F.col("source").eqNullSafe(F.col("its"))).select(
        "doc_id", "size", "src", F.expr(f"pmod(xxhash64(doc_id), n_docs div {_DOCS_PER_BUCKET} + 1)").alias("bucket")
    )
    starts = (
        dealt.groupBy("src", "bucket").agg(F.sum("size").alias("words"))
        .withColumn("base", F.sum("words").over(Window.partitionBy("src").orderBy("bucket")) - F.col("words"))
        .drop("words")
    )
    within = Window.partitionBy("src", "bucket").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    laid = (
        dealt.withColumn("upto", F.sum("size").over(within))
        .join(starts, ["src", "bucket"])
        .withColumn("at", F.col("base") + F.col("upto") - F.col("size"))
    )
    piece = F.struct(
        F.expr(f"greatest(at - block * {block}, 0)").alias("from"), "doc_id", F.expr(f"greatest(block * {block} - at, 0)").alias("start"),
        F.expr(f"least(at + size, (block + 1) * {block}) - greatest(at, block * {block})").alias("words"),
    )
    # A block has no more pieces than words.
    blocks = (
        laid.withColumn("block", F.explode(F.expr(f"sequence(at div {block}, (at + size - 1) div {block})")))
        .groupBy("src", "block").agg(F.collect_list(piece).alias("pieces"))
    )
    taken = F.transform(
        F.filter(F.array_sort("pieces", lambda a, b: (a["from"] - b["from"]).cast("int")), lambda p: p["from"] < F.col("most")),
        lambda p: F.struct(p["doc_id"].alias("doc_id"), p["start"].alias("start"), F.least(p["words"], F.col("most") - p["from"]).alias("words")),
    )
    # The slots come from a table of a few rows, which doesn't tell the optimizer how many they are: without
    # the hint it would broadcast them.
    filled = _slots(targets, block, shard_slots, seed).hint("merge").join(blocks, ["src", "block"])
    return targets, filled.select("shard", "slot", "src", "pass", taken.alias("pieces"))


def write_shards(slots: DataFrame, path: str) -> DataFrame:
    """Writes filled slots as Parquet to a new folder and returns them as stored.

    Every file holds whole runs of a shard's slots in order, so that no task
    orders a shard alone."""
    run = F.expr(f"slot div {_RUN}")
    slots.repartition("shard", run).sortWithinPartitions("shard", "slot").write.parquet(path)
    return slots.sparkSession.read.schema(slots.schema).parquet(path)


def placements(slots: DataFrame) -> DataFrame:
    """One row per piece of a document in a slot: ``shard, slot, pass, place`` in the block, ``doc_id, start, words``."""
    return slots.select("shard", "slot", "pass", F.posexplode("pieces").alias("place", "piece")).select("shard", "slot", "pass", "place", "piece.*")


def mix(docs: DataFrame, **settings) -> tuple[DataFrame, DataFrame]:
    """The targets and the :func:`placements` of the mix; see :func:`pack`."""
    targets, slots = pack(docs, **settings)
    return targets, placements(slots)


_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def excerpts(text: str, pieces: list[tuple[int, int]]) -> list[str]:
    """Each piece (first word, number of words) of a text."""
    words = [m.span() for m in _WORD.finditer(text)]
    found = (words[start : start + n] for start, n in pieces)
    return [text[part[0][0] : part[-1][1]] if part else "" for part in found]


def excerpt(text: str, pieces: list[tuple[int, int]]) -> str:
    """The pieces (first word, number of words, in order) of a text, with the white space inside them."""
    words = [m.span() for m in _WORD.finditer(text)]
    joined: list[list[int]] = []
    for start, n in pieces:
        if joined and joined[-1][1] == start:
            joined[-1][1] += n
        else:
            joined.append([start, start + n])
    if joined == [[0, len(words)]]:
        return text
    return "\n".join(text[words[a][0] : words[b - 1][1]] for a, b in joined)


def block_texts(slots: DataFrame, docs: DataFrame) -> DataFrame:
    """The text of every filled slot: ``shard, slot, text``, its pieces a line end apart.

    ``docs`` are the documents (``doc_id, text``) that were packed. One of several
    rows with the same id gives the text for all."""

    @F.arrow_udf("array<string>")
    def cut(texts: pa.Array, pieces: pa.Array) -> pa.Array:
        rows = ([(p["start"], p["words"]) for p in ps.as_py()] for ps in pieces)
        return pa.array([excerpts(t.as_py() or "", ps) for t, ps in zip(texts, rows, strict=True)], pa.list_(pa.string()))

    wanted = placements(slots).groupBy("doc_id").agg(F.collect_list(F.struct("start", "words", "shard", "slot", "place")).alias("of"))
    texts = docs.select(F.col("doc_id").alias("its"), "text").dropDuplicates(["its"]).join(wanted, F.col("its").eqNullSafe(F.col("doc_id")))
    each = texts.select(F.explode(F.arrays_zip("of", cut("text", "of").alias("text"))).alias("x")).select("x.of.*", "x.text")
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "text"))), lambda p: p["text"]), "\n")
    return each.groupBy("shard", "slot").agg(joined.alias("text"))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The documents (``doc_id, text, source`` and any others) as the mix takes them.

    A document appears once for every pass in which slots take words of it, with
    the text that they take; documents that no slot takes, and those without
    words, are left out. ``settings`` are those of :func:`pack`.
    """
    _, slots = pack(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), **settings)
    shards = write_shards(slots, scratch_path(docs.sparkSession, "mixed-shards"))
    taken = placements(shards).groupBy(F.col("doc_id").alias("__of"), F.col("pass").alias("__pass")).agg(
        F.sort_array(F.collect_list(F.struct("start", "words"))).alias("__pieces")
    )

    @F.arrow_udf("string")
    def text(texts: pa.Array, pieces: pa.Array) -> pa.Array:
        taken = ([(p["start"], p["words"]) for p in ps.as_py()] for ps in pieces)
        return pa.array([excerpt(t.as_py(), ps) for t, ps in zip(texts, taken, strict=True)], pa.string())

    joined = docs.join(taken, F.col("doc_id").eqNullSafe(F.col("__of")))
    return joined.withColumn("text", text("text", "__pieces")).select(*docs.columns)
