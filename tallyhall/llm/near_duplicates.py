"""Near-duplicate groups by MinHash.

A document is the set of its five-word shingles. Two documents are linked if
the sets' intersection is at least 75% of their union; groups are the connected
components of these links.

1. Every set gets 128 minima of universal hash functions, cut into 32 bands of
   4. Documents with equal sets are represented by the smallest id from here on.
2. Representatives that share a band are candidates. First, each is compared
   with the smallest id of its bands, which joins nearly all members of large
   families of copies. Then those of a band that still are in different groups
   are compared in blocks of bounded size, which only links leave.
3. Candidates whose minima agree often enough are checked on the full sets.
4. Alternating large-star and small-star steps turn links into components.

A pair at exactly 75% shares no band with a probability of 5e-6.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhall.llm.common import materialise

WIDTH, BANDS, ROWS = 5, 32, 4
#: Share of equal minima below which a pair is dropped unchecked: at a true
#: similarity of 0.75, fewer than 0.54 agree in two of ten million pairs.
AGREEMENT = 0.54
#: Shingles in a block of a band's members, about.
_BLOCK = 16_384
#: Links are checked exactly in Spark tasks that know the ids to read. Up to so
#: many ids (16 MB) are sent to every task; more are joined by a shuffle.
_IDS_SENT = 1_000_000

_SEEDS = np.random.default_rng(20_240_229).integers(1, 2**63, (2, BANDS * ROWS), dtype=np.uint64)
_MULTIPLY, _ADD = _SEEDS[0] * np.uint64(2) + np.uint64(1), _SEEDS[1]
_PLACES = np.random.default_rng(5).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingles(text: bytes | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's five-word shingles.

    Words are separated by ASCII white space; A-Z count as a-z. Fewer than five
    words are one shingle; no word is none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(WIDTH, len(words))
    n = len(words) - width + 1
    runs = np.full(n, width, np.uint64)
    for i in range(width):
        runs += hashes[i : i + n] * _PLACES[i]
    return np.unique(_mixed(runs))


def minima(items: np.ndarray) -> np.ndarray:
    """The smallest value of every hash function over a set, 32 bits each."""
    least = np.full(BANDS * ROWS, np.iinfo(np.uint64).max)
    for i in range(0, len(items), 512):
        hashed = np.multiply.outer(_MULTIPLY, items[i : i + 512])
        hashed += _ADD[:, None]
        np.minimum(least, hashed.min(axis=1), out=least)
    return least >> np.uint64(32)


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_key, bands, signature`` of every document."""
    schema = "doc_id long, n_shingles long, set_key binary, bands array<long>, signature binary"

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, bands, signatures = [], [], [], []
            for text in batch.column(1):
                items = shingles(text.as_py())
                counts.append(len(items))
                keys.append(xxhash.xxh3_128_digest(items.tobytes()))
                if len(items):
                    least = minima(items)
                    joined = (least.reshape(BANDS, ROWS) * _PLACES[:ROWS]).sum(axis=1, dtype=np.uint64) + _PLACES[ROWS : ROWS + BANDS]
                    bands.append(_mixed(joined).astype(np.int64))
                    signatures.append(least.astype(np.uint16).tobytes())
                else:
                    bands.append(np.empty(0, np.int64))
                    signatures.append(b"")
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "bands", "signature"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(sketch, schema)


@F.arrow_udf(T.DoubleType())
def _agreement(left: pa.Array, right: pa.Array) -> pa.Array:
    """Share of equal minima in two signatures."""
    a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint16).reshape(len(x), BANDS * ROWS) for x in (left, right))
    return pa.array((a == b).mean(axis=1), pa.float64())


@F.arrow_udf(T.BinaryType())
def _full_set(text: pa.Array) -> pa.Array:
    return pa.array([shingles(t.as_py()).tobytes() for t in text], pa.binary())


@F.arrow_udf(T.BooleanType())
def _linked(left: pa.Array, right: pa.Array) -> pa.Array:
    """Whether two full sets share at least 75% of their union."""
    out = []
    for a, b in zip(left, right, strict=True):
        x, y = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
        both = len(np.intersect1d(x, y, assume_unique=True))
        out.append(100 * both >= 75 * (len(x) + len(y) - both))
    return pa.array(out, pa.bool_())


def _columns(members: pa.ListScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, pa.StructArray]:
    """doc_id, component, size of the set and signature of a block's members, and all their fields."""
    rows = members.values
    ids, groups, sizes = (rows.field(i).to_numpy(zero_copy_only=False) for i in range(3))
    return ids, groups, sizes, np.frombuffer(b"".join(rows.field(3).to_pylist()), np.uint16).reshape(len(rows), -1), rows


def _near(left: tuple, right: tuple) -> Iterator[tuple[int, np.ndarray]]:
    """Each member of the left block, with those of the right one in other groups whose size and minima are close."""
    ids, groups, sizes, signatures, _ = left
    _, groups2, sizes2, signatures2, _ = right
    for i in range(len(ids)):
        near = (100 * np.minimum(sizes[i], sizes2) >= 75 * np.maximum(sizes[i], sizes2)) & (groups2 != groups[i])
        near = np.flatnonzero(near)
        if len(near):
            yield i, near[(signatures2[near] == signatures[i]).mean(axis=1) >= AGREEMENT]


@F.arrow_udf(T.ArrayType(T.LongType()))
def _with_partners(left: pa.Array, right: pa.Array) -> pa.Array:
    """Members of two blocks that are near one of the other block."""
    out = []
    for a, b in zip(left, right, strict=True):
        these, those = _columns(a), _columns(b)
        found = [(i, near) for i, near in _near(these, those) if len(near)]
        partners = np.unique(np.concatenate([near for _, near in found])) if found else []
        out.append(sorted({*(int(these[0][i]) for i, _ in found), *(int(those[0][j]) for j in partners)}))
    return pa.array(out, pa.list_(pa.int64()))


@F.arrow_udf(T.ArrayType(T.StructType().add("a", "long").add("b", "long")))
def _links_between(left: pa.Array, right: pa.Array) -> pa.Array:
    """Links between members of two blocks that are in different groups; one for each member and group is enough."""
    out = []
    for a, b in zip(left, right, strict=True):
        these, those = _columns(a), _columns(b)
        sets, sets2 = ([np.frombuffer(x, np.uint64) for x in side[4].field(4).to_pylist()] for side in (these, those))
        pairs = []
        for i, near in _near(these, those):
            own, done = sets[i], set()
            for j in near:
                if those[1][j] not in done:
                    both = np.count_nonzero(own[np.minimum(np.searchsorted(own, sets2[j]), len(own) - 1)] == sets2[j])
                    if 100 * both >= 75 * (len(own) + len(sets2[j]) - both):
                        done.add(those[1][j])
                        pairs.append({"a": int(these[0][i]), "b": int(those[0][j])})
        out.append(pairs)
    return pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))


def _sets(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """``doc_id, items``: the full shingle sets of the documents in ``ids``."""
    ids = materialise(ids.distinct(), "near-copies-ids")
    ids = F.broadcast(ids) if ids.count() <= _IDS_SENT else ids
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return materialise(texts.join(ids, "doc_id", "left_semi").select("doc_id", _full_set("text").alias("items")), "near-copies-sets")


def _links_apart(buckets: DataFrame, groups: DataFrame, sketched: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (``a, b``) between documents that share a band and are in different groups.

    In each band, those outside its largest group are compared with everyone.
    """
    placed = buckets.select("band", "doc_id", "n").join(groups, "doc_id")
    counts = placed.groupBy("band", "component").agg(F.count(F.lit(1)).alias("size"), F.sum("n").alias("n"))
    bands = counts.groupBy("band").agg(
        F.count(F.lit(1)).alias("groups"), F.sum("n").alias("items"), F.max(F.struct("size", "component", "n")).alias("main")
    )
    bands = bands.where("groups > 1").select("band", "items", "main")
    block = lambda items: F.expr(f"cast(pmod(xxhash64(doc_id), ({items}) div {_BLOCK} + 1) as int)")
    mixed = placed.join(bands, "band").select(
        "band", "doc_id", "component", "n",
        block("items").alias("block"),
        F.when(F.col("component") != F.col("main.component"), block("items - main.n")).alias("aside"),
    )
    mixed = materialise(mixed.join(sketched.select("doc_id", "signature"), "doc_id"), "near-copies-apart")

    def compared(rows: DataFrame, fields: list[str], compare: Callable[[str, str], Column]) -> DataFrame:
        members = F.collect_list(F.struct(*fields))
        left = rows.where("aside is not null").groupBy("band", "aside").agg(members.alias("these")).drop("aside")
        right = rows.groupBy("band", "block").agg(members.alias("those")).drop("block")
        return left.join(right, "band").select("band", F.explode(compare("these", "those")).alias("found"))

    # The full sets are large: only members with similar minima need theirs.
    fields = ["doc_id", "component", "n", "signature"]
    partners = compared(mixed, fields, _with_partners).select("band", F.col("found").alias("doc_id")).distinct()
    partners = materialise(mixed.join(partners, ["band", "doc_id"], "left_semi"), "near-copies-partners")
    full = partners.join(_sets(partners.select("doc_id"), docs), "doc_id")
    return materialise(compared(full, [*fields, "items"], _links_between).select("found.*").distinct(), "near-copies-links")


def _with_leaders(pairs: DataFrame, sketched: DataFrame) -> DataFrame:
    """Of the pairs (``a, b``), the likeliest link of each ``b``."""
    signature = sketched.select("doc_id", "signature")
    close = (
        pairs.join(signature.toDF("a", "sa"), "a").join(signature.toDF("b", "sb"), "b")
        .select("a", "b", _agreement("sa", "sb").alias("agreement"))
        .where(F.col("agreement") >= AGREEMENT)
    )
    return close.groupBy("b").agg(F.max(F.struct("agreement", (-F.col("a")).alias("a"))).alias("best")).select((-F.col("best.a")).alias("a"), "b")


def _confirmed(close: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the pairs (``a, b``) that are links by their full sets."""
    close = materialise(close.select("a", "b"), "near-copies-close")
    sets = _sets(close.select(F.explode(F.array("a", "b")).alias("doc_id")), docs)
    checked = close.join(sets.toDF("a", "ia"), "a").join(sets.toDF("b", "ib"), "b")
    return materialise(checked.where(_linked("ia", "ib")).select("a", "b"), "near-copies-links")


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links (``a, b``); a component
    is named for its smallest node.

    Large-star links each node's larger neighbours to its smallest one,
    small-star its smaller ones; they alternate until nothing changes.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialise(small.unionByName(least.toDF("u", "v")).distinct(), "components")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.toDF("node", "component").unionByName(roots.withColumn("component", F.col("node")))


def _merged(groups: DataFrame | None, links: DataFrame, members: DataFrame) -> DataFrame:
    """Groups (``doc_id, component``) of all members, after joining those that the links connect."""
    if groups is None:
        groups = members.withColumn("component", F.col("doc_id"))
    of = groups.toDF("x", "cx")
    between = links.join(of.toDF("a", "ca"), "a").join(of.toDF("b", "cb"), "b").select(F.col("ca").alias("a"), F.col("cb").alias("b"))
    joined = components(between).toDF("component", "root")
    merged = groups.join(joined, "component", "left").select("doc_id", F.coalesce("root", "component").alias("component"))
    return materialise(merged, "near-copies-groups")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``
    (``doc_id, text``; other columns are ignored).

    ``component_id`` is the smallest doc_id that links lead to, its own
    included; ``kept`` marks that document. Documents without words (NULL, empty
    or blank text) are linked with nothing. Rows with equal text are always in
    one group. Rows sharing a doc_id are one document to this operator and get
    the same group. A row without doc_id joins the group of an equal set, and is
    kept if there is none. An empty table gives an empty result.
    """
    sketched = materialise(sketches(docs), "near-copies-sketches")
    same = sketched.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first"))
    same = materialise(same, "near-copies-equal-sets")
    firsts = sketched.join(same.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    firsts = materialise(firsts.select("doc_id", "n_shingles", "bands", "signature"), "near-copies-firsts")
    shared = firsts.select(F.explode("bands").alias("band"), "doc_id", F.col("n_shingles").alias("n"))
    crowded = shared.groupBy("band").agg(F.count(F.lit(1)).alias("size"), F.min("doc_id").alias("a")).where("size > 1")
    buckets = materialise(shared.join(crowded, "band").select("band", "doc_id", "n", "a"), "near-copies-buckets")
    members = buckets.select("doc_id").distinct()

    pairs = buckets.where("doc_id != a").select("a", F.col("doc_id").alias("b")).distinct()
    groups = _merged(None, _confirmed(_with_leaders(pairs, firsts), docs), members)
    groups = _merged(groups, _links_apart(buckets, groups, firsts, docs), members)

    found = same.join(groups.withColumnRenamed("doc_id", "first"), "first", "left").select(
        "set_key", F.coalesce("component", "first").alias("component")
    )
    result = sketched.select("doc_id", "n_shingles", "set_key").join(found, "set_key", "left")
    component = F.coalesce("component", "doc_id")
    return result.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"))
