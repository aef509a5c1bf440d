"""Matching records of two systems whose shared number was mistyped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.session import stored

#: Typing errors in a number, at most. The keys below are made for two.
ERRORS = 2
#: Numbers up to this length are compared by what is left without any two
#: characters; longer ones, which have too many such rests, by their thirds.
_SHORT = 40


def _without_one(text: Column) -> Column:
    """A text without each of its characters in turn."""
    return F.transform(F.sequence(F.lit(0), F.length(text) - 1), lambda i: F.concat(text.substr(F.lit(1), i), text.substr(i + 2, F.length(text))))


def _rests(text: Column) -> Column:
    """What is left of a text without any none, one or two of its characters.
    Texts within two errors of each other have such a rest in common."""
    shorter = lambda t: F.when(F.length(t) > 0, _without_one(t)).otherwise(F.array())
    once = shorter(text)
    return F.array_distinct(F.concat(F.array(text), once, F.flatten(F.transform(once, shorter))))


def _thirds(text: Column, others: bool) -> Column:
    """The thirds of a text, with its length and their place; with ``others``, all
    pieces that could be a third of a text within two errors: one third is free
    of errors, and no more than two characters off its place."""
    off = range(-ERRORS, ERRORS + 1) if others else (0,)
    found = []
    for longer in off:
        n = F.length(text) + longer
        third = F.floor(n / 3).cast("int")
        for i in range(3):
            size = third if i < 2 else n - 2 * third
            found += [F.concat_ws(":", n, F.lit(i), text.substr(F.greatest(third * i + shift, F.lit(0)) + 1, size)) for shift in off]
    return F.array_distinct(F.array(*found))


def _keys(text: Column, others: bool) -> Column:
    none = F.array().cast("array<string>")
    short = F.when(F.length(text) <= _SHORT + ERRORS, _rests(text)).otherwise(none)
    return F.concat(short, F.when(F.length(text) > _SHORT - ERRORS, _thirds(text, others)).otherwise(none))


def candidates(ids: DataFrame, customers: DataFrame) -> DataFrame:
    """``source, cid, cst_key, distance``: numbers without a counterpart that are
    at most two errors apart, ignoring case and outer spaces.

    ``ids`` has ``source, cid``, ``customers`` has ``cst_key``. Only numbers that
    have a key in common are compared, so the work grows with the close pairs."""
    ids = ids.where("cid is not null").distinct()
    wanted = customers.select("cst_key").where("cst_key is not null").distinct()
    wanted = ids.select("source").distinct().join(wanted)  # one row for each system
    same = (ids["source"] == wanted["source"]) & (ids["cid"] == wanted["cst_key"])
    plain = lambda name: F.lower(F.trim(name))
    left = ids.join(wanted, same, "left_anti").select("source", "cid", F.explode(_keys(plain("cid"), True)).alias("key"))
    right = wanted.join(ids, same, "left_anti").select("source", "cst_key", F.explode(_keys(plain("cst_key"), False)).alias("key"))
    pairs = left.join(right, ["source", "key"]).select("source", "cid", "cst_key").distinct()
    distance = F.levenshtein(plain("cid"), plain("cst_key"), ERRORS)  # -1 beyond
    return pairs.withColumn("distance", distance).where("distance >= 0")


def match_mistyped(ids: DataFrame, customers: DataFrame) -> DataFrame:
    """The closest of the :func:`candidates`, each number at most once per source,
    with the number of other candidates of the same ``cid``.

    Pairs are taken by distance, then ``cid``, then ``cst_key``. A pair that comes
    first for both of its numbers can be taken at once, whatever the other pairs
    are; so all such pairs are taken together, until no candidate is left."""
    of_cid, of_key = Window.partitionBy("source", "cid"), Window.partitionBy("source", "cst_key")
    others = (F.count(F.lit(1)).over(of_cid) - 1).alias("alternatives")
    left = stored(candidates(ids, customers).select("*", others), "mistyped-candidates")
    taken = left.limit(0)
    while not left.isEmpty():
        place = F.struct("distance", "cid", "cst_key")
        ranked = left.withColumn("a", F.min(place).over(of_cid)).withColumn("b", F.min(place).over(of_key))
        first = stored(ranked.where((F.col("a") == place) & (F.col("b") == place)).select(left.columns), "mistyped-pairs")
        taken = taken.unionByName(first)
        left = left.join(first, ["source", "cid"], "left_anti").join(first, ["source", "cst_key"], "left_anti")
        left = stored(left.select(taken.columns), "mistyped-candidates")
    return taken.select("source", "cid", "cst_key", "distance", "alternatives")
