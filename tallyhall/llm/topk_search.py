"""Exact search for the rows most similar to each query.

Vectors are sparse lists of terms and integer weights; a score is their inner
product. Rows are dealt into parts and queries into blocks, both of bounded
expected size, and every block meets every part once. In a part, each term has
a posting list of rows and weights. A query's terms are taken one at a time:
each adds its weighted postings to an array with a score for every row of the
part. The best rows of each part are picked by partial selection, and the few
that are left per query are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.llm.common import materialise

_PART_ROWS, _BLOCK_QUERIES = 8_192, 2_048


def sparse(weights: Column) -> Column:
    """Terms and weights of a dense array of integers: its positions with a value other than 0."""
    pairs = F.transform(weights, lambda w, i: F.struct(i.cast("int").alias("term"), w.cast("long").alias("weight")))
    return F.filter(pairs, lambda p: p["weight"] != 0)


def _terms(vectors: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Terms and weights of all vectors end to end, and where each vector begins."""
    column = vectors.combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    flat = column.flatten()
    terms, weights = (flat.field(i).to_numpy(zero_copy_only=False) for i in range(2))
    return terms, weights, np.concatenate([[0], np.cumsum(lengths)])


class Postings:
    """Inverted index of one part's rows, in the order of their ids."""

    def __init__(self, ids: np.ndarray, vectors: pa.ChunkedArray):
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        terms, weights, begins = _terms(vectors)
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        rows = np.repeat(place, np.diff(begins))
        by_term = np.argsort(terms, kind="stable")
        known, first = np.unique(terms[by_term], return_index=True)
        self.lists = {}
        for term, members in zip(known.tolist(), np.split(by_term, first[1:]), strict=True):
            if 2 * len(members) > len(ids) and len(np.unique(rows[members])) == len(members):
                dense = np.zeros(len(ids), np.int64)  # in most rows: added as a whole, which is faster
                dense[rows[members]] = weights[members]
                self.lists[term] = (None, dense)
            else:
                self.lists[term] = (rows[members], weights[members])

    def best(self, query: int, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows but the query's own, ties to smaller ids."""
        scores = np.zeros(len(self.ids), np.int64)
        for term, weight in zip(terms.tolist(), weights, strict=True):
            rows, values = self.lists.get(term, (None, None))
            if rows is not None:
                np.add.at(scores, rows, weight * values)
            elif values is not None:
                scores += weight * values
        others = np.flatnonzero(self.ids != query)
        found = scores[others]
        if len(found) > k:
            least = np.partition(found, len(found) - k)[len(found) - k]
            above = np.flatnonzero(found > least)
            keep = np.concatenate([above, np.flatnonzero(found == least)[: k - len(above)]])
            others, found = others[keep], found[keep]
        return self.ids[others], found


def top_k(queries: DataFrame, rows: DataFrame, k: int = 5) -> DataFrame:
    """The k rows with the highest scores for each query: ``query_id, rank, row_id, score``.

    Both tables have ``id`` (long) and ``vector`` (see :func:`sparse`); other
    columns are ignored. A row with the query's own id is no result. Ties go to
    the smaller id. Rows without id or vector take no part; a term that a vector
    lists twice counts twice. With fewer than k other rows, all are returned;
    without queries or rows, nothing is.
    """
    tables = [df.where("id is not null and vector is not null").select(F.col("id").cast("long").alias("id"), "vector") for df in (queries, rows)]
    queries, rows = (materialise(df, "search") for df in tables)
    blocks, parts = queries.count() // _BLOCK_QUERIES + 1, rows.count() // _PART_ROWS + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("part", every(parts))
    held = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")).withColumn("block", every(blocks))

    def search(these: pa.Table, those: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64),) * 3]
        if len(these) and len(those):
            postings = Postings(those["id"].to_numpy(), those["vector"])
            terms, weights, begins = _terms(these["vector"])
            for query, a, b in zip(these["id"].to_pylist(), begins, begins[1:], strict=False):
                ids, scores = postings.best(query, terms[a:b], weights[a:b], k)
                found.append((np.full(len(ids), query), ids, scores))
        return pa.table({name: np.concatenate(x) for name, x in zip(("query_id", "row_id", "score"), zip(*found, strict=True), strict=True)})

    keys = ("block", "part")
    near = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(search, "query_id long, row_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "row_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "row_id", "score")
