"""Nearest neighbours by inner product through an index of pivot permutations.

A vector is represented by the order in which a fixed set of pivots is near
to it, and posted in the inverted files of its nearest pivots.  A query
reads the files of its own nearest pivots and computes the true inner
product with every vector in them.  Ranking them by their pivots' order first
would cost more, and could not tell apart the members of a dense group.

Equal vectors are indexed once, with the smallest ids among them: no other
copy can be in any result.  Long files are cut into blocks, and so are
their queries, so that no task grows with the data.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tillroll.functions.joins import bounded_broadcast
from tillroll.llm.tables import stored
from tillroll.llm.text import map_arrow

PIVOTS = 256
POSTED = 8
PROBED = 32
BLOCK = 8192
# Share of a block that gets true inner products, and the least number for each neighbour wanted ...
RERANKED = 0.25
LEAST = 4
# ... and the mean number of places moved up to which all others do as well.
CLOSE = 32


def valid(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``v`` (doubles), one row for each id.

    Vectors that are null, zero, or hold null or non-finite components take
    no part, nor do those of another length than most.  An id with several
    vectors keeps the smallest.
    """
    v = F.col("embedding").cast("array<double>")
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    kept = vectors.select("vec_id", v.alias("v")).filter(F.col("vec_id").isNotNull() & finite & F.exists("v", lambda x: x != 0)) \
        .groupBy("vec_id").agg(F.min("v").alias("v"))
    kept = stored(kept, "vectors")
    usual = kept.agg(F.mode(F.size("v"), deterministic=True)).first()[0]
    return kept.filter(F.size("v") == F.lit(usual))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def places(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The place of each pivot in each vector's order of nearness."""
    order = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")
    out = np.empty(order.shape, np.int16)
    np.put_along_axis(out, order, np.arange(order.shape[1], dtype=np.int16)[None, :], 1)
    return out


def posted(classes: DataFrame, pivots: np.ndarray, files: int) -> DataFrame:
    """Each vector once for each of its ``files`` nearest pivots."""
    shared = classes.sparkSession.sparkContext.broadcast(pivots)

    def post(batch: pa.RecordBatch):
        pivot = np.argsort(places(matrix(batch.column("v")), shared.value), axis=1)[:, :files]
        again = batch.take(pa.array(np.repeat(np.arange(batch.num_rows), pivot.shape[1])))
        yield pa.RecordBatch.from_arrays([pa.array(pivot.ravel().astype(np.int32)), *again.columns], ["pivot", "class", "v"])

    return map_arrow(classes.select("class", "v"), post, "pivot int, class long, v array<double>")


def search_classes(classes: DataFrame, queries: DataFrame, pivots: np.ndarray, nearest: int, probed: int) -> DataFrame:
    """``query``, ``class`` and ``score`` of at least the ``nearest`` best classes found for each query class."""
    index, asked = stored(posted(classes, pivots, POSTED), "postings"), posted(queries, pivots, probed)
    blocks = lambda df, name: df.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    cut = stored(blocks(index, "rows").join(blocks(asked, "cols"), "pivot"), "blocks")

    def dealt(df, own, other):
        mine = F.pmod(F.xxhash64("class"), F.col(own)).cast("int")
        return df.join(bounded_broadcast(cut), "pivot").select(
            "pivot", mine.alias(own), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other), "class", "v")

    shared = classes.sparkSession.sparkContext.broadcast(pivots)

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        if len(left) and len(right):
            ids, of = left.column("class").to_numpy(), right.column("class").to_numpy()
            vectors, wanted = matrix(left.column("v")), matrix(right.column("v"))
            by_pivot = np.ascontiguousarray(places(vectors, shared.value).T)
            first = min(len(ids), max(LEAST * nearest, math.ceil(RERANKED * len(ids))))
            for query, vector, place in zip(of, wanted, places(wanted, shared.value)):
                own = np.flatnonzero(place < PROBED)
                moved = np.abs(by_pivot[own] - place[own, None]).sum(0, dtype=np.int32)
                close = np.flatnonzero(moved <= max(np.partition(moved, first - 1)[first - 1], CLOSE * len(own)))
                score, take = vectors[close] @ vector, min(len(close), nearest)
                near = np.flatnonzero(score >= np.partition(score, len(close) - take)[len(close) - take])
                best = near[np.lexsort((ids[close[near]], -score[near]))[:take]]
                out.append((np.full(take, query), ids[close[best]], score[best]))
        query, found, score = map(np.concatenate, zip(*out)) if out else (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        return pa.table({"query": query, "class": found, "score": score})

    tile = ["pivot", "rows", "cols"]
    hits = dealt(index, "rows", "cols").groupBy(*tile).cogroup(dealt(asked, "cols", "rows").select(*tile, "class", "v").groupBy(*tile)) \
        .applyInArrow(compare, "query long, class long, score double")
    order = W.partitionBy("query").orderBy(F.desc("score"), "class")
    return hits.groupBy("query", "class").agg(F.max("score").alias("score")).withColumn("place", F.row_number().over(order)) \
        .filter(F.col("place") <= nearest).drop("place")


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: up to ``k`` nearest other vectors of each query.

    ``is_query`` is a condition on ``vec_id``.  Ties go to the smaller id.
    The pivots are the 256 distinct vectors with the smallest hashes.  A
    query that finds too few in its files reads all files.
    """
    every = valid(vectors)
    copies = W.partitionBy("v").orderBy("vec_id")
    first = stored(every.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1), "copies")
    classes = first.filter("copy = 1").select(F.col("vec_id").alias("class"), "v")
    members = first.join(first.filter("copy = 1").select(F.col("vec_id").alias("class"), "v"), "v").select("class", "vec_id")
    pivots = classes.orderBy(F.xxhash64("v"), "class").limit(PIVOTS).select("v").toArrow()
    queries = stored(every.filter(is_query).join(classes, "v").select("class", F.col("vec_id").alias("query_id")), "queries")
    if not len(pivots):
        return every.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    pivots = matrix(pivots.column("v"))
    asked = classes.join(queries.select("class").distinct(), "class").select("class", "v")
    found = stored(search_classes(classes, asked, pivots, k + 1, PROBED), "hits")
    enough = found.groupBy("query").agg(F.count("*").alias("n")).filter(F.col("n") >= min(k + 1, classes.count()))
    short = stored(asked.join(enough, F.col("class") == F.col("query"), "left_anti"), "short-queries")
    if short.limit(1).count():
        again = search_classes(classes, short, pivots, k + 1, len(pivots))
        found = found.join(short.select(F.col("class").alias("query")), "query", "left_anti").unionByName(again)
    near = found.join(members, "class").groupBy("query").agg(
        F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, k + 1).alias("near"))
    own = F.posexplode(F.slice(F.filter("near", lambda x: x.vec_id != F.col("query_id")), 1, k)).alias("place", "n")
    return queries.join(near, F.col("class") == F.col("query")).select("query_id", own) \
        .select("query_id", (F.col("place") + 1).cast("int").alias("rank"), "n.vec_id", (-F.col("n.far")).alias("score"))
