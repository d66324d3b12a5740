"""Groups of documents that share most of their five-word shingles.

Two documents link when their shingle sets have a Jaccard similarity of at
least 0.8.  Documents meet in tiles of similar set size.  Inside a tile,
bit signatures bound the overlap from above, and only pairs that the bound
lets through have their sorted shingle arrays intersected.

* Equal sets are one class from the start, however many copies there are.
* A tile is a size band together with one of sixteen hashed minimums of the
  set.  Linked sets agree on each minimum with probability 0.8 or more, so a
  linked pair shares no tile with probability 0.2^16 = 7e-12 at most, below
  the odds of anything going wrong with 64-bit hashes.
* A signature has some bits for each shingle, so the bound is as sharp for
  long texts as for short ones.  Its length is a power of two: the longer of
  two is folded onto the shorter.
* Each class is first compared with its tiles' smallest members only.  That
  joins up large groups of near copies with a few comparisons for each member,
  not one for each pair.  Only tiles whose members are still in different
  components are then compared in full, in blocks of bounded size.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.joins import bounded_broadcast
from tillroll.llm.components import components
from tillroll.llm.shingles import shingle_sets
from tillroll.llm.tables import stored
from tillroll.llm.text import map_arrow, mix

SIMILAR_PERCENT = 80
MINIMUMS = 16
# Least number of signature bits for each shingle, and for each set; the next power of two is taken.
SHINGLE_BITS = 3
SET_BITS = 1024
# Bytes of signatures compared at a time.
TOGETHER = 4 << 20
BLOCK = 1024
# Ids whose texts are read again may be sent to every task up to this many.
MAX_BROADCAST_IDS = 2_000_000
SKETCH = "doc_id long, n_shingles long, set_id binary, signature binary, minimums array<long>"


def signatures(shingles: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """A bitmap for each set of ``sizes`` hashed shingles; the longest sets get the longest."""
    width = 1 << np.ceil(np.log2(np.maximum(SHINGLE_BITS * sizes, SET_BITS))).astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(width)])
    marked = np.zeros(ends[-1], bool)
    place = (shingles >> np.uint64(20)).astype(np.int64) & np.repeat(width - 1, sizes)
    marked[np.repeat(ends[:-1], sizes) + place] = True
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends // 8), pa.py_buffer(np.packbits(marked, bitorder="little"))]) \
        .cast(pa.binary())


def sketches(documents: DataFrame) -> DataFrame:
    """For each row: size and identity of its shingle set, its bit signature and its hashed minimums."""
    def sketch(batch: pa.RecordBatch):
        for start, stop, shingles, bounds in shingle_sets(batch.column("text")):
            sizes = np.diff(bounds)
            some = np.flatnonzero(sizes)
            first = bounds[some]
            least = np.zeros((stop - start, MINIMUMS), np.int64)
            name = np.zeros((stop - start, 2), np.uint64)
            if len(some):
                for j in range(MINIMUMS):
                    least[some, j] = np.minimum.reduceat(mix(shingles, 2 * j + 1), first).view(np.int64)
                name[some] = np.stack([np.add.reduceat(mix(shingles, 2 * j), first) for j in (101, 102)], 1)
            fixed = lambda x: pa.FixedSizeBinaryArray.from_buffers(
                pa.binary(x.shape[1] * x.itemsize), len(x), [None, pa.py_buffer(np.ascontiguousarray(x))]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(start, stop - start), pa.array(sizes), fixed(name), signatures(shingles, sizes),
                 pa.ListArray.from_arrays(np.arange(0, least.size + 1, MINIMUMS, np.int32), least.ravel())],
                ["doc_id", "n_shingles", "set_id", "signature", "minimums"])

    return map_arrow(documents.select(F.col("doc_id").cast("long"), "text"), sketch, SKETCH)


def band(size: str):
    """Sizes of two linked sets are at most one band apart."""
    return F.floor(F.log(F.col(size).cast("double")) / float(np.log(100 / SIMILAR_PERCENT)) + 1e-9).cast("int")


class Bitmaps:
    """The signatures of a column, compared by row numbers."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_binary())
        self.begin = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1] // 8
        self.words = np.frombuffer(column.buffers()[2] or b"", np.uint64, self.begin[-1] if len(column) else 0)
        self.width = np.diff(self.begin)

    def rows(self, at: np.ndarray, width: int, folded: int) -> np.ndarray:
        own = self.words[self.begin[at][:, None] + np.arange(width)]
        return np.bitwise_or.reduce(own.reshape(len(at), -1, folded), axis=1)


def possible(a: Bitmaps, b: Bitmaps, at_a: np.ndarray, at_b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Whether bit counts allow a link.  A bit that only ``a`` has stands for a shingle that ``b`` lacks."""
    count = lambda x: np.bitwise_count(x).sum(-1, dtype=np.int64)
    fits = np.zeros(len(at_a), bool)
    widths = np.stack([a.width[at_a], b.width[at_b]], 1)
    for wide_a, wide_b in np.unique(widths, axis=0).tolist():
        same = np.flatnonzero((widths == (wide_a, wide_b)).all(1))
        for some in np.array_split(same, len(same) * max(wide_a, wide_b) * 8 // TOGETHER + 1):
            x, y = (m.rows(at[some], wide, min(wide_a, wide_b)) for m, at, wide in ((a, at_a, wide_a), (b, at_b, wide_b)))
            overlap = np.minimum(size_a[some] - count(x & ~y), size_b[some] - count(y & ~x))
            fits[some] = (100 + SIMILAR_PERCENT) * overlap >= SIMILAR_PERCENT * (size_a[some] + size_b[some])
    return fits


def bounded_pairs(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose signatures allow a link."""
    def filtered(batch: pa.RecordBatch):
        at = np.arange(batch.num_rows)
        keep = possible(Bitmaps(batch.column("bits_a")), Bitmaps(batch.column("bits_b")), at, at,
                        batch.column("size_a").to_numpy(), batch.column("size_b").to_numpy())
        yield batch.select(["a", "b"]).filter(pa.array(keep))

    side = lambda s: classes.select(F.col("id").alias(s), F.col("n").alias(f"size_{s}"), F.col("signature").alias(f"bits_{s}"))
    return map_arrow(pairs.join(side("a"), "a").join(side("b"), "b"), filtered, "a long, b long")


def linked_pairs(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs whose exact shingle arrays are similar enough."""
    def arrays(batch: pa.RecordBatch):
        for start, stop, shingles, bounds in shingle_sets(batch.column("text")):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(start, stop - start),
                 pa.ListArray.from_arrays(bounds.astype(np.int32), shingles.view(np.int64))], ["id", "shingles"])

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = documents.select(F.col("doc_id").cast("long"), "text").join(bounded_broadcast(wanted, MAX_BROADCAST_IDS), "doc_id", "left_semi")
    sets = map_arrow(texts, arrays, "id long, shingles array<long>")
    both = pairs.join(sets.toDF("b", "set_b"), "b").join(sets.toDF("a", "set_a"), "a")
    overlap = F.size(F.array_intersect("set_a", "set_b"))
    return both.filter((100 + SIMILAR_PERCENT) * overlap >= SIMILAR_PERCENT * (F.size("set_a") + F.size("set_b"))).select("a", "b")


def unsettled_pairs(tiles: DataFrame, classes: DataFrame, found: DataFrame) -> DataFrame:
    """Pairs of one tile in different components whose sizes and signatures allow a link.

    A tile with many members is cut into blocks, and each pair of blocks is a
    group of its own.
    """
    labelled = tiles.join(found.select("id", "component"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = labelled.groupBy("least", "band").agg(F.count("*").alias("members"), F.min("component").alias("lo"), F.max("component").alias("hi")) \
        .filter("lo < hi").select("least", "band", F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks"))
    members = labelled.join(mixed, ["least", "band"]).join(classes.select("id", "n", "signature"), "id")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = members.withColumn("own", own).withColumn("other", other).select(
        "least", "band", F.least("own", "other").alias("row"), F.greatest("own", "other").alias("col"), "own", "id", "n", "component", "signature")
    tile = ["least", "band", "row", "col"]
    return dealt.repartition(*tile).sortWithinPartitions(*tile, "n", "id").mapInArrow(tile_pairs, "a long, b long").distinct()


def tile_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the rows of each tile, which arrive together and by size, many tiles at a time.

    Every row is held against the one after it, then against the second
    after it, and so on, for as long as that is in the tile and not too
    large.  The last tile of a batch waits for the next batch.
    """
    rest = None
    for batch in itertools.chain(batches, [None]):
        rows = pa.Table.from_batches([b for b in (rest, batch) if b is not None]) if rest or batch else None
        if rows is None or not len(rows):
            continue
        rows = rows.combine_chunks()
        tile = np.stack([rows.column(c).to_numpy().astype(np.int64) for c in ("least", "band", "row", "col")])
        end = len(rows)
        if batch is not None:
            differs = np.flatnonzero((tile != tile[:, -1:]).any(0))
            end = differs[-1] + 1 if len(differs) else 0
        rest = rows.slice(end).to_batches()[0] if end < len(rows) else None
        if not end:
            continue
        ids, size, part, own = (rows.column(c).to_numpy()[:end] for c in ("id", "n", "component", "own"))
        signature = Bitmaps(rows.column("signature").combine_chunks())
        split = tile[2, :end] != tile[3, :end]
        number = np.concatenate([[0], np.cumsum((tile[:, 1:end] != tile[:, :end - 1]).any(0))])
        left, step = np.arange(end - 1), 1
        while len(left):
            right = left + step
            left = left[(number[left] == number[right]) & (100 * size[left] >= SIMILAR_PERCENT * size[right])]
            right = left + step
            fit = (part[left] != part[right]) & ~(split[left] & (own[left] == own[right]))
            a, b = left[fit], right[fit]
            fit = possible(signature, signature, a, b, size[a], size[b])
            a, b = ids[a[fit]], ids[b[fit]]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])
            step += 1
            left = left[left + step < end]


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``documents``.

    ``component_id`` is the smallest doc_id reachable over links.  Texts
    without words link with nothing.  Rows that repeat a doc_id are one
    document: a link of either belongs to both.  A row without a doc_id gets
    no component.
    """
    every = stored(sketches(documents), "sketches")
    some = every.filter("n_shingles > 0 and doc_id is not null")
    classes = stored(some.groupBy("set_id").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("signature").alias("signature"),
        F.first("minimums").alias("minimums")), "classes")
    # An id with several texts stands for several classes; each takes part under its smallest id.
    copies = some.join(classes.select("set_id", "id"), "set_id").select(F.col("doc_id").alias("a"), F.col("id").alias("b")).filter("a <> b")
    tiles = classes.select("id", F.posexplode("minimums").alias("place", "least"), F.explode(F.array(band("n"), band("n") + 1)).alias("band")) \
        .select("id", F.xxhash64("place", "least").alias("least"), "band")
    shared = tiles.groupBy("least", "band").agg(F.min("id").alias("pivot"), F.max("id").alias("last")).filter("pivot < last")
    tiles = stored(tiles.join(shared.select("least", "band", "pivot"), ["least", "band"]), "tiles")
    stars = tiles.filter("id <> pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct()
    links = stored(linked_pairs(stored(bounded_pairs(stars, classes), "pairs"), documents), "star-links")
    found = components(links)
    rest = stored(unsettled_pairs(tiles, classes, found), "pairs")
    links = links.union(linked_pairs(rest, documents)).union(copies)
    found = stored(components(links), "components")
    return every.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left") \
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def keep_first(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` without near copies: the smallest doc_id of each group stays.

    Equal rows count once.  Different texts under one doc_id are documents of
    their own, and go before others in their group.  Rows without a doc_id stay.
    """
    repeated = stored(documents.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated-ids")
    again = None
    if repeated.limit(1).count():
        repeated = bounded_broadcast(repeated, MAX_BROADCAST_IDS)
        # Ids made of id and text, below all others.
        own = -1 - F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)
        again = documents.join(repeated, "doc_id", "left_semi").withColumn("_own_id", own).dropDuplicates(["_own_id"])
        again = stored(again.select("_own_id", *documents.columns), "repeated-documents")
        documents = documents.join(repeated, "doc_id", "left_anti").select(*documents.columns)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if again is not None:
        texts = texts.union(again.select("_own_id", "text"))
    copies = stored(near_duplicates(texts).filter("component_id < doc_id").select("doc_id"), "copies")
    without = lambda df, id: df.join(bounded_broadcast(copies.toDF(id), MAX_BROADCAST_IDS), id, "left_anti").select(*documents.columns)
    return without(documents, "doc_id") if again is None else without(documents, "doc_id").union(without(again, "_own_id"))
