"""The documents that score highest for each of a table of texts (items), in one pass over the documents.

The search runs the other way round: the items' terms form an inverted index
that every task gets, and the documents stream through it.  Each document's
term counts meet the items that hold those terms, and each task keeps the best
documents of every item in a bounded heap.  The heaps are merged at the end, so
no list of matches is ever written, however common a term is.

Terms are runs of digits, ASCII letters and all characters beyond ASCII, with
only A-Z lower-cased.  The weight of a term falls with the number of documents
that hold it; a document's count of it saturates, sooner in short documents.
All scores are 64-bit integers, so runs agree to the last digit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tillroll.llm.heaps import Heaps
from tillroll.llm.text import LOWER, Slice, hash_runs, runs, slices

BEST = 20
# Characters of items indexed at a time; more items take further passes over the documents.
INDEX_CHARS = 16 << 20
# Pairs of document and item scored at a time.
TOGETHER = 1 << 21

IN_TERM = np.zeros(256, bool)
IN_TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def terms(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of each term of a slice of texts, in reading order."""
    inside = IN_TERM[part.data]
    begin, end = runs(inside, part.offsets)
    return hash_runs(LOWER[part.data], inside, begin, end), np.searchsorted(part.offsets, begin, "right") - 1


class ItemIndex:
    """Distinct terms of the items, each with the items that hold it and how often."""

    def __init__(self, texts: list[str | None]):
        found = [(h, row + part.start) for part in slices(pa.array(texts, pa.string())) for h, row in [terms(part)]]
        hashes = np.concatenate([h for h, _ in found] or [np.empty(0, np.uint64)])
        items = np.concatenate([row for _, row in found] or [np.empty(0, np.int64)])
        self.items = len(texts)
        self.terms, term = np.unique(hashes, return_inverse=True)
        pair, self.repeats = np.unique(term * self.items + items, return_counts=True)
        self.posted = pair % max(self.items, 1)
        self.first = np.searchsorted(pair // max(self.items, 1), np.arange(len(self.terms) + 1))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of those ``hashes`` that are terms of items, and which terms they are."""
        if not len(self.terms):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        hit = np.flatnonzero(self.terms[at] == hashes)
        return hit, at[hit]

    def counts(self, part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Terms of each document, and for each document and item term in it: row, term, occurrences."""
        hashes, row = terms(part)
        hit, term = self.find(hashes)
        pair, times = np.unique(row[hit] * len(self.terms) + term, return_counts=True)
        width = max(len(self.terms), 1)
        return np.bincount(row, minlength=part.stop - part.start), pair // width, pair % width, times

    def scores(self, row: np.ndarray, term: np.ndarray, value: np.ndarray, rows: int) -> np.ndarray:
        """Sum of ``value`` over each document's terms for each item, repeats in the item included."""
        out = np.zeros(rows * self.items, np.int64)
        wide = self.first[term + 1] - self.first[term]
        ends = np.cumsum(wide)
        start = 0
        while start < len(term):
            stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + TOGETHER, "right")))
            many = wide[start:stop]
            at = np.repeat(self.first[term[start:stop]] - (np.cumsum(many) - many), many) + np.arange(many.sum())
            np.add.at(out, np.repeat(row[start:stop], many) * self.items + self.posted[at], np.repeat(value[start:stop], many) * self.repeats[at])
            start = stop
        return out.reshape(rows, self.items)


def corpus_counts(documents: DataFrame, index: ItemIndex) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and the documents that hold each item term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(index.terms) + 2, np.int64)
        for batch in batches:
            for part in slices(batch.column("text")):
                lengths, _, term, _ = index.counts(part)
                total[:-2] += np.bincount(term, minlength=len(index.terms))
                total[-2:] += np.count_nonzero(lengths), lengths.sum()
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "documents"])

    total = np.zeros(len(index.terms) + 2, np.int64)
    # One row at most for each term of the index, whose size is bounded.
    for term, n in documents.select("text").mapInArrow(count, "term long, documents long").groupBy("term").agg(F.sum("documents")).collect():
        total[term] = n
    return int(total[-2]), int(total[-1]), total[:-2]


def best_of_block(documents: DataFrame, ids: list[int], texts: list[str | None], best: int) -> DataFrame:
    """Each task's ``best`` documents for every item of one block."""
    index = ItemIndex(texts)
    held, length, df = corpus_counts(documents, index)
    weight = np.array([math.floor(1000 * math.log((2 * held + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
    names = np.array(ids, np.int64)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps = Heaps(index.items, best)
        for batch in batches:
            doc_ids = batch.column("doc_id").to_numpy()
            for part in slices(batch.column("text")):
                lengths, row, term, times = index.counts(part)
                slow = 12 * (100 - 25 + 25 * lengths * held // max(length, 1))
                value = weight[term] * (1_000_000_000 * times // (1000 * times + slow[row]))
                step = max(1, TOGETHER // max(index.items, 1))
                for start in range(0, part.stop - part.start, step):
                    stop = min(start + step, part.stop - part.start)
                    some = slice(*np.searchsorted(row, [start, stop]))
                    scores = index.scores(row[some] - start, term[some], value[some], stop - start)
                    doc, item = np.nonzero((scores > 0) & (scores >= heaps.least))
                    heaps.offer(item, scores[doc, item], doc_ids[part.start + start + doc])
        yield pa.RecordBatch.from_arrays([pa.array(names[heaps.group]), pa.array(heaps.id), pa.array(heaps.score)], ["item_id", "doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(rank, "item_id long, doc_id long, score long")


def search(documents: DataFrame, items: DataFrame, best: int = BEST, index_chars: int = INDEX_CHARS) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``best`` documents of each item with a score above 0.

    Equal scores go by smaller ``doc_id``.  Null texts hold no terms.  Rows
    without an id take no part.  Rows that repeat a ``doc_id`` are documents
    of their own; with equal scores they take one place.  Of rows that repeat
    an ``item_id`` the smallest text counts.  Items are indexed in blocks of
    about ``index_chars`` characters, each with two passes over the documents.
    """
    documents = documents.filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    items = items.filter("item_id is not null").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.min("text").alias("text"))
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 1) // index_chars)
    found = None
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        part = best_of_block(documents, [r.item_id for r in own], [r.text for r in own], best)
        found = part if found is None else found.union(part)
    # Merge the heaps of some tasks, then of all, so that no task gets every heap of an item.
    order = [F.desc("score"), "doc_id"]
    found = found.distinct().withColumn("part", F.pmod(F.spark_partition_id(), F.lit(64))) \
        .withColumn("rank", F.row_number().over(W.partitionBy("item_id", "part").orderBy(*order))).filter(F.col("rank") <= best)
    return found.withColumn("rank", F.row_number().over(W.partitionBy("item_id").orderBy(*order))).filter(F.col("rank") <= best) \
        .select("item_id", "rank", "doc_id", "score")
