"""Hard negatives for contrastive training: rows of another label that score just below a positive.

Each anchor has a few positives, its nearest rows of the same label.  For each
of them, negatives must score within a window of fractions of the positive's
score.  The windows of one anchor overlap, so searching each on its own would
compare the same rows again and again.  Instead the windows' upper limits cut
the scores into disjoint slots.  Every row falls into one slot, and each task
keeps the best few rows of each slot.  The best rows of a window are then the
first ones found from its own slot downwards, for all windows of an anchor
from the same few rows.

Anchors go to every task in blocks of bounded size, and all rows stream past
them where they lie.  Vectors are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tillroll.llm.heaps import Heaps
from tillroll.llm.tables import stored

POSITIVES = 5
NEGATIVES = 3
LOW_PERCENT = 50
HIGH_PERCENT = 95
ANCHORS = 65_536
# Scores held at a time.
TOGETHER = 1 << 21
# Whole numbers up to this size are exact as doubles.
EXACT = 2.0 ** 53
NONE = np.iinfo(np.int64).min


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors of whole numbers as rows of ``width`` components: shorter ones end in zeros, longer ones are cut.

    With the anchors' greatest length as width, what is cut has no counterpart to be multiplied with.
    """
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(len(vectors), width)
    out = np.zeros((len(vectors), width), np.int64)
    row = np.repeat(np.arange(len(vectors)), lengths)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    fits = place < width
    out[row[fits], place[fits]] = values[fits]
    return out


class Anchors:
    """One block of anchors: ids, labels and vectors."""

    def __init__(self, rows: list):
        self.ids = np.array([r.vec_id for r in rows], np.int64)
        self.labels = np.array([r.label for r in rows], np.int64)
        self.width = max(len(r.vector) for r in rows)
        self.vectors = matrix(pa.array([r.vector for r in rows], pa.list_(pa.int64())), self.width)
        self.longest = np.abs(self.vectors.astype(float)).sum(1).max(initial=0)

    def scored(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For some rows at a time: ids, labels, and inner products with all anchors."""
        step = max(1, TOGETHER // len(self.ids))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                vectors = matrix(part.column("vector"), self.width)
                # Products of doubles are fast, and exact as long as no sum can pass 2^53.
                exact = self.longest * np.abs(vectors.astype(float)).max(initial=0) < EXACT
                kind = float if exact else np.int64
                scores = vectors.astype(kind) @ self.vectors.astype(kind).T
                yield part.column("vec_id").to_numpy(), part.column("label").to_numpy(), scores.astype(np.int64)


def best_rows(rows: DataFrame, anchors: Anchors, groups: int, size: int, offers) -> DataFrame:
    """Each task's best rows: ``offers(ids, labels, scores)`` yields, for one group of every anchor at a time, which rows are in it."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps = Heaps(len(anchors.ids) * groups, size)
        for ids, labels, scores in anchors.scored(batches):
            for group, fits in offers(ids, labels, scores):
                row, anchor = np.nonzero(fits & (scores >= heaps.least[group::groups]))
                heaps.offer(anchor * groups + group, scores[row, anchor], ids[row])
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchors.ids[heaps.group // groups]), pa.array(heaps.group % groups), pa.array(heaps.id), pa.array(heaps.score)],
            ["anchor_id", "slot", "vec_id", "score"])

    found = rows.mapInArrow(collect, "anchor_id long, slot long, vec_id long, score long").distinct()
    place = F.row_number().over(W.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= size)


def limits(score: Column, low: int, high: int) -> tuple[Column, Column]:
    """Smallest and largest whole score within ``low`` to ``high`` percent of ``score``."""
    part = lambda percent: F.floor(score.cast("decimal(20,0)") * percent / 100)
    return (-part(-low)).cast("long"), part(high).cast("long")


def block_negatives(rows: DataFrame, anchors: Anchors, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    """Hard negatives of one block of anchors."""
    def same_label(ids, labels, scores):
        yield 0, (labels[:, None] == anchors.labels) & (ids[:, None] != anchors.ids)

    lower, upper = limits(F.col("score"), low, high)
    near = best_rows(rows, anchors, 1, positives, same_label).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), lower.alias("lower"), upper.alias("upper"))
    near = stored(near.withColumn("slot", F.dense_rank().over(W.partitionBy("anchor_id").orderBy(F.desc("upper"))) - 1), "positives")

    # Slot s of an anchor holds the scores above ``floors[:, s]`` and up to ``tops[:, s]``; unused slots are empty.
    tops = np.full((len(anchors.ids), positives), NONE)
    least = np.full(len(anchors.ids), np.iinfo(np.int64).max)
    place = {id: at for at, id in enumerate(anchors.ids.tolist())}
    # As many rows as the block has anchors with positives, whose number is bounded.
    for r in near.groupBy("anchor_id").agg(F.min("lower").alias("least"), F.collect_set(F.struct("slot", "upper")).alias("slots")).toLocalIterator():
        least[place[r.anchor_id]] = r.least
        for slot, top in r.slots:
            tops[place[r.anchor_id], slot] = top
    floors = np.maximum(np.concatenate([tops[:, 1:], np.full((len(tops), 1), NONE)], 1), least[:, None] - 1)

    def other_label(ids, labels, scores):
        differs = labels[:, None] != anchors.labels
        for slot in range(positives):
            yield slot, differs & (scores <= tops[:, slot]) & (scores > floors[:, slot])

    kept = best_rows(rows, anchors, positives, negatives, other_label)
    # From the highest slot down, and by rank within a slot: the order of scores.  Few rows for each anchor.
    down = kept.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("slot", "rank", "vec_id", "score"))).alias("down"))
    window = F.slice(F.filter("down", lambda n: n.slot >= F.col("slot")), 1, negatives)
    return near.join(down, "anchor_id").select(
        "anchor_id", "positive_id", "positive_score", F.posexplode(F.filter(window, lambda n: n.score >= F.col("lower"))).alias("at", "negative")) \
        .select("anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("negative.vec_id").alias("negative_id"),
                "positive_score", F.col("negative.score").alias("negative_score"))


def mine(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, low: int = LOW_PERCENT,
         high: int = HIGH_PERCENT, block: int = ANCHORS) -> DataFrame:
    """Hard negatives of every anchor and positive in ``vectors(vec_id, label, vector)``, highest score first.

    ``vector`` holds whole numbers; scores are inner products and must fit in
    64 bits.  Equal scores go by smaller ``vec_id``.  Rows with a null id,
    label, vector or component take no part.  A shorter vector counts as one that ends
    in zeros.  Equal rows count once.  Of different rows that repeat an
    anchor's id, the smallest is the anchor.  A positive without negatives in
    its window has no rows, and neither has an anchor without positives.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>"), is_anchor.alias("anchor")) \
        .filter("vec_id is not null and label is not null and vector is not null").filter(F.forall("vector", lambda x: x.isNotNull()))
    anchors = stored(rows.filter("anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("r")).select("vec_id", "r.label", "r.vector"), "anchors")
    blocks = max(1, -(-anchors.count() // block))
    found = None
    for at in range(blocks):
        own = anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == at).collect()
        if own:
            part = block_negatives(rows.drop("anchor"), Anchors(own), positives, negatives, low, high)
            found = part if found is None else found.union(part)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return found if found is not None else vectors.sparkSession.createDataFrame([], schema)
