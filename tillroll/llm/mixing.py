"""Mix sources to target shares of words, without sorting any document.

A source that should give more words than it has is repeated whole, up to
three times; the part of a repetition that is still missing is a share of
its documents.  That share is every document whose hash lies below a
threshold.  The threshold comes from histograms of words over hash
buckets: the running sum shows in which bucket the budget runs out, only
that bucket is cut into finer ones, and so on until it is a sliver of the
target.  The documents are then filtered by hash alone, and the same
input gives the same mix every time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tillroll.functions.joins import bounded_broadcast
from tillroll.llm.tables import stored
from tillroll.llm.text import word_count

MAX_REPEATS = 3
HASH_BITS = 60
BUCKET_BITS = 12
# Refine while the boundary bucket holds more than this share of its source's target.
CLOSE = 0.0005


def source_targets(totals: dict[str | None, int], weights: tuple[float, ...]) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code-point order, a missing source last, take the weights in
    turn and share all words by them.  None gets more than three times what
    it has; what is over goes to the others by weight.
    """
    order = sorted(totals, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_sources, targets = float(sum(totals.values())), list(order), {}
    while open_sources:
        share = left / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if share * weight[s] > MAX_REPEATS * totals[s]]
        if not full:
            return targets | {s: share * weight[s] for s in open_sources}
        targets |= {s: float(MAX_REPEATS * totals[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_sources = [s for s in open_sources if s not in full]
    return targets


def place(id_column: str = "doc_id", text: str = "text") -> Column:
    """A document's fixed position between 0 and 2^60."""
    return F.pmod(F.xxhash64(id_column, text), F.lit(1 << HASH_BITS))


def cut(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each budget ``(s, need)``: the ``threshold`` below which its source's documents fit it.

    ``left`` is what remains of the budget there, and ``last`` the words of
    the bucket above, which no longer fit.  A budget for everything gets the
    highest threshold.
    """
    cuts = budgets.withColumn("threshold", F.lit(0).cast("long")).withColumn("left", F.col("need"))
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        # The bucket in which the budget ran out; at first that is everything.
        width = 1 << (shift + BUCKET_BITS)
        inside = sized.join(bounded_broadcast(cuts.select("s", "threshold", "left")), F.col("source").eqNullSafe(F.col("s"))) \
            .filter((F.col("place") >= F.col("threshold")) & (F.col("place") - F.col("threshold") < width))
        histogram = inside.groupBy("s", "left", F.shiftright("place", shift).alias("bucket")).agg(F.sum("size").alias("n"))
        upto = F.sum("n").over(W.partitionBy("s").orderBy("bucket"))
        over = histogram.withColumn("upto", upto).filter("upto > left").groupBy(F.col("s").alias("_s")) \
            .agg(F.min_by(F.struct("bucket", "n", (F.col("left") - F.col("upto") + F.col("n")).alias("left")), "bucket").alias("b"))
        found = F.col("b").isNotNull()
        cuts = stored(cuts.join(over, F.col("s").eqNullSafe(F.col("_s")), "left").select(
            "s", "need", F.when(found, F.shiftleft("b.bucket", shift)).otherwise(F.lit(1 << HASH_BITS)).alias("threshold"),
            F.when(found, F.col("b.left")).otherwise(F.lit(0.0)).alias("left"), F.coalesce("b.n", F.lit(0)).alias("last")), "mix-cuts")
        if not cuts.filter(F.col("last") > CLOSE * F.col("need")).limit(1).count():
            break
    return cuts


def plan_mix(sized: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """One row for each source: ``source_size``, ``target``, whole ``repeats`` and which documents come once more.

    Those lie below the hash ``threshold``, or below ``small_threshold`` and
    are no larger than ``small``: what one large document left of the budget
    is filled with smaller ones.  ``sized`` has ``source``, ``size`` and
    ``place``.  A mixing recipe names its sources, so one total for each
    fits the driver.
    """
    totals = {r["source"]: r["n"] for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    rows = []
    for source, target in source_targets(totals, weights).items():
        size = totals[source]
        repeats = min(MAX_REPEATS, int(target / size + 1e-9)) if size else 0
        rows.append((source, size, target, repeats, max(0.0, target - repeats * size) if repeats < MAX_REPEATS else 0.0))
    plan = sized.sparkSession.createDataFrame(rows, "source string, source_size long, target double, repeats int, need double")
    first = cut(sized, plan.filter("need > 0").select(F.col("source").alias("s"), "need"))
    beyond = sized.join(bounded_broadcast(first.select("s", "threshold", "left")), F.col("source").eqNullSafe(F.col("s"))) \
        .filter("place >= threshold and size <= left").select("source", "size", "place")
    second = cut(beyond, first.filter(F.col("left") > CLOSE * F.col("need")).select("s", F.col("left").alias("need")))
    second = second.select(F.col("s").alias("s2"), F.col("need").alias("small"), F.col("threshold").alias("small_threshold"))
    both = first.join(second, F.col("s").eqNullSafe(F.col("s2")), "left")
    return plan.join(both.drop("need"), F.col("source").eqNullSafe(F.col("s")), "left").select(
        "source", "source_size", "target", "repeats", F.coalesce("threshold", F.lit(0)).alias("threshold"),
        F.coalesce("small", F.lit(0.0)).alias("small"), F.coalesce("small_threshold", F.lit(0)).alias("small_threshold"))


def planned(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """``sized`` with its source's size and target and how many ``copies`` of each row the mix takes."""
    own = plan.columns[3:]
    plan = bounded_broadcast(plan.withColumnRenamed("source", "_source"))
    once_more = (F.col("place") < F.col("threshold")) | ((F.col("place") < F.col("small_threshold")) & (F.col("size") <= F.col("small")))
    return sized.join(plan, F.col("source").eqNullSafe(F.col("_source"))) \
        .withColumn("copies", F.col("repeats") + once_more.cast("int")).drop("_source", *own)


def document_shares(documents: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """For each row of ``documents``: its size in words, its source's size and target, and the words taken from it.

    A null text has size 0.  Rows equal in id and text share one hash and so
    are taken or left together.
    """
    sized = stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), place().alias("place")), "sizes")
    return planned(sized, plan_mix(sized, weights)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mix(documents: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """The rows of ``documents`` that the mix takes, each as often as it is taken."""
    measures = ["source", word_count(F.col("text")).alias("size"), place().alias("place")]
    plan = stored(plan_mix(stored(documents.select(*measures), "sizes"), weights), "mix-plan")
    rows = documents.select(F.struct("*").alias("row"), *measures)
    return planned(rows, plan).filter("copies > 0").select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")
