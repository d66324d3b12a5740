"""Order statistics that stay distributed when one group is huge.

A plain window over a group, or Spark's exact ``percentile``, processes a
whole group in one task.  These helpers avoid that: global positions come
from a range-partitioned sort plus per-partition offsets, and exact
percentiles narrow each group to a thin band of values around the target
rank with an approximate quantile before ranking anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Relative rank error of the first, approximate pass of exact_percentile.
SKETCH_ACCURACY = 10_000


def global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add the 1-based position of every row in a total order.

    The sort is range-partitioned (no single task sees all rows); each
    partition's row count gives its offset.  ``order`` must be a total
    order (break ties explicitly) so the positions are reproducible.
    The sorted rows are checkpointed so the count and the numbering see
    the same partitioning.
    """
    spark = df.sparkSession
    from tillroll.session import checkpoint_root

    checkpoint_root(spark)
    tagged = (df.orderBy(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per partition of the sort: bounded by the partition count, not the data.
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_offset") + local + 1)
            .drop("_pid", "_mid", "_offset"))


def exact_median(df: DataFrame, keys: list[str], value: str, name: str = "median_value") -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values when even).

    Pass 1 (distributed, bounded memory): group size and approximate
    quantiles bracketing the middle ranks.  Pass 2: count values below the
    bracket and rank only the values inside it, a few per ten thousand of
    the group, so no task holds a whole group.
    """
    from tillroll.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    # The values are read three times below; materialise them once.
    df = df.select(*keys, value).checkpoint(eager=True)
    lo_q = 0.5 - 2.0 / SKETCH_ACCURACY
    hi_q = 0.5 + 2.0 / SKETCH_ACCURACY
    bounds = df.groupBy(*keys).agg(
        F.count(value).alias("_n"),
        F.percentile_approx(value, [lo_q, hi_q], SKETCH_ACCURACY).alias("_b"),
        F.min(value).alias("_min"), F.max(value).alias("_max"),
    ).select(*keys, "_n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"), "_min", "_max")
    joined = df.join(bounds, keys)
    below = F.sum((F.col(value) < F.col("_lo")).cast("long"))
    band = (F.col(value) >= F.col("_lo")) & (F.col(value) <= F.col("_hi"))
    counts = joined.groupBy(*keys).agg(below.alias("_below"),
                                       F.sum(band.cast("long")).alias("_inside"),
                                       F.first("_n").alias("_n"))
    # Ranks (1-based) of the middle value(s).
    k1 = F.floor((F.col("_n") + 1) / 2)
    k2 = F.floor(F.col("_n") / 2) + 1
    ok = (counts.withColumn("_k1", k1).withColumn("_k2", k2)
          .withColumn("_ok", (F.col("_below") < F.col("_k1")) & (F.col("_below") + F.col("_inside") >= F.col("_k2"))))
    inside = joined.filter(band).join(ok.filter("_ok").select(*keys, "_below", "_k1", "_k2"), keys)
    # Values outside a verified band are rare (only if the sketch misses); those groups fall
    # back to ranking all their values, which stays exact.
    fallback = joined.join(ok.filter(~F.col("_ok")).select(*keys, F.lit(0).cast("long").alias("_below"),
                                                          "_k1", "_k2"), keys)
    pool = inside.select(*keys, value, "_below", "_k1", "_k2").unionByName(
        fallback.select(*keys, value, "_below", "_k1", "_k2"))
    by_group = Window.partitionBy(*keys).orderBy(value)
    ranked = pool.withColumn("_r", F.row_number().over(by_group) + F.col("_below"))
    picked = ranked.filter((F.col("_r") == F.col("_k1")) | (F.col("_r") == F.col("_k2")))
    return picked.groupBy(*keys).agg(
        ((F.max(F.when(F.col("_r") == F.col("_k1"), F.col(value))).cast("double")
          + F.max(F.when(F.col("_r") == F.col("_k2"), F.col(value))).cast("double")) / 2).alias(name))
