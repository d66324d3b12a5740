"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``: the smallest id it can reach.

    Links are rewired towards smaller ids until every component is a star:
    each id points its larger neighbours at the smallest id among itself and
    its neighbours, then each id does the same with its smaller neighbours.
    The number of links never grows, and sums of neighbours are minimums,
    so an id with very many links burdens no single task.
    """
    links = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("lo", "hi")).toDF("id", "near")
        least = both.groupBy("id").agg(F.least(F.min("near"), F.first("id")).alias("m"))
        outward = both.filter("near > id").join(least, "id").select(F.col("near").alias("hi"), F.col("m").alias("lo")) \
            .filter("hi <> lo").distinct()
        least = outward.groupBy("hi").agg(F.min("lo").alias("m"))
        inward = outward.join(least, "hi").select(F.explode(F.array("hi", "lo")).alias("hi"), F.col("m").alias("lo"))
        links = stored(inward.filter("hi <> lo").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("hi").alias("id"), F.col("lo").alias("component")) \
        .union(links.select("lo", "lo").distinct())
