"""How many different customers bought in any period, from small daily summaries instead of the sales.

A customer who buys on two days must count once, so daily counts can't be
added up.  Each day and store keeps a sketch of its customers instead, and the
sketches of any days and stores merge into one.  With 2^14 cells a sketch is
0.8% off as a standard error, and takes 16 KB at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELLS_LOG2 = 14


def summarise(fact: DataFrame) -> DataFrame:
    """``order_date``, ``store_id`` and a sketch of the customers known by name."""
    return fact.groupBy("order_date", "store_id").agg(F.hll_sketch_agg("customer_id", CELLS_LOG2).alias("customers"))


def add_sales(summaries: DataFrame, new_sales: DataFrame) -> DataFrame:
    """Summaries that include ``new_sales``, without another look at the earlier ones."""
    return summaries.unionByName(summarise(new_sales)).groupBy("order_date", "store_id").agg(F.hll_union_agg("customers").alias("customers"))


def months_and_years(summaries: DataFrame) -> DataFrame:
    """Each month with a sale, and the twelve months that end with it."""
    months = summaries.select(F.trunc("order_date", "month").alias("month")).filter("month is not null").distinct()
    return months.select(F.explode(F.array("month", F.add_months("month", -11))).alias("first_day"), F.last_day("month").alias("last_day"))


def customers_in_periods(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Estimated customers for each of ``periods(first_day, last_day)``, by store and, with a null store, overall.

    Periods and stores without sales have no row; where all sales were
    anonymous the number is 0.  A period listed twice counts once.
    """
    days = periods.distinct().filter("first_day <= last_day").withColumn("order_date", F.explode(F.sequence("first_day", "last_day")))
    per_store = summaries.join(days, "order_date").groupBy("first_day", "last_day", "store_id").agg(F.hll_union_agg("customers").alias("customers"))
    overall = per_store.groupBy("first_day", "last_day").agg(F.hll_union_agg("customers").alias("customers")) \
        .withColumn("store_id", F.lit(None).cast("int"))
    return per_store.unionByName(overall).select("first_day", "last_day", "store_id", F.hll_sketch_estimate("customers").alias("customers"))
