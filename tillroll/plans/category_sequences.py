"""Product categories that customers buy one after another."""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sequences may be as long as the data make them.
ANY_LENGTH = 2**31 - 1


def purchase_histories(fact: DataFrame, products: DataFrame) -> DataFrame:
    """``customer_id`` and ``sequence``: the categories bought on each day, in order of days.

    Returns, anonymous sales and products without a category are left out.
    """
    categories = products.select("product_id", "category_name").distinct().filter(F.col("category_name").isNotNull())
    days = fact.filter(F.col("customer_id").isNotNull() & (F.col("quantity") > 0)).join(categories, "product_id") \
        .groupBy("customer_id", "order_date").agg(F.array_sort(F.collect_set("category_name")).alias("bought"))
    return days.groupBy("customer_id").agg(F.array_sort(F.collect_list(F.struct("order_date", "bought"))).alias("days")) \
        .select("customer_id", F.col("days.bought").alias("sequence"))


def category_purchase_sequences(histories: DataFrame, min_support: float = 0.05) -> DataFrame:
    """Sequences of two or more categories that at least ``min_support`` of the customers follow, each on a later day than the last.

    ``support`` is the share of all customers that follow the sequence, and
    ``confidence`` the share of those who follow it without its last category.
    """
    n = histories.count()
    wanted = max(1, int((Decimal(str(min_support)) * n).to_integral_value(ROUND_CEILING)))
    # Half a customer less, so that rounding can't ask for one too many.
    miner = PrefixSpan(minSupport=(wanted - 0.5) / max(n, 1), maxPatternLength=ANY_LENGTH)
    # Categories bought together on one day are found too; only those bought one by one are wanted.
    found = miner.findFrequentSequentialPatterns(histories).filter(F.forall("sequence", lambda day: F.size(day) == 1)) \
        .select(F.flatten("sequence").alias("sequence"), F.col("freq").alias("customers")).checkpoint()
    begun = found.select(F.col("sequence").alias("start"), F.col("customers").alias("started"))
    start = F.slice("sequence", 1, F.size("sequence") - 1)
    return found.filter(F.size("sequence") >= 2).join(begun, start == F.col("start")).select(
        "sequence", "customers", (F.col("customers") / n).alias("support"), (F.col("customers") / F.col("started")).alias("confidence"))
