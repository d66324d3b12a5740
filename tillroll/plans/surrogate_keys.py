"""Warehouse keys: numbers that stand for one customer version or one product, whatever later runs bring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tillroll.operators.dimensions import close_history, customer_dim_history, product_source, refresh_product_dim
from tillroll.operators.sales import PRODUCT_SPREAD
from tillroll.operators.stats import global_position


def with_keys(rows: DataFrame, stored: DataFrame | None, identity: list[str], key: str) -> DataFrame:
    """``rows`` with the ``key`` that each has in ``stored``; new rows are numbered on from the largest one there."""
    if stored is None:
        return rows.join(global_position(rows.select(*identity), identity, key), identity)
    known = stored.select(*identity, key)
    used = known.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
    new = global_position(rows.select(*identity).join(known, identity, "left_anti"), identity, key)
    return rows.join(known.unionByName(new.withColumn(key, F.col(key) + used)), identity)


def keyed_customers(stored: DataFrame | None, shoppers: DataFrame, countries: DataFrame) -> DataFrame:
    """The customer history with a ``customer_key`` for each version; ``stored`` is the one of the last run."""
    history = customer_dim_history(shoppers, countries) if stored is None \
        else close_history(stored.drop("customer_key"), shoppers, countries)
    return with_keys(history, stored, ["customer_id", "valid_from"], "customer_key")


def keyed_products(stored: DataFrame | None, products: DataFrame) -> DataFrame:
    """The product dimension with a ``product_key``; ``stored`` is the one of the last run."""
    merged = product_source(products) if stored is None else refresh_product_dim(stored, products).drop("action")
    return with_keys(merged, stored, ["product_id"], "product_key")


def keyed_fact(fact: DataFrame, headers: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Fact lines with the key of their product and of the customer version in effect at the sale.

    A sale before a customer's first version takes that one.  Anonymous
    lines have no version and skip the lookup.
    """
    spread = products.select("product_id", "product_key", F.explode(F.sequence(F.lit(0), F.lit(PRODUCT_SPREAD - 1))).alias("_part"))
    lines = fact.select("receipt_id", "line_no", "customer_id", "product_id", "net_amount",
                        F.pmod(F.xxhash64("receipt_id", "line_no"), F.lit(PRODUCT_SPREAD)).cast("int").alias("_part")) \
        .join(spread, ["product_id", "_part"])
    first = F.col("valid_from") == F.min("valid_from").over(W.partitionBy("customer_id"))
    versions = customers.select(F.col("customer_id").alias("_customer"), "customer_key", F.col("valid_from").alias("customer_valid_from"),
                                "valid_to", first.alias("_first"))
    in_effect = (F.col("customer_id") == F.col("_customer")) & (F.col("_first") | (F.col("customer_valid_from") <= F.col("ordered_at"))) \
        & (F.col("valid_to").isNull() | (F.col("ordered_at") < F.col("valid_to")))
    identified = lines.filter("customer_id is not null").join(headers.select("receipt_id", "ordered_at"), "receipt_id").join(versions, in_effect)
    columns = ["receipt_id", "line_no", "customer_id", "customer_valid_from", "customer_key", "product_id", "product_key", "net_amount"]
    return identified.select(*columns).unionByName(lines.filter("customer_id is null").drop("_part"), allowMissingColumns=True).select(*columns)
