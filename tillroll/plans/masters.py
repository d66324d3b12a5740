"""Master customers: one record for each person that the shopper extract holds several times."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.sales import look_up

MERGED = ("customer_name", "email", "city", "country_code", "segment")


@dataclass(frozen=True)
class MasterCustomers:
    """Master records with their sales, the master of every customer, and the fact under master ids."""

    masters: DataFrame
    members: DataFrame
    fact_sales: DataFrame


def merge_duplicate_customers(dim_customer: DataFrame, clusters: DataFrame, fact: DataFrame) -> MasterCustomers:
    """Merge the customers of each cluster and move their sales to the master.

    ``clusters`` has ``shopper_id`` and ``cluster_id``.  Each column of a
    master comes from the member changed last among those that have a
    value; on a tie, from the smallest id.
    """
    members = clusters.select(F.col("shopper_id").alias("customer_id"), F.col("cluster_id").alias("master_id"))
    newest = F.struct("updated_at", -F.col("customer_id"))
    merged = dim_customer.join(members, "customer_id").groupBy("master_id").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), newest)).alias(c) for c in MERGED], F.count("*").alias("members"))
    # Sales are summed for each customer before they meet the masters.
    sales = fact.filter(F.col("customer_id").isNotNull()).groupBy("customer_id", "receipt_id").agg(F.sum("net_amount").alias("net")) \
        .groupBy("customer_id").agg(F.count("*").alias("receipts"), F.sum("net").alias("net")) \
        .join(members, "customer_id").groupBy("master_id").agg(F.sum("receipts").alias("receipts"), F.sum("net").alias("net"))
    masters = merged.join(sales, "master_id", "left").select(
        F.col("master_id").alias("customer_id"), *MERGED, "members", F.coalesce("receipts", F.lit(0)).cast("long").alias("receipts"),
        F.coalesce("net", F.lit(0)).cast("decimal(28,4)").alias("net_amount"))
    # Most customers are their own master, so the sales are compared with the few that aren't.
    moved = look_up(fact, members.filter("master_id <> customer_id"), "customer_id") \
        .withColumn("customer_id", F.coalesce("master_id", "customer_id")).select(*fact.columns)
    return MasterCustomers(masters, members, moved)
