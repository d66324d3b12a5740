"""Shoppers that look like the same person.

Two current shoppers are linked when their normalised emails match, or
their normalised names and cities match; clusters are the connected groups
of that relation.  Links are never materialised pairwise: every shopper is
tied to the smallest label in each of its groups, and labels are spread
by alternating grouped minimums, with pointer jumping (a shopper adopts its
label's own label) so chains shrink by half each round, until nothing
changes.  Each round is linear in the number of shoppers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.dimensions import current_shopper_versions


def email_key(col: str = "email"):
    return F.lower(F.trim(F.col(col)))


def name_city_key():
    name = F.regexp_replace(F.lower(F.trim("shopper_name")), r"\s+", " ")
    city = F.lower(F.trim("city"))
    return F.when(F.col("shopper_name").isNotNull() & F.col("city").isNotNull(),
                  F.to_json(F.struct(name.alias("n"), city.alias("c"))))


def shoppers_sharing_email(shoppers: DataFrame) -> DataFrame:
    """Email keys held by two or more current shoppers, with their sorted ids."""
    current = current_shopper_versions(shoppers).select("shopper_id", email_key().alias("email_key"))
    return current.filter(F.col("email_key").isNotNull()).groupBy("email_key").agg(
        F.array_sort(F.collect_list("shopper_id")).alias("shopper_ids"),
        F.count(F.lit(1)).alias("shoppers"),
    ).filter(F.col("shoppers") >= 2)


def connected_labels(members: DataFrame, group_cols: list[str]) -> DataFrame:
    """Smallest member id of each connected component.

    ``members`` has an ``id`` column and one column per grouping; two ids
    are linked when they share a non-null value in any grouping column.
    Returns ``(id, label)``.
    """
    from tillroll.session import checkpoint_root

    spark = members.sparkSession
    checkpoint_root(spark)
    members = members.checkpoint(eager=True)
    memberships = [members.select("id", F.col(g).alias("g")).filter(F.col("g").isNotNull()) for g in group_cols]
    labels = members.select("id", F.col("id").alias("label"))
    while True:
        previous = labels
        for member in memberships:
            group_min = member.join(labels, "id").groupBy("g").agg(F.min("label").alias("_m"))
            offered = member.join(group_min, "g").groupBy("id").agg(F.min("_m").alias("_m"))
            labels = labels.join(offered, "id", "left").select(
                "id", F.least("label", F.coalesce("_m", F.col("label"))).alias("label"))
        # Pointer jumping: adopt the label of one's label, halving label chains.
        parents = labels.select(F.col("id").alias("label"), F.col("label").alias("_p"))
        labels = labels.join(parents, "label", "left").select(
            "id", F.least("label", F.coalesce("_p", F.col("label"))).alias("label"))
        labels = labels.checkpoint(eager=True)
        changed = labels.join(previous.withColumnRenamed("label", "_old"), "id") \
            .filter(F.col("label") != F.col("_old")).limit(1).count()
        if changed == 0:
            return labels


def shopper_identity_clusters(shoppers: DataFrame) -> DataFrame:
    """Cluster id (smallest member) and size for every current shopper."""
    current = current_shopper_versions(shoppers)
    members = current.select(F.col("shopper_id").alias("id"), email_key().alias("email_key"),
                             name_city_key().alias("name_city"))
    labels = connected_labels(members, ["email_key", "name_city"])
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(F.col("id").alias("shopper_id"), F.col("label").alias("cluster_id"),
                                              "cluster_size")
