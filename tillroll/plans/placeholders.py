"""Sales that arrive before their customer or product: load them against placeholder dimension rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.sales import candidate_lines, receipt_headers, to_fact

PLACEHOLDER_SQL = """
, candidate AS (
    SELECT shopper_id, product_id, CAST(ordered_at AS DATE) AS order_date,
           CAST(CAST(quantity AS DECIMAL(12,3)) * CAST(unit_price AS DECIMAL(12,2))
                * (1 - COALESCE(CAST(discount AS DECIMAL(4,2)), 0)) AS DECIMAL(18,4)) AS net
    FROM classified WHERE quantity IS NOT NULL AND unit_price IS NOT NULL
),
missing AS (
    SELECT 'customer' AS dimension, shopper_id AS member_id, order_date, net
    FROM candidate ANTI JOIN known_customer USING (shopper_id) WHERE shopper_id IS NOT NULL
    UNION ALL
    SELECT 'product', product_id, order_date, net FROM candidate ANTI JOIN known_product USING (product_id)
)
SELECT dimension, member_id, min(order_date) AS first_order_date, count(*) AS lines, CAST(sum(net) AS DECIMAL(28,4)) AS net_amount
FROM missing GROUP BY ALL
"""


def valid_sales(receipts: DataFrame, receipt_lines: DataFrame) -> DataFrame:
    """Fact rows of all arrived lines with a quantity and a price, whether or not the dimensions know their keys."""
    lines = receipt_lines.filter("quantity is not null and unit_price is not null")
    return to_fact(candidate_lines(receipt_headers(receipts), lines))


def missing_members(fact: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """One row for each ``key`` that ``fact`` has and ``dimension`` lacks, with its first day, lines and net sales."""
    sales = fact.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.min("order_date").alias("first_order_date"), F.count("*").alias("lines"),
        F.sum("net_amount").cast("decimal(28,4)").alias("net_amount"))
    return sales.join(dimension.select(key), key, "left_anti")


def as_real(dimension: DataFrame) -> DataFrame:
    """``dimension`` with the columns that set placeholders apart."""
    return dimension.withColumns({"first_order_date": F.lit(None).cast("date"), "is_placeholder": F.lit(False)})


def add_placeholders(dimension: DataFrame, missing: DataFrame, key: str) -> DataFrame:
    """``dimension`` with a row for each of ``missing``: its key, first day and mark, everything else null.

    Real rows and earlier placeholders stay as they are.
    """
    if "is_placeholder" not in dimension.columns:
        dimension = as_real(dimension)
    added = missing.select(key, "first_order_date", F.lit(True).alias("is_placeholder"))
    return dimension.unionByName(added, allowMissingColumns=True)


def refresh_with_placeholders(dimension: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Replace the rows of ``dimension``, placeholders included, whose key ``source`` brings; add its new ones."""
    return dimension.join(source.select(key), key, "left_anti").unionByName(as_real(source))
