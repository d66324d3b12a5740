"""Taxable sales and tax due, with cancellations booked when they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.cleaning import code
from tillroll.functions.joins import bounded_broadcast
from tillroll.functions.schedule import load_date, yyyymm

REVERSING = ("CANCELLED", "RETURNED")


def monthly_tax_return(fact: DataFrame, receipts: DataFrame, receipt_lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Net sales, reversals and tax for each month, store country and tax rate.

    A line is a sale in the month of the run that loaded it.  If its receipt
    is ever cancelled or returned, it is also a reversal, in the month of
    the run that picked up the first such header.  So a closed month never
    changes.  Tax is rounded half-up once for each row.
    """
    rates = receipt_lines.select("receipt_id", "line_no", F.col("tax_rate").cast("decimal(4,3)").alias("tax_rate")) \
        .dropDuplicates(["receipt_id", "line_no"])
    reversed_in = receipts.filter(code("status").isin(*REVERSING)).groupBy("receipt_id") \
        .agg(yyyymm(load_date(F.min("received_at"))).alias("reversal"))
    lines = fact.select("receipt_id", "line_no", "store_id", "net_amount", yyyymm("load_date").alias("sale")) \
        .join(rates, ["receipt_id", "line_no"]).join(reversed_in, "receipt_id", "left")
    # Summed by both months first, so that booking a line twice copies only sums.
    sums = lines.groupBy("store_id", "tax_rate", "sale", "reversal").agg(F.sum("net_amount").cast("decimal(28,4)").alias("net"))
    zero = F.lit(0).cast("decimal(28,4)")
    booking = lambda month, sold, back: F.struct(F.col(month).alias("month"), sold.alias("sold"), back.alias("back"))
    booked = sums.select("store_id", "tax_rate", F.inline(F.array(booking("sale", F.col("net"), zero), booking("reversal", zero, F.col("net"))))) \
        .filter("month is not null")
    countries = bounded_broadcast(stores.select("store_id", code("country_code").alias("country_code")))
    total = booked.join(countries, "store_id", "left").groupBy("month", "country_code", "tax_rate").agg(
        F.sum("sold").cast("decimal(28,4)").alias("sold_net"), F.sum("back").cast("decimal(28,4)").alias("reversed_net"))
    total = total.withColumn("taxable", (F.col("sold_net") - F.col("reversed_net")).cast("decimal(28,4)"))
    return total.withColumn("tax", F.round(F.col("taxable") * F.col("tax_rate"), 2).cast("decimal(28,2)"))


MONTHLY_TAX_RETURN_SQL = """
rate AS (SELECT DISTINCT ON (receipt_id, line_no) receipt_id, line_no, CAST(tax_rate AS DECIMAL(4,3)) AS tax_rate FROM receipt_lines),
reversal AS (
    SELECT receipt_id, greatest(CAST(min(received_at) + INTERVAL 12 HOUR AS DATE), DATE '2015-03-12') AS day
    FROM receipts WHERE upper(trim(status)) IN ('CANCELLED', 'RETURNED') GROUP BY receipt_id
),
booking AS (
    SELECT load_date AS day, store_id, tax_rate, net_amount AS sold, 0 AS back FROM sales_fact JOIN rate USING (receipt_id, line_no)
    UNION ALL
    SELECT r.day, store_id, tax_rate, 0, net_amount FROM sales_fact JOIN rate USING (receipt_id, line_no) JOIN reversal r USING (receipt_id)
),
total AS (
    SELECT CAST(year(day) * 100 + month(day) AS INTEGER) AS month, s.country_code, tax_rate,
           CAST(sum(sold) AS DECIMAL(28,4)) AS sold_net, CAST(sum(back) AS DECIMAL(28,4)) AS reversed_net
    FROM booking LEFT JOIN store_dim s USING (store_id) GROUP BY ALL
)
SELECT *, CAST(sold_net - reversed_net AS DECIMAL(28,4)) AS taxable,
       CAST(round(CAST(sold_net - reversed_net AS DECIMAL(28,4)) * tax_rate, 2) AS DECIMAL(28,2)) AS tax
FROM total
"""
