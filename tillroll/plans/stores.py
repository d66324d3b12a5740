"""The store dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.cleaning import code
from tillroll.functions.joins import bounded_broadcast
from tillroll.functions.schedule import date_lit


def build_store_dim(stores: DataFrame, countries: DataFrame, reference_date: dt.date) -> DataFrame:
    """Stores with cleaned names, country and region names, and an open flag for a date."""
    lookup = bounded_broadcast(countries.select(F.col("country_code").alias("_cc"), "country_name", "region_name"))
    ref = date_lit(reference_date)
    rows = stores.select("store_id", F.trim("store_name").alias("store_name"), F.trim("city").alias("city"),
                         code("country_code").alias("country_code"), "opened_on", "closed_on")
    return rows.join(lookup, F.col("country_code") == F.col("_cc"), "left").select(
        "store_id", "store_name", "city", "country_code", "country_name", "region_name", "opened_on", "closed_on",
        ((F.col("opened_on") <= ref) & (F.col("closed_on").isNull() | (F.col("closed_on") > ref))).alias("is_open"))


def missing_store_days(receipts: DataFrame, stores: DataFrame) -> DataFrame:
    """Unbroken runs of days on which an open store delivered no receipt, between the first and last day of all receipts.

    Without any receipt there are no such days.
    """
    first, last = receipts.agg(F.to_date(F.min("ordered_at")), F.to_date(F.max("ordered_at"))).first()
    stores = stores.filter(F.lit(first is not None))
    opened = F.greatest("opened_on", F.lit(first).cast("date"))
    closed = F.least(F.date_sub("closed_on", 1), F.lit(last).cast("date"))
    # The days around the open time bound the gaps at its ends.
    spans = stores.select("store_id", opened.alias("_from"), closed.alias("_to")).filter("_from <= _to")
    edges = spans.select("store_id", F.explode(F.array(F.date_sub("_from", 1), F.date_add("_to", 1))).alias("day"))
    days = receipts.select("store_id", F.to_date("ordered_at").alias("day")).distinct() \
        .join(bounded_broadcast(spans), "store_id").filter("day between _from and _to").select("store_id", "day")
    following = F.lead("day").over(Window.partitionBy("store_id").orderBy("day"))
    return days.union(edges).withColumn("_next", following).filter(F.datediff("_next", "day") > 1).select(
        "store_id", F.date_add("day", 1).alias("first_day"), F.date_sub("_next", 1).alias("last_day"),
        (F.datediff("_next", "day") - 1).alias("days"))


MISSING_STORE_DAYS_SQL = """
WITH span AS (SELECT min(CAST(ordered_at AS DATE)) AS a, max(CAST(ordered_at AS DATE)) AS b FROM receipts),
day AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
missing AS (
    SELECT store_id, day, day - CAST(row_number() OVER (PARTITION BY store_id ORDER BY day) AS INTEGER) AS run
    FROM stores JOIN day ON opened_on <= day AND (closed_on IS NULL OR closed_on > day)
    WHERE NOT EXISTS (SELECT 1 FROM receipts r WHERE r.store_id = stores.store_id AND CAST(r.ordered_at AS DATE) = day)
)
SELECT store_id, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS days FROM missing GROUP BY store_id, run
"""
