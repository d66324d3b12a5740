"""Declared schemas of the daily extracts and a loader for them.

Every extract is read with its schema spelled out, so a changed file
fails loudly instead of silently changing a column's type.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SHOPPERS = T.StructType([
    T.StructField("shopper_id", T.LongType()),
    T.StructField("shopper_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("credit_balance", T.DoubleType()),
    T.StructField("joined_on", T.DateType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("sku", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("category_name", T.StringType()),
    T.StructField("category_class", T.IntegerType()),
    T.StructField("pack_size", T.IntegerType()),
    T.StructField("list_price", T.DoubleType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

RECEIPTS = T.StructType([
    T.StructField("receipt_id", T.LongType()),
    T.StructField("shopper_id", T.LongType()),
    T.StructField("store_id", T.IntegerType()),
    T.StructField("channel", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("ordered_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

RECEIPT_LINES = T.StructType([
    T.StructField("receipt_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("discount", T.DoubleType()),
    T.StructField("tax_rate", T.DoubleType()),
    T.StructField("promo_codes", T.ArrayType(T.StringType())),
])

STORES = T.StructType([
    T.StructField("store_id", T.IntegerType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("opened_on", T.DateType()),
    T.StructField("closed_on", T.DateType()),
    T.StructField("floor_area_m2", T.IntegerType()),
])

COUNTRIES = T.StructType([
    T.StructField("country_code", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("region_name", T.StringType()),
])

CATEGORIES = T.StructType([
    T.StructField("category_name", T.StringType()),
    T.StructField("category_class", T.IntegerType()),
    T.StructField("description", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

EXTRACT_SCHEMAS = {
    "shoppers": SHOPPERS,
    "products": PRODUCTS,
    "receipts": RECEIPTS,
    "receipt_lines": RECEIPT_LINES,
    "stores": STORES,
    "countries": COUNTRIES,
    "categories": CATEGORIES,
}


def read_extract(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one extract, ``<source_dir>/<name>.parquet``, with its declared schema."""
    return spark.read.schema(EXTRACT_SCHEMAS[name]).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Extracts:
    """The seven extracts of one delivery, as lazily read DataFrames."""

    shoppers: DataFrame
    products: DataFrame
    receipts: DataFrame
    receipt_lines: DataFrame
    stores: DataFrame
    countries: DataFrame
    categories: DataFrame

    def replace(self, **changes: DataFrame) -> "Extracts":
        values = {name: getattr(self, name) for name in EXTRACT_SCHEMAS}
        values.update(changes)
        return Extracts(**values)


def load_extracts(spark: SparkSession, source_dir: str) -> Extracts:
    """Read every extract of a delivery folder."""
    return Extracts(**{name: read_extract(spark, source_dir, name) for name in EXTRACT_SCHEMAS})
