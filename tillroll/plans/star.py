"""The star schema computed in one pass from a delivery of extracts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.dimensions import customer_source, product_source
from tillroll.operators.sales import build_sales, to_fact, to_rejects
from tillroll.sources.extracts import Extracts


@dataclass(frozen=True)
class Star:
    """Dimensions and fact of a warehouse loaded from empty, as lazy DataFrames."""

    dim_customer: DataFrame
    dim_product: DataFrame
    fact_sales: DataFrame
    sales_rejects: DataFrame


def build_star(ex: Extracts) -> Star:
    dim_customer = customer_source(ex.shoppers, ex.countries)
    dim_product = product_source(ex.products)
    # A dimension built from empty has exactly one row per source key, so
    # the key sets come straight from the extracts without building rows.
    customer_keys = ex.shoppers.select(F.col("shopper_id").alias("customer_id"))
    product_keys = ex.products.select("product_id")
    lines = build_sales(ex.receipts, ex.receipt_lines, customer_keys, product_keys)
    loads = F.col("reason").isNull()
    return Star(dim_customer, dim_product, to_fact(lines.filter(loads)), to_rejects(lines.filter(~loads)))
