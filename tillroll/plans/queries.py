"""Named jobs over a delivery folder: each takes ``(spark, source_dir)``.

They wire the extracts of one folder into the operators, warehouse runs
and reports, and return the result as a DataFrame over the whole tables.
Jobs that keep state (warehouse runs, streams, written catalogs) work in a
fresh folder under the session's checkpoint root, so every call starts
from an empty warehouse.  Parameters a job needs (run dates, reference
dates) are fixed here and noted in each docstring.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.schedule import load_date
from tillroll.operators import batches, catalog, checks, dimensions, identity, profiling
from tillroll.operators.sales import line_tasks, receipt_headers
from tillroll.plans import category_sequences, customer_counts, masters, placeholders, reports, surrogate_keys, tax
from tillroll.plans.star import build_star
from tillroll.plans.stores import build_store_dim as _store_dim
from tillroll.plans.stores import missing_store_days as _missing_store_days
from tillroll.session import checkpoint_root, scratch_path
from tillroll.sources import storage
from tillroll.sources.extracts import Extracts, load_extracts

# Fixed parameters of the registered jobs.
RUN_DATE = dt.date(2016, 6, 1)                         # run date of single-run jobs
PREVIOUS_DIM_MOMENT = dt.datetime(2016, 1, 1, 12, 0)   # state of the "current" dimension before a refresh
AS_OF_MOMENT = dt.datetime(2016, 6, 1, 12, 0)          # moment of the as-of customer dimension
MAILING_DATE = dt.date(2017, 1, 1)                     # sales before it teach the recommendations
REFERENCE_DATE = dt.date(2017, 3, 1)                   # reference date of store and activity reports
CATALOG_RUN_AT = dt.datetime(2017, 3, 1, 12, 0)        # stamp of categories added to the catalog
RETRY_FIRST_RUN = dt.date(2015, 6, 1)                  # run whose dimensions lack later keys
CATCH_UP_DAYS = 3                                      # missed runs replayed by the catch-up job
DELIVERY_RUNS = [dt.date(2015, 3, 12), dt.date(2015, 9, 1), dt.date(2016, 3, 1), dt.date(2016, 9, 1), dt.date(2017, 3, 1)]
LAST_GOOD_RUN = dt.date(2016, 3, 1)                    # run to which the roll-back job returns


def _ex(spark: SparkSession, source_dir: str) -> Extracts:
    return load_extracts(spark, source_dir)


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written as a new table, and read back from it."""
    path = scratch_path(rows.sparkSession, name)
    storage.write_version(rows, path)
    return storage.read_version(rows.sparkSession, path, rows.schema)


def _refreshed(merged: DataFrame, table: str) -> DataFrame:
    """Write a refreshed dimension, without ``action``, as a new version; return the merge with its actions."""
    merged = _stored(merged, f"{table}-merge")
    storage.write_version(merged.drop("action"), scratch_path(merged.sparkSession, table))
    return merged


def _quarantined(rows: DataFrame, found: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Write the rows that break a rule and, beside them, the valid ones; return the former."""
    found = _stored(found, f"{name}-quarantine")
    _stored(rows.join(found.select(*keys).distinct(), keys, "left_anti"), f"{name}-valid")
    return found


# -- the star schema and its acceptance report --------------------------------
def net_sales_by_segment_category_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Acceptance report: net sales by segment, category and order year."""
    star = build_star(_ex(spark, source_dir))
    return reports.net_sales_by_segment_category_year(star.fact_sales, star.dim_customer, star.dim_product)


def sales_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of arrived receipts that a full load cannot load, with their reason, as stored."""
    return _stored(build_star(_ex(spark, source_dir)).sales_rejects, "sales-rejects")


def load_sales_with_placeholders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store all valid sales, and both dimensions with placeholders for the keys they lack; return the placeholders."""
    ex = _ex(spark, source_dir)
    star = build_star(ex)
    fact = _stored(placeholders.valid_sales(ex.receipts, ex.receipt_lines), "fact")
    added = []
    for name, dimension in (("customer", star.dim_customer), ("product", star.dim_product)):
        key = f"{name}_id"
        missing = _stored(placeholders.missing_members(fact, dimension, key), f"missing-{name}s")
        _stored(placeholders.add_placeholders(dimension, missing, key), f"dim_{name}")
        added.append(missing.select(F.lit(name).alias("dimension"), F.col(key).alias("member_id"), "first_order_date", "lines", "net_amount"))
    return added[0].unionByName(added[1])


def load_star_with_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the customer history and the products with keys of their own, and the fact that points to them."""
    ex = _ex(spark, source_dir)
    customers = _stored(surrogate_keys.keyed_customers(None, ex.shoppers, ex.countries), "customer-versions")
    products = _stored(surrogate_keys.keyed_products(None, ex.products), "products")
    fact = surrogate_keys.keyed_fact(build_star(ex).fact_sales, receipt_headers(ex.receipts), customers, products)
    return _stored(fact, "fact-with-keys")


# -- dimensions ---------------------------------------------------------------
def refresh_customer_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 1 refresh from all shoppers of the dimension as it stood at ``PREVIOUS_DIM_MOMENT``."""
    ex = _ex(spark, source_dir)
    current = dimensions.customer_source(ex.shoppers, ex.countries, PREVIOUS_DIM_MOMENT)
    return _refreshed(dimensions.refresh_customer_dim(current, ex.shoppers, ex.countries), "dim_customer")


def refresh_product_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 1 refresh from all products of the dimension as it stood at ``PREVIOUS_DIM_MOMENT``."""
    ex = _ex(spark, source_dir)
    current = dimensions.product_source(ex.products, PREVIOUS_DIM_MOMENT)
    return _refreshed(dimensions.refresh_product_dim(current, ex.products), "dim_product")


def current_shopper_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.current_shopper_versions(_ex(spark, source_dir).shoppers)


def customer_dim_history(spark: SparkSession, source_dir: str) -> DataFrame:
    ex = _ex(spark, source_dir)
    return _stored(dimensions.customer_dim_history(ex.shoppers, ex.countries), "customer-history")


def customer_dim_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension as it stood at ``AS_OF_MOMENT``."""
    ex = _ex(spark, source_dir)
    return dimensions.customer_dim_as_of(ex.shoppers, ex.countries, AS_OF_MOMENT)


def build_store_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store dimension with open flags for ``REFERENCE_DATE``."""
    ex = _ex(spark, source_dir)
    return _store_dim(ex.stores, ex.countries, REFERENCE_DATE)


def build_date_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return batches.build_date_dim(_ex(spark, source_dir).receipts)


def insert_missing_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add missing product categories to the catalog, write it back, return it."""
    ex = _ex(spark, source_dir)
    out = scratch_path(spark, "categories")
    catalog.insert_missing_categories(ex.categories, ex.products, CATALOG_RUN_AT).write.parquet(out)
    return spark.read.parquet(out)


# -- batches ------------------------------------------------------------------
def assign_load_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return batches.assign_load_date(_ex(spark, source_dir).receipts)


def select_run_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipt rows picked up by run ``RUN_DATE``."""
    return batches.select_run_batch(_ex(spark, source_dir).receipts, RUN_DATE)


def daily_batch_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    ex = _ex(spark, source_dir)
    return batches.daily_batch_sizes(ex.receipts, ex.receipt_lines)


def arrival_lag_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return batches.arrival_lag_histogram(_ex(spark, source_dir).receipts)


# -- checks and profiles --------------------------------------------------------
def validate_shoppers(spark: SparkSession, source_dir: str) -> DataFrame:
    ex = _ex(spark, source_dir)
    return _quarantined(ex.shoppers, checks.validate_shoppers(ex.shoppers, ex.countries), ["shopper_id", "updated_at"], "shoppers")


def validate_products(spark: SparkSession, source_dir: str) -> DataFrame:
    ex = _ex(spark, source_dir)
    return _quarantined(ex.products, checks.validate_products(ex.products, ex.categories), ["product_id"], "products")


def validate_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    ex = _ex(spark, source_dir)
    return checks.validate_receipts(ex.receipts, ex.stores, ex.shoppers, ex.receipt_lines)


def validate_receipt_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    ex = _ex(spark, source_dir)
    return checks.validate_receipt_lines(ex.receipt_lines, ex.receipts, ex.products)


def distinct_receipt_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = _ex(spark, source_dir).receipt_lines
    cols = [c for c in lines.columns if c not in ("receipt_id", "line_no")]
    return lines.groupBy("receipt_id", "line_no").agg(
        *[F.first(c).alias(c) for c in cols], F.count(F.lit(1)).alias("copies"))


def waiting_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    ex = _ex(spark, source_dir)
    return checks.waiting_lines(ex.receipt_lines, ex.receipts)


def source_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    ex = _ex(spark, source_dir)
    return profiling.source_duplicate_report({n: getattr(ex, n) for n in profiling.EXTRACT_KEYS})


def profile_source_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    ex = _ex(spark, source_dir)
    names = ["shoppers", "products", "receipts", "receipt_lines", "stores", "countries", "categories"]
    return profiling.profile_source_columns({n: getattr(ex, n) for n in names})


def fact_dimension_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose customer or product is missing from the dimensions built from empty."""
    star = build_star(_ex(spark, source_dir))
    return reports.fact_dimension_integrity(star.fact_sales, star.dim_customer, star.dim_product)


def reconcile_fact_to_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    ex = _ex(spark, source_dir)
    star = build_star(ex)
    return reports.reconcile_fact_to_sources(ex, star.fact_sales, star.sales_rejects)


# -- identities -------------------------------------------------------------
def merge_duplicate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store one master customer per identity cluster, the master of every customer and the fact under master ids."""
    ex = _ex(spark, source_dir)
    star = build_star(ex)
    clusters = _stored(identity.shopper_identity_clusters(ex.shoppers), "customer-clusters")
    merged = masters.merge_duplicate_customers(star.dim_customer, clusters, _stored(star.fact_sales, "fact"))
    _stored(merged.members, "customer-masters")
    _stored(merged.fact_sales, "fact-by-master")
    return _stored(merged.masters, "master-customers")


def shoppers_sharing_email(spark: SparkSession, source_dir: str) -> DataFrame:
    return identity.shoppers_sharing_email(_ex(spark, source_dir).shoppers)


def shopper_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return identity.shopper_identity_clusters(_ex(spark, source_dir).shoppers)


# -- reports over the fact ------------------------------------------------------
def _fact(spark: SparkSession, source_dir: str):
    ex = _ex(spark, source_dir)
    return ex, build_star(ex)


def monthly_net_sales_by_store(spark, source_dir):
    return reports.monthly_net_sales_by_store(_fact(spark, source_dir)[1].fact_sales)


def daily_net_sales(spark, source_dir):
    return reports.daily_net_sales(_fact(spark, source_dir)[1].fact_sales)


def top_products_by_month(spark, source_dir):
    star = _fact(spark, source_dir)[1]
    return reports.top_products_by_month(star.fact_sales, star.dim_product)


def top_customers_by_year(spark, source_dir):
    return reports.top_customers_by_year(_fact(spark, source_dir)[1].fact_sales)


def sales_rollup_by_geography(spark, source_dir):
    ex, star = _fact(spark, source_dir)
    return reports.sales_rollup_by_geography(star.fact_sales, _store_dim(ex.stores, ex.countries, REFERENCE_DATE))


def sales_cube_channel_segment(spark, source_dir):
    star = _fact(spark, source_dir)[1]
    return reports.sales_cube_channel_segment(star.fact_sales, star.dim_customer)


def store_rank_in_region_by_year(spark, source_dir):
    ex, star = _fact(spark, source_dir)
    return reports.store_rank_in_region_by_year(star.fact_sales, _store_dim(ex.stores, ex.countries, REFERENCE_DATE))


def category_share_by_store(spark, source_dir):
    ex, star = _fact(spark, source_dir)
    return reports.category_share_by_store(star.fact_sales, star.dim_product, line_tasks(ex.receipt_lines))


def new_vs_returning_by_month(spark, source_dir):
    return reports.new_vs_returning_by_month(_fact(spark, source_dir)[1].fact_sales)


def basket_size_distribution(spark, source_dir):
    return reports.basket_size_distribution(_fact(spark, source_dir)[1].fact_sales)


def median_basket_value_by_store(spark, source_dir):
    return reports.median_basket_value_by_store(_fact(spark, source_dir)[1].fact_sales)


def returns_by_product_month(spark, source_dir):
    return reports.returns_by_product_month(_fact(spark, source_dir)[1].fact_sales)


def sales_by_weekday_hour(spark, source_dir):
    ex, star = _fact(spark, source_dir)
    return reports.sales_by_weekday_hour(star.fact_sales, receipt_headers(ex.receipts))


def promo_code_usage(spark, source_dir):
    ex, star = _fact(spark, source_dir)
    return reports.promo_code_usage(star.fact_sales, ex.receipt_lines.dropDuplicates(["receipt_id", "line_no"]))


def customer_running_net(spark, source_dir):
    return reports.customer_running_net(_fact(spark, source_dir)[1].fact_sales)


def store_month_over_month(spark, source_dir):
    return reports.store_month_over_month(_fact(spark, source_dir)[1].fact_sales)


def store_daily_moving_average(spark, source_dir):
    return reports.store_daily_moving_average(_fact(spark, source_dir)[1].fact_sales)


def customer_purchase_gaps(spark, source_dir):
    return reports.customer_purchase_gaps(_fact(spark, source_dir)[1].fact_sales)


def cohort_retention_monthly(spark, source_dir):
    return reports.cohort_retention_monthly(_fact(spark, source_dir)[1].fact_sales)


def customer_rfm_scores(spark, source_dir):
    """RFM scores at the day after the latest order date."""
    return reports.customer_rfm_scores(_fact(spark, source_dir)[1].fact_sales)


def inactive_customers(spark, source_dir):
    """Customers inactive for a year before ``REFERENCE_DATE``."""
    star = _fact(spark, source_dir)[1]
    return reports.inactive_customers(star.fact_sales, star.dim_customer, REFERENCE_DATE)


def approx_distinct_customers_by_month(spark, source_dir):
    return reports.approx_distinct_customers_by_month(_fact(spark, source_dir)[1].fact_sales)


def approx_basket_value_quantiles(spark, source_dir):
    return reports.approx_basket_value_quantiles(_fact(spark, source_dir)[1].fact_sales)


def approx_top_products(spark, source_dir):
    return reports.top_products_by_lines(_ex(spark, source_dir).receipt_lines)


def product_pairs_in_baskets(spark, source_dir):
    return reports.product_pairs_in_baskets(_fact(spark, source_dir)[1].fact_sales)


def price_deviation_lines(spark, source_dir):
    ex = _ex(spark, source_dir)
    return reports.price_deviation_lines(ex.receipt_lines, ex.products)


def sales_with_customer_at_sale(spark, source_dir):
    ex, star = _fact(spark, source_dir)
    return reports.sales_with_customer_at_sale(star.fact_sales, receipt_headers(ex.receipts), ex.shoppers)


def store_weekday_profile(spark, source_dir):
    return reports.store_weekday_profile(_fact(spark, source_dir)[1].fact_sales)


def distinct_customers_any_period(spark, source_dir):
    """Different customers per month and per year up to it, by store and overall, from stored daily summaries."""
    summaries = _stored(customer_counts.summarise(_fact(spark, source_dir)[1].fact_sales), "daily-customers")
    return customer_counts.customers_in_periods(summaries, customer_counts.months_and_years(summaries))


def category_purchase_sequences(spark, source_dir):
    """Categories that at least 5% of the customers buy one after another."""
    ex, star = _fact(spark, source_dir)
    histories = _stored(category_sequences.purchase_histories(star.fact_sales, ex.products), "purchase-histories")
    return category_sequences.category_purchase_sequences(histories)


def forecast_store_daily_net(spark, source_dir):
    ex, star = _fact(spark, source_dir)
    return reports.forecast_store_daily_net(star.fact_sales, ex.stores)


def monthly_tax_return(spark, source_dir):
    """Taxable sales and tax due per month, store country and tax rate."""
    ex, star = _fact(spark, source_dir)
    return tax.monthly_tax_return(star.fact_sales, ex.receipts, ex.receipt_lines, ex.stores)


def missing_store_days(spark, source_dir):
    """Runs of days on which an open store delivered no receipt, to chase lost deliveries."""
    ex = _ex(spark, source_dir)
    return _missing_store_days(ex.receipts, ex.stores)
