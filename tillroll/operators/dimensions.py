"""Customer and product dimensions, type 1 refresh and type 2 history.

The shopper extract is versioned: every change is a new row stamped with
``updated_at``.  The product extract carries one current row per product.
Both dimensions are refreshed as type 1 (the latest source row overwrites
the stored one; keys gone from the source are retained so that old sales
still join), and the customer dimension also has a type 2 history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.cleaning import code, money
from tillroll.functions.joins import bounded_broadcast
from tillroll.functions.schedule import ntz

CUSTOMER_DIM = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("region_name", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("credit_balance", T.DecimalType(12, 2)),
    T.StructField("joined_on", T.DateType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

PRODUCT_DIM = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("sku", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("category_name", T.StringType()),
    T.StructField("category_class", T.IntegerType()),
    T.StructField("pack_size", T.IntegerType()),
    T.StructField("list_price", T.DecimalType(12, 2)),
    T.StructField("updated_at", T.TimestampNTZType()),
])

SHOPPER_COLUMNS = ["shopper_id", "shopper_name", "email", "city", "country_code",
                   "segment", "credit_balance", "joined_on", "updated_at"]


def _fail_if_null(key: Column, message: str) -> Column:
    return F.when(key.isNull(), F.raise_error(F.lit(message))).otherwise(key)


def visible_before(df: DataFrame, moment: dt.datetime | None, ts: str = "updated_at",
                   inclusive: bool = False) -> DataFrame:
    """Rows stamped before ``moment`` (or at it, when ``inclusive``)."""
    if moment is None:
        return df
    return df.filter(F.col(ts) <= ntz(moment) if inclusive else F.col(ts) < ntz(moment))


def current_shopper_versions(shoppers: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Latest version of every shopper, values as sent, with its version count.

    Only rows with ``updated_at`` before ``as_of`` count when it is given.
    Exact re-sent rows collapse (they share ``shopper_id`` and ``updated_at``).
    """
    rows = visible_before(shoppers, as_of)
    value = F.struct(*[F.col(c) for c in SHOPPER_COLUMNS if c != "shopper_id"])
    latest = rows.groupBy("shopper_id").agg(
        F.max_by(value, F.col("updated_at")).alias("v"),
        F.count_distinct("updated_at").alias("versions"),
    )
    return latest.select("shopper_id", *[F.col(f"v.{c}").alias(c) for c in SHOPPER_COLUMNS if c != "shopper_id"],
                         "versions")


def _country_lookup(countries: DataFrame) -> DataFrame:
    return bounded_broadcast(countries.select(
        F.col("country_code").alias("_cc"), "country_name", "region_name"))


def conform_shoppers(versions: DataFrame, countries: DataFrame) -> DataFrame:
    """Apply the customer dimension's cleaning rules to shopper rows.

    Names are trimmed, emails trimmed and lower-cased, codes trimmed and
    upper-cased, the balance becomes decimal(12,2); country and region
    names come from ``countries`` (null when the code is unknown).
    """
    cleaned = versions.select(
        _fail_if_null(F.col("shopper_id"), "shopper_id is null in the shopper extract").alias("customer_id"),
        F.trim("shopper_name").alias("customer_name"),
        F.lower(F.trim("email")).alias("email"),
        F.col("city"),
        code("country_code").alias("country_code"),
        code("segment").alias("segment"),
        money("credit_balance").alias("credit_balance"),
        F.col("joined_on"),
        F.col("updated_at"),
    )
    joined = cleaned.join(_country_lookup(countries), F.col("country_code") == F.col("_cc"), "left")
    return joined.select(*[F.col(f.name) for f in CUSTOMER_DIM.fields])


def customer_source(shoppers: DataFrame, countries: DataFrame, as_of: dt.datetime | None = None,
                    inclusive: bool = False) -> DataFrame:
    """One cleaned row per shopper from its latest version before ``as_of``."""
    rows = visible_before(shoppers, as_of, inclusive=inclusive)
    rows = rows.withColumn("shopper_id", _fail_if_null(F.col("shopper_id"), "shopper_id is null in the shopper extract"))
    value = F.struct(*[F.col(c) for c in SHOPPER_COLUMNS])
    latest = rows.groupBy("shopper_id").agg(F.max_by(value, F.col("updated_at")).alias("v")).select("v.*")
    return conform_shoppers(latest, countries)


def product_source(products: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """One cleaned row per product; fails on a null key or two different rows for one key."""
    rows = visible_before(products, as_of)
    cols = [f.name for f in PRODUCT_DIM.fields]
    rows = rows.withColumn("product_id", _fail_if_null(F.col("product_id"), "product_id is null in the product extract"))
    # The hash skips nulls, so where they sit is hashed too.
    row_hash = F.xxhash64(*[F.col(c) for c in cols], *[F.col(c).isNull() for c in cols])
    grouped = rows.groupBy("product_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols if c != "product_id"]), row_hash).alias("v"),
        F.min(row_hash).alias("_lo"), F.max(row_hash).alias("_hi"),
    )
    checked = grouped.withColumn(
        "product_id",
        F.when(F.col("_lo") != F.col("_hi"),
               F.raise_error(F.concat(F.lit("product_id "), F.col("product_id").cast("string"),
                                      F.lit(" carries two different rows"))))
        .otherwise(F.col("product_id")))
    return checked.select(
        "product_id",
        F.col("v.sku").alias("sku"),
        F.trim("v.product_name").alias("product_name"),
        F.trim("v.brand").alias("brand"),
        F.col("v.category_name").alias("category_name"),
        F.col("v.category_class").alias("category_class"),
        F.col("v.pack_size").alias("pack_size"),
        money("v.list_price").alias("list_price"),
        F.col("v.updated_at").alias("updated_at"),
    )


def type1_refresh(current: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Merge ``source`` into ``current`` as a type 1 dimension, with an ``action`` column.

    The source row wins whole, nulls included.  ``action`` is ``inserted``
    (key only in source), ``updated`` (some column differs, nulls equal to
    nulls), ``unchanged``, or ``retained`` (key only in current, kept as is).
    """
    columns = [c for c in source.columns]
    attrs = [c for c in columns if c != key]
    cur = current.select(F.col(key), F.struct(*attrs).alias("_c"))
    src = source.select(F.col(key), F.struct(*attrs).alias("_s"))
    merged = cur.join(src, on=key, how="full")
    changed = F.lit(False)
    for c in attrs:
        changed = changed | ~F.col(f"_c.{c}").eqNullSafe(F.col(f"_s.{c}"))
    action = (F.when(F.col("_c").isNull(), F.lit("inserted"))
              .when(F.col("_s").isNull(), F.lit("retained"))
              .when(changed, F.lit("updated"))
              .otherwise(F.lit("unchanged")))
    winner = F.when(F.col("_s").isNotNull(), F.col("_s")).otherwise(F.col("_c"))
    return merged.select(F.col(key), winner.alias("_w"), action.alias("action")) \
        .select(key, *[F.col(f"_w.{c}").alias(c) for c in attrs], "action")


def refresh_customer_dim(current: DataFrame, shoppers: DataFrame, countries: DataFrame,
                         as_of: dt.datetime | None = None) -> DataFrame:
    """Type 1 refresh of the customer dimension from shopper versions before ``as_of``."""
    return type1_refresh(current.select(*[f.name for f in CUSTOMER_DIM.fields]),
                         customer_source(shoppers, countries, as_of), "customer_id")


def refresh_product_dim(current: DataFrame, products: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Type 1 refresh of the product dimension from product rows before ``as_of``."""
    return type1_refresh(current.select(*[f.name for f in PRODUCT_DIM.fields]),
                         product_source(products, as_of), "product_id")


def customer_dim_as_of(shoppers: DataFrame, countries: DataFrame, moment: dt.datetime) -> DataFrame:
    """The customer dimension as it stood at ``moment`` (versions at or before it)."""
    return customer_source(shoppers, countries, moment, inclusive=True)


HISTORY_COLUMNS = ["customer_id", "valid_from", "valid_to", "is_current", "customer_name", "email",
                   "city", "country_code", "country_name", "region_name", "segment", "credit_balance"]


def customer_dim_history(shoppers: DataFrame, countries: DataFrame) -> DataFrame:
    """Type 2 customer history: one row per distinct shopper version.

    ``valid_from`` is the version's ``updated_at`` and ``valid_to`` the next
    version's, null for the latest, which alone is current.
    """
    versions = shoppers.dropDuplicates(["shopper_id", "updated_at"])
    conformed = conform_shoppers(versions, countries)
    by_customer = Window.partitionBy("customer_id").orderBy("updated_at")
    nxt = F.lead("updated_at").over(by_customer)
    return conformed.select(
        "customer_id",
        F.col("updated_at").alias("valid_from"),
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
        "customer_name", "email", "city", "country_code", "country_name", "region_name", "segment",
        "credit_balance",
    )


def close_history(history: DataFrame, shoppers: DataFrame, countries: DataFrame) -> DataFrame:
    """Add new shopper versions to a stored history, closing the rows they replace."""
    fresh = customer_dim_history(shoppers, countries)
    known = history.select("customer_id", "valid_from")
    new_rows = fresh.join(known, ["customer_id", "valid_from"], "left_anti")
    combined = history.drop("valid_to", "is_current").unionByName(new_rows.drop("valid_to", "is_current"))
    by_customer = Window.partitionBy("customer_id").orderBy("valid_from")
    nxt = F.lead("valid_from").over(by_customer)
    return combined.select("customer_id", "valid_from", nxt.alias("valid_to"), nxt.isNull().alias("is_current"),
                           *[c for c in HISTORY_COLUMNS[4:]])
