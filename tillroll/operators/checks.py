"""Input checks that quarantine extract rows breaking the dimension rules.

Each check returns one row per (key, broken rule); the valid rows are the
rest.  All checks are anti-joins and grouped comparisons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.cleaning import SEGMENTS, code
from tillroll.functions.joins import bounded_broadcast


def _rules(df: DataFrame, keys: list[str], rules: dict, name: str = "rule") -> DataFrame:
    """Unpivot boolean rule columns into one row per broken rule."""
    tagged = df.select(*keys, F.array(*[F.when(cond, F.lit(rule)) for rule, cond in rules.items()]).alias("_r"))
    return tagged.select(*keys, F.explode("_r").alias(name)).filter(F.col(name).isNotNull()).distinct()


def validate_shoppers(shoppers: DataFrame, countries: DataFrame) -> DataFrame:
    """Shopper rows with a missing name, unknown country or unknown segment."""
    rows = shoppers.distinct()
    codes = countries.select(F.col("country_code").alias("_cc")).distinct().withColumn("_known", F.lit(True))
    joined = rows.join(bounded_broadcast(codes), code("country_code") == F.col("_cc"), "left")
    rules = {
        "missing_name": F.col("shopper_name").isNull() | (F.trim(F.regexp_replace("shopper_name", r"\s", " ")) == ""),
        "unknown_country": F.col("country_code").isNotNull() & F.col("_known").isNull(),
        "unknown_segment": F.col("segment").isNotNull() & ~code("segment").isin(*SEGMENTS),
    }
    return _rules(joined, ["shopper_id", "updated_at"], rules)


def validate_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product rows with missing or non-positive price, missing or unknown category, or conflicts."""
    rows = products.distinct()
    cats = categories.select("category_name", "category_class").distinct().withColumn("_known", F.lit(True))
    joined = rows.join(cats, ["category_name", "category_class"], "left")
    conflicts = rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("_versions"))
    joined = joined.join(conflicts, "product_id")
    rules = {
        "missing_price": F.col("list_price").isNull(),
        "non_positive_price": F.col("list_price") <= 0,
        "missing_category": F.col("category_name").isNull() | F.col("category_class").isNull(),
        "unknown_category": F.col("category_name").isNotNull() & F.col("category_class").isNotNull()
        & F.col("_known").isNull(),
        "conflicting_rows": F.col("_versions") > 1,
    }
    return _rules(joined, ["product_id"], rules)


def validate_receipts(receipts: DataFrame, stores: DataFrame, shoppers: DataFrame,
                      receipt_lines: DataFrame) -> DataFrame:
    """Receipts with unknown stores or shoppers, arrivals before the sale, changing headers or no lines."""
    store_ids = stores.select(F.col("store_id").alias("_sid")).distinct().withColumn("_store_known", F.lit(True))
    shopper_ids = shoppers.select(F.col("shopper_id").alias("_shid")).distinct() \
        .withColumn("_shopper_known", F.lit(True))
    rows = (receipts.join(bounded_broadcast(store_ids), F.col("store_id") == F.col("_sid"), "left")
            .join(shopper_ids, F.col("shopper_id") == F.col("_shid"), "left"))
    def changes(c: str):
        # Differs between rows, nulls included: two values, or a value beside a null.
        return ((F.min(c) != F.max(c)) | ((F.count(c) > 0) & (F.count(c) < F.count(F.lit(1))))).cast("int")

    per = rows.groupBy("receipt_id").agg(
        F.max(F.col("_store_known").isNull().cast("int")).alias("unknown_store"),
        F.max((F.col("shopper_id").isNotNull() & F.col("_shopper_known").isNull()).cast("int"))
        .alias("unknown_shopper"),
        F.max((F.col("received_at") < F.col("ordered_at")).cast("int")).alias("received_before_order"),
        F.greatest(changes("shopper_id"), changes("store_id"), changes("ordered_at")).alias("_headers"),
    )
    with_lines = receipt_lines.select("receipt_id").distinct().withColumn("_has_lines", F.lit(True))
    per = per.join(with_lines, "receipt_id", "left")
    rules = {
        "unknown_store": F.col("unknown_store") == 1,
        "unknown_shopper": F.col("unknown_shopper") == 1,
        "received_before_order": F.col("received_before_order") == 1,
        "changing_header": F.col("_headers") == 1,
        "no_lines": F.col("_has_lines").isNull(),
    }
    return _rules(per, ["receipt_id"], rules, "problem")


def validate_receipt_lines(receipt_lines: DataFrame, receipts: DataFrame, products: DataFrame) -> DataFrame:
    """Lines with missing values, bad discounts, unknown products, no receipt, or conflicting re-sends."""
    rows = receipt_lines.distinct()
    prod = products.select(F.col("product_id").alias("_pid")).distinct().withColumn("_prod_known", F.lit(True))
    rec = receipts.select(F.col("receipt_id").alias("_rid")).distinct().withColumn("_rec_known", F.lit(True))
    joined = (rows.join(prod, F.col("product_id") == F.col("_pid"), "left")
              .join(rec, F.col("receipt_id") == F.col("_rid"), "left"))
    per = joined.groupBy("receipt_id", "line_no").agg(
        F.max(F.col("quantity").isNull().cast("int")).alias("missing_quantity"),
        F.max(F.col("unit_price").isNull().cast("int")).alias("missing_price"),
        F.max((F.col("discount").isNotNull() & ((F.col("discount") < 0) | (F.col("discount") > 1))).cast("int"))
        .alias("bad_discount"),
        F.max(F.col("_prod_known").isNull().cast("int")).alias("unknown_product"),
        F.max(F.col("_rec_known").isNull().cast("int")).alias("no_receipt"),
        F.count(F.lit(1)).alias("_rows"),
    )
    rules = {name: F.col(name) == 1 for name in
             ("missing_quantity", "missing_price", "bad_discount", "unknown_product", "no_receipt")}
    rules["conflicting_rows"] = F.col("_rows") > 1
    return _rules(per, ["receipt_id", "line_no"], rules, "problem")


def waiting_lines(receipt_lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Lines whose receipt header has not arrived, summed per missing receipt."""
    from tillroll.functions.cleaning import AMOUNT, MONEY, QUANTITY

    lines = receipt_lines.select("receipt_id", "line_no", "product_id", "quantity", "unit_price") \
        .dropDuplicates(["receipt_id", "line_no"])
    waiting = lines.join(receipts.select("receipt_id").distinct(), "receipt_id", "left_anti")
    value = F.col("quantity").cast(QUANTITY) * F.col("unit_price").cast(MONEY)
    return waiting.groupBy("receipt_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("product_id").alias("products"),
        F.sum(value).cast(AMOUNT).alias("gross_amount"))
