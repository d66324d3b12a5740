"""Turn receipt headers and lines into sales fact rows and rejects.

Grain: one fact row per distinct receipt line ``(receipt_id, line_no)``.
A receipt's header is its earliest-received row; later corrections do not
change loaded lines.  A line loads when its receipt has arrived, its
shopper (if any) and product are known to the dimensions, and quantity and
unit price are present.  Every other line of an arrived receipt is a
reject with the first reason that stops it; lines of receipts that have
not arrived wait and appear in neither output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.cleaning import AMOUNT, QUANTITY, MONEY, RATE, code
from tillroll.functions.schedule import date_lit, load_date, ntz, yyyymm

FACT_SALES = T.StructType([
    T.StructField("receipt_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("store_id", T.IntegerType()),
    T.StructField("channel", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("order_month", T.IntegerType()),
    T.StructField("load_date", T.DateType()),
    T.StructField("quantity", QUANTITY),
    T.StructField("unit_price", MONEY),
    T.StructField("discount", RATE),
    T.StructField("gross_amount", AMOUNT),
    T.StructField("net_amount", AMOUNT),
])
FACT_COLUMNS = [f.name for f in FACT_SALES.fields]

SALES_REJECTS = T.StructType([
    T.StructField("receipt_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("load_date", T.DateType()),
])
REJECT_COLUMNS = [f.name for f in SALES_REJECTS.fields]

# Reject reasons, in the order they are checked.
REASONS = ("unknown_customer", "unknown_product", "invalid_line")

HEADER_COLUMNS = ["shopper_id", "store_id", "channel", "status", "payment_method", "ordered_at"]
LINE_COLUMNS = ["receipt_id", "line_no", "product_id", "quantity", "unit_price", "discount"]


# A product such as the carrier bag is on a large part of all lines: each product's lines are
# looked up in so many parts, and no report that groups by product can reuse that partitioning.
PRODUCT_SPREAD = 8
# Keys that may be sent to every task (some 50 MB); more are joined by a shuffle.
MAX_SENT_KEYS = 1_000_000
# Lines that one task joins to their receipts in a full load, however large the extract.
LINES_PER_TASK = 500_000


def line_tasks(receipt_lines: DataFrame) -> int:
    """Number of tasks over which to deal the lines, so that none gets more of them as the extract grows."""
    return max(receipt_lines.sparkSession.sparkContext.defaultParallelism, -(-receipt_lines.count() // LINES_PER_TASK))


def receipt_headers(receipts: DataFrame, seen_before: dt.datetime | None = None, more: tuple[str, ...] = ()) -> DataFrame:
    """Earliest-received row of every receipt, with ``first_received_at`` and the columns ``more``.

    With ``seen_before``, only receipts whose first row arrived before that
    moment are returned.  Their earliest row does not depend on later rows,
    so these are left out before anything is grouped.
    """
    if seen_before is not None:
        receipts = receipts.filter(F.col("received_at") < ntz(seen_before))
    columns = [*HEADER_COLUMNS, *more]
    value = F.struct(*[F.col(c) for c in columns])
    return receipts.groupBy("receipt_id").agg(
        F.min("received_at").alias("first_received_at"),
        F.min_by(value, F.col("received_at")).alias("h"),
    ).select("receipt_id", "first_received_at", *[F.col(f"h.{c}").alias(c) for c in columns])


def distinct_lines(receipt_lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``(receipt_id, line_no)``; exact re-sends collapse."""
    cols = columns or LINE_COLUMNS
    return receipt_lines.select(*cols).dropDuplicates(["receipt_id", "line_no"])


def line_amounts(quantity: Column, unit_price: Column, discount: Column) -> dict[str, Column]:
    """Typed measures of a line: exact decimal arithmetic, rounded half-up to 4 places."""
    q = quantity.cast(QUANTITY)
    p = unit_price.cast(MONEY)
    d = F.coalesce(discount.cast(RATE), F.lit(0).cast(RATE))
    gross = q * p
    return {
        "quantity": q,
        "unit_price": p,
        "discount": d,
        "gross_amount": gross.cast(AMOUNT),
        "net_amount": (gross * (F.lit(1).cast(RATE) - d)).cast(AMOUNT),
    }


def candidate_lines(headers: DataFrame, receipt_lines: DataFrame) -> DataFrame:
    """Distinct lines of the receipts in ``headers``, each joined to its header.

    Lines are joined first and collapsed after: the join already places
    every line of a receipt in one partition (hash of ``receipt_id``), so
    collapsing re-sends on ``(receipt_id, line_no)`` needs no second
    shuffle, and when ``headers`` is a small batch the join filters the
    lines before anything is shuffled.
    """
    lines = receipt_lines.select(*LINE_COLUMNS)
    return lines.join(headers, "receipt_id", "inner").dropDuplicates(["receipt_id", "line_no"])


def arrived_lines(receipts: DataFrame, receipt_lines: DataFrame, seen_before: dt.datetime | None = None,
                  loaded: DataFrame | None = None, more: tuple[str, ...] = ()) -> DataFrame:
    """Distinct lines of all receipts that have arrived, each joined to its header, but for those ``loaded``.

    Headers also bring the columns ``more`` of ``receipts``.

    Receipts and lines are dealt once, by receipt, over a number of tasks
    that grows with the lines, so no task's memory does.
    """
    tasks = line_tasks(receipt_lines)
    headers = receipt_headers(receipts.select("receipt_id", "received_at", *HEADER_COLUMNS, *more).repartition(tasks, "receipt_id"), seen_before, more)
    lines = receipt_lines.select(*LINE_COLUMNS)
    if loaded is None:
        return candidate_lines(headers, lines.repartition(tasks, "receipt_id"))
    # Grouped with the loaded keys, not joined to them, as a join on the line would deal all lines a second time.
    key = ["receipt_id", "line_no"]
    both = lines.withColumn("_loaded", F.lit(False)).unionByName(loaded.select(*key, F.lit(True).alias("_loaded")), allowMissingColumns=True)
    new = both.repartition(tasks, "receipt_id").groupBy(*key).agg(
        F.max("_loaded").alias("_loaded"), *[F.first(c).alias(c) for c in LINE_COLUMNS if c not in key]).filter(~F.col("_loaded"))
    return candidate_lines(headers, new)


def look_up(lines: DataFrame, keyed: DataFrame, key: str, tasks: int | None = None, own: tuple[str, ...] = ("receipt_id", "line_no")) -> DataFrame:
    """``lines`` left-joined to the rows of ``keyed``, unique by ``key``.

    Few rows are sent to every task, unless the session has automatic
    broadcasts switched off.  Else each key's lines are looked up in parts,
    and lines without a key are dealt over all tasks: over ``tasks`` of them,
    if given.  The columns ``own`` tell lines apart.
    """
    may_send = not lines.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
    if may_send and keyed.limit(MAX_SENT_KEYS + 1).count() <= MAX_SENT_KEYS:
        return lines.join(F.broadcast(keyed), key, "left")
    own = F.xxhash64(*own)
    part = F.when(F.col(key).isNull(), own).otherwise(F.pmod(own, F.lit(PRODUCT_SPREAD)))
    parts = keyed.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PRODUCT_SPREAD - 1).cast("long"))))
    lines = lines.withColumn("_part", part)
    if tasks is not None:
        lines, parts = lines.repartition(tasks, key, "_part"), parts.repartition(tasks, key, "_part")
    return lines.join(parts, [key, "_part"], "left").drop("_part")


def classify(candidates: DataFrame, customer_keys: DataFrame, product_keys: DataFrame,
             receipts: DataFrame, receipt_lines: DataFrame) -> DataFrame:
    """Add ``reason`` (null when the line loads), checking the reasons in order.

    Nearly all keys are known, so the lines are compared with the few that
    aren't: those among all ``receipts`` and ``receipt_lines`` that the
    candidates come from.
    """
    def unknown(used: DataFrame, key: str, known: DataFrame) -> DataFrame:
        return used.select(key).filter(F.col(key).isNotNull()).distinct().join(known.toDF(key), key, "left_anti").withColumn(f"_no_{key}", F.lit(True))

    rows = look_up(candidates, unknown(receipts, "shopper_id", customer_keys), "shopper_id")
    rows = look_up(rows, unknown(receipt_lines, "product_id", product_keys), "product_id")
    reason = (F.when(F.col("_no_shopper_id").isNotNull(), F.lit(REASONS[0]))
              .when(F.col("_no_product_id").isNotNull() | F.col("product_id").isNull(), F.lit(REASONS[1]))
              .when(F.col("quantity").isNull() | F.col("unit_price").isNull(), F.lit(REASONS[2])))
    return rows.withColumn("reason", reason).drop("_no_shopper_id", "_no_product_id")


def to_fact(rows: DataFrame, run_date: dt.date | None = None, load_column: str | None = None) -> DataFrame:
    """Shape classified candidate rows into fact columns.

    ``load_date`` is ``run_date`` for a dated run, the column ``load_column``
    when given, else the noon run that first received the receipt.
    """
    amounts = line_amounts(F.col("quantity"), F.col("unit_price"), F.col("discount"))
    order_date = F.to_date("ordered_at")
    if load_column is not None:
        ld = F.col(load_column)
    elif run_date is not None:
        ld = date_lit(run_date)
    else:
        ld = load_date("first_received_at")
    return rows.select(
        "receipt_id", "line_no", "product_id",
        F.col("shopper_id").alias("customer_id"),
        "store_id",
        code("channel").alias("channel"),
        code("status").alias("status"),
        order_date.alias("order_date"),
        yyyymm(order_date).alias("order_month"),
        ld.alias("load_date"),
        *[amounts[c].alias(c) for c in ("quantity", "unit_price", "discount", "gross_amount", "net_amount")],
    )


def to_rejects(rows: DataFrame) -> DataFrame:
    """Reject rows; ``load_date`` is the noon run that first received the receipt."""
    ld = load_date("first_received_at")
    return rows.select("receipt_id", "line_no", "product_id", F.col("shopper_id").alias("customer_id"),
                       "reason", ld.alias("load_date"))


def build_sales(receipts: DataFrame, receipt_lines: DataFrame, customer_keys: DataFrame,
                product_keys: DataFrame, seen_before: dt.datetime | None = None, loaded: DataFrame | None = None) -> DataFrame:
    """Every distinct line of an arrived receipt that isn't ``loaded``, classified, with header columns."""
    return classify(arrived_lines(receipts, receipt_lines, seen_before, loaded), customer_keys, product_keys, receipts, receipt_lines)


def sales_fact(receipts: DataFrame, receipt_lines: DataFrame, customer_keys: DataFrame,
               product_keys: DataFrame) -> DataFrame:
    """The sales fact of a first load from all extracts."""
    rows = build_sales(receipts, receipt_lines, customer_keys, product_keys)
    return to_fact(rows.filter(F.col("reason").isNull()))


def sales_rejects(receipts: DataFrame, receipt_lines: DataFrame, customer_keys: DataFrame,
                  product_keys: DataFrame) -> DataFrame:
    """Lines of arrived receipts that do not load, with their first reason."""
    rows = build_sales(receipts, receipt_lines, customer_keys, product_keys)
    return to_rejects(rows.filter(F.col("reason").isNotNull()))


def refresh_sales_fact(current_fact: DataFrame, receipts: DataFrame, receipt_lines: DataFrame,
                       dim_customer: DataFrame, dim_product: DataFrame,
                       run_date: dt.date | None = None) -> tuple[DataFrame, DataFrame]:
    """The sales step as a pure function: ``(new_rows, rejects)`` for one run.

    Considers every receipt seen before ``run_date`` noon (all receipts
    without a date), checks its distinct lines against both dimensions,
    and returns the loadable lines not yet in ``current_fact`` (insert-only)
    and the lines that cannot load, with their first reason.  Lines already
    in the fact are in neither output.
    """
    from tillroll.functions.schedule import cutoff

    seen_before = cutoff(run_date) if run_date is not None else None
    classified = build_sales(receipts, receipt_lines, dim_customer.select("customer_id"),
                             dim_product.select("product_id"), seen_before)
    classified = classified.withColumn("order_month", yyyymm(F.to_date("ordered_at")))
    pending = classified.join(current_fact.select("order_month", "receipt_id", "line_no"),
                              ["order_month", "receipt_id", "line_no"], "left_anti")
    new_rows = to_fact(pending.filter(F.col("reason").isNull()), run_date)
    rejects = to_rejects(pending.filter(F.col("reason").isNotNull()))
    return new_rows, rejects
