"""Daily noon batches: which run picks up which receipt row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.schedule import FIRST_RUN, LAST_RUN, RUN_AT, batch_filter, load_date, raw_run_date


def daily_batches(df: DataFrame, ts_col: str, run_at: str = RUN_AT, first_run=FIRST_RUN, last_run=LAST_RUN,
                  only: dt.date | str | None = None) -> DataFrame:
    """Tag any DataFrame with ``load_date``, the daily run that picks up each row.

    With ``only``, keep the rows of that one run instead; the filter is a
    plain range on ``ts_col`` so it reaches the file scan.
    """
    if only is not None:
        return df.filter(batch_filter(ts_col, only, run_at, first_run))
    return df.withColumn("load_date", load_date(ts_col, run_at, first_run, last_run))


def assign_load_date(receipts: DataFrame, run_at: str = RUN_AT, first_run=FIRST_RUN, last_run=LAST_RUN) -> DataFrame:
    """Every receipt row with the date of the run that picks it up (repeats kept)."""
    return daily_batches(receipts, "received_at", run_at, first_run, last_run) \
        .select("receipt_id", "received_at", "load_date")


def select_run_batch(receipts: DataFrame, run_date: dt.date | str, run_at: str = RUN_AT,
                     first_run=FIRST_RUN) -> DataFrame:
    """The receipt rows run ``run_date`` picks up, as a range filter on ``received_at``."""
    return daily_batches(receipts, "received_at", run_at, first_run, only=run_date)


def daily_batch_sizes(receipts: DataFrame, receipt_lines: DataFrame) -> DataFrame:
    """Header rows, new receipts, later rows (corrections and re-sends) and new lines of every run."""
    first = receipts.groupBy("receipt_id").agg(F.min("received_at").alias("_first"))
    rows = receipts.select("receipt_id", "received_at").join(first, "receipt_id")
    tagged = rows.select(load_date("received_at").alias("load_date"),
                         (F.col("received_at") == F.col("_first")).alias("_is_first"), "receipt_id")
    per = tagged.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("header_rows"),
        F.count_distinct(F.when(F.col("_is_first"), F.col("receipt_id"))).alias("new_receipts")) \
        .withColumn("later_rows", F.col("header_rows") - F.col("new_receipts"))
    lines = receipt_lines.select("receipt_id", "line_no").distinct()
    new_lines = (lines.join(first.select("receipt_id", load_date("_first").alias("load_date")), "receipt_id")
                 .groupBy("load_date").agg(F.count(F.lit(1)).alias("new_lines")))
    return per.join(new_lines, "load_date", "left").select(
        "load_date", "header_rows", "new_receipts", "later_rows",
        F.coalesce("new_lines", F.lit(0)).cast("long").alias("new_lines"))


def arrival_lag_histogram(receipts: DataFrame) -> DataFrame:
    """Distribution of noon runs between a sale and its receipt's first arrival."""
    first = receipts.groupBy("receipt_id").agg(F.min_by("ordered_at", "received_at").alias("ordered_at"),
                                               F.min("received_at").alias("received_at"))
    lag = F.datediff(raw_run_date("received_at"), raw_run_date("ordered_at")).cast("int")
    per = first.groupBy(lag.alias("lag_runs")).agg(F.count(F.lit(1)).alias("receipts"))
    total = F.sum("receipts").over(Window.partitionBy())
    return per.select("lag_runs", "receipts", (F.col("receipts") / total).cast("double").alias("share"))


def build_date_dim(receipts: DataFrame) -> DataFrame:
    """One row per day from the earliest sale to the latest noon run."""
    bounds = receipts.agg(F.to_date(F.min("ordered_at")).alias("_a"), load_date(F.max("received_at")).alias("_b"))
    days = bounds.select(F.explode(F.sequence("_a", "_b")).alias("day"))
    return days.select(
        "day", F.year("day").alias("year"), F.month("day").alias("month"),
        (F.year("day") * 100 + F.month("day")).alias("yyyymm"),
        (F.weekday("day") + 1).alias("iso_weekday"), F.dayofyear("day").alias("day_of_year"),
        (F.last_day("day") == F.col("day")).alias("is_month_end"),
        (F.col("day") >= F.lit(FIRST_RUN)).alias("covered_by_run"),
    ).select(*[F.col(c).cast("int") if c in ("year", "month", "yyyymm", "iso_weekday", "day_of_year") else F.col(c)
               for c in ["day", "year", "month", "yyyymm", "iso_weekday", "day_of_year", "is_month_end",
                         "covered_by_run"]])
