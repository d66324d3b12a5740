"""Reports over the sales fact and its dimensions.

Each function takes DataFrames (the fact and whatever dimension it needs)
and returns the report lazily; all work is built-in aggregation, joins and
windows, so Spark partitions it by the grouping keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUM = T.DecimalType(28, 4)
# A pair of products takes less room than a line: one task counts so many times more of them.
PAIRS_PER_LINE = 4


def net_sales_by_segment_category_year(fact: DataFrame, dim_customer: DataFrame,
                                       dim_product: DataFrame) -> DataFrame:
    """Net sales by customer segment, product category and order year.

    The warehouse's acceptance report: anonymous lines form the null
    segment, products without a category the null category.
    """
    from tillroll.operators.sales import look_up

    # A receipt has one customer.  Summed by receipt and then by customer, the very many lines
    # without a customer, or of a house account, meet their segment as a few rows.
    rows = look_up(fact, dim_product.select("product_id", "category_name"), "product_id")
    per_receipt = rows.groupBy("receipt_id", "customer_id", "category_name", _year().alias("year")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("net_amount").alias("net_amount"))
    per_customer = per_receipt.groupBy("customer_id", "category_name", "year").agg(
        F.sum("lines").alias("lines"), F.count("receipt_id").alias("receipts"), F.sum("net_amount").alias("net_amount"))
    return per_customer.join(dim_customer.select("customer_id", "segment"), "customer_id", "left") \
        .groupBy("segment", "category_name", "year").agg(
            F.sum("lines").alias("lines"), F.sum("receipts").alias("receipts"), F.sum("net_amount").cast(SUM).alias("net_amount"))


def _identified(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("customer_id").isNotNull())


def _year(col: str = "order_date"):
    return F.year(col).cast("int")


def monthly_net_sales_by_store(fact: DataFrame) -> DataFrame:
    """Receipts, lines, units and net sales per store and order month."""
    return fact.groupBy("store_id", "order_month").agg(
        F.count_distinct("receipt_id").alias("receipts"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast(T.DecimalType(22, 3)).alias("quantity"),
        F.sum("gross_amount").cast(SUM).alias("gross_amount"),
        F.sum("net_amount").cast(SUM).alias("net_amount"),
    )


def daily_net_sales(fact: DataFrame) -> DataFrame:
    """Daily totals by order date."""
    return fact.groupBy("order_date").agg(
        F.count_distinct("receipt_id").alias("receipts"),
        F.count_distinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("quantity") < 0, 1)).alias("return_lines"),
        F.sum("net_amount").cast(SUM).alias("net_amount"),
    )


def _top(df: DataFrame, group: str, order, limit: int, name: str = "rank") -> DataFrame:
    """Keep the first ``limit`` rows of every group; Spark limits each group before shuffling."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).filter(F.col(name) <= limit)


def top_products_by_month(fact: DataFrame, dim_product: DataFrame, limit: int = 10) -> DataFrame:
    """The products with the highest net sales in each order month."""
    per = fact.groupBy("order_month", "product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("net_amount").cast(SUM).alias("net_amount"))
    top = _top(per, "order_month", [F.col("net_amount").desc(), F.col("product_id").asc()], limit)
    names = dim_product.select("product_id", "product_name")
    return top.join(names, "product_id", "left").select(
        "order_month", "rank", "product_id", "product_name", "lines", "net_amount")


def top_customers_by_year(fact: DataFrame, limit: int = 20) -> DataFrame:
    """The identified customers with the highest net sales in each order year."""
    per = _identified(fact).groupBy(_year().alias("year"), "customer_id").agg(
        F.count_distinct("receipt_id").alias("receipts"), F.sum("net_amount").cast(SUM).alias("net_amount"))
    top = _top(per, "year", [F.col("net_amount").desc(), F.col("customer_id").asc()], limit)
    return top.select("year", "rank", "customer_id", "receipts", "net_amount")


def sales_rollup_by_geography(fact: DataFrame, store_dim: DataFrame) -> DataFrame:
    """Net sales per year at store, country, region and overall level."""
    geo = store_dim.select("store_id", "region_name", "country_code")
    rows = fact.join(geo, "store_id", "left").withColumn("year", _year())
    grouped = rows.groupingSets(
        [["year", "region_name", "country_code", "store_id"], ["year", "region_name", "country_code"],
         ["year", "region_name"], ["year"]],
        "year", "region_name", "country_code", "store_id",
    ).agg(F.count(F.lit(1)).alias("lines"), F.sum("net_amount").cast(SUM).alias("net_amount"),
          F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "store").when(F.col("_gid") == 1, "country")
             .when(F.col("_gid") == 3, "region").otherwise("all"))
    return grouped.select("year", level.alias("level"), "region_name", "country_code", "store_id",
                          "lines", "net_amount")


def sales_cube_channel_segment(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Net sales for every combination of channel and segment, with totals."""
    sums = fact.groupBy("channel", "customer_id").agg(F.sum("net_amount").alias("net_amount"))
    rows = sums.join(dim_customer.select("customer_id", "segment"), "customer_id", "left")
    cube = rows.cube("channel", "segment").agg(
        F.grouping("channel").alias("_gc"), F.grouping("segment").alias("_gs"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("net_amount").cast(SUM).alias("net_amount"))
    return cube.select("channel", "segment", (F.col("_gc") == 1).alias("all_channels"),
                       (F.col("_gs") == 1).alias("all_segments"), "customers", "net_amount")


def store_rank_in_region_by_year(fact: DataFrame, store_dim: DataFrame) -> DataFrame:
    """Dense rank of stores within their region by yearly net sales."""
    per = fact.groupBy(_year().alias("year"), "store_id").agg(F.sum("net_amount").cast(SUM).alias("net_amount"))
    rows = per.join(store_dim.select("store_id", "region_name"), "store_id", "inner")
    region = Window.partitionBy("year", "region_name")
    total = F.sum("net_amount").over(region)
    return rows.select(
        "year", "region_name", "store_id", "net_amount",
        F.dense_rank().over(region.orderBy(F.col("net_amount").desc())).cast("int").alias("dense_rank"),
        F.when(total != 0, F.col("net_amount").cast("double") / total.cast("double")).alias("share_of_region"),
    )


def category_share_by_store(fact: DataFrame, dim_product: DataFrame, tasks: int | None = None) -> DataFrame:
    """Each product category's share of every store's net sales.

    Stores sell so many products that the sums by product are nearly as many
    as the lines: they are dealt over ``tasks`` tasks, if given.
    """
    from tillroll.operators.sales import look_up

    # Summed by product first, so that a product on very many lines meets its category as a few rows.
    lines = fact.select("store_id", "product_id", "net_amount")
    if tasks is not None:
        lines = lines.repartition(tasks, "store_id", "product_id")
    sums = lines.groupBy("store_id", "product_id").agg(F.sum("net_amount").alias("net_amount"))
    rows = look_up(sums, dim_product.select("product_id", "category_name"), "product_id", tasks, ("store_id",))
    per = rows.groupBy("store_id", "category_name").agg(F.sum("net_amount").cast(SUM).alias("net_amount"))
    total = F.sum("net_amount").over(Window.partitionBy("store_id"))
    return per.select("store_id", "category_name", "net_amount",
                      F.when(total != 0, F.col("net_amount").cast("double") / total.cast("double")).alias("share"))


def new_vs_returning_by_month(fact: DataFrame) -> DataFrame:
    """Per order month, first-time versus returning identified customers."""
    ident = _identified(fact)
    per = ident.groupBy("customer_id", "order_month").agg(F.sum("net_amount").alias("net"))
    # A customer has one row a month at most, so a window over them stays small.
    rows = per.withColumn("first_month", F.min("order_month").over(Window.partitionBy("customer_id")))
    is_new = F.col("order_month") == F.col("first_month")
    zero = F.lit(0).cast(SUM)
    return rows.groupBy("order_month").agg(
        F.count(F.when(is_new, 1)).alias("new_customers"),
        F.count(F.when(~is_new, 1)).alias("returning_customers"),
        F.coalesce(F.sum(F.when(is_new, F.col("net"))), zero).cast(SUM).alias("new_net"),
        F.coalesce(F.sum(F.when(~is_new, F.col("net"))), zero).cast(SUM).alias("returning_net"),
    )


def baskets(fact: DataFrame) -> DataFrame:
    """One row per receipt: store, channel, order year, loaded lines and basket value."""
    return fact.groupBy("receipt_id").agg(
        F.first("store_id").alias("store_id"), F.first("channel").alias("channel"),
        F.first(_year()).alias("year"),
        F.count(F.lit(1)).alias("lines"), F.sum("net_amount").cast(SUM).alias("value"))


def basket_size_distribution(fact: DataFrame) -> DataFrame:
    """Receipts by number of loaded lines, per channel."""
    per = baskets(fact).groupBy("channel", "lines").agg(F.count(F.lit(1)).alias("receipts"))
    total = F.sum("receipts").over(Window.partitionBy("channel"))
    return per.select("channel", "lines", "receipts", (F.col("receipts") / total).cast("double").alias("share"))


def median_basket_value_by_store(fact: DataFrame) -> DataFrame:
    """Exact median and mean receipt value per store and year."""
    from tillroll.operators.stats import exact_median

    b = baskets(fact)
    summary = b.groupBy("store_id", "year").agg(
        F.count(F.lit(1)).alias("receipts"), F.avg(F.col("value").cast("double")).alias("mean_value"))
    median = exact_median(b, ["store_id", "year"], "value")
    return summary.join(median, ["store_id", "year"]).select(
        "store_id", "year", "receipts", "mean_value", "median_value")


def returns_by_product_month(fact: DataFrame) -> DataFrame:
    """Returned units and refunded value per product and month, against units sold."""
    neg = F.col("quantity") < 0
    per = fact.groupBy("product_id", "order_month").agg(
        F.count(F.when(neg, 1)).alias("_returns"),
        (-F.sum(F.when(neg, F.col("quantity")))).alias("returned_units"),
        (-F.sum(F.when(neg, F.col("net_amount")))).alias("refunded"),
        F.coalesce(F.sum(F.when(F.col("quantity") > 0, F.col("quantity"))), F.lit(0)).alias("sold_units"),
    ).filter(F.col("_returns") > 0)
    qty = T.DecimalType(22, 3)
    return per.select(
        "product_id", "order_month",
        F.col("returned_units").cast(qty).alias("returned_units"),
        F.col("refunded").cast(SUM).alias("refunded"),
        F.col("sold_units").cast(qty).alias("sold_units"),
        F.when(F.col("sold_units") != 0,
               F.col("returned_units").cast("double") / F.col("sold_units").cast("double")).alias("return_rate"),
    )


def iso_weekday(ts) -> "F.Column":
    return (F.weekday(ts) + 1).cast("int")


def sales_by_weekday_hour(fact: DataFrame, headers: DataFrame) -> DataFrame:
    """Receipts and net sales by ISO weekday and hour of the sale (wall-clock)."""
    rows = fact.join(headers.select("receipt_id", "ordered_at"), "receipt_id")
    return rows.groupBy(iso_weekday("ordered_at").alias("iso_weekday"), F.hour("ordered_at").cast("int").alias("hour")) \
        .agg(F.count_distinct("receipt_id").alias("receipts"), F.sum("net_amount").cast(SUM).alias("net_amount"))


def promo_code_usage(fact: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines, receipts and net sales per promotion code and order month."""
    codes = lines.select("receipt_id", "line_no", "promo_codes")
    rows = fact.join(codes, ["receipt_id", "line_no"])
    cleaned = F.array_distinct(F.filter(F.transform("promo_codes", lambda c: F.upper(F.trim(c))),
                                        lambda c: c.isNotNull() & (c != "")))
    per_line = rows.select("receipt_id", "order_month", "net_amount", F.explode(cleaned).alias("code"))
    return per_line.groupBy("code", "order_month").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("receipt_id").alias("receipts"),
        F.sum("net_amount").cast(SUM).alias("net_amount"))


def customer_running_net(fact: DataFrame) -> DataFrame:
    """Cumulative net sales of every identified customer, day by day."""
    per = _identified(fact).groupBy("customer_id", "order_date").agg(
        F.sum("net_amount").cast(SUM).alias("day_net"))
    w = Window.partitionBy("customer_id").orderBy("order_date")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    return per.select("customer_id", "order_date", "day_net",
                      F.sum("day_net").over(upto).cast(T.DecimalType(38, 4)).alias("running_net"),
                      F.row_number().over(w).cast("int").alias("purchase_days"))


def _previous_month(m):
    return F.when(m % 100 == 1, (F.floor(m / 100) - 1) * 100 + 12).otherwise(m - 1).cast("int")


def store_month_over_month(fact: DataFrame) -> DataFrame:
    """Monthly net sales of each store beside the previous calendar month's."""
    per = fact.groupBy("store_id", "order_month").agg(F.sum("net_amount").cast(SUM).alias("net_amount"))
    prev = per.select("store_id", F.col("order_month").alias("_pm"), F.col("net_amount").alias("prev_net"))
    rows = per.withColumn("_pm", _previous_month(F.col("order_month"))).join(prev, ["store_id", "_pm"], "left")
    growth = F.when(F.col("prev_net").isNotNull() & (F.col("prev_net") != 0),
                    (F.col("net_amount") - F.col("prev_net")).cast("double") / F.col("prev_net").cast("double"))
    return rows.select("store_id", "order_month", "net_amount", "prev_net", growth.alias("growth"))


def _daily_sums(fact: DataFrame) -> DataFrame:
    """Net sales of each store and day with sales, kept, as its users read them several times."""
    from tillroll.session import checkpoint_root

    checkpoint_root(fact.sparkSession)
    return fact.groupBy("store_id", "order_date").agg(F.sum("net_amount").cast(SUM).alias("day_net")).checkpoint(eager=True)


def store_daily_net(fact: DataFrame) -> DataFrame:
    """Every calendar day from a store's first to last sale, with its net sales (0 if none)."""
    per = _daily_sums(fact)
    span = per.groupBy("store_id").agg(F.min("order_date").alias("_a"), F.max("order_date").alias("_b"))
    days = span.select("store_id", F.explode(F.sequence("_a", "_b")).alias("day"))
    return days.join(per.withColumnRenamed("order_date", "day"), ["store_id", "day"], "left") \
        .select("store_id", "day", F.coalesce("day_net", F.lit(0).cast(SUM)).alias("day_net"))


def store_daily_moving_average(fact: DataFrame) -> DataFrame:
    """Seven-day trailing average of each store's daily net sales."""
    daily = store_daily_net(fact)
    w = Window.partitionBy("store_id").orderBy("day").rowsBetween(-6, 0)
    return daily.select("store_id", "day", "day_net",
                        (F.sum(F.col("day_net").cast("double")).over(w) / 7.0).alias("avg_7d"))


def customer_purchase_gaps(fact: DataFrame) -> DataFrame:
    """Days between consecutive purchase days of every identified customer."""
    days = _identified(fact).select("customer_id", "order_date").distinct()
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = days.withColumn("_gap", F.datediff("order_date", F.lag("order_date").over(w)))
    return gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchase_days"), F.min("order_date").alias("first_day"),
        F.max("order_date").alias("last_day"), F.max("_gap").cast("int").alias("max_gap_days"),
    ).select("customer_id", "purchase_days", "first_day", "last_day",
             F.when(F.col("purchase_days") > 1,
                    F.datediff("last_day", "first_day") / (F.col("purchase_days") - 1)).cast("double")
             .alias("mean_gap_days"),
             "max_gap_days")


def cohort_retention_monthly(fact: DataFrame) -> DataFrame:
    """Retention of customer cohorts by month of first purchase."""
    from tillroll.functions.schedule import months_between_yyyymm

    # A customer has one row a month at most, so a window over them stays small.
    active = _identified(fact).select("customer_id", "order_month").distinct() \
        .withColumn("cohort_month", F.min("order_month").over(Window.partitionBy("customer_id")))
    rows = active.groupBy("cohort_month", "order_month").agg(F.count(F.lit(1)).alias("active_customers"))
    # All members of a cohort buy in its first month.
    size = F.max(F.when(F.col("order_month") == F.col("cohort_month"), F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return rows.withColumn("cohort_size", size).select(
        "cohort_month", months_between_yyyymm(F.col("order_month"), F.col("cohort_month")).alias("months_after"),
        "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention"))


def customer_rfm_scores(fact: DataFrame, reference_date=None) -> DataFrame:
    """Recency, frequency and monetary value with quintile scores at a reference date.

    By default that is the day after the latest sale; without sales there are no customers to score.
    """
    import datetime as dt

    from tillroll.functions.schedule import date_lit
    from tillroll.operators.stats import global_position

    from tillroll.session import checkpoint_root

    checkpoint_root(fact.sparkSession)
    ident = _identified(fact)
    if reference_date is None:
        latest = fact.agg(F.max("order_date")).collect()[0][0]
        ref = date_lit(latest + dt.timedelta(days=1)) if latest else F.lit(None).cast("date")
    else:
        ref = date_lit(reference_date if isinstance(reference_date, dt.date) else dt.date.fromisoformat(reference_date))
    rows = ident.filter(F.col("order_date") < ref)
    per = rows.groupBy("customer_id").agg(
        F.datediff(ref, F.max("order_date")).cast("int").alias("recency_days"),
        F.count_distinct("receipt_id").alias("frequency"),
        F.sum("net_amount").cast(SUM).alias("monetary"))
    per = per.checkpoint(eager=True)
    n = per.count()

    def score(pos):
        return (F.floor(5 * (pos - 1) / F.lit(n)) + 1).cast("int")

    r = global_position(per.select("customer_id", "recency_days"),
                        [F.col("recency_days").desc(), F.col("customer_id").asc()], "_p") \
        .select("customer_id", score(F.col("_p")).alias("r_score"))
    f = global_position(per.select("customer_id", "frequency"),
                        [F.col("frequency").asc(), F.col("customer_id").asc()], "_p") \
        .select("customer_id", score(F.col("_p")).alias("f_score"))
    m = global_position(per.select("customer_id", "monetary"),
                        [F.col("monetary").asc(), F.col("customer_id").asc()], "_p") \
        .select("customer_id", score(F.col("_p")).alias("m_score"))
    return per.join(r, "customer_id").join(f, "customer_id").join(m, "customer_id").select(
        "customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


def inactive_customers(fact: DataFrame, dim_customer: DataFrame, reference_date="2017-03-01") -> DataFrame:
    """Customers with no purchase in the year before a reference date, or none at all."""
    import datetime as dt

    from tillroll.functions.schedule import date_lit

    ref_day = reference_date if isinstance(reference_date, dt.date) else dt.date.fromisoformat(reference_date)
    ref = date_lit(ref_day)
    last = _identified(fact).filter(F.col("order_date") < ref).groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"))
    rows = dim_customer.select("customer_id", "segment").join(last, "customer_id", "left")
    days = F.datediff(ref, F.col("last_order_date")).cast("int")
    return rows.filter(F.col("last_order_date").isNull() | (days > 365)).select(
        "customer_id", "segment", "last_order_date", days.alias("days_inactive"))


def approx_distinct_customers_by_month(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers and products per store and month (HyperLogLog++)."""
    return fact.groupBy("store_id", "order_month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("customer_id", rsd).alias("customers"),
        F.approx_count_distinct("product_id", rsd).alias("products"))


def approx_basket_value_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of receipt value per store (rank error at most 1/accuracy)."""
    b = baskets(fact)
    q = b.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.percentile_approx("value", [0.1, 0.5, 0.9, 0.99], accuracy).alias("_q"))
    return q.select("store_id", "receipts", *[F.col("_q")[i].cast("double").alias(name)
                                              for i, name in enumerate(["p10", "p50", "p90", "p99"])])


def top_products_by_lines(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of all distinct receipt lines.

    Counts are exact: a grouped count with map-side partial aggregation
    costs no more than a sketch here and needs no error margin.
    """
    distinct = lines.select("receipt_id", "line_no", "product_id").dropDuplicates(["receipt_id", "line_no"])
    per = distinct.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    n = distinct.count()
    return per.filter(F.col("lines") >= F.lit(n * min_share)) \
        .select("product_id", "lines", (F.col("lines") / F.lit(max(n, 1))).cast("double").alias("share"))


def product_pairs_in_baskets(fact: DataFrame, min_receipts: int = 20) -> DataFrame:
    """Product pairs bought together in at least ``min_receipts`` receipts.

    Only products that are themselves in ``min_receipts`` baskets can be in
    such a pair, so baskets are pruned to those before pairing.  Baskets and
    pairs are dealt over numbers of tasks that grow with them.
    """
    from tillroll.operators.sales import LINES_PER_TASK, line_tasks, look_up
    from tillroll.session import checkpoint_root

    checkpoint_root(fact.sparkSession)
    # Baskets are read several times below, and so are the products' counts; materialise them once.
    items = fact.filter(F.col("quantity") > 0).select("receipt_id", "product_id").distinct().checkpoint(eager=True)
    tasks = line_tasks(items)
    size = F.col("size")
    baskets = items.repartition(tasks, "receipt_id").groupBy("receipt_id").agg(F.count(F.lit(1)).alias("size")).agg(
        F.count(F.lit(1)).alias("baskets"), F.sum(size * (size - 1) / 2).alias("pairs")).first()
    n_baskets, pair_tasks = baskets.baskets, max(tasks, int((baskets.pairs or 0) // (PAIRS_PER_LINE * LINES_PER_TASK)))
    support = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_s")).checkpoint(eager=True)
    frequent = support.filter(F.col("_s") >= min_receipts)
    # Most lines are of frequent products, so they are compared with the others.
    rare = support.filter(F.col("_s") < min_receipts).select("product_id", F.lit(True).alias("_rare"))
    kept = look_up(items, rare, "product_id", tasks, ("receipt_id",)).filter(F.col("_rare").isNull()) \
        .select("receipt_id", "product_id").repartition(tasks, "receipt_id")
    a = kept.select("receipt_id", F.col("product_id").alias("product_a"))
    b = kept.select("receipt_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "receipt_id").filter(F.col("product_a") < F.col("product_b"))
    together = pairs.select("product_a", "product_b").repartition(pair_tasks, "product_a", "product_b") \
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("together")).filter(F.col("together") >= min_receipts)
    sa = frequent.select(F.col("product_id").alias("product_a"), F.col("_s").alias("_sa"))
    sb = frequent.select(F.col("product_id").alias("product_b"), F.col("_s").alias("_sb"))
    rows = together.join(sa, "product_a").join(sb, "product_b")
    n = F.lit(float(max(n_baskets, 1)))
    support_ab = F.col("together") / n
    return rows.select(
        "product_a", "product_b", "together", support_ab.alias("support"),
        (F.col("together") / F.col("_sa")).cast("double").alias("confidence_a_to_b"),
        (support_ab / ((F.col("_sa") / n) * (F.col("_sb") / n))).alias("lift"))


def fact_dimension_integrity(fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Fact rows whose customer or product has no dimension row."""
    missing_customer = fact.filter(F.col("customer_id").isNotNull()) \
        .join(dim_customer.select("customer_id"), "customer_id", "left_anti") \
        .select("receipt_id", "line_no", F.lit("missing_customer").alias("problem"))
    missing_product = fact.join(dim_product.select("product_id"), "product_id", "left_anti") \
        .select("receipt_id", "line_no", F.lit("missing_product").alias("problem"))
    return missing_customer.unionByName(missing_product)


def reconcile_fact_to_sources(ex, fact: DataFrame, rejects: DataFrame) -> DataFrame:
    """Per order month: source lines against fact and rejects, with value totals."""
    from tillroll.functions.schedule import yyyymm
    from tillroll.operators.sales import candidate_lines, line_amounts, receipt_headers

    headers = receipt_headers(ex.receipts).withColumn("order_month", yyyymm(F.to_date("ordered_at")))
    source = candidate_lines(headers.select("receipt_id", "order_month"), ex.receipt_lines)
    net = line_amounts(F.col("quantity"), F.col("unit_price"), F.col("discount"))["net_amount"]
    src = source.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("source_lines"),
        F.coalesce(F.sum(F.when(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull(), net)),
                   F.lit(0)).cast(SUM).alias("source_net"))
    fct = fact.groupBy("order_month").agg(F.count(F.lit(1)).alias("fact_lines"),
                                          F.sum("net_amount").cast(SUM).alias("fact_net"))
    rej = rejects.join(headers.select("receipt_id", "order_month"), "receipt_id") \
        .groupBy("order_month").agg(F.count(F.lit(1)).alias("rejected_lines"))
    rows = src.join(fct, "order_month", "left").join(rej, "order_month", "left")
    zero = F.lit(0)
    fact_lines = F.coalesce("fact_lines", zero).cast("long")
    rejected_lines = F.coalesce("rejected_lines", zero).cast("long")
    fact_net = F.coalesce("fact_net", zero.cast(SUM)).cast(SUM)
    return rows.select(
        "order_month", "source_lines", fact_lines.alias("fact_lines"), rejected_lines.alias("rejected_lines"),
        (F.col("source_lines") - fact_lines - rejected_lines).alias("missing_lines"),
        "source_net", fact_net.alias("fact_net"), (F.col("source_net") - fact_net).cast(SUM).alias("rejected_net"))


def price_deviation_lines(receipt_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct lines whose rounded unit price differs from the rounded list price."""
    from tillroll.functions.cleaning import MONEY

    lines = receipt_lines.select("receipt_id", "line_no", "product_id", "unit_price") \
        .dropDuplicates(["receipt_id", "line_no"])
    prices = products.select("product_id", "list_price").dropDuplicates(["product_id"])
    rows = lines.join(prices, "product_id").select(
        "receipt_id", "line_no", "product_id",
        F.col("unit_price").cast(MONEY).alias("unit_price"), F.col("list_price").cast(MONEY).alias("list_price"))
    rows = rows.filter(F.col("unit_price").isNotNull() & F.col("list_price").isNotNull()
                       & (F.col("unit_price") != F.col("list_price")))
    return rows.select(
        "receipt_id", "line_no", "product_id", "unit_price", "list_price",
        (F.col("unit_price") - F.col("list_price")).cast("double").alias("delta"),
        F.when(F.col("list_price") != 0,
               F.col("unit_price").cast("double") / F.col("list_price").cast("double")).alias("ratio"))


def sales_with_customer_at_sale(fact: DataFrame, headers: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Every fact line with the shopper's segment, city and country in effect at the sale.

    As-of join at receipt grain: each receipt meets its shopper's versions
    (a handful per shopper) and keeps the latest stamped at or before the
    sale; a shopper with very many receipts is split by adaptive skew
    handling, since the join is on the shopper key.
    """
    from tillroll.functions.cleaning import code

    sales = fact.select("receipt_id", "customer_id").distinct() \
        .join(headers.select("receipt_id", "ordered_at"), "receipt_id")
    versions = shoppers.dropDuplicates(["shopper_id", "updated_at"]).select(
        F.col("shopper_id").alias("customer_id"), "updated_at",
        F.struct(code("segment").alias("segment"), F.col("city"), code("country_code").alias("country_code")).alias("v"))
    matched = sales.filter(F.col("customer_id").isNotNull()).join(versions, "customer_id") \
        .filter(F.col("updated_at") <= F.col("ordered_at")) \
        .groupBy("receipt_id").agg(F.max_by("v", "updated_at").alias("v"))
    per_receipt = sales.join(matched, "receipt_id", "left")
    return fact.select("receipt_id", "line_no", "customer_id").join(
        per_receipt.select("receipt_id", "ordered_at", "v"), "receipt_id").select(
        "receipt_id", "line_no", "customer_id", "ordered_at",
        F.col("v.segment").alias("segment_at_sale"), F.col("v.city").alias("city_at_sale"),
        F.col("v.country_code").alias("country_code_at_sale"), F.col("v").isNotNull().alias("matched"))


def forecast_store_daily_net(fact: DataFrame, stores: DataFrame, horizon_days: int = 28, weeks: int = 8) -> DataFrame:
    """Forecast each open store's daily net sales for the ``horizon_days`` after the latest sale of all.

    Seasonal mean: the forecast for a day is the mean net of the same
    weekday over the last ``weeks`` weeks, or since the store's first sale
    if that is later.  Days without sales count as zero.
    """
    per = _daily_sums(fact).withColumnRenamed("order_date", "day")
    last = per.agg(F.max("day")).first()[0]
    end = F.lit(last).cast("date")
    first = per.groupBy("store_id").agg(F.greatest(F.min("day"), F.date_sub(end, 7 * weeks - 1)).alias("_first"))
    days = first.select("store_id", F.explode(F.sequence("_first", end)).alias("day"))
    profile = days.join(per, ["store_id", "day"], "left").groupBy("store_id", F.weekday("day").alias("_wd")).agg(
        F.avg(F.coalesce("day_net", F.lit(0)).cast("double")).alias("forecast_net"), F.count(F.lit(1)).alias("history_days"))
    future = stores.join(first, "store_id", "left_semi").select(
        "store_id", "closed_on", F.explode(F.sequence(F.date_add(end, 1), F.date_add(end, horizon_days))).alias("day")) \
        .filter(F.col("closed_on").isNull() | (F.col("closed_on") > F.col("day")))
    return future.withColumn("_wd", F.weekday("day")).join(profile, ["store_id", "_wd"], "left").select(
        "store_id", "day", F.coalesce("forecast_net", F.lit(0.0)).alias("forecast_net"),
        F.coalesce("history_days", F.lit(0)).cast("long").alias("history_days"))


def store_weekday_profile(fact: DataFrame) -> DataFrame:
    """Each store's mean daily net sales per ISO weekday, days without sales counting as zero.

    The weekly shape of a store's trade, the input a staffing plan reads.
    """
    daily = store_daily_net(fact)
    return daily.groupBy("store_id", iso_weekday("day").alias("iso_weekday")).agg(
        F.count(F.lit(1)).alias("days"),
        F.count(F.when(F.col("day_net") != 0, 1)).alias("trading_days"),
        F.avg(F.col("day_net").cast("double")).alias("mean_day_net"))
