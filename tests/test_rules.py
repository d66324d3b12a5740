"""Hand-written cases for the dimension, sales and schedule rules."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import demo_extracts, extracts, product, shopper, ts
from tillroll.operators import batches, catalog, dimensions, sales
from tillroll.operators.sales import sales_fact, sales_rejects
from tillroll.plans.star import build_star


def test_type1_refresh_actions(spark):
    schema = "k long, segment string"
    current = spark.createDataFrame([(1, "RETAIL"), (2, "RETAIL"), (3, None), (4, "TRADE"), (5, "TRADE")], schema)
    source = spark.createDataFrame([(1, "RETAIL"), (2, "TRADE"), (3, None), (4, None), (6, "RETAIL")], schema)
    got = {r["k"]: (r["segment"], r["action"]) for r in dimensions.type1_refresh(current, source, "k").collect()}
    assert got == {1: ("RETAIL", "unchanged"), 2: ("TRADE", "updated"), 3: (None, "unchanged"),
                   4: (None, "updated"), 5: ("TRADE", "retained"), 6: ("RETAIL", "inserted")}


def test_refresh_rerun_is_stable(spark):
    ex = demo_extracts(spark)
    first = dimensions.refresh_customer_dim(spark.createDataFrame([], dimensions.CUSTOMER_DIM), ex.shoppers,
                                            ex.countries)
    again = dimensions.refresh_customer_dim(first.drop("action"), ex.shoppers, ex.countries)
    assert {r["action"] for r in again.collect()} == {"unchanged"}


def test_null_shopper_key_fails(spark):
    ex = extracts(spark, shoppers=[shopper(None, "2015-01-01 00:00:00")])
    with pytest.raises(Exception, match="shopper_id is null"):
        dimensions.customer_source(ex.shoppers, ex.countries).collect()


def test_conflicting_product_rows_fail(spark):
    ex = extracts(spark, products=[product(1, "2015-01-01 00:00:00", price=1.0),
                                   product(1, "2015-01-01 00:00:00", price=2.0)])
    with pytest.raises(Exception, match="two different rows"):
        dimensions.product_source(ex.products).collect()


def test_customer_cleaning(spark):
    # Made-up shopper with blanks and mixed case in its codes.
    ex = extracts(spark, shoppers=[shopper(7, "2015-01-01 00:00:00", segment=" Retail", name="  Bo  Example ",
                                           email=" BO@EXAMPLE.TEST", country=" fr", balance=12.345)])
    row = dimensions.customer_source(ex.shoppers, ex.countries).collect()[0]
    assert (row["customer_name"], row["email"], row["country_code"], row["country_name"], row["segment"]) == \
        ("Bo  Example", "bo@example.test", "FR", "France", "RETAIL")
    assert row["credit_balance"] == Decimal("12.35")


def test_sales_lines(spark):
    ex = demo_extracts(spark)
    star = build_star(ex)
    fact = {(r["receipt_id"], r["line_no"]): r for r in star.fact_sales.collect()}
    rejects = {(r["receipt_id"], r["line_no"]): r["reason"] for r in star.sales_rejects.collect()}
    assert set(fact) == {(100, 1), (100, 2), (100, 3), (101, 1), (102, 1), (104, 1)}
    assert rejects == {(102, 2): "invalid_line", (103, 1): "unknown_customer"}
    assert fact[(100, 1)]["net_amount"] == Decimal("36.0000")
    assert fact[(100, 1)]["status"] == "COMPLETED"                     # corrections do not change loaded lines
    assert fact[(100, 2)]["discount"] == Decimal("0.00")
    assert fact[(101, 1)]["net_amount"] == Decimal("7.8750")
    assert fact[(102, 1)]["quantity"] == Decimal("-1.000")
    assert fact[(100, 1)]["load_date"] == dt.date(2015, 3, 12)         # older arrivals go to the first run
    assert fact[(101, 1)]["load_date"] == dt.date(2015, 3, 12)         # 11:59:59.999999 stays
    assert fact[(102, 1)]["load_date"] == dt.date(2015, 3, 13)         # exactly noon waits a day
    assert (999, 1) not in fact and (999, 1) not in rejects


def test_unknown_product_reason_after_customer(spark):
    ex = extracts(spark, shoppers=[shopper(1, "2015-01-01 00:00:00")], products=[product(10, "2015-01-01 00:00:00")],
                  receipts=[(1, 1, 101, "web", "COMPLETED", "card", ts("2015-03-01 00:00:00"),
                             ts("2015-03-01 00:00:00")),
                            (2, 9, 101, "web", "COMPLETED", "card", ts("2015-03-01 00:00:00"),
                             ts("2015-03-01 00:00:00"))],
                  lines=[(1, 1, 99, 1.0, 5.0, 0.0, 0.2, None), (2, 1, 99, 1.0, 5.0, 0.0, 0.2, None)])
    cust = ex.shoppers.select(F.col("shopper_id").alias("customer_id"))
    prod = ex.products.select("product_id")
    reasons = {r["receipt_id"]: r["reason"] for r in sales_rejects(ex.receipts, ex.receipt_lines, cust, prod).collect()}
    assert reasons == {1: "unknown_product", 2: "unknown_customer"}
    assert sales_fact(ex.receipts, ex.receipt_lines, cust, prod).count() == 0


@pytest.mark.parametrize("stamp,options,expected", [
    ("2015-03-12 11:59:59.999999", {}, dt.date(2015, 3, 12)),
    ("2015-03-12 12:00:00", {}, dt.date(2015, 3, 13)),
    ("2015-12-31 23:59:59", {}, dt.date(2016, 1, 1)),
    ("2016-02-28 12:00:00", {}, dt.date(2016, 2, 29)),
    ("2014-06-01 08:00:00", {"first_run": dt.date(2015, 3, 12)}, dt.date(2015, 3, 12)),
    ("2015-03-12 12:00:00", {"last_run": dt.date(2015, 3, 12)}, None),
    (None, {"first_run": dt.date(2015, 3, 12)}, None),
])
def test_load_date_boundaries(spark, stamp, options, expected):
    df = spark.createDataFrame([(1, None if stamp is None else ts(stamp))], "receipt_id long, received_at timestamp_ntz")
    row = batches.assign_load_date(df, **options).collect()[0]
    assert row["load_date"] == expected


def test_run_batches_split_every_row_once(spark):
    ex = demo_extracts(spark)
    total = ex.receipts.count()
    days = [dt.date(2015, 3, 12) + dt.timedelta(days=i) for i in range(5)]
    assert sum(batches.select_run_batch(ex.receipts, d).count() for d in days) == total


def test_run_batch_filter_reaches_scan(spark, small_dir):
    from tillroll.sources.extracts import read_extract

    df = batches.select_run_batch(read_extract(spark, small_dir, "receipts"), dt.date(2016, 6, 1))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "received_at" in plan.split("PushedFilters")[1].split("]")[0]


def test_insert_missing_pairs(spark):
    schema = "category_name string, category_class int, description string, created_at timestamp_ntz"
    target = spark.createDataFrame([("a", 1, "x", ts("2014-01-01 00:00:00"))], schema)
    candidates = spark.createDataFrame([("a", 1), ("a", 2), ("a", 2), (None, 1)], "category_name string, category_class int")
    run_at = dt.datetime(2017, 3, 1, 12)
    once = catalog.insert_missing_categories(target, candidates, run_at)
    rows = sorted((r["category_name"], r["category_class"], r["added"]) for r in once.collect())
    assert rows == [("a", 1, False), ("a", 2, True)]
    twice = catalog.insert_missing_categories(once.drop("added"), candidates, run_at)
    assert twice.filter("added").count() == 0


def test_refresh_sales_fact_is_insert_only(spark):
    from tillroll.operators.sales import FACT_SALES, refresh_sales_fact

    ex = demo_extracts(spark)
    star = build_star(ex)
    empty = spark.createDataFrame([], FACT_SALES)
    new_rows, rejects = refresh_sales_fact(empty, ex.receipts, ex.receipt_lines, star.dim_customer, star.dim_product)
    assert sorted(tuple(r) for r in new_rows.collect()) == sorted(tuple(r) for r in star.fact_sales.collect())
    assert rejects.count() == 2
    again, rejects_again = refresh_sales_fact(new_rows, ex.receipts, ex.receipt_lines, star.dim_customer,
                                              star.dim_product)
    assert again.count() == 0 and rejects_again.count() == 2


def test_daily_batches_on_any_frame(spark):
    df = spark.createDataFrame([(1, ts("2015-03-12 12:00:00")), (2, ts("2015-03-10 09:00:00"))],
                               "event_id long, ts timestamp_ntz")
    tagged = {r["event_id"]: r["load_date"] for r in batches.daily_batches(df, "ts").collect()}
    assert tagged == {1: dt.date(2015, 3, 13), 2: dt.date(2015, 3, 12)}
    assert [r["event_id"] for r in batches.daily_batches(df, "ts", only="2015-03-12").collect()] == [2]


def test_history_rerun_closes_open_rows(spark):
    ex = demo_extracts(spark)
    early = ex.shoppers.filter(F.col("updated_at") < F.lit("2015-03-13").cast("timestamp_ntz"))
    stored = dimensions.customer_dim_history(early, ex.countries)
    assert stored.filter("customer_id = 1").collect()[0]["is_current"]
    extended = dimensions.close_history(stored, ex.shoppers, ex.countries)
    full = dimensions.customer_dim_history(ex.shoppers, ex.countries)
    assert sorted(tuple(r) for r in extended.collect()) == sorted(tuple(r) for r in full.collect())
    first = extended.filter("customer_id = 1").orderBy("valid_from").collect()
    assert [r["is_current"] for r in first] == [False, True]
    assert first[0]["valid_to"] == first[1]["valid_from"]


def test_full_load_grows_in_tasks_and_joins_many_keys_alike(spark, monkeypatch):
    ex = demo_extracts(spark)
    rows = lambda: [sorted(map(str, df.collect())) for df in (build_star(ex).fact_sales, build_star(ex).sales_rejects)]
    sent = rows()
    monkeypatch.setattr(sales, "MAX_SENT_KEYS", 0)
    assert rows() == sent and all(sent)
    monkeypatch.setattr(sales, "LINES_PER_TASK", 1)
    assert sales.arrived_lines(ex.receipts, ex.receipt_lines).rdd.getNumPartitions() == ex.receipt_lines.count()


def test_receipts_after_the_cut_off_are_not_read(spark, tmp_path, capsys):
    ex = demo_extracts(spark)
    ex.receipts.write.parquet(f"{tmp_path}/receipts")
    stored = spark.read.parquet(f"{tmp_path}/receipts")
    sales.arrived_lines(stored, ex.receipt_lines, ts("2015-03-13 12:00:00")).explain()
    assert "LessThan(received_at" in capsys.readouterr().out
