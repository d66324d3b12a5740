"""Hand-worked cases of the forecast and of merged customers, and where product lines are dealt."""

import datetime as dt
from decimal import Decimal

from tests.builders import extracts, line, product, receipt, shopper
from tillroll.operators.identity import shopper_identity_clusters
from tillroll.operators.sales import receipt_headers
from tillroll.plans import placeholders, reports, surrogate_keys
from tillroll.plans.masters import merge_duplicate_customers
from tillroll.plans.star import build_star


def store(sid, closed=None):
    return (sid, f"Store {sid}", "Lyon", "FR", dt.date(2010, 1, 1), closed, 100)


def test_forecast_covers_the_same_days_for_every_open_store(spark):
    sales = [(1, 101, "2015-03-02"), (2, 101, "2015-03-09"), (3, 102, "2015-03-15"), (4, 103, "2015-03-09")]
    ex = extracts(spark, products=[product(10, "2015-03-01 00:00:00")], stores=[store(101), store(102), store(103, dt.date(2015, 3, 10))],
                  receipts=[receipt(r, None, f"{day} 10:00:00", f"{day} 10:05:00", store=s) for r, s, day in sales],
                  lines=[line(r, 1, 10, 1.0, 10.0 * r) for r, _, _ in sales])
    found = {(r.store_id, r.day): r.forecast_net for r in reports.forecast_store_daily_net(build_star(ex).fact_sales, ex.stores).collect()}
    days = [dt.date(2015, 3, 16) + dt.timedelta(days=i) for i in range(28)]
    assert set(found) == {(s, day) for s in (101, 102) for day in days}
    assert all(found[101, day] == (15.0 if day.weekday() == 0 else 0.0) for day in days)
    assert all(found[102, day] == (30.0 if day.weekday() == 6 else 0.0) for day in days)


def test_customers_of_one_person_become_one_master(spark):
    ex = extracts(spark, products=[product(10, "2015-03-01 00:00:00")],
                  shoppers=[shopper(1, "2015-03-01 08:00:00", city="Lyon"), shopper(2, "2015-03-05 08:00:00", city="Nice", segment=None),
                            shopper(3, "2015-03-02 08:00:00", name="Bo Example", email="bo@example.test")],
                  receipts=[receipt(r, s, "2015-03-11 10:00:00", "2015-03-11 10:05:00") for r, s in ((1, 1), (2, 2), (3, None))],
                  lines=[line(1, 1, 10, 1.0, 2.0), line(1, 2, 10, 1.0, 3.0), line(2, 1, 10, 1.0, 4.0), line(3, 1, 10, 1.0, 9.0)])
    star = build_star(ex)
    merged = merge_duplicate_customers(star.dim_customer, shopper_identity_clusters(ex.shoppers), star.fact_sales)
    rows = {r.customer_id: (r.city, r.segment, r.members, r.receipts, r.net_amount) for r in merged.masters.collect()}
    assert rows == {1: ("Nice", "RETAIL", 2, 2, Decimal(9)), 3: ("Lyon", "RETAIL", 1, 0, Decimal(0))}
    assert sorted((r.receipt_id, r.customer_id) for r in merged.fact_sales.collect()) == [(1, 1), (1, 1), (2, 1), (3, None)]


def test_lines_of_one_product_are_looked_up_in_parts(spark, small_dir):
    from tillroll.plans import queries

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (queries.returns_by_product_month, queries.top_products_by_month, queries.category_share_by_store):
            plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
            assert "pmod(xxhash64(receipt_id" in plan and "hashpartitioning(product_id" in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_placeholders_stay_until_real_rows_come(spark):
    ex = extracts(spark, products=[product(10, "2015-03-01 00:00:00")], shoppers=[shopper(1, "2015-03-01 08:00:00")],
                  receipts=[receipt(r, s, f"2015-03-{day} 10:00:00", "2015-03-20 10:05:00") for r, s, day in ((1, 1, 11), (2, 9, 13), (3, 9, 12), (4, None, 14))],
                  lines=[line(1, 1, 10, 1.0, 2.0), line(2, 1, 10, 1.0, 3.0), line(3, 1, 77, 1.0, 4.0), line(4, 1, 10, None, 4.0)])
    star, fact = build_star(ex), placeholders.valid_sales(ex.receipts, ex.receipt_lines)
    missing = placeholders.missing_members(fact, star.dim_customer, "customer_id")
    assert [tuple(r) for r in missing.collect()] == [(9, dt.date(2015, 3, 12), 2, Decimal(7))]
    customers = placeholders.add_placeholders(star.dim_customer, missing, "customer_id")
    assert {(r.customer_id, r.city, r.first_order_date, r.is_placeholder) for r in customers.collect()} == {
        (1, "Lyon", None, False), (9, None, dt.date(2015, 3, 12), True)}
    assert placeholders.missing_members(fact, customers, "customer_id").isEmpty()
    later = build_star(extracts(spark, shoppers=[shopper(9, "2015-03-30 08:00:00", city="Nice")])).dim_customer
    refreshed = placeholders.refresh_with_placeholders(customers, later, "customer_id")
    assert {(r.customer_id, r.city, r.is_placeholder) for r in refreshed.collect()} == {(1, "Lyon", False), (9, "Nice", False)}


def test_keys_last_and_point_to_the_version_at_the_sale(spark):
    versions = [shopper(1, "2015-03-05 08:00:00"), shopper(1, "2015-03-10 08:00:00", city="Nice"), shopper(2, "2015-03-01 08:00:00")]
    ex = extracts(spark, products=[product(10, "2015-03-01 00:00:00"), product(11, "2015-03-01 00:00:00")], shoppers=versions,
                  receipts=[receipt(r, s, day, "2015-03-20 10:05:00") for r, s, day in (
                      (1, 1, "2015-03-02 10:00:00"), (2, 1, "2015-03-10 07:59:59"), (3, 1, "2015-03-10 08:00:00"), (4, 2, "2015-03-11 10:00:00"), (5, None, "2015-03-11 10:00:00"))],
                  lines=[line(r, 1, 10 + r % 2) for r in range(1, 6)])
    customers = surrogate_keys.keyed_customers(None, ex.shoppers, ex.countries).checkpoint()
    products = surrogate_keys.keyed_products(None, ex.products).checkpoint()
    rows = {r.receipt_id: r for r in surrogate_keys.keyed_fact(build_star(ex).fact_sales, receipt_headers(ex.receipts), customers, products).collect()}
    day = lambda r: rows[r].customer_valid_from and rows[r].customer_valid_from.day
    assert [day(r) for r in range(1, 6)] == [5, 5, 10, 1, None]
    assert rows[1].customer_key == rows[2].customer_key and len({rows[r].customer_key for r in range(2, 6)}) == 4
    assert rows[1].product_key == rows[3].product_key == rows[5].product_key != rows[2].product_key == rows[4].product_key
    more = extracts(spark, shoppers=[shopper(0, "2015-03-01 08:00:00"), *versions, shopper(1, "2015-03-12 08:00:00")], products=[product(9, "2015-03-01 00:00:00")])
    keys = lambda df, *identity: {tuple(r[c] for c in identity): r[-1] for r in df.collect()}
    before, after = (keys(df, "customer_id", "valid_from") for df in (customers, surrogate_keys.keyed_customers(customers, more.shoppers, more.countries)))
    assert before.items() < after.items() and len(set(after.values())) == 5
    before, after = (keys(df, "product_id") for df in (products, surrogate_keys.keyed_products(products, more.products)))
    assert before.items() < after.items() and len(set(after.values())) == 3
