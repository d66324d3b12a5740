"""Hand-worked results: customers in a period, missing store days, scores without sales, tax and column profiles."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from tests.builders import extracts, line, receipt
from tillroll.operators.profiling import profile_source_columns
from tillroll.plans import queries
from tillroll.plans.customer_counts import add_sales, customers_in_periods, summarise
from tillroll.plans.reports import customer_rfm_scores
from tillroll.plans.star import build_star
from tillroll.plans.stores import missing_store_days
from tillroll.plans.tax import monthly_tax_return
from tillroll.sources.extracts import load_extracts

DAY = dt.date(2016, 5, 1)


def test_customers_count_once_in_a_period(spark):
    sales = lambda rows: spark.createDataFrame([(c, s, DAY + dt.timedelta(days=d)) for c, s, d in rows], "customer_id long, store_id int, order_date date")
    first = summarise(sales([(1, 7, 0), (1, 7, 1), (1, 8, 1), (2, 8, 1), (None, 9, 1), (3, 7, 20)]))
    summaries = add_sales(first, sales([(4, 8, 1), (2, 8, 1)]))
    periods = spark.createDataFrame([(DAY, DAY + dt.timedelta(days=2))] * 2 + [(DAY + dt.timedelta(days=30), DAY + dt.timedelta(days=40))], "first_day date, last_day date")
    found = {r.store_id: r.customers for r in customers_in_periods(summaries, periods).collect()}
    assert found == {7: 1, 8: 3, 9: 0, None: 3}


def test_customer_estimates_are_close(spark, data_root):
    source = f"{data_root}/sf0.01"
    exact = defaultdict(set)
    for r in build_star(load_extracts(spark, source)).fact_sales.select("order_date", "store_id", "customer_id").distinct().collect():
        month = r.order_date.replace(day=1)
        for ahead in range(12):
            last = dt.date(month.year + (month.month + ahead - 1) // 12, (month.month + ahead - 1) % 12 + 1, 1)
            for store in (r.store_id, None):
                exact[("year", last, store)].add(r.customer_id)
                if not ahead:
                    exact[("month", last, store)].add(r.customer_id)
    months = {last for kind, last, _ in exact if kind == "month"}
    exact = {k: len(v - {None}) for k, v in exact.items() if k[1] in months}
    found = {("month" if r.first_day.replace(day=1) == r.last_day.replace(day=1) else "year", r.last_day.replace(day=1), r.store_id): r.customers
             for r in queries.distinct_customers_any_period(spark, source).collect()}
    assert set(found) == set(exact)
    assert all(abs(found[k] - n) <= max(1, 0.05 * n) for k, n in exact.items())


def test_without_receipts_no_store_day_is_missing(spark):
    stores = [(101, "A", "Lyon", "FR", dt.date(2010, 1, 1), dt.date(2012, 1, 1), 5), (102, "B", "Lyon", "FR", dt.date(2010, 1, 1), None, 5)]
    assert missing_store_days(extracts(spark, stores=stores).receipts, extracts(spark, stores=stores).stores).count() == 0
    receipts = [receipt(1, None, "2016-05-01 10:00:00", "2016-05-01 10:00:00", store=102), receipt(2, None, "2016-05-05 10:00:00", "2016-05-05 10:00:00", store=102)]
    ex = extracts(spark, receipts=receipts, stores=stores)
    assert [tuple(r) for r in missing_store_days(ex.receipts, ex.stores).collect()] == [(102, dt.date(2016, 5, 2), dt.date(2016, 5, 4), 3)]


def test_without_sales_nobody_is_scored(spark, small_dir):
    assert customer_rfm_scores(build_star(load_extracts(spark, small_dir)).fact_sales.limit(0)).count() == 0


def test_tax_is_taken_back_once_in_the_month_of_the_first_return(spark):
    stores = [(101, "A", "Lyon", "fr ", dt.date(2010, 1, 1), None, 5), (102, "B", "Quebec", "CA", dt.date(2010, 1, 1), None, 5)]
    sold = "2016-05-02 10:00:00"
    receipts = [receipt(1, None, sold, sold), receipt(1, None, sold, "2016-05-31 13:00:00", status=" returned"),
                receipt(1, None, sold, "2016-07-01 10:00:00", status="CANCELLED"), receipt(2, None, sold, sold, store=102)]
    lines = [line(1, 1, 10), line(1, 1, 10), line(1, 2, 10), line(2, 1, 10)]
    fact = spark.createDataFrame([(1, 1, 101, Decimal("100")), (1, 2, 101, Decimal("10.05")), (2, 1, 102, Decimal("0.125"))],
                                 "receipt_id long, line_no int, store_id int, net_amount decimal(18,4)").selectExpr("*", "date'2016-05-02' AS load_date")
    ex = extracts(spark, receipts=receipts, lines=lines, stores=stores)
    found = {(r.month, r.country_code): tuple(map(str, r[2:])) for r in monthly_tax_return(fact, ex.receipts, ex.receipt_lines, ex.stores).collect()}
    # The return came after noon on the last day of May, so the run of 1 June picked it up.
    assert found == {(201605, "FR"): ("0.200", "110.0500", "0.0000", "110.0500", "22.01"),
                     (201606, "FR"): ("0.200", "0.0000", "110.0500", "-110.0500", "-22.01"),
                     (201605, "CA"): ("0.200", "0.1250", "0.0000", "0.1250", "0.03")}


def test_column_profiles(spark):
    table = spark.createDataFrame([(1, "a", [1]), (1, None, [1]), (10, "A ", None), (9, "a", [1, 2])], "id long, name string, codes array<int>")
    found = {tuple(r) for r in profile_source_columns({"items": table, "none": table.select("id").limit(0)}).collect()}
    assert found == {("items", "id", 4, 0, 3, "1", "10"), ("items", "name", 4, 1, 2, None, None), ("items", "codes", 4, 1, 2, None, None),
                     ("none", "id", 0, 0, 0, None, None)}
