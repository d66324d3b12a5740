"""Loads and reports deal out more tasks as the extracts grow, and build the fact once (all rows are made up)."""

import pytest

from tests.builders import demo_extracts
from tillroll.operators import sales
from tillroll.plans import masters, queries, reports
from tillroll.plans.star import build_star


def _rows(df):
    return sorted(map(str, df.collect()))


def _builds(df) -> int:
    """How often the plan deals lines and receipts out by receipt."""
    return df._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_NUM")


def test_cohorts_need_the_fact_once(spark, small_dir):
    assert _builds(queries.cohort_retention_monthly(spark, small_dir)) == 2


def test_new_and_returning_customers_need_the_fact_once(spark, small_dir):
    assert _builds(queries.new_vs_returning_by_month(spark, small_dir)) == 2


@pytest.mark.parametrize("name", ["forecast_store_daily_net", "store_daily_moving_average"])
def test_daily_sums_are_kept(spark, small_dir, name):
    assert _builds(getattr(queries, name)(spark, small_dir)) == 0


def test_only_sales_of_merged_customers_move(spark):
    star = build_star(demo_extracts(spark))
    clusters = spark.createDataFrame([(1, 1), (2, 1)], "shopper_id long, cluster_id long")
    moved = masters.merge_duplicate_customers(star.dim_customer, clusters, star.fact_sales).fact_sales
    assert _builds(moved) == 2
    assert {(r.receipt_id, r.customer_id) for r in moved.collect()} == {(100, 1), (101, 1), (102, None), (104, 1)}


def test_sums_by_store_and_product_are_dealt_over_more_tasks(spark, small_dir, monkeypatch):
    shares = _rows(queries.category_share_by_store(spark, small_dir))
    monkeypatch.setattr(sales, "MAX_SENT_KEYS", 0)
    monkeypatch.setattr(sales, "LINES_PER_TASK", 500)
    dealt = queries.category_share_by_store(spark, small_dir)
    assert _builds(dealt) == 5 and _rows(dealt) == shares


def test_pairs_are_counted_in_more_tasks(spark, monkeypatch):
    bought = [(r, p, 1) for r in range(6) for p in (1, 2, 3 + r)] + [(6, 1, 1), (6, 2, -1)]
    fact = spark.createDataFrame(bought, "receipt_id long, product_id long, quantity int")
    monkeypatch.setattr(sales, "LINES_PER_TASK", 1)
    monkeypatch.setattr(reports, "PAIRS_PER_LINE", 0.5)
    for keys in (sales.MAX_SENT_KEYS, 0):
        monkeypatch.setattr(sales, "MAX_SENT_KEYS", keys)
        pairs = reports.product_pairs_in_baskets(fact, 6)
        # The six full baskets hold 18 pairs, dealt over 36 tasks.
        assert "product_b" in (plan := pairs._jdf.queryExecution().executedPlan().toString()) and ", 36), REPARTITION_BY_NUM" in plan
        assert [(r.product_a, r.product_b, r.together, round(r.support, 6), r.confidence_a_to_b) for r in pairs.collect()] == [(1, 2, 6, 0.857143, 6 / 7)]
