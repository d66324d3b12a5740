"""Hand-worked cases of catalog inserts, conflicting products and daily batch sizes."""

import datetime as dt

import pytest

from tests.builders import extracts, line, product, receipt
from tillroll.operators.batches import daily_batch_sizes
from tillroll.operators.catalog import insert_missing
from tillroll.operators.dimensions import product_source


def test_products_that_differ_only_in_where_a_null_sits_conflict(spark):
    one, two = list(product(1, "2015-03-01 00:00:00")), list(product(1, "2015-03-01 00:00:00"))
    one[5], one[6] = None, 5
    two[5], two[6] = 5, None
    with pytest.raises(Exception, match="two different rows"):
        product_source(extracts(spark, products=[tuple(one), tuple(two)]).products).collect()


def test_exact_resend_counts_as_a_later_row(spark):
    first = receipt(1, None, "2015-03-12 09:00:00", "2015-03-12 09:05:00")
    ex = extracts(spark, receipts=[first, first, receipt(2, None, "2015-03-12 09:00:00", "2015-03-12 09:06:00")], lines=[line(1, 1, 10)])
    found = daily_batch_sizes(ex.receipts, ex.receipt_lines).collect()
    assert [tuple(r) for r in found] == [(dt.date(2015, 3, 12), 3, 2, 1, 1)]


def test_inserted_rows_carry_the_candidates_columns(spark):
    target = spark.createDataFrame([("a", 1, "old")], "k string, n int, note string")
    candidates = spark.createDataFrame([("a", 9, "x"), ("b", 2, "new"), ("b", 2, "new"), (None, 3, "y")], "k string, n int, note string")
    assert sorted(tuple(r) for r in insert_missing(target, candidates, ["k"]).collect()) == [("a", 1, "old"), ("b", 2, "new")]


def test_different_candidates_for_one_key_fail(spark):
    target = spark.createDataFrame([], "k string, note string")
    candidates = spark.createDataFrame([("b", None), ("b", "new")], "k string, note string")
    with pytest.raises(Exception, match="different rows to insert"):
        insert_missing(target, candidates, ["k"]).collect()
