"""Small extracts built row by row for the rule tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from tillroll.sources.extracts import (CATEGORIES, COUNTRIES, PRODUCTS, RECEIPT_LINES, RECEIPTS, SHOPPERS, STORES,
                                       Extracts)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def extracts(spark, shoppers=(), products=(), receipts=(), lines=(), stores=(), countries=None, categories=()):
    if countries is None:
        countries = [("FR", "France", "EUROPE"), ("CA", "Canada", "AMERICAS")]
    return Extracts(
        shoppers=spark.createDataFrame(list(shoppers), SHOPPERS),
        products=spark.createDataFrame(list(products), PRODUCTS),
        receipts=spark.createDataFrame(list(receipts), RECEIPTS),
        receipt_lines=spark.createDataFrame(list(lines), RECEIPT_LINES),
        stores=spark.createDataFrame(list(stores), STORES),
        countries=spark.createDataFrame(list(countries), COUNTRIES),
        categories=spark.createDataFrame(list(categories), CATEGORIES),
    )


def shopper(sid, updated, segment="RETAIL", name="Ann Example", email="ann@example.test", city="Lyon",
            country="FR", balance=1.0):
    return (sid, name, email, city, country, segment, balance, dt.date(2010, 1, 1), ts(updated))


def product(pid, updated, price=2.0, category="Bakery", cls=1, name="Bread"):
    return (pid, f"SKU-{pid}", name, "Brand", category, cls, 1, price, ts(updated))


def receipt(rid, shopper_id, ordered, received, status="COMPLETED", store=101, channel="store"):
    return (rid, shopper_id, store, channel, status, "card", ts(ordered), ts(received))


def line(rid, no, pid, qty=1.0, price=2.0, discount=0.0, codes=None):
    return (rid, no, pid, qty, price, discount, 0.2, codes)


def demo_extracts(spark):
    """Three days of arrivals with a late shopper, a late product, an invalid line and re-sends."""
    shoppers = [
        shopper(1, "2015-03-01 08:00:00"),
        shopper(1, "2015-03-13 09:00:00", segment="TRADE"),
        shopper(1, "2015-03-13 09:00:00", segment="TRADE"),          # exact re-send
        shopper(2, "2015-03-13 13:00:00"),                           # known from run 2015-03-14
    ]
    products = [
        product(10, "2015-03-01 00:00:00"),
        product(11, "2015-03-01 00:00:00", price=5.0),
        product(12, "2015-03-14 11:00:00"),                          # known from run 2015-03-14
    ]
    receipts = [
        receipt(100, 1, "2015-03-11 10:00:00", "2015-03-11 10:05:00"),
        receipt(100, 1, "2015-03-11 10:00:00", "2015-03-11 10:05:00"),                  # exact re-send
        receipt(100, 1, "2015-03-11 10:00:00", "2015-03-15 09:00:00", status="RETURNED"),  # later correction
        receipt(101, 2, "2015-03-12 11:00:00", "2015-03-12 11:59:59.999999"),
        receipt(102, None, "2015-03-12 12:00:00", "2015-03-12 12:00:00"),               # exactly noon
        receipt(103, 9, "2015-03-13 10:00:00", "2015-03-13 10:10:00"),                  # unknown shopper
        receipt(104, 1, "2015-03-13 15:00:00", "2015-03-14 18:00:00"),
    ]
    lines = [
        line(100, 1, 10, 2.0, 20.0, 0.10),
        line(100, 1, 10, 2.0, 20.0, 0.10),                           # exact re-send
        line(100, 2, 10, 1.0, 10.0, None),
        line(100, 3, 12, 1.0, 5.0, 0.0),                             # product known later
        line(101, 1, 11, 1.5, 7.0, 0.25, ["  spring ", "SPRING", ""]),
        line(102, 1, 11, -1.0, 5.0, 0.0),                            # a return
        line(102, 2, 10, None, 2.0, 0.0),                            # invalid, never loads
        line(103, 1, 10, 1.0, 2.0, 0.0),
        line(104, 1, 12, 3.0, 1.5, 0.0),
        line(999, 1, 10, 1.0, 2.0, 0.0),                             # its receipt never arrives
    ]
    return extracts(spark, shoppers, products, receipts, lines)
