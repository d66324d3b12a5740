"""Misspelt names against a comparison of all pairs, and category sequences against a plain count."""

import datetime as dt
import random
import re
from decimal import Decimal
from itertools import product

from tests.builders import extracts
from tests.builders import product as article
from tillroll.plans.category_sequences import category_purchase_sequences, purchase_histories
from tillroll.session import checkpoint_root


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def misspelt(name, rng, errors):
    for _ in range(errors):
        at = rng.randrange(len(name) + 1)
        name = name[:at] + rng.choice(["", "e", "é", "z"]) + name[at + rng.randrange(2):]
    return name


def follows(days, sequence):
    at = 0
    for day in days:
        at += at < len(sequence) and sequence[at] in day
    return at == len(sequence)


def test_sequences_equal_a_plain_count(spark):
    checkpoint_root(spark)
    rng = random.Random(3)
    histories = [[sorted(rng.sample("abcd", rng.randint(1, 3))) for _ in range(rng.randint(1, 5))] for _ in range(40)]
    df = spark.createDataFrame(list(enumerate(histories)), "customer_id long, sequence array<array<string>>")
    count = lambda s: sum(follows(days, s) for days in histories)
    expected = {s: (count(s), count(s) / 40, count(s) / count(s[:-1])) for n in range(2, 6) for s in product("abcd", repeat=n) if count(s) >= 6}
    found = {tuple(r.sequence): (r.customers, r.support, r.confidence) for r in category_purchase_sequences(df, 0.15).collect()}
    assert found == expected and max(map(len, found)) >= 3
    assert category_purchase_sequences(df.limit(0)).count() == 0


def test_histories_hold_purchases_with_a_category(spark):
    day = dt.date(2016, 5, 1)
    sales = [(1, 10, day, 1), (1, 11, day, 2), (1, 10, day + dt.timedelta(days=1), 1), (1, 11, day + dt.timedelta(days=2), -1),
             (None, 10, day, 1), (2, 12, day, 1), (3, 11, day, None)]
    fact = spark.createDataFrame([(c, p, d, q and Decimal(q)) for c, p, d, q in sales], "customer_id long, product_id long, order_date date, quantity decimal(12,3)")
    changed = "2016-01-01 00:00:00"
    products = extracts(spark, products=[article(10, changed), article(10, changed), article(11, changed, category="bakery"), article(12, changed, category=None)]).products
    assert [tuple(r) for r in purchase_histories(fact, products).collect()] == [(1, [["Bakery", "bakery"], ["Bakery"]])]
