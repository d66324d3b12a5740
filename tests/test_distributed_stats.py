"""Distributed order statistics and clustering against brute force, including a hot group."""

import random
import statistics

from pyspark.sql import functions as F

from tillroll.operators.identity import connected_labels
from tillroll.operators.stats import exact_median, global_position


def test_exact_median_with_hot_group(spark):
    rng = random.Random(7)
    data = [("hot", round(rng.uniform(-50, 500), 2)) for _ in range(3001)]
    data += [("even", v) for v in (1.0, 4.0, 2.0, 10.0)] + [("one", 3.5)] + [("ties", 2.0)] * 5
    df = spark.createDataFrame(data, "g string, v double")
    got = {r["g"]: r["median_value"] for r in exact_median(df, ["g"], "v").collect()}
    for g in {"hot", "even", "one", "ties"}:
        assert got[g] == statistics.median([v for k, v in data if k == g])


def test_global_position_is_a_total_order(spark):
    rng = random.Random(3)
    data = [(i, rng.randint(0, 20)) for i in range(500)]
    df = spark.createDataFrame(data, "id long, score int").repartition(7)
    got = {r["id"]: r["position"] for r in
           global_position(df, [F.col("score").desc(), F.col("id").asc()]).collect()}
    expected = sorted(data, key=lambda r: (-r[1], r[0]))
    assert got == {row[0]: i + 1 for i, row in enumerate(expected)}


def test_connected_labels_against_union_find(spark):
    # Two groupings: shared email key and shared name key; ids link through either.
    members = [(1, "a", None), (2, "a", "x"), (3, None, "x"), (4, "b", "y"), (5, None, "y"), (6, "c", None),
               (7, None, None), (8, "d", "z"), (9, "e", "z"), (10, "e", None)]
    df = spark.createDataFrame(members, "id long, email_key string, name_city string")
    got = {r["id"]: r["label"] for r in connected_labels(df, ["email_key", "name_city"]).collect()}
    parent = {m[0]: m[0] for m in members}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for col in (1, 2):
        seen = {}
        for m in members:
            if m[col] is not None:
                if m[col] in seen:
                    a, b = find(m[0]), find(seen[m[col]])
                    parent[max(a, b)] = min(a, b)
                else:
                    seen[m[col]] = m[0]
    groups = {}
    for m in members:
        groups.setdefault(find(m[0]), []).append(m[0])
    expected = {i: min(g) for g in groups.values() for i in g}
    assert got == expected
