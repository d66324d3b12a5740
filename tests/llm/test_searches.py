"""URL filters, ranked document search and hard negatives against plain Python versions."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tillroll.llm import hard_negatives, item_search, queries, url_filters
from tillroll.llm.heaps import Heaps

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


# URL filters

RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"))


def plain_host_and_path(url):
    rest = (url or "").partition("://")[2]
    host = re.match(r"[^/?#]*", rest)[0]
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), re.match(r"[^?#]*", rest[len(host):])[0]


def plain_rule(host, path):
    fit = [r for r, _ in RULES if ("." + host).endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
    return max(fit, key=len, default=None)


URLS = ["https://WWW.Example.com/en/a", "http://m.example.com/en/1?x=/", "http://example.com/EN/1", "http://notexample.com/en/1", "http://a.net/es/",
        "http://a.net/es", "http://a.com", "http://a.com?b/c", "no host", "", None, "://x.net/es/://y", "ftp://É.NET/es/#top", "http://x.net\n/es/1", "http://a.com/\n"]


def test_urls_are_split_and_matched_as_in_plain_python(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    found = {r.page_id: r for r in url_filters.judge(pages, RULES).collect()}
    assert len(found) == len(URLS)
    for i, url in enumerate(URLS):
        host, path = plain_host_and_path(url)
        rule = plain_rule(host, path)
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict == (dict(RULES)[rule] if rule else "allow")


def labelled_urls(spark):
    """Made up: pages under ``/ads/`` of shops are unwanted, other pages of shops and other ads are fine."""
    rows = [(f"http://s{i % 7}.shop.org/ads/{i}", "block") for i in range(60)] + [(f"http://s{i % 7}.shop.org/new/{i}", "allow") for i in range(60)] \
        + [(f"http://s{i % 7}.city.org/ads/{i}", "allow") for i in range(60)] + [("http://rare.org/odd/", "block"), (None, "allow"), ("http://a.org", None)]
    return spark.createDataFrame(rows, "url string, verdict string")


def test_mined_rules_equal_plain_counts(spark):
    labelled = labelled_urls(spark).withColumn("tokens", url_filters.tokens(url_filters.host(F.col("url")), url_filters.path(F.col("url"))))
    rules = {(frozenset(r.tokens), r.verdict): r for r in url_filters.mine_rules(labelled).collect()}
    rows = [(set(r.tokens), r.verdict) for r in labelled.filter("verdict is not null and url is not null").collect()]
    for (tokens, verdict), rule in rules.items():
        having = [v for t, v in rows if tokens <= t]
        assert rule.urls == having.count(verdict) >= url_filters.MIN_URLS
        assert rule.confidence == pytest.approx(having.count(verdict) / len(having))
        assert rule.posted == min(tokens, key=lambda t: (sum(t in r for r, _ in rows), t))
    assert (frozenset({"host:shop", "dir:ads"}), "block") in rules
    # Nothing longer says it again.
    assert not any(t > {"host:shop", "dir:ads"} for t, v in rules if v == "block")


def test_urls_without_a_list_rule_follow_the_mined_rules(spark):
    pages = spark.createDataFrame([(1, "http://s9.shop.org/ads/x"), (2, "http://s1.shop.org/new/x"), (3, "http://s1.city.org/ads/x"), (4, "http://rare.org/odd/"),
                                   (5, "http://s9.shop.org/ads/x"), (5, "http://s9.shop.org/ads/x"), (6, "http://shop.com/ads/1")], "page_id long, url string")
    found = sorted((r.page_id, r.verdict, r.rule) for r in url_filters.judge(pages, RULES, labelled_urls(spark)).collect())
    assert found == [(1, "block", None), (2, "allow", None), (3, "allow", None), (4, "allow", None), (5, "block", None), (5, "block", None), (6, "allow", "com/")]
    assert url_filters.judge(pages.limit(0), RULES).count() == 0


# Ranked search

def plain_search(documents, items, best=20):
    counts = {i: Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))) for i, t in documents.items()}
    held = sum(1 for c in counts.values() if c)
    length = sum(sum(c.values()) for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    out = []
    for item, text in items.items():
        wanted = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        scores = []
        for i, c in counts.items():
            m = 100 - 25 + (25 * sum(c.values()) * held) // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * held + 2) / (2 * df[t] + 1))) * ((1000000000 * c[t]) // (1000 * c[t] + 12 * m)) for t in wanted if c[t])
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out)


def test_search_over_empty_tables_and_odd_rows(spark, odd):
    items = spark.createDataFrame([(1, "no id here, VITAL"), (None, "a")], "item_id long, text string")
    # The text without an id stays out, and the row that occurs twice takes one place.
    assert [(r.item_id, r.rank, r.doc_id) for r in item_search.search(odd, items).collect()] == [(1, 1, 5)]
    assert item_search.search(odd.limit(0), items).count() == 0
    assert item_search.search(odd, items.limit(0)).count() == 0


# Hard negatives

def plain_negatives(rows, is_anchor, positives=5, negatives=3):
    out = []
    for a, label, v in rows:
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, kind) for i, kind, w in rows if i != a)
        for score, p, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [(i, -s) for s, i, kind in scored if kind != label and 50 * -score <= 100 * -s <= 95 * -score][:negatives]
            out += [(a, p, rank, i, -score, s) for rank, (i, s) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("block,large", [(1 << 16, 1), (7, 1), (1 << 16, 1 << 26)])
def test_hard_negatives_equal_a_plain_search(spark, monkeypatch, block, large):
    monkeypatch.setattr(hard_negatives, "TOGETHER", 500)
    pick = random.Random(7)
    rows = [(i, i % 3, [pick.randint(-9, 30) * large for _ in range(4)]) for i in range(300)]
    rows += [(i, i % 4, rows[0][2]) for i in range(300, 330)] + [(400, 9, [1, 1, 1, 1]), (410, 0, [0, 0, 0, 0]), (420, 1, [-5, -5, -5, -5])]
    odd = [(500, None, [1] * 4), (510, 1, None), (520, 1, [1, None, 1, 1]), (None, 1, [1] * 4), rows[10], rows[11]]
    vectors = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, label int, vector array<long>, score int").repartition(6)
    found = hard_negatives.mine(vectors, F.col("vec_id") % 10 == 0, block=block)
    assert sorted(tuple(r) for r in found.collect()) == plain_negatives(rows, lambda i: i % 10 == 0)
    assert hard_negatives.mine(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_shorter_vectors_end_in_zeros(spark):
    rows = [(0, 1, [10, 2]), (1, 1, [10]), (2, 2, [7, 5, 9]), (3, 2, []), (4, 1, [9, 9, 9])]
    found = hard_negatives.mine(spark.createDataFrame(rows, "vec_id long, label int, vector array<long>"), F.col("vec_id") == 0)
    assert sorted(tuple(r) for r in found.collect()) == [(0, 1, 1, 2, 100, 80), (0, 4, 1, 2, 108, 80)]


def test_heaps_keep_the_best_rows_of_each_group():
    import numpy as np

    pick = np.random.default_rng(3)
    group, score, id = pick.integers(0, 9, 4000), pick.integers(-50, 50, 4000), pick.integers(0, 300, 4000)
    heaps = Heaps(9, 6)
    for at in range(0, 4000, 130):
        heaps.offer(*(x[at:at + 130] for x in (group, score, id)))
    for g in range(9):
        best = sorted({(-s, i) for k, s, i in zip(group.tolist(), score.tolist(), id.tolist()) if k == g})[:6]
        mine = heaps.group == g
        assert list(zip((-heaps.score[mine]).tolist(), heaps.id[mine].tolist())) == best


# The registered jobs, on whole small tables

def test_jobs_agree_with_plain_versions(spark, small_dir):
    documents = {r.doc_id: r.text for r in queries.table(spark, small_dir, "documents").collect()}
    items = {r.item_id: r.text for r in queries.table(spark, small_dir, "benchmark").collect()}
    assert sorted(tuple(r) for r in queries.best_documents_for_items(spark, small_dir).collect()) == plain_search(documents, items)
    rows = [(r.vec_id, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, [math.floor(256 * x) for x in r.embedding])
            for r in queries.table(spark, small_dir, "embeddings").collect()]
    assert sorted(tuple(r) for r in queries.embedding_hard_negatives(spark, small_dir).collect()) == plain_negatives(rows, lambda i: i % 50 == 0)
    assert queries.page_verdicts(spark, small_dir).count() == queries.table(spark, small_dir, "pages").count()
