"""Jobs without an exact statement, checked against exact computations."""

import duckdb

from tests.oracle import duckdb_rows
from tillroll.plans import queries, reference_sql


def _fact_sql(body: str) -> str:
    return "WITH " + reference_sql.STAR_CTES + body


def test_distinct_estimates_within_five_percent(spark, small_dir):
    got = {(r["store_id"], r["order_month"]): r for r in
           queries.approx_distinct_customers_by_month(spark, small_dir).collect()}
    _, exact = duckdb_rows(small_dir, _fact_sql(
        "SELECT store_id, order_month, count(*), count(DISTINCT customer_id), count(DISTINCT product_id) "
        "FROM sales_fact GROUP BY ALL"))
    assert len(got) == len(exact)
    for store, month, lines, customers, products in exact:
        row = got[(store, month)]
        assert row["lines"] == lines
        assert abs(row["customers"] - customers) <= 0.05 * customers
        assert abs(row["products"] - products) <= 0.05 * products


def test_basket_quantiles_within_rank_tolerance(spark, small_dir):
    got = {r["store_id"]: r for r in queries.approx_basket_value_quantiles(spark, small_dir).collect()}
    _, baskets = duckdb_rows(small_dir, _fact_sql(
        "SELECT store_id, CAST(sum(net_amount) AS DOUBLE) FROM sales_fact GROUP BY store_id, receipt_id"))
    per_store = {}
    for store, value in baskets:
        per_store.setdefault(store, []).append(value)
    assert set(got) == set(per_store)
    for store, values in per_store.items():
        values.sort()
        n = len(values)
        assert got[store]["receipts"] == n
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - got[store][col]) < 1e-6]
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_heavy_hitters(spark, small_dir):
    got = {r["product_id"]: r["lines"] for r in queries.approx_top_products(spark, small_dir).collect()}
    _, exact = duckdb_rows(small_dir, "SELECT product_id, count(*) FROM (SELECT DISTINCT ON (receipt_id, line_no) * "
                                      "FROM receipt_lines) GROUP BY 1")
    n = sum(c for _, c in exact)
    for product, count in exact:
        if count >= 0.01 * n:
            assert abs(got[product] - count) <= 0.001 * n
        if count < 0.009 * n:
            assert product not in got


def test_identity_clusters_against_union_find(spark, small_dir):
    got = {r["shopper_id"]: (r["cluster_id"], r["cluster_size"]) for r in
           queries.shopper_identity_clusters(spark, small_dir).collect()}
    con = duckdb.connect()
    rows = con.execute(f"""
        SELECT shopper_id, lower(trim(email)),
               CASE WHEN shopper_name IS NOT NULL AND city IS NOT NULL THEN
                    regexp_replace(lower(trim(shopper_name)), '\\s+', ' ', 'g') || '|' || lower(trim(city)) END
        FROM (SELECT *, row_number() OVER (PARTITION BY shopper_id ORDER BY updated_at DESC) rn
              FROM read_parquet('{small_dir}/shoppers.parquet')) WHERE rn = 1""").fetchall()
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for col in (1, 2):
        first = {}
        for r in rows:
            if r[col] is not None:
                if r[col] in first:
                    a, b = find(r[0]), find(first[r[col]])
                    parent[max(a, b)] = min(a, b)
                else:
                    first[r[col]] = r[0]
    members = {}
    for r in rows:
        members.setdefault(find(r[0]), []).append(r[0])
    expected = {i: (min(m), len(m)) for m in members.values() for i in m}
    assert got == expected
