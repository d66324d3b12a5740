"""Compare a Spark result with DuckDB SQL over the same Parquet extracts."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("shoppers", "products", "receipts", "receipt_lines", "stores", "countries", "categories")


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        return ("f", value)
    if isinstance(value, decimal.Decimal):
        return ("d", value.normalize() if value == value else value)
    if isinstance(value, (list, tuple)):
        return ("l", tuple(_norm(v) for v in value))
    if isinstance(value, dt.datetime):
        return ("t", value.replace(tzinfo=None))
    return ("v", value)


def _key(row):
    return tuple((v[0], str(v[1])) if v[0] != "f" else ("f", f"{v[1]:.6g}") for v in row)


def _same(a, b, rel=1e-9):
    if a[0] == "f" or b[0] == "f":
        x, y = a[1], b[1]
        if x is None or y is None:
            return x is None and y is None
        x, y = float(x), float(y)
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_same(p, q) for p, q in zip(a[1], b[1]))
    return a[1] == b[1]


def compare(spark_df, source_dir: str, sql: str, float_cols: tuple[str, ...] = ()) -> list[str]:
    """Return a list of differences (empty when the results agree as multisets)."""
    cols, expected = duckdb_rows(source_dir, sql)
    got_cols = spark_df.columns
    problems = []
    if list(got_cols) != list(cols):
        problems.append(f"columns differ: spark {got_cols} vs sql {cols}")
        return problems
    float_idx = [i for i, c in enumerate(cols) if c in float_cols]

    def prep(rows):
        out = []
        for r in rows:
            vals = [_norm(v) for v in r]
            for i in float_idx:
                if vals[i][1] is not None:
                    vals[i] = ("f", float(vals[i][1]))
            out.append(vals)
        return sorted(out, key=lambda r: _key([v for i, v in enumerate(r) if i not in float_idx]))

    got = prep([tuple(r) for r in spark_df.collect()])
    exp = prep(expected)
    if len(got) != len(exp):
        problems.append(f"row count: spark {len(got)} vs sql {len(exp)}")
    for g, e in zip(got, exp):
        if len(g) != len(e) or not all(_same(a, b) for a, b in zip(g, e)):
            problems.append(f"row differs:\n  spark {[v[1] for v in g]}\n  sql   {[v[1] for v in e]}")
            if len(problems) > 5:
                break
    return problems
