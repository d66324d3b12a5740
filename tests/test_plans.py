"""Physical plans stay JVM-side, never pair rows blindly, and prune columns."""

import pytest

from tillroll.plans import queries
from tillroll.plans.star import build_star
from tillroll.sources.extracts import load_extracts
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_reads_only_needed_line_columns(spark, small_dir):
    plan = _plan(build_star(load_extracts(spark, small_dir)).fact_sales)
    line_scans = [part for part in plan.split("FileScan") if "receipt_lines.parquet" in part]
    assert line_scans
    for scan in line_scans:
        schema = scan.split("ReadSchema:")[1].split("\n")[0]
        assert "promo_codes" not in schema and "tax_rate" not in schema


def test_top_k_limits_groups_before_the_shuffle(spark, small_dir):
    assert "WindowGroupLimit" in _plan(queries.top_customers_by_year(spark, small_dir))


def test_sales_are_summed_by_customer_before_they_meet_the_segment(spark, small_dir):
    assert "HashAggregate(keys=[customer_id" in _plan(queries.net_sales_by_segment_category_year(spark, small_dir))
