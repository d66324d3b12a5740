"""Every job with a DuckDB statement of its result agrees with it on the smallest delivery."""

import pytest

from tests.oracle import compare
from tillroll.plans import queries
from tillroll.plans import reference_sql

FLOATS = ("share", "share_of_region", "mean_value", "median_value", "return_rate", "growth", "avg_7d",
          "mean_gap_days", "retention", "delta", "ratio", "support", "confidence_a_to_b", "lift", "mean_day_net")


@pytest.mark.parametrize("name", sorted(reference_sql.ALL))
def test_matches_reference_sql(spark, small_dir, name):
    job = getattr(queries, name)
    problems = compare(job(spark, small_dir), small_dir, reference_sql.ALL[name], FLOATS)
    assert not problems, "\n".join(problems)
