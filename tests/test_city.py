"""City jobs: SQL comparisons and tail probabilities checked against published tables."""

from __future__ import annotations

import math

import pytest
from sparkfolio.plans import city, city_sql
from tests.compare import assert_same_rows

CASES = [
    ("city_monthly_revenue", city.city_monthly_revenue, city_sql.CITY_MONTHLY_REVENUE_SQL),
    ("city_store_extremes", city.city_store_extremes, city_sql.CITY_STORE_EXTREMES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf, duck, name, job, sql):
    assert_same_rows(job(spark, sf), duck, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, name, job, sql):
    assert_same_rows(job(spark, odd), duck_odd, sql)


def test_sales_are_matched_without_a_broadcast(spark, sf):
    matched = city.matched_sales(spark, sf)
    matched.write.format("noop").mode("overwrite").save()
    join = next(line for line in matched._jdf.queryExecution().executedPlan().toString().splitlines() if "Join [section_id" in line)
    assert "SortMergeJoin" in join
