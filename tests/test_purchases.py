"""Purchases jobs against their SQL statements, and the parsing rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparkfolio.functions.dates import parse_day_first
from sparkfolio.plans import purchases, purchases_sql
from tests.compare import assert_same_rows

CASES = [
    ("purchases_clean", purchases.purchases_clean, purchases_sql.PURCHASES_CLEAN_SQL),
    ("monthly_purchase_volume", purchases.monthly_purchase_volume, purchases_sql.MONTHLY_PURCHASE_VOLUME_SQL),
    ("weekly_purchase_volume", purchases.weekly_purchase_volume, purchases_sql.WEEKLY_PURCHASE_VOLUME_SQL),
    ("return_rate_by_category", purchases.return_rate_by_category, purchases_sql.RETURN_RATE_BY_CATEGORY_SQL),
    ("customer_return_shares", purchases.customer_return_shares, purchases_sql.CUSTOMER_RETURN_SHARES_SQL),
    ("age_at_purchase", purchases.age_at_purchase, purchases_sql.AGE_AT_PURCHASE_SQL),
    ("top_customers_per_store_type", purchases.top_customers_per_store_type,
     purchases_sql.TOP_CUSTOMERS_PER_STORE_TYPE_SQL),
    ("monthly_net_change", purchases.monthly_net_change, purchases_sql.MONTHLY_NET_CHANGE_SQL),
    ("return_matching", purchases.return_matching, purchases_sql.RETURN_MATCHING_SQL),
    ("customer_cohorts", purchases.customer_cohorts, purchases_sql.CUSTOMER_COHORTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf, duck, name, job, sql):
    assert_same_rows(job(spark, sf), duck, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, name, job, sql):
    assert_same_rows(job(spark, odd), duck_odd, sql)


def test_day_first_dates(spark):
    rows = [(" 01-02-2020",), ("1/2/2020",), ("31/02/2020",), ("2020-01-02",), ("1-2-20",), (None,), ("09/12/2021 ",)]
    got = [r.d for r in spark.createDataFrame(rows, "t string").select(parse_day_first("t").alias("d")).collect()]
    assert got == [dt.date(2020, 2, 1), dt.date(2020, 2, 1), None, None, None, None, dt.date(2021, 12, 9)]


def test_kept_plus_quarantined_is_distinct_input(spark, sf):
    raw = purchases.read_raw(spark, sf, "purchases")
    good, bad = purchases.split_purchases(raw)
    assert good.count() + bad.count() == raw.distinct().count()
    assert good.where(F.col("tran_date").isNull()).count() == 0
