"""Retail jobs against their SQL statements, on the small and the odd tables."""

from __future__ import annotations

import datetime as dt

import pytest

from sparkfolio.plans import retail, retail_sql
from sparkfolio.sources.schemas import RAW_SCHEMAS
from tests.compare import assert_same_rows

CASES = [
    ("store_day_mart", retail.store_day_mart, retail_sql.STORE_DAY_MART_SQL),
    ("yearly_revenue_growth", retail.yearly_revenue_growth, retail_sql.YEARLY_REVENUE_GROWTH_SQL),
    ("store_revenue_ranking", retail.store_revenue_ranking, retail_sql.STORE_REVENUE_RANKING_SQL),
    ("staffing_gap", retail.staffing_gap, retail_sql.STAFFING_GAP_SQL),
    ("event_lift", retail.event_lift, retail_sql.EVENT_LIFT_SQL),
    ("holiday_lift", retail.holiday_lift, retail_sql.HOLIDAY_LIFT_SQL),
    ("weekend_lift", retail.weekend_lift, retail_sql.WEEKEND_LIFT_SQL),
    ("best_days_per_store", retail.best_days_per_store, retail_sql.BEST_DAYS_PER_STORE_SQL),
    ("monthly_revenue_change", retail.monthly_revenue_change, retail_sql.MONTHLY_REVENUE_CHANGE_SQL),
    ("till_share", retail.till_share, retail_sql.TILL_SHARE_SQL),
    ("price_change_mix", retail.price_change_mix, retail_sql.PRICE_CHANGE_MIX_SQL),
    ("assortment_sku_totals", retail.assortment_sku_totals, retail_sql.ASSORTMENT_SKU_TOTALS_SQL),
    ("section_revenue_mix", retail.section_revenue_mix, retail_sql.SECTION_REVENUE_MIX_SQL),
    ("revenue_box_stats", retail.revenue_box_stats, retail_sql.REVENUE_BOX_STATS_SQL),
    ("low_revenue_days", retail.low_revenue_days, retail_sql.LOW_REVENUE_DAYS_SQL),
    ("stores_above_mean", retail.stores_above_mean, retail_sql.STORES_ABOVE_MEAN_SQL),
    ("store_month_pivot", retail.store_month_pivot, retail_sql.STORE_MONTH_PIVOT_SQL),
    ("opening_hours_productivity", retail.opening_hours_productivity, retail_sql.OPENING_HOURS_PRODUCTIVITY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf, duck, name, job, sql):
    assert_same_rows(job(spark, sf), duck, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, name, job, sql):
    assert_same_rows(job(spark, odd), duck_odd, sql)


def test_mart_keeps_distinct_sales_rows(spark, sf):
    mart = retail.store_day_mart(spark, sf)
    sales = retail.clean_sales(retail.read_raw(spark, sf, "section_sales"))
    assert mart.count() == sales.count()


def test_shuffle_is_a_seeded_permutation(spark, sf):
    a = retail.seeded_row_shuffle(spark, sf, seed=7)
    n = a.count()
    pos = sorted(r.position for r in a.select("position").collect())
    assert pos == list(range(1, n + 1))
    again = {(r.section_id, r.store_name, r.sale_date): r.position for r in
             retail.seeded_row_shuffle(spark, sf, seed=7).repartition(3).collect()}
    first = {(r.section_id, r.store_name, r.sale_date): r.position for r in a.collect()}
    assert again == first
    other = {(r.section_id, r.store_name, r.sale_date): r.position for r in
             retail.seeded_row_shuffle(spark, sf, seed=8).collect()}
    assert other != first


def test_join_audit_counts(spark, sf):
    rows = {r.step: r for r in retail.sales_join_audit(spark, sf).collect()}
    assert set(rows) == {"shops", "events", "holidays"}
    assert rows["shops"].rows_out == rows["shops"].rows_in
    assert rows["events"].rows_out == rows["events"].rows_in
    assert rows["holidays"].rows_out > rows["holidays"].rows_in  # store-days with two holidays
    assert [rows[k].repeated_rows for k in ("shops", "events", "holidays")] == [0, 0, 0]


def test_mart_is_written_by_year_with_its_join_counts(spark, sf):
    mart = retail.store_day_mart(spark, sf)
    folder = mart.inputFiles()[0].split("/mart/")[0]
    assert all("/year=" in f for f in mart.inputFiles())
    counts = {r.step: (r.rows_in, r.rows_out) for r in spark.read.parquet(f"{folder}/join_counts").collect()}
    assert counts == dict.fromkeys(("shops", "events", "holidays"), (mart.count(), mart.count()))


def small_chain(spark, folder: str) -> str:
    """Two stores over two days of two years: one event, two holidays on one day, one sale of an unknown store."""
    day, later = dt.date(2022, 5, 2), dt.date(2023, 5, 2)
    opens, closes = dt.datetime(2022, 1, 1, 8), dt.datetime(2022, 1, 1, 20)
    tables = {
        "shops": [(1, 10, 1, 1, "North", "Fish", "A", "R", opens, closes, 1.0, 5, 100, 3, 1),
                  (2, 20, 1, 1, "South", "Fish", "A", "R", opens, closes, 1.0, 9, 200, 2, 2)],
        "section_sales": [(1, "North", day, 10, 100.0, 0, 0, 0.0, 0.0), (1, " North ", day, 10, 100.0, 0, 0, 0.0, 0.0),
                          (1, "North", later, 20, 300.0, 0, 0, 1.0, 0.0), (2, "South", day, 5, 50.0, 0, 0, 0.0, 1.0),
                          (3, "West", day, 1, 7.0, 0, 0, 0.0, 0.0)],
        "store_events": [(10, "North", "sale", later, None)],
        "store_holidays": [(20, "South", day, "x", "aberto", "Sim"), (20, "South", day, "y", "aberto", "Sim")],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_join_audit_of_a_small_chain(spark, tmp_path):
    rows = {r.step: tuple(r)[1:] for r in retail.sales_join_audit(spark, small_chain(spark, str(tmp_path))).collect()}
    assert rows == {"shops": (4, 4, 1, 0), "events": (4, 4, 3, 0), "holidays": (4, 5, 3, 0)}


def test_kpi_report_of_a_small_chain(spark, tmp_path):
    report = retail.retail_kpi_report(spark, small_chain(spark, str(tmp_path)))
    assert len({f.rsplit("/", 1)[0] for f in report.inputFiles()}) <= 3  # the written mart and the shop table
    got = {(r.kpi, r.key, r.measure): r.value for r in report.collect()}
    assert got["yearly_revenue_growth", "2022", "revenue"] == 157.0
    assert got["yearly_revenue_growth", "2023", "growth_pct"] == 91.08
    assert got["store_revenue_ranking", "2022|20", "revenue_rank"] == 2
    assert got["staffing_gap", "10", "staff_gap"] == -4
    assert got["assortment_sku_totals", "", "skus_total"] == 300
    assert got["opening_hours_productivity", "20|08:00:00 - 20:00:00", "hours_open"] == 12
    assert got["till_share", "20", "self_checkout_share_pct"] == 50
    assert got["price_change_mix", "Fish", "up_share_pct"] == 33.33
    assert got["event_lift", "units", "mean_treated"] == 20
    assert got["holiday_lift", "revenue", "mean_treated"] == 50
