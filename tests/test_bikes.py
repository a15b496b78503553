"""Bike-share jobs against their SQL statements and brute-force checks."""

from __future__ import annotations

import math

import pytest

from sparkfolio.plans import bikes, bikes_sql
from tests.compare import assert_same_rows

CASES = [
    ("trips_clean", bikes.trips_clean, bikes_sql.TRIPS_CLEAN_SQL),
    ("ride_usage_by_hour", bikes.ride_usage_by_hour, bikes_sql.RIDE_USAGE_BY_HOUR_SQL),
    ("ride_usage_by_weekday", bikes.ride_usage_by_weekday, bikes_sql.RIDE_USAGE_BY_WEEKDAY_SQL),
    ("top_start_stations", bikes.top_start_stations, bikes_sql.TOP_START_STATIONS_SQL),
    ("popular_routes", bikes.popular_routes, bikes_sql.POPULAR_ROUTES_SQL),
    ("ride_duration_summary", bikes.ride_duration_summary, bikes_sql.RIDE_DURATION_SUMMARY_SQL),
    ("rides_by_age_band", bikes.rides_by_age_band, bikes_sql.RIDES_BY_AGE_BAND_SQL),
    ("rider_age_fences", bikes.rider_age_fences, bikes_sql.RIDER_AGE_FENCES_SQL),
    ("ride_weekend_lift", bikes.ride_weekend_lift, bikes_sql.RIDE_WEEKEND_LIFT_SQL),
    ("station_hour_modes", bikes.station_hour_modes, bikes_sql.STATION_HOUR_MODES_SQL),
    ("ride_minutes_histogram", bikes.ride_minutes_histogram, bikes_sql.RIDE_MINUTES_HISTOGRAM_SQL),
    ("trip_rule_violations", bikes.trip_rule_violations, bikes_sql.TRIP_RULE_VIOLATIONS_SQL),
    ("station_balance", bikes.station_balance, bikes_sql.STATION_BALANCE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf, duck, name, job, sql):
    assert_same_rows(job(spark, sf), duck, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, name, job, sql):
    assert_same_rows(job(spark, odd), duck_odd, sql)


def test_kept_plus_quarantined_is_distinct_input(spark, sf):
    raw = bikes.read_raw(spark, sf, "trips")
    kept, rejected = bikes.split_trips(raw)
    assert kept.count() + rejected.count() == raw.distinct().count()
    assert set(r.reason for r in rejected.select("reason").distinct().collect()) <= {"null", "reversed", "age", "year"}


def test_approximate_quantiles_within_rank_error(spark, sf):
    approx = {r.from_station_id: r for r in bikes.ride_minutes_quantiles_approx(spark, sf).collect()}
    values: dict[int, list[float]] = {}
    for r in bikes.clean_trips(spark, sf).select("from_station_id", "ride_minutes").collect():
        values.setdefault(r.from_station_id, []).append(r.ride_minutes)
    assert approx.keys() == values.keys()
    for sid, vals in values.items():
        vals.sort()
        n = len(vals)
        row = approx[sid]
        assert row.n == n
        for p, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(p * n)
            allowed = max(1.0, 1e-4 * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, "returned value must be an actual ride"
            assert min(abs(r - target) for r in ranks) <= allowed
