"""Long-form reports, with expected values worked out by hand from small tables."""

from __future__ import annotations

import datetime as dt

import pytest

from sparkfolio.plans import bikes, churn_stats, city, clinical, purchases
from sparkfolio.sources.schemas import RAW_SCHEMAS
from sparkfolio.sources.tables import read_raw


def write_rows(spark, folder, name: str, rows: list[dict]) -> None:
    """Write a raw table from rows that state only some of its columns."""
    schema = RAW_SCHEMAS[name]
    full = [tuple(row.get(c) for c in schema.names) for row in rows]
    spark.createDataFrame(full, schema).write.parquet(f"{folder}/{name}.parquet")


def values(report, *keys: str) -> dict:
    return {tuple(r[k] for k in keys): r.value for r in report.collect()}


def test_returns_report(spark, tmp_path):
    buy = {"cust_id": 1, "tran_date": "05-01-2020", "prod_cat": "Books", "prod_subcat": "Art", "store_type": "web"}
    write_rows(spark, tmp_path, "purchases", [
        buy | {"transaction_id": 1, "qty": 2, "total_amt": 20.0}, buy | {"transaction_id": 1, "qty": -2, "total_amt": -20.0},
        buy | {"transaction_id": 2, "cust_id": 2, "qty": 1, "total_amt": 5.0},
        buy | {"transaction_id": 3, "cust_id": 2, "qty": 1, "total_amt": 5.0, "tran_date": "no date"}])
    write_rows(spark, tmp_path, "buyers", [{"customer_id": 1, "birth_date": dt.date(1990, 1, 1)}, {"customer_id": 2}])
    got = values(purchases.returns_report(spark, str(tmp_path)), "section", "key", "measure")
    assert got["monthly_volume", "2020-01-31", "net_amount"] == 5
    assert got["monthly_volume", "2020-01-31", "purchases"] == 2
    assert got["return_rate", "Books|Art", "return_rate_pct"] == 50
    assert got["returning_customers", "", "returning_customers"] == 1
    assert got["age_at_purchase", "25-34|Books", "returns"] == 1
    assert got["age_at_purchase", "unknown|Books", "net_amount"] == 5


def test_ride_usage_report(spark, tmp_path):
    start = dt.datetime(2019, 1, 7, 8)  # a Monday
    ride = {"start_time": start, "end_time": start + dt.timedelta(minutes=10), "bike_id": 1, "trip_duration": "600.0",
            "from_station_id": 5, "from_station_name": "S", "to_station_id": 6, "to_station_name": "T",
            "user_type": "Subscriber", "gender": "Female", "birth_year": 1990.0}
    write_rows(spark, tmp_path, "trips", [
        ride | {"trip_id": 1}, ride | {"trip_id": 1}, ride | {"trip_id": 2, "end_time": start + dt.timedelta(minutes=20)},
        ride | {"trip_id": 3, "birth_year": 1960.0, "from_station_id": 7}, ride | {"trip_id": 4, "gender": None}])
    report = bikes.ride_usage_report(spark, str(tmp_path))
    got = {(r.dimension, r.level): (r.rides, round(r.mean_minutes, 2), round(r.share_pct, 2)) for r in report.collect()}
    assert got["hour", "8"] == got["weekday", "Monday"] == (3, 13.33, 100.0)
    assert got["age_band", "25-34"] == got["start_station", "5"] == (2, 15.0, 66.67)
    assert got["age_band", "55-64"] == (1, 10.0, 33.33)


@pytest.fixture()
def clinic(spark, tmp_path) -> str:
    write_rows(spark, tmp_path, "patients", [
        {"patient_id": "a", "first_name": "Ann", "last_name": "X", "birth_date": dt.date(1950, 1, 1)},
        {"patient_id": "b", "first_name": "Bo", "last_name": "Y", "birth_date": dt.date(1960, 1, 1),
         "death_date": dt.date(2020, 1, 1)}])
    write_rows(spark, tmp_path, "diagnoses", [
        {"patient_id": "a", "code": 1, "description": "asthma", "start_date": dt.date(2000, 1, 1), "stop_date": dt.date(2010, 1, 1)},
        {"patient_id": "a", "code": 2, "description": "cold", "start_date": dt.date(2000, 1, 1), "stop_date": dt.date(2000, 1, 11)},
        {"patient_id": "b", "code": 2, "description": "cold", "start_date": dt.date(2019, 12, 12)}])
    return str(tmp_path)


def test_chronic_conditions(spark, clinic):
    got = values(clinical.chronic_conditions(spark, clinic), "section", "key")
    assert got["condition_mean", "cold"] == 15  # 10 days, and 20 until death
    assert got["chronic_flag", "true"] == 1 and got["chronic_flag", "false"] == 2
    assert got["top_patients", "1|a"] == 1


def test_churn_dashboard(spark, tmp_path):
    rows = [{"customer_id": str(i), "contract": "Monthly" if i < 4 else "Yearly", "senior_citizen": 0, "tenure": 5,
             "monthly_charges": 10.0, "total_charges": "50", "churn": "Yes" if i < 3 else "No"} for i in range(8)]
    write_rows(spark, tmp_path, "subscribers", rows)
    got = values(churn_stats.churn_dashboard(spark, str(tmp_path)), "section", "key", "measure")
    assert got["drivers", "contract|Monthly", "churn_rate_pct"] == 75
    assert got["churn_share", "contract|Yearly|No", "share_pct"] == 100
    assert got["contract_crosstab", "Monthly", "churn_yes"] == 3


def test_city_comparison(spark, sf):
    report = city.city_comparison(spark, sf).collect()
    assert {r.section for r in report} == {"store_extremes", "day_extremes", "series", "mean_test"}
    series = {}
    for r in report:
        if r.section == "day_extremes":
            series.setdefault(r.city, {})[r.key.split("|")[0]] = r.value
    assert series and all(v["best"] >= v["worst"] for v in series.values())
