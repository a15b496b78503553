"""Workshop jobs against their SQL statements; the delay model's quality bar."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparkfolio.functions.dates import add_business_days


def test_business_days_brute_force(spark):
    starts = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(14)]
    rows = [(s, n) for s in starts for n in range(1, 12)]
    got = spark.createDataFrame(rows, "s date, n int").select("s", "n", add_business_days("s", "n").alias("d")).collect()
    for r in got:
        day = r.s
        while day.weekday() >= 5:
            day += dt.timedelta(days=1)
        count = 1
        while count < r.n:
            day += dt.timedelta(days=1)
            if day.weekday() < 5:
                count += 1
        assert r.d == day, (r.s, r.n, r.d, day)
