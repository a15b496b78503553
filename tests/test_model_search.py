"""Shared k-means passes, side-by-side fits and folds whose synthetic rows stay in training."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkfolio.operators.kmeans import kmeans_from_many_starts, nearest_centre
from sparkfolio.operators.linear import lasso_solution, ridge_solution
from sparkfolio.plans import purchases, segments


def test_every_cluster_is_used_where_rows_repeat(spark):
    rows = [(i, 0.0, 0.0) for i in range(200)] + [(200 + i, float(i), 1.0) for i in range(5)]
    points = spark.createDataFrame(rows, "id long, x double, y double")
    best = min(kmeans_from_many_starts(points, ["x", "y"], [6] * 10), key=lambda c: (c.unused, c.cost))
    assert best.unused == 0 and best.cost == 0
    assert points.select(nearest_centre(["x", "y"], best.centres).alias("c")).distinct().count() == 6
    with pytest.raises(ValueError):
        kmeans_from_many_starts(points, ["x", "y"], [7])


def test_store_days_are_segmented(spark, sf):
    got = segments.store_day_segmentation(spark, sf)
    assert got.count() == got.select("store_id", "sale_date").distinct().count() > 0
    assert {r.cluster for r in got.select("cluster").distinct().collect()} == set(range(6))


def gram_of(x: np.ndarray, y: np.ndarray) -> dict:
    xc, yc = x - x.mean(0), y - y.mean()
    return {"n": len(y), "mx": x.mean(0), "my": y.mean(), "sxx": xc.T @ xc, "sxy": xc.T @ yc, "syy": yc @ yc}


def test_constant_and_dependent_columns_have_a_least_squares_fit():
    rng = np.random.default_rng(5)
    a = rng.normal(size=300)
    x = np.column_stack([a, np.zeros(300), 2 * a, np.full(300, 7.0)])
    intercept, b, r2 = ridge_solution(gram_of(x, 3 * a + 1), 0.0)
    assert np.allclose(x @ b + intercept, 3 * a + 1) and b[1] == b[3] == 0 and np.isclose(r2, 1)


def test_an_unfinished_lasso_is_an_error():
    rng = np.random.default_rng(6)
    a = rng.normal(size=300)
    g = gram_of(np.column_stack([a, a + 1e-3 * rng.normal(size=300)]), a + rng.normal(size=300))
    with pytest.raises(ArithmeticError):
        lasso_solution(g, 1e-4, max_iter=3)
    assert lasso_solution(g, 1e-1)[2] > 0


def test_returns_count_by_transaction(spark):
    """Two customers made up for this test share a transaction; all of it came back under one name."""
    rows = [(1, 10, 2, False), (1, 20, 1, False), (1, 10, -3, True), (2, 30, 1, False)]
    clean = spark.createDataFrame(rows, "transaction_id long, cust_id long, qty long, is_return boolean")
    got = purchases.customer_return_shares(spark, "", clean).first()
    assert (got.customers, got.returning_customers, got.full_returners) == (3, 1, 2)
