"""Segmentation laws: every store labelled, clusters used, a k-means fixed point; elbow bounds."""

from __future__ import annotations

import numpy as np
import pytest

from sparkfolio.plans import segments
from sparkfolio.plans.retail_sql import STORE_DAY_MART_SQL
from tests.conftest import duck_for


def test_segmentation_is_a_fixed_point(spark, data_root):
    base = f"{data_root}/sf0.1"
    labels = {r.store_id: r.cluster for r in segments.store_segmentation(spark, base).collect()}
    pts = {r.store_id: np.array(r.features.toArray()) for r in segments.store_profiles(spark, base).collect()}
    assert labels.keys() == pts.keys()
    used = sorted(set(labels.values()))
    assert used == list(range(min(6, len({tuple(p) for p in pts.values()}))))
    centres = {c: np.mean([pts[s] for s in pts if labels[s] == c], axis=0) for c in used}
    for s, p in pts.items():
        own = np.sum((p - centres[labels[s]]) ** 2)
        assert all(own <= np.sum((p - centres[c]) ** 2) + 1e-9 for c in used)


def test_elbow_bounds(spark, data_root):
    base = f"{data_root}/sf0.1"
    rows = {r.k: r.wcss for r in segments.store_elbow(spark, base, k_max=8).collect()}
    stores = segments.store_profiles(spark, base).count()
    assert sorted(rows) == list(range(1, min(8, stores) + 1))
    assert all(0 <= v <= rows[1] + 1e-9 for v in rows.values())


def brute_force_days(duck) -> tuple[list[tuple], np.ndarray]:
    """Store-days and their features, written out in full."""
    sums = ", ".join(f"coalesce(sum({c}), 0) AS {c}" for c in segments.DAY_SUMS)
    means = ", ".join(f"coalesce(avg({c}), 0) AS {c}" for c in segments.DAY_MEANS)
    peaks = ", ".join(f"coalesce(max({c}), 0) AS {c}" for c in segments.DAY_PEAKS)
    labels = ", ".join(f"max({c}) AS label_{c}" for c in segments.DAY_LABELS)
    days = duck.execute(f"SELECT store_id, sale_date, {sums}, {means}, {peaks}, {labels} FROM ({STORE_DAY_MART_SQL}) "
                        "WHERE store_id IS NOT NULL GROUP BY 1, 2").fetchall()
    columns = list(zip(*days))
    wide = []
    for column in columns[2:2 + len(segments.DAY_NUMBERS)]:
        x = np.array(column, dtype=float)
        wide.append((x - x.min()) / (np.ptp(x) or 1))
    for column in columns[2 + len(segments.DAY_NUMBERS):]:
        levels = sorted(set(column), key=lambda v: (v is not None, v))
        wide += [np.array([v == level for v in column], dtype=float) for level in levels[1:]]
    return list(zip(*columns[:2])), np.stack(wide, axis=1)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_store_days_are_nearest_to_their_own_mean(spark, data_root, name):
    got = {(r.store_id, r.sale_date): r.cluster for r in segments.store_day_segmentation(spark, f"{data_root}/{name}").collect()}
    days, x = brute_force_days(duck_for(f"{data_root}/{name}"))
    assert got.keys() == set(days)
    own = np.array([got[day] for day in days])
    assert sorted(set(own)) == list(range(6))
    away = np.stack([((x - x[own == c].mean(axis=0)) ** 2).sum(axis=1) for c in range(6)], axis=1)
    assert (away[np.arange(len(x)), own] <= away.min(axis=1) + 1e-6).all()


def test_days_projected_on_principal_components(spark):
    rng = np.random.default_rng(3)
    rows = [(i, float(a), int(b)) for i, (a, b) in enumerate(zip(rng.normal(size=60), rng.integers(0, 4, 60)))]
    got = segments.principal_components(spark.createDataFrame(rows, "id int, n double, label int"), ["id"], ["n"], ["label"])
    x = np.array([[n, *(label == p for p in range(3))] for _, n, label in rows], dtype=float)
    x -= x.mean(axis=0)
    want = x @ np.linalg.svd(x)[2][:2].T
    found = np.array([[r.pc1, r.pc2] for r in got.orderBy("id").collect()])
    assert np.allclose(np.abs(found), np.abs(want), atol=1e-6)
