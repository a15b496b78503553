"""Churn models: exact parts against brute force, fitted parts against quality bars."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from sparkfolio.plans import churn_models as cm
from sparkfolio.plans import churn_models_sql
from sparkfolio.sources.schemas import RAW_SCHEMAS
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def sf1(data_root):
    return f"{data_root}/sf0.1"


def test_roc_matches_sql(spark, sf, duck):
    assert_same_rows(cm.churn_roc(spark, sf), duck, churn_models_sql.CHURN_ROC_SQL)


def test_roc_matches_sql_on_odd_rows(spark, odd, duck_odd):
    assert_same_rows(cm.churn_roc(spark, odd), duck_odd, churn_models_sql.CHURN_ROC_SQL)


def _brute_knn(train, test, k, exclude_self=False):
    out = {}
    for q in test:
        cands = []
        for t in train:
            if exclude_self and t[0] == q[0]:
                continue
            d = float(np.sqrt(sum((a - b) ** 2 for a, b in zip(q[1:], t[1:]))))
            cands.append((d, t[0]))
        cands.sort()
        out[q[0]] = cands[:k]
    return out


def _points(df):
    return [(r.customer_id, r.tenure_s, r.monthly_charges_s, r.senior_f) for r in df.collect()]


def test_churn_knn_matches_brute_force(spark, sf):
    train, test = cm.knn_frames(spark, sf)
    labels = {r.customer_id: r.y for r in train.collect()}
    want = _brute_knn(_points(train), _points(test), 5)
    got = {r.customer_id: r for r in cm.churn_knn(spark, sf).collect()}
    assert got.keys() == want.keys()
    for q, nbrs in want.items():
        votes = sum(labels[t] for _, t in nbrs)
        assert got[q].votes_yes == votes and got[q].predicted == int(votes >= 3)


def test_k_sweep_matches_brute_force(spark, sf):
    train, test = cm.knn_frames(spark, sf)
    labels = {r.customer_id: r.y for r in train.unionByName(test).collect()}
    near = [_brute_knn(_points(train), _points(rows), 20) for rows in (train, test)]
    got = {r.k: (r.train_accuracy, r.test_accuracy) for r in cm.knn_k_sweep(spark, sf).collect()}
    assert sorted(got) == list(range(1, 21))
    for k, found in got.items():
        want = [np.mean([(2 * sum(labels[t] for _, t in nbrs[:k]) > k) == labels[q] for q, nbrs in side.items()])
                for side in near]
        assert found == pytest.approx(want), k


def test_features_of_three_subscribers(spark, tmp_path):
    rows = [("a", "Female", 1, 10, 20.0, " 100 ", "Yes"), ("b", "Male", 0, 30, 20.0, "300", "No"),
            ("c", "Male", 0, 50, 20.0, " ", "No")]
    names = ["customer_id", "gender", "senior_citizen", "tenure", "monthly_charges", "total_charges", "churn"]
    full = [tuple(dict(zip(names, r)).get(c) for c in RAW_SCHEMAS["subscribers"].names) for r in rows]
    spark.createDataFrame(full, RAW_SCHEMAS["subscribers"]).write.parquet(f"{tmp_path}/subscribers.parquet")
    got = {(r.customer_id, r.feature): (r.value, r.label) for r in cm.churn_features(spark, str(tmp_path)).collect()}
    assert got == {
        ("a", "tenure"): (0, 1), ("a", "monthly_charges"): (0, 1), ("a", "total_charges"): (0, 1),
        ("a", "senior_citizen"): (1, 1), ("a", "gender_Male"): (0, 1),
        ("b", "tenure"): (1, 0), ("b", "monthly_charges"): (0, 0), ("b", "total_charges"): (1, 0),
        ("b", "senior_citizen"): (0, 0), ("b", "gender_Male"): (1, 0)}


def test_tomek_links_match_brute_force(spark, sf):
    train, _ = cm.knn_frames(spark, sf)
    pts = _points(train)
    labels = {r.customer_id: r.y for r in train.collect()}
    nn = {q: v[0][1] for q, v in _brute_knn(pts, pts, 1, exclude_self=True).items()}
    maj = int(sum(labels.values()) * 2 > len(labels))
    want = {a for a, b in nn.items() if nn.get(b) == a and labels[a] != labels[b] and labels[a] == maj}
    got = {r.customer_id for r in cm.churn_tomek_links(spark, sf).collect()}
    assert got == want


def test_split_is_stratified(spark, sf):
    split = cm.churn_split(spark, sf).join(cm.subscribers(spark, sf).select("customer_id", "churn"), "customer_id")
    for r in split.groupBy("churn").agg(F.count(F.lit(1)).alias("n"),
                                        F.count_if(F.col("split") == "test").alias("t")).collect():
        assert abs(r.t - 0.2 * r.n) <= 1
    again = cm.churn_split(spark, sf).repartition(5)
    assert split.select("customer_id", "split").exceptAll(again).count() == 0


def test_pca_matches_numpy(spark, sf):
    got = cm.churn_pca(spark, sf).orderBy("customer_id").collect()
    kept, _ = cm.split_quarantine(cm.subscribers(spark, sf))
    wide, _ = cm.wide_features(kept)
    x = np.array([[r.tenure, r.monthly_charges, r.total_charges] for r in wide.orderBy("customer_id").collect()])
    xc = x - x.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(xc, rowvar=False))
    order = np.argsort(vals)[::-1]
    vecs = vecs[:, order]
    for c in range(2):
        if vecs[np.argmax(np.abs(vecs[:, c])), c] < 0:
            vecs[:, c] *= -1
    proj = xc @ vecs[:, :2]
    assert np.allclose(proj[:, 0], [r.pc1 for r in got], atol=1e-9)
    assert np.allclose(proj[:, 1], [r.pc2 for r in got], atol=1e-9)


def test_cross_validation(spark, sf1):
    folds = cm.churn_cross_validation(spark, sf1).collect()
    assert [r.fold for r in folds] == [1, 2, 3, 4, 5]
    kept, _ = cm.split_quarantine(cm.subscribers(spark, sf1))
    assert sum(r.test_rows for r in folds) == kept.count()
    assert np.mean([r.auc for r in folds]) >= 0.72


def test_importance_selection(spark, sf):
    rows = cm.churn_importance_selection(spark, sf).collect()
    assert abs(sum(r.importance for r in rows) - 1.0) < 1e-6
    assert sorted(r.position for r in rows) == list(range(1, len(rows) + 1))
    assert all(r.kept == (r.importance >= 0.025) for r in rows)
