"""Revenue regressions against NumPy closed forms on the same rows."""

from __future__ import annotations

import numpy as np

from sparkfolio.plans import retail_sql, revenue


def _xy(duck):
    rows = duck.execute(f"SELECT revenue, {', '.join(revenue.FEATURES)} FROM ({retail_sql.STORE_DAY_MART_SQL}) "
                        f"WHERE revenue IS NOT NULL AND {' AND '.join(c + ' IS NOT NULL' for c in revenue.FEATURES)}"
                        ).fetchall()
    a = np.array(rows, dtype=float)
    return a[:, 1:], a[:, 0]


def test_ols_and_ridge_match_numpy(spark, sf, duck):
    x, y = _xy(duck)
    xc, yc = x - x.mean(0), y - y.mean()
    got = {(r.alpha, r.term): r.coefficient for r in revenue.revenue_ridge_sweep(spark, sf).collect()}
    for alpha in revenue.RIDGE_ALPHAS:
        b = np.linalg.solve(xc.T @ xc + alpha * np.eye(x.shape[1]), xc.T @ yc)
        for c, v in zip(revenue.FEATURES, b):
            assert np.isclose(got[(alpha, c)], v, rtol=1e-6, atol=1e-8)
        assert np.isclose(got[(alpha, "intercept")], y.mean() - x.mean(0) @ b, rtol=1e-6)
    lin = {r.term: r for r in revenue.revenue_linear_model(spark, sf).collect()}
    b, *_ = np.linalg.lstsq(np.c_[np.ones(len(y)), x], y, rcond=None)
    assert np.isclose(lin["intercept"].coefficient, b[0], rtol=1e-6)
    resid = y - np.c_[np.ones(len(y)), x] @ b
    assert np.isclose(lin["units"].r2, 1 - resid @ resid / (yc @ yc), rtol=1e-9)


def test_lasso_reaches_the_optimum(spark, sf, duck):
    x, y = _xy(duck)
    n = len(y)
    got = {r.term: r.coefficient for r in revenue.revenue_lasso(spark, sf).collect()}
    b = np.array([got[c] for c in revenue.FEATURES])

    def objective(slopes):
        a = y.mean() - x.mean(0) @ slopes
        r = y - a - x @ slopes
        return r @ r / (2 * n) + 0.3 * np.abs(slopes).sum()

    best = objective(b)
    rng = np.random.default_rng(0)
    for _ in range(200):
        trial = b + rng.normal(scale=1e-3 * (np.abs(b) + 1e-3))
        assert objective(trial) >= best - 1e-6 * abs(best)
