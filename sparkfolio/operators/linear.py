"""Least squares, ridge and lasso from one aggregation.

The data enter only through their centred Gram matrix: n, the means and
the pairwise co-moments, gathered in a single pass (partial aggregation, so
the pass is as parallel as the scan).  Solving the p x p system, and the
lasso's coordinate descent on it, then runs on the driver over p x p
numbers, whatever the row count.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def gram(df: DataFrame, features: list[str], label: str) -> dict:
    """n, means, centred scatter matrix Sxx, Sxy and Syy of complete rows."""
    cols = [*features, label]
    rows = df.dropna(subset=cols)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    aggs += [F.covar_pop(a, b).alias(f"c{i}_{j}") for i, a in enumerate(cols) for j, b in enumerate(cols) if j >= i]
    r = rows.agg(*aggs).first()
    n, p = int(r["n"]), len(cols)
    cov = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            cov[i, j] = cov[j, i] = r[f"c{i}_{j}"] or 0.0
    scatter = cov * n
    means = np.array([r[f"m{i}"] or 0.0 for i in range(p)])
    k = len(features)
    return {"n": n, "mx": means[:k], "my": means[k], "sxx": scatter[:k, :k], "sxy": scatter[:k, k],
            "syy": scatter[k, k]}


def ridge_solution(g: dict, alpha: float) -> tuple[float, np.ndarray, float]:
    """(intercept, slopes, R²) minimising SSE + alpha * |slopes|²; alpha 0 is least squares.

    Where columns are constant or depend on each other, least squares has many solutions; of these, the shortest one in
    standardised columns is taken, which gives constant columns a slope of 0.
    """
    if alpha > 0:
        return _finish(g, np.linalg.solve(g["sxx"] + alpha * np.eye(len(g["mx"])), g["sxy"]))
    scale = np.sqrt(np.maximum(np.diag(g["sxx"]), 0.0))
    scale = np.where(scale > 1e-12 * np.abs(g["mx"]) * np.sqrt(max(g["n"], 1)), scale, np.inf)
    b = np.linalg.lstsq(g["sxx"] / np.outer(scale, scale), g["sxy"] / scale, rcond=1e-12)[0] / scale
    return _finish(g, b)


def lasso_gap(g: dict, lam: float, b: np.ndarray) -> float:
    """How far the objective at ``b`` is above the optimum at most, as a share of the objective without slopes."""
    left = g["sxy"] - g["sxx"] @ b
    with_y = g["syy"] - float(b @ g["sxy"])
    sse = with_y - float(b @ left)
    most = g["n"] * lam / max(float(np.abs(left).max(initial=0.0)), 1e-300)
    share = float(np.clip(with_y / sse, -most, most)) if sse > 0 else 0.0
    reached = sse / 2 + g["n"] * lam * float(np.abs(b).sum())
    bound = share * with_y - share * share * sse / 2
    return (reached - bound) / max(g["syy"] / 2, 1e-300)


def lasso_solution(g: dict, lam: float, tol: float = 1e-13, max_iter: int = 200000) -> tuple[float, np.ndarray, float]:
    """(intercept, slopes, R²) minimising SSE/(2n) + lam * |slopes|_1 (coordinate descent on the Gram matrix).

    Raises an error if the slopes have neither settled nor come within a billionth of the optimum after ``max_iter`` rounds.
    """
    if lam == 0:
        return ridge_solution(g, 0.0)
    n = g["n"]
    sxx, sxy = g["sxx"], g["sxy"]
    k = len(sxy)
    b = np.zeros(k)
    for _ in range(max_iter):
        change = 0.0
        for j in range(k):
            if sxx[j, j] <= 0:
                continue
            rho = sxy[j] - sxx[j] @ b + sxx[j, j] * b[j]
            new = np.sign(rho) * max(abs(rho) - n * lam, 0.0) / sxx[j, j]
            change = max(change, abs(new - b[j]) * max(1.0, np.sqrt(sxx[j, j])))
            b[j] = new
        if change < tol * max(1.0, np.sqrt(g["syy"])):
            break
    else:
        if lasso_gap(g, lam, b) > 1e-9:
            raise ArithmeticError(f"the lasso has not converged after {max_iter} rounds")
    return _finish(g, b)


def _finish(g: dict, b: np.ndarray) -> tuple[float, np.ndarray, float]:
    intercept = g["my"] - float(g["mx"] @ b)
    sse = g["syy"] - 2 * float(b @ g["sxy"]) + float(b @ g["sxx"] @ b)
    r2 = float(1.0 - sse / g["syy"]) if g["syy"] > 0 else None
    return float(intercept), b, r2
