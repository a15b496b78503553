"""Revenue regressions over the store-day mart: least squares, a ridge
penalty sweep and a lasso, all on unscaled features with a free intercept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkfolio.operators.linear import gram, lasso_solution, ridge_solution
from sparkfolio.plans.retail import load_mart

FEATURES = ["units", "skus_added", "skus_removed", "price_var_up", "price_var_down"]
RIDGE_ALPHAS = [0.0, 1.0, 10.0, 100.0, 1000.0, 10000.0]


def _gram(spark: SparkSession, base_dir: str) -> dict:
    mart = load_mart(spark, base_dir).select("revenue", *[f"`{c}`" for c in FEATURES])
    return gram(mart, FEATURES, "revenue")


def revenue_linear_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares coefficients of revenue on units, SKU changes and price variations, with R²."""
    intercept, b, r2 = ridge_solution(_gram(spark, base_dir), 0.0)
    rows = [("intercept", float(intercept), r2)] + [(c, float(v), r2) for c, v in zip(FEATURES, b)]
    return spark.createDataFrame(rows, "term string, coefficient double, r2 double")


def revenue_ridge_sweep(spark: SparkSession, base_dir: str, alphas: list[float] | None = None) -> DataFrame:
    """Ridge coefficients for each penalty (intercept not penalised, features unscaled)."""
    g = _gram(spark, base_dir)
    rows = []
    for a in alphas or RIDGE_ALPHAS:
        intercept, b, r2 = ridge_solution(g, a)
        rows += [(float(a), "intercept", float(intercept), r2)] + [(float(a), c, float(v), r2) for c, v in zip(FEATURES, b)]
    return spark.createDataFrame(rows, "alpha double, term string, coefficient double, r2 double")


def revenue_lasso(spark: SparkSession, base_dir: str, lam: float = 0.3) -> DataFrame:
    """Lasso coefficients at penalty ``lam``, by name."""
    intercept, b, _ = lasso_solution(_gram(spark, base_dir), lam)
    rows = [("intercept", float(intercept))] + [(c, float(v)) for c, v in zip(FEATURES, b)]
    return spark.createDataFrame(rows, "term string, coefficient double")
