"""Shapiro-Wilk W per column, computed as Spark passes.

Royston's (1992) approximation gives the coefficient of the i-th order
statistic from i and n alone: it is built from normal scores
m_i = Phi^-1((i - 3/8) / (n + 1/4)), with polynomial corrections for the two
most extreme ones.  So W needs (1) n, mean and the sum of squares, (2) each
value's rank, (3) the sum of m_i^2 and (4) the weighted sum of the ordered
values: aggregations over ranked rows, with no group held in one task.  The
p-value comes from Royston's normalising transformation of log(1 - W).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfolio.operators.distributions import normal_ppf, normal_ppf_column, normal_sf
from sparkfolio.operators.ordering import ranks_by_value

# Royston (1992) polynomial coefficients, lowest order first
C1 = [0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056]  # a_n correction
C2 = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]  # a_(n-1) correction
C3 = [0.544, -0.39978, 0.025054, -6.714e-4]  # mean of the transform, n <= 11
C4 = [1.3822, -0.77857, 0.062767, -0.0020322]  # log sd of the transform, n <= 11
C5 = [-1.5861, -0.31082, -0.083751, 0.0038915]  # mean of the transform, n >= 12
C6 = [-0.4803, -0.082676, 0.0030302]  # log sd of the transform, n >= 12
G = [-2.273, 0.459]  # upper bound of the small-sample transform


def _poly(c: list[float], x: float) -> float:
    return sum(coef * x ** i for i, coef in enumerate(c))


def shapiro_wilk(df: DataFrame, column: str) -> DataFrame:
    """One row: column_name, n, w, p_value, reject (alpha 0.05)."""
    x = df.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull())
    x = x.withColumn("__g", F.lit(0))
    ranked = ranks_by_value(x.withColumn("__tie", F.monotonically_increasing_id()), ["__g"], "x", ["__tie"])
    moments = x.groupBy("__g").agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"))
    r = ranked.join(F.broadcast(moments), "__g")
    lower = F.least(F.col("rank"), F.col("n") + 1 - F.col("rank"))
    sign = F.when(F.col("rank") * 2 < F.col("n") + 1, -1.0).when(F.col("rank") * 2 > F.col("n") + 1, 1.0).otherwise(0.0)
    r = r.withColumn("j", lower).withColumn("sign", sign).withColumn(
        "m", normal_ppf_column((F.col("j") - 0.375) / (F.col("n") + 0.25)))
    # pass 1: sum of squares and the sum of squared lower-half scores
    first = r.groupBy("__g", "n").agg(
        F.sum(F.pow(F.col("x") - F.col("mean"), 2)).alias("ssq"),
        F.sum(F.when(F.col("sign") < 0, F.col("m") * F.col("m"))).alias("half_m2")).collect()[0]
    n = int(first["n"])
    if n < 3:
        return df.sparkSession.createDataFrame([(column, n, None, None, None)],
                                               "column_name string, n bigint, w double, p_value double, reject boolean")
    a1, a2, fac = _extreme_coefficients(n, 2.0 * first["half_m2"])
    coef = (F.when(F.col("j") == 1, F.lit(a1))
            .when((F.col("j") == 2) & F.lit(n > 5), F.lit(a2))
            .otherwise(-F.col("m") / F.lit(fac)))
    num = r.agg(F.sum(F.col("sign") * coef * F.col("x")).alias("s")).collect()[0]["s"]
    ssq = first["ssq"]
    w = None if not ssq else min(1.0, num * num / ssq)
    p = None if w is None else _p_value(w, n)
    return df.sparkSession.createDataFrame(
        [(column, n, w, p, None if p is None else p < 0.05)],
        "column_name string, n bigint, w double, p_value double, reject boolean")


def _extreme_coefficients(n: int, summ2: float) -> tuple[float, float, float]:
    """a_1, a_2 (the extreme coefficients) and the scale of the others."""
    if n == 3:
        return math.sqrt(0.5), 0.0, 1.0
    m1 = normal_ppf((1 - 0.375) / (n + 0.25))
    m2 = normal_ppf((2 - 0.375) / (n + 0.25))
    ssumm2 = math.sqrt(summ2)
    rsn = 1.0 / math.sqrt(n)
    a1 = _poly(C1, rsn) - m1 / ssumm2
    if n > 5:
        a2 = -m2 / ssumm2 + _poly(C2, rsn)
        fac = math.sqrt((summ2 - 2 * m1 * m1 - 2 * m2 * m2) / (1 - 2 * a1 * a1 - 2 * a2 * a2))
    else:
        a2 = 0.0
        fac = math.sqrt((summ2 - 2 * m1 * m1) / (1 - 2 * a1 * a1))
    return a1, a2, fac


def _p_value(w: float, n: int) -> float:
    if n == 3:
        return max(0.0, 1.90985931710274 * (math.asin(math.sqrt(w)) - 1.04719755119660))
    if w >= 1.0:
        return 1.0
    y = math.log(1 - w)
    if n <= 11:
        gamma = _poly(G, n)
        if y >= gamma:
            return 1e-99
        y = -math.log(gamma - y)
        mu, sd = _poly(C3, n), math.exp(_poly(C4, n))
    else:
        ln = math.log(n)
        mu, sd = _poly(C5, ln), math.exp(_poly(C6, ln))
    return normal_sf((y - mu) / sd)
