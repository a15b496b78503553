"""Subscriber statistics: SQL comparisons and statistics recomputed by hand."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from sparkfolio.operators.normality import shapiro_wilk
from sparkfolio.plans import churn_stats, churn_stats_sql
from tests.compare import assert_same_rows

CASES = [
    ("churn_drivers", churn_stats.churn_drivers, churn_stats_sql.CHURN_DRIVERS_SQL),
    ("senior_tenure_mix", churn_stats.senior_tenure_mix, churn_stats_sql.SENIOR_TENURE_MIX_SQL),
    ("churn_crosstab", churn_stats.churn_crosstab, churn_stats_sql.CHURN_CROSSTAB_SQL),
    ("tenure_charges_density", churn_stats.tenure_charges_density, churn_stats_sql.TENURE_CHARGES_DENSITY_SQL),
    ("subscriber_correlations", churn_stats.subscriber_correlations, churn_stats_sql.SUBSCRIBER_CORRELATIONS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf, duck, name, job, sql):
    assert_same_rows(job(spark, sf), duck, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, name, job, sql):
    assert_same_rows(job(spark, odd), duck_odd, sql)


def _groups(duck):
    return duck.execute("""SELECT count(*) FILTER (WHERE churn='Yes'), count(*) FILTER (WHERE churn='No'),
      avg(monthly_charges) FILTER (WHERE churn='Yes'), avg(monthly_charges) FILTER (WHERE churn='No'),
      var_samp(monthly_charges) FILTER (WHERE churn='Yes'), var_samp(monthly_charges) FILTER (WHERE churn='No')
      FROM subscribers WHERE monthly_charges IS NOT NULL""").fetchone()


def test_chi_square_matches_hand_computation(spark, sf, duck):
    got = {r.column_name: r for r in churn_stats.churn_chi_square(spark, sf).collect()}
    obs = duck.execute("SELECT contract, churn, count(*) FROM subscribers GROUP BY 1, 2").fetchall()
    levels = sorted({o[0] for o in obs})
    labels = sorted({o[1] for o in obs})
    cell = {(a, b): n for a, b, n in obs}
    n = sum(cell.values())
    stat = 0.0
    for a in levels:
        for b in labels:
            e = sum(cell.get((a, x), 0) for x in labels) * sum(cell.get((x, b), 0) for x in levels) / n
            stat += (cell.get((a, b), 0) - e) ** 2 / e
    assert math.isclose(got["contract"].statistic, stat, rel_tol=1e-9)
    assert got["contract"].df == (len(levels) - 1) * (len(labels) - 1)


def test_anova_matches_hand_computation(spark, sf, duck):
    rows = duck.execute("SELECT payment_method, monthly_charges FROM subscribers").fetchall()
    groups: dict[str, list[float]] = {}
    for g, x in rows:
        groups.setdefault(g, []).append(x)
    allx = [x for xs in groups.values() for x in xs]
    gm = sum(allx) / len(allx)
    between = sum(len(xs) * (sum(xs) / len(xs) - gm) ** 2 for xs in groups.values())
    within = sum(sum((x - sum(xs) / len(xs)) ** 2 for x in xs) for xs in groups.values())
    k, n = len(groups), len(allx)
    f = (between / (k - 1)) / (within / (n - k))
    got = churn_stats.charges_anova(spark, sf).first()
    assert math.isclose(got.f, f, rel_tol=1e-9) and got.df_between == k - 1 and got.df_within == n - k


def test_shapiro_wilk_textbook_example(spark):
    # weights of eleven men, the classic worked example: W is about 0.79
    xs = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    row = shapiro_wilk(spark.createDataFrame([(float(x),) for x in xs], "v double"), "v").first()
    assert row.n == 11 and abs(row.w - 0.79) < 0.01 and row.p_value < 0.01


def test_shapiro_wilk_on_columns(spark, sf):
    rows = {r.column_name: r for r in churn_stats.charges_normality(spark, sf).collect()}
    assert set(rows) == {"tenure", "monthly_charges"}
    for r in rows.values():
        assert 0 < r.w <= 1 and 0 <= r.p_value <= 1
