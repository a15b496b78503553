"""DuckDB SQL stating what the subscriber statistics jobs return."""

from sparkfolio.plans.retail_sql import _strip

_ATTRS = ["gender", "partner", "dependents", "phone_service", "multiple_lines", "internet_service", "online_security",
          "online_backup", "device_protection", "tech_support", "streaming_tv", "streaming_movies", "contract",
          "paperless_billing", "payment_method", "senior_citizen"]

_LONG = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, coalesce(CAST({c} AS VARCHAR), 'null') AS level, churn FROM subscribers" for c in _ATTRS)

CHURN_DRIVERS_SQL = f"""
WITH l AS ({_LONG}),
p AS (SELECT column_name, level, count(*) AS customers, count(*) FILTER (WHERE churn = 'Yes') AS churned,
             100.0 * count(*) FILTER (WHERE churn = 'Yes') / count(*) AS rate FROM l GROUP BY 1, 2)
SELECT column_name, level, customers, churned, round(rate, 2) AS churn_rate_pct,
       CAST(row_number() OVER (ORDER BY rate DESC, column_name, level) AS INTEGER) AS position
FROM p WHERE rate > 40"""

SENIOR_TENURE_MIX_SQL = """
WITH p AS (SELECT senior_citizen, contract, churn, count(*) AS customers FROM subscribers WHERE tenure <= 12 GROUP BY 1, 2, 3)
SELECT *, 100.0 * customers / sum(customers) OVER (PARTITION BY senior_citizen) AS share_pct FROM p"""

CHURN_CROSSTAB_SQL = """
SELECT CAST(contract AS VARCHAR) AS level, count(*) FILTER (WHERE churn = 'No') AS churn_no,
       count(*) FILTER (WHERE churn = 'Yes') AS churn_yes,
       count(*) FILTER (WHERE churn IS NULL OR churn NOT IN ('Yes', 'No')) AS other_label, count(*) AS total
FROM subscribers GROUP BY 1"""

TENURE_CHARGES_DENSITY_SQL = """
WITH s AS (SELECT * FROM subscribers WHERE tenure IS NOT NULL AND monthly_charges IS NOT NULL),
r AS (SELECT min(tenure) t0, max(tenure) t1, min(monthly_charges) c0, max(monthly_charges) c1 FROM s)
SELECT churn, CAST(CASE WHEN t1 = t0 THEN 0 ELSE least(floor((tenure - t0) / ((t1 - t0) / 10.0)), 9) END AS INTEGER) AS tenure_bin,
       CAST(CASE WHEN c1 = c0 THEN 0 ELSE least(floor((monthly_charges - c0) / ((c1 - c0) / 10.0)), 9) END AS INTEGER) AS charges_bin,
       count(*) AS customers
FROM s, r GROUP BY 1, 2, 3"""

_NUM = ["senior_citizen", "tenure", "monthly_charges", "total_charges"]

SUBSCRIBER_CORRELATIONS_SQL = f"""
WITH s AS (SELECT CAST(senior_citizen AS DOUBLE) AS senior_citizen, CAST(tenure AS DOUBLE) AS tenure, monthly_charges,
                  TRY_CAST({_strip('total_charges')} AS DOUBLE) AS total_charges FROM subscribers)
""" + " UNION ALL ".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
    f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 THEN "
    f"CASE WHEN isnan(corr({a}, {b})) THEN NULL ELSE corr({a}, {b}) END END AS correlation FROM s"
    for i, a in enumerate(_NUM) for b in _NUM[:i])
