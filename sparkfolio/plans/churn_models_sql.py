"""DuckDB SQL stating what the deterministic churn-model jobs return."""

CHURN_ROC_SQL = """
WITH s AS (SELECT monthly_charges AS s, coalesce(churn = 'Yes', false) AS y FROM subscribers WHERE monthly_charges IS NOT NULL),
t AS (SELECT count(*) FILTER (WHERE y) AS P, count(*) FILTER (WHERE NOT y) AS N FROM s),
d AS (SELECT s, count(*) FILTER (WHERE y) AS pos, count(*) FILTER (WHERE NOT y) AS neg FROM s GROUP BY 1),
c AS (SELECT s, pos, neg, sum(pos) OVER (ORDER BY s DESC) AS cp, sum(neg) OVER (ORDER BY s DESC) AS cn FROM d),
pts AS (SELECT s AS threshold, cn / nullif(N, 0) AS fpr, cp / nullif(P, 0) AS tpr,
               neg * (2 * cp - pos) / nullif(2.0 * P * N, 0) AS a FROM c, t
        UNION ALL SELECT NULL, CASE WHEN N > 0 THEN 0.0 END, CASE WHEN P > 0 THEN 0.0 END, 0.0 FROM t)
SELECT threshold, fpr, tpr, sum(a) OVER () AS auc FROM pts"""
