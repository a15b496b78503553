"""DuckDB SQL stating what the forecast preparation jobs return."""

from sparkfolio.plans.retail_sql import STORE_DAY_MART_SQL

FORECAST_TIME_FOLDS_SQL = f"""
WITH mart AS ({STORE_DAY_MART_SQL}),
s AS (SELECT store_id, sale_date FROM mart WHERE store_id IS NOT NULL GROUP BY 1, 2),
c AS (SELECT min(sale_date) + CAST(floor((max(sale_date) - min(sale_date)) * 0.7) AS INTEGER) AS cut FROM s),
t AS (SELECT s.* FROM s, c WHERE sale_date <= cut),
d AS (SELECT sale_date, count(*) AS rows, row_number() OVER (ORDER BY sale_date) AS pos FROM t GROUP BY 1),
n AS (SELECT count(*) AS D FROM d),
f AS (SELECT i AS fold, D - (6 - i) * (D // 6) + 1 AS lo, D - (5 - i) * (D // 6) AS hi FROM n, range(1, 6) r(i))
SELECT CAST(fold AS INTEGER) AS fold, min(sale_date) FILTER (WHERE pos < lo) AS train_start,
       max(sale_date) FILTER (WHERE pos < lo) AS train_end, min(sale_date) FILTER (WHERE pos BETWEEN lo AND hi) AS test_start,
       max(sale_date) FILTER (WHERE pos BETWEEN lo AND hi) AS test_end,
       CAST(coalesce(sum(rows) FILTER (WHERE pos < lo), 0) AS BIGINT) AS train_rows,
       CAST(coalesce(sum(rows) FILTER (WHERE pos BETWEEN lo AND hi), 0) AS BIGINT) AS test_rows
FROM f, d GROUP BY fold"""
