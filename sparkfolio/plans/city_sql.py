"""DuckDB SQL stating what the city jobs return."""

from sparkfolio.plans.retail_sql import _clean

_MATCHED = f"""
WITH shops_c AS (
  SELECT section_id, store_id, {_clean('store_name')} AS store_name, {_clean('city')} AS city FROM shops),
sales_c AS (SELECT DISTINCT section_id, {_clean('store_name')} AS store_name, sale_date, units, revenue, skus_added,
  skus_removed, price_var_up, price_var_down FROM section_sales),
m AS (SELECT s.*, sh.store_id, sh.city FROM sales_c s JOIN shops_c sh
      ON s.section_id = sh.section_id AND s.store_name = sh.store_name)"""

CITY_MONTHLY_REVENUE_SQL = f"""{_MATCHED},
p AS (SELECT city, 'month' AS grain, date_trunc('month', sale_date)::DATE AS period, store_id, revenue, units FROM m
      UNION ALL
      SELECT city, 'week', date_trunc('week', sale_date)::DATE, store_id, revenue, units FROM m)
SELECT city, grain, period, coalesce(sum(revenue), 0) AS revenue, coalesce(sum(units), 0)::BIGINT AS units,
       count(DISTINCT store_id) AS store_count FROM p GROUP BY 1, 2, 3"""

CITY_STORE_EXTREMES_SQL = f"""{_MATCHED},
s AS (SELECT city, store_id, sum(revenue) AS revenue FROM m GROUP BY 1, 2),
r AS (SELECT city, 'best' AS side, row_number() OVER (PARTITION BY city ORDER BY revenue DESC NULLS LAST, store_id) AS position,
             store_id, revenue FROM s
      UNION ALL
      SELECT city, 'worst', row_number() OVER (PARTITION BY city ORDER BY revenue ASC NULLS LAST, store_id), store_id, revenue FROM s)
SELECT city, side, CAST(position AS INTEGER) AS position, store_id, revenue FROM r WHERE position <= 3"""
