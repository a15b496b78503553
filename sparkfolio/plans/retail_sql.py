"""DuckDB SQL stating what the retail jobs return, over the raw tables
registered as views under their own names.  Tests compare the Spark jobs
with these statements."""


WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _strip(col: str) -> str:
    """Remove white space (Unicode included) at both ends."""
    return f"regexp_replace({col}, '^{WS}+|{WS}+$', '', 'g')"


def _clean(col: str) -> str:
    """Trim both ends and collapse inner white-space runs to one space."""
    return f"regexp_replace({_strip(col)}, '{WS}+', ' ', 'g')"


STORE_DAY_MART_SQL = f"""
WITH shops_c AS (
  SELECT section_id, store_id, {_clean('store_name')} AS store_name, {_clean('section')} AS section_c,
         {_clean('city')} AS city, region, opens_at, closes_at, staff, skus, tills, self_checkouts
  FROM shops),
spell AS (SELECT lower(section_c) AS k, section_c, count(*) AS n FROM shops_c WHERE section_c IS NOT NULL GROUP BY 1, 2),
canon AS (SELECT k, section_c AS section FROM (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY n DESC, section_c) AS rn FROM spell) WHERE rn = 1),
shops_u AS (SELECT s.*, c.section FROM shops_c s LEFT JOIN canon c ON lower(s.section_c) = c.k),
sales_c AS (SELECT DISTINCT section_id, {_clean('store_name')} AS store_name, sale_date, units, revenue, skus_added,
  skus_removed, price_var_up, price_var_down FROM section_sales),
ev AS (SELECT DISTINCT store_id, {_clean('store_name')} AS store_name, description, start_date, end_date FROM store_events),
ev_days AS (
  SELECT store_id, store_name, d AS sale_date, count(*) AS event_count FROM (
    SELECT store_id, store_name,
           unnest(generate_series(start_date::TIMESTAMP, coalesce(end_date, start_date)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS d
    FROM ev WHERE coalesce(end_date, start_date) >= start_date)
  GROUP BY 1, 2, 3),
hol AS (
  SELECT store_id, {_clean('store_name')} AS store_name, holiday_date AS sale_date,
         array_to_string(list_sort(list(DISTINCT description)), ' / ') AS holiday_description,
         CASE WHEN bool_or(kind = 'fechado') THEN 'fechado' ELSE 'aberto' END AS holiday_kind,
         CASE WHEN bool_or(fixed = 'Sim') THEN 'Sim' ELSE 'Não' END AS holiday_fixed
  FROM store_holidays GROUP BY 1, 2, 3)
SELECT s.section_id, sh.store_id, s.store_name, sh.section, sh.city, sh.region, s.sale_date, s.units, s.revenue,
       s.skus_added, s.skus_removed, s.price_var_up, s.price_var_down, sh.staff, sh.skus, sh.tills, sh.self_checkouts,
       strftime(sh.opens_at, '%H:%M') AS opens_at, strftime(sh.closes_at, '%H:%M') AS closes_at,
       coalesce(e.event_count, 0) AS event_count,
       coalesce(h.holiday_description, 'não houve feriado') AS holiday_description,
       coalesce(h.holiday_kind, 'não houve feriado') AS holiday_kind,
       coalesce(h.holiday_fixed, 'não houve feriado') AS holiday_fixed,
       CAST(year(s.sale_date) AS INTEGER) AS year, CAST(month(s.sale_date) AS INTEGER) AS month
FROM sales_c s
LEFT JOIN shops_u sh ON s.section_id = sh.section_id AND s.store_name = sh.store_name
LEFT JOIN ev_days e ON e.store_id = sh.store_id AND e.store_name = s.store_name AND e.sale_date = s.sale_date
LEFT JOIN hol h ON h.store_id = sh.store_id AND h.store_name = s.store_name AND h.sale_date = s.sale_date
"""

_MART = f"WITH mart AS ({STORE_DAY_MART_SQL})"

YEARLY_REVENUE_GROWTH_SQL = f"""{_MART},
y AS (SELECT year, coalesce(sum(revenue), 0) AS revenue, count(DISTINCT store_id) AS store_count FROM mart GROUP BY year)
SELECT year, revenue,
  CASE WHEN lag(revenue) OVER (ORDER BY year) IS NULL THEN 0.0
       ELSE round(100.0 * (revenue - lag(revenue) OVER (ORDER BY year)) / nullif(lag(revenue) OVER (ORDER BY year), 0), 2) END AS growth_pct,
  store_count, revenue / nullif(store_count, 0) AS revenue_per_store
FROM y"""

STORE_REVENUE_RANKING_SQL = f"""{_MART},
p AS (SELECT year, store_id, min(store_name) AS store_name, coalesce(sum(revenue), 0) AS revenue
      FROM mart WHERE store_id IS NOT NULL GROUP BY 1, 2)
SELECT year, store_id, store_name, revenue, CAST(rank() OVER (PARTITION BY year ORDER BY revenue DESC) AS INTEGER) AS revenue_rank
FROM p"""

STAFFING_GAP_SQL = f"""{_MART},
p AS (SELECT store_id, min(store_name) AS store_name, sum(revenue) AS revenue, max(staff) AS staff
      FROM mart WHERE store_id IS NOT NULL AND staff IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY revenue DESC NULLS LAST, store_id) AS revenue_position,
             row_number() OVER (ORDER BY staff DESC, store_id) AS staff_position FROM p)
SELECT a.store_id, a.store_name, a.revenue, a.staff, CAST(a.revenue_position AS INTEGER) AS revenue_position,
       b.staff AS paired_staff, a.staff - b.staff AS staff_gap, (a.staff - b.staff) < 0 AS understaffed
FROM r a LEFT JOIN r b ON b.staff_position = a.revenue_position"""


def _lift_sql(treated: str, keys: str = "", where: str = "") -> str:
    key_sel = f"{keys}, " if keys else ""
    group = f"GROUP BY {keys}" if keys else ""
    return f"""{_MART},
a AS (SELECT {key_sel}
        avg(CASE WHEN {treated} THEN units END) AS ut, avg(CASE WHEN NOT ({treated}) THEN units END) AS uc,
        avg(CASE WHEN {treated} THEN revenue END) AS rt, avg(CASE WHEN NOT ({treated}) THEN revenue END) AS rc
      FROM mart {where} {group})
SELECT {key_sel}'units' AS measure, ut AS mean_treated, uc AS mean_control,
       round(100.0 * (ut - uc) / nullif(uc, 0), 2) AS lift_pct FROM a
UNION ALL
SELECT {key_sel}'revenue', rt, rc, round(100.0 * (rt - rc) / nullif(rc, 0), 2) FROM a"""


EVENT_LIFT_SQL = _lift_sql("event_count > 0")
HOLIDAY_LIFT_SQL = _lift_sql("holiday_description <> 'não houve feriado'")
WEEKEND_LIFT_SQL = _lift_sql("isodow(sale_date) >= 6", "store_id", "WHERE store_id IS NOT NULL")

_STORE_DAYS = f"""{_MART},
d AS (SELECT store_id, sale_date, min(store_name) AS store_name, sum(revenue) AS revenue
      FROM mart WHERE store_id IS NOT NULL GROUP BY 1, 2)"""

BEST_DAYS_PER_STORE_SQL = f"""{_STORE_DAYS}
SELECT store_id, store_name, sale_date, revenue FROM d
WHERE revenue IS NOT NULL AND revenue = (SELECT max(revenue) FROM d d2 WHERE d2.store_id = d.store_id)"""

MONTHLY_REVENUE_CHANGE_SQL = f"""{_MART},
m AS (SELECT store_id, year, month, coalesce(sum(revenue), 0) AS revenue FROM mart WHERE store_id IS NOT NULL GROUP BY 1, 2, 3),
l AS (SELECT *, lag(revenue) OVER (PARTITION BY store_id ORDER BY year, month) AS prev FROM m)
SELECT store_id, year, month, revenue,
       CASE WHEN prev IS NULL THEN 0.0 ELSE round(100.0 * (revenue - prev) / nullif(prev, 0), 2) END AS change_pct
FROM l"""

TILL_SHARE_SQL = f"""{_MART},
p AS (SELECT store_id, max(tills) AS tills, max(self_checkouts) AS self_checkouts, sum(revenue) AS revenue
      FROM mart WHERE store_id IS NOT NULL GROUP BY 1)
SELECT store_id, tills, self_checkouts,
       round(100.0 * self_checkouts / nullif(tills + self_checkouts, 0), 2) AS self_checkout_share_pct,
       revenue, revenue / nullif(tills + self_checkouts, 0) AS revenue_per_till
FROM p WHERE tills IS NOT NULL AND self_checkouts IS NOT NULL"""

PRICE_CHANGE_MIX_SQL = f"""{_MART},
p AS (SELECT section, count(*) AS day_rows, count(*) FILTER (WHERE price_var_up > 0) AS up_rows,
             count(*) FILTER (WHERE price_var_down > 0) AS down_rows FROM mart WHERE section IS NOT NULL GROUP BY 1)
SELECT section, day_rows, up_rows, down_rows, round(100.0 * up_rows / day_rows, 2) AS up_share_pct,
       round(100.0 * down_rows / day_rows, 2) AS down_share_pct FROM p"""

ASSORTMENT_SKU_TOTALS_SQL = """
WITH p AS (SELECT store_id, max(skus) AS skus FROM shops GROUP BY 1 HAVING max(skus) IS NOT NULL)
SELECT count(*) AS store_count, sum(skus)::BIGINT AS skus_total, sum(DISTINCT skus)::BIGINT AS skus_distinct_sum,
       max(skus) AS skus_max, min(skus) AS skus_min FROM p"""

SECTION_REVENUE_MIX_SQL = f"""{_MART},
p AS (SELECT store_id, section, coalesce(sum(revenue), 0) AS revenue FROM mart
      WHERE store_id IS NOT NULL AND section IS NOT NULL GROUP BY 1, 2)
SELECT store_id, section, revenue, 100.0 * revenue / nullif(sum(revenue) OVER (PARTITION BY store_id), 0) AS share_pct
FROM p"""

REVENUE_BOX_STATS_SQL = f"""{_MART},
v AS (SELECT section, revenue AS x FROM mart WHERE section IS NOT NULL AND revenue IS NOT NULL),
q AS (SELECT section, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY 1),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.section, n, q1, median, q3, min(x) FILTER (WHERE x >= lo) AS lower_whisker,
       max(x) FILTER (WHERE x <= hi) AS upper_whisker, count(*) FILTER (WHERE x < lo OR x > hi) AS outliers
FROM f JOIN v USING (section) GROUP BY f.section, n, q1, median, q3"""

LOW_REVENUE_DAYS_SQL = f"""{_STORE_DAYS}
SELECT store_id, count(*) FILTER (WHERE revenue < 10000) AS low_days,
       count(*) FILTER (WHERE revenue < 10000) >= 2 AS flagged FROM d GROUP BY 1"""

STORES_ABOVE_MEAN_SQL = f"""{_MART},
p AS (SELECT store_id, coalesce(sum(revenue), 0) AS revenue FROM mart WHERE store_id IS NOT NULL GROUP BY 1)
SELECT store_id, revenue, (SELECT avg(revenue) FROM p) AS mean_revenue FROM p
WHERE revenue >= (SELECT avg(revenue) FROM p)"""

STORE_MONTH_PIVOT_SQL = f"""{_MART},
m AS (SELECT store_id, month, coalesce(sum(revenue), 0) AS revenue FROM mart
      WHERE store_id IS NOT NULL AND year = 2022 GROUP BY 1, 2)
SELECT store_id, {", ".join(f"max(revenue) FILTER (WHERE month = {i}) AS m{i:02d}" for i in range(1, 13))},
       sum(revenue) AS total
FROM m GROUP BY 1"""

OPENING_HOURS_PRODUCTIVITY_SQL = f"""
WITH shops_c AS (SELECT section_id, store_id, {_clean('store_name')} AS store_name, opens_at, closes_at FROM shops),
sales_c AS (SELECT DISTINCT section_id, {_clean('store_name')} AS store_name, sale_date, units, revenue, skus_added,
  skus_removed, price_var_up, price_var_down FROM section_sales),
j AS (SELECT sh.store_id, s.store_name, s.sale_date, s.revenue, strftime(sh.opens_at, '%H:%M:%S') AS o,
             strftime(sh.closes_at, '%H:%M:%S') AS c
      FROM sales_c s JOIN shops_c sh ON s.section_id = sh.section_id AND s.store_name = sh.store_name
      WHERE sh.store_id IS NOT NULL AND sh.opens_at IS NOT NULL AND sh.closes_at IS NOT NULL),
p AS (SELECT store_id, min(store_name) AS store_name, min(o) AS o, max(c) AS c, count(DISTINCT sale_date) AS open_days,
             sum(revenue) AS revenue FROM j GROUP BY 1),
h AS (SELECT *, ((substr(c, 1, 2)::INT * 60 + substr(c, 4, 2)::INT + substr(c, 7, 2)::INT / 60.0)
               - (substr(o, 1, 2)::INT * 60 + substr(o, 4, 2)::INT + substr(o, 7, 2)::INT / 60.0)) / 60.0 AS raw FROM p)
SELECT store_id, store_name, o || ' - ' || c AS schedule, CASE WHEN raw <= 0 THEN raw + 24 ELSE raw END AS hours_open,
       open_days, revenue, revenue / ((CASE WHEN raw <= 0 THEN raw + 24 ELSE raw END) * open_days) AS revenue_per_open_hour
FROM h"""

_CLOSING_DAYS = "month(holiday_date) * 100 + day(holiday_date) IN (101, 1225) AND year(holiday_date) BETWEEN 2021 AND 2023"

HOLIDAY_CALENDAR_SQL = f"""
WITH c AS (SELECT store_id, {_clean('store_name')} AS store_name, holiday_date, {_clean('description')} AS description,
                  lower(kind) AS kind, fixed FROM store_holidays),
feast AS (SELECT unnest([DATE '2020-06-11', DATE '2021-06-03', DATE '2022-06-16', DATE '2023-06-08', DATE '2024-05-30']) AS day),
c1 AS (SELECT c.* REPLACE (CASE WHEN description = 'Corpo de Deus' THEN coalesce(day, holiday_date) ELSE holiday_date END AS holiday_date)
       FROM c LEFT JOIN feast ON year(day) = year(holiday_date)),
c2 AS (SELECT * REPLACE (CASE WHEN year(holiday_date) NOT BETWEEN 2020 AND 2024 THEN description
                              WHEN strftime(holiday_date, '%d/%m') = '24/06' THEN 'Dia de São João'
                              WHEN strftime(holiday_date, '%d/%m') = '13/06' THEN 'Dia de Santo António'
                              ELSE description END AS description) FROM c1),
sold AS (SELECT DISTINCT {_clean('store_name')} AS store_name, sale_date FROM section_sales)
SELECT DISTINCT store_id, c2.store_name, holiday_date, description,
       CASE WHEN NOT ({_CLOSING_DAYS}) THEN kind WHEN sold.sale_date IS NULL THEN 'fechado' ELSE 'aberto' END AS kind, fixed
FROM c2 LEFT JOIN sold ON sold.store_name = c2.store_name AND sale_date = holiday_date"""
