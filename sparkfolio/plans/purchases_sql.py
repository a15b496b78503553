"""DuckDB SQL stating what the purchases jobs return."""

_DATE = ("CASE WHEN regexp_matches(trim(tran_date), '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$') "
         "OR regexp_matches(trim(tran_date), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') "
         "THEN try_strptime(regexp_replace(trim(tran_date), '/', '-', 'g'), '%d-%m-%Y')::DATE END")

PURCHASES_CLEAN_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM purchases),
p AS (SELECT *, {_DATE} AS td FROM d)
SELECT transaction_id, cust_id, td AS tran_date, prod_cat, prod_subcat, qty, rate, tax, total_amt, store_type,
       qty < 0 AS is_return FROM p WHERE td IS NOT NULL"""

_CLEAN = f"WITH c AS ({PURCHASES_CLEAN_SQL})"

_VOL = """count(*) FILTER (WHERE NOT is_return) AS purchases, count(*) FILTER (WHERE is_return) AS returns,
  sum(qty) FILTER (WHERE NOT is_return) AS units, sum(total_amt) FILTER (WHERE NOT is_return) AS gross_amount,
  -sum(total_amt) FILTER (WHERE is_return) AS returned_amount, sum(total_amt) AS net_amount"""

MONTHLY_PURCHASE_VOLUME_SQL = f"""{_CLEAN},
v AS (SELECT last_day(tran_date) AS period_end, {_VOL} FROM c GROUP BY 1),
m AS (SELECT last_day(g::DATE) AS period_end FROM (SELECT date_trunc('month', min(tran_date)) a,
      date_trunc('month', max(tran_date)) b FROM c) s, generate_series(s.a, s.b, INTERVAL 1 MONTH) t(g))
SELECT m.period_end, coalesce(purchases, 0) AS purchases, coalesce(returns, 0) AS returns,
       coalesce(units, 0)::BIGINT AS units, coalesce(gross_amount, 0) AS gross_amount,
       coalesce(returned_amount, 0) AS returned_amount, coalesce(net_amount, 0) AS net_amount
FROM m LEFT JOIN v USING (period_end)"""

WEEKLY_PURCHASE_VOLUME_SQL = f"""{_CLEAN},
w AS (SELECT *, (date_trunc('week', tran_date) + INTERVAL 6 DAY)::DATE AS week_end FROM c),
t AS (SELECT week_end, {_VOL} FROM w GROUP BY 1),
g AS (SELECT g::DATE AS week_end FROM (SELECT min(week_end) a, max(week_end) b FROM w) s,
      generate_series(s.a, s.b, INTERVAL 7 DAY) x(g))
SELECT g.week_end, NULL::VARCHAR AS store_type, coalesce(purchases, 0) AS purchases, coalesce(returns, 0) AS returns,
       coalesce(net_amount, 0) AS net_amount FROM g LEFT JOIN t USING (week_end)
UNION ALL
SELECT week_end, store_type, count(*) FILTER (WHERE NOT is_return), count(*) FILTER (WHERE is_return), sum(total_amt)
FROM w GROUP BY 1, 2"""

RETURN_RATE_BY_CATEGORY_SQL = f"""{_CLEAN},
p AS (SELECT prod_cat, prod_subcat, count(*) FILTER (WHERE NOT is_return) AS purchase_rows,
             count(*) FILTER (WHERE is_return) AS return_rows,
             coalesce(sum(qty) FILTER (WHERE NOT is_return), 0)::BIGINT AS units_bought,
             coalesce(-sum(qty) FILTER (WHERE is_return), 0)::BIGINT AS units_returned FROM c GROUP BY 1, 2)
SELECT *, round(100.0 * return_rows / nullif(purchase_rows, 0), 2) AS return_rate_pct,
       round(100.0 * units_returned / nullif(units_bought, 0), 2) AS unit_return_rate_pct FROM p"""

CUSTOMER_RETURN_SHARES_SQL = f"""{_CLEAN},
w AS (SELECT transaction_id, sum(qty) FILTER (WHERE NOT is_return) AS bought,
             coalesce(-sum(qty) FILTER (WHERE is_return), 0) AS returned FROM c GROUP BY 1),
k AS (SELECT cust_id, bool_or(is_return) AS returner, bool_and(returned >= bought) FILTER (WHERE NOT is_return) AS all_back
      FROM c JOIN w USING (transaction_id) GROUP BY 1 HAVING bool_or(NOT is_return)),
a AS (SELECT count(*) AS customers, count(*) FILTER (WHERE returner) AS returning_customers,
             count(*) FILTER (WHERE all_back) AS full_returners FROM k)
SELECT customers, returning_customers, full_returners, round(100.0 * returning_customers / nullif(customers, 0), 2) AS returning_pct,
       round(100.0 * full_returners / nullif(customers, 0), 2) AS full_return_pct FROM a"""

AGE_AT_PURCHASE_SQL = f"""{_CLEAN},
j AS (SELECT c.*, b.birth_date,
        year(c.tran_date) - year(b.birth_date)
        - CASE WHEN month(c.tran_date) < month(b.birth_date) OR (month(c.tran_date) = month(b.birth_date)
               AND day(c.tran_date) < day(b.birth_date)) THEN 1 ELSE 0 END AS age
      FROM c JOIN buyers b ON c.cust_id = b.customer_id)
SELECT CASE WHEN birth_date IS NULL THEN 'unknown' WHEN age < 25 THEN 'under 25' WHEN age < 35 THEN '25-34'
            WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54' ELSE '55+' END AS age_band, prod_cat,
       count(*) FILTER (WHERE NOT is_return) AS purchases, count(*) FILTER (WHERE is_return) AS returns,
       sum(total_amt) AS net_amount
FROM j GROUP BY 1, 2"""

TOP_CUSTOMERS_PER_STORE_TYPE_SQL = f"""{_CLEAN},
p AS (SELECT store_type, cust_id, sum(total_amt) AS net_amount, count(DISTINCT transaction_id) AS transactions
      FROM c GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY store_type ORDER BY net_amount DESC, cust_id) AS position FROM p)
SELECT store_type, CAST(position AS INTEGER) AS position, cust_id, net_amount, transactions FROM r WHERE position <= 5"""

MONTHLY_NET_CHANGE_SQL = f"""WITH mv AS ({MONTHLY_PURCHASE_VOLUME_SQL}),
ch AS (SELECT period_end, net_amount, net_amount - lag(net_amount) OVER (ORDER BY period_end) AS change FROM mv)
SELECT period_end, net_amount, change, avg(change) OVER () AS mean_change FROM ch"""

RETURN_MATCHING_SQL = f"""{_CLEAN},
r AS (SELECT row_number() OVER () AS id, * FROM c WHERE is_return),
b AS (SELECT r.id, max(p.tran_date) AS purchase_date, coalesce(sum(p.qty), 0)::BIGINT AS units_bought
      FROM r LEFT JOIN (SELECT * FROM c WHERE NOT is_return) p ON p.transaction_id = r.transaction_id AND p.cust_id = r.cust_id
        AND p.prod_cat = r.prod_cat AND p.prod_subcat = r.prod_subcat AND p.tran_date <= r.tran_date GROUP BY 1),
k AS (SELECT r.id, -sum(o.qty)::BIGINT AS units_back
      FROM r JOIN r o ON o.transaction_id = r.transaction_id AND o.cust_id = r.cust_id
        AND o.prod_cat = r.prod_cat AND o.prod_subcat = r.prod_subcat AND o.tran_date <= r.tran_date GROUP BY 1)
SELECT transaction_id, cust_id, prod_cat, prod_subcat, tran_date AS return_date, -qty AS units, purchase_date,
       CAST(tran_date - purchase_date AS INTEGER) AS days_to_return, units_bought, units_back,
       CASE WHEN purchase_date IS NULL THEN 'unmatched' WHEN units_back > units_bought THEN 'excess'
            WHEN units_back = units_bought THEN 'full' ELSE 'partial' END AS status
FROM r JOIN b USING (id) JOIN k USING (id)"""

CUSTOMER_COHORTS_SQL = f"""{_CLEAN},
p AS (SELECT * FROM c WHERE NOT is_return),
f AS (SELECT cust_id, date_trunc('month', min(tran_date))::DATE AS cohort_month FROM p GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS customers FROM f GROUP BY 1),
a AS (SELECT cohort_month, CAST(date_diff('month', cohort_month, tran_date) AS INTEGER) AS months_since,
             count(DISTINCT cust_id) AS active, sum(total_amt) AS amount FROM p JOIN f USING (cust_id) GROUP BY 1, 2)
SELECT cohort_month, months_since, customers, active, 100.0 * active / customers AS retention_pct, amount
FROM a JOIN s USING (cohort_month)"""
