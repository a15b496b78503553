"""DuckDB SQL stating what the streaming jobs' final tables hold."""

STATION_HOURLY_STREAM_SQL = """
WITH d AS (SELECT DISTINCT * FROM trips WHERE start_time IS NOT NULL)
SELECT from_station_id, date_trunc('hour', start_time) AS window_start, count(*) AS rides,
       count(*) FILTER (WHERE user_type = 'Subscriber') AS riders_subscriber
FROM d GROUP BY 1, 2"""

PURCHASE_DAILY_STREAM_SQL = """
WITH d AS (SELECT DISTINCT * FROM purchases),
p AS (SELECT *, CASE WHEN regexp_matches(trim(tran_date), '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$')
                      OR regexp_matches(trim(tran_date), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
                     THEN try_strptime(regexp_replace(trim(tran_date), '/', '-', 'g'), '%d-%m-%Y')::DATE END AS td FROM d)
SELECT td AS tran_date, store_type, count(*) FILTER (WHERE qty >= 0) AS purchases, count(*) FILTER (WHERE qty < 0) AS returns,
       sum(total_amt) AS net_amount
FROM p WHERE td IS NOT NULL GROUP BY 1, 2"""
