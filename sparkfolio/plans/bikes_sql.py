"""DuckDB SQL stating what the bike-share jobs return."""


def _label(col: str) -> str:
    """Trim, collapse runs of two or more white-space characters, no spaces around hyphens."""
    return (f"regexp_replace(regexp_replace(regexp_replace({col}, '^\\s+|\\s+$', '', 'g'), '\\s{{2,}}', ' ', 'g'), "
            f"'\\s*-\\s*', '-', 'g')")


TRIPS_CLEAN_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM trips),
k AS (SELECT * FROM d WHERE trip_id IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL AND bike_id IS NOT NULL
        AND trip_duration IS NOT NULL AND from_station_id IS NOT NULL AND from_station_name IS NOT NULL
        AND to_station_id IS NOT NULL AND to_station_name IS NOT NULL AND user_type IS NOT NULL AND gender IS NOT NULL
        AND birth_year IS NOT NULL AND end_time >= start_time AND 2019 - birth_year > 5 AND 2019 - birth_year <= 94
        AND year(start_time) = 2019 AND year(end_time) IN (2019, 2020))
SELECT trip_id, start_time, end_time, bike_id, from_station_id, {_label('from_station_name')} AS from_station_name,
       to_station_id, {_label('to_station_name')} AS to_station_name, {_label('user_type')} AS user_type,
       {_label('gender')} AS gender, birth_year, CAST(2019 - birth_year AS INTEGER) AS age,
       date_diff('microsecond', start_time, end_time) / 60000000.0 AS ride_minutes,
       strftime(start_time, '%A') AS weekday, CAST(hour(start_time) AS INTEGER) AS hour
FROM k"""

_KEPT = f"WITH kept AS ({TRIPS_CLEAN_SQL})"

RIDE_USAGE_BY_HOUR_SQL = f"""{_KEPT},
p AS (SELECT user_type, hour, count(*) AS rides, avg(ride_minutes) AS mean_minutes FROM kept GROUP BY 1, 2)
SELECT user_type, hour, rides, mean_minutes, 100.0 * rides / sum(rides) OVER (PARTITION BY user_type) AS share_pct FROM p"""

RIDE_USAGE_BY_WEEKDAY_SQL = f"""{_KEPT},
p AS (SELECT user_type, weekday, count(*) AS rides, avg(ride_minutes) AS mean_minutes, sum(ride_minutes) AS total_minutes
      FROM kept GROUP BY 1, 2)
SELECT user_type, weekday, rides, mean_minutes, total_minutes,
       100.0 * rides / sum(rides) OVER (PARTITION BY user_type) AS share_pct FROM p"""

TOP_START_STATIONS_SQL = f"""{_KEPT},
names AS (SELECT from_station_id, from_station_name AS station_name FROM (
  SELECT from_station_id, from_station_name,
         row_number() OVER (PARTITION BY from_station_id ORDER BY count(*) DESC, from_station_name) AS rn
  FROM kept GROUP BY 1, 2) WHERE rn = 1),
p AS (SELECT user_type, from_station_id, count(*) AS rides FROM kept GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY user_type ORDER BY rides DESC, from_station_id) AS position FROM p)
SELECT user_type, CAST(position AS INTEGER) AS position, r.from_station_id, station_name, rides
FROM r LEFT JOIN names USING (from_station_id) WHERE position <= 10"""

POPULAR_ROUTES_SQL = f"""{_KEPT},
p AS (SELECT from_station_id, to_station_id, count(*) AS rides, avg(ride_minutes) AS mean_minutes FROM kept GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (ORDER BY rides DESC, from_station_id, to_station_id) AS position FROM p)
SELECT CAST(position AS INTEGER) AS position, from_station_id, to_station_id, rides, mean_minutes,
       from_station_id = to_station_id AS round_trip FROM r WHERE position <= 20"""

RIDE_DURATION_SUMMARY_SQL = f"""{_KEPT}
SELECT user_type, gender, count(*) AS n, avg(ride_minutes) AS mean, stddev_samp(ride_minutes) AS sd,
       min(ride_minutes) AS min, quantile_cont(ride_minutes, 0.25) AS q1, quantile_cont(ride_minutes, 0.5) AS median,
       quantile_cont(ride_minutes, 0.75) AS q3, max(ride_minutes) AS max
FROM kept GROUP BY 1, 2"""

RIDES_BY_AGE_BAND_SQL = f"""{_KEPT},
b AS (SELECT *, CASE WHEN age >= 6 AND age < 18 THEN '6-17' WHEN age >= 18 AND age < 25 THEN '18-24'
                     WHEN age >= 25 AND age < 35 THEN '25-34' WHEN age >= 35 AND age < 45 THEN '35-44'
                     WHEN age >= 45 AND age < 55 THEN '45-54' WHEN age >= 55 AND age < 65 THEN '55-64'
                     WHEN age >= 65 AND age < 95 THEN '65+' END AS age_band FROM kept),
p AS (SELECT age_band, user_type, count(*) AS rides, avg(ride_minutes) AS mean_minutes FROM b GROUP BY 1, 2)
SELECT age_band, user_type, rides, mean_minutes, 100.0 * rides / sum(rides) OVER () AS share_pct FROM p"""

RIDER_AGE_FENCES_SQL = """
WITH d AS (SELECT DISTINCT * FROM trips),
r AS (SELECT * FROM d WHERE trip_id IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL AND bike_id IS NOT NULL
        AND trip_duration IS NOT NULL AND from_station_id IS NOT NULL AND from_station_name IS NOT NULL
        AND to_station_id IS NOT NULL AND to_station_name IS NOT NULL AND user_type IS NOT NULL AND gender IS NOT NULL
        AND birth_year IS NOT NULL AND end_time >= start_time),
l AS (SELECT 'age' AS measure, 2019 - birth_year AS x FROM r
      UNION ALL SELECT 'ride_minutes', date_diff('microsecond', start_time, end_time) / 60000000.0 FROM r),
q AS (SELECT measure, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM l GROUP BY 1),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT f.measure, n, q1, q3, lower, upper, count(*) FILTER (WHERE x < lower) AS below,
       count(*) FILTER (WHERE x > upper) AS above
FROM f JOIN l USING (measure) GROUP BY f.measure, n, q1, q3, lower, upper"""

RIDE_WEEKEND_LIFT_SQL = f"""{_KEPT},
k AS (SELECT *, start_time::DATE AS day FROM kept WHERE year(start_time) = 2019),
cal AS (SELECT u.user_type, d::DATE AS day FROM (SELECT DISTINCT user_type FROM k) u,
        generate_series(DATE '2019-01-01', DATE '2019-12-31', INTERVAL 1 DAY) g(d)),
daily AS (SELECT c.user_type, c.day, count(k.trip_id) AS rides FROM cal c LEFT JOIN k ON k.user_type = c.user_type
          AND k.day = c.day GROUP BY 1, 2),
dm AS (SELECT user_type, avg(rides) FILTER (WHERE isodow(day) >= 6) AS t, avg(rides) FILTER (WHERE isodow(day) < 6) AS c
       FROM daily GROUP BY 1),
mm AS (SELECT user_type, avg(ride_minutes) FILTER (WHERE isodow(day) >= 6) AS t,
              avg(ride_minutes) FILTER (WHERE isodow(day) < 6) AS c FROM k GROUP BY 1)
SELECT user_type, 'daily_rides' AS measure, t AS mean_treated, c AS mean_control,
       round(100.0 * (t - c) / nullif(c, 0), 2) AS lift_pct FROM dm
UNION ALL
SELECT user_type, 'ride_minutes', t, c, round(100.0 * (t - c) / nullif(c, 0), 2) FROM mm"""

STATION_HOUR_MODES_SQL = f"""{_KEPT},
p AS (SELECT from_station_id, hour, count(*) AS rides FROM kept GROUP BY 1, 2)
SELECT from_station_id, hour, rides FROM p
WHERE rides = (SELECT max(rides) FROM p p2 WHERE p2.from_station_id = p.from_station_id)"""

RIDE_MINUTES_HISTOGRAM_SQL = f"""{_KEPT},
s AS (SELECT min(ride_minutes) AS lo, max(ride_minutes) AS hi FROM kept),
b AS (SELECT user_type, CASE WHEN hi = lo THEN 0 ELSE least(floor((ride_minutes - lo) / ((hi - lo) / 20.0)), 19) END AS bin
      FROM kept, s),
g AS (SELECT u.user_type, i AS bin FROM (SELECT DISTINCT user_type FROM kept) u, range(0, 20) r(i)),
c AS (SELECT user_type, bin, count(*) AS rides FROM b GROUP BY 1, 2)
SELECT g.user_type, CAST(g.bin AS INTEGER) AS bin, lo + g.bin * (hi - lo) / 20.0 AS lower,
       lo + (g.bin + 1) * (hi - lo) / 20.0 AS upper, coalesce(c.rides, 0) AS rides
FROM g CROSS JOIN s LEFT JOIN c ON c.user_type = g.user_type AND c.bin = g.bin"""

TRIP_RULE_VIOLATIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM trips),
c AS (SELECT
  count(*) FILTER (WHERE end_time < start_time) AS a,
  count(*) FILTER (WHERE year(start_time) <> 2019) AS b,
  count(*) FILTER (WHERE year(end_time) NOT IN (2019, 2020)) AS c,
  count(*) FILTER (WHERE 2019 - birth_year > 94) AS d,
  count(*) FILTER (WHERE 2019 - birth_year <= 5) AS e,
  count(*) FILTER (WHERE abs(TRY_CAST(replace(trip_duration, ',', '') AS DOUBLE)
                       - date_diff('microsecond', start_time, end_time) / 1000000.0) > 1) AS f
  FROM d)
SELECT 'end_before_start' AS rule, a AS violations FROM c UNION ALL SELECT 'start_not_2019', b FROM c
UNION ALL SELECT 'end_not_2019_2020', c FROM c UNION ALL SELECT 'age_over_94', d FROM c
UNION ALL SELECT 'age_5_or_less', e FROM c UNION ALL SELECT 'duration_mismatch', f FROM c"""

STATION_BALANCE_SQL = """
WITH r AS (SELECT DISTINCT bike_id, trip_id, start_time, from_station_id AS a, to_station_id AS b FROM trips WHERE end_time >= start_time),
n AS (SELECT *, row_number() OVER (PARTITION BY bike_id ORDER BY start_time, trip_id) AS i, count(*) OVER (PARTITION BY bike_id) AS n FROM r),
carried AS (SELECT x.b AS left_at, y.a AS brought_to FROM n x JOIN n y ON y.bike_id = x.bike_id AND y.i = x.i + 1 WHERE x.b <> y.a),
f AS (
  SELECT a AS station_id, 'departures' AS what FROM n UNION ALL SELECT b, 'arrivals' FROM n
  UNION ALL SELECT brought_to, 'carried_in' FROM carried UNION ALL SELECT left_at, 'carried_out' FROM carried
  UNION ALL SELECT a, 'first' FROM n WHERE i = 1 UNION ALL SELECT b, 'last' FROM n WHERE i = n.n)
SELECT station_id, count(*) FILTER (WHERE what = 'departures') AS departures, count(*) FILTER (WHERE what = 'arrivals') AS arrivals,
       count(*) FILTER (WHERE what = 'carried_in') AS carried_in, count(*) FILTER (WHERE what = 'carried_out') AS carried_out,
       count(*) FILTER (WHERE what = 'first') AS first_bikes, count(*) FILTER (WHERE what = 'last') AS last_bikes
FROM f GROUP BY 1"""
