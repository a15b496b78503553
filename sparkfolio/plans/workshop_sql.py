"""DuckDB SQL stating what the workshop jobs return."""

from sparkfolio.plans.retail_sql import WS, _clean, _strip


def _plain(col: str) -> str:
    """Plain decimal text truncated toward zero; anything else 0."""
    s = _strip(col)
    return (f"coalesce(CASE WHEN regexp_matches({s}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') "
            f"THEN trunc(CAST({s} AS DOUBLE))::BIGINT END, 0)")


def _amount(col: str) -> str:
    return f"TRY_CAST(replace(regexp_replace({col}, '€|{WS}', '', 'g'), ',', '.') AS DOUBLE)"


def _yy(col: str) -> str:
    s = _strip(col)
    return (f"CASE WHEN regexp_matches({s}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2}}$') THEN "
            f"try_strptime(split_part({s}, '/', 1) || '-' || split_part({s}, '/', 2) || '-' || "
            f"CAST(CASE WHEN split_part({s}, '/', 3)::INT >= 69 THEN 1900 ELSE 2000 END + split_part({s}, '/', 3)::INT AS VARCHAR),"
            f" '%d-%m-%Y')::DATE END")


def _iso(col: str) -> str:
    return f"try_strptime({_strip(col)}, '%Y-%m-%d')::DATE"


_AMOUNTS = ["parts_estimate_eur", "body_metal_labor_estimate_eur", "paint_labor_estimate_eur",
            "paint_material_estimate_eur", "supplementary_material_estimate_eur"]
_HOURS = ["body_metal_labor_hours", "paint_labor_hours", "body_metal_labor_hours_estimate", "paint_labor_hours_estimate"]

REPAIRS_TYPED_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM repairs),
c AS (SELECT repair_id, {_clean('brand')} AS brand, {_clean('model')} AS model, {_clean('workshop')} AS workshop,
             {_clean('status')} AS status, {_clean('immobilized')} AS immobilized_t,
             {_clean('situation_point')} AS situation_point,
             {_iso('creation_date')} AS creation_date, {_iso('appraisal_date')} AS appraisal_date,
             {_iso('repair_authorization_date')} AS repair_authorization_date,
             {_iso('repair_scheduling_date')} AS repair_scheduling_date,
             {_yy('start_repair_date')} AS start_raw, {_yy('end_repair_date')} AS end_raw,
             DATE '1900-01-01' + CAST(towing_date AS INTEGER) AS towing_date,
             {_plain('kms')} AS kms, {_plain('repair_time')} AS repair_time,
             {_plain('days_delay_without_weekends')} AS days_delay_without_weekends,
             {", ".join(f"{_amount(c)} AS {c}" for c in _AMOUNTS + _HOURS)}
      FROM d),
s AS (SELECT *, coalesce(start_raw, repair_scheduling_date) AS start_repair_date FROM c)
SELECT repair_id, brand, model, workshop, status,
       CASE WHEN lower(immobilized_t) = 'sim' THEN true WHEN lower(immobilized_t) = 'não' THEN false END AS immobilized,
       situation_point, creation_date, appraisal_date, repair_authorization_date, repair_scheduling_date,
       start_repair_date, coalesce(end_raw, start_repair_date + CAST(repair_time AS INTEGER)) AS end_repair_date,
       towing_date, towing_date IS NOT NULL AS towed, kms, repair_time, days_delay_without_weekends,
       days_delay_without_weekends > 0 AS delayed, {", ".join(_AMOUNTS + _HOURS)}
FROM s"""

_T = f"WITH t AS ({REPAIRS_TYPED_SQL})"

REPAIR_BILLING_SPLIT_SQL = f"""{_T},
l AS ({" UNION ALL ".join(f"SELECT workshop, '{n}' AS component, {c} AS amount FROM t" for n, c in
                          zip(["parts", "body_metal_labor", "paint_labor", "paint_material", "supplementary_material"],
                              _AMOUNTS))}),
a AS (SELECT workshop, component, coalesce(sum(amount), 0) AS amount FROM l GROUP BY 1, 2
      UNION ALL SELECT NULL, component, coalesce(sum(amount), 0) FROM l GROUP BY 2)
SELECT workshop, component, amount,
       100.0 * amount / nullif(sum(amount) OVER (PARTITION BY workshop), 0) AS share_pct FROM a"""

REPAIR_HOURS_ESTIMATE_VS_REAL_SQL = f"""{_T},
l AS (SELECT workshop, 'body_metal' AS kind, body_metal_labor_hours_estimate AS est, body_metal_labor_hours AS real FROM t
      UNION ALL SELECT workshop, 'paint', paint_labor_hours_estimate, paint_labor_hours FROM t)
SELECT workshop, kind, count(*) AS repairs, sum(est) AS estimated_hours, sum(real) AS real_hours,
       sum(real) / nullif(sum(est), 0) AS ratio, avg(real - est) AS mean_difference
FROM l WHERE est IS NOT NULL AND real IS NOT NULL GROUP BY 1, 2"""

REPAIR_STAGE_LEAD_TIMES_SQL = f"""{_T},
l AS (SELECT workshop, 'creation_to_appraisal' AS stage, appraisal_date - creation_date AS days FROM t
      UNION ALL SELECT workshop, 'appraisal_to_authorization', repair_authorization_date - appraisal_date FROM t
      UNION ALL SELECT workshop, 'authorization_to_scheduling', repair_scheduling_date - repair_authorization_date FROM t
      UNION ALL SELECT workshop, 'scheduling_to_start', start_repair_date - repair_scheduling_date FROM t
      UNION ALL SELECT workshop, 'start_to_end', end_repair_date - start_repair_date FROM t)
SELECT workshop, stage, count(*) AS repairs, avg(days) AS mean_days, CAST(min(days) AS INTEGER) AS min_days,
       CAST(max(days) AS INTEGER) AS max_days FROM l WHERE days IS NOT NULL GROUP BY 1, 2"""

REPAIR_START_PUNCTUALITY_SQL = f"""{_T},
p AS (SELECT workshop, CASE WHEN start_repair_date < repair_scheduling_date THEN 'early'
                            WHEN start_repair_date = repair_scheduling_date THEN 'on time' ELSE 'late' END AS punctuality,
             count(*) AS repairs FROM t WHERE repair_scheduling_date IS NOT NULL GROUP BY 1, 2)
SELECT workshop, punctuality, repairs, round(100.0 * repairs / sum(repairs) OVER (PARTITION BY workshop), 2) AS share_pct
FROM p"""

REPAIR_DELAY_RATES_SQL = f"""{_T},
l AS (SELECT 'workshop' AS dimension, workshop AS level, delayed FROM t
      UNION ALL SELECT 'brand', brand, delayed FROM t),
p AS (SELECT dimension, level, count(*) AS repairs, count(*) FILTER (WHERE delayed) AS delayed FROM l GROUP BY 1, 2)
SELECT dimension, level, repairs, delayed, round(100.0 * delayed / repairs, 2) AS delay_rate_pct,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY delayed / repairs DESC, level) AS INTEGER) AS position
FROM p"""

REPAIR_BUSINESS_DUE_DATES_SQL = f"""{_T},
s AS (SELECT *, CASE isodow(start_repair_date) WHEN 6 THEN start_repair_date + 2 WHEN 7 THEN start_repair_date + 1
                 ELSE start_repair_date END AS day1 FROM t WHERE repair_time >= 1),
k AS (SELECT *, (repair_time - 1) // 5 AS weeks, (repair_time - 1) % 5 AS rest, isodow(day1) - 1 AS wd FROM s)
SELECT repair_id, start_repair_date, repair_time,
       day1 + CAST(weeks * 7 + CASE WHEN wd + rest >= 5 THEN rest + 2 ELSE rest END AS INTEGER) AS due_date,
       end_repair_date,
       end_repair_date > day1 + CAST(weeks * 7 + CASE WHEN wd + rest >= 5 THEN rest + 2 ELSE rest END AS INTEGER) AS late_finish
FROM k"""

_TEXT = ["brand", "model", "workshop", "status", "immobilized", "situation_point", "creation_date", "appraisal_date",
         "repair_authorization_date", "repair_scheduling_date", "start_repair_date", "end_repair_date", "kms",
         "repair_time", "days_delay_without_weekends", *_AMOUNTS, *_HOURS]

REPAIR_TEXT_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS non_null, count(*) FILTER (WHERE regexp_matches({c}, '^{WS}')) AS leading, "
    f"count(*) FILTER (WHERE regexp_matches({c}, '{WS}$')) AS trailing, "
    f"count(*) FILTER (WHERE regexp_matches({c}, '{WS}{{2}}')) AS doubled FROM repairs" for c in _TEXT)
