"""DuckDB SQL stating what the clinical jobs return."""

from sparkfolio.plans.retail_sql import _strip

PATIENT_AGES_SQL = """
SELECT patient_id, birth_date, coalesce(death_date, DATE '2020-04-05') AS age_date,
       CAST(CASE WHEN floor((coalesce(death_date, DATE '2020-04-05') - birth_date) / 365.25) = -1 THEN 0
            ELSE floor((coalesce(death_date, DATE '2020-04-05') - birth_date) / 365.25) END AS INTEGER) AS age,
       death_date IS NOT NULL AS deceased
FROM patients"""

CONDITION_DURATIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM diagnoses),
j AS (SELECT d.*, coalesce(p.death_date, d.stop_date) AS end_date,
             coalesce(p.death_date, d.stop_date) - d.start_date AS days FROM d JOIN patients p USING (patient_id))
SELECT patient_id, code, description, start_date, end_date, CAST(days AS INTEGER) AS duration_days,
       CAST(CASE WHEN days > 365 THEN floor(days / 365.25) END AS INTEGER) AS whole_years,
       CASE WHEN days IS NULL THEN NULL ELSE coalesce(CASE WHEN days > 365 THEN floor(days / 365.25) END, 0) > 1 END AS chronic
FROM j"""

CONDITION_DURATION_MEANS_SQL = f"""WITH c AS ({CONDITION_DURATIONS_SQL}),
m AS (SELECT description, round(avg(duration_days), 0) AS mean_days, count(DISTINCT patient_id) AS patients,
             count(*) FILTER (WHERE duration_days IS NULL) AS open_cases FROM c GROUP BY 1)
SELECT description, mean_days, CAST(CASE WHEN mean_days > 365 THEN floor(mean_days / 365.25) END AS BIGINT) AS mean_years,
       patients, open_cases FROM m"""

TOP_CHRONIC_PATIENTS_SQL = f"""WITH c AS ({CONDITION_DURATIONS_SQL}),
k AS (SELECT patient_id, count(DISTINCT description) AS chronic_conditions FROM c WHERE chronic GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY chronic_conditions DESC, patient_id) AS position FROM k)
SELECT CAST(position AS INTEGER) AS position, r.patient_id, p.first_name, p.last_name, chronic_conditions
FROM r LEFT JOIN patients p USING (patient_id) WHERE position <= 10"""

BMI_REPORT_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM observations),
m AS (SELECT patient_id, obs_date, code, TRY_CAST({_strip('value')} AS DOUBLE) AS v FROM o),
h AS (SELECT patient_id, obs_date, v AS height_cm FROM m WHERE code = 'OB-HT' AND v IS NOT NULL),
w AS (SELECT patient_id, obs_date, v AS weight_kg FROM m WHERE code = 'OB-WT' AND v IS NOT NULL),
p AS (SELECT h.patient_id, h.obs_date, height_cm, weight_kg, round(weight_kg / pow(height_cm / 100.0, 2), 1) AS bmi
      FROM h JOIN w USING (patient_id, obs_date)),
c AS (SELECT *, CASE WHEN bmi < 18.5 THEN 'underweight' WHEN bmi < 25 THEN 'healthy' WHEN bmi < 30 THEN 'overweight'
                     WHEN bmi < 40 THEN 'obese' ELSE 'severely obese' END AS bmi_class FROM p),
s AS (SELECT avg(bmi) AS mu, stddev_samp(bmi) AS sd FROM c)
SELECT patient_id, obs_date, height_cm, weight_kg, bmi, bmi_class,
       CASE WHEN bmi_class <> 'healthy' THEN bmi >= mu - 3 * sd AND bmi <= mu + 3 * sd END AS within_3sd
FROM c, s"""

CONDITION_CODE_CONFLICTS_SQL = f"""
WITH l AS (SELECT 'diagnosis_code' AS "check", CAST(code AS VARCHAR) AS key_value, description AS v FROM diagnoses
           UNION ALL
           SELECT 'holiday_kind', CAST(store_id AS VARCHAR) || '|' || {_strip('store_name')} || '|' ||
                  strftime(holiday_date, '%Y-%m-%d'), kind FROM store_holidays),
g AS (SELECT "check", key_value, list_sort(list(DISTINCT v)) AS vals FROM l WHERE v IS NOT NULL GROUP BY 1, 2)
SELECT "check", key_value, CAST(len(vals) AS BIGINT) AS value_count, array_to_string(vals, ' | ') AS "values"
FROM g WHERE len(vals) > 1"""

PATIENTS_SHARING_NAME_SQL = f"""
WITH p AS (SELECT *, {_strip('first_name')} AS f, {_strip('last_name')} AS l FROM patients),
c AS (SELECT f, l, count(*) AS name_count FROM p GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT patient_id, first_name, last_name, birth_date, name_count FROM p JOIN c USING (f, l)"""

PATIENT_POPULATION_SQL = """WITH p AS (SELECT *, CASE WHEN years = -1 THEN 0 ELSE years END AS age FROM (
      SELECT *, floor((coalesce(death_date, DATE '2020-04-05') - birth_date) / 365.25) AS years FROM patients)),
d AS (SELECT 'all' AS dimension, 'all' AS level, * FROM p UNION ALL SELECT 'gender', gender, * FROM p
      UNION ALL SELECT 'ethnicity', ethnicity, * FROM p UNION ALL SELECT 'race', race, * FROM p)
SELECT dimension, level, count(*) AS patients, 100.0 * count(*) / (SELECT count(*) FROM patients) AS share_pct,
       count(death_date) AS deceased, count(*) FILTER (WHERE death_date < birth_date) AS death_before_birth,
       CAST(min(age) AS INTEGER) AS min_age, CAST(max(age) AS INTEGER) AS max_age, avg(age) AS mean_age,
       median(age) AS median_age
FROM d GROUP BY 1, 2"""

COMORBID_CONDITIONS_SQL = """
WITH d AS (SELECT patient_id, code, min(start_date) AS since FROM diagnoses WHERE patient_id IN (SELECT patient_id FROM patients) GROUP BY 1, 2),
k AS (SELECT code, count(*) AS n FROM d GROUP BY 1),
p AS (SELECT a.code AS code_a, b.code AS code_b, count(*) AS patients_both, count(*) FILTER (WHERE a.since < b.since) AS a_first,
             count(*) FILTER (WHERE b.since < a.since) AS b_first
      FROM d a JOIN d b ON a.patient_id = b.patient_id AND a.code < b.code GROUP BY 1, 2),
e AS (SELECT p.*, ka.n AS patients_a, kb.n AS patients_b, ka.n * kb.n / (SELECT count(*) FROM patients)::DOUBLE AS expected
      FROM p JOIN k ka ON ka.code = code_a JOIN k kb ON kb.code = code_b)
SELECT code_a, code_b, patients_a, patients_b, patients_both, expected, patients_both / expected AS lift, a_first, b_first FROM e"""

INFECTION_SEVERITY_SQL = """
WITH i AS (SELECT patient_id, min(start_date) AS infected_on FROM diagnoses WHERE code = 41100 GROUP BY 1),
p AS (SELECT i.*, birth_date, death_date,
        (SELECT max(stop_date) FROM diagnoses d WHERE d.patient_id = i.patient_id AND d.code = 41100 AND d.start_date = i.infected_on) AS well_on,
        (SELECT count(DISTINCT code) FROM diagnoses d WHERE d.patient_id = i.patient_id AND d.code <> 41100
           AND i.infected_on - d.start_date >= 731 AND (d.stop_date IS NULL OR d.stop_date >= i.infected_on)) AS n
      FROM i JOIN patients USING (patient_id))
SELECT CAST(n AS INTEGER) AS chronic_conditions, count(*) AS patients, count(*) FILTER (WHERE death_date >= infected_on) AS deaths,
       100.0 * count(*) FILTER (WHERE death_date >= infected_on) / count(*) AS death_pct,
       avg((infected_on - birth_date) / 365.25) AS mean_age, avg(well_on - infected_on) AS mean_days_ill
FROM p GROUP BY 1"""
