"""Clinical jobs against their SQL statements."""

from __future__ import annotations

import pytest

from sparkfolio.plans import clinical, clinical_sql
from tests.compare import assert_same_rows

CASES = [
    ("patient_ages", clinical.patient_ages, clinical_sql.PATIENT_AGES_SQL),
    ("patient_population", clinical.patient_population, clinical_sql.PATIENT_POPULATION_SQL),
    ("condition_durations", clinical.condition_durations, clinical_sql.CONDITION_DURATIONS_SQL),
    ("condition_duration_means", clinical.condition_duration_means, clinical_sql.CONDITION_DURATION_MEANS_SQL),
    ("top_chronic_patients", clinical.top_chronic_patients, clinical_sql.TOP_CHRONIC_PATIENTS_SQL),
    ("bmi_report", clinical.bmi_report, clinical_sql.BMI_REPORT_SQL),
    ("condition_code_conflicts", clinical.condition_code_conflicts, clinical_sql.CONDITION_CODE_CONFLICTS_SQL),
    ("patients_sharing_name", clinical.patients_sharing_name, clinical_sql.PATIENTS_SHARING_NAME_SQL),
    ("comorbid_conditions", clinical.comorbid_conditions, clinical_sql.COMORBID_CONDITIONS_SQL),
    ("infection_severity", clinical.infection_severity, clinical_sql.INFECTION_SEVERITY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf, duck, name, job, sql):
    assert_same_rows(job(spark, sf), duck, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, name, job, sql):
    assert_same_rows(job(spark, odd), duck_odd, sql)


def test_chronic_threshold(spark):
    days = spark.createDataFrame([(d,) for d in (365, 366, 730, 731, None)], "d int")
    got = days.select(clinical.whole_years(days.d).alias("y")).collect()
    assert [r.y for r in got] == [None, 1, 1, 2, None]
