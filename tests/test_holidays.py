"""The corrected holiday calendar and ordered overwrites."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sparkfolio.operators.corrections import CORRECTED_BY, Correction, apply_corrections, change_counts
from sparkfolio.plans import holidays, retail_sql
from sparkfolio.sources.schemas import RAW_SCHEMAS
from tests.compare import assert_same_rows


def test_matches_sql(spark, sf, duck):
    assert_same_rows(holidays.holiday_calendar(spark, sf), duck, retail_sql.HOLIDAY_CALENDAR_SQL)


def test_matches_sql_on_odd_rows(spark, odd, duck_odd):
    assert_same_rows(holidays.holiday_calendar(spark, odd), duck_odd, retail_sql.HOLIDAY_CALENDAR_SQL)


def test_each_correction_sees_the_earlier_ones(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 1), (None, None)], "name string, n long")
    steps = [Correction("a to b", "name", F.col("name") == "a", F.lit("b")),
             Correction("b is two", "n", F.col("name") == "b", F.lit(2)),
             Correction("two again", "n", F.col("n") == 2, F.lit(2))]
    got = apply_corrections(rows, steps)
    assert [(r.name, r.n, r[CORRECTED_BY]) for r in got.collect()] == [
        ("b", 2, ["a to b", "b is two"]), ("b", 2, ["b is two"]), (None, None, [])]
    assert [tuple(r) for r in change_counts(got, [s.name for s in steps]).collect()] == [
        ("a to b", 1), ("b is two", 2), ("two again", 0)]


def test_small_calendar(spark):
    """Holidays and sales are made up for the test."""
    day = dt.date
    raw = spark.createDataFrame([
        (1, "Loja  A ", day(2021, 6, 10), "Corpo de  Deus", "Aberto", "Não"),
        (1, "Loja A", day(2019, 6, 10), "Corpo de Deus", "aberto", "Não"),
        (1, "Loja A", day(2020, 6, 24), "Feriado Municipal", "aberto", "Sim"),
        (1, "Loja A", day(2022, 12, 25), "Natal", "aberto", "Sim"),
        (1, "Loja A", day(2022, 1, 1), "Ano Novo", "fechado", "Sim"),
        (1, "Loja A", day(2020, 12, 25), "Natal", "aberto", "Sim")], RAW_SCHEMAS["store_holidays"])
    sales = spark.createDataFrame([(9, " Loja A", day(2022, 1, 1), 1, 1.0, 0, 0, 0.0, 0.0)] * 2, RAW_SCHEMAS["section_sales"])
    got, names = holidays.correct_holidays(raw, sales)
    assert {(str(r.holiday_date), r.description, r.kind) for r in got.collect()} == {
        ("2021-06-03", "Corpo de Deus", "aberto"), ("2019-06-10", "Corpo de Deus", "aberto"),
        ("2020-06-24", "Dia de São João", "aberto"), ("2022-12-25", "Natal", "fechado"),
        ("2022-01-01", "Ano Novo", "aberto"), ("2020-12-25", "Natal", "aberto")}
    assert {r.correction: r.changed_rows for r in change_counts(got, names).collect()} == {
        "Corpo de Deus": 1, "Dia de São João": 1, "Dia de Santo António": 0, "closed": 1, "open": 1}
    again, _ = holidays.correct_holidays(got.select(raw.columns), sales)
    assert again.select(raw.columns).exceptAll(got.select(raw.columns)).isEmpty()
