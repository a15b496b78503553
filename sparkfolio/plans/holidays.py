"""The stores' holiday calendar, corrected by ordered overwrites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.functions.text import clean_text
from sparkfolio.operators.corrections import Correction, apply_corrections, change_counts
from sparkfolio.session import run_folder
from sparkfolio.sources.tables import read_raw, write_new_table, write_report

CORPUS_CHRISTI = ["2020-06-11", "2021-06-03", "2022-06-16", "2023-06-08", "2024-05-30"]  # the movable feast, one day a year
LOCAL_FEASTS = {"06-24": "Dia de São João", "06-13": "Dia de Santo António"}  # municipal holidays by month and day
FEAST_YEARS = range(2020, 2025)  # years whose municipal holidays are renamed
CLOSING_DAYS = [f"{year}-{day}" for year in range(2021, 2024) for day in ("01-01", "12-25")]  # closed unless something was sold


def on_days(column: str, days: list[str]) -> Column:
    return F.col(column).isin([F.to_date(F.lit(day)) for day in days])


def calendar_corrections() -> list[Correction]:
    """What is wrong in the calendar whatever the stores sold: moved dates, local names and closing days."""
    in_its_year = F.coalesce(*[F.when(F.year("holiday_date") == int(day[:4]), F.to_date(F.lit(day))) for day in CORPUS_CHRISTI])
    moved = (F.col("description") == "Corpo de Deus") & in_its_year.isNotNull()
    renamed = [Correction(name, "description", on_days("holiday_date", [f"{y}-{day}" for y in FEAST_YEARS]), F.lit(name))
               for day, name in LOCAL_FEASTS.items()]
    return [Correction("Corpo de Deus", "holiday_date", moved, in_its_year), *renamed,
            Correction("closed", "kind", on_days("holiday_date", CLOSING_DAYS), F.lit("fechado"))]


def correct_holidays(holidays: DataFrame, sales: DataFrame) -> tuple[DataFrame, list[str]]:
    """Corrected holiday rows, repeats included, and the names of the corrections in their order.

    Only sales of the closing days are read, and they shrink to one row per store and day before the join.
    """
    cleaned = holidays.withColumns({"store_name": clean_text("store_name"), "description": clean_text("description"),
                                    "kind": F.lower("kind")})
    fixed = calendar_corrections()
    sold = sales.where(on_days("sale_date", CLOSING_DAYS)).select(
        clean_text("store_name").alias("store_name"), F.col("sale_date").alias("holiday_date")).distinct()
    known = apply_corrections(cleaned, fixed).join(sold.withColumn("sold", F.lit(True)), ["store_name", "holiday_date"], "left")
    opened = Correction("open", "kind", F.col("sold"), F.lit("aberto"))
    return apply_corrections(known, [opened]).drop("sold"), [c.name for c in (*fixed, opened)]


def holiday_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corrected holiday calendar, one row per distinct holiday of a store.

    The corrected rows are written once, each with the corrections that changed it, beside a report of the rows that each
    correction changed.
    """
    folder = run_folder(spark, "holiday_calendar")
    holidays = read_raw(spark, base_dir, "store_holidays")
    corrected, names = correct_holidays(holidays, read_raw(spark, base_dir, "section_sales"))
    written = write_new_table(corrected, f"{folder}/holidays")
    write_report(change_counts(written, names), f"{folder}/changes")
    return written.select(*holidays.columns).distinct()
