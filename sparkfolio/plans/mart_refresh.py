"""Keeps the store-day mart published while sales arrive in deliveries that restate some days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.plans.retail import clean_sales, mart_steps, wide_rows
from sparkfolio.sources.published import find_version, publish_parts, read_published
from sparkfolio.sources.tables import attach_row

PART = "sale_month"  # the mart is published in calendar months


def refresh_mart(spark: SparkSession, folder: str, sales: DataFrame, shops: DataFrame, events: DataFrame,
                 holidays: DataFrame) -> DataFrame:
    """Publish the next version of the mart in ``folder``: delivered days replace the same days published before.

    Only the months that hold delivered days are written again.  An empty delivery publishes nothing new to read, but still
    counts as a version.  Later jobs read the mart with :func:`sparkfolio.sources.published.read_published` and can pass it
    to the retail KPIs.  Returns one row, read back from the published mart: version, mart_rows, replaced_rows (rows of the
    version before on delivered days) and revenue.
    """
    days = sales.select("sale_date").distinct()
    month = F.date_format("sale_date", "yyyy-MM")
    months = [r[0] for r in days.select(month).distinct().collect()]  # a few per year
    rows = wide_rows(mart_steps(clean_sales(sales), shops, events, holidays)["holidays"])
    before = find_version(spark, folder)
    if before:
        rows = rows.unionByName(read_published(spark, folder, before.version, months).join(days, "sale_date", "left_anti"))
    version = publish_parts(rows.withColumn(PART, month), folder, PART, months)
    report = read_published(spark, folder, version).agg(
        F.count(F.lit(1)).alias("mart_rows"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
    replaced = F.lit(0).cast("long").alias("replaced_rows")
    if before:
        old = read_published(spark, folder, before.version, months).join(days, "sale_date", "left_semi")
        report = attach_row(report, old.agg(F.count(F.lit(1)).alias("replaced_rows")))
        replaced = F.col("replaced_rows")
    return report.select(F.lit(version).alias("version"), "mart_rows", replaced, "revenue")
