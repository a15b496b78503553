"""City comparison of store sales: periodic series, best and worst stores,
and one-sample tests of a store's mean daily revenue.

Sales are matched to shops on (section_id, cleaned store_name); unmatched
rows are left out.  Every aggregation is partial before its shuffle; the
tests run their tail probabilities on the per-store aggregate only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfolio.functions.dates import week_monday
from sparkfolio.operators.distributions import normal_sf_col, t_sf_col
from sparkfolio.plans.retail import clean_sales, clean_shops
from sparkfolio.session import run_folder
from sparkfolio.sources.tables import read_raw, write_new_table

TARGET_MEAN = 34000.0  # daily revenue the tests compare a store's mean with
ALPHA = 0.05


def matched_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned distinct sales with their shop's store and city.

    Both sides grow with the chain, and sales that compress well look small enough to broadcast, so neither side is.
    """
    sales = clean_sales(read_raw(spark, base_dir, "section_sales"))
    shops = clean_shops(read_raw(spark, base_dir, "shops")).select("section_id", "store_name", "store_id", "city")
    return sales.join(shops.hint("merge"), ["section_id", "store_name"], "inner")


def city_monthly_revenue(spark: SparkSession, base_dir: str, sales: DataFrame | None = None) -> DataFrame:
    """Monthly and ISO-weekly revenue, units and selling stores per city.

    Each row is exploded into its month and its week once, so both series
    come from a single aggregation (one shuffle).
    """
    m = sales or matched_sales(spark, base_dir)
    periods = m.select(
        "city", "store_id", "revenue", "units",
        F.explode(F.array(
            F.struct(F.lit("month").alias("grain"), F.trunc("sale_date", "month").alias("period")),
            F.struct(F.lit("week").alias("grain"), week_monday("sale_date").alias("period")),
        )).alias("p"),
    ).select("city", "store_id", "revenue", "units", "p.grain", "p.period")
    return periods.groupBy("city", "grain", "period").agg(
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
        F.count_distinct("store_id").alias("store_count"),
    )


def city_store_extremes(spark: SparkSession, base_dir: str, k: int = 3, sales: DataFrame | None = None) -> DataFrame:
    """The k best and k worst stores by total revenue in each city."""
    per = (sales or matched_sales(spark, base_dir)).groupBy("city", "store_id").agg(F.sum("revenue").alias("revenue"))
    best = per.withColumn(
        "position", F.row_number().over(Window.partitionBy("city").orderBy(F.desc_nulls_last("revenue"), "store_id"))
    ).withColumn("side", F.lit("best"))
    worst = per.withColumn(
        "position", F.row_number().over(Window.partitionBy("city").orderBy(F.asc_nulls_last("revenue"), "store_id"))
    ).withColumn("side", F.lit("worst"))
    both = best.unionByName(worst).where(F.col("position") <= k)
    return both.select("city", "side", F.col("position").cast("int"), "store_id", "revenue")


def store_daily_moments(spark: SparkSession, base_dir: str, sales: DataFrame | None = None) -> DataFrame:
    """Per store: days, mean and sample deviation of daily revenue.

    A day counts when at least one section has a revenue value.
    """
    days = (sales or matched_sales(spark, base_dir)).groupBy("store_id", "sale_date").agg(F.sum("revenue").alias("rev"))
    return days.where(F.col("rev").isNotNull()).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rev").alias("mean"), F.stddev_samp("rev").alias("sd")
    ).where(F.col("n") >= 2)


def store_mean_z_test(spark: SparkSession, base_dir: str, mu: float = TARGET_MEAN, sales: DataFrame | None = None) -> DataFrame:
    """One-sided z-test per store: is mean daily revenue greater than ``mu``?"""
    mom = store_daily_moments(spark, base_dir, sales)
    z = F.when(F.col("sd") > 0, (F.col("mean") - F.lit(mu)) / (F.col("sd") / F.sqrt("n")))
    out = mom.withColumn("z", z).withColumn("p_value", F.when(F.col("z").isNotNull(), normal_sf_col(F.col("z"))))
    return out.select("store_id", "n", "mean", "sd", "z", "p_value", (F.col("p_value") < ALPHA).alias("reject"))


def store_mean_t_test(spark: SparkSession, base_dir: str, mu: float = TARGET_MEAN) -> DataFrame:
    """One-sided t-test per store: is mean daily revenue greater than ``mu``?"""
    mom = store_daily_moments(spark, base_dir)
    t = F.when(F.col("sd") > 0, (F.col("mean") - F.lit(mu)) / (F.col("sd") / F.sqrt("n")))
    out = mom.withColumn("df", F.col("n") - 1).withColumn("t", t)
    out = out.withColumn("p_value", F.when(F.col("t").isNotNull(), t_sf_col(F.col("t"), F.col("df").cast("double"))))
    return out.select("store_id", "n", F.col("df").cast("long"), "t", "p_value",
                      (F.col("p_value") < ALPHA).alias("reject"))


def city_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """City report as one long table: best and worst stores, best and worst
    days per city, monthly and weekly totals, and the per-store tests.

    The matched sales are written once for all parts.
    """
    m = write_new_table(matched_sales(spark, base_dir).select("store_id", "city", "sale_date", "revenue", "units"),
                        f"{run_folder(spark, 'city_comparison')}/sales")
    extremes = city_store_extremes(spark, base_dir, sales=m).select(
        F.lit("store_extremes").alias("section"), "city",
        F.concat_ws("|", "side", "position", "store_id").alias("key"),
        F.lit("revenue").alias("measure"), F.col("revenue").alias("value"))
    day = m.groupBy("city", "sale_date").agg(F.sum("revenue").alias("revenue")).where(F.col("revenue").isNotNull())
    wbest = Window.partitionBy("city").orderBy(F.desc("revenue"), "sale_date")
    wworst = Window.partitionBy("city").orderBy("revenue", "sale_date")
    days = day.withColumn("b", F.row_number().over(wbest)).withColumn("w", F.row_number().over(wworst)).where(
        "b = 1 OR w = 1").select(
        F.lit("day_extremes").alias("section"), "city",
        F.concat_ws("|", F.when(F.col("b") == 1, "best").otherwise("worst"), F.col("sale_date").cast("string"))
        .alias("key"), F.lit("revenue").alias("measure"), F.col("revenue").alias("value"))
    series = city_monthly_revenue(spark, base_dir, m).select(
        F.lit("series").alias("section"), "city", F.concat_ws("|", "grain", F.col("period").cast("string")).alias("key"),
        F.lit("revenue").alias("measure"), F.col("revenue").alias("value"))
    ztest = store_mean_z_test(spark, base_dir, sales=m).join(
        m.select("store_id", "city").distinct(), "store_id").select(
        F.lit("mean_test").alias("section"), "city", F.col("store_id").cast("string").alias("key"),
        F.lit("p_value_greater_34000").alias("measure"), F.col("p_value").alias("value"))
    return extremes.unionByName(days).unionByName(series).unionByName(ztest)
