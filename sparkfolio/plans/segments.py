"""Segmentation of stores and of their trading days: k-means on min-max scaled profiles, and the
elbow curve used to choose the number of segments.

Profiles (one row per store, or per store and day) are written once, and every
pass over them serves all starts and all numbers of clusters.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import PCA, OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfolio.operators.kmeans import kmeans_from_many_starts, nearest_centre
from sparkfolio.plans.retail import load_mart
from sparkfolio.session import run_folder
from sparkfolio.sources.tables import attach_row, write_new_table, write_report

PROFILE = ["revenue", "units", "staff", "skus", "tills", "self_checkouts"]
#: What a trading day is known by: sums, means and largest values of its rows, and labels.
DAY_SUMS = ["units", "revenue", "skus_added", "skus_removed"]
DAY_MEANS = ["price_var_up", "price_var_down"]
DAY_PEAKS = ["staff", "skus", "tills", "self_checkouts", "event_count"]
DAY_NUMBERS = [*DAY_SUMS, *DAY_MEANS, *DAY_PEAKS]
DAY_LABELS = ["store_id", "city", "region", "opens_at", "closes_at", "holiday_description", "holiday_fixed", "year", "month"]


def store_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles of whole stores, also as a feature vector."""
    return VectorAssembler(inputCols=PROFILE, outputCol="features").transform(profiles(load_mart(spark, base_dir), ["store_id"]))


def profiles(mart: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: summed revenue and units, largest staff, skus, tills and
    self-checkouts; nulls as 0; each feature min-max scaled over all keys."""
    per = mart.where(F.col("store_id").isNotNull()).groupBy(*keys).agg(
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"), F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
        *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in PROFILE[2:]])
    return scale(per, PROFILE).select(*keys, *PROFILE)


def scale(df: DataFrame, columns: list[str]) -> DataFrame:
    """Columns without nulls min-max scaled over all rows; constant ones become 0."""
    span = df.agg(*[F.min(c).alias(f"{c}__lo") for c in columns], *[F.max(c).alias(f"{c}__hi") for c in columns])
    scaled = {c: F.when(F.col(f"{c}__hi") == F.col(f"{c}__lo"), F.lit(0.0)).otherwise(
        (F.col(c) - F.col(f"{c}__lo")) / (F.col(f"{c}__hi") - F.col(f"{c}__lo"))).cast("double") for c in columns}
    return attach_row(df, span).withColumns(scaled).select(*df.columns)


def day_profiles(mart: DataFrame) -> DataFrame:
    """Numbers (scaled) and labels of every store-day; ``store`` and ``day`` name it."""
    per = mart.where(F.col("store_id").isNotNull()).groupBy(F.col("store_id").alias("store"), F.col("sale_date").alias("day")).agg(
        *[F.coalesce(how(c), F.lit(0)).cast("double").alias(c)
          for how, columns in ((F.sum, DAY_SUMS), (F.avg, DAY_MEANS), (F.max, DAY_PEAKS)) for c in columns],
        *[F.max(c).alias(c) for c in DAY_LABELS])
    return scale(per, DAY_NUMBERS)


def number_levels(df: DataFrame, labels: list[str]) -> tuple[DataFrame, dict[str, int]]:
    """Labels as places of ones: all levels but the smallest have a place, the smallest gets the number after the last.

    Null is a level and the smallest.  Also returns the number of places of each label.  The sorted levels of all labels, a
    few per store, are one row that every row of ``df`` meets.
    """
    levels = df.agg(*[F.array_sort(F.collect_set(c)).alias(f"{c}__levels") for c in labels],
                    *[F.count_if(F.col(c).isNull()).alias(f"{c}__nulls") for c in labels])
    dropped = {c: F.when(F.col(f"{c}__nulls") > 0, F.lit(0)).otherwise(F.lit(1)) for c in labels}
    sizes = levels.select(*[F.greatest(F.size(f"{c}__levels") - dropped[c], F.lit(0)).alias(c) for c in labels]).first().asDict()
    place = {c: F.coalesce(F.array_position(f"{c}__levels", F.col(c)), F.lit(0)) - F.when(F.col(c).isNull(), F.lit(0)).otherwise(dropped[c])
             for c in labels}
    numbered = {c: F.when(place[c] == 0, F.lit(sizes[c])).otherwise(place[c] - 1).cast("int") for c in labels}
    return attach_row(df, levels).withColumns(numbered).select(*df.columns), sizes


def principal_components(points: DataFrame, keys: list[str], numbers: list[str], labels: list[str]) -> DataFrame:
    """(keys, pc1, pc2): rows projected onto the first two principal components, about their mean."""
    ones = [f"{c}__ones" for c in labels]
    wide = OneHotEncoder(inputCols=labels, outputCols=ones).fit(points).transform(points)
    vectors = VectorAssembler(inputCols=[*numbers, *ones], outputCol="features").transform(wide)
    projected = PCA(k=2, inputCol="features", outputCol="pc").fit(vectors).transform(vectors)
    pc = projected.select(*keys, vector_to_array("pc").alias("pc")).select(*keys, *[F.col("pc")[i].alias(f"pc{i + 1}") for i in (0, 1)])
    mean = pc.agg(F.avg("pc1").alias("mean1"), F.avg("pc2").alias("mean2"))
    return attach_row(pc, mean).select(*keys, *[(F.col(f"pc{i}") - F.col(f"mean{i}")).alias(f"pc{i}") for i in (1, 2)])


def segment(points: DataFrame, keys: list[str], numbers: list[str] = PROFILE, labels: dict[str, int] | None = None, k_max: int = 6,
            starts: int = 10) -> DataFrame:
    """(keys, cluster): the tightest of several starts, clusters numbered from 0 in order of their first row."""
    k = max(1, min(k_max, points.select(*numbers, *(labels or {})).distinct().limit(k_max).count()))
    best = min(kmeans_from_many_starts(points, numbers, [k] * starts, labels=labels),
               key=lambda c: (c.unused, c.cost)) if points.take(1) else None
    if best is None:
        return points.select(*keys, F.lit(0).alias("cluster"))
    named = points.select(*keys, nearest_centre(numbers, best.centres, labels).alias("raw"))
    first = named.groupBy("raw").agg(F.min(F.struct(*keys)).alias("__first"))  # a row for each cluster
    labels = first.select("raw", (F.row_number().over(Window.orderBy("__first")) - 1).cast("int").alias("cluster"))
    return named.join(F.broadcast(labels), "raw").select(*keys, "cluster")


def store_segmentation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six store segments; the (store, cluster) table is written for the forecast job."""
    folder = run_folder(spark, "store_segmentation")
    points = write_new_table(store_profiles(spark, base_dir), f"{folder}/profiles")
    return write_new_table(segment(points, ["store_id"]), f"{folder}/clusters")


def store_day_segmentation(spark: SparkSession, base_dir: str, mart: DataFrame | None = None) -> DataFrame:
    """Six kinds of trading days, by sales, prices, events, store and calendar.

    The first two principal components of the days are written beside the clusters, for plotting them.
    """
    folder, keys = run_folder(spark, "store_day_segmentation"), ["store", "day"]
    days = write_new_table(day_profiles(mart or load_mart(spark, base_dir)), f"{folder}/days")
    numbered, places = number_levels(days, DAY_LABELS)
    points = write_new_table(numbered, f"{folder}/points")
    labels = {c: n for c, n in places.items() if n}  # a label with one level tells nothing
    clusters = write_new_table(segment(points, keys, DAY_NUMBERS, labels), f"{folder}/clusters")
    if labels and points.take(1):
        write_report(principal_components(points, keys, DAY_NUMBERS, list(labels)), f"{folder}/components")
    return clusters.select(F.col("store").alias("store_id"), F.col("day").alias("sale_date"), "cluster")


def store_elbow(spark: SparkSession, base_dir: str, k_max: int = 30, starts: int = 2) -> DataFrame:
    """Within-cluster sum of squares for k = 1 .. min(k_max, stores); all fits share their passes."""
    points = write_new_table(store_profiles(spark, base_dir), f"{run_folder(spark, 'store_elbow')}/profiles")
    most = min(k_max, points.count())
    distinct = points.select(*PROFILE).distinct().limit(most + 1).count()
    sizes = [k for k in range(1, min(most, distinct) + 1) for _ in range(starts if k > 1 else 1)]
    cost: dict[int, float] = dict.fromkeys(range(1, most + 1), 0.0)  # as many clusters as points leave no distance
    for k, found in zip(sizes, kmeans_from_many_starts(points, PROFILE, sizes) if sizes else []):
        cost[k] = min(cost[k] or np.inf, found.cost)
    return spark.createDataFrame(sorted(cost.items()), "k int, wcss double")
