"""Data-quality profiles: shape, nulls, duplicates, cardinality, key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _is_missing(df: DataFrame, c: str):
    col = F.col(c)
    dtype = df.schema[c].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column in schema order: type, rows, non-null and null
    counts (NaN counts as null), all from one aggregation pass."""
    cols = df.columns
    one = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count_if(_is_missing(df, c)).alias(f"__null_{i}") for i, c in enumerate(cols)])
    return one.select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                 F.lit(df.schema[c].dataType.simpleString()).alias("data_type"), F.col("__rows").alias("rows"),
                 (F.col("__rows") - F.col(f"__null_{i}")).alias("non_null"), F.col(f"__null_{i}").alias("nulls"))
        for i, c in enumerate(cols)])).alias("r")).select(F.lit(table_name).alias("table_name"), "r.*")


def duplicate_count(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows (nulls equal) and extra copies of a table."""
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    both = copies.agg(F.coalesce(F.sum("__copies"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return both.select(F.lit(table_name).alias("table_name"), "rows", "distinct_rows",
                       (F.col("rows") - F.col("distinct_rows")).alias("extra_copies"))


def cardinality(df: DataFrame, table_name: str) -> DataFrame:
    """Distinct non-null values per column, and constant / binary flags.

    Columns are unpivoted to (column, value) text pairs and de-duplicated
    with one shuffle, instead of one distinct aggregate per column.
    """
    cols = df.columns
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in cols])).alias("p")
    ).select("p.*")
    per = long.groupBy("column_name", "v").agg(F.lit(1).alias("__one")).groupBy("column_name").agg(
        F.count("v").alias("distinct_values"), F.max(F.col("v").isNull()).alias("has_null"))
    return per.select(F.lit(table_name).alias("table_name"), "column_name", "distinct_values", "has_null",
                      (F.col("distinct_values") <= 1).alias("constant"), (F.col("distinct_values") == 2).alias("binary"))


def key_conflicts(df: DataFrame, keys: list[str], attr: str) -> DataFrame:
    """Keys carrying more than one distinct non-null value of ``attr``."""
    per = df.where(F.col(attr).isNotNull()).groupBy(*keys).agg(F.count_distinct(attr).alias("value_count"))
    return per.where(F.col("value_count") > 1)
