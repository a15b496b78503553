"""Reading raw tables and handing typed tables between jobs."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sparkfolio.sources.schemas import RAW_SCHEMAS


#: Comma-separated text that keeps every value: quotes doubled, line breaks and outer spaces kept, null marked by a control
#: character to tell it from empty text, times to the microsecond.
TEXT_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "nullValue": "\u0001",
}


def table_path(base_dir: str, name: str) -> str:
    """Location of a table stored as ``<base_dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, base_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one raw Parquet table with its declared schema (never inferred).

    Columns are selected by name, so extra columns in the files are ignored
    and the scan reads only what the schema lists.
    """
    schema = schema or RAW_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def read_csv(spark: SparkSession, path: str, schema: T.StructType, renames: dict[str, str] | None = None,
             sep: str = ",") -> DataFrame:
    """Read text written with :data:`TEXT_OPTIONS`, whose headers may differ from ``schema`` in names and order.

    ``renames`` maps other header names to those of ``schema``.  A missing column raises an error.
    """
    header = spark.read.options(**TEXT_OPTIONS, sep=sep).csv(path).columns
    names = [(renames or {}).get(h, h) for h in header]
    declared = T.StructType([T.StructField(h, schema[n].dataType) for h, n in zip(header, names)])
    rows = spark.read.options(**TEXT_OPTIONS, sep=sep).schema(declared).csv(path)
    return rows.toDF(*names).select(*schema.names)


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Export a table as delimited text that :func:`read_csv` reads back unchanged."""
    df.write.options(**TEXT_OPTIONS, sep=sep).csv(path)


def write_new_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a table to a fresh location (never replacing anything) and return
    it read back with the same columns, which also cuts the lineage of what
    produced it."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    written = df.sparkSession.read.schema(df.schema).parquet(path)
    return written.select(*df.columns) if partition_by else written  # partition columns are read last


def write_report(report: DataFrame, path: str) -> DataFrame:
    """Write a small report table beside a job's result and log where it is."""
    logging.getLogger(__name__).info("report written to %s", path)
    return write_new_table(report, path)


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row.

    The single row is broadcast (its size is fixed at one row), so the big
    side is never shuffled for it.
    """
    from pyspark.sql import functions as F

    key = "__one"
    return df.withColumn(key, F.lit(0)).join(F.broadcast(one_row.withColumn(key, F.lit(0))), key).drop(key)
