"""Raw-table profiling and the catalog load of the raw tables."""

from __future__ import annotations

import hashlib
import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.operators.quality import cardinality, duplicate_count, table_profile
from sparkfolio.session import run_folder
from sparkfolio.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from sparkfolio.sources.tables import read_raw, write_new_table

AUDIT_SCHEMA = "table_name string, status string, row_count bigint, column_count int, column_names string, seconds double"


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def raw_table_profiles(spark: SparkSession, base_dir: str, tables: list[str] | None = None) -> DataFrame:
    """Shape and per-column type, non-null and null counts of raw tables."""
    return _union_all([table_profile(read_raw(spark, base_dir, t), t) for t in (tables or RAW_TABLES)])


def table_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile of every raw table (one row per table and column)."""
    return raw_table_profiles(spark, base_dir)


def duplicate_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows beyond the first copy of each identical row, for every raw table."""
    return _union_all([duplicate_count(read_raw(spark, base_dir, t), t) for t in RAW_TABLES])


def cardinality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct-value counts per column of every raw table."""
    return _union_all([cardinality(read_raw(spark, base_dir, t), t) for t in RAW_TABLES])


def ingest(spark: SparkSession, base_dir: str, namespace: str, tables: list[str] | None = None) -> DataFrame:
    """Load raw tables into catalog tables ``namespace.<name>``, never replacing one.

    Each source is read with its declared schema and written unchanged.  An
    existing target is reported as 'exists' and left alone; a failure is
    reported as 'failed' and the other tables go on.  Running again after a
    stop therefore loads only the missing tables.  Each attempt writes to a
    folder of its own and the table is registered once its files are whole, so
    files left by a stopped run never stand in the way.  Returns one audit row
    per source table.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    attempt = run_folder(spark, f"ingest/{namespace}")
    audit = []
    for name in tables or RAW_TABLES:
        schema = RAW_SCHEMAS[name]
        cols = [f.name for f in schema.fields]
        start = time.time()
        try:
            if spark.catalog.tableExists(name, namespace):
                audit.append((name, "exists", None, len(cols), ",".join(cols), 0.0))
                continue
            table = write_new_table(read_raw(spark, base_dir, name, schema), f"{attempt}/{name}")
            spark.catalog.createTable(f"{namespace}.{name}", f"{attempt}/{name}", "parquet", schema)
            # the count comes from the footers of the files, not from their rows
            audit.append((name, "written", table.count(), len(cols), ",".join(cols), round(time.time() - start, 3)))
        except Exception:  # one failed table never stops the others
            logging.getLogger(__name__).exception("table %s was not loaded", name)
            audit.append((name, "failed", None, len(cols), ",".join(cols), round(time.time() - start, 3)))
    return spark.createDataFrame(audit, AUDIT_SCHEMA)


def ingest_raw_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every raw table of a folder into the namespace of that folder and
    audit it; a run after a stop goes on in the same namespace."""
    return ingest(spark, base_dir, f"raw_{hashlib.sha256(base_dir.encode()).hexdigest()[:12]}")


def subscriber_id_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate subscriber ids (seven digits, hyphen, five capitals) and extract
    the number part without leading zeros."""
    s = read_raw(spark, base_dir, "subscribers").select("customer_id")
    valid = F.coalesce(F.col("customer_id").rlike(r"^[0-9]{7}-[A-Z]{5}\z"), F.lit(False))
    digits = F.substring("customer_id", 1, 7)
    stripped = F.regexp_extract(digits, r"^0+([0-9]*)$", 1)
    number = F.when(valid & digits.startswith("0"), F.when(stripped != "", stripped))
    return s.select("customer_id", valid.alias("valid"), number.alias("number_part"))
