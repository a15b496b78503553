"""Daily net sales and returns per store type, counted as purchase rows arrive.

Exact repeated rows count once whenever they arrive: the de-duplication
state holds every distinct row seen (kept in RocksDB, spilling to disk), so
no row is ever dropped for lateness.  Rows whose date cannot be read are
skipped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.functions.dates import parse_day_first
from sparkfolio.session import run_folder
from sparkfolio.sources.schemas import RAW_SCHEMAS
from sparkfolio.streaming.changelog import BATCH_BYTES, append_batch, current, file_stream, run_to_end

RESULT_KEYS = ["tran_date", "store_type"]
RESULT_SCHEMA = "tran_date date, store_type string, purchases bigint, returns bigint, net_amount double"


def daily_totals(purchases: DataFrame) -> DataFrame:
    """Streaming (or batch) distinct-row daily totals per store type."""
    deduped = purchases.dropDuplicates()
    dated = deduped.withColumn("tran_date", parse_day_first("tran_date")).where(F.col("tran_date").isNotNull())
    return dated.groupBy("tran_date", "store_type").agg(
        F.count_if(F.col("qty") >= 0).alias("purchases"),
        F.count_if(F.col("qty") < 0).alias("returns"),
        F.sum("total_amt").alias("net_amount"),
    )


def run_purchase_daily(spark: SparkSession, source: str, state_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Process new purchase files under ``source`` and return the current
    totals; re-running with the same ``state_dir`` resumes after a stop."""
    stream = file_stream(spark, source, RAW_SCHEMAS["purchases"], batch_bytes)
    result = os.path.join(state_dir, "result")
    writer = daily_totals(stream).writeStream.outputMode("update").foreachBatch(append_batch(result))
    run_to_end(writer, os.path.join(state_dir, "checkpoint"))
    return current(spark, result, RESULT_KEYS, RESULT_SCHEMA)


def purchase_daily_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily totals per store type from the purchases table read as a stream."""
    # a pattern, as a stream takes a folder or a pattern but not the path of one file
    return run_purchase_daily(spark, f"{base_dir}/purchases.parque[t]", run_folder(spark, "purchase_daily_stream"))
