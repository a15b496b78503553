"""Rides starting per station and hour, counted as trips arrive.

Repeated trip rows (same trip_id) are dropped across micro-batches.  There is
no watermark: files may come in any order, a wrong start time far ahead must not
shut out the rides behind it, and so no row is ever dropped for being late.  The
ids seen and the counts are kept in RocksDB, which spills to disk.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.session import run_folder
from sparkfolio.sources.schemas import RAW_SCHEMAS
from sparkfolio.streaming.changelog import BATCH_BYTES, append_batch, current, file_stream, run_to_end

RESULT_KEYS = ["from_station_id", "window_start"]
RESULT_SCHEMA = "from_station_id bigint, window_start timestamp_ntz, rides bigint, riders_subscriber bigint"


def hourly_counts(trips: DataFrame) -> DataFrame:
    """Streaming (or batch) rides and subscriber rides per station and hour."""
    # cut as text: truncating functions would pass through the session's time zone
    hour = F.concat(F.substring(F.col("start_time").cast("string"), 1, 13), F.lit(":00:00")).cast("timestamp_ntz")
    deduped = trips.where(F.col("start_time").isNotNull()).dropDuplicates(["trip_id"])
    return deduped.groupBy("from_station_id", hour.alias("window_start")).agg(
        F.count(F.lit(1)).alias("rides"),
        F.count_if(F.col("user_type") == "Subscriber").alias("riders_subscriber"),
    )


def run_station_hourly(spark: SparkSession, source: str, state_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Process every trips file under ``source`` not seen yet and return the
    current result.  Calling it again with the same ``state_dir`` after a
    stop resumes from the checkpoint: nothing is lost or counted twice."""
    stream = file_stream(spark, source, RAW_SCHEMAS["trips"], batch_bytes)
    result = os.path.join(state_dir, "result")
    writer = hourly_counts(stream).writeStream.outputMode("update").foreachBatch(append_batch(result))
    run_to_end(writer, os.path.join(state_dir, "checkpoint"))
    return current(spark, result, RESULT_KEYS, RESULT_SCHEMA)


def station_hourly_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rides per station and hour from the trips table read as a stream."""
    # a pattern, as a stream takes a folder or a pattern but not the path of one file
    return run_station_hourly(spark, f"{base_dir}/trips.parque[t]", run_folder(spark, "station_hourly_stream"))
