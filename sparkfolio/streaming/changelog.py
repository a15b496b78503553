"""A restartable result table for streaming aggregates without a MERGE sink.

Each micro-batch appends the aggregate rows it updated, tagged with the
batch id.  The current result is, per key, the row of the latest batch.  A
batch replayed after a failure writes the same rows again under the same
id, and reading takes distinct rows, so replays never double count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Input of one micro-batch.  Each batch loads and commits every state partition, so a feed of many small files is read in
#: few batches; after a stop, at most one is done again.
BATCH_BYTES = 512 * 1024 ** 2


def file_stream(spark: SparkSession, source: str, schema: T.StructType, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The Parquet files under ``source`` as a stream, with its state in RocksDB.

    A batch takes files up to ``batch_bytes`` together, and one at least.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")  # costs a lookup for each write
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(source)


def append_batch(path: str):
    """A ``foreachBatch`` function appending each batch's updated rows to ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("__batch", F.lit(int(batch_id))).write.mode("append").parquet(path)

    return write


def current(spark: SparkSession, path: str, keys: Sequence[str], schema: str | None = None) -> DataFrame:
    """The latest row of every key in a changelog table."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema + ", __batch long")
    log = reader.parquet(path).distinct()
    w = Window.partitionBy(*keys).orderBy(F.desc("__batch"))
    return log.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn", "__batch")


def run_to_end(query_builder, checkpoint: str) -> None:
    """Start a stream that processes everything available, then wait for it."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
