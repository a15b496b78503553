"""Tables published under a lasting name, in versions that readers see only when they are complete.

A published table is a folder of data and a log of versions.  A version is one row of the log: it names the data folder of
each part of the table, and it is appended after those folders are complete.  Readers take the last row, so they see the old
version until then, and a run that stops midway leaves only data that no version names.  A new version writes the parts that
change and shares the others with the version before.  Old data is never removed.  One job at a time may publish a table.

Everything goes through Spark's own readers and writers, so the folder may lie on any storage that the session can reach.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: ``parts`` maps the name of a part to its folder below that of the table.
LOG_SCHEMA = "version int, parts map<string, string>, columns string"


def find_version(spark: SparkSession, folder: str, version: int | None = None) -> Row | None:
    """The log row of a version, the last one by default; None if there is none."""
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(f"{folder}/versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None  # nothing was ever published here
    return log.where(F.lit(True) if version is None else F.col("version") == version).orderBy(F.desc("version")).first()


def read_published(spark: SparkSession, folder: str, version: int | None = None, parts: list[str] | None = None) -> DataFrame:
    """A version of a published table, the last one by default, or only some of its parts."""
    found = find_version(spark, folder, version)
    if found is None:
        raise ValueError(f"no version{'' if version is None else f' {version}'} of a table is published in {folder}")
    schema = T.StructType.fromJson(json.loads(found.columns))
    paths = [f"{folder}/{path}" for name, path in sorted(found.parts.items()) if parts is None or name in parts]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def publish_parts(df: DataFrame, folder: str, part: str, names: list[str]) -> int:
    """Publish the next version: the rows of ``df`` become the parts ``names``, the other parts stay.

    ``part`` is the text column of ``df`` that says which part a row belongs to; it isn't kept.  Every name must have rows.
    Large parts are written by several tasks.
    """
    spark = df.sparkSession
    before = find_version(spark, folder)
    data = f"data/{uuid.uuid4().hex}"
    df.hint("rebalance", F.col(part)).write.mode("errorifexists").partitionBy(part).parquet(f"{folder}/{data}")
    parts = (before.parts if before else {}) | {name: f"{data}/{part}={name}" for name in names}
    version = before.version + 1 if before else 1
    row = (version, parts, json.dumps(df.drop(part).schema.jsonValue()))
    spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/versions")
    return version
