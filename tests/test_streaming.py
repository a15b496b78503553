"""Streaming jobs: final tables equal the batch answer, also across a restart."""

from __future__ import annotations

import shutil
import tempfile

from sparkfolio.streaming import purchases as pstream
from sparkfolio.streaming import stations, streams_sql
from tests.compare import assert_same_rows


def test_station_hourly_matches_batch(spark, sf, duck):
    assert_same_rows(stations.station_hourly_stream(spark, sf), duck, streams_sql.STATION_HOURLY_STREAM_SQL)


def test_purchase_daily_matches_batch(spark, sf, duck):
    assert_same_rows(pstream.purchase_daily_stream(spark, sf), duck, streams_sql.PURCHASE_DAILY_STREAM_SQL)


def _split_files(spark, src_table: str, parts: int, folder: str) -> list[str]:
    """Cut a table into ``parts`` files, keeping its row (arrival) order."""
    import os

    import pyarrow.parquet as pq

    table = pq.read_table(src_table)
    os.makedirs(folder)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_station_hourly_restart_neither_loses_nor_double_counts(spark, sf, duck):
    work = tempfile.mkdtemp(prefix="stream-test-")
    files = _split_files(spark, f"{sf}/trips.parquet", 4, f"{work}/all")
    feed = f"{work}/feed"
    state = f"{work}/state"
    import os

    os.makedirs(feed)
    for f in files[:2]:
        shutil.copy(f, feed)
    stations.run_station_hourly(spark, feed, state)
    # a file arriving again after the restart, plus the rest of the feed
    for f in files[2:]:
        shutil.copy(f, feed)
    final = stations.run_station_hourly(spark, feed, state)
    assert_same_rows(final, duck, streams_sql.STATION_HOURLY_STREAM_SQL)


def test_purchase_daily_restart(spark, sf, duck):
    work = tempfile.mkdtemp(prefix="stream-test-")
    files = _split_files(spark, f"{sf}/purchases.parquet", 3, f"{work}/all")
    feed = f"{work}/feed"
    state = f"{work}/state"
    import os

    os.makedirs(feed)
    shutil.copy(files[0], feed)
    pstream.run_purchase_daily(spark, feed, state)
    for f in files[1:]:
        shutil.copy(f, feed)
    final = pstream.run_purchase_daily(spark, feed, state)
    assert_same_rows(final, duck, streams_sql.PURCHASE_DAILY_STREAM_SQL)


def test_station_hourly_takes_a_folder_in_reverse_order_with_a_start_far_ahead(spark, sf, duck):
    import os

    import duckdb

    work = tempfile.mkdtemp(prefix="stream-test-")
    os.makedirs(f"{work}/trips.parquet")
    # the first file, made for this test, moves one start time to 2030
    duckdb.sql(f"""CREATE TABLE moved AS SELECT * REPLACE (CASE WHEN trip_id = (SELECT max(trip_id) FROM read_parquet('{sf}/trips.parquet'))
                   THEN TIMESTAMP '2030-01-01 10:00:00' ELSE start_time END AS start_time) FROM read_parquet('{sf}/trips.parquet')""")
    for k, way in enumerate(("DESC", "ASC")):
        duckdb.sql(f"""COPY (SELECT * FROM moved WHERE trip_id % 2 = {k} ORDER BY start_time {way})
                       TO '{work}/trips.parquet/part-{k}.parquet' (FORMAT parquet)""")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")  # clocks skip an hour in March
    try:
        got = {tuple(r) for r in stations.station_hourly_stream(spark, work).selectExpr(
            "from_station_id", "cast(window_start as string)", "rides").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    want = duckdb.sql("""SELECT from_station_id, strftime(date_trunc('hour', start_time), '%Y-%m-%d %H:%M:%S'), count(DISTINCT trip_id)
                         FROM moved GROUP BY ALL""").fetchall()
    assert got == set(want)


def _batches(spark, state: str) -> int:
    return spark.read.parquet(f"{state}/result").select("__batch").distinct().count()


def test_purchase_daily_reads_small_files_together(spark, sf, duck):
    work = tempfile.mkdtemp(prefix="stream-test-")
    _split_files(spark, f"{sf}/purchases.parquet", 6, f"{work}/feed")
    assert_same_rows(pstream.run_purchase_daily(spark, f"{work}/feed", f"{work}/one"), duck, streams_sql.PURCHASE_DAILY_STREAM_SQL)
    assert _batches(spark, f"{work}/one") == 1
    each = pstream.run_purchase_daily(spark, f"{work}/feed", f"{work}/each", batch_bytes=1)  # a file at a time
    assert_same_rows(each, duck, streams_sql.PURCHASE_DAILY_STREAM_SQL)
    assert _batches(spark, f"{work}/each") == 6


def test_station_hourly_reads_small_files_together(spark, sf, duck):
    work = tempfile.mkdtemp(prefix="stream-test-")
    _split_files(spark, f"{sf}/trips.parquet", 3, f"{work}/feed")
    assert_same_rows(stations.run_station_hourly(spark, f"{work}/feed", f"{work}/one"), duck, streams_sql.STATION_HOURLY_STREAM_SQL)
    assert _batches(spark, f"{work}/one") == 1
    each = stations.run_station_hourly(spark, f"{work}/feed", f"{work}/each", batch_bytes=1)  # a file at a time
    assert_same_rows(each, duck, streams_sql.STATION_HOURLY_STREAM_SQL)
    assert _batches(spark, f"{work}/each") == 3
