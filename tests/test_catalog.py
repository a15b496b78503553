"""Profiling jobs against their SQL statements; the catalog load's audit rules."""

from __future__ import annotations

import pytest

from sparkfolio.plans import catalog, catalog_sql
from tests.compare import assert_same_rows

CASES = [
    ("table_profile", catalog.table_profile_job, catalog_sql.TABLE_PROFILE_SQL),
    ("duplicate_row_count", catalog.duplicate_row_count, catalog_sql.DUPLICATE_ROW_COUNT_SQL),
    ("cardinality_profile", catalog.cardinality_profile, catalog_sql.CARDINALITY_PROFILE_SQL),
    ("subscriber_id_check", catalog.subscriber_id_check, catalog_sql.SUBSCRIBER_ID_CHECK_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf, duck, name, job, sql):
    assert_same_rows(job(spark, sf), duck, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, name, job, sql):
    assert_same_rows(job(spark, odd), duck_odd, sql)


def test_ingest_never_overwrites_and_resumes(spark, data_root):
    base = f"{data_root}/sf0.001"
    first = {r.table_name: r for r in catalog.ingest(spark, base, "ingest_test_ns", ["shops", "trips"]).collect()}
    assert first["shops"].status == "written" and first["shops"].row_count == spark.read.parquet(
        f"{base}/shops.parquet").count()
    again = {r.table_name: r for r in
             catalog.ingest(spark, base, "ingest_test_ns", ["shops", "trips", "buyers"]).collect()}
    assert again["shops"].status == "exists" and again["shops"].row_count is None
    assert again["buyers"].status == "written"
    missing = {r.table_name: r for r in catalog.ingest(spark, f"{base}/absent", "ingest_test_ns", ["patients"]).collect()}
    assert missing["patients"].status == "failed"


def test_id_check_takes_no_trailing_newline(spark, tmp_path):
    spark.createDataFrame([("0012345-ABCDE",), ("0012345-ABCDE\n",)], "customer_id string").write.parquet(f"{tmp_path}/subscribers.parquet")
    found = {r.customer_id: r.valid for r in catalog.subscriber_id_check(spark, str(tmp_path)).collect()}
    assert found == {"0012345-ABCDE": True, "0012345-ABCDE\n": False}


def test_ingest_goes_on_after_a_stop(spark, data_root, monkeypatch):
    base = f"{data_root}/sf0.001"
    write = catalog.write_new_table

    def stop_halfway(df, path):
        write(df, path)
        if path.endswith("/trips"):
            raise KeyboardInterrupt  # the files are there, the table isn't

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(catalog, "write_new_table", stop_halfway)
        catalog.ingest_raw_tables(spark, base)
    audit = {r.table_name: r for r in catalog.ingest_raw_tables(spark, base).collect()}
    stopped = catalog.RAW_TABLES.index("trips")
    assert [audit[t].status for t in catalog.RAW_TABLES] == ["exists"] * stopped + ["written"] * (12 - stopped)
    assert audit["trips"].row_count == spark.read.parquet(f"{base}/trips.parquet").count()
