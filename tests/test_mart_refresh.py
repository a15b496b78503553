"""The published store-day mart: replaced days, unfinished runs, and KPIs that read it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparkfolio.plans import mart_refresh, retail
from sparkfolio.sources.published import publish_parts, read_published
from sparkfolio.sources.tables import read_raw


@pytest.fixture(scope="module")
def tables(spark, sf):
    return [read_raw(spark, sf, t) for t in ("section_sales", "shops", "store_events", "store_holidays")]


def same_rows(a, b) -> bool:
    columns = retail.MART_COLS
    return a.select(columns).exceptAll(b.select(columns)).isEmpty() and b.select(columns).exceptAll(a.select(columns)).isEmpty()


def test_deliveries_add_up_to_the_mart(spark, sf, tables, tmp_path):
    sales, *dimensions = tables
    folder = str(tmp_path / "mart")
    first, second = sales.where("sale_date < '2022-02-10'"), sales.where("sale_date >= '2022-01-20'")
    one = mart_refresh.refresh_mart(spark, folder, first.withColumn("units", F.lit(0).cast("long")), *dimensions).first()
    assert (one.version, one.replaced_rows) == (1, 0)
    two = mart_refresh.refresh_mart(spark, folder, second, *dimensions).first()
    published = read_published(spark, folder)
    whole = retail.load_mart(spark, sf)
    assert same_rows(published.where("sale_date >= '2022-01-20'"), whole.where("sale_date >= '2022-01-20'"))
    assert published.where("sale_date < '2022-01-20' and units <> 0").isEmpty()
    assert two.replaced_rows == read_published(spark, folder, 1).where("sale_date >= '2022-01-20'").count() > 0
    mart_refresh.refresh_mart(spark, folder, first, *dimensions)
    mart_refresh.refresh_mart(spark, folder, first, *dimensions)
    again = read_published(spark, folder)
    assert same_rows(again, whole)
    kpis = [retail.yearly_revenue_growth(spark, sf, mart).orderBy("year").toPandas() for mart in (again, whole)]
    assert kpis[0].round(4).equals(kpis[1].round(4))


def test_unfinished_run_leaves_the_last_version(spark, tables, tmp_path, monkeypatch):
    sales, *dimensions = tables
    folder = str(tmp_path / "mart")
    january = sales.where("sale_date between '2022-01-01' and '2022-01-31'")
    mart_refresh.refresh_mart(spark, folder, january, *dimensions)
    before = read_published(spark, folder).count()
    stops = F.when(F.col("sale_date") > "2022-01-15", F.raise_error(F.lit("stopped"))).otherwise(F.col("units"))
    with pytest.raises(Exception, match="stopped"):
        mart_refresh.refresh_mart(spark, folder, january.withColumn("units", stops.cast("long")), *dimensions)
    assert read_published(spark, folder).count() == before
    mart_refresh.refresh_mart(spark, folder, january.limit(0), *dimensions)
    assert read_published(spark, folder).count() == before


def test_parts_and_missing_versions(spark, tmp_path):
    folder = str(tmp_path / "table")
    with pytest.raises(ValueError, match="no version"):
        read_published(spark, folder)
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "n long, part string")
    assert publish_parts(rows, folder, "part", ["a", "b"]) == 1
    assert publish_parts(rows.where("n = 2").withColumn("n", F.lit(5).cast("long")), folder, "part", ["b"]) == 2
    assert sorted(r.n for r in read_published(spark, folder).collect()) == [1, 5]
    assert [r.n for r in read_published(spark, folder, version=1, parts=["b"]).collect()] == [2]
    with pytest.raises(ValueError, match="no version 7"):
        read_published(spark, folder, version=7)
