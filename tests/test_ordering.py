"""Ranks, running totals and quantiles with hot values, null groups and many copies."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkfolio.operators.ordering import ranks_by_value, with_running_totals
from sparkfolio.operators.quantiles import exact_quantiles
from sparkfolio.sources.tables import TEXT_OPTIONS, read_csv


def test_ranks_with_null_groups_and_a_hot_value(spark):
    rows = [(None if i % 3 == 0 else i % 3, 5 if i % 2 else i, i) for i in range(600)]
    got = ranks_by_value(spark.createDataFrame(rows, "g int, v int, id int"), ["g"], "v", ["id"]).collect()
    for group in (None, 1, 2):
        want = sorted((v, i) for g, v, i in rows if g == group)
        assert [(r.v, r.id) for r in sorted((r for r in got if r.g == group), key=lambda r: r["rank"])] == want


def test_hot_value_is_spread_over_ranges(spark):
    rows = spark.range(20000).select((F.col("id") % 2 * F.col("id")).alias("v"), "id", F.lit(1).alias("one"))
    placed = with_running_totals(rows, ["v", "id"], {"before": "one"})
    assert placed.agg(F.count_distinct("before"), F.max("before")).first()[:] == (20000, 19999)


def test_quantiles_match_numpy(spark):
    values = [1.0] * 500 + [float(v) for v in range(301)]
    rows = spark.createDataFrame([(None, v) for v in values] + [(1, 4.0), (2, None)], "g int, v double")
    got = {r.g: r for r in exact_quantiles(rows, ["g"], "v", [0.1, 0.5, 0.77], ["a", "b", "c"]).collect()}
    assert got.keys() == {None, 1}
    assert [got[None][c] for c in "abc"] == pytest.approx(list(np.quantile(values, [0.1, 0.5, 0.77])))
    assert got[1].b == 4.0


def test_text_files_keep_every_value(spark, tmp_path):
    # made-up rows: commas, quotes, line breaks, outer spaces, null and empty text
    rows = [(1, 'a, "b"'), (2, " x  y "), (3, "line\nbreak"), (4, ""), (5, None), (6, "back\\slash"), (7, "a\r\nb"), (8, "\"")]
    table = spark.createDataFrame(rows, "id long, name string")
    path = str(tmp_path / "other_header")
    table.select(F.col("name").alias("The Name"), F.col("id").alias("ID")).write.options(**TEXT_OPTIONS).csv(path)
    back = read_csv(spark, path, table.schema, {"The Name": "name", "ID": "id"})
    assert sorted((r.id, r.name) for r in back.collect()) == rows
