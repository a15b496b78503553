"""Weight classes of held-out patients: one side per patient, quality, every example scored."""

from __future__ import annotations

from pyspark.sql import functions as F

from sparkfolio.plans import weight_classes


def test_held_out_weight_classes(spark, sf):
    rows = weight_classes.examples(spark, sf)
    sides = rows.groupBy("patient_id").agg(F.count_distinct("held_out").alias("sides"))
    assert sides.where("sides > 1").count() == 0
    got = weight_classes.weight_class_model(spark, sf)
    assert got.count() == rows.where("held_out").count()
    right = got.agg(F.avg((F.col("actual") == F.col("predicted_forest")).cast("int")),
                    F.avg((F.col("actual") == F.col("predicted_boosted")).cast("int"))).first()
    assert min(right) >= 0.75
