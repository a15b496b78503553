"""Predicts a patient's weight class from height, weight, smoking habit, gender and age."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier, OneVsRest, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.operators.evaluate import confusion_matrix
from sparkfolio.operators.ordering import seeded_hash
from sparkfolio.plans.clinical import age_on, bmi_report
from sparkfolio.session import run_folder
from sparkfolio.sources.tables import read_raw, write_new_table, write_report

CLASSES = ["underweight", "healthy", "overweight", "obese", "severely obese"]
SMOKING = "OB-SMK"  # observation code of the smoking habit
HABITS = ["Nunca fumou", "Ex-fumador", "Fumador diário"]  # never, former, daily
GENDERS = ["F", "M"]
FEATURES = ["height_cm", "weight_kg", "habit", "sex", "age"]
KEY = ["patient_id", "obs_date", "height_cm", "weight_kg"]
SEED, TEST_PERCENT = 42, 30


def examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct measurements with their class number and features; what is unknown becomes 0, an unknown age -1."""
    measured = bmi_report(spark, base_dir).where("bmi IS NOT NULL")
    actual = (F.array_position(F.array(*map(F.lit, CLASSES)), F.col("bmi_class")) - 1).cast("int")
    measured = measured.select(*KEY, actual.alias("actual")).distinct()
    habits = read_raw(spark, base_dir, "observations").where(F.col("code") == SMOKING).groupBy("patient_id", "obs_date").agg(
        F.max(F.array_position(F.array(*map(F.lit, HABITS)), F.trim("value"))).alias("habit"))
    people = read_raw(spark, base_dir, "patients").groupBy("patient_id").agg(
        F.min("birth_date").alias("birth_date"),
        F.max(F.array_position(F.array(*map(F.lit, GENDERS)), F.col("gender"))).alias("sex"))
    known = measured.join(habits, ["patient_id", "obs_date"], "left").join(people, "patient_id", "left")
    return known.withColumn("age", F.coalesce(age_on(F.col("obs_date")), F.lit(-1))).fillna(0, ["habit", "sex"]).select(
        *KEY, "actual", "habit", "sex", "age",
        (F.pmod(seeded_hash(SEED, ["patient_id"]), F.lit(100)) < TEST_PERCENT).alias("held_out"))


def weight_class_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight classes of held-out patients by a forest and by boosted trees, one boosted model per class.

    The confusion matrix of each model is reported beside the result.
    """
    folder = run_folder(spark, "weight_class_model")
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        write_new_table(examples(spark, base_dir), f"{folder}/examples"))
    train, test = rows.where("NOT held_out"), rows.where("held_out")
    common = {"featuresCol": "features", "labelCol": "actual"}
    forest = RandomForestClassifier(numTrees=60, maxDepth=12, maxBins=64, featureSubsetStrategy="0.7", seed=SEED,
                                    predictionCol="forest", **common).fit(train)
    boosted = OneVsRest(classifier=GBTClassifier(maxIter=15, maxDepth=5, stepSize=0.3, maxBins=64, seed=SEED, **common),
                        predictionCol="boosted", parallelism=len(CLASSES), **common).fit(train)
    scored = boosted.transform(forest.transform(test).drop("rawPrediction", "probability"))
    result = write_new_table(scored.select(*KEY, "actual", F.col("forest").cast("int").alias("predicted_forest"),
                                           F.col("boosted").cast("int").alias("predicted_boosted")), f"{folder}/predicted")
    for name in ("forest", "boosted"):
        matrix = confusion_matrix(result, "actual", f"predicted_{name}", list(range(len(CLASSES))))
        write_report(matrix, f"{folder}/{name}_confusion")
    return result
