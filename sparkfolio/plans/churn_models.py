"""Churn modelling on telecom subscribers: model-ready features, a seeded
stratified split, MLlib classifiers, ROC, nearest-neighbour votes, Tomek
links, principal components and cross-validation.

Features are kept in long form (customer_id, feature, value, label) for
inspection and pivoted to an MLlib vector for fitting.  Levels of the
one-hot columns and the fitted scaling constants are the only things that
reach the driver; both are bounded by the schema, not by the rows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfolio.operators.evaluate import classification_report, confusion_matrix, roc_curve
from sparkfolio.operators.knn import knn_join
from sparkfolio.operators.ordering import join_groups, ranks_by_value, seeded_hash
from sparkfolio.plans.churn_stats import parsed_total_charges, subscribers
from sparkfolio.session import run_folder
from sparkfolio.sources.tables import attach_row, write_new_table, write_report

SEED = 42
SCALED = ["tenure", "monthly_charges", "total_charges"]
KNN_FEATURES = ["tenure_s", "monthly_charges_s", "senior_f"]
CATEGORIES = ["gender", "partner", "dependents", "phone_service", "multiple_lines", "internet_service", "online_security",
              "online_backup", "device_protection", "tech_support", "streaming_tv", "streaming_movies", "contract",
              "paperless_billing", "payment_method"]  # columns of few levels, one indicator column each
TEST_SUFFIXES = ["A", "B", "C", "D", "E"]  # ids ending in these letters form the k-NN hold-out


def split_quarantine(subs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, quarantined): rows whose total charges can or cannot be read."""
    parsed = subs.withColumn("total_charges_n", parsed_total_charges())
    return parsed.where(F.col("total_charges_n").isNotNull()), parsed.where(F.col("total_charges_n").isNull()).drop(
        "total_charges_n")


def wide_features(kept: DataFrame, fit_rows: DataFrame | None = None) -> tuple[DataFrame, list[str]]:
    """Scaled numbers and drop-first indicators as columns; returns (frame, feature names).

    Min and max come from ``fit_rows`` (default: all kept rows); a constant
    column scales to 0.  Levels are sorted ascending and the first dropped.
    """
    fit_rows = kept if fit_rows is None else fit_rows
    span = fit_rows.agg(*[F.min(c if c != "total_charges" else "total_charges_n").alias(f"{c}__lo") for c in SCALED],
                        *[F.max(c if c != "total_charges" else "total_charges_n").alias(f"{c}__hi") for c in SCALED])
    levels = fit_rows.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in CATEGORIES])).alias("p")).select("p.*").distinct()
    by_col: dict[str, list[str]] = {}
    for r in levels.where(F.col("v").isNotNull()).collect():
        by_col.setdefault(r["c"], []).append(r["v"])
    names: list[str] = []
    cols = [F.col("customer_id"), F.when(F.col("churn") == "Yes", 1).otherwise(0).alias("label")]
    if "split" in kept.columns:
        cols.append(F.col("split"))
    frame = attach_row(kept, span)
    for c in SCALED:
        src = F.col("total_charges_n") if c == "total_charges" else F.col(c).cast("double")
        lo, hi = F.col(f"{c}__lo"), F.col(f"{c}__hi")
        cols.append(F.when(hi == lo, F.lit(0.0)).otherwise((src - lo) / (hi - lo)).alias(c))
        names.append(c)
    cols.append(F.col("senior_citizen").cast("double").alias("senior_citizen"))
    names.append("senior_citizen")
    for c in CATEGORIES:
        for lv in sorted(by_col.get(c, []))[1:]:
            name = f"{c}_{lv}"
            cols.append(F.when(F.col(c) == lv, 1.0).otherwise(0.0).alias(name))
            names.append(name)
    return frame.select(*cols), names


def churn_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model-ready features in long form; unreadable total charges go to a quarantine table."""
    kept, bad = split_quarantine(subscribers(spark, base_dir))
    write_new_table(bad, f"{run_folder(spark, 'churn_features')}/quarantine")
    wide, names = wide_features(kept)
    return wide.select("customer_id", F.explode(F.array(*[
        F.struct(F.lit(n).alias("feature"), F.col(f"`{n}`").cast("double").alias("value")) for n in names
    ])).alias("f"), "label").select("customer_id", "f.feature", "f.value", "label")


def stratified_split(df: DataFrame, key: str, label: str, test_share: float = 0.2, seed: int = SEED) -> DataFrame:
    """(key, split): within each label, the rows with the lowest seeded hashes
    up to round(test_share * class size) are 'test'."""
    h = df.select(key, label, seeded_hash(seed, [key]).alias("__h"))
    ranked = ranks_by_value(h, [label], "__h", [key])
    sizes = h.groupBy(label).agg(F.count(F.lit(1)).alias("__n"))
    quota = F.floor(F.col("__n") * F.lit(test_share) + F.lit(0.5))
    out = join_groups(ranked, sizes, [label])
    return out.select(key, F.when(F.col("rank") <= quota, "test").otherwise("train").alias("split"))


def churn_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded stratified 80/20 split of subscribers by churn label."""
    return stratified_split(subscribers(spark, base_dir), "customer_id", "churn")


class ChurnRows(NamedTuple):
    """Training and test subscribers with their feature vectors, the feature names and the folder of this run."""

    train: DataFrame
    test: DataFrame
    names: list[str]
    folder: str


def churn_rows(spark: SparkSession, base_dir: str, job: str) -> ChurnRows:
    """Write the feature vectors of both sides once; scaling is fitted on training rows."""
    subs = subscribers(spark, base_dir)
    kept, _ = split_quarantine(subs)
    kept = kept.join(stratified_split(subs, "customer_id", "churn"), "customer_id")
    wide, names = wide_features(kept, kept.where(F.col("split") == "train"))
    folder = run_folder(spark, job)
    rows = write_new_table(_assemble(wide, names), f"{folder}/rows")
    return ChurnRows(rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test"), names, folder)


def _safe(name: str) -> str:
    return "".join(ch if ch.isalnum() else "_" for ch in name)


def _assemble(wide: DataFrame, names: list[str]) -> DataFrame:
    safe = [f"f{i}_{_safe(n)}" for i, n in enumerate(names)]
    renamed = wide.select("customer_id", "label", "split", *[F.col(f"`{n}`").alias(s) for n, s in zip(names, safe)])
    return VectorAssembler(inputCols=safe, outputCol="features").transform(renamed).select(
        "customer_id", "label", "split", "features")


def _scored(model, test: DataFrame) -> DataFrame:
    prob = vector_to_array("probability")[1]
    return model.transform(test).select("customer_id", prob.alias("probability"),
                                        (prob > 0.5).cast("int").alias("predicted"), F.col("label").alias("actual"))


def logistic_model(train: DataFrame):
    n = max(train.count(), 1)
    return LogisticRegression(featuresCol="features", labelCol="label", regParam=1.0 / n, elasticNetParam=0.0,
                              standardization=False, maxIter=300).fit(train)


def churn_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logistic churn model (L2, C = 1) fit on training subscribers, scoring test ones."""
    train, test, _, folder = churn_rows(spark, base_dir, "churn_logistic")
    scored = write_new_table(_scored(logistic_model(train), test), f"{folder}/scored")
    write_report(classifier_report(scored), f"{folder}/report")
    return scored


def classifier_report(scored: DataFrame) -> DataFrame:
    """Confusion matrix and per-class precision, recall and F1 of scored subscribers, in long form."""
    cm = confusion_matrix(scored, "actual", "predicted", [0, 1]).select(
        F.lit("confusion").alias("part"), F.concat_ws("|", "actual", "predicted").alias("item"),
        F.col("count").cast("double").alias("value"))
    rep = classification_report(scored, "actual", "predicted").select(
        F.lit("report").alias("part"), F.concat_ws("|", F.coalesce("class_label", F.lit("all")), "metric").alias("item"),
        "value")
    return cm.unionByName(rep)


def forest_model(train: DataFrame, trees: int = 100):
    return RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees, maxDepth=10,
                                  seed=SEED).fit(train)


def churn_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random forest of 100 trees fit on training subscribers, scoring test ones.

    The per-class scores and the importance of each feature are reported beside the result.
    """
    train, test, names, folder = churn_rows(spark, base_dir, "churn_forest")
    model = forest_model(train)
    scored = write_new_table(_scored(model, test), f"{folder}/scored")
    importances = [("importance", n, float(v)) for n, v in zip(names, model.featureImportances.toArray())]
    write_report(classifier_report(scored).unionByName(
        spark.createDataFrame(importances, "part string, item string, value double")), f"{folder}/report")
    return scored


def churn_importance_selection(spark: SparkSession, base_dir: str, min_importance: float = 0.025) -> DataFrame:
    """Forest feature importances ranked; features at or above ``min_importance`` kept."""
    train, _, names, _ = churn_rows(spark, base_dir, "churn_importance_selection")
    imp = forest_model(train).featureImportances.toArray().tolist()
    rows = spark.createDataFrame(list(zip(names, [float(v) for v in imp])), "feature string, importance double")
    w = Window.orderBy(F.desc("importance"), "feature")
    return rows.select("feature", "importance", F.row_number().over(w).cast("int").alias("position"),
                       (F.col("importance") >= min_importance).alias("kept"))


def churn_boosted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gradient-boosted trees fit on training subscribers, scoring test ones."""
    train, test, _, _ = churn_rows(spark, base_dir, "churn_boosted")
    model = GBTClassifier(featuresCol="features", labelCol="label", maxIter=60, maxDepth=3, stepSize=0.1,
                          seed=SEED).fit(train)
    return _scored(model, test)


def churn_bagging(spark: SparkSession, base_dir: str, trees: int = 10) -> DataFrame:
    """Ten bootstrapped trees on all features; probability is the share of trees voting churn."""
    train, test, _, _ = churn_rows(spark, base_dir, "churn_bagging")
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees, maxDepth=12,
                                    featureSubsetStrategy="all", bootstrap=True, subsamplingRate=1.0,
                                    seed=SEED).fit(train)
    scored = test
    for i, tree in enumerate(forest.trees):
        tree = tree.copy()
        tree.setPredictionCol(f"__vote{i}").setRawPredictionCol(f"__raw{i}").setProbabilityCol(f"__prob{i}")
        scored = tree.transform(scored).drop(f"__raw{i}", f"__prob{i}")
    votes = sum(F.col(f"__vote{i}") for i in range(trees)) / F.lit(float(trees))
    return scored.select("customer_id", votes.alias("probability"), (votes > 0.5).cast("int").alias("predicted"),
                         F.col("label").alias("actual"))


def churn_roc(spark: SparkSession, base_dir: str, score: str = "monthly_charges") -> DataFrame:
    """ROC curve points and trapezoid area of a score against churn."""
    subs = subscribers(spark, base_dir)
    return roc_curve(subs, F.coalesce(F.col("churn") == "Yes", F.lit(False)), score)


def knn_frames(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """(train, test) with min-max scaled tenure and charges (training limits) and senior flag."""
    subs = subscribers(spark, base_dir)
    is_test = F.substring("customer_id", -1, 1).isin(*TEST_SUFFIXES)
    rows = subs.select("customer_id", F.col("tenure").cast("double").alias("tenure"), "monthly_charges",
                       F.col("senior_citizen").cast("double").alias("senior_f"),
                       F.when(F.col("churn") == "Yes", 1).otherwise(0).alias("y"), is_test.alias("is_test"))
    train = rows.where(~F.col("is_test"))
    span = train.agg(F.min("tenure").alias("t0"), F.max("tenure").alias("t1"), F.min("monthly_charges").alias("c0"),
                     F.max("monthly_charges").alias("c1"))
    scaled = attach_row(rows, span).select(
        "customer_id", "y", "is_test", "senior_f",
        F.when(F.col("t1") == F.col("t0"), 0.0).otherwise((F.col("tenure") - F.col("t0")) / (F.col("t1") - F.col("t0")))
        .alias("tenure_s"),
        F.when(F.col("c1") == F.col("c0"), 0.0).otherwise(
            (F.col("monthly_charges") - F.col("c0")) / (F.col("c1") - F.col("c0"))).alias("monthly_charges_s"))
    scaled = write_new_table(scaled, f"{run_folder(spark, 'subscriber_points')}/rows")
    return scaled.where(~F.col("is_test")), scaled.where(F.col("is_test"))


def churn_knn(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Five-nearest-neighbour churn vote for held-out subscribers."""
    train, test = knn_frames(spark, base_dir)
    nn = knn_join(test, train, "customer_id", "customer_id", KNN_FEATURES, k)
    votes = nn.join(train.select(F.col("customer_id").alias("neighbor_id"), "y"), "neighbor_id").groupBy(
        "customer_id").agg(F.sum("y").cast("int").alias("votes_yes"))
    return test.select("customer_id", F.col("y").alias("actual")).join(votes, "customer_id", "left").select(
        "customer_id", F.coalesce("votes_yes", F.lit(0)).alias("votes_yes"),
        (F.coalesce("votes_yes", F.lit(0)) * 2 > k).cast("int").alias("predicted"), "actual")


def knn_k_sweep(spark: SparkSession, base_dir: str, max_k: int = 20) -> DataFrame:
    """Train and test accuracy of the k-NN vote for k = 1..max_k, from one join at max_k."""
    train, test = knn_frames(spark, base_dir)
    labels = train.select(F.col("customer_id").alias("neighbor_id"), F.col("y").alias("ny"))

    def accuracy(queries: DataFrame, side: str) -> DataFrame:
        nn = knn_join(queries, train, "customer_id", "customer_id", KNN_FEATURES, max_k).join(labels, "neighbor_id")
        w = Window.partitionBy("customer_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
        cum = nn.withColumn("votes", F.sum("ny").over(w)).join(queries.select("customer_id", "y"), "customer_id")
        pred = (F.col("votes") * 2 > F.col("rank")).cast("int")
        return cum.groupBy(F.col("rank").alias("k")).agg(F.avg((pred == F.col("y")).cast("double")).alias(side))

    out = accuracy(train, "train_accuracy").join(accuracy(test, "test_accuracy"), "k")
    return out.select(F.col("k").cast("int"), "train_accuracy", "test_accuracy")


def churn_tomek_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Opposite-label mutual nearest neighbours among training rows; the
    majority-label member of each link is listed with its partner."""
    train, _ = knn_frames(spark, base_dir)
    nn = knn_join(train, train, "customer_id", "customer_id", KNN_FEATURES, 1, exclude_self=True)
    lab = train.select("customer_id", "y")
    a = nn.join(lab, "customer_id").select("customer_id", "neighbor_id", "distance", F.col("y").alias("ya"))
    b = nn.select(F.col("customer_id").alias("neighbor_id"), F.col("neighbor_id").alias("back"))
    links = a.join(b, "neighbor_id").where(F.col("back") == F.col("customer_id")).join(
        lab.select(F.col("customer_id").alias("neighbor_id"), F.col("y").alias("yb")), "neighbor_id").where(
        F.col("ya") != F.col("yb"))
    counts = train.agg(F.sum("y").alias("pos"), F.count(F.lit(1)).alias("n"))
    majority = counts.select(F.when(F.col("pos") * 2 > F.col("n"), 1).otherwise(0).alias("maj"))
    return attach_row(links, majority).where(F.col("ya") == F.col("maj")).select(
        "customer_id", F.col("neighbor_id").alias("partner_id"), "distance")


def churn_pca(spark: SparkSession, base_dir: str) -> DataFrame:
    """Projection of subscribers on the first two principal components of the
    scaled numeric features.  The covariance is one aggregation; the 3x3
    eigen-decomposition runs on the driver."""
    kept, _ = split_quarantine(subscribers(spark, base_dir))
    wide, _ = wide_features(kept)
    x = wide.select("customer_id", *SCALED)
    aggs = [F.avg(c).alias(f"m_{c}") for c in SCALED]
    aggs += [F.covar_samp(a, b).alias(f"c_{i}_{j}") for i, a in enumerate(SCALED) for j, b in enumerate(SCALED) if j >= i]
    s = x.agg(*aggs).first()
    p = len(SCALED)
    cov = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            cov[i, j] = cov[j, i] = s[f"c_{i}_{j}"]
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for c in range(p):
        if vecs[np.argmax(np.abs(vecs[:, c])), c] < 0:
            vecs[:, c] = -vecs[:, c]
    total = float(vals.sum())
    centred = [F.col(c) - F.lit(float(s[f"m_{c}"])) for c in SCALED]

    def project(comp: int):
        return sum(F.lit(float(vecs[i, comp])) * centred[i] for i in range(p))

    return x.select("customer_id", project(0).alias("pc1"), project(1).alias("pc2"),
                    F.lit(float(vals[0]) / total).alias("explained1"), F.lit(float(vals[1]) / total).alias("explained2"))


def stratified_folds(df: DataFrame, key: str, label: str, folds: int = 5, seed: int = SEED) -> DataFrame:
    """(key, fold 1..folds): seeded ranks within each label dealt round-robin,
    so fold sizes per class differ by at most one."""
    h = df.select(key, label, seeded_hash(seed, [key]).alias("__h"))
    return ranks_by_value(h, [label], "__h", [key]).select(key, ((F.col("rank") - 1) % folds + 1).cast("int").alias("fold"))


def churn_cross_validation(spark: SparkSession, base_dir: str, folds: int = 5) -> DataFrame:
    """Five-fold stratified cross-validated ROC area of the logistic churn model."""
    kept, _ = split_quarantine(subscribers(spark, base_dir))
    wide, names = wide_features(kept)
    fold_of = stratified_folds(kept, "customer_id", "churn", folds)
    data = _assemble(wide.withColumn("split", F.lit("all")), names).join(fold_of, "customer_id")
    folder = run_folder(spark, "churn_cross_validation")
    ckpt = write_new_table(data, f"{folder}/folds")
    rows = []
    for i in range(1, folds + 1):
        train = ckpt.where(F.col("fold") != i)
        test = ckpt.where(F.col("fold") == i)
        scored = _scored(logistic_model(train), test)
        auc = roc_curve(scored, F.col("actual") == 1, "probability").select("auc").first()["auc"]
        rows.append((i, test.count(), float(auc) if auc is not None else None))
    scores = spark.createDataFrame(rows, "fold int, test_rows bigint, auc double")
    write_report(cross_validation_summary(scores), f"{folder}/summary")
    return scores


def cross_validation_summary(scores: DataFrame) -> DataFrame:
    """Mean, population deviation and 2.5-97.5% range of fold scores."""
    return scores.agg(F.avg("auc").alias("mean_auc"), F.stddev_pop("auc").alias("sd_auc"),
                      F.percentile("auc", 0.025).alias("low_auc"), F.percentile("auc", 0.975).alias("high_auc"))
