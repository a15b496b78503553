"""Telecom subscribers: churn drivers, mixes, crosstabs, statistical tests,
correlations and joint distributions.

Attribute-level statistics unpivot the attributes into (column, level)
pairs and aggregate them with one shuffle.  Test statistics are
aggregations; only their tail probabilities run in Python, on the one
row per test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfolio.functions.numbers import equal_width_bin, pct
from sparkfolio.functions.text import strip_ws
from sparkfolio.operators.distributions import chi2_sf_col, f_sf_col, normal_sf_col, t_sf_col
from sparkfolio.operators.normality import shapiro_wilk
from sparkfolio.sources.tables import attach_row, read_raw

ALPHA = 0.05
CHURNED = "Yes"  # label value of a churned subscriber
RETAINED = "No"
NUMERIC = ["senior_citizen", "tenure", "monthly_charges", "total_charges"]


def subscribers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw(spark, base_dir, "subscribers")


def attribute_columns(df: DataFrame) -> list[str]:
    """Every text attribute except the id, total charges and the label, plus senior_citizen."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)
            and f.name not in ("customer_id", "total_charges", "churn")]
    return text + ["senior_citizen"]


def attribute_levels(df: DataFrame, null_label: str | None = "null") -> DataFrame:
    """(column_name, level, churn) rows: every attribute of every subscriber."""
    cols = attribute_columns(df)
    lvl = (lambda c: F.coalesce(F.col(c).cast("string"), F.lit(null_label))) if null_label else (
        lambda c: F.col(c).cast("string"))
    return df.select("churn", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), lvl(c).alias("level")) for c in cols])).alias("a")).select(
        "a.column_name", "a.level", "churn")


def parsed_total_charges(col: str = "total_charges"):
    """Total charges read as a number after trimming; blank or unreadable is null."""
    return strip_ws(col).try_cast("double")


def churn_drivers(spark: SparkSession, base_dir: str, min_rate: float = 40.0) -> DataFrame:
    """Churn rate of every level of every attribute, levels above ``min_rate`` percent, ranked."""
    per = attribute_levels(subscribers(spark, base_dir)).groupBy("column_name", "level").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("churn") == CHURNED).alias("churned"))
    per = per.withColumn("__rate", F.lit(100.0) * F.col("churned") / F.col("customers")).where(F.col("__rate") > min_rate)
    w = Window.orderBy(F.desc("__rate"), "column_name", "level")
    return per.select("column_name", "level", "customers", "churned", F.round("__rate", 2).alias("churn_rate_pct"),
                      F.row_number().over(w).cast("int").alias("position"))


def senior_tenure_mix(spark: SparkSession, base_dir: str, max_tenure: int = 12) -> DataFrame:
    """Contract and churn mix of senior and non-senior subscribers in their first year."""
    s = subscribers(spark, base_dir).where(F.col("tenure") <= max_tenure)
    per = s.groupBy("senior_citizen", "contract", "churn").agg(F.count(F.lit(1)).alias("customers"))
    return per.select("senior_citizen", "contract", "churn", "customers",
                      pct("customers", F.sum("customers").over(Window.partitionBy("senior_citizen"))).alias("share_pct"))


def churn_crosstab(spark: SparkSession, base_dir: str, attribute: str = "contract") -> DataFrame:
    """Churned and retained counts per level of one attribute, empty cells as zero."""
    s = subscribers(spark, base_dir)
    return s.groupBy(F.col(attribute).cast("string").alias("level")).agg(
        F.count_if(F.col("churn") == RETAINED).alias("churn_no"), F.count_if(F.col("churn") == CHURNED).alias("churn_yes"),
        F.count_if(F.col("churn").isNull() | ~F.col("churn").isin(CHURNED, RETAINED)).alias("other_label"),
        F.count(F.lit(1)).alias("total"))


def churn_chi_square(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chi-square independence test of every attribute against churn (Yates at 1 df)."""
    long = attribute_levels(subscribers(spark, base_dir), null_label=None).where(
        F.col("level").isNotNull() & F.col("churn").isNotNull())
    obs = long.groupBy("column_name", "level", "churn").agg(F.count(F.lit(1)).alias("o"))
    levels = obs.groupBy("column_name", "level").agg(F.sum("o").alias("row_total"))
    labels = obs.groupBy("column_name", "churn").agg(F.sum("o").alias("col_total"))
    sizes = levels.groupBy("column_name").agg(F.sum("row_total").alias("n"), F.count(F.lit(1)).alias("r"))
    ncols = labels.groupBy("column_name").agg(F.count(F.lit(1)).alias("c"))
    grid = levels.join(labels, "column_name").join(obs, ["column_name", "level", "churn"], "left").fillna({"o": 0})
    grid = grid.join(sizes, "column_name").join(ncols, "column_name")
    df_ = (F.col("r") - 1) * (F.col("c") - 1)
    e = F.col("row_total") * F.col("col_total") / F.col("n")
    corr = F.when(df_ == 1, F.lit(0.5)).otherwise(F.lit(0.0))
    term = F.pow(F.greatest(F.abs(F.col("o") - e) - corr, F.lit(0.0)), 2) / e
    stat = grid.groupBy("column_name").agg(F.sum(term).alias("statistic"), F.first(df_).alias("df"))
    stat = stat.where(F.col("df") >= 1)
    out = stat.withColumn("p_value", chi2_sf_col(F.col("statistic"), F.col("df").cast("double")))
    return out.select("column_name", "statistic", F.col("df").cast("long"), "p_value",
                      (F.col("p_value") < ALPHA).alias("reject"))


def _two_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    s = subscribers(spark, base_dir).where(F.col("monthly_charges").isNotNull())
    y, n = F.col("churn") == CHURNED, F.col("churn") == RETAINED
    return s.agg(
        F.count_if(y).alias("n1"), F.count_if(n).alias("n2"),
        F.avg(F.when(y, F.col("monthly_charges"))).alias("m1"), F.avg(F.when(n, F.col("monthly_charges"))).alias("m2"),
        F.var_samp(F.when(y, F.col("monthly_charges"))).alias("v1"),
        F.var_samp(F.when(n, F.col("monthly_charges"))).alias("v2"))


def charges_t_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Welch and pooled two-sample t-tests of monthly charges, churned against retained."""
    g = _two_groups(spark, base_dir)
    se_w = F.sqrt(F.col("v1") / F.col("n1") + F.col("v2") / F.col("n2"))
    df_w = F.pow(F.col("v1") / F.col("n1") + F.col("v2") / F.col("n2"), 2) / (
        F.pow(F.col("v1") / F.col("n1"), 2) / (F.col("n1") - 1) + F.pow(F.col("v2") / F.col("n2"), 2) / (F.col("n2") - 1))
    sp = ((F.col("n1") - 1) * F.col("v1") + (F.col("n2") - 1) * F.col("v2")) / (F.col("n1") + F.col("n2") - 2)
    se_p = F.sqrt(sp * (F.lit(1.0) / F.col("n1") + F.lit(1.0) / F.col("n2")))
    rows = g.select(F.explode(F.array(
        F.struct(F.lit("welch").alias("method"), ((F.col("m1") - F.col("m2")) / se_w).alias("t"), df_w.alias("df")),
        F.struct(F.lit("pooled").alias("method"), ((F.col("m1") - F.col("m2")) / se_p).alias("t"),
                 (F.col("n1") + F.col("n2") - 2).cast("double").alias("df")),
    )).alias("r")).select("r.*")
    rows = rows.withColumn("p_value", F.lit(2.0) * t_sf_col(F.abs("t"), F.col("df")))
    return rows.select("method", "t", "df", "p_value", (F.col("p_value") < ALPHA).alias("reject"))


def charges_z_test_two(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unpooled two-sample z-test of mean monthly charges, churned against retained."""
    g = _two_groups(spark, base_dir)
    z = (F.col("m1") - F.col("m2")) / F.sqrt(F.col("v1") / F.col("n1") + F.col("v2") / F.col("n2"))
    out = g.select("n1", "n2", F.col("m1").alias("mean1"), F.col("m2").alias("mean2"), z.alias("z"))
    out = out.withColumn("p_value", F.lit(2.0) * normal_sf_col(F.abs("z")))
    return out.withColumn("reject", F.col("p_value") < ALPHA)


def charges_anova(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-way ANOVA of monthly charges across payment methods."""
    s = subscribers(spark, base_dir).where(F.col("payment_method").isNotNull() & F.col("monthly_charges").isNotNull())
    g = s.groupBy("payment_method").agg(F.count(F.lit(1)).alias("n"), F.avg("monthly_charges").alias("m"),
                                        F.coalesce(F.var_samp("monthly_charges"), F.lit(0.0)).alias("v"))
    total = s.agg(F.avg("monthly_charges").alias("gm"))
    parts = attach_row(g, total).agg(
        F.sum(F.col("n") * F.pow(F.col("m") - F.col("gm"), 2)).alias("between"),
        F.sum((F.col("n") - 1) * F.col("v")).alias("within"), F.count(F.lit(1)).alias("k"), F.sum("n").alias("N"))
    f = F.try_divide(F.try_divide("between", F.col("k") - 1), F.try_divide("within", F.col("N") - F.col("k")))
    out = parts.select(f.alias("f"), (F.col("k") - 1).cast("long").alias("df_between"),
                       (F.col("N") - F.col("k")).cast("long").alias("df_within"))
    out = out.withColumn("p_value", f_sf_col(F.col("f"), F.col("df_between").cast("double"),
                                             F.col("df_within").cast("double")))
    return out.withColumn("reject", F.col("p_value") < ALPHA)


def charges_normality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shapiro-Wilk W of tenure and of monthly charges, one column at a time."""
    s = subscribers(spark, base_dir)
    return shapiro_wilk(s, "tenure").unionByName(shapiro_wilk(s, "monthly_charges"))


def subscriber_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlations of the numeric columns, lower triangle."""
    s = subscribers(spark, base_dir).select(
        F.col("senior_citizen").cast("double").alias("senior_citizen"), F.col("tenure").cast("double").alias("tenure"),
        "monthly_charges", parsed_total_charges().alias("total_charges"))
    pairs = [(a, b) for i, a in enumerate(NUMERIC) for b in NUMERIC[:i]]
    aggs = []
    for a, b in pairs:
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        aggs += [F.corr(F.when(both, F.col(a)), F.when(both, F.col(b))).alias(f"{a}__{b}__r"),
                 F.count_if(both).alias(f"{a}__{b}__n")]
    one = s.agg(*aggs)
    rows = one.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), F.col(f"{a}__{b}__n").alias("n"),
                 F.col(f"{a}__{b}__r").alias("correlation")) for a, b in pairs])).alias("r")).select("r.*")
    return rows.withColumn("correlation", F.when((F.col("n") >= 2) & ~F.isnan("correlation"), F.col("correlation")))


def tenure_charges_density(spark: SparkSession, base_dir: str, bins: int = 10) -> DataFrame:
    """Joint ten-by-ten distribution of tenure and monthly charges by churn label."""
    s = subscribers(spark, base_dir).where(F.col("tenure").isNotNull() & F.col("monthly_charges").isNotNull())
    span = s.agg(F.min("tenure").alias("t0"), F.max("tenure").alias("t1"), F.min("monthly_charges").alias("c0"),
                 F.max("monthly_charges").alias("c1"))
    b = attach_row(s, span).select(
        "churn", equal_width_bin("tenure", "t0", "t1", bins).alias("tenure_bin"),
        equal_width_bin("monthly_charges", "c0", "c1", bins).alias("charges_bin"))
    return b.groupBy("churn", "tenure_bin", "charges_bin").agg(F.count(F.lit(1)).alias("customers"))


def churn_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn dashboard numbers in long form: drivers, senior mix, churn share
    per attribute level and the contract crosstab."""
    drivers = churn_drivers(spark, base_dir).select(
        F.lit("drivers").alias("section"), F.concat_ws("|", "column_name", "level").alias("key"),
        F.lit("churn_rate_pct").alias("measure"), F.col("churn_rate_pct").alias("value"))
    mix = senior_tenure_mix(spark, base_dir).select(
        F.lit("senior_mix").alias("section"), F.concat_ws("|", F.col("senior_citizen").cast("string"), "contract",
                                                          "churn").alias("key"),
        F.lit("share_pct").alias("measure"), F.col("share_pct").alias("value"))
    share = attribute_levels(subscribers(spark, base_dir)).groupBy("column_name", "level", "churn").agg(
        F.count(F.lit(1)).alias("n"))
    share = share.select(F.lit("churn_share").alias("section"),
                         F.concat_ws("|", "column_name", "level", F.coalesce("churn", F.lit("null"))).alias("key"),
                         F.lit("share_pct").alias("measure"),
                         pct("n", F.sum("n").over(Window.partitionBy("column_name", "level"))).alias("value"))
    cross = churn_crosstab(spark, base_dir).select(
        F.lit("contract_crosstab").alias("section"), F.coalesce("level", F.lit("null")).alias("key"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                            for m in ("churn_no", "churn_yes", "other_label", "total")])).alias("r")).select(
        "section", "key", "r.*")
    return drivers.unionByName(mix).unionByName(share).unionByName(cross)
