"""Retail purchases and returns: cleaning, monthly and weekly volumes,
return rates, returning customers, age at purchase and top customers.

A negative quantity is a return; it reuses its purchase's transaction_id.
Calendars for zero-filled series are generated from a one-row span
aggregate, so no table is ever crossed with another.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfolio.functions.dates import parse_day_first, week_sunday, whole_years_between
from sparkfolio.functions.numbers import band, pct
from sparkfolio.session import run_folder
from sparkfolio.sources.tables import read_raw, write_new_table

AGE_EDGES = [25, 35, 45, 55]  # buyer age bands: under 25, 25-34, 35-44, 45-54, 55+
AGE_LABELS = ["25-34", "35-44", "45-54"]
CLEAN_COLS = ["transaction_id", "cust_id", "tran_date", "prod_cat", "prod_subcat", "qty", "rate", "tax", "total_amt",
              "store_type", "is_return"]


def read_dates(purchases: DataFrame) -> DataFrame:
    """Distinct purchases with the day-first date read as ``tran_date``, beside its text as ``written_date``."""
    distinct = purchases.distinct().withColumnRenamed("tran_date", "written_date")
    return distinct.withColumns({"tran_date": parse_day_first("written_date"), "is_return": F.col("qty") < 0})


def split_purchases(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined): distinct rows with a readable day-first date,
    and the distinct rows whose date cannot be read."""
    dated = read_dates(purchases)
    bad = dated.where("tran_date is null").drop("tran_date").withColumnRenamed("written_date", "tran_date")
    return dated.where("tran_date is not null").select(*CLEAN_COLS), bad.select(*purchases.columns)


def clean_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_purchases(read_raw(spark, base_dir, "purchases"))[0]


def purchases_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean purchases, written in one pass and partitioned by year; rows without a readable date form the partition without
    a year, which is their quarantine."""
    dated = read_dates(read_raw(spark, base_dir, "purchases")).withColumn("year", F.year("tran_date"))
    written = write_new_table(dated, f"{run_folder(spark, 'purchases_clean')}/purchases", partition_by=["year"])
    return written.where("year is not null").select(*CLEAN_COLS)


def _volumes(df: DataFrame, keys: list[str]) -> DataFrame:
    r = F.col("is_return")
    return df.groupBy(*keys).agg(
        F.count_if(~r).alias("purchases"),
        F.count_if(r).alias("returns"),
        F.sum(F.when(~r, F.col("qty"))).alias("units"),
        F.sum(F.when(~r, F.col("total_amt"))).alias("gross_amount"),
        (-F.sum(F.when(r, F.col("total_amt")))).alias("returned_amount"),
        F.sum("total_amt").alias("net_amount"),
    )


def _zero_fill(df: DataFrame) -> DataFrame:
    return df.fillna({"purchases": 0, "returns": 0, "units": 0, "gross_amount": 0.0, "returned_amount": 0.0,
                      "net_amount": 0.0})


def monthly_volume(clean: DataFrame) -> DataFrame:
    """Every month from the first to the last present, labelled by its last day."""
    per = _volumes(clean.withColumn("period_end", F.last_day("tran_date")), ["period_end"])
    span = clean.agg(F.trunc(F.min("tran_date"), "month").alias("a"), F.trunc(F.max("tran_date"), "month").alias("b"))
    months = span.select(F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 MONTH"))).alias("m")).select(
        F.last_day("m").alias("period_end"))
    return _zero_fill(months.join(per, "period_end", "left")).select(
        "period_end", "purchases", "returns", F.col("units").cast("long"), "gross_amount", "returned_amount",
        "net_amount")


def monthly_purchase_volume(spark: SparkSession, base_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Monthly purchases, returns, units and amounts, empty months as zero."""
    return monthly_volume(clean or clean_purchases(spark, base_dir))


def weekly_purchase_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly (Monday-Sunday, labelled by Sunday) purchases, returns and net amount.

    Rows with a null store_type are the whole chain with every week from the
    first to the last and empty weeks as zero; the others split by store
    type and list only weeks with rows.
    """
    clean = clean_purchases(spark, base_dir).withColumn("week_end", week_sunday("tran_date"))
    cols = ["week_end", "store_type", "purchases", "returns", "net_amount"]
    total = _volumes(clean, ["week_end"])
    span = clean.agg(F.min("week_end").alias("a"), F.max("week_end").alias("b"))
    weeks = span.select(F.explode(F.sequence("a", "b", F.expr("INTERVAL 7 DAYS"))).alias("week_end"))
    chain = _zero_fill(weeks.join(total, "week_end", "left")).withColumn("store_type", F.lit(None).cast("string"))
    split = _volumes(clean, ["week_end", "store_type"])
    return chain.select(*cols).unionByName(split.select(*cols))


def return_rate_by_category(spark: SparkSession, base_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Return rate by product category and subcategory, by rows and by quantity."""
    r = F.col("is_return")
    per = (clean or clean_purchases(spark, base_dir)).groupBy("prod_cat", "prod_subcat").agg(
        F.count_if(~r).alias("purchase_rows"), F.count_if(r).alias("return_rows"),
        F.coalesce(F.sum(F.when(~r, F.col("qty"))), F.lit(0)).cast("long").alias("units_bought"),
        F.coalesce(-F.sum(F.when(r, F.col("qty"))), F.lit(0)).cast("long").alias("units_returned"))
    return per.select("*", pct("return_rows", "purchase_rows", 2).alias("return_rate_pct"),
                      pct("units_returned", "units_bought", 2).alias("unit_return_rate_pct"))


def customer_return_shares(spark: SparkSession, base_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Share of buying customers who returned anything, and who returned everything."""
    r = F.col("is_return")
    rows = clean or clean_purchases(spark, base_dir)
    # a transaction counts as returned by what came back under its number, whoever the customer of the row is
    whole = rows.groupBy("transaction_id").agg(
        (F.coalesce(-F.sum(F.when(r, F.col("qty"))), F.lit(0)) >= F.sum(F.when(~r, F.col("qty")))).cast("int").alias("all_back"))
    own = rows.groupBy("cust_id", "transaction_id").agg(F.max(r.cast("int")).alias("has_return"), F.max((~r).cast("int")).alias("has_purchase"))
    per_cust = own.join(whole, "transaction_id").groupBy("cust_id").agg(
        F.max("has_purchase").alias("buyer"), F.max("has_return").alias("returner"),
        F.min(F.when(F.col("has_purchase") == 1, F.col("all_back"))).alias("full"))
    buyers = per_cust.where(F.col("buyer") == 1)
    agg = buyers.agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("returner") == 1).alias("returning_customers"),
                     F.count_if(F.col("full") == 1).alias("full_returners"))
    return agg.select("customers", "returning_customers", "full_returners",
                      pct("returning_customers", "customers", 2).alias("returning_pct"),
                      pct("full_returners", "customers", 2).alias("full_return_pct"))


def age_at_purchase(spark: SparkSession, base_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Purchases, returns and net amount by buyer age band at the purchase date and category."""
    buyers = read_raw(spark, base_dir, "buyers").select(F.col("customer_id").alias("cust_id"), "birth_date")
    rows = (clean or clean_purchases(spark, base_dir)).join(buyers, "cust_id", "inner")
    age = whole_years_between("birth_date", "tran_date")
    label = F.when(F.col("birth_date").isNull(), "unknown").otherwise(
        band(age, AGE_EDGES, AGE_LABELS, below="under 25", above="55+"))
    r = F.col("is_return")
    return rows.withColumn("age_band", label).groupBy("age_band", "prod_cat").agg(
        F.count_if(~r).alias("purchases"), F.count_if(r).alias("returns"), F.sum("total_amt").alias("net_amount"))


def top_customers_per_store_type(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k customers with the largest net spending in each store type."""
    per = clean_purchases(spark, base_dir).groupBy("store_type", "cust_id").agg(
        F.sum("total_amt").alias("net_amount"), F.count_distinct("transaction_id").alias("transactions"))
    w = Window.partitionBy("store_type").orderBy(F.desc("net_amount"), "cust_id")
    top = per.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
    return top.select("store_type", F.col("position").cast("int"), "cust_id", "net_amount", "transactions")


def monthly_net_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-on-month change of net amount over the zero-filled series, and its mean."""
    m = monthly_volume(clean_purchases(spark, base_dir)).select("period_end", "net_amount")
    change = F.col("net_amount") - F.lag("net_amount").over(Window.orderBy("period_end"))
    with_change = m.withColumn("change", change)
    return with_change.withColumn("mean_change", F.avg("change").over(Window.partitionBy()))


def return_matching(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every return beside the purchase it gives back, matched by transaction, customer and product.

    ``purchase_date`` is the latest purchase not after the return; ``units_bought`` and ``units_back`` count what was bought
    and returned up to the day of the return, that day included.  ``status`` is ``unmatched`` without a purchase, else
    ``partial``, ``full`` or ``excess``.  One running window does it all, so returns are never joined to purchases.
    """
    r = F.col("is_return")
    key = ["transaction_id", "cust_id", "prod_cat", "prod_subcat"]
    so_far = Window.partitionBy(*key).orderBy("tran_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = clean_purchases(spark, base_dir).select(
        *key, "tran_date", "is_return", (-F.col("qty")).alias("units"),
        F.max(F.when(~r, F.col("tran_date"))).over(so_far).alias("purchase_date"),
        F.coalesce(F.sum(F.when(~r, F.col("qty"))).over(so_far), F.lit(0)).cast("long").alias("units_bought"),
        F.sum(F.when(r, -F.col("qty"))).over(so_far).alias("units_back"))
    status = (F.when(F.col("purchase_date").isNull(), "unmatched").when(F.col("units_back") > F.col("units_bought"), "excess")
              .when(F.col("units_back") == F.col("units_bought"), "full").otherwise("partial"))
    return rows.where("is_return").select(
        *key, F.col("tran_date").alias("return_date"), "units", "purchase_date",
        F.datediff("tran_date", "purchase_date").alias("days_to_return"), "units_bought", "units_back", status.alias("status"))


def customer_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many customers of each first-purchase month buy again in each later month, and what they spend; returns don't count.

    Purchases shrink to one row per customer and month first; only those rows are ordered by customer.
    """
    month = F.trunc("tran_date", "month").alias("month")
    active = clean_purchases(spark, base_dir).where(~F.col("is_return")).groupBy("cust_id", month).agg(
        F.sum("total_amt").alias("amount"))
    cohort = F.min("month").over(Window.partitionBy("cust_id"))
    per = active.withColumn("cohort_month", cohort).groupBy(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active"), F.sum("amount").alias("amount"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("cohort_month"))
    return per.withColumn("customers", size).select(
        "cohort_month", "months_since", "customers", "active",
        (F.lit(100.0) * F.col("active") / F.col("customers")).alias("retention_pct"), "amount")


def returns_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases and returns report in long form: monthly volumes, return
    rates by product, returning customers and age at purchase, from purchases cleaned once."""
    clean = purchases_clean(spark, base_dir)

    def long(df: DataFrame, section: str, key_cols: list[str], measures: list[str]) -> DataFrame:
        key = F.concat_ws("|", *[F.col(c).cast("string") for c in key_cols]) if key_cols else F.lit("")
        return df.select(F.lit(section).alias("section"), key.alias("key"), F.explode(F.array(*[
            F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures
        ])).alias("r")).select("section", "key", "r.measure", "r.value")

    parts = [
        long(monthly_purchase_volume(spark, base_dir, clean), "monthly_volume", ["period_end"],
             ["purchases", "returns", "units", "gross_amount", "returned_amount", "net_amount"]),
        long(return_rate_by_category(spark, base_dir, clean), "return_rate", ["prod_cat", "prod_subcat"],
             ["return_rate_pct", "unit_return_rate_pct"]),
        long(customer_return_shares(spark, base_dir, clean), "returning_customers", [],
             ["customers", "returning_customers", "full_returners", "returning_pct", "full_return_pct"]),
        long(age_at_purchase(spark, base_dir, clean), "age_at_purchase", ["age_band", "prod_cat"],
             ["purchases", "returns", "net_amount"]),
    ]
    return reduce(DataFrame.unionByName, parts)
