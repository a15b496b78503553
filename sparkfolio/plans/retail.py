"""Retail chain: the store-section-day mart and the KPIs computed over it.

Inputs are four raw tables: daily sales per store section, the shop
dimension (one row per section, store attributes repeated), in-store events
as date intervals and store holidays.  ``store_day_mart`` cleans and joins
them into one wide row per section and day; every KPI below is an
aggregation of that mart.

Scale notes.  Sales are the only table that grows with time; the shop,
event-day and holiday-day tables are reduced to one row per join key before
they are joined, so each join is many-to-one and adaptive execution can
broadcast them when their measured size allows.  KPIs aggregate with partial
(map-side) aggregation before any shuffle, and windows only ever run over
already aggregated, key-bounded tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfolio.functions.dates import is_weekend, time_of_day
from sparkfolio.functions.numbers import lift_pct, pct
from sparkfolio.functions.text import clean_text
from sparkfolio.operators.ordering import positions_by_hash
from sparkfolio.operators.quantiles import exact_quantiles, fences
from sparkfolio.session import run_folder
from sparkfolio.sources.tables import attach_row, read_raw, write_new_table, write_report

NO_HOLIDAY = "não houve feriado"  # label of a day without a holiday (kind and fixed flag too)
CLOSED = "fechado"  # holiday kind meaning the store is closed
FIXED_YES, FIXED_NO = "Sim", "Não"  # fixed-date holiday flag values

SALES_COLS = ["section_id", "store_name", "sale_date", "units", "revenue", "skus_added", "skus_removed",
              "price_var_up", "price_var_down"]

MART_COLS = ["section_id", "store_id", "store_name", "section", "city", "region", "sale_date", "units", "revenue",
             "skus_added", "skus_removed", "price_var_up", "price_var_down", "staff", "skus", "tills",
             "self_checkouts", "opens_at", "closes_at", "event_count", "holiday_description", "holiday_kind",
             "holiday_fixed", "year", "month"]


# --------------------------------------------------------------------------- cleaning


def clean_sales(sales: DataFrame) -> DataFrame:
    """Clean store names and drop whole-row repeats."""
    return sales.select(*[clean_text(c).alias(c) if c == "store_name" else F.col(c) for c in SALES_COLS]).distinct()


def unify_spelling(df: DataFrame, col: str) -> DataFrame:
    """Replace each value by its most frequent spelling among values equal
    ignoring case (ties: the smallest string).  The spelling table has one
    row per distinct value, so it is tiny next to the data."""
    spell = df.where(F.col(col).isNotNull()).groupBy(F.lower(col).alias("__k"), F.col(col).alias("__s")).count()
    w = Window.partitionBy("__k").orderBy(F.desc("count"), F.asc("__s"))
    canon = spell.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").select("__k", F.col("__s").alias("__c"))
    return (
        df.withColumn("__k", F.lower(col))
        .join(canon, "__k", "left")
        .withColumn(col, F.col("__c"))
        .drop("__k", "__c")
    )


def clean_shops(shops: DataFrame) -> DataFrame:
    """Clean store names, sections and cities; unify section spellings."""
    cleaned = shops.select(
        "section_id", "store_id", "city_id", "region_id",
        clean_text("store_name").alias("store_name"),
        clean_text("section").alias("section"),
        clean_text("city").alias("city"),
        "region", "opens_at", "closes_at", "productivity_per_hour", "staff", "skus", "tills", "self_checkouts",
    )
    return unify_spelling(cleaned, "section")


def event_days(events: DataFrame) -> DataFrame:
    """Events per covered store-day: one row per (store_id, store_name, day).

    Each distinct cleaned event covers start..end inclusive; a null end
    covers the start day only and an end before the start covers nothing.
    """
    distinct = events.select(
        "store_id", clean_text("store_name").alias("store_name"), "description", "start_date", "end_date"
    ).distinct()
    last = F.coalesce(F.col("end_date"), F.col("start_date"))
    days = distinct.where(last >= F.col("start_date")).select(
        "store_id", "store_name", F.explode(F.sequence(F.col("start_date"), last)).alias("sale_date")
    )
    return days.groupBy("store_id", "store_name", "sale_date").agg(F.count(F.lit(1)).alias("event_count"))


def holiday_days(holidays: DataFrame) -> DataFrame:
    """One row per store-day with its holiday label, kind and fixed flag."""
    h = holidays.select("store_id", clean_text("store_name").alias("store_name"), "holiday_date", "description",
                        "kind", "fixed")
    return h.groupBy("store_id", "store_name", F.col("holiday_date").alias("sale_date")).agg(
        F.array_join(F.array_sort(F.collect_set("description")), " / ").alias("holiday_description"),
        F.when(F.max(F.col("kind") == CLOSED), F.lit(CLOSED)).otherwise(F.lit("aberto")).alias("holiday_kind"),
        F.when(F.max(F.col("fixed") == FIXED_YES), F.lit(FIXED_YES)).otherwise(F.lit(FIXED_NO)).alias("holiday_fixed"),
    )


def join_steps(sales: DataFrame, shops: DataFrame, events: DataFrame, holidays: DataFrame) -> dict[str, DataFrame]:
    """The sales rows before any join and after each left join, by step name."""
    day = ["store_id", "store_name", "sale_date"]
    with_shops = sales.join(shops, ["section_id", "store_name"], "left")
    with_events = with_shops.join(events, day, "left")
    return {"sales": sales, "shops": with_shops, "events": with_events, "holidays": with_events.join(holidays, day, "left")}


def mart_steps(sales: DataFrame, shops: DataFrame, events: DataFrame, holidays: DataFrame) -> dict[str, DataFrame]:
    """Join cleaned sales to the other raw tables, each reduced to one row per
    join key first, so that no join multiplies sales rows."""
    sh = clean_shops(shops).select(
        "section_id", "store_name", "store_id", "section", "city", "region", "staff", "skus", "tills",
        "self_checkouts", "opens_at", "closes_at",
    )
    return join_steps(sales, sh, event_days(events), holiday_days(holidays))


def wide_rows(joined: DataFrame) -> DataFrame:
    """Mart columns from fully joined sales rows, with two extra columns
    ``opens_tod``/``closes_tod`` (``HH:mm:ss``) used by schedule KPIs."""
    return joined.select(
        "section_id", "store_id", "store_name", "section", "city", "region", "sale_date", "units", "revenue",
        "skus_added", "skus_removed", "price_var_up", "price_var_down", "staff", "skus", "tills", "self_checkouts",
        time_of_day("opens_at").alias("opens_at"),
        time_of_day("closes_at").alias("closes_at"),
        F.coalesce("event_count", F.lit(0)).cast("long").alias("event_count"),
        F.coalesce("holiday_description", F.lit(NO_HOLIDAY)).alias("holiday_description"),
        F.coalesce("holiday_kind", F.lit(NO_HOLIDAY)).alias("holiday_kind"),
        F.coalesce("holiday_fixed", F.lit(NO_HOLIDAY)).alias("holiday_fixed"),
        F.year("sale_date").alias("year"),
        F.month("sale_date").alias("month"),
        time_of_day("opens_at", "HH:mm:ss").alias("opens_tod"),
        time_of_day("closes_at", "HH:mm:ss").alias("closes_tod"),
    )


def load_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the four raw tables and build the mart (with schedule extras)."""
    sales = clean_sales(read_raw(spark, base_dir, "section_sales"))
    dimensions = [read_raw(spark, base_dir, t) for t in ("shops", "store_events", "store_holidays")]
    return wide_rows(mart_steps(sales, *dimensions)["holidays"])


def store_day_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """One wide row per cleaned distinct sales row: shop attributes, event
    count and holiday labels attached.

    Written partitioned by year, for jobs that read some years only, beside
    the row counts before and after each join.
    """
    folder = run_folder(spark, "store_day_mart")
    sales = write_new_table(clean_sales(read_raw(spark, base_dir, "section_sales")), f"{folder}/sales")
    steps = mart_steps(sales, *[read_raw(spark, base_dir, t) for t in ("shops", "store_events", "store_holidays")])
    write_report(step_counts(steps), f"{folder}/join_counts")
    return write_new_table(wide_rows(steps["holidays"]).select(*MART_COLS), f"{folder}/mart", partition_by=["year"])


def step_counts(steps: dict[str, DataFrame]) -> DataFrame:
    """Rows before and after each join: (step, rows_in, rows_out)."""
    names = list(steps)
    return reduce(DataFrame.unionByName, [
        attach_row(steps[after].agg(F.count(F.lit(1)).alias("rows_out")),
                   steps[before].agg(F.count(F.lit(1)).alias("rows_in")))
        .select(F.lit(after).alias("step"), "rows_in", "rows_out")
        for before, after in zip(names, names[1:])])


# --------------------------------------------------------------------------- helpers


def _store_rows(mart: DataFrame) -> DataFrame:
    return mart.where(F.col("store_id").isNotNull())


def store_day_revenue(mart: DataFrame) -> DataFrame:
    """Store-day revenue: the sum over the store's sections, nulls ignored
    (null when every value that day is null)."""
    return _store_rows(mart).groupBy("store_id", "sale_date").agg(
        F.min("store_name").alias("store_name"), F.sum("revenue").alias("revenue")
    )


def _lift_rows(df: DataFrame, treated, keys: list[str]) -> DataFrame:
    """Mean units and revenue for treated against control rows, as two rows
    per key (measure 'units' and 'revenue'), in one aggregation pass."""
    control = ~treated
    aggs = []
    for m in ("units", "revenue"):
        aggs += [
            F.avg(F.when(treated, F.col(m))).alias(f"{m}__t"),
            F.avg(F.when(control, F.col(m))).alias(f"{m}__c"),
        ]
    agg = df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
    rows = agg.select(
        *keys,
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("measure"), F.col(f"{m}__t").cast("double").alias("mean_treated"),
                     F.col(f"{m}__c").cast("double").alias("mean_control"))
            for m in ("units", "revenue")
        ])).alias("r"),
    ).select(*keys, "r.*")
    return rows.withColumn("lift_pct", lift_pct("mean_treated", "mean_control"))


# --------------------------------------------------------------------------- KPIs


def yearly_revenue(mart: DataFrame) -> DataFrame:
    """Revenue, growth on the previous year present, stores and revenue per store."""
    yearly = mart.groupBy("year").agg(
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        F.count_distinct("store_id").alias("store_count"),
    )
    prev = F.lag("revenue").over(Window.orderBy("year"))
    return yearly.select(
        F.col("year").cast("int").alias("year"),
        "revenue",
        F.when(prev.isNull(), F.lit(0.0)).otherwise(F.round(F.lit(100.0) * F.try_divide(F.col("revenue") - prev, prev), 2))
        .alias("growth_pct"),
        F.col("store_count").cast("long").alias("store_count"),
        F.try_divide(F.col("revenue"), F.col("store_count").cast("double")).alias("revenue_per_store"),
    )


def yearly_revenue_growth(spark: SparkSession, base_dir: str, mart: DataFrame | None = None) -> DataFrame:
    """Chain revenue per year, growth on the previous year, stores selling and revenue per store."""
    return yearly_revenue(mart or load_mart(spark, base_dir))


def store_revenue_ranking(spark: SparkSession, base_dir: str, mart: DataFrame | None = None) -> DataFrame:
    """Competition rank of stores by yearly revenue within each year."""
    mart = _store_rows(mart or load_mart(spark, base_dir))
    per = mart.groupBy("year", "store_id").agg(
        F.min("store_name").alias("store_name"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")
    )
    w = Window.partitionBy("year").orderBy(F.desc("revenue"))
    return per.select(F.col("year").cast("int"), "store_id", "store_name", "revenue",
                      F.rank().over(w).cast("int").alias("revenue_rank"))


def staffing_gap(spark: SparkSession, base_dir: str, mart: DataFrame | None = None) -> DataFrame:
    """Pair the i-th store by revenue with the i-th largest headcount.

    A store whose own headcount is below the paired one is flagged as
    understaffed for its revenue position.
    """
    mart = _store_rows(mart or load_mart(spark, base_dir)).where(F.col("staff").isNotNull())
    per = mart.groupBy("store_id").agg(
        F.min("store_name").alias("store_name"),
        F.sum("revenue").alias("revenue"),
        F.max("staff").alias("staff"),
    )
    ranked = per.withColumn(
        "revenue_position", F.row_number().over(Window.orderBy(F.desc_nulls_last("revenue"), "store_id"))
    ).withColumn("staff_position", F.row_number().over(Window.orderBy(F.desc("staff"), "store_id")))
    paired = ranked.select(F.col("staff_position").alias("revenue_position"), F.col("staff").alias("paired_staff"))
    out = ranked.join(paired, "revenue_position", "left")
    return out.select(
        "store_id", "store_name", "revenue", "staff",
        F.col("revenue_position").cast("int"),
        "paired_staff",
        (F.col("staff") - F.col("paired_staff")).alias("staff_gap"),
        ((F.col("staff") - F.col("paired_staff")) < 0).alias("understaffed"),
    )


def event_lift(spark: SparkSession, base_dir: str, mart: DataFrame | None = None) -> DataFrame:
    """Percent lift of mean units and revenue per section-day on event days."""
    mart = mart or load_mart(spark, base_dir)
    return _lift_rows(mart, F.col("event_count") > 0, [])


def holiday_lift(spark: SparkSession, base_dir: str, mart: DataFrame | None = None) -> DataFrame:
    """Percent lift of mean units and revenue per section-day on holidays."""
    mart = mart or load_mart(spark, base_dir)
    return _lift_rows(mart, F.col("holiday_description") != F.lit(NO_HOLIDAY), [])


def weekend_lift(spark: SparkSession, base_dir: str, mart: DataFrame | None = None) -> DataFrame:
    """Per store, percent lift of mean units and revenue per section-day on weekends."""
    mart = _store_rows(mart or load_mart(spark, base_dir))
    return _lift_rows(mart, is_weekend("sale_date"), ["store_id"])


def best_days_per_store(spark: SparkSession, base_dir: str, mart: DataFrame | None = None) -> DataFrame:
    """Each store's highest-revenue day or days (ties kept)."""
    days = store_day_revenue(mart or load_mart(spark, base_dir)).where(F.col("revenue").isNotNull())
    best = days.withColumn("__max", F.max("revenue").over(Window.partitionBy("store_id")))
    return best.where(F.col("revenue") == F.col("__max")).select("store_id", "store_name", "sale_date", "revenue")


def monthly_revenue_change(spark: SparkSession, base_dir: str, mart: DataFrame | None = None) -> DataFrame:
    """Monthly store revenue and percent change on the store's previous month present."""
    mart = _store_rows(mart or load_mart(spark, base_dir))
    per = mart.groupBy("store_id", "year", "month").agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
    prev = F.lag("revenue").over(Window.partitionBy("store_id").orderBy("year", "month"))
    return per.select(
        "store_id", F.col("year").cast("int"), F.col("month").cast("int"), "revenue",
        F.when(prev.isNull(), F.lit(0.0)).otherwise(F.round(F.lit(100.0) * F.try_divide(F.col("revenue") - prev, prev), 2))
        .alias("change_pct"),
    )


def opening_hours_productivity(spark: SparkSession, base_dir: str, mart: DataFrame | None = None) -> DataFrame:
    """Schedule label, hours open per day and revenue per open hour, per store."""
    mart = _store_rows(mart or load_mart(spark, base_dir)).where("opens_tod IS NOT NULL AND closes_tod IS NOT NULL")
    per = mart.groupBy("store_id").agg(
        F.min("store_name").alias("store_name"),
        F.min("opens_tod").alias("o"),
        F.max("closes_tod").alias("c"),
        F.count_distinct("sale_date").alias("open_days"),
        F.sum("revenue").alias("revenue"),
    )

    def minutes(c):
        return (F.substring(c, 1, 2).cast("int") * 60 + F.substring(c, 4, 2).cast("int")
                + F.substring(c, 7, 2).cast("int") / 60.0)

    raw = (minutes(F.col("c")) - minutes(F.col("o"))) / 60.0
    hours = F.when(raw <= 0, raw + 24).otherwise(raw)
    return per.select(
        "store_id", "store_name", F.concat_ws(" - ", "o", "c").alias("schedule"),
        hours.cast("double").alias("hours_open"),
        F.col("open_days").cast("long"), "revenue",
        F.try_divide(F.col("revenue"), hours * F.col("open_days")).alias("revenue_per_open_hour"),
    )


def till_share(spark: SparkSession, base_dir: str, mart: DataFrame | None = None) -> DataFrame:
    """Self-checkout share of a store's tills and revenue per till."""
    mart = _store_rows(mart or load_mart(spark, base_dir))
    per = mart.groupBy("store_id").agg(
        F.max("tills").alias("tills"), F.max("self_checkouts").alias("self_checkouts"),
        F.sum("revenue").alias("revenue"),
    ).where(F.col("tills").isNotNull() & F.col("self_checkouts").isNotNull())
    total = F.col("tills") + F.col("self_checkouts")
    return per.select(
        "store_id", "tills", "self_checkouts",
        pct("self_checkouts", total, 2).alias("self_checkout_share_pct"),
        "revenue",
        F.try_divide(F.col("revenue"), total.cast("double")).alias("revenue_per_till"),
    )


def price_change_mix(spark: SparkSession, base_dir: str, mart: DataFrame | None = None) -> DataFrame:
    """How often each section's days show price increases or decreases."""
    mart = (mart or load_mart(spark, base_dir)).where(F.col("section").isNotNull())
    per = mart.groupBy("section").agg(
        F.count(F.lit(1)).alias("day_rows"),
        F.count_if(F.col("price_var_up") > 0).alias("up_rows"),
        F.count_if(F.col("price_var_down") > 0).alias("down_rows"),
    )
    return per.select("section", "day_rows", "up_rows", "down_rows",
                      pct("up_rows", "day_rows", 2).alias("up_share_pct"),
                      pct("down_rows", "day_rows", 2).alias("down_share_pct"))


def assortment_sku_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chain assortment: each store's SKU range counted once, beside the sum
    of distinct SKU values (where equal ranges of two stores count once)."""
    shops = read_raw(spark, base_dir, "shops")
    per = shops.groupBy("store_id").agg(F.max("skus").alias("skus")).where(F.col("skus").isNotNull())
    return per.agg(
        F.count(F.lit(1)).alias("store_count"),
        F.sum("skus").cast("long").alias("skus_total"),
        F.sum_distinct("skus").cast("long").alias("skus_distinct_sum"),
        F.max("skus").alias("skus_max"),
        F.min("skus").alias("skus_min"),
    )


def section_revenue_mix(spark: SparkSession, base_dir: str, mart: DataFrame | None = None) -> DataFrame:
    """Each section's percent of its store's revenue."""
    mart = _store_rows(mart or load_mart(spark, base_dir)).where(F.col("section").isNotNull())
    per = mart.groupBy("store_id", "section").agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy("store_id"))
    return per.select("store_id", "section", "revenue", F.try_divide(F.lit(100.0) * F.col("revenue"), total)
                      .alias("share_pct"))


def revenue_box_stats(spark: SparkSession, base_dir: str, mart: DataFrame | None = None) -> DataFrame:
    """Box-plot numbers of section-day revenue per section."""
    mart = (mart or load_mart(spark, base_dir)).where(F.col("section").isNotNull() & F.col("revenue").isNotNull())
    return box_stats(mart, ["section"], "revenue")


def box_stats(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Quartiles, whiskers at the furthest points inside the 1.5 IQR fences,
    and the count of values strictly outside them."""
    q = exact_quantiles(df, keys, value, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    lower, upper = fences("q1", "q3")
    q = q.withColumn("__lo", lower).withColumn("__hi", upper)
    joined = df.select(*keys, F.col(value).alias("__x")).join(q.select(*keys, "__lo", "__hi"), keys)
    whisk = joined.groupBy(*keys).agg(
        F.min(F.when(F.col("__x") >= F.col("__lo"), F.col("__x"))).alias("lower_whisker"),
        F.max(F.when(F.col("__x") <= F.col("__hi"), F.col("__x"))).alias("upper_whisker"),
        F.count_if((F.col("__x") < F.col("__lo")) | (F.col("__x") > F.col("__hi"))).alias("outliers"),
    )
    return q.join(whisk, keys).select(*keys, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def low_revenue_days(spark: SparkSession, base_dir: str, limit: float = 10000.0, min_days: int = 2, mart: DataFrame | None = None) -> DataFrame:
    """Flag stores with at least ``min_days`` days of revenue below ``limit``."""
    days = store_day_revenue(mart or load_mart(spark, base_dir))
    per = days.groupBy("store_id").agg(F.count_if(F.col("revenue") < F.lit(limit)).alias("low_days"))
    return per.select("store_id", F.col("low_days").cast("long"), (F.col("low_days") >= min_days).alias("flagged"))


def stores_above_mean(spark: SparkSession, base_dir: str, mart: DataFrame | None = None) -> DataFrame:
    """Stores whose total revenue is at or above the mean over stores."""
    mart = _store_rows(mart or load_mart(spark, base_dir))
    per = mart.groupBy("store_id").agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
    with_mean = per.withColumn("mean_revenue", F.avg("revenue").over(Window.partitionBy()))
    return with_mean.where(F.col("revenue") >= F.col("mean_revenue"))


def store_month_pivot(spark: SparkSession, base_dir: str, year: int = 2022, mart: DataFrame | None = None) -> DataFrame:
    """Store x month revenue matrix for one year (conditional sums, one pass)."""
    mart = _store_rows(mart or load_mart(spark, base_dir)).where(F.col("year") == year)
    months = []
    for m in range(1, 13):
        in_month = F.col("month") == m
        months.append(
            F.when(F.count_if(in_month) > 0, F.coalesce(F.sum(F.when(in_month, F.col("revenue"))), F.lit(0.0)))
            .alias(f"m{m:02d}")
        )
    per = mart.groupBy("store_id").agg(*months)
    total = F.aggregate(F.array(*[F.coalesce(F.col(f"m{m:02d}"), F.lit(0.0)) for m in range(1, 13)]), F.lit(0.0),
                        lambda acc, x: acc + x)
    return per.withColumn("total", total)


def seeded_row_shuffle(spark: SparkSession, base_dir: str, seed: int = 42, mart: DataFrame | None = None) -> DataFrame:
    """A reproducible random order of mart rows: positions 1..n from a seeded hash."""
    mart = (mart or load_mart(spark, base_dir)).select("section_id", "store_name", "sale_date")
    return positions_by_hash(mart, ["section_id", "store_name", "sale_date"], seed)


def sales_join_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts around each join of the mart: in, out, unmatched, repeated.

    The holiday step joins the raw (distinct, name-cleaned) holiday rows
    without reducing them, to expose store-days with two holidays.
    """
    sales = write_new_table(clean_sales(read_raw(spark, base_dir, "section_sales")),
                            f"{run_folder(spark, 'sales_join_audit')}/sales")
    shops = clean_shops(read_raw(spark, base_dir, "shops")).select("section_id", "store_name", "store_id")
    events = event_days(read_raw(spark, base_dir, "store_events"))
    holidays = read_raw(spark, base_dir, "store_holidays").select(
        "store_id", clean_text("store_name").alias("store_name"), F.col("holiday_date").alias("sale_date"),
        F.col("description").alias("h_description"), "kind", "fixed",
    ).distinct()
    steps = join_steps(sales, *[d.withColumn(f"in_{name}", F.lit(True)) for name, d in
                                (("shops", shops), ("events", events), ("holidays", holidays))])

    def quality(name: str) -> DataFrame:
        rows = steps[name]
        copies = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
        return copies.agg(
            F.coalesce(F.sum(F.when(F.col(f"in_{name}").isNull(), F.col("copies"))), F.lit(0)).alias("unmatched"),
            F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeated_rows"),
        ).select(F.lit(name).alias("step"), "*")

    found = reduce(DataFrame.unionByName, [quality(name) for name in ("shops", "events", "holidays")])
    return step_counts(steps).join(found, "step").select("step", "rows_in", "rows_out", "unmatched", "repeated_rows")


def retail_kpi_report(spark: SparkSession, base_dir: str, mart: DataFrame | None = None) -> DataFrame:
    """The retail KPI report as one long table (kpi, key, measure, value).

    Combines yearly growth, store rankings, staffing gap, assortment,
    schedules, tills, price-change mix and event and holiday lift.  Every part
    reads the columns it needs from a published mart or, without one, from a
    mart written once.
    """
    mart = mart or write_new_table(load_mart(spark, base_dir), f"{run_folder(spark, 'retail_kpi_report')}/mart")

    def long(df: DataFrame, kpi: str, key_cols: list[str], measures: list[str]) -> DataFrame:
        key = F.concat_ws("|", *[F.col(c).cast("string") for c in key_cols]) if key_cols else F.lit("")
        return df.select(
            F.lit(kpi).alias("kpi"), key.alias("key"),
            F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                                for m in measures])).alias("r"),
        ).select("kpi", "key", "r.measure", "r.value")

    parts = [
        long(yearly_revenue_growth(spark, base_dir, mart), "yearly_revenue_growth", ["year"],
             ["revenue", "growth_pct", "store_count", "revenue_per_store"]),
        long(store_revenue_ranking(spark, base_dir, mart), "store_revenue_ranking", ["year", "store_id"],
             ["revenue", "revenue_rank"]),
        long(staffing_gap(spark, base_dir, mart), "staffing_gap", ["store_id"], ["revenue", "staff", "paired_staff",
                                                                            "staff_gap"]),
        long(assortment_sku_totals(spark, base_dir), "assortment_sku_totals", [],
             ["store_count", "skus_total", "skus_distinct_sum", "skus_max", "skus_min"]),
        long(opening_hours_productivity(spark, base_dir, mart), "opening_hours_productivity", ["store_id", "schedule"],
             ["hours_open", "open_days", "revenue_per_open_hour"]),
        long(till_share(spark, base_dir, mart), "till_share", ["store_id"],
             ["self_checkout_share_pct", "revenue_per_till"]),
        long(price_change_mix(spark, base_dir, mart), "price_change_mix", ["section"],
             ["up_share_pct", "down_share_pct"]),
        long(event_lift(spark, base_dir, mart), "event_lift", ["measure"],
             ["mean_treated", "mean_control", "lift_pct"]),
        long(holiday_lift(spark, base_dir, mart), "holiday_lift", ["measure"],
             ["mean_treated", "mean_control", "lift_pct"]),
    ]
    return reduce(DataFrame.unionByName, parts)
