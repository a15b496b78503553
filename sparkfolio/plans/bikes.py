"""Bike share: trip validation and cleaning, then usage by hour, weekday,
station, route, age and user type.

Scale notes.  ``trips`` is the fact table.  Every KPI aggregates with
partial aggregation first.  The busiest start station may hold a large share
of all rows; its rows only ever meet algebraic aggregates (count, sum, min,
max) or the bucketed exact-quantile operator, never a single-task sort.
Scalars such as the global minimum and maximum are one-row aggregates
broadcast to the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfolio.functions.numbers import band, equal_width_bin, lift_pct, pct
from sparkfolio.functions.text import clean_label
from sparkfolio.operators.quantiles import exact_quantiles, fences
from sparkfolio.session import run_folder
from sparkfolio.sources.schemas import RAW_SCHEMAS
from sparkfolio.sources.tables import attach_row, read_csv, read_raw, write_new_table, write_report

YEAR = 2019  # the year of the trips; rider age is YEAR - birth_year
TEXT_COLS = ["trip_duration", "from_station_name", "to_station_name", "user_type", "gender"]
AGE_EDGES = [6, 18, 25, 35, 45, 55, 65, 95]  # half-open rider age bands
AGE_LABELS = ["6-17", "18-24", "25-34", "35-44", "45-54", "55-64", "65+"]
CLEAN_COLS = ["trip_id", "start_time", "end_time", "bike_id", "from_station_id", "from_station_name",
              "to_station_id", "to_station_name", "user_type", "gender", "birth_year", "age", "ride_minutes",
              "weekday", "hour"]


def minutes_between(start: str, end: str):
    """Elapsed minutes between two zone-free timestamps (microsecond exact)."""
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / F.lit(60_000_000.0)


def reject_reason(df: DataFrame):
    """First failing validation rule of a trip, or null when it passes."""
    any_null = F.lit(False)
    for c in df.columns:
        any_null = any_null | F.col(c).isNull()
    age = F.lit(YEAR) - F.col("birth_year")
    in_year = (F.year("start_time") == YEAR) & F.year("end_time").isin(YEAR, YEAR + 1)
    return (
        F.when(any_null, "null")
        .when(F.col("end_time") < F.col("start_time"), "reversed")
        .when(~((age > 5) & (age <= 94)), "age")
        .when(~in_year, "year")
    )


def judge_trips(trips: DataFrame) -> DataFrame:
    """Distinct trips with the ``reason`` for which a trip is rejected; only the others are cleaned and get the added columns."""
    distinct = trips.distinct()
    marked = distinct.withColumn("reason", reject_reason(distinct))
    kept = F.col("reason").isNull()
    added = {"age": (F.lit(YEAR) - F.col("birth_year")).cast("int"), "ride_minutes": minutes_between("start_time", "end_time"),
             "weekday": F.date_format("start_time", "EEEE"), "hour": F.hour("start_time")}
    return marked.withColumns({c: F.when(kept, clean_label(c)).otherwise(F.col(c)) for c in TEXT_COLS}
                              | {c: F.when(kept, value) for c, value in added.items()})


def split_trips(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, quarantined) from raw trips; whole-row repeats removed first."""
    judged = judge_trips(trips)
    return judged.where("reason is null").select(*CLEAN_COLS), judged.where("reason is not null").select(*trips.columns, "reason")


def clean_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept trips (lazy), read with the declared schema."""
    return split_trips(read_raw(spark, base_dir, "trips", RAW_SCHEMAS["trips"]))[0]


def trips_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate and clean trips in one pass; the table of this run is partitioned into accepted trips, which are returned,
    and the quarantine of rejected ones with their reason."""
    judged = judge_trips(read_raw(spark, base_dir, "trips", RAW_SCHEMAS["trips"])).withColumn("accepted", F.col("reason").isNull())
    written = write_new_table(judged, f"{run_folder(spark, 'trips_clean')}/trips", partition_by=["accepted"])
    return written.where("accepted").select(*CLEAN_COLS)


def _share_within(df: DataFrame, parent: str, count: str = "rides"):
    return F.lit(100.0) * F.col(count) / F.sum(count).over(Window.partitionBy(parent))


def ride_usage_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rides, mean minutes and share of the user type's rides, per start hour."""
    per = clean_trips(spark, base_dir).groupBy("user_type", "hour").agg(
        F.count(F.lit(1)).alias("rides"), F.avg("ride_minutes").alias("mean_minutes"))
    return per.select("user_type", F.col("hour").cast("int"), "rides", "mean_minutes",
                      _share_within(per, "user_type").alias("share_pct"))


def ride_usage_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rides, mean and total minutes and share of the user type's rides, per weekday."""
    per = clean_trips(spark, base_dir).groupBy("user_type", "weekday").agg(
        F.count(F.lit(1)).alias("rides"), F.avg("ride_minutes").alias("mean_minutes"),
        F.sum("ride_minutes").alias("total_minutes"))
    return per.select("user_type", "weekday", "rides", "mean_minutes", "total_minutes",
                      _share_within(per, "user_type").alias("share_pct"))


def station_names(kept: DataFrame) -> DataFrame:
    """Each start station's most frequent cleaned name (ties: smallest)."""
    names = kept.groupBy("from_station_id", "from_station_name").count()
    w = Window.partitionBy("from_station_id").orderBy(F.desc("count"), "from_station_name")
    return names.withColumn("rn", F.row_number().over(w)).where("rn = 1").select(
        "from_station_id", F.col("from_station_name").alias("station_name"))


def top_start_stations(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k busiest start stations for each user type."""
    kept = clean_trips(spark, base_dir)
    per = kept.groupBy("user_type", "from_station_id").agg(F.count(F.lit(1)).alias("rides"))
    w = Window.partitionBy("user_type").orderBy(F.desc("rides"), "from_station_id")
    top = per.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
    return top.join(station_names(kept), "from_station_id", "left").select(
        "user_type", F.col("position").cast("int"), "from_station_id", "station_name", "rides")


def popular_routes(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent ordered start-to-end pairs, round trips included."""
    per = clean_trips(spark, base_dir).groupBy("from_station_id", "to_station_id").agg(
        F.count(F.lit(1)).alias("rides"), F.avg("ride_minutes").alias("mean_minutes"))
    top = per.orderBy(F.desc("rides"), "from_station_id", "to_station_id").limit(k)
    w = Window.orderBy(F.desc("rides"), "from_station_id", "to_station_id")
    return top.select(F.row_number().over(w).cast("int").alias("position"), "from_station_id", "to_station_id",
                      "rides", "mean_minutes", (F.col("from_station_id") == F.col("to_station_id")).alias("round_trip"))


def describe(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """count, mean, sample deviation, min, quartiles and max per group."""
    moments = df.groupBy(*keys).agg(
        F.avg(value).alias("mean"), F.stddev_samp(value).alias("sd"), F.min(value).alias("min"),
        F.max(value).alias("max"))
    q = exact_quantiles(df, keys, value, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    return q.join(moments, keys).select(*keys, "n", "mean", "sd", "min", "q1", "median", "q3", "max")


def ride_duration_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Describe ride minutes per user type and gender."""
    return describe(clean_trips(spark, base_dir), ["user_type", "gender"], "ride_minutes")


def rides_by_age_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rides and mean minutes per rider age band and user type, with share of all rides."""
    kept = clean_trips(spark, base_dir).withColumn("age_band", band("age", AGE_EDGES, AGE_LABELS))
    per = kept.groupBy("age_band", "user_type").agg(F.count(F.lit(1)).alias("rides"),
                                                    F.avg("ride_minutes").alias("mean_minutes"))
    return per.select("age_band", "user_type", "rides", "mean_minutes",
                      (F.lit(100.0) * F.col("rides") / F.sum("rides").over(Window.partitionBy())).alias("share_pct"))


def rider_age_fences(spark: SparkSession, base_dir: str) -> DataFrame:
    """IQR fences of rider age and ride minutes, and counts strictly outside."""
    trips = read_raw(spark, base_dir, "trips").distinct()
    ok = F.lit(True)
    for c in trips.columns:
        ok = ok & F.col(c).isNotNull()
    rows = trips.where(ok & (F.col("end_time") >= F.col("start_time")))
    long = rows.select(F.explode(F.array(
        F.struct(F.lit("age").alias("measure"), (F.lit(YEAR) - F.col("birth_year")).cast("double").alias("x")),
        F.struct(F.lit("ride_minutes").alias("measure"), minutes_between("start_time", "end_time").alias("x")),
    )).alias("r")).select("r.measure", "r.x")
    q = exact_quantiles(long, ["measure"], "x", [0.25, 0.75], ["q1", "q3"])
    lower, upper = fences("q1", "q3")
    q = q.withColumn("lower", lower).withColumn("upper", upper)
    counts = long.join(F.broadcast(q.select("measure", "lower", "upper")), "measure").groupBy("measure").agg(
        F.count_if(F.col("x") < F.col("lower")).alias("below"),
        F.count_if(F.col("x") > F.col("upper")).alias("above"))
    return q.join(counts, "measure").select("measure", "n", "q1", "q3", "lower", "upper", "below", "above")


def ride_weekend_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user type: lift of mean daily rides and of mean ride minutes on weekends."""
    kept = clean_trips(spark, base_dir).withColumn("day", F.to_date("start_time"))
    kept = kept.where(F.year("day") == YEAR)
    daily = kept.groupBy("user_type", "day").agg(F.count(F.lit(1)).alias("rides"))
    calendar = kept.select("user_type").distinct().select(
        "user_type", F.explode(F.sequence(F.lit(f"{YEAR}-01-01").cast("date"),
                                          F.lit(f"{YEAR}-12-31").cast("date"))).alias("day"))
    full = calendar.join(daily, ["user_type", "day"], "left").fillna({"rides": 0})
    wk = F.weekday("day") >= 5
    day_means = full.groupBy("user_type").agg(
        F.avg(F.when(wk, F.col("rides"))).cast("double").alias("t"),
        F.avg(F.when(~wk, F.col("rides"))).cast("double").alias("c"))
    minute_means = kept.groupBy("user_type").agg(
        F.avg(F.when(F.weekday("day") >= 5, F.col("ride_minutes"))).alias("t"),
        F.avg(F.when(F.weekday("day") < 5, F.col("ride_minutes"))).alias("c"))
    both = day_means.withColumn("measure", F.lit("daily_rides")).unionByName(
        minute_means.withColumn("measure", F.lit("ride_minutes")))
    return both.select("user_type", "measure", F.col("t").alias("mean_treated"), F.col("c").alias("mean_control"),
                       lift_pct("t", "c").alias("lift_pct"))


def station_hour_modes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each start station's most frequent start hour or hours (ties kept)."""
    per = clean_trips(spark, base_dir).groupBy("from_station_id", "hour").agg(F.count(F.lit(1)).alias("rides"))
    top = per.withColumn("__max", F.max("rides").over(Window.partitionBy("from_station_id")))
    return top.where(F.col("rides") == F.col("__max")).select("from_station_id", F.col("hour").cast("int"), "rides")


def ride_minutes_histogram(spark: SparkSession, base_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width bins of ride minutes over all kept rows, counted per user type."""
    kept = clean_trips(spark, base_dir)
    span = kept.agg(F.min("ride_minutes").alias("lo"), F.max("ride_minutes").alias("hi"))
    binned = attach_row(kept.select("user_type", "ride_minutes"), span).withColumn(
        "bin", equal_width_bin("ride_minutes", "lo", "hi", bins))
    counts = binned.groupBy("user_type", "bin").agg(F.count(F.lit(1)).alias("rides"))
    grid = attach_row(kept.select("user_type").distinct(), span).select(
        "user_type", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    return grid.join(counts, ["user_type", "bin"], "left").select(
        "user_type", F.col("bin").cast("int"), (F.col("lo") + F.col("bin") * width).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * width).alias("upper"),
        F.coalesce("rides", F.lit(0)).cast("long").alias("rides"))


def ride_minutes_quantiles_approx(spark: SparkSession, base_dir: str, rel_error: float = 1e-4) -> DataFrame:
    """Approximate p50, p90 and p99 of ride minutes per start station.

    ``percentile_approx`` keeps a bounded sketch per group, so a hot station
    never holds its rows in memory; the rank error stays within
    ``rel_error * n``.
    """
    accuracy = int(2.0 / rel_error)
    per = clean_trips(spark, base_dir).groupBy("from_station_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("ride_minutes", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return per.select("from_station_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def trip_rule_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count distinct trips breaking each cross-column rule (zero counts kept)."""
    t = read_raw(spark, base_dir, "trips").distinct()
    age = F.lit(YEAR) - F.col("birth_year")
    stated = F.regexp_replace("trip_duration", ",", "").try_cast("double")
    actual = F.timestamp_diff("MICROSECOND", F.col("start_time"), F.col("end_time")) / F.lit(1e6)
    rules = {
        "end_before_start": F.col("end_time") < F.col("start_time"),
        "start_not_2019": F.year("start_time") != YEAR,
        "end_not_2019_2020": ~F.year("end_time").isin(YEAR, YEAR + 1),
        "age_over_94": age > 94,
        "age_5_or_less": age <= 5,
        "duration_mismatch": F.abs(stated - actual) > 1,
    }
    counts = t.agg(*[F.count_if(F.coalesce(expr, F.lit(False))).alias(name) for name, expr in rules.items()])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(name).alias("violations")) for name in rules
    ])).alias("r")).select("r.rule", "r.violations")


def ride_usage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bike-share usage report in long form: use by hour, weekday, station,
    age band, gender and user type, from trips cleaned once for all parts."""
    kept = write_new_table(clean_trips(spark, base_dir), f"{run_folder(spark, 'ride_usage_report')}/clean")

    def dim(name: str, col) -> DataFrame:
        per = kept.groupBy("user_type", col.alias("level")).agg(
            F.count(F.lit(1)).alias("rides"), F.avg("ride_minutes").alias("mean_minutes"))
        return per.select(F.lit(name).alias("dimension"), "user_type", F.col("level").cast("string"), "rides",
                          "mean_minutes", pct("rides", F.sum("rides").over(Window.partitionBy("user_type")))
                          .alias("share_pct"))

    parts = [
        dim("hour", F.col("hour")), dim("weekday", F.col("weekday")), dim("gender", F.col("gender")),
        dim("age_band", band("age", AGE_EDGES, AGE_LABELS)), dim("start_station", F.col("from_station_id")),
        dim("user_type", F.col("user_type")),
    ]
    return reduce(DataFrame.unionByName, parts)


def load_trip_quarters(spark: SparkSession, paths: dict[int, str], renames: dict[str, str]) -> DataFrame:
    """Unite quarterly trip files (quarter: path) whose headers differ; reports the rows of each quarter and of all.

    ``renames`` maps header names that differ to the trip table's.  Rows and values stay as they are in the files.
    """
    schema = spark.createDataFrame([], RAW_SCHEMAS["trips"]).schema
    parts = [read_csv(spark, path, schema, renames).select(F.lit(q).alias("quarter"), "*")
             for q, path in sorted(paths.items())]
    folder = run_folder(spark, "trip_quarters_load")
    trips = write_new_table(reduce(DataFrame.unionByName, parts), f"{folder}/trips")
    write_report(trips.rollup("quarter").agg(F.count(F.lit(1)).alias("rows")), f"{folder}/rows")
    return trips


def station_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where bikes run out or pile up: rides leaving and reaching each station, and bikes carried in or out between rides.

    A ride that starts elsewhere than its bike's last ride ended shows that the bike was carried.  All rides count that do not
    end before they start, whatever is known of the rider, as a missing ride would break the path of its bike.
    At every station first_bikes + arrivals + carried_in = departures + carried_out + last_bikes.

    Rides are distributed by bike once: removing copies and following the bike both work within that distribution.
    """
    rides = read_raw(spark, base_dir, "trips").where("end_time >= start_time").select(
        "bike_id", "trip_id", "start_time", "from_station_id", "to_station_id").repartition("bike_id").distinct()
    path = Window.partitionBy("bike_id").orderBy("start_time", "trip_id")
    path_rides = rides.select("from_station_id", "to_station_id", F.lag("to_station_id").over(path).alias("came_from"),
                              F.lead("from_station_id").over(path).alias("goes_on_from"))

    def visit(station: str, departure: int, other: str) -> Column:
        carried = F.coalesce(F.col(other) != F.col(station), F.lit(False)).cast("int")
        end_of_path = F.col(other).isNull().cast("int")
        none = F.lit(0)
        return F.struct(
            F.col(station).alias("station_id"), F.lit(departure).alias("departures"), F.lit(1 - departure).alias("arrivals"),
            (carried if departure else none).alias("carried_in"), (none if departure else carried).alias("carried_out"),
            (end_of_path if departure else none).alias("first_bikes"), (none if departure else end_of_path).alias("last_bikes"))

    visits = path_rides.select(F.inline(F.array(visit("from_station_id", 1, "came_from"), visit("to_station_id", 0, "goes_on_from"))))
    return visits.groupBy("station_id").agg(*[F.sum(c).alias(c) for c in visits.columns[1:]])
