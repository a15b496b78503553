"""Clinical records: patient ages, condition durations ending at death,
chronic flags, per-condition means, the most chronic patients, body-mass
index classes and key conflicts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfolio.functions.numbers import band
from sparkfolio.functions.text import strip_ws
from sparkfolio.sources.tables import attach_row, read_raw

AGE_CUTOFF = "2020-04-05"  # ages of living patients are taken at this date
CHRONIC_MIN_YEARS = 1  # chronic when whole years of duration exceed this
HEIGHT, WEIGHT = "OB-HT", "OB-WT"  # observation codes of height (cm) and weight (kg)
INFECTION = 41100  # diagnosis code of the new virus
CHRONIC_DAYS = 731  # a condition that has lasted this long is chronic
BMI_EDGES = [18.5, 25.0, 30.0, 40.0]  # half-open body-mass index classes
BMI_LABELS = ["healthy", "overweight", "obese"]


def whole_years(days):
    """floor(days / 365.25) for durations above 365 days, else null."""
    return F.when(days > 365, F.floor(days / F.lit(365.25)))


def age_on(date: Column) -> Column:
    """Whole years from ``birth_date`` to a date; a date within the year before birth counts as 0."""
    age = F.floor(F.datediff(date, F.col("birth_date")) / F.lit(365.25)).cast("int")
    return F.when(age == -1, F.lit(0)).otherwise(age)


def age_date(cutoff: str) -> Column:
    return F.coalesce(F.col("death_date"), F.lit(cutoff).cast("date"))


def patient_ages(spark: SparkSession, base_dir: str, cutoff: str = AGE_CUTOFF) -> DataFrame:
    """Age in whole years at death or at the cut-off date."""
    p = read_raw(spark, base_dir, "patients")
    return p.select("patient_id", "birth_date", age_date(cutoff).alias("age_date"), age_on(age_date(cutoff)).alias("age"),
                    F.col("death_date").isNotNull().alias("deceased"))


def patient_population(spark: SparkSession, base_dir: str, cutoff: str = AGE_CUTOFF) -> DataFrame:
    """Shares, deaths and ages of all patients and by gender, ethnicity and race.

    Ages take few distinct values, so their exact median needs no sorting.
    """
    p = read_raw(spark, base_dir, "patients").withColumn("age", age_on(age_date(cutoff)))
    levels = [F.struct(F.lit("all").alias("dimension"), F.lit("all").alias("level"))]
    levels += [F.struct(F.lit(c).alias("dimension"), F.col(c).alias("level")) for c in ("gender", "ethnicity", "race")]
    rows = p.select(F.explode(F.array(*levels)).alias("d"), "age", "birth_date", "death_date").select("d.*", "*").drop("d")
    per = rows.groupBy("dimension", "level").agg(
        F.count(F.lit(1)).alias("patients"), F.count("death_date").alias("deceased"),
        F.count_if(F.col("death_date") < F.col("birth_date")).alias("death_before_birth"), F.min("age").alias("min_age"),
        F.max("age").alias("max_age"), F.avg("age").alias("mean_age"), F.median("age").alias("median_age"))
    return attach_row(per, p.agg(F.count(F.lit(1)).alias("__all"))).select(
        "dimension", "level", "patients", (F.lit(100.0) * F.col("patients") / F.col("__all")).alias("share_pct"), "deceased",
        "death_before_birth", "min_age", "max_age", "mean_age", "median_age")


def durations(spark: SparkSession, base_dir: str) -> DataFrame:
    d = read_raw(spark, base_dir, "diagnoses").distinct()
    p = read_raw(spark, base_dir, "patients").select("patient_id", "death_date")
    j = d.join(p, "patient_id", "inner")
    end = F.coalesce(F.col("death_date"), F.col("stop_date"))
    days = F.datediff(end, F.col("start_date"))
    years = whole_years(days).cast("int")
    chronic = F.when(days.isNotNull(), F.coalesce(years, F.lit(0)) > CHRONIC_MIN_YEARS)
    return j.select("patient_id", "code", "description", "start_date", end.alias("end_date"),
                    days.cast("int").alias("duration_days"), years.alias("whole_years"), chronic.alias("chronic"))


def condition_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duration of every distinct diagnosis, ending at death for the dead, with a chronic flag."""
    return durations(spark, base_dir)


def condition_duration_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean duration per description in days and whole years, with patients and open cases."""
    d = durations(spark, base_dir)
    per = d.groupBy("description").agg(
        F.round(F.avg("duration_days"), 0).alias("mean_days"), F.count_distinct("patient_id").alias("patients"),
        F.count_if(F.col("duration_days").isNull()).alias("open_cases"))
    return per.select("description", "mean_days", whole_years(F.col("mean_days")).cast("long").alias("mean_years"),
                      "patients", "open_cases")


def top_chronic_patients(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k patients with the most distinct chronic conditions (ties by patient_id)."""
    d = durations(spark, base_dir).where(F.col("chronic"))
    per = d.groupBy("patient_id").agg(F.count_distinct("description").alias("chronic_conditions"))
    top = per.orderBy(F.desc("chronic_conditions"), "patient_id").limit(k)
    names = read_raw(spark, base_dir, "patients").select("patient_id", "first_name", "last_name")
    w = Window.orderBy(F.desc("chronic_conditions"), "patient_id")
    return top.join(names, "patient_id", "left").select(
        F.row_number().over(w).cast("int").alias("position"), "patient_id", "first_name", "last_name",
        "chronic_conditions")


def chronic_conditions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chronic-condition analysis in long form: patient ages, chronic counts,
    per-condition means and the top ten patients."""
    ages = patient_ages(spark, base_dir).select(F.lit("patient_age").alias("section"), F.col("patient_id").alias("key"),
                                                F.lit("age").alias("measure"), F.col("age").cast("double").alias("value"))
    d = durations(spark, base_dir)
    flags = d.groupBy(F.coalesce(F.col("chronic").cast("string"), F.lit("open")).alias("key")).agg(
        F.count(F.lit(1)).cast("double").alias("value")).select(
        F.lit("chronic_flag").alias("section"), "key", F.lit("conditions").alias("measure"), "value")
    means = condition_duration_means(spark, base_dir).select(
        F.lit("condition_mean").alias("section"), F.col("description").alias("key"),
        F.lit("mean_days").alias("measure"), F.col("mean_days").alias("value"))
    top = top_chronic_patients(spark, base_dir).select(
        F.lit("top_patients").alias("section"), F.concat_ws("|", "position", "patient_id").alias("key"),
        F.lit("chronic_conditions").alias("measure"), F.col("chronic_conditions").cast("double").alias("value"))
    return ages.unionByName(flags).unionByName(means).unionByName(top)


def bmi_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """BMI of each same-day height and weight pair, its class and a 3-sigma flag.

    Heights and weights meet on (patient, date), never on patient alone, so
    no patient's measurements are crossed over dates.  The mean and
    deviation are a one-row aggregate broadcast back to the pairs.
    """
    obs = read_raw(spark, base_dir, "observations").distinct()
    value = strip_ws("value").try_cast("double")
    meas = obs.select("patient_id", "obs_date", "code", value.alias("v")).where(F.col("v").isNotNull())
    h = meas.where(F.col("code") == HEIGHT).select("patient_id", "obs_date", F.col("v").alias("height_cm"))
    w = meas.where(F.col("code") == WEIGHT).select("patient_id", "obs_date", F.col("v").alias("weight_kg"))
    pairs = h.join(w, ["patient_id", "obs_date"])
    bmi = F.round(F.try_divide("weight_kg", F.pow(F.col("height_cm") / 100.0, 2)), 1)
    pairs = pairs.withColumn("bmi", bmi).withColumn(
        "bmi_class", band("bmi", BMI_EDGES, BMI_LABELS, below="underweight", above="severely obese"))
    stats = pairs.agg(F.avg("bmi").alias("__m"), F.stddev_samp("bmi").alias("__s"))
    out = attach_row(pairs, stats)
    inside = (F.col("bmi") >= F.col("__m") - 3 * F.col("__s")) & (F.col("bmi") <= F.col("__m") + 3 * F.col("__s"))
    return out.select("patient_id", "obs_date", "height_cm", "weight_kg", "bmi", "bmi_class",
                      F.when(F.col("bmi_class") != "healthy", inside).alias("within_3sd"))


def condition_code_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys carrying more than one distinct value: diagnosis codes with
    several descriptions, and holiday store-days with both open and closed kinds."""
    d = read_raw(spark, base_dir, "diagnoses").select(
        F.lit("diagnosis_code").alias("check"), F.col("code").cast("string").alias("key_value"),
        F.col("description").alias("v"))
    h = read_raw(spark, base_dir, "store_holidays").select(
        F.lit("holiday_kind").alias("check"),
        F.concat_ws("|", F.col("store_id").cast("string"), strip_ws("store_name"),
                    F.date_format("holiday_date", "yyyy-MM-dd")).alias("key_value"), F.col("kind").alias("v"))
    both = d.unionByName(h).where(F.col("v").isNotNull())
    per = both.groupBy("check", "key_value").agg(F.array_sort(F.collect_set("v")).alias("vals"))
    return per.where(F.size("vals") > 1).select("check", "key_value", F.size("vals").cast("long").alias("value_count"),
                                                F.array_join("vals", " | ").alias("values"))


def patients_sharing_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every patient whose trimmed first and last name occur together more than once."""
    p = read_raw(spark, base_dir, "patients").withColumn("__f", strip_ws("first_name")).withColumn(
        "__l", strip_ws("last_name"))
    counts = p.groupBy("__f", "__l").agg(F.count(F.lit(1)).alias("name_count")).where(F.col("name_count") >= 2)
    return p.join(counts, ["__f", "__l"]).select("patient_id", "first_name", "last_name", "birth_date", "name_count")


def comorbid_conditions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of diagnosis codes that patients have both of, how much oftener than by chance, and which of the two came first.

    ``expected`` is the number of patients with both if the codes were independent among all patients; ``lift`` compares the
    patients found with it.  Diagnoses shrink to the first date per patient and code before codes are paired, and only those
    of one patient are.
    """
    patients = read_raw(spark, base_dir, "patients").select("patient_id")
    first = read_raw(spark, base_dir, "diagnoses").join(patients, "patient_id", "left_semi").groupBy("patient_id", "code").agg(
        F.min("start_date").alias("since"))
    a, b = (first.select("patient_id", F.col("code").alias(f"code_{x}"), F.col("since").alias(f"since_{x}")) for x in "ab")
    both = a.join(b, "patient_id").where("code_a < code_b").groupBy("code_a", "code_b").agg(
        F.count(F.lit(1)).alias("patients_both"), F.count_if(F.col("since_a") < F.col("since_b")).alias("a_first"),
        F.count_if(F.col("since_b") < F.col("since_a")).alias("b_first"))
    per_code = first.groupBy("code").agg(F.count(F.lit(1)).alias("patients"))
    for x in "ab":
        both = both.join(per_code.select(F.col("code").alias(f"code_{x}"), F.col("patients").alias(f"patients_{x}")), f"code_{x}")
    expected = F.col("patients_a") * F.col("patients_b") / F.col("__n").cast("double")
    return attach_row(both, patients.agg(F.count(F.lit(1)).alias("__n"))).withColumn("expected", expected).select(
        "code_a", "code_b", "patients_a", "patients_b", "patients_both", "expected",
        (F.col("patients_both") / F.col("expected")).alias("lift"), "a_first", "b_first")


def infection_severity(spark: SparkSession, base_dir: str, infection: int = INFECTION) -> DataFrame:
    """Deaths, age and length of illness of infected patients by their number of chronic conditions.

    An infection starts with a patient's first diagnosis of it and lasts until the latest end among the diagnoses of that day.
    Chronic are other codes diagnosed at least :data:`CHRONIC_DAYS` before and not ended by then.
    """
    diagnoses = read_raw(spark, base_dir, "diagnoses")
    ill = diagnoses.where(F.col("code") == infection).groupBy("patient_id", "start_date").agg(F.max("stop_date").alias("ended_on"))
    infected = ill.groupBy("patient_id").agg(F.min("start_date").alias("infected_on"),
                                             F.min_by("ended_on", "start_date").alias("well_on")).join(
        read_raw(spark, base_dir, "patients").select("patient_id", "birth_date", "death_date"), "patient_id")
    others = diagnoses.where(F.col("code") != infection).select("patient_id", "code", "start_date", "stop_date")
    lasting = (F.datediff("infected_on", "start_date") >= CHRONIC_DAYS) & (
        F.col("stop_date").isNull() | (F.col("stop_date") >= F.col("infected_on")))
    chronic = infected.select("patient_id", "infected_on").join(others, "patient_id").where(lasting).groupBy("patient_id").agg(
        F.count_distinct("code").alias("n"))
    per = infected.join(chronic, "patient_id", "left").groupBy(
        F.coalesce("n", F.lit(0)).cast("int").alias("chronic_conditions")).agg(
        F.count(F.lit(1)).alias("patients"), F.count_if(F.col("death_date") >= F.col("infected_on")).alias("deaths"),
        F.avg(F.datediff("infected_on", "birth_date") / F.lit(365.25)).alias("mean_age"),
        F.avg(F.datediff("well_on", "infected_on")).alias("mean_days_ill"))
    return per.select("chronic_conditions", "patients", "deaths", (F.lit(100.0) * F.col("deaths") / F.col("patients")).alias("death_pct"),
                      "mean_age", "mean_days_ill")
