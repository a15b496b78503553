"""Declared schemas of the raw tables, so no job depends on inference."""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _ddl(spec: str) -> T.StructType:
    """``"a bigint, b string"`` -> StructType, without needing a running JVM."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


RAW_DDL = {
    "shops": (
        "section_id bigint, store_id bigint, city_id bigint, region_id bigint, store_name string, section string, "
        "city string, region string, opens_at timestamp_ntz, closes_at timestamp_ntz, productivity_per_hour double, "
        "staff bigint, skus bigint, tills bigint, self_checkouts bigint"
    ),
    "section_sales": (
        "section_id bigint, store_name string, sale_date date, units bigint, revenue double, skus_added bigint, "
        "skus_removed bigint, price_var_up double, price_var_down double"
    ),
    "store_events": "store_id bigint, store_name string, description string, start_date date, end_date date",
    "store_holidays": (
        "store_id bigint, store_name string, holiday_date date, description string, kind string, fixed string"
    ),
    "trips": (
        "trip_id bigint, start_time timestamp_ntz, end_time timestamp_ntz, bike_id bigint, trip_duration string, "
        "from_station_id bigint, from_station_name string, to_station_id bigint, to_station_name string, "
        "user_type string, gender string, birth_year double"
    ),
    "purchases": (
        "transaction_id bigint, cust_id bigint, tran_date string, prod_cat string, prod_subcat string, qty bigint, "
        "rate double, tax double, total_amt double, store_type string"
    ),
    "buyers": "customer_id bigint, birth_date date, gender string, city_code bigint",
    "repairs": (
        "repair_id bigint, brand string, model string, workshop string, status string, immobilized string, "
        "situation_point string, creation_date string, appraisal_date string, repair_authorization_date string, "
        "repair_scheduling_date string, start_repair_date string, end_repair_date string, towing_date bigint, "
        "kms string, repair_time string, days_delay_without_weekends string, parts_estimate_eur string, "
        "body_metal_labor_estimate_eur string, paint_labor_estimate_eur string, paint_material_estimate_eur string, "
        "supplementary_material_estimate_eur string, body_metal_labor_hours string, paint_labor_hours string, "
        "body_metal_labor_hours_estimate string, paint_labor_hours_estimate string"
    ),
    "patients": (
        "patient_id string, first_name string, last_name string, gender string, race string, ethnicity string, "
        "birth_date date, death_date date"
    ),
    "diagnoses": "patient_id string, code bigint, description string, start_date date, stop_date date",
    "observations": (
        "obs_date date, patient_id string, encounter_id string, code string, description string, value string, "
        "units string, obs_type string"
    ),
    "subscribers": (
        "customer_id string, gender string, senior_citizen int, partner string, dependents string, tenure int, "
        "phone_service string, multiple_lines string, internet_service string, online_security string, "
        "online_backup string, device_protection string, tech_support string, streaming_tv string, "
        "streaming_movies string, contract string, paperless_billing string, payment_method string, "
        "monthly_charges double, total_charges string, churn string"
    ),
}

RAW_SCHEMAS: dict[str, T.StructType] = {name: _ddl(spec) for name, spec in RAW_DDL.items()}

RAW_TABLES = list(RAW_DDL)
