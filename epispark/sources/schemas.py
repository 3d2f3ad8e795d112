"""Declared schemas of the inputs and of the tables the jobs write.

Raw fact columns are text as received; typing is the cleaning jobs' work.
Keys such as FIPS and ZIP codes stay text so that leading zeros survive.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "STRING": T.StringType(),
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "DOUBLE": T.DoubleType(),
    "DATE": T.DateType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


def _schema(spec: str) -> T.StructType:
    """A flat schema from 'name TYPE, ...' (the types listed above only)."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


DISCHARGE_RAW = _schema(
    "record_seq BIGINT, received_at TIMESTAMP_NTZ, mrn STRING, admit_date STRING, "
    "discharge_date STRING, los_days STRING, primary_dx_icd10 STRING, "
    "secondary_dx_icd10 STRING, patient_age STRING, patient_sex STRING, "
    "patient_zip STRING, facility_id STRING, county_fips STRING"
)

REGISTRY_RAW = _schema(
    "case_id STRING, received_at TIMESTAMP_NTZ, report_date STRING, "
    "condition_name STRING, icd10_code STRING, patient_age STRING, "
    "patient_sex STRING, county_fips STRING, outbreak_id STRING, "
    "hospitalized STRING, died STRING, source_lab STRING"
)

POPULATION = _schema(
    "county_fips STRING, year INT, population_total BIGINT, population_male BIGINT, "
    "population_female BIGINT, population_under18 BIGINT, population_65plus BIGINT, "
    "data_source STRING"
)

STUDY_EPISODES = _schema("entry_id BIGINT, episode_id BIGINT, case_id STRING, record_seq BIGINT")

CLEAN_DISCHARGES = _schema(
    "record_seq BIGINT, mrn STRING, admit_date DATE, discharge_date DATE, "
    "los_days_recorded DOUBLE, los_days_calculated INT, primary_dx_icd10 STRING, "
    "secondary_dx_icd10 STRING, patient_age DOUBLE, sex STRING, patient_zip STRING, "
    "facility_id STRING, admit_year INT, age_valid INT, zip_valid INT, "
    "icd10_chapter STRING"
)

CLEAN_REGISTRY = _schema(
    "case_id STRING, report_date DATE, report_year INT, condition_name STRING, "
    "icd10_code STRING, patient_age DOUBLE, sex STRING, county_fips STRING, "
    "outbreak_id STRING, is_outbreak_case INT, hospitalized STRING, "
    "hospitalized_bin INT, died STRING, died_bin INT, source_lab STRING, "
    "age_missing INT"
)

DQ_REPORT = _schema(
    "dataset STRING, check STRING, n_affected BIGINT, action STRING, "
    "run_timestamp TIMESTAMP_NTZ"
)

RAW_SCHEMAS = {
    "discharge_raw": DISCHARGE_RAW,
    "registry_raw": REGISTRY_RAW,
    "population": POPULATION,
    "study_discharge": DISCHARGE_RAW,
    "study_registry": REGISTRY_RAW,
    "study_episodes": STUDY_EPISODES,
}
