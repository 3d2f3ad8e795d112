"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant computes one job's result directly from the raw tables,
registered as views named discharge_raw, registry_raw and population. They
are independent restatements of the cleaning and rate rules, used by the
test suite to check the Spark jobs; the jobs never run them.
"""

from __future__ import annotations

from epispark.functions.text import WHITESPACE

# The white-space set as a DuckDB expression (chr() of each code point).
_WS = " || ".join(f"chr({ord(ch)})" for ch in WHITESPACE)


def _strip(x: str) -> str:
    return f"trim({x}, {_WS})"


def _pad5(x: str) -> str:
    s = _strip(x)
    return f"(CASE WHEN length({s}) < 5 THEN lpad({s}, 5, '0') ELSE {s} END)"


def _num(x: str) -> str:
    s = _strip(x)
    return f"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN try_cast({s} AS DOUBLE) END)"


def _date(x: str, shape: str, fmt: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{shape}') THEN CAST(try_strptime({x}, '{fmt}') AS DATE) END)"


def _iso(x: str) -> str:
    return _date(x, "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "%Y-%m-%d")


def _report_date(x: str) -> str:
    s = _strip(x)
    return (
        f"coalesce({_iso(s)}, {_date(s, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}', '%m/%d/%Y')}, "
        f"{_date(s, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}', '%d-%m-%Y')})"
    )


def _title(x: str) -> str:
    s = _strip(x)
    return (
        f"(CASE WHEN {s} IS NOT NULL THEN array_to_string(list_transform("
        f"regexp_extract_all({s}, '(\\p{{L}}+|\\P{{L}}+)'), lambda r: upper(r[1]) || lower(r[2:])), '') END)"
    )


def _round(x: str, digits: int) -> str:
    scale = float(10**digits)
    return f"(round_even(({x}) * {scale}, 0) / {scale})"


def _rate(num: str, den: str, mult: float, digits: int | None) -> str:
    raw = f"(CAST({num} AS DOUBLE) / CAST(nullif({den}, 0) AS DOUBLE) * {float(mult)})"
    return raw if digits is None else _round(raw, digits)


_CHAPTERS = (
    "CASE upper(substr({x}, 1, 1)) WHEN 'A' THEN 'Infectious / Parasitic' WHEN 'B' THEN 'Infectious / Parasitic' "
    "WHEN 'C' THEN 'Neoplasms' WHEN 'D' THEN 'Blood / Immune' WHEN 'E' THEN 'Endocrine / Metabolic' "
    "WHEN 'F' THEN 'Mental / Behavioral' WHEN 'G' THEN 'Nervous System' WHEN 'H' THEN 'Eye / Ear' "
    "WHEN 'I' THEN 'Circulatory' WHEN 'J' THEN 'Respiratory' WHEN 'K' THEN 'Digestive' WHEN 'L' THEN 'Skin' "
    "WHEN 'M' THEN 'Musculoskeletal' WHEN 'N' THEN 'Genitourinary' WHEN 'O' THEN 'Pregnancy' "
    "WHEN 'P' THEN 'Perinatal' WHEN 'Q' THEN 'Congenital' WHEN 'R' THEN 'Symptoms / Signs' "
    "WHEN 'S' THEN 'Injury / Poisoning' WHEN 'T' THEN 'Injury / Poisoning' WHEN 'Z' THEN 'Factors / Health Status' "
    "ELSE 'Unknown' END"
)


def _chapter(x: str) -> str:
    return "(" + _CHAPTERS.format(x=x) + ")"


def _sex(x: str) -> str:
    s = _strip(x)
    return (
        f"(CASE WHEN {s} IN ('M', 'MALE', 'Male', '1') THEN 'Male' "
        f"WHEN {s} IN ('F', 'FEMALE', 'Female', '2') THEN 'Female' ELSE 'Unknown' END)"
    )


def _yes_no(x: str) -> str:
    return f"(CASE {x} WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END)"


RUN_TS = "TIMESTAMP '2025-01-01 00:00:00'"

_CLEAN_REGISTRY_HEAD = f"""
       case_id,
       {_report_date('report_date')} AS report_date,
       CAST(year({_report_date('report_date')}) AS INTEGER) AS report_year"""

_CLEAN_REGISTRY_TAIL = f"""
       {_title('condition_name')} AS condition_name,
       icd10_code,
       {_num('patient_age')} AS patient_age,
       CASE WHEN patient_sex IN ('Male', 'Female', 'Unknown') THEN patient_sex ELSE 'Unknown' END AS sex,
       {_pad5('county_fips')} AS county_fips,
       outbreak_id,
       CAST(coalesce(outbreak_id IS NOT NULL AND outbreak_id <> '', false) AS INTEGER) AS is_outbreak_case,
       hospitalized,
       {_yes_no('hospitalized')} AS hospitalized_bin,
       died,
       {_yes_no('died')} AS died_bin,
       source_lab,
       CAST({_num('patient_age')} IS NULL AS INTEGER) AS age_missing"""

CLEAN_REGISTRY_SQL = f"""
SELECT {_CLEAN_REGISTRY_HEAD},
{_CLEAN_REGISTRY_TAIL}
FROM registry_raw
"""

_KEYWORDS = [
    ("is_salmonella", "SALMONELLA"),
    ("is_campylobacter", "CAMPYLOBACTER"),
    ("is_ecoli", "COLI"),
    ("is_listeria", "LISTERIA"),
    ("is_hepatitis_a", "HEPATITIS A"),
    ("is_shigella", "SHIGELLA"),
    ("is_vibrio", "VIBRIO"),
]

_FIPS_VALID = "CAST(coalesce(regexp_full_match(county_fips, ' *[0-9]{5} *'), false) AS INTEGER)"

CLEAN_REGISTRY_EXTENDED_SQL = f"""
SELECT {_CLEAN_REGISTRY_HEAD},
       CAST(month({_report_date('report_date')}) AS INTEGER) AS report_month,
{_CLEAN_REGISTRY_TAIL},
       CAST({_report_date('report_date')} IS NULL AS INTEGER) AS date_parse_error,
       {_FIPS_VALID} AS fips_valid,
       {', '.join(f"CAST(coalesce(contains(upper(condition_name), '{n}'), false) AS INTEGER) AS {f}" for f, n in _KEYWORDS)}
FROM registry_raw
"""

REGISTRY_DQ_REPORT_SQL = f"""
WITH r AS (SELECT * FROM registry_raw),
n AS (
  SELECT count(*) FILTER (WHERE {_report_date('report_date')} IS NULL) AS bad_date,
         count(*) FILTER (WHERE contains(report_date, '/')) AS non_iso,
         count(*) FILTER (WHERE {_num('patient_age')} IS NULL) AS missing_age,
         count(*) FILTER (WHERE NOT coalesce(patient_sex IN ('Male', 'Female', 'Unknown'), false)) AS bad_sex
  FROM r)
SELECT 'reportable_disease_registry' AS dataset, 'Unparseable report_date' AS "check", bad_date AS n_affected,
       'Set to NULL' AS action, {RUN_TS} AS run_timestamp FROM n
UNION ALL SELECT 'reportable_disease_registry', 'Non-ISO date formats (MM/DD/YYYY)', non_iso,
       'Parsed and converted to ISO 8601', {RUN_TS} FROM n
UNION ALL SELECT 'reportable_disease_registry', 'Missing patient_age', missing_age, 'Retained as NULL; flagged', {RUN_TS} FROM n
UNION ALL SELECT 'reportable_disease_registry',
       CASE WHEN bad_sex > 0 THEN 'Invalid sex values' ELSE 'Sex values' END, bad_sex,
       CASE WHEN bad_sex > 0 THEN 'Set to Unknown' ELSE 'All valid — no action' END, {RUN_TS} FROM n
"""

_SURVIVORS = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY mrn, admit_date ORDER BY record_seq) AS _rn,
         count(*) OVER (PARTITION BY mrn, admit_date) AS _group_rows
  FROM discharge_raw) WHERE _rn = 1
"""

_DISCHARGE_STD = f"""
SELECT record_seq, mrn, facility_id, primary_dx_icd10, secondary_dx_icd10, county_fips AS raw_county_fips,
       patient_sex AS raw_sex, _group_rows,
       {_iso('admit_date')} AS admit_d, {_iso('discharge_date')} AS discharge_d,
       {_num('los_days')} AS los_rec, {_num('patient_age')} AS age_num,
       {_pad5('patient_zip')} AS zip_p
FROM ({_SURVIVORS})
"""

CLEAN_DISCHARGES_STD_SQL = f"""
SELECT record_seq, mrn, admit_d AS admit_date, discharge_d AS discharge_date, los_rec AS los_days_recorded,
       CAST(date_diff('day', admit_d, discharge_d) AS INTEGER) AS los_days_calculated,
       primary_dx_icd10, secondary_dx_icd10,
       CASE WHEN age_num BETWEEN 0 AND 120 THEN age_num END AS patient_age,
       {_sex('raw_sex')} AS sex, zip_p AS patient_zip, facility_id,
       CAST(year(admit_d) AS INTEGER) AS admit_year,
       CAST(age_num BETWEEN 0 AND 120 AND age_num IS NOT NULL AS INTEGER) AS age_valid,
       CAST(coalesce(regexp_full_match(zip_p, '[0-9]{{5}}') AND zip_p <> '00000', false) AS INTEGER) AS zip_valid,
       {_chapter('primary_dx_icd10')} AS icd10_chapter,
       age_num, raw_sex, raw_county_fips, _group_rows
FROM ({_DISCHARGE_STD})
"""

CLEAN_DISCHARGES_SQL = f"""
SELECT record_seq, mrn, admit_date, discharge_date, los_days_recorded, los_days_calculated, primary_dx_icd10,
       secondary_dx_icd10, patient_age, sex, patient_zip, facility_id, admit_year,
       coalesce(age_valid, 0) AS age_valid, zip_valid, icd10_chapter
FROM ({CLEAN_DISCHARGES_STD_SQL})
"""

DISCHARGE_DQ_REPORT_SQL = f"""
WITH s AS ({CLEAN_DISCHARGES_STD_SQL}),
n AS (
  SELECT CAST(sum(_group_rows - 1) AS BIGINT) AS dup,
         count(*) FILTER (WHERE admit_date IS NULL) AS bad_admit,
         count(*) FILTER (WHERE discharge_date IS NULL) AS bad_discharge,
         count(*) FILTER (WHERE los_days_calculated IS NOT NULL AND los_days_recorded IS NOT NULL
                          AND CAST(los_days_calculated AS DOUBLE) <> los_days_recorded) AS los_mismatch,
         count(*) FILTER (WHERE age_num < 0 OR age_num > 120) AS bad_age,
         count(*) FILTER (WHERE sex IS DISTINCT FROM {_strip('raw_sex')}) AS bad_sex,
         count(*) FILTER (WHERE zip_valid = 0) AS bad_zip
  FROM s)
SELECT * FROM (
  SELECT 'hospital_discharge' AS dataset, 'Duplicate MRN + admit_date' AS "check", dup AS n_affected,
         'Removed; keep first occurrence' AS action, {RUN_TS} AS run_timestamp FROM n
  UNION ALL SELECT 'hospital_discharge', 'Unparseable admit_date', bad_admit, 'Set to NULL', {RUN_TS} FROM n WHERE bad_admit > 0
  UNION ALL SELECT 'hospital_discharge', 'Unparseable discharge_date', bad_discharge, 'Set to NULL', {RUN_TS} FROM n WHERE bad_discharge > 0
  UNION ALL SELECT 'hospital_discharge', 'LOS mismatch (calculated vs. recorded)', los_mismatch,
         'Use calculated LOS; flag for review', {RUN_TS} FROM n WHERE los_mismatch > 0
  UNION ALL SELECT 'hospital_discharge', 'Invalid age (< 0 or > 120; includes sentinels 999, -1)', bad_age, 'Set to NULL', {RUN_TS} FROM n
  UNION ALL SELECT 'hospital_discharge', 'Non-standard sex codes', bad_sex,
         'Standardized to Male/Female/Unknown via mapping', {RUN_TS} FROM n
  UNION ALL SELECT 'hospital_discharge', 'Invalid ZIP codes (00000 or non-numeric)', bad_zip,
         'Flag zip_valid=0; retain original value', {RUN_TS} FROM n)
"""

_CELLS = f"""
SELECT county_fips, report_year AS year, condition_name, count(*) AS case_count,
       CAST(coalesce(sum(hospitalized_bin), 0) AS BIGINT) AS hospitalized_n,
       count(*) FILTER (WHERE hospitalized_bin IS NULL) AS hospitalized_unk,
       CAST(coalesce(sum(died_bin), 0) AS BIGINT) AS died_n,
       count(*) FILTER (WHERE died_bin IS NULL) AS died_unk,
       CAST(coalesce(sum(is_outbreak_case), 0) AS BIGINT) AS outbreak_cases
FROM ({CLEAN_REGISTRY_SQL})
WHERE county_fips IS NOT NULL AND report_year IS NOT NULL AND condition_name IS NOT NULL
GROUP BY 1, 2, 3
"""

_POP = f"SELECT {_pad5('county_fips')} AS county_fips, year, population_total, population_male, population_female, population_under18, population_65plus FROM population"

INCIDENCE_MASTER_SQL = f"""
SELECT c.county_fips, c.year, c.condition_name, c.case_count, c.hospitalized_n, c.hospitalized_unk, c.died_n,
       c.died_unk, c.outbreak_cases, p.population_total,
       {_rate('c.case_count', 'p.population_total', 100000, 2)} AS incidence_rate_100k,
       {_rate('c.hospitalized_n', 'c.case_count', 100, 1)} AS hospitalized_pct,
       {_rate('c.died_n', 'c.case_count', 100, 2)} AS case_fatality_pct
FROM ({_CELLS}) c LEFT JOIN ({_POP}) p ON c.county_fips = p.county_fips AND c.year = p.year
"""

COUNTY_YEAR_RATES_SQL = f"""
SELECT county_fips, year, CAST(sum(case_count) AS BIGINT) AS total_cases, max(population_total) AS population_total,
       CAST(sum(hospitalized_n) AS BIGINT) AS total_hospitalized, CAST(sum(died_n) AS BIGINT) AS total_deaths,
       {_rate('sum(case_count)', 'max(population_total)', 100000, 2)} AS all_condition_rate_100k
FROM ({INCIDENCE_MASTER_SQL}) GROUP BY 1, 2
"""

CONDITION_SUMMARY_SQL = f"""
SELECT condition_name, CAST(sum(case_count) AS BIGINT) AS total_cases,
       CAST(sum(hospitalized_n) AS BIGINT) AS total_hospitalized, CAST(sum(died_n) AS BIGINT) AS total_deaths,
       count(*) AS n_county_years,
       {_round('avg(incidence_rate_100k)', 2)} AS mean_rate_100k,
       {_rate('sum(hospitalized_n)', 'sum(case_count)', 100, 1)} AS hospitalization_rate,
       {_rate('sum(died_n)', 'sum(case_count)', 100, 2)} AS case_fatality_rate
FROM ({INCIDENCE_MASTER_SQL}) GROUP BY 1
"""

ANNUAL_TREND_SQL = f"""
SELECT year, condition_name, CAST(sum(case_count) AS BIGINT) AS case_count FROM ({_CELLS}) GROUP BY 1, 2
"""

UNMATCHED_DENOMINATORS_SQL = f"""
SELECT c.county_fips, c.year, c.condition_name, c.case_count,
       CASE WHEN p.county_fips IS NULL THEN 'no_row' ELSE 'null_total' END AS reason
FROM ({_CELLS}) c LEFT JOIN ({_POP}) p ON c.county_fips = p.county_fips AND c.year = p.year
WHERE p.population_total IS NULL
"""

_ELIGIBLE_CELLS = f"""
SELECT county_fips, report_year AS year, condition_name AS condition, count(*) AS case_count,
       avg(hospitalized_bin) AS pct_hospitalized
FROM ({CLEAN_REGISTRY_EXTENDED_SQL})
WHERE fips_valid = 1 AND date_parse_error = 0 AND report_year BETWEEN 2020 AND 2023
GROUP BY 1, 2, 3
"""

ELIGIBLE_INCIDENCE_SQL = f"""
SELECT c.county_fips, c.year, c.condition, c.case_count, p.population_total AS population,
       {_rate('c.case_count', 'p.population_total', 100000, None)} AS incidence_rate_per_100k, c.pct_hospitalized
FROM ({_ELIGIBLE_CELLS}) c JOIN ({_POP}) p ON c.county_fips = p.county_fips AND c.year = p.year
"""

ELIGIBLE_RATE_SUMMARY_SQL = f"""
SELECT condition, CAST(sum(case_count) AS BIGINT) AS total_cases, avg(incidence_rate_per_100k) AS mean_rate,
       min(incidence_rate_per_100k) AS min_rate, max(incidence_rate_per_100k) AS max_rate,
       avg(pct_hospitalized) AS mean_pct_hospitalized
FROM ({ELIGIBLE_INCIDENCE_SQL}) GROUP BY 1
"""

STATE_YEAR_RATES_SQL = f"""
WITH cases AS (
  SELECT substr(county_fips, 1, 2) AS state_fips, report_year AS year, condition_name, count(*) AS case_count
  FROM ({CLEAN_REGISTRY_SQL})
  WHERE county_fips IS NOT NULL AND report_year IS NOT NULL AND condition_name IS NOT NULL GROUP BY 1, 2, 3),
states AS (SELECT substr(county_fips, 1, 2) AS state_fips, year, CAST(sum(population_total) AS BIGINT) AS population_total
           FROM ({_POP}) GROUP BY 1, 2)
SELECT c.state_fips, c.year, c.condition_name, c.case_count, s.population_total,
       {_rate('c.case_count', 's.population_total', 100000, 2)} AS incidence_rate_100k
FROM cases c LEFT JOIN states s ON c.state_fips = s.state_fips AND c.year = s.year
"""

TABLE_PROFILE_SQL = f"""
SELECT 'discharge_raw' AS table_name, count(*) AS n_rows, count(DISTINCT {_pad5('county_fips')}) AS n_counties,
       count(DISTINCT year({_iso('admit_date')})) AS n_years FROM discharge_raw
UNION ALL
SELECT 'registry_raw', count(*), count(DISTINCT {_pad5('county_fips')}), count(DISTINCT year({_report_date('report_date')}))
FROM registry_raw
UNION ALL
SELECT 'population', count(*), count(DISTINCT {_pad5('county_fips')}), count(DISTINCT year) FROM population
"""


_LINKABLE = f"""
SELECT * FROM ({CLEAN_REGISTRY_SQL})
WHERE county_fips IS NOT NULL AND report_year IS NOT NULL AND condition_name IS NOT NULL
"""

SEX_SPECIFIC_INCIDENCE_SQL = f"""
WITH c AS (SELECT county_fips, report_year AS year, condition_name, sex, count(*) AS case_count
           FROM ({_LINKABLE}) WHERE sex IN ('Male', 'Female') GROUP BY 1, 2, 3, 4)
SELECT c.county_fips, c.year, c.condition_name, c.sex, c.case_count,
       CASE WHEN c.sex = 'Male' THEN p.population_male ELSE p.population_female END AS population,
       {_rate('c.case_count', "CASE WHEN c.sex = 'Male' THEN p.population_male ELSE p.population_female END", 100000, 2)}
         AS incidence_rate_100k
FROM c LEFT JOIN ({_POP}) p ON c.county_fips = p.county_fips AND c.year = p.year
"""

AGE_BAND_INCIDENCE_SQL = f"""
WITH b AS (SELECT *, CASE WHEN patient_age >= 0 AND patient_age < 18 THEN 'under18'
                          WHEN patient_age >= 65 AND patient_age <= 120 THEN '65plus' END AS age_band
           FROM ({_LINKABLE})),
c AS (SELECT county_fips, report_year AS year, condition_name, age_band, count(*) AS case_count
      FROM b WHERE age_band IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT c.county_fips, c.year, c.condition_name, c.age_band, c.case_count,
       CASE WHEN c.age_band = 'under18' THEN p.population_under18 ELSE p.population_65plus END AS population,
       {_rate('c.case_count', "CASE WHEN c.age_band = 'under18' THEN p.population_under18 ELSE p.population_65plus END", 100000, 2)}
         AS incidence_rate_100k
FROM c LEFT JOIN ({_POP}) p ON c.county_fips = p.county_fips AND c.year = p.year
"""

_ADMITTED = f"""
SELECT *, {_pad5('raw_county_fips')} AS county_fips FROM ({CLEAN_DISCHARGES_STD_SQL})
WHERE admit_year IS NOT NULL AND raw_county_fips IS NOT NULL
"""

DISCHARGE_ADMISSION_RATES_SQL = f"""
WITH c AS (SELECT county_fips, admit_year AS year, icd10_chapter, count(*) AS admissions FROM ({_ADMITTED}) GROUP BY 1, 2, 3)
SELECT c.county_fips, c.year, c.icd10_chapter, c.admissions, p.population_total,
       {_rate('c.admissions', 'p.population_total', 100000, 2)} AS admission_rate_100k
FROM c LEFT JOIN ({_POP}) p ON c.county_fips = p.county_fips AND c.year = p.year
"""

_ENTERIC = (
    "CASE upper({x}) WHEN 'A02.0' THEN 'Salmonella' WHEN 'A04.5' THEN 'Campylobacter' WHEN 'A03.9' THEN 'Shigella' "
    "WHEN 'B15.9' THEN 'Hepatitis A' WHEN 'A32.9' THEN 'Listeria' WHEN 'A04.3' THEN 'E. Coli O157:H7' "
    "WHEN 'A07.2' THEN 'Cryptosporidium' WHEN 'A05.4' THEN 'Vibrio' END"
)

DISCHARGE_REGISTRY_COMPARISON_SQL = f"""
WITH d AS (SELECT county_fips, admit_year AS year, {_ENTERIC.format(x=_strip('primary_dx_icd10'))} AS condition_name,
                  count(*) AS discharge_admissions
           FROM ({_ADMITTED}) WHERE {_ENTERIC.format(x=_strip('primary_dx_icd10'))} IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT county_fips, report_year AS year, condition_name, count(*) AS registry_cases,
             CAST(sum(hospitalized_bin) AS BIGINT) AS registry_hospitalized FROM ({_LINKABLE}) GROUP BY 1, 2, 3)
SELECT coalesce(d.county_fips, r.county_fips) AS county_fips, coalesce(d.year, r.year) AS year,
       coalesce(d.condition_name, r.condition_name) AS condition_name,
       coalesce(d.discharge_admissions, 0) AS discharge_admissions, coalesce(r.registry_cases, 0) AS registry_cases,
       coalesce(r.registry_hospitalized, 0) AS registry_hospitalized,
       CASE WHEN coalesce(r.registry_hospitalized, 0) <> 0 THEN
         {_round('CAST(coalesce(d.discharge_admissions, 0) AS DOUBLE) / r.registry_hospitalized', 2)} END
         AS admissions_per_hospitalized_case
FROM d FULL OUTER JOIN r ON d.county_fips = r.county_fips AND d.year = r.year AND d.condition_name = r.condition_name
"""

STAY_LENGTH_BY_CHAPTER_SQL = f"""
SELECT icd10_chapter, admit_year, count(*) AS n_admissions,
       count(*) FILTER (WHERE los_days_calculated >= 0) AS n_stays,
       avg(los_days_calculated) FILTER (WHERE los_days_calculated >= 0) AS mean_los,
       min(los_days_calculated) FILTER (WHERE los_days_calculated >= 0) AS min_los,
       max(los_days_calculated) FILTER (WHERE los_days_calculated >= 0) AS max_los,
       count(*) FILTER (WHERE los_days_calculated < 0) AS n_negative,
       count(*) FILTER (WHERE CAST(los_days_calculated AS DOUBLE) <> los_days_recorded) AS n_mismatch
FROM ({CLEAN_DISCHARGES_SQL}) WHERE admit_year IS NOT NULL GROUP BY 1, 2
"""

FACILITY_PATIENT_COUNTS_SQL = f"""
SELECT upper({_strip('facility_id')}) AS facility, admit_year, count(*) AS admissions,
       count(DISTINCT {_strip('mrn')}) AS patients
FROM ({CLEAN_DISCHARGES_SQL}) WHERE admit_year IS NOT NULL GROUP BY 1, 2
"""

OUTBREAK_SUMMARY_SQL = f"""
SELECT outbreak_id, count(*) AS n_reports, count(DISTINCT case_id) AS n_cases,
       count(DISTINCT county_fips) AS n_counties, count(DISTINCT condition_name) AS n_conditions,
       min(report_date) AS first_report_date, max(report_date) AS last_report_date,
       count(DISTINCT case_id) FILTER (WHERE hospitalized_bin = 1) AS hospitalized_n,
       count(DISTINCT case_id) FILTER (WHERE died_bin = 1) AS died_n
FROM ({CLEAN_REGISTRY_SQL}) WHERE is_outbreak_case = 1 GROUP BY 1
"""

MONTHLY_EPI_CURVE_SQL = f"""
SELECT condition_name, report_year AS year, CAST(month(report_date) AS INTEGER) AS month, count(*) AS case_count,
       CAST(sum(is_outbreak_case) AS BIGINT) AS outbreak_cases
FROM ({CLEAN_REGISTRY_SQL}) WHERE condition_name IS NOT NULL AND report_date IS NOT NULL GROUP BY 1, 2, 3
"""

REPORTING_LAG_SUMMARY_SQL = f"""
WITH l AS (SELECT {_title('condition_name')} AS condition_name, {_report_date('report_date')} AS report_date,
                  CAST(date_diff('day', {_report_date('report_date')}, CAST(received_at AS DATE)) AS INTEGER) AS lag_days
           FROM registry_raw)
SELECT condition_name, CAST(year(report_date) AS INTEGER) AS year, count(*) AS n_reports, avg(lag_days) AS mean_lag_days,
       max(lag_days) AS max_lag_days, count(*) FILTER (WHERE lag_days > 30) AS n_late,
       count(*) FILTER (WHERE lag_days < 0) AS n_negative
FROM l WHERE report_date IS NOT NULL AND condition_name IS NOT NULL GROUP BY 1, 2
"""

REGISTRY_REPEAT_REPORTS_SQL = """
WITH v AS (SELECT case_id, received_at, count(*) AS n FROM (SELECT DISTINCT * FROM registry_raw) GROUP BY ALL),
k AS (SELECT case_id, count(*) AS n_copies, min(received_at) AS first_received_at, max(received_at) AS last_received_at
      FROM registry_raw GROUP BY 1),
d AS (SELECT case_id, count(*) AS versions FROM (SELECT DISTINCT * FROM registry_raw) GROUP BY 1)
SELECT k.case_id, k.n_copies, CAST(d.versions = 1 AS INTEGER) AS identical, k.first_received_at, k.last_received_at
FROM k JOIN d ON k.case_id = d.case_id WHERE k.n_copies >= 2
"""

LAB_DQ_SCORECARD_SQL = f"""
SELECT source_lab, count(*) AS reports,
       count(*) FILTER (WHERE {_report_date('report_date')} IS NULL) AS unparseable_date,
       count(*) FILTER (WHERE contains(report_date, '/')) AS non_iso_date,
       count(*) FILTER (WHERE {_num('patient_age')} IS NULL) AS missing_age,
       count(*) FILTER (WHERE NOT coalesce(patient_sex IN ('Male', 'Female', 'Unknown'), false)) AS invalid_sex,
       count(*) FILTER (WHERE county_fips IS NULL OR {_strip('county_fips')} = '') AS missing_fips,
       count(*) FILTER (WHERE county_fips IS NOT NULL AND county_fips <> {_pad5('county_fips')}) AS repaired_fips,
       count(*) FILTER (WHERE {_yes_no('hospitalized')} IS NULL) AS unknown_outcome
FROM registry_raw GROUP BY 1
"""

FACILITY_DQ_SCORECARD_SQL = f"""
WITH r AS (SELECT upper({_strip('facility_id')}) AS facility, count(*) AS raw_rows FROM discharge_raw GROUP BY 1),
s AS (SELECT upper({_strip('facility_id')}) AS facility, count(*) AS survivors,
             count(*) FILTER (WHERE admit_date IS NULL) AS bad_admit_date,
             count(*) FILTER (WHERE discharge_date IS NULL) AS bad_discharge_date,
             count(*) FILTER (WHERE CAST(los_days_calculated AS DOUBLE) <> los_days_recorded) AS los_mismatch,
             count(*) FILTER (WHERE age_num < 0 OR age_num > 120) AS invalid_age,
             count(*) FILTER (WHERE sex IS DISTINCT FROM {_strip('raw_sex')}) AS nonstandard_sex,
             count(*) FILTER (WHERE zip_valid = 0) AS invalid_zip
      FROM ({CLEAN_DISCHARGES_STD_SQL}) GROUP BY 1)
SELECT r.facility, r.raw_rows, r.raw_rows - coalesce(s.survivors, 0) AS duplicates, coalesce(s.survivors, 0) AS survivors,
       coalesce(bad_admit_date, 0) AS bad_admit_date, coalesce(bad_discharge_date, 0) AS bad_discharge_date,
       coalesce(los_mismatch, 0) AS los_mismatch, coalesce(invalid_age, 0) AS invalid_age,
       coalesce(nonstandard_sex, 0) AS nonstandard_sex, coalesce(invalid_zip, 0) AS invalid_zip
FROM r LEFT JOIN s ON r.facility = s.facility
"""

DISCHARGE_DUPLICATE_FLAGS_SQL = """
SELECT record_seq, mrn, admit_date,
       CASE WHEN row_number() OVER (PARTITION BY mrn, admit_date ORDER BY record_seq) = 1 THEN 0 ELSE 1 END AS is_duplicate,
       count(*) OVER (PARTITION BY mrn, admit_date) AS group_size,
       min(record_seq) OVER (PARTITION BY mrn, admit_date) AS first_record_seq
FROM discharge_raw
"""

DISCHARGE_CHAPTER_MAP_SQL = f"""
SELECT primary_dx_icd10, {_chapter('primary_dx_icd10')} AS icd10_chapter, count(*) AS n_rows FROM discharge_raw GROUP BY 1
"""

SEX_CODE_CROSSWALK_SQL = f"""
SELECT patient_sex, count(*) AS n_rows, {_sex('patient_sex')} AS sex_default,
       CASE WHEN upper({_strip('patient_sex')}) IN ('M', 'MALE', '1') THEN 'Male'
            WHEN upper({_strip('patient_sex')}) IN ('F', 'FEMALE', '0', '2') THEN 'Female' ELSE 'Unknown' END AS sex_folded,
       CAST({_sex('patient_sex')} IS DISTINCT FROM {_strip('patient_sex')} AS INTEGER) AS nonstandard
FROM discharge_raw GROUP BY 1
"""

CONDITION_NAME_CROSSWALK_SQL = f"""
SELECT condition_name, count(*) AS n_reports, {_title('condition_name')} AS condition_clean FROM registry_raw GROUP BY 1
"""

_RAW_VALID = "CAST(coalesce(regexp_full_match(regexp_replace(county_fips, '[ \\t]', '', 'g'), '[0-9]{5}'), false) AS INTEGER)"

COUNTY_KEY_CROSSWALK_SQL = f"""
WITH seen AS (
  SELECT 'discharge_raw' AS table_name, county_fips, count(*) AS n_rows FROM discharge_raw GROUP BY 2
  UNION ALL SELECT 'registry_raw', county_fips, count(*) FROM registry_raw GROUP BY 2
  UNION ALL SELECT 'population', county_fips, count(*) FROM population GROUP BY 2),
keys AS (SELECT DISTINCT {_pad5('county_fips')} AS k FROM population)
SELECT table_name, county_fips, n_rows, {_pad5('county_fips')} AS county_fips_padded, {_RAW_VALID} AS raw_valid,
       CAST(EXISTS (SELECT 1 FROM keys WHERE keys.k = {_pad5('seen.county_fips')}) AS INTEGER) AS has_denominator
FROM seen
"""

LINKAGE_COVERAGE_SQL = f"""
WITH c AS (SELECT county_fips, report_year AS year, count(*) AS n_cases FROM ({_LINKABLE}) GROUP BY 1, 2),
d AS (SELECT DISTINCT county_fips, year FROM ({_POP}) WHERE population_total > 0),
b AS (SELECT coalesce(c.year, d.year) AS year, c.n_cases, d.county_fips IS NOT NULL AS has_den, c.county_fips IS NOT NULL AS has_case
      FROM c FULL OUTER JOIN d ON c.county_fips = d.county_fips AND c.year = d.year)
SELECT year, count(*) FILTER (WHERE has_case) AS counties_with_cases, count(*) FILTER (WHERE has_den) AS counties_with_denominator,
       count(*) FILTER (WHERE has_case AND has_den) AS counties_with_both,
       CAST(coalesce(sum(n_cases) FILTER (WHERE NOT has_den), 0) AS BIGINT) AS cases_without_denominator,
       count(*) FILTER (WHERE has_den AND NOT has_case) AS denominators_without_cases
FROM b GROUP BY 1
"""

DENOMINATOR_VALIDATION_SQL = f"""
WITH p AS (SELECT county_fips, {_pad5('county_fips')} AS county_fips_padded, year, population_total FROM population),
k AS (SELECT county_fips_padded, year, count(*) AS n FROM p GROUP BY 1, 2),
j AS (SELECT p.*, k.n FROM p JOIN k ON p.county_fips_padded IS NOT DISTINCT FROM k.county_fips_padded
                                   AND p.year IS NOT DISTINCT FROM k.year)
SELECT county_fips, county_fips_padded, year, 'duplicate_key' AS "check", population_total FROM j WHERE n > 1
UNION ALL SELECT county_fips, county_fips_padded, year, 'bad_fips', population_total FROM j
  WHERE NOT coalesce(regexp_full_match(county_fips_padded, '[0-9]{{5}}'), false)
UNION ALL SELECT county_fips, county_fips_padded, year, 'null_total', population_total FROM j WHERE population_total IS NULL
UNION ALL SELECT county_fips, county_fips_padded, year, 'nonpositive_total', population_total FROM j WHERE population_total <= 0
UNION ALL SELECT county_fips, county_fips_padded, year, 'unpadded_fips', population_total FROM j WHERE county_fips <> county_fips_padded
"""

REGISTRY_DATE_QUARANTINE_SQL = f"""
SELECT case_id, received_at, report_date, condition_name, county_fips, source_lab,
       CASE WHEN report_date IS NULL OR {_strip('report_date')} = '' THEN 'missing' ELSE 'unparseable' END AS reason
FROM registry_raw WHERE {_report_date('report_date')} IS NULL
"""

REGISTRY_DATE_RENDERINGS_SQL = f"""
SELECT case_id, report_date AS report_date_raw, strftime({_report_date('report_date')}, '%Y-%m-%d') AS report_date_iso,
       upper(strftime({_report_date('report_date')}, '%d%b%Y')) AS report_date_date9
FROM registry_raw
"""

TOP_COUNTY_RATES_SQL = f"""
SELECT year, condition_name, rank, county_fips, incidence_rate_100k, case_count, population_total FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY year, condition_name ORDER BY incidence_rate_100k DESC, county_fips) AS INTEGER) AS rank
  FROM ({INCIDENCE_MASTER_SQL}) WHERE incidence_rate_100k IS NOT NULL) WHERE rank <= 10
"""

RATE_YEAR_OVER_YEAR_SQL = f"""
WITH m AS ({INCIDENCE_MASTER_SQL})
SELECT m.county_fips, m.condition_name, m.year, m.incidence_rate_100k, p.incidence_rate_100k AS prev_rate_100k,
       {_round('m.incidence_rate_100k - p.incidence_rate_100k', 2)} AS change_100k
FROM m LEFT JOIN m p ON m.county_fips = p.county_fips AND m.condition_name = p.condition_name AND p.year = m.year - 1
"""

MASTER_DIMENSIONS_SQL = f"""
WITH m AS ({INCIDENCE_MASTER_SQL})
SELECT 'condition' AS dimension, condition_name AS value,
       CAST(row_number() OVER (ORDER BY condition_name) AS INTEGER) AS position
FROM (SELECT DISTINCT condition_name FROM m)
UNION ALL
SELECT 'year', CAST(year AS VARCHAR), CAST(row_number() OVER (ORDER BY year) AS INTEGER) FROM (SELECT DISTINCT year FROM m)
"""

ELIGIBLE_RATE_DESCRIBE_SQL = f"""
WITH e AS ({ELIGIBLE_INCIDENCE_SQL}),
l AS (SELECT condition, 'incidence_rate_per_100k' AS variable, incidence_rate_per_100k AS x FROM e WHERE condition IS NOT NULL
      UNION ALL SELECT condition, 'case_count', CAST(case_count AS DOUBLE) FROM e WHERE condition IS NOT NULL)
SELECT condition, variable, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, max(x) AS max
FROM l GROUP BY 1, 2
"""


_TABLE_COLUMNS = {
    "discharge_raw": [
        ("record_seq", False), ("received_at", False), ("mrn", True), ("admit_date", True), ("discharge_date", True),
        ("los_days", True), ("primary_dx_icd10", True), ("secondary_dx_icd10", True), ("patient_age", True),
        ("patient_sex", True), ("patient_zip", True), ("facility_id", True), ("county_fips", True),
    ],
    "registry_raw": [
        ("case_id", True), ("received_at", False), ("report_date", True), ("condition_name", True),
        ("icd10_code", True), ("patient_age", True), ("patient_sex", True), ("county_fips", True),
        ("outbreak_id", True), ("hospitalized", True), ("died", True), ("source_lab", True),
    ],
    "population": [
        ("county_fips", True), ("year", False), ("population_total", False), ("population_male", False),
        ("population_female", False), ("population_under18", False), ("population_65plus", False),
        ("data_source", True),
    ],
}


def _missing(col: str, text: bool) -> str:
    return f"({col} IS NULL OR {_strip(col)} = '')" if text else f"({col} IS NULL)"


MISSINGNESS_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE NOT {_missing(c, text)}) AS n_present, "
    f"count(*) FILTER (WHERE {_missing(c, text)}) AS n_missing FROM {t}"
    for t, cols in _TABLE_COLUMNS.items()
    for c, text in cols
)

_FREQ_INPUT = f"""
SELECT 'hospital_discharge' AS dataset, 'sex' AS variable, sex AS value FROM ({CLEAN_DISCHARGES_SQL})
UNION ALL SELECT 'hospital_discharge', 'zip_valid', CAST(zip_valid AS VARCHAR) FROM ({CLEAN_DISCHARGES_SQL})
UNION ALL SELECT 'hospital_discharge', 'icd10_chapter', icd10_chapter FROM ({CLEAN_DISCHARGES_SQL})
UNION ALL SELECT 'reportable_disease_registry', 'date_parse_error', CAST(date_parse_error AS VARCHAR) FROM ({CLEAN_REGISTRY_EXTENDED_SQL})
UNION ALL SELECT 'reportable_disease_registry', 'fips_valid', CAST(fips_valid AS VARCHAR) FROM ({CLEAN_REGISTRY_EXTENDED_SQL})
UNION ALL SELECT 'reportable_disease_registry', 'condition_name', condition_name FROM ({CLEAN_REGISTRY_EXTENDED_SQL})
"""

VALUE_FREQUENCIES_SQL = f"""
WITH c AS (SELECT dataset, variable, value, count(*) AS frequency FROM ({_FREQ_INPUT}) GROUP BY 1, 2, 3),
w AS (SELECT *, sum(frequency) OVER (PARTITION BY dataset, variable) AS total,
             sum(frequency) OVER (PARTITION BY dataset, variable ORDER BY value ASC NULLS FIRST
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
      FROM c)
SELECT dataset, variable, value, frequency, 100.0 * frequency / total AS percent,
       CAST(cum AS BIGINT) AS cum_frequency, 100.0 * cum / total AS cum_percent
FROM w
"""

_STAYS = f"""
SELECT {_strip('mrn')} AS mrn, upper({_strip('facility_id')}) AS facility, admit_date, discharge_date
FROM ({CLEAN_DISCHARGES_SQL}) WHERE discharge_date >= admit_date
"""

FACILITY_DAILY_CENSUS_SQL = f"""
WITH stays AS ({_STAYS}),
days AS (SELECT facility, CAST(unnest(generate_series(min(admit_date), max(discharge_date), INTERVAL 1 DAY)) AS DATE) AS census_date
         FROM stays GROUP BY facility)
SELECT d.facility, census_date, count(*) FILTER (admit_date = census_date) AS admissions,
       count(*) FILTER (discharge_date = census_date) AS discharges, count(*) FILTER (discharge_date > census_date) AS inpatients
FROM days d LEFT JOIN stays s ON s.facility = d.facility AND census_date BETWEEN admit_date AND discharge_date
GROUP BY ALL
"""

# Every stay covers its days and the nights between them, numbered in one row,
# so stays that only adjoin leave a gap.
CARE_EPISODES_SQL = f"""
WITH stays AS (SELECT * FROM ({_STAYS}) WHERE mrn != ''),
covered AS (SELECT DISTINCT mrn, unnest(range(2 * (admit_date - DATE '1900-01-01'), 2 * (discharge_date - DATE '1900-01-01') + 1)) AS half FROM stays),
islands AS (SELECT mrn, half, half - row_number() OVER (PARTITION BY mrn ORDER BY half) AS island FROM covered),
episodes AS (SELECT mrn, DATE '1900-01-01' + CAST(min(half) // 2 AS INTEGER) AS start_date, DATE '1900-01-01' + CAST(max(half) // 2 AS INTEGER) AS end_date
             FROM islands GROUP BY mrn, island)
SELECT e.mrn, start_date, end_date, CAST(end_date - start_date AS INTEGER) AS episode_days, count(*) AS stays,
       count(DISTINCT facility) AS facilities, CAST(sum(discharge_date - admit_date) AS BIGINT) AS stay_days
FROM episodes e JOIN stays s ON s.mrn = e.mrn AND s.admit_date BETWEEN start_date AND end_date
GROUP BY ALL
"""

COUNTY_RATE_PANEL_SQL = f"""
WITH pop AS (SELECT county_fips, year, population_total AS total FROM ({_POP}) WHERE population_total > 0),
years AS (SELECT unnest(range(min(year), max(year) + 1)) AS year FROM population),
near AS (
  SELECT c.county_fips, CAST(y.year AS INTEGER) AS year, max(total) FILTER (p.year = y.year) AS given,
         max(p.year) FILTER (p.year < y.year) AS y0, min(p.year) FILTER (p.year > y.year) AS y1,
         arg_max(total, p.year) FILTER (p.year < y.year) AS p0, arg_min(total, p.year) FILTER (p.year > y.year) AS p1
  FROM (SELECT DISTINCT county_fips FROM pop) c CROSS JOIN years y JOIN pop p ON p.county_fips = c.county_fips GROUP BY 1, 2, y.year),
filled AS (
  SELECT county_fips, year, CAST(coalesce(given, p0 + (p1 - p0) * (year - y0) / (y1 - y0), p0, p1) AS DOUBLE) AS population,
         CASE WHEN given IS NOT NULL THEN 'given' WHEN p0 IS NOT NULL AND p1 IS NOT NULL THEN 'interpolated' ELSE 'nearest' END AS population_basis
  FROM near),
cells AS ({_CELLS})
SELECT f.county_fips, f.year, n.condition_name, coalesce(case_count, 0) AS case_count, population, population_basis,
       coalesce(case_count, 0) / population * 100000 AS incidence_rate_100k
FROM filled f CROSS JOIN (SELECT DISTINCT condition_name FROM cells) n
LEFT JOIN cells c ON c.county_fips = f.county_fips AND c.year = f.year AND c.condition_name = n.condition_name
"""


REFERENCE_SQL = {
    "clean_registry": CLEAN_REGISTRY_SQL,
    "clean_registry_extended": CLEAN_REGISTRY_EXTENDED_SQL,
    "registry_dq_report": REGISTRY_DQ_REPORT_SQL,
    "clean_discharges": CLEAN_DISCHARGES_SQL,
    "discharge_dq_report": DISCHARGE_DQ_REPORT_SQL,
    "incidence_master": INCIDENCE_MASTER_SQL,
    "county_year_rates": COUNTY_YEAR_RATES_SQL,
    "condition_summary": CONDITION_SUMMARY_SQL,
    "annual_trend": ANNUAL_TREND_SQL,
    "unmatched_denominators": UNMATCHED_DENOMINATORS_SQL,
    "eligible_incidence": ELIGIBLE_INCIDENCE_SQL,
    "eligible_rate_summary": ELIGIBLE_RATE_SUMMARY_SQL,
    "state_year_rates": STATE_YEAR_RATES_SQL,
    "table_profile": TABLE_PROFILE_SQL,
    "sex_specific_incidence": SEX_SPECIFIC_INCIDENCE_SQL,
    "age_band_incidence": AGE_BAND_INCIDENCE_SQL,
    "discharge_admission_rates": DISCHARGE_ADMISSION_RATES_SQL,
    "discharge_registry_comparison": DISCHARGE_REGISTRY_COMPARISON_SQL,
    "stay_length_by_chapter": STAY_LENGTH_BY_CHAPTER_SQL,
    "facility_patient_counts": FACILITY_PATIENT_COUNTS_SQL,
    "outbreak_summary": OUTBREAK_SUMMARY_SQL,
    "monthly_epi_curve": MONTHLY_EPI_CURVE_SQL,
    "reporting_lag_summary": REPORTING_LAG_SUMMARY_SQL,
    "registry_repeat_reports": REGISTRY_REPEAT_REPORTS_SQL,
    "lab_dq_scorecard": LAB_DQ_SCORECARD_SQL,
    "facility_dq_scorecard": FACILITY_DQ_SCORECARD_SQL,
    "discharge_duplicate_flags": DISCHARGE_DUPLICATE_FLAGS_SQL,
    "discharge_chapter_map": DISCHARGE_CHAPTER_MAP_SQL,
    "sex_code_crosswalk": SEX_CODE_CROSSWALK_SQL,
    "condition_name_crosswalk": CONDITION_NAME_CROSSWALK_SQL,
    "county_key_crosswalk": COUNTY_KEY_CROSSWALK_SQL,
    "linkage_coverage": LINKAGE_COVERAGE_SQL,
    "denominator_validation": DENOMINATOR_VALIDATION_SQL,
    "registry_date_quarantine": REGISTRY_DATE_QUARANTINE_SQL,
    "registry_date_renderings": REGISTRY_DATE_RENDERINGS_SQL,
    "top_county_rates": TOP_COUNTY_RATES_SQL,
    "rate_year_over_year": RATE_YEAR_OVER_YEAR_SQL,
    "master_dimensions": MASTER_DIMENSIONS_SQL,
    "eligible_rate_describe": ELIGIBLE_RATE_DESCRIBE_SQL,
    "missingness_profile": MISSINGNESS_PROFILE_SQL,
    "value_frequencies": VALUE_FREQUENCIES_SQL,
    "facility_daily_census": FACILITY_DAILY_CENSUS_SQL,
    "care_episodes": CARE_EPISODES_SQL,
    "county_rate_panel": COUNTY_RATE_PANEL_SQL,
}
