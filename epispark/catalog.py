"""Every named surveillance job as a function of (spark, data_dir).

``data_dir`` is a folder holding the raw inputs as Parquet tables named
discharge_raw, registry_raw and population. Each function returns a lazy
DataFrame; nothing runs until the caller writes or collects it, except the
small denominator-key validation that rate jobs perform first.

The jobs that produce a stored table (clean tables with their quality
ledgers, quarantines, the master and rate tables, eligible incidence) write
it first and return the stored table. They take an optional ``out_dir``;
by default tables go to ``publish.output_folder`` for that input. Jobs
derived from those tables use the lazy plans and write nothing.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epispark.functions.text import pad_key, strip_ws
from epispark.operators.joins import validate_denominator_keys
from epispark.plans import DEFAULT_RUN_TS
from epispark.plans import discharges as dis
from epispark.plans import eligibility as elig
from epispark.plans import epidemiology as epi
from epispark.plans import profiles as prof
from epispark.plans import arrival_sketches, conditions, county_panels, incremental, linkage, linkage_study, monitoring, publish, rates, release, retention, run, stays
from epispark.plans import registry as reg
from epispark.session import location_for
from epispark.sources.tables import load_inputs, read_table, stream_table, table_path
from epispark.streaming import jobs as streams

# ---------------------------------------------------------------- registry


def _clean_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.clean_registry(read_table(spark, data_dir, "registry_raw"))


def _out(spark: SparkSession, data_dir: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else publish.output_folder(spark, data_dir)


def clean_registry(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed, standardised case reports, one row per report; stored with the
    registry quality ledger of the same run."""
    raw = read_table(spark, data_dir, "registry_raw")
    return publish.write_clean_registry(raw, _out(spark, data_dir, out_dir))


def clean_registry_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean case reports with the eligibility indicators."""
    return reg.clean_registry_extended(read_table(spark, data_dir, "registry_raw"))


def registry_dq_report(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Quality ledger of registry cleaning."""
    return reg.registry_dq_report(read_table(spark, data_dir, "registry_raw"), run_ts)


def registry_date_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reports whose report date cannot be read, stored as their own table."""
    raw = read_table(spark, data_dir, "registry_raw")
    return publish.write_registry_date_quarantine(raw, _out(spark, data_dir, out_dir))


def registry_date_renderings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed report dates in ISO and DDMONYYYY form."""
    return reg.registry_date_renderings(read_table(spark, data_dir, "registry_raw"))


def condition_name_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw condition spellings and their clean names."""
    return reg.condition_name_crosswalk(read_table(spark, data_dir, "registry_raw"))


def registry_repeat_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case ids received more than once."""
    return reg.registry_repeat_reports(read_table(spark, data_dir, "registry_raw"))


def lab_dq_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality problems per reporting laboratory."""
    return reg.lab_dq_scorecard(read_table(spark, data_dir, "registry_raw"))


def outbreak_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-outbreak reports, cases, counties, conditions and outcomes."""
    return epi.outbreak_summary(_clean_registry(spark, data_dir))


def monthly_epi_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per condition and month of report."""
    return epi.monthly_epi_curve(clean_registry_extended(spark, data_dir))


def _clean_with_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.clean_registry(read_table(spark, data_dir, "registry_raw"), keep=("received_at",))


def reporting_lag_summary(spark: SparkSession, data_dir: str, late_days: int = epi.LATE_DAYS) -> DataFrame:
    """Reporting lag by condition and year; a report is late after
    ``late_days``."""
    return epi.reporting_lag_summary(_clean_with_arrival(spark, data_dir), late_days)


def approx_report_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate lag quantiles per condition."""
    return epi.approx_report_lag_quantiles(_clean_with_arrival(spark, data_dir))


def approx_registry_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate case-age quantiles per condition."""
    return epi.approx_registry_age_quantiles(_clean_registry(spark, data_dir))


# -------------------------------------------------------------- discharges


def _clean_discharges(spark: SparkSession, data_dir: str) -> DataFrame:
    return dis.clean_discharges(read_table(spark, data_dir, "discharge_raw"))


def clean_discharges(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """First submission of each record number and admission date, typed;
    stored with the discharge quality ledger of the same run."""
    raw = read_table(spark, data_dir, "discharge_raw")
    return publish.write_clean_discharges(raw, _out(spark, data_dir, out_dir))


def discharge_dq_report(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Quality ledger of discharge cleaning."""
    return dis.discharge_dq_report(read_table(spark, data_dir, "discharge_raw"), run_ts)


def discharge_duplicate_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw submission with its duplicate flag."""
    return dis.discharge_duplicate_flags(read_table(spark, data_dir, "discharge_raw"))


def discharge_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Surviving submissions failing a check, with the failed checks, stored
    next to the clean discharges."""
    raw = read_table(spark, data_dir, "discharge_raw")
    return publish.write_discharge_quarantine(raw, _out(spark, data_dir, out_dir))


def discharge_chapter_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chapter label of every distinct primary diagnosis code."""
    return dis.discharge_chapter_map(read_table(spark, data_dir, "discharge_raw"))


def sex_code_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw discharge sex codes and their standard values."""
    return dis.sex_code_crosswalk(read_table(spark, data_dir, "discharge_raw"))


def stay_length_by_chapter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length-of-stay statistics per chapter and admission year."""
    return dis.stay_length_by_chapter(_clean_discharges(spark, data_dir))


def facility_patient_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct patients and admissions per facility and year."""
    return dis.facility_patient_counts(_clean_discharges(spark, data_dir))


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct patients per facility and year."""
    return dis.approx_distinct_patients(_clean_discharges(spark, data_dir))


def approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate stay-length quantiles per chapter."""
    return dis.approx_stay_quantiles(_clean_discharges(spark, data_dir))


def facility_dq_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions, duplicates and quality failures per facility."""
    return dis.facility_dq_scorecard(read_table(spark, data_dir, "discharge_raw"))


# -------------------------------------------------------------------- rates


def _master(spark: SparkSession, data_dir: str, keep_match_flag: bool = False) -> DataFrame:
    inputs = load_inputs(spark, data_dir)
    return rates.build_master(reg.clean_registry(inputs.registry_raw), inputs.population, keep_match_flag)


def incidence_master(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """County x year x condition counts, denominators and rates, stored; the
    number of cells without a denominator is logged."""
    return publish.write_incidence_master(load_inputs(spark, data_dir), _out(spark, data_dir, out_dir))


def county_year_rates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All-condition totals and incidence per county and year, stored."""
    return publish.write_county_year_rates(load_inputs(spark, data_dir), _out(spark, data_dir, out_dir))


def condition_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-condition totals, mean incidence and pooled percentages, stored."""
    return publish.write_condition_summary(load_inputs(spark, data_dir), _out(spark, data_dir, out_dir))


def annual_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per year and condition."""
    return rates.annual_trend(rates.case_cells(_clean_registry(spark, data_dir)))


def unmatched_denominators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells with cases but no usable denominator."""
    return rates.unmatched_denominators(_master(spark, data_dir, keep_match_flag=True))


def condition_rate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conditions ranked by mean incidence, hospitalisation and fatality."""
    return rates.condition_rate_ranking(rates.condition_summary(_master(spark, data_dir)))


def master_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct conditions and years of the master."""
    return rates.master_dimensions(_master(spark, data_dir))


def rate_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell rates next to the previous year's rate."""
    return rates.rate_year_over_year(_master(spark, data_dir))


def top_county_rates(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` highest-rate counties per year and condition."""
    return rates.top_county_rates(_master(spark, data_dir), k=k)


def state_year_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidence by state, year and condition."""
    inputs = load_inputs(spark, data_dir)
    return rates.state_year_rates(reg.clean_registry(inputs.registry_raw), inputs.population)


def age_band_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidence among under-18s and over-65s."""
    inputs = load_inputs(spark, data_dir)
    return rates.age_band_incidence(reg.clean_registry(inputs.registry_raw), inputs.population)


def sex_specific_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidence among male and female residents."""
    inputs = load_inputs(spark, data_dir)
    return rates.sex_specific_incidence(reg.clean_registry(inputs.registry_raw), inputs.population)


def denominator_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denominator rows failing a check."""
    return rates.denominator_validation(read_table(spark, data_dir, "population"))


def linkage_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How case counties and denominators line up per year."""
    inputs = load_inputs(spark, data_dir)
    return rates.linkage_coverage(reg.clean_registry(inputs.registry_raw), inputs.population)


def discharge_admission_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions per 100,000 residents by county, year and chapter."""
    inputs = load_inputs(spark, data_dir)
    std = dis.standardize(dis.survivors(inputs.discharge_raw))
    return rates.discharge_admission_rates(std, inputs.population)


def discharge_registry_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enteric admissions against registry cases."""
    inputs = load_inputs(spark, data_dir)
    std = dis.standardize(dis.survivors(inputs.discharge_raw))
    return rates.discharge_registry_comparison(std, reg.clean_registry(inputs.registry_raw))


def _eligible_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = load_inputs(spark, data_dir)
    n = validate_denominator_keys(inputs.population)
    return elig.eligible_incidence(
        reg.clean_registry_extended(inputs.registry_raw), inputs.population, n_denominator_rows=n
    )


def eligible_incidence(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year_from: int = elig.YEAR_FROM,
    year_to: int = elig.YEAR_TO,
) -> DataFrame:
    """Strict incidence over eligible cases and matched cells, stored."""
    return publish.write_eligible_incidence(load_inputs(spark, data_dir), _out(spark, data_dir, out_dir), year_from, year_to)


def eligible_rate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-condition summary of eligible rates."""
    return elig.eligible_rate_summary(_eligible_incidence(spark, data_dir))


def eligible_rate_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics of eligible rates and counts."""
    return elig.eligible_rate_describe(_eligible_incidence(spark, data_dir))


# ----------------------------------------------------------------- profiles


def missingness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present and missing values per input column."""
    return prof.missingness_profile(load_inputs(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values per input column."""
    return prof.approx_column_cardinality(load_inputs(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, counties and years of each input."""
    return prof.table_profile(load_inputs(spark, data_dir))


def county_key_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw county codes, repaired keys and denominator coverage."""
    return prof.county_key_crosswalk(load_inputs(spark, data_dir))


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency tables of the standardised categorical columns."""
    inputs = load_inputs(spark, data_dir)
    return prof.value_frequencies(inputs.discharge_raw, inputs.registry_raw)


# ---------------------------------------------------------------- streaming


def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_table(spark, table_path(data_dir, name), name)


def stream_outbreak_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outbreak report and case counts maintained from the report stream."""
    state = location_for(spark, "stream_outbreak_reports", data_dir)
    return streams.stream_outbreak_reports(spark, _stream(spark, data_dir, "registry_raw"), state)


def stream_registry_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell case and outcome counts maintained from the report stream."""
    state = location_for(spark, "stream_registry_cells", data_dir)
    return streams.stream_registry_cells(spark, _stream(spark, data_dir, "registry_raw"), state)


def stream_weekly_case_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly report counts per condition maintained from the report stream."""
    state = location_for(spark, "stream_weekly_case_counts", data_dir)
    return streams.stream_weekly_case_counts(spark, _stream(spark, data_dir, "registry_raw"), state)


def stream_daily_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily arrivals and unreadable dates of both streams."""
    state = location_for(spark, "stream_daily_arrivals", data_dir)
    return streams.stream_daily_arrivals(
        spark, _stream(spark, data_dir, "discharge_raw"), _stream(spark, data_dir, "registry_raw"), state
    )


def stream_discharge_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean discharge table maintained from the submission stream."""
    state = location_for(spark, "stream_discharge_dedup", data_dir)
    return streams.stream_discharge_dedup(spark, _stream(spark, data_dir, "discharge_raw"), state)


# ------------------------------------------------------- runs and loading


def surveillance_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, run_ts: dt.datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """One full run into ``out_dir``, by default a folder per input under the
    shared work location; (output, n_rows)."""
    out_dir = out_dir or location_for(spark, "surveillance_run", data_dir)
    return run.surveillance_run(spark, load_inputs(spark, data_dir), out_dir.rstrip("/"), run_ts)


def run_audit_log(
    spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS, audit_dir: str | None = None
) -> DataFrame:
    """Audit rows of a run, stored once per run stamp."""
    audit_dir = audit_dir or location_for(spark, "run_audit_log", data_dir)
    return run.run_audit_log(spark, load_inputs(spark, data_dir), audit_dir, run_ts)


STREAMS = ["stream_outbreak_reports", "stream_registry_cells", "stream_weekly_case_counts", "stream_daily_arrivals", "stream_discharge_dedup"]


def output_retention(
    spark: SparkSession, data_dir: str, keep_runs: int = retention.KEEP_RUNS, grace: dt.timedelta = retention.GRACE
) -> DataFrame:
    """Remove what the runs, streams and loads over an input stored and nobody
    needs any more; one row per stored folder with the job and its status."""
    place = lambda job: location_for(spark, job, data_dir)
    swept = {"surveillance_run": retention.sweep_runs(spark, place("surveillance_run"), keep_runs, grace)}
    for job in STREAMS:
        swept[job] = retention.sweep_stream_table(spark, place(job), grace)
    swept["incremental_discharge_load"] = retention.sweep_discharge_load(spark, place("incremental_discharge_load"), grace)
    swept["incremental_registry_load"] = retention.sweep_registry_load(spark, place("incremental_registry_load"), grace)
    return reduce(DataFrame.unionByName, [rows.select(F.lit(job).alias("job"), "*") for job, rows in swept.items()])


def clean_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean discharges exported as CSV and read back."""
    export_dir = location_for(spark, "clean_csv_roundtrip", data_dir)
    return run.clean_csv_roundtrip(spark, read_table(spark, data_dir, "discharge_raw"), export_dir)


def incremental_discharge_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean discharge table loaded batch by batch of arrival day."""
    table_dir = location_for(spark, "incremental_discharge_load", data_dir)
    return incremental.incremental_discharge_load(spark, read_table(spark, data_dir, "discharge_raw"), table_dir)


def incremental_registry_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean registry appended batch by batch of arrival day."""
    table_dir = location_for(spark, "incremental_registry_load", data_dir)
    return incremental.incremental_registry_load(spark, read_table(spark, data_dir, "registry_raw"), table_dir)


def case_discharge_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored registry-case to discharge candidate pairs."""
    inputs = load_inputs(spark, data_dir)
    std = dis.standardize(dis.survivors(inputs.discharge_raw))
    return linkage.case_discharge_linkage(reg.clean_registry(inputs.registry_raw), std)


def case_linkage_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of hospitalised cases with a linked admission, per cell."""
    inputs = load_inputs(spark, data_dir)
    clean = reg.clean_registry(inputs.registry_raw)
    std = dis.standardize(dis.survivors(inputs.discharge_raw))
    return linkage.case_linkage_rates(clean, linkage.case_discharge_linkage(clean, std))


def weekly_case_aberrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """County-condition weeks whose cases exceed their recent baseline."""
    return epi.weekly_case_aberrations(reg.clean_registry(read_table(spark, data_dir, "registry_raw")))


def age_standardized_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """State incidence made comparable between older and younger states."""
    inputs = load_inputs(spark, data_dir)
    return release.age_standardized_rates(reg.clean_registry(inputs.registry_raw), inputs.population)


def public_rate_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """County incidence with identifying counts hidden."""
    inputs = load_inputs(spark, data_dir)
    return release.public_rate_release(rates.build_master(reg.clean_registry(inputs.registry_raw), inputs.population))


def facility_readmissions(spark: SparkSession, data_dir: str, readmit_days: int = 30) -> DataFrame:
    """Share of each facility's stays followed by a readmission."""
    clean = dis.clean_discharges(read_table(spark, data_dir, "discharge_raw"))
    return dis.facility_readmissions(clean, readmit_days)


def reporting_delay_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent months' cases corrected for reports still to come."""
    return epi.reporting_delay_nowcast(read_table(spark, data_dir, "registry_raw"))


def linkage_truth_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links between cases and stays that the linkage study established."""
    clean = reg.clean_registry(read_table(spark, data_dir, "study_registry"))
    return linkage_study.known_links(clean, read_table(spark, data_dir, "study_discharge"), read_table(spark, data_dir, "study_episodes"))


def linkage_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the linkage on the study's records."""
    clean = reg.clean_registry(read_table(spark, data_dir, "study_registry"))
    std = dis.standardize(dis.survivors(read_table(spark, data_dir, "study_discharge")))
    links = linkage.case_discharge_linkage(clean, std)
    return linkage_study.linkage_accuracy(clean, links, linkage_truth_set(spark, data_dir))


def facility_daily_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients in each hospital on every day, with admissions and discharges."""
    return stays.facility_daily_census(dis.clean_discharges(read_table(spark, data_dir, "discharge_raw")))


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping and directly following stays of a patient as one episode."""
    return stays.care_episodes(dis.clean_discharges(read_table(spark, data_dir, "discharge_raw")))


def facility_quality_shifts(spark: SparkSession, data_dir: str, alert_score: float = monitoring.ALERT_SCORE) -> DataFrame:
    """Weeks in which a hospital's submissions turned worse than usual."""
    return monitoring.facility_quality_shifts(read_table(spark, data_dir, "discharge_raw"), alert_score)


def condition_resolution(spark: SparkSession, data_dir: str, max_edits: int = conditions.MAX_EDITS) -> DataFrame:
    """Misspelt and missing condition names assigned to known conditions."""
    return conditions.condition_resolution(read_table(spark, data_dir, "registry_raw"), max_edits)


def county_rate_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties, years and conditions without gaps, missing population
    figures estimated."""
    inputs = load_inputs(spark, data_dir)
    return county_panels.county_rate_panel(reg.clean_registry(inputs.registry_raw), inputs.population)


def smoothed_county_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """County incidence steadied against chance."""
    inputs = load_inputs(spark, data_dir)
    return county_panels.smoothed_county_rates(reg.clean_registry(inputs.registry_raw), inputs.population)


def arrival_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients and counties per arrival month, with how many came the month
    before or in the other table, from sketches that are stored per day."""
    folder, county = location_for(spark, "arrival_sketches", data_dir), pad_key("county_fips")
    inputs = load_inputs(spark, data_dir)
    arrival_sketches.take_in_arrivals(inputs.discharge_raw, dis.DATASET, {"patient": strip_ws("mrn"), "county": county}, folder)
    arrival_sketches.take_in_arrivals(inputs.registry_raw, reg.DATASET, {"county": county}, folder)
    return arrival_sketches.arrival_overlaps(arrival_sketches.stored_sketches(spark, folder))
