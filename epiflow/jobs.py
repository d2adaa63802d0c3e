"""One job per named query: each takes ``(spark, root)``, where ``root`` is
the landing folder holding the raw ``case_reports``, ``feed_records`` and
``indicators`` Parquet tables, and returns a DataFrame.

Jobs read the raw tables, build the trusted tables lazily and run the plan,
so Spark optimizes each query end to end (filters and column selections
reach the Parquet scans).  Jobs that publish (cleaning, refresh, feed
landing, merges, streams) write under :func:`epiflow.session.zone_root`.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.plans import (
    alerts, analyses, approx, bulletin, cleaning, cohorts, csv_zone, curves, history, incremental, indicators,
    merge, models, nowcast, outcomes, places, publish, quality, views, yearly_versions,
)
from epiflow.session import new_run_id, zone_root
from epiflow.sources import feed, files, tables
from epiflow.streaming import cases as case_streams
from epiflow.streaming import feed as feed_streams


# ------------------------------------------------------------- inputs

def trusted_cases(spark: SparkSession, root: str) -> DataFrame:
    """The trusted case table, built lazily from the landed records."""
    return cleaning.clean_cases(tables.case_reports(spark, root))


def trusted_indicators(spark: SparkSession, root: str) -> DataFrame:
    """The trusted indicator table, built lazily from the landed rows."""
    return cleaning.clean_indicators(tables.indicators(spark, root))


def zone_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([zone_root(spark), *parts])


# ----------------------------------------------------------- cleaning

def _publish_clean(spark, finished, read_audit, name: str) -> DataFrame:
    out = files.write_snapshot(finished, zone_root(spark), "trusted", name)
    audit = read_audit()
    (spark.createDataFrame(cleaning.audit_rows(audit), cleaning.AUDIT_SCHEMA)
     .coalesce(1).write.mode("overwrite").parquet(zone_path(spark, "audits", name)))
    return spark.read.parquet(out)


def clean_cases(spark: SparkSession, root: str) -> DataFrame:
    """Writes the trusted case table (replacing the previous one) with its
    repeat, NULL and date-parse audits; returns the written table."""
    finished, read_audit = cleaning.audited_clean_cases(tables.case_reports(spark, root))
    return _publish_clean(spark, finished, read_audit, "cases")


def clean_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Writes the trusted indicator table with its audits; returns it."""
    finished, read_audit = cleaning.audited_clean_indicators(tables.indicators(spark, root))
    return _publish_clean(spark, finished, read_audit, "indicators")


def trusted_case_versions(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Publishes the trusted case table in one version per landing year, in ``table`` (a new one
    where none is given); returns what each version changed."""
    return yearly_versions.trusted_case_versions(spark, tables.case_reports(spark, root),
                                                 table or zone_path(spark, "yearly", new_run_id()))


# ----------------------------------------------------------- analyses

def casos_por_ubicacion(spark: SparkSession, root: str) -> DataFrame:
    return analyses.casos_por_ubicacion(trusted_cases(spark, root))


def casos_por_dia(spark: SparkSession, root: str) -> DataFrame:
    return analyses.casos_por_dia(trusted_cases(spark, root))


def casos_por_edad(spark: SparkSession, root: str) -> DataFrame:
    return analyses.casos_por_edad(trusted_cases(spark, root))


def casos_por_sexo(spark: SparkSession, root: str) -> DataFrame:
    return analyses.casos_por_sexo(trusted_cases(spark, root))


def recuperacion_por_sexo(spark: SparkSession, root: str) -> DataFrame:
    return analyses.recuperacion_por_sexo(trusted_cases(spark, root))


def tasa_recuperacion_departamento(spark: SparkSession, root: str) -> DataFrame:
    return analyses.tasa_recuperacion_departamento(trusted_cases(spark, root))


def mortalidad_municipios(spark: SparkSession, root: str) -> DataFrame:
    return analyses.mortalidad_municipios(trusted_cases(spark, root))


def tiempos_promedio(spark: SparkSession, root: str) -> DataFrame:
    return analyses.tiempos_promedio(trusted_cases(spark, root))


def estadisticas_recuperacion_municipios(spark: SparkSession, root: str) -> DataFrame:
    return analyses.estadisticas_recuperacion_municipios(trusted_cases(spark, root))


def transmision_vacunacion(spark: SparkSession, root: str) -> DataFrame:
    return analyses.transmision_vacunacion(trusted_cases(spark, root),
                                           trusted_indicators(spark, root))


def medidas_control(spark: SparkSession, root: str) -> DataFrame:
    return analyses.medidas_control(trusted_cases(spark, root), trusted_indicators(spark, root))


def edad_ocupacion_uci(spark: SparkSession, root: str) -> DataFrame:
    return analyses.edad_ocupacion_uci(trusted_cases(spark, root),
                                       trusted_indicators(spark, root))


# ------------------------------------------------------ quality reports

def duplicate_audit_cases(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_audit_cases(tables.case_reports(spark, root))


def duplicate_audit_indicators(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_audit_indicators(tables.indicators(spark, root))


def null_audit_cases(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_audit_cases(tables.case_reports(spark, root))


def null_audit_indicators(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_audit_indicators(tables.indicators(spark, root))


def date_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    return quality.date_parse_failures(tables.case_reports(spark, root),
                                       tables.indicators(spark, root))


def describe_trusted_tables(spark: SparkSession, root: str) -> DataFrame:
    return quality.describe_tables(spark, {"cases": trusted_cases(spark, root),
                                           "indicators": trusted_indicators(spark, root)})


def trusted_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.trusted_row_counts(trusted_cases(spark, root), trusted_indicators(spark, root))


def top_places_by_cases(spark: SparkSession, root: str) -> DataFrame:
    return quality.top_places_by_cases(trusted_cases(spark, root))


def preview_trusted_cases(spark: SparkSession, root: str) -> DataFrame:
    return quality.preview_trusted_cases(trusted_cases(spark, root))


def missing_report_date_cases(spark: SparkSession, root: str) -> DataFrame:
    return quality.missing_report_date_cases(cleaning.undated_cases(tables.case_reports(spark, root)))


def unmatched_case_dates(spark: SparkSession, root: str) -> DataFrame:
    return quality.unmatched_case_dates(trusted_cases(spark, root),
                                        trusted_indicators(spark, root))


def implausible_case_values(spark: SparkSession, root: str) -> DataFrame:
    return quality.implausible_case_values(trusted_cases(spark, root))


def death_outcome_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return quality.death_outcome_mismatch(trusted_cases(spark, root))


def place_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return quality.place_name_variants(tables.case_reports(spark, root))


def namesake_municipalities(spark: SparkSession, root: str) -> DataFrame:
    return quality.namesake_municipalities(tables.case_reports(spark, root))


# ---------------------------------------------------- indicator reports

def daily_positivity(spark: SparkSession, root: str) -> DataFrame:
    return indicators.daily_positivity(tables.indicators(spark, root))


def indicator_gap_days(spark: SparkSession, root: str) -> DataFrame:
    return indicators.indicator_gap_days(tables.indicators(spark, root))


def indicator_date_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return indicators.indicator_date_conflicts(tables.indicators(spark, root))


def control_measure_periods(spark: SparkSession, root: str) -> DataFrame:
    return indicators.control_measure_periods(trusted_indicators(spark, root))


def transmission_vaccination_correlation(spark: SparkSession, root: str) -> DataFrame:
    return indicators.transmission_vaccination_correlation(trusted_indicators(spark, root))


def age_icu_correlation(spark: SparkSession, root: str) -> DataFrame:
    return indicators.age_icu_correlation(trusted_cases(spark, root),
                                          trusted_indicators(spark, root))


# --------------------------------------------------------------- curves

def cases_by_department_day(spark: SparkSession, root: str) -> DataFrame:
    return curves.cases_by_department_day(trusted_cases(spark, root))


def rolling_7day_cases_by_department(spark: SparkSession, root: str) -> DataFrame:
    return curves.rolling_7day_cases_by_department(trusted_cases(spark, root))


def cumulative_cases_by_municipality(spark: SparkSession, root: str) -> DataFrame:
    return curves.cumulative_cases_by_municipality(trusted_cases(spark, root))


def weekly_onset_curve(spark: SparkSession, root: str) -> DataFrame:
    return curves.weekly_onset_curve(trusted_cases(spark, root))


def weekly_deaths_by_department(spark: SparkSession, root: str) -> DataFrame:
    return curves.weekly_deaths_by_department(trusted_cases(spark, root))


def monthly_summary_by_department(spark: SparkSession, root: str) -> DataFrame:
    return curves.monthly_summary_by_department(trusted_cases(spark, root))


def reporting_delay_by_department(spark: SparkSession, root: str) -> DataFrame:
    return curves.reporting_delay_by_department(trusted_cases(spark, root))


def active_cases_by_day(spark: SparkSession, root: str) -> DataFrame:
    return curves.active_cases_by_day(trusted_cases(spark, root))


def late_landing_share_by_month(spark: SparkSession, root: str) -> DataFrame:
    return curves.late_landing_share_by_month(tables.case_reports(spark, root))


# -------------------------------------------------------------- cohorts

def case_fatality_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.case_fatality_by_age_band(tables.case_reports(spark, root))


def hospitalization_share_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.hospitalization_share_by_age_band(tables.case_reports(spark, root))


def recovery_rate_by_department(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.recovery_rate_by_department(trusted_cases(spark, root))


def mortality_by_municipality_code(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.mortality_by_municipality_code(trusted_cases(spark, root))


def case_version_history(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.case_version_history(tables.case_reports(spark, root))


def outcome_transitions(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.outcome_transitions(tables.case_reports(spark, root))


def stratified_case_sample(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.stratified_case_sample(tables.case_reports(spark, root))


# --------------------------------------------- outcomes, nowcast and alerts

def outcome_probability_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    return outcomes.outcome_probability_by_age_band(tables.case_reports(spark, root))


def late_report_nowcast(spark: SparkSession, root: str) -> DataFrame:
    return nowcast.late_report_nowcast(tables.case_reports(spark, root))


def outbreak_alerts_by_municipality(spark: SparkSession, root: str) -> DataFrame:
    return alerts.outbreak_alerts_by_municipality(tables.case_reports(spark, root))


def daily_bulletin_by_department(spark: SparkSession, root: str) -> DataFrame:
    return bulletin.daily_bulletin_by_department(tables.case_reports(spark, root))


def recovery_time_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.recovery_time_by_age_band(tables.case_reports(spark, root))


def department_incidence_per_100k(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.department_incidence_per_100k(tables.case_reports(spark, root), tables.population(spark, root))


def weekly_positivity_by_control_measure(spark: SparkSession, root: str) -> DataFrame:
    return indicators.weekly_positivity_by_control_measure(tables.indicators(spark, root))


def official_case_places(spark: SparkSession, root: str) -> DataFrame:
    return places.official_case_places(tables.case_reports(spark, root), tables.population(spark, root))


# ----------------------------------------------------------- SQL surface

def sql_over_csv_zone(spark: SparkSession, root: str) -> DataFrame:
    """Saves the trusted tables as CSV, answers the analyses in SQL over the
    files and compares the answers with those of the typed tables."""
    return csv_zone.sql_over_csv_zone(spark, trusted_cases(spark, root), trusted_indicators(spark, root),
                                      zone_root(spark))


def register_sql_views(spark: SparkSession, root: str) -> DataFrame:
    """Registers the trusted tables, intermediate steps and nine analyses
    as views; returns the view catalogue."""
    registered = views.register_views(spark, trusted_cases(spark, root),
                                      trusted_indicators(spark, root))
    return views.view_catalog(spark, registered)


def sql_casos_por_ubicacion(spark: SparkSession, root: str) -> DataFrame:
    return views.sql_analysis(spark, trusted_cases(spark, root), "casos_por_ubicacion")


def sql_casos_por_dia(spark: SparkSession, root: str) -> DataFrame:
    return views.sql_analysis(spark, trusted_cases(spark, root), "casos_por_dia")


def sql_casos_por_edad(spark: SparkSession, root: str) -> DataFrame:
    return views.sql_analysis(spark, trusted_cases(spark, root), "casos_por_edad")


def sql_casos_por_sexo(spark: SparkSession, root: str) -> DataFrame:
    return views.sql_analysis(spark, trusted_cases(spark, root), "casos_por_sexo")


def sql_recuperacion_por_sexo(spark: SparkSession, root: str) -> DataFrame:
    return views.sql_analysis(spark, trusted_cases(spark, root), "recuperacion_por_sexo")


def sql_tasa_recuperacion_departamento(spark: SparkSession, root: str) -> DataFrame:
    return views.sql_analysis(spark, trusted_cases(spark, root),
                              "tasa_recuperacion_departamento")


def sql_mortalidad_municipios(spark: SparkSession, root: str) -> DataFrame:
    return views.sql_analysis(spark, trusted_cases(spark, root), "mortalidad_municipios")


def sql_tiempos_promedio(spark: SparkSession, root: str) -> DataFrame:
    return views.sql_analysis(spark, trusted_cases(spark, root), "tiempos_promedio")


def sql_estadisticas_recuperacion_municipios(spark: SparkSession, root: str) -> DataFrame:
    return views.sql_analysis(spark, trusted_cases(spark, root),
                              "estadisticas_recuperacion_municipios")


# ------------------------------------------------------ feed and merges

def ingest_feed_records(spark: SparkSession, root: str) -> DataFrame:
    """Parses feed records into typed raw case rows in one pass: a single
    write partitioned by outcome lands the parsed rows (raw case zone) and
    the quarantined bodies together.  Returns the landed case rows."""
    parsed = feed.parse_feed_records(tables.feed_records(spark, root))
    out = zone_path(spark, "raw", "feed_landing")
    (parsed.withColumn("outcome", F.when(F.col("well_formed"), F.lit("parsed"))
                       .otherwise(F.lit("quarantined")))
     .withColumn("body", F.when(~F.col("well_formed"), F.col("body")))
     .drop("well_formed")
     .write.mode("overwrite").partitionBy("outcome").parquet(out))
    landed = spark.read.parquet(out)
    return landed.where(F.col("outcome") == "parsed").select(
        "page_no", "row_in_page", "fetched_at", *[c for c in feed.CASE_COLUMNS])


def merge_feed_into_cases(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merges the landed cases and the feed into the current-case ``table`` (a
    new one where none is given); returns the current version of every case."""
    return merge.merge_feed(spark, tables.case_reports(spark, root), tables.feed_records(spark, root),
                            table or zone_path(spark, "current", new_run_id()))


def case_state_history(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Adds the landed cases and feed records to the history ``table`` (a new
    one where none is given); returns every state of every case."""
    return history.case_state_history(spark, tables.case_reports(spark, root), tables.feed_records(spark, root),
                                      table or zone_path(spark, "history", new_run_id()))


# ------------------------------------------------------------ publishing

def refresh_all(spark: SparkSession, root: str) -> DataFrame:
    """Cleans both inputs, publishes and registers the twelve analyses;
    returns one row per published result."""
    run = publish.refresh(spark, tables.case_reports(spark, root),
                          tables.indicators(spark, root), zone_root(spark), new_run_id())
    return publish.published_results(spark, run)


def result_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the results as refresh_all does, then reads the results
    folder back and describes every result in it."""
    run = publish.refresh(spark, tables.case_reports(spark, root),
                          tables.indicators(spark, root), zone_root(spark), new_run_id())
    return publish.result_manifest(spark, run.refined)


def export_trusted_cases_text(spark: SparkSession, root: str) -> DataFrame:
    """Writes the all-text trusted case table as CSV; returns its rows.  The typed table is
    stored first, so that cleaning runs once for the files and the returned rows."""
    typed = files.write_snapshot(trusted_cases(spark, root), zone_root(spark), "trusted_typed", "cases")
    return publish.export_trusted_cases_text(spark.read.parquet(typed), zone_path(spark, "trusted_text", "cases"))


# ------------------------------------------------------------ streaming
# Each call streams the table of a landing folder, one file or a folder of part
# files, and stops when it has read what is there.  With ``state``, the folder of
# an earlier call, a job goes on where that one stopped; otherwise it starts anew.

def _stream_state(spark: SparkSession, name: str, state: str | None) -> str:
    return state or zone_path(spark, "streams", name, new_run_id())


def stream_landed_cases_per_day(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    state = _stream_state(spark, "landed_cases_per_day", state)
    case_streams.run_landed_cases_per_day(spark, tables.stream_path(root, tables.CASE_REPORTS), state)
    return case_streams.landed_cases_per_day_table(spark, state)


def stream_deaths_with_late_cutoff(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    state = _stream_state(spark, "deaths_with_late_cutoff", state)
    case_streams.run_deaths_with_late_cutoff(spark, tables.stream_path(root, tables.CASE_REPORTS), state)
    return case_streams.deaths_table(spark, state)


def stream_current_case_status(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    state = _stream_state(spark, "current_case_status", state)
    case_streams.run_current_case_status(spark, tables.stream_path(root, tables.CASE_REPORTS), state)
    return case_streams.current_case_table(spark, state)


def stream_feed_ingest(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    state = _stream_state(spark, "feed_ingest", state)
    feed_streams.run_feed_ingest(spark, tables.stream_path(root, tables.FEED_RECORDS), state)
    return feed_streams.ingested_feed_table(spark, state)


# ---------------------------------------------------------- approximate

def approx_distinct_cases_by_department(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_cases_by_department(tables.case_reports(spark, root))


def approx_age_quartiles_by_department(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_age_quartiles_by_department(trusted_cases(spark, root))


def approx_top_municipalities(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_municipalities(tables.case_reports(spark, root))


# --------------------------------------------------------------- models

def reproduction_number_by_department(spark: SparkSession, root: str) -> DataFrame:
    return models.reproduction_number_by_department(trusted_cases(spark, root))


def epidemic_wave_segmentation(spark: SparkSession, root: str) -> DataFrame:
    return models.epidemic_wave_segmentation(trusted_cases(spark, root))


def municipality_profile_clusters(spark: SparkSession, root: str) -> DataFrame:
    return models.municipality_profile_clusters(trusted_cases(spark, root))


def death_risk_model(spark: SparkSession, root: str) -> DataFrame:
    return models.death_risk_model(tables.case_reports(spark, root))


def recovery_days_model(spark: SparkSession, root: str) -> DataFrame:
    return models.recovery_days_model(tables.case_reports(spark, root))


def daily_cases_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.daily_cases_forecast(trusted_cases(spark, root))


# ---------------------------------------------------------- incremental

def incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refreshes the current-case table, trusted tables and results from the
    records landed since the previous run for the same landing folder (the
    first run loads everything); returns the run log."""
    key = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return incremental.incremental_refresh(spark, tables.case_reports(spark, root),
                                           tables.indicators(spark, root),
                                           zone_path(spark, "incremental", key))
