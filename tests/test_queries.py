"""Every analysis compared with its reference SQL, run by DuckDB over the same raw tables."""

from __future__ import annotations

import pytest

from blotter.plans import (addresses, calendar, day_parts, geocoding, hotspots, income, leads, offences,
                           patterns, quality, sql, stations, tables)
from conftest import duckdb_rows, assert_same_rows

CASES = [
    (calendar.run_peak_months, calendar.PEAK_MONTHS_SQL),
    (calendar.run_peak_months_by_area, calendar.PEAK_MONTHS_BY_AREA_SQL),
    (calendar.run_monthly_incident_counts, calendar.MONTHLY_INCIDENT_COUNTS_SQL),
    (calendar.run_incident_rollup, calendar.INCIDENT_ROLLUP_SQL),
    (calendar.run_rolling_30_day_counts_by_area, calendar.ROLLING_30_DAY_COUNTS_BY_AREA_SQL),
    (calendar.run_year_over_year_change_by_area, calendar.YEAR_OVER_YEAR_CHANGE_BY_AREA_SQL),
    (calendar.run_weekday_hour_heatmap, calendar.WEEKDAY_HOUR_HEATMAP_SQL),
    (calendar.run_hourly_incident_profile, calendar.HOURLY_INCIDENT_PROFILE_SQL),
    (calendar.run_reporting_delay_by_year, calendar.REPORTING_DELAY_BY_YEAR_SQL),
    (calendar.run_late_reports, calendar.LATE_REPORTS_SQL),
    (calendar.run_offence_class_trend, calendar.OFFENCE_CLASS_TREND_SQL),
    (day_parts.run_day_segment_counts, day_parts.DAY_SEGMENT_COUNTS_SQL),
    (day_parts.run_day_segment_counts_by_premise, day_parts.DAY_SEGMENT_COUNTS_BY_PREMISE_SQL),
    (day_parts.run_zip_day_segment_matrix, day_parts.ZIP_DAY_SEGMENT_MATRIX_SQL),
    (income.run_descent_in_income_extremes, income.DESCENT_IN_INCOME_EXTREMES_SQL),
    (income.run_descent_in_income_extremes_by_year,
     income.DESCENT_IN_INCOME_EXTREMES_BY_YEAR_SQL),
    (income.run_descent_counts_by_zip, income.DESCENT_COUNTS_BY_ZIP_SQL),
    (income.run_income_extreme_zips, income.INCOME_EXTREME_ZIPS_SQL),
    (income.run_income_parse_report, income.INCOME_PARSE_REPORT_SQL),
    (income.run_zip_income_incident_counts, income.ZIP_INCOME_INCIDENT_COUNTS_SQL),
    (income.run_incidents_by_income_band, income.INCIDENTS_BY_INCOME_BAND_SQL),
    (stations.run_assigned_distance_by_year, stations.ASSIGNED_DISTANCE_BY_YEAR_SQL),
    (stations.run_assigned_distance_by_division, stations.ASSIGNED_DISTANCE_BY_DIVISION_SQL),
    (stations.run_nearest_distance_by_year, stations.NEAREST_DISTANCE_BY_YEAR_SQL),
    (stations.run_nearest_distance_by_division, stations.NEAREST_DISTANCE_BY_DIVISION_SQL),
    (stations.run_station_workload_by_year, stations.STATION_WORKLOAD_BY_YEAR_SQL),
    (stations.run_station_mismatch_by_division, stations.STATION_MISMATCH_BY_DIVISION_SQL),
    (stations.run_far_from_station_incidents, stations.FAR_FROM_STATION_INCIDENTS_SQL),
    (stations.run_nearest_distance_histogram, stations.NEAREST_DISTANCE_HISTOGRAM_SQL),
    (stations.run_areas_without_station, stations.AREAS_WITHOUT_STATION_SQL),
    (offences.run_top_offences_by_area, offences.TOP_OFFENCES_BY_AREA_SQL),
    (offences.run_mo_code_frequency, offences.MO_CODE_FREQUENCY_SQL),
    (offences.run_weapon_class_counts_by_year, offences.WEAPON_CLASS_COUNTS_BY_YEAR_SQL),
    (offences.run_firearm_share_by_area_year, offences.FIREARM_SHARE_BY_AREA_YEAR_SQL),
    (offences.run_arrest_rate_by_area_year, offences.ARREST_RATE_BY_AREA_YEAR_SQL),
    (offences.run_premise_rank_by_year, offences.PREMISE_RANK_BY_YEAR_SQL),
    (offences.run_weapon_code_prefix_count, offences.WEAPON_CODE_PREFIX_COUNT_SQL),
    (offences.run_victim_sex_by_offence, offences.VICTIM_SEX_BY_OFFENCE_SQL),
    (offences.run_victim_age_profile_by_descent, offences.VICTIM_AGE_PROFILE_BY_DESCENT_SQL),
    (offences.run_co_reported_offences, offences.CO_REPORTED_OFFENCES_SQL),
    (offences.run_latest_incident_by_area_offence, offences.LATEST_INCIDENT_BY_AREA_OFFENCE_SQL),
    (leads.run_similar_cleared_cases, leads.SIMILAR_CLEARED_CASES_SQL),
    (patterns.run_weekly_surge_alerts, patterns.WEEKLY_SURGE_ALERTS_SQL),
    (patterns.run_near_repeat_by_offence, patterns.NEAR_REPEAT_BY_OFFENCE_SQL),
    (addresses.run_incidents_by_street_block, addresses.INCIDENTS_BY_STREET_BLOCK_SQL),
    (addresses.run_recover_missing_points, addresses.RECOVER_MISSING_POINTS_SQL),
    (addresses.run_fill_zip_gaps, addresses.FILL_ZIP_GAPS_SQL),
    (geocoding.run_incident_zip_enrichment, geocoding.INCIDENT_ZIP_ENRICHMENT_SQL),
    (geocoding.run_ambiguous_geocodes, geocoding.AMBIGUOUS_GEOCODES_SQL),
    (geocoding.run_geocode_coverage_by_area, geocoding.GEOCODE_COVERAGE_BY_AREA_SQL),
    (quality.run_data_quality_report, quality.DATA_QUALITY_REPORT_SQL),
    (quality.run_duplicate_report_audit, quality.DUPLICATE_REPORT_AUDIT_SQL),
    (quality.run_status_changes_between_extracts, quality.STATUS_CHANGES_BETWEEN_EXTRACTS_SQL),
    (quality.run_ingest_control_totals, quality.INGEST_CONTROL_TOTALS_SQL),
    (quality.run_quarantine_invalid_incidents, quality.QUARANTINE_INVALID_INCIDENTS_SQL),
    (hotspots.run_hot_locations, hotspots.HOT_LOCATIONS_SQL),
    (tables.run_ingest_incidents, tables.INGEST_INCIDENTS_SQL),
    (tables.run_ingest_geocodes, tables.INGEST_GEOCODES_SQL),
    (tables.run_ingest_income, tables.INGEST_INCOME_SQL),
    (tables.run_ingest_stations, tables.INGEST_STATIONS_SQL),
    (tables.run_incident_upsert, tables.INCIDENT_UPSERT_SQL),
    (tables.run_incident_fact_table, tables.INCIDENT_FACT_TABLE_SQL),
    (sql.run_peak_months_sql, calendar.PEAK_MONTHS_SQL),
    (sql.run_assigned_distance_by_year_sql, stations.ASSIGNED_DISTANCE_BY_YEAR_SQL),
    (geocoding.run_enrichment_by_broadcast, geocoding.INCIDENT_ZIP_ENRICHMENT_SQL),
    (geocoding.run_enrichment_by_sort_merge, geocoding.INCIDENT_ZIP_ENRICHMENT_SQL),
    (geocoding.run_enrichment_by_shuffled_hash, geocoding.INCIDENT_ZIP_ENRICHMENT_SQL),
]

IDS = [fn.__name__.removeprefix("run_") for fn, _ in CASES]


@pytest.mark.parametrize("run, sql", CASES, ids=IDS)
def test_matches_reference_sql_small(spark, small, run, sql):
    rows, columns = duckdb_rows(small, sql)
    assert_same_rows(run(spark, small), rows, columns)


@pytest.mark.parametrize("run, sql", CASES, ids=IDS)
def test_matches_reference_sql_odd(spark, odd_settled, run, sql):
    rows, columns = duckdb_rows(odd_settled, sql)
    assert_same_rows(run(spark, odd_settled), rows, columns)


def test_results_are_ordered_as_documented(spark, small):
    rows, _ = duckdb_rows(small, calendar.PEAK_MONTHS_SQL)
    assert_same_rows(calendar.run_peak_months(spark, small), rows, ordered=True)
    rows, _ = duckdb_rows(small, stations.NEAREST_DISTANCE_BY_DIVISION_SQL)
    assert_same_rows(stations.run_nearest_distance_by_division(spark, small), rows,
                     ordered=True)
