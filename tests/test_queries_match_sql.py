"""Every query with a SQL statement of its result equals that statement's
result (run by DuckDB) on the smallest tables and on the odd-rows tables."""

import importlib

import pytest

from tests.oracle import compare

# (module, query function, SQL constant, row order checked)
CASES = [
    ("reports", "duration_by_weekday_hour_query", "DURATION_BY_WEEKDAY_HOUR_SQL", True),
    ("reports", "duration_by_station_pair_query", "DURATION_BY_STATION_PAIR_SQL", True),
    ("reports", "duration_by_age_query", "DURATION_BY_AGE_SQL", True),
    ("reports", "duration_by_membership_query", "DURATION_BY_MEMBERSHIP_SQL", False),
    ("reports", "spend_by_period_query", "SPEND_BY_PERIOD_SQL", True),
    ("reports", "spend_by_age_membership_query", "SPEND_BY_AGE_MEMBERSHIP_SQL", True),
    ("reports", "spend_vs_rides_query", "SPEND_VS_RIDES_SQL", True),
    ("reports", "spend_vs_rides_true_totals_query", "SPEND_VS_RIDES_TRUE_TOTALS_SQL", True),
    ("reports", "spend_vs_monthly_minutes_query", "SPEND_VS_MONTHLY_MINUTES_SQL", True),
    ("reports", "spend_vs_monthly_minutes_true_totals_query", "SPEND_VS_MONTHLY_MINUTES_TRUE_TOTALS_SQL", True),
    ("bikeshare", "ride_date_dimension_query", "RIDE_DATE_DIMENSION_SQL", False),
    ("bikeshare", "ride_date_dimension_named_query", "RIDE_DATE_DIMENSION_NAMED_SQL", False),
    ("bikeshare", "station_dimension_query", "STATION_DIMENSION_SQL", False),
    ("bikeshare", "rider_dimension_query", "RIDER_DIMENSION_SQL", False),
    ("bikeshare", "trip_fact_query", "TRIP_FACT_SQL", False),
    ("bikeshare", "payment_fact_query", "PAYMENT_FACT_SQL", False),
    ("bikeshare", "trip_surrogate_keys", "TRIP_SURROGATE_KEYS_SQL", False),
    ("bikeshare_checks", "trip_duration_variants_query", "TRIP_DURATION_VARIANTS_SQL", False),
    ("bikeshare_checks", "rider_age_variants_query", "RIDER_AGE_VARIANTS_SQL", False),
    ("bikeshare_checks", "trip_reference_orphans_query", "TRIP_REFERENCE_ORPHANS_SQL", False),
    ("bikeshare_checks", "payment_rider_orphans_query", "PAYMENT_RIDER_ORPHANS_SQL", False),
    ("bikeshare_checks", "source_key_conflicts_query", "SOURCE_KEY_CONFLICTS_SQL", False),
    ("bikeshare_checks", "warehouse_length_check_query", "WAREHOUSE_LENGTH_CHECK_SQL", False),
    ("bikeshare_activity", "station_monthly_activity_query", "STATION_MONTHLY_ACTIVITY_SQL", False),
    ("bikeshare_activity", "rideable_type_monthly_usage_query", "RIDEABLE_TYPE_MONTHLY_USAGE_SQL", False),
    ("bikeshare_activity", "duplicate_payment_report_query", "DUPLICATE_PAYMENT_REPORT_SQL", False),
    ("bikeshare_activity", "rider_activity_summary_query", "RIDER_ACTIVITY_SUMMARY_SQL", False),
    ("warehouse", "bikeshare_warehouse_load_query", "BIKESHARE_WAREHOUSE_LOAD_SQL", False),
    ("warehouse", "bikeshare_external_export_query", "BIKESHARE_EXTERNAL_EXPORT_SQL", False),
    ("warehouse", "bikeshare_medallion_load_query", "BIKESHARE_MEDALLION_LOAD_SQL", False),
    ("music", "songs_dimension_query", "SONGS_DIMENSION_SQL", False),
    ("music", "artists_dimension_query", "ARTISTS_DIMENSION_SQL", False),
    ("music", "users_dimension_query", "USERS_DIMENSION_SQL", False),
    ("music", "play_time_dimension_query", "PLAY_TIME_DIMENSION_SQL", False),
    ("music", "songplays_fact_query", "SONGPLAYS_FACT_SQL", False),
    ("music", "music_table_row_counts_query", "MUSIC_TABLE_ROW_COUNTS_SQL", False),
    ("music", "music_integrity_checks_query", "MUSIC_INTEGRITY_CHECKS_SQL", False),
    ("music", "unmatched_play_titles_query", "UNMATCHED_PLAY_TITLES_SQL", False),
    ("music", "song_catalog_conflicts_query", "SONG_CATALOG_CONFLICTS_SQL", False),
    ("music", "artist_spelling_variants_query", "ARTIST_SPELLING_VARIANTS_SQL", False),
    ("music_jobs", "music_star_load_query", "MUSIC_STAR_LOAD_SQL", False),
    ("listening", "plays_by_hour_and_level_query", "PLAYS_BY_HOUR_AND_LEVEL_SQL", False),
    ("listening", "most_played_songs_query", "MOST_PLAYED_SONGS_SQL", False),
    ("listening", "level_change_events_query", "LEVEL_CHANGE_EVENTS_SQL", False),
    ("listening", "session_summary_query", "SESSION_SUMMARY_SQL", False),
    ("listening", "daily_active_listeners_query", "DAILY_ACTIVE_LISTENERS_SQL", False),
    ("listening", "late_log_rows_query", "LATE_LOG_ROWS_SQL", False),
    ("events", "event_csv_rejects_query", "EVENT_CSV_REJECTS_SQL", False),
    ("events", "event_extract_query", "EVENT_EXTRACT_SQL", False),
    ("events", "session_item_table_query", "SESSION_ITEM_TABLE_SQL", False),
    ("events", "user_session_table_query", "USER_SESSION_TABLE_SQL", False),
    ("events", "song_user_table_query", "SONG_USER_TABLE_SQL", False),
    ("events", "song_in_session_query", "SONG_IN_SESSION_SQL", False),
    ("events", "session_playlist_query", "SESSION_PLAYLIST_SQL", True),
    ("events", "listeners_of_song_query", "LISTENERS_OF_SONG_SQL", True),
    ("events", "log_file_manifest_query", "LOG_FILE_MANIFEST_SQL", False),
    ("event_jobs", "event_query_tables_load_query", "EVENT_QUERY_TABLES_LOAD_SQL", False),
    ("payroll", "payroll_integration_query", "PAYROLL_INTEGRATION_SQL", False),
    ("payroll", "payroll_integration_load_query", "PAYROLL_INTEGRATION_SQL", False),
    ("payroll", "payroll_stray_fiscal_years_query", "PAYROLL_STRAY_FISCAL_YEARS_SQL", False),
    ("payroll", "payroll_unknown_employees_query", "PAYROLL_UNKNOWN_EMPLOYEES_SQL", False),
    ("payroll", "payroll_agency_name_mismatch_query", "PAYROLL_AGENCY_NAME_MISMATCH_SQL", False),
    ("payroll", "payroll_agency_year_totals_query", "PAYROLL_AGENCY_YEAR_TOTALS_SQL", False),
    ("bike_supply", "station_pair_flows_query", "STATION_PAIR_FLOWS_SQL", False),
    ("bike_supply", "station_bikes_needed_query", "STATION_BIKES_NEEDED_SQL", False),
    ("listening_habits", "listening_sessions_by_gap_query", "LISTENING_SESSIONS_BY_GAP_SQL", False),
    ("listening_habits", "listener_retention_query", "LISTENER_RETENTION_SQL", False),
    ("music", "unmatched_play_suggestions_query", "UNMATCHED_PLAY_SUGGESTIONS_SQL", False),
    ("payroll_star", "payroll_star_load_query", "PAYROLL_STAR_LOAD_SQL", False),
    ("rider_accounts", "trip_rider_as_of_query", "TRIP_RIDER_AS_OF_SQL", False),
    ("lookalikes", "stations_close_by_query", "STATIONS_CLOSE_BY_SQL", False),
    ("payroll_audit", "payroll_overtime_outliers_query", "PAYROLL_OVERTIME_OUTLIERS_SQL", False),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,function,sql,ordered", CASES, ids=[c[1] for c in CASES])
def test_query_matches_sql(spark, data_dir, scale, module, function, sql, ordered):
    mod = importlib.import_module(f"lakeloom.plans.{module}")
    root = f"{data_dir}/{scale}"
    problems = compare(getattr(mod, function)(spark, root), root, getattr(mod, sql), ordered=ordered)
    assert not problems, problems


ZONE_SENSITIVE = [("bikeshare", "ride_date_dimension_named_query", "RIDE_DATE_DIMENSION_NAMED_SQL"),
                  ("music", "play_time_dimension_query", "PLAY_TIME_DIMENSION_SQL"),
                  ("listening", "late_log_rows_query", "LATE_LOG_ROWS_SQL"),
                  ("reports", "duration_by_weekday_hour_query", "DURATION_BY_WEEKDAY_HOUR_SQL"),
                  ("payroll", "payroll_integration_query", "PAYROLL_INTEGRATION_SQL")]


@pytest.mark.parametrize("module,function,sql", ZONE_SENSITIVE, ids=[c[1] for c in ZONE_SENSITIVE])
def test_results_do_not_depend_on_the_session_zone(spark, data_dir, module, function, sql):
    mod = importlib.import_module(f"lakeloom.plans.{module}")
    root = f"{data_dir}/sf0.001"
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        problems = compare(getattr(mod, function)(spark, root), root, getattr(mod, sql))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert not problems, problems
