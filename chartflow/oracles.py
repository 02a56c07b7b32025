"""DuckDB statements of what the queries return, keyed by query name.

Each statement reads the stored tables as views under their own names and
states the query's rules independently of the Spark code. Relations with a
build-time column are stated without it.
"""

from __future__ import annotations

from chartflow.operators import (analytics_sql, charts_sql, dimension_sql, marts_sql, providers_sql,
                                 staging_sql)
from chartflow.operators import quality_sql
from chartflow.plans import pipeline_sql
from chartflow.sources import landing_sql

ORACLES = {
    "stg_tracks": staging_sql.STG_TRACKS_SQL,
    "stg_artists": staging_sql.STG_ARTISTS_SQL,
    "stg_audio_features": staging_sql.STG_AUDIO_FEATURES_SQL,
    "staging_rejects": staging_sql.STAGING_REJECTS_SQL,
    "dim_artists_history": dimension_sql.DIM_ARTISTS_HISTORY_SQL,
    "current_artists": dimension_sql.CURRENT_ARTISTS_SQL,
    "artists_as_of": dimension_sql.ARTISTS_AS_OF_SQL,
    "changed_artists": dimension_sql.CHANGED_ARTISTS_SQL,
    "dim_artists_apply_day": dimension_sql.DIM_ARTISTS_APPLY_DAY_SQL,
    "dim_artists_replay": dimension_sql.DIM_ARTISTS_REPLAY_SQL,
    "artist_version_counts": dimension_sql.ARTIST_VERSION_COUNTS_SQL,
    "artist_genre_drift": dimension_sql.ARTIST_GENRE_DRIFT_SQL,
    "fct_audio_features": marts_sql.FCT_AUDIO_FEATURES_SQL,
    "latest_run_tracks": marts_sql.LATEST_RUN_TRACKS_SQL,
    "top_artists": marts_sql.TOP_ARTISTS_SQL,
    "genre_profile": marts_sql.GENRE_PROFILE_SQL,
    "era_trends": marts_sql.ERA_TRENDS_SQL,
    "source_health": marts_sql.SOURCE_HEALTH_SQL,
    "mart_audio_trends": marts_sql.MART_AUDIO_TRENDS_SQL,
    "top_artists_by_listeners": marts_sql.TOP_ARTISTS_BY_LISTENERS_SQL,
    "most_played_tracks": marts_sql.MOST_PLAYED_TRACKS_SQL,
    "track_play_history": analytics_sql.TRACK_PLAY_HISTORY_SQL,
    "chart_entries_exits": analytics_sql.CHART_ENTRIES_EXITS_SQL,
    "weekly_chart_summary": analytics_sql.WEEKLY_CHART_SUMMARY_SQL,
    "repeated_raw_rows": analytics_sql.REPEATED_RAW_ROWS_SQL,
    "late_loaded_days": analytics_sql.LATE_LOADED_DAYS_SQL,
    "chart_runs": charts_sql.CHART_RUNS_SQL,
    "breakout_tracks": charts_sql.BREAKOUT_TRACKS_SQL,
    "run_summary": analytics_sql.RUN_SUMMARY_SQL,
    "scan_raw_tables": analytics_sql.SCAN_RAW_TABLES_SQL,
    "release_date_audit": analytics_sql.RELEASE_DATE_AUDIT_SQL,
    "artist_id_bridge": analytics_sql.ARTIST_ID_BRIDGE_SQL,
    "artist_name_variants": analytics_sql.ARTIST_NAME_VARIANTS_SQL,
    "track_artist_as_of": analytics_sql.TRACK_ARTIST_AS_OF_SQL,
    "genre_share_by_day": analytics_sql.GENRE_SHARE_BY_DAY_SQL,
    "upsert_tracks_by_day": analytics_sql.UPSERT_TRACKS_BY_DAY_SQL,
    "response_health": providers_sql.RESPONSE_HEALTH_SQL,
    "repeated_fetches": providers_sql.REPEATED_FETCHES_SQL,
    "lastfm_tracks": providers_sql.LASTFM_TRACKS_SQL,
    "lastfm_artists": providers_sql.LASTFM_ARTISTS_SQL,
    "deezer_tracks": providers_sql.DEEZER_TRACKS_SQL,
    "deezer_artists": providers_sql.DEEZER_ARTISTS_SQL,
    "spotify_tracks": providers_sql.SPOTIFY_TRACKS_SQL,
    "spotify_artist_ids": providers_sql.SPOTIFY_ARTIST_IDS_SQL,
    "spotify_artists": providers_sql.SPOTIFY_ARTISTS_SQL,
    "spotify_features": providers_sql.SPOTIFY_FEATURES_SQL,
    "placeholder_features": providers_sql.PLACEHOLDER_FEATURES_SQL,
    "check_min_rows": providers_sql.CHECK_MIN_ROWS_SQL,
    "deezer_feed_overlap": providers_sql.DEEZER_FEED_OVERLAP_SQL,
    "ingest_funnel": providers_sql.INGEST_FUNNEL_SQL,
    "landing_file_audit": landing_sql.LANDING_FILE_AUDIT_SQL,
    "load_raw_day": landing_sql.LOAD_RAW_DAY_SQL,
    "ingest_new_days_stream": landing_sql.LOADED_DAYS_SQL,
    "check_not_null": quality_sql.CHECK_NOT_NULL_SQL,
    "check_unique": quality_sql.CHECK_UNIQUE_SQL,
    "check_range": quality_sql.CHECK_RANGE_SQL,
    "check_values": quality_sql.CHECK_VALUES_SQL,
    "check_relationship": quality_sql.CHECK_RELATIONSHIP_SQL,
    "quality_report": quality_sql.QUALITY_REPORT_SQL,
    "extract_provider_records": pipeline_sql.EXTRACT_PROVIDER_RECORDS_SQL,
    "land_canonical_records": pipeline_sql.LAND_CANONICAL_RECORDS_SQL,
    "load_records_direct": pipeline_sql.LOAD_RECORDS_DIRECT_SQL,
    "stg_tracks_stream": pipeline_sql.STG_TRACKS_STREAM_SQL,
    "run_daily": pipeline_sql.RUN_DAILY_SQL,
    "dim_artists_initial": pipeline_sql.DIM_ARTISTS_INITIAL_SQL,
}

# Queries returning JSON text: compared after parsing, since key order and spacing are free.
JSON_ORACLES = {
    "unwrap_responses": (providers_sql.UNWRAP_RESPONSES_SQL, "item"),
    "read_landed_files": (landing_sql.READ_LANDED_FILES_SQL, "record"),
}

# Relations whose stored form carries a build-time column the statements leave out.
WITH_BUILD_TIME = {"dim_artists_history", "dim_artists_initial", "fct_audio_features"}
