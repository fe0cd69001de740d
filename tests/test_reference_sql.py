"""Every job against its reference SQL, on the small tables and on the odd
tables (NULLs, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from cadenza.plans import analytics, building_blocks as bb, cleaning, credits, current, editions, growth, ingest, insights, loads, marts, quality
from cadenza.plans import reference_sql as R
from cadenza.streaming import aggregates as streams
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import data_root, duck_over

CASES = {
    "fact_tracks": (marts.fact_tracks_job, R.FACT_TRACKS),
    "current_fact_tracks": (marts.current_fact_tracks_job, R.CURRENT_FACT_TRACKS),
    "dim_track_popularity": (marts.dim_track_popularity_job, R.DIM_TRACK_POPULARITY),
    "album_types_by_artist": (analytics.album_types_by_artist_job, R.ALBUM_TYPES_BY_ARTIST),
    "tracks_per_year": (analytics.tracks_per_year_job, R.TRACKS_PER_YEAR),
    "top_albums_by_tracks": (analytics.top_albums_by_tracks_job, R.TOP_ALBUMS_BY_TRACKS),
    "top_artists_by_tracks": (analytics.top_artists_by_tracks_job, R.TOP_ARTISTS_BY_TRACKS),
    "explicit_share_by_year": (analytics.explicit_share_by_year_job, R.EXPLICIT_SHARE_BY_YEAR),
    "top_tracks_per_year": (analytics.top_tracks_per_year_job, R.TOP_TRACKS_PER_YEAR),
    "audio_profile_by_year": (analytics.audio_profile_by_year_job, R.AUDIO_PROFILE_BY_YEAR),
    "audio_profile_by_genre": (analytics.audio_profile_by_genre_job, R.AUDIO_PROFILE_BY_GENRE),
    "audio_feature_profile": (analytics.audio_feature_profile_job, R.AUDIO_FEATURE_PROFILE),
    "audio_key_distribution": (analytics.audio_key_distribution_job, R.AUDIO_KEY_DISTRIBUTION),
    "releases_per_year_by_type": (analytics.releases_per_year_by_type_job, R.RELEASES_PER_YEAR_BY_TYPE),
    "year_type_rollup": (analytics.year_type_rollup_job, R.YEAR_TYPE_ROLLUP),
    "label_catalogue_summary": (analytics.label_catalogue_summary_job, R.LABEL_CATALOGUE_SUMMARY),
    "artist_catalogue_summary": (analytics.artist_catalogue_summary_job, R.ARTIST_CATALOGUE_SUMMARY),
    "first_release_per_track": (analytics.first_release_per_track_job, R.FIRST_RELEASE_PER_TRACK),
    "rereleased_track_names": (analytics.rereleased_track_names_job, R.RERELEASED_TRACK_NAMES),
    "album_duration_totals": (analytics.album_duration_totals_job, R.ALBUM_DURATION_TOTALS),
    "cumulative_tracks_by_artist": (analytics.cumulative_tracks_by_artist_job, R.CUMULATIVE_TRACKS_BY_ARTIST),
    "featured_artist_pairs": (analytics.featured_artist_pairs_job, R.FEATURED_ARTIST_PAIRS),
    "artist_release_streaks": (analytics.artist_release_streaks_job, R.ARTIST_RELEASE_STREAKS),
    "orphan_album_tracks": (quality.orphan_album_tracks_job, R.ORPHAN_ALBUM_TRACKS),
    "unknown_artist_albums": (quality.unknown_artist_albums_job, R.UNKNOWN_ARTIST_ALBUMS),
    "tracks_without_features": (quality.tracks_without_features_job, R.TRACKS_WITHOUT_FEATURES),
    "album_track_count_mismatch": (quality.album_track_count_mismatch_job, R.ALBUM_TRACK_COUNT_MISMATCH),
    "duration_mismatch_tracks": (quality.duration_mismatch_tracks_job, R.DURATION_MISMATCH_TRACKS),
    "column_null_profile": (quality.column_null_profile_job, R.COLUMN_NULL_PROFILE),
    "extract_volume_by_month": (quality.extract_volume_by_month_job, R.EXTRACT_VOLUME_BY_MONTH),
    "quarantine_feature_rows": (quality.quarantine_feature_rows_job, R.QUARANTINE_FEATURE_ROWS),
    "validate_album_rows": (quality.validate_album_rows_job, R.VALIDATE_ALBUM_ROWS),
    "dedupe_album_rows": (quality.dedupe_album_rows_job, R.DEDUPE_ALBUM_ROWS),
    "upsert_artists_by_extract": (current.upsert_artists_by_extract_job, R.UPSERT_ARTISTS_BY_EXTRACT),
    "upsert_tracks_by_extract": (current.upsert_tracks_by_extract_job, R.UPSERT_TRACKS_BY_EXTRACT),
    "upsert_features_by_extract": (current.upsert_features_by_extract_job, R.UPSERT_FEATURES_BY_EXTRACT),
    "artist_history_scd2": (current.artist_history_scd2_job, R.ARTIST_HISTORY_SCD2),
    "popularity_histogram": (current.popularity_histogram_job, R.POPULARITY_HISTOGRAM),
    "artist_genre_counts": (current.artist_genre_counts_job, R.ARTIST_GENRE_COUNTS),
    "genre_cooccurrence": (current.genre_cooccurrence_job, R.GENRE_COOCCURRENCE),
    "artist_rank_in_genre": (current.artist_rank_in_genre_job, R.ARTIST_RANK_IN_GENRE),
    "audio_popularity_correlation": (current.audio_popularity_correlation_job, R.AUDIO_POPULARITY_CORRELATION),
    "clean_albums": (cleaning.clean_albums_job, R.CLEAN_ALBUMS),
    "clean_artists": (cleaning.clean_artists_job, R.CLEAN_ARTISTS),
    "clean_features": (cleaning.clean_features_job, R.CLEAN_FEATURES),
    "stg_albums": (cleaning.stg_albums_job, R.STG_ALBUMS_ROWS),
    "stg_artists": (cleaning.stg_artists_job, R.STG_ARTISTS_ROWS),
    "stg_features": (cleaning.stg_features_job, R.STG_FEATURES_ROWS),
    "load_tracks_clustered": (loads.load_tracks_clustered_job, R.LOAD_TRACKS),
    "load_albums_clustered": (loads.load_albums_clustered_job, R.LOAD_ALBUMS),
    "load_artists_clustered": (loads.load_artists_clustered_job, R.LOAD_ARTISTS),
    "load_features": (loads.load_features_job, R.LOAD_FEATURES),
    "parquet_dataset_write": (loads.parquet_dataset_write_job, R.APPEND_TRACKS_TWICE),
    "lake_replace": (loads.lake_replace_job, R.LOAD_TRACKS),
    "external_table": (loads.external_table_job, R.LOAD_TRACKS),
    "transform_warehouse_models": (loads.transform_warehouse_models_job, R.TRANSFORM_MODEL_COUNTS),
    "stream_tracks_per_year": (streams.stream_tracks_per_year_job, R.STREAM_TRACKS_PER_YEAR),
    "stream_extracts_hourly": (streams.stream_extracts_hourly_job, R.STREAM_EXTRACTS_HOURLY),
    "stream_artist_upserts": (streams.stream_artist_upserts_job, R.STREAM_ARTIST_UPSERTS),
    "csv_route_by_prefix": (ingest.route_landing_files_job, R.CSV_ROUTE_BY_PREFIX),
    "na_tokens_to_null": (bb.na_tokens_to_null_job, R.NA_TOKENS_TO_NULL),
    "parse_release_date": (bb.parse_release_date_job, R.PARSE_RELEASE_DATE),
    "safe_cast_int": (bb.safe_cast_int_job, R.SAFE_CAST_INT),
    "key_or_default": (bb.key_or_default_job, R.KEY_OR_DEFAULT),
    "key_description": (bb.key_description_job, R.KEY_DESCRIPTION),
    "ms_to_seconds": (bb.ms_to_seconds_job, R.MS_TO_SECONDS),
    "drop_columns": (bb.drop_columns_job, R.DROP_COLUMNS),
    "clean_tracks": (bb.clean_tracks_job, R.CLEAN_TRACKS),
    "stg_tracks": (bb.stg_tracks_job, R.STG_TRACKS_ROWS),
    "join_tracks_features": (bb.join_tracks_features_job, R.JOIN_TRACKS_FEATURES),
    "join_tracks_albums": (bb.join_tracks_albums_job, R.JOIN_TRACKS_ALBUMS),
    "join_albums_artists": (bb.join_albums_artists_job, R.JOIN_ALBUMS_ARTISTS),
    "sort_by_popularity": (bb.sort_by_popularity_job, R.SORT_BY_POPULARITY),
    "source_scan": (bb.source_scan_job, R.SOURCE_SCAN),
    "materialize_view": (bb.materialize_view_job, R.MATERIALIZE_VIEW),
    "materialize_table": (bb.materialize_table_job, R.MATERIALIZE_TABLE),
    "artist_popularity_changes": (insights.artist_popularity_changes_job, R.ARTIST_POPULARITY_CHANGES),
    "explicit_share_by_genre": (insights.explicit_share_by_genre_job, R.EXPLICIT_SHARE_BY_GENRE),
    "track_duration_histogram": (insights.track_duration_histogram_job, R.TRACK_DURATION_HISTOGRAM),
    "label_artist_concentration": (insights.label_artist_concentration_job, R.LABEL_ARTIST_CONCENTRATION),
    "album_editions": (editions.album_editions_job, R.ALBUM_EDITIONS),
    "fact_load_reconciliation": (quality.fact_load_reconciliation_job, R.FACT_LOAD_RECONCILIATION),
    "catalogue_by_month_end": (growth.catalogue_by_month_end_job, R.CATALOGUE_BY_MONTH_END),
    "track_credits": (credits.track_credits_job, R.TRACK_CREDITS),
    "withdraw_artist_extract": (current.withdraw_artist_extract_job, R.WITHDRAW_ARTIST_EXTRACT),
    "publish_staging_views": (loads.publish_staging_views_job, R.PUBLISH_STAGING_VIEWS),
    "refresh_dashboard_tables": (loads.refresh_dashboard_tables_job, R.REFRESH_DASHBOARD_TABLES),
    "release_weekday_profile": (insights.release_weekday_profile_job, R.RELEASE_WEEKDAY_PROFILE),
}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, tables):
    base = f"{data_root()}/{tables}"
    job, sql = CASES[name]
    got = rows_of_spark(job(spark, base))
    want = rows_of_duck(duck_over(base), sql)
    assert_same_rows(got, want)
