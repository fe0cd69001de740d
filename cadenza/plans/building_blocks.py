"""Single steps of the pipeline run as jobs over the raw extract tables.

Each job exercises one building block (a column function, a cleaning or
staging step, one mart join, the popularity sort, a catalog round trip) over
whole tables, so every step can be checked and timed on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions import (
    key_description,
    key_or_default,
    ms_to_seconds,
    na_to_null,
    parse_release_date,
    safe_int,
)
from cadenza.operators.clean import clean_tracks, drop_columns
from cadenza.operators.joins import with_albums, with_artists, with_features
from cadenza.operators.staging import stg_tracks
from cadenza.plans.cleaning import stg_albums_job, stg_artists_job, stg_features_job
from cadenza.plans.loads import load_entity
from cadenza.plans.marts import by_popularity
from cadenza.schemas import DROP_ON_CLEAN
from cadenza.sources import tables, warehouse


def na_tokens_to_null_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every text column of the album rows with missing-value spellings as NULL."""
    rows = tables.album_rows(spark, base_dir)
    return rows.select(
        *[na_to_null(c).alias(c) if isinstance(rows.schema[c].dataType, T.StringType) else F.col(c) for c in rows.columns]
    )


def parse_release_date_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Release-date text of every album row with its parsed DATE."""
    return tables.album_rows(spark, base_dir).select(
        "album_id", "track_id", "release_date", parse_release_date("release_date").alias("release_day")
    )


def safe_cast_int_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key and mode text of every feature row with their safe integer casts."""
    return tables.feature_rows(spark, base_dir).select(
        "id", "key", "mode", safe_int("key").alias("key_int"), safe_int("mode").alias("mode_int")
    )


def key_or_default_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key text of every feature row with its cast, -1 when missing or unreadable."""
    return tables.feature_rows(spark, base_dir).select("id", "key", key_or_default("key").alias("key_int"))


def key_description_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key text of every feature row with its note name."""
    return tables.feature_rows(spark, base_dir).select("id", "key", key_description("key").alias("key_description"))


def ms_to_seconds_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duration of every feature row in milliseconds and in seconds."""
    return tables.feature_rows(spark, base_dir).select("id", "duration_ms", ms_to_seconds("duration_ms").alias("duration_sec"))


def drop_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Album rows without the columns cleaning removes (release date kept as text)."""
    return drop_columns(tables.album_rows(spark, base_dir), DROP_ON_CLEAN["albums"])


def clean_tracks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Track rows after cleaning, which passes them through unchanged."""
    return clean_tracks(tables.track_rows(spark, base_dir))


def stg_tracks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staging view of tracks: id, popularity, explicit."""
    return stg_tracks(tables.track_rows(spark, base_dir))


def join_tracks_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged tracks joined with staged features on the track id."""
    joined = with_features(stg_tracks_job(spark, base_dir).alias("t"), stg_features_job(spark, base_dir).alias("f"))
    return joined.select("t.id", "t.popularity", "t.explicit", "f.energy", "f.key", "f.key_description", "f.duration_sec")


def join_tracks_albums_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged tracks joined with every album row listing them."""
    joined = with_albums(stg_tracks_job(spark, base_dir).alias("t"), stg_albums_job(spark, base_dir).alias("a"))
    return joined.select(
        F.col("t.id").alias("track_id"), "t.popularity", F.col("a.id").alias("album_id"), "a.track_name", "a.release_date"
    )


def join_albums_artists_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Album rows with their main artist's staged row, NULL when unknown."""
    joined = with_artists(stg_albums_job(spark, base_dir).alias("a"), stg_artists_job(spark, base_dir).alias("r"))
    return joined.select(
        F.col("a.id").alias("album_id"), "a.track_id", "a.artist_id",
        F.col("r.id").alias("matched_artist_id"), F.col("r.name").alias("artist_name"),
    )


def sort_by_popularity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Track name and popularity of every album appearance, in popularity order."""
    joined = with_albums(stg_tracks_job(spark, base_dir).alias("t"), stg_albums_job(spark, base_dir).alias("a"))
    return by_popularity(joined.select("a.track_name", "t.popularity"))


def source_scan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the warehouse tracks table, then read it back by its logical name."""
    db = warehouse.run_database(spark, "source_scan")
    load_entity(tables.track_rows(spark, base_dir), db, "tracks")
    return warehouse.source(spark, db, "tracks")


def materialize_view_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the album staging model as a view and read it by name."""
    db = warehouse.run_database(spark, "views")
    return warehouse.as_view(stg_albums_job(spark, base_dir), f"{db}_stg_albums")


def materialize_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the artist staging model as a fully rebuilt table, twice."""
    db = warehouse.run_database(spark, "tables")
    warehouse.as_table(stg_artists_job(spark, base_dir), db, "stg_artists")
    return warehouse.as_table(stg_artists_job(spark, base_dir), db, "stg_artists")
