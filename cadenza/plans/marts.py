"""The track fact table and the track-popularity dimension.

``fact_tracks`` joins the four staged entities into 42 columns, one row per
track on an album. ``dim_track_popularity`` lists the name and popularity of
every album appearance of a track, ascending by popularity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.joins import with_albums, with_artists, with_features
from cadenza.operators.clean import clean_albums, clean_artists, clean_features, exact_distinct
from cadenza.operators.staging import stg_albums, stg_artists, stg_features, stg_tracks
from cadenza.operators.upsert import current_artists, current_features, current_tracks
from cadenza.sources import tables

def fact_tracks(tracks: DataFrame, features: DataFrame, albums: DataFrame, artists: DataFrame) -> DataFrame:
    """Wide fact over the staged entities.

    Album rows first take their main artist (left join on artist id), then
    meet tracks ⋈ features on the track id (inner joins). The artist join runs
    on the narrower album rows rather than on the 42-column result, and the
    track joins share one track-id partitioning, so each input is shuffled
    once and the album rows twice. A main artist owning a large share of album
    rows is split across tasks by adaptive skew-join handling.
    """
    t, f, a, r = tracks.alias("t"), features.alias("f"), albums.alias("a"), artists.alias("r")
    joined = with_albums(with_features(t, f), with_artists(a, r))
    return joined.select(*fact_columns())


def fact_columns() -> list[Column]:
    """The 42 columns of the fact, from tracks (t), features (f), album rows (a) and artists (r)."""
    return [
        F.col("a.id").alias("album_id"),
        F.col("a.track_name").alias("album_track_name"),
        F.col("a.track_number").alias("album_track_number"),
        F.col("a.type").alias("album_type"),
        F.col("a.total_tracks").alias("album_total_tracks"),
        F.col("a.name").alias("album_name"),
        F.col("a.release_date").alias("album_release_date"),
        F.col("a.label").alias("album_record_label"),
        F.col("a.popularity").alias("album_popularity"),
        F.col("a.artist_0").alias("album_main_artist"),
        *[F.col(f"a.artist_{i}").alias(f"album_featuring_artist_{i}") for i in range(1, 7)],
        F.col("a.duration_sec").alias("album_duration_sec"),
        F.col("r.id").alias("artist_id"),
        F.col("r.name").alias("artist_name"),
        F.col("r.popularity").alias("artist_popularity"),
        F.col("r.followers").alias("artist_followers_count"),
        F.col("r.genre_0").alias("artist_main_genre"),
        *[F.col(f"r.genre_{i}").alias(f"artist_sub_genre_{i}") for i in range(1, 5)],
        F.col("t.id").alias("track_id"),
        F.col("t.popularity").alias("track_popularity"),
        F.col("t.explicit").alias("track_explicit"),
        F.col("f.danceability").alias("track_danceability"),
        F.col("f.energy").alias("track_energy"),
        F.col("f.key_description").alias("track_key"),
        F.col("f.loudness").alias("track_loudness"),
        F.col("f.mode").alias("track_mode"),
        F.col("f.speechiness").alias("track_speechiness"),
        F.col("f.acousticness").alias("track_acousticness"),
        F.col("f.instrumentalness").alias("track_instrumentalness"),
        F.col("f.liveness").alias("track_liveness"),
        F.col("f.valence").alias("track_valence"),
        F.col("f.tempo").alias("track_tempo"),
        F.col("f.time_signature").alias("track_time_signature"),
        F.col("f.duration_sec").alias("track_duration_sec"),
    ]


def dim_track_popularity(tracks: DataFrame, albums: DataFrame) -> DataFrame:
    """Album track name and track popularity per album appearance, ascending by
    popularity with NULLs first, then by name. No features join, no id."""
    joined = with_albums(tracks.alias("t"), albums.alias("a"))
    return by_popularity(
        joined.select(F.col("a.track_name").alias("track_name"), F.col("t.popularity").alias("popularity"))
    )


def by_popularity(df: DataFrame) -> DataFrame:
    """Global ascending sort on popularity, NULLs first, then track name
    (binary order, NULL first); a range-partitioned distributed sort."""
    return df.orderBy(F.asc_nulls_first("popularity"), F.asc_nulls_first("track_name"))


def staged_inputs(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The four staged entities over the raw tables as given."""
    return {
        "tracks": stg_tracks(tables.track_rows(spark, base_dir)),
        "features": stg_features(clean_features(tables.feature_rows(spark, base_dir))),
        "albums": stg_albums(clean_albums(tables.album_rows(spark, base_dir))),
        "artists": stg_artists(clean_artists(tables.artist_rows(spark, base_dir))),
    }


def fact_tracks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact over the raw tables as given (nothing de-duplicated)."""
    s = staged_inputs(spark, base_dir)
    return fact_tracks(s["tracks"], s["features"], s["albums"], s["artists"])


def dim_track_popularity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The popularity dimension over the raw tables as given."""
    s = staged_inputs(spark, base_dir)
    return dim_track_popularity(s["tracks"], s["albums"])


def current_fact_tracks(album_rows: DataFrame, track_rows: DataFrame, feature_rows: DataFrame, artist_rows: DataFrame) -> DataFrame:
    """The fact over current data: album rows without exact repeats, and tracks,
    features and artists at their latest extract.

    Album rows are dealt out by track, so that repeats meet on the way to the track joins
    and the wide rows travel once for both. The artist join comes last: as no track is left
    twice, there are no more rows by then.
    """
    listed = album_rows.where(F.col("track_id").isNotNull()).repartition("track_id")
    tracks, features = stg_tracks(current_tracks(track_rows, in_place=True)).alias("t"), current_features(feature_rows, in_place=True).alias("f")
    albums, artists = stg_albums(clean_albums(exact_distinct(listed))).alias("a"), stg_artists(current_artists(artist_rows)).alias("r")
    return with_artists(with_albums(with_features(tracks, features), albums), artists).select(*fact_columns())


def current_fact_tracks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact rebuilt over current data."""
    return current_fact_tracks(*[tables.read_table(spark, base_dir, name) for name in ("album_rows", "track_rows", "feature_rows", "artist_rows")])
