"""Staging views: a fixed column list per entity, renamed for the marts.

The columns are written in SQL, so that one list serves both a DataFrame and a view
that the catalog keeps for other sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cadenza.functions.sql import key_label, safe_int

#: 19 album columns.
ALBUMS = (
    "album_id AS id",
    "track_name",
    "track_id",
    "track_number",
    "album_type AS type",
    "total_tracks",
    "album_name AS name",
    "release_date",
    "label",
    "album_popularity AS popularity",
    "artist_id",
    *[f"artist_{i}" for i in range(7)],
    "duration_sec",
)

#: Ten artist columns; genre is list text, not parsed.
ARTISTS = (
    "id",
    "name",
    "artist_popularity AS popularity",
    "artist_genres AS genre",
    "followers",
    *[f"genre_{i}" for i in range(5)],
)

TRACKS = ("id", "track_popularity AS popularity", "explicit")

#: The key is -1 where it is missing, with its note name right after it; the mode has no default.
FEATURES = (
    "id",
    "danceability",
    "energy",
    f"coalesce({safe_int('key')}, -1L) AS key",
    f"{key_label(safe_int('key'))} AS key_description",
    "loudness",
    f"{safe_int('mode')} AS mode",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
    "time_signature",
    "duration_sec",
)

#: Warehouse table -> columns of its staging view.
STAGING = {"albums": ALBUMS, "artists": ARTISTS, "tracks": TRACKS, "features": FEATURES}


def stg_albums(clean_albums: DataFrame) -> DataFrame:
    """Album rows with the 19 columns of ``ALBUMS``."""
    return clean_albums.selectExpr(*ALBUMS)


def stg_artists(clean_artists: DataFrame) -> DataFrame:
    """Artist rows with the ten columns of ``ARTISTS``."""
    return clean_artists.selectExpr(*ARTISTS)


def stg_tracks(tracks: DataFrame) -> DataFrame:
    """Track id, popularity and explicit flag."""
    return tracks.selectExpr(*TRACKS)


def stg_features(clean_features: DataFrame) -> DataFrame:
    """Feature rows with typed key and mode and the key's note name."""
    return clean_features.selectExpr(*FEATURES)
