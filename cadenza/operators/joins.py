"""The three joins of the marts, over staged entities.

All are plain equi-joins on ids, so NULL keys never match and repeated keys
multiply rows. The algorithm is left to Spark: a side whose measured size is
under the broadcast threshold is broadcast, and adaptive execution splits a
skewed key's partition (one main artist may own a large share of album rows)
into several tasks.

Inputs carry the aliases t (tracks), f (features), a (albums) and r
(artists), so joined frames can be joined again without renaming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_features(tracks: DataFrame, features: DataFrame) -> DataFrame:
    """Tracks (t) ⋈ features (f) on the track id; tracks without features vanish."""
    return tracks.join(features, F.col("f.id") == F.col("t.id"), "inner")


def with_albums(tracks: DataFrame, albums: DataFrame) -> DataFrame:
    """Tracks (t) ⋈ album rows (a): one row per album appearance of a track."""
    return tracks.join(albums, F.col("t.id") == F.col("a.track_id"), "inner")


def with_artists(albums: DataFrame, artists: DataFrame) -> DataFrame:
    """Album rows (a) left-joined to artists (r) on the main artist id; an
    unknown artist gives NULL artist columns."""
    return albums.join(artists, F.col("r.id") == F.col("a.artist_id"), "left")
