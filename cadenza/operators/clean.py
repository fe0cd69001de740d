"""Cleaning of raw extracts: parse what needs parsing, drop what is not kept.

Cleaning never filters or de-duplicates rows; it only touches columns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from cadenza.functions import ms_to_seconds, parse_release_date
from cadenza.schemas import DROP_ON_CLEAN


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Remove the named columns, failing when one of them is absent.

    Spark's ``drop`` silently ignores unknown names; a missing column here
    means the extract changed shape, so it is reported instead.
    """
    names = list(names)
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"columns to drop are missing from the input: {missing}")
    return df.drop(*names)


def clean_albums(df: DataFrame) -> DataFrame:
    """Parse release_date to DATE and drop the artists list, duration_ms and
    artist_7..artist_11; every other column keeps its place."""
    parsed = df.withColumn("release_date", parse_release_date("release_date"))
    return drop_columns(parsed, DROP_ON_CLEAN["albums"])


def clean_artists(df: DataFrame) -> DataFrame:
    """Drop genre_5 and genre_6."""
    return drop_columns(df, DROP_ON_CLEAN["artists"])


def clean_features(df: DataFrame) -> DataFrame:
    """Add duration_sec after the measures and drop duration_ms, uri,
    analysis_url, track_href and type. Key and mode stay text."""
    with_seconds = df.withColumn("duration_sec", ms_to_seconds("duration_ms"))
    dropped = drop_columns(with_seconds, DROP_ON_CLEAN["features"])
    # duration_sec takes the place of duration_ms, ahead of the lineage columns.
    cols = [c for c in dropped.columns if c != "duration_sec"]
    at = cols.index("time_signature") + 1 if "time_signature" in cols else len(cols)
    return dropped.select(*cols[:at], "duration_sec", *cols[at:])


def clean_tracks(df: DataFrame) -> DataFrame:
    """Tracks pass through unchanged."""
    return df


CLEANERS = {
    "albums": clean_albums,
    "artists": clean_artists,
    "features": clean_features,
    "tracks": clean_tracks,
}


def clean(entity: str, df: DataFrame) -> DataFrame:
    """Apply the entity's cleaning step."""
    return CLEANERS[entity](df)


def exact_distinct(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column (NULL equals NULL)."""
    return df.dropDuplicates()


__all__ = [
    "clean",
    "clean_albums",
    "clean_artists",
    "clean_features",
    "clean_tracks",
    "drop_columns",
    "exact_distinct",
]
