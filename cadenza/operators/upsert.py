"""Reduce repeated extracts to one current row per key.

The newest extract wins: greatest ``extracted_at``, then greatest
``source_file``, then entity-specific tie-breaks. The selection is an
aggregate, ``max`` over a struct whose fields encode the preference order, so
partial aggregation collapses repeated keys before the shuffle and a key with
many extracts never gathers all its rows in one task. The result does not
depend on the arrival order of rows or on repeated rows.

With ("id", "extracted_at") as key the same choice is made for each time at which an id
was extracted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions import key_description, key_or_default, ms_to_seconds, safe_int

NEWEST = ("extracted_at", "source_file")


def _preference(df: DataFrame, name: str, direction: str) -> tuple[list[Column], Callable[[Column], Column]]:
    """Struct fields for one sort term such that a larger struct is preferred, and
    the function that turns the last of them back into the column's value.

    ``desc`` prefers larger values with NULL lowest. ``asc`` prefers smaller
    values with NULL first and NaN last; it needs a numeric column.
    """
    c = F.col(name)
    if direction == "desc":
        return [c], lambda field: field
    dtype = df.schema[name].dataType
    if not isinstance(dtype, T.NumericType):
        raise TypeError(f"ascending preference needs a numeric column, {name} is {dtype}")
    if isinstance(dtype, T.IntegralType):
        # Flipping all bits reverses the order too, and unlike a minus it cannot overflow.
        return [c.isNull(), F.bitwise_not(c)], F.bitwise_not
    not_nan = [~F.isnan(c)] if isinstance(dtype, (T.DoubleType, T.FloatType)) else []
    return [c.isNull(), *not_nan, -c], lambda field: -field


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[tuple[str, str]],
    columns: Sequence[str],
    in_place: bool = False,
) -> DataFrame:
    """One row per ``key``: the row first in ``order`` (pairs of column and
    'desc' or 'asc'); rows tied on every term must agree on ``columns``.

    Values that decide the order are read back from it rather than shuffled twice. With
    ``in_place`` a join on ``key`` takes the rows where they are, without another shuffle.
    That suits joins with few rows per key; a key with many needs the shuffle, as adaptive
    execution splits only what comes straight from one.
    """
    keys, fields = [key] if isinstance(key, str) else list(key), []
    values = {k: F.col(k) for k in keys} if in_place else {}
    for name, direction in order:
        preferred, restore = _preference(df, name, direction)
        fields += preferred
        values.setdefault(name, restore(F.col(f"_best._{len(fields) - 1}")))
    for name in columns:
        if name not in values:
            fields.append(F.col(name))
            values[name] = F.col(f"_best._{len(fields) - 1}")
    best = df.groupBy(*keys).agg(F.max(F.struct(*[f.alias(f"_{i}") for i, f in enumerate(fields)])).alias("_best"))
    return best.select(*[values[c].alias(c) for c in columns])


ARTIST_COLUMNS = (
    "id", "name", "artist_popularity", "artist_genres", "followers",
    *[f"genre_{i}" for i in range(5)], "extracted_at",
)


def current_artists(artist_rows: DataFrame, key: str | Sequence[str] = "id") -> DataFrame:
    """One row per artist id from its newest extract; genre_5 and genre_6 dropped."""
    rows = artist_rows.where(F.col("id").isNotNull())
    order = [("extracted_at", "desc"), ("source_file", "desc")]
    return latest_per_key(rows, key, order, ARTIST_COLUMNS)


TRACK_COLUMNS = ("id", "track_popularity", "explicit", "extracted_at")


def current_tracks(track_rows: DataFrame, key: str | Sequence[str] = "id", in_place: bool = False) -> DataFrame:
    """One row per track id: newest extract, then greatest popularity (NULL
    lowest), then explicit true before false before NULL."""
    rows = track_rows.where(F.col("id").isNotNull())
    order = [
        ("extracted_at", "desc"), ("source_file", "desc"),
        ("track_popularity", "desc"), ("explicit", "desc"),
    ]
    return latest_per_key(rows, key, order, TRACK_COLUMNS, in_place)


FEATURE_COLUMNS = (
    "id", "key", "mode", "danceability", "energy", "loudness", "speechiness", "acousticness",
    "instrumentalness", "liveness", "valence", "tempo", "time_signature", "duration_sec",
    "extracted_at",
)


def typed_features(feature_rows: DataFrame) -> DataFrame:
    """Feature rows in their current, typed form: key cast with default -1,
    mode cast, duration in seconds; the key label is kept alongside."""
    return feature_rows.select(
        "id",
        key_or_default("key").alias("key"),
        safe_int("mode").alias("mode"),
        "danceability", "energy", "loudness", "speechiness", "acousticness",
        "instrumentalness", "liveness", "valence", "tempo", "time_signature",
        ms_to_seconds("duration_ms").alias("duration_sec"),
        "extracted_at",
        "source_file",
        key_description("key").alias("key_description"),
    )


def current_features(feature_rows: DataFrame, key: str | Sequence[str] = "id", in_place: bool = False) -> DataFrame:
    """One typed row per track id from its newest extract; rows still tied
    give the one whose output columns are smallest in output order."""
    typed = typed_features(feature_rows.where(F.col("id").isNotNull()))
    order = [("extracted_at", "desc"), ("source_file", "desc")] + [
        (c, "asc") for c in FEATURE_COLUMNS[1:-1]
    ]
    return latest_per_key(typed, key, order, (*FEATURE_COLUMNS, "key_description"), in_place)
