"""Column layouts, file-name routes, drop lists and cluster keys of the four entities."""

from __future__ import annotations

from pyspark.sql import types as T

ENTITIES = ("albums", "artists", "features", "tracks")

# Landing file-name prefix of each entity. Albums use a hyphen and artists are
# singular; matching is case-sensitive and only top-level '.csv' files count.
FILE_PREFIXES = {
    "albums": "catalog-albums_data",
    "artists": "catalog_artist_data",
    "features": "catalog_features_data",
    "tracks": "catalog_tracks_data",
}
FILE_SUFFIX = ".csv"

# Spellings that a CSV field may use for "no value"; they become NULL in every column.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Labels of the pitch classes 0..11; anything else is "no key". Key 10 keeps
# its comma, as published.
KEY_LABELS = (
    "C", "C♯/D♭", "D", "D♯/E♭", "E", "F", "F♯/G♭", "G", "G♯/A♭", "A", "A♯, B♭", "B",
)
NO_KEY = "no key"

LINEAGE = ("source_file", "extracted_at")

S, L, D, B, TS = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType(), T.TimestampType()

# Raw extract layouts (lineage columns last), as they land in the raw tables.
RAW_TYPES: dict[str, list[tuple[str, T.DataType]]] = {
    "albums": [
        ("album_id", S), ("track_name", S), ("track_id", S), ("track_number", L),
        ("album_type", S), ("total_tracks", L), ("album_name", S), ("release_date", S),
        ("label", S), ("album_popularity", L), ("artist_id", S),
        *[(f"artist_{i}", S) for i in range(0, 7)],
        ("duration_sec", D), ("artists", S), ("duration_ms", L),
        *[(f"artist_{i}", S) for i in range(7, 12)],
    ],
    "artists": [
        ("id", S), ("name", S), ("artist_popularity", L), ("artist_genres", S), ("followers", L),
        *[(f"genre_{i}", S) for i in range(7)],
    ],
    "tracks": [("id", S), ("track_popularity", L), ("explicit", B)],
    "features": [
        ("id", S), ("danceability", D), ("energy", D), ("key", S), ("loudness", D), ("mode", S),
        ("speechiness", D), ("acousticness", D), ("instrumentalness", D), ("liveness", D),
        ("valence", D), ("tempo", D), ("time_signature", L), ("duration_ms", L), ("uri", S),
        ("analysis_url", S), ("track_href", S), ("type", S),
    ],
}

RAW_TABLES = {
    "albums": "album_rows",
    "artists": "artist_rows",
    "tracks": "track_rows",
    "features": "feature_rows",
}

# Columns that cleaning removes from each entity.
DROP_ON_CLEAN = {
    "albums": ("artists", "duration_ms", "artist_7", "artist_8", "artist_9", "artist_10", "artist_11"),
    "artists": ("genre_5", "genre_6"),
    "features": ("duration_ms", "uri", "analysis_url", "track_href", "type"),
    "tracks": (),
}

# Warehouse clustering keys; features are loaded unclustered.
CLUSTER_KEYS = {
    "tracks": ("explicit", "track_popularity"),
    "albums": ("album_type", "album_popularity"),
    "artists": ("artist_popularity",),
    "features": (),
}

# Ids that continue the cluster keys, so that one hot key value spreads over several files.
CLUSTER_IDS = {"tracks": ("id",), "albums": ("album_id", "track_id"), "artists": ("id",), "features": ()}

# The nine audio measures, in the order the staging view lists them.
AUDIO_MEASURES = (
    "danceability", "energy", "loudness", "speechiness", "acousticness",
    "instrumentalness", "liveness", "valence", "tempo",
)

# Strict integer columns of the CSV extracts: an integral decimal like 5.0 is
# accepted, any fraction fails the load.
STRICT_INTEGER_COLUMNS = {
    "albums": ("track_number", "total_tracks", "album_popularity", "duration_ms"),
    "artists": ("artist_popularity", "followers"),
    "tracks": ("track_popularity",),
    "features": ("time_signature", "duration_ms"),
}


def expected_columns(entity: str) -> list[str]:
    """Column names an entity's CSV header is expected to carry."""
    return [name for name, _ in RAW_TYPES[entity]]
