"""Reference SQL (DuckDB dialect) stating what each job returns.

The tests run these statements with DuckDB over the same raw tables,
registered as views under their table names, and compare the rows with the
Spark jobs. They are written independently of the Spark code: windows and
plain joins where the jobs use aggregates over ordered structs.
"""

from __future__ import annotations

from pyspark.sql import types as T

from cadenza.schemas import AUDIO_MEASURES, KEY_LABELS, MISSING_TOKENS, RAW_TYPES


def release_date(x: str) -> str:
    """DuckDB: text to DATE under the release-date rule."""
    pattern = r"(\d{4})(-(\d{2})(-(\d{2})([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?\s*(Z|UTC|[+-]\d{2}(:?\d{2})?)?)?)?)?"
    return (
        f"(CASE WHEN regexp_full_match({x}, '{pattern}') AND substr({x}, 1, 4) <> '0000' "
        f"THEN try_cast(substr({x}, 1, 4) || '-' || coalesce(nullif(substr({x}, 6, 2), ''), '01') || '-' "
        f"|| coalesce(nullif(substr({x}, 9, 2), ''), '01') AS DATE) END)"
    )


def safe_int(x: str) -> str:
    """DuckDB: text read as a decimal number, rounded half away from zero."""
    return (
        rf"(CASE WHEN regexp_full_match({x}, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') "
        f"THEN try_cast(round(try_cast(trim({x}) AS DOUBLE)) AS BIGINT) END)"
    )


def key_label(x: str) -> str:
    """DuckDB: note name of a key text, 'no key' for anything else."""
    arms = " ".join(f"WHEN {i} THEN '{label}'" for i, label in enumerate(KEY_LABELS))
    return f"(CASE {safe_int(x)} {arms} ELSE 'no key' END)"


def _fill(template: str, name: str, table: str) -> str:
    return template.replace("{" + name + "}", table)


def _artist_cols(prefix: str, lo: int, hi: int) -> str:
    return ", ".join(f"{prefix}artist_{i}" for i in range(lo, hi))


STG_TRACKS = "SELECT id, track_popularity AS popularity, explicit FROM {tracks}"
STG_FEATURES = (
    f"SELECT id, danceability, energy, coalesce({safe_int('key')}, -1) AS key, {key_label('key')} AS key_description, "
    f"loudness, {safe_int('mode')} AS mode, speechiness, acousticness, instrumentalness, liveness, valence, tempo, "
    "time_signature, duration_ms / 1000 AS duration_sec FROM {features}"
)
STG_ALBUMS = (
    "SELECT album_id AS id, track_name, track_id, track_number, album_type AS type, total_tracks, "
    f"album_name AS name, {release_date('release_date')} AS release_date, label, album_popularity AS popularity, "
    f"artist_id, {_artist_cols('', 0, 7)}, duration_sec FROM " "{albums}"
)
STG_ARTISTS = (
    "SELECT id, name, artist_popularity AS popularity, artist_genres AS genre, followers, "
    "genre_0, genre_1, genre_2, genre_3, genre_4 FROM {artists}"
)

_FACT_SELECT = (
    "SELECT a.id AS album_id, a.track_name AS album_track_name, a.track_number AS album_track_number, "
    "a.type AS album_type, a.total_tracks AS album_total_tracks, a.name AS album_name, "
    "a.release_date AS album_release_date, a.label AS album_record_label, a.popularity AS album_popularity, "
    "a.artist_0 AS album_main_artist, "
    + ", ".join(f"a.artist_{i} AS album_featuring_artist_{i}" for i in range(1, 7))
    + ", a.duration_sec AS album_duration_sec, r.id AS artist_id, r.name AS artist_name, "
    "r.popularity AS artist_popularity, r.followers AS artist_followers_count, r.genre_0 AS artist_main_genre, "
    + ", ".join(f"r.genre_{i} AS artist_sub_genre_{i}" for i in range(1, 5))
    + ", t.id AS track_id, t.popularity AS track_popularity, t.explicit AS track_explicit, "
    "f.danceability AS track_danceability, f.energy AS track_energy, f.key_description AS track_key, "
    "f.loudness AS track_loudness, f.mode AS track_mode, f.speechiness AS track_speechiness, "
    "f.acousticness AS track_acousticness, f.instrumentalness AS track_instrumentalness, "
    "f.liveness AS track_liveness, f.valence AS track_valence, f.tempo AS track_tempo, "
    "f.time_signature AS track_time_signature, f.duration_sec AS track_duration_sec "
    "FROM t JOIN f ON f.id = t.id JOIN a ON t.id = a.track_id LEFT JOIN r ON r.id = a.artist_id"
)


def _fact_ctes(tracks="track_rows", features="feature_rows", albums="album_rows", artists="artist_rows") -> str:
    return (
        f"t AS ({_fill(STG_TRACKS, "tracks", tracks)}), "
        f"f AS ({_fill(STG_FEATURES, "features", features)}), "
        f"a AS ({_fill(STG_ALBUMS, "albums", albums)}), "
        f"r AS ({_fill(STG_ARTISTS, "artists", artists)}), "
        f"fact AS ({_FACT_SELECT})"
    )


FACT_CTES = _fact_ctes()

FACT_TRACKS = f"WITH {FACT_CTES} SELECT * FROM fact"

DIM_TRACK_POPULARITY = (
    "SELECT a.track_name, t.track_popularity AS popularity FROM track_rows t JOIN album_rows a ON t.id = a.track_id "
    "ORDER BY popularity ASC NULLS FIRST, track_name ASC NULLS FIRST"
)

# ------------------------------------------------------------------ current data

CURRENT_ARTISTS = (
    "SELECT id, name, artist_popularity, artist_genres, followers, genre_0, genre_1, genre_2, genre_3, genre_4, "
    "extracted_at FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC, source_file DESC) "
    "AS rn FROM artist_rows WHERE id IS NOT NULL) WHERE rn = 1"
)
CURRENT_TRACKS = (
    "SELECT id, track_popularity, explicit, extracted_at FROM (SELECT *, row_number() OVER (PARTITION BY id "
    "ORDER BY extracted_at DESC, source_file DESC, track_popularity DESC NULLS LAST, "
    "CASE WHEN explicit THEN 2 WHEN NOT explicit THEN 1 ELSE 0 END DESC) AS rn "
    "FROM track_rows WHERE id IS NOT NULL) WHERE rn = 1"
)
_FEATURE_OUT = [
    "key", "mode", "danceability", "energy", "loudness", "speechiness", "acousticness", "instrumentalness",
    "liveness", "valence", "tempo", "time_signature", "duration_sec",
]
CURRENT_FEATURES = (
    "SELECT id, key, mode, danceability, energy, loudness, speechiness, acousticness, instrumentalness, liveness, "
    "valence, tempo, time_signature, duration_sec, extracted_at FROM (SELECT *, row_number() OVER (PARTITION BY id "
    "ORDER BY extracted_at DESC, source_file DESC, "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in _FEATURE_OUT)
    + ") AS rn FROM (SELECT id, coalesce("
    + safe_int("key")
    + ", -1) AS key, "
    + safe_int("mode")
    + " AS mode, danceability, energy, loudness, speechiness, acousticness, instrumentalness, liveness, valence, "
    "tempo, time_signature, duration_ms / 1000 AS duration_sec, extracted_at, source_file, "
    + key_label("key")
    + " AS key_description FROM feature_rows WHERE id IS NOT NULL)) WHERE rn = 1"
)

UPSERT_ARTISTS_BY_EXTRACT = CURRENT_ARTISTS
UPSERT_TRACKS_BY_EXTRACT = CURRENT_TRACKS
UPSERT_FEATURES_BY_EXTRACT = CURRENT_FEATURES

CURRENT_FACT_TRACKS = (
    "WITH cur_t AS ("
    + CURRENT_TRACKS
    + "), cur_f AS ("
    + CURRENT_FEATURES.replace("extracted_at FROM (SELECT *", "extracted_at, key_description FROM (SELECT *", 1)
    + "), cur_a AS (SELECT DISTINCT * FROM album_rows), cur_r AS ("
    + CURRENT_ARTISTS
    + "), t AS (SELECT id, track_popularity AS popularity, explicit FROM cur_t), "
    "f AS (SELECT * FROM cur_f), "
    f"a AS ({_fill(STG_ALBUMS, "albums", 'cur_a')}), r AS ({_fill(STG_ARTISTS, "artists", 'cur_r')}), "
    f"fact AS ({_FACT_SELECT}) SELECT * FROM fact"
)

# ------------------------------------------------------------------ over the fact

ALBUM_TYPES_BY_ARTIST = (
    f"WITH {FACT_CTES}, c AS (SELECT artist_id, artist_name, album_type, count(DISTINCT album_id) AS n_albums "
    "FROM fact WHERE artist_id IS NOT NULL GROUP BY ALL) "
    "SELECT *, n_albums = max(n_albums) OVER (PARTITION BY artist_id) AS is_preferred FROM c"
)
TRACKS_PER_YEAR = (
    f"WITH {FACT_CTES} SELECT CAST(year(album_release_date) AS INTEGER) AS release_year, count(*) AS n_releases, "
    "count(DISTINCT track_id) AS n_tracks FROM fact GROUP BY 1"
)
TOP_ALBUMS_BY_TRACKS = (
    f"WITH {FACT_CTES} SELECT album_id, album_name, max(album_total_tracks) AS total_tracks, "
    "count(DISTINCT track_id) AS n_tracks FROM fact GROUP BY album_id, album_name "
    "ORDER BY total_tracks DESC NULLS LAST, album_id, album_name ASC NULLS FIRST LIMIT 10"
)
TOP_ARTISTS_BY_TRACKS = (
    f"WITH {FACT_CTES} SELECT artist_id, artist_name, count(DISTINCT track_id) AS n_tracks FROM fact "
    "WHERE artist_id IS NOT NULL GROUP BY artist_id, artist_name "
    "ORDER BY n_tracks DESC, artist_id, artist_name ASC NULLS FIRST LIMIT 10"
)
EXPLICIT_SHARE_BY_YEAR = (
    f"WITH {FACT_CTES}, g AS (SELECT CAST(year(album_release_date) AS INTEGER) AS release_year, "
    "count(DISTINCT track_id) AS n_tracks, count(DISTINCT CASE WHEN track_explicit THEN track_id END) AS n_explicit "
    "FROM fact GROUP BY 1) SELECT *, CASE WHEN n_tracks > 0 THEN n_explicit / n_tracks END AS explicit_share FROM g"
)
TOP_TRACKS_PER_YEAR = (
    f"WITH {FACT_CTES}, p AS (SELECT CAST(year(album_release_date) AS INTEGER) AS release_year, track_id, "
    "max(track_popularity) AS popularity FROM fact WHERE album_release_date IS NOT NULL "
    "AND track_popularity IS NOT NULL GROUP BY 1, 2), "
    "ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY release_year ORDER BY popularity DESC, track_id) "
    "AS INTEGER) AS rank FROM p) SELECT release_year, rank, track_id, popularity FROM ranked WHERE rank <= 5"
)
AUDIO_PROFILE_BY_YEAR = (
    f"WITH {FACT_CTES} SELECT CAST(year(album_release_date) AS INTEGER) AS release_year, count(*) AS n_rows, "
    "count(DISTINCT track_id) AS n_tracks, avg(track_danceability) AS avg_danceability, "
    "avg(track_energy) AS avg_energy, avg(track_valence) AS avg_valence, avg(track_tempo) AS avg_tempo, "
    "avg(track_duration_sec) AS avg_duration_sec FROM fact GROUP BY 1"
)
AUDIO_PROFILE_BY_GENRE = (
    f"WITH {FACT_CTES} SELECT artist_main_genre, count(*) AS n_rows, count(DISTINCT artist_id) AS n_artists, "
    "avg(track_danceability) AS avg_danceability, avg(track_energy) AS avg_energy, "
    "avg(track_acousticness) AS avg_acousticness, avg(track_valence) AS avg_valence FROM fact GROUP BY 1"
)

# ------------------------------------------------------------------ over features


def _profile_part(name: str, expr: str) -> str:
    return (
        f"SELECT '{name}' AS feature, count({expr}) AS n, min({expr}) AS min_value, "
        f"round(avg({expr}), 6) AS avg_value, max({expr}) AS max_value FROM feature_rows"
    )


AUDIO_FEATURE_PROFILE = " UNION ALL ".join(
    [_profile_part(m, m) for m in AUDIO_MEASURES] + [_profile_part("duration_sec", "duration_ms / 1000")]
)
AUDIO_KEY_DISTRIBUTION = (
    f"SELECT {key_label('key')} AS key_description, {safe_int('mode')} AS mode, count(*) AS n_tracks "
    "FROM feature_rows GROUP BY 1, 2"
)

# ------------------------------------------------------------------ over album rows

_YEAR = f"CAST(year({release_date('release_date')}) AS INTEGER)"

RELEASES_PER_YEAR_BY_TYPE = (
    f"SELECT {_YEAR} AS release_year, album_type, count(DISTINCT album_id) AS n_albums, "
    "count(DISTINCT track_id) AS n_tracks FROM album_rows GROUP BY 1, 2"
)
YEAR_TYPE_ROLLUP = (
    f"WITH y AS (SELECT {_YEAR} AS release_year, album_type, album_id FROM album_rows) "
    "SELECT 'year_type' AS level, release_year, album_type, count(DISTINCT album_id) AS n_albums FROM y GROUP BY 2, 3 "
    "UNION ALL SELECT 'year', release_year, NULL, count(DISTINCT album_id) FROM y GROUP BY 2 "
    "UNION ALL SELECT 'all', NULL, NULL, count(DISTINCT album_id) FROM y"
)
LABEL_CATALOGUE_SUMMARY = (
    "WITH c AS (SELECT label, count(DISTINCT album_id) AS n_albums, count(DISTINCT track_id) AS n_tracks, "
    "count(DISTINCT artist_id) AS n_artists FROM album_rows GROUP BY label), "
    "p AS (SELECT label, avg(album_popularity) AS avg_album_popularity FROM (SELECT DISTINCT label, album_id, "
    "album_popularity FROM album_rows WHERE album_popularity IS NOT NULL) GROUP BY label) "
    "SELECT c.*, p.avg_album_popularity FROM c LEFT JOIN p ON c.label IS NOT DISTINCT FROM p.label"
)
ARTIST_CATALOGUE_SUMMARY = (
    f"SELECT artist_id, count(DISTINCT album_id) AS n_albums, count(DISTINCT track_id) AS n_tracks, "
    f"min({_YEAR}) AS first_year, max({_YEAR}) AS last_year, "
    "artist_id IN (SELECT id FROM artist_rows WHERE id IS NOT NULL) AS has_profile "
    "FROM album_rows WHERE artist_id IS NOT NULL GROUP BY artist_id"
)
FIRST_RELEASE_PER_TRACK = (
    f"WITH d AS (SELECT track_id, album_id, {release_date('release_date')} AS d FROM album_rows "
    "WHERE track_id IS NOT NULL), m AS (SELECT track_id, min(d) AS first_release_date, "
    "count(DISTINCT album_id) AS n_albums FROM d GROUP BY track_id) "
    "SELECT m.track_id, m.first_release_date, (SELECT min(album_id) FROM d WHERE d.track_id = m.track_id AND "
    "(d.d = m.first_release_date OR m.first_release_date IS NULL)) AS first_album_id, m.n_albums FROM m"
)
RERELEASED_TRACK_NAMES = (
    "WITH k AS (SELECT artist_id, trim(regexp_replace(lower(nfc_normalize(track_name)), '\\s+', ' ', 'g')) "
    "AS name_key, track_id, album_id FROM album_rows WHERE artist_id IS NOT NULL AND track_id IS NOT NULL "
    "AND track_name IS NOT NULL) SELECT artist_id, name_key, count(DISTINCT track_id) AS n_track_ids, "
    "count(DISTINCT album_id) AS n_albums FROM k GROUP BY 1, 2 HAVING count(DISTINCT track_id) >= 2"
)
ALBUM_DURATION_TOTALS = (
    "SELECT album_id, count(*) AS n_rows, count(duration_ms) AS n_with_duration, "
    "sum(duration_ms) / 1000 AS total_duration_sec FROM (SELECT DISTINCT * FROM album_rows) GROUP BY album_id"
)
CUMULATIVE_TRACKS_BY_ARTIST = (
    f"WITH r AS (SELECT DISTINCT artist_id, track_id, {_YEAR} AS y FROM album_rows WHERE artist_id IS NOT NULL "
    "AND track_id IS NOT NULL), r2 AS (SELECT * FROM r WHERE y IS NOT NULL), "
    "ay AS (SELECT DISTINCT artist_id, y FROM r2) "
    "SELECT ay.artist_id, ay.y AS release_year, "
    "(SELECT count(DISTINCT track_id) FROM r2 WHERE r2.artist_id = ay.artist_id AND r2.y = ay.y) AS n_tracks_year, "
    "(SELECT count(DISTINCT track_id) FROM r2 WHERE r2.artist_id = ay.artist_id AND r2.y <= ay.y) "
    "AS cumulative_tracks FROM ay"
)
FEATURED_ARTIST_PAIRS = (
    "WITH p AS ("
    + " UNION ALL ".join(
        f"SELECT artist_0 AS main_artist, artist_{k} AS featured_artist, track_id, album_id FROM album_rows "
        f"WHERE artist_{k} IS NOT NULL AND artist_{k} IS DISTINCT FROM artist_0"
        for k in range(1, 12)
    )
    + ") SELECT main_artist, featured_artist, count(DISTINCT track_id) AS n_tracks, "
    "count(DISTINCT album_id) AS n_albums FROM p GROUP BY 1, 2"
)
ARTIST_RELEASE_STREAKS = (
    f"WITH y AS (SELECT DISTINCT artist_id, {_YEAR} AS y FROM album_rows WHERE artist_id IS NOT NULL), "
    "y2 AS (SELECT * FROM y WHERE y IS NOT NULL), "
    "g AS (SELECT artist_id, y, y - row_number() OVER (PARTITION BY artist_id ORDER BY y) AS grp FROM y2), "
    "runs AS (SELECT artist_id, count(*) AS len, min(y) AS s, max(y) AS e FROM g GROUP BY artist_id, grp), "
    "best AS (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY len DESC, s) AS rn FROM runs) "
    "SELECT artist_id, CAST(len AS INTEGER) AS streak_years, CAST(s AS INTEGER) AS streak_start, "
    "CAST(e AS INTEGER) AS streak_end, CAST((SELECT count(*) FROM y2 WHERE y2.artist_id = best.artist_id) AS INTEGER) "
    "AS n_years FROM best WHERE rn = 1"
)

# ------------------------------------------------------------------ data quality

ORPHAN_ALBUM_TRACKS = (
    "SELECT track_id, count(DISTINCT album_id) AS n_albums, count(*) AS n_rows FROM album_rows "
    "WHERE track_id IS NOT NULL AND track_id NOT IN (SELECT id FROM track_rows WHERE id IS NOT NULL) GROUP BY 1"
)
UNKNOWN_ARTIST_ALBUMS = (
    "SELECT artist_id, count(DISTINCT album_id) AS n_albums, count(*) AS n_rows, min(artist_0) AS any_name "
    "FROM album_rows WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT id FROM artist_rows WHERE id IS NOT NULL) "
    "GROUP BY 1"
)
TRACKS_WITHOUT_FEATURES = (
    "SELECT DISTINCT id, id IN (SELECT track_id FROM album_rows WHERE track_id IS NOT NULL) AS on_album "
    "FROM track_rows WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM feature_rows WHERE id IS NOT NULL)"
)
ALBUM_TRACK_COUNT_MISMATCH = (
    "SELECT * FROM (SELECT album_id, max(total_tracks) AS stated_total, min(total_tracks) AS min_stated, "
    "count(DISTINCT track_number) AS n_track_numbers, count(*) AS n_rows FROM album_rows GROUP BY 1) "
    "WHERE n_track_numbers IS DISTINCT FROM stated_total OR min_stated IS DISTINCT FROM stated_total"
)
DURATION_MISMATCH_TRACKS = (
    "WITH a AS (SELECT track_id, min(duration_ms) AS album_min_ms, max(duration_ms) AS album_max_ms FROM album_rows "
    "WHERE track_id IS NOT NULL AND duration_ms IS NOT NULL GROUP BY 1), "
    "f AS (SELECT id, min(duration_ms) AS feature_min_ms, max(duration_ms) AS feature_max_ms FROM feature_rows "
    "WHERE id IS NOT NULL AND duration_ms IS NOT NULL GROUP BY 1) "
    "SELECT track_id, album_min_ms, album_max_ms, feature_min_ms, feature_max_ms FROM a JOIN f ON a.track_id = f.id "
    "WHERE album_max_ms - feature_min_ms > 1000 OR feature_max_ms - album_min_ms > 1000"
)

_LANDING_COLUMNS = ["path", "modified_at", "body"]
_TABLE_COLUMNS = {
    "album_rows": [c for c, _ in RAW_TYPES["albums"]] + ["source_file", "extracted_at"],
    "artist_rows": [c for c, _ in RAW_TYPES["artists"]] + ["source_file", "extracted_at"],
    "track_rows": [c for c, _ in RAW_TYPES["tracks"]] + ["source_file", "extracted_at"],
    "feature_rows": [c for c, _ in RAW_TYPES["features"]] + ["source_file", "extracted_at"],
    "landing_files": _LANDING_COLUMNS,
}
COLUMN_NULL_PROFILE = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, count(*) - count(\"{c}\") AS n_null "
    f"FROM {t}"
    for t, cols in _TABLE_COLUMNS.items()
    for c in cols
)
EXTRACT_VOLUME_BY_MONTH = (
    "SELECT table_name, extract_month, count(*) AS n_rows, count(DISTINCT source_file) AS n_files FROM ("
    + " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, CAST(date_trunc('month', timezone('UTC', extracted_at)) AS DATE) "
        f"AS extract_month, source_file FROM {t}"
        for t in ("album_rows", "artist_rows", "track_rows", "feature_rows")
    )
    + ") GROUP BY 1, 2"
)


def _reasons(arms: list[tuple[str, str]]) -> str:
    items = ", ".join(f"CASE WHEN coalesce({cond}, false) THEN '{name}' END" for name, cond in arms)
    return f"list_sort(list_distinct(list_filter([{items}], lambda x: x IS NOT NULL)))"


_FEATURE_REASONS = _reasons(
    [
        ("null_id", "id IS NULL"),
        (
            "bad_key",
            "key IS NOT NULL AND NOT (regexp_full_match(trim(key), '[+-]?\\d+(\\.0)?') "
            "AND try_cast(trim(key) AS DOUBLE) BETWEEN -1 AND 11)",
        ),
        ("bad_mode", "mode IS NOT NULL AND mode NOT IN ('0', '1', '0.0', '1.0')"),
        (
            "measure_out_of_range",
            " OR ".join(
                f"({m} IS NOT NULL AND NOT {m} BETWEEN 0 AND 1)"
                for m in ("danceability", "energy", "speechiness", "acousticness", "instrumentalness", "liveness", "valence")
            ),
        ),
        ("bad_tempo", "tempo IS NULL OR NOT tempo > 0"),
        ("bad_duration", "duration_ms IS NULL OR NOT duration_ms > 0"),
    ]
)
QUARANTINE_FEATURE_ROWS = (
    f"SELECT id, source_file, extracted_at, key, mode, reasons FROM (SELECT *, {_FEATURE_REASONS} AS reasons "
    "FROM feature_rows) WHERE len(reasons) > 0"
)
_ALBUM_REASONS = _reasons(
    [
        ("null_track_id", "track_id IS NULL"),
        ("null_artist_id", "artist_id IS NULL"),
        ("bad_release_date", f"release_date IS NOT NULL AND {release_date('release_date')} IS NULL"),
        ("bad_track_number", "track_number IS NULL OR track_number < 1 OR track_number > total_tracks"),
        ("bad_popularity", "NOT album_popularity BETWEEN 0 AND 100"),
    ]
)
VALIDATE_ALBUM_ROWS = (
    f"SELECT album_id, track_number, track_id, release_date, source_file, reasons FROM (SELECT *, {_ALBUM_REASONS} "
    "AS reasons FROM album_rows) WHERE len(reasons) > 0"
)
DEDUPE_ALBUM_ROWS = "SELECT DISTINCT * FROM album_rows"

# ------------------------------------------------------------------ current-data analyses

POPULARITY_HISTOGRAM = (
    f"WITH c AS ({CURRENT_TRACKS}) SELECT CAST(CASE WHEN track_popularity = 100 THEN 90 "
    "ELSE floor(track_popularity / 10) * 10 END AS BIGINT) AS bucket, count(*) AS n_tracks, "
    "count(CASE WHEN explicit THEN 1 END) AS n_explicit FROM c GROUP BY 1"
)
_GENRES = (
    f"WITH c AS ({CURRENT_ARTISTS}), g AS (SELECT id, followers, list_distinct(CASE WHEN artist_genres = '[]' "
    "THEN [] ELSE string_split(artist_genres[3:-3], ''', ''') END) AS genres FROM c)"
)
ARTIST_GENRE_COUNTS = (
    f"{_GENRES} SELECT genre, count(*) AS n_artists, sum(followers) AS total_followers "
    "FROM (SELECT id, followers, unnest(genres) AS genre FROM g) GROUP BY genre"
)
GENRE_COOCCURRENCE = (
    f"{_GENRES}, e AS (SELECT id, unnest(genres) AS genre FROM g) "
    "SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS n_artists FROM e a JOIN e b "
    "ON a.id = b.id AND a.genre < b.genre GROUP BY 1, 2"
)
ARTIST_RANK_IN_GENRE = (
    f"WITH c AS ({CURRENT_ARTISTS}) SELECT genre_0 AS genre, id, followers, "
    "rank() OVER (PARTITION BY genre_0 ORDER BY followers DESC) AS genre_rank FROM c "
    "WHERE genre_0 IS NOT NULL AND followers IS NOT NULL"
)
AUDIO_POPULARITY_CORRELATION = (
    f"WITH t AS ({CURRENT_TRACKS}), f AS ({CURRENT_FEATURES}), j AS (SELECT t.track_popularity AS p, f.* "
    "FROM t JOIN f ON t.id = f.id) "
    + " UNION ALL ".join(
        f"SELECT '{m}' AS feature, count(*) FILTER (WHERE p IS NOT NULL AND {m} IS NOT NULL) AS n, "
        f"CASE WHEN count(*) FILTER (WHERE p IS NOT NULL AND {m} IS NOT NULL) >= 2 "
        f"AND var_pop(p) FILTER (WHERE {m} IS NOT NULL) > 0 AND var_pop({m}) FILTER (WHERE p IS NOT NULL) > 0 "
        f"THEN corr(p, {m}) END AS correlation FROM j"
        for m in AUDIO_MEASURES
    )
)
ARTIST_HISTORY_SCD2 = (
    "WITH d AS (SELECT DISTINCT id, name, artist_popularity, followers, artist_genres, extracted_at, source_file "
    "FROM artist_rows), l AS (SELECT *, lag(extracted_at) OVER w AS prev_at, "
    "lag(name) OVER w AS p1, lag(artist_popularity) OVER w AS p2, lag(followers) OVER w AS p3, "
    "lag(artist_genres) OVER w AS p4 FROM d WINDOW w AS (PARTITION BY id ORDER BY extracted_at, source_file)), "
    "s AS (SELECT * FROM l WHERE prev_at IS NULL OR name IS DISTINCT FROM p1 OR artist_popularity IS DISTINCT FROM p2 "
    "OR followers IS DISTINCT FROM p3 OR artist_genres IS DISTINCT FROM p4) "
    "SELECT id, name, artist_popularity, followers, artist_genres, extracted_at AS valid_from, "
    "lead(extracted_at) OVER (PARTITION BY id ORDER BY extracted_at, source_file) AS valid_to, "
    "lead(extracted_at) OVER (PARTITION BY id ORDER BY extracted_at, source_file) IS NULL AS is_current FROM s"
)

# ------------------------------------------------------------------ cleaning, staging, loads

CLEAN_ALBUMS = (
    "SELECT album_id, track_name, track_id, track_number, album_type, total_tracks, album_name, "
    f"{release_date('release_date')} AS release_date, label, album_popularity, artist_id, "
    f"{_artist_cols('', 0, 7)}, duration_sec, source_file, extracted_at FROM album_rows"
)
CLEAN_ARTISTS = (
    "SELECT id, name, artist_popularity, artist_genres, followers, genre_0, genre_1, genre_2, genre_3, genre_4, "
    "source_file, extracted_at FROM artist_rows"
)
CLEAN_FEATURES = (
    "SELECT id, danceability, energy, key, loudness, mode, speechiness, acousticness, instrumentalness, liveness, "
    "valence, tempo, time_signature, duration_ms / 1000 AS duration_sec, source_file, extracted_at FROM feature_rows"
)
STG_ALBUMS_ROWS = _fill(STG_ALBUMS, "albums", "album_rows")
STG_ARTISTS_ROWS = _fill(STG_ARTISTS, "artists", "artist_rows")
STG_FEATURES_ROWS = _fill(STG_FEATURES, "features", "feature_rows")
LOAD_TRACKS = "SELECT * FROM track_rows"
LOAD_ALBUMS = "SELECT * FROM album_rows"
LOAD_ARTISTS = "SELECT * FROM artist_rows"
LOAD_FEATURES = "SELECT * FROM feature_rows"
APPEND_TRACKS_TWICE = "SELECT * FROM track_rows UNION ALL SELECT * FROM track_rows"
TRANSFORM_MODEL_COUNTS = (
    f"WITH {FACT_CTES} SELECT 'stg_albums' AS model, (SELECT count(*) FROM album_rows) AS n_rows "
    "UNION ALL SELECT 'stg_artists', (SELECT count(*) FROM artist_rows) "
    "UNION ALL SELECT 'stg_tracks', (SELECT count(*) FROM track_rows) "
    "UNION ALL SELECT 'stg_features', (SELECT count(*) FROM feature_rows) "
    "UNION ALL SELECT 'fact_tracks', (SELECT count(*) FROM fact) "
    "UNION ALL SELECT 'dim_track_popularity', (SELECT count(*) FROM track_rows t JOIN album_rows a ON t.id = a.track_id)"
)

# ------------------------------------------------------------------ streams and routing

STREAM_TRACKS_PER_YEAR = (
    f"SELECT {_YEAR} AS release_year, count(*) AS n_rows, count(DISTINCT track_id) AS n_tracks "
    "FROM album_rows GROUP BY 1"
)
STREAM_EXTRACTS_HOURLY = (
    "SELECT timezone('UTC', date_trunc('hour', timezone('UTC', extracted_at))) AS window_start, count(*) AS n_rows, "
    "count(DISTINCT album_id) AS n_albums FROM album_rows GROUP BY 1"
)
STREAM_ARTIST_UPSERTS = CURRENT_ARTISTS
CSV_ROUTE_BY_PREFIX = (
    "SELECT path, CASE WHEN path NOT LIKE '%/%' AND suffix(path, '.csv') THEN CASE "
    "WHEN starts_with(path, 'catalog-albums_data') THEN 'albums' "
    "WHEN starts_with(path, 'catalog_artist_data') THEN 'artists' "
    "WHEN starts_with(path, 'catalog_features_data') THEN 'features' "
    "WHEN starts_with(path, 'catalog_tracks_data') THEN 'tracks' END END AS entity FROM landing_files"
)

# ------------------------------------------------------------------ single steps

NA_TOKENS_TO_NULL = "SELECT " + ", ".join(
    (
        f"CASE WHEN {c} IN ({', '.join(repr(t) for t in MISSING_TOKENS)}) THEN NULL ELSE {c} END AS {c}"
        if isinstance(dtype, T.StringType) else c
    )
    for c, dtype in [*RAW_TYPES["albums"], ("source_file", T.StringType()), ("extracted_at", T.TimestampType())]
) + " FROM album_rows"
PARSE_RELEASE_DATE = (
    f"SELECT album_id, track_id, release_date, {release_date('release_date')} AS release_day FROM album_rows"
)
SAFE_CAST_INT = f"SELECT id, key, mode, {safe_int('key')} AS key_int, {safe_int('mode')} AS mode_int FROM feature_rows"
KEY_OR_DEFAULT = f"SELECT id, key, coalesce({safe_int('key')}, -1) AS key_int FROM feature_rows"
KEY_DESCRIPTION = f"SELECT id, key, {key_label('key')} AS key_description FROM feature_rows"
MS_TO_SECONDS = "SELECT id, duration_ms, duration_ms / 1000 AS duration_sec FROM feature_rows"
DROP_COLUMNS = (
    "SELECT * EXCLUDE (artists, duration_ms, artist_7, artist_8, artist_9, artist_10, artist_11) FROM album_rows"
)
CLEAN_TRACKS = "SELECT * FROM track_rows"
STG_TRACKS_ROWS = _fill(STG_TRACKS, "tracks", "track_rows")
JOIN_TRACKS_FEATURES = (
    f"WITH t AS ({STG_TRACKS_ROWS}), f AS ({STG_FEATURES_ROWS}) SELECT t.id, t.popularity, t.explicit, f.energy, "
    "f.key, f.key_description, f.duration_sec FROM t JOIN f ON f.id = t.id"
)
JOIN_TRACKS_ALBUMS = (
    f"WITH t AS ({STG_TRACKS_ROWS}), a AS ({STG_ALBUMS_ROWS}) SELECT t.id AS track_id, t.popularity, "
    "a.id AS album_id, a.track_name, a.release_date FROM t JOIN a ON t.id = a.track_id"
)
JOIN_ALBUMS_ARTISTS = (
    f"WITH a AS ({STG_ALBUMS_ROWS}), r AS ({STG_ARTISTS_ROWS}) SELECT a.id AS album_id, a.track_id, a.artist_id, "
    "r.id AS matched_artist_id, r.name AS artist_name FROM a LEFT JOIN r ON r.id = a.artist_id"
)
SORT_BY_POPULARITY = DIM_TRACK_POPULARITY
SOURCE_SCAN = "SELECT * FROM track_rows"
MATERIALIZE_VIEW = STG_ALBUMS_ROWS
MATERIALIZE_TABLE = STG_ARTISTS_ROWS

# ------------------------------------------------------------------ further catalogue questions

ARTIST_POPULARITY_CHANGES = (
    f"WITH h AS ({ARTIST_HISTORY_SCD2}), l AS (SELECT id, valid_from, "
    "lag(artist_popularity) OVER w AS previous_popularity, artist_popularity AS popularity, "
    "lag(followers) OVER w AS previous_followers, followers, lag(valid_from) OVER w AS previous_from "
    "FROM h WINDOW w AS (PARTITION BY id ORDER BY valid_from)) "
    "SELECT id, valid_from, previous_popularity, popularity, popularity - previous_popularity AS popularity_change, "
    "previous_followers, followers, followers - previous_followers AS followers_change FROM l "
    "WHERE previous_from IS NOT NULL"
)
EXPLICIT_SHARE_BY_GENRE = (
    f"WITH {FACT_CTES}, g AS (SELECT artist_main_genre, count(DISTINCT track_id) AS n_tracks, "
    "count(DISTINCT CASE WHEN track_explicit THEN track_id END) AS n_explicit FROM fact GROUP BY 1) "
    "SELECT *, CASE WHEN n_tracks > 0 THEN n_explicit / n_tracks END AS explicit_share FROM g"
)
TRACK_DURATION_HISTOGRAM = (
    f"WITH c AS ({CURRENT_FEATURES}) SELECT CAST(floor(duration_sec / 30) * 30 AS BIGINT) AS band_start_sec, "
    "count(*) AS n_tracks FROM c GROUP BY 1"
)
LABEL_ARTIST_CONCENTRATION = (
    "WITH r AS (SELECT * FROM album_rows WHERE track_id IS NOT NULL), "
    "p AS (SELECT label, artist_id, count(DISTINCT track_id) AS n FROM r WHERE artist_id IS NOT NULL GROUP BY 1, 2), "
    "b AS (SELECT label, artist_id AS top_artist_id, n AS top_artist_tracks FROM (SELECT *, row_number() OVER "
    "(PARTITION BY label ORDER BY n DESC, artist_id) AS rn FROM p) WHERE rn = 1), "
    "t AS (SELECT label, count(DISTINCT track_id) AS n_tracks FROM r GROUP BY 1) "
    "SELECT t.label, t.n_tracks, b.top_artist_id, b.top_artist_tracks, b.top_artist_tracks / t.n_tracks "
    "AS top_artist_share FROM t LEFT JOIN b ON t.label IS NOT DISTINCT FROM b.label"
)
RELEASE_WEEKDAY_PROFILE = (
    f"WITH d AS (SELECT album_id, {release_date('release_date')} AS d FROM album_rows "
    "WHERE regexp_matches(release_date, '^\\d{4}-\\d{2}-\\d{2}')) "
    "SELECT CAST(isodow(d) AS INTEGER) AS iso_weekday, CAST(month(d) AS INTEGER) AS month, "
    "count(DISTINCT album_id) AS n_albums FROM d WHERE d IS NOT NULL GROUP BY 1, 2"
)

# ------------------------------------------------------------------ editions, credits, growth, load checks

ALBUM_EDITIONS = """
WITH listed AS (SELECT DISTINCT album_id, track_id FROM album_rows WHERE track_id IS NOT NULL AND album_id IS NOT NULL),
sizes AS (SELECT album_id, count(*) AS n FROM listed GROUP BY album_id),
pairs AS (SELECT a.album_id, b.album_id AS other, count(*) AS n_shared FROM listed a JOIN listed b USING (track_id)
          WHERE a.album_id <> b.album_id GROUP BY ALL),
measured AS (SELECT p.album_id, other, n_shared, n_shared / (s.n + o.n - n_shared) AS overlap
             FROM pairs p JOIN sizes s ON s.album_id = p.album_id JOIN sizes o ON o.album_id = p.other)
SELECT album_id, other, n_shared, overlap FROM measured WHERE overlap >= 0.5
QUALIFY row_number() OVER (PARTITION BY album_id ORDER BY overlap DESC, other) = 1
"""

FACT_LOAD_RECONCILIATION = f"""
WITH marked AS (
  SELECT source_file, track_id, track_id IN (SELECT id FROM track_rows WHERE id IS NOT NULL) AS known,
         track_id IN (SELECT id FROM feature_rows WHERE id IS NOT NULL) AS heard FROM album_rows),
multiplied AS (
  SELECT a.source_file, count(*) AS n FROM album_rows a JOIN track_rows t ON t.id = a.track_id JOIN feature_rows f ON f.id = a.track_id
  LEFT JOIN artist_rows r ON r.id = a.artist_id GROUP BY a.source_file)
SELECT m.source_file, count(*), count(*) FILTER (track_id IS NULL), count(*) FILTER (NOT known), count(*) FILTER (known AND NOT heard),
       count(*) FILTER (known AND heard), coalesce(any_value(x.n), 0)
FROM marked m LEFT JOIN multiplied x ON x.source_file IS NOT DISTINCT FROM m.source_file GROUP BY m.source_file
"""

CATALOGUE_BY_MONTH_END = """
WITH months AS (SELECT DISTINCT date_trunc('month', extracted_at)::DATE AS month FROM
  (SELECT extracted_at FROM album_rows UNION ALL SELECT extracted_at FROM artist_rows UNION ALL SELECT extracted_at FROM track_rows)
  WHERE extracted_at IS NOT NULL),
al AS (SELECT month, count(DISTINCT album_id) AS n FROM months LEFT JOIN album_rows ON extracted_at < month + INTERVAL 1 MONTH GROUP BY month),
ar AS (SELECT month, id, artist_popularity AS p FROM months JOIN artist_rows ON extracted_at < month + INTERVAL 1 MONTH WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY month, id ORDER BY extracted_at DESC, source_file DESC) = 1),
tr AS (SELECT month, id, track_popularity AS p FROM months JOIN track_rows ON extracted_at < month + INTERVAL 1 MONTH WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY month, id ORDER BY extracted_at DESC, source_file DESC, track_popularity DESC NULLS LAST) = 1)
SELECT month, al.n, coalesce(x.n, 0), coalesce(y.n, 0), x.p, y.p FROM al
LEFT JOIN (SELECT month, count(*) AS n, avg(p) AS p FROM ar GROUP BY month) x USING (month)
LEFT JOIN (SELECT month, count(*) AS n, avg(p) AS p FROM tr GROUP BY month) y USING (month)
"""

_KEY = "trim(regexp_replace(lower(nfc_normalize({})), '[\\s\\x{{00A0}}]+', ' ', 'g'))"

TRACK_CREDITS = f"""
WITH unpivoted AS (SELECT album_id, track_id, artist_id, unnest(range(12)) AS position,
    unnest([{', '.join(f'artist_{i}' for i in range(12))}]) AS credited_name FROM album_rows WHERE track_id IS NOT NULL),
current AS ({CURRENT_ARTISTS}),
named AS (SELECT {_KEY.format('name')} AS key, min(id) AS id FROM current WHERE name IS NOT NULL GROUP BY key HAVING count(*) = 1)
SELECT DISTINCT album_id, track_id, position::INTEGER, credited_name,
  CASE WHEN position = 0 AND artist_id IN (SELECT id FROM current) THEN artist_id ELSE named.id END
FROM unpivoted LEFT JOIN named ON named.key = {_KEY.format('credited_name')} WHERE credited_name IS NOT NULL
"""

_STATE = "id, name, artist_popularity, artist_genres, followers, genre_0, genre_1, genre_2, genre_3, genre_4, extracted_at"

WITHDRAW_ARTIST_EXTRACT = f"""
WITH everything AS ({CURRENT_ARTISTS}),
others AS ({CURRENT_ARTISTS.replace("WHERE id IS NOT NULL", "WHERE id IS NOT NULL AND source_file IS DISTINCT FROM (SELECT max(source_file) FROM artist_rows)")}),
changed AS (SELECT id FROM (SELECT {_STATE} FROM everything EXCEPT SELECT {_STATE} FROM others))
SELECT c.id, CASE WHEN o.id IS NULL THEN 'removed' ELSE 'restored' END, o.name, o.artist_popularity, o.followers, o.extracted_at
FROM changed c LEFT JOIN others o ON o.id = c.id
"""

PUBLISH_STAGING_VIEWS = """
SELECT 'stg_albums', 19, count(*), count(DISTINCT album_id) FROM album_rows UNION ALL
SELECT 'stg_artists', 10, count(*), count(DISTINCT id) FROM artist_rows UNION ALL
SELECT 'stg_tracks', 3, count(*), count(DISTINCT id) FROM track_rows UNION ALL
SELECT 'stg_features', 15, count(*), count(DISTINCT id) FROM feature_rows
"""

REFRESH_DASHBOARD_TABLES = " UNION ALL ".join(
    f"SELECT '{name}', count(*) FROM ({sql})"
    for name, sql in {
        "album_types_by_artist": ALBUM_TYPES_BY_ARTIST,
        "tracks_per_year": TRACKS_PER_YEAR,
        "top_albums_by_tracks": TOP_ALBUMS_BY_TRACKS,
        "top_artists_by_tracks": TOP_ARTISTS_BY_TRACKS,
        "audio_feature_profile": AUDIO_FEATURE_PROFILE,
        "audio_key_distribution": AUDIO_KEY_DISTRIBUTION,
    }.items()
)
