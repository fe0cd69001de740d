"""Catalogue questions answered over the fact table and the raw album rows.

Every job is a grouped aggregate, so Spark aggregates partially before the
shuffle and a hot key (one compilation artist owns a large share of album
rows, one label a few percent) is combined map-side. Windows run only over
already-aggregated rows, whose groups are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.functions import (
    key_description,
    ms_to_seconds,
    name_key,
    parse_release_date,
    release_year,
    safe_int,
)
from cadenza.plans.marts import fact_tracks_job
from cadenza.schemas import AUDIO_MEASURES
from cadenza.sources import tables


def _year(c: str) -> F.Column:
    return F.year(F.col(c)).alias("release_year")


# ---------------------------------------------------------------- over the fact


def album_types_by_artist(fact: DataFrame) -> DataFrame:
    """Distinct albums per (artist, name, album type); the type(s) with the most
    albums for an artist id are preferred, ties included."""
    counts = (
        fact.where(F.col("artist_id").isNotNull())
        .groupBy("artist_id", "artist_name", "album_type")
        .agg(F.countDistinct("album_id").alias("n_albums"))
    )
    best = F.max("n_albums").over(Window.partitionBy("artist_id"))
    return counts.withColumn("is_preferred", F.col("n_albums") == best)


def tracks_per_year(fact: DataFrame) -> DataFrame:
    """Fact rows and distinct tracks per release year, NULL year included."""
    return fact.groupBy(_year("album_release_date")).agg(
        F.count(F.lit(1)).alias("n_releases"), F.countDistinct("track_id").alias("n_tracks")
    )


def top_albums_by_tracks(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k albums with the largest stated track count (never summed over rows)."""
    groups = fact.groupBy("album_id", "album_name").agg(
        F.max("album_total_tracks").alias("total_tracks"),
        F.countDistinct("track_id").alias("n_tracks"),
    )
    return groups.orderBy(
        F.desc_nulls_last("total_tracks"), F.asc("album_id"), F.asc_nulls_first("album_name")
    ).limit(k)


def top_artists_by_tracks(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k artists with the most distinct tracks."""
    groups = (
        fact.where(F.col("artist_id").isNotNull())
        .groupBy("artist_id", "artist_name")
        .agg(F.countDistinct("track_id").alias("n_tracks"))
    )
    return groups.orderBy(
        F.desc("n_tracks"), F.asc("artist_id"), F.asc_nulls_first("artist_name")
    ).limit(k)


def explicit_share_by_year(fact: DataFrame) -> DataFrame:
    """Share of distinct tracks with an explicit fact row, per release year."""
    agg = fact.groupBy(_year("album_release_date")).agg(
        F.countDistinct("track_id").alias("n_tracks"),
        F.countDistinct(F.when(F.col("track_explicit"), F.col("track_id"))).alias("n_explicit"),
    )
    share = F.when(F.col("n_tracks") > 0, F.col("n_explicit") / F.col("n_tracks"))
    return agg.withColumn("explicit_share", share)


def top_tracks_per_year(fact: DataFrame, k: int = 5) -> DataFrame:
    """The k most popular tracks of each release year.

    Filtering on ``row_number() <= k`` lets Spark insert a partial group limit
    before the shuffle, so a year with many tracks sends at most k rows per
    partition to its final task.
    """
    per_track = (
        fact.select(_year("album_release_date"), "track_id", "track_popularity")
        .where(F.col("release_year").isNotNull() & F.col("track_popularity").isNotNull())
        .groupBy("release_year", "track_id")
        .agg(F.max("track_popularity").alias("popularity"))
    )
    w = Window.partitionBy("release_year").orderBy(F.desc("popularity"), F.asc("track_id"))
    ranked = per_track.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("release_year", "rank", "track_id", "popularity")


def audio_profile_by_year(fact: DataFrame) -> DataFrame:
    """Mean audio character of fact rows per release year."""
    return fact.groupBy(_year("album_release_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("track_id").alias("n_tracks"),
        F.avg("track_danceability").alias("avg_danceability"),
        F.avg("track_energy").alias("avg_energy"),
        F.avg("track_valence").alias("avg_valence"),
        F.avg("track_tempo").alias("avg_tempo"),
        F.avg("track_duration_sec").alias("avg_duration_sec"),
    )


def audio_profile_by_genre(fact: DataFrame) -> DataFrame:
    """Mean audio character per main genre of the artist (NULL its own group)."""
    return fact.groupBy("artist_main_genre").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("artist_id").alias("n_artists"),
        F.avg("track_danceability").alias("avg_danceability"),
        F.avg("track_energy").alias("avg_energy"),
        F.avg("track_acousticness").alias("avg_acousticness"),
        F.avg("track_valence").alias("avg_valence"),
    )


# ---------------------------------------------------------------- over features


PROFILE_FEATURES = (*[m for m in AUDIO_MEASURES], "duration_sec")


def audio_feature_profile(feature_rows: DataFrame) -> DataFrame:
    """Count, min, mean (6 decimals) and max of each measure and of duration.

    One pass computes all forty aggregates into a single row, which is then
    turned into one row per feature; the rows are never multiplied.
    """
    values = feature_rows.select(
        *[F.col(m) for m in AUDIO_MEASURES], ms_to_seconds("duration_ms").alias("duration_sec")
    )
    aggs = []
    for name in PROFILE_FEATURES:
        aggs += [
            F.count(name).alias(f"{name}__n"),
            F.min(name).alias(f"{name}__min"),
            F.round(F.avg(name), 6).alias(f"{name}__avg"),
            F.max(name).alias(f"{name}__max"),
        ]
    one_row = values.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("feature"),
                    F.col(f"{name}__n").alias("n"),
                    F.col(f"{name}__min").alias("min_value"),
                    F.col(f"{name}__avg").alias("avg_value"),
                    F.col(f"{name}__max").alias("max_value"),
                )
                for name in PROFILE_FEATURES
            ]
        )
    ).alias("row")
    return one_row.select(stacked).select("row.*")


def audio_key_distribution(feature_rows: DataFrame) -> DataFrame:
    """Feature rows per key label and cast mode."""
    return (
        feature_rows.select(
            key_description("key").alias("key_description"), safe_int("mode").alias("mode")
        )
        .groupBy("key_description", "mode")
        .agg(F.count(F.lit(1)).alias("n_tracks"))
    )


# ---------------------------------------------------------------- over album rows


def releases_per_year_by_type(album_rows: DataFrame) -> DataFrame:
    """Distinct albums and tracks per release year and album type."""
    return (
        album_rows.select(release_year("release_date").alias("release_year"), "album_type", "album_id", "track_id")
        .groupBy("release_year", "album_type")
        .agg(F.countDistinct("album_id").alias("n_albums"), F.countDistinct("track_id").alias("n_tracks"))
    )


def year_type_rollup(album_rows: DataFrame) -> DataFrame:
    """Distinct albums per (year, type), per year and in total (a rollup)."""
    rows = album_rows.select(release_year("release_date").alias("release_year"), "album_type", "album_id")
    rolled = rows.rollup("release_year", "album_type").agg(
        F.countDistinct("album_id").alias("n_albums"), F.grouping_id().alias("_gid")
    )
    level = (
        F.when(F.col("_gid") == 0, "year_type").when(F.col("_gid") == 1, "year").otherwise("all")
    )
    return rolled.select(level.alias("level"), "release_year", "album_type", "n_albums")


def label_catalogue_summary(album_rows: DataFrame) -> DataFrame:
    """Per label as written: distinct albums, tracks and artists, and the mean
    popularity over distinct (album, popularity) pairs."""
    counts = album_rows.groupBy("label").agg(
        F.countDistinct("album_id").alias("n_albums"),
        F.countDistinct("track_id").alias("n_tracks"),
        F.countDistinct("artist_id").alias("n_artists"),
    )
    popularity = (
        album_rows.where(F.col("album_popularity").isNotNull())
        .select("label", "album_id", "album_popularity")
        .distinct()
        .groupBy("label")
        .agg(F.avg("album_popularity").alias("avg_album_popularity"))
    )
    joined = counts.join(popularity, counts["label"].eqNullSafe(popularity["label"]), "left")
    return joined.select(
        counts["label"], "n_albums", "n_tracks", "n_artists", "avg_album_popularity"
    )


def artist_catalogue_summary(album_rows: DataFrame, artist_rows: DataFrame) -> DataFrame:
    """Per main artist: distinct albums and tracks, first and last release year,
    and whether the artist has a profile row."""
    per_artist = (
        album_rows.where(F.col("artist_id").isNotNull())
        .select("artist_id", "album_id", "track_id", release_year("release_date").alias("y"))
        .groupBy("artist_id")
        .agg(
            F.countDistinct("album_id").alias("n_albums"),
            F.countDistinct("track_id").alias("n_tracks"),
            F.min("y").alias("first_year"),
            F.max("y").alias("last_year"),
        )
    )
    profiles = artist_rows.select(F.col("id").alias("profile_id")).distinct()
    joined = per_artist.join(profiles, per_artist["artist_id"] == profiles["profile_id"], "left")
    return joined.select(
        "artist_id", "n_albums", "n_tracks", "first_year", "last_year",
        F.col("profile_id").isNotNull().alias("has_profile"),
    )


def first_release_per_track(album_rows: DataFrame) -> DataFrame:
    """Each track's earliest release date and the smallest album id at that date."""
    rows = album_rows.where(F.col("track_id").isNotNull()).select(
        "track_id", "album_id", F.col("release_date").alias("raw_date")
    )
    dated = rows.withColumn("d", parse_release_date("raw_date"))
    first = F.min(F.struct(F.col("d").isNull().alias("undated"), "d", "album_id"))
    agg = dated.groupBy("track_id").agg(
        first.alias("first"), F.countDistinct("album_id").alias("n_albums")
    )
    return agg.select(
        "track_id",
        F.col("first.d").alias("first_release_date"),
        F.col("first.album_id").alias("first_album_id"),
        "n_albums",
    )


def rereleased_track_names(album_rows: DataFrame) -> DataFrame:
    """Titles an artist released under two or more track ids, matched by a
    case- and space-insensitive key."""
    rows = album_rows.where(
        F.col("artist_id").isNotNull() & F.col("track_id").isNotNull() & F.col("track_name").isNotNull()
    ).select("artist_id", name_key("track_name").alias("name_key"), "track_id", "album_id")
    agg = rows.groupBy("artist_id", "name_key").agg(
        F.countDistinct("track_id").alias("n_track_ids"), F.countDistinct("album_id").alias("n_albums")
    )
    return agg.where(F.col("n_track_ids") >= 2)


def album_duration_totals(album_rows: DataFrame) -> DataFrame:
    """Running time of each album over its distinct rows."""
    distinct_rows = album_rows.dropDuplicates()
    return distinct_rows.groupBy("album_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("duration_ms").alias("n_with_duration"),
        (F.sum("duration_ms") / F.lit(1000.0)).alias("total_duration_sec"),
    )


def cumulative_tracks_by_artist(album_rows: DataFrame) -> DataFrame:
    """Distinct tracks per main artist and year, and the running count of
    distinct tracks up to that year.

    A track counts towards the running total from its first year; the running
    sum is a window over the per-year rows of one artist, which are few.
    """
    rows = (
        album_rows.where(F.col("artist_id").isNotNull() & F.col("track_id").isNotNull())
        .select("artist_id", "track_id", release_year("release_date").alias("release_year"))
        .where(F.col("release_year").isNotNull())
    )
    per_year = rows.groupBy("artist_id", "release_year").agg(
        F.countDistinct("track_id").alias("n_tracks_year")
    )
    first_year = rows.groupBy("artist_id", "track_id").agg(F.min("release_year").alias("release_year"))
    new_tracks = first_year.groupBy("artist_id", "release_year").agg(F.count(F.lit(1)).alias("n_new"))
    joined = per_year.join(new_tracks, ["artist_id", "release_year"], "left")
    w = Window.partitionBy("artist_id").orderBy("release_year").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return joined.select(
        "artist_id", "release_year", "n_tracks_year",
        F.sum(F.coalesce("n_new", F.lit(0))).over(w).cast("bigint").alias("cumulative_tracks"),
    )


def featured_artist_pairs(album_rows: DataFrame) -> DataFrame:
    """How often each main artist features each guest, by name."""
    guests = F.array(*[F.col(f"artist_{i}") for i in range(1, 12)])
    pairs = album_rows.select(
        F.col("artist_0").alias("main_artist"),
        F.explode(F.array_distinct(F.filter(guests, lambda g: g.isNotNull()))).alias("featured_artist"),
        "track_id",
        "album_id",
    ).where(F.col("main_artist").isNull() | (F.col("featured_artist") != F.col("main_artist")))
    return pairs.groupBy("main_artist", "featured_artist").agg(
        F.countDistinct("track_id").alias("n_tracks"), F.countDistinct("album_id").alias("n_albums")
    )


def artist_release_streaks(album_rows: DataFrame) -> DataFrame:
    """Each main artist's longest run of consecutive release years (earliest
    run on ties), with the number of distinct years."""
    years = (
        album_rows.where(F.col("artist_id").isNotNull())
        .select("artist_id", release_year("release_date").alias("y"))
        .where(F.col("y").isNotNull())
        .distinct()
    )
    w = Window.partitionBy("artist_id").orderBy("y")
    runs = years.withColumn("run", F.col("y") - F.row_number().over(w))
    per_run = runs.groupBy("artist_id", "run").agg(
        F.count(F.lit(1)).cast("int").alias("length"), F.min("y").alias("start"), F.max("y").alias("end")
    )
    best = per_run.groupBy("artist_id").agg(
        F.max(F.struct("length", (-F.col("start")).alias("neg_start"), "end")).alias("best"),
        F.sum("length").cast("int").alias("n_years"),
    )
    return best.select(
        "artist_id",
        F.col("best.length").alias("streak_years"),
        (-F.col("best.neg_start")).cast("int").alias("streak_start"),
        F.col("best.end").cast("int").alias("streak_end"),
        "n_years",
    )


def distinct_artists_per_label_approx(album_rows: DataFrame, log2_cells: int = 14) -> DataFrame:
    """Sketched number of distinct main artists per label, near exact for small labels; rows exact."""
    sketch = F.hll_sketch_agg("artist_id", log2_cells)
    return album_rows.groupBy("label").agg(
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias("n_artists_approx"),
        F.count(F.lit(1)).alias("n_rows"),
    )


# ---------------------------------------------------------------- job wrappers


def fact_job(fn):
    """Wrap a fact-based analysis into a job over the raw tables."""

    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return fn(fact_tracks_job(spark, base_dir))

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


def album_job(fn):
    """Wrap an album-row analysis into a job over the raw tables."""

    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return fn(tables.album_rows(spark, base_dir))

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


album_types_by_artist_job = fact_job(album_types_by_artist)
tracks_per_year_job = fact_job(tracks_per_year)
top_albums_by_tracks_job = fact_job(top_albums_by_tracks)
top_artists_by_tracks_job = fact_job(top_artists_by_tracks)
explicit_share_by_year_job = fact_job(explicit_share_by_year)
top_tracks_per_year_job = fact_job(top_tracks_per_year)
audio_profile_by_year_job = fact_job(audio_profile_by_year)
audio_profile_by_genre_job = fact_job(audio_profile_by_genre)

releases_per_year_by_type_job = album_job(releases_per_year_by_type)
year_type_rollup_job = album_job(year_type_rollup)
label_catalogue_summary_job = album_job(label_catalogue_summary)
first_release_per_track_job = album_job(first_release_per_track)
rereleased_track_names_job = album_job(rereleased_track_names)
album_duration_totals_job = album_job(album_duration_totals)
cumulative_tracks_by_artist_job = album_job(cumulative_tracks_by_artist)
featured_artist_pairs_job = album_job(featured_artist_pairs)
artist_release_streaks_job = album_job(artist_release_streaks)
distinct_artists_per_label_approx_job = album_job(distinct_artists_per_label_approx)


def audio_feature_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, min, mean and max of each audio measure over all feature rows."""
    return audio_feature_profile(tables.feature_rows(spark, base_dir))


def audio_key_distribution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature rows per key label and mode."""
    return audio_key_distribution(tables.feature_rows(spark, base_dir))


def artist_catalogue_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Albums, tracks, years and profile presence per main artist."""
    return artist_catalogue_summary(tables.album_rows(spark, base_dir), tables.artist_rows(spark, base_dir))


QUANTILE_POINTS = (0.1, 0.25, 0.5, 0.75, 0.9)


def audio_feature_quantiles(feature_rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles and quartiles of each audio measure.

    One aggregate computes a Greenwald-Khanna summary per measure (relative
    rank error 1/accuracy), merged across partitions; no sort of the data.
    """
    points = list(QUANTILE_POINTS)
    one = feature_rows.agg(
        *[F.percentile_approx(m, points, accuracy).alias(m) for m in AUDIO_MEASURES]
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(m).alias("feature"), F.lit(p).alias("p"), F.get(F.col(m), i).alias("value"))
                for m in AUDIO_MEASURES
                for i, p in enumerate(points)
            ]
        )
    ).alias("r")
    return one.select(rows).select("r.*")


def audio_feature_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate deciles and quartiles of each audio measure."""
    return audio_feature_quantiles(tables.feature_rows(spark, base_dir))
