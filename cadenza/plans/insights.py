"""Further catalogue questions: how artists' popularity moves between
extracts, how explicit each genre is, how long current tracks run, and how
concentrated each label's catalogue is on its biggest artist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.functions import parse_release_date, release_year
from cadenza.operators.history import artist_observations, build_history
from cadenza.operators.upsert import current_features
from cadenza.plans.marts import fact_tracks_job
from cadenza.sources import tables


def artist_popularity_changes(artist_rows: DataFrame) -> DataFrame:
    """Each artist version after the first, with the popularity and followers
    of the version before it and the change. Versions come from the artist
    history; the window runs per artist over its few versions."""
    history = build_history(artist_observations(artist_rows))
    w = Window.partitionBy("id").orderBy("valid_from")
    with_prev = history.select(
        "id", "valid_from",
        F.lag("artist_popularity").over(w).alias("previous_popularity"),
        "artist_popularity",
        F.lag("followers").over(w).alias("previous_followers"),
        "followers",
        F.lag("valid_from").over(w).alias("previous_from"),
    ).where(F.col("previous_from").isNotNull())
    return with_prev.select(
        "id", "valid_from", "previous_popularity", F.col("artist_popularity").alias("popularity"),
        (F.col("artist_popularity") - F.col("previous_popularity")).alias("popularity_change"),
        "previous_followers", "followers",
        (F.col("followers") - F.col("previous_followers")).alias("followers_change"),
    )


def explicit_share_by_genre(fact: DataFrame) -> DataFrame:
    """Share of distinct tracks with an explicit fact row, per main genre."""
    agg = fact.groupBy("artist_main_genre").agg(
        F.countDistinct("track_id").alias("n_tracks"),
        F.countDistinct(F.when(F.col("track_explicit"), F.col("track_id"))).alias("n_explicit"),
    )
    return agg.withColumn(
        "explicit_share", F.when(F.col("n_tracks") > 0, F.col("n_explicit") / F.col("n_tracks"))
    )


def track_duration_histogram(feature_rows: DataFrame, band_sec: int = 30) -> DataFrame:
    """Current tracks per band of feature duration (NULL duration its own band)."""
    current = current_features(feature_rows)
    band = (F.floor(F.col("duration_sec") / band_sec) * band_sec).cast("bigint")
    return current.groupBy(band.alias("band_start_sec")).agg(F.count(F.lit(1)).alias("n_tracks"))


def label_artist_concentration(album_rows: DataFrame) -> DataFrame:
    """Per label: distinct tracks, the main artist with the most distinct
    tracks on it (smallest id on ties), that artist's tracks and share."""
    rows = album_rows.where(F.col("track_id").isNotNull())
    per_artist = (
        rows.where(F.col("artist_id").isNotNull())
        .groupBy("label", "artist_id")
        .agg(F.countDistinct("track_id").alias("n"))
    )
    # Largest count first, then the smallest id: the minimum of (-n, id).
    best = per_artist.groupBy("label").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("artist_id"))).alias("best")
    ).select(
        "label", F.col("best.artist_id").alias("top_artist_id"), (-F.col("best.neg_n")).alias("top_artist_tracks")
    )
    totals = rows.groupBy("label").agg(F.countDistinct("track_id").alias("n_tracks"))
    joined = totals.join(best, totals["label"].eqNullSafe(best["label"]), "left")
    return joined.select(
        totals["label"], "n_tracks", "top_artist_id", "top_artist_tracks",
        (F.col("top_artist_tracks") / F.col("n_tracks")).alias("top_artist_share"),
    )


def artist_popularity_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Popularity and follower changes between artist versions."""
    return artist_popularity_changes(tables.artist_rows(spark, base_dir))


def explicit_share_by_genre_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Explicit share of distinct tracks per main genre, over the fact."""
    return explicit_share_by_genre(fact_tracks_job(spark, base_dir))


def track_duration_histogram_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current tracks per 30-second duration band."""
    return track_duration_histogram(tables.feature_rows(spark, base_dir))


def label_artist_concentration_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each label's biggest main artist and its share of the label's tracks."""
    return label_artist_concentration(tables.album_rows(spark, base_dir))


def release_weekday_profile(album_rows: DataFrame) -> DataFrame:
    """Distinct albums per ISO weekday (1 Monday .. 7 Sunday) and month of
    release, over rows whose release date is given to the day; year-only and
    month-only dates would pile up on the first of a month and are left out."""
    full_day = F.col("release_date").rlike(r"^\d{4}-\d{2}-\d{2}")
    dated = album_rows.where(full_day).select("album_id", parse_release_date("release_date").alias("d"))
    return (
        dated.where(F.col("d").isNotNull())
        .groupBy((F.weekday("d") + 1).alias("iso_weekday"), F.month("d").alias("month"))
        .agg(F.countDistinct("album_id").alias("n_albums"))
    )


def release_weekday_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct albums per release weekday and month."""
    return release_weekday_profile(tables.album_rows(spark, base_dir))


def artist_collaboration_growth(album_rows: DataFrame) -> DataFrame:
    """Per main artist and release year, the guests whom the artist credits for the first time."""
    guests = F.filter(F.array(*[f"artist_{k}" for k in range(1, 12)]), lambda g: g.isNotNull() & ~g.eqNullSafe(F.col("artist_0")))
    credits = album_rows.select("artist_id", release_year("release_date").alias("release_year"), guests.alias("guests")).where(
        "artist_id IS NOT NULL AND release_year IS NOT NULL"
    )
    debuts = credits.select("artist_id", "release_year", F.explode("guests").alias("guest")).groupBy("artist_id", "guest").agg(
        F.min("release_year").alias("release_year")
    )
    new = debuts.select("artist_id", "release_year", F.lit(1).alias("new"))
    active = credits.select("artist_id", "release_year", F.lit(0).alias("new"))
    return new.unionByName(active).groupBy("artist_id", "release_year").agg(F.sum("new").alias("new_guests"))


def artist_collaboration_growth_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-time guests per artist and year over the album rows."""
    return artist_collaboration_growth(tables.album_rows(spark, base_dir))
