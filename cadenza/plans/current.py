"""Jobs over current data: extracts merged into one row per id, and the
analyses that read the current artists, tracks and features.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.functions import genre_list
from cadenza.operators.history import HISTORY_COLUMNS, artist_observations, build_history
from cadenza.operators.upsert import (
    ARTIST_COLUMNS,
    FEATURE_COLUMNS,
    TRACK_COLUMNS,
    current_artists,
    current_features,
    current_tracks,
    latest_per_key,
    typed_features,
)
from cadenza.schemas import AUDIO_MEASURES
from cadenza.session import new_run_dir
from cadenza.sources import tables
from cadenza.sources.merged import merge_rows, publish_merged, read_merged
from cadenza.sources.warehouse import run_database

WITHDRAWN = "id string, change string, name string, artist_popularity bigint, followers bigint, extracted_at timestamp"


# ---------------------------------------------------------------- merges into the warehouse


def _artists_with_lineage(rows: DataFrame) -> DataFrame:
    order = [("extracted_at", "desc"), ("source_file", "desc")]
    return latest_per_key(rows.where(F.col("id").isNotNull()), "id", order, (*ARTIST_COLUMNS, "source_file"))


def _tracks_with_lineage(rows: DataFrame) -> DataFrame:
    order = [("extracted_at", "desc"), ("source_file", "desc"), ("track_popularity", "desc"), ("explicit", "desc")]
    return latest_per_key(rows.where(F.col("id").isNotNull()), "id", order, (*TRACK_COLUMNS, "source_file"))


def _features_with_lineage(rows: DataFrame) -> DataFrame:
    order = [("extracted_at", "desc"), ("source_file", "desc")] + [(c, "asc") for c in FEATURE_COLUMNS[1:-1]]
    return latest_per_key(rows.where(F.col("id").isNotNull()), "id", order, (*FEATURE_COLUMNS, "source_file"))


def merge_artists(artist_rows: DataFrame, table: str) -> DataFrame:
    """Merge artist extracts into the current artists stored at ``table``."""
    rows = artist_rows.where(F.col("id").isNotNull()).select(*ARTIST_COLUMNS, "source_file")
    return merge_rows(rows, table, "id", _artists_with_lineage).select(*ARTIST_COLUMNS)


def withdraw_artist_extract(artist_rows: DataFrame, table: str, source_file: str) -> DataFrame:
    """Take a faulty extract file back out of the current artists stored at ``table``.

    Artists whose current row came from that file return to their newest row in the other
    files of ``artist_rows``, or leave the table. Returns the artists that changed:
    'restored' with their present values, or 'removed'.
    """
    stored = read_merged(artist_rows.sparkSession, table)
    if stored is None:
        return artist_rows.sparkSession.createDataFrame([], WITHDRAWN)
    before = stored.where(F.col("source_file") == source_file).select(*ARTIST_COLUMNS, "source_file")
    others = artist_rows.where(~F.col("source_file").eqNullSafe(source_file)).join(before.select("id"), "id", "left_semi")
    # The faulty rows go along so that their buckets are rewritten even where nothing replaces them.
    rows = before.unionByName(others.select(*before.columns))
    remaining = lambda df: _artists_with_lineage(df.where(~F.col("source_file").eqNullSafe(source_file)))
    after = merge_rows(rows, table, "id", remaining).select(F.struct(*ARTIST_COLUMNS).alias("now"))
    joined = before.select("id", F.struct(*ARTIST_COLUMNS).alias("was")).join(after, F.col("id") == F.col("now.id"), "left")
    return joined.where(~F.col("was").eqNullSafe(F.col("now"))).select(
        "id",
        F.when(F.col("now").isNull(), "removed").otherwise("restored").alias("change"),
        *[F.col(f"now.{c}").alias(c) for c in ("name", "artist_popularity", "followers", "extracted_at")],
    )


def merge_tracks(track_rows: DataFrame, table: str) -> DataFrame:
    """Merge track extracts into the current tracks stored at ``table``."""
    rows = track_rows.where(F.col("id").isNotNull()).select(*TRACK_COLUMNS, "source_file")
    return merge_rows(rows, table, "id", _tracks_with_lineage).select(*TRACK_COLUMNS)


def merge_features(feature_rows: DataFrame, table: str) -> DataFrame:
    """Merge feature extracts into the current, typed features stored at ``table``."""
    rows = typed_features(feature_rows.where(F.col("id").isNotNull())).select(*FEATURE_COLUMNS, "source_file")
    return merge_rows(rows, table, "id", _features_with_lineage).select(*FEATURE_COLUMNS)


def merge_artist_history(artist_rows: DataFrame, table: str) -> DataFrame:
    """Merge artist extracts into the observations stored at ``table``; returns all validity intervals."""
    observations = merge_rows(artist_observations(artist_rows), table, "id", DataFrame.distinct)
    return build_history(observations).select(*HISTORY_COLUMNS)


def merge_into_warehouse(rows: DataFrame, db: str, name: str, merge: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``merge`` extracts into the warehouse table ``db.name``, which every session can then read by that name."""
    path = f"{rows.sparkSession.catalog.getDatabase(db).locationUri.rstrip('/')}/{name}"
    return publish_merged(merge(rows, path), path, db, name)


def upsert_artists_by_extract_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge artist extracts into the warehouse's artists: one current row per artist id."""
    return merge_into_warehouse(tables.artist_rows(spark, base_dir), run_database(spark, "upsert_artists"), "artists", merge_artists)


def withdraw_artist_extract_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge all artist extracts into the warehouse's artists, then withdraw the file with the last name."""
    rows, db = tables.artist_rows(spark, base_dir), run_database(spark, "withdraw_artists")
    current = merge_into_warehouse(rows, db, "artists", merge_artists)
    path = f"{spark.catalog.getDatabase(db).locationUri.rstrip('/')}/artists"
    changed = withdraw_artist_extract(rows, path, rows.agg(F.max("source_file")).first()[0])
    publish_merged(current, path, db, "artists")
    return changed


def upsert_tracks_by_extract_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge track extracts into the warehouse's tracks: one current row per track id."""
    return merge_into_warehouse(tables.track_rows(spark, base_dir), run_database(spark, "upsert_tracks"), "tracks", merge_tracks)


def upsert_features_by_extract_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge feature extracts into the warehouse's features: one current, typed row per track id."""
    return merge_into_warehouse(tables.feature_rows(spark, base_dir), run_database(spark, "upsert_features"), "features", merge_features)


def artist_history_scd2_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge artist extracts into a history and give each version's validity."""
    return merge_artist_history(tables.artist_rows(spark, base_dir), new_run_dir(spark, "artist_history"))


# ---------------------------------------------------------------- analyses of current data


def popularity_histogram(tracks: DataFrame) -> DataFrame:
    """Current tracks per popularity band of ten points (100 joins the 90 band)."""
    p = F.col("track_popularity")
    bucket = F.when(p == 100, F.lit(90)).otherwise(F.floor(p / 10) * 10).cast("bigint")
    return tracks.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_tracks"),
        F.count(F.when(F.col("explicit"), True)).alias("n_explicit"),
    )


def _artist_genres(artists: DataFrame) -> DataFrame:
    return artists.select("id", "followers", F.array_distinct(genre_list("artist_genres")).alias("genres"))


def artist_genre_counts(artists: DataFrame) -> DataFrame:
    """Current artists and their total followers per listed genre."""
    exploded = _artist_genres(artists).select("id", "followers", F.explode("genres").alias("genre"))
    return exploded.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_artists"), F.sum("followers").alias("total_followers")
    )


def genre_cooccurrence(artists: DataFrame) -> DataFrame:
    """Pairs of genres listed together, counted over current artists.

    Pairs are formed inside each artist's own (short) genre list with array
    functions; nothing is paired across rows.
    """
    g = F.array_sort(F.col("genres"))
    pairs = F.flatten(
        F.transform(
            g,
            lambda x, i: F.transform(
                F.slice(g, i + 2, F.greatest(F.size(g) - i - 1, F.lit(0))),
                lambda y: F.struct(x.alias("genre_a"), y.alias("genre_b")),
            ),
        )
    )
    exploded = _artist_genres(artists).where(F.size("genres") >= 2).select(F.explode(pairs).alias("p"))
    return exploded.groupBy("p.genre_a", "p.genre_b").agg(F.count(F.lit(1)).alias("n_artists"))


def _magnitude_bucket(c: F.Column, per_doubling: int = 16) -> F.Column:
    """A bucket that never decreases as the value grows: 16 buckets per doubling
    of the absolute value, negative values mirrored below zero."""
    mag = F.floor(F.log2(F.abs(c).cast("double") + 1.0) * per_doubling)
    return F.when(c < 0, -1 - mag).otherwise(mag).cast("int")


def artist_rank_in_genre(artists: DataFrame) -> DataFrame:
    """Rank of each current artist by followers within its main genre.

    rank = 1 + artists of the genre with strictly more followers. Counts are
    taken per distinct (genre, followers) value and split by magnitude bucket:
    the artists in higher buckets come from a running sum over a genre's
    bucket totals (a few hundred rows at most), the ones above in the same
    bucket from a running sum inside (genre, bucket). A genre holding most
    artists is thus spread over many tasks.
    """
    rows = artists.where(F.col("genre_0").isNotNull() & F.col("followers").isNotNull()).select(
        F.col("genre_0").alias("genre"), "id", "followers"
    )
    levels = rows.groupBy("genre", "followers").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "bucket", _magnitude_bucket(F.col("followers"))
    )
    totals = levels.groupBy("genre", "bucket").agg(F.sum("n").alias("bucket_n"))
    higher_buckets = Window.partitionBy("genre").orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    above_bucket = totals.select(
        "genre", "bucket", F.coalesce(F.sum("bucket_n").over(higher_buckets), F.lit(0)).alias("above_bucket")
    )
    higher_in_bucket = Window.partitionBy("genre", "bucket").orderBy(F.desc("followers")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    within = levels.select(
        "genre", "bucket", "followers", F.coalesce(F.sum("n").over(higher_in_bucket), F.lit(0)).alias("above_within")
    )
    ranks = within.join(above_bucket, ["genre", "bucket"]).select(
        "genre", "followers", (F.col("above_bucket") + F.col("above_within") + 1).cast("bigint").alias("genre_rank")
    )
    return rows.join(ranks, ["genre", "followers"]).select("genre", "id", "followers", "genre_rank")


def audio_popularity_correlation(tracks: DataFrame, features: DataFrame) -> DataFrame:
    """Pearson correlation of current popularity with each audio measure.

    All nine correlations, pair counts and variances come from one aggregate
    over the joined current rows.
    """
    t = tracks.select("id", F.col("track_popularity").cast("double").alias("pop"))
    joined = t.join(features.select("id", *AUDIO_MEASURES), "id")
    aggs = []
    for m in AUDIO_MEASURES:
        both = F.col("pop").isNotNull() & F.col(m).isNotNull()
        x, y = F.when(both, F.col("pop")), F.when(both, F.col(m))
        aggs += [
            F.count(F.when(both, 1)).alias(f"{m}__n"),
            F.corr(x, y).alias(f"{m}__r"),
            F.var_pop(x).alias(f"{m}__vx"),
            F.var_pop(y).alias(f"{m}__vy"),
        ]
    one = joined.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(m).alias("feature"),
                    F.col(f"{m}__n").alias("n"),
                    F.when(
                        (F.col(f"{m}__n") >= 2) & (F.col(f"{m}__vx") > 0) & (F.col(f"{m}__vy") > 0),
                        F.col(f"{m}__r"),
                    ).alias("correlation"),
                )
                for m in AUDIO_MEASURES
            ]
        )
    ).alias("r")
    return one.select(rows).select("r.*")


def popularity_histogram_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current tracks per popularity band."""
    return popularity_histogram(current_tracks(tables.track_rows(spark, base_dir)))


def artist_genre_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current artists and followers per listed genre."""
    return artist_genre_counts(current_artists(tables.artist_rows(spark, base_dir)))


def genre_cooccurrence_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Genre pairs listed together by current artists."""
    return genre_cooccurrence(current_artists(tables.artist_rows(spark, base_dir)))


def artist_rank_in_genre_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Follower rank of current artists within their main genre."""
    return artist_rank_in_genre(current_artists(tables.artist_rows(spark, base_dir)))


def audio_popularity_correlation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of current popularity with each audio measure."""
    return audio_popularity_correlation(
        current_tracks(tables.track_rows(spark, base_dir)), current_features(tables.feature_rows(spark, base_dir))
    )
