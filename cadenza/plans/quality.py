"""Data-quality reports over the raw extracts: broken references, validation
failures, count mismatches, NULL profiles and extract volumes.

Reference checks aggregate the big side first and then anti-join on the same
key, so the aggregate's partitioning is reused by the join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.clean import clean_features
from cadenza.operators.validate import album_rules, feature_rules, split_by_rules
from cadenza.sources import tables, warehouse
from cadenza.schemas import RAW_TABLES


def orphan_album_tracks(album_rows: DataFrame, track_rows: DataFrame) -> DataFrame:
    """Track ids on album rows that have no track row."""
    per_track = (
        album_rows.where(F.col("track_id").isNotNull())
        .groupBy("track_id")
        .agg(F.countDistinct("album_id").alias("n_albums"), F.count(F.lit(1)).alias("n_rows"))
    )
    known = track_rows.where(F.col("id").isNotNull()).select("id")
    return per_track.join(known, per_track["track_id"] == known["id"], "left_anti")


def unknown_artist_albums(album_rows: DataFrame, artist_rows: DataFrame) -> DataFrame:
    """Main-artist ids on album rows with no artist row."""
    per_artist = (
        album_rows.where(F.col("artist_id").isNotNull())
        .groupBy("artist_id")
        .agg(
            F.countDistinct("album_id").alias("n_albums"),
            F.count(F.lit(1)).alias("n_rows"),
            F.min("artist_0").alias("any_name"),
        )
    )
    known = artist_rows.where(F.col("id").isNotNull()).select("id")
    return per_artist.join(known, per_artist["artist_id"] == known["id"], "left_anti")


def tracks_without_features(track_rows: DataFrame, feature_rows: DataFrame, album_rows: DataFrame) -> DataFrame:
    """Track ids with no feature row, and whether an album lists them."""
    ids = track_rows.where(F.col("id").isNotNull()).select("id").distinct()
    featured = feature_rows.where(F.col("id").isNotNull()).select(F.col("id").alias("fid"))
    missing = ids.join(featured, ids["id"] == featured["fid"], "left_anti")
    on_album = album_rows.where(F.col("track_id").isNotNull()).select("track_id").distinct()
    joined = missing.join(on_album, missing["id"] == on_album["track_id"], "left")
    return joined.select("id", F.col("track_id").isNotNull().alias("on_album"))


def album_track_count_mismatch(album_rows: DataFrame) -> DataFrame:
    """Albums whose rows disagree with their stated track count."""
    agg = album_rows.groupBy("album_id").agg(
        F.max("total_tracks").alias("stated_total"),
        F.min("total_tracks").alias("min_stated"),
        F.countDistinct("track_number").alias("n_track_numbers"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    differs = ~F.col("n_track_numbers").eqNullSafe(F.col("stated_total")) | ~F.col("min_stated").eqNullSafe(
        F.col("stated_total")
    )
    return agg.where(differs)


def duration_mismatch_tracks(album_rows: DataFrame, feature_rows: DataFrame) -> DataFrame:
    """Tracks whose album length and feature length differ by over a second."""
    albums = (
        album_rows.where(F.col("track_id").isNotNull() & F.col("duration_ms").isNotNull())
        .groupBy("track_id")
        .agg(F.min("duration_ms").alias("album_min_ms"), F.max("duration_ms").alias("album_max_ms"))
    )
    features = (
        feature_rows.where(F.col("id").isNotNull() & F.col("duration_ms").isNotNull())
        .groupBy(F.col("id").alias("fid"))
        .agg(F.min("duration_ms").alias("feature_min_ms"), F.max("duration_ms").alias("feature_max_ms"))
    )
    joined = albums.join(features, albums["track_id"] == features["fid"], "inner")
    far = ((F.col("album_max_ms") - F.col("feature_min_ms")) > 1000) | (
        (F.col("feature_max_ms") - F.col("album_min_ms")) > 1000
    )
    return joined.where(far).select("track_id", "album_min_ms", "album_max_ms", "feature_min_ms", "feature_max_ms")


def column_null_profile(named_tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and NULLs of every column of every table.

    One aggregate per table counts the rows and the non-NULL values of all its
    columns in a single scan; the one-row result is then unpivoted.
    """
    parts = []
    for table_name, df in named_tables.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("__rows"),
            *[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)],
        )
        rows = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c.lower()).alias("column_name"),
                        (F.col("__rows") - F.col(f"c{i}")).alias("n_null"),
                    )
                    for i, c in enumerate(df.columns)
                ]
            )
        ).alias("r")
        parts.append(
            counts.select(F.lit(table_name).alias("table_name"), F.col("__rows").alias("n_rows"), rows).select(
                "table_name", "r.column_name", "n_rows", "r.n_null"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def utc_day(ts: str) -> F.Column:
    """Calendar day of a timestamp in UTC, independent of the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / micros_per_day).cast("int"))


def extract_volume_by_month(named_tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and distinct files per raw table and UTC calendar month of extraction."""
    parts = [
        df.select(
            F.lit(name).alias("table_name"),
            F.trunc(utc_day("extracted_at"), "month").alias("extract_month"),
            "source_file",
        )
        for name, df in named_tables.items()
    ]
    unioned = reduce(DataFrame.unionByName, parts)
    return unioned.groupBy("table_name", "extract_month").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("source_file").alias("n_files")
    )


def fact_load_reconciliation(album_rows: DataFrame, track_rows: DataFrame, feature_rows: DataFrame, artist_rows: DataFrame) -> DataFrame:
    """What became of each extract file's album rows in the fact: loaded, or lost for which reason.

    Repeated ids on the other side multiply fact rows, so they are counted first and the
    join itself never multiplies.
    """
    per_id = lambda rows, name: rows.where("id IS NOT NULL").groupBy("id").agg(F.count("*").alias(name))
    albums = album_rows.groupBy("source_file", "track_id", "artist_id").agg(F.count("*").alias("n"))
    for rows, key, name in ((track_rows, "track_id", "tracks"), (feature_rows, "track_id", "features"), (artist_rows, "artist_id", "artists")):
        albums = albums.join(per_id(rows, name).withColumnRenamed("id", key), key, "left")
    n, lost = F.col("n"), lambda condition: F.sum(F.when(F.expr(condition), F.col("n")).otherwise(0))
    return albums.groupBy("source_file").agg(
        F.sum(n).alias("n_rows"),
        lost("track_id IS NULL").alias("n_no_track_id"),
        lost("track_id IS NOT NULL AND tracks IS NULL").alias("n_unknown_track"),
        lost("tracks IS NOT NULL AND features IS NULL").alias("n_no_features"),
        lost("tracks IS NOT NULL AND features IS NOT NULL").alias("n_loaded"),
        F.coalesce(F.sum(n * F.col("tracks") * F.col("features") * F.coalesce("artists", F.lit(1))), F.lit(0)).alias("n_fact_rows"),
    )


# ---------------------------------------------------------------- jobs


def fact_load_reconciliation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Album rows of each extract file by what became of them in the fact."""
    return fact_load_reconciliation(
        tables.album_rows(spark, base_dir), tables.track_rows(spark, base_dir), tables.feature_rows(spark, base_dir), tables.artist_rows(spark, base_dir)
    )


def orphan_album_tracks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Album-listed track ids without a track row."""
    return orphan_album_tracks(tables.album_rows(spark, base_dir), tables.track_rows(spark, base_dir))


def unknown_artist_albums_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main-artist ids on album rows without an artist row."""
    return unknown_artist_albums(tables.album_rows(spark, base_dir), tables.artist_rows(spark, base_dir))


def tracks_without_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Track ids without a feature row, and whether an album lists them."""
    return tracks_without_features(
        tables.track_rows(spark, base_dir), tables.feature_rows(spark, base_dir), tables.album_rows(spark, base_dir)
    )


def album_track_count_mismatch_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Albums whose rows disagree with their stated track count."""
    return album_track_count_mismatch(tables.album_rows(spark, base_dir))


def duration_mismatch_tracks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracks whose album and feature lengths differ by over a second."""
    return duration_mismatch_tracks(tables.album_rows(spark, base_dir), tables.feature_rows(spark, base_dir))


def column_null_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and NULLs of every column of the five raw tables."""
    names = [*RAW_TABLES.values(), "landing_files"]
    return column_null_profile({n: tables.read_table(spark, base_dir, n) for n in names})


def extract_volume_by_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and files per raw table and extraction month."""
    return extract_volume_by_month({n: tables.read_table(spark, base_dir, n) for n in RAW_TABLES.values()})


def quarantine_feature_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate feature rows: passing rows go, cleaned, to the clean features
    table; failing rows with their reasons to a quarantine table."""
    rows = tables.feature_rows(spark, base_dir)
    passing, failing = split_by_rules(rows, feature_rules())
    db = warehouse.run_database(spark, "quarantine_features")
    warehouse.load_table(clean_features(passing), db, "features_clean")
    stored = warehouse.load_table(failing, db, "features_quarantine")
    return stored.select("id", "source_file", "extracted_at", "key", "mode", "reasons")


def validate_album_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate album rows and store every failing row with its reasons."""
    _, failing = split_by_rules(tables.album_rows(spark, base_dir), album_rules())
    db = warehouse.run_database(spark, "validate_albums")
    stored = warehouse.load_table(failing, db, "albums_quarantine")
    return stored.select("album_id", "track_number", "track_id", "release_date", "source_file", "reasons")


def dedupe_album_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove exact repeated album rows and write the de-duplicated table."""
    rows = tables.album_rows(spark, base_dir)
    db = warehouse.run_database(spark, "dedupe_albums")
    return warehouse.load_table(rows.dropDuplicates(), db, "albums_dedup")

