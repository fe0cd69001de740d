"""Readers of the raw extract tables (one Parquet data set per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.schemas import RAW_TABLES


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; projections and filters reach the scan."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_raw(spark: SparkSession, base_dir: str, entity: str) -> DataFrame:
    """Raw extract rows of one entity (albums, artists, tracks, features)."""
    return read_table(spark, base_dir, RAW_TABLES[entity])


def album_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw album rows (one per track slot on an album)."""
    return read_raw(spark, base_dir, "albums")


def artist_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw artist rows (one per artist per extract)."""
    return read_raw(spark, base_dir, "artists")


def track_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw track rows (one per track per extract)."""
    return read_raw(spark, base_dir, "tracks")


def feature_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw audio-feature rows (one per track per extract)."""
    return read_raw(spark, base_dir, "features")


def landing_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landing folder as a table: path, modification time, text."""
    return read_table(spark, base_dir, "landing_files")
