"""Cleaning and staging as jobs over the raw extract tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.operators.clean import clean_albums, clean_artists, clean_features
from cadenza.operators.staging import stg_albums, stg_artists, stg_features
from cadenza.sources import tables


def clean_albums_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Album rows cleaned: release date parsed, list and surplus columns dropped."""
    return clean_albums(tables.album_rows(spark, base_dir))


def clean_artists_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Artist rows cleaned: genre_5 and genre_6 dropped."""
    return clean_artists(tables.artist_rows(spark, base_dir))


def clean_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature rows cleaned: duration in seconds added, metadata columns dropped."""
    return clean_features(tables.feature_rows(spark, base_dir))


def stg_albums_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staging view of the cleaned album rows."""
    return stg_albums(clean_albums_job(spark, base_dir))


def stg_artists_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staging view of the cleaned artist rows."""
    return stg_artists(clean_artists_job(spark, base_dir))


def stg_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staging view of the cleaned feature rows, key and mode cast."""
    return stg_features(clean_features_job(spark, base_dir))
