"""Who is credited on which album track, with names resolved to artist ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions import name_key
from cadenza.operators.upsert import current_artists
from cadenza.sources import tables, warehouse


def track_credits(album_rows: DataFrame, artist_rows: DataFrame) -> DataFrame:
    """One row per credit: album, track, position (0 is the main artist), name as written and artist id.

    A main artist has the id of its album row, if that artist is known. Everyone else is
    found by name, whatever its case and spacing, and only if no second artist has that name.
    """
    names = F.array(*[f"artist_{i}" for i in range(12)])
    credits = (
        album_rows.where("track_id IS NOT NULL")
        .select("album_id", "track_id", "artist_id", F.posexplode(names).alias("position", "credited_name"))
        .where("credited_name IS NOT NULL")
        .withColumn("main_id", F.when(F.col("position") == 0, F.col("artist_id")))
        .drop("artist_id")
        .distinct()
    )
    known = artist_rows.where("id IS NOT NULL").select(F.col("id").alias("main_id"), F.col("id").alias("known_id")).distinct()
    artists = current_artists(artist_rows).where("name IS NOT NULL").select(name_key("name").alias("key"), "id")
    unique = artists.groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("named_id")).where("n = 1").drop("n")
    # Names repeat on many rows; each is normalised once.
    spelled = credits.select("credited_name").distinct().withColumn("key", name_key("credited_name")).join(unique, "key").drop("key")
    resolved = credits.join(known, "main_id", "left").join(spelled, "credited_name", "left")
    return resolved.select("album_id", "track_id", "position", "credited_name", F.coalesce("known_id", "named_id").alias("artist_id")).distinct()


def track_credits_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the credits over the raw tables and store them, fully rebuilt."""
    credits = track_credits(tables.album_rows(spark, base_dir), tables.artist_rows(spark, base_dir))
    return warehouse.as_table(credits, warehouse.run_database(spark, "track_credits"), "track_credits")
