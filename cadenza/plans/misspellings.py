"""Suggest the artist meant by credited names that no artist has.

Two names are at most two single-character edits apart only if one of three equal parts
of the artist's name stands unchanged in the credited name, shifted by two places at most.
So the parts of all artist names are indexed by name length and place, the credited name
looks up its substrings there, and only names that share a part are compared. No pair
within that distance is missed, and a name of any length makes a bounded number of lookups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions import name_key
from cadenza.operators.upsert import current_artists
from cadenza.sources import tables

MAX_EDITS = 2


def _part_start(length: Column, part: Column | int) -> Column:
    """Where a part of a name begins (from 0), the name being cut into one part more than there may be edits."""
    return F.floor(length * part / (MAX_EDITS + 1)).cast("int")


def _with_parts(names: DataFrame, name: str) -> DataFrame:
    """``length``, ``part`` and ``text`` of all parts of each name."""
    parts = names.withColumn("length", F.char_length(name)).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(MAX_EDITS))))
    start, end = _part_start(F.col("length"), F.col("part")), _part_start(F.col("length"), F.col("part") + 1)
    return parts.select(name, "length", "part", F.substring(name, start + 1, end - start).alias("text"))


def _with_lookups(names: DataFrame, name: str) -> DataFrame:
    """The same columns for every part that a name within reach could have in common with this one."""
    size, edits = F.char_length(name), F.lit(MAX_EDITS)
    lengths = names.withColumn("length", F.explode(F.sequence(F.greatest(size - edits, F.lit(0)), size + edits)))
    parts = lengths.withColumn("part", F.explode(F.sequence(F.lit(0), edits)))
    start, end = _part_start(F.col("length"), F.col("part")), _part_start(F.col("length"), F.col("part") + 1)
    shifted = parts.withColumn("at", F.explode(F.sequence(F.greatest(start - edits, F.lit(0)), start + edits))).withColumn("wide", end - start)
    within = shifted.where(F.col("at") + F.col("wide") <= size)
    return within.select(name, "length", "part", F.substring(name, F.col("at") + 1, F.col("wide")).alias("text")).distinct()


def nearest_names(unmatched: DataFrame, known: DataFrame) -> DataFrame:
    """``credited_key``, ``suggested_key`` and ``distance``: the nearest of ``known`` within reach, all of them if several are."""
    shared = _with_lookups(unmatched, "credited_key").join(_with_parts(known, "suggested_key"), ["length", "part", "text"])
    pairs = shared.select("credited_key", "suggested_key").distinct()
    near = pairs.withColumn("distance", F.levenshtein("credited_key", "suggested_key", MAX_EDITS)).where("distance >= 0")
    least = near.groupBy("credited_key").agg(F.min("distance").alias("distance"))
    return near.join(least, ["credited_key", "distance"]).select("credited_key", "suggested_key", "distance")


def suggest_misspelt_artists(album_rows: DataFrame, artist_rows: DataFrame) -> DataFrame:
    """One row per suggestion, with ``n_albums`` that credit the misspelt name. Case and spacing don't count."""
    names = F.array(*[f"artist_{i}" for i in range(12)])
    credits = album_rows.select("album_id", F.explode(names).alias("name")).where("name IS NOT NULL").distinct()
    keys = credits.select("name").distinct().withColumn("credited_key", name_key("name"))
    known = current_artists(artist_rows).where("name IS NOT NULL").select(name_key("name").alias("suggested_key")).distinct()
    unmatched = keys.join(known, F.col("credited_key") == F.col("suggested_key"), "left_anti")
    albums = credits.join(unmatched, "name").groupBy("credited_key").agg(F.countDistinct("album_id").alias("n_albums"))
    return nearest_names(albums.select("credited_key"), known).join(albums, "credited_key")


def suggest_misspelt_artists_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Suggestions for every credited name that no current artist has."""
    return suggest_misspelt_artists(tables.album_rows(spark, base_dir), tables.artist_rows(spark, base_dir))
