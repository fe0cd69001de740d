"""The catalogue as it was known at the end of each month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.operators.upsert import latest_per_key
from cadenza.plans.quality import utc_day
from cadenza.sources import tables

NEWEST = [("extracted_at", "desc"), ("source_file", "desc")]


def _month() -> Column:
    return F.trunc(utc_day("extracted_at"), "month")


def _changes(rows: DataFrame, value: str, order: list[tuple[str, str]]) -> DataFrame:
    """Per month, how the number of ids, the sum of their current ``value`` and the number of values change.

    An id counts from its first month; each month's newest row replaces the one before.
    """
    dated = rows.where("id IS NOT NULL AND extracted_at IS NOT NULL").withColumn("key", F.struct("id", _month().alias("month")))
    newest = latest_per_key(dated, "key", order, ("key", value)).select("key.*", F.col(value).alias("value"))
    earlier = Window.partitionBy("id").orderBy("month")
    steps = newest.select("month", "value", F.lag("value").over(earlier).alias("old"), F.row_number().over(earlier).alias("nth"))
    zero = F.lit(0).cast("bigint")
    return steps.groupBy("month").agg(
        F.count_if(F.col("nth") == 1).alias("ids"),
        F.sum(F.coalesce("value", zero) - F.coalesce("old", zero)).alias("total"),
        (F.count("value") - F.count("old")).alias("known"),
    )


def catalogue_by_month_end(album_rows: DataFrame, artist_rows: DataFrame, track_rows: DataFrame) -> DataFrame:
    """Albums, artists, tracks and mean popularity known at each month's end.

    Only changes per month are summed up, so no month reads the rows of the months before it.
    """
    months = [rows.where("extracted_at IS NOT NULL").select(_month().alias("month")).distinct() for rows in (album_rows, artist_rows, track_rows)]
    first_seen = album_rows.where("album_id IS NOT NULL AND extracted_at IS NOT NULL").groupBy("album_id").agg(F.min("extracted_at").alias("extracted_at"))
    changes = {
        "albums": first_seen.groupBy(_month().alias("month")).agg(F.count("*").alias("ids")),
        "artists": _changes(artist_rows, "artist_popularity", NEWEST),
        "tracks": _changes(track_rows, "track_popularity", [*NEWEST, ("track_popularity", "desc")]),
    }
    named = [df.select("month", *[F.col(c).alias(f"{name}_{c}") for c in df.columns if c != "month"]) for name, df in changes.items()]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [*months, *named])
    # One row per month is left, so a single task can run through them.
    monthly = stacked.groupBy("month").agg(*[F.sum(c).alias(c) for c in stacked.columns if c != "month"])
    so_far = lambda c: F.coalesce(F.sum(c).over(Window.orderBy("month")), F.lit(0))
    mean = lambda name: F.try_divide(so_far(f"{name}_total"), so_far(f"{name}_known")).cast("double")
    return monthly.select(
        "month",
        so_far("albums_ids").alias("n_albums"),
        so_far("artists_ids").alias("n_artists"),
        so_far("tracks_ids").alias("n_tracks"),
        mean("artists").alias("avg_artist_popularity"),
        mean("tracks").alias("avg_track_popularity"),
    )


def catalogue_by_month_end_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size and mean popularity of the catalogue at each month's end."""
    return catalogue_by_month_end(tables.album_rows(spark, base_dir), tables.artist_rows(spark, base_dir), tables.track_rows(spark, base_dir))
