"""The track fact as it was known when each album row was extracted.

Analyses over time go wrong if a track of March carries the popularity of December. Here
every state of an artist, track or feature row is valid from its extract until the next
one, and an album row meets the state that is valid at its own extract. An id that was
first extracted later counts with its first state, so that no album row is lost for
being early.

Each join has the id as its key and the validity as a further condition. Every album row
meets one state at most, and a frequent artist is split across tasks like in the plain fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.operators.clean import clean_albums, exact_distinct
from cadenza.operators.staging import ALBUMS, ARTISTS, TRACKS
from cadenza.operators.upsert import current_artists, current_features, current_tracks
from cadenza.plans.marts import fact_columns
from cadenza.sources import tables, warehouse

STATE = ("id", "extracted_at")


def with_validity(states: DataFrame) -> DataFrame:
    """Add ``valid_from`` and ``valid_to`` (exclusive) to states with an id and ``extracted_at``; NULL is open."""
    by_id = Window.partitionBy("id").orderBy("extracted_at")
    first = F.lag("extracted_at").over(by_id).isNull()
    return states.withColumns({"valid_from": F.when(~first, F.col("extracted_at")), "valid_to": F.lead("extracted_at").over(by_id)})


def _valid(side: str, at: Column) -> Column:
    start, end = F.col(f"{side}.valid_from"), F.col(f"{side}.valid_to")
    return (start.isNull() | (start <= at)) & (end.isNull() | (at < end))


def fact_tracks_as_of_extract(album_rows: DataFrame, track_rows: DataFrame, feature_rows: DataFrame, artist_rows: DataFrame) -> DataFrame:
    """The 42 fact columns and ``album_extracted_at``, one row per distinct album row whose track has features."""
    validity = ("valid_from", "valid_to")
    albums = clean_albums(exact_distinct(album_rows)).selectExpr(*ALBUMS, "extracted_at").alias("a")
    artists = with_validity(current_artists(artist_rows, STATE)).selectExpr(*ARTISTS, *validity).alias("r")
    tracks = with_validity(current_tracks(track_rows, STATE)).selectExpr(*TRACKS, *validity).alias("t")
    features = with_validity(current_features(feature_rows, STATE)).alias("f")
    at = F.col("a.extracted_at")
    joined = (
        albums.join(artists, (F.col("r.id") == F.col("a.artist_id")) & _valid("r", at), "left")
        .join(tracks, (F.col("t.id") == F.col("a.track_id")) & _valid("t", at))
        .join(features, (F.col("f.id") == F.col("a.track_id")) & _valid("f", at))
    )
    return joined.select(*fact_columns(), at.alias("album_extracted_at"))


def fact_tracks_as_of_extract_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the fact as of each album row's extract and store it, fully rebuilt."""
    names = ("album_rows", "track_rows", "feature_rows", "artist_rows")
    fact = fact_tracks_as_of_extract(*[tables.read_table(spark, base_dir, name) for name in names])
    return warehouse.as_table(fact, warehouse.run_database(spark, "fact_as_of"), "facts_tracks_as_of_extract")
