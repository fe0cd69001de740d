"""The featured-credit graph: artist names linked when one features another.

Nodes are names as written in artist_0..artist_11 of album rows; every row
links its main artist (artist_0) with each credited guest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.communities import communities
from cadenza.operators.graph import connected_components, pagerank
from cadenza.sources import tables

GUESTS = [f"artist_{i}" for i in range(1, 12)]


def credit_nodes(album_rows: DataFrame) -> DataFrame:
    """Every distinct non-NULL name credited in artist_0..artist_11."""
    names = F.array(*[F.col(f"artist_{i}") for i in range(12)])
    return album_rows.select(F.explode(F.filter(names, lambda n: n.isNotNull())).alias("node")).distinct()


def credit_edges(album_rows: DataFrame) -> DataFrame:
    """(main, guest) pairs, one per credit, distinct."""
    guests = F.array(*[F.col(c) for c in GUESTS])
    return (
        album_rows.where(F.col("artist_0").isNotNull())
        .select(F.col("artist_0").alias("src"), F.explode(F.filter(guests, lambda g: g.isNotNull())).alias("dst"))
        .distinct()
    )


def collaboration_components(album_rows: DataFrame) -> DataFrame:
    """Each name, its component (smallest connected name) and the component's size."""
    comps = connected_components(credit_nodes(album_rows), credit_edges(album_rows))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select(F.col("node").alias("name"), "component", "size")


def weighted_credits(album_rows: DataFrame) -> DataFrame:
    """(src guest, dst main artist, weight) with the number of distinct tracks that have this credit."""
    guests = F.array(*[F.col(c) for c in GUESTS])
    credits = album_rows.where(F.col("artist_0").isNotNull()).select(
        F.explode(F.filter(guests, lambda g: g.isNotNull())).alias("src"),
        F.col("artist_0").alias("dst"),
        "track_id",
    )
    return credits.groupBy("src", "dst").agg(
        F.greatest(F.countDistinct("track_id"), F.lit(1)).cast("double").alias("weight")
    )


def artist_communities(album_rows: DataFrame) -> DataFrame:
    """Each credited name with a guest or host, its community (named by its first member) and the community's size.

    Nearly all artists are connected somehow; these groups credit each other more than outsiders.
    """
    found = communities(weighted_credits(album_rows))
    sizes = found.groupBy("community").agg(F.count(F.lit(1)).alias("size"))
    return found.join(sizes, "community").select(F.col("node").alias("name"), "community", "size")


def collaboration_rank(album_rows: DataFrame) -> DataFrame:
    """PageRank of names where a guest credit passes rank to the main artist,
    weighted by the number of distinct tracks with that credit."""
    ranks = pagerank(weighted_credits(album_rows))
    # A distributed (range-partitioned) sort, most influential first.
    return ranks.select(F.col("node").alias("name"), "pagerank").orderBy(F.desc("pagerank"), F.asc("name"))


def collaboration_components_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collaboration circles over the album rows."""
    return collaboration_components(tables.album_rows(spark, base_dir))


def collaboration_rank_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank of credited names over the album rows."""
    return collaboration_rank(tables.album_rows(spark, base_dir))


def artist_communities_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Communities of artists over the album rows."""
    return artist_communities(tables.album_rows(spark, base_dir))
