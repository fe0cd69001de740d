"""Albums that share most of their tracks: reissues, deluxe editions, repackaged releases.

Tracks are numbered first, the rarest of an album first in its list, so that all later steps
move short numbers instead of ids. Albums with the same tracks are folded into one set, so
that thousands of copies of one single cost one row. Two different sets overlap enough only
if they share one of their rarer tracks, so each set is filed under those alone and never
meets all others that hold the same hit. How many tracks count as rare depends on both
sizes, hence sets are filed once for every size that could match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.session import new_run_dir
from cadenza.sources import tables


def _size_class(n: Column) -> Column:
    """The number with only its first four binary digits kept: exact below 16, within an eighth above."""
    return F.call_function("shiftleft", F.call_function("shiftright", n, _spare(n)), _spare(n))


def _spare(n: Column) -> Column:
    return F.greatest(F.length(F.bin(n)) - 4, F.lit(0))


def _numbered_tracks(album_rows: DataFrame) -> DataFrame:
    """Distinct ``album_id`` and ``track``, a struct of the number of albums that the track is on
    and a number of its own.

    A track's number is the place of its first row among the sorted rows of its partition, so a
    task that runs again gives the same numbers.
    """
    listed = album_rows.where("album_id IS NOT NULL AND track_id IS NOT NULL").select("album_id", "track_id")
    placed = listed.repartition("track_id").distinct().sortWithinPartitions("track_id").withColumn("place", F.monotonically_increasing_id())
    of_track = Window.partitionBy("track_id")
    return placed.select("album_id", F.struct(F.count("*").over(of_track).alias("n_albums"), F.min("place").over(of_track).alias("number")).alias("track"))


def track_sets(album_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every album with its ``tracks`` as numbers, rarest first, and the distinct sets: ``tracks``, a number
    ``set``, the smallest ``album_id`` that has them and ``n_albums``. All tracks of an album are held in one row.

    Both are stored in the work folder, as each is read several times."""
    spark, folder = album_rows.sparkSession, new_run_dir(album_rows.sparkSession, "album_editions")
    ranked = _numbered_tracks(album_rows).groupBy("album_id").agg(F.sort_array(F.collect_list("track")).alias("ranked"))
    ranked.select("album_id", F.col("ranked.number").alias("tracks")).write.parquet(f"{folder}/albums")
    albums = spark.read.parquet(f"{folder}/albums")
    sets = albums.groupBy("tracks").agg(F.min("album_id").alias("album_id"), F.count("*").alias("n_albums"))
    sets.withColumn("set", F.monotonically_increasing_id()).write.parquet(f"{folder}/sets")
    return albums, spark.read.parquet(f"{folder}/sets")


def same_set(albums: DataFrame, sets: DataFrame) -> DataFrame:
    """The smallest other album with the same tracks, for albums that have one."""
    copied = sets.where("n_albums > 1").select("tracks", F.col("album_id").alias("first"))
    placed = albums.join(copied, "tracks").select("album_id", "first", F.size("tracks").cast("bigint").alias("n_shared"))
    second = placed.where("album_id <> first").groupBy("first").agg(F.min("album_id").alias("second"))
    closest = F.when(F.col("album_id") == F.col("first"), F.col("second")).otherwise(F.col("first"))
    return placed.join(second, "first").select("album_id", closest.alias("closest_album_id"), "n_shared", F.lit(1.0).alias("overlap"))


def _candidates(sets: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of sets that could overlap by a half, each once. One of the two belongs to a single album.

    Sets of sizes n and m overlap by a half only if they have (n + m) / 3 tracks in common.
    """
    n = F.col("n")
    sizes = F.array_distinct(F.transform(F.sequence(F.ceil(n / 2).cast("int"), n * 2), _size_class))
    needed = F.greatest(F.ceil((n + F.col("size")) / 3), F.ceil(n / 2)).cast("int")
    sized = sets.select("set", (F.col("n_albums") == 1).alias("alone"), "tracks", F.size("tracks").alias("n")).withColumn("own", _size_class(n))

    def filed(fits, names: tuple[str, ...]) -> DataFrame:
        """The sets under their rarer tracks, for the sizes of the other set that fit."""
        by_size = sized.withColumn("size", F.explode(F.filter(sizes, lambda size: fits(size, F.col("own")))))
        return by_size.select("set", "alone", "own", "size", F.explode(F.slice("tracks", 1, n - needed + 1))).toDF(*names)

    smaller = filed(lambda size, own: size >= own, ("a", "a_alone", "a_size", "b_size", "track"))
    larger = filed(lambda size, own: size <= own, ("b", "b_alone", "b_size", "a_size", "track"))
    once = (F.col("a_size") < F.col("b_size")) | (F.col("a") < F.col("b"))
    met = smaller.join(larger, ["track", "a_size", "b_size"]).where((F.col("a_alone") | F.col("b_alone")) & (F.col("a") != F.col("b")) & once)
    return met.select("a", "b").distinct()


def closest_set(sets: DataFrame) -> DataFrame:
    """The different set with the greatest overlap of at least a half, for sets that only one album has."""
    side = lambda name: sets.select(F.col("set").alias(name), F.struct("album_id", "n_albums", "tracks").alias(f"{name}_set"))
    shared = F.size(F.array_intersect("a_set.tracks", "b_set.tracks")).cast("bigint")
    measured = _candidates(sets).join(side("a"), "a").join(side("b"), "b").select(
        *[F.struct(f"{name}_set.album_id", f"{name}_set.n_albums").alias(name) for name in ("a", "b")],
        shared.alias("n_shared"),
        (F.size("a_set.tracks") + F.size("b_set.tracks") - shared).alias("n_either"),
    )
    both_ways = F.inline(F.array(F.struct(F.col("a").alias("one"), F.col("b").alias("other")), F.struct(F.col("b").alias("one"), F.col("a").alias("other"))))
    close = measured.where("2 * n_shared >= n_either").select("n_shared", (F.col("n_shared") / F.col("n_either")).alias("overlap"), both_ways)
    best = F.min(F.struct((-F.col("overlap")).alias("minus"), F.col("other.album_id").alias("other"), "n_shared")).alias("best")
    found = close.where("one.n_albums = 1").groupBy(F.col("one.album_id").alias("album_id")).agg(best)
    return found.select("album_id", F.col("best.other").alias("closest_album_id"), "best.n_shared", (-F.col("best.minus")).alias("overlap"))


def album_editions(album_rows: DataFrame) -> DataFrame:
    """For each album the other one with the greatest overlap of at least a half, the smallest id on ties."""
    albums, sets = track_sets(album_rows)
    return same_set(albums, sets).unionByName(closest_set(sets))


def album_editions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closest other edition of each album, over the album rows."""
    return album_editions(tables.album_rows(spark, base_dir))
