"""Bring the stored fact up to date when extract files arrive, at the cost of the albums they touch.

An arriving file can change an album through its own rows, through one of its tracks or
through its main artist. Only the fact rows of such albums are built anew, from all
extracts of the tracks and artists on them, and only albums whose rows came out different
are written: into the buckets of the stored table that hold them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.plans.marts import current_fact_tracks
from cadenza.session import new_run_dir
from cadenza.sources import tables
from cadenza.sources.merged import merge_rows, read_merged

NAMES = ("album_rows", "track_rows", "feature_rows", "artist_rows")


def touched_albums(extracts: dict[str, DataFrame], files: Sequence[str]) -> DataFrame:
    """Distinct ``album_id`` whose fact rows the files could change."""
    arrived = {name: rows.where(F.col("source_file").isin(list(files))) for name, rows in extracts.items()}
    albums, by_key = extracts["album_rows"], []
    for name, key in (("track_rows", "track_id"), ("feature_rows", "track_id"), ("artist_rows", "artist_id")):
        by_key.append(albums.join(arrived[name].select(F.col("id").alias(key)).distinct(), key, "left_semi").select("album_id"))
    return reduce(DataFrame.union, by_key, arrived["album_rows"].select("album_id")).distinct()


def fact_of(extracts: dict[str, DataFrame], albums: DataFrame) -> DataFrame:
    """The current fact rows of some albums, reading only the tracks and artists on them."""
    rows = extracts["album_rows"].join(albums, "album_id", "left_semi")
    on_albums = lambda name, key: extracts[name].join(rows.select(F.col(key).alias("id")).distinct(), "id", "left_semi")
    return current_fact_tracks(rows, on_albums("track_rows", "track_id"), on_albums("feature_rows", "track_id"), on_albums("artist_rows", "artist_id"))


def row_digest(columns: Sequence[str]) -> list[Column]:
    """128 bits that stand for a row's values. Hashes pass over NULL, so where it stands is hashed as well."""
    values = [*columns, F.concat(*[F.isnull(c).cast("int").cast("string") for c in columns])]
    return [F.xxhash64(F.lit(seed), *values).alias(f"digest_{seed}") for seed in (1, 2)]


def store_fact(fact: DataFrame, table: str) -> None:
    """Store a whole fact at ``table``, in buckets of its albums."""
    merge_rows(fact.withColumn("fresh", F.lit(False)), table, "album_id", lambda rows: rows)


def refresh_fact(extracts: dict[str, DataFrame], table: str, files: Sequence[str]) -> DataFrame:
    """Update the fact stored at ``table`` for arriving files, which ``extracts`` already hold.

    Returns ``album_id``, ``n_removed`` and ``n_added`` of the albums whose rows changed; a
    changed row counts in both. A second run with the same files finds nothing to change.
    """
    spark, folder = extracts["album_rows"].sparkSession, new_run_dir(extracts["album_rows"].sparkSession, "refresh_fact")
    touched_albums(extracts, files).write.parquet(f"{folder}/albums")
    albums = spark.read.parquet(f"{folder}/albums")
    fact_of(extracts, albums).write.parquet(f"{folder}/fact")
    after, stored = spark.read.parquet(f"{folder}/fact"), read_merged(spark, table)
    digests = lambda fact, n: fact.select("album_id", *row_digest(after.columns), F.lit(n).alias("n"))
    signed = digests(after, 1)
    if stored is not None:
        signed = signed.unionByName(digests(stored, -1).join(albums, "album_id", "left_semi"))
    difference = signed.groupBy("album_id", "digest_1", "digest_2").agg(F.sum("n").alias("n")).where("n <> 0")
    changes = difference.groupBy("album_id").agg(F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("n_removed"), F.sum(F.greatest("n", F.lit(0))).alias("n_added"))
    changes.write.parquet(f"{folder}/changes")
    changes = spark.read.parquet(f"{folder}/changes")

    def replaced(rows: DataFrame) -> DataFrame:
        kept = rows.where("NOT fresh").join(changes, "album_id", "left_anti")
        return rows.where("fresh").unionByName(kept).withColumn("fresh", F.lit(False))

    merge_rows(after.join(changes, "album_id", "left_semi").withColumn("fresh", F.lit(True)), table, "album_id", replaced)
    return changes


def refresh_fact_incrementally_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the fact without the last track file and the last artist file, then let both arrive."""
    extracts = {name: tables.read_table(spark, base_dir, name) for name in NAMES}
    last = [extracts[name].agg(F.max("source_file")).first()[0] for name in ("track_rows", "artist_rows")]
    files, table = [f for f in last if f is not None], new_run_dir(spark, "stored_fact")
    store_fact(current_fact_tracks(*[extracts[name].where(~F.col("source_file").isin(files)) for name in NAMES]), table)
    return refresh_fact(extracts, table, files)
