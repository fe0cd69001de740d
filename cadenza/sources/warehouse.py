"""Warehouse tables, views and model materialisation in the Spark catalog.

Tables are external Parquet tables over immutable version folders: a load
writes a new folder, then drops the old catalog entry and creates the table
over the new folder. Dropping an external table removes no files, so readers
of the previous version are never cut off, and a failed load leaves the old
table in place.

Clustered tables are range-partitioned on their cluster keys and sorted
within each partition, so every file is sorted and the key ranges of files do
not overlap; readers can skip files by Parquet min/max statistics.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def run_database(spark: SparkSession, job: str) -> str:
    """A new database for one run of a job, at a fresh folder of the shared
    work area; returns its name."""
    from cadenza.session import new_run_dir

    folder = new_run_dir(spark, job)
    db = f"{job}_{folder.rsplit('-', 1)[-1]}"
    ensure_database(spark, db, folder)
    return db


def ensure_database(spark: SparkSession, db: str, location: str) -> None:
    """Create the database at an explicit location if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")


def _location(spark: SparkSession, db: str) -> str:
    return spark.catalog.getDatabase(db).locationUri.rstrip("/")


def cluster(df: DataFrame, keys: Sequence[str], tiebreak: Sequence[str] = ()) -> DataFrame:
    """Range-partition on the keys and sort each partition by them.

    With only the cluster keys, every key value lands in one file, so file
    ranges are disjoint but the number of files is capped by the number of
    distinct key values. ``tiebreak`` columns extend the range key so that a
    very large table spreads one key value over several files (their ranges
    then touch at that value) while each file stays sorted.
    """
    if not keys:
        return df
    range_keys = [*keys, *tiebreak]
    return df.repartitionByRange(*range_keys).sortWithinPartitions(*range_keys)


def load_table(
    df: DataFrame, db: str, name: str, cluster_by: Sequence[str] = (), tiebreak: Sequence[str] = ()
) -> DataFrame:
    """Drop and recreate ``db.name`` with the rows of ``df``, clustered on
    ``cluster_by`` when given. Returns the table as read from the catalog."""
    spark = df.sparkSession
    folder = f"{_location(spark, db)}/{name}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    cluster(df, cluster_by, tiebreak).write.mode("errorifexists").parquet(folder)
    return _recreate(df, db, name, folder)


def _recreate(df: DataFrame, db: str, name: str, folder: str) -> DataFrame:
    """Point ``db.name`` at a folder of files that hold rows like those of ``df``."""
    spark, qualified = df.sparkSession, f"{db}.{name}"
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    spark.catalog.createTable(qualified, path=folder, source="parquet", schema=df.schema)
    return spark.table(qualified)


def load_tables(df: DataFrame, db: str, part: str, names: dict[str, str]) -> None:
    """Drop and recreate several tables of ``db`` in one write. ``names`` gives the table for each value of the
    column ``part``, which the tables don't hold."""
    folder = f"{_location(df.sparkSession, db)}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    # Values may be too long or too odd for the name of a folder.
    df.withColumn(part, F.sha2(part, 256)).write.partitionBy(part).parquet(folder)
    for value, name in names.items():
        _recreate(df.drop(part), db, name, f"{folder}/{part}={hashlib.sha256(value.encode()).hexdigest()}")


def as_table(df: DataFrame, db: str, name: str) -> DataFrame:
    """Publish a model as a fully rebuilt table."""
    return load_table(df, db, name)


def as_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model as a (session) view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_view(spark: SparkSession, db: str, name: str, table: str, columns: Sequence[str]) -> DataFrame:
    """Publish SQL ``columns`` of ``db.table`` as a view that the catalog keeps for every session."""
    spark.sql(f"CREATE OR REPLACE VIEW {db}.{name} AS SELECT {', '.join(columns)} FROM {db}.{table}")
    return spark.table(f"{db}.{name}")


def source(spark: SparkSession, db: str, name: str) -> DataFrame:
    """Read a warehouse table by its logical name."""
    return spark.table(f"{db}.{name}")
