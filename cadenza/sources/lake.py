"""The Parquet lake: append-only data sets and fully refreshed data sets.

A refreshed data set is a folder of immutable snapshots. Each refresh writes a
new ``v-<sortable id>`` sub-folder and, only once Spark has committed it,
appends one line to the folder's ``_snapshots`` log. Readers take the newest
logged snapshot, so old content stays readable while a refresh runs and a
refresh that fails leaves the old content current. Nothing is deleted; old
snapshots can be expired by a retention job.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG = "_snapshots"
_LOG_SCHEMA = T.StructType(
    [T.StructField("version", T.StringType()), T.StructField("committed_at", T.TimestampType())]
)


def write_dataset(df: DataFrame, path: str) -> None:
    """Append the rows to an unpartitioned Parquet folder."""
    df.write.mode("append").parquet(path)


def new_version() -> str:
    """Name of a new version folder; later ones sort after earlier ones."""
    return f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _log_snapshot(spark: SparkSession, path: str, version: str) -> None:
    row = spark.createDataFrame([(version,)], "version string").select(
        "version", F.current_timestamp().alias("committed_at")
    )
    row.coalesce(1).write.mode("append").json(f"{path}/{_LOG}")


def replace_dataset(df: DataFrame, path: str) -> str:
    """Fully refresh the data set at ``path`` with ``df``; returns the folder
    of the new snapshot. The previous snapshot stays current until the write
    has committed."""
    version = new_version()
    folder = f"{path}/{version}"
    df.write.mode("errorifexists").parquet(folder)
    _log_snapshot(df.sparkSession, path, version)
    return folder


def current_snapshot(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest committed snapshot, or None when there is none."""
    try:
        log = spark.read.schema(_LOG_SCHEMA).json(f"{path}/{_LOG}")
        latest = log.agg(F.max("version").alias("v")).first()
    except Exception as exc:  # no log yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return f"{path}/{latest['v']}" if latest and latest["v"] else None


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read the current content of a refreshed data set."""
    folder = current_snapshot(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no committed snapshot under {path}")
    return spark.read.parquet(folder)


def register_external(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Register (or re-point) a catalog table over the current snapshot of a
    lake data set; the schema comes from the files."""
    folder = current_snapshot(spark, path) or path
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=folder, source="parquet")
    return spark.table(name)
