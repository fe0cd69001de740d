"""Tables that extracts are merged into, kept in buckets of their key.

A merge reads and rewrites only the buckets that receive rows. It writes them into a new
version folder and, once Spark has committed that, logs which buckets the version holds.
Readers take the newest logged copy of each bucket, so they never see half a merge, and a
merge that fails leaves the table as it was. Old versions are not deleted.

``publish_merged`` gives the table a name in the catalog. The name is switched to the new
version in one step after each merge.

One writer at a time may merge into a table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cadenza.sources.lake import new_version

#: Buckets of a new table. More of them let a small merge leave more of a large table alone.
BUCKETS = 16

_LOG = "_buckets"


def _newest_buckets(spark: SparkSession, path: str) -> tuple[int | None, dict[int, str]]:
    """How many buckets the table is cut into, and the folder of each that holds rows."""
    try:
        log = spark.read.schema("version string, bucket int, buckets int, emptied boolean").json(f"{path}/{_LOG}")
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None, {}
        raise
    rows = log.groupBy("bucket", "buckets").agg(F.max("version").alias("version"), F.max_by("emptied", "version").alias("emptied")).collect()
    held = {r["bucket"]: f"{path}/{r['version']}/bucket={r['bucket']}" for r in rows if not r["emptied"]}
    return (rows[0]["buckets"] if rows else None), held


def read_merged(spark: SparkSession, path: str) -> DataFrame | None:
    """The table's rows, or None before the first merge that brought any."""
    _, folders = _newest_buckets(spark, path)
    return spark.read.parquet(*folders.values()) if folders else None


def publish_merged(rows: DataFrame, path: str, db: str, name: str) -> DataFrame:
    """Let every session read the table at ``path`` as ``db.name``. ``rows`` has the table's columns and types."""
    spark = rows.sparkSession
    _, folders = _newest_buckets(spark, path)
    held = ",".join(folder.removeprefix(f"{path}/") for folder in folders.values())
    columns = ", ".join(f"`{f.name}`" if held else f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in rows.schema)
    spark.sql(f"CREATE OR REPLACE VIEW {db}.{name} AS SELECT {columns} " + (f"FROM parquet.`{path}/{{{held}}}`" if held else "WHERE false"))
    return spark.table(f"{db}.{name}")


def merge_rows(
    incoming: DataFrame, path: str, key: str, reduce_fn: Callable[[DataFrame], DataFrame], buckets: int = BUCKETS
) -> DataFrame:
    """Merge ``incoming`` into the table at ``path`` and return the whole table.

    ``reduce_fn`` turns the old and new rows of some keys into the rows to keep. It must
    return the columns it is given, and treat each key by itself. If it depends neither on
    the order of rows nor on repeats, extracts may arrive in any order and more than once.
    ``buckets`` counts for the first merge only.
    """
    spark = incoming.sparkSession
    cut_into, folders = _newest_buckets(spark, path)
    buckets = cut_into or buckets
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    # Rows for a new table are not computed twice: which buckets they reach is seen once they are written.
    touched = sorted(r["bucket"] for r in incoming.select(bucket.alias("bucket")).distinct().collect()) if folders else []
    if touched or not folders:
        stored = [folders[b] for b in touched if b in folders]
        rows = incoming.unionByName(spark.read.parquet(*stored)) if stored else incoming
        version = new_version()
        # Rebalancing splits a large bucket over several tasks and joins small ones into one.
        kept = reduce_fn(rows).withColumn("bucket", bucket).hint("rebalance", F.col("bucket"))
        kept.write.partitionBy("bucket").parquet(f"{path}/{version}")
        # A bucket whose rows were all dropped has no files.
        files = spark.read.schema(kept.schema).parquet(f"{path}/{version}").inputFiles()
        written = {int(folder.removeprefix("bucket=")) for file in files if (folder := file.rsplit("/", 2)[-2]).startswith("bucket=")}
        if logged := sorted(written.union(touched)):
            held = F.inline(F.array(*[F.struct(F.lit(b).alias("bucket"), F.lit(b not in written).alias("emptied")) for b in logged]))
            log = spark.range(0, 1, 1, 1).select(F.lit(version).alias("version"), F.lit(buckets).alias("buckets"), held)
            log.write.mode("append").json(f"{path}/{_LOG}")
    table = read_merged(spark, path)
    return spark.createDataFrame([], incoming.schema) if table is None else table
