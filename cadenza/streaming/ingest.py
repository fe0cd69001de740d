"""Continuous ingest of a landing folder, each file exactly once.

The file stream source lists the folder (metadata only: the binary-file
source reads no content when only path and time are selected), and its
checkpoint records which files each micro-batch took. Every micro-batch
routes its files, parses them with the batch CSV reader, cleans them and
appends them to the entity's lake folder. A batch folder counts only once
its id is recorded in the entity's commit log, and a replayed batch whose id
is already recorded is skipped, so stops and restarts neither lose nor
repeat files.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cadenza.plans.ingest import parse_entity
from cadenza.schemas import ENTITIES
from cadenza.sources import csv

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_COMMITS = "_commits"
_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("stream", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("folder", T.StringType()),
        T.StructField("files", T.LongType()),
    ]
)


def _committed(spark: SparkSession, entity_path: str) -> DataFrame | None:
    try:
        return spark.read.schema(_COMMIT_SCHEMA).json(f"{entity_path}/{_COMMITS}")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def _already_applied(spark: SparkSession, entity_path: str, stream: str, batch_id: int) -> bool:
    log = _committed(spark, entity_path)
    return log is not None and log.where((F.col("stream") == stream) & (F.col("batch_id") == batch_id)).limit(1).count() > 0


def _append_batch(
    spark: SparkSession, data: DataFrame, entity_path: str, stream: str, batch_id: int, n_files: int
) -> None:
    folder = f"b-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
    data.write.mode("errorifexists").parquet(f"{entity_path}/{folder}")
    values = zip(_COMMIT_SCHEMA, (stream, batch_id, folder, n_files))
    commit = spark.range(0, 1, 1, 1).select(*[F.lit(value).cast(field.dataType).alias(field.name) for field, value in values])
    commit.write.mode("append").json(f"{entity_path}/{_COMMITS}")


def _commits(spark: SparkSession, entity_path: str) -> list:
    """(batch_id, folder, files) of each committed batch, first commit per batch."""
    log = _committed(spark, entity_path)
    if log is None:
        return []
    first = log.groupBy("stream", "batch_id").agg(F.min(F.struct("folder", "files")).alias("c"))
    return first.select("batch_id", "c.folder", "c.files").collect()


def read_appended(spark: SparkSession, entity_path: str) -> DataFrame | None:
    """All committed batches of an entity's lake folder."""
    commits = _commits(spark, entity_path)
    if not commits:
        return None
    return spark.read.parquet(*[f"{entity_path}/{c['folder']}" for c in commits])


def start_landing_ingest(
    spark: SparkSession,
    landing: str,
    lake_root: str,
    checkpoint: str,
    max_files_per_trigger: int = 100,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the continuous ingest; with ``available_now`` it stops once every
    file present at start has been loaded.

    Several streams may feed one lake: a batch is known by the id that its
    stream's checkpoint holds, so only a replay of the same stream is skipped.
    """
    stream_ids: list[str] = []

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        # Only the first batch after a start can be a replay, so later ones don't read the commit log, which grows.
        may_be_replay = not stream_ids
        if may_be_replay:
            stream_ids.append(json.loads(batch.sparkSession.read.text(f"{checkpoint}/metadata").first()[0])["id"])
        # One row per new routed file: names only, at most max_files_per_trigger.
        routed = (
            batch.select(csv.relative_path(landing, F.col("path")).alias("path"))
            .select("path", csv.route("path").alias("entity"))
            .where(F.col("entity").isNotNull())
            .collect()
        )
        by_entity: dict[str, list[str]] = defaultdict(list)
        for r in routed:
            by_entity[r["entity"]].append(r["path"])
        for entity in ENTITIES:
            paths = sorted(by_entity.get(entity, []))
            target = f"{lake_root.rstrip('/')}/{entity}"
            if paths and not (may_be_replay and _already_applied(batch.sparkSession, target, stream_ids[0], batch_id)):
                data = parse_entity(batch.sparkSession, landing, entity, paths)
                _append_batch(batch.sparkSession, data, target, stream_ids[0], batch_id, len(paths))

    stream = (
        spark.readStream.schema(BINARY_FILE_SCHEMA)
        .format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", csv.KEEP_FILES)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(landing)
        .select("path", "modificationTime")
    )
    writer = stream.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingest_report(spark: SparkSession, lake_root: str) -> DataFrame:
    """(entity, files_loaded, rows_loaded) over everything committed so far."""
    parts = []
    for entity in ENTITIES:
        path = f"{lake_root.rstrip('/')}/{entity}"
        commits = _commits(spark, path)
        if not commits:
            continue
        n_files = sum(c["files"] for c in commits)
        data = spark.read.parquet(*[f"{path}/{c['folder']}" for c in commits])
        parts.append(
            data.agg(F.count(F.lit(1)).alias("rows_loaded")).select(
                F.lit(entity).alias("entity"), F.lit(n_files).cast("bigint").alias("files_loaded"), "rows_loaded"
            )
        )
    if not parts:
        return spark.createDataFrame([], "entity string, files_loaded bigint, rows_loaded bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
