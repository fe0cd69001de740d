"""Streaming jobs over extract rows read as a stream of Parquet files.

Counts come from Spark's stateful aggregation and distinct counts from
streaming de-duplication followed by a count, so both are exact and their
state lives in the checkpoint: a restart resumes without loss or repeats.
Results are complete tables, published after every micro-batch as a new
snapshot of a lake data set (replacing a snapshot is idempotent).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cadenza.functions import release_year
from cadenza.operators.upsert import ARTIST_COLUMNS
from cadenza.plans.current import merge_artists
from cadenza.schemas import RAW_TYPES
from cadenza.session import new_run_dir
from cadenza.sources import lake
from cadenza.sources.csv import KEEP_FILES
from cadenza.sources.merged import read_merged


def extract_stream(
    spark: SparkSession,
    folder: str,
    schema,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder`` (optionally only
    those whose names match ``file_glob``), oldest files first."""
    reader = spark.readStream.schema(schema).option("maxFileAge", KEEP_FILES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the files of the raw table ``name`` under ``base_dir``,
    whether the table is stored as one Parquet file or as a folder of them."""
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    # A listing without content: a single-file table lists itself.
    listed = spark.read.format("binaryFile").load(path).select("path").limit(1).collect()
    single_file = bool(listed) and listed[0]["path"].rstrip("/").endswith(f"/{name}.parquet")
    if not single_file:
        return extract_stream(spark, path, schema, max_files_per_trigger=max_files_per_trigger)
    return extract_stream(spark, base_dir, schema, f"{name}.parquet", max_files_per_trigger)


def publish_complete(df: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run a complete-mode aggregation, replacing the snapshot at ``out`` with
    the full result after every micro-batch."""
    writer = (
        df.writeStream.outputMode("complete")
        .foreachBatch(lambda batch, _id: lake.replace_dataset(batch, out))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _null_safe_full_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    joined = left.join(right, left[key].eqNullSafe(right[key]), "full")
    return joined.select(F.coalesce(left[key], right[key]).alias(key), *[c for c in left.columns if c != key],
                         *[right[c] for c in right.columns if c != key])


# ---------------------------------------------------------------- tracks per year


def start_tracks_per_year(stream: DataFrame, out_root: str, checkpoint_root: str) -> list[StreamingQuery]:
    """Rows and distinct tracks per release year, as two stateful queries."""
    rows = stream.select(release_year("release_date").alias("release_year"), "track_id")
    counts = rows.groupBy("release_year").agg(F.count(F.lit(1)).alias("n_rows"))
    distinct = (
        rows.where(F.col("track_id").isNotNull())
        .dropDuplicates(["release_year", "track_id"])
        .groupBy("release_year")
        .agg(F.count(F.lit(1)).alias("n_tracks"))
    )
    return [
        publish_complete(counts, f"{out_root}/rows", f"{checkpoint_root}/rows"),
        publish_complete(distinct, f"{out_root}/tracks", f"{checkpoint_root}/tracks"),
    ]


def tracks_per_year_result(spark: SparkSession, out_root: str) -> DataFrame:
    """Rows and distinct tracks per year, from the published snapshots."""
    rows = lake.read_dataset(spark, f"{out_root}/rows")
    tracks = lake.read_dataset(spark, f"{out_root}/tracks")
    joined = _null_safe_full_join(rows, tracks, "release_year")
    return joined.select(
        "release_year", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), F.coalesce("n_tracks", F.lit(0)).alias("n_tracks")
    )


# ---------------------------------------------------------------- rows per hour


#: 45 days, and the hour by which a window starts before its last row.
LATENESS = "1081 hours"


def start_extracts_hourly(stream: DataFrame, out_root: str, checkpoint_root: str) -> list[StreamingQuery]:
    """Album rows and distinct albums per one-hour event-time window
    (extracted_at, UTC). Rows up to 45 days late still count; the
    de-duplication state of older windows is dropped by the watermark."""
    hours = stream.select(
        F.window("extracted_at", "1 hour").start.alias("window_start"), "album_id", "extracted_at"
    )
    counts = hours.groupBy("window_start").agg(F.count(F.lit(1)).alias("n_rows"))
    albums = (
        hours.withWatermark("window_start", LATENESS)
        .dropDuplicates(["window_start", "album_id"])
        .groupBy("window_start")
        .agg(F.count(F.lit(1)).alias("n_albums"))
    )
    return [
        publish_complete(counts, f"{out_root}/rows", f"{checkpoint_root}/rows"),
        publish_complete(albums, f"{out_root}/albums", f"{checkpoint_root}/albums"),
    ]


def extracts_hourly_result(spark: SparkSession, out_root: str) -> DataFrame:
    """Rows and distinct albums per hour, from the published snapshots."""
    rows = lake.read_dataset(spark, f"{out_root}/rows")
    albums = lake.read_dataset(spark, f"{out_root}/albums")
    joined = rows.join(albums, "window_start", "left")
    return joined.select("window_start", "n_rows", F.coalesce("n_albums", F.lit(0)).alias("n_albums"))


# ---------------------------------------------------------------- current artists


def start_artist_upserts(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the current-artists data set up to date from a stream of artist
    extract rows. Each micro-batch is merged by id with the newest-extract
    rule, so late rows never replace newer ones and replays change nothing.
    Only the buckets of ids that the micro-batch holds are rewritten."""
    def merge(batch: DataFrame, _batch_id: int) -> None:
        merge_artists(batch, table)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_artists_result(spark: SparkSession, table: str) -> DataFrame:
    """The current artists as last merged by the stream; none before its first rows."""
    merged = read_merged(spark, table)
    if merged is None:
        types = dict(RAW_TYPES["artists"]) | {"extracted_at": T.TimestampType()}
        return spark.createDataFrame([], T.StructType([T.StructField(c, types[c]) for c in ARTIST_COLUMNS]))
    return merged.select(*ARTIST_COLUMNS)


# ---------------------------------------------------------------- jobs over the raw tables


def _run(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()


def stream_tracks_per_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Album rows read as a stream; running rows and distinct tracks per year."""
    run = new_run_dir(spark, "stream_tracks_per_year")
    stream = table_stream(spark, base_dir, "album_rows")
    _run(start_tracks_per_year(stream, f"{run}/out", f"{run}/checkpoint"))
    return tracks_per_year_result(spark, f"{run}/out")


def stream_extracts_hourly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Album rows read as a stream; rows and distinct albums per hour."""
    run = new_run_dir(spark, "stream_extracts_hourly")
    stream = table_stream(spark, base_dir, "album_rows")
    _run(start_extracts_hourly(stream, f"{run}/out", f"{run}/checkpoint"))
    return extracts_hourly_result(spark, f"{run}/out")


def stream_artist_upserts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Artist rows read as a stream and merged into the current artists."""
    run = new_run_dir(spark, "stream_artist_upserts")
    stream = table_stream(spark, base_dir, "artist_rows")
    start_artist_upserts(stream, f"{run}/artists", f"{run}/checkpoint").awaitTermination()
    return current_artists_result(spark, f"{run}/artists")
