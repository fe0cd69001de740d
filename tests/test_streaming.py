"""Streams over files that arrive in steps, with a restart on the same
checkpoint between steps; results must equal the batch answer."""

from __future__ import annotations

import glob
import os
import shutil

from pyspark.sql import functions as F

from cadenza.plans import reference_sql as R
from cadenza.plans.ingest import ingest
from cadenza.sources import warehouse
from cadenza.streaming import aggregates as S
from cadenza.streaming.ingest import ingest_report, start_landing_ingest
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import data_root, duck_over
from tests.test_csv import ARTISTS_A, ARTISTS_B, TRACKS


def split_into_files(spark, table: str, tmp_path, parts: int = 4) -> list[str]:
    """Write a raw table as several Parquet files (rows in random order)."""
    out = str(tmp_path / f"{table}_parts")
    src = spark.read.parquet(f"{data_root()}/odd/{table}.parquet")
    src.orderBy(F.rand(3)).repartition(parts).write.parquet(out)
    return sorted(glob.glob(f"{out}/*.parquet"))


def release(files, target):
    os.makedirs(target, exist_ok=True)
    for f in files:
        shutil.copy(f, target)


def test_artist_upserts_survive_restart(spark, tmp_path):
    files = split_into_files(spark, "artist_rows", tmp_path)
    watched, table, ck = str(tmp_path / "in"), str(tmp_path / "artists"), str(tmp_path / "ck")
    schema = spark.read.parquet(f"{data_root()}/odd/artist_rows.parquet").schema
    for step in (files[:2], files[2:], []):
        release(step, watched)
        stream = S.extract_stream(spark, watched, schema, max_files_per_trigger=1)
        S.start_artist_upserts(stream, table, ck).awaitTermination()
    got = rows_of_spark(S.current_artists_result(spark, table))
    want = rows_of_duck(duck_over(f"{data_root()}/odd"), R.STREAM_ARTIST_UPSERTS)
    assert_same_rows(got, want)


def test_tracks_per_year_survives_restart(spark, tmp_path):
    files = split_into_files(spark, "album_rows", tmp_path)
    watched, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    schema = spark.read.parquet(f"{data_root()}/odd/album_rows.parquet").schema
    for step in (files[:1], files[1:], []):
        release(step, watched)
        stream = S.extract_stream(spark, watched, schema, max_files_per_trigger=2)
        for q in S.start_tracks_per_year(stream, out, ck):
            q.awaitTermination()
    got = rows_of_spark(S.tracks_per_year_result(spark, out))
    want = rows_of_duck(duck_over(f"{data_root()}/odd"), R.STREAM_TRACKS_PER_YEAR)
    assert_same_rows(got, want)


def test_extracts_hourly_survives_restart(spark, tmp_path):
    files = split_into_files(spark, "album_rows", tmp_path, parts=3)
    watched, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    schema = spark.read.parquet(f"{data_root()}/odd/album_rows.parquet").schema
    for step in (files[:2], files[2:]):
        release(step, watched)
        stream = S.extract_stream(spark, watched, schema, max_files_per_trigger=1)
        for q in S.start_extracts_hourly(stream, out, ck):
            q.awaitTermination()
    got = rows_of_spark(S.extracts_hourly_result(spark, out))
    want = rows_of_duck(duck_over(f"{data_root()}/odd"), R.STREAM_EXTRACTS_HOURLY)
    assert_same_rows(got, want)


def test_landing_stream_loads_each_file_once(spark, tmp_path):
    staged = tmp_path / "staged"
    staged.mkdir()
    bodies = {
        "catalog_artist_data_1.csv": ARTISTS_A,
        "catalog_artist_data_2.csv": ARTISTS_B,
        "catalog_tracks_data_1.csv": TRACKS,
        "other_1.csv": TRACKS,
    }
    for name, body in bodies.items():
        (staged / name).write_text(body, encoding="utf-8")
    watched, lake_root, ck = str(tmp_path / "landing"), str(tmp_path / "lake"), str(tmp_path / "ck")
    names = sorted(bodies)
    for step in (names[:2], names[2:], []):
        release([str(staged / n) for n in step], watched)
        start_landing_ingest(spark, watched, lake_root, ck, max_files_per_trigger=1).awaitTermination()
    got = sorted(map(tuple, ingest_report(spark, lake_root).collect()))
    warehouse.ensure_database(spark, "ls_ext", str(tmp_path / "ext"))
    warehouse.ensure_database(spark, "ls_wh", str(tmp_path / "wh"))
    want = sorted(map(tuple, ingest(spark, watched, str(tmp_path / "batch_lake"), "ls_ext", "ls_wh").collect()))
    assert got == want == [("artists", 2, 6), ("tracks", 1, 2)]
