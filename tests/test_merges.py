"""Extracts merged in parts, in any order and repeatedly, against one merge of everything."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from cadenza.operators.clean import clean_albums, clean_features
from cadenza.plans import analytics, current, loads
from cadenza.plans.refresh import row_digest
from cadenza.sources import tables, warehouse
from cadenza.sources.merged import merge_rows, read_merged
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_root


@pytest.mark.parametrize(
    "merge, table",
    [(current.merge_artists, "artist_rows"), (current.merge_tracks, "track_rows"),
     (current.merge_features, "feature_rows"), (current.merge_artist_history, "artist_rows")],
)
def test_parts_in_any_order_equal_one_merge(spark, tmp_path, merge, table):
    rows = spark.read.parquet(f"{data_root()}/odd/{table}.parquet")
    whole = rows_of_spark(merge(rows, str(tmp_path / "whole")))
    part = F.pmod(F.xxhash64("id", "extracted_at", "source_file"), F.lit(3))
    for i in (2, 0, 1, 0):
        merged = merge(rows.where(part == i), str(tmp_path / "parts"))
    assert len(whole) > 0
    assert_same_rows(rows_of_spark(merged), whole)


def test_late_extract_splits_a_version(spark, tmp_path):
    schema = "id string, name string, artist_popularity long, followers long, artist_genres string, extracted_at timestamp, source_file string"
    extract = lambda *seen: spark.createDataFrame([("a", "A", p, 1, "[]", None, f"f{day}") for day, p in seen], schema).withColumn(
        "extracted_at", F.to_timestamp(F.concat(F.lit("2023-01-0"), F.substring("source_file", 2, 1)))
    )
    table = str(tmp_path / "history")
    assert current.merge_artist_history(extract((1, 10), (3, 10), (5, 10)), table).count() == 1
    versions = current.merge_artist_history(extract((2, 20)), table).orderBy("valid_from").collect()
    assert [(v["artist_popularity"], v["valid_from"].day, v["is_current"]) for v in versions] == [(10, 1, False), (20, 2, False), (10, 3, True)]


def test_only_buckets_with_new_rows_are_rewritten(spark, tmp_path):
    table = str(tmp_path / "t")
    rows = lambda lo, hi: spark.range(lo, hi).select("id", F.lit(hi).alias("seen"))
    newest = lambda df: df.groupBy("id").agg(F.max("seen").alias("seen"))
    assert merge_rows(rows(0, 0), table, "id", newest).count() == 0
    merge_rows(rows(0, 100), table, "id", newest, buckets=8)
    first = set(glob.glob(f"{table}/v-*"))
    merged = merge_rows(rows(7, 8).withColumn("seen", F.lit(200)), table, "id", newest)
    (second,) = set(glob.glob(f"{table}/v-*")) - first
    assert len([f for f in os.listdir(second) if f.startswith("bucket=")]) == 1
    assert merged.count() == 100 and merged.where("seen = 200").collect()[0]["id"] == 7


def test_rebuilt_models_are_identical(spark, tmp_path):
    warehouse.ensure_database(spark, "rebuilt", str(tmp_path))
    for entity in ("albums", "artists", "tracks", "features"):
        rows = tables.read_raw(spark, f"{data_root()}/odd", entity)
        loads.load_entity({"albums": clean_albums, "features": clean_features}.get(entity, lambda r: r)(rows), "rebuilt", entity)
    first, second = ({name: rows_of_spark(model) for name, model in loads.transform(spark, "rebuilt").items()} for _ in range(2))
    assert set(first) == set(loads.MODELS) and all(first.values())
    for name in first:
        assert_same_rows(first[name], second[name])
    other = spark.newSession()
    assert other.table("rebuilt.stg_features").count() == len(first["stg_features"])
    stored = analytics.tracks_per_year(other.table("rebuilt.facts_tracks"))
    assert_same_rows(rows_of_spark(stored), rows_of_spark(analytics.tracks_per_year_job(spark, f"{data_root()}/odd")))


def test_withdrawn_file_leaves_no_trace(spark, tmp_path):
    """Made-up extracts: 'a' returns to its older row, 'b' has none; a second withdrawal changes nothing."""
    schema = "id string, name string, artist_popularity bigint, artist_genres string, followers bigint, " + "".join(
        f"genre_{i} string, " for i in range(5)
    ) + "source_file string, extracted_at timestamp"
    row = lambda id_, popularity, file, day: (id_, id_.upper(), popularity, "[]", 5, *[None] * 5, file, dt.datetime(2023, 1, day))
    rows = spark.createDataFrame([row("a", 10, "f1", 1), row("a", 90, "f2", 2), row("b", 50, "f2", 2)], schema)
    table = str(tmp_path / "artists")
    current.merge_artists(rows, table)
    changed = current.withdraw_artist_extract(rows, table, "f2")
    assert sorted((r["id"], r["change"], r["artist_popularity"]) for r in changed.collect()) == [("a", "restored", 10), ("b", "removed", None)]
    assert [(r["id"], r["artist_popularity"]) for r in read_merged(spark, table).collect()] == [("a", 10)]
    assert current.withdraw_artist_extract(rows, table, "f2").count() == 0
    current.merge_artists(rows.where("id = 'b'"), table)
    assert read_merged(spark, table).count() == 2


def test_merged_tables_are_read_by_name(spark):
    columns = "id string, name string, artist_popularity long, followers long, genre_0 string, extracted_at timestamp, source_file string"
    row = lambda i, name, day: (i, name, 1, 2, None, dt.datetime(2023, 1, day), f"f{day}.csv")
    wanted = {f.name: f.dataType.simpleString() for f in tables.artist_rows(spark, f"{data_root()}/sf0.001").schema}

    def extract(*rows):
        frame = spark.createDataFrame(list(rows), columns)
        return frame.select(*[(F.col(c) if c in frame.columns else F.lit(None)).cast(t).alias(c) for c, t in wanted.items()])

    db = warehouse.run_database(spark, "merged_by_name")
    merge = lambda rows: current.merge_into_warehouse(rows, db, "artists", current.merge_artists)
    read = lambda: sorted((r["id"], r["name"]) for r in spark.newSession().table(f"{db}.artists").collect())
    merge(extract())
    assert read() == []
    first = extract(row("a", "old", 1), row("b", "only", 1))
    merge(first)
    assert read() == [("a", "old"), ("b", "only")]
    for _ in range(2):
        merge(extract(row("a", "new", 2)))
        merge(first)
        assert read() == [("a", "new"), ("b", "only")]


def test_rows_of_a_new_table_are_computed_once(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def passed(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = spark.range(1000).mapInArrow(passed, "id long")
    table = merge_rows(rows, str(tmp_path / "once"), "id", lambda rows: rows)
    assert table.count() == 1000 and seen.value == 1000


def test_digests_tell_where_nulls_stand(spark):
    rows = spark.createDataFrame([("a", None, 0.0), (None, "a", 0.0), ("a", None, -0.0), (None, None, None)], "x string, y string, z double")
    first, moved, negative, empty = (tuple(r) for r in rows.coalesce(1).select(*row_digest(rows.columns)).collect())
    assert first == negative and len({first, moved, empty}) == 3
