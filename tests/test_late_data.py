"""Landing files, late rows and new catalogue answers, worked by hand."""

import os
import random
import time

import pytest
from pyspark.sql import functions as F

from cadenza.functions import strict_integer
from cadenza.operators.graph import connected_components
from cadenza.plans.analytics import distinct_artists_per_label_approx
from cadenza.plans.insights import artist_collaboration_growth
from cadenza.plans.sql_functions import register_key_label
from cadenza.streaming.ingest import ingest_report, start_landing_ingest


def track_file(folder, name: str, ids: list, days_old: int = 0) -> None:
    path = folder / name
    path.write_text("id,track_popularity,explicit\n" + "".join(f"{i},5,True\n" for i in ids))
    then = time.time() - 86400 * days_old
    os.utime(path, (then, then))


def test_stream_takes_old_files_and_a_second_stream_adds(spark, tmp_path):
    first, second, lake = tmp_path / "in1", tmp_path / "in2", str(tmp_path / "lake")
    first.mkdir(), second.mkdir()
    loaded = lambda: {r["entity"]: (r["files_loaded"], r["rows_loaded"]) for r in ingest_report(spark, lake).collect()}
    track_file(first, "catalog_tracks_data_new.csv", ["a"])
    start_landing_ingest(spark, str(first), lake, str(tmp_path / "c1")).awaitTermination()
    track_file(first, "catalog_tracks_data_old.csv", ["b", "c"], days_old=30)
    start_landing_ingest(spark, str(first), lake, str(tmp_path / "c1")).awaitTermination()
    assert loaded() == {"tracks": (2, 3)}
    track_file(second, "catalog_tracks_data_more.csv", ["d"])
    start_landing_ingest(spark, str(second), lake, str(tmp_path / "c2")).awaitTermination()
    assert loaded() == {"tracks": (3, 4)}


def test_shuffled_chain_is_one_component(spark):
    names = list(range(2000))
    random.Random(4).shuffle(names)
    edges = spark.createDataFrame(list(zip(names, names[1:])), "src long, dst long")
    parts = connected_components(spark.range(2001).select(F.col("id").alias("node")), edges)
    assert {tuple(r) for r in parts.groupBy("component").count().collect()} == {(0, 2000), (2000, 1)}


def test_small_labels_are_counted_closely(spark):
    rows = spark.range(30_000).select((F.col("id") % 2000).cast("string").alias("label"), F.col("id").cast("string").alias("artist_id"))
    counts = distinct_artists_per_label_approx(rows).agg(F.min("n_artists_approx"), F.max("n_artists_approx")).first()
    assert tuple(counts) == (15, 15)


def test_strict_integers_look_at_every_digit(spark):
    read = lambda text: spark.range(1).select(strict_integer(F.lit(text))).first()[0]
    assert [read("5.0000000"), read(" 12 "), read("5.")] == [5, 12, 5]
    with pytest.raises(Exception, match="not an integer"):
        read("5.0000001")


def test_first_time_guests(spark):
    row = lambda artist, date, *names: (artist, date, *names, *[None] * (12 - len(names)))
    rows = [row("x", "2020", "X", "A", "B"), row("x", "2021-05", "X", "B", "C", "X"), row("x", "2022-01-01", "X"), row("x", "junk", "X", "D"), row("y", "2021", None, "A")]
    schema = "artist_id string, release_date string, " + ", ".join(f"artist_{k} string" for k in range(12))
    got = artist_collaboration_growth(spark.createDataFrame(rows + rows[:2], schema)).collect()
    assert {(r["artist_id"], r["release_year"]): r["new_guests"] for r in got} == {("x", 2020): 2, ("x", 2021): 1, ("x", 2022): 0, ("y", 2021): 1}


def test_key_label_function(spark):
    register_key_label(spark)
    row = spark.sql("SELECT key_label('5.0'), key_label(' 1e1 '), key_label(0), key_label(0.5), key_label('x'), key_label(NULL), key_label(12)").first()
    assert tuple(row) == ("F", "A♯, B♭", "C", "C♯/D♭", "no key", "no key", "no key")
