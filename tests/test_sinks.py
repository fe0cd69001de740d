"""Lake and warehouse writes: appends, refreshes that survive failures,
clustered file layout, external tables over replaced files."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cadenza.plans.loads import load_entity
from cadenza.sources import lake, warehouse
from tests.conftest import data_root


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_append_twice_doubles_rows(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k int, v string")
    path = str(tmp_path / "ds")
    lake.write_dataset(df, path)
    lake.write_dataset(df, path)
    assert rows(spark.read.parquet(path)) == sorted(rows(df) * 2, key=repr)


def test_replace_keeps_old_content_until_commit_and_after_failure(spark, tmp_path):
    path = str(tmp_path / "ds")
    old = spark.createDataFrame([(1,)], "k int")
    new = spark.createDataFrame([(2,), (3,)], "k int")
    lake.replace_dataset(old, path)
    failing = new.select(F.when(F.col("k") == 3, F.raise_error(F.lit("boom"))).otherwise(F.col("k")).cast("int").alias("k"))
    with pytest.raises(Exception):
        lake.replace_dataset(failing, path)
    assert rows(lake.read_dataset(spark, path)) == [(1,)]
    lake.replace_dataset(new, path)
    lake.replace_dataset(new, path)
    assert rows(lake.read_dataset(spark, path)) == [(2,), (3,)]


def test_external_table_sees_replaced_files(spark, tmp_path):
    warehouse.ensure_database(spark, "ext_test", str(tmp_path / "db"))
    path = str(tmp_path / "ds")
    lake.replace_dataset(spark.createDataFrame([(1,)], "k int"), path)
    lake.register_external(spark, "ext_test.t", path)
    lake.replace_dataset(spark.createDataFrame([(2,), (3,)], "k int"), path)
    lake.register_external(spark, "ext_test.t", path)
    assert rows(spark.table("ext_test.t")) == [(2,), (3,)]


@pytest.mark.parametrize(
    "entity,table,keys",
    [("albums", "album_rows", ["album_type", "album_popularity", "album_id", "track_id"]),
     ("tracks", "track_rows", ["explicit", "track_popularity", "id"]),
     ("artists", "artist_rows", ["artist_popularity", "id"])],
)
def test_clustered_files_are_sorted_and_disjoint(spark, tmp_path, entity, table, keys):
    src = spark.read.parquet(f"{data_root()}/odd/{table}.parquet")
    warehouse.ensure_database(spark, f"cl_{entity}", str(tmp_path / "wh"))
    # Keep every range partition as its own file so the layout has several files.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        load_entity(src, f"cl_{entity}", entity)
        stored = load_entity(src, f"cl_{entity}", entity)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert rows(stored) == rows(src)

    def sort_key(values):
        return tuple((v is not None, v) for v in values)

    versions = sorted(glob.glob(str(tmp_path / "wh" / entity / "v-*")))
    assert len(versions) == 2
    for version in versions:
        ranges = []
        for f in sorted(glob.glob(f"{version}/*.parquet")):
            t = pq.read_table(f, columns=keys).to_pylist()
            if not t:
                continue
            seq = [sort_key([r[k] for k in keys]) for r in t]
            assert seq == sorted(seq), f"{f} is not sorted on {keys}"
            ranges.append((seq[0], seq[-1]))
        ranges.sort()
        assert len(ranges) > 1
        for (_, hi1), (lo2, _) in zip(ranges, ranges[1:]):
            assert hi1 < lo2, "file key ranges overlap"
