"""Empty tables, single rows and landing folders without files of an entity; the order of the popularity dimension."""

from __future__ import annotations

import pytest

from cadenza.plans import building_blocks, loads, marts
from cadenza.streaming import aggregates
from tests.conftest import data_root

TABLES = ("album_rows", "artist_rows", "track_rows", "feature_rows")


@pytest.fixture(scope="module", params=[0, 1])
def few_rows(request, spark, tmp_path_factory):
    """A folder whose tables have no row, or one complete row each."""
    folder = str(tmp_path_factory.mktemp("few"))
    for name in TABLES:
        rows = spark.read.parquet(f"{data_root()}/sf0.001/{name}.parquet")
        rows.dropna(subset=[c for c in ("id", "danceability", "tempo", "track_popularity") if c in rows.columns]).limit(request.param).write.parquet(f"{folder}/{name}.parquet")
    return request.param, folder


def test_artist_stream(spark, few_rows):
    n, folder = few_rows
    rows = aggregates.stream_artist_upserts_job(spark, folder)
    assert rows.count() == n and rows.columns[:2] == ["id", "name"]


def test_popularity_order_has_nulls_first_then_names(spark):
    rows = [("b", 5), ("a", 5), (None, 5), ("z", None), (None, None), ("B", 5), ("c", 0), ("é", 5), ("b", 5)]
    shuffled = spark.createDataFrame(rows * 3, "track_name string, popularity long").repartition(7)
    rank = lambda r: (r[1] is not None, r[1] or 0, r[0] is not None, (r[0] or "").encode())
    assert [tuple(r) for r in marts.by_popularity(shuffled).collect()] == sorted(rows * 3, key=rank)


@pytest.mark.parametrize("job", [loads.dim_track_popularity_stored_job, building_blocks.sort_by_popularity_job])
def test_stored_dimension_comes_back_in_order(spark, job):
    rows = job(spark, f"{data_root()}/odd")
    name, popularity = (next(c for c in rows.columns if part in c) for part in ("name", "popularity"))
    found = [(r[popularity], r[name]) for r in rows.collect()]
    rank = lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode())
    assert len(found) > 100 and found == sorted(found, key=rank)
    assert any(p is None for p, _ in found)
