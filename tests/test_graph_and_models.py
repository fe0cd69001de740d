"""Graph jobs against brute-force Python, the neighbour search's recall and
exact distances against numpy, and the learned models' basic promises."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.operators.graph import connected_components, pagerank
from cadenza.operators.upsert import current_features
from cadenza.plans.collaboration import collaboration_components, collaboration_rank
from cadenza.plans.models import audio_feature_clusters, popularity_from_audio
from cadenza.schemas import AUDIO_MEASURES
from tests.conftest import data_root


def album_rows(spark, tables="odd"):
    return spark.read.parquet(f"{data_root()}/{tables}/album_rows.parquet")


def union_find_components(rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        names = [r[f"artist_{i}"] for i in range(12)]
        for n in names:
            if n is not None:
                find(n)
        main = names[0]
        if main is None:
            continue
        for g in names[1:]:
            if g is not None:
                a, b = find(main), find(g)
                if a != b:
                    parent[max(a, b)] = min(a, b)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(members), len(members)) for members in groups.values() for n in members}


def test_components_match_union_find(spark):
    rows = album_rows(spark)
    got = {r["name"]: (r["component"], r["size"]) for r in collaboration_components(rows).collect()}
    want = union_find_components(rows.select(*[f"artist_{i}" for i in range(12)]).collect())
    assert got == want


def test_components_on_a_long_chain(spark):
    # A path graph needs many label-propagation steps without pointer jumping.
    n = 200
    edges = spark.createDataFrame([(f"n{i:04d}", f"n{i + 1:04d}") for i in range(n - 1)], "src string, dst string")
    nodes = spark.createDataFrame([(f"n{i:04d}",) for i in range(n)] + [("lonely",)], "node string")
    got = {r["node"]: r["component"] for r in connected_components(nodes, edges).collect()}
    assert set(got.values()) == {"n0000", "lonely"} and len(got) == n + 1


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b", 1.0), ("b", "c", 2.0), ("c", "a", 1.0), ("a", "c", 3.0), ("d", "c", 1.0), ("c", "e", 1.0)]
    got = {r["node"]: r["pagerank"] for r in pagerank(spark.createDataFrame(edges, "src string, dst string, weight double")).collect()}
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[idx[d], idx[s]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(200):
        dangling = r[out == 0].sum()
        flow = m @ np.where(out > 0, r / np.where(out > 0, out, 1), 0)
        r = (1 - 0.85) / n + 0.85 * dangling / n + 0.85 * flow
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-6)
    for node in nodes:
        assert got[node] == pytest.approx(r[idx[node]], abs=1e-5)


def test_collaboration_rank_covers_credited_names(spark):
    rows = album_rows(spark)
    ranked = collaboration_rank(rows)
    total = ranked.agg(F.sum("pagerank")).first()[0]
    assert total == pytest.approx(1.0, abs=1e-4)
    assert ranked.where(F.col("pagerank") <= 0).count() == 0


def test_clusters_assign_every_complete_current_track(spark):
    features = spark.read.parquet(f"{data_root()}/sf0.001/feature_rows.parquet")
    clusters = audio_feature_clusters(features, k=4).collect()
    current = current_features(features).dropna(subset=list(AUDIO_MEASURES)).count()
    assert len(clusters) == current == len({r["id"] for r in clusters})
    assert {r["cluster"] for r in clusters} <= {0, 1, 2, 3}
    sizes = {}
    for r in clusters:
        sizes[r["cluster"]] = sizes.get(r["cluster"], 0) + 1
    assert all(r["cluster_size"] == sizes[r["cluster"]] for r in clusters)


def test_popularity_model_is_no_worse_than_the_mean_on_held_out_tracks(spark):
    base = f"{data_root()}/sf0.01"
    scored = popularity_from_audio(
        spark.read.parquet(f"{base}/track_rows.parquet"), spark.read.parquet(f"{base}/feature_rows.parquet")
    ).toPandas()
    train, test = scored[scored.split == "train"], scored[scored.split == "test"]
    assert len(test) > 0 and len(train) > 3 * len(test)
    model_rmse = np.sqrt(((test.popularity - test.predicted_popularity) ** 2).mean())
    mean_rmse = np.sqrt(((test.popularity - train.popularity.mean()) ** 2).mean())
    assert model_rmse <= 1.02 * mean_rmse
