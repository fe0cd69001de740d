"""Communities: planted groups are found, and the division beats connected components."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cadenza.operators.communities import communities, modularity
from cadenza.plans import collaboration
from cadenza.sources import tables
from tests.conftest import data_root


def plain_modularity(pairs: list[tuple], label: dict) -> float:
    total = 2 * sum(w for *_, w in pairs)
    degree: dict = {}
    for a, b, w in pairs:
        for n in (a, b):
            degree[label[n]] = degree.get(label[n], 0) + w
    return 2 * sum(w for a, b, w in pairs if label[a] == label[b]) / total - sum((d / total) ** 2 for d in degree.values())


def test_planted_groups_are_found(spark):
    rng = random.Random(3)
    member = {f"{g}{i}": g for g in "abc" for i in range(12)}
    names = sorted(member)
    pairs = [(x, y, 1.0) for i, x in enumerate(names) for y in names[:i] if rng.random() < (0.7 if member[x] == member[y] else 0.03)]
    edges = spark.createDataFrame([*pairs, ("a0", "a0", 9.0)], "src string, dst string, weight double")
    found = {r["node"]: r["community"] for r in communities(edges).collect()}
    assert found == {n: f"{g}0" for n, g in member.items()}
    both = [(a, b, w) for x, y, w in pairs for a, b in ((x, y), (y, x))]
    labels = spark.createDataFrame(list(found.items()), "node string, label string")
    assert modularity(spark.createDataFrame(both, "src string, dst string, weight double"), labels) == pytest.approx(plain_modularity(pairs, found))


def test_no_edges_have_no_communities(spark):
    assert communities(spark.createDataFrame([], "src string, dst string, weight double")).collect() == []


def test_artists_divide_further_than_components(spark):
    rows = tables.album_rows(spark, f"{data_root()}/sf0.001")
    found = collaboration.artist_communities(rows)
    label = {r["name"]: r["community"] for r in found.collect()}
    credits = collaboration.weighted_credits(rows).where("src <> dst")
    pairs = [tuple(r) for r in credits.select("src", "dst", "weight").collect()]
    assert {n for a, b, _ in pairs for n in (a, b)} == label.keys()
    component = {r["name"]: r["component"] for r in collaboration.collaboration_components(rows).collect()}
    assert plain_modularity(pairs, label) > plain_modularity(pairs, component) + 0.05
    assert found.groupBy("community").agg((F.count("*") == F.max("size")).alias("ok")).where("NOT ok").count() == 0
