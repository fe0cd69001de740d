"""Genre suggestions, misspelt credits, files of unknown layout and the fact as of each extract, against plain versions."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from cadenza.plans import as_of, genres, marts, misspellings
from cadenza.sources import  tables
from tests.compare import norm
from tests.conftest import data_root

# ---------------------------------------------------------------- misspelt names


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_names_misses_no_pair(spark):
    rng = random.Random(4)
    known = {"".join(rng.choices("abé🙂 ", k=rng.randint(0, 9))) for _ in range(150)} | {"a" * 400}
    asked = {"".join(rng.choices("abé🙂 ", k=rng.randint(0, 9))) for _ in range(120)} | {"a" * 398 + "b", "b" * 400}
    want = set()
    for name in asked - known:
        near = [(edits(name, k), k) for k in known if abs(len(k) - len(name)) <= 2]
        least = min(near, default=(9,))[0]
        want |= {(name, k, d) for d, k in near if d == least <= 2}
    found = misspellings.nearest_names(
        spark.createDataFrame([(n,) for n in asked - known], "credited_key string"), spark.createDataFrame([(n,) for n in known], "suggested_key string")
    )
    assert {tuple(r) for r in found.select("credited_key", "suggested_key", "distance").collect()} == want
    assert found.count() == len(want) > 50


def test_suggestions_count_albums_once(spark):
    names = [f"artist_{i}" for i in range(12)]
    credits = [("x", "The  BEETLES", "Known"), ("x", "the beetles", None), ("y", None, "The Beetles "), ("z", "Nobody at all", "Known")]
    albums = spark.createDataFrame([(a, m, g, *[None] * 10) for a, m, g in credits * 2], ", ".join(f"{c} string" for c in ["album_id", *names]))
    rows = [(str(i), name) for i, name in enumerate(["The Beatles", "Known", None, "the beatles"])]
    artists = spark.createDataFrame(rows, "id string, name string").selectExpr(
        "id", "name", "1L AS artist_popularity", "'[]' AS artist_genres", "1L AS followers", *[f"string(NULL) AS genre_{i}" for i in range(7)],
        "timestamp'2023-01-01' AS extracted_at", "'f' AS source_file",
    )
    found = misspellings.suggest_misspelt_artists(albums, artists).select("credited_key", "suggested_key", "distance", "n_albums")
    assert [tuple(r) for r in found.collect()] == [("the beetles", "the beatles", 1, 2)]


# ---------------------------------------------------------------- genres


def test_genres_follow_the_sound_and_ignore_the_own_label(spark):
    rng = np.random.default_rng(2)
    centres = {"calm": -2.0, "loud": 2.0}
    rows = [(f"{g}{i}", g, (c + rng.normal(0, 1, 9)).tolist()) for g, c in centres.items() for i in range(120)]
    rows += [("odd", "only one", [9.0] * 9), ("new", None, [2.0] * 9)]
    found = {r["artist_id"]: r["predicted_genre"] for r in genres.predict_genres(spark.createDataFrame(rows, "artist_id string, known_genre string, profile array<double>")).collect()}
    assert len(found) == len(rows) and found["new"] == "loud" and found["odd"] != "only one"
    assert np.mean([found[a] == g for a, g, _ in rows[:240]]) > 0.95
    relabelled = [(a, "calm" if a == "loud7" else g, p) for a, g, p in rows]
    again = genres.predict_genres(spark.createDataFrame(relabelled, "artist_id string, known_genre string, profile array<double>")).collect()
    assert next(r["predicted_genre"] for r in again if r["artist_id"] == "loud7") == found["loud7"]
    unlabelled = spark.createDataFrame([(a, None, p) for a, _, p in rows], "artist_id string, known_genre string, profile array<double>")
    assert genres.predict_genres(unlabelled).collect() == []


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1", "odd"])
def test_genre_job_is_no_worse_than_the_commonest_genre(spark, size):
    rows = genres.missing_genre_prediction_job(spark, f"{data_root()}/{size}").collect()
    known = [(r["known_genre"], r["predicted_genre"]) for r in rows if r["known_genre"]]
    common = Counter(k for k, _ in known).most_common(1)[0][1] / len(known)
    assert len({r["artist_id"] for r in rows}) == len(rows) and all(r["predicted_genre"] for r in rows)
    assert sum(k == p for k, p in known) / len(known) >= common - 0.02


# ---------------------------------------------------------------- files of unknown layout


# ---------------------------------------------------------------- fact as of each extract


def newest(rows: list, at, order) -> object | None:
    """The row that a plain reader would pick among those known at a time, or among the first ones."""
    known = [r for r in rows if r["extracted_at"] <= at] or [r for r in rows if r["extracted_at"] == min(x["extracted_at"] for x in rows)]
    return max(known, key=order) if known else None


def test_fact_as_of_extract_equals_a_plain_search(spark):
    folder = f"{data_root()}/odd"
    fact = as_of.fact_tracks_as_of_extract_job(spark, folder).collect()
    assert len(fact) == marts.current_fact_tracks_job(spark, folder).count() > 100
    low = lambda v: (v is not None, v if v is not None else 0)
    states: dict[str, dict[str, list]] = {"artist": {}, "track": {}}
    for kind, rows in (("artist", tables.artist_rows(spark, folder)), ("track", tables.track_rows(spark, folder))):
        for r in rows.where("id IS NOT NULL").collect():
            states[kind].setdefault(r["id"], []).append(r)
    changed = 0
    for r in fact:
        at = r["album_extracted_at"]
        order = lambda x: (x["extracted_at"], x["source_file"], low(x["track_popularity"]), low(x["explicit"]))
        track = newest(states["track"][r["track_id"]], at, order)
        assert (r["track_popularity"], r["track_explicit"]) == (track["track_popularity"], track["explicit"])
        changed += track["extracted_at"] < max(x["extracted_at"] for x in states["track"][r["track_id"]])
        if r["artist_id"]:
            artist = newest(states["artist"][r["artist_id"]], at, lambda x: (x["extracted_at"], x["source_file"]))
            assert (r["artist_popularity"], r["artist_followers_count"], r["artist_name"]) == (artist["artist_popularity"], artist["followers"], artist["name"])
    assert changed > 0
    current_fact = Counter(tuple(norm(v) for v in r[:17]) for r in marts.current_fact_tracks_job(spark, folder).collect())
    assert Counter(tuple(norm(v) for v in r[:17]) for r in fact) == current_fact
