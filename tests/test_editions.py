"""Album editions: how albums are paired before they are compared."""

from __future__ import annotations

from cadenza.plans import editions


def test_sets_of_numbers_meet_once(spark):
    """Large tables stay cheap only if ids are not moved with every pair, and no pair is looked for twice."""
    albums = {"a": "pqr", "b": "pqrs", "c": "pqrst", "copy": "pqr", "far": "xyz"}
    rows = spark.createDataFrame([(album, track) for album, tracks in albums.items() for track in tracks * 2], "album_id string, track_id string")
    stored, sets = editions.track_sets(rows)
    assert dict(stored.dtypes)["tracks"] == dict(sets.dtypes)["tracks"] == "array<bigint>"
    names = {r["set"]: r["album_id"] for r in sets.collect()}
    met = [frozenset((names[r["a"]], names[r["b"]])) for r in editions._candidates(sets).collect()]
    assert len(met) == len(set(met)) and {frozenset("ab"), frozenset("ac"), frozenset("bc")} == set(met)
    got = {r["album_id"]: (r["closest_album_id"], r["n_shared"], r["overlap"]) for r in editions.album_editions(rows).collect()}
    assert got == {"a": ("copy", 3, 1.0), "copy": ("a", 3, 1.0), "b": ("c", 4, 0.8), "c": ("b", 4, 0.8)}
