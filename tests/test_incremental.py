"""Incremental fact refresh, label rosters, connections and streams with memory, against plain versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict, deque

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cadenza.plans import connections, refresh, rosters
from cadenza.plans.marts import current_fact_tracks
from cadenza.session import new_run_dir
from cadenza.sources import tables
from cadenza.sources.merged import read_merged
from cadenza.streaming import matches
from cadenza.streaming.aggregates import extract_stream
from tests.compare import norm
from tests.conftest import data_root

# ---------------------------------------------------------------- fact refresh


def counted(fact) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in fact.collect())


def test_refresh_equals_a_full_rebuild(spark):
    extracts = {name: tables.read_table(spark, f"{data_root()}/odd", name) for name in refresh.NAMES}
    files = [extracts[name].agg(F.max("source_file")).first()[0] for name in refresh.NAMES]
    earlier = {name: rows.where(~F.col("source_file").isin(files)) for name, rows in extracts.items()}
    table = new_run_dir(spark, "stored_fact")
    before, after = (current_fact_tracks(*[e[name] for name in refresh.NAMES]) for e in (earlier, extracts))
    refresh.store_fact(before, table)
    changes = {r["album_id"]: (r["n_removed"], r["n_added"]) for r in refresh.refresh_fact(extracts, table, files).collect()}
    old, new = counted(before), counted(after)
    assert counted(read_merged(spark, table).select(*after.columns)) == new
    want: dict[str, list[int]] = defaultdict(lambda: [0, 0])
    for side, gone in enumerate((old - new, new - old)):
        for row, n in gone.items():
            want[row[0]][side] += n
    assert changes == {k: tuple(v) for k, v in want.items()} and changes
    assert refresh.refresh_fact(extracts, table, files).collect() == []
    assert counted(read_merged(spark, table).select(*after.columns)) == new


# ---------------------------------------------------------------- rosters


def test_rosters_grow_with_later_extracts(spark):
    rng = random.Random(8)
    rows = [(rng.choice(["A", "b", None]), str(rng.choice([2001, 2002, 2005])), f"x{rng.randint(0, 40)}") for _ in range(300)]
    rows += [("A", "unknown", "x1"), ("A", None, "x2"), ("A", "2001", None), ("big", "2000", "y"), *[("big", "2001", f"z{i}") for i in range(30000)]]
    table = new_run_dir(spark, "rosters")
    frame = lambda part: spark.createDataFrame(part, "label string, release_date string, artist_id string")
    rosters.merge_rosters(frame(rows[::2]), table)
    found = {(r["label"], r["release_year"]): (r["n_gained"], r["n_lost"]) for r in rosters.roster_changes(rosters.merge_rosters(frame(rows[1::2] + rows[:50]), table)).collect()}
    sets: dict = defaultdict(set)
    for label, year, artist in rows:
        if artist and year and year.isdigit():
            sets[label, int(year)].add(artist)
    assert found.keys() == sets.keys()
    for (label, year), roster in sets.items():
        last = sets.get((label, max((y for x, y in sets if x == label and y < year), default=0)), set())
        gained, lost = found[label, year]
        allowed = 0.05 * len(roster | last) if len(roster | last) >= 20 else 0
        assert abs(gained - len(roster - last)) <= allowed and abs(lost - len(last - roster)) <= allowed


# ---------------------------------------------------------------- connections


def steps_from(links: set, start: str) -> dict[str, int]:
    steps, queue = {start: 0}, deque([start])
    while queue:
        name = queue.popleft()
        for a, b in sorted(links):
            if a == name and b not in steps:
                steps[b] = steps[name] + 1
                queue.append(b)
    return steps


@pytest.mark.parametrize("end", [None, "n07"])
def test_paths_equal_a_plain_search(spark, end):
    rng = random.Random(11)
    pairs = {tuple(rng.sample([f"n{i:02d}" for i in range(24)], 2)) for _ in range(34)} | {("apart1", "apart2")}
    links = pairs | {(b, a) for a, b in pairs}
    start = min(a for a, _ in links if a.startswith("n"))
    ahead = steps_from(links, start)
    back = steps_from(links, end or max(ahead))
    want = {(n, s, back[n]) for n, s in ahead.items() if n in back and s + back[n] == ahead[end or max(ahead)]}
    stored = spark.createDataFrame(sorted(links), "src string, dst string")
    assert sorted(tuple(r) for r in connections.shortest_paths(stored, start, end).collect()) == sorted(want)
    assert connections.shortest_paths(stored, "n00", "apart1").collect() == []


# ---------------------------------------------------------------- streams

DAY0 = dt.datetime(2023, 1, 1)


def arrive(spark, rows, schema: str, folder: str) -> None:
    """Write rows as one more file of a watched folder, in any order and with some repeated."""
    spark.createDataFrame(rows + rows[:3], schema).coalesce(1).write.mode("append").parquet(folder)


def test_alerts_do_not_depend_on_the_order_of_arrival(spark, tmp_path):
    rng = random.Random(6)
    schema = "id string, extracted_at timestamp, artist_popularity long"
    rows = [(f"a{rng.randint(0, 5)}", DAY0 + dt.timedelta(days=rng.randint(0, 700), hours=rng.choice([0, 0, 1])), rng.choice([None, *range(40, 60)])) for _ in range(90)]
    for n in range(3):
        arrive(spark, rows[n * 30 : n * 30 + 30], schema, f"{tmp_path}/in")
        stream = extract_stream(spark, f"{tmp_path}/in", schema, max_files_per_trigger=1)
        matches.start_popularity_alerts(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
    half_year = dt.timedelta(days=180)
    want = {
        (i, at, p) for i, at, p in rows if p is not None
        and any(j == i and q is not None and at - half_year <= before < at and q <= p - 5 for j, before, q in rows)
    }
    assert sorted(tuple(r) for r in spark.read.parquet(f"{tmp_path}/out").collect()) == sorted(want) and want


class Remembered:
    """The state of one artist between calls."""

    exists, get = False, None

    def update(self, value: tuple) -> None:
        self.exists, self.get = True, value


def test_only_artists_with_an_alert_give_a_frame():
    raise_alerts, state = matches.rising_popularity(window=100, rise=5), Remembered()
    arrives = lambda *rows: [[tuple(r) for r in frame.itertuples(index=False)] for frame in raise_alerts(("a",), iter([pd.DataFrame(rows, columns=["at", "artist_popularity"])]), state)]
    assert arrives((200, 50)) == []
    assert arrives((200, 50), (250, 54)) == []
    assert arrives((300, 55), (300, 55), (301, 55)) == [[("a", 300, 55)]]
    assert arrives((300, 55)) == []
    assert arrives((299, 40)) == [[("a", 301, 55)]]


def test_rows_without_id_or_popularity_raise_no_alert(spark, tmp_path):
    schema = "id string, extracted_at timestamp, artist_popularity long"
    rows = [(i, DAY0 + dt.timedelta(days=n), p) for i in (None, "", "a") for n, p in enumerate([40, None, 50])]
    for part in ([], rows):
        spark.createDataFrame(part, schema).write.mode("append").parquet(f"{tmp_path}/in")
        matches.start_popularity_alerts(extract_stream(spark, f"{tmp_path}/in", schema), f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
    found = spark.read.schema(schema).parquet(f"{tmp_path}/out").collect()
    assert sorted(tuple(r) for r in found) == [("", DAY0 + dt.timedelta(days=2), 50), ("a", DAY0 + dt.timedelta(days=2), 50)]


def test_tracks_meet_features_that_arrive_much_later(spark, tmp_path):
    rng = random.Random(7)
    time = lambda: DAY0 + dt.timedelta(days=rng.choice([0, 100, 365, 366, 900]), seconds=rng.choice([0, 0, 1]))
    tracks = [(rng.choice([None, "a", "b", "c"]), rng.randint(0, 3), rng.choice([True, None]), time()) for _ in range(30)]
    features = [(rng.choice([None, "a", "b", "d"]), 0.5, None, 0.1, 120.0, time()) for _ in range(30)]
    kinds = {
        "tracks": "id string, track_popularity long, explicit boolean, extracted_at timestamp",
        "features": "id string, danceability double, energy double, valence double, tempo double, extracted_at timestamp",
    }
    for n in range(2):
        arrive(spark, tracks[n * 15 : n * 15 + 15], kinds["tracks"], f"{tmp_path}/tracks")
        arrive(spark, features[n * 15 : n * 15 + 15], kinds["features"], f"{tmp_path}/features")
        streams = [extract_stream(spark, f"{tmp_path}/{name}", schema) for name, schema in kinds.items()]
        matches.start_track_features(*streams, f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
    want = {(i, *t, *f) for i, *t in tracks for j, *f in features if i and i == j and abs(t[-1] - f[-1]) <= dt.timedelta(days=365)}
    found = [tuple(r) for r in matches.track_features(spark, f"{tmp_path}/out").collect()]
    assert Counter(found) == Counter(want) and want
