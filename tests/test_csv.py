"""CSV landing folders: routing, per-file headers, quoting and missing values,
checked against Python's csv module over files the tests write."""

from __future__ import annotations

import csv as pycsv
import io
import os

import pytest

from cadenza.plans.ingest import ingest
from cadenza.schemas import MISSING_TOKENS
from cadenza.sources import warehouse

# Made-up artist extracts: doubled quotes, a quoted line break, a trailing
# backslash, missing-value spellings, real names that look like spellings,
# and two header orders plus an unexpected column.
ARTISTS_A = (
    'id,name,artist_popularity,artist_genres,followers,genre_0,genre_1,genre_2,genre_3,genre_4,genre_5,genre_6\n'
    'a1,"The ""Quoted"" Band",50,"[\'rock\', \'pop\']",1000,rock,pop,,,,,\n'
    'a2,"Two\nLines",5.0,[],NA,,,,,,,\n'
    'a3,Back\\,,[],null,N/A,,,,,,\n'
    'a4,none,7,[],12,Nancy,,,,,,\n'
)
ARTISTS_B = (
    'followers,genre_6,id,region_note,name,genre_0,artist_popularity,artist_genres,genre_1,genre_2,genre_3,genre_4,genre_5\n'
    '99,,b1,"north, shelf",  Spaced  ,jazz,3,"[\'jazz\']",,,,,\n'
    '"",,b2,,"",#N/A,<NA>,[],,,,,\n'
)
TRACKS = "id,track_popularity,explicit\nt1,5,True\nt2,,False\n"


@pytest.fixture()
def landing(tmp_path):
    root = tmp_path / "landing"
    (root / "archive").mkdir(parents=True)
    files = {
        "catalog_artist_data_1.csv": ARTISTS_A,
        "catalog_artist_data_2.csv": ARTISTS_B,
        "catalog_tracks_data_1.csv": TRACKS,
        "catalog_tracks_data_9.CSV": TRACKS,
        "catalog_albums_data_x.csv": TRACKS,
        "other_1.csv": TRACKS,
        "notes.txt": "nothing here\n",
        "archive/catalog_tracks_data_0.csv": TRACKS,
    }
    for name, body in files.items():
        with open(root / name, "w", encoding="utf-8", newline="") as fh:
            fh.write(body)
    return str(root)


def brute_force_rows(body: str, path: str) -> list[dict]:
    reader = pycsv.reader(io.StringIO(body, newline=""))
    header = next(reader)
    out = []
    for values in reader:
        row = {h: (None if v in MISSING_TOKENS else v) for h, v in zip(header, values)}
        row["path"] = path
        out.append(row)
    return out


def test_ingest_twice_and_entity_without_files_keeps_data(spark, landing, tmp_path):
    run = str(tmp_path / "run")
    warehouse.ensure_database(spark, "t_ext", f"{run}/ext")
    warehouse.ensure_database(spark, "t_wh", f"{run}/wh")
    first = {r["entity"]: (r["files_loaded"], r["rows_loaded"]) for r in ingest(spark, landing, f"{run}/lake", "t_ext", "t_wh").collect()}
    assert first == {"artists": (2, 6), "tracks": (1, 2)}
    before = sorted(map(tuple, spark.table("t_wh.tracks").collect()))
    os.remove(os.path.join(landing, "catalog_tracks_data_1.csv"))
    again = {r["entity"]: (r["files_loaded"], r["rows_loaded"]) for r in ingest(spark, landing, f"{run}/lake", "t_ext", "t_wh").collect()}
    assert again == {"artists": (2, 6)}
    assert sorted(map(tuple, spark.table("t_wh.tracks").collect())) == before
    assert spark.table("t_wh.artists").count() == 6
