"""Column functions on hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest

from cadenza.functions import (
    genre_list,
    key_description,
    key_or_default,
    ms_to_seconds,
    na_to_null,
    name_key,
    parse_release_date,
    safe_int,
    strict_integer,
)
from cadenza.operators.clean import drop_columns


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_release_dates(spark):
    cases = {
        "2023-05-17": dt.date(2023, 5, 17),
        "2023-05-17 00:00:00 UTC": dt.date(2023, 5, 17),
        "2023-05-17T23:30:00-05:00": dt.date(2023, 5, 17),
        "2023": dt.date(2023, 1, 1),
        "2023-05": dt.date(2023, 5, 1),
        "0000": None,
        "unknown": None,
        "2023-02-30": None,
        "2019-13-01": None,
        "2023-05-17junk": None,
        "": None,
        None: None,
    }
    rows = one_col(spark, list(cases)).select("v", parse_release_date("v").alias("d")).collect()
    assert {r["v"]: r["d"] for r in rows} == cases


def test_release_date_strict_fails(spark):
    with pytest.raises(Exception):
        one_col(spark, ["junk"]).select(parse_release_date("v", strict=True)).collect()


def test_safe_int_rounds_half_away_from_zero(spark):
    cases = {"5": 5, "5.0": 5, " 7": 7, "1e1": 10, "1.5": 2, "2.5": 3, "-0.5": -1, "-1": -1,
             "x": None, "n/a": None, "": None, "NaN": None, "Infinity": None, "1e400": None, "5d": None, None: None}
    rows = one_col(spark, list(cases)).select("v", safe_int("v").alias("k")).collect()
    assert {r["v"]: r["k"] for r in rows} == cases


def test_key_default_and_label(spark):
    cases = {
        "0": (0, "C"), "1": (1, "C♯/D♭"), "10": (10, "A♯, B♭"), "11": (11, "B"), "11.0": (11, "B"),
        "12": (12, "no key"), "-1": (-1, "no key"), "-2": (-2, "no key"), "x": (-1, "no key"), None: (-1, "no key"),
    }
    rows = one_col(spark, list(cases)).select("v", key_or_default("v").alias("k"), key_description("v").alias("l")).collect()
    assert {r["v"]: (r["k"], r["l"]) for r in rows} == cases


def test_ms_to_seconds_is_exact_division(spark):
    rows = one_col(spark, [215999, None], "bigint").select(ms_to_seconds("v").alias("s")).collect()
    assert [r["s"] for r in rows] == [215.999, None]


def test_missing_spellings(spark):
    values = ["None", "N/A", "NA", "null", "", "nan", "#N/A", "<NA>", "none", "Nancy", " NA", "x"]
    rows = one_col(spark, values).select("v", na_to_null("v").alias("n")).collect()
    got = {r["v"]: r["n"] for r in rows}
    assert [v for v in values if got[v] is None] == ["None", "N/A", "NA", "null", "", "nan", "#N/A", "<NA>"]
    assert got["none"] == "none" and got["Nancy"] == "Nancy" and got[" NA"] == " NA"


def test_strict_integer(spark):
    rows = one_col(spark, ["5", "5.0", None]).select(strict_integer("v").alias("i")).collect()
    assert [r["i"] for r in rows] == [5, 5, None]
    with pytest.raises(Exception):
        one_col(spark, ["5.5"]).select(strict_integer("v")).collect()
    with pytest.raises(Exception):
        one_col(spark, ["x"]).select(strict_integer("v")).collect()


def test_genre_list(spark):
    cases = {"['a', 'b']": ["a", "b"], "[]": [], "['indie r&b']": ["indie r&b"], None: None}
    rows = one_col(spark, list(cases)).select("v", genre_list("v").alias("g")).collect()
    assert {r["v"]: r["g"] for r in rows} == cases


def test_name_key(spark):
    # Made-up titles: composed and decomposed accents, case and spacing variants.
    values = ["  Café  Song ", "CAFÉ song", "café\tsong", "Café Song - Remastered"]
    rows = one_col(spark, values).select(name_key("v").alias("k")).collect()
    keys = [r["k"] for r in rows]
    assert keys[0] == keys[1] == keys[2] == "café song"
    assert keys[3] == "café song - remastered"


def test_drop_columns_requires_every_column(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, extra int")
    assert drop_columns(df, ["a"]).columns == ["b", "extra"]
    with pytest.raises(ValueError):
        drop_columns(df, ["a", "missing"])


def test_features_keep_row_count_and_order(spark):
    from cadenza.operators.clean import clean_features

    df = spark.createDataFrame(
        [("t1", 0.1, 0.2, "5", -3.0, "1", 0.1, 0.1, 0.1, 0.1, 0.1, 120.0, 4, 215999, "u", "a", "h", "x", "f", None)],
        "id string, danceability double, energy double, key string, loudness double, mode string, "
        "speechiness double, acousticness double, instrumentalness double, liveness double, valence double, "
        "tempo double, time_signature bigint, duration_ms bigint, uri string, analysis_url string, "
        "track_href string, type string, source_file string, extracted_at timestamp",
    )
    out = clean_features(df)
    assert out.columns[-4:] == ["time_signature", "duration_sec", "source_file", "extracted_at"]
    assert out.first()["duration_sec"] == 215.999


def test_rank_in_genre_against_brute_force(spark):
    from cadenza.plans.current import artist_rank_in_genre

    # Made-up artists: ties, zero, negative and very large follower counts in one genre.
    followers = [0, 0, 1, 2, 3, 3, 1000, 1001, 10**9, 10**9, -5, -1, 7, 7, 7]
    rows = [("g", f"a{i}", f) for i, f in enumerate(followers)] + [("h", "b1", 5)]
    df = spark.createDataFrame(
        [(g, i, f, "[]") for g, i, f in rows], "genre_0 string, id string, followers bigint, artist_genres string"
    )
    got = {r["id"]: r["genre_rank"] for r in artist_rank_in_genre(df).collect()}
    want = {i: 1 + sum(1 for g2, _, f2 in rows if g2 == g and f2 > f) for g, i, f in rows}
    assert got == want
