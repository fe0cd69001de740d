"""Plan shape: built-in expressions only on the hot paths, no Cartesian
products, pruned scans and partial aggregation before shuffles."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from cadenza.operators.upsert import latest_per_key
from cadenza.plans import analytics, current, marts
from tests.conftest import data_root


def plan_text(df) -> str:
    """The physical plan as printed by ``explain``."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue()


@pytest.fixture()
def no_broadcast(spark):
    # Plan as for large inputs: no side is small enough to broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_fact_has_no_python_and_no_cartesian(spark, no_broadcast):
    text = plan_text(marts.fact_tracks_job(spark, f"{data_root()}/sf0.001"))
    assert "Python" not in text and "ArrowEval" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    # albums and artists on the artist id, then album rows, tracks and features on the track id.
    assert text.count("Exchange hashpartitioning") == 5


def test_dimension_scans_only_needed_columns(spark):
    text = plan_text(marts.dim_track_popularity_job(spark, f"{data_root()}/sf0.001"))
    schemas = sorted(re.findall(r"ReadSchema: struct<[^>]*>", text))
    assert schemas == [
        "ReadSchema: struct<id:string,track_popularity:bigint>",
        "ReadSchema: struct<track_name:string,track_id:string>",
    ]


def test_top_tracks_limits_before_the_shuffle(spark, no_broadcast):
    text = plan_text(analytics.top_tracks_per_year_job(spark, f"{data_root()}/sf0.001"))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_current_rows_use_an_aggregate_not_a_window(spark):
    text = plan_text(current.popularity_histogram_job(spark, f"{data_root()}/sf0.001"))
    assert "partial_max" in text and "Window" not in text


def test_tracks_and_features_are_shuffled_once_on_their_way_into_the_fact(spark, no_broadcast):
    text = plan_text(marts.current_fact_tracks_job(spark, f"{data_root()}/sf0.001"))
    # Albums, tracks and features on the track id; artists to find the newest; then both sides of the artist join.
    assert text.count("Exchange hashpartitioning") == 6


def test_newest_rows_with_odd_values(spark):
    low, nan = -(2**63), float("nan")
    rows = [
        ("null first", 1, 3, 0.5), ("null first", 1, None, 0.7), ("null first", 0, None, 0.1),
        ("smallest first", 1, low + 1, nan), ("smallest first", 1, low, nan), ("smallest first", 1, low, nan),
        ("nan last", 1, 2, nan), ("nan last", 1, 2, 1.5), ("nan last", 1, 2, -0.5), ("nan last", None, 1, -9.0),
        ("alone", None, None, None), (None, 1, 1, 1.0),
    ]
    found = [
        latest_per_key(spark.createDataFrame(rows, "id string, at long, n long, x double"), "id", [("at", "desc"), ("n", "asc"), ("x", "asc")], ("id", "x", "n", "at"), in_place)
        for in_place in (False, True)
    ]
    want = {"null first": (0.7, None, 1), "smallest first": ("nan", low, 1), "nan last": (-0.5, 2, 1), "alone": (None, None, None), None: (1.0, 1, 1)}
    for df in found:
        assert df.columns == ["id", "x", "n", "at"]
        assert {r["id"]: ("nan" if r["x"] is not None and r["x"] != r["x"] else r["x"], r["n"], r["at"]) for r in df.collect()} == want
