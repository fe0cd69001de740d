"""Approximate aggregates against exact answers computed in Python."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest

from cadenza.plans import analytics
from cadenza.schemas import AUDIO_MEASURES
from tests.conftest import data_root


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_quantiles_fall_in_the_rank_band(spark, tables):
    base = f"{data_root()}/{tables}"
    got = {(r["feature"], r["p"]): r["value"] for r in analytics.audio_feature_quantiles_job(spark, base).collect()}
    data = pq.read_table(f"{base}/feature_rows.parquet", columns=list(AUDIO_MEASURES)).to_pydict()
    assert len(got) == len(AUDIO_MEASURES) * len(analytics.QUANTILE_POINTS)
    for m in AUDIO_MEASURES:
        values = np.sort(np.array([v for v in data[m] if v is not None], dtype=float))
        n = len(values)
        for p in analytics.QUANTILE_POINTS:
            v = got[(m, p)]
            if n == 0:
                assert v is None
                continue
            ranks = np.nonzero(values == v)[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - p * n)) <= 0.01 * n + 1, (m, p, v)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_distinct_artists_per_label_within_five_percent(spark, tables):
    base = f"{data_root()}/{tables}"
    got = {r["label"]: (r["n_artists_approx"], r["n_rows"]) for r in
           analytics.distinct_artists_per_label_approx_job(spark, base).collect()}
    rows = pq.read_table(f"{base}/album_rows.parquet", columns=["label", "artist_id"]).to_pylist()
    exact, counts = {}, {}
    for r in rows:
        exact.setdefault(r["label"], set())
        counts[r["label"]] = counts.get(r["label"], 0) + 1
        if r["artist_id"] is not None:
            exact[r["label"]].add(r["artist_id"])
    assert set(got) == set(exact)
    for label, ids in exact.items():
        estimate, n_rows = got[label]
        assert n_rows == counts[label]
        assert abs(estimate - len(ids)) <= 0.05 * len(ids)
