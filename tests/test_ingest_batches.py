"""What each batch of the continuous ingest reads."""

from __future__ import annotations

from cadenza.streaming import ingest
from tests.test_csv import ARTISTS_A


def test_later_batches_do_not_read_the_commit_log(spark, tmp_path, monkeypatch):
    """The log grows with every batch, and only the first batch after a start can be a replay."""
    landing, lake, checkpoint, asked = tmp_path / "landing", str(tmp_path / "lake"), str(tmp_path / "checkpoint"), []
    landing.mkdir()
    applied = ingest._already_applied
    monkeypatch.setattr(ingest, "_already_applied", lambda *args: asked.append(args[-1]) or applied(*args))
    for start in range(2):
        for i in range(2):
            (landing / f"catalog_artist_data_{start}{i}.csv").write_text(ARTISTS_A, encoding="utf-8")
        ingest.start_landing_ingest(spark, str(landing), lake, checkpoint, max_files_per_trigger=1).awaitTermination()
    assert asked == [0, 2]
    assert [r["files_loaded"] for r in ingest.ingest_report(spark, lake).collect()] == [4]
