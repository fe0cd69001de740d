"""Streams that keep every earlier extract in mind, because extracts arrive late and in any order.

Their state holds what may still be matched: track and feature rows waiting for each other,
and the popularity that each artist had. It lives in the checkpoint, so a restart neither
loses nor repeats a result. Results are appended to a folder, each batch once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cadenza.session import new_run_dir
from cadenza.streaming.aggregates import table_stream

DAY = 24 * 3600 * 1_000_000

ALERT = "id string, at long, artist_popularity long"
SEEN = "at array<long>, popularity array<long>, raised array<boolean>"


def _append(df: DataFrame, out: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start(out)


def start_track_features(tracks: DataFrame, features: DataFrame, out: str, checkpoint: str, days: int = 365, available_now: bool = True) -> StreamingQuery:
    """Join track rows with the audio features of the same track extracted at most ``days`` of 24 hours apart.

    Repeated rows give repeated matches; ``track_features`` reads each once.
    """
    t = tracks.where("id IS NOT NULL").select("id", "track_popularity", "explicit", F.col("extracted_at").alias("track_extracted_at"))
    measures = ("danceability", "energy", "valence", "tempo")
    f = features.where("id IS NOT NULL").select(F.col("id").alias("feature_id"), *measures, F.col("extracted_at").alias("feature_extracted_at"))
    apart = F.abs(F.unix_micros("track_extracted_at") - F.unix_micros("feature_extracted_at"))
    joined = t.join(f, (F.col("id") == F.col("feature_id")) & (apart <= days * DAY))
    return _append(joined.drop("feature_id"), out, checkpoint, available_now)


def track_features(spark: SparkSession, out: str) -> DataFrame:
    """All distinct matches so far."""
    return spark.read.parquet(out).distinct()


def rising_popularity(window: int, rise: int) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """A function that takes an artist's new rows and earlier state, and gives the alerts that they justify first.

    Most artists raise none. They give no frame at all, as building an empty one costs more than
    the comparison itself.
    """

    def raise_alerts(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = dict(zip(zip(*(list(x) for x in state.get[:2])), state.get[2])) if state.exists else {}
        for rows in batches:
            for at, popularity in zip(rows["at"].tolist(), rows["artist_popularity"].tolist()):
                seen.setdefault((at, popularity), False)
        new, order = [], sorted(seen)
        lowest: list[tuple[int, int]] = []  # earlier rows that no later one undercuts, by time and popularity
        done = 0
        for at, popularity in order:
            while done < len(order) and order[done][0] < at:
                while lowest and lowest[-1][1] >= order[done][1]:
                    lowest.pop()
                lowest.append(order[done])
                done += 1
            while lowest and lowest[0][0] < at - window:
                lowest.pop(0)
            if lowest and lowest[0][1] <= popularity - rise and not seen[at, popularity]:
                seen[at, popularity] = True
                new.append((key[0], at, popularity))
        state.update(([at for at, _ in order], [p for _, p in order], [seen[k] for k in order]))
        if new:
            yield pd.DataFrame(new, columns=["id", "at", "artist_popularity"])

    return raise_alerts


def start_popularity_alerts(artists: DataFrame, out: str, checkpoint: str, days: int = 180, rise: int = 5, available_now: bool = True) -> StreamingQuery:
    """Append ``id``, ``extracted_at`` and ``artist_popularity`` of rows that are at least ``rise`` points above an earlier one.

    The earlier row was extracted at most ``days`` of 24 hours before. A late row may raise an
    alert for itself or for one that came before it. Each alert is written once.
    """
    rows = artists.where("id IS NOT NULL AND artist_popularity IS NOT NULL").select("id", F.unix_micros("extracted_at").alias("at"), F.col("artist_popularity").cast("long").alias("artist_popularity"))
    alerts = rows.groupBy("id").applyInPandasWithState(rising_popularity(days * DAY, rise), ALERT, SEEN, "append", GroupStateTimeout.NoTimeout)
    return _append(alerts.select("id", F.timestamp_micros("at").alias("extracted_at"), "artist_popularity"), out, checkpoint, available_now)


def stream_join_tracks_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Track and feature rows read as two streams and matched."""
    run = new_run_dir(spark, "track_features")
    tracks, features = (table_stream(spark, base_dir, name) for name in ("track_rows", "feature_rows"))
    start_track_features(tracks, features, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return track_features(spark, f"{run}/out")


def stream_popularity_alerts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Artist rows read as a stream, with an alert for each clear rise in popularity."""
    run = new_run_dir(spark, "popularity_alerts")
    start_popularity_alerts(table_stream(spark, base_dir, "artist_rows"), f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return spark.read.schema("id string, extracted_at timestamp, artist_popularity long").parquet(f"{run}/out")
