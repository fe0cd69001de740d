"""Suggest a main genre for artists that list none, from how their tracks sound.

An artist's profile is the mean of each audio measure over its tracks, on a common scale.
A genre is described by its number of artists and the sum of their profiles; the likeliest
genre is the one with the best balance of being frequent and being near. Because sums can
be taken back, every artist is judged by what all others show: its own profile is removed
from its genre first. One pass over the artists thus gives honest predictions for the
known ones too, and their accuracy tells how far to trust the suggestions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.upsert import current_artists, current_features
from cadenza.schemas import AUDIO_MEASURES
from cadenza.session import new_run_dir
from cadenza.sources import tables

#: A genre's mean is pulled towards the overall mean as if so many average artists belonged to it.
PULL = 50.0
#: Distances of a block of artists to all genres stay near this many numbers.
BLOCK = 4_000_000


def artist_profiles(artist_rows: DataFrame, album_rows: DataFrame, feature_rows: DataFrame) -> DataFrame:
    """``artist_id``, ``known_genre`` and ``profile`` of current artists with at least one track that has features."""
    credited = album_rows.where("artist_id IS NOT NULL AND track_id IS NOT NULL").select("artist_id", "track_id").distinct()
    artists = current_artists(artist_rows).select(F.col("id").alias("artist_id"), F.col("genre_0").alias("known_genre"))
    measures = current_features(feature_rows).select(F.col("id").alias("track_id"), *[F.nanvl(m, F.lit(None)).alias(m) for m in AUDIO_MEASURES])
    means = credited.join(measures, "track_id").groupBy("artist_id").agg(*[F.avg(m).alias(m) for m in AUDIO_MEASURES])
    scale = means.agg(*[F.avg(m).alias(m) for m in AUDIO_MEASURES], *[F.stddev_pop(m).alias(f"{m}_spread") for m in AUDIO_MEASURES]).first()
    scaled = [F.coalesce((F.col(m) - F.lit(scale[m])) / F.lit(scale[f"{m}_spread"] or 1.0), F.lit(0.0)) for m in AUDIO_MEASURES]
    return artists.join(means, "artist_id").select("artist_id", "known_genre", F.array(*scaled).alias("profile"))


def likeliest_genres(profiles: np.ndarray, own: np.ndarray, sizes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Place of the likeliest genre for each profile, which is first taken out of its ``own`` genre (-1: none).

    The first genre wins among equals. A genre without other artists can't be chosen, unless there is no other.
    """
    centres = sums / (sizes + PULL)[:, None]
    with np.errstate(divide="ignore"):
        scores = np.log(sizes) + profiles @ centres.T - 0.5 * (centres * centres).sum(axis=1)
        known = np.flatnonzero(own >= 0)
        mine, left = profiles[known], sizes[own[known]] - 1
        centre = (sums[own[known]] - mine) / (left + PULL)[:, None]
        scores[known, own[known]] = np.log(left) + (mine * centre).sum(axis=1) - 0.5 * (centre * centre).sum(axis=1)
    return scores.argmax(axis=1)


def _predictor(genres: list[str], sizes: np.ndarray, sums: np.ndarray) -> Callable:
    place = {genre: i for i, genre in enumerate(genres)}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, step) for at in range(0, batch.num_rows, step)):
                profiles = part.column("profile").flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)
                own = np.array([place.get(g, -1) for g in part.column("known_genre").to_pylist()])
                found = [genres[i] for i in likeliest_genres(profiles, own, sizes, sums)]
                columns = [part.column("artist_id"), part.column("known_genre"), pa.array(found, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["artist_id", "known_genre", "predicted_genre"])

    step = max(1, BLOCK // max(1, len(genres)))
    return scan


def predict_genres(profiles: DataFrame) -> DataFrame:
    """``artist_id``, ``known_genre`` and ``predicted_genre``; no rows if no profile has a genre.

    ``profiles`` is read twice, so it should be stored. One short row per genre reaches the driver.
    """
    result = "artist_id string, known_genre string, predicted_genre string"
    sums = [F.sum(F.col("profile")[i]) for i in range(len(AUDIO_MEASURES))]
    genres = profiles.where("known_genre IS NOT NULL").groupBy("known_genre").agg(F.count("*"), *sums).orderBy("known_genre").collect()
    if not genres:
        return profiles.sparkSession.createDataFrame([], result)
    table = np.array([list(g)[1:] for g in genres], float)
    return profiles.mapInArrow(_predictor([g[0] for g in genres], table[:, 0], table[:, 1:]), result)


def missing_genre_prediction_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """A genre for every current artist whose tracks have audio features."""
    folder = new_run_dir(spark, "genres")
    artist_profiles(tables.artist_rows(spark, base_dir), tables.album_rows(spark, base_dir), tables.feature_rows(spark, base_dir)).write.parquet(folder)
    return predict_genres(spark.read.parquet(folder))
