"""Row validation: each rule adds a named reason; rows with reasons are set aside.

Reasons are computed per row with built-in expressions only, so validation is
a narrow (map-only) step that adds no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions import parse_release_date

Rule = tuple[str, Column]


def reasons(rules: Sequence[Rule]) -> Column:
    """Sorted, distinct names of the rules whose condition holds (NULL counts as false)."""
    hits = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*hits))))


def split_by_rules(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """(passing rows, failing rows with a ``reasons`` column)."""
    tagged = df.withColumn("reasons", reasons(rules))
    failing = tagged.where(F.size("reasons") > 0)
    passing = tagged.where(F.size("reasons") == 0).drop("reasons")
    return passing, failing


_KEY_TEXT = r"^[+-]?\d+(\.0)?$"
_UNIT_MEASURES = (
    "danceability", "energy", "speechiness", "acousticness", "instrumentalness", "liveness", "valence",
)


def feature_rules() -> list[Rule]:
    """Rules for raw audio-feature rows."""
    key = F.trim(F.col("key"))
    key_ok = key.rlike(_KEY_TEXT) & key.try_cast("double").between(-1, 11)
    out_of_range = F.lit(False)
    for m in _UNIT_MEASURES:
        out_of_range = out_of_range | (F.col(m).isNotNull() & ~F.col(m).between(0, 1))
    return [
        ("null_id", F.col("id").isNull()),
        ("bad_key", F.col("key").isNotNull() & ~key_ok),
        ("bad_mode", F.col("mode").isNotNull() & ~F.col("mode").isin("0", "1", "0.0", "1.0")),
        ("measure_out_of_range", out_of_range),
        ("bad_tempo", F.col("tempo").isNull() | ~(F.col("tempo") > 0)),
        ("bad_duration", F.col("duration_ms").isNull() | ~(F.col("duration_ms") > 0)),
    ]


def album_rules() -> list[Rule]:
    """Rules for raw album rows."""
    number = F.col("track_number")
    return [
        ("null_track_id", F.col("track_id").isNull()),
        ("null_artist_id", F.col("artist_id").isNull()),
        (
            "bad_release_date",
            F.col("release_date").isNotNull() & parse_release_date("release_date").isNull(),
        ),
        (
            "bad_track_number",
            number.isNull() | (number < 1) | F.coalesce(number > F.col("total_tracks"), F.lit(False)),
        ),
        ("bad_popularity", ~F.col("album_popularity").between(0, 100)),
    ]
