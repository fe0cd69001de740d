"""Slowly changing history (type 2) of artist attributes across extracts.

Rows of an id are ordered by extraction; a new version starts whenever the
tracked state changes (NULL equals NULL). Windows run per artist id, whose
rows are one per extract, so every window group is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STATE = ("name", "artist_popularity", "followers", "artist_genres")
HISTORY_COLUMNS = (
    "id", *STATE, "valid_from", "valid_to", "is_current",
)


def _same_state(state: Sequence[str], prev: str) -> Column:
    cond = F.lit(True)
    for c in state:
        cond = cond & F.col(c).eqNullSafe(F.col(f"{prev}_{c}"))
    return cond


def build_history(observations: DataFrame, state: Sequence[str] = STATE) -> DataFrame:
    """Validity intervals from distinct observations (id, state..., observed_at, source_file).

    Consecutive observations with the same state form one version; valid_to is
    the start of the next version, NULL for the current one.
    """
    order = Window.partitionBy("id").orderBy("observed_at", "source_file")
    prev = observations.select(
        "*", *[F.lag(c).over(order).alias(f"prev_{c}") for c in state],
        F.lag("observed_at").over(order).alias("prev_observed_at"),
    )
    starts = prev.where(F.col("prev_observed_at").isNull() | ~_same_state(state, "prev"))
    versions = starts.select(
        "id", *state, F.col("observed_at").alias("valid_from"),
        F.lead("observed_at").over(order).alias("valid_to"),
    )
    return versions.select(
        "id", *state, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")
    )


def artist_observations(artist_rows: DataFrame) -> DataFrame:
    """Artist extract rows as observations of the tracked state.

    A history is stored as all its distinct observations: one that repeats its neighbour's
    state still matters, since a late extract may fall between the two.
    """
    return artist_rows.select(
        "id", *STATE, F.col("extracted_at").alias("observed_at"), "source_file"
    )
