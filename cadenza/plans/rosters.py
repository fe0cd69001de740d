"""Main artists that each record label gained and lost from one release year to the next.

Each label and year keeps a theta sketch of its artists: a few thousand hashes at most, from
which the size of a difference can be read. Sketches can be united, so later extracts are
added to the stored ones without reading earlier rows again. Small rosters are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.functions import release_year
from cadenza.session import new_run_dir
from cadenza.sources import tables
from cadenza.sources.merged import merge_rows

#: Binary logarithm of the hashes that a sketch may keep; the error is below one percent in most cases.
SIZE = 14


def merge_rosters(album_rows: DataFrame, table: str) -> DataFrame:
    """Add album rows to the rosters stored at ``table``: ``label``, ``release_year`` and ``roster``."""
    rows = album_rows.select("label", release_year("release_date").cast("int").alias("release_year"), "artist_id")
    rosters = rows.where("release_year IS NOT NULL AND artist_id IS NOT NULL").groupBy("label", "release_year")
    united = lambda df: df.groupBy("label", "release_year").agg(F.theta_union_agg("roster", SIZE).alias("roster"))
    return merge_rows(rosters.agg(F.theta_sketch_agg("artist_id", SIZE).alias("roster")), table, "label", united)


def roster_changes(rosters: DataFrame) -> DataFrame:
    """``n_gained`` and ``n_lost`` against the label's previous year with a roster; all are gained in its first."""
    before = F.lag("roster").over(Window.partitionBy("label").orderBy("release_year"))
    without = lambda a, b: F.theta_sketch_estimate(F.theta_difference(a, b))
    return rosters.withColumn("before", before).select(
        "label",
        "release_year",
        F.when(F.col("before").isNull(), F.theta_sketch_estimate("roster")).otherwise(without("roster", "before")).alias("n_gained"),
        F.when(F.col("before").isNull(), 0).otherwise(without("before", "roster")).alias("n_lost"),
    )


def label_roster_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roster changes of every label over all album rows."""
    return roster_changes(merge_rosters(tables.album_rows(spark, base_dir), new_run_dir(spark, "rosters")))
