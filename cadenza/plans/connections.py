"""How two artists are connected through joint tracks.

A search spreads from the first artist link by link, each round a join of the newest names
with the links, written and read back. Once the second artist is reached, the way back
keeps only names that lie on a shortest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.graph import undirected
from cadenza.plans.collaboration import credit_edges
from cadenza.session import new_run_dir
from cadenza.sources import tables

PATHS = "name string, steps_from_start int, steps_to_end int"


def shortest_paths(links: DataFrame, start: str, end: str | None = None) -> DataFrame:
    """Every name on a shortest path from ``start`` to ``end``, with its steps from and to them; none if they aren't connected.

    ``links`` holds both directions as ``src`` and ``dst`` and should be stored. Without
    ``end``, it is the greatest name that a chain of links connects with ``start``.
    """
    spark, folder = links.sparkSession, new_run_dir(links.sparkSession, "paths")
    reached = lambda: spark.read.schema("name string, step int").parquet(f"{folder}/reached")
    put = lambda names, where, step: names.withColumn("step", F.lit(step)).write.mode("append").parquet(f"{folder}/{where}")
    steps = 0
    put(spark.createDataFrame([(start,)], "name string"), "reached", 0)
    while end is None or reached().where(F.col("name") == end).isEmpty():
        newest = reached().where(F.col("step") == steps).select(F.col("name").alias("src"))
        put(links.join(newest, "src").select(F.col("dst").alias("name")).distinct().join(reached(), "name", "left_anti"), "reached", steps + 1)
        if reached().where(F.col("step") == steps + 1).isEmpty():
            break
        steps += 1
    end = end or reached().agg(F.max("name")).first()[0]
    length = reached().where(F.col("name") == end).first()
    if length is None:
        return spark.createDataFrame([], PATHS)
    put(spark.createDataFrame([(end,)], "name string"), "path", length["step"])
    path = lambda: spark.read.schema("name string, step int").parquet(f"{folder}/path")
    for step in range(length["step"] - 1, -1, -1):
        after = path().where(F.col("step") == step + 1).select(F.col("name").alias("src"))
        nearer = links.join(after, "src").select(F.col("dst").alias("name")).distinct()
        put(nearer.join(reached().where(F.col("step") == step), "name", "left_semi"), "path", step)
    return path().select("name", F.col("step").alias("steps_from_start"), (F.lit(length["step"]) - F.col("step")).alias("steps_to_end"))


def shortest_collaboration_path_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shortest paths from the first linked artist by name to the last that it is connected with, compilations left out."""
    folder = f"{new_run_dir(spark, 'links')}/links"
    undirected(credit_edges(tables.album_rows(spark, base_dir).where("album_type <> 'compilation'"))).write.parquet(folder)
    links = spark.read.parquet(folder)
    start = links.agg(F.min("src")).first()[0]
    return spark.createDataFrame([], PATHS) if start is None else shortest_paths(links, start)
