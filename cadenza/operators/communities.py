"""Divide a weighted graph into communities whose members are linked more than chance would have it.

Modularity compares the weight inside communities with what the same nodes would share if
links were dealt at random. In each round about half of the nodes, picked by hash, move to
the neighbouring community that gains the most; moving all at once would make pairs of
nodes swap for ever. When moves have ceased, each community becomes one node of a smaller
graph, and the same starts over until nothing joins any more. The best division seen is kept.

A round is two joins and grouped aggregates, written to the shared work folder and read
back. A hub's links are added up per neighbouring community before they meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.session import new_run_dir

MAX_ROUNDS = 12
MAX_LEVELS = 4


def modularity(links: DataFrame, labels: DataFrame) -> float:
    """From -0.5 to 1: share of the weight inside communities above what chance would give.

    ``links`` holds both directions (``src``, ``dst``, ``weight``) and a node's inner weight
    as a loop; ``labels`` maps ``node`` to ``label``.
    """
    of = lambda side: labels.select(F.col("node").alias(side), F.col("label").alias(f"{side}_label"))
    ends = links.join(of("src"), "src").join(of("dst"), "dst").groupBy("src_label").agg(
        F.sum("weight").alias("all"), F.sum(F.when(F.col("src_label") == F.col("dst_label"), F.col("weight")).otherwise(0.0)).alias("inside")
    )
    total, inside, squares = ends.agg(F.sum("all"), F.sum("inside"), F.sum(F.col("all") * F.col("all"))).first()
    return inside / total - squares / total**2 if total else 0.0


def _settled(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``label`` once no node gains by moving, or after ``MAX_ROUNDS``."""
    spark = links.sparkSession
    links.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("degree")).withColumn("label", F.col("node")).write.parquet(f"{folder}/0")
    labels = spark.read.parquet(f"{folder}/0")
    total = labels.agg(F.sum("degree")).first()[0]
    outer, still = links.where("src <> dst"), 0
    for step in range(1, MAX_ROUNDS + 1):
        turn = F.pmod(F.xxhash64("node", F.lit(step // 2)), F.lit(2)) == step % 2
        movers = labels.where(turn).select("node", "degree", F.col("label").alias("own"))
        sizes = labels.groupBy("label").agg(F.sum("degree").alias("size"))
        near = outer.join(labels.select(F.col("node").alias("dst"), "label"), "dst").groupBy(F.col("src").alias("node"), "label").agg(F.sum("weight").alias("weight"))
        stay = movers.select("node", F.col("own").alias("label"), F.lit(0.0).alias("weight"))
        options = near.unionByName(stay).groupBy("node", "label").agg(F.sum("weight").alias("weight")).join(movers, "node").join(sizes, "label")
        others = F.col("size") - F.when(F.col("label") == F.col("own"), F.col("degree")).otherwise(0.0)
        gain = F.round(F.col("weight") - F.col("degree") * others / F.lit(total), 9)
        best = options.groupBy("node").agg(F.max(F.struct(gain.alias("gain"), (F.col("label") == F.col("own")).alias("stays"), "label")).alias("best"))
        moved = labels.join(best, "node", "left").select("node", "degree", F.coalesce("best.label", "label").alias("label"), (~F.coalesce("best.stays", F.lit(True))).alias("moved"))
        moved.write.parquet(f"{folder}/{step}")
        labels = spark.read.parquet(f"{folder}/{step}")
        still = still + 1 if labels.where("moved").isEmpty() else 0
        if still == 2:
            break
    return labels.select("node", "label")


def communities(edges: DataFrame) -> DataFrame:
    """``node`` and ``community`` (its smallest node) for weighted edges ``src``, ``dst`` and ``weight``, whose direction doesn't count."""
    spark, folder = edges.sparkSession, new_run_dir(edges.sparkSession, "communities")
    forward = edges.select("src", "dst", F.col("weight").cast("double").alias("weight")).where("src <> dst AND weight > 0")
    both = forward.unionByName(forward.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    both.groupBy("src", "dst").agg(F.sum("weight").alias("weight")).write.parquet(f"{folder}/links")
    first = links = spark.read.parquet(f"{folder}/links")
    found = first.select(F.col("src").alias("node"), F.col("src").alias("label")).distinct()
    best = modularity(first, found)
    for level in range(1, MAX_LEVELS + 1):
        labels = _settled(links, f"{folder}/level{level}")
        joined = found.join(labels.select(F.col("node").alias("label"), F.col("label").alias("next")), "label").select("node", F.col("next").alias("label"))
        joined.write.parquet(f"{folder}/found{level}")
        joined = spark.read.parquet(f"{folder}/found{level}")
        reached = modularity(first, joined)
        if reached <= best + 1e-9:
            break
        found, best = joined, reached
        of = lambda side: labels.select(F.col("node").alias(side), F.col("label").alias(f"{side}_label"))
        merged = links.join(of("src"), "src").join(of("dst"), "dst").groupBy(F.col("src_label").alias("src"), F.col("dst_label").alias("dst"))
        merged.agg(F.sum("weight").alias("weight")).write.parquet(f"{folder}/links{level}")
        links = spark.read.parquet(f"{folder}/links{level}")
    names = found.groupBy("label").agg(F.min("node").alias("community"))
    return found.join(names, "label").select("node", "community")
