"""Graph algorithms as iterative DataFrame jobs.

Edges and labels are DataFrames; every round is a join plus a grouped
aggregate, so a node with a huge degree (a compilation artist credited on a
large share of rows) is handled by partial aggregation and adaptive skew
splitting rather than by one task. Each round's result is checkpointed to
the shared checkpoint folder to cut the lineage, so a lost executor only
recomputes the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.session import ensure_checkpoint_dir, new_run_dir


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of every edge, without self loops or repeats."""
    forward = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    both = forward.unionByName(forward.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))).distinct()


def _stored(edges: DataFrame, folder: str, step: int) -> DataFrame:
    """Write edges and read them back, so that each round plans from files of known size."""
    edges.write.parquet(f"{folder}/{step}")
    return edges.sparkSession.read.schema(edges.schema).parquet(f"{folder}/{step}")


def _to_smallest(edges: DataFrame, centre: str, other: str) -> DataFrame:
    """Edges grouped by ``centre``: its neighbours and itself beside the smallest of them all."""
    smallest = edges.groupBy(centre).agg(F.min(other).alias("least"))
    return edges.join(smallest, centre).withColumn("least", F.least("least", centre))


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """(node, component): component is the smallest node id reachable from the node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest neighbour, then its smaller neighbours and itself.
    Edges never grow in number and components shrink to stars within a number of
    rounds that grows with the square of the logarithm of their size at most. Each
    round is written to the shared work folder and read back.
    """
    folder = new_run_dir(nodes.sparkSession, "components")
    links = _stored(undirected(edges).where("src > dst"), folder, 0)
    state = None
    for step in range(1, max_rounds + 1):
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        large = _to_smallest(both, "src", "dst").where("dst > src").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
        small = _to_smallest(large.distinct(), "src", "dst")
        moved = small.select(F.explode(F.array("src", "dst")).alias("src"), F.col("least").alias("dst"))
        links = _stored(moved.where("src != dst").distinct(), folder, step)
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if now == state:
            roots = links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
            return nodes.select("node").distinct().join(roots, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
        state = now
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-7,
    max_rounds: int = 100,
) -> DataFrame:
    """(node, pagerank) over weighted directed edges (src, dst, weight).

    Rank flows along edges in proportion to their weight; rank of nodes
    without out-edges is spread evenly over all nodes. Ranks sum to 1. Rounds
    stop when the total change falls below ``tolerance``.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    e = edges.where(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(F.sum("weight").alias("w"))
    out_w = e.groupBy("src").agg(F.sum("w").alias("out_w"))
    shares = e.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("share")).checkpoint()
    nodes = e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct().checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("pagerank"))
    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank")).checkpoint()
    has_out = out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    for _ in range(max_rounds):
        dangling = (
            ranks.join(has_out, "node", "left").where(F.col("has_out").isNull()).agg(F.sum("rank")).first()[0] or 0.0
        )
        base = (1.0 - damping) / n + damping * dangling / n
        flow = shares.join(ranks, shares["src"] == ranks["node"]).groupBy(F.col("dst").alias("node")).agg(
            F.sum(F.col("rank") * F.col("share")).alias("inflow")
        )
        new = nodes.join(flow, "node", "left").select(
            "node", (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank")
        ).checkpoint()
        delta = new.join(ranks.withColumnRenamed("rank", "old"), "node").agg(
            F.sum(F.abs(F.col("rank") - F.col("old")))
        ).first()[0]
        ranks = new
        if delta is not None and delta < tolerance:
            return ranks.select("node", F.col("rank").alias("pagerank"))
    raise RuntimeError(f"ranks did not settle in {max_rounds} rounds")
