"""Deal documents into shards of near equal bytes, with tokens and rows balanced too.

Copies of one text form a group that stays in one shard. The driver places at most
a few ten thousand units, however large the corpus: every group that holds a
noticeable share of bytes, tokens or rows is a unit of its own, and all other groups
are gathered into a fixed number of bundles by size class and hash. A group too large
for one shard is split into units by document id.

Units are placed from large to small, each in the shard whose remaining capacity has
the highest dot product with what the unit needs (bytes, tokens, rows). A shard takes
a unit only while its bytes have room for it, so bytes end near equal.

A NULL text has no bytes and no tokens. Repeated rows are placed like any copies.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.session import new_run_dir

#: A group with this share of bytes, tokens or rows is placed on its own.
LARGE_SHARE = 1 / 8192
#: Bundles of each size class.
BUNDLES = 512
#: Rows of a shard that one task numbers, on average.
ROWS_PER_CHUNK = 20_000
SIZES = ("size", "tokens", "n")


def place_units(needs: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each unit. ``needs``: a row for each unit, its share of the total in each dimension.

    The first dimension is the one that has to end near equal.
    """
    room = np.full((shards, needs.shape[1]), 1 / shards)
    placed = np.zeros(len(needs), np.int64)
    for unit in np.argsort(-needs.max(axis=1), kind="stable"):
        need = needs[unit]
        fits = room[:, 0] >= need[0]
        score = np.where(fits, room @ need, -np.inf) if fits.any() else room[:, 0]
        placed[unit] = shard = int(score.argmax())
        room[shard] -= need
    return placed


def _measured(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("crc"),
        F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("tokens"),
        F.xxhash64(text).alias("copies"),
    )


def _with_units(rows: DataFrame, large: list[tuple[int, int]]) -> DataFrame:
    """Add ``unit``. ``large``: the groups placed on their own and how many parts each has."""
    spark = rows.sparkSession
    parts = spark.createDataFrame(large, "copies long, parts int")
    size_class = F.floor(F.log2(F.col("size")) / 2).cast("string")
    bundle = F.concat_ws(":", F.lit("bundle"), size_class, F.pmod("copies", F.lit(BUNDLES)).cast("string"))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("string")
    unit = F.when(F.col("parts").isNull(), bundle).otherwise(F.concat_ws(":", F.lit("group"), F.col("copies").cast("string"), part))
    return rows.join(F.broadcast(parts), "copies", "left").withColumn("unit", unit).drop("parts")


def shard_documents(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id``, ``size`` (UTF-8 bytes plus 1), ``crc``, ``shard`` and ``slot``.

    ``slot`` numbers the rows of a shard from 0 without gaps.
    """
    spark = docs.sparkSession
    stored = f"{new_run_dir(spark, 'shards')}/rows"
    _measured(docs, id_col, text_col).write.parquet(stored)
    rows = spark.read.parquet(stored)
    sums = [F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("n")]
    total = rows.agg(*sums).first()
    total = [max(1, total[k] or 0) for k in SIZES]
    groups = rows.groupBy("copies").agg(*sums)
    # No more than 3 / LARGE_SHARE groups have a share this large.
    share = F.greatest(*[F.col(k) / t for k, t in zip(SIZES, total)])
    large = groups.where(share >= LARGE_SHARE).select("copies", share.alias("share")).collect()
    parts = [(g["copies"], 1 if g["share"] <= 1 / shards else 8 * math.ceil(g["share"] * shards)) for g in large]
    rows = _with_units(rows, parts)
    units = rows.groupBy("unit").agg(*sums).orderBy("unit").collect()
    placed = place_units(np.array([[u[k] for k in SIZES] for u in units], float).reshape(-1, 3) / total, shards)
    where = spark.createDataFrame([(u["unit"], int(s)) for u, s in zip(units, placed)], "unit string, shard int")
    return _numbered(rows.join(F.broadcast(where), "unit"), math.ceil(total[2] / shards / ROWS_PER_CHUNK))


def _numbered(rows: DataFrame, chunks: int) -> DataFrame:
    """Number the rows of each shard in chunks, each starting where the one before ends."""
    rows = rows.select("id", "size", "crc", "shard", F.pmod(F.xxhash64("id"), F.lit(chunks)).alias("chunk"))
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "chunk").count().withColumn("first", F.coalesce(F.sum("count").over(before), F.lit(0)))
    within = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("id", "crc"))
    numbered = rows.withColumn("at", within).join(starts.select("shard", "chunk", "first"), ["shard", "chunk"])
    return numbered.select("id", "size", "crc", "shard", (F.col("first") + F.col("at") - 1).alias("slot"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shard and its place there; shard sizes are near equal."""
    placed = shard_documents(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return placed.select(
        F.col("id").alias("doc_id"),
        "size",
        F.col("crc").alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
