"""Pack documents into training sequences of several permitted lengths.

A sequence costs more for each token the longer it is, as attention looks at every pair
of tokens; short sequences are cheap but leave more room unused. Both are weighed for all
permitted lengths together. Pieces are placed from long to short, each in the open sequence
that it fills best. If none has room, a new one is opened with the length that costs least
for each token it can still hope to hold. In the end every sequence shrinks to the shortest
permitted length that holds its contents. This is done once for every choice of lengths
that may be opened, and the cheapest outcome counts, so that packing never costs more than
with the longest length alone.

Lengths are in words, unless the caller names a column with token counts. A document
longer than the longest sequence is cut into pieces of that length; a document without
tokens is listed with length zero. Documents are packed in independent batches, dealt by
id, so that the work spreads and no batch grows with the corpus.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from itertools import accumulate, chain, combinations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LENGTHS = (512, 1024, 2048, 4096)
#: What a sequence costs besides its tokens, in tokens.
OVERHEAD = 16
#: The length at which attention costs as much as all other work on a token. It is about
#: six times the width of a transformer; this is a width of 2,048.
ATTENTION = 12_288
#: Documents packed together, on average.
BATCH = 50_000


def sequence_cost(length: int, overhead: int = OVERHEAD, attention: int = ATTENTION) -> float:
    """Cost of training on one sequence, in tokens of a very short one."""
    return overhead + length + length * length / attention


def best_fit(sizes: list[int], costs: dict[int, float]) -> tuple[list[int], list[int]]:
    """Sequence of each piece, and tokens in each sequence. ``costs``: cost of each length that may be opened.

    ``sizes`` fall, and none exceeds the longest length.
    """
    left = [*accumulate(reversed(sizes), initial=0)][::-1]  # tokens from each piece on
    rising = [-size for size in sizes]
    free: dict[int, list[int]] = defaultdict(list)
    roomy = 0  # bit r is set if a sequence has exactly r tokens of room
    total_room = 0
    room: list[int] = []
    used: list[int] = []
    placed = []
    for i, size in enumerate(sizes):
        fitting = roomy >> size
        if fitting:
            best = size + (fitting & -fitting).bit_length() - 1
            at = free[best].pop()
            if not free[best]:
                roomy ^= 1 << best
        else:

            def cost_per_token(length: int) -> tuple[float, int]:
                # Later pieces that fit beside this one fill it, once the sequences open now are full.
                spare = length - size
                coming = left[max(i + 1, bisect_left(rising, -spare))] - total_room
                return costs[length] / max(1, size + min(spare, max(0, coming))), length

            at = len(room)
            room.append(min((n for n in costs if n >= size), key=cost_per_token))
            used.append(0)
            total_room += room[at]
        room[at] -= size
        used[at] += size
        total_room -= size
        free[room[at]].append(at)
        roomy |= 1 << room[at]
        placed.append(at)
    return placed, used


def cheapest_packing(
    sizes: list[int], lengths: tuple[int, ...] = LENGTHS, overhead: int = OVERHEAD, attention: int = ATTENTION
) -> tuple[list[int], list[int]]:
    """Sequence of each piece, and length of each sequence. ``sizes`` fall, ``lengths`` rise, and no size exceeds the last."""
    costs = {n: sequence_cost(n, overhead, attention) for n in lengths}

    def packed(opened: tuple[int, ...]) -> tuple[float, list[int], list[int]]:
        placed, used = best_fit(sizes, {n: costs[n] for n in opened})
        chosen = [lengths[bisect_left(lengths, u)] for u in used]
        return sum(costs[n] for n in chosen), placed, chosen

    shorter = chain.from_iterable(combinations(lengths[:-1], k) for k in range(len(lengths)))
    return min((packed((*some, lengths[-1])) for some in shorter), key=lambda outcome: outcome[0])[1:]


def _packer(lengths: tuple[int, ...], overhead: int, attention: int):
    def pack(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["tokens", "id", "start"], ascending=[False, True, True], kind="stable")
        placed, chosen = cheapest_packing(pieces["tokens"].tolist(), lengths, overhead, attention)
        pieces["sequence"] = placed
        pieces["length"] = [chosen[i] for i in placed]
        pieces["offset"] = pieces.groupby("sequence")["tokens"].cumsum() - pieces["tokens"]
        return pieces[["batch", "sequence", "length", "offset", "id", "start", "tokens"]]

    return pack


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokens: Column | None = None,
    lengths: tuple[int, ...] = LENGTHS,
    overhead: int = OVERHEAD,
    attention: int = ATTENTION,
    batch: int = BATCH,
) -> DataFrame:
    """One row per sequence: ``batch`` and ``sequence`` name it, ``length`` is its permitted length, ``used`` its tokens.

    ``pieces`` lists what it holds, in order: document id, first token in the document and number of tokens.
    """
    lengths = tuple(sorted(set(lengths)))
    longest = lengths[-1]
    count = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"\S+")) if tokens is None else tokens
    batches = -(-docs.count() // batch) or 1
    sized = docs.select(F.col(id_col).alias("id"), F.coalesce(count, F.lit(0)).cast("long").alias("n"))
    last = F.greatest(F.col("n") - 1, F.lit(0))
    pieces = sized.select("id", "n", F.explode(F.sequence(F.lit(0).cast("long"), last, F.lit(longest).cast("long"))).alias("start")).select(
        F.pmod(F.xxhash64("id"), F.lit(batches)).alias("batch"), "id", "start", F.least(F.col("n") - F.col("start"), F.lit(longest)).alias("tokens")
    )
    kind = docs.schema[id_col].dataType.simpleString()
    placed = pieces.groupBy("batch").applyInPandas(
        _packer(lengths, overhead, attention), f"batch long, sequence long, length int, offset long, id {kind}, start long, tokens long"
    )
    piece = F.struct("offset", F.col("id").alias(id_col), "start", "tokens")
    packed = placed.groupBy("batch", "sequence", "length").agg(F.sum("tokens").alias("used"), F.sort_array(F.collect_list(piece)).alias("pieces"))
    return packed.withColumn("pieces", F.transform("pieces", lambda p: p.dropFields("offset")))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training sequences that hold every document."""
    return pack_documents(spark.read.parquet(f"{base_dir}/documents.parquet"))
