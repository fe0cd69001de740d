"""Group near-duplicate documents by the distance of their SimHash fingerprints.

A fingerprint sums up the hashes of a text's three-word shingles: each of its 64 bits
is set if it is set in over half of them. Texts link if their fingerprints differ in
at most ``radius`` bits, and documents linked through others form one group.

Equal fingerprints are folded first. Fingerprints cut into ``radius + 2`` blocks agree
in at least two blocks if they are that close, so each is filed once under every pair
of blocks. Within one file, fingerprints lie as vertical bit planes: one machine word
compares 64 pairs, carry-save counters add up their differing bits, and words whose
pairs all exceed the radius are dropped early.

A NULL text counts as empty; texts without words have the fingerprint zero. Rows that
share an id count as one document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.graph import connected_components
from cadenza.session import new_run_dir

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
BITS = 64


def fingerprint(text: bytes, words_each: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text over its word shingles, repeats included."""
    words = text.lower().split()
    if not words:
        return 0
    joined = map(b" ".join, zip(*[words[i:] for i in range(words_each)])) if len(words) >= words_each else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(SEED)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for part in np.split(hashes, range(1 << 15, len(hashes), 1 << 15)):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def _fingerprints(words_each: int) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py() or b"", words_each) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    return scan


def bit_planes(values: np.ndarray) -> np.ndarray:
    """64 rows of packed bits: bit ``i`` of row ``b`` is bit ``b`` of ``values[i]``; two empty words follow."""
    words = -(-len(values) // BITS) + 2
    bits = np.zeros((BITS, words * BITS), np.uint8)
    bits[:, : len(values)] = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    return np.packbits(bits, axis=1, bitorder="little").view(np.uint64)


def shifted(planes: np.ndarray, by: int) -> np.ndarray:
    """Planes in which value ``i + by`` stands at ``i``, without the last word."""
    word, bit = divmod(by, BITS)
    out = np.zeros((len(planes), planes.shape[1] - 1), np.uint64)
    low, high = planes[:, word:-1], planes[:, word + 1 :]
    out[:, : low.shape[1]] = low if not bit else (low >> np.uint64(bit)) | (high << np.uint64(BITS - bit))
    return out


def near_lanes(left: np.ndarray, right: np.ndarray, lanes: np.ndarray, radius: int) -> np.ndarray:
    """Of the pairs in ``lanes`` (packed bits), those whose values differ in at most ``radius`` bits."""
    everyone = np.uint64(0xFFFFFFFFFFFFFFFF)
    near, at = np.zeros_like(lanes), np.flatnonzero(lanes)
    left, right, over = left[:, at], right[:, at], ~lanes[at]
    digits = radius.bit_length()
    spare = (1 << digits) - 1 - radius
    counter = [np.full(len(at), everyone if spare >> d & 1 else 0, np.uint64) for d in range(digits)]
    for plane in range(0, BITS, 2):
        a, b = left[plane] ^ right[plane], left[plane + 1] ^ right[plane + 1]
        if digits:
            carry = (a & b) | (counter[0] & (a ^ b))
            counter[0] = counter[0] ^ a ^ b
            for d in range(1, digits):
                counter[d], carry = counter[d] ^ carry, counter[d] & carry
            over |= carry
        else:
            over |= a | b
        if plane % 8 == 6 and (open_ := over != everyone).mean() < 0.5:
            at, left, right, over = at[open_], left[:, open_], right[:, open_], over[open_]
            counter = [c[open_] for c in counter]
    near[at] = ~over
    return near


def group_near(values: np.ndarray, files: np.ndarray, radius: int) -> np.ndarray:
    """For each value the index of its group's first member. Only values of one file are compared.

    ``files`` is sorted. Every value is compared with the one ``by`` places on, for each ``by``
    smaller than the largest file; values of smaller files are left out as ``by`` grows.
    """
    n = len(values)
    group = np.arange(n)
    edges = np.flatnonzero(np.concatenate([[True], files[1:] != files[:-1], [True]]))
    sizes = np.repeat(np.diff(edges), np.diff(edges))
    by, largest = 1, int(sizes.max(initial=0))
    while by < largest:
        rows = np.flatnonzero(sizes > by)
        planes, own = bit_planes(values[rows]), files[rows]
        for by in range(by, min(2 * by, largest)):
            same = np.zeros((planes.shape[1] - 1) * BITS, np.uint8)
            same[: len(rows) - by] = own[by:] == own[:-by]
            near = near_lanes(planes[:, :-1], shifted(planes, by), np.packbits(same, bitorder="little").view(np.uint64), radius)
            first = np.flatnonzero(np.unpackbits(near.view(np.uint8), bitorder="little"))
            a, b = rows[first], rows[first + by]
            apart = group[a] != group[b]
            for x, y in zip(a[apart].tolist(), b[apart].tolist()):
                while group[x] != x:
                    x = group[x]
                while group[y] != y:
                    y = group[y]
                group[max(x, y)] = min(x, y)
            while apart.any() and (group[group] != group).any():
                group = group[group]
        by += 1
    return group


def _linker(radius: int) -> Callable:
    """Links each fingerprint's node to the first of its group in the same file. Rows come sorted by file."""

    def links(values: np.ndarray, nodes: pa.Array, files: np.ndarray) -> pa.RecordBatch:
        group = group_near(values, files, radius)
        linked = np.flatnonzero(group != np.arange(len(group)))
        return pa.RecordBatch.from_arrays([nodes.take(pa.array(linked)), nodes.take(pa.array(group[linked]))], ["src", "dst"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            last, first = batch.slice(batch.num_rows - 1), held[0].slice(0, 1)
            if any(last.column(c)[0] != first.column(c)[0] for c in ("pair", "file")):
                table = pa.Table.from_batches(held).combine_chunks()
                files = np.stack([table[c].to_numpy() for c in ("pair", "file")])
                number = np.concatenate([[0], np.cumsum((files[:, 1:] != files[:, :-1]).any(axis=0))])
                done = int(np.searchsorted(number, number[-1]))
                values = table["fingerprint"].to_numpy()[:done].view(np.uint64)
                yield links(values, table["node"].slice(0, done).combine_chunks(), number[:done])
                held = table.slice(done).to_batches()
        if held:
            table = pa.Table.from_batches(held).combine_chunks()
            files = np.stack([table[c].to_numpy() for c in ("pair", "file")])
            number = np.concatenate([[0], np.cumsum((files[:, 1:] != files[:, :-1]).any(axis=0))])
            yield links(table["fingerprint"].to_numpy().view(np.uint64), table["node"].combine_chunks(), number)

    return scan


def block_masks(radius: int) -> list[int]:
    """Masks of every pair of ``radius + 2`` blocks, as signed 64-bit numbers."""
    edges = [BITS * i // (radius + 2) for i in range(radius + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in (a | b for a, b in combinations(blocks, 2))]


def link_fingerprints(folded: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Edges (src, dst) that connect the nodes of every group. ``folded``: one ``node``, never NULL, for each ``fingerprint``."""
    files = F.array(*[F.struct(F.lit(i).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("file")) for i, m in enumerate(block_masks(radius))])
    filed = folded.select("fingerprint", "node", F.inline(files))
    node = folded.schema["node"].dataType.simpleString()
    return filed.repartition("pair", "file").sortWithinPartitions("pair", "file").mapInArrow(_linker(radius), f"src {node}, dst {node}")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_each: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """One row per input row: ``id``, ``fingerprint`` (signed 64-bit) and ``group``, the group's smallest id."""
    spark = docs.sparkSession
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    stored = f"{new_run_dir(spark, 'simhash')}/fingerprints"
    kind = docs.schema[id_col].dataType.simpleString()
    narrow.mapInArrow(_fingerprints(words_each), f"id {kind}, fingerprint long").write.parquet(stored)
    found = spark.read.parquet(stored)
    # Fingerprints are the nodes, as those of documents without an id link others too.
    folded = found.groupBy("fingerprint").agg(F.min("id").alias("first")).withColumn("node", F.col("fingerprint"))
    parts = folded.join(connected_components(folded.select("node"), link_fingerprints(folded, radius)), "node")
    named = parts.join(parts.groupBy("component").agg(F.min("first").alias("group")), "component").select("fingerprint", "group")
    return found.join(named, "fingerprint", "left").select("id", "fingerprint", "group")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The document with the smallest id of every group, with all columns; documents without an id stay."""
    groups = near_duplicate_groups(docs, id_col, text_col, **options)
    later = groups.where(F.col("id") != F.col("group")).select(F.col("id").alias(id_col)).distinct()
    return docs.join(later, id_col, "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return groups.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("group").alias("component_id")
    )
