"""Find and remove benchmark passages in training documents.

Words are runs of digits, letters a-z (A-Z lower-cased) and non-ASCII characters.
Each benchmark item is cut into windows of ten consecutive words; an item with fewer
words, but at least one, is one window. The windows go to every executor as a hash
set, and each document's own word windows are looked up there. A hit counts only if
all its words agree.

The benchmark's size is checked before it is sent. Beyond ``max_bytes`` of text it is
cut into blocks, and the documents are scanned once for each block.

NULL and empty texts have no words. An item without words, or with a NULL text, has no
windows; a NULL item id is found but not listed.
"""

from __future__ import annotations

import pickle
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cadenza.session import new_run_dir

WINDOW = 10
#: UTF-8 bytes of benchmark text that are sent to the executors at once.
MAX_BYTES = 32_000_000

#: Byte by byte: A-Z to a-z; digits, a-z and bytes of non-ASCII characters stay; all else is a space.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class WindowSet:
    """Hash set of word windows, by window length, with the items each came from."""

    def __init__(self, items: list[tuple[str | None, bytes]], width: int = WINDOW):
        self.numbers: dict[bytes, int] = {}
        found: dict[int, dict[tuple[int, ...], set]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            ids = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text))
            size = min(width, len(ids))
            for i in range(len(ids) - size + 1 if size else 0):
                found[size][ids[i : i + size]].add(item)
        self.tables = {size: self._table(size, windows) for size, windows in found.items()}

    @staticmethod
    def _table(size: int, windows: dict[tuple[int, ...], set]) -> tuple:
        """Sorted hashes, the windows' words and items in that order, and the factors of the hash."""
        words = np.array(list(windows), np.uint64).reshape(-1, size)
        for seed in range(100):
            factors = np.random.default_rng(seed).integers(1, 2**63, size, np.uint64) * np.uint64(2) + np.uint64(1)
            hashes = (words * factors).sum(axis=1, dtype=np.uint64)
            order = np.argsort(hashes, kind="stable")
            if (np.diff(hashes[order]) != 0).all():
                break
        else:
            raise ValueError("no hash keeps the benchmark windows apart")
        items = list(windows.values())
        return hashes[order], words[order], [items[i] for i in order], factors

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Word ranges covered by windows, joined where they touch, and the items they belong to."""
        ids = np.fromiter(map(self.numbers.get, words, repeat(0)), np.uint64, len(words))
        known = np.concatenate([[0], np.cumsum(ids > 0)])
        edges, items = np.zeros(len(words) + 1, np.int64), set()
        for size, (hashes, rows, owners, factors) in self.tables.items():
            if len(words) < size:
                continue
            starts = np.flatnonzero(known[size:] - known[:-size] == size)
            if not len(starts):
                continue
            window = ids[starts[:, None] + np.arange(size)]
            at = np.minimum(np.searchsorted(hashes, (window * factors).sum(axis=1, dtype=np.uint64)), len(hashes) - 1)
            hit = (rows[at] == window).all(axis=1)
            np.add.at(edges, starts[hit], 1)
            np.add.at(edges, starts[hit] + size, -1)
            for i in np.unique(at[hit]):
                items |= owners[i]
        covered = np.concatenate([[0], np.cumsum(edges)[:-1] > 0, [0]]).astype(np.int8)
        turns = np.flatnonzero(np.diff(covered))
        return [(int(a), int(b)) for a, b in turns.reshape(-1, 2)], items


def merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges in order, joined where they touch or overlap."""
    merged: list[tuple[int, int]] = []
    for a, b in sorted(ranges):
        if merged and a <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
        else:
            merged.append((a, b))
    return merged


def cut_words(text: bytes, ranges: list[tuple[int, int]]) -> bytes:
    """The text without the given word ranges and what stands between their words."""
    spans = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(WORD_BYTES))]
    kept, at = [], 0
    for a, b in ranges:
        kept.append(text[at : spans[a][0]])
        at = spans[b - 1][1]
    return b"".join([*kept, text[at:]])


HITS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _scanner(sent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds what one block of windows finds to each row's ``n_words``, ``hits`` and ``items``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = pickle.loads(sent.value)
        for batch in batches:
            counts, hits, items = [], [], []
            earlier = zip(batch.column("hits").to_pylist(), batch.column("items").to_pylist())
            for text, (ranges, owners) in zip(batch.column("text"), earlier):
                words = words_of(text.as_py() or b"")
                found, of = windows.find(words)
                counts.append(len(words))
                both = merge_ranges([*[(r["start"], r["end"]) for r in ranges], *found]) if found else [(r["start"], r["end"]) for r in ranges]
                hits.append([{"start": a, "end": b} for a, b in both])
                items.append(sorted({*owners, *(str(i) for i in of if i is not None)}))
            new = {"n_words": pa.array(counts, pa.int64()), "hits": pa.array(hits, HITS), "items": pa.array(items, pa.list_(pa.string()))}
            yield pa.RecordBatch.from_arrays([new.get(n, batch.column(n)) for n in batch.schema.names], batch.schema.names)

    return scan


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    width: int = WINDOW,
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """One row per document row: ``id``, ``text`` (binary), ``n_words``, ``hits`` and ``items``.

    ``hits`` are ranges of words (end exclusive) covered by benchmark windows,
    ``items`` the ids, as text and in order, of the items those windows come from.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("binary").alias("text")).where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // max_bytes) or 1
    found = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).cast("binary").alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<start:long,end:long>>").alias("hits"),
        F.array().cast("array<string>").alias("items"),
    )
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        windows = WindowSet([(r["item"], bytes(r["text"])) for r in own], width)
        found = found.mapInArrow(_scanner(spark.sparkContext.broadcast(cloudpickle.dumps(windows))), found.schema)
        if block < blocks - 1:
            found.write.parquet(folder := f"{new_run_dir(spark, 'decontaminate')}/block")
            found = spark.read.parquet(folder)
    return found


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents in which no benchmark window occurs, with all their columns."""
    whole = docs.select(F.struct(*docs.columns).alias("row"), F.col(text_col).alias("text"))
    found = find_contamination(whole, benchmark, "row", "text", **options)
    return found.where(F.size("hits") == 0).select("id.*")


@F.udf(StringType())
def _without(text, hits):
    return None if text is None else cut_words(bytes(text), [(h["start"], h["end"]) for h in hits]).decode("utf-8", "replace")


def cut_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """All documents, without the words that benchmark windows cover."""
    whole = docs.select(F.struct(*docs.columns).alias("row"), F.col(text_col).alias("text"))
    found = find_contamination(whole, benchmark, "row", "text", **options)
    text = F.when(F.size("hits") == 0, F.col(f"id.{text_col}")).otherwise(_without("text", "hits"))
    return found.select(*[text.alias(c) if c == text_col else F.col(f"id.{c}") for c in docs.columns])


def contamination_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that are part of a benchmark passage, and the items they come from."""
    found = find_contamination(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"])
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
