"""Remove every long byte string that occurs more than once, within or across documents.

Prefix-free parsing keeps the work in proportion to the text, not to the suffixes:

* A rolling hash picks triggers: a string that starts at ``p`` belongs to the trigger
  with the smallest hash in the ``REACH`` bytes from ``p`` on, so equal strings pick equal
  triggers. Neighbouring starts with one trigger form a phrase.
* The dictionary holds each distinct phrase once, together with the text that its
  strings run into. Phrases whose trigger is followed by text found nowhere else cannot
  repeat and leave here. A phrase found twice is settled: all its strings repeat.
* What remains are phrases at the edges of repeated passages. For these each string that
  starts in a phrase is hashed, and hashes found more than once are the repeated strings.

No suffix array is built and nothing is put in order, because only equality matters here:
Spark groups and counts 64-bit hashes on all executors, and equal ones are added up
before they travel.

A NULL text counts as empty. A row without an id is neither cut nor a cause to cut others.
Rows that share an id count as copies of each other if their texts do.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.session import new_run_dir

LENGTH = 400
#: Bytes from its start in which a string looks for its trigger.
REACH = 128
#: Bytes under the rolling hash.
TRIGGER = 16

BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)


class Phrases(NamedTuple):
    """Starts ``first`` to ``last`` share a trigger; ``key`` hashes what all their strings hold, ``whole`` all they reach."""

    first: np.ndarray
    last: np.ndarray
    key: np.ndarray
    whole: np.ndarray
    sums: np.ndarray
    back: np.ndarray


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def string_hashes(sums: np.ndarray, back: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the strings from ``start`` to ``end``, by sums over all bytes before each place."""
    return mixed((sums[end] - sums[start]) * back[start] + (end - start).astype(np.uint64))


def parse(text: bytes, length: int = LENGTH, reach: int = REACH) -> Phrases | None:
    """Phrases of a text, or None if it is shorter than ``length``."""
    n = len(text)
    if n < length:
        return None
    powers = np.full(n + 1, BASE, np.uint64)
    back = np.full(n + 1, pow(BASE, -1, 2**64), np.uint64)
    powers[0] = back[0] = 1
    powers, back = np.cumprod(powers, dtype=np.uint64), np.cumprod(back, dtype=np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(BYTE_VALUES[np.frombuffer(text, np.uint8)] * powers[:-1], dtype=np.uint64, out=sums[1:])
    places = np.arange(n - TRIGGER + 1)
    low = np.uint64(n.bit_length())
    least = (string_hashes(sums, back, places, places + TRIGGER) >> low << low) | places.astype(np.uint64)
    covered = 1
    while covered < reach:
        step = min(covered, reach - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    trigger = (least[: n - length + 1] & np.uint64((1 << int(low)) - 1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], trigger[1:] != trigger[:-1]]))
    last = np.concatenate([first[1:] - 1, [len(trigger) - 1]])
    at = trigger[first]
    whole = string_hashes(sums, back, first, last + length) ^ mixed((at - first).astype(np.uint64))
    return Phrases(first, last, string_hashes(sums, back, at, at + length - reach + 1), whole, sums, back)


def strings_in(phrases: Phrases, chosen: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all strings of the chosen phrases, and their hashes."""
    sizes = (phrases.last - phrases.first + 1)[chosen]
    starts = np.repeat(phrases.first[chosen] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    return starts, string_hashes(phrases.sums, phrases.back, starts, starts + length)


def cut(text: bytes, starts: np.ndarray, length: int) -> tuple[str, bytes, list[dict[str, int]]]:
    """What is left without the strings at ``starts``, as whole characters and as bytes, and the runs removed."""
    edges = np.zeros(len(text) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + length, -1)
    gone = np.concatenate([[False], np.cumsum(edges)[:-1] > 0, [False]])
    turns = np.flatnonzero(gone[1:] != gone[:-1]).tolist()
    pieces = [text[a:b] for a, b in zip([0, *turns[1::2]], [*turns[::2], len(text)])]
    spans = [{"start": a, "end": b} for a, b in zip(turns[::2], turns[1::2])]
    return "".join(piece.decode(errors="ignore") for piece in pieces), b"".join(pieces), spans


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _parser(length: int) -> Callable:
    """Each document's distinct phrases; ``times`` is 2 for one that repeats inside the document."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys, wholes, times = [], [], [], []
            for row, text in enumerate(batch.column("text")):
                if phrases := parse(text.as_py() or b"", length):
                    whole, at, n = np.unique(phrases.whole, return_index=True, return_counts=True)
                    rows.append(np.full(len(at), row))
                    keys.append(phrases.key[at])
                    wholes.append(whole)
                    times.append(np.minimum(n, 2))
            if rows:
                ids = batch.column("id").take(pa.array(np.concatenate(rows)))
                columns = [ids, _longs(np.concatenate(keys)), _longs(np.concatenate(wholes)), pa.array(np.concatenate(times).astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "key", "whole", "times"])

    return scan


def _speller(length: int) -> Callable:
    """A row for each string of the phrases in ``lone`` and ``known``; only the former need an answer."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                phrases = parse(batch.column("text")[row].as_py(), length)
                for asks, column in ((True, "lone"), (False, "known")):
                    wanted = np.array(batch.column(column)[row].as_py() or [], np.int64)
                    if len(wanted):
                        starts, hashes = strings_in(phrases, np.isin(phrases.whole.view(np.int64), wanted), length)
                        ids = batch.column("id").take(pa.array(np.full(len(starts), row)))
                        columns = [ids, pa.array(starts.astype(np.int32)), _longs(hashes), pa.array(np.full(len(starts), asks))]
                        yield pa.RecordBatch.from_arrays(columns, ["id", "start", "string", "asks"])

    return scan


def _cutter(length: int) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in range(batch.num_rows):
                text = batch.column("text")[row].as_py() or b""
                starts = np.array(batch.column("starts")[row].as_py() or [], np.int64)
                settled = np.array(batch.column("settled")[row].as_py() or [], np.int64)
                if len(settled):
                    phrases = parse(text, length)
                    starts = np.concatenate([starts, strings_in(phrases, np.isin(phrases.whole.view(np.int64), settled), length)[0]])
                found.append(cut(text, starts, length))
            texts, kept, spans = zip(*found) if found else ((), (), ())
            span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
            columns = [batch.column("id"), pa.array(texts, pa.string()), pa.array(kept, pa.binary()), pa.array(spans, pa.list_(span))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "text", "kept", "spans"])

    return scan


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Per document: ``id``, what is left of it without repeated strings, and the ``spans`` of bytes removed.

    A cut may split a character. ``kept`` holds all remaining bytes, ``text`` only whole characters.
    """
    spark, kind = docs.sparkSession, docs.schema[id_col].dataType.simpleString()
    folder = new_run_dir(spark, "repeats")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    texts = rows.where("id IS NOT NULL")
    phrases = texts.mapInArrow(_parser(length), f"id {kind}, key long, whole long, times int")
    again = phrases.groupBy("key").agg(F.sum("times").alias("n")).where("n > 1").select("key")
    phrases.join(again, "key").write.parquet(f"{folder}/phrases")
    parsed = spark.read.parquet(f"{folder}/phrases")
    dictionary = parsed.groupBy("key", "whole").agg(F.sum("times").alias("n"), F.min("id").alias("example"))
    edges = dictionary.groupBy("key").agg((F.min("n") == 1).alias("lone"), (F.count("*") > 1).alias("several")).where("lone AND several").select("key", "lone")
    entries = dictionary.join(edges, "key", "left")
    settled = F.col("n") > 1
    known = parsed.join(entries, ["key", "whole"]).groupBy("id").agg(
        F.collect_list(F.when(settled, F.col("whole"))).alias("settled"),
        F.collect_list(F.when(~settled & F.col("lone"), F.col("whole"))).alias("lone"),
        F.collect_list(F.when(settled & F.col("lone") & (F.col("id") == F.col("example")), F.col("whole"))).alias("known"),
    )
    known.write.parquet(f"{folder}/known")
    known = spark.read.parquet(f"{folder}/known")
    open_ = known.where("size(lone) + size(known) > 0").select("id", "lone", "known")
    strings = texts.join(open_, "id").mapInArrow(_speller(length), f"id {kind}, start int, string long, asks boolean")
    repeated = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    starts = strings.where("asks").join(repeated, "string").groupBy("id").agg(F.collect_list("start").alias("starts"))
    marked = texts.join(known.select("id", "settled"), "id", "left").join(starts, "id", "left")
    uncut = rows.where("id IS NULL")
    result = f"id {kind}, text string, kept binary, spans array<struct<start:int,end:int>>"
    return marked.unionByName(uncut, allowMissingColumns=True).mapInArrow(_cutter(length), result)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Per document: ``id``, sizes in bytes and digest of what ``without_repeats`` leaves, its ``text`` and ``spans``."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return without_repeats(docs, id_col, text_col, length).select(
        "id",
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "text",
        "spans",
    )


def repeat_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """What remains of every document without strings of 400 bytes that occur more than once."""
    return remove_repeats(spark.read.parquet(f"{base_dir}/documents.parquet")).withColumnRenamed("id", "doc_id")
