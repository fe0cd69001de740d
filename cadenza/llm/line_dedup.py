"""Delete runs of lines that already occurred, in the same or an earlier document.

A line goes if it lies in any run of lines with at least ``MIN_WORDS`` words that also
starts earlier, where documents are ordered by id and lines by place. The first copy of
every passage therefore stays, and later copies go up to their last line on both sides.
Lines without words belong to no run and do not break one.

It is enough to compare stretches: the fewest consecutive lines with ``MIN_WORDS`` words
from some line on, or up to some line. Those inside a repeated run repeat with it. The
one from its first line on and the ones up to each later line cover all of it.

Stretches are found by winnowing. Shorter runs of lines (half the words) are hashed,
and each stretch selects the smallest hash inside it, so equal stretches select equal
fingerprints. Only where a fingerprint repeats are the stretches around it compared.

A NULL text stays NULL. Rows that share an id count as one document; a row without an
id comes first and is left as it is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

MIN_WORDS = 50

STRETCH = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("hash", pa.int64())])


def _signed(data: bytes) -> int:
    return int.from_bytes(xxhash.xxh64_digest(data), "big", signed=True)


def winnow_lines(text: bytes, min_words: int = MIN_WORDS) -> dict[int, dict[int, list[tuple[int, int, int]]]]:
    """Selected fingerprint -> its places in the text -> the stretches there as (first line, last line, hash)."""
    lines = [(i, n, xxhash.xxh64_digest(line)) for i, line in enumerate(text.split(b"\n")) if (n := len(line.split()))]
    total = np.concatenate([[0], np.cumsum([n for _, n, _ in lines], dtype=np.int64)])
    if total[-1] < min_words:
        return {}
    starts = np.arange(len(lines))
    ends = np.searchsorted(total, total[starts] + min_words)
    short_ends = np.searchsorted(total, total[starts] + (min_words + 1) // 2)
    last_starts = np.searchsorted(total, total[1:] - min_words, side="right") - 1
    onward = {(a, b) for a, b in zip(starts.tolist(), ends.tolist()) if b <= len(lines)}
    upto = {(a, b) for b, a in enumerate(last_starts.tolist(), 1) if a >= 0}
    hashes = b"".join(h for _, _, h in lines)
    short = [_signed(hashes[8 * a : 8 * b]) for a, b in zip(starts.tolist(), short_ends.tolist())]
    selected: dict[int, dict[int, list[tuple[int, int, int]]]] = {}
    for a, b in sorted(onward | upto):
        inside = int(np.searchsorted(short_ends[a:b], b, side="right"))
        place = min(range(a, a + inside), key=short.__getitem__)
        stretch = (lines[a][0], lines[b - 1][0], _signed(hashes[8 * a : 8 * b]))
        selected.setdefault(short[place], {}).setdefault(place, []).append(stretch)
    return selected


def _winnow(min_words: int) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, prints, places, stretches = [], [], [], []
            for row, text in enumerate(batch.column(1)):
                for selected, found in winnow_lines(text.as_py() or b"", min_words).items():
                    at.append(row)
                    prints.append(selected)
                    places.append(len(found))
                    stretches.append([{"start": a, "end": b, "hash": h} for there in found.values() for a, b, h in there])
            ids = batch.column(0).take(pa.array(at, pa.int64()))
            columns = [ids, pa.array(prints, pa.int64()), pa.array(places, pa.int32()), pa.array(stretches, pa.list_(STRETCH))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "print", "places", "stretches"])

    return scan


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Runs of lines to delete: ``id``, ``start`` and ``end`` (line numbers from 0, end included); runs may overlap."""
    kind = docs.schema[id_col].dataType.simpleString()
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    prints = narrow.mapInArrow(_winnow(min_words), f"id {kind}, print long, places int, stretches array<struct<start:int,end:int,hash:long>>")
    again = prints.groupBy("print").agg(F.sum("places").alias("n")).where("n > 1").select("print")
    stretches = prints.join(again, "print").select("id", F.inline("stretches"))
    first = stretches.groupBy("hash").agg(F.min(F.struct("id", "start")).alias("first"))
    later = stretches.join(first, "hash").where(F.struct("id", "start") > F.col("first"))
    return later.where(F.col("id").isNotNull()).select("id", "start", "end")


@F.pandas_udf(StringType())
def _without_lines(texts: pd.Series, runs: pd.Series) -> pd.Series:
    def kept(text: str, runs) -> str:
        lines = text.split("\n")
        gone = np.zeros(len(lines) + 1, np.int64)
        for run in runs:
            gone[run["start"]] += 1
            gone[run["end"] + 1] -= 1
        return "\n".join(line for line, n in zip(lines, np.cumsum(gone)) if not n)

    return pd.Series([t if t is None or r is None else kept(t, r) for t, r in zip(texts, runs)], dtype=object)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """All documents and columns, without the lines of runs that occurred earlier."""
    runs = repeated_runs(docs, id_col, text_col, min_words).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("runs"))
    whole = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("id")).join(runs, "id", "left")
    return whole.select(*[_without_lines(f"row.{c}", "runs").alias(c) if c == text_col else F.col(f"row.{c}") for c in docs.columns])


def deduplicated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one, or its own text, already has."""
    return drop_repeated_lines(spark.read.parquet(f"{base_dir}/documents.parquet"))
