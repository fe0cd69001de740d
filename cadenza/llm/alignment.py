"""Align the tokens of two tokenizers over the same text, and count which tokens correspond.

Both token sequences cut the same bytes. Where a token of each ends at the same byte there
is a shared cut. Cuts are found by divide and conquer: within an interval, each side in turn
is bisected for an end at or after the other's, from the middle to the right and then from
the middle to the left, until both agree; then both halves follow. An interval without an
inner cut is a leaf, the group of tokens that only correspond as a whole. The texts of a
batch lie end to end and all their intervals are halved together.

The last tokens of a group are linked. One of two tokens that end together is always a
suffix of the other, so the number of distinct links is bounded by the bytes of both
vocabularies, whatever the corpus: the counts fit into a broadcast.

Texts are encoded with a blank in front and without special tokens. NULL and empty texts,
and those that either tokenizer doesn't give back byte for byte, have no tokens.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.session import new_run_dir

BYTE_LEVEL = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
#: How the byte-level tokenizer splits texts before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text that are aligned at once, and documents whose links are rated at once.
ALIGNED = 1 << 19
RATED = 200
#: Separators in the spelling of groups: within one side, between the sides, between groups.
WITHIN, SIDES, GROUPS = ",", "|", ";"


class Encoder(NamedTuple):
    """Function from texts to token ids, and the bytes of each id."""

    encode: Callable[[list[str]], list[list[int]]]
    spelling: list[bytes]


def _byte_alphabet() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others, in order, from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def byte_level_encoder(definition: str) -> Encoder:
    """Encoder of a byte-level tokenizer, from the content of its JSON file. Its ids are in the order of its merges."""
    alphabet = _byte_alphabet()
    ranks = {bytes(alphabet[c] for c in token): number for token, number in json.loads(definition)["model"]["vocab"].items()}
    spelling = [b""] * (max(ranks.values()) + 1)
    for spelled, number in ranks.items():
        spelling[number] = spelled
    tokenizer = tiktoken.Encoding("byte level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    return Encoder(lambda texts: [tokenizer.encode_ordinary(f" {t}") for t in texts], spelling)


@lru_cache(maxsize=2)
def piece_encoder(model: bytes) -> Encoder:
    """Encoder of a sentencepiece model, which itself puts a blank in front, from the content of its file."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    spelling = [
        bytes([int(piece[3:5], 16)]) if pieces.is_byte(number) else piece.replace("▁", " ").encode()
        for number, piece in enumerate(pieces.id_to_piece(list(range(pieces.get_piece_size()))))
    ]
    return Encoder(lambda texts: pieces.encode(texts, num_threads=1), spelling)


def _meeting(a: np.ndarray, b: np.ndarray, low: np.ndarray, middle: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Per interval, an end shared by ``a`` and ``b`` strictly between ``low`` and ``high``, near the middle; -1 if none."""
    found = np.full(len(low), -1)
    open_, at = np.arange(len(low)), middle
    while len(open_):
        other = b[np.searchsorted(b, at)]
        back = a[np.searchsorted(a, other)]
        same = back == other
        found[open_[same & (other < high[open_])]] = other[same & (other < high[open_])]
        on = ~same & (back < high[open_])
        open_, at = open_[on], back[on]
    open_ = np.flatnonzero(found < 0)
    at = middle[open_] - 1
    while len(open_):
        other = b[np.searchsorted(b, at, side="right") - 1]
        back = a[np.searchsorted(a, other, side="right") - 1]
        same = back == other
        found[open_[same & (other > low[open_])]] = other[same & (other > low[open_])]
        on = ~same & (back > low[open_])
        open_, at = open_[on], back[on]
    return found


def shared_cuts(a: np.ndarray, b: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """All ends that ``a`` and ``b`` share, in order. Both hold every one of ``borders``, which start with 0."""
    cuts = [borders]
    low, high = borders[:-1], borders[1:]
    while len(low):
        first, last = np.searchsorted(a, low), np.searchsorted(a, high)
        inner = last - first > 1
        low, high = low[inner], high[inner]
        cut = _meeting(a, b, low, a[(first + last)[inner] // 2], high)
        low, cut, high = low[cut >= 0], cut[cut >= 0], high[cut >= 0]
        cuts.append(cut)
        low, high = np.concatenate([low, cut]), np.concatenate([cut, high])
    return np.sort(np.concatenate(cuts))


class Aligned(NamedTuple):
    """Of texts with tokens: token counts, group counts, spelled groups and the linked ids, text after text."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: list[str]
    link_a: np.ndarray
    link_b: np.ndarray


def align(tokens_a: list[list[int]], tokens_b: list[list[int]], a: Encoder, b: Encoder) -> Aligned:
    """Groups and links of texts that both encoders give back; no text is empty."""
    sides = []
    for tokens, encoder in ((tokens_a, a), (tokens_b, b)):
        ids = np.concatenate([np.array(t, np.int64) for t in tokens])
        ends = np.cumsum(np.fromiter((len(s) for s in encoder.spelling), np.int64, len(encoder.spelling))[ids])
        last = np.cumsum([len(t) for t in tokens])
        sides.append((ids, ends, last))
    (ids_a, ends_a, last_a), (ids_b, ends_b, last_b) = sides
    borders = np.concatenate([[0], ends_a[last_a - 1]])
    cuts = shared_cuts(np.concatenate([[0], ends_a]), np.concatenate([[0], ends_b]), borders)[1:]
    closing_a, closing_b = np.searchsorted(ends_a, cuts), np.searchsorted(ends_b, cuts)
    group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
    mark_a, mark_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
    mark_a[closing_a], mark_b[closing_b] = 1, 2
    place_a = np.arange(len(ids_a)) + np.concatenate([[0], closing_b + 1])[group_a]
    place_b = np.arange(len(ids_b)) + closing_a[group_b] + 1
    order = np.empty(len(ids_a) + len(ids_b), np.int64)
    order[place_a], order[place_b] = ids_a * 3 + mark_a, ids_b * 3 + mark_b
    words = _spelled_ids(max(len(a.spelling), len(b.spelling)))
    bounds = np.concatenate([[0], last_a + last_b]).tolist()
    groups = ["".join(map(words.__getitem__, order[x:y].tolist()))[:-1] for x, y in zip(bounds, bounds[1:])]
    n_groups = np.diff(np.searchsorted(cuts, borders, side="right"))
    return Aligned(np.diff(last_a, prepend=0), np.diff(last_b, prepend=0), n_groups, groups, ids_a[closing_a], ids_b[closing_b])


@lru_cache(maxsize=1)
def _spelled_ids(n: int) -> list[str]:
    return [f"{i}{mark}" for i in range(n) for mark in (WITHIN, SIDES, GROUPS)]


def _given_back(ids: list[int], spelling: list[bytes], text: bytes) -> bool:
    return b"".join(map(spelling.__getitem__, ids)) == text


def _aligner(definition: str, model: bytes) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = byte_level_encoder(definition), piece_encoder(model)
        for batch in batches:
            sizes = np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in batch.column("text").cast(pa.binary())])
            parts = np.flatnonzero(np.diff(sizes // ALIGNED, prepend=0)).tolist()
            for start, end in zip([0, *parts], [*parts, batch.num_rows]):
                if start < end:
                    yield _aligned_rows(batch.slice(start, end - start), a, b)

    return scan


def _aligned_rows(batch: pa.RecordBatch, a: Encoder, b: Encoder) -> pa.RecordBatch:
    texts = batch.column("text").to_pylist()
    rows = [i for i, t in enumerate(texts) if t]
    tokens_a, tokens_b = (e.encode([texts[i] for i in rows]) if rows else [] for e in (a, b))
    good = [k for k, i in enumerate(rows) if all(_given_back(t[k], e.spelling, f" {texts[i]}".encode()) for t, e in ((tokens_a, a), (tokens_b, b)))]
    counts, spelled = np.zeros((3, len(texts)), np.int64), [""] * len(texts)
    link_a = link_b = np.zeros(0, np.int64)
    if good:
        found = align([tokens_a[k] for k in good], [tokens_b[k] for k in good], a, b)
        at = [rows[k] for k in good]
        counts[:, at] = found.n_a, found.n_b, found.n_groups
        for i, groups in zip(at, found.groups):
            spelled[i] = groups
        link_a, link_b = found.link_a, found.link_b
    offsets = pa.array(np.concatenate([[0], np.cumsum(counts[2])]), pa.int32())
    links = pa.ListArray.from_arrays(offsets, pa.array(link_a << 32 | link_b))
    columns = [batch.column("row"), *map(pa.array, counts), links, pa.array(spelled, pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["row", "n_a", "n_b", "n_groups", "links", "groups"])


def align_tokens(docs: DataFrame, keep: list[str], tokenizer_dir: str, text_col: str = "text") -> DataFrame:
    """Per document row: the columns ``keep`` as ``row``, ``n_a``, ``n_b``, ``n_groups``, ``links`` and ``groups``.

    ``links`` holds the linked ids of the byte-level and the piece tokenizer as upper and lower half of a number,
    ``groups`` all ids as ``a1,a2|b1;a3|b2,b3``. Only the caller needs the tokenizers' files, the executors don't.
    """
    with open(os.path.join(tokenizer_dir, BYTE_LEVEL), encoding="utf-8") as a, open(os.path.join(tokenizer_dir, PIECES), "rb") as b:
        definition, model = a.read(), b.read()
    whole = docs.select(F.struct(*keep).alias("row"), F.col(text_col).alias("text"))
    result = f"row {whole.schema['row'].dataType.simpleString()}, n_a long, n_b long, n_groups long, links array<long>, groups string"
    return whole.mapInArrow(_aligner(definition, model), result)


def _link_adder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct links and how often each occurs in a batch."""
    for batch in batches:
        links, n = np.unique(batch.column("links").flatten().to_numpy(zero_copy_only=False), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(links, pa.int64()), pa.array(n, pa.int64())], ["link", "n"])


def count_links(aligned: DataFrame) -> DataFrame:
    """``link`` and its number ``n`` in the corpus; no more rows than both vocabularies have bytes."""
    return aligned.select("links").mapInArrow(_link_adder, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))


def rate_links(aligned: DataFrame) -> DataFrame:
    """Add ``n_best``, links that are the most frequent of their piece in the corpus, and ``count_sum``, the frequencies of all links added up.

    ``aligned`` is read twice, so it should be stored.
    """
    table = np.array(sorted(count_links(aligned).collect()), np.int64).reshape(-1, 2)
    link, n = table.T
    pieces, piece = np.unique(link & 0xFFFFFFFF, return_inverse=True)
    most = np.zeros(len(pieces), np.int64)
    np.maximum.at(most, piece, n)
    known = aligned.sparkSession.sparkContext.broadcast((link, n, n == most[piece]))

    @F.arrow_udf("struct<n_best:long,count_sum:long>")
    def rated(links: pa.Array) -> pa.Array:
        link, n, best = known.value
        rows = []
        for part in (links.slice(at, RATED) for at in range(0, len(links), RATED)):
            ends = np.cumsum(part.value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64)
            place = np.searchsorted(link, part.flatten().to_numpy(zero_copy_only=False))
            sums = [np.concatenate([[0], np.cumsum(values[place], dtype=np.int64)])[ends] for values in (best, n)]
            rows.append(np.diff(sums, prepend=0, axis=1))
        n_best, count_sum = np.hstack(rows) if rows else np.zeros((2, 0), np.int64)
        return pa.StructArray.from_arrays([pa.array(n_best), pa.array(count_sum)], ["n_best", "count_sum"])

    return aligned.withColumn("rated", rated("links")).select(*aligned.columns, "rated.*")


def alignment_report(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers correspond in every document. Their folder defaults to ``TOKENIZER_DIR``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    folder = new_run_dir(spark, "alignment")
    found = align_tokens(docs, ["doc_id"], tokenizer_dir or os.environ["TOKENIZER_DIR"])
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found.select("row.doc_id", "n_a", "n_b", "n_groups", "links", digest.alias("groups_sha256")).write.parquet(folder)
    rated = rate_links(spark.read.parquet(folder))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", F.size("links").cast("long").alias("n_links"), "n_best", "count_sum", "groups_sha256")
