"""Find word pairs and triples that occur together more often than their parts suggest.

Texts are parsed prefix-free: a hash of the eight bytes from each word on picks triggers by
their content alone, and a chunk runs from one trigger to the end of the next. Repeated
passages thereby fall into equal chunks. The dictionary holds each distinct chunk once
with its frequency in the parse, and phrases are counted inside distinct chunks, weighted
by that frequency. Neighbouring chunks share the words of a trigger; a phrase belongs to
the chunk in which it starts before the last trigger, so that no occurrence counts twice.

Most phrases are rare, and those never become rows. Each part of the dictionary first sends
short hashes of its phrases and learns which of them are frequent anywhere. Different
phrases may share a hash, which only lets a few rare ones through to the exact count.

``.,;:!?`` and line breaks end a piece, which no phrase crosses; blanks and tabs part words.
Everything is counted per language, a NULL language being ``und``. NULL and empty texts
have no words. Repeated rows count each time.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cadenza.session import new_run_dir

MAX_WORDS = 3
MIN_TIMES = 10
TOP = 2000
#: A phrase is dropped if a longer one holds this share of its occurrences, in percent.
COVERED_PERCENT = 50

#: Stands for the end of a piece; no word can hold it.
END = b"."
BLANK = 0x20
BREAKS = bytes.maketrans(b".,;:!?\x0b\x0c\r", b"\n" * 9)
#: Frequent pairs of letters. On their way through the shuffles each is written as one capital letter, which no lower-cased word has.
PAIRS = "th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha".split()
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Words from one trigger to the next, on average.
PERIOD = 32
#: Distinct chunks that a task holds before it passes them on.
HELD = 100_000
#: Bytes of text for each part of the dictionary, and for each part of the hashes.
PART_BYTES = 8_000_000
#: Bits that tell hashes of one part from each other.
HASH_BITS = 24
#: Parts in which each language's phrases are ranked before the best of all parts are.
PARTS = 256
UNKNOWN = "und"


def chunks_of(text: bytes, overlap: int = MAX_WORDS - 1) -> list[bytes]:
    """Chunks of a text in order. Each ends with the ``overlap`` words that start the next; the last ends with marks."""
    words = text.lower().translate(BREAKS).replace(b"\n", b" . ").split()
    if not words:
        return []
    line = b" ".join(words + [END] * overlap)
    for pair, capital in zip(PAIRS, CAPITALS):
        line = line.replace(pair.encode(), capital.encode())
    padded = np.frombuffer(line + bytes(8), np.uint8)
    starts = np.concatenate([[0], np.flatnonzero(padded == BLANK) + 1, [len(line) + 1]])
    seen = np.ndarray(len(line), "<u8", padded, strides=(1,))[starts[: len(words)]]
    seen = (seen ^ (seen >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    cuts = np.flatnonzero((seen >> np.uint64(40)) % np.uint64(PERIOD) == 0)
    first = np.concatenate([[0], cuts[cuts > 0], [len(words)]])
    return [line[a:b] for a, b in zip(starts[first[:-1]].tolist(), (starts[first[1:] + overlap] - 1).tolist())]


class Phrases(NamedTuple):
    """All phrases of a part of the dictionary, by the word where they start.

    ``words[k]`` are the places in ``vocabulary`` of the words at distance ``k``, ``inside[k]`` tells whether the piece
    goes on that far, and ``codes[k]`` are the hashes of the phrases up to there.
    """

    lang: pa.Array
    times: np.ndarray
    vocabulary: pa.Array
    words: list[np.ndarray]
    inside: list[np.ndarray]
    codes: list[np.ndarray]


def hashed(strings: pa.Array) -> np.ndarray:
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def phrases_of(chunks: pa.Table, parts: int, max_words: int = MAX_WORDS) -> Phrases:
    """Phrases of up to ``max_words`` words. Equal chunks are added up first."""
    dictionary = chunks.group_by(["lang", "chunk"]).aggregate([("times", "sum")]).combine_chunks()
    split = pc.split_pattern(dictionary["chunk"].combine_chunks(), " ")
    words, chunk = split.flatten().dictionary_encode(), pc.list_parent_indices(split).to_numpy()
    ids, vocabulary = words.indices.to_numpy(), words.dictionary
    mark = pc.equal(vocabulary, END.decode()).to_numpy(zero_copy_only=False)[ids]
    ahead = max_words - 1
    at = np.flatnonzero(~mark[: len(ids) - ahead] & (chunk[: len(ids) - ahead] == chunk[ahead:]))
    langs = dictionary["lang"].combine_chunks().dictionary_encode()
    lang = langs.indices.to_numpy()[chunk[at]]
    values, mixed, inside = hashed(vocabulary), hashed(langs.dictionary)[lang], np.ones(len(at), bool)
    found = Phrases(langs.dictionary.take(pa.array(lang)), dictionary["times_sum"].to_numpy()[chunk[at]], vocabulary, [], [], [])
    for k in range(max_words):
        inside = inside & ~mark[at + k]
        mixed = (mixed ^ (mixed >> np.uint64(29)) ^ values[ids[at + k]]) * np.uint64(0xBF58476D1CE4E5B9)
        top = mixed ^ (mixed >> np.uint64(32))
        part, rest = (top >> np.uint64(HASH_BITS)) % np.uint64(parts), top & np.uint64((1 << HASH_BITS) - 1)
        found.words.append(ids[at + k])
        found.inside.append(inside)
        found.codes.append((part << np.uint64(HASH_BITS) | rest).astype(np.int64))
    return found


def _packed(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One binary value for each stretch of ``values`` up to the next of ``ends``."""
    offsets = (np.concatenate([[0], ends]) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _unpacked(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _codes(hashes: pa.Table) -> np.ndarray:
    return _unpacked(hashes["high"], "u1").astype(np.int64) << 16 | _unpacked(hashes["low"], "<u2")


def _chunker(overlap: int) -> Callable:
    """Chunks of the texts with their numbers, added up within the task as far as memory allows."""

    def passed_on(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            columns = [pa.array([lang] * len(found), pa.string()), pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "chunk", "times"])
        counts.clear()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                counts[lang].update(chunks_of(text.as_py() or b"", overlap))
            if sum(map(len, counts.values())) > HELD:
                yield from passed_on(counts)
        yield from passed_on(counts)

    return scan


def _asker(parts: int, max_words: int, enough: int) -> Callable:
    """For each part of the hashes those of this part's phrases, in order, and how often they occur, up to ``enough``."""

    def ask(key: tuple, chunks: pa.Table) -> pa.Table:
        found = phrases_of(chunks, parts, max_words)
        times = np.minimum(found.times, enough)
        both = np.sort(np.concatenate([(codes << 8 | times)[inside] for codes, inside in zip(found.codes, found.inside)]))
        codes = both >> 8
        first = np.flatnonzero(np.diff(codes, prepend=-1))
        times = np.minimum(np.add.reduceat(both & 255, first), enough) if len(first) else first
        codes = codes[first]
        ends = np.searchsorted(codes, np.arange(1, parts + 1) << HASH_BITS)
        columns = [pa.array(np.full(parts, key[0].as_py(), np.int32)), pa.array(np.arange(parts, dtype=np.int32))]
        columns += [_packed(codes.astype("<u2"), ends), _packed((codes >> 16).astype("u1"), ends), _packed(times.astype("u1"), ends)]
        return pa.table(columns, ["asks", "part", "low", "high", "times"])

    return ask


def _answerer(enough: int) -> Callable:
    """Of the hashes that each part of the dictionary sent, those that occur ``enough`` times in all parts together."""

    def answer(hashes: pa.Table) -> pa.Table:
        codes = _codes(hashes)
        frequent = (np.bincount(codes, _unpacked(hashes["times"], "u1"), 1 << HASH_BITS) >= enough)[codes]
        ends = np.concatenate([[0], np.cumsum(frequent)])[np.cumsum(pc.binary_length(hashes["high"]).to_numpy())]
        codes = codes[frequent]
        return pa.table([hashes["asks"], hashes["part"], _packed(codes.astype("<u2"), ends), _packed((codes >> 16).astype("u1"), ends)], ["asks", "part", "low", "high"])

    return answer


def _speller(parts: int, max_words: int) -> Callable:
    """For each word the longest frequent phrase from there on, added up; the empty one if the word itself is rare."""

    def spell(chunks: pa.Table, answers: pa.Table) -> pa.Table:
        if not chunks.num_rows:
            return pa.table({"key": pa.array([], pa.string()), "times": pa.array([], pa.int64())})
        found = phrases_of(chunks, parts, max_words)
        part = np.repeat(answers["part"].to_numpy().astype(np.int64), pc.binary_length(answers["high"]).to_numpy())
        frequent = pa.array(part << HASH_BITS | _codes(answers))
        size = np.zeros(len(found.times), np.int64)
        for k, (codes, inside) in enumerate(zip(found.codes, found.inside), 1):
            size[inside & pc.is_in(pa.array(codes), frequent).to_numpy(zero_copy_only=False)] = k
        names = [f"word_{k}" for k in range(max_words)]
        columns = [pa.array(words, mask=size <= k) for k, words in enumerate(found.words)]
        longest = pa.table([found.lang, pa.array(found.times), *columns], ["lang", "times", *names])
        longest = longest.group_by(["lang", *names]).aggregate([("times", "sum")]).combine_chunks()
        first, *others = [found.vocabulary.take(longest[name].combine_chunks()) for name in names]
        phrases = pc.binary_join_element_wise(pc.fill_null(first, ""), *others, " ", null_handling="skip")
        return pa.table([pc.binary_join_element_wise(longest["lang"].combine_chunks(), phrases, "\n"), longest["times_sum"]], ["key", "times"])

    return spell


def phrase_counts(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_words: int = MAX_WORDS, min_times: int = MIN_TIMES
) -> DataFrame:
    """``lang``, ``phrase`` (words joined by blanks) and ``times``, from ``min_times`` on; the empty phrase counts all words.

    Only the longest frequent phrase from each word on is spelled out and counted. Its beginnings
    occur wherever it does, so that theirs are sums of its counts.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col(text_col).cast("binary").alias("text"))
    parts = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES
    enough = max(1, min(min_times, 255))
    chunks = texts.mapInArrow(_chunker(max_words - 1), "lang string, chunk string, times long")
    dictionary = chunks.withColumn("part", F.pmod(F.xxhash64("lang", "chunk"), F.lit(parts)).cast("int")).groupBy("part")
    asked = dictionary.applyInArrow(_asker(parts, max_words, enough), "asks int, part int, low binary, high binary, times binary")
    answers = asked.where(F.octet_length("high") > 0).groupBy("part").applyInArrow(_answerer(enough), "asks int, part int, low binary, high binary")
    spelled = dictionary.cogroup(answers.groupBy("asks")).applyInArrow(_speller(parts, max_words), "key string, times long")
    longest = spelled.groupBy("key").agg(F.sum("times").alias("times"))
    begin = [F.substring_index("phrase", " ", k) for k in range(max_words + 1)]
    whole = F.when((begin[-1] != begin[-2]) & (F.col("times") >= min_times), begin[-1])
    begins = F.array(begin[0], *[F.when(b != a, b) for a, b in zip(begin, begin[1:-1])], whole)
    counts = longest.select(*_lang_and_phrase(), "times").select("lang", F.explode(begins).alias("phrase"), "times").where("phrase IS NOT NULL")
    added = counts.groupBy(F.concat_ws("\n", "lang", "phrase").alias("key")).agg(F.sum("times").alias("times"))
    kept = added.select(*_lang_and_phrase(), "times").where((F.col("times") >= min_times) | (F.col("phrase") == ""))
    written_out = reduce(lambda text, code: F.replace(text, F.lit(code[1]), F.lit(code[0])), zip(PAIRS, CAPITALS), F.col("phrase"))
    return kept.withColumn("phrase", written_out)


def _lang_and_phrase() -> list[Column]:
    """Both parts of a key: no phrase holds the line break between them."""
    phrase = F.substring_index("key", "\n", -1)
    return [F.left("key", F.char_length("key") - F.char_length(phrase) - 1).alias("lang"), phrase.alias("phrase")]


def _joined(words: Column, start: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def mine_collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_words: int = MAX_WORDS, min_times: int = MIN_TIMES, top: int = TOP
) -> DataFrame:
    """The ``top`` phrases of each language by how often the words meet, squared, against how often both parts occur.

    Of all ways to cut a phrase in two the one with the lowest score counts. Phrases that
    mostly occur inside a longer one are left out.
    """
    folder = f"{new_run_dir(docs.sparkSession, 'collocations')}/counts"
    phrase_counts(docs, text_col, lang_col, max_words, min_times).write.parquet(folder)
    counts = docs.sparkSession.read.parquet(folder)
    words = F.split("phrase", " ")
    phrases = counts.where(F.contains("phrase", F.lit(" "))).select("lang", "phrase", F.col("times").alias("a"), words.alias("words"), F.size(words).alias("size"))
    cuts = phrases.select("lang", "phrase", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _joined("words", 1, F.col("k")).alias("left"), _joined("words", F.col("k") + 1, F.col("size")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("times").alias(name)), ["lang", side])
    exact = {c: f"cast({c} as decimal(15, 0))" for c in "alr"}
    score = F.expr(f"1000000BD * {exact['a']} * {exact['a']} div ({exact['l']} * {exact['r']})")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = phrases.where("size > 2").select("lang", "a", "words", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("n"))
    inner = inner.select("lang", "a", "words", "n", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("n") + 1)).alias("at"))
    covers = inner.groupBy("lang", _joined("words", F.col("at"), F.col("n")).alias("phrase")).agg(F.max("a").alias("longer"))
    free = scored.join(covers, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * COVERED_PERCENT))

    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    best = free.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", F.col("times").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The strongest collocations of each language over all documents."""
    return mine_collocations(spark.read.parquet(f"{base_dir}/documents.parquet"))
