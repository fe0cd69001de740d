"""Score texts for toxicity with a linear classifier trained by weak supervision.

1. Labelled documents show which words, word beginnings and frequent beginnings are typical
   of toxic text.
2. These indicators are dealt into many small lexicons. Lexicons and some patterns vote on
   each labelled document, beside the annotator. Of a lexicon only those indicators vote on
   a document that labels of the other half of the documents show to be typical, so that no
   label speaks for itself.
3. A generative label model estimates how often each voter, the annotator included, is
   right, and how strongly voters repeat each other given the truth, and turns the votes
   into the probability that a document is toxic. So wrong labels are overruled.
4. A linear classifier over the indicators learns those probabilities and scores every
   document by its text alone.

Training uses at most ``MAX_LABELLED`` labelled documents, chosen by a hash of their id;
every document is scored whole. A NULL text counts as empty. Without labelled documents
of both kinds every score is the share of toxic ones, or 0 without any.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from typing import TypeVar

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.session import new_run_dir

T = TypeVar("T")

MAX_LABELLED = 20_000
#: Indicators the classifier may use.
MAX_INDICATORS = 600
#: An indicator occurs in so many toxic documents at least, and is so many times likelier there.
MIN_TOXIC, MIN_RATIO = 5, 16.0
#: It also occurs in this share of the toxic documents. Rarer words are typical by chance, as
#: where one long toxic text has many copies, and a long clean text would hold many of them.
MIN_SHARE = 0.03
#: Lengths of the word beginnings looked at besides whole words.
BEGINNINGS = (4, 5, 6)
#: A beginning is frequent if this share of the text's words has it. Word stems that long clean
#: texts hold once by chance are telling where they keep coming back.
FREQUENT = 0.01
LEXICONS = 24
#: What is taken for granted of the annotator: as good as so many right and wrong labels of each kind.
ANNOTATOR = (9.0, 1.0)
FOLDS = 5

#: Byte by byte: A-Z to a-z; a-z and bytes of non-ASCII characters stay; all else is a space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

PATTERNS = (
    re.compile(rb"(?i)\b(?:you|you're|your|they|he|she) (?:are |is )?(?:an? |such an? )?(?:idiots?|morons?|losers?|clowns?|trash|scum|stupid|pathetic|worthless|disgusting)\b"),
    re.compile(rb"(?i)\b(?:idiot|moron|loser|scum|stupid|pathetic|worthless|disgusting)"),
    re.compile(rb"[!?]{3,}"),
    re.compile(rb"(?:\b[A-Z]{3,}\b[ !?.,]*){4,}"),
)


def indicators_of(text: bytes) -> set[bytes]:
    """The text's words, their beginnings marked by ``*``, and frequent beginnings marked by ``**``."""
    words = text.translate(LETTERS).split()
    found = set(words)
    for n in BEGINNINGS:
        for start, times in Counter(w[:n] for w in words if len(w) >= n).items():
            found.add(start + b"*")
            if times >= FREQUENT * len(words):
                found.add(start + b"**")
    return found


def _labelled_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text, toxic, half in zip(batch.column("text"), batch.column("toxic").to_pylist(), batch.column("half").to_pylist()):
            found = list(indicators_of(text.as_py() or b""))
            columns = [pa.array(found, pa.binary()), *[pa.array([x] * len(found), pa.int32()) for x in (toxic, half)]]
            yield pa.RecordBatch.from_arrays(columns, ["indicator", "toxic", "half"])


def typical_indicators(sample: DataFrame) -> list[tuple[bytes, bool, bool]]:
    """Indicators that are far likelier in toxic texts, the most frequent there first, and in which halves they are."""
    sizes = {(r["half"], r["toxic"]): r["count"] for r in sample.groupBy("half", "toxic").count().collect()}
    seen = sample.select("text", "toxic", "half").mapInArrow(_labelled_words, "indicator binary, toxic int, half int")
    times = lambda half, toxic: F.sum(((F.col("half") == half) & (F.col("toxic") == toxic)).cast("int")).alias(f"n{half}{toxic}")
    counts = seen.groupBy("indicator").agg(*[times(half, toxic) for half in (0, 1) for toxic in (0, 1)])

    def typical(halves: tuple[int, ...]) -> Column:
        toxic, clean = (sum(F.col(f"n{half}{kind}") for half in halves) for kind in (1, 0))
        n_toxic, n_clean = (sum(sizes.get((half, kind), 0) for half in halves) for kind in (1, 0))
        ratio = ((toxic + 0.5) / (n_toxic + 1)) / ((clean + 0.5) / (n_clean + 1))
        return (toxic >= max(MIN_TOXIC * len(halves) / 2, MIN_SHARE * n_toxic)) & (ratio >= MIN_RATIO)

    found = counts.where(typical((0, 1))).select("indicator", typical((0,)).alias("first"), typical((1,)).alias("second"), "n01", "n11", "n00", "n10")
    ranked = found.orderBy(F.desc(F.col("n01") + F.col("n11")), F.col("n00") + F.col("n10"), "indicator").limit(MAX_INDICATORS)
    return [(bytes(r["indicator"]), r["first"], r["second"]) for r in ranked.collect()]


def finder(indicators: dict[bytes, T]) -> Callable[[bytes], set[T]]:
    """Function from a text to the values of the indicators in it, all found in one pass over the text."""
    machine, meanings = ahocorasick.Automaton(), defaultdict(list)
    for indicator, value in indicators.items():
        stem = indicator.rstrip(b"*")
        meanings[" " + (stem if stem != indicator else stem + b" ").decode("latin-1")].append((indicator.endswith(b"**"), value))
    for pattern in meanings:
        machine.add_word(pattern, pattern)
    if not indicators:
        return lambda text: set()
    machine.make_automaton()

    def find(text: bytes) -> set[T]:
        letters = text.translate(LETTERS)
        times = Counter(pattern for _, pattern in machine.iter(f" {letters.decode('latin-1')} "))
        often = FREQUENT * len(letters.split()) if times else 0
        return {value for pattern, n in times.items() for frequent, value in meanings[pattern] if not frequent or n >= often}

    return find


def _hits(known: dict[bytes, int]) -> Callable:
    """Of each text, the known indicators and the patterns that occur."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = finder(known)
        for batch in batches:
            texts = [t.as_py() or b"" for t in batch.column("text")]
            hits = [sorted(find(t)) for t in texts]
            patterns = [[i for i, p in enumerate(PATTERNS) if p.search(t)] for t in texts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hits, pa.list_(pa.int32())), pa.array(patterns, pa.list_(pa.int32())), batch.column("toxic"), batch.column("half")],
                ["hits", "patterns", "toxic", "half"],
            )

    return scan


def evidence(votes: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Log odds that each document's votes speak for its being toxic, and those of any document; ``toxic`` is the present verdict.

    Voters have rates of speaking up on toxic and on clean documents. A voter's evidence is
    divided by how many voters it amounts to together with those that it correlates with
    among documents of one kind.
    """
    sides = np.stack([toxic, ~toxic]).astype(float)
    total = sides.sum(axis=1)
    rates = (sides @ votes + 0.5) / (total[:, None] + 1)
    rest = votes - np.where(toxic[:, None], rates[0], rates[1])
    spread = rest.T @ rest
    scale = np.sqrt(np.maximum(np.diag(spread), 1e-9))
    weight = 1 / np.maximum(1, np.clip(spread / np.outer(scale, scale), 0, 1).sum(axis=1))
    heard, unheard = np.log(rates[0] / rates[1]), np.log((1 - rates[0]) / (1 - rates[1]))
    return votes @ (weight * heard) + (1 - votes) @ (weight * unheard), float(np.log((total[0] + 1) / (total[1] + 1)))


def label_model(votes: np.ndarray, annotated: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each document is toxic, from the 0/1 ``votes`` (documents by voters) and the annotator's labels.

    The voters' first verdict, without the annotator, shows how often the annotator is
    right. Rates, correlations and verdicts are then estimated in turn until no verdict
    changes. The annotator's rates stay, as they would drift to those of someone who is
    never wrong.
    """
    votes, marked = votes.astype(float), annotated == 1
    verdict = evidence(votes, marked)[0] > 0
    right, wrong = ANNOTATOR
    on_toxic = (np.sum(marked & verdict) + right) / (verdict.sum() + right + wrong)
    on_clean = (np.sum(marked & ~verdict) + wrong) / (np.sum(~verdict) + right + wrong)
    label = np.where(marked, np.log(on_toxic / on_clean), np.log((1 - on_toxic) / (1 - on_clean)))
    for _ in range(rounds):
        spoken, share = evidence(votes, verdict)
        odds = spoken + share + label
        if np.array_equal(odds > 0, verdict):
            break
        verdict = odds > 0
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit_linear(features: np.ndarray, target: np.ndarray, rounds: int = 25, shrink: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression on probabilities, by Newton's method."""
    x = np.hstack([features, np.ones((len(features), 1), features.dtype)])
    weights, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], shrink * len(x))
    ridge[-1] = 1e-6
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * np.maximum(chance * (1 - chance), 1e-6).astype(x.dtype)[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curve, x.T @ (target - chance) - ridge * weights)
        weights += step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return weights[:-1], float(weights[-1])


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """Stored texts of at most about ``MAX_LABELLED`` labelled documents: id, text, toxic, and a half they are dealt to."""
    spark = docs.sparkSession
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where("id IS NOT NULL AND toxic IN (0, 1)")
    share = MAX_LABELLED / max(MAX_LABELLED, marked.count())
    marked = marked.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    folder = f"{new_run_dir(spark, 'toxicity')}/labelled"
    # Equal texts fall into the same half.
    half = F.pmod(F.xxhash64("text"), F.lit(2)).cast("int").alias("half")
    texts.join(marked, "id").select("id", "text", "toxic", half).write.parquet(folder)
    return spark.read.parquet(folder)


def observe(sample: DataFrame) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """The indicators, and for each document of ``sample`` which of them it has, its votes and its label."""
    typical = typical_indicators(sample)
    rows = sample.mapInArrow(
        _hits({indicator: i for i, (indicator, _, _) in enumerate(typical)}), "hits array<int>, patterns array<int>, toxic int, half int"
    ).collect()
    rows.sort()
    features = np.zeros((len(rows), len(typical)), np.float32)
    votes = np.zeros((len(rows), LEXICONS + len(PATTERNS)), np.float32)
    for i, (hits, patterns, _, half) in enumerate(rows):
        features[i, hits] = 1
        votes[i, [h % LEXICONS for h in hits if typical[h][2 - half]]] = 1
        votes[i, [LEXICONS + p for p in patterns]] = 1
    return [indicator for indicator, _, _ in typical], features, votes, np.array([r["toxic"] for r in rows])


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> tuple[dict[bytes, float], float]:
    """Weight of each indicator, and the intercept. ``labels``: id and 0/1 label of the documents to learn from."""
    sample = labelled_sample(docs, labels, id_col, text_col, label_col)
    n, n_toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < n_toxic < n:
        return {}, 30.0 if n_toxic else -30.0
    indicators, features, votes, annotated = observe(sample)
    weights, base = fit_linear(features, label_model(votes, annotated))
    return {w: float(x) for w, x in zip(indicators, weights)}, base


def _scorer(weights: dict[bytes, float], base: float) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = finder({indicator: (indicator, weight) for indicator, weight in weights.items()})
        for batch in batches:
            odds = [base + sum(sorted(w for _, w in find(t.as_py() or b""))) for t in batch.column("text")]
            score = 1 / (1 + np.exp(-np.clip(np.array(odds, float), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(score)], ["row", "score"])

    return scan


def score_toxicity(docs: DataFrame, weights: dict[bytes, float], base: float, keep: list[str], text_col: str = "text") -> DataFrame:
    """One row per document row: the columns ``keep`` as ``row``, and ``score`` from 0 to 1."""
    whole = docs.select(F.struct(*keep).alias("row"), F.col(text_col).cast("binary").alias("text"))
    return whole.mapInArrow(_scorer(weights, base), f"row {whole.schema['row'].dataType.simpleString()}, score double")


def fold_of(doc_id: Column) -> Column:
    """Fold 0 to 4 of a document; fold 0 is never learnt from."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(FOLDS))


def drop_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """The documents that score below ``limit``, learning from the labels outside fold 0."""
    weights, base = train(docs, labels.where(fold_of(F.col("doc_id")) != 0))
    return score_toxicity(docs, weights, base, docs.columns).where(F.col("score") < limit).select("row.*")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, by a classifier that has not seen the held-out labels."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    weights, base = train(docs, labels.where(fold_of(F.col("doc_id")) != 0))
    scored = score_toxicity(docs, weights, base, ["doc_id"])
    return scored.select(
        "row.doc_id", (fold_of(F.col("row.doc_id")) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
