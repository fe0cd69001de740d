"""Clean documents line by line, then reject those that are poor or lose too much.

Lines fail for their punctuation (full of symbols and repeated marks, or stuttering words
in which no sentence ends), as navigation (full of separators) or as boilerplate (notices
and site phrases). Verse, headings and lists, whose lines need no full stop, stay, and so do
lines without words. A document is rejected if it has under ten words, if over a fifth of
its words lie in repeated five-word windows, or if failing lines hold over half
of its text.

A NULL text has no words and is rejected. Everything is DataFrame work.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: A document is rejected if failing lines hold a larger share of its text. Good short texts
#: can lose nearly half to a license line; poor ones mostly lose more.
MAX_LOST = 0.5

#: Marks that end sentences: Latin, Greek and Cyrillic; Armenian; Arabic and Urdu; Syriac; Devanagari and its
#: neighbours; Tibetan; Burmese; Ethiopic; Khmer; Mongolian; Chinese and Japanese.
SENTENCE_MARKS = ".!?…‼‽⁇⁈⁉" "։՜՞" "؟۔" "܀܁܂" "।॥" "།༎" "၊။" "።፧፨" "។៕" "᠃᠉" "。．！？｡"
SENTENCE_END = rf"""[{SENTENCE_MARKS}]["'”’»)\]」』）]*(?:\s|$)"""
#: Separators of navigation lines, symbols and repeated marks. A line fails if they make up over a twelfth of it.
#: One mark that opens a line (a bullet, a heading's or a quotation's mark) doesn't count.
UNUSUAL = r"[|›»•·#*$%&<>](?<!^\s{0,8}.)|[!?]{2,}"
#: Two separators in a line in which no sentence ends make it a menu.
MENU = r"[|›»•·][^|›»•·]+[|›»•·]"
#: A word said twice in a row.
STUTTER = r"(?<!\S)(\S+)\s+\1(?!\S)"
BOILERPLATE = (
    r"(?i)\b(?:cookies?\b.*\b(?:accept|use|policy|settings)|privacy policy|terms of (?:use|service)|all rights reserved"
    r"|(?:subscribe|sign up) (?:to|for) our|enable javascript|click here|released under the|licensed under|copyright (?:\(c\)|©|\d{4}))"
)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Words that lie in five-word windows found at least twice in ``words``."""

    def count(words: Column) -> Column:
        window = lambda i: F.struct(F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]).alias("hash"), i.alias("at"))
        return F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW), window)

    def repeated(windows: Column) -> Column:
        same = lambda w, i: F.coalesce(F.get(windows, i)["hash"] == w["hash"], F.lit(False))
        again = lambda w, i: same(w, i - 1) | same(w, i + 1)
        return F.filter(windows, again)

    hashes = bound(words, lambda w: F.when(F.size(w) >= WINDOW, F.sort_array(count(w))))
    starts = F.array_sort(F.transform(bound(hashes, repeated), lambda w: w["at"]))
    none = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
    add = lambda seen, at: F.struct((seen["n"] + F.least(F.lit(WINDOW), at - seen["last"])).alias("n"), at.alias("last"))
    return F.coalesce(F.aggregate(starts, none, add, lambda seen: seen["n"]), F.lit(0))


def words_of(text: Column) -> Column:
    """Words in order: what stands between ASCII spaces, tabs and line breaks."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{BLANKS}]+"))


def line_fails(line: Column) -> Column:
    """Whether a line with words is cleaned away."""
    left = lambda marks: F.char_length(F.regexp_replace(line, marks, ""))
    unfinished = ~line.rlike(SENTENCE_END) & (line.rlike(MENU) | (left(STUTTER) * 2 < F.char_length(line)))
    return (left(UNUSUAL) * 12 < F.char_length(line) * 11) | line.rlike(BOILERPLATE) | unfinished


def measure_quality(docs: DataFrame, text_col: str = "text", max_lost: float = MAX_LOST) -> DataFrame:
    """Add ``quality``: counts, ``base_failed``, ``cleaned`` (the text without failing lines), ``lost`` and ``kept``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    parts = docs.withColumn(
        "quality",
        F.struct(words_of(text).alias("words"), F.split(text, "\n", -1).alias("lines"), text.alias("text")),
    )

    def judged(q: Column) -> Column:
        worded = F.filter(q["lines"], lambda line: line.rlike(WORD))
        good = F.filter(q["lines"], lambda line: ~line.rlike(WORD) | ~line_fails(line))
        return F.struct(
            F.size(q["words"]).cast("long").alias("n_words"),
            F.char_length(F.array_join(q["words"], "")).cast("long").alias("word_chars"),
            F.regexp_count(q["text"], F.lit(SYMBOL)).cast("long").alias("n_symbols"),
            bound(worded, lambda w: F.size(w) - F.size(F.array_distinct(w))).cast("long").alias("n_dup_lines"),
            repeated_words(q["words"]).cast("long").alias("n_repeat_words"),
            F.array_join(good, "\n").alias("cleaned"),
            F.char_length(q["text"]).alias("n_chars"),
        )

    def decided(m: Column) -> Column:
        failed = (m["n_words"] < MIN_WORDS) | (m["n_repeat_words"] * 100 > m["n_words"] * MAX_REPEATED_PERCENT)
        lost = F.lit(1.0) - F.char_length(m["cleaned"]) / F.greatest(m["n_chars"], F.lit(1))
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "cleaned")
        return F.struct(*[m[n].alias(n) for n in names], lost.alias("lost"), failed.alias("base_failed"), (~failed & (lost <= max_lost)).alias("kept"))

    return parts.withColumn("quality", bound(bound(F.col("quality"), judged), decided))


def clean_documents(docs: DataFrame, text_col: str = "text", max_lost: float = MAX_LOST) -> DataFrame:
    """The documents that pass, with failing lines removed from their text."""
    measured = measure_quality(docs.select(F.struct(*docs.columns).alias("row"), F.col(text_col).alias("text")), "text", max_lost)
    cleaned = F.col("quality.cleaned")
    return measured.where("quality.kept").select(*[cleaned.alias(c) if c == text_col else F.col(f"row.{c}") for c in docs.columns])


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts and the verdict on every document."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost")
    return measure_quality(docs).select("doc_id", *[f"quality.{n}" for n in names])
