"""Name the language of each text by how well samples of every language compress it.

For each language, excerpts of labelled texts form a raw-content zstandard dictionary.
A text is encoded with every dictionary, and the language whose dictionary makes it
smallest wins. Only letters count: case, digits and marks are taken out on both sides.
Blocks of a text are encoded one by one, so that the end of a long text counts as much
as its start. A short text is repeated, because zstandard stores tiny inputs as they are;
each language pays the same for the repetition.

``score`` reads the sizes as code lengths: every byte that another language needs more
halves its weight against the winner. A result is ``accepted`` if the runner-up needs at
least ``MIN_MARGIN`` more; the language is named either way.

A text that is NULL or has no letter is ``und`` with score 0 and not accepted, as is every
text if nothing was learnt. Equal sizes go to the language with more labelled documents,
then to the first by name.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cadenza.llm.toxicity import fold_of

UNKNOWN = "und"
#: The commonest languages are learnt. With the next two figures this bounds what the driver and the executors hold.
MAX_LANGUAGES = 200
#: Distinct labelled texts per language that give an excerpt, and characters in each.
TEXTS = 200
EXCERPT = 2000
#: Bytes of one dictionary.
DICTIONARY = 112 << 10
#: Bytes encoded at once, and bytes up to which a short text is repeated.
BLOCK = 8192
SHORT = 256
LEVEL = 5
#: Share by which the runner-up must be larger.
MIN_MARGIN = 0.01

NO_LETTERS = regex.compile(r"[^\p{L}\p{M}]+")
LETTER = regex.compile(r"\p{L}")
RESULT = "struct<lang:string,score:double,accepted:boolean>"


def letters_of(text: str) -> bytes:
    """The text's words in lower case with a blank around each; empty if it has no letter."""
    return f" {NO_LETTERS.sub(' ', text.lower()).strip()} ".encode() if LETTER.search(text) else b""


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, bytes]:
    """A dictionary for each language of the labelled documents, the commonest language first."""
    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    common = [r["lang"] for r in labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES).collect()]
    hashed = labelled.where(F.col("lang").isin(common)).withColumn("hash", F.xxhash64("text"))
    by_hash = Window.partitionBy("lang").orderBy("hash")
    chosen = hashed.select("lang", "hash").distinct().withColumn("n", F.row_number().over(by_hash)).where(F.col("n") <= TEXTS).drop("n")
    start = F.lit(1) + F.pmod("hash", F.greatest(F.char_length("text") - EXCERPT, F.lit(0)) + 1).cast("int")
    excerpts = hashed.join(F.broadcast(chosen), ["lang", "hash"]).select("lang", "hash", F.substring("text", start, F.lit(EXCERPT)).alias("text"))
    samples: dict[str, bytes] = {lang: b"" for lang in common}
    for row in sorted(excerpts.groupBy("lang", "hash").agg(F.min("text").alias("text")).collect()):
        samples[row["lang"]] += letters_of(row["text"])
    return {lang: sample[:DICTIONARY] for lang, sample in samples.items() if sample}


def sizer(samples: dict[str, bytes]) -> Callable[[bytes], dict[str, int]]:
    """Function from the letters of a text to its encoded size with each language's dictionary."""
    encoders = {}
    for lang, sample in samples.items():
        params = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, source_size=BLOCK, dict_size=DICTIONARY, write_content_size=False, write_checksum=False, write_dict_id=False
        )
        dictionary = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=params)
        encoders[lang] = zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params).compress

    def sizes(letters: bytes) -> dict[str, int]:
        letters *= 1 + SHORT // len(letters)
        blocks = [letters[at : at + BLOCK] for at in range(0, len(letters), BLOCK)]
        return {lang: sum(len(encode(block)) for block in blocks) for lang, encode in encoders.items()}

    return sizes


def judge(sizes: dict[str, int]) -> tuple[str, float, bool]:
    """Language, score and acceptance from the encoded size for each language, the preferred one first among equals."""
    lang = min(sizes, key=sizes.__getitem__)
    least = sizes[lang]
    score = 1 / sum(2.0 ** max(least - size, -1000) for size in sizes.values())
    others = [size for other, size in sizes.items() if other != lang]
    return lang, score, not others or min(others) >= least * (1 + MIN_MARGIN)


def identify_languages(docs: DataFrame, samples: dict[str, bytes], text_col: str = "text", out_col: str = "language") -> DataFrame:
    """All documents with ``out_col``: the language, its score and whether the margin is wide enough. A column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(samples)

    @F.arrow_udf(RESULT)
    def identified(texts: pa.Array) -> pa.Array:
        sizes = sizer(shared.value)
        found = [judge(sizes(letters)) if shared.value and (letters := letters_of(t.as_py() or "")) else (UNKNOWN, 0.0, False) for t in texts]
        langs, scores, accepted = zip(*found) if found else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())], ["lang", "score", "accepted"])

    return docs.withColumn(out_col, identified(text_col))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learnt from the labelled ones outside fold 0."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    samples = learn_languages(docs.where(fold_of(F.col("doc_id")) != 0))
    found = identify_languages(docs.select("doc_id", "text"), samples)
    return found.select("doc_id", (fold_of(F.col("doc_id")) == 0).alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score", "language.accepted")
