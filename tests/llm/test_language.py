"""Language identification by compression: held-out accuracy on made-up languages, and odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from cadenza.llm import language

SYLLABLES = {"aa": "ka lo mi nu pe ra so ti", "bb": "scht ung lich ker bein ü zu ach", "cc": "да но ри ка мо сте ли ве"}


def made_up_text(lang: str, seed: int, n_words: int) -> str:
    rng = random.Random(f"{lang}{seed}")
    words = ["".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3))) for _ in range(n_words)]
    return " ".join(words).capitalize() + "."


@pytest.fixture(scope="module")
def samples(spark):
    rows = [(made_up_text(lang, seed, 60), lang) for lang in SYLLABLES for seed in range(30)]
    rows += [(None, "aa"), ("", "bb"), ("text without a label", None), ("123 !?", "digits")] + rows[:1] * 50
    return language.learn_languages(spark.createDataFrame(rows, "text string, lang string"))


def test_unseen_texts_are_named(spark, samples):
    assert set(samples) == set(SYLLABLES) and next(iter(samples)) == "aa"
    unseen = [(made_up_text(lang, seed, n), lang) for lang in SYLLABLES for seed, n in enumerate([3, 8, 30, 300, 5000] * 8, 1000)]
    found = language.identify_languages(spark.createDataFrame(unseen, "text string, lang string"), samples).collect()
    assert sum(r["language"]["lang"] == r["lang"] for r in found) >= 0.97 * len(unseen)
    assert all(0 <= r["language"]["score"] <= 1 for r in found)
    assert all(r["language"]["accepted"] for r in found if len(r["text"]) > 200)


def test_odd_rows(spark, samples):
    texts = [None, "", " \n", "12345 $$$", "́", "x", "KALO " * 30000, made_up_text("aa", 1, 50) + made_up_text("cc", 1, 50)]
    docs = spark.createDataFrame([(i, t, "old", "x") for i, t in enumerate(texts)], "doc_id long, text string, language string, lang string")
    rows = {r["doc_id"]: r for r in language.identify_languages(docs, samples).collect()}
    assert set(docs.columns) == set(rows[0].asDict())
    assert all(rows[i]["language"] == ("und", 0.0, False) for i in range(5))
    assert rows[5]["language"]["lang"] in SYLLABLES and rows[6]["language"]["lang"] == "aa"
    assert language.identify_languages(docs.limit(0), samples).collect() == []


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    assert language.learn_languages(docs) == {}
    assert language.identify_languages(docs, {}).select("language.*").collect() == [("und", 0.0, False)]


def test_equal_sizes_go_to_the_first():
    assert language.judge({"b": 10, "a": 10}) == ("b", 0.5, False)
    assert language.judge({"b": 100, "a": 90})[::2] == ("a", True)
    assert language.judge({"only": 7}) == ("only", 1.0, True)


def test_report_holds_out_a_fifth(spark, tmp_path):
    rows = [(i, made_up_text(lang, i, 40), lang) for i in range(60) for lang in ["aa", "bb"][i % 2 :][:1]]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    found = language.document_languages(spark, str(tmp_path))
    assert found.columns[:4] == ["doc_id", "held_out", "lang_pred", "score"]
    wanted = {i: lang for i, _, lang in rows}
    got = found.collect()
    assert len(got) == 60 and 0 < sum(r["held_out"] for r in got) < 30
    assert all(r["lang_pred"] == wanted[r["doc_id"]] for r in got)
    assert found.where(F.col("held_out") != (F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0)).count() == 0
