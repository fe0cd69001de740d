"""Repeated-string removal against a plain search over all strings."""

import hashlib
import random
from collections import Counter

import pytest
from cadenza.llm.repeats import remove_repeats, repeat_report


def expected(texts: dict, length: int) -> dict:
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(d[p : p + length] for d in data.values() for p in range(len(d) - length + 1))
    out = {}
    for i, d in data.items():
        gone = [False] * len(d)
        for p in range(len(d) - length + 1):
            if seen[d[p : p + length]] > 1:
                gone[p : p + length] = [True] * length
        spans = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out[i] = (len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def made_up_texts(seed: int) -> dict:
    """Texts made up for the test: shared passages of many lengths, copies, periodic runs and short texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdéß") for _ in range(rng.randint(1, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(n) for n in (60, 75, 80, 90, 120, 200, 400)]
    texts = {0: None, 1: "", 2: "short", 3: "a" * 399, 4: "a" * 400, 5: "a" * 401, 6: "ab" * 300, 7: prose(40) + "ab" * 230}
    for i in range(8, 50):
        parts = [prose(rng.randint(0, 120))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(shared)
            a, b = sorted(rng.sample(range(len(passage)), 2))
            parts += [rng.choice([passage, passage[a:b]]), prose(rng.randint(0, 60))]
        texts[i] = rng.choice(["", " "]).join(parts)
    texts[50] = texts[20]
    texts[51] = texts[21][:-1] + "!"
    return texts


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_plain_search(spark, seed):
    texts = made_up_texts(seed)
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, key string")
    got = {r["id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in remove_repeats(docs).collect()}
    assert got == expected(texts, 400)


def test_empty_table_and_missing_id(spark):
    schema = "doc_id long, text string"
    assert remove_repeats(spark.createDataFrame([], schema)).collect() == []
    rows = remove_repeats(spark.createDataFrame([(None, "x" * 500), (1, "y")], schema)).collect()
    assert sorted((r["id"] or 0, r["n_bytes"], r["n_removed"]) for r in rows) == [(0, 500, 0), (1, 1, 0)]


def test_report_holds_remaining_text(spark, tmp_path):
    """Texts made up for the test. The shared bytes end inside the letters é and è, which begin with the same byte."""
    passage = " ".join(f"word{i}" for i in range(70))
    texts = {1: f"one {passage}é, end", 2: f"two {passage}è", 3: "Nothing here is shared: é", 4: None}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in repeat_report(spark, str(tmp_path)).collect()}
    assert {i: r["text"] for i, r in rows.items()} == {1: "one, end", 2: "two", 3: texts[3], 4: ""}
    gone = [(3, 3 + len(passage) + 2)]
    assert {i: [tuple(s) for s in r["spans"]] for i, r in rows.items()} == {1: gone, 2: gone, 3: [], 4: []}
    assert rows[1]["kept_sha256"] == hashlib.sha256(b"one\xa9, end").hexdigest()
