"""Collocations against a brute-force count of all phrases."""

import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from cadenza.llm import collocations


def expected(rows: list[tuple], top: int = 2000, min_times: int = 10) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: chr(ord(m[0]) + 32), text or "")
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            found.update(tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        total = sum(n for p, n in f.items() if len(p) == 1)
        candidates = {p: n for p, n in f.items() if len(p) > 1 and n >= min_times}
        scored = []
        for p, a in candidates.items():
            inside = [n for q, n in candidates.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if all(100 * n < 50 * a for n in inside):
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        ranked = enumerate(sorted(scored)[:top], 1)
        out += [(lang, rank, p.decode(), -a, left, right, total, -score) for rank, (score, a, p, left, right) in ranked]
    return sorted(out)


def made_up_rows() -> list[tuple]:
    rng = random.Random(5)
    words = "new york city of the a in San Ünique x y   Ärger it's 42 ÿ".split(" ")
    texts = []
    for _ in range(300):
        picked = rng.choices(words, weights=range(len(words), 0, -1), k=rng.randint(0, 80))
        texts.append("".join(w + rng.choice([" "] * 12 + ["  ", "\t", ". ", ",", "!!", "\n", "\r\n", "\x0b", ": "]) for w in picked))
    shared = " ".join(rng.choices(words, k=200))
    rows = [(t, rng.choice(["en", "en", "de", None, "und"])) for t in texts]
    rows += [(shared + f" tail{i}", "en") for i in range(40)] + [(shared, "en")] * 20
    return rows + [(None, "en"), ("", "de"), (" .,\n", None), (None, "empty"), ("two parts " * 12, "a b\nc"), ("word " * 20000, "long"), ("a.b " * 30, "dots")]


@pytest.mark.parametrize("top", [2000, 7])
def test_equal_to_brute_force(spark, top):
    rows = made_up_rows()
    docs = spark.createDataFrame([(t, lang, "x", 1) for t, lang in rows], "text string, lang string, phrase string, a int").repartition(5)
    got = sorted(tuple(r) for r in collocations.mine_collocations(docs, top=top).collect())
    assert got == expected(rows, top)
    assert {r[0] for r in got} == {"en", "de", "und", "long", "dots", "a b\nc"}


def test_chunks_overlap_and_follow_content():
    rng = random.Random(1)
    words = [b"w%d" % rng.randint(0, 500) for _ in range(3000)]
    chunks = [c.split(b" ") for c in collocations.chunks_of(b" ".join(words))]
    assert all(a[-2:] == b[:2] for a, b in zip(chunks, chunks[1:])) and len(chunks) > 50
    assert [w for c in chunks for w in c[:-2]] == words
    shifted = collocations.chunks_of(b"other start " + b" ".join(words))
    assert len({b" ".join(c) for c in chunks} - set(shifted)) <= 1


def test_only_frequent_phrases_are_spelled_out():
    parts = [[("a b c d . .", 6), ("x y z . .", 9)], [("a b c e . .", 5), ("q a b . .", 1)]]
    chunks = [pa.table({"lang": ["en"] * 2, "chunk": [c for c, _ in rows], "times": [n for _, n in rows]}) for rows in parts]
    asked = pa.concat_tables([collocations._asker(1, 3, 10)((pa.scalar(i),), rows) for i, rows in enumerate(chunks)])
    answers = collocations._answerer(10)(asked)
    spelled = [collocations._speller(1, 3)(rows, answers.filter(pc.equal(answers["asks"], i))) for i, rows in enumerate(chunks)]
    first, second = ({r["key"].removeprefix("en\n"): r["times"] for r in rows.to_pylist()} for rows in spelled)
    assert first == {"a b c": 6, "b c": 6, "c": 6, "": 6 + 3 * 9}
    assert second == {"a b c": 5, "b c": 5, "c": 5, "a b": 1, "b": 1, "": 5 + 1}


def test_counts_that_pass_64_bits(spark):
    big = 3 * 10**12
    found = spark.sql(f"SELECT 1000000BD * cast({big} as decimal(15, 0)) * cast({big} as decimal(15, 0)) div (cast({big + 1} as decimal(15, 0)) * cast({big} as decimal(15, 0))) AS s")
    assert found.first()["s"] == 10**6 * big * big // ((big + 1) * big)


def test_empty_table(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
