"""Token alignment against a plain version that compares all ends, and an exact round trip."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from cadenza.llm import alignment

TEXTS = [
    None,
    "",
    " ",
    "plain words, and some more of them",
    "  two  blanks\tand\r\nbreaks \n",
    "Ünïcode naïve 漢字かな 🙂🙂 वा ﬁ­​",
    "<|endoftext|> <s> </s> <unk> <0x41> are plain text",
    "a ▁ mark that pieces read as a blank",
    "\0\x01 control \x7f",
    "x" * 3000 + "1234567890" * 50,
    "word " * 5000,
    "plain words, and some more of them",
]


@pytest.fixture(scope="module")
def tokenizer_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="module")
def encoders(tokenizer_dir):
    with open(f"{tokenizer_dir}/{alignment.BYTE_LEVEL}", encoding="utf-8") as a, open(f"{tokenizer_dir}/{alignment.PIECES}", "rb") as b:
        return alignment.byte_level_encoder(a.read()), alignment.piece_encoder(b.read())


def expected(texts, encoders) -> list[tuple]:
    """Digest columns of each text by comparing all ends of both sides."""
    rows = []
    for text in texts:
        sides = []
        for encoder in encoders:
            ids = encoder.encode([text])[0] if text else []
            spelled = [encoder.spelling[i] for i in ids]
            ends = np.cumsum([len(s) for s in spelled]).tolist()
            sides.append((ids, ends, b"".join(spelled) == f" {text}".encode()))
        if not text or not all(ok for _, _, ok in sides):
            sides = [([], [], True)] * 2
        (a, ends_a, _), (b, ends_b, _) = sides
        groups, links, x, y = [], [], 0, 0
        for cut in sorted(set(ends_a) & set(ends_b)):
            i, j = ends_a.index(cut, x) + 1, ends_b.index(cut, y) + 1
            groups.append(",".join(map(str, a[x:i])) + "|" + ",".join(map(str, b[y:j])))
            links.append((a[i - 1], b[j - 1]))
            x, y = i, j
        assert (x, y) == (len(a), len(b))
        rows.append((len(a), len(b), groups, links))
    counts = Counter(link for *_, links in rows for link in links)
    most = defaultdict(int)
    for (_, piece), n in counts.items():
        most[piece] = max(most[piece], n)
    digest = lambda groups: hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
    return [
        (i, a, b, len(groups), len(links), sum(counts[k] == most[k[1]] for k in links), sum(counts[k] for k in links), digest(groups))
        for i, (a, b, groups, links) in enumerate(rows)
    ]


def test_report_equals_the_plain_version(spark, tmp_path, tokenizer_dir, encoders):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, row string, links int")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = alignment.alignment_report(spark, str(tmp_path), tokenizer_dir)
    want = expected(TEXTS, encoders)
    assert sorted(tuple(r) for r in got.collect()) == want
    assert all(want[i][1] == 0 for i in (0, 1, 7)) and all(want[i][1] > 0 for i in (2, 3, 4, 5, 6, 8, 9, 10))


def test_report_on_an_empty_table(spark, tmp_path, tokenizer_dir):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert alignment.alignment_report(spark, str(tmp_path), tokenizer_dir).collect() == []


def test_groups_give_back_the_text(encoders):
    a, b = encoders
    text = "Some aligned text, with numbers 12345 and Ümläute."
    groups = alignment.align(a.encode([text]), b.encode([text]), a, b).groups[0]
    for group in groups.split(";"):
        left, right = (b"".join(e.spelling[int(i)] for i in side.split(",")) for e, side in zip((a, b), group.split("|")))
        assert left == right
    assert b"".join(a.spelling[int(i)] for g in groups.split(";") for i in g.split("|")[0].split(",")) == f" {text}".encode()


@pytest.mark.parametrize("share", [0.0, 0.05, 0.5, 1.0])
def test_shared_cuts(share):
    rng = random.Random(3)
    for _ in range(60):
        n = rng.randint(1, 200)
        borders = sorted({0, n, *rng.sample(range(n + 1), rng.randint(0, min(n, 4)))})
        a, b = (sorted({*borders, *(i for i in range(n) if rng.random() < share)}) for _ in "ab")
        assert alignment.shared_cuts(np.array(a), np.array(b), np.array(borders)).tolist() == sorted(set(a) & set(b))
