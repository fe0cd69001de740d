"""Operators over many documents (SimHash groups, shards, lines, sequences, toxicity) against plain versions."""

import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cadenza.llm import line_dedup, packing, sharding, simhash, toxicity
from tests.conftest import data_root


def expected_fingerprint(text: str) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints: dict, radius: int) -> dict:
    root = {i: i for i in prints}
    find = lambda i: i if root[i] == i else find(root[i])
    for i in prints:
        for j in prints:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= radius:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in prints}


def made_up_copies(seed: int, n: int = 150) -> list:
    rng = random.Random(seed)
    texts = [None, "", " \t", "Two words", "two WORDS", "É x y"]
    while len(texts) < n:
        words = [f"w{rng.randrange(4000)}" for _ in range(rng.choice([3, 40, 400]))]
        texts.append(" ".join(words))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = "edit"
            texts.append(" ".join(words))
    return texts


def test_near_duplicate_groups(spark):
    texts = made_up_copies(3)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, node int")
    rows = simhash.near_duplicate_groups(docs).collect()
    prints = {i: expected_fingerprint(t) for i, t in enumerate(texts)}
    assert {r["id"]: r["fingerprint"] % 2**64 for r in rows} == prints
    groups = components(prints, simhash.RADIUS)
    assert {r["id"]: r["group"] for r in rows} == groups
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(groups.values())
    assert simhash.drop_near_duplicates(docs.limit(0)).collect() == []


def test_documents_without_id_link_others(spark):
    texts = made_up_copies(3)
    prints = {i: expected_fingerprint(t) for i, t in enumerate(texts)}
    groups = components(prints, simhash.RADIUS)
    unnamed = set(groups.values())
    docs = spark.createDataFrame([(None if i in unnamed else i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    named = [i for i in prints if i not in unnamed]
    smallest = {g: min(i for i in named if groups[i] == g) for g in {groups[i] for i in named}}
    got = {r["id"]: r["group"] for r in simhash.near_duplicate_groups(docs).where("id IS NOT NULL").collect()}
    assert got == {i: smallest[groups[i]] for i in named}


@pytest.mark.parametrize("radius", [0, 1, 3, 6])
def test_bit_sliced_comparison(radius):
    rng = np.random.default_rng(radius)
    files = np.sort(rng.integers(0, 6, 700))
    values = rng.integers(0, 2**63, 40, np.uint64)[rng.integers(0, 40, 700)]
    for _ in range(3):
        values = values ^ (np.uint64(1) << rng.integers(0, 64, 700).astype(np.uint64)) * (rng.random(700) < 0.6).astype(np.uint64)
    group = simhash.group_near(values, files, radius)
    for f in range(6):
        own = np.flatnonzero(files == f)
        assert {int(i): int(group[i]) for i in own} == components({int(i): int(values[i]) for i in own}, radius)


def test_shards(spark):
    rng = random.Random(5)
    texts = [None, "", None] + ["hot copy"] * 900 + ["x " * rng.randrange(1, 900) for _ in range(2000)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, shard int")
    rows = sharding.shard_documents(docs).collect()
    assert {r["id"]: r["size"] for r in rows} == {i: len((t or "").encode()) + 1 for i, t in enumerate(texts)}
    load, slots, copies = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        load[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        copies[texts[r["id"]] or ""].add(r["shard"])
    assert len(load) == 16 and max(load.values()) - min(load.values()) <= 0.01 * max(load.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for t, s in copies.items() if t != "hot copy")
    assert sharding.shard_documents(docs.limit(0)).collect() == []


def expected_lines(texts: dict, min_words: int) -> dict:
    first, marks = {}, []
    for i, text in sorted(texts.items()):
        lines = [(k, x) for k, x in enumerate((text or "").split("\n")) if x.split()]
        for a in range(len(lines)):
            total = 0
            for b in range(a, len(lines)):
                total += len(lines[b][1].split())
                if total >= min_words:
                    run = tuple(x for _, x in lines[a : b + 1])
                    if first.setdefault(run, (i, lines[a][0])) != (i, lines[a][0]):
                        marks.append((i, lines[a][0], lines[b][0]))
    gone = {(i, k) for i, a, b in marks for k in range(a, b + 1)}
    return {i: t if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if (i, k) not in gone) for i, t in texts.items()}


def test_repeated_lines(spark):
    rng = random.Random(11)
    line = lambda: " ".join(f"w{rng.randrange(99)}" for _ in range(rng.choice([0, 3, 12, 30, 60])))
    shared = [[line() for _ in range(rng.randrange(1, 12))] for _ in range(6)]
    texts = {0: None, 1: "", 2: "\n\n", 3: "\n".join(["same " * 20] * 9)}
    for i in range(4, 60):
        texts[i] = "\n".join(x for _ in range(3) for x in rng.choice([[line()], rng.choice(shared), rng.choice(shared)[1:-1]]))
    docs = spark.createDataFrame([(i, t, "r") for i, t in texts.items()], "doc_id long, text string, runs string")
    got = line_dedup.drop_repeated_lines(docs)
    assert got.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in got.collect()} == expected_lines(texts, 50)
    assert line_dedup.drop_repeated_lines(docs.limit(0)).collect() == []


def test_later_copies_go_whole(spark):
    long = " ".join(f"w{i}" for i in range(60))
    texts = [f"{long}\none end", f"a start\n{long}\nother end\n\nlast words", f"a start\n{long}\nother end\n\nlast words", f"new\n{long}\nother end\nnew"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["text"].split() for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {0: texts[0].split(), 1: "a start other end last words".split(), 2: [], 3: ["new", "new"]}


def test_packing(spark):
    rng = random.Random(2)
    counts = [0, 1, 4096, 4097, 20_000] + [rng.randrange(1, 3000) for _ in range(800)]
    docs = spark.createDataFrame([(i, "w " * n if n else None, 9) for i, n in enumerate(counts)], "doc_id long, text string, batch int")
    rows = packing.pack_documents(docs, batch=300).collect()
    held = defaultdict(list)
    for r in rows:
        assert r["used"] == sum(p["tokens"] for p in r["pieces"]) <= r["length"]
        assert r["length"] == min(n for n in packing.LENGTHS if n >= r["used"])
        for p in r["pieces"]:
            held[p["doc_id"]].append((p["start"], p["tokens"]))
    for i, n in enumerate(counts):
        pieces = sorted(held[i])
        assert [a for a, _ in pieces] == [sum(t for _, t in pieces[:k]) for k in range(len(pieces))] and sum(t for _, t in pieces) == n
    assert sum(r["used"] for r in rows) >= 0.97 * sum(r["length"] for r in rows)
    assert packing.pack_documents(docs.limit(0)).collect() == []


def least_cost(sizes: list, costs: dict) -> float:
    """Cost of the best packing, by trying every way to group the pieces."""
    price = lambda used: min((c for n, c in costs.items() if n >= used), default=float("inf"))

    def rest(i: int, used: tuple) -> float:
        if i == len(sizes):
            return sum(map(price, used))
        grown = [(*used[:k], u + sizes[i], *used[k + 1 :]) for k, u in enumerate(used) if u + sizes[i] <= max(costs)]
        return min(rest(i + 1, option) for option in [*grown, (*used, sizes[i])])

    return rest(0, ())


def test_packing_costs_little_more_than_the_best():
    rng = random.Random(8)
    lengths, found, best = (8, 16, 32), 0.0, 0.0
    costs = {n: packing.sequence_cost(n, 1, 40) for n in lengths}
    for _ in range(150):
        sizes = sorted((rng.choice([rng.randrange(1, 9), rng.randrange(1, 33)]) for _ in range(rng.randrange(1, 8))), reverse=True)
        placed, chosen = packing.cheapest_packing(sizes, lengths, 1, 40)
        used = [sum(s for s, at in zip(sizes, placed) if at == i) for i in range(len(chosen))]
        assert all(n == min(x for x in lengths if x >= u) for n, u in zip(chosen, used))
        cost, least = sum(costs[n] for n in chosen), least_cost(sizes, costs)
        assert least - 1e-9 <= cost <= 1.5 * least
        found, best = found + cost, best + least
    assert found <= 1.05 * best


def test_packing_weighs_the_lengths():
    rng = random.Random(4)
    sizes = sorted((int(rng.lognormvariate(5, 1.2)) % 4096 + 1 for _ in range(5000)), reverse=True)
    cost = lambda chosen: sum(map(packing.sequence_cost, chosen))
    several = packing.cheapest_packing(sizes)[1]
    longest = packing.best_fit(sizes, {4096: 1.0})[1]
    assert len(set(several)) == 4
    assert cost(several) < 0.9 * cost(min(n for n in packing.LENGTHS if n >= used) for used in longest)


def test_held_out_toxicity(spark):
    base = f"{data_root()}/sf0.1"
    labels = spark.read.parquet(f"{base}/labels.parquet")
    scored = toxicity.toxicity_scores(spark, base).where("held_out").join(labels, "doc_id")
    right = scored.groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int")).alias("share"))
    share = {r["toxic"]: r["share"] for r in right.collect()}
    assert share[0] >= 0.99 and share[1] >= 0.8


def test_wrong_labels_are_overruled(spark):
    base = f"{data_root()}/sf0.1"
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    truth = spark.read.parquet(f"{base}/labels.parquet").select("doc_id", "toxic")
    flipped = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(10)) == 0
    fold = toxicity.fold_of(F.col("doc_id"))
    noisy = truth.where(fold > 1).withColumn("toxic", F.when(flipped, 1 - F.col("toxic")).otherwise(F.col("toxic")))
    indicators, features, votes, labels = toxicity.observe(toxicity.labelled_sample(docs, noisy))
    belief = toxicity.label_model(votes, labels)
    asked = docs.join(truth.where(fold == 1), "doc_id")

    def loss(target: np.ndarray) -> float:
        weights, start = toxicity.fit_linear(features, target)
        scored = toxicity.score_toxicity(asked, dict(zip(indicators, weights.tolist())), start, ["toxic"])
        right = F.when(F.col("row.toxic") == 1, F.col("score")).otherwise(1 - F.col("score"))
        return scored.agg(F.avg(-F.log(F.greatest(right, F.lit(1e-6))))).first()[0]

    assert loss(belief) < loss(labels.astype(float))


def test_label_model_repairs_made_up_labels():
    rng = np.random.default_rng(3)
    toxic = rng.random(4000) < 0.15
    votes = rng.random((4000, 12)) < np.where(toxic[:, None], 0.5, 0.02)
    labels = (toxic ^ (rng.random(4000) < 0.1)).astype(int)
    found = toxicity.label_model(votes, labels) > 0.5
    assert np.sum(found != toxic) < 0.1 * np.sum(labels != toxic)
    for same in (np.zeros(50, int), np.ones(50, int)):
        assert np.isfinite(toxicity.label_model(votes[:50], same)).all()


def test_toxicity_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (2, "", "b"), (None, "x", "c")], "doc_id long, text string, score string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.drop_toxic(docs, none).count() == 4
    # Made-up texts: one word marks the toxic ones.
    rows = [(i, f"plain words {'grumblefoo' if i % 3 == 0 else 'here'} number{i}", "s") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(0, 300, 2)], "doc_id long, toxic int")
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {i for i in range(300) if i % 3}
