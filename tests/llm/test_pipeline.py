"""The whole corpus pipeline on made-up documents."""

import random

import corpus_pipeline


def made_up_tables(folder, spark) -> dict[int, str]:
    """Write documents, labels and a benchmark into ``folder``; returns the text of every document."""
    rng = random.Random(6)
    words = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    texts = {i: words(200) + (" grumblefoo" * 3 if i % 5 == 0 else "") for i in range(300)}  # every fifth is toxic
    question = words(30)
    texts |= {1001: texts[1], 1002: texts[2].replace(" w", " W", 1) + "\n", 1003: f"{words(90)} {question} {words(90)}"}
    passage = words(60)
    texts |= {1004: f"{words(80)}\n{passage}\n{words(80)}", 1005: f"{words(80)}\n{passage}\n{words(80)}", 1006: None, 1007: ""}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", question)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return texts


def test_only_clean_documents_are_packed(spark, tmp_path):
    texts = made_up_tables(tmp_path, spark)
    pieces = [p for r in corpus_pipeline.run(spark, str(tmp_path)).collect() for p in r["pieces"]]
    tokens = {p["doc_id"]: p["tokens"] for p in pieces}
    clean = {i for i in range(300) if i % 5}
    # Exact copies lose their text to the first one, so they are empty and one of them stands for all empty texts.
    assert len(tokens) == len(pieces) and set(tokens) - {1001, 1002, 1006, 1007} == clean | {1004, 1005}
    assert sum(tokens.get(i, 0) for i in (1001, 1002, 1006, 1007)) == 0 and 1003 not in tokens
    assert all(tokens[i] == 200 for i in clean)
    assert tokens[1004] == len(texts[1004].split()) and tokens[1005] == 160
