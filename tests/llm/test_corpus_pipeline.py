"""All stages of the corpus pipeline on a few texts made up for the test."""

import random

import corpus_pipeline


def run(spark, folder, texts, labels=()):
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    passage = " ".join(f"item{i}" for i in range(40))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return sorted(r.doc_id for r in corpus_pipeline.run(spark, str(folder)).collect()), passage


def test_bad_texts_go_and_clean_ones_stay(spark, tmp_path):
    rng = random.Random(6)
    text = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(80))
    clean = {i: text() for i in range(20)}
    leaked = " ".join(f"item{i}" for i in range(40))
    texts = [*clean.items(), (30, clean[3]), (31, "again and again " * 50), (32, leaked), (33, None), (34, "")]
    kept, passage = run(spark, tmp_path, texts, [(i, 1, 0) for i in range(20)])
    assert passage == leaked
    assert kept == list(range(20))


def test_empty_tables(spark, tmp_path):
    assert run(spark, tmp_path, [])[0] == []
