"""The corpus pipeline on small tables made up for the tests."""

import os
import random

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, component_id string"


def invented(n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randrange(3, 9))) for _ in range(n))


def store(spark, folder, documents, items=()):
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    spark.createDataFrame(list(items), "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))


def test_stages_take_out_copies_passages_and_leaks(spark, tmp_path):
    item, other, passage, long = invented(30, 1), invented(30, 10), invented(60, 2), invented(9000, 3)
    texts = {1: invented(80, 4), 2: f"{invented(300, 5)} {passage}", 3: f"{passage} {invented(300, 6)}", 4: f"{invented(90, 7)} {item}",
             5: None, 6: "", 7: long, 8: long}
    rows = [(i, t, None, None, None, "own") for i, t in texts.items()] + [(None, invented(50, 8), "en", "web", 1, None), (None, f"{other} {invented(50, 9)}", "en", "web", 1, None)]
    store(spark, str(tmp_path), rows, [(1, item), (2, None), (3, other)])
    docs = corpus_pipeline.read_table(spark, str(tmp_path), "documents")
    copies_gone = corpus_pipeline.drop_near_copies(spark, docs, str(tmp_path))
    assert {r["doc_id"] for r in copies_gone.collect()} == {1, 2, 3, 4, 5, 7, None}  # null and empty texts are copies of each other
    cut = {r["doc_id"]: r for r in corpus_pipeline.drop_repeated_passages(spark, copies_gone, str(tmp_path)).collect()}
    assert cut[2]["text"] == texts[2] and cut[3]["text"].strip() == texts[3][len(passage):].strip() and cut[3]["n_chars"] == len(cut[3]["text"])
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert sorted(str(r["doc_id"]) for r in clean) == ["1", "2", "3", "5", "6", "7", "8", "None"]  # the other document without an id leaks
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == {1, 2, 3, 5, 7, None}
    assert all(sum(r["length"] for r in packed if r["doc_id"] == i) == next(r["doc_tokens"] for r in packed if r["doc_id"] == i) for i in (1, 2, 3, 5, 7, None))


def test_empty_tables_give_no_sequences(spark, tmp_path):
    store(spark, str(tmp_path), [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
