"""The whole corpus pipeline on a small made-up source folder."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline
from tests.llm.test_text_operators import prose


def test_stages_keep_clean_documents_and_all_columns(spark):
    item, own = " ".join(prose(900, 14)), " ".join(prose(901, 90))
    texts = {k: " ".join(prose(k, 90)) for k in range(30)}
    texts |= {30: texts[3] + " end", 31: f"{texts[4][:200]} {item} {texts[5][:200]}", 32: f"{own} ann@mail.example.com", 33: None, 34: ""}
    insults = "you are a stupid worthless idiot and a pathetic loser you moron"  # made up, to stand for a toxic document
    texts |= {k: " ".join(random.Random(k).sample(insults.split(), 12)) + f" {' '.join(prose(k, 5))}" for k in range(100, 160)}
    clashes = "text_key string, _unit string, row string, _toxicity string, position string, n string"
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(k, t, "en", "s", len(t or ""), *"abcdef") for k, t in texts.items()]
    spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long, {clashes}").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(k, 1, int(k >= 100)) for k in texts if k % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        docs = kept
    found = {r["doc_id"]: r for r in docs.collect()}
    assert set(found) == {*range(30), 32, 33, 34}
    assert found[32]["text"] == f"{own} [email]" and found[32]["n_chars"] == len(found[32]["text"]) and found[0]["_unit"] == "b"
    packed = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == set(found)
