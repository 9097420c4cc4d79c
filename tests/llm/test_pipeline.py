"""The corpus pipeline on small invented rows; texts, passwords and keys are made up."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from martwise.session import scratch_dir

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def good(i, words=60):
    return " ".join(f"w{(i * 7 + k * k) % 997}" for k in range(words))


def tables(spark, documents, labels, items):
    folder = scratch_dir(spark, "pipeline-input")
    for name, rows, schema in (("documents", documents, SCHEMA), ("labels", labels, "doc_id long, quality int"),
                               ("benchmark", items, "item_id long, text string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def folder(spark):
    texts = {i: good(i) for i in range(300)} | {i: f"buy### now$$$ {i} " * 20 for i in range(300, 400)}
    labels = [(i, int(i < 300)) for i in texts]
    texts |= {500: good(7), 501: good(7) + " ", 502: good(1000, 20000), 503: good(2000) + " password = Zx81kfQ09_pLmN " + good(2100),
              504: good(3000) + " " + good(900, 30) + " " + good(3100), 505: None, 506: "", 507: " \n"}
    documents = [(i, "host", None if i % 3 else "en", len(t or ""), t) for i, t in texts.items()]
    documents += [(None, None, None, None, good(5000)), (None, None, None, None, None), documents[11]]
    return tables(spark, documents, labels, [(1, good(900, 30)), (2, None), (3, "")])


def test_every_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        kept[name] = out.collect()
        docs = spark.createDataFrame(kept[name], SCHEMA)
    ids = {name: {r["doc_id"] for r in rows} for name, rows in kept.items()}
    assert not ids["quality"] & set(range(300, 400)) and ids["quality"] >= set(range(300)) | {500, 501, 502, 503, 504}
    assert ids["quality"] - ids["near_duplicates"] >= {500, 501} and 7 in ids["near_duplicates"]
    assert sum(r["doc_id"] == 11 for r in kept["near_duplicates"]) == 1   # its row stands twice
    assert ids["near_duplicates"] - ids["decontamination"] == {504}
    before, after = (Counter((r["doc_id"], r["text"]) for r in kept[name]) for name in ("decontamination", "secrets"))
    (changed, masked), = (after - before).elements()
    assert after.total() == before.total() and changed == 503
    assert "Zx81kfQ09_pLmN" not in masked and good(2000) in masked and good(2100) in masked
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    totals = packed.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all")).collect()
    assert {r["doc_id"] for r in totals} == ids["secrets"]
    assert all(r["n"] == r["all"] for r in totals if r["doc_id"] is not None)


def test_empty_tables(spark):
    assert corpus_pipeline.run(spark, tables(spark, [], [], [])).isEmpty()
