"""The corpus pipeline on a folder of made-up tables."""

from __future__ import annotations

import tempfile

import corpus_pipeline


def test_stages_keep_columns_and_decisions(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    item = " ".join(f"w{k}" for k in range(30))
    clean = [(k, " ".join(f"{c}{(k * 7 + j) % 90}" for j, c in enumerate("abcdefghij" * 6)), "x") for k in range(40)]
    rows = clean + [(100, clean[3][1], "copy"), (101, item, None), (102, None, None), (103, "", None)]
    frames = {
        "documents": spark.createDataFrame(rows, "doc_id long, text string, score string"),
        "benchmark": spark.createDataFrame([(1, item)], "item_id long, text string"),
        "labels": spark.createDataFrame([(k, 1, 0) for k in range(40)], "doc_id long, quality int, toxic int"),
    }
    for name, frame in frames.items():
        frame.write.parquet(f"{folder}/{name}.parquet")
    docs = frames["documents"]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == frames["documents"].columns
    # The null text and the empty one have equal fingerprints, so one of them stays.
    assert {r.doc_id for r in docs.collect()} == {*range(40), 102}
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert packed == {*range(40), 102}


def test_filters_learn_from_every_labelled_text(spark, monkeypatch):
    folder, models = tempfile.mkdtemp(prefix="run-", dir="/tmp"), []
    for name in ("fit_toxicity", "fit_quality"):
        fit = getattr(corpus_pipeline, name)
        monkeypatch.setattr(corpus_pipeline, name, lambda *a, fit=fit: models.append(fit(*a)) or models[-1])
    spark.range(30_000).selectExpr("id doc_id", "int(id % 3) quality", "int(id % 5 = 0) toxic").replace(2, 1, "quality").write.parquet(f"{folder}/labels.parquet")
    docs = spark.range(30_000).selectExpr("id doc_id", "concat('river ', id % 100) text")
    corpus_pipeline.remove_toxic(spark, docs, folder)
    corpus_pipeline.remove_poor(spark, docs, folder)
    assert [m.rows for m in models] == [30_000, 30_000]
