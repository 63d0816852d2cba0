"""Toxicity by held-out accuracy, and for odd texts and labels."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from roomflow.llm import jobs, toxicity

from texts import prose


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    found = jobs.score_document_toxicity(spark, folder).where("held_out")
    labelled = found.join(spark.read.parquet(os.path.join(folder, "labels.parquet")), "doc_id")
    right = {r.toxic: r.share for r in labelled.groupBy("toxic").agg(
        F.avg((F.col("predicted") == F.col("toxic")).cast("int")).alias("share")).collect()}
    assert right[0] > 0.98 and right[1] > 0.8


@pytest.fixture(scope="module")
def insulted(spark):
    """Prose invented for this test; every third text holds one of the made-up insults, once."""
    insults = ["grubwort", "grubworts", "Grubwortish"]
    texts = [" ".join(w if i % 3 or k != 7 else insults[i % 9 // 3] for k, w in enumerate(prose(i, 60)))
             for i in range(300)]
    return spark.createDataFrame([(i, t, "en" if i % 2 else None) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string")


def test_stems_and_odd_texts(spark, insulted):
    labels = insulted.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    model = toxicity.learn_toxicity(insulted, labels)
    clean = " ".join(prose(900, 60))
    long = " ".join(prose(901, 20_000))
    texts = [clean, f"{clean} grubwortest", "", None, " \n ", long, f"{long} GRUBWORT!"]
    odd = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    found = {r.doc_id: r for r in toxicity.score_toxicity(odd, model).collect()}
    assert [found[i].predicted for i in range(len(texts))] == [0, 1, 0, 0, 0, 0, 1]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_labels_of_one_kind_and_none(spark, insulted):
    for toxic in (0, 1):
        labels = insulted.select("doc_id", F.lit(toxic).alias("toxic"))
        found = toxicity.score_toxicity(insulted, toxicity.learn_toxicity(insulted, labels))
        assert {r.predicted for r in found.collect()} == {toxic}
    nothing = toxicity.learn_toxicity(insulted, labels.limit(0))
    assert {r.predicted for r in toxicity.score_toxicity(insulted, nothing).collect()} == {0}
    assert toxicity.score_toxicity(insulted.limit(0), nothing).count() == 0


def test_every_labelled_document_counts(spark):
    """Made-up texts; one of the two invented insults stands only in the toxic ones whose ids hash highest."""
    toxic = [r.id for r in spark.range(0, 5100, 3).orderBy(F.xxhash64("id")).collect()]
    insult = {i: "grubwort" if k < 1500 else "snozzler" for k, i in enumerate(toxic)}
    texts = [(i, " ".join([*prose(i, 12), insult.get(i, "friend"), *prose(i + 1, 5)]), "en") for i in range(5100)]
    documents = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    labels = documents.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    for lot_bytes in (toxicity.LOT_BYTES, 60_000):
        model = toxicity.learn_toxicity(documents, labels, lot_bytes=lot_bytes)
        found = toxicity.score_toxicity(documents.join(labels, "doc_id"), model)
        assert found.where("predicted != toxic").count() == 0
