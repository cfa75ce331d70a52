"""Exact neighbours, held-out accuracy and odd rows of the toxicity scores."""

import os

import numpy as np
from pyspark.sql import functions as F

from roadrisk.llm.queries import toxicity_scores
from roadrisk.llm.toxicity import BLOCK, ExampleIndex, Vocabulary, fit_examples, score_toxicity


def test_block_bounds_never_lose_a_neighbour():
    rng = np.random.default_rng(0)
    vectors = np.maximum(rng.normal(size=(500, 30)) - 1, 0).astype(np.float32) + 1e-3
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    none = np.zeros(0, np.int64)
    index = ExampleIndex(Vocabulary(none, none, none), none, vectors, none, none,
                         np.stack([vectors[k:k + BLOCK].max(axis=0) for k in range(0, 500, BLOCK)]), 0.1)
    cosines, who = index.neighbours(vectors[:200], 7)
    expected = -np.sort(-(vectors[:200] @ vectors.T), axis=1)[:, :7]
    assert np.allclose(cosines, expected, atol=1e-5) and (who >= 0).all()


def test_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).select("doc_id", "toxic")
    rows = toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count()
    n = {(r.toxic, r.predicted): r["count"] for r in rows.collect()}
    assert n[1, 1] / (n[1, 1] + n.get((0, 1), 0)) > 0.9
    assert n[1, 1] / (n[1, 1] + n.get((1, 0), 0)) > 0.8


def test_odd_rows_and_no_labels(spark):
    # insults are made up for the test
    docs = spark.createDataFrame([(i, "you blorky fool " * 3 if i % 4 == 0 else f"calm words {i}", "x") for i in range(80)]
                                 + [(900, None, None), (901, "", "x"), (None, "blorky", "x"), (0, "calm", "x")],
                                 "doc_id long, text string, score string")
    labelled = docs.where("doc_id < 80").withColumn("toxic", (F.col("doc_id") % 4 == 0).cast("int"))
    scores = [(r.doc_id, r.score) for r in score_toxicity(docs, fit_examples(docs, labelled)).collect()]
    assert len(scores) == 84 and all(0 <= s <= 1 for _, s in scores)
    assert dict(scores)[4] > 0.7 > 0.3 > dict(scores)[900] == dict(scores)[901]
    assert {r.score for r in score_toxicity(docs, fit_examples(docs, labelled.limit(0))).collect()} == {0.0}
    assert score_toxicity(docs.limit(0), fit_examples(docs.limit(0), labelled)).count() == 0
