"""Held-out accuracy and odd rows of the quality and language models, and the network's gradients."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadrisk.llm import language as net
from roadrisk.llm.quality import quality_model, score_quality
from roadrisk.llm.queries import languages, quality_scores


def test_held_out_quality(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet")).select("doc_id", "quality")
    rows = quality_scores(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 30 and np.mean([r.quality == r.predicted for r in rows]) > 0.95


def test_held_out_language_and_odd_texts(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    rows = languages(spark, sf001).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "12 %", "x"), (4, "the cat " * 5000, None)],
                                "doc_id long, text string, lang_pred string")
    train = spark.createDataFrame([("the cat sat", "en"), ("die katze", "de"), (None, "de"), ("x", None)], "text string, lang string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in net.identify_language(odd, net.fit_language(train)).collect()}
    assert got[1] == got[2] == got[3] == ("und", 0.0) and got[4][0] == "en"
    assert net.fit_language(train.limit(0)) is None
    assert {r.lang_pred for r in net.identify_language(odd, None).collect()} == {"und"}


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(i, "word " * (i % 9), i) for i in range(60)] + [(900, None, 1), (None, "x", 1), (0, "x", 1)],
                                 "doc_id long, text string, x long")
    for labels in (docs.where("doc_id < 60").select("doc_id", (F.col("doc_id") % 2).alias("label")),
                   docs.limit(0).select("doc_id", F.lit(1).alias("label"))):
        scores = [r.score for r in score_quality(*quality_model(docs, labels)).collect()]
        assert len(scores) == 63 and all(0 <= s <= 1 for s in scores)


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    make = lambda *shape: rng.normal(size=shape) * 0.4
    h = net.HIDDEN
    model = net.LanguageModel(["a", "b", "c"], net.Direction(make(256, 3 * h), make(h, 3 * h)),
                              net.Direction(make(256, 3 * h), make(h, 3 * h)), make(2 * h, 3), make(3))
    windows, labels = rng.integers(1, 5, (6, 7)), np.array([0, 1, 2, 0, 1, 2])
    windows[0, 5:] = 0

    def loss() -> float:
        steps = np.ascontiguousarray(windows.T)
        p = model._positions(model._states(steps))[:, np.arange(6), labels]
        return -(np.log(p) * (steps > 0)).sum() / (steps > 0).sum()

    for weights, gradient in zip(model.parameters(), model.train_step(windows, labels)):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        value = weights[at]
        weights[at] = value + 1e-3
        above = loss()
        weights[at] = value - 1e-3
        assert (above - loss()) / 2e-3 == pytest.approx(gradient[at], rel=1e-2, abs=1e-4)
        weights[at] = value
