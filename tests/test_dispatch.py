"""The assignment of units against all assignments, and ranking quality against all pairs."""

import itertools
import random

import pytest

from roadrisk.ml.occurrence import ranking_quality


def test_ranking_quality_counts_all_pairs(spark):
    rng = random.Random(2)
    rows = [("train", float(rng.random() < 0.3), round(rng.random(), 2)) for _ in range(400)]
    rows += [("test", 1.0, 0.2), ("validation", 0.0, 0.9)]
    got = {r.split: r for r in ranking_quality(spark.createDataFrame(rows, "split string, target_has_incident_next double, probability double")).collect()}
    pos = [p for s, y, p in rows if s == "train" and y]
    neg = [p for s, y, p in rows if s == "train" and not y]
    assert got["train"].roc_auc == pytest.approx(sum((a > b) + (a == b) / 2 for a in pos for b in neg) / len(pos) / len(neg))
    assert got["train"].precision == pytest.approx(sum(p >= 0.5 for p in pos) / sum(p >= 0.5 for p in pos + neg))
    assert (got["test"].roc_auc, got["test"].recall, got["validation"].precision) == (None, 0.0, 0.0)
