"""Text quality by regularised quadratic discriminant analysis on document statistics.

A text is described by about twenty statistics of its bytes, words and lines,
each transformed towards a symmetric scale. Each class gets its own mean and its
own covariance, shrunk towards its diagonal and towards the pooled covariance;
the score is the difference of the two log densities, from Mahalanobis distances
with Cholesky factors computed once, and is mapped to a probability on the labelled
rows. Labels meet the statistics in one grouped sum of moments, so any number of
labelled rows can be used and none of them reaches the driver.

A null text counts as empty; an empty text has the statistics of zero words and is
scored like any other. Rows are scored one by one, so repeated rows score alike.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.staging import staged
from roadrisk.llm.textblocks import TextBlock, range_hashes, text_blocks, words_of

SHRINK_DIAGONAL, SHRINK_POOLED = 0.1, 0.3
BINS = 40

_CLASS = np.zeros(256, np.int64)
for _k, _members in enumerate((range(97, 123), range(65, 91), range(48, 58), b" \t\r", b"\n", b".,;:'\"", b"!?", b"|/\\<>{}[]",
                               range(128, 256)), 1):
    _CLASS[list(_members)] = _k
N_CLASSES = 10


def _share(part, whole):
    return part / np.maximum(whole, 1)


def text_statistics(block: TextBlock) -> np.ndarray:
    """One row of transformed statistics for each text of a block."""
    n = len(block)
    size = np.diff(block.offsets)
    row = np.repeat(np.arange(n), size)
    kinds = np.bincount(row * N_CLASSES + _CLASS[block.data], minlength=n * N_CLASSES).reshape(n, N_CLASSES)
    words = words_of(block)
    count = np.bincount(words.row, minlength=n)
    length = words.end - words.start
    total = np.bincount(words.row, weights=length, minlength=n)
    square = np.bincount(words.row, weights=length * length, minlength=n)
    mean = _share(total, count)
    last = block.data[words.end - 1] if len(length) else block.data[:0]
    stops = np.bincount(words.row, weights=np.isin(last, np.frombuffer(b".!?", np.uint8)), minlength=n)
    odd_ends = np.bincount(words.row, weights=np.isin(_CLASS[last], (0, 7, 8)), minlength=n)
    short = np.bincount(words.row, weights=length <= 3, minlength=n)
    same_as_before = np.zeros(n)
    if len(length) > 1:
        repeats = (words.hash[1:] == words.hash[:-1]) & (words.row[1:] == words.row[:-1])
        same_as_before = np.bincount(words.row[1:], weights=repeats, minlength=n)
    breaks = np.flatnonzero(block.data == 10)
    starts = np.union1d(block.offsets[:-1][size > 0], breaks + 1)
    starts = starts[starts < len(block.data)]
    ends = np.append(starts[1:], len(block.data))
    line_row = np.searchsorted(block.offsets, starts, side="right") - 1
    line_hash = range_hashes(block.data, starts, ends)
    firsts = np.concatenate(([0], np.cumsum(count)))
    line_firsts = np.searchsorted(line_row, np.arange(n + 1))
    distinct = np.array([len(np.unique(words.hash[a:b])) for a, b in zip(firsts[:-1], firsts[1:])])
    lines = np.diff(line_firsts)
    distinct_lines = np.array([len(np.unique(line_hash[a:b])) for a, b in zip(line_firsts[:-1], line_firsts[1:])])
    shares = np.stack([*(_share(kinds[:, k], size) for k in range(N_CLASSES)), _share(distinct, count),
                       _share(distinct_lines, lines), _share(stops, count), _share(odd_ends, count), _share(short, count),
                       _share(same_as_before, count)], axis=1)
    scales = np.stack([np.log1p(count), np.log1p(mean), np.log1p(np.sqrt(np.maximum(_share(square, count) - mean ** 2, 0))),
                       np.log1p(_share(count, lines))], axis=1)
    return np.concatenate([np.sqrt(shares), scales], axis=1)


N_STATISTICS = N_CLASSES + 6 + 4


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, x`` for each row: the text's statistics as an array."""
    def run(batches):
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                x = text_statistics(block)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first_row, len(block)),
                     pa.ListArray.from_arrays(np.arange(len(block) + 1, dtype=np.int32) * x.shape[1], x.reshape(-1))],
                    ["doc_id", "x"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, x array<double>")


@dataclass
class Discriminant:
    """Class means, Cholesky factors of the inverse covariances and log determinants; bins map scores to rates."""

    mean: np.ndarray
    root: np.ndarray
    log_det: np.ndarray
    log_prior: np.ndarray
    edges: np.ndarray | None = None
    rates: np.ndarray | None = None

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log density of class 1 less that of class 0, priors included."""
        distance = [((x - self.mean[c]) @ self.root[c]) for c in (0, 1)]
        density = [self.log_prior[c] - 0.5 * ((d * d).sum(axis=1) + self.log_det[c]) for c, d in enumerate(distance)]
        return np.arcsinh(density[1] - density[0])

    def probability(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.margin(x), self.edges, self.rates)


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def fit_discriminant(labelled: DataFrame) -> Discriminant:
    """Fit on rows of ``x`` and ``label`` (0 or 1; others are ignored)."""
    labelled = labelled.where(F.col("label").isin(0, 1)).select("x", F.col("label").cast("int").alias("label"))
    d = N_STATISTICS

    def moments(batches):
        total = np.zeros((2, 1 + d + d * d))
        for batch in batches:
            x, y = _rows(batch), batch.column("label").to_numpy()
            for c in (0, 1):
                z = x[y == c]
                total[c] += np.concatenate([[len(z)], z.sum(axis=0), (z.T @ z).reshape(-1)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.reshape(-1))], ["k", "v"])

    sums = np.zeros(2 * (1 + d + d * d))
    for row in labelled.mapInArrow(moments, "k long, v double").groupBy("k").agg(F.sum("v").alias("v")).collect():
        sums[row.k] = row.v
    sums = sums.reshape(2, -1)
    n = np.maximum(sums[:, 0], 1)
    mean = sums[:, 1:1 + d] / n[:, None]
    covariance = sums[:, 1 + d:].reshape(2, d, d) / n[:, None, None] - mean[:, :, None] * mean[:, None, :]
    pooled = (covariance * n[:, None, None]).sum(axis=0) / n.sum()
    floor = np.eye(d) * max(np.trace(pooled) / d, 1e-6) * 0.01
    root, log_det = [], []
    for c in covariance:
        c = (1 - SHRINK_POOLED) * c + SHRINK_POOLED * pooled
        c = (1 - SHRINK_DIAGONAL) * c + SHRINK_DIAGONAL * np.diag(np.diag(c)) + floor
        factor = np.linalg.cholesky(c)
        root.append(np.linalg.inv(factor).T)
        log_det.append(2 * np.log(np.diag(factor)).sum())
    model = Discriminant(mean, np.stack(root), np.array(log_det), np.log((sums[:, 0] + 1) / (n.sum() + 2)))

    grid = np.linspace(-8, 8, BINS + 1)

    def histogram(batches):
        total = np.zeros((2, BINS + 1))
        for batch in batches:
            if batch.num_rows:
                at = np.rint((np.clip(model.margin(_rows(batch)), -8, 8) + 8) / 16 * BINS).astype(int)
                np.add.at(total, (batch.column("label").to_numpy(), at), 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.reshape(-1))], ["k", "v"])

    counts = np.zeros(2 * (BINS + 1))
    for row in labelled.mapInArrow(histogram, "k long, v double").groupBy("k").agg(F.sum("v").alias("v")).collect():
        counts[row.k] = row.v
    no, yes = counts.reshape(2, -1)
    # pool neighbouring bins until the rates rise with the margin
    base = (yes.sum() + 1) / (counts.sum() + 2)
    pools: list[list[float]] = []
    for at, a, b in zip(grid, yes, no):
        if a + b:
            pools.append([at * (a + b), a + base, a + b + 1, a + b])
        while len(pools) > 1 and pools[-2][1] / pools[-2][2] >= pools[-1][1] / pools[-1][2]:
            pools[-2:] = [[p + q for p, q in zip(*pools[-2:])]]
    model.edges = np.array([p[0] / p[3] for p in pools] or [0.0])
    model.rates = np.array([p[1] / p[2] for p in pools] or [base])
    return model


def score_quality(statistics: DataFrame, model: Discriminant) -> DataFrame:
    """``doc_id, score``: the probability of good quality for each row of statistics."""
    held = statistics.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(held.value.probability(_rows(batch)))],
                                                 ["doc_id", "score"])

    return statistics.mapInArrow(run, "doc_id long, score double")


def quality_model(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, Discriminant]:
    """Statistics of all documents, written once, and the model fitted on ``labels`` (doc_id, label)."""
    statistics = staged(document_statistics(docs), "statistics")
    return statistics, fit_discriminant(statistics.join(labels, "doc_id"))
