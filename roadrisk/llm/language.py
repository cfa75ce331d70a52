"""Language of whole texts by a bidirectional gated recurrent network over bytes.

The network reads windows of a text's UTF-8 bytes forwards and backwards and
gives every position a distribution over the languages; a text's distribution is
the mean over all its positions. Windows cover the whole text and start from a
zero state, so texts of any length are read completely and in equal steps. The
weights are trained here, in numpy, by backpropagation through time on windows
of at most ``MAX_EXAMPLES`` labelled texts.

A text that is null or has no letter gets ``und`` with score 0, as does every text
if nothing is labelled. Repeated rows are scored alike.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.textblocks import text_blocks

MAX_EXAMPLES, WINDOWS_PER_TEXT = 4000, 4
WINDOW, HIDDEN = 64, 8
STEPS, BATCH, RATE = 450, 192, 0.01
READ_AT_ONCE = 4096

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Direction:
    """One gated recurrent layer: input weights by byte, recurrent weights; gates in the order update, reset, new."""

    byte: np.ndarray
    recurrent: np.ndarray

    def read(self, steps: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Hidden states (time, text, unit) for bytes (time, text); ``keep`` collects what the backward pass needs."""
        h = np.zeros((steps.shape[1], HIDDEN), np.float32)
        states = np.empty((*steps.shape, HIDDEN), np.float32)
        for t, byte in enumerate(steps):
            x, u = self.byte[byte], h @ self.recurrent
            gates = _sigmoid(x[:, :2 * HIDDEN] + u[:, :2 * HIDDEN])
            z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(x[:, 2 * HIDDEN:] + r * u[:, 2 * HIDDEN:])
            if keep is not None:
                keep.append((h, z, r, new, u[:, 2 * HIDDEN:]))
            h = new + z * (h - new)
            states[t] = h
        return states

    def gradients(self, steps: np.ndarray, kept: list, d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagation through time: gradients of the byte and the recurrent weights."""
        d_byte, d_recurrent = np.zeros_like(self.byte), np.zeros_like(self.recurrent)
        d_h = np.zeros_like(d_states[0])
        inputs = np.empty((*steps.shape, 3 * HIDDEN), np.float32)
        for t in range(len(steps) - 1, -1, -1):
            before, z, r, new, u = kept[t]
            d_h = d_h + d_states[t]
            d_new = d_h * (1 - z) * (1 - new * new)
            d_z = d_h * (before - new) * z * (1 - z)
            d_r = d_new * u * r * (1 - r)
            inputs[t] = np.concatenate([d_z, d_r, d_new], axis=1)
            d_u = np.concatenate([d_z, d_r, d_new * r], axis=1)
            d_recurrent += before.T @ d_u
            d_h = d_h * z + d_u @ self.recurrent.T
        np.add.at(d_byte, steps.reshape(-1), inputs.reshape(-1, 3 * HIDDEN))
        return d_byte, d_recurrent


@dataclass
class LanguageModel:
    """Both directions and the output layer over their states."""

    languages: list[str]
    forward: Direction
    backward: Direction
    output: np.ndarray
    bias: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [self.forward.byte, self.forward.recurrent, self.backward.byte, self.backward.recurrent, self.output,
                self.bias]

    def _states(self, steps: np.ndarray, keep: tuple | None = None) -> np.ndarray:
        a, b = keep or (None, None)
        return np.concatenate([self.forward.read(steps, a), self.backward.read(steps[::-1], b)[::-1]], axis=2)

    def _positions(self, states: np.ndarray) -> np.ndarray:
        logits = states @ self.output + self.bias
        p = np.exp(logits - logits.max(axis=2, keepdims=True))
        return p / p.sum(axis=2, keepdims=True)

    def window_sums(self, windows: np.ndarray) -> np.ndarray:
        """For each window (text, time) the sum of its positions' distributions; zero bytes are padding."""
        sums = []
        for k in range(0, len(windows), READ_AT_ONCE):
            steps = np.ascontiguousarray(windows[k:k + READ_AT_ONCE].T)
            sums.append((self._positions(self._states(steps)) * (steps > 0)[:, :, None]).sum(axis=0))
        return np.concatenate(sums) if sums else np.zeros((0, len(self.languages)))

    def train_step(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross entropy over all positions that are not padding."""
        steps, kept = np.ascontiguousarray(windows.T), ([], [])
        states = self._states(steps, kept)
        wrong = self._positions(states)
        wrong[:, np.arange(len(labels)), labels] -= 1
        wrong *= ((steps > 0) / max((steps > 0).sum(), 1))[:, :, None]
        d_states = (wrong @ self.output.T).astype(np.float32)
        flat = wrong.reshape(-1, wrong.shape[2])
        return [*self.forward.gradients(steps, kept[0], d_states[:, :, :HIDDEN]),
                *self.backward.gradients(steps[::-1], kept[1], d_states[::-1, :, HIDDEN:]),
                states.reshape(-1, 2 * HIDDEN).T @ flat, flat.sum(axis=0)]


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the rows of a block, padded with zeros, and the row of each."""
    count = -(-np.diff(offsets) // WINDOW)
    row = np.repeat(np.arange(len(count)), count)
    start = offsets[row] + (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * WINDOW
    at = start[:, None] + np.arange(WINDOW)
    return np.where(at < offsets[row + 1][:, None], _FOLD[data][np.minimum(at, max(len(data) - 1, 0))], 0), row


def fit_language(labelled: DataFrame, max_examples: int = MAX_EXAMPLES, seed: int = 7) -> LanguageModel | None:
    """Train on distinct rows of ``text`` and ``lang``, at most ``max_examples`` of them, spread evenly by a hash.

    They are chosen by that hash, so only their own texts move. Each text adds up to ``WINDOWS_PER_TEXT`` windows.
    """
    rows = labelled.where("text is not null and lang is not null").select(F.xxhash64("text", "lang").alias("hash"), "text", "lang")
    chosen = rows.select("hash").distinct().orderBy("hash").limit(max_examples)
    rows = (rows.join(F.broadcast(chosen), "hash").groupBy("hash").agg(F.min(F.struct("text", "lang")).alias("r"))
            .orderBy("hash").select("r.*").toArrow())
    languages = sorted(set(rows.column("lang").to_pylist()))
    if not languages:
        return None
    rng = np.random.default_rng(seed)
    label = np.array([languages.index(x) for x in rows.column("lang").to_pylist()])
    windows, labels = [], []
    for block in text_blocks(rows.column("text")):
        found, row = _windows(block.data, block.offsets)
        order = rng.permutation(len(row))
        order = order[np.argsort(row[order], kind="stable")]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        chosen = order[rank < WINDOWS_PER_TEXT]
        windows.append(found[chosen])
        labels.append(label[block.first_row + row[chosen]])
    windows, labels = np.concatenate(windows), np.concatenate(labels)
    if not len(windows):
        return None
    init = lambda *shape: (rng.normal(size=shape) * 0.3).astype(np.float32)
    model = LanguageModel(languages, Direction(init(256, 3 * HIDDEN), init(HIDDEN, 3 * HIDDEN)),
                          Direction(init(256, 3 * HIDDEN), init(HIDDEN, 3 * HIDDEN)), init(2 * HIDDEN, len(languages)),
                          np.zeros(len(languages), np.float32))
    # rare languages are drawn as often as common ones
    weight = 1 / np.bincount(labels, minlength=len(languages))[labels]
    first, second = ([np.zeros_like(p) for p in model.parameters()] for _ in range(2))
    for step in range(1, STEPS + 1):
        batch = rng.choice(len(labels), BATCH, p=weight / weight.sum())
        rate = RATE * min(1.0, 2 * (1 - step / (STEPS + 1)))
        for p, g, m, v in zip(model.parameters(), model.train_step(windows[batch], labels[batch]), first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return model


def identify_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id, lang_pred, score`` for each row: the likeliest language and its pooled probability."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    if model is None:
        return docs.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    held = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = held.value
        names = np.array([*model.languages, "und"])
        for batch in batches:
            lettered = batch.column("lettered").to_numpy(zero_copy_only=False)
            for block in text_blocks(batch.column("text")):
                windows, row = _windows(block.data, block.offsets)
                pooled = np.zeros((len(block), len(model.languages)))
                np.add.at(pooled, row, model.window_sums(windows))
                pooled /= np.maximum(pooled.sum(axis=1, keepdims=True), 1e-9)
                known = lettered[block.first_row:block.first_row + len(block)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first_row, len(block)),
                     pa.array(names[np.where(known, pooled.argmax(axis=1), -1)].tolist(), pa.string()),
                     pa.array(np.where(known, pooled.max(axis=1), 0.0))], ["doc_id", "lang_pred", "score"])

    return docs.mapInArrow(run, "doc_id long, lang_pred string, score double")
