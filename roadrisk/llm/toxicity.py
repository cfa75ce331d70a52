"""Toxicity by the votes of the nearest labelled examples under exact TF-IDF cosine.

Terms are words and word beginnings of a few lengths, so inflected or compounded
insults meet, each at a few levels of repetition: a text that keeps using a stem
carries other terms than one that used it once. The labelled examples choose the terms that set toxic texts apart
and form an inverted index over them; document frequencies are counted over
all documents. Examples with similar weights stand together in blocks, and the
index keeps the largest weight of each term in each block. The product of a text
with those maxima bounds its cosine to every example of a block, so a block is
opened only for texts whose k-th best neighbour so far lies below the bound. The
neighbours found are exact.

Neighbours vote with their cosine as weight, a fixed weight votes for the base
rate, and the vote is mapped to a probability fitted on the examples themselves,
each scored without itself. A text without any indexed term, also a null or an
empty one, scores the rate of such examples. Without
labelled rows every score is 0. Only text enters a score. Rows are scored one by one: repeated rows score alike.

The index is bounded by ``max_examples`` labelled rows and ``max_terms`` terms,
whatever the number of documents, which bounds the broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.textblocks import text_blocks, words_of

PREFIX_BYTES = (5, 6, 7, 8)
LEVELS = (1, 2, 4, 8)
#: Text per block while fitting, which runs on the driver.
FIT_BYTES = 256 << 10
MAX_EXAMPLES, MAX_TERMS, NEIGHBOURS, BLOCK = 6000, 512, 15, 64
#: Weight of the vote for the base rate, in units of a neighbour with cosine 1.
PRIOR_WEIGHT = 0.5
#: Weight of a term that every text has; a single weak term beside it leaves a text close to the inconspicuous ones.
PLAIN_WEIGHT = 3.0
#: A term must occur in this share of the toxic examples, and in three at least.
MIN_SHARE = 0.02


def _terms(block) -> tuple[np.ndarray, np.ndarray]:
    """Term hashes of a block and the row of each: whole words and their beginnings."""
    words, prefixes = words_of(block, PREFIX_BYTES)
    return np.concatenate([words.hash, *prefixes.values()]), np.tile(words.row, 1 + len(prefixes))


@dataclass
class Vocabulary:
    """Indexed terms: ``stems`` are sorted hashes; a term is the stem at ``stem`` used at least ``level`` times."""

    stems: np.ndarray
    stem: np.ndarray
    level: np.ndarray

    def __len__(self) -> int:
        return len(self.stem)


def _present(block, vocabulary: Vocabulary) -> np.ndarray:
    """Which terms of the vocabulary each row of a block has."""
    terms = vocabulary.stems
    if not len(terms):
        return np.zeros((len(block), 0), np.float32)
    found, rows = _terms(block)
    at = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
    hit = terms[at] == found
    counts = np.bincount(rows[hit] * len(terms) + at[hit], minlength=len(block) * len(terms)).reshape(len(block), -1)
    return (counts[:, vocabulary.stem] >= vocabulary.level).astype(np.float32)


@dataclass
class ExampleIndex:
    """Unit TF-IDF vectors of the labelled examples in blocks, with each term's largest weight per block."""

    vocabulary: Vocabulary
    idf: np.ndarray
    vectors: np.ndarray
    toxic: np.ndarray
    doc_ids: np.ndarray
    maxima: np.ndarray
    base_rate: float
    curve: tuple[np.ndarray, np.ndarray] | None = None
    bare_rate: float = 0.0

    def weights(self, present: np.ndarray) -> np.ndarray:
        w = np.concatenate([present * self.idf, np.full((len(present), 1), PLAIN_WEIGHT, np.float32)], axis=1)
        return w / np.linalg.norm(w, axis=1, keepdims=True)

    def neighbours(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Cosines and positions of the exact ``k`` nearest examples of each unit query vector."""
        best = np.zeros((len(queries), k), np.float32)
        who = np.full((len(queries), k), -1)
        bounds = queries @ self.maxima.T
        order = np.argsort(-bounds.max(axis=0), kind="stable")
        for b in order:
            open_rows = np.flatnonzero(bounds[:, b] > best[:, -1])
            if not len(open_rows):
                continue
            members = np.arange(b * BLOCK, min((b + 1) * BLOCK, len(self.vectors)))
            cosines = np.concatenate([best[open_rows], queries[open_rows] @ self.vectors[members].T], axis=1)
            names = np.concatenate([who[open_rows], np.tile(members, (len(open_rows), 1))], axis=1)
            top = np.argsort(-cosines, axis=1, kind="stable")[:, :k]
            best[open_rows] = np.take_along_axis(cosines, top, 1)
            who[open_rows] = np.take_along_axis(names, top, 1)
        return best, np.where(best > 0, who, -1)

    def votes(self, cosines: np.ndarray, who: np.ndarray) -> np.ndarray:
        return (((self.toxic[who] * cosines).sum(axis=1) + PRIOR_WEIGHT * self.base_rate)
                / (cosines.sum(axis=1) + PRIOR_WEIGHT))

    def score(self, present: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability of toxicity, with the neighbours' cosines and positions as evidence."""
        cosines, who = self.neighbours(self.weights(present), NEIGHBOURS)
        score = np.interp(self.votes(cosines, who), *self.curve)
        return np.where(present.any(axis=1), score, self.bare_rate), cosines, who


def _rising_means(votes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic fit of label on vote: pool neighbours until the means rise."""
    pools: list[list[float]] = []
    for v, y in sorted(zip(votes.tolist(), labels.tolist())):
        pools.append([v, y, 1.0])
        while len(pools) > 1 and pools[-2][1] / pools[-2][2] >= pools[-1][1] / pools[-1][2]:
            v2, y2, n2 = pools.pop()
            pools[-1] = [pools[-1][0] + v2, pools[-1][1] + y2, pools[-1][2] + n2]
    sums = np.array(pools)
    return sums[:, 0] / sums[:, 2], (sums[:, 1] + 0.5 * labels.mean()) / (sums[:, 2] + 0.5)


def _learned_terms(examples: pa.Table, max_terms: int) -> Vocabulary:
    """The terms whose presence speaks most for toxicity, by chi-square."""
    labels = np.array(examples.column("toxic").to_pylist(), np.float64)
    support = max(3, MIN_SHARE * labels.sum())
    # a term needs support among the toxic examples, which rules out most stems before all examples are counted
    seen = [np.zeros(0, np.uint64)]
    for block in text_blocks(examples.filter(pc.equal(examples.column("toxic"), 1)).column("text"), FIT_BYTES):
        found, rows = _terms(block)
        order = np.lexsort((rows, found))
        found, rows = found[order], rows[order]
        seen.append(found[np.append(True, (found[1:] != found[:-1]) | (rows[1:] != rows[:-1]))[:len(found)]])
    names, n = np.unique(np.concatenate(seen), return_counts=True)
    names = names[n >= support]
    stems, levels, toxic = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0)]
    for block in text_blocks(examples.column("text"), FIT_BYTES) if len(names) else []:
        found, rows = _terms(block)
        known = names[np.minimum(np.searchsorted(names, found), len(names) - 1)] == found
        found, rows = found[known], rows[known]
        for r in range(len(block)):
            stem, count = np.unique(found[rows == r], return_counts=True)
            for level in LEVELS:
                stems.append(stem[count >= level])
                levels.append(np.full(len(stems[-1]), level))
                toxic.append(np.full(len(stems[-1]), labels[block.first_row + r]))
    stems, levels, toxic = map(np.concatenate, (stems, levels, toxic))
    order = np.lexsort((levels, stems))
    stems, levels, toxic = stems[order], levels[order], toxic[order]
    first = np.flatnonzero(np.diff(stems, prepend=~stems[:1]).astype(bool) | np.diff(levels, prepend=0).astype(bool))
    if not len(first):
        return Vocabulary(stems, first, first)
    present, positive = np.diff(np.append(first, len(stems))), np.add.reduceat(toxic, first)
    expected = present * labels.mean()
    gain = (positive - expected) ** 2 / np.maximum(expected * (1 - labels.mean()), 1e-9)
    useful = np.flatnonzero((positive >= support) & (positive > expected))
    chosen = first[useful[np.argsort(-gain[useful], kind="stable")[:max_terms]]]
    names, stem = np.unique(stems[chosen], return_inverse=True)
    return Vocabulary(names, stem, levels[chosen])


def fit_examples(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES,
                 max_terms: int = MAX_TERMS) -> ExampleIndex:
    """Index the documents that ``labels`` (doc_id, toxic 0/1) names, at most ``max_examples`` of them, spread evenly by a hash.

    They are chosen by id, so only their own texts move. Document frequencies come from all rows of ``docs``.
    """
    texts = docs.where("text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    labels = labels.where(F.col("toxic").isin(0, 1)).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    order = F.xxhash64("doc_id"), "doc_id", "toxic"
    chosen = labels.join(texts.select("doc_id"), "doc_id", "left_semi").distinct().orderBy(*order).limit(max_examples)
    examples = texts.join(F.broadcast(chosen), "doc_id").orderBy(*order, "text").limit(max_examples).toArrow()
    if not examples.num_rows:
        examples = pa.table({"doc_id": [None], "text": [""], "toxic": [0]})
    vocabulary = _learned_terms(examples, max_terms)

    def frequencies(batches):
        total = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                total[:-1] += _present(block, vocabulary).sum(axis=0).astype(np.int64)
                total[-1] += len(block)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["term", "n"])

    df = docs.select("text").mapInArrow(frequencies, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    seen = np.zeros(len(vocabulary) + 1)
    for row in df.collect():
        seen[row.term] = row.n
    idf = np.log((1 + seen[-1]) / (1 + seen[:-1])).astype(np.float32)
    present = np.concatenate([_present(b, vocabulary) for b in text_blocks(examples.column("text"), FIT_BYTES)])
    toxic = np.array(examples.column("toxic").to_pylist(), np.float32)
    ids = np.array([-1 if i is None else i for i in examples.column("doc_id").to_pylist()])
    index = ExampleIndex(vocabulary, idf, present, toxic, ids, present[:0], float(toxic.mean()))
    vectors = index.weights(present)
    bare = ~present.any(axis=1)
    index.bare_rate = float((toxic[bare].sum() + index.base_rate) / (bare.sum() + 1))
    order = np.lexsort((-vectors.max(axis=1), vectors.argmax(axis=1)))
    index.vectors, index.toxic, index.doc_ids = vectors[order], toxic[order], ids[order]
    index.maxima = np.stack([index.vectors[k:k + BLOCK].max(axis=0) for k in range(0, len(order), BLOCK)])
    # each example is judged by the others
    cosines, who = index.neighbours(index.vectors, NEIGHBOURS + 1)
    cosines = np.where(who == np.arange(len(order))[:, None], 0, cosines)
    marked = ~bare[order] if not bare.all() else bare
    index.curve = _rising_means(index.votes(cosines, who)[marked], index.toxic[marked])
    return index


def score_toxicity(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """``doc_id, score, neighbours``: the probability of toxicity and the ids and cosines that voted, nearest first."""
    held = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches):
        index = held.value
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                score, cosines, who = index.score(_present(block, index.vocabulary))
                evidence = [[{"doc_id": int(index.doc_ids[w]), "cosine": float(c)} for w, c in zip(ws[:3], cs) if w >= 0]
                            for ws, cs in zip(who.tolist(), cosines.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first_row, len(block)), pa.array(score.astype(np.float64)),
                     pa.array(evidence, pa.list_(pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64())])))],
                    ["doc_id", "score", "neighbours"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, score double, neighbours array<struct<doc_id:long,cosine:double>>")
