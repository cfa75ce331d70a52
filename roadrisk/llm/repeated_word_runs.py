"""Removal of word runs that already stand in an earlier document, by seed and extend.

A word goes if a run of ``LENGTH`` words that covers it also starts in a document with a
smaller ``doc_id``. The work is done in three steps:

1. *Seeds.* Winnowing picks anchors: of the short word groups inside each run of ``LENGTH``
   words, the one with the smallest hash. Equal runs have equal anchors wherever they stand, so
   documents are joined on anchors, and text without a common anchor is done with.
2. *Extension.* A common anchor is extended to both sides, word by word, as far as ``LENGTH``
   words allow: so many to its left, the rest to its right. Every such extension has its own
   hash, under which it meets the same extension in other documents. A line that stands in very many
   documents thus falls apart by what surrounds it, instead of filling one task.
3. *Maximal repeats.* Extensions that an earlier document has are merged where they touch or
   overlap, and the words they cover are cut out.

What repeats inside a block of documents is settled there: one document asks for all of them, so a
frequent anchor or extension sends one or two rows a block. Runs are judged on the texts as they came,
not on what is left of them. Null texts count as empty; a null ``doc_id`` keeps its text and takes
nothing from others; rows that repeat a ``doc_id`` count as one document, and each keeps its row.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from roadrisk.llm.textblocks import TextBlock, mix64, text_blocks, words_of

LENGTH = 13
ANCHOR_WORDS = 5
_STEP = np.uint64(0x9E3779B97F4A7C15)
_ROWS = ["key", "doc_id", "at", "known"]


def _rolled(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from every position on."""
    value = np.full(max(len(words) - size + 1, 0), size, np.uint64)
    for k in range(size):
        value = mix64(value * _STEP + words[k:k + len(value)])
    return value


def _runs(block: TextBlock, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every run of ``length`` words within one text: row, number of its first word, anchor and hash."""
    words = words_of(block, lower=False)
    whole = _rolled(words.hash, length)
    groups = _rolled(words.hash, min(ANCHOR_WORDS, length))
    anchor = groups[:len(whole)].copy()
    for k in range(1, len(groups) - len(whole) + 1):
        np.minimum(anchor, groups[k:k + len(whole)], out=anchor)
    one_text = words.row[:len(whole)] == words.row[length - 1:]
    first_word = np.searchsorted(words.row, np.arange(len(block)))
    row = words.row[:len(whole)]
    return row[one_text], (np.arange(len(whole)) - first_word[row])[one_text], anchor[one_text], whole[one_text]


def _batch(*columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], _ROWS[:len(columns)])


def _by_key(key: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by key and document, with the first and last document of each row's key in that order."""
    order = np.lexsort((doc, key))
    head = np.flatnonzero(np.concatenate(([True], key[order][1:] != key[order][:-1])))
    size = np.diff(np.append(head, len(key)))
    low, high = doc[order][head], doc[order][head + size - 1]
    return order, np.repeat(low, size), np.repeat(high, size)


def _anchors(batches, length):
    """Anchors of every document. Those common within the block are known as such; two documents speak for them."""
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        for block in text_blocks(batch.column("text")):
            row, _, anchor, _ = _runs(block, length)
            if not len(row):
                continue
            new = np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])))
            anchor, doc = anchor[new], ids[block.first_row + row[new]]
            order, low, high = _by_key(anchor, doc)
            anchor, doc = anchor[order], doc[order]
            once = np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])))
            anchor, doc, low, high = (x[once] for x in (anchor, doc, low, high))
            known = (low != high) & (doc != low) & (doc != high)
            dealt = np.where(known, mix64(doc.view(np.uint64)), anchor)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (dealt.view(np.int64), anchor.view(np.int64), doc, known)],
                                             ["dealt", "key", "doc_id", "known"])


def _common(batches):
    """Of rows sorted by key and document, those whose key occurs in several documents."""
    rest = None
    for batch in batches:
        rows = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "doc_id", "known")]
        if not len(rows[0]):
            continue
        key, doc, known = rows if rest is None else [np.append(a, b) for a, b in zip(rest, rows)]
        meets = (key[1:] == key[:-1]) & (doc[1:] != doc[:-1])
        known = known.copy()
        known[1:] |= meets
        known[:-1] |= meets
        # rows of one document and key stand together only when they come from different blocks
        yield _batch(key[:-1][known[:-1]], doc[:-1][known[:-1]])
        rest = key[-1:], doc[-1:], known[-1:]
    if rest is not None:
        yield _batch(rest[0][rest[2]], rest[1][rest[2]])


def _extensions(batches, length):
    """Extensions of common anchors; of those repeated within the block only the earliest document asks."""
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        for block in text_blocks(batch.column("text")):
            row, at, anchor, whole = _runs(block, length)
            lists = batch.column("anchors").slice(block.first_row, len(block))
            owner = np.repeat(np.arange(len(block)), np.diff(lists.offsets.to_numpy()))
            common = mix64(lists.flatten().to_numpy().view(np.uint64)) + owner.astype(np.uint64)
            keep = np.isin(mix64(anchor) + row.astype(np.uint64), common)
            if not keep.any():
                continue
            key, at, doc = whole[keep], at[keep], ids[block.first_row + row[keep]]
            order, low, _ = _by_key(key, doc)
            key, at, doc = key[order], at[order], doc[order]
            known = doc != low
            yield _batch(np.where(known, mix64(doc.view(np.uint64)), key).view(np.int64), doc, at, known)


def _repeated(batches):
    """Of rows sorted by key and document, the places of those that an earlier document has too."""
    last_key, first_doc = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        key, doc, at, known = (batch.column(c).to_numpy(zero_copy_only=False) for c in _ROWS)
        asks = ~known
        k, d = key[asks], doc[asks]
        late = known.copy()
        if len(k):
            head = np.concatenate(([True], k[1:] != k[:-1]))
            first = d[np.flatnonzero(head)[np.cumsum(head) - 1]]
            if k[0] == last_key:
                first[:np.searchsorted(np.cumsum(head), 2)] = first_doc
            late[asks] = d > first
            last_key, first_doc = k[-1], first[-1]
        yield pa.RecordBatch.from_arrays([pa.array(doc[late]), pa.array(at[late])], ["doc_id", "at"])


def _cut(batches, length):
    for batch in batches:
        out = []
        texts = pa.RecordBatch.from_arrays([batch.column("text"), batch.column("runs")], ["text", "runs"])
        for block in text_blocks(texts.column("text")):
            words = words_of(block, lower=False)
            firsts = np.searchsorted(words.row, np.arange(len(block) + 1)).tolist()
            runs = texts.column("runs").slice(block.first_row, len(block))
            data = block.data.tobytes()
            for r in range(len(block)):
                start, end = (x[firsts[r]:firsts[r + 1]] for x in (words.start, words.end))
                gone = np.zeros(len(start) + 1, np.int64)
                if runs[r].is_valid:
                    at = np.unique(runs[r].values.to_numpy())
                    at = at[at + length <= len(start)]
                    gone[at] += 1
                    gone[at + length] -= 1
                kept = np.flatnonzero(np.cumsum(gone)[:-1] == 0)
                text = b" ".join([data[a:b] for a, b in zip(start[kept].tolist(), end[kept].tolist())])
                out.append((len(start), len(start) - len(kept), text.decode(), hashlib.sha256(text).hexdigest()))
        if out:
            n_words, n_removed, kept, digest = zip(*out)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                              pa.array(kept, pa.string()), pa.array(digest, pa.string())],
                                             ["doc_id", "n_words", "n_removed", "kept", "kept_sha256"])


def remove_repeated_word_runs(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_words, n_removed, kept, kept_sha256`` for each row; ``kept`` joins the remaining words by one space."""
    is_long = docs.schema["doc_id"].dataType == LongType()
    docs = docs.select("doc_id" if is_long else F.col("doc_id").cast("long").alias("doc_id"), "text")
    named = docs.where("doc_id is not null")
    anchors = (named.mapInArrow(lambda b: _anchors(b, length), "dealt long, key long, doc_id long, known boolean")
               .repartition("dealt").sortWithinPartitions("key", "doc_id").drop("dealt")
               .mapInArrow(_common, "key long, doc_id long")
               .groupBy("doc_id").agg(F.collect_list("key").alias("anchors")))
    runs = (named.join(anchors, "doc_id").select("doc_id", "text", "anchors")
            .mapInArrow(lambda b: _extensions(b, length), "key long, doc_id long, at long, known boolean")
            .repartition("key").sortWithinPartitions("key", "doc_id").mapInArrow(_repeated, "doc_id long, at long")
            .groupBy("doc_id").agg(F.collect_list("at").alias("runs")))
    # both joins read the same shuffled documents
    return named.join(runs, "doc_id", "left").select("doc_id", "text", "runs").unionByName(
        docs.where("doc_id is null").withColumn("runs", F.lit(None).cast("array<long>"))).mapInArrow(
        lambda b: _cut(b, length), "doc_id long, n_words long, n_removed long, kept string, kept_sha256 string")
