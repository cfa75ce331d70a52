"""Removal of passages that already stand in an earlier document, found with suffix arrays.

A byte goes if a run of ``LENGTH`` bytes that covers it also starts in a document
with a smaller ``doc_id``. Three steps find all such runs:

1. Every run of ``LENGTH`` bytes has an anchor, the smallest hash of the short byte
   strings inside it, so equal runs have equal anchors wherever they stand. Anchors
   that occur in one document only rule out most of the text.
2. Passages whose anchor occurs in several documents travel to the shard of their
   anchor. A shard holds half a megabyte; its suffix array is sorted by
   Larsson-Sadakane refinement, and Kasai's common prefixes tell which suffixes
   share ``LENGTH`` bytes and which document has them first.
3. Passages arrive sorted by anchor. Where those of one anchor do not fit one shard,
   the runs of each of its shards are looked up in the others by binary search.

Copies inside one block of documents are settled before anything is sent. The
result follows from the input alone: a passage is judged by the original texts, not
by what is left of them. Null texts count as empty; a null ``doc_id`` keeps its text;
rows that repeat a ``doc_id`` count as one document and each keeps its row.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from roadrisk.llm.textblocks import TextBlock, mix64, range_hashes, text_blocks

LENGTH = 50
GRAM = 16
#: Text per shard and per block; their arrays should fit the processor's cache.
SHARD_BYTES = 512 << 10
#: Anchors are cut to 48 bits, which shuffles less; a chance match only sends a passage on to the exact comparison.
ANCHOR_BITS = np.uint64(2**48 - 1)


def _ahead(x: np.ndarray, by: int) -> np.ndarray:
    """``x`` shifted to the left, zeros after its end."""
    out = np.zeros_like(x)
    if by < len(x):
        out[:len(x) - by] = x[by:]
    return out


def _first_bytes(data: np.ndarray) -> np.ndarray:
    """The first eight bytes at every position as one number that sorts like them."""
    x = data.astype(np.uint64)
    for by in (1, 2, 4):
        x = x << np.uint64(8 * by) | _ahead(x, by)
    return x


def _passages(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Maximal stretches of neighbouring runs with one anchor: row, start, end in the block, anchor."""
    data, n = block.data, len(block.data)
    if n < LENGTH:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    eight = _first_bytes(data)
    least = mix64(eight * np.uint64(0x9E3779B97F4A7C15) ^ mix64(_ahead(eight, 8)))
    width, span = 1, LENGTH - GRAM + 1
    while width < span:
        step = min(width, span - width)
        least[:n - step] = np.minimum(least[:n - step], least[step:])
        width += step
    row = np.repeat(np.arange(len(block)), np.diff(block.offsets))
    inside = np.arange(n) + LENGTH <= block.offsets[row + 1]
    new = np.ones(n, bool)
    new[1:] = (least[1:] != least[:-1]) | (row[1:] != row[:-1]) | (inside[1:] != inside[:-1])
    start = np.flatnonzero(new)
    last = np.append(start[1:], n) - 1
    keep = inside[start]
    return row[start[keep]], start[keep], last[keep] + LENGTH, least[start[keep]] & ANCHOR_BITS


def _anchors(batches):
    for batch in batches:
        for block in text_blocks(batch.column("text"), SHARD_BYTES):
            row, _, _, anchor = _passages(block)
            if len(row):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)),
                     batch.column("doc_id").slice(block.first_row, len(block)).take(pa.array(row))], ["anchor", "doc_id"])


def _shared(batches):
    """Of rows sorted by anchor and document, those whose anchor occurs in another document."""
    anchor, doc, seen = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor, doc = (np.concatenate([old, batch.column(c).to_numpy()]) for old, c in ((anchor, "anchor"), (doc, "doc_id")))
        seen = np.append(seen, np.zeros(batch.num_rows, bool))
        meets = (anchor[1:] == anchor[:-1]) & (doc[1:] != doc[:-1])
        seen[1:] |= meets
        seen[:-1] |= meets
        yield _pairs(doc[:-1][seen[:-1]], anchor[:-1][seen[:-1]])
        anchor, doc, seen = anchor[-1:], doc[-1:], seen[-1:]
    yield _pairs(doc[seen], anchor[seen])


def _pairs(doc: np.ndarray, anchor: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(anchor)], ["doc_id", "anchor"])


def _candidates(batches):
    """Passages with a shared anchor; repeats within a block come without text, as already removed."""
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        for block in text_blocks(batch.column("text"), SHARD_BYTES):
            row, start, end, anchor = _passages(block)
            lists = batch.column("anchors").slice(block.first_row, len(block))
            owner = np.repeat(np.arange(len(block)), np.diff(lists.offsets.to_numpy()))
            wanted = mix64(lists.flatten().to_numpy().view(np.uint64)) + owner.astype(np.uint64)
            keep = np.isin(mix64(anchor) + row.astype(np.uint64), wanted)
            row, start, end, anchor = row[keep], start[keep], end[keep], anchor[keep]
            if not len(row):
                continue
            doc = ids[block.first_row + row]
            text = range_hashes(block.data, start, end)
            order = np.lexsort((doc, text))
            head = np.concatenate(([True], text[order][1:] != text[order][:-1]))
            first = np.empty(len(order), np.int64)
            first[order] = doc[order][np.flatnonzero(head)[np.cumsum(head) - 1]]
            copy = doc > first
            size = np.where(copy, 0, end - start)
            ends = np.concatenate(([0], np.cumsum(size)))
            at = np.repeat(start - ends[:-1], size) + np.arange(ends[-1])
            pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(row), [
                None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(block.data[at]))])
            origin = block.offsets[row]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.where(copy, mix64(anchor + doc.astype(np.uint64)), anchor).view(np.int64)), pa.array(doc),
                 pa.array(start - origin), pa.array(end - origin), pieces.cast(pa.binary())],
                ["anchor", "doc_id", "start", "end", "piece"])


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Positions of ``data`` in the order of their suffixes.

    Suffixes start sorted by eight bytes. Each round sorts only groups that are still tied, by the rank of
    what follows, which doubles the sorted depth.
    """
    key = _first_bytes(data)
    order = np.argsort(key)
    rank = np.empty(len(data), np.int64)
    new = np.concatenate(([True], key[order][1:] != key[order][:-1]))
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(data)), 0))
    sorted_to = 8
    while sorted_to < len(data):
        alone = new & np.append(new[1:], True)
        tied = np.flatnonzero(~alone)
        if not len(tied):
            break
        suffix = order[tied]
        follows = np.where(suffix + sorted_to < len(data), rank[np.minimum(suffix + sorted_to, len(data) - 1)] + 1, 0)
        key = rank[suffix] << 32 | follows
        by_key = np.argsort(key)
        order[tied] = suffix[by_key]
        key = key[by_key]
        new[tied] = np.concatenate(([True], key[1:] != key[:-1]))
        rank[order[tied]] = np.maximum.accumulate(np.where(new[tied], tied, 0))
        sorted_to *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, limit: int = LENGTH, strand: int = 128) -> np.ndarray:
    """Bytes that each suffix in ``order`` shares with the one before it, up to ``limit``.

    Kasai's rule: the next position shares at least one byte less than this one. The data is followed in
    strands of equal length side by side, one position at a time, and compared eight bytes at once.
    """
    n = len(data)
    place, before = np.empty(n, np.int64), np.full(n, -1)
    place[order] = np.arange(n)
    before[order[1:]] = order[:-1]
    eight = np.append(_first_bytes(data), np.zeros(limit + 8, np.uint64))
    byte_steps = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)
    shared = np.zeros(n, np.int64)
    h = np.zeros(-(-n // strand), np.int64)
    for t in range(min(strand, n)):
        i = np.arange(t, n, strand)
        j = before[i]
        h = np.where(j >= 0, np.maximum(h[:len(i)] - 1, 0), 0)
        grow = np.flatnonzero(j >= 0)
        while len(grow):
            same = 8 - np.searchsorted(byte_steps, eight[i[grow] + h[grow]] ^ eight[j[grow] + h[grow]], side="right")
            h[grow] += same
            grow = grow[(same == 8) & (h[grow] < limit)]
        h = np.minimum(h, np.minimum(limit, n - np.maximum(i, j)))
        shared[place[i]] = h
    return shared


class Shard:
    """The distinct runs of one shard's passages, sorted, with the first document of each.

    Every text stands in the suffix array once; ``which`` names the text that a document has at ``starts``.
    """

    def __init__(self, texts: list[bytes], which: np.ndarray, docs: np.ndarray, starts: np.ndarray):
        self.which, self.docs, self.starts = which, docs, starts
        self.bounds = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
        self.text_doc = np.full(len(texts), np.iinfo(np.int64).max)
        np.minimum.at(self.text_doc, which, docs)
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_at = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        order = suffix_array(data)
        run = np.cumsum(common_prefixes(data, order) < LENGTH)
        whole = order + LENGTH <= self.bounds[text_at[order] + 1]
        self.order = order[whole]
        head = np.diff(run[whole], prepend=-1) > 0
        first, self.run = np.flatnonzero(head), np.cumsum(head) - 1
        self.doc = self.text_doc[text_at[self.order]]
        self.first_doc = np.minimum.reduceat(self.doc, first)
        windows = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[self.order[first]]
        self.runs = np.ascontiguousarray(windows).view(f"S{LENGTH}").reshape(-1)

    def merge(self, other: Shard) -> None:
        """Give runs that both shards hold the earlier of their first documents."""
        at = np.minimum(np.searchsorted(other.runs, self.runs), len(other.runs) - 1)
        both = np.flatnonzero(other.runs[at] == self.runs)
        least = np.minimum(self.first_doc[both], other.first_doc[at[both]])
        self.first_doc[both] = other.first_doc[at[both]] = least

    def removed(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, start and end of the stretches covered by runs of an earlier document.

        The first document of a text loses the runs that an earlier one has; all runs of the later ones are late.
        """
        late = np.sort(self.order[self.doc > self.first_doc[self.run]])
        text = np.searchsorted(self.bounds, late, side="right") - 1
        new = np.ones(len(late), bool)
        new[1:] = (text[1:] != text[:-1]) | (late[1:] > late[:-1] + LENGTH)
        text, start, end = text[new], late[new], late[np.append(new[1:], True)[:len(late)]] + LENGTH
        own = self.docs == self.text_doc[self.which]
        low, high = (np.searchsorted(text, self.which[own], side=s) for s in ("left", "right"))
        holder = np.repeat(np.flatnonzero(own), high - low)
        span = np.arange(len(holder)) + np.repeat(low - np.cumsum(high - low) + (high - low), high - low)
        shift = self.starts[holder] - self.bounds[self.which[holder]]
        size = np.diff(self.bounds)[self.which[~own]]
        return (np.append(self.docs[holder], self.docs[~own]), np.append(start[span] + shift, self.starts[~own]),
                np.append(end[span] + shift, self.starts[~own] + size))


def _removed(batches):
    """Removed stretches of passages that come sorted by anchor, so only a shard cut within an anchor has to be merged."""
    shards: list[Shard] = []
    texts, held, size, last = {}, [], 0, None

    def close():
        nonlocal texts, held, size
        if held:
            shard = Shard(list(texts), *np.array(held, np.int64).T)
            for other in shards:
                shard.merge(other)
            shards.append(shard)
        texts, held, size = {}, [], 0

    def settle():
        close()
        # an early shard learns from later ones only what both hold, so settle all of them once more
        for k, shard in enumerate(shards):
            for other in shards[k + 1:]:
                shard.merge(other)
        for shard in shards:
            yield _spans(*shard.removed())
        shards.clear()

    for batch in batches:
        anchor, doc, start, end = (batch.column(c).to_numpy() for c in ("anchor", "doc_id", "start", "end"))
        pieces = batch.column("piece").to_pylist()
        has_text = np.array([len(t) > 0 for t in pieces], bool)
        yield _spans(doc[~has_text], start[~has_text], end[~has_text])
        for key, *place, piece in zip(anchor.tolist(), doc.tolist(), start.tolist(), pieces):
            if not piece:
                continue
            if key != last and (shards or size >= SHARD_BYTES):
                yield from settle()
            elif size >= SHARD_BYTES:
                close()
            last = key
            if piece not in texts:
                texts[piece] = len(texts)
                size += len(piece)
            held.append((texts[piece], *place))
            size += 8
    yield from settle()


def _spans(doc, start, end) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(start), pa.array(end)], ["doc_id", "start", "end"])


def _cut(batches):
    for batch in batches:
        out = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            data, kept, at, removed = (text or "").encode(), [], 0, []
            for s in sorted(spans or [], key=lambda s: s["start"]):
                if removed and s["start"] <= removed[-1][1]:
                    removed[-1][1] = max(removed[-1][1], s["end"])
                else:
                    removed.append([s["start"], s["end"]])
            for start, end in removed:
                kept.append(data[at:start])
                at = end
            kept = b"".join([*kept, data[at:]])
            out.append((len(data), len(data) - len(kept), len(removed), kept, hashlib.sha256(kept).hexdigest()))
        if out:
            columns = list(zip(*out))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary()),
                 pa.array(columns[4])], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept, kept_sha256`` for each row; ``kept`` holds the remaining bytes."""
    # a cast that changes nothing would still keep the two joins from sharing one shuffle of the documents
    is_long = docs.schema["doc_id"].dataType == LongType()
    docs = docs.select("doc_id" if is_long else F.col("doc_id").cast("long").alias("doc_id"), "text")
    named = docs.where("doc_id is not null")
    shared = (named.mapInArrow(_anchors, "anchor long, doc_id long").repartition("anchor")
              .sortWithinPartitions("anchor", "doc_id").mapInArrow(_shared, "doc_id long, anchor long")
              .groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors")))
    spans = (named.join(shared, "doc_id").select("doc_id", "text", "anchors")
             .mapInArrow(_candidates, "anchor long, doc_id long, start long, end long, piece binary")
             .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_removed, "doc_id long, start long, end long")
             .groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    # both joins read the same shuffled documents
    return named.join(spans, "doc_id", "left").select("doc_id", "text", "spans").unionByName(
        docs.where("doc_id is null").withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))).mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
