"""Documents that hold passages of benchmark items, found by q-gram counts and verified by banded alignment.

Texts are compared without case, punctuation and spacing differences. Each
item is cut into overlapping segments of two sizes; a document holds the item if one
segment aligns with some stretch of it within the edit budget, a share of the segment's
length. Long segments forgive more edits, short ones find partial quotes: every exact
quote of ``SHORT + SHORT_STEP - 1`` bytes covers one. An edit destroys at most ``Q`` of a
segment's q-grams, so a stretch within the budget shares at least
``length - Q + 1 - edits * Q`` q-grams with the segment, and all of them lie on neighbouring
diagonals. Counting shared q-grams in overlapping bands of diagonals, first for whole items
and then for their segments, therefore finds every such stretch, and a banded alignment
settles the rest.

Word sequences too short for that are matched exactly: items below ``MIN_CHARS`` as a
whole, and quotes of ``QUOTE_WORDS`` short words from longer items.

Null and empty texts hold nothing, and items without words match nothing. Repeated
documents and repeated items are reported alike, once for each (doc_id, item_id).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.textblocks import TextBlock, Words, mix64, text_blocks, words_of

Q, MIN_CHARS, QUOTE_WORDS = 12, 30, 13
SEGMENT, STEP = 100, 50
SHORT, SHORT_STEP = 50, 10
EDIT_SHARE = 0.05
BAND = 8
#: Benchmark text held by the workers at a time; larger benchmarks take several passes over the documents.
PASS_BYTES = 16 << 20
#: Document text searched at a time, and segments aligned at a time.
SEARCH_BYTES, ALIGNED = 512 << 10, 20_000
_FILTER_BITS = 22

_FOLD = np.full(256, 32, np.uint8)
_FOLD[48:58] = np.arange(48, 58)
_FOLD[65:91] = np.arange(97, 123)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def _folded(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalised bytes of a block, the original position of each and the offsets of its rows."""
    data = _FOLD[block.data]
    blank = data == 32
    keep = ~blank
    keep[1:] |= ~blank[:-1]
    edges = block.offsets[:-1][block.offsets[:-1] < len(data)]
    keep[edges] = ~blank[edges]
    at = np.flatnonzero(keep)
    return data[at], at, np.searchsorted(at, block.offsets)


def _grams(data: np.ndarray) -> np.ndarray:
    """Hashes of all runs of ``Q`` bytes, from one at every position that has so many left."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    x = data.astype(np.uint64)
    pairs = x[:-1] | x[1:] << np.uint64(8)
    fours = pairs[:-2] | pairs[2:] << np.uint64(16)
    eights = fours[:-4] | fours[4:] << np.uint64(32)
    n = len(data) - Q + 1
    return mix64(eights[:n] * np.uint64(0x9E3779B97F4A7C15) ^ fours[Q - 4:Q - 4 + n])


@dataclass
class Passages:
    """Benchmark items joined to one text, with an index from q-gram to its places and the segments to look for."""

    data: np.ndarray
    bounds: np.ndarray
    grams: np.ndarray
    first: np.ndarray
    place: np.ndarray
    filter: np.ndarray
    #: Start and length of each segment, those of each size in order; ``sizes`` bounds the two sizes.
    start: np.ndarray
    length: np.ndarray
    sizes: tuple[int, int, int]
    #: Fewest shared q-grams of a match: by segment, and by item for the least of its segments.
    needed: np.ndarray
    item_needed: np.ndarray
    #: Sorted hashes of the exact word sequences by number of words, with the number of each.
    phrases: dict[int, tuple[np.ndarray, np.ndarray]]
    #: The item of each segment, then of each word sequence.
    item: np.ndarray


def _word_runs(words: Words, most: int):
    """For 1 to ``most`` words: the hash of the run from every word on, and whether it stays within its row."""
    value = np.zeros(len(words.hash), np.uint64)
    for n in range(1, min(most, len(value)) + 1):
        runs = len(words.hash) - n + 1
        value = mix64(value[:runs] * np.uint64(31) + words.hash[n - 1:])
        yield n, value, words.row[:runs] == words.row[n - 1:]


def _passages(items: pa.Table) -> Passages | None:
    owner, texts, phrases, phrase_owner = [], [], {}, []
    ids = items.column("item_id").to_pylist()
    for block in text_blocks(items.column("text")):
        data, _, offsets = _folded(block)
        words = words_of(TextBlock(0, data, offsets))
        size = np.diff(offsets)[words.row]
        count = np.bincount(words.row, minlength=len(block))[words.row]
        for n, value, whole in _word_runs(words, max(MIN_CHARS, QUOTE_WORDS)):
            here = slice(len(value))
            wanted = whole & (size[here] < MIN_CHARS) & (count[here] == n)
            if n == QUOTE_WORDS:
                span = words.end[n - 1:] - words.start[here]
                wanted |= whole & (size[here] >= MIN_CHARS) & (span < SHORT + SHORT_STEP - 1)
            for k in np.flatnonzero(wanted):
                phrases.setdefault(n, []).append((int(value[k]), len(phrase_owner)))
                phrase_owner.append(ids[block.first_row + words.row[k]])
        for r in np.flatnonzero(np.diff(offsets) >= MIN_CHARS):
            owner.append(ids[block.first_row + r])
            texts.append(data[offsets[r]:offsets[r + 1]])
    if not texts and not phrases:
        return None
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    segments, sizes = [], [0]
    for length, step in ((SEGMENT, STEP), (SHORT, SHORT_STEP)):
        for k, text in enumerate(texts):
            last = max(len(text) - length, 0)
            # an item that fits a short segment is already there as a whole
            if length == SEGMENT or last:
                segments += [(bounds[k] + at, min(length, len(text)), k) for at in sorted({*range(0, last, step), last})]
        sizes.append(len(segments))
    start, length, of = np.array(segments, np.int64).reshape(-1, 3).T
    needed = np.maximum(length - Q + 1 - (length * EDIT_SHARE).astype(np.int64) * Q, 1)
    item_needed = np.full(len(texts), SEGMENT)
    np.minimum.at(item_needed, of, needed)
    flat = np.concatenate([np.zeros(0, np.uint64), *(_grams(t) for t in texts)])
    place = np.concatenate([np.zeros(0, np.int64), *(np.arange(a, b - Q + 1) for a, b in zip(bounds[:-1], bounds[1:]))])
    order = np.argsort(flat, kind="stable")
    names, first = np.unique(flat[order], return_index=True)
    member = np.zeros(1 << _FILTER_BITS, bool)
    member[names >> np.uint64(64 - _FILTER_BITS)] = True
    return Passages(
        np.concatenate([np.zeros(0, np.uint8), *texts]), bounds, names, np.append(first, len(flat)), place[order], member,
        start, length, tuple(sizes), needed, item_needed,
        {n: (np.array([v for v, _ in sorted(found)], np.uint64), np.array([k for _, k in sorted(found)]))
         for n, found in phrases.items()},
        np.concatenate([np.array(owner, np.int64)[of], np.array(phrase_owner, np.int64)]))


def _spread(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges ``low`` to ``high`` (exclusive), and the range each comes from."""
    times = high - low
    return np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum()), np.repeat(np.arange(len(low)), times)


def _edits(segments: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least edits of each segment (rows of bytes) against a stretch of its text, and the diagonal where it ends.

    ``texts`` has ``width`` more columns than ``segments``: column ``i + c`` meets segment byte ``i`` on diagonal ``c``.
    """
    n, length = segments.shape
    width = texts.shape[1] - length + 1
    across = np.arange(width)
    cost = np.zeros((n, width), np.int64)
    for i in range(length):
        step = cost + (segments[:, i:i + 1] != texts[:, i:i + width])
        step[:, :-1] = np.minimum(step[:, :-1], cost[:, 1:] + 1)
        cost = np.minimum.accumulate(step - across, axis=1) + across
    return cost.min(axis=1), cost.argmin(axis=1)


def _candidates(data: np.ndarray, offsets: np.ndarray, known: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, segment and start of the stretches that share enough q-grams with a segment."""
    none = (np.zeros(0, np.int64),) * 3
    grams = _grams(data)
    place = np.flatnonzero(known.filter[grams >> np.uint64(64 - _FILTER_BITS)])
    if not len(place) or not len(known.grams):
        return none
    index = np.minimum(np.searchsorted(known.grams, grams[place]), len(known.grams) - 1)
    row = np.searchsorted(offsets, place, side="right") - 1
    hit = (known.grams[index] == grams[place]) & (place + Q <= offsets[row + 1])
    place, index, row = place[hit], index[hit], row[hit]
    entry, of = _spread(known.first[index], known.first[index + 1])
    there = known.place[entry]
    item = np.searchsorted(known.bounds, there, side="right") - 1
    # every run of BAND diagonals lies whole in one of the overlapping bands of twice that width
    shift = len(known.data) // BAND + 2
    bands = shift + len(data) // BAND + 2
    band = (place[of] - there) // BAND + shift
    key = (row[of] * len(known.item_needed) + item) * bands + band
    key, group, count = np.unique(np.concatenate([key, key - 1]), return_inverse=True, return_counts=True)
    near = count[group] >= np.tile(known.item_needed[item], 2)
    there, group = np.tile(there, 2)[near], group[near]
    pairs = []
    for a, b in zip(known.sizes[:-1], known.sizes[1:]):
        low = np.searchsorted(known.start[a:b] + known.length[a:b] - Q, there)
        segment, of = _spread(low, np.searchsorted(known.start[a:b], there, side="right"))
        pairs.append(group[of] * len(known.start) + segment + a)
    pair, count = np.unique(np.concatenate(pairs), return_counts=True)
    group, segment = np.divmod(pair, max(len(known.start), 1))
    enough = count >= known.needed[segment]
    group, segment = group[enough], segment[enough]
    return (key[group] // bands // len(known.item_needed), segment,
            (key[group] % bands - shift) * BAND + known.start[segment])


def _aligned(data: np.ndarray, offsets: np.ndarray, known: Passages):
    """(row, segment, edits, start, end) of verified stretches in the normalised text."""
    rows, segments, starts = _candidates(data, offsets, known)
    for size in np.unique(known.length[segments]):
        same = np.flatnonzero(known.length[segments] == size)
        spare = int(size * EDIT_SHARE)
        for part in range(0, len(same), ALIGNED):
            chosen = same[part:part + ALIGNED]
            row, segment, start = rows[chosen], segments[chosen], starts[chosen] - spare
            columns = start[:, None] + np.arange(size + 2 * BAND + 2 * spare)
            # bytes outside the row are 0, which no normalised text has
            outside = (columns < offsets[row][:, None]) | (columns >= offsets[row + 1][:, None])
            stretch = np.where(outside, 0, data[np.clip(columns, 0, len(data) - 1)])
            edits, last = _edits(known.data[known.start[segment][:, None] + np.arange(size)], stretch)
            good = edits <= spare
            end = np.minimum(start + last + size, offsets[row + 1])
            yield row[good], segment[good], edits[good], np.maximum(end - size, offsets[row])[good], end[good]


def _quoted(data: np.ndarray, offsets: np.ndarray, known: Passages):
    """The same for exact word sequences: the first start and the last end of each in a row."""
    if not known.phrases:
        return
    words = words_of(TextBlock(0, data, offsets))
    for n, value, whole in _word_runs(words, max(known.phrases)):
        if n in known.phrases:
            hashes, number = known.phrases[n]
            low = np.searchsorted(hashes, value)
            at = np.flatnonzero(whole & (hashes[np.minimum(low, len(hashes) - 1)] == value))
            entry, of = _spread(low[at], np.searchsorted(hashes, value[at], side="right"))
            key = words.row[at[of]] * len(known.item) + len(known.start) + number[entry]
            found, first = np.unique(key, return_index=True)
            last = len(key) - 1 - np.unique(key[::-1], return_index=True)[1]
            row, segment = np.divmod(found, len(known.item))
            yield row, segment, np.zeros_like(row), words.start[at[of[first]]], words.end[at[of[last]] + n - 1]


def _matches(block: TextBlock, known: Passages):
    """Columns row, segment, edits, start, end of verified stretches; positions are code points of the original text."""
    data, at, offsets = _folded(block)
    found = [x for x in (*_aligned(data, offsets, known), *_quoted(data, offsets, known)) if len(x[0])]
    if not found:
        return None
    row, segment, edits, start, end = (np.concatenate(c) for c in zip(*found))
    points = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
    origin = points[block.offsets[row]]
    return row, segment, edits, points[at[start]] - origin, points[at[end - 1] + 1] - origin


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and item it holds: ``doc_id, item_id, segments, edits, start, end``.

    ``segments`` counts the item's segments found, ``edits`` is the least number of edits of one, and
    ``start`` to ``end`` (exclusive) spans the found stretches in code points, give or take the edit budget.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = benchmark.where(F.col("text").isNotNull() & F.col("item_id").isNotNull()).select(
        F.col("item_id").cast("long").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = math.ceil(max(size, 1) / PASS_BYTES)
    schema = "doc_id long, item_id long, segment long, edits long, start long, end long"
    found = docs.sparkSession.createDataFrame([], schema)
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        known = docs.sparkSession.sparkContext.broadcast(_passages(part.orderBy("item_id", "text").toArrow()))

        def run(batches, known=known):
            if known.value is None:
                return
            for batch in batches:
                for block in text_blocks(batch.column("text"), SEARCH_BYTES):
                    found = _matches(block, known.value)
                    if found:
                        row, segment, *rest = found
                        yield pa.RecordBatch.from_arrays(
                            [batch.column("doc_id").take(pa.array(block.first_row + row)),
                             *(pa.array(c, pa.int64()) for c in (known.value.item[segment], segment, *rest))],
                            ["doc_id", "item_id", "segment", "edits", "start", "end"])

        found = found.union(docs.mapInArrow(run, schema))
    return found.groupBy("doc_id", "item_id").agg(
        F.countDistinct("segment").alias("segments"), F.min("edits").alias("edits"), F.min("start").alias("start"),
        F.max("end").alias("end"))
