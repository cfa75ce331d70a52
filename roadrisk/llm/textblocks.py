"""Whole text columns as numpy arrays: words, shingles and 64-bit hashes for operators that run on Arrow batches.

A batch is cut between rows into blocks of a few megabytes, so the temporary
arrays stay small whatever the batch size; a longer single text forms a block
of its own. Words are maximal runs of bytes other than ASCII white space, with
``A`` to ``Z`` lower-cased, which on UTF-8 equals the same rule on characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20


def byte_set(values) -> np.ndarray:
    """A mask over all byte values."""
    mask = np.zeros(256, dtype=bool)
    mask[list(values)] = True
    return mask


_SPACE = byte_set([0x20, *range(0x09, 0x0E)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUE = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


@dataclass
class TextBlock:
    """Consecutive rows of a batch: their concatenated UTF-8 bytes and where each row starts."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """The words of a block in order: byte range, row within the block and hash."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Blocks of a string column; null texts count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield TextBlock(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def mix64(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit values (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_of(base: int, n: int) -> np.ndarray:
    if len(_powers.get(base, ())) < n:
        size = max(n, BLOCK_BYTES + 1)
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges: equal bytes give equal hashes wherever they stand."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _powers_of(_BASE, len(data)), out=sums[1:])
    return mix64((sums[end] - sums[start]) * _powers_of(_BASE_INVERSE, len(data) + 1)[start]
                 + (end - start).astype(np.uint64))


def words_of(block: TextBlock, prefixes: tuple[int, ...] = (), lower: bool = True, between: np.ndarray = _SPACE
             ) -> Words | tuple[Words, dict[int, np.ndarray]]:
    """Words of a block; with ``prefixes``, also the hash of each word's first so many bytes (whole if shorter).

    ``between`` is the set of bytes that part words; without ``lower``, letters stay as they are.
    """
    data = _LOWER[block.data] if lower else block.data
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~between[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = block.offsets[(block.offsets > 0) & (block.offsets < len(data))]
    begins[edges] = inside[edges + 1]
    ends[edges - 1] = inside[edges]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    row = np.searchsorted(block.offsets, start, side="right") - 1
    words = Words(start, end, row, range_hashes(data, start, end))
    if not prefixes:
        return words
    return words, {k: range_hashes(data, start, np.minimum(start + k, end)) for k in prefixes}


def shingles_of(words: Words, n_rows: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles as sorted hashes, with ``bounds`` of each row in them.

    A row with fewer words has its whole sequence as one shingle; a row without words has none.
    """
    counts = np.bincount(words.row, minlength=n_rows)
    firsts = np.concatenate(([0], np.cumsum(counts)))
    folded, n = {}, len(words.hash)
    value = np.full(n, size, np.uint64)
    for k in range(size):
        value[:n - k] = mix64(value[:n - k] * np.uint64(_BASE) + words.hash[k:])
        folded[k + 1] = value.copy() if k + 1 < size else value
    rows = []
    for r, (first, count) in enumerate(zip(firsts[:-1].tolist(), counts.tolist())):
        if count >= size:
            rows.append(np.unique(value[first:first + count - size + 1]))
        elif count:
            rows.append(mix64(folded[count][first:first + 1] + np.uint64(count)))
        else:
            rows.append(value[:0])
    bounds = np.concatenate(([0], np.cumsum([len(x) for x in rows]))).astype(np.int64)
    return (np.concatenate(rows) if rows else value[:0]), bounds
