"""Byte-pair encoding of whole texts by tree concatenation, and decoding back.

A text falls apart at white space, where the encoding of one word cannot reach
the next. What stays unsplit is encoded directly while it is short. A longer
run is cut into halves until the pieces are short; the pieces are encoded in one
parallel call, and neighbours are joined pairwise up the tree. At each join a
window of tokens around the cut is encoded again and grows until its first token
equals the left side's and its last the right side's. Two encodings that share a
token can be spliced there without changing either, so the joined result equals
the encoding of the whole run, at the cost of a few tokens per join.

Ids of words are remembered up to a bound and forgotten when a task ends. A null text
counts as empty and has no tokens; repeated rows are encoded alike.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Unicode white space, as the tokenizer's normaliser folds it.
WORD = re.compile(r"[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
#: Latin letters that lower-case one to one and never combine with a neighbour of this range.
LETTERS = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u017e]+")
LEAF_CHARS = 16
REMEMBERED_WORDS = 250_000
ROWS_AT_ONCE = 256


def _whole(tokens: list, i: int) -> bool:
    """Whether token ``i`` starts a character: tokens that are parts of one character share its offsets."""
    return i in (0, len(tokens)) or tokens[i][1] == tokens[i - 1][2]


def _join(run: str, left: list, right: list, encode) -> list:
    """Tokens (id, start, end) of a run from those of its two parts."""
    a = b = 2
    while True:
        i, j = max(len(left) - a, 0), min(b, len(right))
        while not _whole(left, i):
            i -= 1
        while not _whole(right, j):
            j += 1
        start, end = left[i][1], right[j - 1][2]
        window = [(t, s + start, e + start) for t, s, e in encode([run[start:end]])[0]]
        left_agrees = i == 0 or (window[0] == left[i] and _whole(window, 1) and _whole(left, i + 1))
        right_agrees = j == len(right) or (window[-1] == right[j - 1] and _whole(window, len(window) - 1)
                                           and _whole(right, j - 1))
        if left_agrees and right_agrees:
            return left[:i] + window + right[j:]
        a, b = (a if left_agrees else 2 * a), (b if right_agrees else 2 * b)


def encode_unsplit(run: str, encode, leaf_chars: int = LEAF_CHARS) -> list[int]:
    """Token ids of a run without white space. ``encode`` maps strings to lists of (id, start, end)."""
    cuts = [0, len(run)]
    while max(b - a for a, b in zip(cuts, cuts[1:])) > leaf_chars:
        cuts = sorted({*cuts, *((a + b) // 2 for a, b in zip(cuts, cuts[1:]))})
    parts = [[(t, s + a, e + a) for t, s, e in tokens]
             for a, tokens in zip(cuts, encode([run[a:b] for a, b in zip(cuts, cuts[1:])]))]
    while len(parts) > 1:
        parts = [_join(run, *parts[k:k + 2], encode) if k + 1 < len(parts) else parts[k]
                 for k in range(0, len(parts), 2)]
    return [t for t, _, _ in parts[0]]


class TreeEncoder:
    """Encodes and decodes texts with one tokenizer file, as the tokenizer itself does on the whole text."""

    def __init__(self, definition: str, leaf_chars: int = LEAF_CHARS):
        from tokenizers import Tokenizer, normalizers
        self.full = Tokenizer.from_str(definition)
        self.full.no_truncation()
        self.full.no_padding()
        self.normalise = self.full.normalizer.normalize_str if self.full.normalizer else str
        self.bare = Tokenizer.from_str(definition)
        self.bare.no_truncation()
        self.bare.no_padding()
        self.bare.normalizer = normalizers.Sequence([])
        self.bare.encode_special_tokens = True
        self.special = {t.content: i for i, t in self.full.get_added_tokens_decoder().items()}
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.leaf_chars = leaf_chars
        self.tokens = {i: t for t, i in self.full.get_vocab().items()}
        self.known: dict[str, bytes] = {}
        self.ending = lru_cache(20_000)(self._word)
        # where letter runs are pieces of their own, they go to the merge table directly, which is several times faster
        split = self.full.pre_tokenizer.pre_tokenize_str if self.full.pre_tokenizer else lambda text: []
        alphabet = "".join(filter(LETTERS.match, map(chr, range(0x180))))
        self.letters = {ord(c): split(c)[0][0] for c in alphabet if split(c)}
        pieces = [end - start for _, (start, end) in split(f"{alphabet}!{alphabet}")]
        if self.normalise(alphabet) != alphabet.lower() or pieces != [len(alphabet), 1, len(alphabet)]:
            self.letters = {}

    def _located(self, pieces: list[str]) -> list[list[tuple[int, int, int]]]:
        return [[(t, *at) for t, at in zip(e.ids, e.offsets)]
                for e in self.bare.encode_batch(pieces, add_special_tokens=False)]

    def _word(self, word: str) -> list[int]:
        """Ids of one run between white space."""
        if len(word) <= self.leaf_chars:
            if self.letters and (run := LETTERS.match(word)) and word[run.end():].isascii():
                ids = [t.id for t in self.full.model.tokenize(run[0].lower().translate(self.letters))]
                return ids + self.ending(word[run.end():]) if run.end() < len(word) else ids
            return self.full.encode(word, add_special_tokens=False).ids
        ids = []
        for piece in self.at_special.split(word) if self.at_special else [word]:
            if piece in self.special:
                ids.append(self.special[piece])
            elif run := self.normalise(piece):
                ids += encode_unsplit(run, self._located, self.leaf_chars)
        return ids

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        known, encoded = self.known, []
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        for text in texts:
            words = WORD.findall(text)
            for word in set(words).difference(known):
                known[word] = array("i", self._word(word)).tobytes()
            encoded.append(np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32))
        return encoded

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        if self.full.decoder is None:
            return [" ".join(map(self.tokens.__getitem__, x.tolist())) for x in ids]
        return self.full.decode_batch([x.tolist() for x in ids], skip_special_tokens=False)


_encoders: dict[tuple[str, int], TreeEncoder] = {}


def _encoder(definition: str, leaf_chars: int) -> TreeEncoder:
    if (definition, leaf_chars) not in _encoders:
        _encoders[definition, leaf_chars] = TreeEncoder(definition, leaf_chars)
    return _encoders[definition, leaf_chars]


def encode_and_decode(docs: DataFrame, tokenizer_file: str, leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """``doc_id, ids, decoded`` for each row: token ids of the whole text and the text decoded from them.

    The tokenizer file is read on the driver (a few megabytes) and travels to the workers as a broadcast.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches):
        encoder = _encoder(definition.value, leaf_chars)
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(k, ROWS_AT_ONCE)
                ids = encoder.encode([t or "" for t in part.column("text").to_pylist()])
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"),
                                                  pa.ListArray.from_arrays(ends, np.concatenate(ids)),
                                                  pa.array(encoder.decode(ids), pa.string())],
                                                 ["doc_id", "ids", "decoded"])
        encoder.known.clear()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, ids array<int>, decoded string")
