"""Alignment of two tokenizers on the same texts: where their tokens end together, and how often which pairs do.

Both tokenizers cut a text into byte ranges. A pointer runs over the tokens of either side, and the one whose
token ends first moves on; where both end together, the two tokens are linked, the text is cut there, and both
move on. The pointers of all documents of a batch advance in lockstep, as one NumPy state vector: each step
compares all documents at once, emits their links, and drops the documents that are done. Long
documents are dealt to several lanes, each with its own stretch of tokens, so a batch takes a few hundred steps
however long a text is.

Linked tokens end at the same byte, so one is a suffix of the other. That leaves at most as many pairs as the tokens of
both vocabularies have suffixes, a few hundred thousand, whatever the corpus: pair counts fit a small array,
which is summed over the tasks and handed back to them.

Texts that are null, empty or not given back byte for byte by either tokenizer have no tokens. Every row keeps its
result; repeated rows count each.
"""

from __future__ import annotations

import hashlib
import json
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.staging import staged
from roadrisk.llm.textblocks import text_blocks

#: Tokens of the first tokenizer in one lane; more make fewer, longer vectors.
LANE_TOKENS = 256
#: The split rule of byte-level vocabularies: contractions, letters, numbers, other signs, white space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Signs that newer Unicode versions may class differently, and runs that the faster encoder would take too long for.
UNUSUAL = re.compile("[^\x00-ӿ‐-‧]|\\s{200}")
LONG_WORD = 200


@dataclass(frozen=True)
class VocabularyPair:
    """What the tasks need of both tokenizers: their files, token bytes, and the pairs that can end together."""

    byte_level: str
    pieces: bytes
    a_bytes: list[bytes]
    b_bytes: list[bytes]
    pairs: np.ndarray
    digest: str


def _byte_level_bytes(definition: str) -> list[bytes]:
    """Token bytes of a byte-level vocabulary, which writes bytes without a visible sign as U+0100 and up."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}
    vocabulary = json.loads(definition)["model"]["vocab"]
    out = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        if all(c in byte_of for c in token):
            out[i] = bytes(byte_of[c] for c in token)
    return out


def _piece_bytes(model: bytes) -> list[bytes]:
    """Token bytes of a piece vocabulary: U+2581 stands for a space, and single bytes have tokens of their own."""
    import sentencepiece
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    return [bytes([int(sp.id_to_piece(i)[3:5], 16)]) if sp.is_byte(i)
            else b"" if sp.is_control(i) or sp.is_unknown(i) else sp.id_to_piece(i).replace("▁", " ").encode()
            for i in range(sp.get_piece_size())]


def read_vocabularies(byte_level_file: str, piece_file: str) -> VocabularyPair:
    """Both tokenizer files, with every pair (as a * size of b + b, sorted) in which one token ends the other."""
    with open(byte_level_file, encoding="utf-8") as f:
        definition = f.read()
    with open(piece_file, "rb") as f:
        model = f.read()
    a_bytes, b_bytes = _byte_level_bytes(definition), _piece_bytes(model)
    ids_of = [{}, {}]
    for known, tokens in zip(ids_of, (a_bytes, b_bytes)):
        for i, token in enumerate(tokens):
            if token:
                known.setdefault(token, []).append(i)
    size = len(b_bytes)
    pairs = {a * size + b for a, token in enumerate(a_bytes) for k in range(len(token))
             for b in ids_of[1].get(token[k:], ())}
    pairs |= {a * size + b for b, token in enumerate(b_bytes) for k in range(len(token))
              for a in ids_of[0].get(token[k:], ())}
    return VocabularyPair(definition, model, a_bytes, b_bytes, np.array(sorted(pairs), np.int64),
                          hashlib.sha256(definition.encode() + model).hexdigest())


class PairEncoder:
    """Encodes texts with both tokenizers and aligns them."""

    def __init__(self, v: VocabularyPair):
        import sentencepiece
        from tokenizers import Tokenizer
        self.v = v
        self.exact = Tokenizer.from_str(v.byte_level)
        self.exact.no_truncation()
        self.exact.no_padding()
        self.exact.encode_special_tokens = True
        self.fast = self._ranked(json.loads(v.byte_level))
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=v.pieces)
        self.a_size = np.array([len(t) for t in v.a_bytes])
        self.b_size = np.array([len(t) for t in v.b_bytes])
        self.a_names = np.array([f"{i}{end}" for end in ",|" for i in range(len(v.a_bytes))], object)
        self.b_names = np.array([f"{i}{end}" for end in ",;" for i in range(len(v.b_bytes))], object)

    def _ranked(self, definition: dict):
        """The same vocabulary in an encoder that merges by token number, where numbers follow the order of merges."""
        import tiktoken
        model, split = definition["model"], definition.get("pre_tokenizer") or {}
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        numbers = [model["vocab"][m] for m in merged]
        if numbers != sorted(set(numbers)) or definition.get("normalizer") or split.get("type") != "ByteLevel" \
                or split.get("add_prefix_space") or not split.get("use_regex", True):
            return None
        special = {t["id"] for t in definition["added_tokens"]}
        ranks = {t: i for i, t in enumerate(self.v.a_bytes) if t and i not in special}
        return tiktoken.Encoding("ranked", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})

    def _byte_level(self, texts: list[str]) -> list[list[int]]:
        usual = [self.fast is not None and not UNUSUAL.search(t) and max(map(len, t.split()), default=0) < LONG_WORD
                 for t in texts]
        others = iter(self.exact.encode_batch([t for t, u in zip(texts, usual) if not u], add_special_tokens=False))
        return [self.fast.encode_ordinary(t) if u else next(others).ids for t, u in zip(texts, usual)]

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Token ids of each text by both; none for texts that either does not give back."""
        a = self._byte_level([" " + t if t else "" for t in texts])
        b = self.pieces.encode(texts, num_threads=1)
        for k, text in enumerate(texts):
            whole = b" " + text.encode()
            if not text or b"".join(map(self.v.a_bytes.__getitem__, a[k])) != whole \
                    or b"".join(map(self.v.b_bytes.__getitem__, b[k])) != whole:
                a[k], b[k] = [], []
        return a, b

    def align(self, a: list[list[int]], b: list[list[int]]):
        """Per text the number of links and its groups as text; and the pair number of every link."""
        a_bounds, b_bounds = (np.cumsum([0, *map(len, x)]) for x in (a, b))
        a, b = (np.concatenate([np.asarray(x, np.int64) for x in ids]) if ids else np.zeros(0, np.int64) for ids in (a, b))
        # token ends count through the whole batch, so those of different texts never meet
        at_a, at_b = linked_ends(np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b]), a_bounds)
        pair = np.searchsorted(self.v.pairs, a[at_a] * len(self.v.b_bytes) + b[at_b]).astype(np.int32)
        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[at_a], last_b[at_b] = 1, 1
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        names = np.empty(len(a) + len(b), object)
        names[np.arange(len(a)) + np.append(0, at_b + 1)[group_a]] = self.a_names[a + last_a * len(self.v.a_bytes)]
        names[np.arange(len(b)) + at_a[group_b] + 1] = self.b_names[b + last_b * len(self.v.b_bytes)]
        bounds = (a_bounds + b_bounds).tolist()
        groups = ["".join(names[s:e].tolist())[:-1] for s, e in zip(bounds, bounds[1:])]
        return np.diff(np.searchsorted(at_a, a_bounds)), groups, pair, np.diff(a_bounds), np.diff(b_bounds)


def linked_ends(a_end: np.ndarray, b_end: np.ndarray, a_bounds: np.ndarray, lane: int = LANE_TOKENS
                ) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of either side that end together, found by advancing the pointers of all texts in lockstep."""
    sizes = np.diff(a_bounds)
    lanes = -(-sizes // lane)
    i = np.repeat(a_bounds[:-1], lanes) + lane * (np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes))
    a_stop = np.minimum(i + lane, np.repeat(a_bounds[1:], lanes))
    j = np.searchsorted(b_end, np.append(0, a_end)[i], side="right")
    b_stop = np.append(j[1:], len(b_end))
    found_a, found_b = [], []
    while len(i):
        running = (i < a_stop) & (j < b_stop)
        if not running.all():
            i, j, a_stop, b_stop = i[running], j[running], a_stop[running], b_stop[running]
        a_at, b_at = a_end[i], b_end[j]
        both = a_at == b_at
        found_a.append(i[both])
        found_b.append(j[both])
        i, j = i + (a_at <= b_at), j + (b_at <= a_at)
    if not found_a:
        return (np.zeros(0, np.int64),) * 2
    return np.sort(np.concatenate(found_a)), np.sort(np.concatenate(found_b))


_encoders: dict[str, PairEncoder] = {}


def _aligned(batches, vocabularies):
    pair = vocabularies.value
    if pair.digest not in _encoders:
        _encoders[pair.digest] = PairEncoder(pair)
    encoder = _encoders[pair.digest]
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            rows = batch.slice(block.first_row, len(block))
            links, groups, pair, n_a, n_b = encoder.align(*encoder.encode([t or "" for t in rows.column("text").to_pylist()]))
            bounds = np.concatenate(([0], np.cumsum(links))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(n_a), pa.array(n_b), pa.ListArray.from_arrays(bounds, pair), pa.array(groups, pa.string()),
                 pa.array([hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups], pa.string())],
                ["doc_id", "n_a", "n_b", "links", "groups", "groups_sha256"])


def align_texts(docs: DataFrame, vocabularies: VocabularyPair) -> DataFrame:
    """``doc_id, n_a, n_b, links, groups, groups_sha256`` for each row.

    ``links`` numbers each linked pair within ``vocabularies.pairs``; ``groups`` names the tokens between two
    common ends as ``a1,a2|b1``, parted by ``;``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabularies)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda batches: _aligned(batches, shared),
        "doc_id long, n_a long, n_b long, links array<int>, groups string, groups_sha256 string")


def pair_counts(aligned: DataFrame, vocabularies: VocabularyPair) -> np.ndarray:
    """How often each pair of the vocabularies is linked in the whole corpus."""
    n_pairs = len(vocabularies.pairs)

    def count(batches):
        total = np.zeros(n_pairs, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("links").flatten().to_numpy(), minlength=n_pairs)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["pair", "n"])

    summed = aligned.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    # at most one row a pair of the vocabularies
    found = summed.toPandas()
    total = np.zeros(n_pairs, np.int64)
    total[found["pair"].to_numpy()] = found["n"].to_numpy()
    return total


def alignment_strength(docs: DataFrame, vocabularies: VocabularyPair) -> DataFrame:
    """Per row ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``.

    A link's count is how often its pair is linked in all documents. ``count_sum`` adds them up; ``n_best`` counts the
    links whose pair is the most frequent one of its second token.
    """
    aligned = staged(align_texts(docs, vocabularies).drop("groups"), "aligned")
    total = pair_counts(aligned, vocabularies)
    second = vocabularies.pairs % len(vocabularies.b_bytes)
    most = np.zeros(len(vocabularies.b_bytes), np.int64)
    np.maximum.at(most, second, total)
    shared = docs.sparkSession.sparkContext.broadcast((total, total == most[second]))

    def strength(batches):
        total, best = shared.value
        for batch in batches:
            links = batch.column("links")
            pair, bounds = links.flatten().to_numpy(), links.offsets.to_numpy()
            bounds = bounds - bounds[0] if len(bounds) else bounds
            n_best, count_sum = (np.diff(np.append(0, np.cumsum(x[pair]))[bounds]) for x in (best.astype(np.int64), total))
            n_links = pa.array(np.diff(bounds).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "n_a", "n_b")), n_links, n_links, pa.array(n_best), pa.array(count_sum),
                 batch.column("groups_sha256")],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return aligned.mapInArrow(strength, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                                        "count_sum long, groups_sha256 string")
