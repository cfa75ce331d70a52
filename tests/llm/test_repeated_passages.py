"""Removed passages against a dictionary of all 50-byte strings."""

import random

import numpy as np
import pytest

from roadrisk.llm import repeated_passages as rp


def plain(texts: dict[int, str]) -> dict[int, tuple[int, int, bytes]]:
    first: dict[bytes, int] = {}
    for doc in sorted(texts):
        data = texts[doc].encode()
        for i in range(len(data) - 49):
            first.setdefault(data[i:i + 50], doc)
    out = {}
    for doc, text in texts.items():
        data, gone = text.encode(), set()
        for i in range(len(data) - 49):
            if first[data[i:i + 50]] < doc:
                gone.update(range(i, i + 50))
        out[doc] = (len(gone), sum(i - 1 not in gone for i in gone), bytes(b for i, b in enumerate(data) if i not in gone))
    return out


@pytest.mark.parametrize("shard_bytes", [rp.SHARD_BYTES, 2000])
def test_same_bytes_removed_as_by_dictionary(spark, monkeypatch, shard_bytes):
    rng = random.Random(shard_bytes)
    stock = ["".join(rng.choices("abcdé \n", k=rng.randint(20, 200))) for _ in range(25)]
    texts = {i: "".join(rng.choice(stock)[rng.randint(0, 15):] for _ in range(rng.randint(0, 8))) for i in range(150)}
    texts |= {200: "x" * 49, 201: "x" * 50, 202: "x" * 300, 203: texts[3], 204: ""}
    frame = spark.createDataFrame([(i, t, "anchors") for i, t in texts.items()] + [(300, None, None), (None, texts[3], None)],
                                  "doc_id long, text string, anchors string")
    got = {r.doc_id: r for r in rp.remove_repeated_passages(frame).collect()}
    expected = plain(texts)
    assert {i: (got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) for i in texts} == expected
    assert got[300].n_bytes == 0 and got[None].n_removed == 0 and len(got) == len(texts) + 2
    # the same passages through shards of the given size
    pieces = [t.encode() for t in texts.values() if len(t.encode()) >= 50]
    docs = [i for i, t in texts.items() if len(t.encode()) >= 50]
    monkeypatch.setattr(rp, "SHARD_BYTES", shard_bytes)
    batch = rp.pa.RecordBatch.from_pydict({"anchor": [0] * len(docs), "doc_id": docs, "start": [0] * len(docs), "end": [len(p) for p in pieces], "piece": pieces})
    covered: dict[int, set] = {}
    for out in rp._removed([batch]):
        for r in out.to_pylist():
            covered.setdefault(r["doc_id"], set()).update(range(r["start"], r["end"]))
    assert {i: len(covered.get(i, ())) for i in docs} == {i: expected[i][0] for i in docs}


def test_suffix_array_and_common_prefixes():
    data = np.frombuffer(("abracadabra" * 20 + "banana" * 9).encode(), np.uint8)
    raw = data.tobytes()
    order = rp.suffix_array(data)
    assert order.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])
    shared = rp.common_prefixes(data, order, strand=100)
    for k in range(1, len(raw)):
        a, b = raw[order[k - 1]:], raw[order[k]:]
        same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        assert shared[k] == min(same, 50)
