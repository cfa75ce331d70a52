"""Links and counts must equal those of two plain pointers over the tokens of either library."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from roadrisk.llm.tokenizer_alignment import alignment_strength, linked_ends, read_vocabularies

# Made up for the test, with signs, marks and runs that tokenizers treat specially.
TEXTS = ["The quick brown fox, isn't it?", " two  spaces\n\nand lines \t", "naïve café über 12345 € 🙂 日本語", "<|endoftext|> and </s>",
         "a▁b", "", None, "x" * 5000, " " * 700 + "y", "word " * 3000, "The quick brown fox, isn't it?", "\x00\x01", "don't DON'T",
         "กำ א \U0001f468‍\U0001f469", "1.5e-3;a=b|c"]


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    return read_vocabularies(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def by_pointers(texts, v):
    import sentencepiece
    from tokenizers import Tokenizer
    first = Tokenizer.from_str(v.byte_level)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=v.pieces)
    found = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        whole = (" " + (text or "")).encode()
        if not text or any(b"".join(t[i] for i in ids) != whole for ids, t in ((a, v.a_bytes), (b, v.b_bytes))):
            found.append(([], [], [], ""))
            continue
        ends = [dict(zip(np.cumsum([len(t[i]) for i in ids]).tolist(), range(len(ids)))) for ids, t in ((a, v.a_bytes), (b, v.b_bytes))]
        links, groups, last = [], [], (0, 0)
        for end in sorted(set(ends[0]) & set(ends[1])):
            i, j = ends[0][end], ends[1][end]
            links.append((a[i], b[j]))
            groups.append(",".join(map(str, a[last[0]:i + 1])) + "|" + ",".join(map(str, b[last[1]:j + 1])))
            last = i + 1, j + 1
        found.append((a, b, links, ";".join(groups)))
    count = Counter(link for _, _, links, _ in found for link in links)
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    return [(len(a), len(b), len(links), len(links), sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links),
             hashlib.sha256(groups.encode()).hexdigest() if groups else "") for a, b, links, groups in found]


def test_equals_plain_pointers(spark, vocabularies):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, links int").repartition(3)
    got = {r[0]: tuple(r)[1:] for r in alignment_strength(docs, vocabularies).collect()}
    assert [got[i] for i in range(len(TEXTS))] == by_pointers(TEXTS, vocabularies)


def test_equals_plain_pointers_on_documents(spark, vocabularies, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    rows = docs.select("doc_id", "text").collect()
    got = {r[0]: tuple(r)[1:] for r in alignment_strength(docs, vocabularies).collect()}
    assert [got[r.doc_id] for r in rows] == by_pointers([r.text for r in rows], vocabularies)


def test_lanes_do_not_change_links():
    rng = np.random.default_rng(3)
    a_end, b_end = (np.unique(np.append(rng.integers(1, 4000, 1500), 4000)) for _ in range(2))
    for lane in (1, 7, 100, 10_000):
        a, b = linked_ends(a_end, b_end, np.array([0, len(a_end)]), lane)
        assert a_end[a].tolist() == b_end[b].tolist() == np.intersect1d(a_end, b_end).tolist()


def test_empty_table_and_repeated_ids(spark, vocabularies):
    assert alignment_strength(spark.createDataFrame([], "doc_id long, text string"), vocabularies).count() == 0
    twice = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "one")], "doc_id long, text string")
    assert sorted(r.count_sum for r in alignment_strength(twice, vocabularies).collect()) == [3, 5, 5]
