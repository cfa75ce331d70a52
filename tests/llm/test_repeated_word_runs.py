"""Removed words must equal those found with a dictionary of all runs."""

import hashlib
import random
import re

from roadrisk.llm.repeated_word_runs import remove_repeated_word_runs


def by_dictionary(rows, length):
    words = [(doc, re.findall(r"[^\x20\x09-\x0d]+", text or "")) for doc, text in rows]
    first = {}
    for doc, w in words:
        if doc is not None:
            for i in range(len(w) - length + 1):
                run = tuple(w[i:i + length])
                first[run] = min(first.get(run, doc), doc)
    out = []
    for doc, w in words:
        gone = set()
        if doc is not None:
            for i in range(len(w) - length + 1):
                if first[tuple(w[i:i + length])] < doc:
                    gone.update(range(i, i + length))
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out.append((doc, len(w), len(gone), kept, hashlib.sha256(kept.encode()).hexdigest()))
    return out


def made_up_rows():
    """Random word lists that share passages, lines and whole copies, with odd rows between them."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["Ünï", "a.", "A."]
    passages = [rng.choices(vocabulary, k=n) for n in (9, 13, 14, 30, 80)]
    rows = []
    for doc in range(160):
        parts = [rng.choices(vocabulary, k=rng.randrange(0, 40))]
        for _ in range(rng.randrange(3)):
            p = rng.choice(passages)
            a, b = rng.randrange(len(p)), rng.randrange(len(p) + 1)
            parts += [p if rng.random() < 0.5 else p[min(a, b):max(a, b)], rng.choices(vocabulary, k=rng.randrange(5))]
        rows.append((1000 - doc * 3, rng.choice([" ", "\n", " \t"]).join(w for part in parts for w in part)))
    copy = rows[7][1]
    rows += [(5000 + i, copy) for i in range(40)]
    rows += [(None, copy), (3, None), (4, ""), (6, " \t\n"), (8, "same " * 3000), (9, "same " * 20), (5000, copy + " more")]
    return rows


def test_equals_dictionary_of_runs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, anchors string").repartition(7)
    for length in (13, 6):
        got = [tuple(r) for r in remove_repeated_word_runs(docs, length).collect()]
        key = lambda r: (r[0] is None, r[0] or 0, r[1:])
        assert sorted(got, key=key) == sorted(by_dictionary(rows, length), key=key)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_word_runs(docs).count() == 0
