"""Near-duplicate groups against all pairs of made-up texts."""

import random

import numpy as np

from roadrisk.llm.near_duplicates import near_duplicate_groups, similarity_sketch


def shingles(text: str | None, size: int = 3) -> frozenset:
    words = (text or "").lower().split()
    return frozenset([tuple(words)] if 0 < len(words) < size else (tuple(words[k:k + size]) for k in range(len(words) - size + 1)))


def test_groups_match_all_pairs(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=3))
    texts = {}
    for family in range(12):
        base = [word() for _ in range(rng.choice([2, 4, 30, 120]))]
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = word()
            texts[len(texts)] = " ".join(copy) if rng.random() < 0.8 else "\n".join(copy).upper()
    # a crowded group whose members mostly lie beyond the threshold from each other
    base = [word() for _ in range(90)]
    for _ in range(160):
        copy = list(base)
        for _ in range(rng.randint(0, 7)):
            copy[rng.randrange(len(copy))] = word()
        texts[len(texts)] = " ".join(copy)
    texts |= {900: None, 901: "", 902: " \t", 903: "one", 904: "ONE"}
    group = {i: i for i in texts}
    sets = {i: shingles(t) for i, t in texts.items()}
    for i in texts:
        for j in texts:
            if i < j and group[i] != group[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) > 0:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    rows = [(i, t, 1) for i, t in texts.items()] + [(3, texts[3], 1), (None, texts[3], 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, component_id long")
    got = {r.doc_id: r for r in near_duplicate_groups(frame, 3, 85).collect()}
    assert {i: r.component_id for i, r in got.items()} == group
    assert all(got[i].n_shingles == len(sets[i]) and got[i].kept == (group[i] == i) for i in texts)
    assert near_duplicate_groups(frame.limit(0)).count() == 0


def test_sketches_fill_and_estimate_similarity():
    rng = np.random.default_rng(3)
    items = rng.integers(0, 2**63, 600).astype(np.uint64)
    sets = [items[:1], items[:500], items[100:600]]
    sketch = similarity_sketch(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), 480)
    assert (sketch < np.iinfo(np.uint64).max).all()
    assert abs((sketch[1] == sketch[2]).mean() - 400 / 600) < 0.1
