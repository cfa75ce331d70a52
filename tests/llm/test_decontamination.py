"""Benchmark passages in documents against a plain edit-distance search."""

import random

from roadrisk.llm.decontamination import contaminated_documents

# made up for the test: random words stand for prose
RNG = random.Random(3)


def prose(n_words: int) -> str:
    return " ".join("".join(RNG.choices("abcdeéghiklmnoprstu", k=RNG.randint(2, 9))) for _ in range(n_words))


def edited(text: str, edits: int) -> str:
    chars = list(text)
    for at in RNG.sample(range(1, len(text) - 1), edits):
        if text[at] != " ":
            chars[at] = RNG.choice(["", "x", chars[at] + "q"])
    return "".join(chars)


def within(segment: str, text: str) -> int:
    """Least edits of ``segment`` against any stretch of ``text``."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(segment, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_finds_what_a_plain_search_finds(spark):
    items = [(k, prose(14)[:100].strip().ljust(100, "z")) for k in range(6)]
    docs = []
    for k in range(60):
        passage = edited(items[k % 6][1], k // 6)
        docs.append((k, f"{prose(30)} {passage} {prose(k)}" if k % 7 else prose(60), "a", "b", 1))
    docs += [(100, None, None, None, None), (101, "", "a", "b", 0), (102, items[2][1].upper().replace(" ", "\n-- "), "a", "b", 1),
             (102, items[2][1], "a", "b", 1)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, item_id string, segment string, n_chars long")
    bench = spark.createDataFrame(items + [(7, None), (8, "too short"), (2, items[2][1])], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in contaminated_documents(frame, bench).collect()}
    fold = lambda t: " ".join(t.lower().replace("-", " ").split())
    # budgets count bytes; é has two, so compare the bytes as characters
    raw = lambda t: fold(t).encode().decode("latin-1")
    expected = set()
    for d, text, *_ in docs:
        for i, item in items:
            whole = raw(item)
            if text and any(within(whole[s:s + size], raw(text)) <= size // 20 for size, step in ((100, 50), (50, 10))
                            for s in {*range(0, max(len(whole) - size, 0), step), max(len(whole) - size, 0)}):
                expected.add((d, i))
    assert got == expected and len(expected) > 20


def test_partial_quotes_and_short_items(spark):
    item = prose(60)
    words = item.split()
    small = " ".join(RNG.choices(["it", "is", "up", "to", "us", "he", "do"], k=40))
    folded = item.encode()
    cuts = [folded[s:s + 59].decode(errors="ignore") for s in range(0, len(folded) - 59, 7)]
    docs = [f"{prose(20)} {cut} {prose(20)}" for cut in cuts if len(cut.encode()) == 59]
    docs += [f"{prose(9)} {' '.join(words[k:k + 13])}" for k in range(0, 47, 5)]
    docs += [f"é {' '.join(small.split()[k:k + 13])}. {prose(9)}" for k in range(0, 27, 5)]
    n = len(docs)
    docs += ["é: Who wrote  'Emma'?", "who wrote emmas", "Awho wrote emma", "who wrote", prose(60)]
    frame = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    bench = spark.createDataFrame([(1, item), (2, small), (3, "Who wrote Emma?"), (4, "?!")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.start, r.end) for r in contaminated_documents(frame, bench).collect()}
    assert set(got) == {(k, 2 if docs[k].startswith("é ") else 1) for k in range(n)} | {(n, 3)}
    assert got[n, 3] == (3, docs[n].index("'?"))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, prose(50))], "doc_id long, text string")
    bench = spark.createDataFrame([(1, prose(50))], "item_id long, text string")
    assert contaminated_documents(docs, bench.limit(0)).count() == 0
    assert contaminated_documents(docs.limit(0), bench).count() == 0
