"""Standard spans against Python's own regular expressions; other notations by hand."""

import hashlib
import os
import random
import re

from roadrisk.llm.personal_data import find_personal_data, mask_personal_data
from roadrisk.llm.queries import personal_data_spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind: str, span: str) -> bool:
    digits = [int(c) for c in span if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in span.split("."))
    if kind == "phone":
        return 9 <= len(digits) <= 15
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return True


def standard_spans(text: str) -> list[tuple[str, int, int]]:
    found = [(m.start(), i, m.end(), kind) for i, (kind, p) in enumerate(PLAIN.items())
             for m in re.finditer(p, text or "") if passes(kind, m[0])]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_standard_spans_match_plain_patterns(spark):
    rng = random.Random(11)
    # all addresses and numbers are made up for the test
    parts = ["a.b@c.de", "x@y.com_z@w.org", "@", "1.2.3.4", "1.2.3.4.5.6.7.8", "999.1.1.1", "4111 1111 1111 1111", "+1 (766) 555-2373",
             "4111111111111111", "+49.30", " ", "é🎉", "0", "7", "-", "..", "+", "ab", "%", "(", "001.002.003.0255", "+1((("]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(1500)]
    texts += [None, "", "7" * 30000, "a" * 30000, "a.b@c.de " * 2000, "+1" + "(" * 20000]
    docs = spark.createDataFrame([(i, t, "spans") for i, t in enumerate(texts)], "doc_id long, text string, found string")
    for row in find_personal_data(docs).collect():
        got = [(s.kind, s.start, s.end) for s in row.spans if s.standard]
        assert got == standard_spans(texts[row.doc_id]), texts[row.doc_id]


def test_other_notations_are_learnt_from_the_labelers(spark):
    # all addresses and numbers are made up for the test
    texts = ([f"Please mail jane{i}@host{i % 7}.com or call +1 (200) 555-01{i % 90 + 10}" for i in range(300)]
             + [f"order 000-555-12{i % 90 + 10} of part id 000 555 99{i % 90 + 10}" for i in range(100)]
             + ["mail joe (at) host (dot) com today", "call (200) 555-0188 now"])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    extra = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans if not s.standard]
             for r in find_personal_data(docs).collect()}
    assert extra[400] == [("email", "joe (at) host (dot) com")]
    assert extra[401] == [("phone", "(200) 555-0188")]
    assert not any(extra[i] for i in range(400))


def test_card_numbers_with_dots(spark):
    # all numbers are made up for the test
    texts = ([f"Order {i} of 20{i % 90 + 10} has {i * 37} parts, see page {i % 70 + 10}" for i in range(300)]
             + [f"Paid with card 4111 1111 1111 1111 on day {i + 10}" for i in range(20)]
             + ["Paid by card 4111.1111.1111.1111 today", "4111.1111.1111.1111", "card 4111.1111.1111.1112"])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
    assert [masked[i] for i in (320, 321, 322)] == ["Paid by card [card] today", "[card]", texts[322]]
    spans = {r.doc_id: [(s.kind, s.start, s.end, s.standard) for s in r.spans] for r in find_personal_data(docs).collect()}
    assert spans[320] == [("card", 13, 32, False)] and not spans[322]


def test_query_digests(spark, sf001):
    documents = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    rows = personal_data_spans(spark, sf001).collect()
    assert len(rows) == len(documents)
    for r in rows:
        spans = standard_spans(documents[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(s[0] == k for s in spans) for k in PLAIN)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert find_personal_data(empty).count() == 0


def test_masking_replaces_spans_and_nothing_else(spark):
    # all addresses and numbers are made up for the test
    texts = {1: "é a.b@c.de, +1 (766) 555-2373; 1.2.3.4", 2: "none 12", 3: None, 4: "", 5: "4111111111111111"}
    docs = spark.createDataFrame([(i, t, i) for i, t in texts.items()], "doc_id long, text string, spans long")
    masked = {r.doc_id: (r.text, r.spans) for r in mask_personal_data(docs).collect()}
    assert masked == {1: ("é [email], [phone]; [ip]", 1), 2: ("none 12", 2), 3: (None, 3), 4: ("", 4), 5: ("[card]", 5)}
