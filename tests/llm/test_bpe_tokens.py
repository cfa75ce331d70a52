"""Tree concatenation against the tokenizer's own encoding of the whole text."""

import os
import random

import pytest
from tokenizers import Tokenizer

from roadrisk.llm.bpe_tokens import TreeEncoder, encode_and_decode

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="no tokenizer files")

# made up for the test: letters, marks, digits and signs that split, merge or change under normalisation
ALPHABETS = ["abcdefghij", "the'slvemdnt", "aeioú̈ÉİΣσ", "!?'#.s", "0123 9a", "🎉👩‍🔬é漢字", "ab \t \x1cz"]
ODD = ["", " ", "a" * 5000, "don't!'s we'll" * 30, "<|endoftext|>x<|ENDOFTEXT|>" + "y" * 40, "́" * 50, "Ünïcödé" * 40]


def test_same_ids_and_text_as_the_tokenizer():
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choices(rng.choice(ALPHABETS), k=rng.randint(1, 300))) for _ in range(1500)]
    texts += ["".join(rng.choices("".join(ALPHABETS), k=200)) for _ in range(300)]
    whole = Tokenizer.from_file(FILE)
    with open(FILE, encoding="utf-8") as f:
        for leaf in (3, 16):
            f.seek(0)
            tree = TreeEncoder(f.read(), leaf)
            ids = [x.tolist() for x in tree.encode(texts)]
            expected = [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]
            wrong = [t for t, a, b in zip(texts, ids, expected) if a != b]
            assert not wrong, (len(wrong), wrong[:3])
            assert tree.decode(tree.encode(texts)) == whole.decode_batch(expected, skip_special_tokens=False)


def test_null_empty_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (2, "same text", "x"), (None, "same text", None)],
                                 "doc_id long, text string, ids string")
    rows = [tuple(r) for r in encode_and_decode(docs, FILE).collect()]
    ids = Tokenizer.from_file(FILE).encode("same text", add_special_tokens=False).ids
    assert sorted(rows, key=str) == sorted([(1, [], ""), (2, [], ""), (2, ids, "same</w> text</w>"),
                                            (None, ids, "same</w> text</w>")], key=str)
    assert encode_and_decode(docs.limit(0), FILE).count() == 0
