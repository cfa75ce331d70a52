"""The pipeline's stages keep clean documents, act on the others and pass the document columns on."""

import os
from collections import Counter

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, drop_benchmark_leaks, drop_near_duplicates, drop_toxic, run


def test_stages_on_the_small_corpus(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    columns, counts = docs.columns, [docs.count()]
    assert [name for name, _ in STAGES] == ["toxicity", "near_duplicates", "decontamination", "personal_data", "tokens"]
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, sf001).checkpoint()
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4] > 0.7 * counts[0]
    assert docs.where("text rlike '[a-z0-9]@[a-z0-9]+[.]'").count() == 0


def test_whole_run_survives_odd_rows(spark, odd):
    rows = run(spark, odd)
    assert rows.columns == ["doc_id", "ids", "decoded"]
    assert rows.where("size(ids) > 0").count() > 500


def test_rows_are_judged_by_their_own_text(spark, sf001):
    leak = spark.read.parquet(os.path.join(sf001, "benchmark.parquet")).first().text
    clean = [" ".join(f"{word}{k}" for k in range(30)) for word in ("north", "south", "east", "west")]
    rows = [(1, leak), (1, clean[0]), (None, leak), (None, clean[1]), (1, clean[2]), (None, clean[0]), (2, clean[3]), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = drop_benchmark_leaks(spark, docs, sf001)
    assert Counter(map(tuple, left.collect())) == Counter(r for r in rows if r[1] != leak)
    single = drop_near_duplicates(spark, left, sf001)
    assert Counter(map(tuple, single.collect())) == Counter(r for r in rows if r[1] != leak and r != (None, clean[0]))


def test_toxic_rows_go_with_or_without_doc_id(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    left = drop_toxic(spark, docs.union(docs.withColumn("doc_id", F.lit(None).cast("long"))), sf001).collect()
    named, bare = (Counter(r.text for r in left if (r.doc_id is None) == without) for without in (False, True))
    assert named == bare and 0 < named.total() < docs.count()
