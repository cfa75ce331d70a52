"""From raw documents to token ids: each stage works on what the one before it kept.

``STAGES`` lists the stages in order. A stage takes the session, the documents and
the folder of the corpus tables and returns the documents it keeps; the last one
returns their tokens. :func:`run` writes each stage's result to the shared folder and
reads it back, so a lost executor never costs more than the current stage.

Decisions hold for single rows: stages that drop documents number the rows first, so
rows without ``doc_id`` or with a shared one are judged by their own texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm.bpe_tokens import encode_and_decode
from roadrisk.llm.decontamination import contaminated_documents
from roadrisk.llm.near_duplicates import near_duplicate_groups
from roadrisk.llm.personal_data import mask_personal_data
from roadrisk.llm.queries import TOXIC_FROM, tokenizer_path
from roadrisk.llm.staging import staged
from roadrisk.llm.tables import read_table
from roadrisk.llm.toxicity import fit_examples, score_toxicity


ROW = "_row"


def _numbered(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents with a number for every row, written once so that it stays the same; and the texts under it."""
    rows = staged(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")
    return rows, rows.select(F.col(ROW).alias("doc_id"), "text")


def _without(rows: DataFrame, found: DataFrame) -> DataFrame:
    return rows.join(found.select(F.col("doc_id").alias(ROW)).distinct(), ROW, "left_anti").drop(ROW)


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold; all labels are learnt from."""
    labels = read_table(spark, base_dir, "labels").select("doc_id", "toxic")
    index = fit_examples(docs, labels)
    rows, texts = _numbered(docs)
    return _without(rows, staged(score_toxicity(texts, index).where(F.col("score") >= TOXIC_FROM).select("doc_id"), "toxic"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One row of each group of near duplicates, that with the smallest ``doc_id``."""
    rows, texts = _numbered(docs)
    groups = near_duplicate_groups(texts).select(F.col("doc_id").alias(ROW), "component_id")
    kept = groups.join(rows.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(
        F.min_by(ROW, F.struct(F.col("doc_id").isNull(), "doc_id", ROW)).alias(ROW))
    return rows.join(kept, ROW, "left_semi").drop(ROW)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    rows, texts = _numbered(docs)
    return _without(rows, staged(contaminated_documents(texts, read_table(spark, base_dir, "benchmark")), "leaks"))


def mask_private(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return mask_personal_data(docs)


def tokenize(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document, with the text decoded from them."""
    return encode_and_decode(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_private),
    ("tokens", tokenize),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` table under ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, base_dir), f"stage-{name}")
    return docs
