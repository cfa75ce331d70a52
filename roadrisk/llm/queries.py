"""Corpus queries over one input folder, each the production run of one operator on its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm.bpe_tokens import encode_and_decode
from roadrisk.llm.decontamination import contaminated_documents
from roadrisk.llm.embedding_duplicates import embedding_duplicates
from roadrisk.llm.language import fit_language, identify_language
from roadrisk.llm.licenses import license_notices
from roadrisk.llm.near_duplicates import near_duplicate_groups
from roadrisk.llm.personal_data import KINDS, find_personal_data
from roadrisk.llm.quality import quality_model, score_quality
from roadrisk.llm.repeated_passages import remove_repeated_passages
from roadrisk.llm.repeated_word_runs import remove_repeated_word_runs
from roadrisk.llm.tables import read_table
from roadrisk.llm.tokenizer_alignment import alignment_strength, read_vocabularies
from roadrisk.llm.toxicity import fit_examples, score_toxicity

TOXIC_FROM, QUALITY_FROM = 0.7, 0.3
TOKENIZER = "word_bpe_49k.json"
ALIGNED_TOKENIZERS = "byte_bpe_50k.json", "piece_bpe_32k.model"


def _fold(doc_id: Column, folds: int) -> Column:
    """A stable fold number for held-out evaluation."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside fold 1 of 3, which stays held out."""
    docs = read_table(spark, base_dir, "documents")
    held_out = _fold(F.col("doc_id"), 3) == 1
    labels = read_table(spark, base_dir, "labels").where(~held_out).select("doc_id", "toxic")
    index = fit_examples(docs, labels)
    return score_toxicity(docs, index).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "neighbours")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the item and where it stands."""
    return contaminated_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    return encode_and_decode(read_table(spark, base_dir, "documents"), tokenizer_path()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents linked by at least 85 % common three-word shingles."""
    return near_duplicate_groups(read_table(spark, base_dir, "documents"), shingle_words=3, percent=85)


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the standard spans, and all spans as text."""
    found = find_personal_data(read_table(spark, base_dir, "documents"))
    standard = F.filter("spans", lambda s: s["standard"])

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    return found.select(
        "doc_id", *(F.size(F.filter(F.transform(standard, lambda s: s["kind"]), F.lit(kind).eqNullSafe))
                    .cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(joined(standard), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels outside fold 0 of 5, which stays held out."""
    held_out = _fold(F.col("doc_id"), 5) == 0
    labels = read_table(spark, base_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    statistics, model = quality_model(read_table(spark, base_dir, "documents"), labels)
    return score_quality(statistics, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= QUALITY_FROM).cast("int").alias("predicted"))


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learnt from the documents outside fold 1 of 3, which stays held out."""
    docs = read_table(spark, base_dir, "documents")
    held_out = _fold(F.col("doc_id"), 3) == 1
    return identify_language(docs, fit_language(docs.where(~held_out))).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of embeddings with equal labels at cosine 0.98 or more."""
    return embedding_duplicates(read_table(spark, base_dir, "embeddings"), cosine=0.98)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte passages of earlier documents."""
    return remove_repeated_passages(read_table(spark, base_dir, "documents")).drop("kept")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences that documents name or quote."""
    return license_notices(read_table(spark, base_dir, "documents"))


def repeated_word_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the runs of 13 words of earlier documents."""
    return remove_repeated_word_runs(read_table(spark, base_dir, "documents")).drop("kept")


def tokenizer_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every document."""
    vocabularies = read_vocabularies(*(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ALIGNED_TOKENIZERS))
    return alignment_strength(read_table(spark, base_dir, "documents"), vocabularies)
