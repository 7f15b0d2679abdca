"""Jobs over the text tables in a folder: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.llm import (
    benchmark_leaks,
    byte_pairs,
    jaccard_join,
    language,
    near_duplicates,
    page_text,
    perspectives,
    quality_rules,
    repeated_passages,
    token_files,
    whitening,
)
from bidlens.session import scratch_path, share_package

ENGLISH_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "documents")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names, as a path for Spark's readers."""
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/{name}" if "://" in folder else f"file://{os.path.abspath(folder)}/{name}"


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose two-word shingles overlap by 80 percent or more."""
    return near_duplicates.near_duplicate_groups(_documents(spark, folder), words=2, percent=80)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by five-word shingles that overlap by 80 percent or more."""
    return jaccard_join.similar_documents(_documents(spark, folder), words=5, percent=80)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and verdict of the quality rules for every document."""
    ledger = quality_rules.apply_policy(quality_rules.quality_ledger(_documents(spark, folder)), "v2")
    base = F.col("failed_bits").bitwiseAND(F.lit(quality_rules.policy_mask(quality_rules.BASE))) != 0
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return ledger.select("doc_id", *measures, base.alias("base_failed"), "kept", "failed_bits")


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its repeated 35-word windows: word counts and a digest of what is left."""
    cut = repeated_passages.remove_repeated_passages(_documents(spark, folder), window=35)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), f"[{quality_rules.SPACE}]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def documents_as_byte_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's ids and of the bytes they decode to."""
    ranks = byte_pairs.shared_ranks(spark, tokenizer_file(MULTILINGUAL_RANKS))
    decoded = byte_pairs.decode_ids(byte_pairs.encode_texts(_documents(spark, folder), ranks), ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return page_text.extract_main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the two thirds that are not held out."""
    docs = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language.fit_languages(docs.where(~held_out))
    return language.predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def documents_as_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids as directly addressable codes, and read them back."""
    path = scratch_path(spark, "tokens")
    token_files.write_token_files(_documents(spark, folder), path, tokenizer_file(ENGLISH_TOKENIZER))
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def benchmark_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Copies of benchmark items in the documents."""
    return benchmark_leaks.find_leaks(_documents(spark, folder), _table(spark, folder, "benchmark"))


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from the perspective of each participant."""
    return perspectives.rotate_perspectives(_table(spark, folder, "conversations"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the eight strongest components, each with unit variance, and how far that is from exact."""
    rows = _table(spark, folder, "embeddings")
    model = whitening.fit_whitening(rows)
    error = whitening.identity_error(rows, model) if model else 0.0
    out = whitening.whiten(rows, model)
    return out.select(
        "vec_id",
        "component",
        F.lit(model.n if model else 0).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),  # null where it needs more than 64 bits
        "whitened",
        "explained",
        F.lit(error).alias("identity_error"),
    )
