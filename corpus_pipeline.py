"""Prepare a corpus of documents for training: filter, deduplicate, decontaminate, tokenise.

Each stage is a function of ``(spark, docs, folder)``; all but the last return the
columns of ``documents``.  Stages that compare documents write their result
under the shared checkpoint folder, and the next such stage removes it once
nothing reads it, so at most two results take up space.  Ids, texts and other
columns may be null, rows may be repeated, and further columns pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.llm import benchmark_leaks, byte_pairs, near_duplicates, quality_rules, repeated_passages
from bidlens.llm.queries import MULTILINGUAL_RANKS, tokenizer_file
from bidlens.session import materialize, materialize_in_turn, share_package


#: Name of the column that tells rows apart while a stage works.
ROW = "corpus pipeline row"


def with_row_keys(docs: DataFrame) -> DataFrame:
    """The rows with a unique key each, written down; ``doc_id`` may be null or repeated."""
    return materialize(docs.withColumn(ROW, F.monotonically_increasing_id()), "rows")


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality_rules.passing_documents(docs, "v2")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest ``doc_id``, nulls last."""
    share_package(spark)

    def kept_rows() -> DataFrame:
        rows = with_row_keys(docs)
        groups = near_duplicates.near_duplicate_groups(rows, ROW).select(ROW, "component_id")
        order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
        kept = groups.join(rows.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(F.min(order).alias("first"))
        return rows.join(kept.select(F.col("first")[ROW].alias(ROW)).hint("merge"), ROW, "left_semi").select(docs.columns)

    return materialize_in_turn(spark, "near-duplicates", docs, kept_rows)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that also stand elsewhere."""
    share_package(spark)

    def cut_rows() -> DataFrame:
        cut = repeated_passages.cut_repeated_passages(docs)
        return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))

    return materialize_in_turn(spark, "repeated-passages", docs, cut_rows)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no copy of a benchmark item."""
    share_package(spark)

    def clean_rows() -> DataFrame:
        rows = with_row_keys(docs)
        leaks = benchmark_leaks.find_leaks(rows, spark.read.parquet(f"{folder}/benchmark.parquet"), ROW)
        return rows.join(leaks.select(ROW).distinct(), ROW, "left_anti").select(docs.columns)

    return materialize_in_turn(spark, "benchmark-copies", docs, clean_rows)


def encode_byte_pairs(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, as little-endian unsigned 32-bit integers."""
    share_package(spark)
    ids = byte_pairs.encode_texts(docs, byte_pairs.shared_ranks(spark, tokenizer_file(MULTILINGUAL_RANKS)))
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark copies", drop_benchmark_copies),
    ("byte pairs", encode_byte_pairs),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stage(spark, docs, folder)
    return docs
