"""Cleaning steps, each as a job over the table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions.expressions import (
    day_period as period_of,
    label_to_double,
    normalize_interests as interests_of,
    parse_double_text,
    size_key as size_of,
    utc_hour,
)
from bidlens.operators.cleaning import drop_unused, fill_categories, impute_mode, most_common
from bidlens.plans import prepare
from bidlens.session import scratch_path
from bidlens.sources.json_lines import quarantine_lines
from bidlens.sources.merged_table import merge_lines, read_merged


def clean_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned labelled impressions: period, interests, os, size and mode-filled floor price."""
    return prepare.cleaned_training(spark, data_dir)


def clean_scoring_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled impression text cast to types and cleaned, with its own floor-price mode."""
    return prepare.cleaned_scoring(spark, data_dir)


def read_scoring_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled impression text with every column cast to its declared type."""
    return prepare.scoring_typed(spark, data_dir)


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready training rows: cleaned, NA for missing categories, numeric label, class weights."""
    return prepare.training_table(spark, data_dir)


def drop_unused_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled impressions without network, user, impid, city and type."""
    return drop_unused(prepare.raw_training(spark, data_dir))


def hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC hour of each impression's epoch-second timestamp."""
    return prepare.raw_training(spark, data_dir).select("impid", utc_hour("timestamp").alias("hour"))


def day_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period of day of each impression."""
    return prepare.raw_training(spark, data_dir).select("impid", period_of(utc_hour("timestamp")).alias("period"))


def normalize_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct top-level interest codes of each impression."""
    return prepare.raw_training(spark, data_dir).select("impid", interests_of("interests").alias("interests"))


def lowercase_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased OS name of each impression."""
    return prepare.raw_training(spark, data_dir).select("impid", F.lower("os").alias("os"))


def size_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad size of each impression as bracketed text."""
    return prepare.raw_training(spark, data_dir).select("impid", size_of("size").alias("size"))


def fill_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned impressions' string columns with NA for null."""
    filled = fill_categories(prepare.cleaned_training(spark, data_dir))
    strings = [f.name for f in filled.schema.fields if f.dataType.simpleString() == "string"]
    return filled.select(*strings)


def cast_bidfloor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floor price text of unlabelled impressions as a double; unparsable text is null."""
    return prepare.raw_scoring_text(spark, data_dir).select("impid", parse_double_text("bidfloor").alias("bidfloor"))


def encode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label of each parsed JSON line: 1.0 when exactly true, else 0.0."""
    return prepare.parsed_json_training(spark, data_dir).select("line_id", label_to_double("label").alias("label"))


def most_common_bidfloor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent valid floor price of the labelled impressions and its row count."""
    return most_common(prepare.raw_training(spark, data_dir), "bidfloor")


def impute_bidfloor_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floor prices with null and NaN replaced by the table's most frequent price."""
    return impute_mode(prepare.raw_training(spark, data_dir), "bidfloor").select("impid", "bidfloor")


def parse_training_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed impressions from the received JSON lines that are JSON objects."""
    return prepare.parsed_json_training(spark, data_dir)


def json_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received lines that are not JSON objects, unchanged."""
    return quarantine_lines(prepare.json_lines(spark, data_dir)).select("line_id", "received_at", "line")


def merge_received_impressions(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge the received JSON lines into a lasting table, and return its impressions.

    Without ``table`` a new one is made.  The lines come in two runs, those
    received in the first half of the time first, as two deliveries would.
    """
    table = table or scratch_path(spark, "impressions")
    lines = prepare.json_lines(spark, data_dir)
    day = F.unix_date(F.col("received_at").cast("date"))
    middle = lines.agg(((F.min(day) + F.max(day)) / 2).alias("day")).first()["day"]
    early = F.coalesce(day <= F.lit(middle), F.lit(False))
    for delivery in (lines.where(early), lines.where(~early)):
        merge_lines(spark, delivery, table)
    return read_merged(spark, table)
