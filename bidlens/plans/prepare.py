"""Shared preparation of the impression tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidlens.operators.cleaning import clean_impressions, encode_label, fill_categories
from bidlens.operators.weighting import class_weights
from bidlens.sources.files import read_table
from bidlens.sources.json_lines import parse_impression_lines
from bidlens.sources.scoring_text import cast_scoring_text

TRAIN = "train_impressions"
JSON_LINES = "train_json_lines"
SCORE = "score_impressions"
EXPORT = "export_rows"
WEIGHTS = "scoring_weights"


def raw_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled impressions as stored, typed."""
    return read_table(spark, data_dir, TRAIN)


def raw_scoring_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled impressions as text."""
    return read_table(spark, data_dir, SCORE)


def json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received JSON lines: ``line_id, received_at, line``."""
    return read_table(spark, data_dir, JSON_LINES)


def parsed_json_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed impressions from the JSON-object lines, with ``line_id``."""
    return parse_impression_lines(json_lines(spark, data_dir))


def scoring_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled impressions cast to the declared types."""
    return cast_scoring_text(raw_scoring_text(spark, data_dir))


def cleaned_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned labelled impressions (impid kept), floor prices filled with the table's mode."""
    return clean_impressions(raw_training(spark, data_dir))


def cleaned_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned unlabelled impressions, floor prices filled with their own table's mode."""
    return clean_impressions(scoring_typed(spark, data_dir))


def model_ready(cleaned: DataFrame) -> DataFrame:
    """Missing categories as NA, numeric label and class weights."""
    return class_weights(encode_label(fill_categories(cleaned)))


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model-ready training table of the labelled impressions."""
    return model_ready(cleaned_training(spark, data_dir))


def scoring_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned unlabelled impressions with missing categories as NA."""
    return fill_categories(cleaned_scoring(spark, data_dir))


def weights_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored click-model coefficients."""
    return read_table(spark, data_dir, WEIGHTS)


def export_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned extract for the index export, with empty text as null."""
    from bidlens.functions.expressions import null_if_empty

    df = read_table(spark, data_dir, EXPORT)
    return df.select(*[null_if_empty(c).alias(c) for c in df.columns])
