"""Index exports: category columns replaced by frequency indices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidlens.operators.cleaning import clean_impressions
from bidlens.operators.indexing import export_indexed as index_columns
from bidlens.operators.indexing import fit_export_index
from bidlens.plans import prepare
from bidlens.schema import EXPORT_COLUMNS
from bidlens.session import materialize


def export_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned extract with its ten category columns indexed one after another."""
    return index_columns(prepare.export_text(spark, data_dir), EXPORT_COLUMNS, sequential=True)


def export_indexed_joint(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned extract indexed with dictionaries fitted on every row at once."""
    return index_columns(prepare.export_text(spark, data_dir), EXPORT_COLUMNS, sequential=False)


def cleaned_for_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled impressions cleaned with the ad type kept and the label as text."""
    return clean_impressions(prepare.raw_training(spark, data_dir), keep=("impid", "type"), label_as_text=True)


def clean_then_export_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled impressions cleaned (type kept) and indexed one column after another."""
    return index_columns(cleaned_for_export(spark, data_dir), EXPORT_COLUMNS, sequential=True)


def export_index_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dictionaries behind the indexed export, written down: value and row count of every index."""
    dictionary = fit_export_index(prepare.export_text(spark, data_dir), EXPORT_COLUMNS, sequential=True)
    return materialize(dictionary.select("column_name", "index", "value", "rows"), "dictionary")
