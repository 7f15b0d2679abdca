"""The file-to-file jobs: train and predict, score with stored weights, and the index exports.

All take input and output locations as arguments, read files by extension
(``.json`` lines or ``.csv`` text with a header), and write CSV with a header
into a new folder, failing if it exists.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from bidlens.functions.expressions import null_if_empty
from bidlens.operators.cleaning import clean_impressions, fill_categories
from bidlens.operators.indexing import export_indexed
from bidlens.operators.metrics import evaluation
from bidlens.operators.model import fit_click_model
from bidlens.operators.sampling import keyed_holdout
from bidlens.operators.scoring import format_predictions, score_with_weights
from bidlens.plans.evaluation import every_prediction
from bidlens.plans.prepare import model_ready
from bidlens.plans.training import predict, split_and_fit
from bidlens.schema import EXPORT_COLUMNS
from bidlens.session import materialize
from bidlens.sources.files import load_table, read_csv, require_new_folder, write_csv


@dataclass
class TrainAndPredictResult:
    """Holdout metrics (one row), the predictions and the model's coefficient table."""

    metrics: DataFrame
    predictions: DataFrame
    weights: DataFrame


def train_and_predict_tables(train: DataFrame, score: DataFrame, seed: int | None = None) -> TrainAndPredictResult:
    """Clean both tables, fit on a random 90% of the labelled rows, evaluate on the rest, score ``score``.

    ``train`` holds typed labelled impressions; ``score`` typed unlabelled ones.
    """
    run = split_and_fit(model_ready(clean_impressions(train)), seed)
    metrics = evaluation(run.model.transform(run.holdout))
    scoring = fill_categories(clean_impressions(score))
    return TrainAndPredictResult(metrics, predict(run, scoring), run.model.stored_weights(train.sparkSession))


def run_train_and_predict(
    spark: SparkSession,
    train_path: str,
    score_path: str,
    out_dir: str,
    seed: int | None = None,
    quarantine_dir: str | None = None,
    weights_dir: str | None = None,
) -> TrainAndPredictResult:
    """Train on ``train_path``, print and return holdout metrics, write predictions for ``score_path`` to ``out_dir``.

    Training lines that are not one JSON object go to ``quarantine_dir``, if
    given, and the model's coefficients to ``weights_dir``, for
    :func:`run_score_with_weights`.  Fails before training if an output folder
    exists.
    """
    for folder in filter(None, (out_dir, weights_dir)):
        require_new_folder(spark, folder)
    result = train_and_predict_tables(load_table(spark, train_path, quarantine_path=quarantine_dir), load_table(spark, score_path), seed)
    row = result.metrics.first()
    print(f"holdout: precision {row.precision}, recall {row.recall}")
    print(f"clicks predicted {row.tp}, missed {row.fn}; other impressions predicted {row.tn}, taken for clicks {row.fp}")
    write_csv(result.predictions, out_dir)
    if weights_dir:
        result.weights.write.parquet(weights_dir)
    return result


def run_predict_every_impression(spark: SparkSession, train_path: str, score_path: str, out_dir: str) -> DataFrame:
    """Train on ``train_path`` and write a prediction with its id for every impression of ``score_path``."""
    require_new_folder(spark, out_dir)
    train = materialize(model_ready(clean_impressions(load_table(spark, train_path))), "training")
    model = fit_click_model(train.where(~keyed_holdout("impid")))
    predictions = every_prediction(model, fill_categories(clean_impressions(load_table(spark, score_path))))
    write_csv(predictions, out_dir)
    return predictions


def run_score_with_weights(spark: SparkSession, score_path: str, weights_path: str, out_dir: str) -> DataFrame:
    """Score impressions with a stored coefficient table (Parquet) and write them in the prediction file layout."""
    require_new_folder(spark, out_dir)
    scoring = fill_categories(clean_impressions(load_table(spark, score_path)))
    predictions = format_predictions(score_with_weights(scoring, spark.read.parquet(weights_path)))
    write_csv(predictions, out_dir)
    return predictions


def run_clean_then_export_indexed(
    spark: SparkSession, train_path: str, out_dir: str, sequential: bool = True, quarantine_dir: str | None = None
) -> DataFrame:
    """Clean labelled impressions, index their ten category columns and write the result as CSV."""
    require_new_folder(spark, out_dir)
    train = load_table(spark, train_path, quarantine_path=quarantine_dir)
    cleaned = clean_impressions(train, keep=("impid", "type"), label_as_text=True)
    indexed = export_indexed(cleaned, EXPORT_COLUMNS, sequential=sequential)
    write_csv(indexed, out_dir)
    return indexed


def run_export_indexed(spark: SparkSession, in_path: str, out_dir: str, sequential: bool = True) -> DataFrame:
    """Index the ten category columns of a cleaned CSV extract and write the result as CSV."""
    text = read_csv(spark, in_path, header=True)
    text = text.select(*[null_if_empty(c).alias(c) for c in text.columns])
    indexed = export_indexed(text, EXPORT_COLUMNS, sequential=sequential)
    write_csv(indexed, out_dir)
    return indexed
