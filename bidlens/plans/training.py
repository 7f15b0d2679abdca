"""Model jobs: weights, splits, dictionaries, slots, selection, fitting and evaluation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.operators import features as feat
from bidlens.operators import indexing as ix
from bidlens.operators.metrics import evaluation
from bidlens.operators import model as mdl
from bidlens.operators.model import ClickModel
from bidlens.operators.sampling import keyed_holdout, random_holdout
from bidlens.operators.scoring import format_predictions
from bidlens.operators.weighting import class_balance as balance_of
from bidlens.plans import prepare
from bidlens.schema import CATEGORY_COLUMNS, WEIGHT_COLUMN
from bidlens.session import materialize


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, negatives and the share of positives of the labelled impressions."""
    return balance_of(prepare.raw_training(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric label and class weight of every labelled impression."""
    return prepare.training_table(spark, data_dir).select("impid", "label", WEIGHT_COLUMN)


def class_weight_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and total weight per label class; both totals are equal."""
    weighted = prepare.training_table(spark, data_dir)
    return weighted.groupBy("label").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(WEIGHT_COLUMN).cast("double").alias("weight_total")
    )


def keyed_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout flag of every labelled impression from a hash of its impression id."""
    return prepare.raw_training(spark, data_dir).select("impid", keyed_holdout("impid").alias("holdout"))


def random_split(spark: SparkSession, data_dir: str, seed: int | None = None, fraction: float = 0.1) -> DataFrame:
    """Random 90/10 holdout flag of every labelled impression."""
    return prepare.raw_training(spark, data_dir).select("impid", random_holdout(fraction, seed).alias("holdout"))


def _training_dictionary(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, feat.SlotLayout]:
    table = prepare.training_table(spark, data_dir)
    positive = F.coalesce(F.col("label") == 1.0, F.lit(False))
    dictionary = ix.fit_category_index(table, CATEGORY_COLUMNS, positive=positive)
    layout = feat.layout_from(ix.dictionary_sizes(dictionary), CATEGORY_COLUMNS)
    return table, dictionary, layout


def fit_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ordered dictionary of every category column of the training table."""
    _, dictionary, _ = _training_dictionary(spark, data_dir)
    return dictionary.select("column_name", "value", "rows", "index")


def fit_index_min_count(spark: SparkSession, data_dir: str, min_count: int = 100) -> DataFrame:
    """Dictionaries that keep only values held by at least ``min_count`` rows."""
    table = prepare.training_table(spark, data_dir)
    return ix.fit_category_index(table, CATEGORY_COLUMNS, min_count=min_count).select("column_name", "value", "rows", "index")


def apply_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled impressions indexed with the training dictionaries; unseen values drop the row."""
    _, dictionary, layout = _training_dictionary(spark, data_dir)
    scoring = prepare.scoring_table(spark, data_dir)
    indexed = ix.apply_category_index(scoring, dictionary, CATEGORY_COLUMNS, skip_unseen=True, sizes=layout.sizes)
    return indexed.select("impid", *[f"{c}Index" for c in CATEGORY_COLUMNS])


def scoring_rows_skipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled impressions kept and skipped by indexing with the training dictionaries."""
    _, dictionary, layout = _training_dictionary(spark, data_dir)
    scoring = prepare.scoring_table(spark, data_dir)
    kept = ix.apply_category_index(scoring, dictionary, CATEGORY_COLUMNS, skip_unseen=False, sizes=layout.sizes)
    seen = F.lit(True)
    for c in CATEGORY_COLUMNS:
        seen = seen & F.col(f"{c}Index").isNotNull()
    return kept.agg(F.count(F.lit(1)).alias("scoring_rows"), F.count_if(seen).alias("kept_rows")).select(
        "scoring_rows", "kept_rows", (F.col("scoring_rows") - F.col("kept_rows")).alias("skipped_rows")
    )


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category column: scoring rows, rows and distinct values never seen in training."""
    _, dictionary, layout = _training_dictionary(spark, data_dir)
    scoring = prepare.scoring_table(spark, data_dir)
    long = scoring.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in CATEGORY_COLUMNS]))
    )
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    known = dictionary.select("column_name", F.col("value").alias("_known"))
    marked = per_value.join(
        known, (per_value["column_name"] == known["column_name"]) & (per_value["value"] == known["_known"]), "left"
    ).drop(known["column_name"])
    unseen = F.col("_known").isNull()
    report = marked.groupBy("column_name").agg(
        F.sum("rows").cast("bigint").alias("scoring_rows"),
        F.sum(F.when(unseen, F.col("rows")).otherwise(F.lit(0))).cast("bigint").alias("unseen_rows"),
        F.count_if(unseen).alias("unseen_values"),
    )
    return report


def scoring_publisher_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publisher of the cleaned unlabelled impressions: rows, share of all rows, and whether training saw it.

    Rows of publishers never seen in training are dropped by indexing, so
    this sizes what the model cannot score, publisher by publisher.
    """
    scoring = prepare.scoring_table(spark, data_dir)
    total = scoring.agg(F.count(F.lit(1)).cast("double").alias("n")).select("n").scalar()
    counts = scoring.groupBy("publisher").agg(F.count(F.lit(1)).alias("rows"))
    known = prepare.training_table(spark, data_dir).select(F.col("publisher").alias("_known")).distinct()
    marked = counts.join(known, counts["publisher"] == known["_known"], "left")
    return marked.select(
        "publisher", "rows", (F.col("rows") / total).alias("share"), F.col("_known").isNotNull().alias("seen")
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot slot of every training row and category column."""
    table, dictionary, layout = _training_dictionary(spark, data_dir)
    return feat.one_hot_rows(table, dictionary, layout)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse assembled feature vector of every training row."""
    table, dictionary, layout = _training_dictionary(spark, data_dir)
    return feat.assemble_features(table, dictionary, layout)


def feature_slot_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column and category of every position of the assembled vector."""
    _, dictionary, layout = _training_dictionary(spark, data_dir)
    return feat.feature_slot_map(dictionary, layout)


def chi_square_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-squared statistic, degrees of freedom and p-value of every slot against the label."""
    table, dictionary, layout = _training_dictionary(spark, data_dir)
    return feat.chi_square_scores(table, dictionary, layout)


def select_top_features(spark: SparkSession, data_dir: str, num_features: int = 50) -> DataFrame:
    """The slots with the smallest chi-squared p-values, ranked."""
    return feat.select_top(chi_square_scores(spark, data_dir), num_features)


def select_features_fpr(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Every slot whose chi-squared p-value is below ``alpha``."""
    return feat.select_fpr(chi_square_scores(spark, data_dir), alpha)


def fit_weighted_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the class-weighted logistic regression on floor price, site flag and period."""
    return mdl.fit_weighted_logistic(prepare.training_table(spark, data_dir))


@dataclass
class FittedRun:
    """A fitted click model with the split it was fitted on."""

    model: ClickModel
    train: DataFrame
    holdout: DataFrame


def split_and_fit(model_ready: DataFrame, seed: int | None = None, fraction: float = 0.1) -> FittedRun:
    """Split the model-ready rows at random, write them once, and fit on the training side.

    Writing the split table to the checkpoint folder fixes the random split
    (both sides are read from the same files) and lets the fit's many passes
    read compact Parquet instead of re-cleaning the raw input.
    """
    split = materialize(model_ready.withColumn("_holdout", random_holdout(fraction, seed)), "split")
    train = split.where(~F.col("_holdout")).drop("_holdout")
    holdout = split.where(F.col("_holdout")).drop("_holdout")
    return FittedRun(mdl.fit_click_model(train), train, holdout)


def fit_on(spark: SparkSession, data_dir: str, seed: int | None = None) -> FittedRun:
    return split_and_fit(prepare.training_table(spark, data_dir), seed)


def fit_click_model(spark: SparkSession, data_dir: str, seed: int | None = None) -> DataFrame:
    """Selected slots of the fitted click model with their coefficients, plus the intercept."""
    return fit_on(spark, data_dir, seed).model.coefficients(spark)


def export_model_weights(spark: SparkSession, data_dir: str, seed: int | None = None) -> DataFrame:
    """The fitted click model written as a coefficient table that stored-coefficient scoring reads."""
    return materialize(fit_on(spark, data_dir, seed).model.stored_weights(spark), "weights")


def holdout_predictions(spark: SparkSession, data_dir: str, seed: int | None = None) -> DataFrame:
    """Holdout rows of the fitted click model with label, click probability and prediction."""
    run = fit_on(spark, data_dir, seed)
    return run.model.transform(run.holdout).select("impid", "label", "probability", "prediction")


def holdout_calibration(spark: SparkSession, data_dir: str, seed: int | None = None, bands: int = 10) -> DataFrame:
    """Calibration of the fitted click model on the holdout, per probability band.

    Holdout rows are put in ``bands`` equal-width bands of predicted
    probability; per band: rows, mean predicted probability, observed click
    rate and clicks.  Class weighting shifts probabilities towards 0.5, which
    this report makes visible.
    """
    preds = holdout_predictions(spark, data_dir, seed)
    band = F.least(F.floor(F.col("probability") * bands), F.lit(bands - 1)).cast("int")
    return preds.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("probability").alias("mean_probability"),
        F.avg("label").alias("click_rate"),
        F.sum("label").cast("bigint").alias("clicks"),
    )


def holdout_metrics(spark: SparkSession, data_dir: str, seed: int | None = None) -> DataFrame:
    """Confusion counts, precision and recall of the fitted click model on the holdout."""
    return evaluation(holdout_predictions(spark, data_dir, seed))


def predict(run: FittedRun, scoring: DataFrame) -> DataFrame:
    """Prediction file rows for the scoring rows whose categories were all seen in training."""
    return format_predictions(run.model.transform(scoring))


def train_and_predict(spark: SparkSession, data_dir: str, seed: int | None = None) -> DataFrame:
    """Predictions of the click model fitted on the labelled impressions, for the unlabelled ones."""
    return predict(fit_on(spark, data_dir, seed), prepare.scoring_table(spark, data_dir))


def train_and_predict_from_json(spark: SparkSession, data_dir: str, seed: int | None = None) -> DataFrame:
    """As ``train_and_predict``, with the training rows parsed from the received JSON lines."""
    from bidlens.operators.cleaning import clean_impressions

    parsed = prepare.parsed_json_training(spark, data_dir).drop("line_id")
    run = split_and_fit(prepare.model_ready(clean_impressions(parsed)), seed)
    return predict(run, prepare.scoring_table(spark, data_dir))
