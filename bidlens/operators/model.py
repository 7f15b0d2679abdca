"""The click model: dictionaries, chi-squared slot selection and weighted logistic regression.

Fitting follows the classic chain (index every category column, one-hot
encode, assemble ``bidfloor`` and the blocks, keep the 50 slots with the
lowest chi-squared p-value, fit a class-weighted logistic regression with an
intercept and no penalty), but never builds the full one-hot vector: the
selection works from dictionary counts, and the classifier sees a dense
vector of the selected slots only, computed with native expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.operators.features import (
    SlotLayout,
    chi_square_scores,
    feature_slot_map,
    layout_from,
    select_fpr,
    select_top,
)
from bidlens.operators.indexing import BROADCAST_ROWS, apply_category_index, fit_category_index, keep_seen
from bidlens.schema import CATEGORY_COLUMNS, WEIGHT_COLUMN

FEATURES = "selectedFeatures"


class NothingToFit(ValueError):
    """The training table has no rows, one label class only, or no feature slot to select."""


def selected_values(selected: list[tuple[int, str, str | None]], bidfloor: str = "bidfloor") -> list[Column]:
    """Value of each selected slot: bidfloor (0.0 if missing) for slot 0, else 1.0 when the row holds the slot's value."""
    values = []
    for slot, feature, category in selected:
        if slot == 0:
            values.append(F.coalesce(F.nanvl(F.col(bidfloor).cast("double"), F.lit(0.0)), F.lit(0.0)))
        else:
            values.append(F.when(F.col(feature) == F.lit(category), F.lit(1.0)).otherwise(F.lit(0.0)))
    return values


def equal_rows_summed(df: DataFrame, features: Column, label: str, weight: str) -> DataFrame:
    """``label, weight, FEATURES``: rows with equal features and label as one row with their total weight.

    A weighted fit has the same likelihood on both, and each of its steps
    passes over far fewer rows.
    """
    grouped = df.groupBy(F.col(label).cast("double").alias(label), features.alias("_values")).agg(F.sum(F.col(weight).cast("double")).alias(weight))
    return grouped.select(label, weight, array_to_vector(F.col("_values")).alias(FEATURES))


@dataclass
class ClickModel:
    """A fitted click model: training dictionaries, selected slots and the classifier."""

    dictionary: DataFrame
    layout: SlotLayout
    selected: list[tuple[int, str, str | None]]
    classifier: LogisticRegressionModel
    bidfloor: str = "bidfloor"
    broadcast_rows: int = BROADCAST_ROWS

    def probability(self) -> Column:
        """Click probability of a row, from the fitted coefficients."""
        z = F.lit(float(self.classifier.intercept))
        for value, weight in zip(selected_values(self.selected, self.bidfloor), self.classifier.coefficients.toArray().tolist()):
            z = z + value * F.lit(weight)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))

    def keep_seen(self, df: DataFrame) -> DataFrame:
        """Rows whose category values all occur in the training dictionaries."""
        total = sum(self.layout.sizes.values())
        return keep_seen(df, self.dictionary, self.layout.columns, total, self.broadcast_rows)

    def mark_seen(self, df: DataFrame) -> DataFrame:
        """Add ``_seen_<col>`` per category column: whether the training dictionaries have the row's value."""
        cols = self.layout.columns
        marked = apply_category_index(df, self.dictionary, cols, skip_unseen=False, sizes=self.layout.sizes, suffix="_number", broadcast_rows=self.broadcast_rows)
        return marked.select(*df.columns, *[F.col(f"{c}_number").isNotNull().alias(f"_seen_{c}") for c in cols])

    def transform(self, df: DataFrame, skip_unseen: bool = True) -> DataFrame:
        """Add ``probability`` (of a click) and ``prediction`` (1.0 when probability > 0.5)."""
        kept = self.keep_seen(df) if skip_unseen else df
        scored = kept.select(*df.columns, self.probability().alias("probability"))
        return scored.withColumn("prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0))

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """``slot, feature, category, coefficient`` per selected slot, plus the intercept row."""
        coefs = self.classifier.coefficients.toArray().tolist()
        rows = [(s, f, c, float(w)) for (s, f, c), w in zip(self.selected, coefs)]
        rows.append((None, "intercept", None, float(self.classifier.intercept)))
        return spark.createDataFrame(rows, "slot int, feature string, category string, coefficient double")

    def stored_weights(self, spark: SparkSession) -> DataFrame:
        """``feature, category, weight``: the model as a coefficient table for :func:`score_with_weights`.

        Always has a row for the intercept and one for the floor price, whose
        weight is 0.0 if its slot was not selected.
        """
        weights = {("intercept", None): float(self.classifier.intercept), ("bidfloor", None): 0.0}
        for (slot, feature, category), w in zip(self.selected, self.classifier.coefficients.toArray().tolist()):
            weights["bidfloor" if slot == 0 else feature, category if slot else None] = w
        return spark.createDataFrame([(*key, w) for key, w in weights.items()], "feature string, category string, weight double")


def fit_dictionary(train: DataFrame, cols: Sequence[str] = CATEGORY_COLUMNS, label: str = "label") -> DataFrame:
    """Training dictionaries with per-value ``rows`` and ``positives`` (read from the checkpoint folder)."""
    positive = F.coalesce(F.col(label) == 1.0, F.lit(False))
    return fit_category_index(train, cols, positive=positive)


def fitted_layout(train: DataFrame, cols: Sequence[str] = CATEGORY_COLUMNS, label: str = "label") -> tuple[DataFrame, SlotLayout]:
    """The training dictionaries and where their slots lie; raises ValueError unless both label classes occur."""
    dictionary = fit_dictionary(train, cols, label)
    # One small row per category column: its number of values, rows and positives.
    summary = dictionary.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("k"), F.sum("rows").alias("n"), F.sum("positives").alias("p")
    ).collect()
    n = max((r["n"] for r in summary), default=0)
    p = max((r["p"] for r in summary), default=0)
    if n == 0:
        raise NothingToFit("the training table is empty")
    if p in (0, n):
        raise NothingToFit("the training table holds a single label class; the classifier needs both")
    return dictionary, layout_from({r["column_name"]: r["k"] for r in summary}, cols)


def select_slots(
    train: DataFrame,
    dictionary: DataFrame,
    layout: SlotLayout,
    selector: str = "top",
    num_features: int = 50,
    fpr: float = 0.05,
    label: str = "label",
) -> list[tuple[int, str, str | None]]:
    """Selected ``(slot, feature, category)`` in ascending slot order."""
    scores = chi_square_scores(train, dictionary, layout, label)
    chosen = select_top(scores, num_features) if selector == "top" else select_fpr(scores, fpr)
    slots = feature_slot_map(dictionary, layout).join(chosen.select("slot"), "slot")
    # The selection is bounded by num_features (or by the slot count for fpr).
    return [(r["slot"], r["feature"], r["category"]) for r in slots.orderBy("slot").collect()]


def fit_click_model(
    train: DataFrame,
    cols: Sequence[str] = CATEGORY_COLUMNS,
    label: str = "label",
    weight: str = WEIGHT_COLUMN,
    selector: str = "top",
    num_features: int = 50,
    fpr: float = 0.05,
    max_iter: int = 100,
    tol: float = 1e-6,
    broadcast_rows: int = BROADCAST_ROWS,
) -> ClickModel:
    """Fit dictionaries, select slots and fit the class-weighted logistic regression.

    ``train`` is a model-ready table (categories without nulls, numeric
    ``label``, ``classWeightCol``); persist it first, the fit reads it several times.
    """
    dictionary, layout = fitted_layout(train, cols, label)
    selected = select_slots(train, dictionary, layout, selector, num_features, fpr, label)
    if not selected:
        raise NothingToFit("no feature slot was selected")
    lr = LogisticRegression(
        featuresCol=FEATURES,
        labelCol=label,
        weightCol=weight,
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=True,
        maxIter=max_iter,
        tol=tol,
        family="binomial",
    )
    classifier = lr.fit(equal_rows_summed(train, F.array(*selected_values(selected)), label, weight))
    return ClickModel(dictionary, layout, selected, classifier, broadcast_rows=broadcast_rows)


def small_model_terms() -> dict[str, Column]:
    """Terms of the small period-of-day model and how each is computed from a cleaned row."""
    return {
        "bidfloor": F.col("bidfloor"),
        "site": (F.col("appOrSite") == "site").cast("double"),
        "morning": (F.col("period") == "Morning").cast("double"),
        "afternoon": (F.col("period") == "Afternoon").cast("double"),
    }


def fit_weighted_logistic(
    df: DataFrame, terms: dict[str, Column] | None = None, label: str = "label", weight: str = WEIGHT_COLUMN
) -> DataFrame:
    """Unpenalised class-weighted logistic regression, fitted to convergence by IRLS.

    Returns ``term, coefficient`` with the intercept first.  Iteratively
    reweighted least squares needs one distributed pass per Newton step and
    reaches the maximiser of the weighted log-likelihood to solver precision.
    """
    terms = terms or small_model_terms()
    names = list(terms)
    data = equal_rows_summed(df, F.array(*[terms[t].cast("double") for t in names]), label, weight)
    glm = GeneralizedLinearRegression(
        family="binomial", link="logit", featuresCol=FEATURES, labelCol=label, weightCol=weight, regParam=0.0, maxIter=100, tol=1e-10, fitIntercept=True
    ).fit(data)
    rows = [("intercept", float(glm.intercept))] + [(t, float(w)) for t, w in zip(names, glm.coefficients.toArray())]
    return df.sparkSession.createDataFrame(rows, "term string, coefficient double")
