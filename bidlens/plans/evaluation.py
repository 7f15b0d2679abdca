"""Which click model to use, with which settings, for how long, and how much traffic to buy with it."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions.expressions import received_seconds
from bidlens.operators import features as feat
from bidlens.operators import model as mdl
from bidlens.operators.calibration import click_rate_steps, with_click_rate
from bidlens.operators.calibration import misjudged_segments as segments_of
from bidlens.operators.cleaning import clean_impressions
from bidlens.operators.indexing import keep_seen
from bidlens.operators.metrics import PROBABILITY_DECIMALS, area_under_curve, capture_curve, confusion_counts, counts_by_probability, rates
from bidlens.operators.ranking import running_totals
from bidlens.operators.sampling import key_hash, keyed_holdout
from bidlens.operators.scoring import score_with_weights
from bidlens.operators.slots import fit_all_slots, fit_slot_model, number_slots, slot_rows, sum_equal_rows
from bidlens.plans import prepare
from bidlens.plans.cleaning import merge_received_impressions
from bidlens.plans.scoring import score_with_weights as scored_impressions
from bidlens.plans.scoring import scored_training
from bidlens.schema import CATEGORY_COLUMNS, WEIGHT_COLUMN
from bidlens.session import materialize, scratch_path
from bidlens.sources.versions import replace_table

#: Fits of one fold that run at the same time, and how exact they are; the area under the curve needs no more.
PARALLEL_FITS = 6
FIT_TOLERANCE = 1e-6


def compared(model_ready: DataFrame, weights: DataFrame) -> tuple[mdl.ClickModel, DataFrame]:
    """Fit a model outside the keyed holdout, and measure it and the stored coefficients on the same holdout rows.

    Returns the fitted model and ``model, rows, positives, tp, tn, fn, fp,
    auc`` for 'stored' and 'fitted'.  Only holdout rows whose category values
    all occur in the fitted rows are scored.
    """
    spark = model_ready.sparkSession
    split = materialize(model_ready.withColumn("_holdout", keyed_holdout("impid")), "split")
    model = mdl.fit_click_model(split.where(~F.col("_holdout")).drop("_holdout"))
    scored = materialize(model.keep_seen(split.where("_holdout").drop("_holdout")), "holdout")
    both = score_with_weights(scored, weights).withColumn("model", F.lit("stored"))
    both = both.unionByName(model.transform(scored, skip_unseen=False).withColumn("model", F.lit("fitted")))
    both = materialize(both.select("model", "label", "probability", "prediction"), "scored")
    counts = confusion_counts(both, by=["model"])
    areas = area_under_curve(counts_by_probability(both, ["model"]), "model")
    names = spark.createDataFrame([("stored",), ("fitted",)], "model string")
    table = names.join(counts, "model", "left").join(areas, "model", "left").na.fill(0, ["tp", "tn", "fn", "fp"])
    total, positives = F.col("tp") + F.col("tn") + F.col("fn") + F.col("fp"), F.col("tp") + F.col("fn")
    return model, table.select("model", total.alias("rows"), positives.alias("positives"), "tp", "tn", "fn", "fp", "auc")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """A freshly fitted click model beside the stored coefficients on the same held-out impressions."""
    return compared(prepare.training_table(spark, data_dir), prepare.weights_table(spark, data_dir))[1]


def click_capture_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of clicks kept when only the impressions with the highest stored-model probability are bought, per percent of traffic."""
    return capture_curve(materialize(counts_by_probability(scored_training(spark, data_dir)), "probabilities"))


def model_decay_by_day(spark: SparkSession, data_dir: str, share: float = 0.75) -> DataFrame:
    """Fit the click model on the earliest days and measure it on each later one.

    The fitted days are the fewest that hold at least ``share`` of the rows
    with a time.  Rows without a time are evaluated under a null day.
    """
    day = F.floor(received_seconds("timestamp") / 86400).cast("long")
    dated = prepare.raw_training(spark, data_dir).withColumn("epoch_day", day)
    split = materialize(prepare.model_ready(clean_impressions(dated)), "dated")
    days = running_totals(split.where("epoch_day is not null").groupBy("epoch_day").agg(F.count("*").alias("rows")), ["rows"], [F.col("epoch_day")])
    timed = days.agg(F.sum("rows").alias("n")).first()["n"]
    if not timed:
        raise ValueError("no training row has a time")
    last = days.where(F.col("before_rows") + F.col("rows") >= share * timed).agg(F.min("epoch_day").alias("day")).first()["day"]
    early = F.coalesce(F.col("epoch_day") <= last, F.lit(False))
    model = mdl.fit_click_model(split.where(early).drop("epoch_day"))
    later = split.where(~early)
    totals = later.groupBy("epoch_day").agg(F.count("*").alias("rows"), F.count_if(F.col("label") == 1.0).alias("positives"))
    counts = confusion_counts(model.transform(later), by=["epoch_day"]).withColumnRenamed("epoch_day", "_day")
    found = totals.join(counts, F.col("epoch_day").eqNullSafe(F.col("_day")), "left").na.fill(0, ["tp", "tn", "fn", "fp"])
    scored = (F.col("tp") + F.col("tn") + F.col("fn") + F.col("fp")).alias("scored_rows")
    return found.select("epoch_day", "rows", "positives", scored, "tp", "tn", "fn", "fp", *rates())


def cross_validated(model_ready: DataFrame, slots: Sequence[int], penalties: Sequence[float], folds: int = 3) -> DataFrame:
    """``fold, slots, penalty, label, probability, rows``: each fold's rows as the models fitted on the other folds score them.

    Slots are tested and numbered once per fold.  Every number of slots and
    every penalty then reads the same summed rows, since the best slots of a
    column come first.  Rows that a fold's models score alike are one row.
    """
    data = materialize(model_ready.withColumn("_fold", F.coalesce(F.pmod(key_hash("impid"), F.lit(folds)), F.lit(0))), "folds")
    scored = []
    for fold in range(folds):
        train, held = data.where(F.col("_fold") != fold), data.where(F.col("_fold") == fold)
        dictionary, layout = mdl.fitted_layout(train)
        best = materialize(feat.select_top(feat.chi_square_scores(train, dictionary, layout), max(slots)), "best-slots")
        numbered = number_slots(feat.feature_slot_map(dictionary, layout).join(best, "slot"), "rank")
        rows = materialize(sum_equal_rows(slot_rows(train, numbered, keep=[F.col("label"), F.col(WEIGHT_COLUMN)])), "slot-rows")
        seen = keep_seen(held, dictionary, layout.columns, sum(layout.sizes.values()))
        seen = slot_rows(seen, numbered, keep=[F.col("label"), F.lit(1).alias("rows")])
        runs = []
        for most in slots:
            kept = numbered.where(F.col("rank") <= most).groupBy("feature").agg(F.count("*").alias("k")).collect()
            sizes = {r["feature"]: r["k"] for r in kept}
            with_price = sizes.pop("bidfloor", 0) > 0
            within = [F.when(F.col(f"s_{c}") < sizes.get(c, 0), F.col(f"s_{c}")).alias(f"s_{c}") for c in CATEGORY_COLUMNS]
            fewer = sum_equal_rows(rows.select("price" if with_price else F.lit(0.0).alias("price"), *within, "label", WEIGHT_COLUMN)).persist()
            runs += [(most, fewer, sizes, with_price, float(penalty)) for penalty in penalties]

        def result(run: tuple) -> Column:
            most, fewer, sizes, with_price, penalty = run
            p = fit_slot_model(fewer, sizes, with_price, penalty, tol=FIT_TOLERANCE).probability()
            return F.struct(F.lit(most).alias("slots"), F.lit(penalty).alias("penalty"), p.alias("probability"))

        # each step of a fit is a small job, so several fits share the cluster
        with ThreadPool(PARALLEL_FITS) as pool:
            results = pool.map(inheritable_thread_target(data.sparkSession)(result), runs)
        for _, fewer, *_ in runs:
            fewer.unpersist()
        seen = sum_equal_rows(seen, weight="rows").select(F.lit(fold).alias("fold"), "label", F.col("rows").cast("long").alias("rows"), F.inline(F.array(*results)))
        scored.append(materialize(seen, "scored-fold"))
    return reduce(DataFrame.unionByName, scored)


def tune_click_model(spark: SparkSession, data_dir: str, slots: Sequence[int] = (50, 200, 1000), penalties: Sequence[float] = (0.01, 0.1)) -> DataFrame:
    """Mean area under the curve for each number of feature slots and each penalty, and which of them to choose."""
    scored = cross_validated(prepare.training_table(spark, data_dir), slots, penalties)
    name = F.concat_ws(" ", "fold", "slots", "penalty").alias("run")
    counts = counts_by_probability(scored.withColumn("run", name), ["run"], rows=F.col("rows"))
    part = lambda k, kind: F.split("run", " ")[k].cast(kind)
    areas = area_under_curve(counts, "run").select(part(1, "int").alias("slots"), part(2, "double").alias("penalty"), "auc")
    sizes = scored.groupBy("slots", "penalty").agg(F.sum("rows").alias("rows"))
    # one row per pair of settings reaches the driver
    table = sizes.join(areas.groupBy("slots", "penalty").agg(F.avg("auc").alias("auc")), ["slots", "penalty"], "left").collect()
    best = max(table, key=lambda r: (r["auc"] is not None, r["auc"] or 0.0, -r["slots"], r["penalty"]), default=None)
    rows = [(r["slots"], r["penalty"], r["rows"], r["auc"], r is best) for r in table]
    return spark.createDataFrame(rows, "slots int, penalty double, rows bigint, auc double, chosen boolean")


def fit_significant_slots(spark: SparkSession, data_dir: str, alpha: float = 0.05, penalty: float = 0.01) -> DataFrame:
    """Coefficient table of a penalised model with every slot that passes the false-positive-rate test."""
    table = materialize(prepare.training_table(spark, data_dir), "training")
    dictionary, layout = mdl.fitted_layout(table)
    passed = feat.select_fpr(feat.chi_square_scores(table, dictionary, layout), alpha)
    slots = materialize(feat.feature_slot_map(dictionary, layout).join(passed.select("slot"), "slot"), "significant")
    return materialize(fit_all_slots(table, slots, penalty), "weights")


def every_prediction(model: mdl.ClickModel, scoring: DataFrame) -> DataFrame:
    """``impid, unseen, probability, label`` for every row: how many of its category values the model never saw, and its prediction."""
    marked = model.mark_seen(scoring)
    unseen = reduce(Column.__add__, [F.when(F.col(f"_seen_{c}"), 0).otherwise(1) for c in model.layout.columns])
    scored = model.transform(marked, skip_unseen=False)
    label = F.when(F.col("probability") > 0.5, F.lit("true")).otherwise(F.lit("false"))
    return scored.select("impid", unseen.cast("int").alias("unseen"), "probability", label.alias("label"))


def predict_every_impression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for every unlabelled impression, also those with categories never seen in training."""
    table = prepare.training_table(spark, data_dir)
    train = materialize(table.where(~keyed_holdout("impid")), "training")
    return every_prediction(mdl.fit_click_model(train), prepare.scoring_table(spark, data_dir))



def predict_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click rate seen at the stored model's probability, for every unlabelled impression."""
    steps = click_rate_steps(materialize(counts_by_probability(scored_training(spark, data_dir)), "probabilities"))
    scored = scored_impressions(spark, data_dir).select("impid", F.round("probability", PROBABILITY_DECIMALS).alias("probability"))
    return with_click_rate(scored, steps, "probability")


def misjudged_segments(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Pairs of category values whose clicks differ most from what the stored model's probabilities lead to expect."""
    counts = materialize(counts_by_probability(scored_training(spark, data_dir), CATEGORY_COLUMNS), "segment-rows")
    steps = click_rate_steps(counts.groupBy("p").agg(F.sum("rows").alias("rows"), F.sum("positives").alias("positives")))
    return segments_of(with_click_rate(counts, steps), CATEGORY_COLUMNS, k)


def better_weights(model_ready: DataFrame, weights: DataFrame) -> DataFrame:
    """The coefficients of a freshly fitted model if it ranks the held-out rows better than ``weights``, or else ``weights``.

    Columns: ``feature, category, weight``, and in every row ``source`` ('fitted'
    or 'stored'), ``stored_auc`` and ``fitted_auc``.  The areas are null if the
    held-out rows are all of one class, or if no model can be fitted.
    """
    try:
        model, table = compared(model_ready, weights)
    except mdl.NothingToFit:
        model, areas = None, {}
    else:
        areas = {r["model"]: r["auc"] for r in table.select("model", "auc").collect()}
    stored, fitted = areas.get("stored"), areas.get("fitted")
    replace = stored is not None and fitted is not None and fitted > stored
    chosen = model.stored_weights(weights.sparkSession) if replace else weights.select("feature", "category", "weight")
    area = lambda value, name: F.lit(value).cast("double").alias(name)
    return chosen.select("*", F.lit("fitted" if replace else "stored").alias("source"), area(stored, "stored_auc"), area(fitted, "fitted_auc"))


def refresh_stored_model(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Refit the click model on all received impressions, and replace the stored coefficients only if it ranks better.

    The coefficients become the next version of ``table``, or of a new table;
    :func:`bidlens.sources.versions.read_current` reads it for scoring.
    """
    received = merge_received_impressions(spark, data_dir).drop("line_id", "received_at")
    weights = better_weights(prepare.model_ready(clean_impressions(received)), prepare.weights_table(spark, data_dir))
    return replace_table(weights, table or scratch_path(spark, "stored-model"))
