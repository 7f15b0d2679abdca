"""Curves, running totals, exposures and slot models against plain Python, on small invented rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bidlens.operators import features
from bidlens.operators.model import fitted_layout
from bidlens.operators.ranking import running_totals
from bidlens.operators.reports import click_rate_by_exposure
from bidlens.plans import evaluation, prepare, training
from bidlens.schema import CATEGORY_COLUMNS, WEIGHT_COLUMN


def test_running_totals_go_on_across_tasks(spark):
    pick = random.Random(4)
    rows = [("busy", k, pick.randrange(9), 1) for k in range(900)] + [(f"g{k // 3}", k, pick.randrange(9), 1) for k in range(60)]
    pick.shuffle(rows)
    df = spark.createDataFrame(rows, "g string, at int, v long, one long")
    found = running_totals(df, ["v", "one"], [F.col("at").desc()], "g").collect()
    for r in found:
        earlier = [x for x in rows if x[0] == r.g and x[1] > r.at]
        assert (r.before_v, r.before_one) == (sum(x[2] for x in earlier), len(earlier))
    assert len(found) == len(rows)


def test_exposures_of_a_very_active_user(spark):
    pick = random.Random(6)
    rows = [("busy" if pick.random() < 0.6 else f"u{pick.randrange(40)}", f"i{pick.randrange(900)}", pick.randrange(300), pick.random() < 0.1) for _ in range(1500)]
    rows += [("ms", "a", 1_700_000_000_999, None), ("ms", "b", 1_700_000_000, True), (None, "c", 1, True), ("x", "d", None, True), rows[0]]
    seen = {}
    for user, impid, time, click in rows:
        if user is not None and time is not None:
            time = time // 1000 if time >= 10**11 else time
            old = seen.get((user, impid), (time, False))
            seen[user, impid] = (min(old[0], time), old[1] or bool(click))
    shown, clicked = Counter(), Counter()
    for (user, _), (time, click) in seen.items():
        exposure = 1 + sum(t < time for (u, _), (t, _) in seen.items() if u == user)
        shown[exposure] += 1
        clicked[exposure] += click
    df = spark.createDataFrame(rows, "user string, impid string, timestamp long, label boolean").repartition(4)
    found = click_rate_by_exposure(df).collect()
    assert {(r.exposure, r.impressions, r.clicks) for r in found} == {(e, n, clicked[e]) for e, n in shown.items()}
    assert all(r.rate == r.clicks / r.impressions for r in found)


def test_models_are_compared_on_the_same_rows(spark, data_dir):
    rows = {r.model: r for r in evaluation.compare_models(spark, data_dir).collect()}
    assert set(rows) == {"stored", "fitted"}
    assert rows["stored"].rows == rows["fitted"].rows > 0 and rows["stored"].positives == rows["fitted"].positives
    assert all(r.tp + r.tn + r.fn + r.fp == r.rows and r.tp + r.fn == r.positives for r in rows.values())


def test_later_days_are_measured_once_each(spark, data_dir):
    found = evaluation.model_decay_by_day(spark, data_dir).collect()
    raw = prepare.raw_training(spark, data_dir).select("timestamp", "label").collect()
    day = lambda t: None if t is None else (t // 1000 if t >= 10**11 else t) // 86400
    days = Counter(day(r.timestamp) for r in raw)
    timed, held, last = sum(n for d, n in days.items() if d is not None), 0, None
    for last in sorted(d for d in days if d is not None):
        held += days[last]
        if held >= 0.75 * timed:
            break
    assert {r.epoch_day: r.rows for r in found} == {d: n for d, n in days.items() if d is None or d > last}
    assert {r.epoch_day: r.positives for r in found if r.positives} == {d: n for d, n in Counter(day(r.timestamp) for r in raw if r.label).items() if d is None or d > last}
    assert all(r.tp + r.tn + r.fn + r.fp == r.scored_rows <= r.rows for r in found)


def test_one_setting_is_chosen(spark, data_dir):
    found = evaluation.tune_click_model(spark, data_dir, slots=(5, 40), penalties=(0.1,)).collect()
    assert sorted((r.slots, r.penalty) for r in found) == [(5, 0.1), (40, 0.1)]
    assert len({r.rows for r in found}) == 1 and [r.auc for r in found if r.chosen] == [max(r.auc for r in found)]


def test_every_impression_is_predicted(spark, data_dir):
    found = evaluation.predict_every_impression(spark, data_dir)
    scoring = prepare.scoring_table(spark, data_dir)
    assert Counter(r.impid for r in found.select("impid").collect()) == Counter(r.impid for r in scoring.select("impid").collect())
    assert found.where("unseen > 0").count() > 0 and found.where("(probability > 0.5) <> (label = 'true')").count() == 0


def test_assembled_vectors_hold_price_and_one_slot_per_column(spark):
    values = ["x", "x", "x", "y", "y", "z"]
    rows = [(f"i{k}", float(k % 2), *[v if c == "os" else "only" for c in CATEGORY_COLUMNS], float(k % 2), 0.5) for k, v in enumerate(values)]
    df = spark.createDataFrame(rows, f"impid string, bidfloor double, {', '.join(f'{c} string' for c in CATEGORY_COLUMNS)}, label double, {WEIGHT_COLUMN} double")
    dictionary, layout = fitted_layout(df)
    found = {r.impid: (r.width, r.positions, r["values"]) for r in features.assemble_features(df, dictionary, layout).collect()}
    slot = {"x": [1], "y": [2], "z": []}
    assert found == {f"i{k}": (3, [0] * (k % 2) + slot[v], [1.0] * (k % 2 + len(slot[v]))) for k, v in enumerate(values)}


def test_false_positive_rate_keeps_every_slot_below_it(spark, data_dir):
    scores = {r.slot: r.p_value for r in training.chi_square_scores(spark, data_dir).collect()}
    found = {r.slot: r.p_value for r in training.select_features_fpr(spark, data_dir).collect()}
    assert found == pytest.approx({s: p for s, p in scores.items() if p < 0.05}) and 0 < len(found) < len(scores)


def test_scoring_works_after_a_query_was_observed(spark, data_dir):
    from pyspark.sql import Observation

    seen = Observation()
    spark.range(5).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 5}
    assert training.holdout_metrics(spark, data_dir, seed=3).first().tn > 0
