"""The model jobs on the small tables: invariants that hold whatever the random split."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from bidlens import jobs
from bidlens.plans import export, prepare, training
from bidlens.session import checkpoint_root
from bidlens.sources.files import read_table

SEED = 11


def test_holdout_metrics_and_predictions_agree(spark, data_dir):
    metrics = training.holdout_metrics(spark, data_dir, seed=SEED).first()
    preds = training.holdout_predictions(spark, data_dir, seed=SEED)
    total = metrics.tp + metrics.tn + metrics.fn + metrics.fp
    assert total == preds.count()
    rows = prepare.raw_training(spark, data_dir).count()
    assert 0 < total <= rows * 0.2
    assert all(0.0 <= r.probability <= 1.0 for r in preds.collect())
    assert preds.where((F.col("probability") > 0.5) != (F.col("prediction") == 1.0)).count() == 0
    for v in (metrics.precision, metrics.recall):
        assert v is None or 0.0 <= v <= 1.0


def test_fit_click_model_shape(spark, data_dir):
    rows = training.fit_click_model(spark, data_dir, seed=SEED).collect()
    assert len(rows) <= 51
    slots = [r.slot for r in rows if r.feature != "intercept"]
    assert len(slots) == len(set(slots)) and all(s >= 0 for s in slots)
    keys = [(r.feature, r.category) for r in rows]
    assert len(keys) == len(set(keys)) and ("intercept", None) in keys


def test_class_weight_totals_equal(spark, data_dir):
    totals = [r.weight_total for r in training.class_weight_totals(spark, data_dir).collect()]
    assert len(totals) == 2 and totals[0] == pytest.approx(totals[1])


def test_train_and_predict_writes_csv(spark, data_dir, scratch_dir):
    train_path = os.path.join(scratch_dir, "train.json")
    read_table(spark, data_dir, "train_json_lines").select("line").write.text(train_path)
    score_path = os.path.join(scratch_dir, "score.csv")
    read_table(spark, data_dir, "score_impressions").write.option("header", True).csv(score_path)
    out = os.path.join(scratch_dir, "predictions")
    result = jobs.run_train_and_predict(spark, train_path, score_path, out, seed=SEED)
    written = spark.read.option("header", True).csv(out)
    assert written.columns == ["appOrSite", "bidfloor", "exchange", "interests", "media", "os", "publisher", "size", "period", "label"]
    assert written.count() == result.predictions.count() > 0
    assert {r.label for r in written.select("label").distinct().collect()} <= {"true", "false"}
    with pytest.raises(Exception):
        jobs.run_train_and_predict(spark, train_path, score_path, out, seed=SEED)


def test_scoring_job_and_cleaned_export_write_csv(spark, data_dir, scratch_dir):
    score_path, lines = os.path.join(scratch_dir, "score.csv"), os.path.join(scratch_dir, "train.json")
    read_table(spark, data_dir, "score_impressions").write.option("header", True).csv(score_path)
    read_table(spark, data_dir, "train_json_lines").select("line").write.text(lines)
    weights = f"{data_dir}/scoring_weights.parquet"
    for name, job in {
        "scored": lambda out: jobs.run_score_with_weights(spark, score_path, weights, out),
        "cleaned": lambda out: jobs.run_clean_then_export_indexed(spark, lines, out),
    }.items():
        out = os.path.join(scratch_dir, name)
        result = job(out)
        written = spark.read.option("header", True).csv(out)
        assert written.columns == result.columns and written.count() == result.count() > 0
        with pytest.raises(FileExistsError):
            job(out)


def test_export_job_matches_plan(spark, data_dir, scratch_dir):
    src = os.path.join(scratch_dir, "extract.csv")
    read_table(spark, data_dir, "export_rows").write.option("header", True).csv(src)
    out = os.path.join(scratch_dir, "indexed")
    jobs.run_export_indexed(spark, src, out)
    written = spark.read.option("header", True).csv(out)
    expected = export.export_indexed(spark, data_dir)
    assert written.columns == expected.columns and written.count() == expected.count()


def test_joint_and_sequential_keep_same_rows(spark, data_dir):
    a = export.export_indexed(spark, data_dir).select("impid").groupBy("impid").count()
    b = export.export_indexed_joint(spark, data_dir).select("impid").groupBy("impid").count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_holdout_calibration_covers_holdout(spark, data_dir):
    bands = training.holdout_calibration(spark, data_dir, seed=SEED).collect()
    preds = training.holdout_predictions(spark, data_dir, seed=SEED)
    assert sum(r.rows for r in bands) == preds.count()
    assert sum(r.clicks for r in bands) == preds.where("label = 1.0").count()
    assert all(0 <= r.band <= 9 and 0.0 <= r.mean_probability <= 1.0 for r in bands)


def test_command_line_export(spark, data_dir, scratch_dir):
    from bidlens.__main__ import main

    src = os.path.join(scratch_dir, "extract.csv")
    read_table(spark, data_dir, "export_rows").write.option("header", True).csv(src)
    out = os.path.join(scratch_dir, "indexed-joint")
    folder = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    main(["export-indexed", src, out, "--joint"])
    written = spark.read.option("header", True).csv(out)
    assert set(os.listdir(folder)) == before, "a finished job leaves no intermediate table"
    assert written.count() == export.export_indexed_joint(spark, data_dir).count()


def test_min_count_one_equals_full_dictionary(spark, data_dir):
    full = training.fit_category_index(spark, data_dir)
    bounded = training.fit_index_min_count(spark, data_dir, min_count=1)
    assert full.exceptAll(bounded).count() == 0 and bounded.exceptAll(full).count() == 0
    rare = training.fit_index_min_count(spark, data_dir, min_count=5)
    assert rare.where("rows < 5").count() == 0
    for col in {r.column_name for r in rare.select("column_name").distinct().collect()}:
        idx = sorted(r["index"] for r in rare.where(f"column_name = '{col}'").collect())
        assert idx == [float(i) for i in range(len(idx))]
