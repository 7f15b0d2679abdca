"""Operators on small tables built here, checked against hand-derived answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from bidlens.operators import cleaning, features, indexing, sampling, weighting
from bidlens.operators.model import fit_weighted_logistic
from bidlens.operators.reports import duplicate_keys


def test_most_common_and_impute(spark):
    df = spark.createDataFrame([(1.5,), (1.5,), (0.5,), (None,), (float("nan"),)], "bidfloor double")
    assert tuple(cleaning.most_common(df).first()) == (1.5, 2)
    filled = [r[0] for r in cleaning.impute_mode(df).collect()]
    assert filled == [1.5, 1.5, 0.5, 1.5, 1.5]


def test_most_common_ties_and_zero(spark):
    df = spark.createDataFrame([(2.0,), (2.0,), (1.0,), (1.0,), (0.0,), (-0.0,), (0.0,)], "bidfloor double")
    # 0.0 and -0.0 are one value with three rows.
    assert tuple(cleaning.most_common(df).first()) == (0.0, 3)
    tie = spark.createDataFrame([(2.0,), (2.0,), (1.0,), (1.0,), (None,), (None,), (None,)], "bidfloor double")
    assert tuple(cleaning.most_common(tie).first()) == (1.0, 2)


def test_most_common_empty(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "bidfloor double")
    assert tuple(cleaning.most_common(df).first()) == (None, 0)
    assert [r[0] for r in cleaning.impute_mode(df).collect()][0] is None


def test_class_balance_and_weights(spark):
    df = spark.createDataFrame([("a", True), ("b", False), ("c", False), ("d", None)], "impid string, label boolean")
    assert tuple(weighting.class_balance(df).first()) == (4, 3, 0.25)
    w = weighting.class_weights(df).orderBy("impid").select("classWeightCol").collect()
    assert [r[0] for r in w] == [0.75, 0.25, 0.25, 0.25]


def test_class_weights_one_class(spark):
    df = spark.createDataFrame([(1.0,), (1.0,)], "label double")
    assert [r.classWeightCol for r in weighting.class_weights(df).collect()] == [0.0, 0.0]


def test_keyed_holdout_is_stable(spark):
    df = spark.range(2000).select(F.concat(F.lit("id-"), F.col("id").cast("string")).alias("impid"))
    a = {r.impid: r.h for r in df.select("impid", sampling.keyed_holdout("impid").alias("h")).collect()}
    b = {r.impid: r.h for r in df.repartition(7).select("impid", sampling.keyed_holdout("impid").alias("h")).collect()}
    assert a == b
    share = sum(a.values()) / len(a)
    assert 0.07 < share < 0.13


def test_random_holdout_seeded(spark):
    df = spark.range(20000)
    a = df.select(sampling.random_holdout(0.1, 7).alias("h")).where("h").count()
    b = df.select(sampling.random_holdout(0.1, 7).alias("h")).where("h").count()
    c = df.select(sampling.random_holdout(0.1, 8).alias("h")).where("h").count()
    assert a == b and abs(a - 2000) <= 4 * math.sqrt(0.09 * 20000) + 1 and a != c


def test_dictionary_order(spark):
    df = spark.createDataFrame([("b",), ("a",), ("NA",), ("z",), ("z",)], "c string")
    d = indexing.fit_category_index(df, ["c"]).orderBy("index").collect()
    assert [(r.value, r["index"]) for r in d] == [("z", 0.0), ("NA", 1.0), ("a", 2.0), ("b", 3.0)]


def test_dictionary_numbering_spans_partitions(spark):
    # Many values over many partitions: numbers must be 0..k-1 per column, in order.
    df = spark.range(5000).select(
        (F.col("id") % 997).cast("string").alias("x"), (F.col("id") % 13).cast("string").alias("y")
    )
    d = indexing.fit_category_index(df.repartition(9), ["x", "y"])
    for col, k in (("x", 997), ("y", 13)):
        rows = d.where(F.col("column_name") == col).orderBy("index").collect()
        assert [r["index"] for r in rows] == [float(i) for i in range(k)]
        keys = [(-r.rows, r.value) for r in rows]
        assert keys == sorted(keys)


def test_apply_skips_unseen(spark):
    train = spark.createDataFrame([("a",), ("a",), ("b",)], "c string")
    d = indexing.fit_category_index(train, ["c"])
    new = spark.createDataFrame([("a",), ("zz",), (None,)], "c string")
    out = indexing.apply_category_index(new, d, ["c"]).collect()
    assert [(r.c, r.cIndex) for r in out] == [("a", 0.0)]


def test_sequential_and_joint_export(spark):
    df = spark.createDataFrame(
        [("1", "a", "x"), ("2", "a", "x"), ("3", "b", "y"), ("4", None, "y"), ("5", None, "y")], "id string, p string, q string"
    )
    seq = {r.id: r.qIndex for r in indexing.export_indexed(df, ["p", "q"], sequential=True).collect()}
    joint = {r.id: r.qIndex for r in indexing.export_indexed(df, ["p", "q"], sequential=False).collect()}
    assert seq == {"1": 0.0, "2": 0.0, "3": 1.0}
    assert joint == {"1": 1.0, "2": 1.0, "3": 0.0}


def test_one_hot_layout(spark):
    df = spark.createDataFrame([("r1", "a"), ("r2", "a"), ("r3", "b"), ("r4", "c")], "impid string, c string")
    d = indexing.fit_category_index(df, ["c"])
    layout = features.layout_from(indexing.dictionary_sizes(d), ["c"])
    rows = {r.impid: (r.width, r.hot_slot) for r in features.one_hot_rows(df, d, layout).collect()}
    assert rows == {"r1": (2, 0), "r2": (2, 0), "r3": (2, 1), "r4": (2, None)}
    slots = [tuple(r) for r in features.feature_slot_map(d, layout).orderBy("slot").collect()]
    assert slots == [(0, "bidfloor", None), (1, "c", "a"), (2, "c", "b")]


def test_chi_square_two_by_two(spark):
    rows = [("1", 1.0, 1.0)] * 30 + [("1", 1.0, 0.0)] * 10 + [("0", 1.0, 1.0)] * 10 + [("0", 1.0, 0.0)] * 30
    df = spark.createDataFrame(rows, "x string, bidfloor double, label double")
    positive = F.col("label") == 1.0
    d = indexing.fit_category_index(df, ["x"], positive=positive)
    layout = features.layout_from(indexing.dictionary_sizes(d), ["x"])
    scores = {r.slot: r for r in features.chi_square_scores(df, d, layout).collect()}
    assert scores[1].statistic == pytest.approx(20.0) and scores[1].dof == 1
    assert scores[1].p_value == pytest.approx(7.744e-6, rel=1e-3)
    # A single bidfloor value: no degree of freedom.
    assert (scores[0].statistic, scores[0].dof, scores[0].p_value) == (0.0, 0, 1.0)


def test_weighted_logistic_closed_form(spark):
    rows = [("site", "Night", 1.0)] * 30 + [("site", "Night", 0.0)] * 10 + [("app", "Night", 1.0)] * 10 + [("app", "Night", 0.0)] * 30
    df = spark.createDataFrame(rows, "appOrSite string, period string, label double").withColumn("bidfloor", F.lit(0.0))
    df = df.withColumn("classWeightCol", F.lit(1.0))
    terms = {"site": (F.col("appOrSite") == "site").cast("double")}
    coefs = {r.term: r.coefficient for r in fit_weighted_logistic(df, terms).collect()}
    assert coefs["intercept"] == pytest.approx(-math.log(3), abs=1e-4)
    assert coefs["site"] == pytest.approx(2 * math.log(3), abs=1e-4)


def test_duplicate_versions(spark):
    rows = [("a", 1.0, True), ("a", 1.0, True), ("b", float("nan"), None), ("b", float("nan"), None), ("b", 2.0, False), ("c", 1.0, True)]
    df = spark.createDataFrame(rows, "impid string, bidfloor double, label boolean")
    got = {r.impid: (r.copies, r.versions) for r in duplicate_keys(df).collect()}
    assert got == {"a": (2, 1), "b": (3, 2)}


@pytest.mark.parametrize("skip", [True, False])
def test_large_lookup_splits_hot_keys(spark, skip):
    # One value holds a third of the rows; the shuffle path must give the broadcast path's answer.
    rows = [("hot",)] * 300 + [(f"v{i % 200}",) for i in range(600)] + [(None,)] * 5
    train = spark.createDataFrame(rows, "c string")
    d = indexing.fit_category_index(train, ["c"])
    new = spark.createDataFrame(rows + [("unseen",)] * 3, "c string").withColumn("id", F.monotonically_increasing_id())
    small = indexing.apply_category_index(new, d, ["c"], skip_unseen=skip)
    large = indexing.apply_category_index(new, d, ["c"], skip_unseen=skip, broadcast_rows=0)
    a = sorted((r.id, r.cIndex) for r in small.collect())
    b = sorted((r.id, r.cIndex) for r in large.collect())
    assert a == b and len(a) == (900 if skip else 908)
    kept = indexing.keep_seen(new, d, ["c"], total_rows=10**9, broadcast_rows=0)
    assert kept.count() == 900


def test_click_model_rejects_one_class(spark):
    from bidlens.operators.model import fit_click_model

    cols = ["appOrSite", "exchange", "media", "os", "publisher", "size", "period", "interests"]
    rows = [tuple(f"{c}{i % 3}" for c in cols) + (0.5, 0.0, 1.0) for i in range(30)]
    schema = ", ".join(f"{c} string" for c in cols) + ", bidfloor double, label double, classWeightCol double"
    with pytest.raises(ValueError, match="single label class"):
        fit_click_model(spark.createDataFrame(rows, schema))
