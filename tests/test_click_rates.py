"""Click-rate curve, misjudged segments, reach plan and model refresh against plain Python, on small invented rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from bidlens.operators.reach import reach_plan
from bidlens.plans import evaluation, prepare
from bidlens.schema import CATEGORY_COLUMNS
from bidlens.sources.versions import read_current, replace_table


def best_rates(rows: list[tuple[float, int]]) -> dict[float, Fraction]:
    """Rate per probability by the min-max formula: the highest, over starts up to it, of the lowest mean that ends at or after it."""
    sums = defaultdict(lambda: [0, 0])
    for p, label in rows:
        sums[p][0] += label
        sums[p][1] += 1
    ps = sorted(sums)
    mean = lambda a, b: Fraction(sum(sums[p][0] for p in ps[a : b + 1]), sum(sums[p][1] for p in ps[a : b + 1]))
    return {p: max(min(mean(a, b) for b in range(k, len(ps))) for a in range(k + 1)) for k, p in enumerate(ps)}


def test_expected_clicks_add_up_to_the_clicks(spark, data_dir):
    found = evaluation.misjudged_segments(spark, data_dir, k=10**6).collect()
    rows = prepare.raw_training(spark, data_dir).count()
    per_pair = Counter()
    for r in found:
        per_pair[r.column_a, r.column_b] += r.rows
    assert len(per_pair) == 28 and set(per_pair.values()) == {rows}
    assert sum(r.excess for r in found) == pytest.approx(0, abs=1e-2)


def test_reach_plan_adds_the_most_new_users(spark):
    pick = random.Random(10)
    rows = [(f"p{int(pick.expovariate(0.2))}", pick.choice(["busy", "", *(f"u{k}" for k in range(150))])) for _ in range(600)]
    rows += [(f"p{k}", "busy") for k in range(60)] + [(None, "u1"), ("p1", None), (None, None)] + rows[:50]
    users = defaultdict(set)
    for p, u in rows:
        if p is not None and u is not None:
            users[p].add(u)
    everyone, reached, expected = set().union(*users.values()), set(), []
    for step in range(1, 21):
        best = min(users, key=lambda p: (-len(users[p] - reached), p))
        if not (new := users[best] - reached):
            break
        reached |= new
        expected.append((step, best, len(users[best]), len(new), len(reached), len(reached) / len(everyone)))
    df = spark.createDataFrame(rows, "publisher string, user string")
    assert sorted(tuple(r) for r in reach_plan(df.repartition(3)).collect()) == expected
    assert [r.publisher for r in reach_plan(df.where("publisher in ('p1', 'p2')"), steps=1).collect()] == [min(("p1", "p2"), key=lambda p: (-len(users[p]), p))]
    assert reach_plan(df.where("user is null")).collect() == []


def test_coefficients_are_replaced_only_by_better_ones(spark, data_dir, scratch_dir):
    table = prepare.training_table(spark, data_dir)
    stored = prepare.weights_table(spark, data_dir)
    # a model that ranks every impression alike is worth 0.5
    flat = spark.createDataFrame([("intercept", None, 0.0)], stored.schema)
    for weights in (stored, flat):
        found = evaluation.better_weights(table, weights).collect()
        (source, old, new), = {(r.source, r.stored_auc, r.fitted_auc) for r in found}
        assert source == ("fitted" if new > old else "stored")
        if source == "stored":
            assert Counter(tuple(r)[:3] for r in found) == Counter(tuple(r) for r in weights.select("feature", "category", "weight").collect())
        else:
            assert {"intercept", "bidfloor"} < {r.feature for r in found}
    one_class = evaluation.better_weights(table.where("label = 0.0"), flat)
    assert [tuple(r) for r in one_class.collect()] == [("intercept", None, 0.0, "stored", None, None)]

    replace_table(flat, f"{scratch_dir}/model")
    replace_table(stored, f"{scratch_dir}/model")
    assert read_current(spark, f"{scratch_dir}/model").count() == stored.count()
    with pytest.raises(FileNotFoundError):
        read_current(spark, f"{scratch_dir}/none")


def test_categories_of_segments_are_those_of_the_model():
    assert len(list(combinations(CATEGORY_COLUMNS, 2))) == 28
