"""Rules for broken JSON lines, missing prices, large dictionaries and estimated counts."""

from __future__ import annotations

import pytest

from bidlens.operators import indexing
from bidlens.operators.sketches import distinct_by, quantiles_by
from bidlens.sources.files import load_table, require_new_folder
from bidlens.sources.json_lines import is_json_object


def test_a_line_holds_exactly_one_object(spark):
    # deliberately broken lines, made up for the test
    lines = {'{"impid":"a"}': True, " {} ": True, '{"impid":"a"}{"impid":"b"}': False, '{"impid":"a"} }': False, '{"impid":"a"} x}': False, '{},"end"': False, "[]": False, "": False}
    df = spark.createDataFrame([(k,) for k in lines], "line string")
    assert {r.line: r.ok for r in df.select("line", is_json_object("line").alias("ok")).collect()} == lines


def test_quantile_column_is_named_value(spark):
    assert quantiles_by(spark.createDataFrame([("a", 1.0)], "k string, price double"), "k", "price").columns == ["k", "quantile", "value"]


def test_only_large_columns_are_shuffled(spark):
    rows = [(f"p{k % 50}", f"s{k % 3}") for k in range(500)]
    df = spark.createDataFrame(rows, "publisher string, os string")
    entries = [("publisher", f"p{k}", float(k), 10) for k in range(50)] + [("os", f"s{k}", float(k), 166) for k in range(3)]
    lookup = indexing.lookup_table(spark.createDataFrame(entries, "column_name string, value string, index double, rows long"), ["index"], rows_col="rows")
    outputs = {c: {"index": f"{c}_i"} for c in df.columns}
    split = indexing.join_entries(df, lookup, df.columns, outputs, "inner", 53, broadcast_rows=10)
    whole = indexing.join_entries(df, lookup, df.columns, outputs, "inner", 53)
    assert sorted(split.collect()) == sorted(whole.collect()) and split.count() == 500


def test_parquet_needs_a_stated_format_and_outputs_a_new_folder(spark, scratch_dir):
    with pytest.raises(ValueError):
        load_table(spark, "x.parquet")
    with pytest.raises(FileExistsError):
        require_new_folder(spark, scratch_dir)


def test_estimated_distinct_users_are_within_five_percent(spark):
    rows = [("small", f"u{i % 3}") for i in range(50)] + [("large", f"u{i}") for i in range(20_000)] + [("none", None), (None, "u"), ("blank", "")]
    got = {r.key: r.users for r in distinct_by(spark.createDataFrame(rows, "key string, user string"), "key", "user", out="users").collect()}
    assert (got["small"], got["none"], got["blank"]) == (3, 0, 1)
    assert abs(got["large"] - 20_000) <= 1_000 and None not in got
