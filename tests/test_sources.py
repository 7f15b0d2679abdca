"""Readers and writers: JSON-line rules, text casts, the extension loader, CSV output."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from bidlens.sources import files
from bidlens.sources.json_lines import parse_impression_lines, quarantine_lines, split_json_lines
from bidlens.sources.scoring_text import cast_scoring_text, invalid_number_text

# Made-up received lines for the test, covering the field rules and broken lines.
LINES = [
    (1, '{"impid":"a","timestamp":1704088800,"bidfloor":0.5,"size":[300,250],"label":true,"os":"iOS"}'),
    (2, '{"impid":"b","timestamp":"-12","bidfloor":"1.25","size":"300x250","label":"True","os":7}'),
    (3, '{"impid":"c","timestamp":1.5e9,"bidfloor":"n/a","size":[300,null],"label":1,"dealid":"x"}'),
    (4, '  {}  '),
    (5, '{"impid":"e","timestamp":" 12","bidfloor":2,"size":[],"label":false,"Impid":"ignored"}'),
    (6, '{"impid":"f","timestamp":null,"bidfloor":null,"size":[1.5,2],"label":null}'),
    (7, ''),
    (8, '   '),
    (9, 'null'),
    (10, '[]'),
    (11, '{"impid":"trunc'),
    (12, 'ok'),
    (13, '"text"'),
    (14, '{"impid":"g"} trailing'),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, "line_id bigint, line string")


def test_json_field_rules(lines):
    rows = {r.line_id: r for r in parse_impression_lines(lines).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6]
    a, b, c, empty, e, f = (rows[i] for i in (1, 2, 3, 4, 5, 6))
    assert (a.timestamp, a.bidfloor, a.size, a.label, a.os) == (1704088800, 0.5, [300, 250], "true", "iOS")
    assert (b.timestamp, b.bidfloor, b.size, b.label, b.os) == (-12, 1.25, None, "True", None)
    assert (c.timestamp, c.bidfloor, c.size, c.label) == (None, None, [300, None], None)
    assert all(empty[k] is None for k in empty.asDict() if k != "line_id")
    assert (e.impid, e.timestamp, e.bidfloor, e.size, e.label) == ("e", None, 2.0, [], "false")
    assert (f.timestamp, f.bidfloor, f.size, f.label) == (None, None, None, None)


def test_every_line_lands_once(lines):
    parsed = {r.line_id for r in parse_impression_lines(lines).collect()}
    quarantined = {r.line_id for r in quarantine_lines(lines).collect()}
    assert parsed.isdisjoint(quarantined)
    assert parsed | quarantined == {i for i, _ in LINES}
    assert quarantined == {7, 8, 9, 10, 11, 12, 13, 14}


def test_cast_scoring_text(spark):
    rows = [("a", " 17", "0,75", "[300, 250]", ""), ("b", "n/a", " NaN", "", "IAB1"), ("c", "", "1e2", None, " ")]
    df = spark.createDataFrame(rows, "impid string, timestamp string, bidfloor string, size string, interests string")
    got = {r.impid: r for r in cast_scoring_text(df).collect()}
    assert (got["a"].timestamp, got["a"].bidfloor, got["a"].size, got["a"].interests) == (17, None, "[300, 250]", None)
    assert got["b"].timestamp is None and math.isnan(got["b"].bidfloor) and got["b"].size is None
    assert (got["c"].timestamp, got["c"].bidfloor, got["c"].interests) == (None, 100.0, " ")
    bad = sorted((r.impid, r.column_name, r.raw_value) for r in invalid_number_text(df).collect())
    assert bad == [("a", "bidfloor", "0,75"), ("b", "timestamp", "n/a")]


def test_load_by_extension(spark, scratch_dir, lines):
    json_path = os.path.join(scratch_dir, "train.json")
    lines.select("line").write.text(json_path)
    loaded = files.load_table(spark, json_path)
    assert loaded.count() == 6 and "label" in loaded.columns
    csv_path = os.path.join(scratch_dir, "score.csv")
    text = spark.createDataFrame([("x", "1704088800", "0.5")], "impid string, timestamp string, bidfloor string")
    text.write.option("header", True).csv(csv_path)
    row = files.load_table(spark, csv_path).first()
    assert (row.impid, row.timestamp, row.bidfloor) == ("x", 1704088800, 0.5)
    with pytest.raises(ValueError):
        files.load_table(spark, os.path.join(scratch_dir, "rows.txt"))


def test_write_csv_refuses_existing_folder(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    df = spark.createDataFrame([("a", 1.0)], "k string, v double")
    files.write_csv(df, out)
    back = spark.read.option("header", True).csv(out)
    assert back.columns == ["k", "v"] and back.count() == 1
    with pytest.raises(Exception):
        files.write_csv(df, out)


def test_read_table(spark, data_dir):
    df = files.read_table(spark, data_dir, "train_impressions")
    assert df.where(F.col("impid").isNull()).count() == 0


def test_repeated_keys_and_near_misses_of_json_objects(spark):
    """Made-up lines: the last of repeated keys counts; text after an object, or looser syntax, makes no object."""
    good = {
        '{"impid":"a","impid":"b","bidfloor":1.5}': ("b", 1.5),
        '{"impid":"c","other":{"k":1,"k":2}}': ("c", None),
        '{"impid":{"k":1,"k":2},"bidfloor":2}': (None, 2.0),
        " {} ": (None, None),
    }
    bad = ['{"a":1},{"b":2}', '{"a":1}]x', '{"a":1} {"a":2}', '{"a":1},{"end of line":1}]', "{'a':1}", '{"bidfloor":NaN}', '[{"a":1}]', "{", "", "null"]
    df = spark.createDataFrame([(k, line) for k, line in enumerate([*good, *bad])], "line_id long, line string")
    parsed, quarantine = split_json_lines(df)
    assert {r.line_id: (r.impid, r.bidfloor) for r in parsed.collect()} == dict(enumerate(good.values()))
    assert {r.line for r in quarantine.collect()} == set(bad)
