"""The merged impression table: same result for any order, division and repetition of the lines."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from bidlens.sources import merged_table as mt

SCHEMA = "line_id long, received_at timestamp_ntz, line string"


@pytest.fixture(scope="module")
def lines() -> list[tuple]:
    """Made-up lines: updates of the same impressions, ties in time, ids that differ in case or space, and bad ones."""
    pick, out = random.Random(1), []
    for k in range(300):
        at = dt.datetime(2026, 3, 1) + dt.timedelta(hours=pick.randrange(40))
        body = {"impid": pick.choice(["a", "A", "a ", "", "b", "c", None, *"defgh"]), "bidfloor": pick.choice([k / 4, None]), "user": f"u{k}"}
        out.append((k, at, pick.choice(["", "{", "null", "[1]"]) if k % 17 == 0 else json.dumps(body)))
    return out


def contents(spark, table: str) -> tuple:
    parts = [sorted((tuple(r) for r in mt.read_merged(spark, table, part).collect()), key=str) for part in (mt.IMPRESSIONS, mt.QUARANTINE, mt.WITHOUT_ID)]
    return tuple(map(tuple, map(lambda rows: map(str, rows), parts)))


def merged(spark, folder: str, runs: list[list[tuple]]) -> str:
    for run in runs:
        mt.merge_lines(spark, spark.createDataFrame(run, SCHEMA), folder)
    return folder


def test_table_holds_the_latest_line_of_each_impression(spark, lines, scratch_dir):
    table = merged(spark, f"{scratch_dir}/table", [lines])
    latest, bad, unnamed = {}, set(), set()
    for k, at, line in lines:
        if k % 17 == 0:
            bad.add(k)
        elif json.loads(line)["impid"] is None:
            unnamed.add(k)
        else:
            latest[json.loads(line)["impid"]] = max(latest.get(json.loads(line)["impid"], (at, -1, "")), (at, k, line))
    found = {r.impid: r for r in mt.read_merged(spark, table).collect()}
    assert {i: (r.received_at, r.line_id, r.bidfloor, r.user) for i, r in found.items()} == {
        i: (at, k, json.loads(line)["bidfloor"], json.loads(line)["user"]) for i, (at, k, line) in latest.items()
    }
    assert {r.line_id for r in mt.read_merged(spark, table, mt.QUARANTINE).collect()} == bad
    assert {r.line_id for r in mt.read_merged(spark, table, mt.WITHOUT_ID).collect()} == unnamed


def test_order_division_and_repeats_change_nothing(spark, lines, scratch_dir):
    shuffled = random.Random(2).sample(lines, len(lines))
    one = merged(spark, f"{scratch_dir}/one", [lines])
    many = merged(spark, f"{scratch_dir}/many", [shuffled[:90], shuffled[90:100], shuffled[100:], shuffled[50:120]])
    assert contents(spark, one) == contents(spark, many)
    assert len(mt.superseded_versions(spark, many)) == 3


def test_a_run_that_stops_halfway_changes_nothing(spark, lines, scratch_dir, monkeypatch):
    table = merged(spark, f"{scratch_dir}/table", [lines[:100]])
    before = contents(spark, table)
    with monkeypatch.context() as patch:
        patch.setattr(mt, "latest_per_impression", lambda rows: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            merged(spark, table, [lines[100:]])
    assert contents(spark, table) == before
    merged(spark, table, [lines[100:]])
    assert contents(spark, table) == contents(spark, merged(spark, f"{scratch_dir}/whole", [lines]))
    with pytest.raises(FileNotFoundError):
        mt.read_merged(spark, f"{scratch_dir}/none")
