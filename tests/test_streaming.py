"""Streaming jobs: a stop and restart loses no row and writes none twice."""

from __future__ import annotations

import os
from datetime import timezone

from pyspark.sql import functions as F

from bidlens.operators.cleaning import clean_impressions
from bidlens.plans import prepare
from bidlens.schema import IMPRESSION_SCHEMA
from bidlens.sources.files import read_table
from bidlens.streaming import jobs as S
from bidlens.streaming.sinks import StreamPaths, append_files, read_upsert_log, stream_table, upsert_log


def _split_source(spark, data_dir, folder):
    """Write the labelled impressions as two files: the second arrives after a restart."""
    df = read_table(spark, data_dir, "train_impressions")
    first, second = df.randomSplit([0.5, 0.5], seed=3)
    first.coalesce(1).write.parquet(os.path.join(folder, "part1"))
    return df, second


def _add(second, folder):
    second.coalesce(1).write.parquet(os.path.join(folder, "part2"))


def test_clean_stream_restarts(spark, data_dir, scratch_dir):
    src = os.path.join(scratch_dir, "source")
    full, second = _split_source(spark, data_dir, src)
    paths = StreamPaths(os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "chk"))

    def run():
        stream = spark.readStream.schema(IMPRESSION_SCHEMA).option("recursiveFileLookup", "true").parquet(src)
        S._finish(append_files(S.clean_impressions_stream(stream), paths))

    run()
    _add(second, src)
    run()
    run()  # nothing new: nothing written
    got = spark.read.parquet(paths.output)
    expected = clean_impressions(full, bidfloor_fill=0.5)
    assert got.count() == full.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_running_counts_restart(spark, data_dir, scratch_dir):
    src = os.path.join(scratch_dir, "source")
    full, second = _split_source(spark, data_dir, src)
    paths = StreamPaths(os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "chk"))

    def run():
        stream = spark.readStream.schema(IMPRESSION_SCHEMA).option("recursiveFileLookup", "true").parquet(src)
        S._finish(upsert_log(S.period_label_counts_stream(stream), paths))

    run()
    _add(second, src)
    run()
    got = read_upsert_log(spark, paths.output, ["period", "label"], S.PERIOD_LABEL_SCHEMA)
    expected = S.period_label_counts_stream(full)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_dedupe_stream_restart(spark, data_dir, scratch_dir):
    src = os.path.join(scratch_dir, "source")
    full, second = _split_source(spark, data_dir, src)
    paths = StreamPaths(os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "chk"))

    def run():
        stream = spark.readStream.schema(IMPRESSION_SCHEMA).option("recursiveFileLookup", "true").parquet(src)
        S._finish(append_files(S.dedupe_stream(stream), paths))

    run()
    _add(second, src)
    run()
    got = spark.read.parquet(paths.output)
    assert got.count() == got.select("impid").distinct().count() == full.select("impid").distinct().count()
    assert got.exceptAll(full).count() == 0


def test_stream_of_single_table_file(spark, data_dir):
    df = stream_table(spark, f"{data_dir}/train_impressions.parquet", IMPRESSION_SCHEMA)
    assert df.isStreaming


def test_parse_stream_splits_every_line(spark, data_dir):
    parsed = S.streaming_parse_json_lines(spark, data_dir)
    lines = read_table(spark, data_dir, "train_json_lines")
    ids = parsed.select("line_id")
    assert ids.count() == ids.distinct().count()
    assert parsed.count() < lines.count()


def test_streaming_confusion_counts_sum(spark, data_dir):
    row = S.streaming_confusion_counts(spark, data_dir).first()
    total = read_table(spark, data_dir, "train_impressions").count()
    assert row.tp + row.tn + row.fn + row.fp == total


def test_watermarked_counts_account_for_every_line(spark, data_dir, scratch_dir):
    paths = S.StreamPaths(f"{scratch_dir}/hours", f"{scratch_dir}/state")
    counted = S.streaming_hourly_counts_watermark(spark, data_dir, paths).agg(F.sum("rows")).first()[0]
    arrivals = read_table(spark, data_dir, "train_json_lines").select("line_id", "received_at")
    parsed = prepare.parsed_json_training(spark, data_dir).where("timestamp is not null").join(arrivals, "line_id")
    lines = [(r.line_id, r.timestamp, r.received_at.replace(tzinfo=timezone.utc).timestamp()) for r in parsed.select("line_id", "timestamp", "received_at").collect()]
    aside = {i for i, at, received in lines if at > received + 300}
    assert aside and {r.line_id for r in S.read_implausible_times(spark, paths).collect()} == aside
    newest = max(at for i, at, _ in lines if i not in aside)
    still_open = sum(i not in aside and at - at % 3600 + 3600 > newest - 7200 for i, at, _ in lines)
    assert counted + len(aside) + still_open == len(lines)


def test_hourly_counts_equal_batch(spark, data_dir):
    streamed = S.streaming_hourly_counts(spark, data_dir)
    batch = S.hourly_counts_stream(read_table(spark, data_dir, "train_json_lines"))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_streamed_scores_equal_batch(spark, data_dir):
    streamed = S.streaming_score_impressions(spark, data_dir)
    batch = S.score_impressions_stream(read_table(spark, data_dir, "score_impressions"), read_table(spark, data_dir, "scoring_weights"))
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0
