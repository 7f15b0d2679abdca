"""Streaming jobs over the impression tables.

Each ``*_stream`` function builds the streaming transformation; each job of
``(spark, data_dir)`` runs it once over everything available (``availableNow``)
into fresh output and checkpoint folders under the cluster's checkpoint
folder, and returns the output as a table.  Running the same transformation
again with the same ``StreamPaths`` continues from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidlens.functions.expressions import (
    day_period,
    epoch_seconds_ntz,
    hour_window_start,
    label_flag,
    label_to_double,
    utc_hour,
)
from bidlens.operators.cleaning import clean_impressions, fill_categories
from bidlens.operators.metrics import confusion_counts
from bidlens.operators.scoring import score_with_weights
from bidlens.plans import prepare
from bidlens.schema import IMPRESSION_SCHEMA, MISSING_CATEGORY, SCORING_TEXT_SCHEMA
from bidlens.sources.json_lines import parse_impression_lines, quarantine_lines
from bidlens.sources.scoring_text import cast_scoring_text
from bidlens.streaming.sinks import StreamPaths, append_files, read_upsert_log, split_batches, stream_table, upsert_log

# Floor price for missing values in a stream, which cannot know the whole table's mode.
STREAM_BIDFLOOR_FILL = 0.5
# Lines more than this late behind the newest event time are dropped by the watermarked count.
WATERMARK_DELAY = "2 hours"
# Event times more than this many seconds after their arrival are clock or unit errors.
FUTURE_TOLERANCE_SECONDS = 300

JSON_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("line", T.StringType()),
    ]
)


def _path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def _finish(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


# Cleaning -------------------------------------------------------------------


def clean_impressions_stream(stream: DataFrame, bidfloor_fill: float = STREAM_BIDFLOOR_FILL) -> DataFrame:
    """Cleaned impressions; missing floor prices take a fixed fill value."""
    return clean_impressions(stream, bidfloor_fill=bidfloor_fill)


def streaming_clean_impressions(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Labelled impressions cleaned as they arrive and appended to a cleaned table."""
    paths = paths or StreamPaths.fresh(spark, "clean")
    source = stream_table(spark, _path(data_dir, prepare.TRAIN), IMPRESSION_SCHEMA)
    _finish(append_files(clean_impressions_stream(source), paths))
    return spark.read.parquet(paths.output)


# JSON lines -----------------------------------------------------------------


def streaming_parse_json_lines(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Received JSON lines parsed as they arrive; non-object lines go to a quarantine table."""
    paths = paths or StreamPaths.fresh(spark, "parse")
    source = stream_table(spark, _path(data_dir, prepare.JSON_LINES), JSON_LINES_SCHEMA)
    write = split_batches(paths.output)
    query = (
        source.writeStream.option("checkpointLocation", paths.checkpoint)
        .foreachBatch(lambda batch, batch_id: write(batch, batch_id, parse_impression_lines, quarantine_lines))
        .trigger(availableNow=True)
        .start()
    )
    _finish(query)
    return read_parsed(spark, paths)


def read_parsed(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Parsed rows written by the JSON-lines stream."""
    return spark.read.parquet(f"{paths.output}/parsed").drop("batch_id")


def read_quarantine(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Quarantined lines written by the JSON-lines stream."""
    return spark.read.parquet(f"{paths.output}/quarantine").drop("batch_id")


# Running counts -------------------------------------------------------------


PERIOD_LABEL_SCHEMA = T.StructType(
    [T.StructField("period", T.StringType()), T.StructField("label", T.DoubleType()), T.StructField("rows", T.LongType())]
)


def period_label_counts_stream(stream: DataFrame) -> DataFrame:
    """Running row counts per period of day (NA when unknown) and numeric label."""
    period = F.coalesce(day_period(utc_hour(F.col("timestamp"))), F.lit(MISSING_CATEGORY)).alias("period")
    return stream.groupBy(period, label_to_double("label").alias("label")).agg(F.count(F.lit(1)).alias("rows"))


def streaming_period_label_counts(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Running counts of labelled impressions per period of day and label."""
    paths = paths or StreamPaths.fresh(spark, "period-label")
    source = stream_table(spark, _path(data_dir, prepare.TRAIN), IMPRESSION_SCHEMA)
    _finish(upsert_log(period_label_counts_stream(source), paths))
    return read_upsert_log(spark, paths.output, ["period", "label"], PERIOD_LABEL_SCHEMA)


HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.LongType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("positives", T.LongType()),
    ]
)


def _parsed_lines(source: DataFrame) -> DataFrame:
    return parse_impression_lines(source, keep=("line_id", "received_at"))


def hourly_counts_stream(lines: DataFrame) -> DataFrame:
    """Running event-time hourly impressions and clicks per exchange; late lines still count."""
    parsed = _parsed_lines(lines).where(F.col("timestamp").isNotNull())
    return parsed.groupBy(hour_window_start("timestamp").alias("window_start"), "exchange").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(label_flag("label")).alias("positives")
    )


def streaming_hourly_counts(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Event-time hourly impressions and clicks per exchange over received JSON lines."""
    paths = paths or StreamPaths.fresh(spark, "hourly")
    source = stream_table(spark, _path(data_dir, prepare.JSON_LINES), JSON_LINES_SCHEMA)
    _finish(upsert_log(hourly_counts_stream(source), paths))
    return read_upsert_log(spark, paths.output, ["window_start", "exchange"], HOURLY_SCHEMA)


def _plausible_time() -> Column:
    return F.col("timestamp") <= epoch_seconds_ntz("received_at") + FUTURE_TOLERANCE_SECONDS


def implausible_times_stream(lines: DataFrame) -> DataFrame:
    """``line_id, received_at, timestamp`` of lines whose event time is later than their arrival, beyond the tolerance."""
    return _parsed_lines(lines).where(~_plausible_time()).select("line_id", "received_at", "timestamp")


def hourly_counts_watermark_stream(lines: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Hourly counts per exchange that close each hour once the watermark passes it.

    Event times later than their own arrival (beyond a small tolerance) are
    unit or clock errors, such as milliseconds sent as seconds; they would move
    the watermark to the far future, so they are not counted here;
    :func:`implausible_times_stream` has them.
    """
    parsed = _parsed_lines(lines).where(F.col("timestamp").isNotNull())
    plausible = parsed.where(_plausible_time())
    timed = plausible.withColumn("event_time", F.timestamp_seconds("timestamp"))
    counts = (
        timed.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", "1 hour").alias("w"), "exchange")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(label_flag("label")).alias("positives"))
    )
    return counts.select(
        F.unix_seconds(F.col("w.start")).alias("window_start"), "exchange", "rows", "positives"
    )


def streaming_hourly_counts_watermark(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Hourly impressions and clicks per exchange, closed after a two-hour watermark.

    Hours that are still open when the input ends are absent.  Lines with an
    implausible event time go to a side table, see :func:`read_implausible_times`.
    """
    paths = paths or StreamPaths.fresh(spark, "hourly-watermark")
    source = stream_table(spark, _path(data_dir, prepare.JSON_LINES), JSON_LINES_SCHEMA)
    _finish(append_files(implausible_times_stream(source), paths.beside("implausible")))
    _finish(append_files(hourly_counts_watermark_stream(source), paths))
    return spark.read.parquet(paths.output)


def read_implausible_times(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Lines that the watermarked count set aside for their event time."""
    return spark.read.parquet(paths.beside("implausible").output)


# Scoring ----------------------------------------------------------------------


def score_impressions_stream(stream_text: DataFrame, weights: DataFrame, bidfloor_fill: float = STREAM_BIDFLOOR_FILL) -> DataFrame:
    """Unlabelled impression text cleaned and scored with fixed stored coefficients."""
    cleaned = fill_categories(clean_impressions(cast_scoring_text(stream_text), bidfloor_fill=bidfloor_fill))
    return score_with_weights(cleaned, weights).select("impid", "probability", "prediction")


def streaming_score_impressions(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Predictions for unlabelled impressions, appended as they arrive."""
    paths = paths or StreamPaths.fresh(spark, "score")
    source = stream_table(spark, _path(data_dir, prepare.SCORE), SCORING_TEXT_SCHEMA)
    _finish(append_files(score_impressions_stream(source, prepare.weights_table(spark, data_dir)), paths))
    return spark.read.parquet(paths.output)


CONFUSION_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in ("tp", "tn", "fn", "fp")])


def confusion_counts_stream(stream: DataFrame, weights: DataFrame, bidfloor_fill: float = STREAM_BIDFLOOR_FILL) -> DataFrame:
    """Running confusion counts of stored coefficients against the labels."""
    cleaned = fill_categories(clean_impressions(stream, bidfloor_fill=bidfloor_fill))
    scored = score_with_weights(cleaned, weights).withColumn("label", label_to_double("label"))
    return confusion_counts(scored)


def streaming_confusion_counts(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Running confusion counts as labelled impressions arrive."""
    paths = paths or StreamPaths.fresh(spark, "confusion")
    source = stream_table(spark, _path(data_dir, prepare.TRAIN), IMPRESSION_SCHEMA)
    _finish(upsert_log(confusion_counts_stream(source, prepare.weights_table(spark, data_dir)), paths, output_mode="complete"))
    return read_upsert_log(spark, paths.output, [], CONFUSION_SCHEMA)


# Deduplication ----------------------------------------------------------------


def dedupe_stream(stream: DataFrame, key: str = "impid") -> DataFrame:
    """The first delivery of every key; later deliveries are dropped (the keys seen are kept as state)."""
    return stream.dropDuplicates([key])


def streaming_dedupe_impressions(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """One row per impression id from the labelled impression stream."""
    paths = paths or StreamPaths.fresh(spark, "dedupe")
    source = stream_table(spark, _path(data_dir, prepare.TRAIN), IMPRESSION_SCHEMA)
    _finish(append_files(dedupe_stream(source), paths))
    return spark.read.parquet(paths.output)
