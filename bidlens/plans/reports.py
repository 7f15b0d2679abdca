"""Traffic, label, data-quality and approximate reports over the impression tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions.expressions import (
    epoch_day,
    epoch_seconds_ntz,
    label_flag,
    normalize_interests,
    size_key,
    utc_hour,
    valid_double,
)
from bidlens.operators import reports as R
from bidlens.operators import sketches as K
from bidlens.operators.cleaning import fill_categories
from bidlens.operators.reach import reach_plan
from bidlens.plans import prepare
from bidlens.schema import CATEGORY_COLUMNS, MISSING_CATEGORY
from bidlens.sources.json_lines import parse_impression_lines
from bidlens.sources.scoring_text import invalid_number_text

# Lines received more than this many seconds after their event time are late.
LATE_AFTER_SECONDS = 3600


def positive_rate_by_period_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click rate by period of day and operating system (missing values as NA)."""
    cleaned = fill_categories(prepare.cleaned_training(spark, data_dir))
    return R.rate_by(cleaned, ["period", "os"], label_flag("label"))


def positive_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, clicks and click rate for every value of every category column."""
    table = prepare.training_table(spark, data_dir)
    return R.rate_by_category(table, CATEGORY_COLUMNS, F.col("label") == 1.0)


def interest_code_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and clicks per top-level interest code."""
    raw = prepare.raw_training(spark, data_dir)
    codes = raw.select(
        F.explode(R.interest_codes(normalize_interests("interests"))).alias("code"), label_flag("label").alias("_pos")
    )
    return codes.groupBy("code").agg(F.count(F.lit(1)).alias("rows"), F.count_if("_pos").alias("positives"))


def top_interest_combinations(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The most frequent normalised interest lists with their clicks."""
    raw = prepare.raw_training(spark, data_dir)
    counts = raw.groupBy(normalize_interests("interests").alias("interests")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(label_flag("label")).alias("positives")
    )
    return R.top_by_rows(counts, "interests", k).select("interests", "rows", "positives", "rank")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the raw labelled impressions."""
    return R.null_profile(prepare.raw_training(spark, data_dir))


def duplicate_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impression ids held by several rows, with copies and distinct versions."""
    return R.duplicate_keys(prepare.raw_training(spark, data_dir), "impid")


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions and clicks per UTC hour of day and exchange."""
    raw = prepare.raw_training(spark, data_dir)
    return raw.groupBy(utc_hour("timestamp").alias("hour"), "exchange").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(label_flag("label")).alias("positives")
    )


def daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions, clicks and mean floor price per UTC day."""
    raw = prepare.raw_training(spark, data_dir)
    b = F.col("bidfloor")
    return raw.groupBy(epoch_day("timestamp").alias("epoch_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(label_flag("label")).alias("positives"),
        F.avg(F.when(valid_double(b), b)).alias("mean_bidfloor"),
    )


def bidfloor_stats_by_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floor price profile per exchange."""
    return R.bidfloor_profile(prepare.raw_training(spark, data_dir), "exchange")


def publisher_leaderboard(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The publishers with the most impressions: rank, rows, clicks, click rate and share."""
    raw = prepare.raw_training(spark, data_dir)
    total = raw.agg(F.count(F.lit(1)).cast("double").alias("n")).select("n").scalar()
    counts = raw.where(F.col("publisher").isNotNull()).groupBy("publisher").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(label_flag("label")).alias("positives")
    )
    top = R.top_by_rows(counts, "publisher", k)
    return top.select("publisher", "rank", "rows", "positives", R._rate(), (F.col("rows") / total).alias("share"))


def publisher_daily_click_rate(spark: SparkSession, data_dir: str, min_rows: int = 1) -> DataFrame:
    """Impressions, clicks and click rate per publisher and UTC day, to spot publishers whose rate moves.

    Days with fewer than ``min_rows`` impressions for a publisher are left out.
    """
    raw = prepare.raw_training(spark, data_dir).where(F.col("publisher").isNotNull() & F.col("timestamp").isNotNull())
    counts = R.rate_by(raw, ["publisher", epoch_day("timestamp").alias("epoch_day")], label_flag("label"))
    return counts.where(F.col("rows") >= min_rows)


def os_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw operating-system spellings, the cleaned value each becomes, and row counts."""
    raw = prepare.raw_training(spark, data_dir)
    return raw.groupBy(F.col("os").alias("raw_os")).agg(F.count(F.lit(1)).alias("rows")).select(
        "raw_os", F.coalesce(F.lower("raw_os"), F.lit(MISSING_CATEGORY)).alias("clean_os"), "rows"
    )


def size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions and clicks per rendered ad size."""
    raw = prepare.raw_training(spark, data_dir)
    return raw.groupBy(size_key("size").alias("size")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(label_flag("label")).alias("positives")
    )


def training_scoring_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of every category value in the cleaned training and scoring impressions."""
    return R.share_drift(prepare.training_table(spark, data_dir), prepare.scoring_table(spark, data_dir), CATEGORY_COLUMNS)


def timestamp_range_by_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw event-time range and missing timestamps per exchange."""
    raw = prepare.raw_training(spark, data_dir)
    return raw.groupBy("exchange").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("timestamp").isNull()).alias("null_timestamps"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
    )


def scoring_text_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled impressions whose timestamp or floor price text is not a number."""
    return invalid_number_text(prepare.raw_scoring_text(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per arrival day: received lines with an event time, and those that arrived late."""
    parsed = parse_impression_lines(prepare.json_lines(spark, data_dir), keep=("line_id", "received_at"))
    timed = parsed.where(F.col("timestamp").isNotNull())
    delay = epoch_seconds_ntz("received_at") - F.col("timestamp").cast("decimal(38,6)")
    return timed.groupBy(F.col("received_at").cast("date").alias("received_day")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(delay > late_after).alias("late_lines")
    )


def approx_bidfloor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate floor price quantiles per exchange."""
    return K.quantiles_by(prepare.raw_training(spark, data_dir), "exchange", "bidfloor")


def approx_distinct_users_by_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per publisher."""
    return K.distinct_by(prepare.raw_training(spark, data_dir), "publisher", "user", out="users")


def approx_top_publishers(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The publishers with the most impressions and their counts."""
    return K.heavy_hitters(prepare.raw_training(spark, data_dir), "publisher", k)


def approx_category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct values of every text column of the raw labelled impressions."""
    raw = prepare.raw_training(spark, data_dir)
    text = [f.name for f in raw.schema.fields if f.dataType.simpleString() == "string"]
    return K.column_cardinality(raw, text)


def click_rate_by_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click rate by how many impressions a user had seen before."""
    return R.click_rate_by_exposure(prepare.raw_training(spark, data_dir))


def publisher_reach_plan(spark: SparkSession, data_dir: str, steps: int = 20) -> DataFrame:
    """Publishers chosen one after another so that each adds the most users not yet reached."""
    return reach_plan(prepare.raw_training(spark, data_dir), steps)
