"""A lasting impression table that received JSON lines are merged into, run after run.

The table is a folder of numbered versions.  Each run reads the newest one,
merges its lines in and writes the next; a version counts once its impressions
carry Spark's ``_SUCCESS`` marker, which is written last.  So readers see the
table before a run or after it, and a run that stops halfway changes nothing.
One run may write at a time.  Older versions stay where they are, for readers
that still use them; :func:`superseded_versions` names those that can go.

Beside the impressions, a version holds the lines that are not JSON objects and
the objects without an impression id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.session import materialize
from bidlens.sources.json_lines import parse_impression_lines, quarantine_lines
from bidlens.sources.versions import newest_complete, version_folder, versions

IMPRESSIONS = "impressions"
#: Lines that are not JSON objects: line_id, received_at, line.
QUARANTINE = "quarantine"
#: JSON objects without an impression id: line_id, received_at, line.
WITHOUT_ID = "without_id"


def current_version(spark: SparkSession, table: str) -> int | None:
    """Number of the newest complete version; None if there is none."""
    return newest_complete(versions(spark, table, IMPRESSIONS))


def superseded_versions(spark: SparkSession, table: str) -> list[str]:
    """Folders of the versions before the newest complete one, incomplete ones among them."""
    newest = current_version(spark, table)
    return [version_folder(table, v) for v in sorted(versions(spark, table, IMPRESSIONS)) if newest is not None and v < newest]


def read_merged(spark: SparkSession, table: str, part: str = IMPRESSIONS, version: int | None = None) -> DataFrame:
    """One part of the newest complete version, or of the given one."""
    version = current_version(spark, table) if version is None else version
    if version is None:
        raise FileNotFoundError(f"{table} has no complete version")
    return spark.read.parquet(f"{version_folder(table, version)}/{part}")


def latest_per_impression(rows: DataFrame) -> DataFrame:
    """One row per ``impid``: that with the latest ``received_at``, the highest ``line_id`` on a tie, taken whole."""
    newest = F.max_by(F.struct(*rows.columns), F.struct("received_at", "line_id")).alias("row")
    return rows.groupBy("impid").agg(newest).select("row.*")


def merge_lines(spark: SparkSession, lines: DataFrame, table: str) -> int:
    """Merge received lines ``line_id, received_at, line`` into ``table`` and return the number of the new version.

    The result depends neither on the order of the lines nor on how they are
    divided into runs, and merging lines again changes nothing.  Rows of the
    old version whose impression gets no new line are copied without a shuffle
    as long as Spark can broadcast the new ids.
    """
    begun = versions(spark, table, IMPRESSIONS)
    old, new = newest_complete(begun), max(begun, default=0) + 1
    folder = version_folder(table, new)
    lines = lines.select("line_id", "received_at", "line")

    parsed = parse_impression_lines(lines, keep=("line_id", "received_at", "line"))
    rejected = {QUARANTINE: quarantine_lines(lines), WITHOUT_ID: parsed.where("impid is null").select(lines.columns)}
    for part, rows in rejected.items():
        if old is not None:
            rows = rows.unionByName(read_merged(spark, table, part, old))
        rows.dropDuplicates(["line_id"]).write.mode("errorifexists").parquet(f"{folder}/{part}")

    merged = materialize(latest_per_impression(parsed.where("impid is not null").drop("line")), "delivery")
    if old is not None:
        before = read_merged(spark, table, IMPRESSIONS, old)
        ids = merged.select("impid")
        touched = before.join(ids, "impid", "left_semi").select(merged.columns)
        merged = before.join(ids, "impid", "left_anti").select(merged.columns).unionByName(latest_per_impression(merged.unionByName(touched)))
    merged.write.mode("errorifexists").parquet(f"{folder}/{IMPRESSIONS}")
    return new
