"""Tables that are replaced as a whole: a folder of numbered versions, of which the newest complete one counts.

A version is complete once the part that is written last carries Spark's
``_SUCCESS`` marker, so readers see the table before a change or after it.
One writer may work at a time.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"version-(\d+)")


def version_folder(table: str, version: int) -> str:
    return f"{table.rstrip('/')}/version-{version:08d}"


def versions(spark: SparkSession, table: str, last_part: str) -> dict[int, bool]:
    """Numbers of the versions begun, and whether each is complete."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    root = path(table)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(root):
        return {}
    numbers = [int(m[1]) for s in files.listStatus(root) if (m := _VERSION.fullmatch(s.getPath().getName()))]
    return {n: files.exists(path(f"{version_folder(table, n)}/{last_part}/_SUCCESS")) for n in numbers}


def newest_complete(begun: dict[int, bool]) -> int | None:
    return max((v for v, complete in begun.items() if complete), default=None)


def replace_table(df: DataFrame, table: str, part: str = "rows") -> DataFrame:
    """Write ``df`` as the next version of a table with one part, and return it as readers see it."""
    folder = version_folder(table, max(versions(df.sparkSession, table, part), default=0) + 1)
    df.write.mode("errorifexists").parquet(f"{folder}/{part}")
    return df.sparkSession.read.parquet(f"{folder}/{part}")


def read_current(spark: SparkSession, table: str, part: str = "rows") -> DataFrame:
    """The newest complete version of a table written by :func:`replace_table`."""
    version = newest_complete(versions(spark, table, part))
    if version is None:
        raise FileNotFoundError(f"{table} has no complete version")
    return spark.read.parquet(f"{version_folder(table, version)}/{part}")
