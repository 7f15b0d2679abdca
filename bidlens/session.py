"""Where the jobs keep intermediate tables: the cluster's shared checkpoint folder.

Jobs that must pin an intermediate result (so that two reads of it see the
same rows, or so that a lost executor does not force a long recomputation)
write it as a Parquet table under ``spark.checkpoint.dir``.  The folder is
read from the session; on a local master with no folder set, a fresh local
folder is created, which is only suitable for tests and single-machine runs.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import warnings
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARCHIVE = "bidlens_package.zip"
#: Paths of the intermediate tables written since the innermost open block of ``temporary_tables``.
_WRITTEN: ContextVar[list[str] | None] = ContextVar("written", default=None)
#: Where each intermediate table lies.
_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
#: The last tables that :func:`materialize_in_turn` wrote.
_IN_TURN: list[DataFrame] = []


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, from ``spark.checkpoint.dir``."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    master = spark.sparkContext.master
    if root:
        if not master.startswith("local") and _file_system(spark, root)[0].getScheme() == "file":
            warnings.warn(f"{CHECKPOINT_CONF} is {root}: every executor must see the same files there", stacklevel=2)
        return root.rstrip("/")
    if not master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that every executor can reach")
    root = tempfile.mkdtemp(prefix="bidlens-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def _file_system(spark: SparkSession, path: str) -> tuple:
    """Hadoop's file system for a path, and the path as it takes it."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), location


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the intermediate tables that :func:`materialize` writes inside the block when it ends.

    Write or collect results inside the block: tables that still depend on an
    intermediate one can't be read after it.
    """
    written: list[str] = []
    outer = _WRITTEN.set(written)
    try:
        yield
    finally:
        _WRITTEN.reset(outer)
        for path in written:
            files, location = _file_system(spark, path)
            files.delete(location, True)


@contextmanager
def _shuffle_files_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each query in the block as soon as it has ended."""
    before = spark.conf.get(_SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, before)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder for one intermediate table or stream."""
    return f"{checkpoint_root(spark)}/bidlens-{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    The result no longer depends on the lineage that produced it: rows keep
    their values across re-reads, and a lost executor re-reads files instead
    of recomputing the plan.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    if (written := _WRITTEN.get()) is not None:
        written.append(path)
    with _shuffle_files_removed(spark):
        df.write.parquet(path)
    return _read_back(spark, path)


def _read_back(spark: SparkSession, path: str) -> DataFrame:
    table = spark.read.parquet(path)
    _PATHS[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Remove the files of an intermediate table; nothing may read it any more."""
    path = _PATHS.pop(table)
    files, location = _file_system(table.sparkSession, path)
    files.delete(location, True)


def materialize_only(spark: SparkSession, name: str, make: Callable[[], DataFrame]) -> DataFrame:
    """Materialize what ``make`` returns, then remove the intermediate tables that it wrote on the way."""
    path = scratch_path(spark, name)
    if (written := _WRITTEN.get()) is not None:
        written.append(path)
    with temporary_tables(spark), _shuffle_files_removed(spark):
        make().write.parquet(path)
    return _read_back(spark, path)


def materialize_in_turn(spark: SparkSession, name: str, source: DataFrame, make: Callable[[], DataFrame]) -> DataFrame:
    """As :func:`materialize_only`, for steps that follow one another, each on the written result of the one before.

    Results of earlier steps are removed first, except those that ``source`` reads.
    """
    in_use = source.inputFiles()
    for table in list(_IN_TURN):
        if not any(_PATHS[table] in file for file in in_use):
            _IN_TURN.remove(table)
            discard(table)
    result = materialize_only(spark, name, make)
    _IN_TURN.append(result)
    return result


def share_package(spark: SparkSession) -> None:
    """Send this package to the executors once per session, so that their Python workers can import it."""
    context = spark.sparkContext
    package = Path(__file__).resolve().parent
    if any(str(name).endswith(_ARCHIVE) for name in context._python_includes):
        return
    archive = os.path.join(tempfile.mkdtemp(prefix="bidlens-package-"), _ARCHIVE)
    with zipfile.ZipFile(archive, "w") as out:
        for file in package.rglob("*.py"):
            out.write(file, file.relative_to(package.parent))
    context.addPyFile(archive)
