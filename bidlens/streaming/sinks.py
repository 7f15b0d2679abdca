"""Stream sources and sinks that survive restarts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from bidlens.session import scratch_path

BATCH_COLUMN = "batch_id"


def _glob_path(path: str) -> str:
    """A glob that names exactly ``path``, so a single file can be streamed like a folder."""
    head, _, name = path.rstrip("/").rpartition("/")
    if any(ch in name for ch in "*?[{"):
        return path
    return f"{head}/{{{name}}}" if head else f"{{{name}}}"


def stream_table(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file or folder read as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_glob_path(path))


@dataclass(frozen=True)
class StreamPaths:
    """Output and checkpoint folders of one streaming job."""

    output: str
    checkpoint: str

    @staticmethod
    def fresh(spark: SparkSession, name: str) -> StreamPaths:
        base = scratch_path(spark, f"stream-{name}")
        return StreamPaths(f"{base}/output", f"{base}/checkpoint")

    def beside(self, name: str) -> StreamPaths:
        """Folders next to these, for a side table of the same job."""
        return StreamPaths(f"{self.output}-{name}", f"{self.checkpoint}-{name}")


def _start(writer, available_now: bool, name: str | None) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def append_files(df: DataFrame, paths: StreamPaths, available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Append every row to a Parquet folder through the file sink (exactly once per batch)."""
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", paths.checkpoint)
    return _start(writer.option("path", paths.output), available_now, name)


def _write_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{path}/{BATCH_COLUMN}={batch_id}"
        )

    return write


def upsert_log(
    df: DataFrame, paths: StreamPaths, output_mode: str = "update", available_now: bool = True, name: str | None = None
) -> StreamingQuery:
    """Write each micro-batch's updated rows to its own folder; a replayed batch overwrites its folder."""
    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(_write_batch(paths.output))
    )
    return _start(writer, available_now, name)


def read_upsert_log(spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """The newest row of every key in an upsert log (an empty table if nothing was written)."""
    try:
        log = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    if not keys:
        newest = log.orderBy(F.col(BATCH_COLUMN).desc()).limit(1)
        return newest.select(*schema.fieldNames())
    latest = Window.partitionBy(*keys).orderBy(F.col(BATCH_COLUMN).desc())
    newest = log.withColumn("_n", F.row_number().over(latest)).where(F.col("_n") == 1)
    return newest.select(*schema.fieldNames())


def split_batches(path: str):
    """A ``foreachBatch`` writer for two outputs: ``path/parsed`` and ``path/quarantine``."""

    def write(batch: DataFrame, batch_id: int, parse, quarantine) -> None:
        batch = batch.persist()
        try:
            for name, out in (("parsed", parse(batch)), ("quarantine", quarantine(batch))):
                out.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
                    f"{path}/{name}/{BATCH_COLUMN}={batch_id}"
                )
        finally:
            batch.unpersist()

    return write
