"""File readers and writers for the jobs' inputs and outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidlens.sources.json_lines import parse_impression_lines, quarantine_lines
from bidlens.sources.scoring_text import cast_scoring_text

FORMATS = ("json", "csv")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_json_lines(spark: SparkSession, path: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed impressions from a JSON-lines file, parsed against the declared schema.

    Lines that are not JSON objects give no row; when ``quarantine_path`` is
    given they are written there (Parquet, columns ``line_id`` and ``line``),
    and the write fails if the folder exists.
    """
    lines = spark.read.text(path).select(F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line"))
    if quarantine_path is not None:
        quarantine_lines(lines).write.mode("errorifexists").parquet(quarantine_path)
    return parse_impression_lines(lines, keep=())


def read_csv(spark: SparkSession, path: str, header: bool = True, schema: T.StructType | None = None) -> DataFrame:
    """CSV text.  With a schema, columns are read as declared; otherwise every column is a string.

    No schema is inferred: inference reads the data twice and guesses types.
    """
    reader = spark.read.option("header", header).option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_scoring_csv(spark: SparkSession, path: str) -> DataFrame:
    """Unlabelled impressions from CSV text with a header, cast to the declared types.

    Columns are matched by their header names, so files with extra columns or
    another column order read correctly; every value is first read as text.
    """
    return cast_scoring_text(read_csv(spark, path, header=True))


def load_table(spark: SparkSession, path: str, format: str | None = None, quarantine_path: str | None = None) -> DataFrame:
    """Load impressions, choosing the reader from the text after the path's last dot.

    ``json`` reads JSON lines against the declared schema; ``csv`` reads text
    with a header and casts it to the declared types.  ``format`` overrides the
    extension; it is needed for folders and for typed ``parquet`` tables.  Any
    other extension is rejected.  Lines of a JSON file that are not one object
    go to ``quarantine_path``, if given.
    """
    fmt = format if format is not None else (path.rsplit(".", 1)[-1] if "." in path.rsplit("/", 1)[-1] else "")
    fmt = fmt.lower()
    if fmt == "json":
        return read_json_lines(spark, path, quarantine_path=quarantine_path)
    if fmt == "csv":
        return read_scoring_csv(spark, path)
    if fmt == "parquet" and format is not None:
        return spark.read.parquet(path)
    raise ValueError(f"cannot load {path!r}: expected a .json or .csv path, or format= one of json, csv, parquet")


def require_new_folder(spark: SparkSession, path: str) -> None:
    """Raise FileExistsError if ``path`` exists in its file system."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    if target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target):
        raise FileExistsError(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header into a new folder; fails if the folder exists.

    Every partition writes its own part file in parallel.
    """
    df.write.mode("errorifexists").option("header", True).csv(path)
