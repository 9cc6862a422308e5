"""Raw inputs: submitted entries and delete requests, batch or stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sparkledger.schema import ENTRY_SCHEMA, REMOVAL_SCHEMA


def read_entries(spark: SparkSession, path: str) -> DataFrame:
    """Submitted entries with the declared all-text schema."""
    return spark.read.schema(ENTRY_SCHEMA).parquet(path)


def read_removals(spark: SparkSession, path: str) -> DataFrame:
    """Delete requests with the declared schema."""
    return spark.read.schema(REMOVAL_SCHEMA).parquet(path)


def stream_path(spark: SparkSession, path: str) -> str:
    """A file-stream source path for ``path``, which may be a folder or one file.

    The file source watches folders; a single file is addressed through a
    glob pattern that matches exactly that file.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        path = path.rstrip("/")
        return f"{path[:-1]}[{path[-1]}]"
    return path


def stream_rows(spark: SparkSession, schema: StructType, path: str, max_files: int | None = None) -> DataFrame:
    """Rows of a schema as a stream of Parquet files arriving at ``path``."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(spark, path))


def stream_entries(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Submitted entries as a stream of Parquet files arriving at ``path``."""
    return stream_rows(spark, ENTRY_SCHEMA, path, max_files)


def stream_removals(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Delete requests as a stream of Parquet files arriving at ``path``."""
    return stream_rows(spark, REMOVAL_SCHEMA, path, max_files)
