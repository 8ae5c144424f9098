"""Streaming sources: the drop area and the message log.

* An arrival log of the drop area (``file_path``, ``arrived_at``, ``body``)
  stored as Parquet files; every new Parquet file is a new set of arrivals.
  (Files of a watched folder come from :mod:`eventweave.sources.drop_folder`.)
* The message log (``message_id``, ``published_at``, ``source_file``,
  ``value``) stored as Parquet files.

Every source records what it has taken in the query's checkpoint, so a
restarted query takes each file or message exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, types as T

ARRIVAL_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("value", T.StringType()),
])


PARTITIONED_LOG_SCHEMA = T.StructType([
    T.StructField("log_offset", T.LongType()),
    T.StructField("log_partition", T.LongType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("value", T.StringType()),
])


def _parquet_stream(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str | None,
                    max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isDirectory())


def table_stream(spark: SparkSession, table_path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a Parquet table given as a folder, or as a single file inside a folder."""
    if _is_folder(spark, table_path):
        return _parquet_stream(spark, table_path, schema, None, max_files_per_trigger)
    parent, name = table_path.rstrip("/").rsplit("/", 1)
    return _parquet_stream(spark, parent, schema, name, max_files_per_trigger)


def arrival_log_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Arrivals of the drop area from an arrival log folder."""
    return _parquet_stream(spark, folder, ARRIVAL_SCHEMA, file_glob, max_files_per_trigger)


def message_log_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages from a message log folder."""
    return _parquet_stream(spark, folder, MESSAGE_SCHEMA, file_glob, max_files_per_trigger)
