"""Reading the staged input tables of a data folder (one Parquet table per name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Redistribute rows round-robin when the input arrives in fewer splits than there are cores.

    Parsing JSON bodies or running Arrow-batched Python is CPU-bound; a table
    stored as one small file would otherwise be processed by a single task.
    Inputs that already arrive in enough splits (large tables of many files)
    are returned unchanged, so no shuffle is added where it does not pay.
    """
    wanted = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= wanted:
        return df
    return df.repartition(wanted)
