"""Idempotent sinks for ``foreachBatch``.

A micro-batch can be replayed after a failure (its output written, its commit
not yet recorded). Every sink here is written so that a replay leaves the same
table: each batch writes only its own ``batch_id`` partition with dynamic
partition overwrite, or recomputes derived partitions from committed data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

BATCH = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int, sort_cols: list[str] | None = None) -> None:
    """Write one micro-batch as partition ``batch_id`` of a table, replacing it on replay."""
    out = df.withColumn(BATCH, F.lit(batch_id).cast("long"))
    if sort_cols:
        out = out.sortWithinPartitions(*sort_cols)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH).parquet(path))


def write_whole(spark: SparkSession, path: str, batch_id: int, write: Callable[[str], None]) -> None:
    """Have ``write`` fill a hidden folder, then make it partition ``batch_id`` of a table in one step.

    For tables that other streams follow: they never see a part of a batch. A batch that is there stays as it is.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs.Path
    hidden, final = f"{path.rstrip('/')}/_writing-{batch_id}", hadoop(f"{path.rstrip('/')}/{BATCH}={batch_id}")
    store = final.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(final):
        write(hidden)
        if not store.rename(hadoop(hidden), final):
            raise OSError(f"could not move {hidden} to {final}")


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """All rows written by :func:`write_batch` (without the batch column)."""
    with_batch = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])
    return spark.read.schema(with_batch).parquet(path).drop(BATCH)


def run_to_completion(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
