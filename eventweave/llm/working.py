"""Working tables of a job, written to the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventweave.session import new_run_dir


#: Texts differ much in length, so batches for Python are bounded by their size rather than their rows.
BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class WorkTables:
    """Tables that one run writes and reads again, so that a lost executor costs no earlier step.

    They lie in a new folder under ``spark.checkpoint.dir``. :meth:`drop` removes tables that the
    same run has written and needs no more.
    """

    def __init__(self, spark: SparkSession, job_name: str):
        self.spark = spark
        self.folder = new_run_dir(spark, job_name)
        self._written: set[str] = set()

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        before = self.spark.conf.get(_BATCH_SETTING)
        self.spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(_BATCH_SETTING, before)
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        for name in names:
            if name in self._written:
                path = hadoop.Path(f"{self.folder}/{name}")
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
                self._written.discard(name)
