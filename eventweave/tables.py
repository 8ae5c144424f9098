"""Where staged and modelled tables live, and how they are replaced.

Two layouts, both plain Parquet on a shared file system:

* Snapshot tables (deltas, the organization snapshot, model tables) are written
  as a new version folder each time. A version becomes current only when its
  write has committed (Spark's ``_SUCCESS`` marker), so a failed rebuild leaves
  the previous contents in place and readers never see a half-written table.
* Master (history) tables are partitioned by the day of their upsert key. An
  upsert recomputes only the partitions the delta touches and swaps them in
  with dynamic partition overwrite at job commit; other partitions keep their
  files.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
COMPRESSION = "zstd"  # ids and addresses hardly shrink with the default


def clustered(df: DataFrame, partition_col: str, order_cols: list[str] | None = None, dealt: bool = False) -> DataFrame:
    """Prepare rows for a partitioned write.

    The rebalance hint lets adaptive execution size the write tasks from the
    measured shuffle: a large partition value is split across several tasks,
    small ones are merged, so files are neither tiny nor huge. Rows are sorted
    by partition value and ``order_cols`` inside each task, which keeps Parquet
    min/max statistics tight on the key. Rows already ``dealt`` to tasks by
    partition value are only sorted.
    """
    return (df if dealt else df.hint("rebalance", partition_col)).sortWithinPartitions(
        F.col(partition_col), *[F.col(c) for c in (order_cols or [])])


def replace_partitions(df: DataFrame, path: str, partition_col: str, order_cols: list[str] | None = None,
                       dealt: bool = False) -> None:
    """Replace exactly the partitions of the table at ``path`` that ``df`` has rows for.

    ``df`` may read the partitions it replaces: Spark writes the new files to
    a staging folder and swaps the partitions only when the job commits, so a
    failed job leaves the table as it was; other partitions keep their files.
    """
    (clustered(df, partition_col, order_cols, dealt).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION).partitionBy(partition_col).parquet(path))


class TableStore:
    """Tables of one warehouse root, addressed by namespace and table name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system -----------------------------------------------------
    def _path(self, location: str):
        jvm = self.spark._jvm
        return jvm.org.apache.hadoop.fs.Path(location)

    def _fs(self, location: str):
        conf = self.spark._jsc.hadoopConfiguration()
        return self._path(location).getFileSystem(conf)

    def _exists(self, location: str) -> bool:
        return bool(self._fs(location).exists(self._path(location)))

    def _children(self, location: str) -> list[str]:
        if not self._exists(location):
            return []
        return sorted(s.getPath().getName() for s in self._fs(location).listStatus(self._path(location)))

    def location(self, namespace: str, table: str) -> str:
        return f"{self.root}/{namespace}/{table}"

    # -- snapshot tables -------------------------------------------------
    def current_version(self, namespace: str, table: str) -> str | None:
        """Folder of the newest committed version, or None when the table is absent."""
        base = self.location(namespace, table)
        for name in reversed(self._children(base)):
            if name.startswith("v=") and self._exists(f"{base}/{name}/_SUCCESS"):
                return f"{base}/{name}"
        return None

    def exists(self, namespace: str, table: str) -> bool:
        return self.current_version(namespace, table) is not None or self._exists(
            f"{self.location(namespace, table)}/_SUCCESS")

    def replace(self, df: DataFrame, namespace: str, table: str) -> str:
        """Write ``df`` as the table's new contents; the old version stays until this commits."""
        version = f"v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        target = f"{self.location(namespace, table)}/{version}"
        df.write.mode("errorifexists").option("compression", COMPRESSION).parquet(target)
        return target

    def read(self, namespace: str, table: str) -> DataFrame:
        """Current contents of a snapshot or master table."""
        current = self.current_version(namespace, table)
        if current is not None:
            return self.spark.read.parquet(current)
        base = self.location(namespace, table)
        if self._exists(f"{base}/_SUCCESS"):
            return self.read_master(namespace, table)
        raise FileNotFoundError(f"table {namespace}.{table} does not exist under {self.root}")

    def kept(self, df: DataFrame, namespace: str, table: str) -> DataFrame:
        """Write ``df`` as the table's new contents and return them read back."""
        self.replace(df, namespace, table)
        return self.read(namespace, table)

    # -- master tables ---------------------------------------------------
    def master_exists(self, namespace: str, table: str) -> bool:
        return self._exists(f"{self.location(namespace, table)}/_SUCCESS")

    def create_master(self, df: DataFrame, namespace: str, table: str, partition_col: str,
                      order_cols: list[str] | None = None, dealt: bool = False) -> None:
        """Create a partitioned master table (fails if it already exists)."""
        (clustered(df, partition_col, order_cols, dealt).write.mode("errorifexists").option("compression", COMPRESSION)
         .partitionBy(partition_col).parquet(self.location(namespace, table)))

    def read_master(self, namespace: str, table: str) -> DataFrame:
        return self.spark.read.parquet(self.location(namespace, table))

    def partition_paths(self, namespace: str, table: str, partition_col: str, values: list) -> list[str]:
        """Folders of the listed partition values that exist (None is the NULL partition).

        Reading these paths directly lists only them, instead of every
        partition of a history that may span years.
        """
        base = self.location(namespace, table)
        paths = [f"{base}/{partition_col}={NULL_PARTITION if v is None else v}" for v in values]
        return [p for p in paths if self._exists(p)]

    def overwrite_partitions(self, df: DataFrame, namespace: str, table: str, partition_col: str,
                             order_cols: list[str] | None = None, dealt: bool = False) -> None:
        """Replace exactly the partitions present in ``df`` (see :func:`replace_partitions`)."""
        replace_partitions(df, self.location(namespace, table), partition_col, order_cols, dealt)

    def mark(self, namespace: str, table: str, name: str) -> None:
        """Record a named marker (an empty file) under a table, e.g. a committed step."""
        self._fs(self.root).create(self._path(f"{self.location(namespace, table)}/{name}"), True).close()

    def marks(self, namespace: str, table: str) -> set[str]:
        """Names of the markers recorded under a table."""
        return set(self._children(self.location(namespace, table)))

    def append(self, df: DataFrame, namespace: str, table: str, partition_col: str | None = None) -> None:
        """Append rows; the first append creates the table."""
        writer = df.write.mode("append").option("compression", COMPRESSION)
        if partition_col:
            writer = writer.partitionBy(partition_col)
        writer.parquet(self.location(namespace, table))
