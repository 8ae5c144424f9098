"""End-to-end stream: a watched drop folder to the message log to the staging table.

Two checkpointed queries, as in a deployment where producers and consumers
scale separately:

1. the publisher watches ``<drop>/<prefix>`` (any depth, ``*.json``), splits
   each file into one message per record on the durable message log, notes
   every file it took, and moves each into the archive folder once its
   messages are on the log;
2. the consumer reads the log as a stream, checks and types each message by
   the spec, appends loaded rows to the staging table and quarantines the rest.

:func:`publish_folder` and :func:`consume_log` take what is there and end;
:class:`ContinuousIngest` keeps both running while files arrive. Either way a
stop, at any point, and a later start neither lose nor repeat a row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from eventweave.sources.drop_folder import MAX_FILES, read_drop_folder, watch_drop_folder
from eventweave.spec import TableSpec
from eventweave.streaming.files import LOG_SCHEMA, TAKEN_SCHEMA, start_publisher
from eventweave.streaming.messages import MessageConsumer
from eventweave.streaming.sinks import run_to_completion


@dataclass
class IngestPaths:
    drop_root: str
    work_dir: str
    prefix: str = "events"

    @property
    def archive(self) -> str:
        return f"{self.work_dir}/archive"

    @property
    def moved(self) -> str:
        return f"{self.archive}_moved"

    @property
    def log(self) -> str:
        return f"{self.work_dir}/log"

    @property
    def taken(self) -> str:
        return f"{self.work_dir}/taken"


def _start_publisher(paths: IngestPaths, arrivals: DataFrame, **trigger) -> StreamingQuery:
    return start_publisher(arrivals, paths.log, paths.taken, f"{paths.work_dir}/checkpoint_publish", paths.prefix,
                           archive_dir=paths.archive, drop_root=paths.drop_root, **trigger)


def _start_consumer(spark: SparkSession, paths: IngestPaths, spec: TableSpec, **trigger) -> tuple[MessageConsumer, StreamingQuery]:
    consumer = MessageConsumer(spark, spec, f"{paths.work_dir}/tables", key=["file_path", "record_index"])
    messages = spark.readStream.schema(LOG_SCHEMA).option("basePath", paths.log).parquet(paths.log)
    return consumer, consumer.start(messages, f"{paths.work_dir}/checkpoint_consume", **trigger)


def publish_folder(spark: SparkSession, paths: IngestPaths, max_files_per_trigger: int = MAX_FILES,
                   arrivals: DataFrame | None = None) -> None:
    """Publish every file that has arrived and archive each once its batch is published.

    Arrivals come from watching ``<drop>/<prefix>``, or from ``arrivals``: a stream of (file_path, arrived_at,
    body) such as an arrival log written as files land.
    """
    if arrivals is not None:
        run_to_completion(_start_publisher(paths, arrivals))
        return
    while not read_drop_folder(spark, paths.drop_root, paths.prefix, bodies=False).isEmpty():
        run_to_completion(_start_publisher(paths, watch_drop_folder(spark, paths.drop_root, paths.prefix, max_files_per_trigger)))


def consume_log(spark: SparkSession, paths: IngestPaths, spec: TableSpec) -> MessageConsumer:
    """Consume everything on the message log into the staging table."""
    consumer, query = _start_consumer(spark, paths, spec)
    run_to_completion(query)
    return consumer


class ContinuousIngest:
    """Publisher and consumer running side by side until they are told to stop.

    Started again with the same paths, they go on where they stopped. If one of them fails, :meth:`run` stops the
    other and raises the failure.
    """

    def __init__(self, spark: SparkSession, paths: IngestPaths, spec: TableSpec, every: str = "5 seconds",
                 max_files_per_trigger: int = MAX_FILES):
        self.spark, self.paths = spark, paths
        self._make(paths.log, paths.taken, paths.moved)  # a stream can only follow a folder that exists
        arrivals = watch_drop_folder(spark, paths.drop_root, paths.prefix, max_files_per_trigger)
        self.consumer, consuming = _start_consumer(spark, paths, spec, processingTime=every)
        self._make(self.consumer.staging_path, self.consumer.quarantine_path)
        self.queries = [_start_publisher(paths, arrivals, processingTime=every), consuming]

    def _make(self, *folders: str) -> None:
        for folder in map(self.spark._jvm.org.apache.hadoop.fs.Path, folders):
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).mkdirs(folder)

    def settled(self) -> bool:
        """Whether every file that has arrived is archived, and each of its messages loaded or refused."""
        if not read_drop_folder(self.spark, self.paths.drop_root, self.paths.prefix, bodies=False).isEmpty():
            return False
        taken, moved = (self.spark.read.schema("batch_id long").parquet(path).agg(F.max("batch_id")).first()[0]
                        for path in (self.paths.taken, self.paths.moved))
        published = self.spark.read.schema(LOG_SCHEMA).parquet(self.paths.log).count()
        return taken == moved and published == self.consumer.staging().count() + self.consumer.quarantine().count()

    def run(self, until: Callable[[], bool], look_every: float = 1) -> None:
        """Keep both running until ``until`` says so (asked every ``look_every`` seconds), then stop them."""
        try:
            while not until():
                for query in self.queries:
                    if query.awaitTermination(look_every / len(self.queries)):
                        raise RuntimeError(f"ingest stopped by itself: {query.exception()}")
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def file_account(spark: SparkSession, paths: IngestPaths, consumer: MessageConsumer) -> DataFrame:
    """One row per file taken: ``file_path``, ``messages`` published from it, and how many were ``loaded`` and ``refused``.

    Unreadable files have no messages. Messages that are neither loaded nor refused still wait on the log. A path
    that was delivered several times has the sum of its deliveries.
    """
    none = F.lit(0).cast("long")
    taken = spark.read.schema(TAKEN_SCHEMA).parquet(paths.taken).select(
        "file_path", F.coalesce("records", none).alias("messages"), none.alias("loaded"), none.alias("refused"))
    one = F.lit(1).cast("long")
    loaded = consumer.staging().select("file_path", none.alias("messages"), one.alias("loaded"), none.alias("refused"))
    refused = consumer.quarantine().select("file_path", none.alias("messages"), none.alias("loaded"), one.alias("refused"))
    return (taken.unionByName(loaded).unionByName(refused).groupBy("file_path")
            .agg(*[F.sum(c).alias(c) for c in ("messages", "loaded", "refused")]))


def archived_files(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Files moved to the archive, by their path below the drop folder (e.g. ``events/...``)."""
    moved = spark.read.schema("file_path string, archived_as string, batch_id long").parquet(paths.moved)
    return moved.where("archived_as is not null").select("file_path")
