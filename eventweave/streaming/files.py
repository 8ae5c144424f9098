"""File-side streams: arriving files to records, counts and the message log.

Each function takes a streaming frame of arrivals (``file_path``,
``arrived_at``, ``body``) and returns a streaming frame, or starts a query.
Only files below the watched prefix that end with ``.json`` are taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from eventweave.functions.json import reencode_records
from eventweave.sources.raw_files import EVENT_FIELDS, files_under, record_count, scan_records
from eventweave.sources.tables import spread
from eventweave.streaming.archive import archive_files
from eventweave.streaming.sinks import BATCH, write_batch, write_whole


WATCHED_PREFIX = "events"
LOG_SCHEMA = "file_path string, record_index int, value string, published_at timestamp_ntz, batch_id long"
TAKEN_SCHEMA = "file_path string, arrived_at timestamp_ntz, records long, batch_id long"


def taken_files(arrivals: DataFrame, prefix: str = WATCHED_PREFIX) -> DataFrame:
    """The watched files, one row each: file_path, arrived_at."""
    return files_under(arrivals, prefix).select("file_path", "arrived_at")


def split_records(arrivals: DataFrame, prefix: str = WATCHED_PREFIX) -> DataFrame:
    """One row per record of each readable watched file, the event fields as text."""
    return scan_records(files_under(arrivals, prefix), EVENT_FIELDS)


def file_counts(arrivals: DataFrame, prefix: str = WATCHED_PREFIX) -> DataFrame:
    """Records produced by each readable watched file."""
    return (record_count(files_under(arrivals, prefix)).where(F.col("records").isNotNull())
            .select("file_path", F.col("records").alias("events")))


def messages_of(arrivals: DataFrame, prefix: str = WATCHED_PREFIX) -> DataFrame:
    """One message per record: file_path, record_index and the record re-encoded as one line.

    The re-encoding keeps the file's key order, every key (extra ones too) and
    nulls; only readable bodies (as the batch loads define them) yield messages.
    """
    encoded = files_under(arrivals, prefix).select("file_path", "arrived_at", reencode_records(F.col("body")).alias("values"))
    return encoded.select("file_path", "arrived_at",
                          F.posexplode("values").alias("record_index", "value")).select(
        "file_path", F.col("record_index").cast("int").alias("record_index"), "value", "arrived_at")


def start_publisher(arrivals: DataFrame, log_dir: str, taken_dir: str, checkpoint: str,
                    prefix: str = WATCHED_PREFIX, archive_dir: str | None = None,
                    drop_root: str | None = None, max_messages_per_file: int | None = None,
                    **trigger) -> StreamingQuery:
    """Publish every record of arriving files to the message log folder.

    Each micro-batch first notes the watched files it took in ``taken_dir``, with the ``records`` of each (NULL
    when the file is unreadable). Its messages then appear on the log as one folder ``batch_id=N``, whole or not
    at all. A batch that is repeated after a failure finds that folder and writes nothing, so consumers reading
    the log as a stream see each message exactly once.

    With ``archive_dir``, executors then move the noted files from ``drop_root`` to the archive, keeping their path
    (``file_path`` is relative to the drop root), and ``<archive_dir>_moved`` records them. A file therefore leaves
    the drop folder only once its messages are durable, and a repeated batch moves what the first attempt left.

    ``max_messages_per_file`` caps the messages in each log file; a consumer
    taking one file per trigger then commits at most that many messages per
    micro-batch.
    """
    spark = arrivals.sparkSession

    def publish(batch: DataFrame, batch_id: int) -> None:
        def write(target: str) -> None:
            watched = spread(files_under(batch, prefix)).persist()
            try:
                write_batch(record_count(watched).select("file_path", "arrived_at", "records"), taken_dir, batch_id)
                messages = messages_of(watched, prefix).withColumnRenamed("arrived_at", "published_at")
                writer = messages.sortWithinPartitions("file_path", "record_index").write.mode("overwrite")
                if max_messages_per_file:
                    writer = writer.option("maxRecordsPerFile", max_messages_per_file)
                writer.parquet(target)
            finally:
                watched.unpersist()

        write_whole(spark, log_dir, batch_id, write)
        if archive_dir:
            taken = spark.read.schema(TAKEN_SCHEMA).parquet(taken_dir).where(F.col(BATCH) == batch_id)
            write_batch(archive_files(taken, drop_root, archive_dir, batch_id), f"{archive_dir.rstrip('/')}_moved", batch_id)

    return (arrivals.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
