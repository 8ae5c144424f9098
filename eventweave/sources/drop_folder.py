"""A drop folder of real files as a table: one row per file with its path, arrival time and text.

Spark's own file sources leave out names that start with ``_`` or ``.``, which people do give to files they
drop. This source takes every name. The top folders are dealt out to the executors, which list what lies
below them and read it, so that neither paths nor texts pass through the driver. Files lie in any store that
PyArrow can open (local and shared folders, HDFS, S3, Google Cloud Storage).

As a stream, the source watches the folder for as long as the query runs. It expects that whoever takes a batch
moves its files away before the next one (see :mod:`eventweave.streaming.archive`). Whatever lies in the folder is
then new, and nothing has to remember the files of the past.
"""

from __future__ import annotations

import time
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

#: Folders are opened on the driver, level by level, until there are this many to deal out, in so many tasks.
FOLDERS_WANTED, TASKS = 256, 32
BATCH_BYTES = 4 << 20
#: Files in a batch of a stream; their paths lie in the query's offset log.
MAX_FILES = 10_000
SCHEMA = "file_path string, arrived_at timestamp_ntz, body string"
_ARROW = pa.schema([("file_path", pa.string()), ("arrived_at", pa.timestamp("us")), ("body", pa.string())])


def open_store(uri: str):
    """The PyArrow file system of a folder, and the folder's path in it."""
    from pyarrow import fs
    local = uri.startswith("file:/") and not uri.startswith("file://")
    store, path = fs.FileSystem.from_uri(uri.removeprefix("file:") if local else uri)
    return store, path.rstrip("/")


def _entries(store, path: str, deep: bool) -> list:
    from pyarrow import fs
    return store.get_file_info(fs.FileSelector(path, allow_not_found=True, recursive=deep))


def _read(store, root: str, entries: Iterable, bodies: bool) -> Iterator[pa.RecordBatch]:
    """The files of some directory entries, a few megabytes at a time; files that are gone by now are left out."""
    rows, size = [], 0
    for entry in entries:
        body = None
        if bodies:
            try:
                with store.open_input_stream(entry.path) as file:
                    body = file.read().decode("utf-8", "replace")
            except FileNotFoundError:
                continue
        arrived = entry.mtime and entry.mtime.astimezone(timezone.utc).replace(tzinfo=None)
        rows.append({"file_path": entry.path[len(root) + 1:], "arrived_at": arrived, "body": body})
        size += len(body or "") + 100
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _ARROW)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _ARROW)


@dataclass
class Folders(InputPartition):
    """Folders of one task, each with whether the folders below are part of it or dealt out by themselves."""

    folders: list[tuple[str, bool]]


class DropFolderReader(DataSourceReader):
    def __init__(self, options: dict):
        self.root, self.folder = options["path"].rstrip("/"), options.get("folder", "").strip("/")
        self.suffix, self.bodies = options.get("suffix", ".json"), options.get("bodies", "true") == "true"

    def partitions(self) -> list[Folders]:
        store, root = open_store(self.root)
        level, dealt = [f"{root}/{self.folder}".rstrip("/")], []
        while level and len(level) < FOLDERS_WANTED:
            inside = {path: _entries(store, path, False) for path in level}
            dealt += [(path, False) for path, entries in inside.items() if any(e.is_file for e in entries)]
            level = [e.path for entries in inside.values() for e in entries if not e.is_file]
        dealt += [(path, True) for path in level]
        return [Folders(dealt[i::TASKS]) for i in range(min(TASKS, len(dealt)))] or [Folders([])]

    def read(self, partition: Folders) -> Iterator[pa.RecordBatch]:
        store, root = open_store(self.root)
        found = (e for path, deep in partition.folders for e in _entries(store, path, deep))
        yield from _read(store, root, (e for e in found if e.is_file and e.path.endswith(self.suffix)), self.bodies)


@dataclass
class Files(InputPartition):
    """Files of one task, by their path in the store."""

    paths: list[str]


class DropFolderStreamReader(DataSourceStreamReader):
    """Each offset names the files of its batch, so that a batch repeated after a failure has the same ones.

    A listing is handed out in batches of at most ``max_files`` files, oldest first, before the folder is listed again.
    """

    def __init__(self, options: dict):
        self.root, self.folder = options["path"], options.get("folder", "").strip("/")
        self.suffix, self.max_files = options.get("suffix", ".json"), int(options.get("max_files", MAX_FILES))
        self.offset, self.listed = self.initialOffset(), []

    def initialOffset(self) -> dict:
        return {"listed_at": 0, "files": []}

    def latestOffset(self) -> dict:
        if not self.listed:
            store, root = open_store(self.root)
            found = [e for e in _entries(store, f"{root}/{self.folder}".rstrip("/"), True)
                     if e.is_file and e.path.endswith(self.suffix)]
            self.listed = [e.path for e in sorted(found, key=lambda e: (e.mtime_ns or 0, e.path), reverse=True)]
        if self.listed:
            taken = [self.listed.pop() for _ in range(min(self.max_files, len(self.listed)))]
            self.offset = {"listed_at": time.time_ns(), "files": taken}
        return self.offset

    def partitions(self, start: dict, end: dict) -> list[Files]:
        paths = [] if start == end else end["files"]
        return [Files(paths[i::TASKS]) for i in range(min(TASKS, len(paths)))]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, root = open_store(self.root)
        yield from _read(store, root, (e for e in store.get_file_info(partition.paths) if e.is_file), True)


class DropFolder(DataSource):
    """Options: ``path``, the drop folder; ``folder``, only what lies below this folder of it; ``suffix`` of the names
    taken (``.json``); ``bodies``, whether to read the texts; ``max_files``, the most files in a batch of a stream."""

    @classmethod
    def name(cls) -> str:
        return "drop_folder"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DropFolderReader:
        return DropFolderReader(self.options)

    def streamReader(self, schema) -> DropFolderStreamReader:
        return DropFolderStreamReader(self.options)


def read_drop_folder(spark: SparkSession, root: str, folder: str = "", bodies: bool = True) -> DataFrame:
    """Every ``*.json`` file below ``root``/``folder`` at any depth; ``file_path`` is relative to ``root``.

    ``arrived_at`` is the time of the last change, in UTC. Bytes that are no UTF-8 become the replacement
    character. A folder that does not exist has no files. Without ``bodies`` the files are listed only.
    """
    spark.dataSource.register(DropFolder)
    return (spark.read.format("drop_folder").option("folder", folder).option("bodies", str(bodies).lower()).load(root))


def watch_drop_folder(spark: SparkSession, root: str, folder: str = "", max_files: int = MAX_FILES) -> DataFrame:
    """The same files as a stream: those already there, then those that arrive while the query runs.

    A file should appear whole (written elsewhere and moved in). Each batch's files have to leave the folder before
    the batch ends, or they are taken again.
    """
    spark.dataSource.register(DropFolder)
    return (spark.readStream.format("drop_folder").option("folder", folder).option("max_files", str(max_files)).load(root))
