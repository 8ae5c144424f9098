"""Moves taken files out of a drop folder into an archive, on the executors.

The caller first writes down which files a batch took. Moving them may then stop at any point and start again:
a file that has left the drop folder is found in the archive and counts as moved.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from eventweave.sources.drop_folder import open_store


def _same_bytes(store, one: str, other: str) -> bool:
    with store.open_input_stream(one) as a, store.open_input_stream(other) as b:
        while True:
            block = a.read(1 << 20)
            if block != b.read(1 << 20):
                return False
            if not block:
                return True


def _move(store, source: str, target: str, again: str) -> str | None:
    """Where the file lies in the end: at ``target``, or at ``again`` if another file has that place."""
    for place in (target, again):
        here, there = store.get_file_info([source, place])
        if not here.is_file:
            return next((e.path for e in store.get_file_info([again, target]) if e.is_file), None)
        if there.is_file and not _same_bytes(store, source, place):
            continue
        store.create_dir(place.rpartition("/")[0], recursive=True)
        try:
            store.move(source, place)
        except FileNotFoundError:  # a second attempt of this task was faster
            pass
        return place
    raise FileExistsError(f"{target} and {again} hold other files than {source}")


def archive_files(files: DataFrame, drop_root: str, archive_dir: str, delivery: int) -> DataFrame:
    """Move the files named by ``file_path`` (relative to ``drop_root``) to the same path below ``archive_dir``.

    Returns ``file_path`` and ``archived_as``, the path in the archive. A path that was delivered before with other
    content keeps its first file; the new one gets the number of its delivery as a suffix. ``archived_as`` is NULL for
    files that somebody else removed. Both folders have to be in one store. The moves happen when the result is read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(drop_root)
        other, archive = open_store(archive_dir)
        if not store.equals(other):
            raise ValueError("the archive has to be in the same store as the drop folder")
        for batch in batches:
            paths = batch["file_path"].to_pylist()
            places = [_move(store, f"{root}/{p}", f"{archive}/{p}", f"{archive}/{p}.{delivery}") for p in paths]
            names = [place and place[len(archive) + 1:] for place in places]
            yield pa.record_batch([pa.array(paths, pa.string()), pa.array(names, pa.string())], ["file_path", "archived_as"])

    return files.select("file_path").distinct().mapInArrow(run, "file_path string, archived_as string")
