"""The watched-folder stream on made-up files: publish, archive after publishing, load."""

from __future__ import annotations

import json
import os
import tempfile
import time

from eventweave.spec import ColumnSpec, TableSpec
from eventweave.sources.drop_folder import DropFolderStreamReader
from eventweave.streaming.archive import archive_files
from eventweave.streaming.pipeline import (ContinuousIngest, IngestPaths, archived_files, consume_log, file_account,
                                           publish_folder)

SPEC = TableSpec("stream", "raw_events", "staging", tuple(
    [ColumnSpec(c, "varchar", 100) for c in ["id", "event_type", "username", "user_email", "user_type",
                                              "organization_name", "plan_name"]]
    + [ColumnSpec("received_at", "timestamp")]))


def record(uid, ts):
    return {"id": uid, "event_type": "User Created", "username": uid, "user_email": f"{uid}@x.example",
            "user_type": "User", "organization_name": "Acme", "plan_name": None, "received_at": ts}


def drop(root: str, files: dict[str, str]) -> None:
    """Deliver made-up files: written elsewhere, then moved in whole."""
    for path, body in files.items():
        target = os.path.join(root, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(f"{root}/arriving", "w") as handle:
            handle.write(body)
        os.rename(f"{root}/arriving", target)


def test_folder_is_published_archived_and_loaded_once(spark):
    root = tempfile.mkdtemp(prefix="eventweave-drop-")
    paths = IngestPaths(drop_root=f"{root}/drop", work_dir=f"{root}/work")
    # Made-up drop files: an array, a single object, a broken file and a file that is not watched.
    files = {"events/2025/01/01/a.json": json.dumps([record("u1", "2025-01-01 10:00:00"),
                                                      record("u2", "2025-01-01 11:00:00.25")]),
             "events/2025/01/02/b.json": json.dumps(record("u3", "2025-01-02 09:00:00")),
             "events/2025/01/02/c.json": '[{"id": "u4"',
             "events/2025/01/02/d.txt": "note"}
    drop(paths.drop_root, files)
    publish_folder(spark, paths)
    publish_folder(spark, paths)
    archived = {r[0] for r in archived_files(spark, paths).collect()}
    assert archived == {"events/2025/01/01/a.json", "events/2025/01/02/b.json", "events/2025/01/02/c.json"}
    assert os.path.exists(os.path.join(paths.drop_root, "events/2025/01/02/d.txt"))
    assert not os.path.exists(os.path.join(paths.drop_root, "events/2025/01/01/a.json"))
    consumer = consume_log(spark, paths, SPEC)
    assert sorted(r.id for r in consumer.staging().collect()) == ["u1", "u2", "u3"]
    consume_log(spark, paths, SPEC)
    assert consumer.staging().count() == 3


def test_ingest_runs_on_while_files_arrive_and_resumes(spark, scratch):
    paths = IngestPaths(drop_root=f"{scratch}/drop", work_dir=f"{scratch}/work")

    def deliver(*parts: dict[str, str]) -> dict:
        """Start the ingest, deliver each part once the one before is settled, and stop it again."""
        ingest = ContinuousIngest(spark, paths, SPEC, every="0 seconds")
        deadline, waiting = time.monotonic() + 120, list(parts)

        def all_done() -> bool:
            assert time.monotonic() < deadline
            if ingest.settled():
                if not waiting:
                    return True
                drop(paths.drop_root, waiting.pop(0))
            return False

        ingest.run(all_done)
        assert not any(q.isActive for q in ingest.queries)
        return {r[0]: tuple(r)[1:] for r in file_account(spark, paths, ingest.consumer).collect()}

    late = record("u9", "no time")
    first = deliver({"events/a.json": json.dumps([record("u1", "2025-01-01 10:00:00"), late])},
                    {"events/_b.json": json.dumps(record("u2", "2025-01-01 10:00:00")), "events/c.json": "[]"})
    assert first == {"events/a.json": (2, 1, 1), "events/_b.json": (1, 1, 0), "events/c.json": (0, 0, 0)}
    second = deliver({"events/2025/d.json": json.dumps([record("u3", None)] * 3), "events/e.json": "{"})
    assert second == first | {"events/2025/d.json": (3, 3, 0), "events/e.json": (0, 0, 0)}
    assert {r[0] for r in archived_files(spark, paths).collect()} == set(second)
    assert not [f for _, _, files in os.walk(f"{paths.drop_root}/events") for f in files]


def test_archiving_can_stop_anywhere_and_start_again(spark, scratch):
    root, archive = f"{scratch}/drop", f"{scratch}/archive"
    drop(root, {"events/a.json": "1", "events/x/b.json": "2"})
    names = spark.createDataFrame([("events/a.json",), ("events/x/b.json",), ("events/gone.json",)], "file_path string")
    expected = [("events/a.json", "events/a.json"), ("events/gone.json", None), ("events/x/b.json", "events/x/b.json")]
    os.makedirs(f"{archive}/events")
    os.rename(f"{root}/events/a.json", f"{archive}/events/a.json")  # an attempt that was lost half way
    for _ in range(2):
        assert sorted(map(tuple, archive_files(names, root, archive, 0).collect())) == expected
    drop(root, {"events/a.json": "other", "events/x/b.json": "2"})
    for _ in range(2):
        assert sorted(map(tuple, archive_files(names, root, archive, 7).collect())) == [("events/a.json", "events/a.json.7"), *expected[1:]]
    assert open(f"{archive}/events/a.json").read() == "1" and open(f"{archive}/events/a.json.7").read() == "other"


def test_batches_of_a_watched_folder_are_bounded_and_repeatable(scratch):
    drop(scratch, {f"events/{i}.json": "[]" for i in range(5)} | {"events/note.txt": ""})
    reader = DropFolderStreamReader({"path": scratch, "folder": "events", "max_files": "2"})
    offsets = [reader.initialOffset(), *(reader.latestOffset() for _ in range(3))]
    taken = [[p for part in reader.partitions(a, b) for p in part.paths] for a, b in zip(offsets, offsets[1:])]
    assert [len(t) for t in taken] == [2, 2, 1] and len({p for t in taken for p in t}) == 5
    again = DropFolderStreamReader({"path": scratch, "folder": "events"})
    assert [p for part in again.partitions(offsets[1], offsets[2]) for p in part.paths] == taken[1]
    assert again.partitions(offsets[2], offsets[2]) == []
