"""Table loads and streams on a small hand-made data folder, checked against brute force."""

from __future__ import annotations

import json
import tempfile
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import eventweave
from eventweave import jobs
from eventweave.plans import loads
from eventweave.spec import specs_from_frame
from eventweave.streaming import messages as stream_msgs
from eventweave.streaming.sinks import run_to_completion
from eventweave.streaming.sources import message_log_stream
from eventweave.tables import TableStore
from tests.conftest import duck_for
from tests.helpers import as_bag

EVENT_KEYS = ["id", "event_type", "username", "user_email", "user_type", "organization_name", "plan_name",
              "received_at"]


def record(uid, kind, ts, org="Acme", name=None):
    return {"id": uid, "event_type": kind, "username": name or f"n{uid}", "user_email": f"{uid}@x.example",
            "user_type": "User", "organization_name": org, "plan_name": None, "received_at": ts}


@pytest.fixture(scope="module")
def mini_dir(spark, small_dir):
    """A data folder of invented rows: a short history, a few drop files and a small message log."""
    folder = tempfile.mkdtemp(prefix="eventweave-mini-")
    spark.read.parquet(f"{small_dir}/table_specs.parquet").write.parquet(f"{folder}/table_specs.parquet")
    history = [
        ("u1", "User Created", "ann", "u1@x.example", "Admin", "Acme", None, datetime(2025, 3, 2, 10), "events/a.json"),
        ("u2", "User Created", "bob", "u2@x.example", "User", "Beta", None, datetime(2025, 3, 3, 0, 0), "events/a.json"),
        ("u3", "User Created", "cy", "u3@x.example", "User", None, None, None, "events/a.json"),
    ]
    spark.createDataFrame(history, "id string, event_type string, username string, user_email string, "
                          "user_type string, organization_name string, plan_name string, "
                          "received_at timestamp_ntz, source_file string").write.parquet(
        f"{folder}/event_records.parquet")
    spark.createDataFrame([("k1", "Acme", datetime(2020, 1, 1), "orgs/o.json")],
                          "organization_key string, organization_name string, created_at timestamp_ntz, "
                          "source_file string").write.parquet(f"{folder}/organizations.parquet")
    spark.createDataFrame([("k1", "Acme", datetime(2020, 1, 1), "orgs/o.json", datetime(2025, 3, 2))],
                          "organization_key string, organization_name string, created_at timestamp_ntz, source_file string, "
                          "delivered_at timestamp_ntz").write.parquet(f"{folder}/org_snapshots.parquet")
    files = [
        ("events/2025/03/03/b1.json", json.dumps([record("u1", "User Updated", "2025-03-03 09:00:00.5"),
                                                   record("u4", "User Created", "2025-03-04 00:00:00"),
                                                   record("u5", "User Created", "")])),
        ("events/2025/03/04/b2.json", json.dumps(record("u2", "User Deleted", "2025-03-03T00:00:00"))),
        ("events/2025/03/05/_b3.json", json.dumps([record("u6", "User Created", "2025-03-05 01:02:03"),
                                                    record("u7", "User Created", "2025-02-30 01:00:00"),
                                                    record("u8", "User Created", "2025-03-05 02:00:00",
                                                           name="x" * 120)])),
        ("events/2025/03/05/bad.json", '[{"id": "u9"'),
        ("events/2025/03/05/empty.json", "[]"),
        ("events/2025/03/05/note.txt", "not json"),
        ("orgs/2025/03/01/o.json", json.dumps([{"organization_key": "k1", "organization_name": "Acme ",
                                                "created_at": "2020-01-01 00:00:00"},
                                               {"organization_key": "k2", "organization_name": "Beta",
                                                "created_at": "2021-05-06 07:08:09"}])),
    ]
    start = datetime(2025, 3, 5, 12)
    spark.createDataFrame([(p, start + timedelta(minutes=i), b) for i, (p, b) in enumerate(files)],
                          "file_path string, arrived_at timestamp_ntz, body string").write.parquet(
        f"{folder}/raw_files.parquet")
    base = datetime(2025, 3, 3, 8)
    bodies = [json.dumps(record("u1", "User Updated", "2025-03-03 08:00:00")),
              json.dumps(record("u1", "User Updated", "2025-03-03 08:30:00")),
              json.dumps(record("u1", "User Updated", "2025-03-03 09:00:01")),
              json.dumps(record("u2", "User Created", "2025-03-01 08:00:00")),
              json.dumps(record("u2", "User Created", "2025-03-01 08:00:00")),
              '{"id": "u3"}', "not json", json.dumps(record("u4", "User Created", "bad")),
              json.dumps(record("u5", "User Created", None)), json.dumps(record("u6", "", ""))]
    messages = [(i + 1, base + timedelta(hours=i), "events/m.json", b) for i, b in enumerate(bodies)]
    frame = spark.createDataFrame(messages, "message_id long, published_at timestamp_ntz, source_file string, "
                                  "value string")
    frame.write.parquet(f"{folder}/event_messages.parquet")
    frame.select(F.col("message_id").alias("log_offset"), (F.col("message_id") % 2).alias("log_partition"), F.lit("a").alias("segment"),
                 "published_at", "value").write.parquet(f"{folder}/message_log.parquet")
    log = f"{folder}/message_log"
    for part in range(3):
        frame.where(F.col("message_id") % 3 == part).coalesce(1).write.mode("append").parquet(log)
    return folder


SQL = {p.stem: p for sub in ("plans", "operators", "sources", "streaming")
       for p in (Path(eventweave.__file__).parent / sub).glob("*.sql")}


def test_loading_a_day_twice_gives_the_same_history(spark, mini_dir):
    store = TableStore(spark, tempfile.mkdtemp(prefix="eventweave-store-"))
    specs = specs_from_frame(spark.read.parquet(f"{mini_dir}/table_specs.parquet"))
    loader = loads.Loader(spark, store, specs)
    files = spark.read.parquet(f"{mini_dir}/raw_files.parquet")
    history = spark.read.parquet(f"{mini_dir}/event_records.parquet")
    spec = specs["raw_events"]
    loader.load(files, spec, "2025-03-03", initial_master=history)
    first = as_bag(loader.history(spec).collect())
    loader.load(files, spec, "2025-03-03", initial_master=history)
    assert as_bag(loader.history(spec).collect()) == first


def test_backfill_resumes_without_reloading(spark, mini_dir):
    store = TableStore(spark, tempfile.mkdtemp(prefix="eventweave-store-"))
    specs = specs_from_frame(spark.read.parquet(f"{mini_dir}/table_specs.parquet"))
    loader = loads.Loader(spark, store, specs)
    files = spark.read.parquet(f"{mini_dir}/raw_files.parquet")
    history = spark.read.parquet(f"{mini_dir}/event_records.parquet")
    first = loads.backfill_by_day(loader, files, specs["raw_events"], history)
    assert first == sorted(first) and len(first) >= 2
    before = as_bag(loader.history(specs["raw_events"]).collect())
    assert loads.backfill_by_day(loader, files, specs["raw_events"], history) == []
    assert as_bag(loader.history(specs["raw_events"]).collect()) == before


def test_malformed_day_fails_before_anything_is_written(spark, mini_dir):
    with pytest.raises(ValueError):
        jobs.incremental_event_load(spark, mini_dir, day="2025-02-30")


def _consume(spark, mini_dir, out, checkpoint):
    spec = specs_from_frame(spark.read.parquet(f"{mini_dir}/table_specs.parquet"))["raw_events_stream"]
    consumer = stream_msgs.MessageConsumer(spark, spec, out)
    counts = consumer.with_daily_counts()
    stream = message_log_stream(spark, f"{mini_dir}/message_log", max_files_per_trigger=1)
    run_to_completion(consumer.start(stream, checkpoint))
    return consumer, counts


def test_stream_restart_and_replay_do_not_double_count(spark, mini_dir):
    work = tempfile.mkdtemp(prefix="eventweave-stream-")
    consumer, counts = _consume(spark, mini_dir, f"{work}/out", f"{work}/checkpoint")
    once = as_bag(consumer.staging().collect())
    _consume(spark, mini_dir, f"{work}/out", f"{work}/checkpoint")
    assert as_bag(consumer.staging().collect()) == once
    batch = spark.read.parquet(f"{mini_dir}/event_messages.parquet").where(F.col("message_id") % 3 == 0)
    consumer.handle(batch, 0)
    assert as_bag(consumer.staging().collect()) == once
    expected = jobs.stream_consume(spark, mini_dir).collect()
    assert once == as_bag(expected)
    daily = as_bag(spark.read.parquet(counts).drop("part").collect())
    assert daily == as_bag(duck_for(mini_dir).sql(SQL["stream_daily_counts"].read_text()).fetchall())


def test_sessions_match_brute_force(spark, mini_dir):
    staged = jobs.stream_consume(spark, mini_dir).collect()
    by_user = {}
    for row in staged:
        if row.id is not None and row.received_at is not None:
            by_user.setdefault(row.id, []).append(row.received_at)
    expected = []
    for uid, times in by_user.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if t - prev > timedelta(minutes=30):
                expected.append((uid, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        expected.append((uid, start, prev, n))
    got = jobs.stream_user_sessions(spark, mini_dir).collect()
    assert as_bag(got) == as_bag(expected)


def test_dedup_does_not_depend_on_batching(spark, mini_dir):
    work = tempfile.mkdtemp(prefix="eventweave-dedup-")
    stream = message_log_stream(spark, f"{mini_dir}/message_log", max_files_per_trigger=1)
    run_to_completion(stream_msgs.start_dedup(stream, f"{work}/out", f"{work}/checkpoint"))
    got = stream_msgs.first_messages(spark, f"{work}/out").collect()
    expected = duck_for(mini_dir).sql("SELECT min(message_id), value FROM event_messages GROUP BY value").fetchall()
    assert as_bag(got) == as_bag(expected)


def test_small_transactions_commit_at_most_batch_size_messages(spark, mini_dir):
    """Log files of at most five messages, one file per trigger: every committed batch has at most five."""
    from eventweave.streaming.files import start_publisher
    from eventweave.streaming.sources import table_stream, ARRIVAL_SCHEMA
    work = tempfile.mkdtemp(prefix="eventweave-small-")
    arrivals = table_stream(spark, f"{mini_dir}/raw_files.parquet", ARRIVAL_SCHEMA)
    run_to_completion(start_publisher(arrivals, f"{work}/log", f"{work}/unreadable", f"{work}/ck_pub",
                                      max_messages_per_file=5))
    spec = specs_from_frame(spark.read.parquet(f"{mini_dir}/table_specs.parquet"))["raw_events_stream"]
    consumer = stream_msgs.MessageConsumer(spark, spec, f"{work}/out", key=["file_path", "record_index"])
    log = (spark.readStream.schema("file_path string, record_index int, value string, "
                                   "published_at timestamp_ntz, batch_id long")
           .option("maxFilesPerTrigger", 1).parquet(f"{work}/log"))
    run_to_completion(consumer.start(log, f"{work}/ck_consume"))
    staged = spark.read.parquet(f"{work}/out/staging")
    sizes = [r[1] for r in staged.groupBy("batch_id").count().collect()]
    assert sizes and max(sizes) <= 5
    published = spark.read.parquet(f"{work}/log")
    assert staged.count() + spark.read.parquet(f"{work}/out/quarantine").count() == published.count()


def test_hourly_activity_drops_messages_beyond_the_allowed_lateness(spark, mini_dir):
    import os
    import pyarrow as pa
    import pyarrow.parquet as pq
    work = tempfile.mkdtemp(prefix="eventweave-hourly-")
    spec = specs_from_frame(spark.read.parquet(f"{mini_dir}/table_specs.parquet"))["raw_events_stream"]
    messages = spark.read.parquet(f"{mini_dir}/event_messages.parquet").orderBy("message_id").collect()
    os.makedirs(f"{work}/log")
    for part in range(3):
        rows = [r.asDict() for r in messages if r.message_id % 3 == part]
        target = f"{work}/log/p{part}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, schema=pa.schema([
            ("message_id", pa.int64()), ("published_at", pa.timestamp("us")), ("source_file", pa.string()),
            ("value", pa.string())])), target)
        os.utime(target, (1_000_000 + part * 1000, 1_000_000 + part * 1000))
    stream = message_log_stream(spark, f"{work}/log", max_files_per_trigger=1)
    run_to_completion(stream_msgs.start_hourly_org_activity(stream, spec, f"{work}/out", f"{work}/checkpoint"))
    schema = "window_start timestamp_ntz, window_end timestamp_ntz, organization_name string, events long"
    got = {(r.window_start, r.organization_name): r.events
           for r in stream_msgs.latest_per_key(spark, f"{work}/out", schema,
                                               ["window_start", "window_end", "organization_name"]).collect()}
    # The first file moves the watermark to 2025-03-02 09:00:01. Late rows are judged against the
    # watermark of the batch before, so the 2025-03-01 message of the second file still counts
    # while its repeat in the third file, more than a day behind, is dropped.
    assert got == {(datetime(2025, 3, 3, 8), "Acme"): 2, (datetime(2025, 3, 3, 9), "Acme"): 1,
                   (datetime(2025, 3, 1, 8), "Acme"): 1}
