"""Loads into one warehouse add up, and leave the files of untouched days alone."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

from eventweave import jobs
from eventweave.plans import loads, model
from eventweave.plans.loads import Loader, load_by_month
from eventweave.spec import ColumnSpec, TableSpec
from eventweave.tables import TableStore
from tests.helpers import as_bag

NAMES = ["id", "username", "user_type", "organization_name"]
SPEC = TableSpec("visits", "visits_delta", "staging", (*[ColumnSpec(n, "varchar", 50) for n in NAMES],
                                                       ColumnSpec("received_at", "timestamp")),
                 load_prefix="visits", filter_key="received_at", master_table="visits", delta_key="received_at")


def arrival(month: int, *rows) -> tuple:
    """A made-up file of (id, received_at) records that arrived in the given month."""
    body = [{"id": i, "username": i, "user_type": "User", "organization_name": "Org", "received_at": t} for i, t in rows]
    return f"visits/{month}.json", datetime(2025, month, 9), json.dumps(body)


def test_runs_add_up_and_a_repeated_call_changes_nothing(spark, scratch):
    def run(*files):
        frame = spark.createDataFrame(files, "file_path string, arrived_at timestamp_ntz, body string")
        loader = Loader(spark, TableStore(spark, scratch), {"visits": SPEC}, run_column="loaded_in")
        months = [m.month for m in load_by_month(loader, frame, SPEC)]
        return months, as_bag(loader.history(SPEC).select("id", "received_at", "loaded_in").collect()), loader

    january = arrival(1, ("a", "2025-01-01 10:00:00"), ("b", "2025-01-02 10:00:00"), ("n", None))
    february = arrival(2, ("c", "2025-01-02 10:00:00"), ("d", "2025-02-01 10:00:00"), ("n", None))
    months, rows, _ = run(january)
    assert months == [1] and [r[0] for r in rows] == ["a", "b", "n"]
    day_one = Path(scratch, "staging", "visits", "upsert_partition=2025-01-01")
    months, rows, loader = run(january, february)
    assert months == [1, 2] and [r[0] for r in rows] == ["a", "c", "d", "n", "n"]
    assert run(january, february)[:2] == ([2], rows)
    facts = loader.store.read_master("modelled", "fact_events").select(*model.FACT_COLUMNS)
    assert as_bag(facts.collect()) == as_bag(model.fact_events(loader.history(SPEC)).collect())
    after_january = {p.name for p in day_one.iterdir()}
    run(january, february)
    assert {p.name for p in day_one.iterdir()} == after_january


def test_an_upsert_that_replaces_many_keys_gives_the_same_history(spark, scratch, monkeypatch):
    files = [arrival(1, ("a", "2025-01-01 10:00:00"), ("b", "2025-01-02 10:00:00"), ("n", None)),
             arrival(2, ("c", "2025-01-02 10:00:00"), ("c", "2025-01-02 10:00:00"), ("d", "2025-01-02 11:00:00"))]
    frame = spark.createDataFrame(files, "file_path string, arrived_at timestamp_ntz, body string")
    histories = []
    for most in (loads.MOST_KEYS_SENT, 0):
        monkeypatch.setattr(loads, "MOST_KEYS_SENT", most)
        loader = Loader(spark, TableStore(spark, f"{scratch}/{most}"), {"visits": SPEC}, run_column="loaded_in")
        load_by_month(loader, frame, SPEC)
        histories.append(as_bag(loader.history(SPEC).select("id", "received_at", "loaded_in").collect()))
    assert histories[0] == histories[1] and [r[0] for r in histories[0]] == ["a", "c", "c", "d", "n"]


def test_a_repeated_load_sets_nothing_aside_twice(spark, scratch):
    def load(*files) -> list:
        frame = spark.createDataFrame(files, "file_path string, arrived_at timestamp_ntz, body string")
        store = TableStore(spark, scratch)
        Loader(spark, store, {"visits": SPEC}).load(frame, SPEC)
        kept = [store.read("quarantine", f"visits_delta_{part}") for part in ("records", "files")]
        return [sorted(r["file_path"] for r in rows.collect()) for rows in kept]

    march = arrival(3, ("a", "2025-03-01 10:00:00"), ("b", "2025-02-30 10:00:00"), ("x" * 60, "2025-03-02 10:00:00"))
    cut = ("visits/cut.json", datetime(2025, 3, 9), "[{")
    april = arrival(4, ("c", "no time"))
    assert load(march, cut) == [["visits/3.json"] * 2, ["visits/cut.json"]]
    assert load(march, cut) == [["visits/3.json"] * 2, ["visits/cut.json"]]
    assert load(april) == [["visits/3.json"] * 2 + ["visits/4.json"], ["visits/cut.json"]]
    mended = ("visits/cut.json", datetime(2025, 3, 9), json.dumps([{"id": "d", "received_at": None}]))
    assert load(mended) == [["visits/3.json"] * 2 + ["visits/4.json"], []]


def test_load_jobs_go_on_with_the_history_of_a_warehouse(spark, small_dir, scratch):
    first = jobs.delta_upsert(spark, small_dir, warehouse=scratch).count()
    before = {p: p.stat().st_mtime_ns for p in Path(scratch).glob("*/raw_events/*/*.parquet")}
    day = jobs.incremental_event_load(spark, small_dir, "2025-03-03", warehouse=scratch)
    assert day.count() >= first > 0
    changed = {p.parent.name for p, time in before.items() if not p.exists() or p.stat().st_mtime_ns != time}
    assert changed <= {f"upsert_partition=2025-03-0{d}" for d in (3, 4)} | {"upsert_partition=__HIVE_DEFAULT_PARTITION__"}
