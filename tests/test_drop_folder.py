"""A folder of real files, loaded by a folder of specs."""

from __future__ import annotations

import json
from pathlib import Path

from eventweave import jobs
from eventweave.sources import drop_folder
from eventweave.sources.drop_folder import read_drop_folder
from eventweave.tables import TableStore
from tests.helpers import as_bag

VISITS = """
table_name: visits_delta
namespace: staging
load_prefix: visits
filter_key: at
delta_params: {master_table: visits, delta_key: at}
columns:
  - {name: id, type: varchar, length: 3}
  - {name: at, type: timestamp}
"""
SHOPS = "{table_name: shops, namespace: staging, load_prefix: shops/all, columns: [{name: key, type: bigint}]}"
STREAM = "{table_name: live, namespace: staging, columns: [{name: key, type: bigint}]}"


def put(root: str, path: str, body: object) -> None:
    target = Path(root, path)
    target.parent.mkdir(parents=True, exist_ok=True)
    target.write_text(body if isinstance(body, str) else json.dumps(body))


def test_files_and_specs_become_tables(spark, scratch, monkeypatch):
    monkeypatch.setattr(drop_folder, "FOLDERS_WANTED", 2)
    for name, text in (("visits", VISITS), ("shops", SHOPS), ("stream", STREAM)):
        put(scratch, f"specs/{name}.yaml", text)
    drop = f"{scratch}/drop"
    put(drop, "visits/2025/01/_first.json", [{"id": "a", "at": "2025-01-01 10:00:00"}, {"id": "long", "at": None},
                                             {"id": "b  ", "at": "2025-02-30 10:00:00"}, {"id": "", "at": ""}])
    put(drop, "visits/one.json", {"id": "c", "at": "2025-01-02 10:00:00"})
    put(drop, "visits/2025/none.json", [])
    put(drop, "visits/2025/01/cut.json", '[{"id": "d"')
    put(drop, "visits/2025/01/note.txt", "no")
    put(drop, "shops/other/far.json", {"key": 1})
    report = jobs.drop_folder_import(spark, drop, f"{scratch}/specs", f"{scratch}/warehouse")
    assert as_bag(report.collect()) == as_bag([
        ("visits_delta", "visits/2025/01/_first.json", 4, 2, 2), ("visits_delta", "visits/one.json", 1, 1, 0),
        ("visits_delta", "visits/2025/none.json", 0, 0, 0), ("visits_delta", "visits/2025/01/cut.json", None, 0, 0)])
    put(drop, "visits/one.json", {"id": "new", "at": "2025-01-02 10:00:00"})
    put(drop, "shops/all/near.json", [{"key": 7}, {"key": "x"}])
    again = jobs.drop_folder_import(spark, f"file:{drop}", f"{scratch}/specs", f"{scratch}/warehouse")
    assert ("shops", "shops/all/near.json", 2, 1, 1) in {tuple(r) for r in again.collect()}
    store = TableStore(spark, f"{scratch}/warehouse")
    assert store.read("staging", "shops").select("key").collect() == [(7,)]
    # The row without a time matches nothing and is added by each load.
    assert [r["id"] for r in store.read_master("staging", "visits").orderBy("id").collect()] == [None, None, "a", "new"]


def test_a_missing_folder_has_no_files(spark, scratch):
    assert read_drop_folder(spark, f"{scratch}/nothing").isEmpty()
