"""Message bodies on the real tables against a plain Python encoder (json.loads / json.dumps)."""

from __future__ import annotations

import json

import pytest

from eventweave import jobs
from tests.helpers import as_bag

FIELDS = ["id", "event_type", "username", "user_email", "user_type", "organization_name", "plan_name",
          "received_at"]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_json_encode_matches_python(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    rows = spark.read.parquet(f"{folder}/event_records.parquet").collect()
    expected = []
    for row in rows:
        record = {f: row[f] for f in FIELDS}
        if record["received_at"] is not None:
            record["received_at"] = record["received_at"].strftime("%Y-%m-%d %H:%M:%S.%f")
        expected.append((json.dumps(record),))
    assert as_bag(jobs.json_encode(spark, folder).collect()) == as_bag(expected)


def _python_messages(path, body):
    try:
        value = json.loads(body)
    except ValueError:
        return []
    if isinstance(value, dict):
        return [(path, 0, json.dumps(value))]
    if isinstance(value, list) and all(isinstance(e, dict) for e in value):
        return [(path, i, json.dumps(e)) for i, e in enumerate(value)]
    return []


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_stream_publish_matches_python(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    expected = []
    for row in spark.read.parquet(f"{folder}/raw_files.parquet").collect():
        if row.file_path.startswith("events/") and row.file_path.endswith(".json"):
            expected.extend(_python_messages(row.file_path, row.body))
    assert as_bag(jobs.stream_publish(spark, folder).collect()) == as_bag(expected)
