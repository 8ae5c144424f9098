"""JSON parsing, encoding and CSV round trips against plain Python."""

from __future__ import annotations

import json
import tempfile
from datetime import datetime

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from eventweave.functions.json import encode_record, read_json
from eventweave.sources.csv_text import csv_lines, read_csv, write_csv
from eventweave.spec import ColumnSpec, TableSpec

BODIES = [
    '[{"id": "a", "n": 1.5}, {"id": null}]', '{"id": "b"}', "[]", "42", '[{"id": "c"}, 3]', '[{"id": "d"',
    '{"id": "e"} junk', "{'id': 'f'}", '  [ {"id": "i"} ]  ', "null", '"text"', '[{"a": 1}]\n', "",
    '{"id": "\\u00e9"}', "[[]]", '{"a": {"b": [1, 2]}}',
]


def python_records(body):
    try:
        value = json.loads(body)
    except ValueError:
        return None
    if isinstance(value, dict):
        return 1
    if isinstance(value, list) and all(isinstance(e, dict) for e in value):
        return len(value)
    return None


def test_body_records_agree_with_python(spark):
    frame = spark.createDataFrame([(b,) for b in BODIES], "body string")
    got = [r[0] for r in frame.select(F.size(read_json(F.col("body"), [])["records"])).collect()]
    expected = [python_records(b) for b in BODIES]
    assert [None if g == -1 else g for g in got] == expected


STREAM_SPEC = TableSpec("t", "t", "staging", (
    ColumnSpec("id", "varchar", 300), ColumnSpec("name", "varchar", 100), ColumnSpec("ts", "timestamp")))

# Made-up values with quotes, separators, line breaks, spaces and non-ASCII text.
TEXT = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list('ab ,"\r\n\'#é€😀\t\\')), max_size=8))


@settings(max_examples=5, deadline=None)
@given(rows=st.lists(st.tuples(TEXT, TEXT), min_size=1, max_size=6))
def test_encode_record_round_trips(spark, rows):
    data = [(a, b, datetime(2024, 1, 2, 3, 4, 5, 60)) for a, b in rows]
    frame = spark.createDataFrame(data, "id string, name string, ts timestamp_ntz")
    values = [r[0] for r in frame.select(encode_record(frame.schema, ["id", "name", "ts"])).collect()]
    for value, (a, b, _) in zip(values, data):
        assert json.loads(value) == {"id": a, "name": b, "ts": "2024-01-02 03:04:05.000060"}
        assert value == json.dumps({"id": a, "name": b, "ts": "2024-01-02 03:04:05.000060"})


@settings(max_examples=5, deadline=None)
@given(rows=st.lists(st.tuples(TEXT, TEXT), min_size=1, max_size=6))
def test_csv_round_trip_keeps_nulls_quotes_and_spaces(spark, rows):
    scratch = tempfile.mkdtemp(prefix="eventweave-csv-")
    data = [(a, b, datetime(2024, 1, 2, 3, 4, 5, 7)) for a, b in rows]
    frame = spark.createDataFrame(data, "id string, name string, ts timestamp_ntz")
    folder = f"{scratch}/csv"
    write_csv(frame, ["id", "name", "ts"], folder)
    back = read_csv(spark, folder, STREAM_SPEC).collect()
    assert sorted(map(tuple, back), key=str) == sorted(data, key=str)


def test_csv_lines_quote_only_where_needed(spark):
    frame = spark.createDataFrame([("a,b", " x", "", None, "plain", '#q"')], "a string, b string, c string, "
                                  "d string, e string, f string")
    line = csv_lines(frame, frame.columns).first()[0]
    assert line == '"a,b"," x","",,plain,"#q"""'


def test_csv_load_of_a_missing_folder_raises(spark, scratch):
    with pytest.raises(Exception):
        read_csv(spark, f"{scratch}/absent", STREAM_SPEC).collect()
