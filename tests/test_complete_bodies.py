"""Bodies are read whole or refused, and long histories keep every event."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventweave.functions.json import read_json, reencode_records
from eventweave.operators.conform import message_checks
from eventweave.plans.reports import value_at_rank
from eventweave.sources.raw_files import record_count, scan_records, unreadable_files
from eventweave.spec import ColumnSpec, TableSpec
from eventweave.streaming.messages import sessions


@pytest.mark.parametrize("body, records", [
    ('{"id":"a"}', 1), ('[{"id":"a"},{"id":"b"}]', 2), (' [] \n', 0),
    ('{"id":"a"}\n{"id":"b"}', None), ('[{"id":"a"}][{"id":"b"}]', None), ('{"id":"a"},{"id":"b"}', None),
    ('{"id":"a"} junk', None), ('[{"id":"a"}', None), ("", None), ("7", None)])
def test_only_complete_bodies_have_records(spark, body, records):
    files = spark.createDataFrame([("events/x.json", body)], "file_path string, body string")
    assert record_count(files).first()["records"] == records


def test_scalars_are_valid_json_and_several_values_are_not(spark):
    rows = spark.createDataFrame([("7",), ("null",), ('"a"',), ("7 8",), ("tru",)], "t string")
    assert [r[0] for r in rows.select(read_json(F.col("t"), [])["kind"].isNotNull()).collect()] == [True, True, True, False, False]


# Made-up values whose text a parser could render anew.
WRITTEN = ["1.50", "1e2", "1" * 50, '{"b":1,"a":[2.0,null]}', "true"]


def test_field_texts_are_those_of_the_file(spark):
    record = '{"id": "old", "received_at": null, "extra": 1, ' + ", ".join(
        f'"f{i}": {text}' for i, text in enumerate(WRITTEN)) + ', "id": "new"}'
    keys = ["id", *[f"f{i}" for i in range(len(WRITTEN))], "received_at", "absent"]
    files = spark.createDataFrame([("events/a.json", f"[{record}]")], "file_path string, body string")
    assert scan_records(files, keys).first()[2:] == ("new", *WRITTEN, None, None)
    spec = TableSpec("t", "t", "staging", tuple(ColumnSpec(k, "varchar") for k in keys))
    message = message_checks(spark.createDataFrame([(1, record)], "message_id long, value string"), spec).first()
    assert tuple(message[k] for k in keys) == ("new", *WRITTEN, None, None)
    assert message["reason"] == "missing_key"
    sent = files.select(F.explode(reencode_records(F.col("body"))).alias("value"))
    assert all(f'"f{i}": {text}' in sent.first()[0] for i, text in enumerate(WRITTEN) if "{" not in text)


def test_a_file_beyond_the_size_of_a_variant_is_read_whole(spark):
    row = '{"id":"' + "x" * 990 + '"}'
    body = F.concat(F.lit("["), F.repeat(F.lit(row + ","), 139_999), F.lit(row + "]"))
    files = spark.range(1).select(F.lit("events/large.json").alias("file_path"), body.alias("body"))
    assert record_count(files).first()["records"] == 140_000
    assert unreadable_files(files).isEmpty()


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_long_histories_keep_every_event(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        rows = spark.range(400_000).select(
            F.when(F.col("id") % 2 == 0, "hot").otherwise(F.concat(F.lit("u"), F.col("id") % 997)).alias("id"),
            F.expr("timestamp_ntz'2025-01-01 00:00:00' + make_dt_interval(0, 0, 0, id * 40)").alias("received_at"))
        found = sessions(rows)
        assert found.agg(F.sum("events")).first()[0] == 400_000
        assert found.where("id = 'hot'").count() == 1
        groups = spark.range(50_000).select((F.col("id") % 201).alias("g"), (F.col("id") * 7919 % 50_021 / 10.0).alias("v"))
        assert value_at_rank(groups, "g", "v", F.ceil(F.col("_n") / 2)).count() == 201
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
