"""Large JSON arrays, read in many byte ranges, give the records that one parse of the whole file gives."""

from __future__ import annotations

import json
import os
import random

import pytest

from eventweave.sources.large_json import array_records


def made_up_records(count: int) -> list[dict]:
    """Made-up records full of braces, quotes, backslashes and nested values."""
    draw = random.Random(5)
    bits = ["}", "{", '"', "\\", "[", "]", ",", "\n", " ", "a", "é", "😀", '\\"', "}, {", " "]
    text = lambda most: "".join(draw.choices(bits, k=draw.randint(0, most)))
    return [{"id": i, text(3): text(40), "more": draw.choice([None, {}, {"a": [{"b": text(9)}]}, [], 1.5]),
             "last": text(3000 if i % 97 == 0 else 5)} for i in range(count)]


@pytest.mark.parametrize("indent", [None, 2])
def test_records_match_one_parse(spark, scratch, indent):
    files = {"a.json": made_up_records(3000), "b.json": made_up_records(40), "empty.json": []}
    os.makedirs(f"{scratch}/in")
    for name, records in files.items():
        with open(f"{scratch}/in/{name}", "w", encoding="utf-8") as handle:
            json.dump(records, handle, indent=indent, ensure_ascii=False)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        found = array_records(spark, f"{scratch}/in", f"{scratch}/out").collect()
        ranges = spark.read.option("lineSep", "}").text(f"{scratch}/in").rdd.getNumPartitions()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert ranges > 30
    got = {(r["file_path"].rsplit("/", 1)[1], r["record_index"]): json.loads(r["record"]) for r in found}
    assert len(got) == len(found)
    assert got == {(name, i): record for name, records in files.items() for i, record in enumerate(records)}


@pytest.mark.parametrize("text", ['[{"a": 1}, {"b": 2', '[{"a": 1}', '[{"a": 1}\n', '[{"a": "x}]'])
def test_a_file_that_is_cut_off_is_an_error(spark, scratch, text):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/cut.json", "w") as handle:
        handle.write(text)
    with pytest.raises(Exception, match="not one complete JSON array"):
        array_records(spark, f"{scratch}/in", f"{scratch}/out")
