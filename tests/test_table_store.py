"""Table replacement keeps the previous contents when a rebuild fails."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from eventweave.tables import TableStore


def test_failed_replace_keeps_previous_version(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="eventweave-store-"))
    store.replace(spark.range(5), "modelled", "facts")
    broken = spark.range(10).withColumn("x", F.when(F.col("id") == 7, F.raise_error(F.lit("boom")))
                                        .otherwise(F.col("id")))
    with pytest.raises(Exception):
        store.replace(broken, "modelled", "facts")
    assert sorted(r.id for r in store.read("modelled", "facts").collect()) == [0, 1, 2, 3, 4]
    store.replace(spark.range(3), "modelled", "facts")
    assert store.read("modelled", "facts").count() == 3


def test_partition_swap_leaves_other_partitions(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="eventweave-store-"))
    rows = spark.range(30).withColumn("p", (F.col("id") % 3).cast("string"))
    store.create_master(rows, "staging", "history", "p", ["id"])
    store.overwrite_partitions(spark.range(100, 102).withColumn("p", F.lit("1")), "staging", "history", "p")
    got = {(str(r.p), r.id) for r in store.read_master("staging", "history").collect()}
    assert {i for p, i in got if p == "1"} == {100, 101}
    assert {i for p, i in got if p == "0"} == set(range(0, 30, 3))
    assert {i for p, i in got if p == "2"} == set(range(2, 30, 3))
