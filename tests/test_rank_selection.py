"""Distributed exact order statistics against sorting in Python."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from eventweave.plans.reports import value_at_rank


def test_lower_median_per_group_matches_sorting(spark):
    rng = random.Random(3)
    # Made-up values: one hot group with most rows, small groups, ties and a NULL group.
    rows = [("hot", float(rng.randint(0, 500))) for _ in range(3000)]
    rows += [(g, float(rng.randint(0, 9))) for g in ("a", "b", "c") for _ in range(rng.randint(1, 7))]
    rows += [(None, 4.0), (None, 2.0), ("solo", 1.5)]
    frame = spark.createDataFrame(rows, "g string, v double").repartition(16)
    got = {r[0]: r[1] for r in value_at_rank(frame, "g", "v", F.ceil(F.col("_n") / F.lit(2))).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    expected = {g: sorted(vs)[math.ceil(len(vs) / 2) - 1] for g, vs in groups.items()}
    assert got == expected


def test_any_rank_expression(spark):
    rows = [("x", float(i)) for i in range(1, 101)]
    frame = spark.createDataFrame(rows, "g string, v double")
    got = value_at_rank(frame, "g", "v", F.ceil(F.col("_n") * F.lit(0.9))).collect()
    assert [tuple(r) for r in got] == [("x", 90.0)]
