"""Sessionization across task boundaries against a plain Python sweep."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from eventweave.streaming.messages import sessions
from tests.helpers import as_bag


def python_sessions(rows, gap=timedelta(minutes=30)):
    by_user = {}
    for uid, ts in rows:
        by_user.setdefault(uid, []).append(ts)
    out = []
    for uid, times in by_user.items():
        times.sort()
        start = prev = times[0]
        n = 0
        for t in times:
            if t - prev > gap:
                out.append((uid, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        out.append((uid, start, prev, n))
    return out


def test_hot_user_sessions_match_python(spark):
    rng = random.Random(11)
    base = datetime(2025, 1, 1)
    rows, t = [], base
    # Made-up history: one very active user, gaps of exactly 30 minutes, just over, and repeats.
    for _ in range(4000):
        t += rng.choice([timedelta(minutes=30), timedelta(minutes=30, microseconds=1), timedelta(seconds=5),
                         timedelta(hours=3), timedelta(0)])
        rows.append(("hot", t))
    for uid in ("a", "b"):
        for _ in range(20):
            rows.append((uid, base + timedelta(minutes=rng.randint(0, 2000))))
    frame = spark.createDataFrame(rows, "id string, received_at timestamp_ntz").repartition(7)
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        result = sessions(frame)
        got = result.collect()
        spans = (frame.repartitionByRange("id", "received_at").selectExpr("id", "spark_partition_id() AS p")
                 .where("id = 'hot'").select("p").distinct().count())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert spans > 5
    assert as_bag(got) == as_bag(python_sessions(rows))
