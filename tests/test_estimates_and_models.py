"""Queries without one fixed answer: sketches within their stated error, SQL models, hourly windows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from eventweave import jobs
from eventweave.plans import model
from eventweave.sources.tables import read_table
from tests.conftest import duck_for
from tests.helpers import as_bag


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_approx_unique_users_within_error(spark, folder):
    exact = dict(duck_for(folder).sql(
        "SELECT CAST(received_at AS DATE), count(DISTINCT username) FROM event_records GROUP BY 1").fetchall())
    got = dict(map(tuple, jobs.approx_unique_users_by_date(spark, folder).collect()))
    assert set(got) == set(exact)
    for day, n in exact.items():
        allowed = 2 if n < 40 else 0.05 * n
        assert abs(got[day] - n) <= max(allowed, 0.05 * n), (day, n, got[day])


def test_activity_quantiles_within_rank_error(spark, folder):
    con = duck_for(folder)
    per_user = con.sql("""
        WITH l AS (SELECT id, count(*) OVER (PARTITION BY id) AS events,
                          row_number() OVER (PARTITION BY id ORDER BY received_at DESC NULLS LAST,
                                             organization_name ASC NULLS LAST) AS rn,
                          CASE WHEN max(received_at) OVER (PARTITION BY id) IS NULL THEN NULL
                               ELSE organization_name END AS org
                   FROM event_records WHERE id IS NOT NULL)
        SELECT org, events FROM l WHERE rn = 1""").fetchall()
    by_org = {}
    for org, events in per_user:
        by_org.setdefault(org, []).append(events)
    got = {r[0]: r for r in jobs.approx_user_activity_quantiles(spark, folder).collect()}
    assert set(got) == set(by_org)
    for org, values in by_org.items():
        values.sort()
        n = len(values)
        assert got[org][1] == n
        for q, estimate in ((0.5, got[org][2]), (0.9, got[org][3])):
            target = max(1, math.ceil(q * n))
            slack = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (org, q)


def test_heavy_hitters_respect_bounds(spark, folder):
    con = duck_for(folder)
    total = con.sql("SELECT count(*) FROM event_records").fetchall()[0][0]
    counts = dict(con.sql("SELECT organization_name, count(*) FROM event_records GROUP BY 1").fetchall())
    got = dict(map(tuple, jobs.heavy_hitter_orgs(spark, folder).collect()))
    for org, n in counts.items():
        if n >= 0.05 * total:
            assert org in got
        if n < 0.04 * total:
            assert org not in got
    for org, estimate in got.items():
        assert abs(estimate - counts[org]) <= 0.005 * total


def test_sql_model_fact_equals_dataframe_model(spark, small_dir):
    from eventweave.plans import sql_model
    from eventweave.tables import TableStore
    import tempfile
    store = TableStore(spark, tempfile.mkdtemp(prefix="eventweave-models-"))
    events = read_table(spark, small_dir, "event_records")
    built = sql_model.run_models(spark, store, {"raw_events": events,
                                                "raw_orgs": read_table(spark, small_dir, "organizations")},
                                 [("fact_events", sql_model.model_sql("fact_events"))])
    assert as_bag(built["fact_events"].collect()) == as_bag(model.fact_rows(model.daily_activity(events)).collect())
    assert jobs.sql_model(spark, small_dir).count() > 0


def test_hourly_org_activity_counts_every_loaded_message_once(spark, small_dir):
    got = jobs.stream_hourly_org_activity(spark, small_dir)
    loaded = jobs.stream_consume(spark, small_dir).where(F.col("received_at").isNotNull())
    expected = (loaded.groupBy(F.date_trunc("hour", F.col("received_at").cast("timestamp")).cast("timestamp_ntz")
                               .alias("window_start"), "organization_name").count())
    assert as_bag(got.select("window_start", "organization_name", "events").collect()) == \
        as_bag(expected.collect())
