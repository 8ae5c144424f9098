"""Periods of user states, with and without users whose history is cut into days."""

from __future__ import annotations

from eventweave.plans.history import user_history


def _events(spark):
    """Made-up events: three users, some with states that last over midnight and return later."""
    return spark.range(120).selectExpr(
        "if(id % 7 = 0, null, concat('u', id % 3)) as id", "'User Updated' as event_type", "'n' as username",
        "nullif(concat('m', int(id / 20) % 2), 'm1') as user_email", "'t' as user_type", "'o' as organization_name",
        "concat('p', int(id / 9) % 3) as plan_name",
        "timestamp_ntz'2025-03-01 00:00:00' + make_dt_interval(0, int(id * 5)) as received_at")


def test_long_histories_give_the_same_periods(spark):
    events = _events(spark)
    whole = sorted(map(tuple, user_history(events).collect()), key=str)
    assert len(whole) > 30
    assert sorted(map(tuple, user_history(events, long_history=0).collect()), key=str) == whole
    some = events.where("id != 'u1' or received_at < timestamp_ntz'2025-03-10'")
    assert (sorted(map(tuple, user_history(some, long_history=25).collect()), key=str)
            == sorted(map(tuple, user_history(some).collect()), key=str))


def test_events_move_between_tasks_once(spark):
    plan = user_history(_events(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
