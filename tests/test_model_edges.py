"""The activity model, the day filter and the upsert on a hand-made edge table."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from eventweave.functions.text import empty_to_null
from eventweave.functions.timestamps import day_filter, day_window
from eventweave.plans import model

SCHEMA = ("id string, event_type string, username string, user_email string, user_type string, "
          "organization_name string, plan_name string, received_at timestamp_ntz, source_file string")

# Invented rows that exercise microseconds, shared keys, empty strings, midnight,
# exact duplicates, an apostrophe, the text 'none' and a NULL timestamp.
EDGE = [
    ("u1", "User Created", "ann", "a@x", "Admin", "Acme", None, datetime(2024, 3, 1, 9, 0, 0, 1), "f1"),
    ("u1", "User Updated", "ann", "a@x", "Admin", "Acme", None, datetime(2024, 3, 1, 17, 0), "f1"),
    ("u2", "User Created", "bob", "b@x", "Admin", "Acme", None, datetime(2024, 3, 1, 9, 0, 0, 1), "f1"),
    ("u2", "User Updated", "bob", "b@x", "User", "Beta", None, datetime(2024, 3, 1, 23, 59, 59, 999999), "f1"),
    ("u5", "User Created", "", "", "", "Beta", None, datetime(2024, 3, 1, 12, 0), "f1"),
    ("u3", "User Created", "cy", "c@x", "User", None, None, datetime(2024, 3, 2, 0, 0), "f2"),
    ("u3", "User Created", "cy", "c@x", "User", None, None, datetime(2024, 3, 2, 0, 0), "f2"),
    ("u4", "User Created", "o'neil", "o@x", "User", "none", None, datetime(2024, 3, 2, 8, 0), "f2"),
    ("u6", "User Created", "dee", "d@x", "User", "Acme", None, None, "f2"),
]


@pytest.fixture
def edge(spark):
    return spark.createDataFrame(EDGE, SCHEMA)


def test_fact_table_on_edge_rows(edge):
    facts = model.fact_events(empty_to_null(edge, ["username", "user_type"])).collect()
    got = sorted([tuple(r) for r in facts], key=lambda r: tuple((v is None, str(v)) for v in r))
    expected = sorted([
        (date(2024, 3, 1), "Acme", "Admin", 4, 2, 2, 2),
        (date(2024, 3, 1), "Acme", "Admin", 4, 2, 2, 2),
        (date(2024, 3, 1), "Beta", "User", 4, 2, 2, 1),
        (date(2024, 3, 1), "Beta", None, 4, 2, 2, 1),
        (date(2024, 3, 2), None, "User", 2, 2, 1, 2),
        (date(2024, 3, 2), "none", "User", 2, 2, 1, 2),
        (None, "Acme", "User", None, None, None, None),
    ], key=lambda r: tuple((v is None, str(v)) for v in r))
    assert got == expected
    days = [r[0] for r in facts]
    assert days[-1] is None and all(a <= b for a, b in zip(days[:-1], days[1:-1]))


def test_empty_strings_count_as_names_without_the_batch_rule(edge):
    counts = {r[0]: r[1] for r in model.unique_users_by_date(model.daily_activity(edge)).collect()}
    assert counts[date(2024, 3, 1)] == 3


def test_day_filter_is_closed_by_default(edge):
    assert day_filter(edge, "received_at", "2024-03-01").count() == 7
    assert day_filter(edge, "received_at", "2024-03-01", inclusive_end=False).count() == 5


@pytest.mark.parametrize("bad", ["2024-3-1", "2024-02-30", "yesterday", "2024-03-01 ", None])
def test_malformed_day_raises(bad):
    with pytest.raises(ValueError):
        day_window(bad)


def test_fact_rows_attach_measures_to_groups_and_repeat_them(spark, capsys):
    rows = [("2025-01-01", f"u{i}", "Admin" if i % 2 else None, None if i % 3 else "Org") for i in range(12)] + [(None, "u", None, None)] * 2
    base = model.daily_activity(spark.createDataFrame(rows, "received_at string, username string, user_type string, organization_name string")
                                .withColumn("received_at", F.col("received_at").cast("timestamp_ntz")))
    facts = model.fact_rows(base)
    facts.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
    got = sorted((tuple(r)[1:] for r in facts.collect()), key=str)
    assert got == sorted([("Org", "Admin", 12, 12, 4, 6)] * 2 + [("Org", None, 12, 12, 4, 6)] * 2 + [(None, "Admin", 12, 12, 8, 6)] * 4
                         + [(None, None, 12, 12, 8, 6)] * 4 + [(None,) * 6], key=str)
