"""Every query that has reference SQL returns the same bag of rows as that SQL in DuckDB.

Runs over the smallest data folder and over the folder of odd rows (NULLs,
repeated rows, repeated keys).
"""

from __future__ import annotations

from pathlib import Path

import pytest

import eventweave
from eventweave import jobs
from tests.conftest import duck_for
from tests.helpers import as_bag

PACKAGE = Path(eventweave.__file__).parent
SQL_FILES = {p.stem: p for sub in ("plans", "operators", "sources", "streaming") for p in (PACKAGE / sub).glob("*.sql")}
# The per-day backfill runs one load per calendar day; it is covered on a small fixture instead.
SLOW = {"day_by_day_backfill"}
NAMES = sorted(n for n in SQL_FILES if n not in SLOW)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, data_root, name, folder_name):
    folder = f"{data_root}/{folder_name}"
    got = getattr(jobs, name)(spark, folder).collect()
    expected = duck_for(folder).sql(SQL_FILES[name].read_text()).fetchall()
    assert as_bag(got) == as_bag(expected)
