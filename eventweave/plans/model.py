"""The daily activity model.

The base of every measure is the set of distinct (day, username, user type,
organization) tuples; values are used exactly as stored and NULL is a value
for grouping. Each fact row is one base tuple (username dropped, so identical
fact rows are legitimate) carrying four measures:

* ``total_events_by_date`` - base tuples that day (tuples, not events);
* ``total_events_by_date_unique_users`` - distinct non-NULL usernames that day;
* ``total_events_by_date_by_org`` - base tuples that day and organization;
* ``total_events_by_date_by_usertype`` - base tuples that day and user type.

Days are matched with plain equality, so a tuple with a NULL day keeps its row
with NULL measures; organization and user type match NULL-safely, so the NULL
group gets its own count and never collides with the text 'none'.

Plan shape: one scan and one shuffle build the distinct base, shared by all
branches. Its tuples are counted by day, organization and user type, and the
measures are attached to these groups: those per organization within a range of
days and organizations, those per day and per day and user type by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from eventweave.functions.timestamps import timestamp_to_date

DAY = "received_at"
BASE_COLUMNS = [DAY, "username", "user_type", "organization_name"]
FACT_COLUMNS = [DAY, "organization_name", "user_type", "total_events_by_date",
                "total_events_by_date_unique_users", "total_events_by_date_by_org",
                "total_events_by_date_by_usertype"]


def daily_activity(events: DataFrame) -> DataFrame:
    """Distinct (day, username, user_type, organization_name) tuples."""
    return events.select(timestamp_to_date(F.col("received_at")).alias(DAY),
                         "username", "user_type", "organization_name").distinct()


def daily_totals(base: DataFrame) -> DataFrame:
    """Per day: base tuples and distinct non-NULL usernames, in one aggregate."""
    return base.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("total_events_by_date"),
        F.count_distinct("username").alias("total_events_by_date_unique_users"))


def events_by_date(base: DataFrame) -> DataFrame:
    return base.groupBy(DAY).agg(F.count(F.lit(1)).alias("total_events_by_date"))


def unique_users_by_date(base: DataFrame) -> DataFrame:
    return base.groupBy(DAY).agg(F.count_distinct("username").alias("total_events_by_date_unique_users"))


def events_by_org(base: DataFrame) -> DataFrame:
    return base.groupBy(DAY, "organization_name").agg(
        F.count(F.lit(1)).alias("total_events_by_date_by_org"))


def events_by_usertype(base: DataFrame) -> DataFrame:
    return base.groupBy(DAY, "user_type").agg(
        F.count(F.lit(1)).alias("total_events_by_date_by_usertype"))


def _tag_with_group_size(base: DataFrame, key: str, measure: str, sizes: DataFrame) -> DataFrame:
    """Each base tuple with the size of its (day, key) group, NULL equal to NULL in both.

    The same result as ``count(*) OVER (PARTITION BY day, key)``, computed as
    a partial-then-final aggregate joined back, so a group holding a large share
    of the tuples never has to sit in one task's window buffer.
    """
    b, g = base.alias("b"), sizes.alias("g")
    cond = (F.col(f"b.{DAY}").eqNullSafe(F.col(f"g.{DAY}")) & F.col(f"b.{key}").eqNullSafe(F.col(f"g.{key}")))
    return b.join(g, cond, "left").select(*[F.col(f"b.{c}") for c in base.columns], F.col(f"g.{measure}"))


def window_count_usertype(base: DataFrame) -> DataFrame:
    """Each base tuple tagged with the size of its (day, user type) group."""
    return _tag_with_group_size(base, "user_type", "total_events_by_date_by_usertype", events_by_usertype(base))


def window_count_org(base: DataFrame) -> DataFrame:
    """Each base tuple tagged with the size of its (day, organization) group."""
    return _tag_with_group_size(base, "organization_name", "total_events_by_date_by_org", events_by_org(base))


def _same_day(left: str, right: str):
    return F.col(f"{left}.{DAY}").eqNullSafe(F.col(f"{right}.{DAY}"))


def _dated(measure: str, left: str = "b"):
    """A joined measure, NULL when the base tuple has no day (days match by plain equality)."""
    return F.when(F.col(f"{left}.{DAY}").isNotNull(), F.col(measure)).alias(measure.split(".", 1)[1])


def join_daily_totals(base: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Attach the two per-day measures; a NULL day gets NULL measures."""
    totals = daily_totals(base) if totals is None else totals
    b, d = base.alias("b"), totals.alias("d")
    return b.join(d, _same_day("b", "d"), "left").select(
        *[F.col(f"b.{c}") for c in base.columns],
        _dated("d.total_events_by_date"), _dated("d.total_events_by_date_unique_users"))


def join_null_safe(base: DataFrame) -> DataFrame:
    """Attach the per-organization and per-user-type counts.

    Organization and user type match NULL-safely, so every tuple with a day
    matches exactly one group; a NULL day gets NULL counts.
    """
    b = base.alias("b")
    o = events_by_org(base).alias("o")
    t = events_by_usertype(base).alias("t")
    return (b.join(o, _same_day("b", "o") & F.col("b.organization_name").eqNullSafe(F.col("o.organization_name")),
                   "left")
             .join(t, _same_day("b", "t") & F.col("b.user_type").eqNullSafe(F.col("t.user_type")), "left")
             .select(*[F.col(f"b.{c}") for c in base.columns],
                     _dated("o.total_events_by_date_by_org"), _dated("t.total_events_by_date_by_usertype")))


def fact_rows(base: DataFrame) -> DataFrame:
    """Fact rows (unordered, each task holding a range of days) from base tuples.

    Tuples that differ only in their username give identical fact rows. They
    are counted first, so the measures are attached once to each such group,
    which is then repeated as often as it has tuples.

    Days are joined NULL-safely and the measures of a NULL day are then set to
    NULL, which equals a plain-equality left join. Joining this way keeps the
    optimizer from adding a NOT NULL filter to the measure branches only, so
    all branches share one shuffle of the base instead of recomputing it.
    """
    groups = base.groupBy(DAY, "organization_name", "user_type").agg(F.count(F.lit(1)).alias("_tuples"))
    by_org = F.sum("_tuples").over(Window.partitionBy(DAY, "organization_name"))  # a row per user type
    by_type = groups.groupBy(DAY, "user_type").agg(F.sum("_tuples").alias("total_events_by_date_by_usertype"))
    g = (groups.repartitionByRange(DAY, "organization_name")
         .withColumn("total_events_by_date_by_org", by_org).alias("g"))
    d = F.broadcast(daily_totals(base)).alias("d")  # one short row per day
    t = F.broadcast(by_type).alias("t")  # one per day and user type

    return (g.join(d, _same_day("g", "d"), "left")
             .join(t, _same_day("g", "t") & F.col("g.user_type").eqNullSafe(F.col("t.user_type")), "left")
             .select(F.col(f"g.{DAY}").alias(DAY),
                     F.col("g.organization_name").alias("organization_name"),
                     F.col("g.user_type").alias("user_type"),
                     _dated("d.total_events_by_date", "g"), _dated("d.total_events_by_date_unique_users", "g"),
                     _dated("g.total_events_by_date_by_org", "g"), _dated("t.total_events_by_date_by_usertype", "g"),
                     F.explode(F.sequence(F.lit(1), F.col("g._tuples").cast("int"))).alias("_copy"))
             .drop("_copy"))


def sort_by_date(facts: DataFrame) -> DataFrame:
    """Order by day ascending with NULL days last; further keys let a large day spread over several tasks."""
    return facts.orderBy(F.col(DAY).asc_nulls_last(), "organization_name", "user_type")


def fact_events(events: DataFrame) -> DataFrame:
    """The fact table over an event history, ordered by day (NULL last)."""
    return sort_by_date(fact_rows(daily_activity(events)))
