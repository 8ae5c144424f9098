"""How users and organizations changed over time: periods of validity and daily headcounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from eventweave.functions.timestamps import timestamp_to_date
from eventweave.plans.reports import DELETED, STATE_COLUMNS, latest_event, normalize_name


def _states(events: DataFrame, *by: str) -> DataFrame:
    """The latest event of each group as a user state: ``by``, the state columns and ``is_deleted``."""
    latest = events.groupBy(*by).agg(F.min(latest_event()).alias("s"))
    return latest.select(*by, *[F.col(f"s.{c}").alias(c) for c in STATE_COLUMNS],
                         F.coalesce(F.col("s.event_type") == DELETED, F.lit(False)).alias("is_deleted"))


def _timed(events: DataFrame) -> DataFrame:
    return (events.where(F.col("id").isNotNull() & F.col("received_at").isNotNull())
            .withColumn("day", timestamp_to_date(F.col("received_at"))))


def _beside(rows: DataFrame, value: Column, forward: bool, by: list[str]) -> DataFrame:
    """Adds ``_beside``: ``value`` of the id's next (or previous) row in ``received_at`` order.

    Rows are ordered within each group of ``by``: the id, or the id and a ``slice`` of its time. Then a table with
    one row per slice carries the value from one to the next. ``value`` must not be NULL; NULL means that no row
    follows.
    """
    step, nearest = (F.lead, F.min_by) if forward else (F.lag, F.max_by)
    within = rows.withColumn("_beside", step(value).over(Window.partitionBy(*by).orderBy("received_at")))
    if "slice" not in by:
        return within
    edges = (rows.where("slice is not null").groupBy(*by).agg(nearest(value, F.col("received_at")).alias("_edge"))
             .select(*by, step("_edge").over(Window.partitionBy("id").orderBy("slice")).alias("_across")))
    return (within.join(edges, by, "left")
            .withColumn("_beside", F.coalesce("_beside", "_across")).drop("_across"))


def user_history(events: DataFrame, long_history: int = 1_000_000) -> DataFrame:
    """Every state a user had, with the period in which it held.

    Of several events of a user at one time, the one that decides the current
    state counts. Equal successive states form one period; the last is open.

    Events move between tasks once, by user. Only users with more than ``long_history`` events, too many for one
    task, are cut into slices of a day; there is at most one of them for as many events.
    """
    columns = [*STATE_COLUMNS, "is_deleted"]
    timed, by = _timed(events), ["id"]
    long_ids = [r["id"] for r in timed.groupBy("id").count().where(F.col("count") > long_history).select("id").collect()]
    if long_ids:
        timed, by = timed.withColumn("slice", F.when(F.col("id").isin(long_ids), F.col("day"))), ["id", "slice"]
    needed = timed.select(*by, "event_type", *STATE_COLUMNS, "received_at")
    states = _states(needed.repartition(*by), *by, "received_at")
    state = F.struct(*columns)
    changes = _beside(states, state, False, by).where(~F.col("_beside").eqNullSafe(state)).drop("_beside")
    return _beside(changes, F.col("received_at"), True, by).select(
        "id", *columns, F.col("received_at").alias("valid_from"), F.col("_beside").alias("valid_to"))


def org_headcount_by_day(events: DataFrame) -> DataFrame:
    """Live users of each organization after every day on which somebody joined or left it.

    Users are compared by their state at the end of each day, so a change undone
    within a day does not count. The windows see one row per user or
    organization and day.
    """
    member = F.when(~F.col("is_deleted"), F.struct("organization_name"))
    by_day = Window.partitionBy("id").orderBy("day")
    moves = (_states(_timed(events), "id", "day").select("id", "day", member.alias("now"))
             .withColumn("before", F.lag("now").over(by_day)).where(~F.col("now").eqNullSafe(F.col("before"))))
    change = F.filter(F.array(F.struct(F.col("now").alias("org"), F.lit(1).alias("joined")),
                              F.struct(F.col("before").alias("org"), F.lit(0).alias("joined"))),
                      lambda c: c["org"].isNotNull())
    daily = (moves.select("day", F.explode(change).alias("c"))
             .groupBy(F.col("c.org.organization_name").alias("organization_name"), "day")
             .agg(F.count(F.when(F.col("c.joined") == 1, 1)).alias("users_joined"),
                  F.count(F.when(F.col("c.joined") == 0, 1)).alias("users_left")))
    so_far = Window.partitionBy("organization_name").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("users", F.sum(F.col("users_joined") - F.col("users_left")).over(so_far))


def org_snapshot_history(snapshots: DataFrame) -> DataFrame:
    """The periods in which each organization carried each name, from its snapshot files.

    Files count in order of delivery, then path. A file that leaves out an
    organization changes nothing. The windows see one row per organization and file.
    """
    per_file = (snapshots.where(F.col("organization_name").isNotNull())
                .groupBy("organization_key", "delivered_at", "source_file")
                .agg(F.min("organization_name").alias("organization_name")))
    order = Window.partitionBy("organization_key").orderBy("delivered_at", "source_file")
    starts = (per_file.withColumn("_before", F.lag("organization_name").over(order))
              .where(~F.col("organization_name").eqNullSafe(F.col("_before"))))
    return starts.select("organization_key", "organization_name", F.col("delivered_at").alias("valid_from"),
                         F.lead("delivered_at").over(order).alias("valid_to"),
                         F.col("source_file").alias("from_file"), F.lead("source_file").over(order).alias("to_file"))


def org_at_receipt(events: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every event row with the key of the organization that carried its organization name when it was received.

    Names match as in :func:`normalize_name`; of several organizations the smallest key counts. Periods are cut
    into calendar months, so that the events of a very common name spread over as many groups, and each event
    meets one row with the periods of its name and month. All that is later than the last change is one slice.
    """
    def month(time: Column) -> Column:
        return F.year(time) * 12 + F.month(time)

    periods = (org_snapshot_history(snapshots).where("valid_to is null or valid_from < valid_to")
               .select(normalize_name(F.col("organization_name")).alias("_name"), "organization_key", "valid_from", "valid_to"))
    after = (snapshots.agg(F.max(month(F.col("delivered_at")))).first()[0] or 0) + 1
    until = F.coalesce(month(F.col("valid_to")), F.lit(after))
    sliced = (periods.withColumn("_slice", F.explode(F.sequence(month(F.col("valid_from")), until)))
              .groupBy("_name", "_slice").agg(F.collect_set(F.struct("organization_key", "valid_from", "valid_to")).alias("_periods")))
    time = F.col("received_at")
    fits = F.filter("_periods", lambda p: (p["valid_from"] <= time) & (p["valid_to"].isNull() | (time < p["valid_to"])))
    return (events.withColumn("_name", normalize_name(F.col("organization_name")))
            .withColumn("_slice", F.least(month(time), F.lit(after))).join(sliced, ["_name", "_slice"], "left")
            .select(*events.columns, F.array_min(F.transform(fits, lambda p: p["organization_key"])).alias("organization_key")))
