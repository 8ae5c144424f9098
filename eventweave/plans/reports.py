"""Reports over the staged event history.

Per-user and per-organization results are computed with aggregates rather than
window sorts wherever a "latest" or "earliest" row is needed: ``min`` over a
struct whose leading fields encode the preference order. Aggregates combine
partially on the map side, so a user or organization holding a large share of
the rows costs a partial aggregate per task instead of one task sorting all of
its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from eventweave.functions.text import length_violations
from eventweave.functions.timestamps import epoch_micros, timestamp_to_date, week_start

CREATED, UPDATED, DELETED = "User Created", "User Updated", "User Deleted"
STATE_COLUMNS = ["username", "user_email", "user_type", "organization_name", "plan_name"]
HOUR_MICROS = 3_600_000_000
DAY_MICROS = 86_400_000_000


def nulls_last(value: Column) -> Column:
    """Orderable key putting NULL after every value (for use inside min over a struct)."""
    return F.struct(value.isNull(), value)


def _event_rank(event_type: Column) -> Column:
    return (F.when(event_type == DELETED, 0).when(event_type == UPDATED, 1)
            .when(event_type == CREATED, 2).otherwise(3))


def latest_event() -> Column:
    """A struct whose minimum over a user's timed events is the event that decides the user's state.

    The greatest ``received_at`` wins; ties prefer a deletion, then an update,
    then a creation, then anything else, then the smallest state values (byte
    order, NULL last).
    """
    return F.struct(
        (-epoch_micros(F.col("received_at"))).alias("neg_ts"),
        _event_rank(F.col("event_type")).alias("rank"),
        *[nulls_last(F.col(c)).alias(f"k_{c}") for c in STATE_COLUMNS],
        F.col("event_type").alias("event_type"),
        F.col("received_at").alias("received_at"),
        *[F.col(c).alias(c) for c in STATE_COLUMNS])


def user_current_state(events: DataFrame) -> DataFrame:
    """Each user's latest known state (see :func:`latest_event`), from one aggregate per id."""
    rows = events.where(F.col("id").isNotNull() & F.col("received_at").isNotNull())
    latest = rows.groupBy("id").agg(F.min(latest_event()).alias("s"), F.count(F.lit(1)).alias("events"))
    return latest.select(
        "id", *[F.col(f"s.{c}").alias(c) for c in STATE_COLUMNS],
        F.col("s.received_at").alias("last_event_at"), "events",
        F.coalesce(F.col("s.event_type") == DELETED, F.lit(False)).alias("is_deleted"))


def active_users_by_org(state: DataFrame) -> DataFrame:
    """Users per organization of their latest state, active ones, and active admins."""
    active = ~F.col("is_deleted")
    return state.groupBy("organization_name").agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(active, 1)).alias("active_users"),
        F.count(F.when(active & (F.col("user_type") == "Admin"), 1)).alias("admins"))


def events_by_type_and_day(events: DataFrame) -> DataFrame:
    return (events.groupBy(timestamp_to_date(F.col("received_at")).alias("day"), "event_type")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("id").alias("users")))


#: Letters that fold to another lower-case letter when case does not matter, and what they fold to.
FOLDED = ("µſςϐϑϕϖϰϱϵẛ\u1fbe", "μsσβθφπκρεṡι")


def normalize_name(name: Column) -> Column:
    """Name for matching: outer white space removed, case folded letter by letter."""
    return F.translate(F.lower(F.regexp_replace(name, r"^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$", "")), *FOLDED)


def org_keys_by_name(orgs: DataFrame) -> DataFrame:
    """Normalized organization name -> smallest organization key with that name."""
    return (orgs.where(F.col("organization_name").isNotNull())
            .groupBy(normalize_name(F.col("organization_name")).alias("_name"))
            .agg(F.min("organization_key").alias("organization_key")))


def org_enrichment(events: DataFrame, orgs: DataFrame) -> DataFrame:
    """Every event row with the key of the organization its name matches (or NULL)."""
    keyed = events.withColumn("_name", normalize_name(F.col("organization_name")))
    return (keyed.join(org_keys_by_name(orgs), on="_name", how="left")
            .select(*events.columns, "organization_key"))


def orphan_org_names(events: DataFrame, orgs: DataFrame) -> DataFrame:
    """Normalized organization names used by events that no organization has.

    Events are aggregated per name first, so the anti-join sees one row per name.
    """
    named = (events.withColumn("name_normalized", normalize_name(F.col("organization_name")))
             .where(F.col("name_normalized").isNotNull() & (F.col("name_normalized") != "")))
    per_name = named.groupBy("name_normalized").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("id").alias("users"))
    known = org_keys_by_name(orgs).select(F.col("_name").alias("name_normalized"))
    return per_name.join(known, on="name_normalized", how="left_anti")


def duplicate_record_report(events: DataFrame) -> DataFrame:
    """Groups of rows identical in every column (NULL equal to NULL) with their size."""
    return (events.groupBy(*events.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def shared_timestamp_report(events: DataFrame) -> DataFrame:
    """``received_at`` values carried by two or more distinct users."""
    return (events.where(F.col("received_at").isNotNull())
            .groupBy("received_at")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("users"))
            .where(F.col("users") >= 2))


FILE_DAY_PATTERN = r"(^|/)([0-9]{4})/([0-9]{2})/([0-9]{2})(/|$)"


def file_day(path: Column) -> Column:
    """Date written as the first YYYY/MM/DD segments of a path; NULL when absent or invalid."""
    text = F.concat_ws("-", *[F.regexp_extract(path, FILE_DAY_PATTERN, i) for i in (2, 3, 4)])
    return F.when(path.rlike(FILE_DAY_PATTERN), text.try_cast("date"))


def late_record_report(events: DataFrame) -> DataFrame:
    """Rows per lag in days between the file's day and the day the record was received."""
    lagged = events.select(F.datediff(file_day(F.col("source_file")),
                                      timestamp_to_date(F.col("received_at"))).alias("lag_days"))
    return (lagged.where(F.col("lag_days").isNotNull())
            .groupBy("lag_days").agg(F.count(F.lit(1)).alias("rows")))


def user_attribute_changes(events: DataFrame) -> DataFrame:
    """Users with more than one distinct name, type or plan over their history."""
    counts = (events.where(F.col("id").isNotNull()).groupBy("id")
              .agg(F.count_distinct("username").alias("usernames"),
                   F.count_distinct("user_type").alias("user_types"),
                   F.count_distinct("plan_name").alias("plans")))
    return counts.where((F.col("usernames") > 1) | (F.col("user_types") > 1) | (F.col("plans") > 1))


def user_lifetimes(events: DataFrame) -> DataFrame:
    """Per user: creation time (earliest creation), organization at creation, first deletion after it.

    Columns: id, created_at, created_org, deleted_at (NULL when never deleted).
    """
    rows = events.where(F.col("id").isNotNull() & F.col("received_at").isNotNull())
    created = (rows.where(F.col("event_type") == CREATED).groupBy("id")
               .agg(F.min(F.struct(F.col("received_at").alias("ts"),
                                   nulls_last(F.col("organization_name")).alias("org_key"),
                                   F.col("organization_name").alias("org"))).alias("c"))
               .select("id", F.col("c.ts").alias("created_at"), F.col("c.org").alias("created_org")))
    deleted = (rows.where(F.col("event_type") == DELETED).select("id", F.col("received_at").alias("deleted_ts"))
               .join(created.select("id", "created_at"), on="id", how="inner")
               .where(F.col("deleted_ts") >= F.col("created_at"))
               .groupBy("id").agg(F.min("deleted_ts").alias("deleted_at")))
    return created.join(deleted, on="id", how="left")


def deletion_cohorts(events: DataFrame) -> DataFrame:
    """Users by creation week with deletions within 7 days, 30 days and ever."""
    life = user_lifetimes(events).withColumn(
        "lifetime", epoch_micros(F.col("deleted_at")) - epoch_micros(F.col("created_at")))
    return (life.groupBy(week_start(F.col("created_at").cast("date")).alias("cohort_week"))
            .agg(F.count(F.lit(1)).alias("users"),
                 F.count(F.when(F.col("lifetime") <= 7 * DAY_MICROS, 1)).alias("deleted_7d"),
                 F.count(F.when(F.col("lifetime") <= 30 * DAY_MICROS, 1)).alias("deleted_30d"),
                 F.count("deleted_at").alias("deleted_ever")))


def time_to_deletion_stats(events: DataFrame) -> DataFrame:
    """Per organization at creation: users deleted, and mean, max and lower-median lifetime in hours."""
    life = (user_lifetimes(events).where(F.col("deleted_at").isNotNull())
            .select(F.col("created_org").alias("organization_name"),
                    ((epoch_micros(F.col("deleted_at")) - epoch_micros(F.col("created_at")))
                     / F.lit(float(HOUR_MICROS))).alias("hours")))
    stats = life.groupBy("organization_name").agg(
        F.count(F.lit(1)).alias("users"), F.avg("hours").alias("mean_hours"), F.max("hours").alias("max_hours"))
    medians = value_at_rank(life, "organization_name", "hours", F.ceil(F.col("_n") / F.lit(2)))
    return (stats.join(medians.withColumnRenamed("hours", "median_hours"),
                       stats["organization_name"].eqNullSafe(medians["organization_name"]), "left")
            .select(stats["organization_name"], "users", "mean_hours", "max_hours", "median_hours"))


def value_at_rank(rows: DataFrame, group: str, value: str, rank) -> DataFrame:
    """Exact value at a 1-based rank (an expression of ``_n``, the group size) within each group.

    Distributed order statistics: equal values are counted first, then whole numbers, which
    tells in which unit range of a group the wanted rank lies; only the distinct values of that
    range are then put in order. Returns (group, value); NULL is a group of its own.
    """
    counted = (rows.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_k"))
               .withColumn("_unit", F.floor(value)))
    w = Window.partitionBy(group).orderBy("_unit")
    target = (counted.groupBy(group, "_unit").agg(F.sum("_k").alias("_c"))
              .withColumn("_offset", F.sum("_c").over(w) - F.col("_c"))
              .withColumn("_n", F.sum("_c").over(Window.partitionBy(group)))
              .withColumn("_wanted", rank - F.col("_offset"))
              .where((F.col("_wanted") > 0) & (F.col("_wanted") <= F.col("_c")))
              .select(F.col(group).alias("_g"), F.col("_unit").alias("_u"), "_wanted"))
    near = counted.join(target, counted[group].eqNullSafe(target["_g"]) & (counted["_unit"] == target["_u"]))
    return (near.withColumn("_upto", F.sum("_k").over(Window.partitionBy(group).orderBy(value)))
            .where((F.col("_upto") >= F.col("_wanted")) & (F.col("_upto") - F.col("_k") < F.col("_wanted")))
            .select(group, value))


def top_orgs_by_unique_users(events: DataFrame, top: int = 5, buckets: int = 64) -> DataFrame:
    """Per day, the organizations with the most distinct users (top ``top``, ties by name)."""
    per_org = (events.where(F.col("received_at").isNotNull() & F.col("id").isNotNull()
                            & F.col("organization_name").isNotNull())
               .groupBy(timestamp_to_date(F.col("received_at")).alias("day"), "organization_name")
               .agg(F.count_distinct("id").alias("users")))
    order = [F.col("users").desc(), F.col("organization_name").asc()]
    # Exact top-k in two steps: the k best of each (day, bucket) are the only candidates for
    # the k best of the day, so no day's organizations have to be ranked in a single task.
    bucket = F.pmod(F.xxhash64("organization_name"), F.lit(buckets))
    candidates = (per_org.withColumn("_bucket", bucket)
                  .withColumn("_r", F.row_number().over(Window.partitionBy("day", "_bucket").orderBy(*order)))
                  .where(F.col("_r") <= top).drop("_bucket", "_r"))
    ranked = candidates.withColumn("rank", F.row_number().over(Window.partitionBy("day").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).select("day", F.col("rank").cast("int"),
                                                     "organization_name", "users")


def plan_mix_by_day(events: DataFrame) -> DataFrame:
    return (events.where(F.col("received_at").isNotNull() & F.col("id").isNotNull())
            .groupBy(timestamp_to_date(F.col("received_at")).alias("day"), "plan_name")
            .agg(F.count_distinct("id").alias("users"), F.count(F.lit(1)).alias("events")))


def approx_unique_users_by_date(events: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL usernames per day (mergeable, fixed memory)."""
    return (events.groupBy(timestamp_to_date(F.col("received_at")).alias("received_at"))
            .agg(F.approx_count_distinct("username", rsd=relative_sd).cast("double")
                 .alias("approx_unique_users")))


def user_activity(events: DataFrame) -> DataFrame:
    """Per id: its event rows and the organization of its latest timed row."""
    latest = F.when(F.col("received_at").isNotNull(), F.struct(
        (-epoch_micros(F.col("received_at"))).alias("neg_ts"),
        nulls_last(F.col("organization_name")).alias("org_key"),
        F.col("organization_name").alias("org")))
    return (events.where(F.col("id").isNotNull()).groupBy("id")
            .agg(F.count(F.lit(1)).alias("events"), F.min(latest).alias("l"))
            .select("id", "events", F.col("l.org").alias("organization_name")))


def approx_user_activity_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per organization: users and approximate 50th/90th percentiles of events per user.

    ``percentile_approx`` keeps a bounded-size summary per group with rank error
    at most 1/accuracy of the group size.
    """
    q = F.percentile_approx("events", [0.5, 0.9], accuracy)
    return (user_activity(events).groupBy("organization_name")
            .agg(F.count(F.lit(1)).alias("users"), q.alias("q"))
            .select("organization_name", "users", F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90")))


def heavy_hitter_orgs(events: DataFrame, share: float = 0.05) -> DataFrame:
    """Organizations (NULL included) holding at least ``share`` of all rows.

    Counting is a partial-then-final hash aggregate, so each task holds at most
    one counter per organization it sees and spills beyond memory; the total
    comes from the same aggregated rows, not a second scan.
    """
    counts = events.groupBy("organization_name").agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    return (counts.where(F.col("n") >= F.lit(share) * total)
            .select("organization_name", F.col("n").cast("double").alias("approx_rows")))


def coalesce_label(events: DataFrame, label: str = "none") -> DataFrame:
    pairs = events.select("organization_name", "user_type").distinct()
    return pairs.select("organization_name", "user_type",
                        F.coalesce(F.col("organization_name"), F.lit(label)).alias("organization_label"),
                        F.coalesce(F.col("user_type"), F.lit(label)).alias("user_type_label"))


def timestamp_to_date_report(events: DataFrame) -> DataFrame:
    return events.select("received_at").distinct().select(
        "received_at", timestamp_to_date(F.col("received_at")).alias("day"))


def day_bounds(events: DataFrame) -> DataFrame:
    """Each day's closed load window and the rows inside it.

    Rows at exactly the next midnight count for both days: the count of a day
    is its own rows plus the next day's midnight rows.
    """
    timed = events.where(F.col("received_at").isNotNull()).select(
        timestamp_to_date(F.col("received_at")).alias("day"), "received_at")
    per_day = timed.groupBy("day").agg(
        F.count(F.lit(1)).alias("own"),
        F.count(F.when(F.col("received_at") == F.col("day").cast("timestamp_ntz"), 1)).alias("midnight"))
    nxt = per_day.select(F.date_sub(F.col("day"), 1).alias("day"), F.col("midnight").alias("next_midnight"))
    return (per_day.join(nxt, on="day", how="left")
            .select("day", F.col("day").cast("timestamp_ntz").alias("window_start"),
                    F.date_add(F.col("day"), 1).cast("timestamp_ntz").alias("window_end"),
                    (F.col("own") + F.coalesce(F.col("next_midnight"), F.lit(0))).alias("rows")))


def length_check(events: DataFrame, lengths: dict[str, int]) -> DataFrame:
    """One row per (row, column) whose value exceeds its declared length."""
    return length_violations(events, lengths, ["id", "received_at", "source_file"])


def org_renames(orgs: DataFrame) -> DataFrame:
    """Organization keys carried under more than one name across snapshot files.

    Per key: the number of distinct non-NULL names, the name in its earliest
    file and the name in its latest file (files in path order; within one file
    the smallest name). Names compare exactly, so a change of case or spaces
    counts as a rename.
    """
    named = orgs.where(F.col("organization_key").isNotNull() & F.col("organization_name").isNotNull())
    names = named.groupBy("organization_key").agg(F.count_distinct("organization_name").alias("names"))
    ends = (named.groupBy("organization_key", "source_file").agg(F.min("organization_name").alias("file_name"))
            .groupBy("organization_key").agg(F.min_by("file_name", "source_file").alias("first_name"),
                                             F.max_by("file_name", "source_file").alias("latest_name")))
    return names.where(F.col("names") > 1).join(ends, "organization_key")
