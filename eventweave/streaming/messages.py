"""Message-side streams: the message log to the staging table and live reports.

Every query reads the log with a checkpoint and writes through ``foreachBatch``
into tables that a replayed micro-batch leaves unchanged:

* the staging table and the quarantine are written per ``batch_id`` partition;
* derived tables (daily counts, the fact table, sessions) are recomputed from
  the committed staging rows for the keys the batch touched (days, users) and
  swapped in per partition; late messages therefore update their own day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from eventweave.functions.timestamps import (day_window, epoch_micros, ntz_literal, parse_timestamp_text,
                                             timestamp_to_date)
from eventweave.operators.conform import loadable_messages, message_checks
from eventweave.plans import model
from eventweave.sources.tables import spread
from eventweave.spec import TableSpec
from eventweave.streaming.sinks import BATCH, write_batch
from eventweave.tables import replace_partitions

LATE_AFTER_MICROS = 3_600_000_000
SESSION_GAP_MICROS = 30 * 60 * 1_000_000
PART = "part"


class MessageConsumer:
    """Consumes a message log into a staging table (plus quarantine) exactly once.

    Derived tables can be attached; each is refreshed after the batch's
    staging rows are written.
    """

    def __init__(self, spark: SparkSession, spec: TableSpec, out_dir: str, key: list[str] | None = None):
        self.spark = spark
        self.spec = spec
        self.key = key or ["message_id"]
        self.out_dir = out_dir.rstrip("/")
        self.staging_path = f"{self.out_dir}/staging"
        self.quarantine_path = f"{self.out_dir}/quarantine"
        self.refreshers = []

    def _key_fields(self, batch_schema: T.StructType | None = None) -> list[T.StructField]:
        known = {"message_id": T.LongType(), "file_path": T.StringType(), "record_index": T.IntegerType()}
        return [T.StructField(k, known.get(k, T.StringType())) for k in self.key]

    def staging(self) -> DataFrame:
        schema = T.StructType(self._key_fields() + list(self.spec.schema().fields)
                              + [T.StructField(BATCH, T.LongType())])
        return self.spark.read.schema(schema).parquet(self.staging_path).drop(BATCH)

    def quarantine(self) -> DataFrame:
        schema = T.StructType(self._key_fields() + [T.StructField("reason", T.StringType()),
                                                    T.StructField("value", T.StringType()),
                                                    T.StructField(BATCH, T.LongType())])
        return self.spark.read.schema(schema).parquet(self.quarantine_path).drop(BATCH)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        checked = message_checks(spread(batch), self.spec).persist()
        try:
            loaded = loadable_messages(checked, self.spec, self.key)
            write_batch(loaded, self.staging_path, batch_id, ["received_at"])
            write_batch(checked.where(F.col("reason").isNotNull()).select(*self.key, "reason", "value"),
                        self.quarantine_path, batch_id)
            for refresh in self.refreshers:
                refresh(loaded, batch_id)
        finally:
            checked.unpersist()

    def start(self, messages: DataFrame, checkpoint: str, **trigger) -> StreamingQuery:
        return (messages.writeStream.foreachBatch(self.handle)
                .option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"availableNow": True})).start())

    # -- derived tables, refreshed per touched day ----------------------------
    def _touched_days(self, loaded: DataFrame) -> list:
        return [r[0] for r in loaded.select(timestamp_to_date(F.col("received_at")).cast("string"))
                .distinct().collect()]

    def _refresh_days(self, path: str, build) -> None:
        """Attach a table rebuilt per touched day from all committed staging rows."""
        def refresh(loaded: DataFrame, batch_id: int) -> None:
            days = self._touched_days(loaded)
            if not days:
                return
            touched = self.staging().where(days_filter(F.col("received_at"), days))
            result = build(touched).withColumn(PART, F.col("_day").cast("string")).drop("_day")
            replace_partitions(result, path, PART)
        self.refreshers.append(refresh)

    def with_daily_counts(self) -> str:
        path = f"{self.out_dir}/daily_counts"
        self._refresh_days(path, daily_counts)
        return path

    def with_fact_table(self) -> str:
        path = f"{self.out_dir}/fact_events"
        self._refresh_days(path, lambda rows: model.fact_rows(model.daily_activity(rows))
                           .withColumn("_day", F.col(model.DAY)))
        return path

    def with_sessions(self, gap_micros: int = SESSION_GAP_MICROS) -> str:
        """Sessions of the users a batch touched, recomputed from all their staged messages.

        Each batch writes the complete session list of the users it touched
        under its ``batch_id``; a user's current sessions are those of the
        latest batch that touched it.
        """
        path = f"{self.out_dir}/sessions"

        def refresh(loaded: DataFrame, batch_id: int) -> None:
            users = loaded.where(F.col("id").isNotNull() & F.col("received_at").isNotNull()).select("id").distinct()
            touched = self.staging().join(users, on="id", how="left_semi")
            write_batch(sessions(touched, gap_micros), path, batch_id)
        self.refreshers.append(refresh)
        return path


def days_filter(ts, days: list) -> "F.Column":
    """Rows whose timestamp falls on one of the days ('YYYY-MM-DD', or None for NULL).

    One overall range on the timestamp (which Parquet statistics can use to
    skip row groups) and one set-membership test on the day, so the predicate
    stays small however many days a batch touches.
    """
    dated = sorted(d for d in days if d is not None)
    cond = F.lit(False)
    if dated:
        start, end = day_window(dated[0])[0], day_window(dated[-1])[1]
        cond = ((ts >= ntz_literal(start)) & (ts < ntz_literal(end))
                & timestamp_to_date(ts).isin([day_window(d)[0].date() for d in dated]))
    if any(d is None for d in days):
        cond = cond | ts.isNull()
    return cond


def daily_counts(rows: DataFrame) -> DataFrame:
    """Per day of a non-NULL received_at: loaded messages and distinct non-NULL ids."""
    return (rows.where(F.col("received_at").isNotNull())
            .groupBy(timestamp_to_date(F.col("received_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("id").alias("users"))
            .withColumn("_day", F.col("day")))


def sessions(rows: DataFrame, gap_micros: int = SESSION_GAP_MICROS) -> DataFrame:
    """Activity sessions per id: a gap above ``gap_micros`` starts a new session.

    A gap of exactly the limit continues the session. Built so that no user's
    history has to fit in one task:

    1. rows collapse to one per (id, timestamp) with a count;
    2. each history is cut into calendar days, and gaps are measured inside a day;
    3. a small table of (id, day) settles the boundaries: it carries the previous
       day's last timestamp and the number of sessions started before each day;
    4. every point gets its global session number, and sessions aggregate
       with combinable minimum, maximum and sum.
    """
    points = (rows.where(F.col("id").isNotNull() & F.col("received_at").isNotNull())
              .groupBy("id", "received_at").agg(F.count(F.lit(1)).alias("n")))
    ordered = points.withColumn("_part", F.datediff(F.col("received_at").cast("date"), F.lit("1970-01-01").cast("date")))
    t = epoch_micros(F.col("received_at"))
    w = Window.partitionBy("_part", "id").orderBy("received_at")
    local = ordered.withColumn("_gap", t - F.lag(t).over(w))
    limit = F.lit(gap_micros)
    slices = (local.groupBy("_part", "id")
              .agg(F.min("received_at").alias("_s0"), F.max("received_at").alias("_e0"),
                   F.count(F.when(F.col("_gap") > limit, 1)).alias("_inner")))
    by_id = Window.partitionBy("id").orderBy("_part")
    prev_end = F.lag("_e0").over(by_id)
    settled = (slices.withColumn("_first_new", F.coalesce(
                   (epoch_micros(F.col("_s0")) - epoch_micros(prev_end)) > limit, F.lit(True)).cast("long"))
               .withColumn("_c", F.col("_first_new") + F.col("_inner"))
               .withColumn("_offset", F.sum("_c").over(by_id.rowsBetween(Window.unboundedPreceding, 0))
                           - F.col("_c"))
               .select(F.col("_part").alias("_p"), F.col("id").alias("_id"), "_first_new", "_offset"))
    joined = local.join(settled, (local["_part"] == settled["_p"]) & (local["id"] == settled["_id"]))
    flag = F.when(F.col("_gap").isNull(), F.col("_first_new")).otherwise((F.col("_gap") > limit).cast("long"))
    numbered = joined.withColumn("_session", F.col("_offset") + F.sum(flag).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy("id", "_session")
            .agg(F.min("received_at").alias("session_start"), F.max("received_at").alias("session_end"),
                 F.sum("n").cast("long").alias("events"))
            .drop("_session"))


def latest_per_key(spark: SparkSession, path: str, schema: str, key: list[str]) -> DataFrame:
    """Rows of the greatest batch for each key (NULL a key value), from a table written by batch."""
    rows = spark.read.schema(schema + ", batch_id long").parquet(path)
    values = [c for c in rows.columns if c not in key and c != BATCH]
    picked = rows.groupBy(*key).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_row"))
    return picked.select(*key, *[F.col(f"_row.{c}").alias(c) for c in values])


def current_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Current sessions: for each id, the session list of the latest batch that touched it."""
    schema = "id string, session_start timestamp_ntz, session_end timestamp_ntz, events long, batch_id long"
    rows = spark.read.schema(schema).parquet(path)
    latest = rows.groupBy("id").agg(F.max(BATCH).alias("_latest"))
    return rows.join(latest, on="id").where(F.col(BATCH) == F.col("_latest")).drop(BATCH, "_latest")


def late_arrivals(messages: DataFrame, spec: TableSpec, threshold_micros: int = LATE_AFTER_MICROS) -> DataFrame:
    """Object messages with a valid received_at published more than the threshold after it."""
    checked = message_checks(messages, spec)
    received = parse_timestamp_text(F.col("received_at"))
    delay = epoch_micros(F.col("published_at")) - epoch_micros(F.col("received_ts"))
    return (checked.where(F.col("is_object")).select("message_id", "published_at", received.alias("received_ts"))
            .where(F.col("received_ts").isNotNull())
            .select("message_id", F.col("received_ts").alias("received_at"), "published_at",
                    delay.alias("delay_us"))
            .where(F.col("delay_us") > F.lit(threshold_micros)))


def start_dedup(messages: DataFrame, out_path: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Track, for each distinct message body, the smallest message_id carrying it.

    A stateful streaming aggregation keeps one minimum per body in the state
    store (checkpointed, so it survives restarts); each micro-batch writes only
    the bodies whose minimum it changed, as its own ``batch_id`` partition, so
    a batch costs work in proportion to its own size and a replay rewrites the
    same partition. :func:`first_messages` reads the current answer.
    """
    firsts = messages.groupBy("value").agg(F.min("message_id").alias("message_id"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("message_id", "value"), out_path, batch_id)

    return (firsts.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def first_messages(spark: SparkSession, path: str) -> DataFrame:
    """Current result of :func:`start_dedup`: one row per distinct body with its first message_id."""
    rows = spark.read.schema("message_id long, value string, batch_id long").parquet(path)
    return rows.groupBy("value").agg(F.min("message_id").alias("message_id")).select("message_id", "value")


def _zoneless(instant: str) -> Column:
    """The UTC clock time of an instant, whatever the session's time zone."""
    return F.expr(f"timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, unix_seconds({instant}))")


def start_hourly_org_activity(messages: DataFrame, spec: TableSpec, out_path: str, checkpoint: str,
                              lateness: str = "1 day", **trigger) -> StreamingQuery:
    """Events per organization and hour of received_at, dropping messages later than ``lateness``.

    A native event-time aggregation: the watermark trails the largest
    received_at seen by ``lateness``; windows are updated while open and their
    state is dropped once the watermark passes them, so state stays bounded.
    Updated window counts are written per batch; a window's current count is
    the one from its latest batch.
    """
    loaded = loadable_messages(message_checks(messages, spec), spec, ["message_id"])
    timed = (loaded.where(F.col("received_at").isNotNull())
             .withColumn("event_time", F.timestamp_micros(epoch_micros(F.col("received_at"))))
             .withWatermark("event_time", lateness))
    counts = (timed.groupBy(F.window("event_time", "1 hour").alias("w"), "organization_name")
              .agg(F.count(F.lit(1)).alias("events"))
              .select(_zoneless("w.start").alias("window_start"), _zoneless("w.end").alias("window_end"),
                      "organization_name", "events"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_path, batch_id)

    return (counts.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def start_file_sink(frame: DataFrame, out_path: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Stateless stream into a Parquet folder; Spark's file sink commits each batch exactly once."""
    return (frame.writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start(out_path))
