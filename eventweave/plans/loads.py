"""Spec-driven table loads.

For each spec with a source folder: read the JSON files under it, conform the
records to the spec (batch rule: '' is NULL), apply the optional one-day filter
on the spec's ``filter_key``, quarantine records that do not cast or are too
long, and then either replace the table (snapshot specs) or replace the delta
table and upsert it into the master table (specs with a master table).

Validation happens before anything is written: a malformed day raises, and a
table is only replaced by a version that committed, so a failed load leaves the
previous contents. No files under a source folder leaves its tables untouched.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from eventweave.functions.json import field_columns, read_json
from eventweave.functions.text import any_over_length, fit_lengths
from eventweave.functions.timestamps import day_filter, day_window, ntz_literal, timestamp_to_date
from eventweave.operators.conform import cast_failures, conform_to_spec, typed_columns
from eventweave.operators.upsert import replaced_keys, upsert_in_place, upsert_in_ranges
from eventweave.plans import model
from eventweave.sources.drop_folder import read_drop_folder
from eventweave.sources.raw_files import files_under, scan_records, unreadable_reason
from eventweave.spec import TableSpec
from eventweave.tables import TableStore

log = logging.getLogger(__name__)

SOURCE_FILE = "source_file"
PARTITION = "upsert_partition"
QUARANTINE_NS = "quarantine"
HASH_BUCKETS = 1024
#: An upsert that replaces more keys than this moves the old rows between tasks instead of sending the keys to all.
MOST_KEYS_SENT = 1_000_000


def partition_expr(spec: TableSpec) -> "F.Column":
    """Partition of a master row: the day of a timestamp key, else a hash bucket of the key."""
    key = spec.delta_key
    dtype = {c.name: c.data_type for c in spec.columns}[key]
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return timestamp_to_date(F.col(key)).cast("string")
    return F.when(F.col(key).isNotNull(), F.pmod(F.xxhash64(F.col(key)), F.lit(HASH_BUCKETS)).cast("string"))


def stored_schema(spec: TableSpec) -> T.StructType:
    """Spec columns plus the file each row came from."""
    return T.StructType(spec.schema().fields + [T.StructField(SOURCE_FILE, T.StringType(), True)])


@dataclass
class LoadResult:
    spec_name: str
    loaded: bool
    delta_rows: DataFrame | None = None
    touched: list = field(default_factory=list)


class Loader:
    """Loads spec tables from a files frame (file_path, arrived_at, body) into a table store.

    With ``run_column``, loaded rows also carry the date of the run that added
    them; the rows a master table starts with have NULL there.
    """

    def __init__(self, spark: SparkSession, store: TableStore, specs: dict[str, TableSpec],
                 run_column: str | None = None):
        self.spark = spark
        self.store = store
        self.specs = specs
        self.run_column = run_column

    def schema(self, spec: TableSpec) -> T.StructType:
        run = [T.StructField(self.run_column, T.DateType())] if self.run_column else []
        return T.StructType(stored_schema(spec).fields + run)

    def _of_run(self, rows: DataFrame, run: date | None) -> DataFrame:
        return rows.withColumn(self.run_column, F.lit(run).cast("date")) if self.run_column else rows

    # -- building deltas -----------------------------------------------------
    def conformed(self, files: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
        """All records of the spec's files, typed; and the records that failed a cast."""
        records = scan_records(files_under(files, spec.load_prefix), spec.column_names)
        good, bad = conform_to_spec(records, spec, carry=["file_path", "record_index"], empty_as_null=True)
        return good, bad

    def classify(self, files: DataFrame, spec: TableSpec, day: str | None = None) -> DataFrame:
        """Every record of the spec's files, typed, with the reason it cannot load (NULL when it can).

        One pass over the files: each body is parsed once. Unreadable files
        give one row each (``record_index`` NULL, ``reason`` 'invalid_json' or
        'not_records', ``body`` kept so the file can be set aside). Records whose
        value does not cast get 'bad_value'. With ``day`` (and a filter_key),
        records outside the closed day window are left out, and only records
        inside it are checked for length ('too_long'); loadable values have
        trailing spaces beyond their declared length cut.
        """
        read = files_under(files, spec.load_prefix).select(
            "file_path", "arrived_at", "body", read_json(F.col("body"), spec.column_names).alias("_json"))
        exploded = read.select(
            "file_path", "arrived_at",
            F.when(F.col("_json.records").isNull(), F.col("body")).alias("body"),
            unreadable_reason(F.col("_json.kind")).alias("_file_reason"),
            F.posexplode_outer("_json.records").alias("record_index", "_record"))
        texts = (exploded.where(F.col("_record").isNotNull() | F.col("_file_reason").isNotNull())
                 .select("file_path", F.col("record_index").cast("int").alias("record_index"), "arrived_at",
                         "body", "_file_reason", *field_columns(F.col("_record"), spec.column_names)))
        typed = texts.select("file_path", "record_index", "arrived_at", "body", "_file_reason",
                             cast_failures(spec, True).alias("_bad_value"),
                             *[col.alias(name) for name, col in typed_columns(spec, True).items()])
        in_window = F.lit(True)
        if day is not None and spec.filter_key is not None:
            start, end = day_window(day)
            key = F.col(spec.filter_key)
            in_window = F.coalesce((key >= ntz_literal(start)) & (key <= ntz_literal(end)), F.lit(False))
        reason = F.coalesce(F.col("_file_reason"), F.when(F.col("_bad_value"), F.lit("bad_value")),
                            F.when(any_over_length(spec.lengths), F.lit("too_long")))
        kept = typed.withColumn("reason", reason).where(
            F.col("_file_reason").isNotNull() | F.col("_bad_value") | in_window)
        return fit_lengths(kept, spec.lengths).select(
            "file_path", "record_index", *spec.column_names, "reason", "arrived_at", "body")

    def has_files(self, files: DataFrame, spec: TableSpec) -> bool:
        return not files_under(files, spec.load_prefix).isEmpty()

    # -- writing ---------------------------------------------------------------
    def stage_classified(self, files: DataFrame, spec: TableSpec, day: str | None = None) -> DataFrame:
        """Classify the spec's files once, keep the result as a table, and return it read back."""
        table = f"load_{spec.table_name}"
        self.store.replace(self.classify(files, spec, day), QUARANTINE_NS, table)
        return self.store.read(QUARANTINE_NS, table)

    def staged_classified(self, spec: TableSpec) -> DataFrame:
        """What the spec's latest load made of each record and unreadable file."""
        return self.store.read(QUARANTINE_NS, f"load_{spec.table_name}")

    def write_quarantine(self, spec: TableSpec, classified: DataFrame) -> None:
        """Set aside refused records (with reason) and unreadable files (whole, with reason).

        What an earlier load set aside stays, unless this load has read the same record or file again.
        """
        name = F.lit(spec.spec_name).alias("spec_name")
        records, whole = classified.where("record_index is not null"), classified.where("record_index is null")
        self._set_aside(records.where("reason is not null").select("file_path", "record_index", "reason", name),
                        records, ["file_path", "record_index"], f"{spec.table_name}_records")
        self._set_aside(whole.select("file_path", "arrived_at", "reason", "body", name), classified, ["file_path"],
                        f"{spec.table_name}_files")

    def _set_aside(self, refused: DataFrame, read: DataFrame, key: list[str], table: str) -> None:
        if self.store.exists(QUARANTINE_NS, table):
            before = self.store.read(QUARANTINE_NS, table).select(*refused.columns)
            refused = refused.unionByName(before.join(read.select(*key).distinct(), key, "left_anti"))
        self.store.replace(refused, QUARANTINE_NS, table)

    def ensure_master(self, spec: TableSpec, initial: DataFrame | None = None) -> None:
        """Create the master table on first use: from ``initial`` rows, or empty."""
        if self.store.master_exists(spec.namespace, spec.master_table):
            return
        schema = stored_schema(spec)
        rows = self._of_run(initial.select(*schema.names) if initial is not None else
                            self.spark.createDataFrame([], schema), None)
        self.store.create_master(rows.withColumn(PARTITION, partition_expr(spec)),
                                 spec.namespace, spec.master_table, PARTITION, [spec.delta_key])

    def read_master(self, spec: TableSpec) -> DataFrame:
        schema = T.StructType(self.schema(spec).fields + [T.StructField(PARTITION, T.StringType(), True)])
        path = self.store.location(spec.namespace, spec.master_table)
        return self.spark.read.schema(schema).parquet(path)

    def read_partitions(self, spec: TableSpec, values: list) -> DataFrame:
        """Master rows of the listed partitions only (without the partition column)."""
        schema = self.schema(spec)
        paths = self.store.partition_paths(spec.namespace, spec.master_table, PARTITION, values)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def history(self, spec: TableSpec) -> DataFrame:
        return self.read_master(spec).drop(PARTITION)

    def upsert_into_master(self, spec: TableSpec, delta: DataFrame, touched: list | None = None,
                           run: date | None = None) -> list:
        """Delete-and-insert the delta into the master, rewriting only touched partitions.

        Returns the touched partition values (computed from the delta unless
        given). The list is bounded by the partition count (days of data, or
        hash buckets), not by the row count. Rows that an earlier attempt of the
        same ``run`` added are replaced, those without a key included.
        """
        if touched is None:
            keyed = delta.withColumn(PARTITION, partition_expr(spec))
            touched = [r[0] for r in keyed.select(PARTITION).distinct().collect()]
        if not touched:
            return []
        stored = self.read_partitions(spec, touched)
        if run is not None:
            stored = stored.where(~F.col(self.run_column).eqNullSafe(F.lit(run)))
        how = (spec.delta_key, PARTITION, partition_expr(spec))
        replaced = replaced_keys(stored, delta, spec.delta_key).persist()
        try:
            few = replaced.count() <= MOST_KEYS_SENT
            rows = upsert_in_place(stored, delta, *how, replaced) if few else upsert_in_ranges(stored, delta, *how)
            self.store.overwrite_partitions(rows, spec.namespace, spec.master_table, PARTITION, [spec.delta_key], dealt=True)
        finally:
            replaced.unpersist()
        return touched

    def load(self, files: DataFrame, spec: TableSpec, day: str | None = None,
             initial_master: DataFrame | None = None, run: date | None = None,
             has_files: bool | None = None) -> LoadResult:
        """Load one spec: replace its table (or delta) and upsert into its master.

        ``has_files`` saves a look at the files when the caller knows whether there are any.
        """
        if day is not None:
            day_window(day)
        if spec.load_prefix is None:
            return LoadResult(spec.spec_name, False)
        if not (self.has_files(files, spec) if has_files is None else has_files):
            log.info("no files under %s; %s left unchanged", spec.load_prefix, spec.table_name)
            return LoadResult(spec.spec_name, False)
        classified = self.stage_classified(files, spec, day if spec.filter_key else None)
        self.write_quarantine(spec, classified)
        rows = classified.where(F.col("reason").isNull()).select(*spec.column_names,
                                                                 F.col("file_path").alias(SOURCE_FILE))
        self.store.replace(self._of_run(rows, run), spec.namespace, spec.table_name)
        delta = self.store.read(spec.namespace, spec.table_name)
        touched = []
        if spec.is_incremental:
            self.ensure_master(spec, initial_master)
            touched = self.upsert_into_master(spec, delta, run=run)
        return LoadResult(spec.spec_name, True, delta, touched)

    def refresh_fact(self, spec: TableSpec, touched: list) -> None:
        """Bring the daily fact table up to date: all of it at first, then only the touched days."""
        first = not self.store.master_exists("modelled", "fact_events")
        rows = self.history(spec) if first else self.read_partitions(spec, touched)
        facts = model.fact_rows(model.daily_activity(rows)).withColumn("fact_day", F.col(model.DAY).cast("string"))
        if first:
            self.store.create_master(facts, "modelled", "fact_events", "fact_day", dealt=True)
        elif touched:
            self.store.overwrite_partitions(facts, "modelled", "fact_events", "fact_day", dealt=True)

    def import_sources(self, files: DataFrame, day: str | None = None,
                       initial_masters: dict[str, DataFrame] | None = None) -> list[LoadResult]:
        """Load every spec that has a source folder; the day filter applies where a spec has a filter_key."""
        if day is not None:
            day_window(day)
        initial_masters = initial_masters or {}
        results = []
        for spec in self.specs.values():
            if spec.load_prefix is None:
                continue
            results.append(self.load(files, spec, day, initial_masters.get(spec.spec_name)))
        return results

    def table_sizes(self) -> DataFrame:
        """Row counts of the written tables (delta or snapshot, and masters)."""
        parts = []
        for spec in self.specs.values():
            if spec.load_prefix is None:
                continue
            if self.store.current_version(spec.namespace, spec.table_name) is not None:
                parts.append(self.store.read(spec.namespace, spec.table_name)
                             .agg(F.count(F.lit(1)).alias("rows"))
                             .select(F.lit(spec.table_name).alias("table_name"), "rows"))
            if spec.is_incremental and self.store.master_exists(spec.namespace, spec.master_table):
                parts.append(self.history(spec).agg(F.count(F.lit(1)).alias("rows"))
                             .select(F.lit(spec.master_table).alias("table_name"), "rows"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def import_folder(loader: Loader, drop_root: str, day: str | None = None) -> DataFrame:
    """Load every spec from the real files below its source folder, and report what became of each file.

    Each spec reads only its own folder of ``drop_root``. Result: ``table_name``, ``file_path`` below the drop
    folder, ``records`` in the file (0 for an empty array, NULL when it is unreadable), and how many of them were
    ``loaded`` and ``refused``. With ``day``, specs that have a filter_key load that day only, and ``records``
    counts what the day's window left. Specs without a source folder are skipped.
    """
    reports = []
    for spec in loader.specs.values():
        if spec.load_prefix is None:
            continue
        taken = read_drop_folder(loader.spark, drop_root, spec.load_prefix, bodies=False).select("file_path")
        report = taken.select(F.lit(spec.table_name).alias("table_name"), "file_path")
        result = loader.load(read_drop_folder(loader.spark, drop_root, spec.load_prefix), spec, day,
                             has_files=not taken.isEmpty())
        if result.loaded:
            is_record, refused = F.col("record_index").isNotNull(), F.col("reason").isNotNull()
            counts = (loader.staged_classified(spec).groupBy("file_path")
                      .agg(F.when(F.count(F.when(~is_record, 1)) == 0, F.count(F.lit(1))).alias("records"),
                           F.count(F.when(~refused, 1)).alias("loaded"),
                           F.count(F.when(is_record & refused, 1)).alias("refused"), F.lit(True).alias("_seen")))
            report = (report.join(counts, "file_path", "left")
                      .select("table_name", "file_path", F.when(F.col("_seen"), F.col("records")).otherwise(0).alias("records"),
                              F.coalesce("loaded", F.lit(0)).alias("loaded"), F.coalesce("refused", F.lit(0)).alias("refused")))
            reports.append(loader.store.kept(report, QUARANTINE_NS, f"report_{spec.table_name}"))
    if not reports:
        return loader.spark.createDataFrame([], "table_name string, file_path string, records long, loaded long, refused long")
    return reduce(DataFrame.unionByName, reports)


def backfill_by_day(loader: Loader, files: DataFrame, spec: TableSpec,
                    initial_master: DataFrame | None = None) -> list[str]:
    """Load each day of the spec's files separately, in ascending order.

    The conformed records are staged once, partitioned by day, so each day's
    load reads only its own partition and the next day's (for rows at exactly
    the next midnight, which the closed window includes). Each committed day is
    recorded in a progress table; a rerun over the same store resumes from the
    first day not yet committed. The record is one marker file per day, written
    after the day's upsert has committed. Returns the days loaded by this call.
    """
    key = spec.filter_key
    progress_table = f"{spec.table_name}_backfill_progress"
    source_table = f"{spec.table_name}_backfill_source"
    ns = spec.namespace
    if loader.store.current_version(ns, source_table) is None:
        classified = loader.stage_classified(files, spec)
        loader.write_quarantine(spec, classified)
        staged = (classified.where(F.col("record_index").isNotNull() & F.col(key).isNotNull()
                                   & (F.col("reason").isNull() | (F.col("reason") == "too_long")))
                  .select(*spec.column_names, F.col("file_path").alias(SOURCE_FILE),
                          F.coalesce(F.col("reason") == "too_long", F.lit(False)).alias("_too_long"),
                          timestamp_to_date(F.col(key)).alias("_day")))
        loader.store.replace(staged, ns, source_table)
    staged = loader.store.read(ns, source_table)
    day_stats = (staged.groupBy("_day")
                 .agg(F.count(F.when(F.col(key) == F.col("_day").cast("timestamp_ntz"), 1)).alias("midnight"))
                 .orderBy("_day").collect())
    days = [r["_day"].isoformat() for r in day_stats]
    has_midnight = {r["_day"].isoformat() for r in day_stats if r["midnight"] > 0}
    done = loader.store.marks(ns, progress_table)
    loader.ensure_master(spec, initial_master)
    loaded = []
    for day in days:
        if day in done:
            continue
        start, end = day_window(day)
        window = staged.where(F.col("_day").isin(start.date(), end.date()))
        delta = day_filter(window, key, day).where(~F.col("_too_long")).select(*stored_schema(spec).names)
        loader.store.replace(delta, ns, spec.table_name)
        next_day = end.date().isoformat()
        touched = [day] + ([next_day] if next_day in has_midnight else [])
        loader.upsert_into_master(spec, loader.store.read(ns, spec.table_name), touched)
        loader.store.mark(ns, progress_table, day)
        loaded.append(day)
    return loaded


def load_by_month(loader: Loader, files: DataFrame, spec: TableSpec, initial_master: DataFrame | None = None) -> list[date]:
    """Load the spec's files in one run per month of arrival, oldest first, into a lasting warehouse.

    The history starts as ``initial_master`` only when the warehouse has none.
    Each run adds to what earlier ones left, rewrites only the days it touches
    and then refreshes the fact table for those days. A later call goes on from
    the latest month loaded, which is loaded again because files may have
    arrived since. The loader needs a ``run_column``. Returns the months loaded.
    """
    progress = f"{spec.table_name}_months"
    month = F.trunc("arrived_at", "month")
    taken = files_under(files, spec.load_prefix)
    months = [r[0] for r in taken.select(month.alias("m")).distinct().orderBy("m").collect()]
    latest = max(loader.store.marks(spec.namespace, progress), default="")
    loader.ensure_master(spec, initial_master)
    due = [m for m in months if m.isoformat() >= latest]
    for run in due:
        result = loader.load(taken.where(month == F.lit(run)), spec, run=run)
        loader.refresh_fact(spec, result.touched)
        loader.store.mark(spec.namespace, progress, run.isoformat())
    return due
