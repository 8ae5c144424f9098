"""Runnable jobs: each takes a session and the folder holding the input tables.

Input tables: ``event_records`` (staged event history), ``raw_files`` (files of
the drop area with their text), ``event_messages`` (the message log),
``organizations`` (staged organization snapshot) and ``table_specs``.
Jobs that write tables do so in a fresh folder under the shared folder named by
``spark.checkpoint.dir`` and return the resulting table read back. Loads take a
``warehouse`` folder instead, whose tables outlive the run: the history given as
input only starts a warehouse that has none, and later loads rewrite only the days
they touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventweave.functions.text import empty_to_null as _empty_to_null
from eventweave.functions.timestamps import day_filter as _day_filter
from eventweave.functions.json import encode_record
from eventweave.functions.timestamps import day_window, is_valid_timestamp_text, parse_timestamp_text
from eventweave.operators import conform as conform_ops
from eventweave.operators import upsert as upsert_ops
from eventweave.plans import history, identity, loads, model, reports, risk, sql_model as sql_models
from eventweave.sources import csv_text, jdbc
from eventweave.sources import raw_files as rf
from eventweave.session import new_run_dir, shared_dir
from eventweave.sources.tables import read_table, spread, table_path
from eventweave.spec import TableSpec, load_spec_dir, specs_from_frame
from eventweave.streaming import engagement
from eventweave.streaming import files as stream_files
from eventweave.streaming import messages as stream_msgs
from eventweave.streaming import sources as streams_src
from eventweave.streaming.commits import RangeCommitter
from eventweave.streaming.sinks import run_to_completion
from eventweave.tables import TableStore


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_records")


def _specs(spark: SparkSession, data_dir: str) -> dict[str, TableSpec]:
    return specs_from_frame(read_table(spark, data_dir, "table_specs"))


def _orgs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "organizations")


def _base(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.daily_activity(_events(spark, data_dir))


# -- activity model ----------------------------------------------------------

def fact_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily activity fact table from the whole staged history.

    The table is replaced as a whole: the new version becomes current only
    once written, so a failed rebuild keeps the previous table.
    """
    store = TableStore(spark, new_run_dir(spark, "fact_events"))
    store.replace(model.fact_rows(_base(spark, data_dir)), "modelled", "fact_events")
    return model.sort_by_date(store.read("modelled", "fact_events"))


def sort_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact rows ordered by day, earliest first, rows of unknown day last."""
    return model.fact_events(_events(spark, data_dir))


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (day, username, user type, organization) tuples: the base of every fact measure."""
    return _base(spark, data_dir)


def events_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base activity tuples per day (tuples, not events)."""
    return model.events_by_date(_base(spark, data_dir))


def unique_users_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-NULL usernames per day; the empty string counts as a name."""
    return model.unique_users_by_date(_base(spark, data_dir))


def events_by_usertype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base activity tuples per day and user type, NULL a group of its own."""
    return model.events_by_usertype(_base(spark, data_dir))


def events_by_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base activity tuples per day and organization, NULL a group of its own."""
    return model.events_by_org(_base(spark, data_dir))


def window_count_usertype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each base tuple with the size of its (day, user type) group."""
    return model.window_count_usertype(_base(spark, data_dir))


def window_count_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each base tuple with the size of its (day, organization) group."""
    return model.window_count_org(_base(spark, data_dir))


def join_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each base tuple with its day's tuple count and distinct usernames (NULL day: NULL)."""
    return model.join_daily_totals(_base(spark, data_dir))


def join_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each base tuple with its (day, organization) and (day, user type) counts, NULL matching NULL."""
    return model.join_null_safe(_base(spark, data_dir))


# -- column rules over the history -------------------------------------------

def empty_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history with the batch rule applied: '' stored as NULL in the seven text columns."""
    spec = _specs(spark, data_dir)["raw_events"]
    return _empty_to_null(_events(spark, data_dir), spec.text_columns)


def day_filter(spark: SparkSession, data_dir: str, day: str = "2025-03-03",
               inclusive_end: bool = True) -> DataFrame:
    """History rows received on ``day`` (closed window by default), filtered on the spec's filter_key."""
    spec = _specs(spark, data_dir)["raw_events"]
    return _day_filter(_events(spark, data_dir), spec.filter_key, day, inclusive_end)


def day_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's load window [midnight, next midnight] and the history rows inside it."""
    return reports.day_bounds(_events(spark, data_dir))


def timestamp_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct received_at with the calendar day the model groups it under."""
    return reports.timestamp_to_date_report(_events(spark, data_dir))


def coalesce_label(spark: SparkSession, data_dir: str, label: str = "none") -> DataFrame:
    """Distinct (organization, user type) pairs with missing values labelled for reports."""
    return reports.coalesce_label(_events(spark, data_dir), label)


def length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged values longer than the raw_events spec allows (trailing spaces ignored)."""
    spec = _specs(spark, data_dir)["raw_events"]
    return reports.length_check(_events(spark, data_dir), spec.lengths)


# -- reports -------------------------------------------------------------------

def user_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest known state, including whether the user is deleted."""
    return reports.user_current_state(_events(spark, data_dir))


def active_users_by_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per organization of their latest state, the active ones and the active admins."""
    return reports.active_users_by_org(reports.user_current_state(_events(spark, data_dir)))


def events_by_type_and_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event rows and distinct users per day and event type."""
    return reports.events_by_type_and_day(_events(spark, data_dir))


def org_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every history row with the key of the organization its name matches (or NULL)."""
    return reports.org_enrichment(_events(spark, data_dir), _orgs(spark, data_dir))


def orphan_org_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized organization names used by events that no organization in the snapshot has."""
    return reports.orphan_org_names(_events(spark, data_dir), _orgs(spark, data_dir))


def org_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organization keys that appear under more than one name across snapshot files."""
    return reports.org_renames(_orgs(spark, data_dir))


def duplicate_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of history rows identical in every column, with their size."""
    return reports.duplicate_record_report(_events(spark, data_dir))


def shared_timestamp_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """received_at values shared by several users, which a timestamp-keyed upsert replaces together."""
    return reports.shared_timestamp_report(_events(spark, data_dir))


def late_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows per lag between the file's date and the day the record was received."""
    return reports.late_record_report(_events(spark, data_dir))


def user_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose name, type or plan changed over their history."""
    return reports.user_attribute_changes(_events(spark, data_dir))


def deletion_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users by creation week with deletions within 7 days, 30 days and ever."""
    return reports.deletion_cohorts(_events(spark, data_dir))


def time_to_deletion_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per organization at creation: deleted users and their mean, maximum and lower-median lifetime in hours."""
    return reports.time_to_deletion_stats(_events(spark, data_dir))


def top_orgs_by_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the five organizations with the most distinct users."""
    return reports.top_orgs_by_unique_users(_events(spark, data_dir))


def plan_mix_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and event rows per day and plan."""
    return reports.plan_mix_by_day(_events(spark, data_dir))


def approx_unique_users_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of the distinct usernames per day, for very large histories."""
    return reports.approx_unique_users_by_date(_events(spark, data_dir))


def approx_user_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per organization: users and approximate median and 90th percentile of events per user."""
    return reports.approx_user_activity_quantiles(_events(spark, data_dir))


def heavy_hitter_orgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organizations holding at least five percent of all history rows, with their row counts."""
    return reports.heavy_hitter_orgs(_events(spark, data_dir))


def identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """User ids linked transitively by shared e-mail addresses: group (smallest id) and size."""
    shared_dir(spark)
    return identity.identity_resolution(_events(spark, data_dir))


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state each user had, with its period of validity."""
    return history.user_history(_events(spark, data_dir))


def org_headcount_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live users of each organization over time, with those who joined and left on each day."""
    return history.org_headcount_by_day(_events(spark, data_dir))


def org_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods in which each organization carried each name across snapshot files."""
    return history.org_snapshot_history(read_table(spark, data_dir, "org_snapshots"))


def event_org_at_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every history row with the key of the organization that had its name when the event was received."""
    return history.org_at_receipt(_events(spark, data_dir), read_table(spark, data_dir, "org_snapshots"))


# -- raw files and conforming ---------------------------------------------------

def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "raw_files"))


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "event_messages"))


def _loader(spark: SparkSession, data_dir: str, job_name: str,
            warehouse: str | None = None) -> tuple[loads.Loader, TableStore]:
    """A loader into ``warehouse``, a folder that keeps its tables from run to run, or into a fresh one."""
    store = TableStore(spark, warehouse or new_run_dir(spark, job_name))
    return loads.Loader(spark, store, _specs(spark, data_dir)), store


def json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every event JSON file, all spec fields as text."""
    spec = _specs(spark, data_dir)["raw_events"]
    return rf.scan_records(rf.files_under(_files(spark, data_dir), spec.load_prefix), rf.EVENT_FIELDS)


def prefix_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files each spec's load takes from its source folder, with the records each yields."""
    files = _files(spark, data_dir)
    parts = [rf.record_count(rf.files_under(files, spec.load_prefix))
             .select(F.lit(spec.spec_name).alias("spec_name"), "file_path", "arrived_at", "records")
             for spec in _specs(spark, data_dir).values() if spec.load_prefix is not None]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def malformed_file_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable event and organization files, copied aside whole with the reason."""
    files = _files(spark, data_dir)
    prefixes = [s.load_prefix for s in _specs(spark, data_dir).values() if s.load_prefix is not None]
    taken = F.lit(False)
    for prefix in prefixes:
        taken = taken | rf.under_prefix(F.col("file_path"), prefix)
    store = TableStore(spark, new_run_dir(spark, "malformed_file_quarantine"))
    store.replace(rf.unreadable_files(files.where(taken)), "quarantine", "raw_files")
    return store.read("quarantine", "raw_files").select("file_path", "arrived_at", "reason")


def conform_to_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event file records with the spec's names, order and types; unparsable timestamps quarantined."""
    loader, store = _loader(spark, data_dir, "conform_to_spec")
    spec = loader.specs["raw_events"]
    good, bad = loader.conformed(_files(spark, data_dir), spec)
    store.replace(bad, "quarantine", "raw_events_records")
    return good


def _delta_rows(spark: SparkSession, data_dir: str, loader: loads.Loader) -> DataFrame:
    """All event file records conformed to the spec, as one delta with source_file."""
    spec = loader.specs["raw_events"]
    good, _ = loader.conformed(_files(spark, data_dir), spec)
    return good.select(*spec.column_names, F.col("file_path").alias(loads.SOURCE_FILE))


def _written_delta(loader: loads.Loader, rows: DataFrame) -> DataFrame:
    """Write rows as the events delta table and return them read back, so files are parsed once."""
    spec = loader.specs["raw_events"]
    loader.store.replace(rows, spec.namespace, spec.table_name)
    return loader.store.read(spec.namespace, spec.table_name)


def anti_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows an upsert of all event files would delete (shared received_at)."""
    loader, _ = _loader(spark, data_dir, "anti_join_keys")
    return upsert_ops.anti_join_keys(_events(spark, data_dir), _delta_rows(spark, data_dir, loader), "received_at")


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history plus every record of the event files as a bag union, duplicates kept."""
    loader, _ = _loader(spark, data_dir, "union_all")
    return upsert_ops.union_all(_events(spark, data_dir), _delta_rows(spark, data_dir, loader))


def delta_upsert(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Upsert all event files as one delta into the history, rewriting only touched days."""
    loader, _ = _loader(spark, data_dir, "delta_upsert", warehouse)
    spec = loader.specs["raw_events"]
    loader.ensure_master(spec, _events(spark, data_dir))
    loader.upsert_into_master(spec, _written_delta(loader, _delta_rows(spark, data_dir, loader)))
    return loader.history(spec)


def multi_file_upsert(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Upsert the event files in path order: for each received_at the last file wins."""
    loader, _ = _loader(spark, data_dir, "multi_file_upsert", warehouse)
    spec = loader.specs["raw_events"]
    winners = upsert_ops.last_file_wins(_delta_rows(spark, data_dir, loader), "received_at", loads.SOURCE_FILE)
    loader.ensure_master(spec, _events(spark, data_dir))
    loader.upsert_into_master(spec, _written_delta(loader, winners))
    return loader.history(spec)


def incremental_event_load(spark: SparkSession, data_dir: str, day: str = "2025-03-03", warehouse: str | None = None) -> DataFrame:
    """Load one day of event files into the delta table and upsert it into the history."""
    day_window(day)
    loader, _ = _loader(spark, data_dir, "incremental_event_load", warehouse)
    spec = loader.specs["raw_events"]
    loader.load(_files(spark, data_dir), spec, day, initial_master=_events(spark, data_dir))
    loader.ensure_master(spec, _events(spark, data_dir))
    return loader.history(spec)


def _rebuild_fact(loader: loads.Loader) -> DataFrame:
    spec = loader.specs["raw_events"]
    loader.store.replace(model.fact_rows(model.daily_activity(loader.history(spec))), "modelled", "fact_events")
    return loader.store.read("modelled", "fact_events")


def batch_full_load(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load all event and organization files, upsert events, rebuild the fact table."""
    loader, _ = _loader(spark, data_dir, "batch_full_load", warehouse)
    loader.import_sources(_files(spark, data_dir), None, {"raw_events": _events(spark, data_dir)})
    loader.ensure_master(loader.specs["raw_events"], _events(spark, data_dir))
    return _rebuild_fact(loader)


def batch_day_load(spark: SparkSession, data_dir: str, day: str = "2025-03-03", warehouse: str | None = None) -> DataFrame:
    """Load one day of event files (organizations in full), upsert, rebuild the fact table."""
    day_window(day)
    loader, _ = _loader(spark, data_dir, "batch_day_load", warehouse)
    loader.import_sources(_files(spark, data_dir), day, {"raw_events": _events(spark, data_dir)})
    loader.ensure_master(loader.specs["raw_events"], _events(spark, data_dir))
    return _rebuild_fact(loader)


def orgs_snapshot_refresh(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Replace the organization snapshot with all organization files (kept when there are none)."""
    loader, store = _loader(spark, data_dir, "orgs_snapshot_refresh", warehouse)
    spec = loader.specs["raw_orgs"]
    result = loader.load(_files(spark, data_dir), spec)
    if not result.loaded:
        return _orgs(spark, data_dir).select(*spec.column_names)
    return store.read(spec.namespace, spec.table_name).select(*spec.column_names)


def import_sources(spark: SparkSession, data_dir: str, day: str | None = None, warehouse: str | None = None) -> DataFrame:
    """Load every spec with a source folder and report the row count of each table written."""
    loader, _ = _loader(spark, data_dir, "import_sources", warehouse)
    loader.import_sources(_files(spark, data_dir), day, {"raw_events": _events(spark, data_dir)})
    return loader.table_sizes()


def drop_folder_import(spark: SparkSession, drop_root: str, spec_folder: str, warehouse: str | None = None,
                       day: str | None = None) -> DataFrame:
    """Load a folder of JSON files into typed tables as a folder of YAML specs says; one row per file and table.

    Given a ``warehouse`` folder that was used before, upserts go into the histories found there.
    """
    store = TableStore(spark, warehouse or new_run_dir(spark, "drop_folder_import"))
    return loads.import_folder(loads.Loader(spark, store, load_spec_dir(spec_folder)), drop_root, day)


def day_by_day_backfill(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Backfill the history one day at a time, ascending; resumable per committed day."""
    loader, _ = _loader(spark, data_dir, "day_by_day_backfill", warehouse)
    spec = loader.specs["raw_events"]
    loads.backfill_by_day(loader, _files(spark, data_dir), spec, _events(spark, data_dir))
    return loader.history(spec)


def warehouse_successive_loads(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load the event files month by month into a warehouse folder that outlives the run.

    Given the same ``warehouse`` again, the job adds newly arrived files to the
    history found there. Returns the history with the month that added each row.
    """
    store = TableStore(spark, warehouse or new_run_dir(spark, "warehouse"))
    loader = loads.Loader(spark, store, _specs(spark, data_dir), run_column="loaded_in")
    spec = loader.specs["raw_events"]
    loads.load_by_month(loader, _files(spark, data_dir), spec, _events(spark, data_dir))
    return loader.history(spec)


def fact_refresh_touched_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all event files, then recompute the fact rows of the touched days only."""
    loader, store = _loader(spark, data_dir, "fact_refresh_touched_days")
    spec = loader.specs["raw_events"]
    events = _events(spark, data_dir)
    day_part = F.col(model.DAY).cast("string")
    store.create_master(model.fact_rows(model.daily_activity(events)).withColumn("fact_day", day_part),
                        "modelled", "fact_events", "fact_day", dealt=True)
    loader.ensure_master(spec, events)
    touched = loader.upsert_into_master(spec, _written_delta(loader, _delta_rows(spark, data_dir, loader)))
    if touched:
        changed = loader.read_partitions(spec, touched)
        store.overwrite_partitions(model.fact_rows(model.daily_activity(changed)).withColumn("fact_day", day_part),
                                   "modelled", "fact_events", "fact_day", dealt=True)
    return store.read_master("modelled", "fact_events").select(*model.FACT_COLUMNS)


# -- messages -------------------------------------------------------------------

def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each history row as a one-line JSON message body (null keys kept, microseconds kept)."""
    events = spread(_events(spark, data_dir))
    spec = _specs(spark, data_dir)["raw_events"]
    return events.select(encode_record(events.schema, spec.column_names).alias("value"))


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message body decoded into the event record it carries (stream rule: '' kept)."""
    spec = _specs(spark, data_dir)["raw_events_stream"]
    checked = conform_ops.message_checks(_messages(spark, data_dir), spec)
    return checked.select("message_id", "is_object", *spec.column_names)


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """received_at text of object messages parsed to timestamps, with a validity flag."""
    spec = _specs(spark, data_dir)["raw_events_stream"]
    checked = conform_ops.message_checks(_messages(spark, data_dir), spec)
    text = F.col("received_at")
    return (checked.where(F.col("is_object"))
            .select("message_id", text.alias("received_at_text"),
                    parse_timestamp_text(text).alias("received_at"),
                    (text.isNull() | (text == "") | F.coalesce(is_valid_timestamp_text(text), F.lit(False)))
                    .alias("valid")))


def project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spec fields of each message in spec order; messages lacking a key are reported aside."""
    spec = _specs(spark, data_dir)["raw_events_stream"]
    checked = conform_ops.message_checks(_messages(spark, data_dir), spec)
    store = TableStore(spark, new_run_dir(spark, "project_fields"))
    store.replace(checked.where(F.col("reason").isin("not_object", "missing_key"))
                  .select("message_id", "reason", "value"), "quarantine", "missing_keys")
    return checked.where(F.col("reason").isNull() | ~F.col("reason").isin("not_object", "missing_key")).select(
        "message_id", *spec.column_names)


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages the stream load refuses, with the first check each fails."""
    spec = _specs(spark, data_dir)["raw_events_stream"]
    checked = conform_ops.message_checks(_messages(spark, data_dir), spec)
    store = TableStore(spark, new_run_dir(spark, "message_quarantine"))
    store.replace(checked.where(F.col("reason").isNotNull()).select("message_id", "reason", "value"),
                  "quarantine", "raw_events_stream")
    return store.read("quarantine", "raw_events_stream").select("message_id", "reason")


# -- streams ----------------------------------------------------------------------
# The drop area is streamed from its arrival log (raw_files) and the message log
# from event_messages; each job runs its query until the available input is
# processed, then returns the resulting table.

def _arrivals(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return streams_src.table_stream(spark, table_path(data_dir, "raw_files"), streams_src.ARRIVAL_SCHEMA,
                                    max_files_per_trigger)


def _message_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return streams_src.table_stream(spark, table_path(data_dir, "event_messages"), streams_src.MESSAGE_SCHEMA,
                                    max_files_per_trigger)


def _stateless(spark: SparkSession, frame: DataFrame, job_name: str) -> DataFrame:
    run = new_run_dir(spark, job_name)
    run_to_completion(stream_msgs.start_file_sink(frame, f"{run}/out", f"{run}/checkpoint"))
    return spark.read.schema(frame.schema).parquet(f"{run}/out")


def stream_file_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watched event files taken from the drop area, each exactly once."""
    return _stateless(spark, stream_files.taken_files(_arrivals(spark, data_dir)), "stream_file_source")


def stream_split_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of each arriving event file (array or single object), fields as text."""
    return _stateless(spark, stream_files.split_records(_arrivals(spark, data_dir)), "stream_split_records")


def stream_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages each arriving readable event file produces."""
    return _stateless(spark, stream_files.file_counts(_arrivals(spark, data_dir)), "stream_file_counts")


def stream_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split arriving event files into one message per record on the durable message log."""
    run = new_run_dir(spark, "stream_publish")
    query = stream_files.start_publisher(_arrivals(spark, data_dir), f"{run}/log", f"{run}/unreadable",
                                         f"{run}/checkpoint")
    run_to_completion(query)
    return spark.read.schema(stream_files.LOG_SCHEMA).parquet(f"{run}/log").select("file_path", "record_index", "value")


def _consumer(spark: SparkSession, data_dir: str, job_name: str) -> tuple[stream_msgs.MessageConsumer, str]:
    run = new_run_dir(spark, job_name)
    spec = _specs(spark, data_dir)["raw_events_stream"]
    return stream_msgs.MessageConsumer(spark, spec, run), run


def stream_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the message log into the staging table exactly once; refused messages quarantined."""
    consumer, run = _consumer(spark, data_dir, "stream_consume")
    run_to_completion(consumer.start(_message_stream(spark, data_dir), f"{run}/checkpoint"))
    return consumer.staging()


def stream_micro_batch(spark: SparkSession, data_dir: str, batch_size: int = 5, idle_seconds: float = 15) -> DataFrame:
    """Consume the message log in transactions of at most ``batch_size`` messages; returns the staging table.

    A partial transaction is committed after ``idle_seconds`` without a message. Neither setting changes the result.
    """
    run = new_run_dir(spark, "stream_micro_batch")
    committer = RangeCommitter(spark, _specs(spark, data_dir)["raw_events_stream"], run, batch_size, idle_seconds,
                               offset="message_id", partition=None)
    committer.run(_message_stream(spark, data_dir), f"{run}/checkpoint")
    return committer.staging()


def stream_micro_batch_commits(spark: SparkSession, data_dir: str, batch_size: int = 5, idle_seconds: float = 15) -> DataFrame:
    """Consume the partitioned message log in small transactions; one row per range of offsets committed."""
    run = new_run_dir(spark, "stream_micro_batch_commits")
    committer = RangeCommitter(spark, _specs(spark, data_dir)["raw_events_stream"], run, batch_size, idle_seconds)
    committer.run(streams_src.table_stream(spark, table_path(data_dir, "message_log"), streams_src.PARTITIONED_LOG_SCHEMA),
                  f"{run}/checkpoint")
    return committer.ranges()


def stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day message and user counts over the loaded stream; late messages update their day."""
    consumer, run = _consumer(spark, data_dir, "stream_daily_counts")
    path = consumer.with_daily_counts()
    run_to_completion(consumer.start(_message_stream(spark, data_dir), f"{run}/checkpoint"))
    return spark.read.schema("day date, messages long, users long, part string").parquet(path).drop("part")


def stream_fact_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily fact table over the stream staging table, refreshed per touched day."""
    consumer, run = _consumer(spark, data_dir, "stream_fact_events")
    path = consumer.with_fact_table()
    run_to_completion(consumer.start(_message_stream(spark, data_dir), f"{run}/checkpoint"))
    schema = ("received_at date, organization_name string, user_type string, total_events_by_date long, "
              "total_events_by_date_unique_users long, total_events_by_date_by_org long, "
              "total_events_by_date_by_usertype long, part string")
    return spark.read.schema(schema).parquet(path).drop("part")


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity sessions per user over the loaded stream (30 minutes of silence ends one)."""
    consumer, run = _consumer(spark, data_dir, "stream_user_sessions")
    path = consumer.with_sessions()
    run_to_completion(consumer.start(_message_stream(spark, data_dir), f"{run}/checkpoint"))
    return stream_msgs.current_sessions(spark, path)


def session_stats_by_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, their median length and their events for each organization and day, from the partitioned log."""
    run = new_run_dir(spark, "session_stats_by_org")
    log = streams_src.table_stream(spark, table_path(data_dir, "message_log"), streams_src.PARTITIONED_LOG_SCHEMA)
    run_to_completion(engagement.start_activity(log, _specs(spark, data_dir)["raw_events_stream"], f"{run}/activity",
                                                f"{run}/checkpoint"))
    return engagement.session_stats(engagement.org_sessions(spark, f"{run}/activity"))


def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """First message (smallest id) of every distinct body on the log."""
    run = new_run_dir(spark, "stream_dedup_messages")
    out = f"{run}/dedup"
    run_to_completion(stream_msgs.start_dedup(_message_stream(spark, data_dir), out, f"{run}/checkpoint"))
    return stream_msgs.first_messages(spark, out)


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages published more than an hour after their received_at."""
    spec = _specs(spark, data_dir)["raw_events_stream"]
    return _stateless(spark, stream_msgs.late_arrivals(_message_stream(spark, data_dir), spec),
                      "stream_late_arrivals")


def stream_hourly_org_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per organization and hour, with one day of allowed lateness."""
    run = new_run_dir(spark, "stream_hourly_org_activity")
    spec = _specs(spark, data_dir)["raw_events_stream"]
    out = f"{run}/hourly"
    run_to_completion(stream_msgs.start_hourly_org_activity(_message_stream(spark, data_dir), spec, out,
                                                            f"{run}/checkpoint"))
    schema = "window_start timestamp_ntz, window_end timestamp_ntz, organization_name string, events long"
    return stream_msgs.latest_per_key(spark, out, schema, ["window_start", "window_end", "organization_name"])


# -- sinks and sources ------------------------------------------------------------

def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history's spec columns as CSV files (header in every file); returns the lines."""
    spec = _specs(spark, data_dir)["raw_events"]
    events = spread(_events(spark, data_dir))
    folder = f"{new_run_dir(spark, 'csv_export')}/raw_events_csv"
    csv_text.write_csv(events, spec.column_names, folder, spec.delimiter)
    header = spark.range(1).select(F.lit(csv_text.header_line(spec.column_names, spec.delimiter)).alias("line"))
    return header.unionByName(csv_text.csv_lines(events, spec.column_names, spec.delimiter))


def csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history as CSV, then bulk-load the files back by column position."""
    spec = _specs(spark, data_dir)["raw_events"]
    folder = f"{new_run_dir(spark, 'csv_load')}/raw_events_csv"
    csv_text.write_csv(_events(spark, data_dir), spec.column_names, folder, spec.delimiter)
    return csv_text.read_csv(spark, folder, spec)


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the history's spec columns twice to a new staging table (created on first append)."""
    spec = _specs(spark, data_dir)["raw_events_stream"]
    store = TableStore(spark, new_run_dir(spark, "append_rows"))
    rows = _events(spark, data_dir).select(*spec.column_names)
    store.append(rows, spec.namespace, spec.table_name)
    store.append(rows, spec.namespace, spec.table_name)
    return store.read(spec.namespace, spec.table_name)


def jdbc_sink(spark: SparkSession, data_dir: str, url: str | None = None, table: str = "raw_events",
              properties: dict | None = None) -> DataFrame:
    """Deliver the history's spec columns to a relational table and read them back.

    Without ``url`` an embedded Apache Derby database is created in the run
    folder; it lives inside the Spark JVM, so it serves local mode only.
    """
    spec = _specs(spark, data_dir)["raw_events"]
    if url is None:
        url = f"jdbc:derby:{new_run_dir(spark, 'jdbc_sink').split(':', 1)[-1]}/derby;create=true"
        properties = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver", **(properties or {})}
    jdbc.write_jdbc(_events(spark, data_dir).select(*spec.column_names), url, table, properties)
    back = jdbc.read_jdbc(spark, url, table, properties)
    return back.select(*[F.col(c.name.upper() if c.name.upper() in back.columns else c.name)
                         .cast(c.data_type).alias(c.name) for c in spec.columns])


def sql_model(spark: SparkSession, data_dir: str, models: list[tuple[str, str]] | None = None) -> DataFrame:
    """Run SQL models in order over the staged tables; returns the last model built."""
    models = models or [(name, sql_models.model_sql(name)) for name in sql_models.DEFAULT_MODELS]
    store = TableStore(spark, new_run_dir(spark, "sql_model"))
    staged = {"raw_events": _events(spark, data_dir), "raw_orgs": _orgs(spark, data_dir)}
    built = sql_models.run_models(spark, store, staged, models)
    return built[models[-1][0]]


def deletion_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deletion risk of every active user from a model trained on the history."""
    store = TableStore(spark, new_run_dir(spark, "deletion_risk_model"))
    events, orgs = _events(spark, data_dir), _orgs(spark, data_dir)
    store.replace(risk.labelled_features(events, orgs), "modelled", "past_user_features")
    store.replace(risk.user_features(events, orgs), "modelled", "user_features")
    return risk.deletion_risk(store.read("modelled", "past_user_features"), store.read("modelled", "user_features"))
