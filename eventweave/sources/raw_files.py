"""The raw drop area: files (path, arrival time, text) holding JSON records.

Event files hold an array of flat event records (or a single record);
organization files hold organization records. A file is taken by a table load
when its path lies under the table's source folder and ends with ``.json``.
Bodies are read once; unreadable bodies give no records and are
reported with a reason instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from eventweave.functions.json import OTHER, field_columns, read_json

EVENT_FIELDS = ["id", "event_type", "username", "user_email", "user_type",
                "organization_name", "plan_name", "received_at"]
ORG_FIELDS = ["organization_key", "organization_name", "created_at"]


def under_prefix(path: Column, prefix: str, suffix: str = ".json") -> Column:
    """True for paths below folder ``prefix`` (any depth) ending with ``suffix`` (case-sensitive)."""
    return path.startswith(prefix.rstrip("/") + "/") & path.endswith(suffix)


def files_under(files: DataFrame, prefix: str) -> DataFrame:
    return files.where(under_prefix(F.col("file_path"), prefix))


def record_count(files: DataFrame) -> DataFrame:
    """Adds ``records``: how many records the body yields, NULL when it is not readable."""
    records = read_json(F.col("body"), [])["records"]
    return files.withColumn("records", F.size(records).cast("long"))


def scan_records(files: DataFrame, fields: list[str], carry: list[str] | None = None) -> DataFrame:
    """One row per record: ``file_path``, ``record_index`` (0-based) and the fields as text.

    Fields bind by exact key name; a missing key or JSON null gives NULL, strings
    are kept exactly, other values give their JSON text, extra keys are ignored.
    """
    carry = carry or []
    exploded = files.select("file_path", *carry, F.posexplode(read_json(F.col("body"), fields)["records"])
                            .alias("record_index", "record"))
    return exploded.select("file_path", F.col("record_index").cast("int").alias("record_index"), *carry,
                           *field_columns(F.col("record"), fields))


def unreadable_reason(kind: Column) -> Column:
    """Why a body of this kind cannot be loaded: 'invalid_json', 'not_records' or NULL."""
    return F.when(kind.isNull(), F.lit("invalid_json")).when(kind == OTHER, F.lit("not_records"))


def unreadable_files(files: DataFrame) -> DataFrame:
    """Files a load cannot read, with ``reason`` 'invalid_json' or 'not_records'."""
    kind = read_json(F.col("body"), [])["kind"]
    return files.withColumn("reason", unreadable_reason(kind)).where(F.col("reason").isNotNull())
