"""Conforming records to a table spec, and the checks that quarantine records.

Records arrive with every field as text. Conforming gives them the spec's
names, order and types. A value that does not cast to its declared type, a
missing field (stream path) or a value too long for its declared length
(trailing spaces aside) sends the record to quarantine with a reason instead
of failing the whole load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from eventweave.functions.json import OBJECT, field_columns, read_json
from eventweave.functions.text import any_over_length, fit_lengths
from eventweave.functions.timestamps import parse_timestamp_text
from eventweave.spec import TableSpec


def cast_text(text: Column, data_type: T.DataType) -> Column:
    """Text to a spec type; NULL when it does not cast."""
    if isinstance(data_type, T.StringType):
        return text
    if isinstance(data_type, T.TimestampNTZType):
        return parse_timestamp_text(text)
    return text.try_cast(data_type)


def typed_columns(spec: TableSpec, empty_as_null: bool) -> dict[str, Column]:
    out = {}
    for c in spec.columns:
        text = F.nullif(F.col(c.name), F.lit("")) if empty_as_null else F.col(c.name)
        out[c.name] = cast_text(text, c.data_type)
    return out


def cast_failures(spec: TableSpec, empty_as_null: bool) -> Column:
    """True when some non-NULL source text of a typed column does not cast."""
    failures = F.lit(False)
    for c in spec.columns:
        if c.is_text:
            continue
        source = F.nullif(F.col(c.name), F.lit("")) if empty_as_null else F.col(c.name)
        failures = failures | F.coalesce(source.isNotNull() & cast_text(source, c.data_type).isNull(),
                                         F.lit(False))
    return failures


def conform_to_spec(records: DataFrame, spec: TableSpec, carry: list[str],
                    empty_as_null: bool = True) -> tuple[DataFrame, DataFrame]:
    """Split text records into (conformed rows, quarantined rows).

    Conformed rows hold ``carry`` columns followed by the spec columns in spec
    order and type. With ``empty_as_null`` (the batch rule) '' becomes NULL in
    every field. A record whose non-NULL value fails its type is quarantined
    with reason 'bad_value'. Lengths are not checked here.
    """
    bad = cast_failures(spec, empty_as_null)
    flagged = records.withColumn("_bad", bad)
    good = flagged.where(~F.col("_bad")).select(
        *carry, *[col.alias(name) for name, col in typed_columns(spec, empty_as_null).items()])
    quarantined = (flagged.where(F.col("_bad")).drop("_bad")
                   .withColumn("reason", F.lit("bad_value")))
    return good, quarantined


def message_checks(messages: DataFrame, spec: TableSpec) -> DataFrame:
    """Decode message bodies and tag each with the first check it fails.

    Adds the spec fields as text (bound by exact key name; '' kept, JSON null
    NULL) and ``reason``: 'not_object' (not a JSON object), 'missing_key' (a
    spec key absent), 'bad_timestamp' (a non-NULL timestamp text that does not
    parse; '' included), 'too_long' (a text value beyond its length after
    trailing spaces), or NULL when the message loads.

    The body is parsed once; fields and flags are computed in separate
    projections so each expression stays small. The result leaves through a
    one-row generator, so a later filter on ``reason`` cannot be pushed below
    it and inline the parse a second time.
    """
    passthrough = [F.col(c) for c in messages.columns]
    read = messages.select(*passthrough, read_json(F.col("value"), spec.column_names).alias("_json"))
    is_object = F.coalesce(F.col("_json.kind") == OBJECT, F.lit(False))
    record = F.when(is_object, F.col("_json.records")[0])
    decoded = read.select(*passthrough, is_object.alias("_obj"), record["missing"].alias("_missing"),
                          *field_columns(record, spec.column_names))
    bad_type = F.lit(False)
    for c in spec.columns:
        if not c.is_text:
            bad_type = bad_type | F.coalesce(F.col(c.name).isNotNull()
                                             & cast_text(F.col(c.name), c.data_type).isNull(), F.lit(False))
    reason = (F.when(~F.col("_obj"), F.lit("not_object"))
              .when(F.col("_missing") > 0, F.lit("missing_key"))
              .when(bad_type, F.lit("bad_timestamp"))
              .when(any_over_length(spec.lengths), F.lit("too_long")))
    checked = F.struct(*passthrough, *[F.col(c.name) for c in spec.columns],
                       F.col("_obj").alias("is_object"), reason.alias("reason"))
    return decoded.select(F.inline(F.array(checked)))


def loadable_messages(checked: DataFrame, spec: TableSpec, carry: list[str]) -> DataFrame:
    """Messages that pass every check, typed by the spec (stream rule: '' stays '')."""
    ok = checked.where(F.col("reason").isNull())
    typed = ok.select(*carry, *[cast_text(F.col(c.name), c.data_type).alias(c.name) for c in spec.columns])
    return fit_lengths(typed, spec.lengths)
