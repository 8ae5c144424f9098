"""JSON bodies and messages: reading, splitting into records, field binding, encoding.

Field texts must be exactly those of the file: ``1.50`` stays ``1.50`` and the
keys of a nested object keep their order. Spark's own JSON functions render
such values anew, so texts are read in Arrow batches by one reader, which every
load, count, quarantine and publisher shares. A text is valid when all of it is
one JSON value, whatever its size; of a repeated key the last value counts.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from json.encoder import encode_basestring, encode_basestring_ascii

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, functions as F, types as T

OBJECT, RECORDS, OTHER = "object", "records", "other"
_READ_TYPE = "struct<kind string, records array<struct<missing int, texts array<string>>>>"
_ARROW_TYPE = pa.struct([("kind", pa.string()), ("records", pa.list_(
    pa.struct([("missing", pa.int32()), ("texts", pa.list_(pa.string()))])))])


#: So many characters of JSON exist as Python objects at once; these take several times the room of the text.
PART_CHARACTERS = 1 << 20


def _in_parts(texts: pa.Array, read: Callable[[str | None], object], data_type: pa.DataType) -> pa.Array:
    """``read`` applied to every text, with the results of few texts at a time outside of Arrow."""
    def parts() -> Iterator[pa.Array]:
        held, out = 0, []
        for item in texts:
            text = item.as_py()
            out.append(read(text))
            held += len(text or "")
            if held >= PART_CHARACTERS:
                yield pa.array(out, data_type)
                held, out = 0, []
        yield pa.array(out, data_type)

    result = pa.concat_arrays(list(parts()))
    pa.default_memory_pool().release_unused()
    return result


class _Number(str):
    """A number as it was written."""


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _load(text: str | None) -> tuple[str | None, list[dict] | None]:
    """Kind of a JSON text (None when it is not valid) and its records (None when it holds none)."""
    try:
        value = json.loads(text, parse_int=_Number, parse_float=_Number, parse_constant=_refuse)
    except (TypeError, ValueError, RecursionError):
        return None, None
    if isinstance(value, dict):
        return OBJECT, [value]
    if isinstance(value, list) and all(isinstance(element, dict) for element in value):
        return RECORDS, value
    return OTHER, None


def _render(value, comma: str, colon: str, quote) -> str:
    if isinstance(value, _Number):
        return value
    if isinstance(value, str):
        return quote(value)
    if isinstance(value, dict):
        return "{" + comma.join(quote(k) + colon + _render(v, comma, colon, quote) for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + comma.join(_render(v, comma, colon, quote) for v in value) + "]"
    return {None: "null", True: "true", False: "false"}[value]


def _field_text(value) -> str | None:
    if value is None:
        return None
    text = value if isinstance(value, str) else _render(value, ",", ":", encode_basestring)
    # Half a surrogate pair can be written in JSON but not stored as UTF-8; it becomes '?'.
    return text if text.isascii() else text.encode("utf-8", "replace").decode("utf-8")


def read_json(text: Column, keys: list[str]) -> Column:
    """Read JSON text to ``struct<kind, records>``.

    ``kind`` is 'object', 'records' (an array whose elements are all objects, or
    ``[]``), 'other' (any other valid JSON) or NULL (not valid JSON: cut off,
    followed by anything else, empty or NULL). ``records`` is NULL for the last
    two. Each record has ``texts``, its values for ``keys`` by position, and
    ``missing``, the number of keys it lacks. Keys match exactly. A missing key
    or JSON null gives NULL, strings are kept, other values give their JSON text.
    """
    def fields(body: str | None) -> dict:
        kind, records = _load(body)
        return {"kind": kind, "records": None if records is None else [
            {"missing": sum(k not in r for k in keys), "texts": [_field_text(r.get(k)) for k in keys]}
            for r in records]}

    @F.arrow_udf(_READ_TYPE)
    def read(texts: pa.Array) -> pa.Array:
        return _in_parts(texts, fields, _ARROW_TYPE)

    return read(text)


def field_columns(record: Column, keys: list[str]) -> list[Column]:
    """The texts of a record read by :func:`read_json` as one column per key."""
    return [record["texts"][i].alias(key) for i, key in enumerate(keys)]


@F.pandas_udf(T.StringType())
def _encode_struct(frame: pd.DataFrame) -> pd.Series:
    columns = list(frame.columns)
    rows = frame.astype(object).where(frame.notna(), None).itertuples(index=False, name=None)
    return pd.Series([json.dumps(dict(zip(columns, row))) for row in rows], dtype=object)


def timestamp_text(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS.ffffff' with always six fraction digits, no zone shift."""
    text = ts.cast("string")
    return F.when(ts.isNotNull(), F.concat(F.substring(text, 1, 19), F.lit("."),
                                           F.rpad(F.substring(text, 21, 6), 6, "0")))


def encode_record(schema: T.StructType, columns: list[str]) -> Column:
    """One-line JSON object of the named columns, in order, null-valued keys kept.

    Layout: ``{"key": value, ...}`` with ', ' and ': ' separators, non-ASCII
    escaped as ``\\uXXXX`` (lower-case hex, surrogate pairs above U+FFFF).
    Timestamps are rendered as text with microseconds, so no precision is lost.
    """
    types = {f.name: f.dataType for f in schema.fields}
    fields = []
    for name in columns:
        if isinstance(types[name], (T.TimestampNTZType, T.TimestampType)):
            fields.append(timestamp_text(F.col(name)).alias(name))
        else:
            fields.append(F.col(name).alias(name))
    return _encode_struct(F.struct(*fields))


@F.arrow_udf(T.ArrayType(T.StringType()))
def reencode_records(bodies: pa.Array) -> pa.Array:
    """Split file bodies into one-line JSON messages, one per record.

    Keys keep the file's order, extra keys and nulls are kept, strings and
    numbers are unchanged. A body without records gives NULL.
    """
    def messages(body: str | None) -> list[str] | None:
        _, records = _load(body)
        return None if records is None else [_render(r, ", ", ": ", encode_basestring_ascii) for r in records]

    return _in_parts(bodies, messages, pa.list_(pa.string()))
