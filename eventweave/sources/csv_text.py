"""Delimited text export and bulk load.

Export renders each row as one CSV record on the JVM: NULL is an empty field,
'' is ``""``, a value containing the delimiter, a double quote, CR, LF, or a
leading or trailing space is quoted with inner quotes doubled, and timestamps
always carry six fraction digits. Every written file starts with the header
line. Load reads such files by column position (the header is skipped), an
unquoted empty field is NULL and a quoted empty field is ''.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from eventweave.functions.json import timestamp_text
from eventweave.operators.conform import cast_text
from eventweave.spec import TableSpec

# An unquoted empty field reads as this token, then as NULL; a quoted empty field stays ''.
_NULL_TOKEN = "\u0000\u0001null\u0001\u0000"


def csv_field(value: Column, delimiter: str = ",") -> Column:
    """One rendered CSV field."""
    special = "[" + re.escape(delimiter) + '"\\r\\n]|^ | $'
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return (F.when(value.isNull(), F.lit(""))
            .when(value == "", F.lit('""'))
            .when(value.rlike(special), quoted)
            .otherwise(value))


def csv_lines(df: DataFrame, columns: list[str], delimiter: str = ",") -> DataFrame:
    """Rows rendered as CSV records (column ``line``, no terminator)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    fields = []
    for name in columns:
        value = F.col(name)
        if isinstance(types[name], (T.TimestampNTZType, T.TimestampType)):
            value = timestamp_text(value)
        elif not isinstance(types[name], T.StringType):
            value = value.cast("string")
        fields.append(csv_field(value, delimiter))
    return df.select(F.concat_ws(delimiter, *fields).alias("line"))


def header_line(columns: list[str], delimiter: str = ",") -> str:
    return delimiter.join(columns)


def write_csv(df: DataFrame, columns: list[str], folder: str, delimiter: str = ",") -> None:
    """Write rows as CSV files with a header line at the top of every file."""
    header = header_line(columns, delimiter)

    def with_header(batches):
        started = False
        for batch in batches:
            if not started:
                started = True
                yield pa.RecordBatch.from_arrays([pa.array([header], type=batch.schema.field(0).type)],
                                                 schema=batch.schema)
            yield batch
        if not started:
            yield pa.RecordBatch.from_pydict({"line": [header]})

    (csv_lines(df, columns, delimiter).mapInArrow(with_header, "line string")
     .write.mode("errorifexists").text(folder))


def read_csv(spark: SparkSession, path: str, spec: TableSpec, delimiter: str | None = None) -> DataFrame:
    """Bulk-load delimited files into the spec's columns by position; a missing path raises."""
    text = (spark.read.schema(spec.text_schema())
            .options(header=True, multiLine=True, sep=delimiter or spec.delimiter, quote='"', escape='"',
                     nullValue=_NULL_TOKEN, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                     mode="FAILFAST")
            .csv(path))
    return text.select(*[cast_text(F.col(c.name), c.data_type).alias(c.name) for c in spec.columns])
