"""Declarative table specs.

A spec names a table, its namespace, the ordered typed columns, and the load
options: the source folder (``load_prefix``), the field delimiter for delimited
text, the timestamp column of the one-day filter (``filter_key``) and, for
incremental loads, the master table and the key of the delete-and-insert upsert.
Specs are small configuration values; they are validated when they are built.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, types as T

# Declared type names accepted in a spec and the Spark type each maps to.
_SIMPLE_TYPES = {
    "varchar": T.StringType(),
    "text": T.StringType(),
    "timestamp": T.TimestampNTZType(),
    "timestamptz": T.TimestampType(),
    "date": T.DateType(),
    "smallint": T.ShortType(),
    "integer": T.IntegerType(),
    "bigint": T.LongType(),
    "real": T.FloatType(),
    "double precision": T.DoubleType(),
    "boolean": T.BooleanType(),
}
_NUMERIC = re.compile(r"^numeric\((\d+),\s*(\d+)\)$")


def spark_type(type_name: str) -> T.DataType:
    """Map a declared column type name to its Spark type; unknown names raise."""
    name = type_name.strip().lower()
    if name in _SIMPLE_TYPES:
        return _SIMPLE_TYPES[name]
    match = _NUMERIC.match(name)
    if match:
        return T.DecimalType(int(match.group(1)), int(match.group(2)))
    raise ValueError(f"unsupported column type: {type_name!r}")


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    type: str
    length: int | None = None

    def __post_init__(self):
        if not self.name:
            raise ValueError("a column needs a name")
        spark_type(self.type)
        if self.length is not None and self.length <= 0:
            raise ValueError(f"column {self.name}: length must be positive")

    @property
    def data_type(self) -> T.DataType:
        return spark_type(self.type)

    @property
    def is_text(self) -> bool:
        return isinstance(self.data_type, T.StringType)


@dataclass(frozen=True)
class TableSpec:
    spec_name: str
    table_name: str
    namespace: str
    columns: tuple[ColumnSpec, ...]
    load_prefix: str | None = None
    delimiter: str = ","
    filter_key: str | None = None
    master_table: str | None = None
    delta_key: str | None = None
    extra: dict = field(default_factory=dict, compare=False)

    def __post_init__(self):
        if not self.table_name or not self.namespace:
            raise ValueError(f"spec {self.spec_name}: table_name and namespace are required")
        if not self.columns:
            raise ValueError(f"spec {self.spec_name}: at least one column is required")
        names = [c.name for c in self.columns]
        if len(set(names)) != len(names):
            raise ValueError(f"spec {self.spec_name}: repeated column names")
        if self.filter_key is not None and self.filter_key not in names:
            raise ValueError(f"spec {self.spec_name}: filter_key {self.filter_key} is not a column")
        if (self.master_table is None) != (self.delta_key is None):
            raise ValueError(f"spec {self.spec_name}: master_table and delta_key go together")
        if self.delta_key is not None and self.delta_key not in names:
            raise ValueError(f"spec {self.spec_name}: delta_key {self.delta_key} is not a column")
        if self.delimiter is None or len(self.delimiter) != 1:
            raise ValueError(f"spec {self.spec_name}: the delimiter must be one character")

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def text_columns(self) -> list[str]:
        return [c.name for c in self.columns if c.is_text]

    @property
    def lengths(self) -> dict[str, int]:
        """Declared maximum lengths of the text columns that have one."""
        return {c.name: c.length for c in self.columns if c.is_text and c.length is not None}

    @property
    def is_incremental(self) -> bool:
        return self.master_table is not None

    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.data_type, True) for c in self.columns])

    def text_schema(self) -> T.StructType:
        """Every spec column as text: the shape of records before they are typed."""
        return T.StructType([T.StructField(c.name, T.StringType(), True) for c in self.columns])

    @classmethod
    def from_dict(cls, spec_name: str, value: dict) -> "TableSpec":
        """Build a spec from a mapping shaped like the YAML spec files.

        Accepts either flat keys (``master_table``, ``delta_key``) or a nested
        ``delta_params`` mapping, and ``schema`` as an alias of ``namespace``.
        """
        delta = value.get("delta_params") or {}
        columns = tuple(ColumnSpec(c["name"], c["type"], c.get("length")) for c in value["columns"])
        return cls(
            spec_name=spec_name,
            table_name=value["table_name"],
            namespace=value.get("namespace", value.get("schema")),
            columns=columns,
            load_prefix=value.get("load_prefix"),
            delimiter=value.get("delimiter") or ",",
            filter_key=value.get("filter_key"),
            master_table=value.get("master_table", delta.get("master_table")),
            delta_key=value.get("delta_key", delta.get("delta_key")),
        )


def specs_from_frame(frame: DataFrame) -> dict[str, TableSpec]:
    """Read specs from a spec table (one row per spec).

    The spec table is configuration: a handful of rows that do not grow with
    the data, so it is collected to the driver to plan the loads.
    """
    specs = {}
    for row in frame.collect():
        value = row.asDict(recursive=True)
        specs[value["spec_name"]] = TableSpec.from_dict(value["spec_name"], value)
    return specs


def read_specs(spark: SparkSession, path: str) -> dict[str, TableSpec]:
    return specs_from_frame(spark.read.parquet(path))


def load_spec_dir(folder: str) -> dict[str, TableSpec]:
    """Every ``*.yaml`` / ``*.yml`` spec of a folder, by spec name (the file's name without extension).

    The folder may lie in any store that PyArrow can open. A missing folder raises.
    """
    try:
        import yaml
    except ImportError as missing:
        raise RuntimeError("reading YAML specs needs the PyYAML package") from missing
    from pathlib import PurePosixPath
    from pyarrow import fs
    store, root = fs.FileSystem.from_uri(folder)
    specs = {}
    for entry in sorted(store.get_file_info(fs.FileSelector(root)), key=lambda e: e.path):
        if entry.is_file and entry.extension in ("yaml", "yml"):
            with store.open_input_stream(entry.path) as file:
                name = PurePosixPath(entry.path).stem
                specs[name] = TableSpec.from_dict(name, yaml.safe_load(file.read().decode()))
    return specs
