"""Table specs: validation, types and YAML files."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import types as T

from eventweave.spec import ColumnSpec, TableSpec, load_spec_dir, spark_type, specs_from_frame

YAML_SPEC = """
table_name: invoice_lines_new
schema: billing
load_prefix: exports/invoices
delimiter: "|"
filter_key: issued_at
delta_params: {master_table: invoice_lines, delta_key: issued_at}
columns:
  - {name: invoice_no, type: varchar, length: 24}
  - {name: currency, type: varchar, length: 3}
  - {name: issued_at, type: timestamp}
  - {name: customer_note, type: varchar, length: 2000}
"""


def test_yaml_folder_gives_validated_specs():
    folder = Path(tempfile.mkdtemp(prefix="eventweave-specs-"))
    (folder / "invoices.yaml").write_text(YAML_SPEC)
    spec = load_spec_dir(str(folder))["invoices"]
    assert (spec.namespace, spec.master_table, spec.delta_key) == ("billing", "invoice_lines", "issued_at")
    assert spec.schema()["issued_at"].dataType == T.TimestampNTZType()
    assert spec.lengths == {"invoice_no": 24, "currency": 3, "customer_note": 2000}


def test_missing_spec_folder_raises():
    with pytest.raises(FileNotFoundError):
        load_spec_dir("/nonexistent/specs")


@pytest.mark.parametrize("kwargs", [
    {"filter_key": "nope"}, {"master_table": "m"}, {"delimiter": ";;"},
])
def test_invalid_specs_are_refused(kwargs):
    with pytest.raises(ValueError):
        TableSpec("s", "t", "ns", (ColumnSpec("id", "varchar", 10),), **kwargs)


def test_type_names():
    assert spark_type("numeric(10, 2)") == T.DecimalType(10, 2)
    with pytest.raises(ValueError):
        spark_type("geometry")


def test_spec_table_holds_the_three_specs(spark, small_dir):
    specs = specs_from_frame(spark.read.parquet(f"{small_dir}/table_specs.parquet"))
    assert set(specs) == {"raw_events", "raw_orgs", "raw_events_stream"}
    assert specs["raw_events"].is_incremental and specs["raw_orgs"].load_prefix == "orgs"
