"""User-supplied SQL models.

A model is a name and a Spark SQL query over the staged tables (exposed as
views) and over models built before it. Models run in order; each is rebuilt
in full and replaces its table only once the rebuild has committed, then
becomes a view for the models after it.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from eventweave.tables import TableStore

MODELS_DIR = Path(__file__).parent / "models"
DEFAULT_MODELS = ["fact_events", "org_daily_activity"]


def model_sql(name: str) -> str:
    return (MODELS_DIR / f"{name}.sql").read_text()


def run_models(spark: SparkSession, store: TableStore, staged: dict[str, DataFrame],
               models: list[tuple[str, str]], namespace: str = "modelled") -> dict[str, DataFrame]:
    """Build each (name, query) in order; returns the rebuilt tables by name."""
    for view, frame in staged.items():
        frame.createOrReplaceTempView(view)
    built = {}
    for name, query in models:
        store.replace(spark.sql(query), namespace, name)
        built[name] = store.read(namespace, name)
        built[name].createOrReplaceTempView(name)
    return built
