"""Upkeep of stored layers: compaction into one keep-latest copy."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow.operators.compaction import LOAD, Layer
from wareflow.operators.tables import ensure_database
from wareflow.plans.mart import latest_mart
from wareflow.schemas import LAYER_COLUMNS, SCHEMAS
from wareflow.session import run_folder
from wareflow.sources.tables import read_table

# What makes two layer rows copies of one event.
EVENT_COLUMNS = ("shk_id", "state_id", "wh_id", "dt")


def one_row_per_event(layer: DataFrame) -> DataFrame:
    """Copies of an event become one row with their latest load time. Different
    events of an item all stay: a layer is a log."""
    return layer.groupBy(*EVENT_COLUMNS).agg(F.max("dt_load").alias("dt_load")).select(*LAYER_COLUMNS)


def store_loads(layer: Layer, rows: DataFrame) -> None:
    """Append every load of ``rows``, named by its load time."""
    layer.append(rows.withColumn(LOAD, F.date_format("dt_load", "yyyyMMdd'T'HHmmss.SSSSSS")))


def compact_checked(layer: Layer, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Compact a layer nobody writes to, and make sure that a query planned
    before the switch still reads what it would have read then."""
    early = layer.read()
    expected = early.count()
    layer.compact(merge)
    found = early.count()
    if found != expected:
        raise RuntimeError(f"a query from before the switch of {layer.name} read {found} rows, not {expected}")


def layer_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Store the appended loads of a layer and of the export mart, compact both,
    and return the layer as its readers see it."""
    database = f"upkeep_{uuid.uuid4().hex[:12]}"
    ensure_database(spark, database, f"{run_folder(spark, 'layer_compaction')}/{database}.db")
    merges = {"layer_loads": one_row_per_event, "export_mart": latest_mart}
    layers = {name: Layer(spark, database, name, SCHEMAS[name]) for name in merges}
    for name, merge in merges.items():
        store_loads(layers[name], read_table(spark, folder, name))
        compact_checked(layers[name], merge)
    return layers["layer_loads"].read()


LAYER_COMPACTION_SQL = """
SELECT shk_id, state_id, wh_id, dt, max(dt_load) AS dt_load FROM layer_loads GROUP BY shk_id, state_id, wh_id, dt
"""
