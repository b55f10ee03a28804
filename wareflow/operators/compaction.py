"""Layers of appended loads, compacted while they are read and written.

Loads go into a table partitioned by load. Readers use a view over it. Compacting
merges all loads held at that moment into a new table and then changes the text
of the view, which is one step in the catalog: a query sees either the loads or
the merged copy of them, and loads appended meanwhile in both cases. What the
view no longer names stays until the next compaction, and its files longer, so
queries that began before the switch finish.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wareflow.operators.tables import ensure_database, ensure_table, overwrite_partitions, partitions
from wareflow.schemas import with_columns

LOAD = "load_id"
_RETIRED = "wareflow.retired"


class Layer:
    """A compactable layer ``database.name`` with the columns of ``schema``."""

    def __init__(self, spark: SparkSession, database: str, name: str, schema: StructType):
        self.spark, self.database, self.name, self.columns = spark, database, f"{database}.{name}", schema.names
        self.loads = f"{self.name}_loads"
        ensure_database(spark, database)
        ensure_table(spark, self.loads, with_columns(schema, f"{LOAD} STRING"), [LOAD])
        if not spark.catalog.tableExists(self.name):
            spark.sql(f"CREATE VIEW IF NOT EXISTS {self.name} AS SELECT * FROM {self.loads}")

    def read(self) -> DataFrame:
        """What a query that starts now sees."""
        return self.spark.table(self.name).select(*self.columns)

    def append(self, rows: DataFrame, load: str | None = None) -> None:
        """Add ``rows`` as the load ``load``, or as the loads named by their
        ``load_id`` column. A load that is repeated replaces itself."""
        rows = rows.withColumn(LOAD, F.lit(load)) if load else rows
        overwrite_partitions(rows.select(*self.columns, LOAD).hint("rebalance", LOAD), self.loads)

    def _property(self, key: str) -> list[str]:
        held = {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.loads}").collect()}
        return [x for x in held.get(key, "").split(",") if x]

    def _forget(self, retired: list[str]) -> None:
        """Drop what the last compaction retired: loads and the copy before."""
        held = {p[LOAD] for p in partitions(self.spark, self.loads)}
        clauses = [f"PARTITION ({LOAD}='{x}')" for x in retired if x in held]
        if clauses:
            self.spark.sql(f"ALTER TABLE {self.loads} DROP IF EXISTS {', '.join(clauses)}")
        for table in retired:
            if table.startswith(f"{self.name}_merged_"):
                self.spark.sql(f"DROP TABLE IF EXISTS {table}")

    def compact(self, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Replace all rows held now by ``merge`` of them. ``merge`` must give the
        same rows when it gets its own result, with or without further copies."""
        spark = self.spark
        self._forget(self._property(_RETIRED))
        seen = [p[LOAD] for p in partitions(spark, self.loads)]
        before = spark.table(self.name)
        rows = merge(before.where(F.col(LOAD).isNull() | F.col(LOAD).isin(seen)).select(*self.columns))
        merged = f"{self.name}_merged_{uuid.uuid4().hex[:12]}"
        place = f"{spark.catalog.getDatabase(self.database).locationUri.rstrip('/')}/{merged.split('.')[1]}"
        rows.select(*self.columns).write.option("path", place).saveAsTable(merged)
        later = f" WHERE {LOAD} NOT IN ({', '.join(repr(x) for x in seen)})" if seen else ""
        columns = ", ".join(self.columns)
        old = [t.name for t in spark.catalog.listTables(self.database) if t.name.startswith(f"{self.name.split('.')[1]}_merged_")]
        spark.sql(f"ALTER VIEW {self.name} AS SELECT {columns}, CAST(NULL AS STRING) AS {LOAD} FROM {merged} "
                  f"UNION ALL SELECT {columns}, {LOAD} FROM {self.loads}{later}")
        retired = seen + [f"{self.database}.{t}" for t in old if f"{self.database}.{t}" != merged]
        spark.sql(f"ALTER TABLE {self.loads} SET TBLPROPERTIES ('{_RETIRED}' = '{','.join(retired)}')")
