"""The warehouse dimension and the staff it employs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow.operators.dimension import broadcast_if_small, current_version
from wareflow.sources.tables import read_table

CURRENT_WAREHOUSES_SQL = """
SELECT wh_id, wh_name, is_partner_sc, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY wh_id
           ORDER BY updated_at DESC, wh_name ASC NULLS LAST, is_partner_sc DESC) AS rn
  FROM warehouses) WHERE rn = 1
"""


def _warehouses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "warehouses")


def warehouse_dimension_current(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per warehouse, for joins that must not multiply rows."""
    return current_version(_warehouses(spark, folder))


WAREHOUSE_DIMENSION_CURRENT_SQL = CURRENT_WAREHOUSES_SQL


def duplicate_dimension_keys(warehouses: DataFrame) -> DataFrame:
    """Warehouse ids held by two or more rows: copies, distinct names and
    whether all copies are identical."""
    rows = warehouses.groupBy(*warehouses.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (rows.groupBy("wh_id").agg(
        F.sum("_n").cast("bigint").alias("copies"),
        F.count_distinct("wh_name").alias("distinct_names"),
        (F.count(F.lit(1)) == 1).alias("exact_copies"))
        .where(F.col("copies") >= 2))


def dimension_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_dimension_keys(_warehouses(spark, folder))


DIMENSION_DUPLICATE_KEYS_SQL = """
SELECT wh_id, count(*) AS copies, count(DISTINCT wh_name) AS distinct_names,
       count(DISTINCT (wh_id, wh_name, is_partner_sc, updated_at)) = 1
         AND count(*) FILTER (WHERE wh_name IS NULL) IN (0, count(*)) AS exact_copies
FROM warehouses GROUP BY wh_id HAVING count(*) >= 2
"""


def staff_counts(staff: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Employees per warehouse (NULL one group) with its current name and flag."""
    dim = broadcast_if_small(current_version(warehouses).select("wh_id", "wh_name", "is_partner_sc"))
    per_wh = staff.groupBy("wh_id").agg(F.count(F.lit(1)).alias("employees"))
    return per_wh.join(dim, "wh_id", "left").select("wh_id", "wh_name", "is_partner_sc", "employees")


def staff_per_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    return staff_counts(read_table(spark, folder, "staff"), _warehouses(spark, folder))


STAFF_PER_WAREHOUSE_SQL = f"""
SELECT s.wh_id, w.wh_name, w.is_partner_sc, s.employees
FROM (SELECT wh_id, count(*) AS employees FROM staff GROUP BY wh_id) s
LEFT JOIN ({CURRENT_WAREHOUSES_SQL}) w ON s.wh_id = w.wh_id
"""
