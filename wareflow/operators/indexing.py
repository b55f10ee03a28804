"""Dense 0-based row numbers in a total order, without a single-task sort.

Rows are range-partitioned and sorted on the order columns, each row's
position within its partition comes from ``monotonically_increasing_id``,
and per-partition row counts (one small row per partition) turn positions
into global offsets. The sorted data is checkpointed first so positions are
fixed even if a task is retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wareflow.session import work_root


def dense_index(df: DataFrame, order: Sequence[str], name: str = "index",
                partitions: int | None = None) -> DataFrame:
    """``df`` with ``name`` = 0-based position in ``order``."""
    spark = df.sparkSession
    work_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    sizes = placed.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (
        placed.join(F.broadcast(offsets.select("_pid", "_offset", "_first")), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("bigint"))
        .drop("_pid", "_mid", "_offset", "_first")
    )
