"""Parquet tables by name, in batch and as streams.

A *folder* holds one table per name, either as ``<name>.parquet`` files or as
``<name>.parquet`` directories written by Spark. Reads declare the schema of
the table so a stream and a batch read agree, and timestamps are read in UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wareflow.schemas import SCHEMAS
from wareflow.session import use_utc


# Input of one micro-batch of a file stream, so that a backlog is read in bounded
# batches.
BATCH_BYTES = 8 << 30


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of table ``name`` in ``folder`` with its declared schema."""
    use_utc(spark)
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores before row-by-row work when the
    source yields fewer splits than cores (an unsplittable file, a topic with
    few partitions); well-split sources are left as they are."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() * 2 < cores:
        return df.repartition(cores)
    return df


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = BATCH_BYTES,
) -> DataFrame:
    """The table as a file stream: each new Parquet file is new input.

    A single-file table is followed through its folder with a name filter,
    since a file stream watches folders; its rows are then spread over the
    cores, since one file is read by one task.
    """
    use_utc(spark)
    schema = schema or SCHEMAS[name]
    path = table_path(folder, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
    if _is_file(spark, path):
        return spread(reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder))
    return reader.parquet(path).select(*schema.names)
