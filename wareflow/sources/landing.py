"""Landed CSV files as numbered lines.

Each landed file is read whole (files are bounded by the producer's flush
size), split on line feeds and numbered from 1, keeping a trailing carriage
return for the parser to remove. The landing time is the file's modification
time. The result has the columns the layered ingest parses:
``file_name, line_no, line, landed_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow.session import use_utc


def _lines(files: DataFrame) -> DataFrame:
    parts = F.split(F.col("value"), "\n", -1)
    trimmed = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return files.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.posexplode(trimmed).alias("_pos", "line"),
    ).select("file_name", (F.col("_pos") + 1).cast("int").alias("line_no"), "line", "landed_at")


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of every landed file under ``path`` as numbered lines."""
    use_utc(spark)
    return _lines(spark.read.text(path, wholetext=True))


def stream_landed_files(spark: SparkSession, path: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """New landed files under ``path`` as a stream of numbered lines; each
    file is read once, whole, in the micro-batch that first sees it."""
    use_utc(spark)
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _lines(reader.text(path, wholetext=True))
