"""The jobs and reports. Each public job takes ``(spark, folder)``, where
``folder`` holds the input tables as ``<name>.parquet``, and returns its
result as a DataFrame; the DataFrame-level functions beside them hold the
logic and can be applied to any source with the same columns."""
