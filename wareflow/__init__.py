"""wareflow: Spark jobs for warehouse item-state logistics data.

The package turns item-state logs, message feeds, landed CSV files and
sorting-center reports into staging layers, daily marts, serving exports and
data-quality reports, all as Spark DataFrame plans.

Layout:
    functions/  column expressions (state codes, times, JSON messages, CSV lines)
    sources/    readers for tables, topics, relational databases and files
    operators/  reusable DataFrame operators (dimension lookups, keep-latest,
                ordered sequences, sketches, table maintenance)
    plans/      the jobs and reports, each a function of (spark, folder)
    streaming/  Structured Streaming jobs over topics and landing folders
"""

__version__ = "0.1.0"
