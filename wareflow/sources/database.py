"""Relational databases over JDBC, read in parallel key ranges.

A table is split on a numeric column into ranges that together cover every
row exactly once, NULLs included, so the cluster reads it with one task per
range. Range bounds come from approximate quantiles of the column, so a few
very frequent ids or a hot warehouse do not pile into one range the way even
strides over ``min..max`` would.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession


def split_bounds(df: DataFrame, column: str, parts: int, rel_error: float = 0.001) -> list[int]:
    """Distinct integer cut points that split ``column`` into about ``parts``
    ranges of similar row counts."""
    if parts <= 1:
        return []
    probs = [i / parts for i in range(1, parts)]
    cuts = df.approxQuantile(column, probs, rel_error)
    return sorted({int(c) for c in cuts})


def range_predicates(column: str, bounds: list[int]) -> list[str]:
    """WHERE clauses for ``(-inf, b1)``, ``[b1, b2)`` ... ``[bk, inf)`` and NULL."""
    preds = []
    lower = None
    for b in bounds:
        if lower is None:
            preds.append(f"{column} < {b}")
        else:
            preds.append(f"{column} >= {lower} AND {column} < {b}")
        lower = b
    preds.append(f"{column} >= {lower}" if lower is not None else f"{column} IS NOT NULL")
    preds.append(f"{column} IS NULL")
    return preds


def read_db(
    spark: SparkSession,
    url: str,
    table: str,
    predicates: list[str] | None = None,
    properties: dict[str, str] | None = None,
    columns: tuple[str, ...] | None = None,
) -> DataFrame:
    """Read a table (or a parenthesised query) over JDBC, one partition per
    predicate; named ``columns`` are pushed into the query."""
    props = dict(properties or {})
    df = (spark.read.jdbc(url, table, predicates=predicates, properties=props)
          if predicates else spark.read.jdbc(url, table, properties=props))
    return df.select(*columns) if columns else df


def read_ranges(source: DataFrame, predicates: list[str]) -> DataFrame:
    """The same range split applied to any DataFrame source, as a union of
    filtered reads; each filter is pushed down to the scan."""
    return reduce(DataFrame.unionAll, [source.where(p) for p in predicates])


def write_db(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
) -> None:
    """Append rows to a relational table; each task writes in one transaction."""
    (df.write.mode("append").option("batchsize", batch_size)
       .jdbc(url, table, properties=dict(properties or {})))


class JdbcTable:
    """A relational table reached over JDBC."""

    def __init__(self, url: str, table: str, properties: dict[str, str] | None = None):
        self.url = url
        self.table = table
        self.properties = dict(properties or {})


def append_rows(df: DataFrame, sink: JdbcTable | str) -> None:
    """Append rows to a JDBC table, or to a Parquet table folder."""
    if isinstance(sink, JdbcTable):
        write_db(df, sink.url, sink.table, sink.properties)
    else:
        df.write.mode("append").parquet(sink)
