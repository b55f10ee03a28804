"""Per-item event sequences: order, neighbours, intervals and paths.

Each item's events are ordered by event time with explicit tie-breaks so the
result is the same on every run. Neighbouring events come from ``lag`` and
``lead`` within each hour of an item, and from the hours before and after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wareflow.functions.states import normalize_state

# Tie-breaks used for cleaned logs: state ascending (NULL first), warehouse,
# then deletion flag.
CLEAN_ORDER = ("dt", "state_id", "wh_id", "is_deleted")


def _normalized(states: DataFrame) -> DataFrame:
    return states.withColumn("state_id", normalize_state("state_id")).select(
        "shk_id", "dt", "is_deleted", "state_id", "wh_id")


def clean_log(states: DataFrame) -> DataFrame:
    """Normalised state codes and repeated rows removed."""
    return _normalized(states).dropDuplicates()


def clean_hours(states: DataFrame) -> DataFrame:
    """The clean log with its ``_hour``, ready for :func:`with_neighbours`.

    Rows are dealt by item and hour before repeats are dropped. So no task holds
    all rows of a large file to look for the few repeats among them, and the
    neighbours need no second shuffle."""
    return _normalized(states).withColumn("_hour", F.date_trunc("hour", "dt")).repartition(
        "shk_id", "_hour").dropDuplicates()


def with_neighbours(df: DataFrame, order: Sequence[str] = CLEAN_ORDER,
                    prev: Sequence[str] = (), nxt: Sequence[str] = (),
                    known: Sequence[str] = (), seq: str | None = None) -> DataFrame:
    """Add ``prev_<c>`` / ``next_<c>`` of the item's neighbouring events,
    ``known_<c>``, the next value that is not NULL, and the position ``seq``.

    ``order`` starts with ``dt``; it and ``shk_id`` are never NULL. Events are
    sorted within each hour of an item, so an item with a large share of all
    events is spread over many tasks. One row per item and hour then links
    neighbouring hours. A column ``_hour`` is taken as the hour of ``dt`` and dropped.
    """
    up = [F.col(c).asc_nulls_first() for c in order]
    down = [F.col(c).desc_nulls_last() for c in order]
    before = (Window.unboundedPreceding, -1)
    hour, item = Window.partitionBy("shk_id", "_hour"), Window.partitionBy("shk_id")
    exists = F.lit(True).alias("exists")
    left, right = F.struct(exists, *prev), F.struct(exists, *nxt)
    events = df if "_hour" in df.columns else df.withColumn("_hour", F.date_trunc("hour", "dt"))
    rows = events.select(
        "*", F.row_number().over(hour.orderBy(*up)).alias("_at"),
        F.lag(left).over(hour.orderBy(*up)).alias("_prev"),
        F.lead(right).over(hour.orderBy(*up)).alias("_next"),
        *[F.last(c, True).over(hour.orderBy(*down).rowsBetween(*before)).alias(f"_known_{c}") for c in known])
    # Structs compare field by field with NULL first, as the windows do.
    place = [F.col(c).alias(f"_{k}") for k, c in enumerate(order)]
    edges = events.groupBy("shk_id", "_hour").agg(
        F.count(F.lit(1)).alias("_events"),
        F.max(F.struct(*place, left.alias("edge"))).alias("_last"), F.min(F.struct(*place, right.alias("edge"))).alias("_first"),
        *[F.min(F.when(F.col(c).isNotNull(), F.struct(*place, F.col(c).alias("edge")))).alias(f"_first_{c}") for c in known])
    hours = edges.select(
        "shk_id", "_hour",
        F.coalesce(F.sum("_events").over(item.orderBy("_hour").rowsBetween(*before)), F.lit(0)).alias("_before"),
        F.lag("_last.edge").over(item.orderBy("_hour")).alias("_hour_prev"),
        F.lead("_first.edge").over(item.orderBy("_hour")).alias("_hour_next"),
        *[F.last(f"_first_{c}.edge", True).over(item.orderBy(F.desc("_hour")).rowsBetween(*before)).alias(f"_later_{c}")
          for c in known])
    return rows.join(hours, ["shk_id", "_hour"]).select(
        *[c for c in df.columns if c != "_hour"],
        *[F.coalesce("_prev", "_hour_prev")[c].alias(f"prev_{c}") for c in prev],
        *[F.coalesce("_next", "_hour_next")[c].alias(f"next_{c}") for c in nxt],
        *[F.coalesce(f"_known_{c}", f"_later_{c}").alias(f"known_{c}") for c in known],
        *([(F.col("_before") + F.col("_at")).alias(seq)] if seq else []))


def warehouse_moves(states: DataFrame) -> DataFrame:
    """Rows where an item changes warehouse: ``from_wh`` -> ``to_wh``.

    Events are ordered by ``dt`` then ``wh_id``; consecutive events at the
    same warehouse are one stop of the item's path, so a move is exactly a
    change of ``wh_id`` between neighbouring events.
    """
    events = with_neighbours(states.select("shk_id", "dt", "wh_id"), ("dt", "wh_id"), prev=["wh_id"])
    return events.where(F.col("prev_wh_id") != F.col("wh_id")).select(
        "shk_id", F.col("prev_wh_id").alias("from_wh"), F.col("wh_id").alias("to_wh"), "dt")


def warehouse_paths(states: DataFrame) -> DataFrame:
    """One row per item with the warehouses it passed through, consecutive
    repeats collapsed, and ``hops`` = stops - 1."""
    events = with_neighbours(states.select("shk_id", "dt", "wh_id"), ("dt", "wh_id"), prev=["wh_id"])
    stops = events.where(F.col("prev_wh_id").isNull() | (F.col("prev_wh_id") != F.col("wh_id")))
    paths = stops.groupBy("shk_id").agg(
        F.array_sort(F.collect_list(F.struct("dt", "wh_id"))).alias("_stops")
    )
    path = F.transform("_stops", lambda s: s["wh_id"])
    return paths.select(
        "shk_id", path.alias("path"), (F.size("_stops") - 1).cast("int").alias("hops")
    )
