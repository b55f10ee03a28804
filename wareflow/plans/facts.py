"""Reports over the sorting-center facts: quality metrics and export totals.

Facts arrive as daily report rows per warehouse and office, with NULL, zero
and negative measures, late rows and repeated rows. The reports here count
every row as delivered; duplicates are found by ``fact_duplicate_rows``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wareflow.functions.times import hours_between
from wareflow.operators.dimension import broadcast_if_small, current_version, partner_ids
from wareflow.operators.sketches import approx_distinct
from wareflow.operators.tables import create_as
from wareflow.schemas import MEASURES
from wareflow.session import run_folder
from wareflow.sources.tables import read_table

# Report column for each measure: rows whose value is below 1.
BELOW_ONE_COLUMNS = {
    "qty_export": "export_0",
    "qty_arrived": "arrived_0",
    "qty_sort": "sort_0",
    "qty_third_party_shipment": "third_party_shipment_0",
    "received_shks_qty": "received_shks_0",
}


def _facts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sorting_center_facts")


def below_one_counts(threshold: int = 1) -> list[Column]:
    """Per measure, the number of non-null values below ``threshold``;
    negatives count and NULLs never do."""
    return [
        F.count_if(F.col(m) < threshold).cast("bigint").alias(out)
        for m, out in BELOW_ONE_COLUMNS.items()
    ]


# ------------------------------------------------------------ quality

def quality_report(facts: DataFrame) -> DataFrame:
    """One row per ``dt_date``: distinct warehouses and offices, and counts
    of values below 1 for the five measures; newest day first."""
    return (
        facts.groupBy("dt_date")
        .agg(
            F.count_distinct("wh_id").alias("wh_ids"),
            F.count_distinct("office_id").alias("office_id"),
            *below_one_counts(),
        )
        .orderBy(F.desc("dt_date"))
    )


DAILY_QUALITY_REPORT_SQL = """
SELECT dt_date,
       count(DISTINCT wh_id) AS wh_ids,
       count(DISTINCT office_id) AS office_id,
       count(*) FILTER (WHERE qty_export < 1) AS export_0,
       count(*) FILTER (WHERE qty_arrived < 1) AS arrived_0,
       count(*) FILTER (WHERE qty_sort < 1) AS sort_0,
       count(*) FILTER (WHERE qty_third_party_shipment < 1) AS third_party_shipment_0,
       count(*) FILTER (WHERE received_shks_qty < 1) AS received_shks_0
FROM sorting_center_facts
GROUP BY dt_date
ORDER BY dt_date DESC
"""


def daily_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the daily quality report as a new table (failing if the table
    exists) and return it, newest day first."""
    target = run_folder(spark, "daily_quality_report")
    create_as(quality_report(_facts(spark, folder)), target, mode="error")
    return spark.read.parquet(target).orderBy(F.desc("dt_date"))


def weekly_quality(facts: DataFrame) -> DataFrame:
    """Quality metrics per Monday-started week; distinct counts over the week."""
    return (
        facts.withColumn("week_start", F.to_date(F.date_trunc("week", "dt_date")))
        .groupBy("week_start")
        .agg(
            F.count_distinct("wh_id").alias("wh_ids"),
            F.count_distinct("office_id").alias("offices"),
            *below_one_counts(),
        )
        .orderBy(F.desc("week_start"))
    )


QUALITY_WEEKLY_ROLLUP_SQL = """
SELECT CAST(date_trunc('week', dt_date) AS DATE) AS week_start,
       count(DISTINCT wh_id) AS wh_ids,
       count(DISTINCT office_id) AS offices,
       count(*) FILTER (WHERE qty_export < 1) AS export_0,
       count(*) FILTER (WHERE qty_arrived < 1) AS arrived_0,
       count(*) FILTER (WHERE qty_sort < 1) AS sort_0,
       count(*) FILTER (WHERE qty_third_party_shipment < 1) AS third_party_shipment_0,
       count(*) FILTER (WHERE received_shks_qty < 1) AS received_shks_0
FROM sorting_center_facts
GROUP BY 1
ORDER BY 1 DESC
"""


def quality_weekly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return weekly_quality(_facts(spark, folder))


def quality_distinct_estimates(facts: DataFrame) -> DataFrame:
    """Per day, sketch estimates of distinct warehouses and offices."""
    return facts.groupBy("dt_date").agg(
        approx_distinct("wh_id").alias("wh_ids_est"),
        approx_distinct("office_id").alias("offices_est"),
    )


def quality_distinct_approx(spark: SparkSession, folder: str) -> DataFrame:
    return quality_distinct_estimates(_facts(spark, folder))


# ------------------------------------------------------------ totals

def daily_totals(facts: DataFrame, name: str = "total_qty_export") -> DataFrame:
    """Export total per ``(wh_id, dt_date)``: sum of non-null ``qty_export``,
    0 when all are NULL; every delivered row counts."""
    return facts.groupBy("wh_id", "dt_date").agg(
        F.coalesce(F.sum("qty_export"), F.lit(0)).cast("bigint").alias(name))


MART_FULL_REBUILD_SQL = """
SELECT wh_id, dt_date, CAST(coalesce(sum(qty_export), 0) AS BIGINT) AS total_qty_export
FROM sorting_center_facts
GROUP BY wh_id, dt_date
"""


def mart_full_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    return daily_totals(_facts(spark, folder))


def office_totals(facts: DataFrame) -> DataFrame:
    """Per office and day: sums of the five measures (NULL when all NULL),
    distinct warehouses and rows."""
    return facts.groupBy("office_id", "dt_date").agg(
        *[F.sum(m).cast("bigint").alias(m) for m in MEASURES],
        F.count_distinct("wh_id").alias("warehouses"),
        F.count(F.lit(1)).alias("row_count"),
    )


OFFICE_DAILY_TOTALS_SQL = """
SELECT office_id, dt_date,
       CAST(sum(qty_export) AS BIGINT) AS qty_export,
       CAST(sum(qty_arrived) AS BIGINT) AS qty_arrived,
       CAST(sum(qty_sort) AS BIGINT) AS qty_sort,
       CAST(sum(qty_third_party_shipment) AS BIGINT) AS qty_third_party_shipment,
       CAST(sum(received_shks_qty) AS BIGINT) AS received_shks_qty,
       count(DISTINCT wh_id) AS warehouses,
       count(*) AS row_count
FROM sorting_center_facts
GROUP BY office_id, dt_date
"""


def office_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    return office_totals(_facts(spark, folder))


FACT_COLUMNS = ("wh_id", "office_id", "dt_date", *MEASURES, "loaded_at")


def duplicate_rows(facts: DataFrame) -> DataFrame:
    """Distinct fact rows delivered two or more times, NULL equal to NULL."""
    return (facts.groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


FACT_DUPLICATE_ROWS_SQL = """
SELECT wh_id, office_id, dt_date, qty_export, qty_arrived, qty_sort,
       qty_third_party_shipment, received_shks_qty, loaded_at, count(*) AS copies
FROM sorting_center_facts
GROUP BY ALL
HAVING count(*) >= 2
"""


def fact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_rows(_facts(spark, folder))


def refresh_time(day: Column | str, hour: int = 6, minute: int = 15) -> Column:
    """The daily refresh that covers ``day``: ``day + 1`` at ``hour:minute`` UTC."""
    d = F.col(day) if isinstance(day, str) else day
    return F.to_timestamp(F.date_add(d, 1)) + F.make_dt_interval(
        F.lit(0), F.lit(hour), F.lit(minute))


def late_rows(facts: DataFrame) -> DataFrame:
    """Per ``(wh_id, dt_date)``: rows loaded after the refresh covering their
    day, what they add to the export total and the worst delay in hours."""
    refresh = refresh_time("dt_date")
    late = facts.withColumn("_refresh", refresh).where(F.col("loaded_at") > F.col("_refresh"))
    return late.groupBy("wh_id", "dt_date").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.coalesce(F.sum("qty_export"), F.lit(0)).cast("bigint").alias("late_qty_export"),
        F.max(hours_between("loaded_at", "_refresh")).alias("max_delay_hours"),
    )


FACT_LATE_ROWS_SQL = """
WITH f AS (
  SELECT *, CAST(dt_date + INTERVAL 1 DAY + INTERVAL 6 HOUR + INTERVAL 15 MINUTE AS TIMESTAMP) AS refresh
  FROM (SELECT wh_id, dt_date, qty_export, timezone('UTC', loaded_at) AS loaded_at
        FROM sorting_center_facts)
)
SELECT wh_id, dt_date, count(*) AS late_rows,
       CAST(coalesce(sum(qty_export), 0) AS BIGINT) AS late_qty_export,
       CAST(max(floor(epoch_us(loaded_at - refresh) / 3600000000.0)) AS BIGINT) AS max_delay_hours
FROM f WHERE loaded_at > refresh
GROUP BY wh_id, dt_date
"""


def fact_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    return late_rows(_facts(spark, folder))


def rolling_totals(facts: DataFrame, days: int = 7) -> DataFrame:
    """Daily totals with the sum and count of days with data over the
    ``days`` calendar days ending on each day. The window runs over the
    per-day totals, so its partitions hold at most one row per day."""
    daily = daily_totals(facts, "daily_total").withColumn(
        "_day", F.datediff("dt_date", F.lit("1970-01-01")))
    w = Window.partitionBy("wh_id").orderBy("_day").rangeBetween(-(days - 1), 0)
    return daily.select(
        "wh_id", "dt_date", "daily_total",
        F.sum("daily_total").over(w).cast("bigint").alias("rolling_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_with_data"),
    )


ROLLING_7DAY_EXPORT_SQL = """
WITH d AS (
  SELECT wh_id, dt_date, CAST(coalesce(sum(qty_export), 0) AS BIGINT) AS daily_total
  FROM sorting_center_facts GROUP BY wh_id, dt_date
)
SELECT a.wh_id, a.dt_date, a.daily_total,
       CAST(sum(b.daily_total) AS BIGINT) AS rolling_7d,
       CAST(count(*) AS INTEGER) AS days_with_data
FROM d a JOIN d b
  ON a.wh_id = b.wh_id AND b.dt_date BETWEEN a.dt_date - INTERVAL 6 DAY AND a.dt_date
GROUP BY a.wh_id, a.dt_date, a.daily_total
"""


def rolling_7day_export(spark: SparkSession, folder: str) -> DataFrame:
    return rolling_totals(_facts(spark, folder))


def day_over_day(facts: DataFrame) -> DataFrame:
    """Each warehouse-day's total with the previous calendar day's total."""
    daily = daily_totals(facts, "total")
    w = Window.partitionBy("wh_id").orderBy("dt_date")
    prev_day = F.lag("dt_date").over(w)
    prev_total = F.lag("total").over(w)
    out = daily.select(
        "wh_id", "dt_date", "total",
        F.when(prev_day == F.date_sub("dt_date", 1), prev_total).alias("prev_total"),
    )
    return out.withColumn("change", (F.col("total") - F.col("prev_total")).cast("bigint"))


EXPORT_DAY_OVER_DAY_SQL = """
WITH d AS (
  SELECT wh_id, dt_date, CAST(coalesce(sum(qty_export), 0) AS BIGINT) AS total
  FROM sorting_center_facts GROUP BY wh_id, dt_date
)
SELECT a.wh_id, a.dt_date, a.total, b.total AS prev_total, a.total - b.total AS change
FROM d a LEFT JOIN d b ON a.wh_id = b.wh_id AND b.dt_date = a.dt_date - INTERVAL 1 DAY
"""


def export_day_over_day(spark: SparkSession, folder: str) -> DataFrame:
    return day_over_day(_facts(spark, folder))


def top_daily(facts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` warehouses with the largest export total per day. Spark
    keeps only the top ``k`` per day on the map side before the shuffle."""
    daily = daily_totals(facts)
    w = Window.partitionBy("dt_date").orderBy(F.desc("total_qty_export"), F.asc("wh_id"))
    return (daily.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("dt_date", "rank", "wh_id", "total_qty_export"))


TOP_WAREHOUSES_DAILY_EXPORT_SQL = """
WITH d AS (
  SELECT wh_id, dt_date, CAST(coalesce(sum(qty_export), 0) AS BIGINT) AS total_qty_export
  FROM sorting_center_facts GROUP BY wh_id, dt_date
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY dt_date ORDER BY total_qty_export DESC, wh_id) AS INTEGER) AS rank
  FROM d
)
SELECT dt_date, rank, wh_id, total_qty_export FROM r WHERE rank <= 5
"""


def top_warehouses_daily_export(spark: SparkSession, folder: str) -> DataFrame:
    return top_daily(_facts(spark, folder))


def export_report(facts: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Daily totals with the current warehouse name and partner flag."""
    dim = broadcast_if_small(current_version(warehouses).select("wh_id", "wh_name", "is_partner_sc"))
    return (daily_totals(facts).join(dim, "wh_id", "left")
            .select("wh_id", "dt_date", "wh_name", "is_partner_sc", "total_qty_export"))


CURRENT_WAREHOUSES_SQL = """
SELECT wh_id, wh_name, is_partner_sc, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY wh_id
           ORDER BY updated_at DESC, wh_name ASC NULLS LAST, is_partner_sc DESC) AS rn
  FROM warehouses) WHERE rn = 1
"""

DAILY_EXPORT_REPORT_SQL = f"""
WITH d AS (
  SELECT wh_id, dt_date, CAST(coalesce(sum(qty_export), 0) AS BIGINT) AS total_qty_export
  FROM sorting_center_facts GROUP BY wh_id, dt_date
), w AS ({CURRENT_WAREHOUSES_SQL})
SELECT d.wh_id, d.dt_date, w.wh_name, w.is_partner_sc, d.total_qty_export
FROM d LEFT JOIN w ON d.wh_id = w.wh_id
"""


def daily_export_report(spark: SparkSession, folder: str) -> DataFrame:
    return export_report(_facts(spark, folder), read_table(spark, folder, "warehouses"))


# ------------------------------------------------------------ forecasting

def forecast_exports(facts: DataFrame, warehouses: DataFrame, horizon: int = 14,
                     half_life_weeks: float = 4.0, start: _dt.date | None = None) -> DataFrame:
    """Daily export forecast per partner warehouse for ``horizon`` days.

    The forecast for a day is the mean total of the same weekday over the whole
    history before ``start``, days without facts counting 0; a week's weight
    halves every ``half_life_weeks``. ``start`` defaults to the day after the
    newest fact day. ``lower`` and ``upper`` are the smallest and largest of
    those totals. Partner warehouses without any facts are forecast as 0.
    """
    partners = partner_ids(warehouses).select("wh_id").distinct()
    daily = daily_totals(facts.join(partners, "wh_id", "left_semi"), "total").where("dt_date IS NOT NULL")
    oldest, newest = daily.agg(F.min("dt_date"), F.max("dt_date")).first()
    if start is None:
        if newest is None:
            return facts.sparkSession.createDataFrame(
                [], "wh_id BIGINT, dt_date DATE, weekday INT, forecast_qty_export DOUBLE, "
                    "lower DOUBLE, upper DOUBLE, history_days INT")
        start = newest + _dt.timedelta(days=1)
    weeks = max(1, -(-(start - (oldest or start)).days // 7))
    decay = 0.5 ** (1 / half_life_weeks)
    age = F.floor((F.datediff(F.lit(start), "dt_date") - 1) / 7)
    profile = daily.where(F.col("dt_date") < F.lit(start)).groupBy("wh_id", F.dayofweek("dt_date").alias("weekday")).agg(
        (F.sum(F.col("total") * F.pow(F.lit(decay), age)) / F.lit(sum(decay**k for k in range(weeks)))).alias("forecast_qty_export"),
        F.count(F.lit(1)).cast("int").alias("history_days"),
        F.min("total").alias("_min"), F.max("total").alias("_max"),
    )
    days = partners.withColumn(
        "dt_date", F.explode(F.sequence(F.lit(start), F.lit(start + _dt.timedelta(days=horizon - 1)))))
    days = days.withColumn("weekday", F.dayofweek("dt_date"))
    full = F.col("history_days") >= F.lit(weeks)
    return (
        days.join(profile, ["wh_id", "weekday"], "left")
        .select(
            "wh_id", "dt_date", F.col("weekday").cast("int").alias("weekday"),
            F.coalesce("forecast_qty_export", F.lit(0.0)).alias("forecast_qty_export"),
            F.when(full, F.col("_min")).otherwise(F.least(F.lit(0), F.coalesce("_min", F.lit(0)))).cast("double").alias("lower"),
            F.greatest(F.coalesce(F.col("_max"), F.lit(0)), F.lit(0)).cast("double").alias("upper"),
            F.coalesce("history_days", F.lit(0)).cast("int").alias("history_days"),
        )
    )


def export_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast_exports(_facts(spark, folder), read_table(spark, folder, "warehouses"))


def anomaly_flags(facts: DataFrame, threshold: float = 3.5, min_days: int = 4) -> DataFrame:
    """Flag warehouse-days whose quality metrics leave the warehouse's normal
    range.

    For each warehouse, weekday and metric (rows delivered, export total,
    and the share of measure values below 1), the normal pattern is the
    median and the median absolute deviation (MAD) over the warehouse's days
    with that weekday, so weekly cycles are not flagged. A day is flagged
    when its robust z-score ``|x - median| / (1.4826 * MAD)`` exceeds
    ``threshold``; when MAD is 0 the mean absolute deviation scaled by
    1.2533 stands in. Weekdays with fewer than ``min_days`` days of history
    are not flagged; their reason is ``not enough history``.
    """
    below = [F.count_if(F.col(m) < 1) for m in MEASURES]
    nonnull = [F.count(m) for m in MEASURES]
    day = facts.groupBy("wh_id", "dt_date", F.dayofweek("dt_date").alias("_dow")).agg(
        F.count(F.lit(1)).cast("double").alias("rows"),
        F.coalesce(F.sum("qty_export"), F.lit(0)).cast("double").alias("export_total"),
        (sum(below[1:], below[0]) / F.greatest(sum(nonnull[1:], nonnull[0]), F.lit(1)))
        .cast("double").alias("below_one_share"),
    )
    metrics = ("rows", "export_total", "below_one_share")
    med = day.groupBy("wh_id", "_dow").agg(
        F.count(F.lit(1)).alias("days"),
        *[F.percentile_approx(m, 0.5, 10000).alias(f"{m}_median") for m in metrics])
    with_med = day.join(med, ["wh_id", "_dow"])
    dev = with_med.select(
        "wh_id", "_dow", *[F.abs(F.col(m) - F.col(f"{m}_median")).alias(f"{m}_dev") for m in metrics])
    spread = dev.groupBy("wh_id", "_dow").agg(
        *[F.percentile_approx(f"{m}_dev", 0.5, 10000).alias(f"{m}_mad") for m in metrics],
        *[F.avg(f"{m}_dev").alias(f"{m}_meanad") for m in metrics])
    scored = with_med.join(spread, ["wh_id", "_dow"])
    out_cols = []
    for m in metrics:
        dist = F.abs(F.col(m) - F.col(f"{m}_median"))
        mad, meanad = F.col(f"{m}_mad"), F.col(f"{m}_meanad")
        score = (F.when(mad > 0, dist / (F.lit(1.4826) * mad))
                 .when(meanad > 0, dist / (F.lit(1.253314) * meanad))
                 .otherwise(F.lit(0.0)))
        out_cols.append(score.alias(f"{m}_score"))
    scored = scored.select("*", *out_cols)
    reasons = F.filter(
        F.array(*[F.when(F.col(f"{m}_score") > threshold, F.lit(m)) for m in metrics]),
        lambda x: x.isNotNull())
    eligible = F.col("days") >= min_days
    return scored.select(
        "wh_id", "dt_date", "rows", "export_total", "below_one_share",
        *[F.col(f"{m}_score") for m in metrics],
        F.when(eligible, reasons).otherwise(F.array(F.lit("not enough history"))).alias("reasons"),
        (eligible & (F.size(reasons) > 0)).alias("is_anomaly"),
    )


def quality_anomaly_flags(spark: SparkSession, folder: str) -> DataFrame:
    return anomaly_flags(_facts(spark, folder))
