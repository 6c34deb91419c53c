"""Weekly series (Monday to Sunday, labelled by the Sunday), trailing
statistics and the rule-based anomaly gate.

Sales lines are aggregated to (entity, week) first — a shuffle with map-side
partial sums — and only that small result is zero-filled with a per-entity
week spine.  Windows are partitioned by entity, so every series is ordered in
its own task; a series is bounded by the calendar (about 52 rows a year), not
by the number of sales lines behind it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import week_end
from tillroll.sources.sales_view import SALES_DETAIL_SQL

_S = f"WITH s AS ({SALES_DETAIL_SQL})\n"

# Entity dimensions scanned for weekly revenue anomalies.
ANOMALY_DIMENSIONS = ["product_name", "region"]
TRAILING_WEEKS = 8
MIN_SCORED_WEEKS = 20


def weekly_series(df: DataFrame, measure: str, out: str, keys: list[str] | None = None,
                  bound_keys: list[str] | None = None) -> DataFrame:
    """Zero-filled complete-week series of ``sum(measure)`` per ``keys``.

    Each series runs from its own first to its own last week with rows;
    inner weeks without rows are 0.  Only complete weeks are kept: week_end
    - 6 days >= the earliest date and week_end <= the latest date, taken over
    ``bound_keys`` groups (the whole input when empty).
    """
    keys = list(keys or [])
    bound_keys = list(bound_keys or [])
    sums = df.groupBy(*keys, week_end(F.col("date")).alias("week_end")).agg(
        F.sum(measure).alias(out))
    spine = sums.groupBy(*keys).agg(F.min("week_end").alias("a"), F.max("week_end").alias("b")) \
        .select(*keys, F.explode(F.sequence("a", "b", F.expr("INTERVAL 7 DAYS"))).alias("week_end"))
    zero = F.lit(0).cast(sums.schema[out].dataType)
    series = spine.join(sums, keys + ["week_end"], "left") \
        .withColumn(out, F.coalesce(F.col(out), zero))
    if bound_keys:
        bounds = df.groupBy(*bound_keys).agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
        series = series.join(bounds, bound_keys)
        lo, hi = F.col("_lo"), F.col("_hi")
    else:
        lo = df.select(F.min("date")).scalar()
        hi = df.select(F.max("date")).scalar()
    kept = series.where((F.date_sub(F.col("week_end"), 6) >= lo) & (F.col("week_end") <= hi))
    return kept.select(*keys, "week_end", out)


def weekly_units(sales: DataFrame) -> DataFrame:
    """Complete-week unit sales of the selection, zero-filled."""
    return weekly_series(sales, "quantity", "units").orderBy("week_end")


WEEKLY_UNITS_SQL = _S + """,
b AS (SELECT min(date) AS lo, max(date) AS hi FROM s),
w AS (SELECT (date + (6 - isodow(date) + 1)::INT)::DATE AS week_end, sum(quantity) AS units FROM s GROUP BY 1),
sp AS (SELECT g::DATE AS week_end FROM (SELECT min(week_end) AS a, max(week_end) AS z FROM w),
       generate_series(a, z, INTERVAL 7 DAY) t(g))
SELECT sp.week_end, coalesce(w.units, 0)::BIGINT AS units FROM sp LEFT JOIN w USING (week_end), b
WHERE sp.week_end - 6 >= b.lo AND sp.week_end <= b.hi ORDER BY sp.week_end
"""


WEEKLY_UNITS_BY_REGION_SQL = _S + """,
b AS (SELECT region, min(date) AS lo, max(date) AS hi FROM s GROUP BY 1),
w AS (SELECT region, (date + (7 - isodow(date))::INT)::DATE AS week_end, sum(quantity) AS units FROM s GROUP BY 1, 2),
sp AS (SELECT region, g::DATE AS week_end FROM (SELECT region, min(week_end) AS a, max(week_end) AS z FROM w GROUP BY 1),
       generate_series(a, z, INTERVAL 7 DAY) t(g))
SELECT sp.region, sp.week_end, coalesce(w.units, 0)::BIGINT AS units
FROM sp LEFT JOIN w USING (region, week_end) JOIN b USING (region)
WHERE sp.week_end - 6 >= b.lo AND sp.week_end <= b.hi
"""


def entity_lines(sales: DataFrame, dimensions: list[str] = ANOMALY_DIMENSIONS) -> DataFrame:
    """Sales lines unpivoted to (dimension, entity, date, revenue), so every
    dimension's weekly series comes out of one aggregation."""
    pairs = [x for d in dimensions for x in (F.lit(d), F.col(d))]
    return sales.select(F.stack(F.lit(len(dimensions)), *pairs).alias("dimension", "entity"),
                        "date", "revenue")


def weekly_revenue_by_entity(sales: DataFrame) -> DataFrame:
    """Weekly revenue per product name and per region, zero-filled inside
    each entity's own active span, complete weeks of the whole selection."""
    return weekly_series(entity_lines(sales), "revenue", "revenue",
                         keys=["dimension", "entity"])


WEEKLY_REVENUE_BY_ENTITY_SQL = _S + """,
b AS (SELECT min(date) AS lo, max(date) AS hi FROM s),
l AS (SELECT 'product_name' AS dimension, product_name AS entity, date, revenue FROM s
      UNION ALL SELECT 'region', region, date, revenue FROM s),
w AS (SELECT dimension, entity, (date + (7 - isodow(date))::INT)::DATE AS week_end, sum(revenue) AS revenue
      FROM l GROUP BY 1, 2, 3),
sp AS (SELECT dimension, entity, g::DATE AS week_end
       FROM (SELECT dimension, entity, min(week_end) AS a, max(week_end) AS z FROM w GROUP BY 1, 2),
       generate_series(a, z, INTERVAL 7 DAY) t(g))
SELECT sp.dimension, sp.entity, sp.week_end, coalesce(w.revenue, 0) AS revenue
FROM sp LEFT JOIN w USING (dimension, entity, week_end), b
WHERE sp.week_end - 6 >= b.lo AND sp.week_end <= b.hi
"""


def trailing_stats(weekly: DataFrame) -> DataFrame:
    """Median and sample spread of the 8 previous weeks of each series, and
    z = (observed - median) / max(std, 1); only rows with 8 previous weeks."""
    w = Window.partitionBy("dimension", "entity").orderBy("week_end").rowsBetween(-TRAILING_WEEKS, -1)
    obs = F.col("revenue").cast("double")
    stats = weekly.select(
        "dimension", "entity", "week_end", obs.alias("observed"),
        F.percentile(obs, 0.5).over(w).alias("expected"),
        F.greatest(F.stddev_samp(obs).over(w), F.lit(1.0)).alias("scale"),
        F.count(obs).over(w).alias("_n"),
    )
    return stats.where(F.col("_n") == TRAILING_WEEKS).select(
        "dimension", "entity", "week_end", "observed", "expected", "scale",
        ((F.col("observed") - F.col("expected")) / F.col("scale")).alias("z"))


TRAILING_STATS_SQL = f"""
WITH wk AS ({WEEKLY_REVENUE_BY_ENTITY_SQL}),
t AS (SELECT dimension, entity, week_end, revenue::DOUBLE AS observed,
             median(revenue::DOUBLE) OVER w AS expected,
             greatest(stddev_samp(revenue::DOUBLE) OVER w, 1.0) AS scale,
             count(*) OVER w AS n
      FROM wk WINDOW w AS (PARTITION BY dimension, entity ORDER BY week_end
                           ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING))
SELECT dimension, entity, week_end, observed, expected, scale, (observed - expected) / scale AS z
FROM t WHERE n = 8
"""


def gate(stats: DataFrame) -> DataFrame:
    """Mark rows of series with at least 20 trailing rows that depart
    strongly: |z| >= 3 and |observed - expected| >= 0.25 |expected|."""
    per_series = Window.partitionBy("dimension", "entity")
    return stats.withColumn("series_rows", F.count(F.lit(1)).over(per_series)).withColumn(
        "is_candidate",
        (F.col("series_rows") >= MIN_SCORED_WEEKS)
        & (F.abs("z") >= 3)
        & (F.abs(F.col("observed") - F.col("expected")) >= 0.25 * F.abs("expected")))


def label(df: DataFrame) -> DataFrame:
    return df.withColumn("severity", F.when(F.abs("z") >= 5, "High").otherwise("Medium")) \
        .withColumn("direction", F.when(F.col("z") > 0, "spike").otherwise("drop"))


def anomaly_candidates(stats: DataFrame) -> DataFrame:
    """Entity weeks passing the rule-based gate, with severity and direction."""
    return label(gate(stats).where("is_candidate")).select(
        "dimension", "entity", "week_end", "observed", "expected", "z", "severity", "direction")


ANOMALY_CANDIDATES_SQL = f"""
WITH t AS ({TRAILING_STATS_SQL}),
c AS (SELECT *, count(*) OVER (PARTITION BY dimension, entity) AS rows_ FROM t)
SELECT dimension, entity, week_end, observed, expected, z,
       CASE WHEN abs(z) >= 5 THEN 'High' ELSE 'Medium' END AS severity,
       CASE WHEN z > 0 THEN 'spike' ELSE 'drop' END AS direction
FROM c WHERE rows_ >= 20 AND abs(z) >= 3 AND abs(observed - expected) >= 0.25 * abs(expected)
"""
