"""Sales KPIs, roll-ups, promotions and calendar trends over the sales view.

Inputs are DataFrames: ``sales`` is the joined sales view (see
:mod:`tillroll.sources.sales_view`), ``fact`` the fact table as stored.
Sums of money stay DECIMAL and are exact; ratios are computed in DOUBLE after
summing and are null, never NaN or an error, when undefined.

Every ``*_SQL`` constant states the same result as a query over the star
tables, for checking the DataFrame plans against another engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import month_start, pct_change, pct_of, safe_ratio
from tillroll.sources.sales_view import SALES_DETAIL_SQL

_S = f"WITH s AS ({SALES_DETAIL_SQL})\n"


# --------------------------------------------------------------------------
# Headline KPIs


OVERVIEW_COLUMNS = ["revenue", "profit", "units", "orders", "customers",
                    "average_order_value", "margin_pct", "repeat_purchase_pct"]


def overview_by(sales: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Headline KPIs per group of ``keys`` (one row per group with rows), or
    one row over the whole input when ``keys`` is empty (zeros when empty).

    The lines are first reduced to (keys, customer, order) cells — one
    shuffle with map-side partial sums, so a hot customer or SKU is
    pre-reduced on every executor.  Totals, customers and repeat buyers come
    from a second reduction of those cells to (keys, customer); distinct
    orders from the cells directly.  Both reductions read the same reused
    exchange, and the whole result is one lazy plan with no driver action.
    """
    keys = list(keys or [])
    pairs = sales.groupBy(*keys, "customer_id", "transaction_id").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"),
        F.sum("quantity").alias("units"),
    )
    per_customer = pairs.groupBy(*keys, "customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"),
        F.sum("units").alias("units"),
    )
    customer_aggs = [
        F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"),
        F.sum("units").alias("units"), F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("n") > 1).alias("repeaters"),
    ]
    order_aggs = [F.count_distinct("transaction_id").alias("orders")]
    if keys:
        totals = per_customer.groupBy(*keys).agg(*customer_aggs)
        orders = pairs.groupBy(*keys).agg(*order_aggs)
        joined = totals.join(orders, keys)
    else:
        # Two one-row global aggregates, joined through a constant key.
        totals = per_customer.agg(*customer_aggs).withColumn("_k", F.lit(0))
        orders = pairs.agg(*order_aggs).withColumn("_k", F.lit(0))
        joined = totals.join(orders, "_k")
    return headline(joined, keys)


def headline(totals: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and the headline KPIs from their parts: revenue, profit, units, orders, customers and repeaters."""
    revenue = F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(26,2)")
    profit = F.coalesce(F.col("profit"), F.lit(0)).cast("decimal(26,2)")
    return totals.select(
        *keys,
        revenue.alias("revenue"),
        profit.alias("profit"),
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
        F.col("orders").cast("bigint").alias("orders"),
        F.col("customers").cast("bigint").alias("customers"),
        F.coalesce(safe_ratio(revenue, F.col("orders")), F.lit(0.0)).alias("average_order_value"),
        F.coalesce(pct_of(profit, revenue), F.lit(0.0)).alias("margin_pct"),
        F.coalesce(pct_of(F.col("repeaters"), F.col("customers")), F.lit(0.0))
        .alias("repeat_purchase_pct"),
    )


def overview(sales: DataFrame) -> DataFrame:
    """One row of headline KPIs; an empty selection gives zeros.

    revenue, profit and units are sums; orders and customers distinct
    counts; average order value = revenue / orders; margin = 100 x profit /
    revenue; repeat purchase = 100 x share of customers with more than one
    order.  Undefined ratios are 0 here (the SQL-script KPIs keep them null).
    """
    return overview_by(sales)


OVERVIEW_SQL = _S + """,
per_customer AS (SELECT customer_id, count(DISTINCT transaction_id) AS n FROM s GROUP BY customer_id),
t AS (SELECT coalesce(sum(revenue), 0) AS revenue, coalesce(sum(profit), 0) AS profit,
             coalesce(sum(quantity), 0) AS units, count(DISTINCT transaction_id) AS orders,
             count(DISTINCT customer_id) AS customers FROM s),
r AS (SELECT count(*) FILTER (WHERE n > 1) AS repeaters, count(*) AS c FROM per_customer)
SELECT t.revenue, t.profit, t.units::BIGINT AS units, t.orders, t.customers,
       coalesce(t.revenue::DOUBLE / nullif(t.orders, 0), 0) AS average_order_value,
       coalesce(100.0 * t.profit::DOUBLE / nullif(t.revenue::DOUBLE, 0), 0) AS margin_pct,
       coalesce(100.0 * r.repeaters::DOUBLE / nullif(r.c, 0), 0) AS repeat_purchase_pct
FROM t, r
"""


def kpis_from_fact(fact: DataFrame) -> DataFrame:
    """Core KPIs over the fact table as stored; undefined ratios stay null."""
    return fact.agg(
        F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"),
        F.sum("quantity").alias("units"),
        F.count_distinct("transaction_id").alias("_orders"),
    ).select(
        "revenue", "profit", "units",
        safe_ratio(F.col("revenue"), F.col("_orders")).alias("average_order_value"),
        pct_of(F.col("profit"), F.col("revenue")).alias("margin_pct"),
    )


KPIS_FROM_FACT_SQL = """
SELECT sum(revenue) AS revenue, sum(profit) AS profit, sum(quantity)::BIGINT AS units,
       sum(revenue)::DOUBLE / nullif(count(DISTINCT transaction_id), 0) AS average_order_value,
       100.0 * sum(profit)::DOUBLE / nullif(sum(revenue)::DOUBLE, 0) AS margin_pct
FROM fact_sales
"""


# --------------------------------------------------------------------------
# Roll-ups


def rollup_columns() -> list:
    """The roll-up aggregates: revenue, profit, units and distinct orders."""
    return [
        F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"),
        F.sum("quantity").alias("units"),
        F.count_distinct("transaction_id").alias("orders"),
    ]


def rollup(sales: DataFrame, by: str) -> DataFrame:
    """Revenue, profit, units, distinct orders and margin per value of ``by``,
    best first (revenue descending, ties by the key).

    The distinct order count is planned as a two-level aggregation keyed by
    (by, transaction_id) first, so a hot key value is pre-reduced on the map
    side rather than sent whole to one task.
    """
    return (
        sales.groupBy(by).agg(*rollup_columns())
        .withColumn("margin_pct", pct_of(F.col("profit"), F.col("revenue")))
        .orderBy(F.desc("revenue"), F.asc(by))
    )


def rollup_sql(by: str) -> str:
    return _S + f"""
SELECT {by}, sum(revenue) AS revenue, sum(profit) AS profit, sum(quantity)::BIGINT AS units,
       count(DISTINCT transaction_id) AS orders,
       100.0 * sum(profit)::DOUBLE / nullif(sum(revenue)::DOUBLE, 0) AS margin_pct
FROM s GROUP BY {by} ORDER BY revenue DESC, {by}
"""


REVENUE_BY_REGION_SQL = rollup_sql("region")
REVENUE_BY_CATEGORY_SQL = rollup_sql("category")
REVENUE_BY_STATE_SQL = rollup_sql("state")
REVENUE_BY_PRODUCT_SQL = rollup_sql("product_id")


def category_totals(sales: DataFrame) -> DataFrame:
    """Revenue and profit per category."""
    return sales.groupBy("category").agg(
        F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"))


CATEGORY_TOTALS_SQL = _S + """
SELECT category, sum(revenue) AS revenue, sum(profit) AS profit FROM s GROUP BY category
"""


def region_city_totals(sales: DataFrame) -> DataFrame:
    """Revenue and profit per (region, city)."""
    return sales.groupBy("region", "city").agg(
        F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"))


REGION_CITY_TOTALS_SQL = _S + """
SELECT region, city, sum(revenue) AS revenue, sum(profit) AS profit FROM s GROUP BY region, city
"""


def customer_value(fact: DataFrame) -> DataFrame:
    """Per customer of the fact table: revenue, distinct orders and average
    order value (customers missing from the customer dimension included)."""
    return fact.groupBy("customer_id").agg(
        F.sum("revenue").alias("revenue"),
        F.count_distinct("transaction_id").alias("frequency"),
    ).withColumn("average_order_value", safe_ratio(F.col("revenue"), F.col("frequency")))


CUSTOMER_VALUE_SQL = """
SELECT customer_id, sum(revenue) AS revenue, count(DISTINCT transaction_id) AS frequency,
       sum(revenue)::DOUBLE / nullif(count(DISTINCT transaction_id), 0) AS average_order_value
FROM fact_sales GROUP BY customer_id
"""


def repeat_purchase_rate(fact: DataFrame) -> DataFrame:
    """100 x share of customers with more than one distinct order; null when
    there are no customers."""
    per_customer = fact.groupBy("customer_id").agg(
        F.count_distinct("transaction_id").alias("n"))
    return per_customer.agg(
        pct_of(F.count_if(F.col("n") > 1), F.count(F.lit(1))).alias("repeat_purchase_pct"))


REPEAT_PURCHASE_RATE_SQL = """
WITH c AS (SELECT customer_id, count(DISTINCT transaction_id) AS n FROM fact_sales GROUP BY customer_id)
SELECT 100.0 * (count(*) FILTER (WHERE n > 1))::DOUBLE / nullif(count(*), 0) AS repeat_purchase_pct FROM c
"""


def promotion_performance(sales: DataFrame) -> DataFrame:
    """Per (campaign, discount): lines, units, revenue, profit, units per line
    and margin, ordered by campaign then discount."""
    return (
        sales.groupBy("campaign", "discount").agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum("revenue").alias("revenue"),
            F.sum("profit").alias("profit"),
            F.avg("quantity").alias("units_per_line"),
        )
        .withColumn("margin_pct", pct_of(F.col("profit"), F.col("revenue")))
        .orderBy("campaign", "discount")
    )


PROMOTION_PERFORMANCE_SQL = _S + """
SELECT campaign, discount, count(*) AS lines, sum(quantity)::BIGINT AS units,
       sum(revenue) AS revenue, sum(profit) AS profit, avg(quantity)::DOUBLE AS units_per_line,
       100.0 * sum(profit)::DOUBLE / nullif(sum(revenue)::DOUBLE, 0) AS margin_pct
FROM s GROUP BY campaign, discount ORDER BY campaign, discount
"""


def product_coverage(sales: DataFrame) -> DataFrame:
    """First and last sale date and line count per product name."""
    return sales.groupBy("product_name").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("lines"))


PRODUCT_COVERAGE_SQL = _S + """
SELECT product_name, min(date) AS first_date, max(date) AS last_date, count(*) AS lines
FROM s GROUP BY product_name
"""


def filter_options(sales: DataFrame) -> DataFrame:
    """(field, value) rows: distinct values of the filterable columns and
    sources, then the first ('start') and last ('end') sale date."""
    fields = ["region", "state", "city", "category", "brand", "product_id",
              "promotion_id", "source"]
    stacked = sales.select(F.stack(
        F.lit(len(fields)), *[x for f in fields for x in (F.lit(f), F.col(f))]
    ).alias("field", "value"))
    values = stacked.where(F.col("value").isNotNull()).distinct()
    bounds = sales.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).select(
        F.stack(F.lit(2), F.lit("start"), F.date_format("lo", "yyyy-MM-dd"),
                F.lit("end"), F.date_format("hi", "yyyy-MM-dd")).alias("field", "value"))
    return values.unionByName(bounds)


FILTER_OPTIONS_SQL = _S + """
SELECT field, value FROM (
  SELECT DISTINCT 'region' AS field, region AS value FROM s UNION
  SELECT DISTINCT 'state', state FROM s UNION
  SELECT DISTINCT 'city', city FROM s UNION
  SELECT DISTINCT 'category', category FROM s UNION
  SELECT DISTINCT 'brand', brand FROM s UNION
  SELECT DISTINCT 'product_id', product_id FROM s UNION
  SELECT DISTINCT 'promotion_id', promotion_id FROM s UNION
  SELECT DISTINCT 'source', source FROM s) WHERE value IS NOT NULL
UNION ALL SELECT 'start', strftime(min(date), '%Y-%m-%d') FROM s
UNION ALL SELECT 'end', strftime(max(date), '%Y-%m-%d') FROM s
"""


# --------------------------------------------------------------------------
# Calendar trends


def monthly_trend(sales: DataFrame) -> DataFrame:
    """Zero-filled monthly revenue, profit and units with month-on-month and
    year-on-year revenue change.

    The sales lines are aggregated to months first; the month spine is built
    from that small result, and the lag window runs over the spine — a series
    bounded by the calendar, not by the data.
    """
    monthly = sales.groupBy(month_start(F.col("date")).alias("month")).agg(
        F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"),
        F.sum("quantity").alias("quantity"),
    )
    spine = monthly.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    series = spine.join(monthly, "month", "left").select(
        "month",
        F.coalesce("revenue", F.lit(0).cast("decimal(26,2)")).alias("revenue"),
        F.coalesce("profit", F.lit(0).cast("decimal(26,2)")).alias("profit"),
        F.coalesce("quantity", F.lit(0).cast("bigint")).alias("quantity"),
    )
    w = Window.orderBy("month")
    return series.select(
        "month", "revenue", "profit", "quantity",
        pct_change(F.col("revenue"), F.lag("revenue", 1).over(w)).alias("mom_pct"),
        pct_change(F.col("revenue"), F.lag("revenue", 12).over(w)).alias("yoy_pct"),
    ).orderBy("month")


MONTHLY_TREND_SQL = _S + """,
m AS (SELECT date_trunc('month', date)::DATE AS month, sum(revenue) AS revenue,
             sum(profit) AS profit, sum(quantity) AS quantity FROM s GROUP BY 1),
m_bounds AS (SELECT min(month) AS lo, max(month) AS hi FROM m),
spine AS (SELECT g::DATE AS month FROM m_bounds, generate_series(lo, hi, INTERVAL 1 MONTH) t(g)),
z AS (SELECT spine.month, coalesce(m.revenue, 0) AS revenue, coalesce(m.profit, 0) AS profit,
             coalesce(m.quantity, 0)::BIGINT AS quantity FROM spine LEFT JOIN m USING (month))
SELECT month, revenue, profit, quantity,
       100.0 * (revenue::DOUBLE / nullif(lag(revenue, 1) OVER (ORDER BY month)::DOUBLE, 0) - 1) AS mom_pct,
       100.0 * (revenue::DOUBLE / nullif(lag(revenue, 12) OVER (ORDER BY month)::DOUBLE, 0) - 1) AS yoy_pct
FROM z ORDER BY month
"""


def monthly_trend_calendar(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue and profit for every (year, month) of the date dimension, with
    the previous row's and the 12-rows-earlier revenue and their changes.

    The fact table is reduced to one row per day key before it meets the
    calendar, so the join is between two tables bounded by the calendar.
    """
    daily = fact.groupBy("date_id").agg(
        F.sum("revenue").alias("revenue"),
        F.sum(F.coalesce("profit", F.lit(0).cast("decimal(16,2)"))).alias("profit"),
    )
    calendar = dim_date.select("date_id", "year", "month")
    monthly = calendar.join(daily, "date_id", "left").groupBy("year", "month").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(26,2)").alias("revenue"),
        F.coalesce(F.sum("profit"), F.lit(0)).cast("decimal(26,2)").alias("profit"),
    )
    w = Window.orderBy("year", "month")
    return (
        monthly
        .withColumn("prior_month", F.lag("revenue", 1).over(w))
        .withColumn("prior_year", F.lag("revenue", 12).over(w))
        .withColumn("mom_pct", pct_change(F.col("revenue"), F.col("prior_month")))
        .withColumn("yoy_pct", pct_change(F.col("revenue"), F.col("prior_year")))
        .orderBy("year", "month")
    )


MONTHLY_TREND_CALENDAR_SQL = """
WITH m AS (
  SELECT d.year, d.month, coalesce(sum(f.revenue), 0) AS revenue,
         coalesce(sum(coalesce(f.profit, 0)), 0) AS profit
  FROM dim_date d LEFT JOIN fact_sales f ON f.date_id = d.date_id
  GROUP BY d.year, d.month),
l AS (SELECT *, lag(revenue, 1) OVER (ORDER BY year, month) AS prior_month,
             lag(revenue, 12) OVER (ORDER BY year, month) AS prior_year FROM m)
SELECT year, month, revenue, profit, prior_month, prior_year,
       100.0 * (revenue::DOUBLE / nullif(prior_month::DOUBLE, 0) - 1) AS mom_pct,
       100.0 * (revenue::DOUBLE / nullif(prior_year::DOUBLE, 0) - 1) AS yoy_pct
FROM l ORDER BY year, month
"""


def _observed_months(sales: DataFrame, key: str) -> DataFrame:
    return sales.groupBy(key, F.date_format("date", "yyyy-MM").alias("month")).agg(
        F.sum("revenue").alias("revenue"))


def region_month_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per (region, observed month) with the region's revenue in its
    previous observed month (gaps are skipped, not zero-filled)."""
    w = Window.partitionBy("region").orderBy("month")
    return _observed_months(sales, "region").withColumn(
        "previous_observed_month_revenue", F.lag("revenue", 1).over(w))


REGION_MONTH_REVENUE_SQL = _S + """
SELECT region, strftime(date, '%Y-%m') AS month, sum(revenue) AS revenue,
       lag(sum(revenue)) OVER (PARTITION BY region ORDER BY strftime(date, '%Y-%m'))
         AS previous_observed_month_revenue
FROM s GROUP BY region, strftime(date, '%Y-%m')
"""


def product_period_growth(sales: DataFrame) -> DataFrame:
    """Revenue per (product, observed month) and growth as a fraction against
    the product's previous observed month."""
    w = Window.partitionBy("product_id").orderBy("month")
    return _observed_months(sales, "product_id").withColumn(
        "observed_period_growth",
        safe_ratio(F.col("revenue"), F.lag("revenue", 1).over(w)) - F.lit(1.0))


PRODUCT_PERIOD_GROWTH_SQL = _S + """
SELECT product_id, strftime(date, '%Y-%m') AS month, sum(revenue) AS revenue,
       sum(revenue)::DOUBLE / nullif(lag(sum(revenue)) OVER (PARTITION BY product_id
         ORDER BY strftime(date, '%Y-%m'))::DOUBLE, 0) - 1 AS observed_period_growth
FROM s GROUP BY product_id, strftime(date, '%Y-%m')
"""


def _latest_months(sales: DataFrame):
    latest = sales.select(F.max("date")).scalar()
    current = F.trunc(latest, "month")
    previous = F.add_months(current, -1)
    return current, previous


def monthly_comparison(sales: DataFrame) -> DataFrame:
    """The month of the latest date against the calendar month before it."""
    current, previous = _latest_months(sales)
    month = month_start(F.col("date"))
    return sales.agg(
        F.sum(F.when(month == current, F.col("revenue"))).alias("revenue"),
        F.sum(F.when(month == previous, F.col("revenue"))).alias("previous_revenue"),
        F.count(F.lit(1)).alias("_rows"),
    ).where(F.col("_rows") > 0).select(
        F.date_format(current, "yyyy-MM").alias("month"),
        F.date_format(previous, "yyyy-MM").alias("previous_month"),
        "revenue", "previous_revenue",
        pct_change(F.col("revenue"), F.col("previous_revenue")).alias("change_pct"),
    )


MONTHLY_COMPARISON_SQL = _S + """,
b AS (SELECT date_trunc('month', max(date))::DATE AS m FROM s)
SELECT strftime(b.m, '%Y-%m') AS month, strftime((b.m - INTERVAL 1 MONTH)::DATE, '%Y-%m') AS previous_month,
       sum(revenue) FILTER (WHERE date_trunc('month', date)::DATE = b.m) AS revenue,
       sum(revenue) FILTER (WHERE date_trunc('month', date)::DATE = (b.m - INTERVAL 1 MONTH)::DATE) AS previous_revenue,
       100.0 * (sum(revenue) FILTER (WHERE date_trunc('month', date)::DATE = b.m)::DOUBLE
         / nullif(sum(revenue) FILTER (WHERE date_trunc('month', date)::DATE = (b.m - INTERVAL 1 MONTH)::DATE)::DOUBLE, 0)
         - 1) AS change_pct
FROM s, b GROUP BY b.m HAVING count(*) > 0
"""


def monthly_change_by_dimension(sales: DataFrame) -> DataFrame:
    """The latest month-on-month revenue change split by region and by
    category, largest drop first; no rows when the previous month is empty."""
    current, previous = _latest_months(sales)
    month = month_start(F.col("date"))
    recent = sales.where((month == current) | (month == previous)).select(
        F.stack(F.lit(2), F.lit("region"), F.col("region"), F.lit("category"), F.col("category"))
        .alias("dimension", "value"),
        "revenue", month.alias("month"),
    )
    zero = F.lit(0).cast("decimal(26,2)")
    split = recent.groupBy("dimension", "value").agg(
        F.coalesce(F.sum(F.when(F.col("month") == current, F.col("revenue"))), zero).alias("revenue"),
        F.coalesce(F.sum(F.when(F.col("month") == previous, F.col("revenue"))), zero)
        .alias("previous_revenue"),
    )
    has_previous = sales.select(F.count_if(month == previous)).scalar() > 0
    return (
        split.where(has_previous)
        .select("dimension", "value", "revenue", "previous_revenue",
                (F.col("revenue") - F.col("previous_revenue")).alias("revenue_change"))
        .orderBy("dimension", "revenue_change", "value")
    )


MONTHLY_CHANGE_BY_DIMENSION_SQL = _S + """,
b AS (SELECT date_trunc('month', max(date))::DATE AS m, (date_trunc('month', max(date)) - INTERVAL 1 MONTH)::DATE AS p FROM s),
r AS (SELECT 'region' AS dimension, region AS value, revenue, date_trunc('month', date)::DATE AS month FROM s
      UNION ALL SELECT 'category', category, revenue, date_trunc('month', date)::DATE FROM s),
g AS (SELECT dimension, value,
             coalesce(sum(revenue) FILTER (WHERE month = b.m), 0) AS revenue,
             coalesce(sum(revenue) FILTER (WHERE month = b.p), 0) AS previous_revenue
      FROM r, b WHERE month IN (b.m, b.p) GROUP BY dimension, value)
SELECT dimension, value, revenue, previous_revenue, revenue - previous_revenue AS revenue_change
FROM g WHERE (SELECT count(*) FROM s, b WHERE date_trunc('month', s.date)::DATE = b.p) > 0
ORDER BY dimension, revenue_change, value
"""
