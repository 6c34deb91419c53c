"""Planning aids: what promotions did to sales, and how much stock each product will need."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import month_start, pct_change, week_end
from tillroll.sources.sales_view import SALES_DETAIL_SQL

_S = f"WITH s AS ({SALES_DETAIL_SQL})\n"

HORIZON = 4
MIN_WEEKS = 48


def promotion_effect(sales: DataFrame) -> DataFrame:
    """Units and profit of each campaign and discount against undiscounted sales of the same product, region and month.

    Lines without such a peer count in ``lines`` only.  The comparison shows an association, not a proven cause.  Both sides
    are summed by product, region and month before they meet, so a best-selling product is one row a month, not many lines.
    """
    peer_keys = ["product_id", "region", "_month"]
    lines = sales.where("profit IS NOT NULL").withColumn("_month", month_start(F.col("date")))
    peers = lines.where("discount = 0").groupBy(*peer_keys).agg(
        F.avg("quantity").alias("_units"), F.avg(F.col("profit").cast("double")).alias("_profit"))
    cells = lines.where("discount > 0").groupBy("campaign", "discount", *peer_keys).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.sum("profit").alias("profit"))
    matched = F.col("_units").isNotNull()
    total = lambda value: F.coalesce(F.sum(F.when(matched, value)), F.lit(0))
    totals = cells.join(peers, peer_keys, "left").groupBy("campaign", "discount").agg(
        F.sum("lines").alias("lines"), total(F.col("lines")).alias("matched_lines"), total(F.col("units")).alias("units"),
        total(F.col("lines") * F.col("_units")).cast("double").alias("expected_units"),
        total(F.col("profit")).cast("decimal(26,2)").alias("profit"),
        total(F.col("lines") * F.col("_profit")).cast("double").alias("expected_profit"))
    return totals.select("campaign", "discount", "lines", "matched_lines", "units", "expected_units",
                         pct_change(F.col("units"), F.col("expected_units")).alias("units_effect_pct"), "profit", "expected_profit")


PROMOTION_EFFECT_SQL = _S + """,
l AS (SELECT *, date_trunc('month', date) AS month FROM s WHERE profit IS NOT NULL),
p AS (SELECT product_id, region, month, avg(quantity) AS eu, avg(profit::DOUBLE) AS ep FROM l WHERE discount = 0 GROUP BY ALL),
j AS (SELECT l.*, eu, ep FROM l LEFT JOIN p USING (product_id, region, month) WHERE discount > 0)
SELECT campaign, discount, count(*) AS lines, count(eu) AS matched_lines,
       coalesce(sum(quantity) FILTER (WHERE eu IS NOT NULL), 0)::BIGINT AS units, coalesce(sum(eu), 0) AS expected_units,
       100 * (sum(quantity) FILTER (WHERE eu IS NOT NULL) / nullif(sum(eu), 0) - 1) AS units_effect_pct,
       coalesce(sum(profit) FILTER (WHERE eu IS NOT NULL), 0) AS profit, coalesce(sum(ep), 0) AS expected_profit
FROM j GROUP BY campaign, discount
"""


def product_demand_ranges(sales: DataFrame) -> DataFrame:
    """Units to expect of each product in the next four weeks, with a range that held for four in five past forecasts.

    A forecast is the mean of the four values before it, forecasts included.  A product's series runs from its first complete
    week with sales to the last complete week of all; under ``MIN_WEEKS`` weeks give nothing.  Lines are summed by product and
    week first, and a series is as long as the calendar, however well the product sells.
    """
    first_day, last_day = sales.select(F.min("date")).scalar(), sales.select(F.max("date")).scalar()
    last = F.date_sub(week_end(F.date_add(last_day, 1)), 7)
    sums = sales.groupBy("product_id", week_end(F.col("date")).alias("week_end")).agg(F.sum("quantity").alias("units")) \
        .where((F.date_sub("week_end", 6) >= first_day) & (F.col("week_end") <= last))
    spine = sums.groupBy("product_id").agg(F.min("week_end").alias("_from")).withColumn("_to", last) \
        .where(F.datediff("_to", "_from") >= 7 * (MIN_WEEKS - 1)) \
        .select("product_id", F.explode(F.sequence("_from", "_to", F.expr("INTERVAL 7 DAYS"))).alias("week_end"))
    weeks = spine.join(sums, ["product_id", "week_end"], "left").withColumn("units", F.coalesce("units", F.lit(0)).cast("double"))

    series = Window.partitionBy("product_id").orderBy("week_end")
    weeks = weeks.withColumns({f"_y{i}": F.lag("units", 3 - i).over(series) for i in range(4)}
                              | {f"_a{h}": F.lead("units", h).over(series) for h in range(1, HORIZON + 1)})
    for h in range(1, HORIZON + 1):
        weeks = weeks.withColumn(f"_y{3 + h}", sum(F.col(f"_y{i}") for i in range(h - 1, h + 3)) / 4)
    made = weeks.where("_y0 IS NOT NULL").select("product_id", "week_end", F.explode(F.array(*(
        F.struct(F.lit(h).alias("horizon"), F.col(f"_y{3 + h}").alias("prediction"), F.col(f"_a{h}").alias("actual"))
        for h in range(1, HORIZON + 1)))).alias("f")).select("product_id", "week_end", "f.*")
    errors = F.sort_array(F.collect_list(F.abs(F.col("actual") - F.col("prediction"))))
    judged = made.groupBy("product_id", "horizon").agg(
        F.max("week_end").alias("_last"), F.max_by("prediction", "week_end").alias("prediction"), errors.alias("_errors"))
    # Four fifths of (n + 1), rounded up, counted from 0.
    margin = F.get("_errors", F.expr("CAST((4 * (size(_errors) + 1) + 4) DIV 5 - 1 AS INT)"))
    return judged.withColumn("_margin", margin).select(
        "product_id", "horizon", F.expr("date_add(_last, 7 * horizon)").alias("week_end"), "prediction",
        F.greatest(F.col("prediction") - F.col("_margin"), F.lit(0.0)).alias("lower"),
        (F.col("prediction") + F.col("_margin")).alias("upper"))


PRODUCT_DEMAND_RANGES_SQL = _S + f""",
b AS (SELECT min(date) AS lo, max(date) AS hi FROM s),
w AS (SELECT product_id, (date + (7 - isodow(date))::INT)::DATE AS week_end, sum(quantity) AS units FROM s GROUP BY 1, 2),
c AS (SELECT w.* FROM w, b WHERE week_end - 6 >= lo AND week_end <= hi),
sp AS (SELECT product_id, g::DATE AS week_end FROM (SELECT product_id, min(week_end) AS a FROM c GROUP BY 1), b,
       generate_series(a, (hi - (isodow(hi) % 7)::INT)::DATE, INTERVAL 7 DAY) t(g)),
y AS (SELECT product_id, week_end, coalesce(units, 0)::DOUBLE AS y, count(*) OVER (PARTITION BY product_id) AS weeks
      FROM sp LEFT JOIN c USING (product_id, week_end)),
l AS (SELECT *, lag(y, 3) OVER o AS y3, lag(y, 2) OVER o AS y2, lag(y) OVER o AS y1, lead(y) OVER o AS a1, lead(y, 2) OVER o AS a2,
             lead(y, 3) OVER o AS a3, lead(y, 4) OVER o AS a4 FROM y WHERE weeks >= {MIN_WEEKS} WINDOW o AS (PARTITION BY product_id ORDER BY week_end)),
p1 AS (SELECT *, (y3 + y2 + y1 + y) / 4 AS p1 FROM l WHERE y3 IS NOT NULL),
p2 AS (SELECT *, (y2 + y1 + y + p1) / 4 AS p2 FROM p1),
p3 AS (SELECT *, (y1 + y + p1 + p2) / 4 AS p3 FROM p2),
p4 AS (SELECT *, (y + p1 + p2 + p3) / 4 AS p4 FROM p3),
f AS (""" + " UNION ALL ".join(f"SELECT product_id, week_end, {h} AS horizon, p{h} AS p, abs(a{h} - p{h}) AS e FROM p4" for h in range(1, 5)) + """),
k AS (SELECT *, row_number() OVER (PARTITION BY product_id, horizon ORDER BY e NULLS LAST) AS r,
             count(e) OVER (PARTITION BY product_id, horizon) AS n FROM f),
m AS (SELECT product_id, horizon, max(week_end) AS last, arg_max(p, week_end) AS prediction,
             max(e) FILTER (WHERE r = ceil(4 * (n + 1) / 5.0)) AS margin FROM k GROUP BY 1, 2)
SELECT product_id, horizon, last + 7 * horizon AS week_end, prediction, greatest(prediction - margin, 0) AS lower, prediction + margin AS upper
FROM m
"""
