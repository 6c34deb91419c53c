"""How customers move between RFM segments from month to month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import month_start
from tillroll.functions.ranks import cumulative_counts
from tillroll.operators.customers import SEGMENT_CASE_SQL, score, with_segment
from tillroll.session import checkpoint_root
from tillroll.sources.sales_view import SALES_DETAIL_SQL


def monthly_state(sales: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value of every customer at the end of every month since the first purchase.

    Only what a month adds is aggregated from the lines; running sums over a customer's months with purchases do the rest.
    They hold for the months without any that follow, too, so these are filled in afterwards, where the customers are.
    """
    month = month_start(F.col("date")).alias("month")
    bought = sales.groupBy("customer_id", month).agg(F.sum("revenue").alias("_spent"), F.max("date").alias("_last"))
    orders = sales.groupBy("customer_id", "transaction_id").agg(F.min("date").alias("date")) \
        .groupBy("customer_id", month).agg(F.count("transaction_id").alias("_orders"))
    final = month_start(sales.select(F.max("date")).scalar())
    so_far = Window.partitionBy("customer_id").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(so_far), -1), final)
    state = bought.where("month IS NOT NULL").join(orders, ["customer_id", "month"], "left").select(
        "customer_id", "month", F.sum(F.coalesce("_orders", F.lit(0))).over(so_far).alias("frequency"),
        F.sum("_spent").over(so_far).alias("monetary"), F.max("_last").over(so_far).alias("_last"), until.alias("_until"))
    state = state.withColumn("month", F.explode(F.sequence("month", "_until", F.expr("INTERVAL 1 MONTH")))).drop("_until")
    latest = state.groupBy("month").agg(F.max("_last").alias("_latest"))
    return state.join(F.broadcast(latest), "month").withColumn("recency", F.datediff(F.date_add("_latest", 1), "_last")).drop("_last", "_latest")


def with_monthly_rank(customers: DataFrame, state: DataFrame, key: Column, rank: str) -> DataFrame:
    """Adds ``rank``, the percentile rank that the lowest key with the customer's score has among the month's customers.

    Ranks only serve to give scores, and scores rise with the key.  So a month needs no more than the first key of each
    score, and customers stay where they are.  Those without a key are left out, though they count for the others' ranks.
    """
    counts = state.groupBy("month", key.alias("key")).agg(F.count(F.lit(1)).alias("_c"))
    place = (F.col("before") + (F.col("_c") + 1) / F.lit(2.0)) / F.col("total")
    ranks = cumulative_counts(counts, "key", "_c", ["month"]).where(F.col("key").isNotNull()).select("month", "key", place.alias("place"))
    firsts = ranks.groupBy("month", score("place")).agg(F.min(F.struct("key", "place")).alias("first")) \
        .groupBy("month").agg(F.collect_list("first").alias("_firsts"))
    reached = F.array_max(F.filter("_firsts", lambda first: first["key"] <= key))
    return customers.where(key.isNotNull()).join(F.broadcast(firsts), "month").withColumn(rank, reached["place"]).drop("_firsts")


def segment_migration(sales: DataFrame) -> DataFrame:
    """Customers per month and pair of segments: that of the month before (null for new customers) and that of its end."""
    checkpoint_root(sales.sparkSession)
    state = monthly_state(sales).checkpoint()
    ranked = state
    for value, rank, sign in [("recency", "_pr", -1), ("frequency", "_pf", 1), ("monetary", "_pm", 1)]:
        ranked = with_monthly_rank(ranked, state, sign * F.col(value), rank)
    before = F.lag("segment").over(Window.partitionBy("customer_id").orderBy("month"))
    return with_segment(ranked).select("month", before.alias("from_segment"), F.col("segment").alias("to_segment")) \
        .groupBy("month", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))


def _rank_sql(value: str, direction: str = "") -> str:
    return (f"(rank() OVER (PARTITION BY month ORDER BY {value} {direction}) - 1 + (count(*) OVER (PARTITION BY month, {value}) + 1)"
            " / 2.0) / count(*) OVER (PARTITION BY month)")


SEGMENT_MIGRATION_SQL = f"""
WITH s AS ({SALES_DETAIL_SQL}),
m AS (SELECT g::DATE AS month FROM (SELECT date_trunc('month', min(date)) AS a, max(date) AS z FROM s),
      generate_series(a, z, INTERVAL 1 MONTH) t(g)),
c AS (SELECT month, customer_id, count(DISTINCT transaction_id) AS frequency, sum(revenue) AS monetary, max(date) AS last
      FROM m JOIN s ON date < month + INTERVAL 1 MONTH GROUP BY 1, 2),
a AS (SELECT *, max(last) OVER (PARTITION BY month) - last + 1 AS recency FROM c),
p AS (SELECT *, {_rank_sql('recency', 'DESC')} AS pr, {_rank_sql('frequency')} AS pf, {_rank_sql('monetary')} AS pm FROM a),
sc AS (SELECT *, least(greatest(ceil(pr * 5), 1), 5) AS r_score, least(greatest(ceil(pf * 5), 1), 5) AS f_score,
              least(greatest(ceil(pm * 5), 1), 5) AS m_score FROM p),
g AS (SELECT month, customer_id, {SEGMENT_CASE_SQL} AS segment FROM sc)
SELECT g.month, b.segment AS from_segment, g.segment AS to_segment, count(*) AS customers
FROM g LEFT JOIN g b ON b.customer_id = g.customer_id AND b.month = g.month - INTERVAL 1 MONTH GROUP BY 1, 2, 3
"""
