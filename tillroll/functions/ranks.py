"""Exact ranks, quantiles and top-k sums without a single-partition sort.

A window ordered over a whole table (``rank() OVER (ORDER BY x)``) moves every
row into one task.  The operators here rank the *value histogram* instead:

1. collapse rows to one row per distinct value with its weight (a shuffle with
   map-side partial aggregation, so a value shared by a third of all rows is
   one row after the map side);
2. cut the distinct values into ~64 buckets at approximate quantiles — equal
   values always share a bucket, so ties stay exact;
3. sum the weights per bucket (a table of at most parts x 64 rows) and
   turn them into bucket offsets;
4. order values only inside their bucket, in parallel, and add the offset.

The result is the exact number of rows below each distinct value, from which
average-tie percentile ranks, dense ranks, exact quantiles and top-k sums
follow with equi-joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 64


def cumulative_counts(hist: DataFrame, value: str, weight: str,
                      parts: list[str] | None = None,
                      buckets: int = BUCKETS) -> DataFrame:
    """Add ``before``: the summed ``weight`` of strictly smaller ``value`` rows
    within the same ``parts``, and ``total``: the summed weight of the part.

    ``hist`` must hold one row per distinct (parts, value); ``parts`` must be a
    small set of groups (columns, dimensions), since one row of bucket
    bounds per group is broadcast.  No action runs: the result is one lazy
    plan.
    """
    parts = list(parts or [])
    if not parts:
        hist = hist.withColumn("_all", F.lit(0))
        parts_used = ["_all"]
    else:
        parts_used = parts
    probs = [i / buckets for i in range(1, buckets)]
    bounds = hist.groupBy(*parts_used).agg(
        F.percentile_approx(value, probs, 10_000).alias("_bounds"))
    bucketed = hist.join(F.broadcast(bounds), parts_used).withColumn(
        "_bucket", F.size(F.filter("_bounds", lambda b: b < F.col(value)))
    ).drop("_bounds")
    totals = bucketed.groupBy(*parts_used, "_bucket").agg(F.sum(weight).alias("_bw"))
    per_part = Window.partitionBy(*parts_used)
    offsets = totals.select(
        *parts_used, "_bucket",
        F.coalesce(
            F.sum("_bw").over(per_part.orderBy("_bucket")
                              .rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
        F.sum("_bw").over(per_part).alias("total"),
    )
    inner = Window.partitionBy(*parts_used, "_bucket").orderBy(value).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = bucketed.withColumn("_within", F.coalesce(F.sum(weight).over(inner), F.lit(0)))
    out = (ranked.join(F.broadcast(offsets), parts_used + ["_bucket"])
           .withColumn("before", (F.col("_offset") + F.col("_within")).cast("long"))
           .drop("_bucket", "_offset", "_within"))
    return out.drop("_all") if not parts else out


def _order_key(c: Column, ascending: bool) -> Column:
    return c if ascending else -c


def average_rank_table(df: DataFrame, value: str, out: str, ascending: bool = True) -> DataFrame:
    """One row per distinct non-null ``value`` of ``df`` with ``out`` = its
    average-tie rank / n (n = rows of ``df`` with a non-null value)."""
    key = "_rank_key"
    hist = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_c")) \
        .withColumn(key, _order_key(F.col(value), ascending))
    cum = cumulative_counts(hist, key, "_c")
    return cum.select(
        value, ((F.col("before") + (F.col("_c") + F.lit(1)) / F.lit(2.0)) / F.col("total")).alias(out))


def average_rank_pct(df: DataFrame, value: str, out: str, ascending: bool = True) -> DataFrame:
    """Add ``out`` = average-tie rank / n over all rows of ``df``.

    Positions are 1-based; tied values share the mean of their positions, so
    the largest value (ascending) gets 1 unless tied.  This is neither
    ``percent_rank`` nor ``cume_dist``.
    """
    return with_average_rank_pcts(df, [(value, out, ascending)])


def with_average_rank_pcts(df: DataFrame, specs: list[tuple[str, str, bool]]) -> DataFrame:
    """Add several average-tie percentile ranks at once.

    ``specs`` holds (value column, output column, ascending).  Every rank
    table is derived from ``df`` itself and joined back on the value, so the
    plan grows linearly with the number of ranks, and the shared
    aggregation below ``df`` is one reused exchange.
    """
    out = df
    for value, name, ascending in specs:
        out = out.join(average_rank_table(df, value, name, ascending), value, "left")
    return out


def dense_rank_desc(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out`` = dense rank of ``value``, highest = 1, no gaps; a null
    value is ranked after every non-null value."""
    key = "_dense_key"
    distinct_values = df.where(F.col(value).isNotNull()).select(value).distinct() \
        .withColumn("_one", F.lit(1)).withColumn(key, -F.col(value))
    cum = cumulative_counts(distinct_values, key, "_one").select(
        value, (F.col("before") + 1).cast("int").alias(out), F.col("total").alias("_n"))
    ranked = df.join(cum, value, "left")
    # One row: the number of distinct values, attached through a constant key.
    n_distinct = distinct_values.agg(F.count(F.lit(1)).alias("_nd")).withColumn("_k", F.lit(0))
    return (ranked.withColumn("_k", F.lit(0)).join(F.broadcast(n_distinct), "_k")
            .withColumn(out, F.coalesce(F.col(out), (F.col("_nd") + 1).cast("int")))
            .drop("_n", "_nd", "_k"))


def exact_quantiles(long_df: DataFrame, part: str, value: str,
                    qs: list[float]) -> DataFrame:
    """Linearly interpolated quantiles per ``part`` of a long (part, value) table.

    For quantile q over the N non-null sorted values v[0..N-1] (0-based),
    h = (N - 1) q and the result is v[floor h] + (h - floor h)(v[floor h + 1] -
    v[floor h]) — the definition pandas and NumPy use.  Returns one row per
    part with ``n`` and one column ``q<i>`` per requested quantile.
    """
    vals = long_df.where(F.col(value).isNotNull())
    hist = vals.groupBy(part, value).agg(F.count(F.lit(1)).alias("_c"))
    cells = cumulative_counts(hist, value, "_c", [part]).withColumnRenamed("total", "n")
    out_cols = []
    for i, q in enumerate(qs):
        h = (F.col("n") - 1) * F.lit(q)
        lo_pos = F.floor(h)
        hi_pos = F.least(lo_pos + 1, F.col("n") - 1)
        covers = lambda pos: (F.col("before") <= pos) & (pos < F.col("before") + F.col("_c"))
        cells = cells.withColumn(f"_lo{i}", F.when(covers(lo_pos), F.col(value)))
        cells = cells.withColumn(f"_hi{i}", F.when(covers(hi_pos), F.col(value)))
        cells = cells.withColumn(f"_h{i}", h - lo_pos)
        out_cols.append(i)
    agg = cells.groupBy(part).agg(
        F.first("n").alias("n"),
        *[F.max(f"_lo{i}").alias(f"_lo{i}") for i in out_cols],
        *[F.max(f"_hi{i}").alias(f"_hi{i}") for i in out_cols],
        *[F.first(f"_h{i}").alias(f"_h{i}") for i in out_cols],
    )
    return agg.select(
        part, "n",
        *[(F.col(f"_lo{i}").cast("double")
           + F.col(f"_h{i}") * (F.col(f"_hi{i}").cast("double") - F.col(f"_lo{i}").cast("double"))
           ).alias(f"q{i}") for i in out_cols],
    )


def top_k_sum(df: DataFrame, value: str, k: Column) -> Column:
    """Scalar column: the sum of the ``k`` largest ``value`` of ``df``.

    Uses the descending value histogram: each distinct value contributes
    ``value x min(count, max(k - above, 0))`` where ``above`` is the number of
    strictly larger values, so ties at the cut need no ordering.
    """
    key = "_topk_key"
    hist = df.groupBy(F.col(value).alias(value)).agg(F.count(F.lit(1)).alias("_c")) \
        .withColumn(key, -F.col(value))
    cum = cumulative_counts(hist, key, "_c")
    take = F.least(F.col("_c"), F.greatest(k - F.col("before"), F.lit(0)))
    return cum.select(F.sum(F.col(value) * take)).scalar()
