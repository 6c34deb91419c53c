"""Weekly revenue anomalies confirmed by an isolation forest.

The rule-based gate (:func:`tillroll.operators.weekly.gate`) runs first in
Spark.  Each (dimension, entity) series is then scored by its own isolation
forest inside ``applyInPandas``: Spark shuffles the weekly rows by entity and
each task receives whole series — a series has one row per week, so a group
is bounded by the calendar, never by the sales lines behind it — and only
series holding at least one gated candidate are shipped to Python at all.
"""

from __future__ import annotations

import bisect
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.weekly import gate, label

FOREST_TREES = 100
FOREST_SAMPLE = 256
FOREST_SEED = 42
_EULER_GAMMA = 0.5772156649015329

SCORED_SCHEMA = ("dimension string, entity string, week_end date, observed double, "
                 "expected double, z double, anomaly_score double")


def average_path_length(n: np.ndarray | int) -> np.ndarray:
    """c(n): the mean path length of an unsuccessful binary-search-tree
    lookup among n points — the normaliser of isolation depths."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + _EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


def _c(n: int) -> float:
    """c(n) for a single size (see :func:`average_path_length`)."""
    if n > 2:
        return 2.0 * (math.log(n - 1.0) + _EULER_GAMMA) - 2.0 * (n - 1.0) / n
    return 1.0 if n == 2 else 0.0


def isolation_scores(values: np.ndarray, trees: int = FOREST_TREES,
                     sample: int = FOREST_SAMPLE, seed: int = FOREST_SEED) -> np.ndarray:
    """Isolation-forest anomaly scores s - 0.5 of one-dimensional values.

    Every tree is grown on a random sub-sample of min(sample, n) values:
    each node splits at a uniform point between its sample's minimum and
    maximum (values <= split go left) until a node holds one value,
    identical values, or the height limit ceil(log2 psi) is reached.  A
    value's depth in a tree is its leaf depth plus c(leaf size);
    s = 2 ** (-mean depth / c(psi)).

    In one dimension a tree is a partition of the line into leaf
    intervals, so each tree is grown over its sorted sub-sample with index
    ranges, and all values are placed with one binary search per tree.
    """
    values = np.asarray(values, dtype=float)
    n = values.size
    psi = min(sample, n)
    limit = int(np.ceil(np.log2(max(psi, 2))))
    rng = np.random.default_rng(seed)
    depth = np.zeros(n)
    for _ in range(trees):
        s = sorted(values[rng.choice(n, size=psi, replace=False)].tolist())
        draws = iter(rng.random(2 * psi + 2).tolist())
        uppers: list[float] = []
        leaf_depth: list[float] = []
        stack = [(0, psi, 0, math.inf)]
        # Depth-first with the left child popped first, so leaves come out
        # left to right; a leaf covers values up to the split that bounds it
        # on the right (values <= split go left).
        while stack:
            lo_i, hi_i, level, upper = stack.pop()
            size = hi_i - lo_i
            lo, hi = s[lo_i], s[hi_i - 1]
            if level >= limit or size <= 1 or lo == hi:
                uppers.append(upper)
                leaf_depth.append(level + _c(size))
                continue
            split = lo + next(draws) * (hi - lo)
            cut = bisect.bisect_right(s, split, lo_i, hi_i)
            stack.append((cut, hi_i, level + 1, upper))
            stack.append((lo_i, cut, level + 1, split))
        bounds = np.asarray(uppers[:-1])
        depth += np.asarray(leaf_depth)[np.searchsorted(bounds, values, side="left")]
    mean_depth = depth / trees
    return np.power(2.0, -mean_depth / average_path_length(psi)) - 0.5


def _score_series(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("week_end").reset_index(drop=True)
    scores = isolation_scores(pdf["z"].to_numpy(), seed=FOREST_SEED)
    pdf = pdf.assign(anomaly_score=scores)
    keep = pdf["is_candidate"].to_numpy() & (scores > 0)
    return pdf.loc[keep, ["dimension", "entity", "week_end", "observed", "expected", "z",
                          "anomaly_score"]]


def sales_anomalies(stats: DataFrame) -> DataFrame:
    """Gated candidates whose isolation-forest score is positive, strongest
    first.  ``stats`` is the trailing_stats table."""
    per_series = Window.partitionBy("dimension", "entity")
    gated = gate(stats).withColumn(
        "_has", F.max(F.col("is_candidate").cast("int")).over(per_series))
    series = gated.where((F.col("_has") == 1) & (F.col("series_rows") >= 20)).select(
        "dimension", "entity", "week_end", "observed", "expected", "z", "is_candidate")
    # An explicit partition count keeps the series spread over tasks; the
    # grouped map then reuses this partitioning without another shuffle.
    parts = series.sparkSession.sparkContext.defaultParallelism
    scored = series.repartition(parts, "dimension", "entity") \
        .groupBy("dimension", "entity").applyInPandas(_score_series, SCORED_SCHEMA)
    return label(scored).select(
        "entity", "dimension", F.col("week_end").alias("date"), "observed", "expected",
        "anomaly_score", "severity", "direction",
    ).orderBy(F.desc("anomaly_score"), "dimension", "entity", "date")


def anomaly_summary(anomalies: DataFrame) -> DataFrame:
    """Alerts per (dimension, severity, direction)."""
    return anomalies.groupBy("dimension", "severity", "direction").agg(
        F.count(F.lit(1)).alias("alerts"))
