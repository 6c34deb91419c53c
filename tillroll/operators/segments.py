"""Customer segmentation: k-means on log-scaled, standardised RFM features,
with the cluster count chosen by Euclidean silhouette.

* Features and standardisation are column expressions; the means and
  population deviations are one global aggregate joined through a constant
  key.
* Spark's k-means fits one initialisation per job sequence; here all
  k x 10 seeded models advance together.  Each partition sums its customers
  per model and cluster in NumPy, so a step moves a few hundred rows,
  however many customers there are.  Steps go on until every model has
  settled.  A cluster that loses all its customers starts again at the
  customer farthest from its centre, so a model of k clusters keeps k.  The
  best of ten initialisations per k by inertia is kept.
* Spark's clustering evaluator offers squared-Euclidean and cosine
  silhouettes only, so the Euclidean silhouette is computed on a seeded
  hash sample of at most 2000 customers: the sample (a bounded set) is
  labelled by every candidate model and each k is scored in its own pandas
  task, 2000 x 2000 distances at most.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.customers import rfm
from tillroll.session import checkpoint_root

MIN_CUSTOMERS = 10
K_MAX = 6
N_INIT = 10
SEED = 42
SILHOUETTE_SAMPLE = 2000
FEATURES = ["recency", "frequency", "monetary"]


def rfm_features(rfm_df: DataFrame) -> DataFrame:
    """ln(1 + x) of recency, frequency and monetary, standardised to mean 0
    and population standard deviation 1 (a constant column stays 0)."""
    logged = rfm_df.select("customer_id", "recency", "frequency", "monetary",
                           *[F.log1p(F.col(c).cast("double")).alias(f"_l_{c}") for c in FEATURES])
    stats = logged.agg(*[x for c in FEATURES for x in (
        F.avg(f"_l_{c}").alias(f"_m_{c}"), F.stddev_pop(f"_l_{c}").alias(f"_s_{c}"))]
    ).withColumn("_k", F.lit(0))
    return logged.withColumn("_k", F.lit(0)).join(F.broadcast(stats), "_k").select(
        "customer_id", "recency", "frequency", "monetary",
        *[F.coalesce(F.try_divide(F.col(f"_l_{c}") - F.col(f"_m_{c}"),
                                  F.nullif(F.col(f"_s_{c}"), F.lit(0.0))), F.lit(0.0)).alias(f"z_{c}")
          for c in FEATURES])


def customer_features(sales: DataFrame) -> DataFrame:
    """The features of all customers, stored: every step of a fit reads them, and would otherwise plan the scores anew."""
    checkpoint_root(sales.sparkSession)
    return rfm_features(rfm(sales)).checkpoint()


def _silhouette(pdf: pd.DataFrame) -> pd.DataFrame:
    """Mean Euclidean silhouette of one labelled sample (one k)."""
    x = pdf[["z_recency", "z_frequency", "z_monetary"]].to_numpy(dtype=float)
    labels = pdf["cluster"].to_numpy()
    d = np.sqrt(np.maximum(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1), 0.0))
    values = np.zeros(len(x))
    clusters = np.unique(labels)
    if len(clusters) < 2:  # all sampled customers share a cluster
        return pd.DataFrame({"k": [int(pdf["k"].iloc[0])], "silhouette": [0.0]})
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() <= 1:
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in clusters if c != labels[i])
        values[i] = (b - a) / max(a, b) if max(a, b) > 0 else 0.0
    return pd.DataFrame({"k": [int(pdf["k"].iloc[0])], "silhouette": [float(values.mean())]})


# --------------------------------------------------------------------------
# Multi-start k-means: every (k, initialisation) model advances in the same
# pass over the customers.


def _centers_literal(centers: list[list[float]]) -> Column:
    """A small list of centres as one constant (parsed once, folded by the
    optimizer), so the plan stays small however many centres there are."""
    return F.from_json(F.lit(json.dumps(centers)), "array<array<double>>")


def _distances(centers: Column) -> Column:
    """Squared distances of the row's z vector to each centre of an array."""
    return F.transform(centers, lambda c: sum(
        (F.col(f"z_{f}") - c[j]) ** 2 for j, f in enumerate(FEATURES)))


def _argmin(d: Column) -> tuple[Column, Column]:
    best = F.array_min(d)
    return (F.array_position(d, best) - 1).cast("int"), best


def _nearest(centers: list[list[float]]) -> tuple[Column, Column]:
    """(index of the nearest centre, squared distance to it) for a small
    literal list of centres; the first centre wins ties."""
    return _argmin(_distances(_centers_literal(centers)))


def _points(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([batch.column(f"z_{c}").to_numpy() for c in FEATURES], axis=1)


def _squared(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)


def _uniform(hashes: np.ndarray, draw: int) -> np.ndarray:
    """A number in (0, 1) for each customer and draw, the same whatever the partitioning."""
    x = hashes.astype(np.uint64) + np.uint64(draw * 0x9E3779B97F4A7C15 % 2 ** 64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(12)).astype(float) / 2 ** 52 + 2.0 ** -54


def _seed_centers(features: DataFrame, models: list[tuple[int, int]], seed: int) -> dict[tuple[int, int], np.ndarray]:
    """k-means++ seeding for all models at once: each step draws, per model,
    one customer with probability proportional to its squared distance to
    the model's centres so far (weighted sampling: the largest u^(1/w),
    u a hash-derived uniform of the customer and the draw)."""
    centers = {m: np.empty((0, len(FEATURES))) for m in models}
    for step in range(max(k for k, _ in models)):
        active = {m: c for m, c in centers.items() if len(c) == step and m[0] > step}

        def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best: dict[tuple[int, int], tuple[float, list[float]]] = {}
            for batch in batches:
                points, hashes = _points(batch), batch.column("_hash").to_numpy()
                for (k, i), known in active.items():
                    weight = _squared(points, known).min(axis=1) if len(known) else np.ones(len(points))
                    free = np.flatnonzero(weight > 0)
                    if len(free):
                        chance = np.log(_uniform(hashes[free], (seed * 1000 + step) * 1000 + k * 100 + i)) / weight[free]
                        top = chance.argmax()
                        best[k, i] = max(best.get((k, i), (-np.inf, [])), (chance[top], points[free[top]].tolist()))
            yield pa.RecordBatch.from_pylist([{"k": k, "i": i, "chance": chance, "point": point}
                                              for (k, i), (chance, point) in best.items()], _DRAWN)

        drawn = features.mapInArrow(draw, "k int, i int, chance double, point array<double>")
        for row in drawn.groupBy("k", "i").agg(F.max_by("point", "chance").alias("point")).collect():
            centers[row.k, row.i] = np.vstack([centers[row.k, row.i], row.point])
    return centers


_DRAWN = pa.schema([("k", pa.int32()), ("i", pa.int32()), ("chance", pa.float64()), ("point", pa.list_(pa.float64()))])
_SUMMED = pa.schema([("k", pa.int32()), ("i", pa.int32()), ("c", pa.int32()), ("n", pa.int64()), ("cost", pa.float64()),
                     *((f"z_{c}", pa.float64()) for c in FEATURES), ("far", pa.float64()), ("point", pa.list_(pa.float64()))])


def _cluster_sums(features: DataFrame, models: dict[tuple[int, int], np.ndarray]) -> list:
    """Per model and cluster: customers, summed squared distance, summed features, and the farthest customer."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, rows = _points(batch), []
            for (k, i), centers in models.items():
                distance = _squared(points, centers)
                label, cost = distance.argmin(axis=1), distance.min(axis=1)
                for c in np.unique(label):
                    own = np.flatnonzero(label == c)
                    far = own[cost[own].argmax()]
                    rows.append({"k": k, "i": i, "c": int(c), "n": len(own), "cost": cost[own].sum(), "far": cost[far],
                                 "point": points[far].tolist()}
                                | {f"z_{f}": total for f, total in zip(FEATURES, points[own].sum(axis=0))})
            yield pa.RecordBatch.from_pylist(rows, _SUMMED)

    schema = "k int, i int, c int, n bigint, cost double, " + "".join(f"z_{c} double, " for c in FEATURES) \
        + "far double, point array<double>"
    return features.mapInArrow(add, schema).groupBy("k", "i", "c").agg(
        *(F.sum(c).alias(c) for c in ("n", "cost", *(f"z_{c}" for c in FEATURES))),
        F.max("far").alias("far"), F.max_by("point", "far").alias("point")).collect()


def _lloyd(features: DataFrame, centers: dict[tuple[int, int], np.ndarray], tol: float = 1e-4) -> dict:
    """Lloyd iterations for all models together; one aggregation per step.

    Returns {model: (inertia, centres)}.  A model has settled when none of its
    clusters is empty and their means lie within ``tol`` of the centres
    (summed squares; features have variance 1).  Every step lowers the inertia
    of a model that has not, so all of them settle.
    """
    live, settled = {m: c for m, c in centers.items() if len(c) == m[0]}, {}
    while live:
        sums: dict = {m: {} for m in live}
        for row in _cluster_sums(features, live):
            sums[row.k, row.i][row.c] = row
        for model, found in sums.items():
            means = np.array(live[model])
            for c, row in found.items():
                means[c] = [row[f"z_{f}"] / row.n for f in FEATURES]
            empty = [c for c in range(model[0]) if c not in found]
            farthest = sorted(found.values(), key=lambda row: -row.far)
            for c, row in zip(empty, farthest):
                means[c] = row.point
            if not empty and ((means - live[model]) ** 2).sum() <= tol:
                settled[model] = (sum(row.cost for row in found.values()), live.pop(model))
            else:
                live[model] = means
    return settled


class CentroidModel:
    """A fitted clustering: labels customers with the nearest centre."""

    def __init__(self, centers: list[list[float]]):
        self.centers = centers

    def transform(self, features: DataFrame) -> DataFrame:
        idx, _ = _nearest(self.centers)
        return features.withColumn("cluster", idx.cast("int"))


def fit_candidates(features: DataFrame, n_init: int = N_INIT, seed: int = SEED, sample: int = SILHOUETTE_SAMPLE):
    """Fit every candidate k; returns (evaluation DataFrame, {k: model}).

    Candidate k = 2..min(6, n - 1, distinct feature rows); fewer than 10
    customers give no candidate.  All k x n_init models are seeded and
    iterated together, one aggregation per step; the best initialisation
    of each k by inertia is kept.  The silhouette is that of ``sample``
    customers, or all if there are fewer.
    """
    spark = features.sparkSession
    schema = "k int, silhouette double, inertia double"
    features = features.select("customer_id", *[f"z_{c}" for c in FEATURES],
                               F.xxhash64(F.lit(seed), "customer_id").alias("_hash")).persist()
    n, distinct_rows = features.agg(F.count(F.lit(1)), F.count_distinct(*[f"z_{c}" for c in FEATURES])).first()
    ks = range(2, min(K_MAX, n - 1, distinct_rows) + 1)
    if n < MIN_CUSTOMERS or not ks:
        features.unpersist()
        return spark.createDataFrame([], schema), {}
    fitted = _lloyd(features, _seed_centers(features, [(k, i) for k in ks for i in range(n_init)], seed))
    models, inertia = {}, {}
    for k in ks:
        inertia[k], best = min((cost, i) for (size, i), (cost, _) in fitted.items() if size == k)
        models[k] = CentroidModel(fitted[k, best][1].tolist())
    some = features.orderBy("_hash", "customer_id").limit(sample)
    labelled = reduce(DataFrame.unionByName, (model.transform(some).select(
        F.lit(k).alias("k"), *[f"z_{c}" for c in FEATURES], "cluster") for k, model in models.items()))
    scores = {row.k: row.silhouette for row in labelled.groupBy("k").applyInPandas(_silhouette, "k int, silhouette double").collect()}
    features.unpersist()
    return spark.createDataFrame([(k, scores[k], float(inertia[k])) for k in ks], schema), models


def segment_evaluation(sales: DataFrame) -> DataFrame:
    """Silhouette and inertia per candidate cluster count."""
    evaluation, _ = fit_candidates(customer_features(sales))
    return evaluation


def _best_k(evaluation: DataFrame) -> int | None:
    row = evaluation.orderBy(F.desc("silhouette"), F.asc("k")).first()
    return None if row is None else row["k"]


def customer_segments(sales: DataFrame) -> DataFrame:
    """RFM customers labelled by the k-means model of the best k."""
    features = customer_features(sales)
    evaluation, models = fit_candidates(features)
    k = _best_k(evaluation.persist())
    schema = "customer_id string, recency int, frequency bigint, monetary decimal(26,2), cluster int"
    if k is None:
        return features.sparkSession.createDataFrame([], schema)
    return models[k].transform(features).select(
        "customer_id", "recency", "frequency", "monetary", F.col("cluster").cast("int"))


def cluster_profiles(segments: DataFrame) -> DataFrame:
    """Customers and mean recency, frequency, monetary per cluster."""
    return segments.groupBy("cluster").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.avg(F.col("recency").cast("double")).alias("recency"),
        F.avg(F.col("frequency").cast("double")).alias("frequency"),
        F.avg(F.col("monetary").cast("double")).alias("monetary"),
    ).orderBy("cluster")
