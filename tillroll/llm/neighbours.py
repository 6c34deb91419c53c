"""Exact nearest neighbours by a block matrix join.

Queries and candidates are dealt into blocks, and each pair of blocks is one task's tile.  Within a tile, vectors are
rounded to 8-bit integers with one scale each.  The product of the two integer matrices gives every distance up to the
known rounding errors of its two vectors; pairs that can not be among the nearest are dropped, and the others are computed
anew from the original values in double precision.  Each query keeps a heap of its best; the tiles' heaps are merged.

A tile's size is bounded by ``BLOCK_ROWS`` on either side whatever the number of vectors.

Defined results: vectors that are null, empty, zero or hold a null or non-finite component take no part.  Only vectors of
equal length are compared.  Rows that repeat key and vector count once; different vectors under one key are asked each for
itself.  A row is no candidate for queries with its own key.  Equal distances are ordered by key, so
repeated vectors are told apart by it.  With fewer than ``k`` candidates, all are returned.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

BLOCK_ROWS = 32_768
LEAST_BLOCKS = 48  # so that a small table still keeps many tasks busy
TILE = 1024
EXACT_SUM = 1 << 24  # integers below this are exact in single precision
AT_ONCE = 100_000


def usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class Rounded:
    """Rows of a matrix as 8-bit integers, with their scales, squared lengths and a bound of the rounding error."""

    def __init__(self, rows: np.ndarray) -> None:
        self.scale = np.abs(rows).max(axis=1) / 127
        self.codes = np.rint(rows / self.scale[:, None]).astype(np.int8)
        restored = self.codes * self.scale[:, None]
        self.error = np.sqrt(((rows - restored) ** 2).sum(axis=1)) * (1 + 1e-9)
        self.square = (restored ** 2).sum(axis=1)

    def distances(self, at: slice, other: Rounded, to: slice) -> np.ndarray:
        """Distances between the rounded vectors.  Products of short stretches are exact in single precision."""
        product, step = 0.0, EXACT_SUM // 127 ** 2
        for i in range(0, self.codes.shape[1], step):
            left, right = (codes[rows, i:i + step].astype(np.float32)
                           for codes, rows in ((self.codes, at), (other.codes, to)))
            product = product + (left @ right.T).astype(np.float64)
        product *= self.scale[at, None] * other.scale[None, to]
        return np.sqrt(np.maximum(self.square[at, None] + other.square[None, to] - 2 * product, 0))


def _exact(queries: np.ndarray, others: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(0), *(
        np.sqrt(((queries[left[i:i + AT_ONCE]] - others[right[i:i + AT_ONCE]]) ** 2).sum(axis=1))
        for i in range(0, len(left), AT_ONCE))])


def nearest_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, others: np.ndarray,
                     k: int) -> list[list[tuple[float, int]]]:
    """The ``k`` nearest others of each query, as (distance, id), nearest first."""
    best: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    a, b = Rounded(queries), Rounded(others)
    for low in range(0, len(queries), TILE):
        at = slice(low, low + TILE)
        for first in range(0, len(others), TILE):
            to = slice(first, first + TILE)
            near, slack = a.distances(at, b, to), a.error[at, None] + b.error[None, to]
            slack += 1e-7 * (np.sqrt(a.square[at, None]) + np.sqrt(b.square[None, to]))
            same = query_ids[at, None] == ids[None, to]
            upper = np.where(same, np.inf, near + slack)
            full = np.array([x[-1][0] if len(x) == k else np.inf for x in best[at]])
            if upper.shape[1] >= k:
                full = np.minimum(full, np.partition(upper, k - 1, axis=1)[:, k - 1])
            left, right = np.nonzero((near - slack <= full[:, None]) & ~same)
            score = _exact(queries[at], others[to], left, right)
            order = np.lexsort((ids[to][right], score, left))
            left, right, score = left[order], right[order], score[order]
            rank = np.arange(len(left)) - np.searchsorted(left, left)
            found: dict[int, list[tuple[float, int]]] = {}
            for q, distance, other in zip(left[rank < k].tolist(), score[rank < k].tolist(),
                                          ids[to][right[rank < k]].tolist()):
                found.setdefault(q, []).append((distance, other))
            for q, new in found.items():
                best[low + q] = heapq.nsmallest(k, best[low + q] + new)
    return best


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of the distinct rows.  Rows of one id always share their tiles, so repeats meet here."""
    vectors = table["vector"].combine_chunks()
    ids, rows = table["id"].to_numpy(), vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)
    _, which, sizes = np.unique(ids, return_inverse=True, return_counts=True)
    keep, seen = np.ones(len(ids), bool), set()
    for i in np.flatnonzero(sizes[which] > 1).tolist():
        row = int(ids[i]), (rows[i] + 0.0).tobytes()  # makes a negative zero positive
        keep[i] = row not in seen
        seen.add(row)
    return (ids, rows) if keep.all() else (ids[keep], rows[keep])


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` from 1, ``key`` and ``score``, the Euclidean distance, of each query's ``k`` nearest rows."""
    rows = vectors.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{vector}`").alias("vector"),
                          is_query.alias("is_query")).where(usable(F.col("vector")))
    count, queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    across, down = (max(least, math.ceil(n / BLOCK_ROWS)) for n, least in ((count, LEAST_BLOCKS), (queries, 1)))
    size, number = F.size("vector").alias("size"), F.xxhash64("id")
    blocks = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    others = rows.select("id", "vector", size, F.pmod(number, F.lit(across)).cast("int").alias("column"),
                         blocks(down).alias("row"))
    asked = rows.where("is_query").select("id", "vector", size, F.pmod(number, F.lit(down)).cast("int").alias("row"),
                                          blocks(across).alias("column"))

    def tile(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int, float]] = []
        if len(left) and len(right):
            query_ids, matrix = _matrix(left)
            prints = [xxhash.xxh64_intdigest((row + 0.0).tobytes()) >> 1 for row in matrix]
            for query, asked_, best in zip(query_ids.tolist(), prints,
                                           nearest_in_block(query_ids, matrix, *_matrix(right), k)):
                found += ((query, asked_, other, distance) for distance, other in best)
        ids, prints, others_, scores = zip(*found) if found else ((), (), (), ())
        return pa.table({"query_id": pa.array(ids, pa.int64()), "_asked": pa.array(prints, pa.int64()), key: pa.array(others_, pa.int64()),
                         "score": pa.array(scores, pa.float64())})

    by = ["row", "column", "size"]
    found = asked.groupBy(*by).cogroup(others.groupBy(*by)).applyInArrow(
        tile, f"query_id bigint, _asked bigint, `{key}` bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id", "_asked").orderBy("score", key))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", key, "score")
