"""Exact top-k search by inner product, with bounds from segment statistics.

Vectors are cut into segments. The mean and the deviation of each segment bound
an inner product from above, as they bound a distance from below. Few long
segments are tried first, then shorter ones; only pairs that no bound excludes
are computed in full. Queries and candidates meet block by block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trialrecon.sources.tables import read_table

SCALE = 64
TOP = 20
QUERY_EVERY = 20
SEGMENTS = (1, 4, 16)
#: Queries and candidates that meet in one task, and candidates that are tried at a time there.
QUERY_BLOCK, CANDIDATE_BLOCK, TILE = 2048, 1 << 16, 1024


def _statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment, scaled so that a dot product of two rows bounds the vectors' own."""
    parts = np.array_split(vectors, segments, axis=1)
    sums = np.stack([p.sum(1) / np.sqrt(p.shape[1]) for p in parts], 1)
    spread = np.stack([np.sqrt(np.maximum((p * p).sum(1) - s * s, 0)) for p, s in zip(parts, sums.T, strict=True)], 1)
    return np.hstack([sums, spread])


def _best(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, top: int) -> np.ndarray:
    """Places of each row's ``top`` highest scores, ties to smaller ids."""
    order = np.lexsort((ids, -scores, rows))
    rows = rows[order]
    return order[np.arange(len(rows)) - np.searchsorted(rows, rows) < top]


def block_top(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, top: int) -> tuple[np.ndarray, ...]:
    """Rows (query index, vector index, score) that hold each query's best ``top`` of this block, ties to smaller ids.

    Long vectors come first, as they score high. The lowest score among a query's best
    so far is the floor that the bounds of later candidates must reach, coarse ones
    first; candidates that no query is open to are dropped on the way.
    """
    q, v = queries.astype(float), vectors.astype(float)
    levels = [(_statistics(q, n), _statistics(v, n)) for n in SEGMENTS if n <= q.shape[1]]
    order = np.argsort(-(v * v).sum(1), kind="stable")
    floor = np.full(len(q), -np.inf)
    rows, places, scores = np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    for at in range(0, len(order), TILE):
        tile = order[at : at + TILE]
        for of_queries, of_vectors in levels if at else []:
            reach = floor - 1e-6 * (1 + np.abs(floor))
            tile = tile[(of_queries @ of_vectors[tile].T >= reach[:, None]).any(0)]
        exact = q @ v[tile].T
        exact[query_ids[:, None] == ids[tile]] = -np.inf
        if not at and len(tile) > top:
            floor = np.partition(exact, len(tile) - top, axis=1)[:, len(tile) - top]
        i, j = np.nonzero((exact >= floor[:, None]) & (exact > -np.inf))
        rows, places, scores = np.append(rows, i), np.append(places, tile[j]), np.append(scores, exact[i, j])
        best = _best(rows, ids[places], scores, top)
        rows, places, scores = rows[best], places[best], scores[best]
        last = np.searchsorted(rows, np.arange(len(q)), "right") - 1
        full = np.bincount(rows, minlength=len(q)) == top
        floor[full] = scores[last[full]]
    return rows, places, scores.astype(np.int64)


def usable(vectors: DataFrame) -> DataFrame:
    """Vectors as integers floor(64 x); those that are null or hold null or non-finite components are left out."""
    good = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    )
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    return vectors.where(good & F.col("vec_id").isNotNull()).select("vec_id", whole.alias("v"))


def search(queries: DataFrame, vectors: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` vectors with the highest inner product for each query, its own row left out.

    Both inputs have ``vec_id`` and ``v``, arrays of integers; where one is shorter,
    the axes it lacks count as 0. No more than ``top`` rows for each query leave a task.
    Each row of a repeated candidate id takes part; a repeated query id is one query.
    """
    queries = queries.dropDuplicates(["vec_id"])
    query_blocks = queries.count() // QUERY_BLOCK + 1
    blocks = vectors.count() // CANDIDATE_BLOCK + 1

    def each(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = queries.select("vec_id", "v", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int").alias("q"), each(blocks).alias("c"))
    right = vectors.select("vec_id", "v", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("c"), each(query_blocks).alias("q"))

    def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
        lengths = pc.list_value_length(column).to_numpy()
        filled = np.zeros((len(column), width), np.int64)
        filled[np.arange(width) < lengths[:, None]] = pc.list_flatten(column).to_numpy()
        return filled

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not len(left) or not len(right):
            return pa.table({n: pa.array([], pa.int64()) for n in names})
        width = max(1, *[pc.max(pc.list_value_length(t["v"])).as_py() for t in (left, right)])
        q, v = matrix(left["v"], width), matrix(right["v"], width)
        qi, vi = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        rows, columns, scores = block_top(q, qi, v, vi, top)
        return pa.table([pa.array(qi[rows]), pa.array(vi[columns]), pa.array(scores)], names)

    found = left.groupBy("q", "c").cogroup(right.groupBy("q", "c")).applyInArrow(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all vectors."""
    vectors = usable(read_table(spark, tables_dir, "embeddings", "vec_id", "embedding"))
    return search(vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors)
