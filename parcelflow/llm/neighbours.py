"""Exact nearest neighbours by inner product, as a join of blocks of vectors.

Vectors are reduced to 8-bit integers with one scale each.  The product of two
blocks of integers gives every pair's inner product up to a known error; only
pairs that may still be among a query's best are computed again from the
original vectors in double precision.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

#: Vectors in a block, on average.
BLOCK = 8192
#: Rows of a product tile; bounds a task's memory beside the two blocks.
TILE = 512


def quantise(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """8-bit values, as floats that hold them exactly, and the scale of each row."""
    scale = np.abs(x).max(axis=1) / 127
    return np.rint(x / scale[:, None]).astype(np.int8), scale


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query row, id, score)`` of each query's ``count`` best in a block, the query's own id left out."""
    small, scale = quantise(vectors)
    small_q, scale_q = quantise(queries)
    right = small.astype(np.float32).T
    # |xy - x'y'| <= |x - x'| |y| + |x'| |y - y'|, by lengths of the vectors and their rounding errors
    off = np.linalg.norm(vectors - small * scale[:, None], axis=1)
    long = np.linalg.norm(vectors, axis=1)
    off_q = np.linalg.norm(queries - small_q * scale_q[:, None], axis=1)
    long_q = np.linalg.norm(small_q * scale_q[:, None], axis=1)
    rows, found, scores = [], [], []
    for start in range(0, len(queries), TILE):
        part = slice(start, start + TILE)
        near = (small_q[part].astype(np.float32) @ right) * scale_q[part, None] * scale
        error = (off_q[part, None] * long + long_q[part, None] * off) * (1 + 1e-6) + 1e-12 * long * long_q[part, None]
        own = query_ids[part, None] == ids
        least = np.where(own, -np.inf, near - error)
        k = min(count, len(ids)) - 1
        sure = -np.partition(-least, k, axis=1)[:, k]
        r, c = np.nonzero((near + error >= sure[:, None]) & ~own)
        exact = (queries[start + r] * vectors[c]).sum(axis=1)
        for row in np.split(np.arange(len(r)), np.searchsorted(r, np.arange(1, len(near)))):
            top = heapq.nsmallest(count, zip(-exact[row], ids[c[row]], row))
            rows += [start + r[i] for *_, i in top]
            found += [i for _, i, _ in top]
            scores += [-s for s, *_ in top]
    return np.array(rows, np.int64), np.array(found, np.int64), np.array(scores, np.float64)


def nearest(vectors: DataFrame, is_query: str, count: int = 20) -> DataFrame:
    """Each query's nearest other vectors by inner product.

    Takes ``vec_id, embedding``; ``is_query`` is an SQL condition on ``vec_id``.
    Returns ``query_id, rank, vec_id, score``, ranked from 1, ties by smaller id.
    Null, empty and zero vectors and those with null or non-finite components
    take no part; only vectors of equal length are compared.  Rows that repeat an
    id with the same vector count once.  Every query meets every block: the result
    is exact, and the work is the number of queries times that of vectors.
    """
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        "vec_id is not null and size(embedding) > 0 and exists(embedding, x -> x != 0)"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) != double('infinity'))").distinct()
    total = usable.count()
    blocks, query_blocks = -(-total // BLOCK) or 1, -(-usable.where(is_query).count() // BLOCK) or 1
    place = usable.withColumn("width", F.size("embedding"))
    cells = "explode(sequence(0, {} - 1))"
    left = place.where(is_query).selectExpr(
        "vec_id", "embedding", "width", f"int(pmod(xxhash64(vec_id), {query_blocks})) as part", cells.format(blocks) + " as block")
    right = place.selectExpr(
        "vec_id", "embedding", "width", f"int(pmod(xxhash64(vec_id), {blocks})) as block", cells.format(query_blocks) + " as part")

    def join(queries: pa.Table, others: pa.Table) -> pa.Table:
        if not queries.num_rows or not others.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        ids = [t["vec_id"].to_numpy() for t in (queries, others)]
        x, y = (t["embedding"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1) for t in (queries, others))
        rows, found, scores = best_in_block(ids[0], x, ids[1], y, count)
        return pa.table({"query_id": ids[0][rows], "vec_id": found, "score": scores})

    keys = ["part", "block", "width"]
    best = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(join, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
