"""Exact top-k inner products by Fagin's threshold algorithm.

Vectors are dealt into blocks.  In each block every dimension has its own sorted list.
A query walks down all lists at once, scores the vectors it meets, and stops when even a
vector with the current value in every list could not beat its k-th best score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import checkpointed

BLOCK_VECTORS = 8_192
BLOCK_QUERIES = 1_024
#: list entries that a query reads before it first compares its bound
FIRST_DEPTH = 64


def block_top_k(
    vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int
) -> tuple[list, list, list]:
    """Columns query, id and score of each query's ``k`` best vectors of one block.

    Ties go to the smaller id, and vectors with the query's own id are left out.  An id that
    several vectors share is found once, by the best of them.
    """
    largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0))
    if largest * vectors.shape[1] < 2**53:  # exact, and faster than integers
        vectors, queries = vectors.astype(np.float64), queries.astype(np.float64)
    lists = np.argsort(vectors, axis=0)
    n, dimensions = vectors.shape
    every = np.arange(dimensions)
    shared = len(np.unique(ids)) < n
    found: tuple[list, list, list] = ([], [], [])
    for query, own in zip(queries, query_ids, strict=True):
        rising = query < 0
        seen = ids == own
        best, scores = np.empty(0, np.int64), np.empty(0, vectors.dtype)
        start, depth = 0, min(FIRST_DEPTH, n)
        while True:
            near = np.concatenate([lists[start:depth, rising].ravel(), lists[n - depth : n - start, ~rising].ravel()])
            fresh = np.zeros(n, bool)
            fresh[near] = True
            fresh = np.flatnonzero(fresh & ~seen)
            seen[fresh] = True
            best, scores = np.concatenate([best, fresh]), np.concatenate([scores, vectors[fresh] @ query])
            order = np.lexsort((ids[best], -scores))
            if shared:
                order = order[np.sort(np.unique(ids[best[order]], return_index=True)[1])]
            order = order[:k]
            best, scores = best[order], scores[order]
            if depth == n:
                break
            edge = np.where(rising, depth - 1, n - depth)
            bound = query @ vectors[lists[edge, every], every]
            if len(best) == k and scores[-1] > bound:
                break
            start, depth = depth, min(2 * depth, n)
        found[0].extend([own] * len(best))
        found[1].extend(ids[best].tolist())
        found[2].extend(scores.astype(np.int64).tolist())
    return found


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` best ``vectors`` for each of the ``queries``.

    Both tables have ``id`` (long) and ``vector`` (array of long).  A query is compared with
    the vectors of its own length, except those with its id, and has fewer rows if there are
    fewer.  Rows with a null id or vector, or with a null in it, take no part.  Rows of equal
    id count as one, in both tables: a pair of ids has the best score of all their vectors.
    """
    usable = F.col("id").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    vectors = checkpointed(vectors.select("id", "vector").where(usable))
    queries = checkpointed(queries.select("id", "vector").where(usable))
    blocks = vectors.count() // BLOCK_VECTORS + 1
    groups = queries.count() // BLOCK_QUERIES + 1

    def dealt(rows: DataFrame, own: int, others: int, asks: bool) -> DataFrame:
        mine = F.pmod(F.xxhash64("id"), F.lit(own))
        return rows.select(
            (F.lit(0) if asks else mine).cast("long").alias("block"),
            (mine if asks else F.lit(0)).cast("long").alias("queries"),
            F.size("vector").alias("length"),
            F.lit(asks).alias("asks"),
            "id",
            "vector",
        ).withColumn("queries" if not asks else "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    def search(table: pa.Table) -> pa.Table:
        flat = table["vector"].combine_chunks()
        matrix = flat.flatten().to_numpy().reshape(table.num_rows, -1)
        ids, asks = table["id"].to_numpy(), table["asks"].to_numpy(zero_copy_only=False)
        found = ([], [], [])
        if matrix.shape[1] and asks.any() and not asks.all():
            found = block_top_k(matrix[~asks], ids[~asks], matrix[asks], ids[asks], k)
        return pa.table([pa.array(c, pa.int64()) for c in found], names=["query_id", "id", "score"])

    pairs = dealt(vectors, blocks, groups, False).unionByName(dealt(queries, groups, blocks, True))
    found = pairs.groupBy("block", "queries", "length").applyInArrow(
        search, "query_id long, id long, score long"
    )
    # a repeated query finds its vectors once for each of its rows
    found = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")
