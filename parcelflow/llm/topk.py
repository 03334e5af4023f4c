"""Exact nearest vectors by inner product with the threshold algorithm.

Vectors are dealt into blocks.  In a block every dimension has a list of its vectors sorted
by that component.  For a query the lists are read from their best end, all to the same
depth; each vector met is scored in full, and reading stops once the sum of the components
reached at this depth, weighted by the query, falls below the k-th best score, as no vector
still unseen can do better.  The best k of each block then meet in the final ranking.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 16_384  # vectors, and queries, that meet in one task
FIRST_DEPTH = 32


def _best(vectors: np.ndarray, ids: np.ndarray, order: np.ndarray, query: np.ndarray, own: int, k: int):
    """Row numbers and scores of the k best vectors for one query, ties to the smaller id."""
    rows, dims = order.shape
    used = np.flatnonzero(query)
    seen = np.zeros(rows, bool)
    found, scores, read, depth = np.zeros(0, np.int64), np.zeros(0, vectors.dtype), 0, min(FIRST_DEPTH, rows)
    while True:
        up, down = used[query[used] > 0], used[query[used] < 0]
        new = np.concatenate([order[rows - depth : rows - read, up].ravel(), order[read:depth, down].ravel()])
        if depth == rows:
            new = np.arange(rows)  # also where the query is all zeros and so has no list
        fresh = np.zeros(rows, bool)
        fresh[new] = True
        new = np.flatnonzero(fresh & ~seen)
        seen[new] = True
        new = new[ids[new] != own]
        found, scores = np.concatenate([found, new]), np.concatenate([scores, vectors[new] @ query])
        best = np.lexsort((ids[found], -scores))[:k]
        found, scores = found[best], scores[best]
        if depth == rows:
            return found, scores
        reached = (vectors[order[rows - depth, up], up] @ query[up]) + (vectors[order[depth - 1, down], down] @ query[down])
        if len(found) == k and scores[-1] > reached:
            return found, scores
        read, depth = depth, min(2 * depth, rows)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _search(queries: pa.Table, block: pa.Table, k: int) -> pa.Table:
    out = [[], [], []]
    if queries.num_rows and block.num_rows:
        vectors, asked = _matrix(block["vector"]), _matrix(queries["vector"])
        largest = max(float(np.abs(vectors).max(initial=0)), float(np.abs(asked).max(initial=0)))
        if largest**2 * vectors.shape[1] < 2**53:  # exact in doubles, which multiply faster
            vectors, asked = vectors.astype(float), asked.astype(float)
        ids, order = block["vec_id"].to_numpy(), np.argsort(vectors, axis=0, kind="stable").astype(np.int32)
        for own, query in zip(queries["vec_id"].to_pylist(), asked):
            found, scores = _best(vectors, ids, order, query, own, k)
            for column, values in zip(out, (np.full(len(found), own), ids[found], scores.astype(np.int64))):
                column.append(values)
    return pa.table({name: np.concatenate([np.zeros(0, np.int64), *values])
                     for name, values in zip(("query_id", "vec_id", "score"), out)})


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k best other vectors of each query vector.

    ``vectors`` has ``vec_id, embedding``; each component x counts as floor(scale * x), so
    scores are whole numbers and exact.  Equal scores rank by the smaller vec_id.  Vectors
    that are null or hold a null or non-finite component take no part; vectors of different
    lengths are not compared; of rows that share a vec_id one counts (the least vector).
    Other columns are ignored.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL").where(sound)
            .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("embedding"))
            .select("vec_id", whole.alias("vector"), F.size("embedding").alias("length")))
    queries = rows.where(is_query)
    sizes = rows.agg(F.count(F.lit(1)), F.count(F.when(is_query, 1))).first()
    blocks, query_blocks = (max(1, -(-n // BLOCK)) for n in sizes)

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1)))))

    keys = ["length", "block", "query_block"]
    found = (dealt(queries, "query_block", query_blocks, "block", blocks).groupBy(*keys)
             .cogroup(dealt(rows, "block", blocks, "query_block", query_blocks).groupBy(*keys))
             .applyInArrow(partial(_search, k=k), "query_id long, vec_id long, score long"))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
