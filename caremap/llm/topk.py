"""Exact search for the highest inner products by the threshold algorithm.

Vectors are cut into blocks. Each block keeps, for every dimension, its rows in order of that
component. A search reads these lists from both ends, a stretch at a time, and scores each row it
meets. No row that is still unseen can score more than the best components at the reached depth
allow, so a query stops once that bound is below its k-th score. Blocks are searched in parallel
and their best rows merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

#: Rows in a block of candidates and in a block of queries, and the first stretch read of each list.
BLOCK_ROWS, QUERY_ROWS, FIRST_DEPTH = 8_192, 1_024, 32
SCALE = 64


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Integer vectors as doubles where every inner product is exact in them, else as integers."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _product_type(a: np.ndarray, b: np.ndarray) -> type:
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64


def search_block(
    queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int, first_depth: int = FIRST_DEPTH
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query position, row id and score of each query's k best rows other than itself.

    Ties go to smaller row ids.
    """
    kind = _product_type(queries, rows)
    queries, rows = queries.astype(kind), rows.astype(kind)
    order = np.argsort(rows, axis=0, kind="stable")
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    n, depth = len(rows), first_depth
    seen = np.zeros(n, dtype=bool)
    active = np.arange(len(queries))
    # Best rows so far of every query; a missing one has id -1.
    scores, ids = np.zeros((len(queries), 0), dtype=kind), np.zeros((len(queries), 0), dtype=np.int64)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    while len(active):
        depth = min(depth, n)
        met = np.zeros(n, dtype=bool)
        met[order[:depth].ravel()] = True
        met[order[n - depth :].ravel()] = True
        new = np.flatnonzero(met & ~seen)
        seen |= met
        scores = np.hstack([scores, queries[active] @ rows[new].T])
        ids = np.hstack([ids, np.broadcast_to(row_ids[new], (len(active), len(new)))])
        scores, ids = _keep_best(scores, ids, query_ids[active], k)
        if seen.all():
            done = np.ones(len(active), dtype=bool)
        else:
            highest, lowest = rows[order[n - depth], np.arange(rows.shape[1])], rows[order[depth - 1], np.arange(rows.shape[1])]
            bound = up[active] @ highest + down[active] @ lowest
            done = (ids >= 0).sum(axis=1) >= k
            done &= np.where(ids >= 0, scores, np.inf if kind != np.int64 else np.iinfo(np.int64).max).min(axis=1) > bound
        at, place = np.nonzero(done[:, None] & (ids >= 0))
        found.append((active[at], ids[at, place], scores[at, place].astype(np.int64)))
        active, scores, ids = active[~done], scores[~done], ids[~done]
        depth *= 4
    return tuple(np.concatenate(parts) for parts in zip(*found))


def _keep_best(scores: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best columns of every row by score, then smaller id, without the row's own id."""
    valid = (ids >= 0) & (ids != own[:, None])
    width = min(k, scores.shape[1])
    lowest = np.iinfo(np.int64).min if scores.dtype == np.int64 else -np.inf
    scores = np.where(valid, scores, lowest)
    kth = np.partition(scores, scores.shape[1] - width, axis=1)[:, scores.shape[1] - width] if width else np.zeros(len(scores))
    out_scores, out_ids = np.zeros((len(scores), k), dtype=scores.dtype), np.full((len(scores), k), -1, dtype=np.int64)
    row, column = np.nonzero(valid & (scores >= kth[:, None]))
    s, i = scores[row, column], ids[row, column]
    order = np.lexsort((i, -s, row))
    row, s, i = row[order], s[order], i[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    kept = place < k
    out_scores[row[kept], place[kept]], out_ids[row[kept], place[kept]] = s[kept], i[kept]
    return out_scores, out_ids


def scaled(vector: Column, scale: int = SCALE) -> Column:
    """floor(scale * x) of every component, or null if one is null or not finite."""
    x = F.transform(vector, lambda v: F.floor(v.cast("double") * scale))
    fine = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) < float("inf")))
    return F.when(fine & (F.size(vector) > 0), x)


def top_products(vectors: DataFrame, is_query: Column, k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The k highest inner products of every query with other rows: query_id, rank, vec_id, score.

    vectors holds vec_id and vector, an array of integers. Null or empty vectors take no part, and
    only vectors of the same length are compared. A row never meets rows of its own id; a repeated
    row is listed once for each repeat. Ties go to the smaller vec_id.

    Both sides are dealt into blocks by a hash of the id. Each pair of a query block and a candidate
    block is one task's work, so tasks stay the same size however many vectors there are.
    """
    rows = vectors.where("vec_id is not null and size(vector) > 0").select("vec_id", "vector", F.size("vector").alias("length"), is_query.alias("is_query"))
    counts = rows.agg(F.count("*").alias("n"), F.count_if("is_query").alias("q")).first()
    n_blocks, n_query_blocks = -(-counts.n // block_rows) or 1, -(-counts.q // QUERY_ROWS) or 1
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    candidates = rows.select("length", block(n_blocks).alias("block"), spread(n_query_blocks).alias("query_block"), F.lit(False).alias("query"), "vec_id", "vector")
    queries = rows.where("is_query").select("length", spread(n_blocks).alias("block"), block(n_query_blocks).alias("query_block"), F.lit(True).alias("query"), "vec_id", "vector")

    def search(table: pa.Table) -> pa.Table:
        side = table["query"].to_numpy()
        asked, held = table.filter(pa.array(side)), table.filter(pa.array(~side))
        names = ["query_id", "vec_id", "score"]
        if not len(asked) or not len(held):
            return pa.table([pa.array([], pa.int64())] * 3, names)
        query_ids = asked["vec_id"].to_numpy()
        at, ids, scores = search_block(_matrix(asked["vector"]), query_ids, _matrix(held["vector"]), held["vec_id"].to_numpy(), k)
        return pa.table([query_ids[at], ids, scores], names)

    best = candidates.unionByName(queries).groupBy("length", "block", "query_block").applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector of the folder."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", scaled(F.col("embedding")).alias("vector"))
    return top_products(vectors, F.col("vec_id") % 20 == 0, 20)
