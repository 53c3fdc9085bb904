"""Exact top-k inner products by reading sorted lists, without random access.

Each dimension is a list of the vectors by their value there. A query reads every list from its
better end, so what it has read bounds the score of each vector from both sides: unread values lie
between the last one read and the end of the list. Once no vector outside the best can still reach
the k-th lower bound, only the scores of those that can are worked out. Queries and vectors meet in
blocks, in which all queries read on together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.session import stage

VECTORS_PER_BLOCK, QUERIES_PER_BLOCK = 2048, 512


def _packed(rows: DataFrame, blocks: int) -> DataFrame:
    """One row per block: its ids and its integer vectors, by length of vector."""
    def pack(table: pa.Table) -> pa.Table:
        values = table.column("vector").combine_chunks()
        return pa.table({"block": table.column("block")[:1], "size": table.column("size")[:1],
                         "ids": [table.column("id").to_numpy().tobytes()], "vectors": [values.flatten().to_numpy().tobytes()]},
                        schema=pa.schema([("block", pa.int64()), ("size", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary())]))

    keyed = rows.select("id", "vector", F.size("vector").alias("size"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
    return stage(keyed.groupBy("block", "size").applyInArrow(pack, "block long, size int, ids binary, vectors binary"), "blocks")


def best_in_block(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query, rows, scores) of the ``k`` highest scores, ties to smaller ids; ``own`` marks pairs to leave out."""
    n = len(vectors)
    exact = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * vectors.shape[1] < 1 << 53
    kind = float if exact else np.int64  # doubles hold these sums exactly, and multiply faster
    lists = np.sort(vectors, axis=0)
    rank = np.empty(vectors.shape, np.int64)
    np.put_along_axis(rank, np.argsort(vectors, axis=0, kind="stable"), np.arange(n)[:, None], 0)
    up, down = np.maximum(queries, 0).astype(kind), np.minimum(queries, 0).astype(kind)
    open_, none = np.arange(len(queries)), np.iinfo(np.int64).min // 2
    for depth in sorted({max(1, n // 4), max(1, n // 2), n}):
        high, low = rank >= n - depth, rank < depth

        def bound(from_top: np.ndarray, from_end: np.ndarray) -> np.ndarray:
            scores = (up[open_] @ np.where(high, vectors, from_top).T.astype(kind)
                      + down[open_] @ np.where(low, vectors, from_end).T.astype(kind))
            scores[own[open_]] = none
            return scores

        most = bound(lists[n - depth], lists[depth - 1])
        least = bound(lists[0], lists[-1]) if depth < n else most
        bar = np.partition(least, -min(k, n), axis=1)[:, -min(k, n)]
        reach = most >= bar[:, None]
        done = (reach.sum(1) <= 8 * k) | (depth == n)
        for q, can in zip(open_[done], reach[done]):
            rows = np.flatnonzero(can & ~own[q])
            scores = vectors[rows] @ queries[q]
            best = np.lexsort((ids[rows], -scores))[:k]
            yield q, rows[best], scores[best]
        open_ = open_[~done]
        if not len(open_):
            return


def top_scores(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id",
               vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the ``k`` other rows with the highest scores.

    The score is the integer inner product of the vectors ``floor(scale * x)``; ties go to the
    smaller id, and a query has fewer rows if there are fewer others. Vectors that are null, empty or
    hold null or non-finite components take no part; vectors of different lengths have no score.
    Scores must fit in 64 bits.
    """
    values = F.transform(vector_col, lambda x: x.cast("double"))
    sound = F.coalesce(F.size(vector_col) > 0, F.lit(False)) & F.forall(
        values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.withColumn("_query", is_query).where(sound & F.col(id_col).isNotNull())
            .select(F.col(id_col).cast("long").alias("id"), "_query",
                    F.transform(values, lambda x: F.floor(x * scale)).alias("vector")))
    total = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if("_query").alias("queries")).first()
    blocks, query_blocks = total["rows"] // VECTORS_PER_BLOCK + 1, total["queries"] // QUERIES_PER_BLOCK + 1

    left = _packed(rows, blocks).drop("block")
    right = _packed(rows.where("_query"), query_blocks).select(
        "size", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = (np.frombuffer(row[c], np.int64) for c in ("ids", "query_ids"))
                points, queries = (np.frombuffer(row[c], np.int64).reshape(-1, row["size"]) for c in ("vectors", "queries"))
                found = best_in_block(queries, points, query_ids[:, None] == ids, ids, k)
                parts = [(np.full(len(r), query_ids[q]), ids[r], s) for q, r, s in found]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*parts)],
                                                 ["query_id", "vec_id", "score"])

    # every block meets every block of queries; tasks read both from the written tables, so no process holds all of either
    met = left.join(right.hint("shuffle_replicate_nl"), "size")
    found = met.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
