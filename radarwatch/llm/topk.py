"""Exact top-k search by inner product over integer vectors, block by block.

Candidates are dealt into chunks, and inside a chunk into blocks of similar vectors. A block knows
the largest and smallest value of each dimension. Per query, these give the highest score the block
can hold: the sum of the dimension's best contributions. Each query reads its blocks from the
highest bound down and stops when the next bound is below its k-th score so far.

Every batch of queries meets every chunk once, as one bounded group; the best of each chunk are
merged per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from radarwatch.llm.common import keep, read_table

CHUNK = 16_384  # expected candidates in a chunk
BATCH = 4_096  # expected queries in a batch
BLOCK = 128
RESULT = "query_row long, query_id long, row long, vec_id long, score long"


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of equal width; missing last components are 0."""
    values = vectors.combine_chunks()
    sizes = np.diff(values.offsets.to_numpy())
    out = np.zeros((len(values), width))
    out[np.arange(width) < sizes[:, None]] = values.flatten().to_numpy()
    return out


def block_order(vectors: np.ndarray, size: int = BLOCK) -> np.ndarray:
    """An order that puts similar vectors next to each other: halves along the widest dimension."""
    order, todo = np.arange(len(vectors)), [(0, len(vectors))]
    while todo:
        start, end = todo.pop()
        if end - start > size:
            part = vectors[order[start:end]]
            middle = max(1, (end - start) // 2 // size) * size
            along = part[:, np.ptp(part, axis=0).argmax()]
            order[start:end] = order[start:end][np.argpartition(along, middle)]
            todo += [(start, start + middle), (start + middle, end)]
    return order


def best_in_chunk(queries: np.ndarray, query_rows: np.ndarray, vectors: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int,
                  size: int = BLOCK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query up to k best vectors other than its own row: (query index, vector index, score).

    Ties go to smaller ids, then rows. Scores are exact while they stay below 2**63.
    """
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * max(1, vectors.shape[1])
    kind = np.float64 if largest < 2 ** 53 else np.int64
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    order = block_order(vectors, size)
    starts = np.arange(0, len(order), size)
    high, low = (f.reduceat(vectors[order], starts, axis=0) for f in (np.maximum, np.minimum))
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    ranked = np.argsort(-bounds, axis=1, kind="stable")

    best = np.full((len(queries), k), -1)
    scores = np.full((len(queries), k), np.iinfo(np.int64).min)
    full_ids, full_rows = np.append(ids, np.iinfo(np.int64).max), np.append(rows, np.iinfo(np.int64).max)
    active = np.arange(len(queries))
    for turn in range(len(starts)):
        block = ranked[active, turn]
        kept = (best[active, -1] < 0) | (bounds[active, block] >= scores[active, -1])
        active, block = active[kept], block[kept]
        if not len(active):
            break
        for b in np.unique(block):
            q, members = active[block == b], order[starts[b]:starts[b] + size]
            found = np.rint(queries[q] @ vectors[members].T).astype(np.int64) if kind is np.float64 else queries[q] @ vectors[members].T
            own = rows[members] == query_rows[q][:, None]
            names = np.hstack([best[q], np.where(own, -1, members)])
            values = np.hstack([scores[q], np.where(own, np.iinfo(np.int64).min, found)])
            top = np.lexsort((full_rows[names], full_ids[names], -values.astype(np.float64) if kind is np.float64 else ~values, names < 0))[:, :k]
            best[q], scores[q] = np.take_along_axis(names, top, 1), np.take_along_axis(values, top, 1)
    query, place = np.nonzero(best >= 0)
    return query, best[query, place], scores[query, place]


def top_matches(vectors: DataFrame, is_query, k: int = 10) -> DataFrame:
    """The k vectors with the highest inner product for each query row, its own row left out.

    `vectors` has `vec_id` and `vector` (array of whole numbers); `is_query` is a condition on its
    columns. Gives query_id, rank, vec_id, score; ties go to the smaller vec_id. Repeated ids are
    separate rows, each with matches of its own. Vectors of different lengths count as filled up
    with zeros.
    """
    rows = keep(vectors.select(F.monotonically_increasing_id().alias("row"), "vec_id", "vector", is_query.alias("is_query")), "vectors")
    n, n_queries, width = rows.agg(F.count("*"), F.count_if("is_query"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    chunks, batches = -(-n // CHUNK) or 1, -(-n_queries // BATCH) or 1
    dealt = lambda count: F.pmod(F.xxhash64("row"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    candidates = rows.select("row", "vec_id", "vector", dealt(chunks).alias("chunk"), every(batches).alias("batch"))
    queries = rows.where("is_query").select("row", "vec_id", "vector", dealt(batches).alias("batch"), every(chunks).alias("chunk"))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        ids, names = held["vec_id"].to_numpy(), held["row"].to_numpy()
        asked_rows, asked_ids = asked["row"].to_numpy(), asked["vec_id"].to_numpy()
        q, v, score = (best_in_chunk(_matrix(asked["vector"], width), asked_rows, _matrix(held["vector"], width), names, ids, k)
                       if len(ids) and len(asked_ids) else [np.empty(0, np.int64)] * 3)
        return pa.table({"query_row": asked_rows[q], "query_id": asked_ids[q], "row": names[v], "vec_id": ids[v], "score": score})

    found = queries.groupBy("chunk", "batch").cogroup(candidates.groupBy("chunk", "batch")).applyInArrow(search, RESULT)
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 10 best matches of every hundredth embedding among all others.

    Components become whole 1024ths. Rows without an id and vectors that are null or hold null,
    infinite or undefined components take no part.
    """
    value = lambda x: x.cast("double")
    sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(value(x)) < float("inf"))
    table = read_table(spark, root, "embeddings").where(F.col("vec_id").isNotNull() & F.forall("embedding", sound))
    whole = table.select(F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(value(x) * 1024).cast("double")).alias("vector"))
    return top_matches(whole, F.col("vec_id") % 100 == 0)
