"""Exact nearest vectors by inner product with the threshold algorithm.

Vectors and queries are dealt into blocks, and every query block meets every vector
block once.  A block sorts its vectors by each dimension.  A query walks these lists
from the end that favours it, scores what it meets, and stops once the score of a
vector holding the best remaining value in every dimension is below its k-th result.
The blocks' results are then ranked for each query.

Defined results: vectors that are null, or hold a null or non-finite component, take
no part; a shorter vector counts as 0 in the missing dimensions; ties go to the smaller
id; rows that repeat an id count once, with the smallest of their vectors; an empty table
gives no rows; other columns are ignored.  Scores must fit a 64-bit integer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabclass.session import table_path

VECTOR_BLOCK = 16_384
QUERY_BLOCK = 1_024
#: Rows that a query reads from every list before the bound is checked first.
FIRST_DEPTH = 8

FOUND = "query_id bigint, vec_id bigint, score bigint"


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    out = np.zeros((len(column), width), dtype=np.int64)
    for row, value in zip(out, column.to_numpy(zero_copy_only=False)):
        row[:len(value)] = value
    return out


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to smaller ids."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= least)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))][:k]


def threshold_search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                     k: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Per query: its id and the ids and scores of its k best vectors other than itself."""
    n, width = vectors.shape
    largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(1, width)
    number = np.float64 if largest < 2**53 else np.int64  # both are exact; floats use the faster product
    x, q = vectors.astype(number), queries.astype(number)
    order = np.argsort(x, axis=0, kind="stable")
    ranked = np.take_along_axis(x, order, axis=0)
    up, down = np.maximum(q, 0), np.minimum(q, 0)
    found: list[tuple[int, np.ndarray, np.ndarray]] = []
    open_, depth = np.arange(len(q)), min(n, FIRST_DEPTH)
    while len(open_):
        # No vector below this depth in all lists can score more than the bound.
        bound = up[open_] @ ranked[n - depth] + down[open_] @ ranked[depth - 1]
        whole = depth * width >= n  # the lists have met about every vector: score all in one product
        scores = q[open_] @ x.T if whole else None
        still = []
        for i, row in enumerate(open_):
            if whole:
                met, own = np.arange(n), scores[i]
            else:
                met = np.unique(np.concatenate([order[n - depth:, queries[row] > 0].ravel(),
                                                order[:depth, queries[row] < 0].ravel()]))
                own = x[met] @ q[row]
            other = ids[met] != query_ids[row]
            met, own = met[other], own[other]
            best = _best(own, ids[met], k)
            if whole or len(best) == k and own[best[-1]] > bound[i]:
                found.append((int(query_ids[row]), ids[met[best]], own[best].astype(np.int64)))
            else:
                still.append(row)
        open_, depth = np.array(still, dtype=np.int64), min(n, depth * 8)
    return found


def _one_row_per_id(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors and ids; all rows of an id are in the same block."""
    vectors, ids = _matrix(table["vector"], width), table["vec_id"].to_numpy()
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*vectors.T[::-1], ids))
        vectors, ids = vectors[order], ids[order]
        first = np.diff(ids, prepend=ids[0] - 1) != 0
        vectors, ids = vectors[first], ids[first]
    return vectors, ids


def _search_block(k: int):
    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        parts = []
        if len(queries) and len(vectors):
            width = max(max(len(v) for v in t["vector"]) for t in (queries, vectors))
            parts = threshold_search(*_one_row_per_id(queries, width), *_one_row_per_id(vectors, width), k)
        joined = lambda arrays: pa.array(np.concatenate([*arrays, np.zeros(0, np.int64)]).astype(np.int64))
        return pa.table({"query_id": joined([np.full(len(i), q) for q, i, _ in parts]),
                         "vec_id": joined([i for _, i, _ in parts]), "score": joined([s for _, _, s in parts])})

    return search


def nearest_by_product(vectors: DataFrame, is_query, k: int) -> DataFrame:
    """Per query its ``k`` best of all other rows; vectors: vec_id and an array ``vector`` of integers."""
    rows = vectors.count()
    vector_blocks, query_blocks = -(-rows // VECTOR_BLOCK) or 1, -(-vectors.where(is_query).count() // QUERY_BLOCK) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    asked = vectors.where(is_query).select("vec_id", "vector", own(query_blocks).alias("q"), every(vector_blocks).alias("v"))
    held = vectors.select("vec_id", "vector", own(vector_blocks).alias("v"), every(query_blocks).alias("q"))
    found = (asked.groupBy("q", "v").cogroup(held.groupBy("q", "v")).applyInArrow(_search_block(k), FOUND))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def integer_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and ``vector``: floor(scale * x) of each component, for rows whose components are all finite."""
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
            .select("vec_id", F.transform(value, lambda x: F.floor(x * scale)).alias("vector")))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest of all embeddings for every embedding whose id is divisible by 50."""
    vectors = integer_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))
    return nearest_by_product(vectors, F.col("vec_id") % 50 == 0, 5)
