"""Exact search for the vectors with the highest inner product, by MaxScore.

Each component of a query is a term whose weight in a score is bounded: by the query's
component times the largest, or smallest, one among the vectors at hand. Once a query has k
scores, the terms with the smallest bounds can't lift a vector into the top k by themselves.
These are non-essential: scores are first summed over the essential terms, for many queries
at once, and only the few vectors that could still enter the top k are probed for the rest.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCALE = 256
QUERIES_AT_ONCE = 65_536  # sent to every task together; more queries take more passes over the vectors
GROUP = 1024  # queries scored together
VECTORS_AT_ONCE = 4096
NON_ESSENTIAL_SHARE = 0.3  # of the score to beat, which the non-essential terms' bounds may add up to
EXACT = 2**53  # whole numbers below this are exact as doubles
NO_SCORE = -np.inf
RESULT = pa.schema({"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()})


def whole_vectors(ids: pa.Array, vectors: pa.Array, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids and matrix of the usable vectors, each component x as floor(256 * x).

    Vectors that are null or hold a null, infinite or undefined component are left
    out. Shorter vectors end in zeros; `width` cuts off or adds columns.
    """
    lengths = np.asarray(vectors.value_lengths().fill_null(0), np.int64)
    values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    columns = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    usable = np.asarray(vectors.is_valid()) & np.asarray(ids.is_valid())
    usable[rows[~np.isfinite(values)]] = False
    width = int(lengths.max(initial=0)) if width is None else width
    matrix = np.zeros((len(lengths), width))
    inside = columns < width
    matrix[rows[inside], columns[inside]] = values[inside]
    return ids.fill_null(0).to_numpy()[usable].astype(np.int64), np.floor(SCALE * matrix[usable])


def best(k: int, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Positions of each query's k highest scores, ties to the smaller id."""
    order = np.lexsort((ids, -scores, queries))
    starts = np.flatnonzero(np.r_[True, np.diff(queries[order]) != 0][: len(order)])
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return order[place < k]


class TopScores:
    """The k best vectors seen so far for each query of a group."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.found = [np.zeros(0, np.int64) for _ in range(3)]  # query number, vector id, score
        self.to_beat = np.full(len(ids), NO_SCORE)

    def bounds(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(essential terms, what the others add at most) per query, for vectors within low and high."""
        most = np.maximum(np.maximum(self.queries * low, self.queries * high), 0)
        order = np.argsort(most, axis=1)
        sums = np.cumsum(np.take_along_axis(most, order, 1), axis=1)
        spare = np.where(self.to_beat > 0, self.to_beat, 0) * NON_ESSENTIAL_SHARE
        optional = np.zeros(most.shape, bool)
        np.put_along_axis(optional, order, sums < spare[:, None], 1)
        return ~optional, np.where(optional, most, 0).sum(1)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Score vectors against all queries and keep the best."""
        low, high = vectors.min(0), vectors.max(0)
        largest = np.abs(self.queries) @ np.maximum(np.abs(low), np.abs(high))
        if largest.max(initial=0) >= EXACT:
            raise ValueError("inner products beyond 2^53 can't be computed exactly")
        essential, rest = self.bounds(low, high)
        partial = (self.queries * essential) @ vectors.T
        query, row = np.nonzero(partial + rest[:, None] >= self.to_beat[:, None])
        other = self.ids[query] != ids[row]
        query, row = query[other], row[other]
        scores = partial[query, row]
        optional = ~essential.all(1)[query]  # only these queries have terms left to probe
        remaining = self.queries * ~essential
        for part in np.array_split(np.flatnonzero(optional), 1 + optional.sum() // 100_000):
            scores[part] += np.einsum("ij,ij->i", remaining[query[part]], vectors[row[part]])
        competitive = scores >= self.to_beat[query]
        new = (query[competitive], ids[row[competitive]], scores[competitive].astype(np.int64))
        together = [np.concatenate(pair) for pair in zip(self.found, new)]
        kept = best(self.k, *together)
        self.found = [column[kept] for column in together]
        last = np.flatnonzero(np.bincount(self.found[0], minlength=len(self.ids)) == self.k)
        worst = np.full(len(self.ids), np.inf)
        np.minimum.at(worst, self.found[0], self.found[2])
        self.to_beat[last] = worst[last]

    def table(self) -> pa.RecordBatch:
        query, ids, scores = self.found
        return pa.RecordBatch.from_arrays([pa.array(self.ids[query]), pa.array(ids), pa.array(scores)], schema=RESULT)


def _search_shard(queries, k: int):
    """A function that finds each query's best vectors among a task's vectors."""

    def search(batches):
        ids, matrix = queries.value
        groups = [TopScores(ids[at : at + GROUP], matrix[at : at + GROUP], k) for at in range(0, len(ids), GROUP)]
        for batch in batches:
            for at in range(0, batch.num_rows, VECTORS_AT_ONCE):
                part = batch.slice(at, VECTORS_AT_ONCE)
                some, vectors = whole_vectors(part.column(0), part.column(1), matrix.shape[1])
                if len(some):
                    for group in groups:
                        group.add(some, vectors)
        for group in groups:
            yield group.table()

    return search


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The k vectors with the highest inner product with each query: query_id, rank (from 1), vec_id, score.

    `vectors` has vec_id and embedding (an array of numbers); is_query picks the
    queries among them, and all other rows are candidates. A score is the inner product of
    the components as floor(256 * x), exact; equal scores go to the smaller vec_id. Rows without
    vec_id, null vectors and vectors with a null, infinite or undefined component
    take no part. Where lengths differ, missing components count as zero. A row never
    matches its own id. Of repeated rows with one id each is a candidate, and one is the
    query. An empty table gives no rows.

    Vectors stay where they are: each task keeps only its best k for each query, and
    those are merged. Queries reach the tasks in blocks of limited size.
    """
    spark = vectors.sparkSession
    pairs = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").alias("embedding"))
    queries = vectors.where(is_query & F.col("vec_id").isNotNull()).select(pairs.columns).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    passes = math.ceil(queries.count() / QUERIES_AT_ONCE)
    found = None
    for number in range(passes):
        block = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == number).toArrow().combine_chunks()
        columns = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in block.columns]
        sent = spark.sparkContext.broadcast(whole_vectors(*columns))
        part = pairs.mapInArrow(_search_shard(sent, k), "query_id bigint, vec_id bigint, score bigint")
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = spark.createDataFrame([], "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five best matches of every fiftieth vector of the embeddings table."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return nearest(vectors, F.col("vec_id") % 50 == 0)
