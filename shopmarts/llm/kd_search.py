"""Exact top-k search by inner product with KD-trees.

Rows are dealt to shards of about the same size. A shard splits its vectors at the
median of the widest dimension until a leaf holds a few hundred, and keeps the tight
box around each leaf. The largest inner product that a query can reach inside a box is
known from the box alone, so a query visits leaves from the best bound down and stops
when no bound reaches its k-th score so far.

Shards work on blocks of queries. First each query looks at its best leaf in every
shard, and the k best scores from there are joined. The k-th of them is carried into
the full search of all shards, so most leaves are never opened. Scores are whole
numbers, and a bound equal to the k-th score is still followed, so ties are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shopmarts.sources.store import materialize

SHARD_ROWS, QUERY_ROWS, LEAF_ROWS = 8192, 4096, 256
SCALE = 64


def leaves(vectors: np.ndarray, rows: np.ndarray, most: int = LEAF_ROWS) -> Iterator[np.ndarray]:
    """Row numbers of each leaf of the tree."""
    if len(rows) <= most:
        yield rows
        return
    part = vectors[rows]
    widest = int(np.argmax(part.max(axis=0) - part.min(axis=0)))
    order = np.argpartition(part[:, widest], len(rows) // 2)
    yield from leaves(vectors, rows[order[: len(rows) // 2]], most)
    yield from leaves(vectors, rows[order[len(rows) // 2 :]], most)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Per row, the places of the k highest scores, ties to the smaller id."""
    order = np.lexsort((np.broadcast_to(ids, scores.shape), -scores), axis=1)
    return order[:, :k]


def search_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int, first_only: bool) -> pd.DataFrame:
    """The k best rows of one shard for each query, leaving out those below the query's `floor`.

    Numbers are whole and small enough to be exact as doubles. With `first_only` each query opens its best leaf alone.
    """
    parts = list(leaves(vectors, np.arange(len(ids))))
    low = np.array([vectors[p].min(axis=0) for p in parts])
    high = np.array([vectors[p].max(axis=0) for p in parts])
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    visits = np.argsort(-bounds, axis=1)
    found_scores = np.full((len(queries), k), -np.inf)
    found_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    floor = floor.astype(float)
    active = np.arange(len(queries))
    for turn in range(1 if first_only else len(parts)):
        leaf = visits[active, turn]
        active = active[bounds[active, leaf] >= floor[active]]
        if not len(active):
            break
        leaf = visits[active, turn]
        for part in np.unique(leaf):  # the queries that open the same leaf do it together
            asking, rows = active[leaf == part], parts[part]
            scores = queries[asking] @ vectors[rows].T
            scores[ids[rows] == query_ids[asking][:, None]] = -np.inf
            scores[scores < floor[asking][:, None]] = -np.inf
            scores = np.hstack([found_scores[asking], scores])
            candidates = np.hstack([found_ids[asking], np.broadcast_to(ids[rows], (len(asking), len(rows)))])
            best = _best(scores, candidates, k)
            found_scores[asking] = np.take_along_axis(scores, best, axis=1)
            found_ids[asking] = np.take_along_axis(candidates, best, axis=1)
        floor[active] = np.maximum(floor[active], found_scores[active, -1])
    query, place = np.nonzero(np.isfinite(found_scores))
    return pd.DataFrame({"query_id": query_ids[query], "id": found_ids[query, place], "score": found_scores[query, place].astype(np.int64)})


def top_k(spark: SparkSession, rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each query the k rows with the highest inner product, except the query itself: query_id, rank, id, score.

    Both tables have `id` (long) and `vector` (whole numbers below 2**20, all of one length); a null in either leaves the
    row out. Ties go to the smaller id. Of rows that repeat an id, each counts. An empty table gives an empty result.
    """
    rows, queries = (t.where("id is not null and vector is not null").select("id", "vector") for t in (rows, queries))
    shards, blocks = max(1, -(-rows.count() // SHARD_ROWS)), max(1, -(-queries.count() // QUERY_ROWS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    stored = rows.select(dealt(shards, 1).alias("shard"), every(blocks).alias("block"), "id", "vector")

    def search(floors: DataFrame, first_only: bool) -> DataFrame:
        def run(key: tuple, part: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
            if not len(part) or not len(asked):
                return pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")
            matrix = lambda t: np.array(t["vector"].tolist(), dtype=float)
            return search_shard(part["id"].to_numpy(), matrix(part), asked["id"].to_numpy(), matrix(asked), asked["floor"].to_numpy(), k, first_only)

        asking = floors.select(every(shards).alias("shard"), dealt(blocks, 2).alias("block"), "id", "vector", "floor")
        found = stored.groupBy("shard", "block").cogroup(asking.groupBy("shard", "block")).applyInPandas(run, "query_id long, id long, score long")
        rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    nothing = F.lit(float("-inf"))
    first = search(queries.withColumn("floor", nothing), True).where(F.col("rank") == k).select(F.col("query_id").alias("_query"), F.col("score").alias("_score"))
    floors = queries.join(first, F.col("id") == F.col("_query"), "left").withColumn("floor", F.coalesce(F.col("_score").cast("double"), nothing))
    return search(materialize(spark, floors.select("id", "vector", "floor"), "search-floors"), False).select("query_id", F.col("rank").cast("int").alias("rank"), "id", "score")


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """Components times the scale, rounded down; null if any is null or not finite, or if there are none."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(finite & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def nearest_embeddings(spark: SparkSession, source_dir: str, k: int = 20, every: int = 20) -> DataFrame:
    """The k nearest embeddings of every row whose id is divisible by `every`."""
    rows = spark.read.parquet(f"{source_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), whole_numbers(F.col("embedding")).alias("vector"))
    return top_k(spark, rows, rows.where(F.col("id") % every == 0), k).withColumnRenamed("id", "vec_id")
