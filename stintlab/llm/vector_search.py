"""Exact search for the vectors with the largest inner product, by KD-trees over shards.

Vectors are spread over shards by a hash of their id, and every shard has a KD-tree: median
splits along the widest side, and for each node the tightest box around its vectors.  No vector in
a box can score higher than the best corner of the box for the query, so a search visits nodes
from the best bound down and stops when no bound beats the k-th score found so far.  A block of
queries passes through several shards one after another and takes its k-th scores along.

Vectors are rounded down to multiples of 1 / `scale` and scored as integers, so scores and ties
are exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stintlab.session import materialize
from stintlab.sources.tables import table_path

SHARD_ROWS = 8192
QUERY_ROWS = 1024
#: Shards that one task searches in turn for one block of queries.
SHARDS_IN_TURN = 4
LEAF_ROWS = 256


class KDTree:
    """Ids and integer vectors of one shard, with its boxes as arrays; node 0 is the root."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.arange(len(ids))
        self.spans: list[tuple[int, int]] = []
        self.children: list[tuple[int, int] | None] = []
        low, high, waiting = [], [], [(0, len(ids), -1, 0)]
        while waiting:
            start, end, parent, side = waiting.pop()
            node = len(self.spans)
            if parent >= 0:
                self.children[parent] = (node, self.children[parent][1]) if side == 0 else (self.children[parent][0], node)
            rows = vectors[order[start:end]]
            low.append(rows.min(axis=0))
            high.append(rows.max(axis=0))
            self.spans.append((start, end))
            widest = int((high[-1] - low[-1]).argmax())
            if end - start <= LEAF_ROWS or high[-1][widest] == low[-1][widest]:
                self.children.append(None)
                continue
            middle = (end - start) // 2
            order[start:end] = order[start:end][np.argpartition(rows[:, widest], middle)]
            self.children.append((-1, -1))
            waiting += [(start, start + middle, node, 0), (start + middle, end, node, 1)]
        self.low, self.high = np.array(low), np.array(high)
        self.ids, self.vectors = ids[order], vectors[order]

    def search(self, query_id: int, query: np.ndarray, k: int, best: list[tuple[int, int]]) -> None:
        """Merge the shard's k best vectors for `query` into the heap `best` of (score, -id)."""
        bounds = np.maximum(query * self.low, query * self.high).sum(axis=1)
        frontier = [(-bounds[0], 0)]
        while frontier:
            bound, node = heapq.heappop(frontier)
            if len(best) == k and -bound < best[0][0]:
                return
            if self.children[node] is not None:
                for child in self.children[node]:
                    heapq.heappush(frontier, (-bounds[child], child))
                continue
            start, end = self.spans[node]
            scores = self.vectors[start:end] @ query
            able = np.flatnonzero(scores >= best[0][0]) if len(best) == k else np.arange(end - start)
            if len(able) > 4 * k:
                least = np.partition(scores[able], -k - 1)[-k - 1]
                able = able[scores[able] >= least]
            for row in able:
                if self.ids[start + row] == query_id:
                    continue
                found = (int(scores[row]), -int(self.ids[start + row]))
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """`vectors` (vec_id, embedding) as integers; those null, empty or with a null or non-finite component are left out."""

    def missing(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    whole = vectors.where("vec_id is not null and size(embedding) > 0").where(~F.exists("embedding", missing))
    value = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return whole.select("vec_id", value.alias("vector"), F.size("embedding").alias("width")).distinct()


def top_inner_products(vectors: DataFrame, queries: str, k: int = 5, scale: int = 256) -> DataFrame:
    """The `k` vectors with the largest inner product for every row of `vectors` that `queries` selects.

    Returns query_id, rank from 1, vec_id and score; ties go to the smaller vec_id.  A query is
    compared with every vector of its width but those with its own id, and has fewer rows if there
    are fewer.  Repeated rows count once.  Integer scores are exact up to 2^53.
    """
    spark = vectors.sparkSession
    rows = materialize(spark, whole_vectors(vectors, scale), "vectors")
    asked = rows.where(queries)
    n, n_asked = rows.count(), asked.count()
    shards, blocks = -(-n // SHARD_ROWS) or 1, -(-n_asked // QUERY_ROWS) or 1
    turns = -(-shards // SHARDS_IN_TURN)
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int")
    # Every block of queries meets every group of shards in one task.
    stored = rows.select(
        "width", "vec_id", "vector", shard.alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    ).withColumn("turn", F.col("shard") % turns)
    seeking = asked.select(
        "width",
        "vec_id",
        "vector",
        F.lit(-1).alias("shard"),
        block.alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(turns - 1))).alias("turn"),
    )

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        asking = frame[frame["shard"] == -1]
        best: list[list[tuple[int, int]]] = [[] for _ in range(len(asking))]
        for _, part in frame[frame["shard"] >= 0].groupby("shard") if len(asking) else ():
            tree = KDTree(part["vec_id"].to_numpy(), np.stack(part["vector"]).astype(float))
            for heap, query_id, query in zip(best, asking["vec_id"], asking["vector"]):
                tree.search(query_id, np.asarray(query, float), k, heap)
        found = [(q, -i, s) for q, heap in zip(asking["vec_id"], best) for s, i in heap]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")

    found = stored.unionByName(seeking).groupBy("width", "block", "turn").applyInPandas(
        search, "query_id long, vec_id long, score long"
    )
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(ranked).cast("int"))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best vectors for every fiftieth embedding among all others."""
    return top_inner_products(spark.read.parquet(table_path(folder, "embeddings")), "vec_id % 50 = 0")
