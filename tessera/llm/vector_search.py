"""Exact top-k search by inner product, with one KD-tree per shard of the vectors.

A tree splits its shard at the median of the widest dimension and keeps a tight box around every node. A query visits
nodes by the highest inner product that any point of the node's box could reach, and stops once that can't beat its
k-th best score any more. Queries search one shard first; the k-th score found there is a bound in all other shards.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import materialize

TOP = 5
SCALE = 256
SHARD_ROWS = 8_192
LEAF_ROWS = 256


@dataclass
class Node:
    """Box and smallest id of some neighbouring rows of a tree, and its two halves unless it is a leaf."""

    low: np.ndarray
    high: np.ndarray
    first_id: int
    start: int
    end: int
    halves: tuple[int, int] | None = None


class Tree:
    """A KD-tree over whole-number vectors; equal vectors are told apart by their place only."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors, self.nodes = ids[order], vectors[order], []
        self._grow(0, len(ids))
        self.low = np.stack([n.low for n in self.nodes])
        self.high = np.stack([n.high for n in self.nodes])

    def _grow(self, start: int, end: int) -> int:
        rows = self.vectors[start:end]
        node = Node(rows.min(axis=0), rows.max(axis=0), int(self.ids[start:end].min()), start, end)
        self.nodes.append(node)
        at, spread = len(self.nodes) - 1, node.high - node.low
        if end - start > LEAF_ROWS and spread.max() > 0:
            order = np.argsort(rows[:, np.argmax(spread)], kind="stable")
            self.vectors[start:end], self.ids[start:end] = rows[order], self.ids[start:end][order]
            middle = (start + end) // 2
            node.halves = self._grow(start, middle), self._grow(middle, end)
        return at

    def search(self, query: np.ndarray, own_id: int, k: int, bound: float) -> list[tuple[int, int]]:
        """Up to ``k`` pairs (score, -id), best first, that score at least ``bound``; ``own_id`` is left out.

        Equal scores go to the smaller id, so a node that can only equal the k-th score is skipped if its ids are larger.
        """
        reach = np.maximum(query * self.low, query * self.high).sum(axis=1).tolist()
        best: list[tuple[int, int]] = []
        queue = [(-reach[0], self.nodes[0].first_id, 0)]
        while queue:
            top, first_id, at = heapq.heappop(queue)
            if -top < bound or (len(best) == k and (-top, -first_id) < best[0]):
                if len(best) == k and -top < best[0][0] or -top < bound:
                    break
                continue
            node = self.nodes[at]
            if node.halves:
                for half in node.halves:
                    heapq.heappush(queue, (-reach[half], self.nodes[half].first_id, half))
                continue
            scores, ids = self.vectors[node.start : node.end] @ query, self.ids[node.start : node.end]
            good = np.flatnonzero((scores >= max(bound, best[0][0] if len(best) == k else bound)) & (ids != own_id))
            good = good[np.lexsort((ids[good], -scores[good]))[:k]]
            for pair in zip(scores[good].astype(int).tolist(), (-ids[good]).tolist(), strict=True):
                if len(best) < k:
                    heapq.heappush(best, pair)
                elif pair > best[0]:
                    heapq.heapreplace(best, pair)
        return sorted(best, reverse=True)


def _trees(parts: list[pd.DataFrame]) -> dict[int, Tree]:
    """A tree for each length of vector."""
    rows = pd.concat(parts)
    return {
        n: Tree(same["vec_id"].to_numpy(), np.stack(same["vector"].to_numpy()).astype(np.float64))
        for n, same in rows.groupby(rows["vector"].map(len))
    }


def _search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Search shards one after the other; each comes as its vectors, followed by the queries that it is asked."""
    current, waiting, trees = None, [], {}
    for frame in frames:
        found = []
        for (shard, asks), part in frame.groupby(["shard", "asks"]):
            if shard != current:
                current, waiting, trees = shard, [], {}
            if not asks:
                waiting.append(part)
                continue
            if waiting:
                trees, waiting = _trees(waiting), []
            for q in part.itertuples():
                if len(q.vector) in trees:
                    best = trees[len(q.vector)].search(np.asarray(q.vector, np.float64), q.vec_id, TOP, q.bound)
                    found += [(q.vec_id, -negative, score) for score, negative in best]
        yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")


def whole_numbers(vector: Column) -> Column:
    """``floor(SCALE * x)`` of every component; null if the vector, or any component, is null or not finite."""
    doubles = F.transform(vector, lambda x: x.cast("double"))
    bad = F.exists(doubles, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad & (F.size(vector) > 0), F.transform(doubles, lambda x: F.floor(SCALE * x)))


def _best(found: DataFrame) -> DataFrame:
    """The ``TOP`` best of each query's candidates as an array of (-score, vec_id), best first."""
    pairs = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("less"), "vec_id")))
    return found.groupBy("query_id").agg(F.slice(pairs, 1, TOP).alias("best"))


def top_neighbours(vectors: DataFrame, is_query: Column) -> DataFrame:
    """Each query's ``TOP`` rows of highest inner product: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``. Candidates are all rows but those with the query's own id, and equal
    scores go to the smaller ``vec_id``. Rows with a null id, or with a vector that is null, empty or has a null or
    non-finite component, take no part; of repeated ids one row does. A query is compared with vectors of its own length.
    Every shard of about ``SHARD_ROWS`` rows is held by one task, which reads the queries as a stream.
    """
    usable = vectors.select("vec_id", whole_numbers(F.col("embedding")).alias("vector")).where("vec_id IS NOT NULL AND vector IS NOT NULL")
    rows = materialize(usable.groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors")
    shards = -(-rows.count() // SHARD_ROWS) or 1
    none = F.lit(float("-inf"))
    home = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    sharded = rows.select("vec_id", "vector", none.alias("bound"), home.alias("shard"), F.lit(False).alias("asks"))
    asked = rows.where(is_query).select("vec_id", "vector", none.alias("bound"), home.alias("shard"), F.lit(True).alias("asks"))

    def search(questions: DataFrame) -> DataFrame:
        both = sharded.unionByName(questions).repartitionById(shards, F.col("shard"))
        return both.sortWithinPartitions("shard", "asks").mapInPandas(_search, "query_id long, vec_id long, score long")

    first = materialize(search(asked), "first-shard")
    if shards > 1:
        kth = F.when(F.size("best") == TOP, -F.element_at("best", -1)["less"]).cast("double")
        bounds = _best(first).select(F.col("query_id").alias("vec_id"), kth.alias("kth"))
        others = F.explode(F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s != F.col("shard")))
        rest = asked.join(bounds, "vec_id", "left").select(
            "vec_id", "vector", F.coalesce("kth", none).alias("bound"), others.alias("shard"), "asks"
        )
        first = first.unionByName(search(rest))
    ranked = _best(first).select("query_id", F.posexplode("best").alias("place", "found"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), "found.vec_id", (-F.col("found.less")).alias("score"))


def vector_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest neighbours of every fiftieth vector among all embeddings."""
    return top_neighbours(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
