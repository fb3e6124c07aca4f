"""Exact top-k search by inner product with Fagin's threshold algorithm.

The candidates are split into blocks. A block keeps, for each dimension, its
vectors sorted by that component. A query walks these lists from the end that
helps it (the largest components where the query is positive, the smallest where
it is negative), scores every vector it meets in full, and stops when the sum of
the components last seen times the query's can no longer beat its kth best score.
Queries stream through the blocks; the best of all blocks are merged at the end.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relayscore.llm.frames import Rows, map_rows, tasks

BLOCK_ROWS = 8_192
# The depth of the first look into the lists; each further look goes four times as deep.
FIRST_DEPTH = 64


class SortedLists:
    """The vectors of one block and length with a sorted list per dimension."""

    def __init__(self, ids: list[int], vectors: list[list[int]]):
        order = np.argsort(np.array(ids), kind="stable")
        self.ids = np.array(ids)[order]
        exact = np.array(vectors, dtype=object if _large(vectors) else np.float64).reshape(len(ids), -1)
        self.vectors = exact[order]
        self.rising = np.argsort(self.vectors, axis=0, kind="stable")

    def search(self, query: np.ndarray, query_id: int, k: int) -> list[tuple[int, int]]:
        """The k best (vec_id, score) but the query's own row; ties go to the smaller id."""
        n, seen = len(self.ids), self.ids == query_id
        best: list[tuple] = []  # (-score, vec_id), sorted
        used = np.nonzero(query)[0]
        up, down = used[query[used] > 0], used[query[used] < 0]
        done, depth = 0, FIRST_DEPTH
        while done < n:
            depth = min(depth, n)
            met = np.zeros(n, dtype=bool)
            if len(used) and depth < n:
                met[self.rising[n - depth : n - done, up]] = True
                met[self.rising[done:depth, down]] = True
            else:
                met[:] = True
            new = np.nonzero(met & ~seen)[0]
            seen |= met
            if len(new):
                scores = self.vectors[new] @ query
                if len(new) > k:
                    kth = np.partition(-scores, k - 1)[k - 1] if scores.dtype != object else np.sort(-scores)[k - 1]
                    new, scores = new[-scores <= kth], scores[-scores <= kth]
                best = sorted([*best, *((-int(s), int(i)) for s, i in zip(scores, self.ids[new]))])[:k]
            if depth == n or seen.all():
                break
            bound = query[up] @ self.vectors[self.rising[n - depth, up], up]
            bound += query[down] @ self.vectors[self.rising[depth - 1, down], down]
            if len(best) == k and bound < -best[-1][0]:
                break
            done, depth = depth, depth * 4
        return [(i, -s) for s, i in best]


def _large(vectors: list[list[int]]) -> bool:
    """Whether scores may leave the range in which doubles hold every integer."""
    most = max((abs(x) for v in vectors for x in v), default=0)
    return most * most * max(map(len, vectors), default=0) >= 2**53


def _search(batches: Rows, k: int) -> Rows:
    """Rows (block, is_query, vec_id, vector) sorted by block, candidates first."""
    here, waiting, lists = None, {}, {}
    for batch in batches:
        out = []
        for block, is_query, vec_id, vector in batch:
            if block != here:
                here, waiting, lists = block, {}, {}
            size = len(vector)
            if not is_query:
                waiting.setdefault(size, ([], []))
                waiting[size][0].append(vec_id)
                waiting[size][1].append(vector)
                continue
            if size in waiting and size not in lists:
                lists[size] = SortedLists(*waiting.pop(size))
            if size in lists:
                exact = lists[size].vectors.dtype == np.float64 and not _large([vector])
                if not exact and lists[size].vectors.dtype != object:
                    lists[size].vectors = lists[size].vectors.astype(np.int64).astype(object)
                query = np.array(vector, dtype=lists[size].vectors.dtype)
                out.extend((vec_id, i, s) for i, s in lists[size].search(query, vec_id, k))
        yield out


def top_k(vectors: DataFrame, is_query, k: int = 5, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The k highest inner products of each query over all other vectors.

    ``vectors`` has vec_id and vector (array of long); ``is_query`` is a condition
    on its columns. Returns query_id, rank from 1, vec_id and score; ties go to
    the smaller vec_id, and a query with fewer partners gets all of them. Vectors
    that are null, empty or hold nulls take no part, vectors of different lengths
    don't meet, and rows that repeat a query's vec_id count as the query's own.
    """
    usable = F.col("vector").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull())
    rows = vectors.where(usable).select("vec_id", "vector", is_query.alias("is_query"))
    blocks = max(1, -(-rows.count() // block_rows))
    candidates = rows.select(
        F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("is_query"), "vec_id", "vector"
    )
    queries = rows.where("is_query").select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("is_query"), "vec_id", "vector"
    )
    placed = candidates.union(queries).repartition(min(blocks, 4 * tasks(vectors.sparkSession)), "block")
    ordered = placed.sortWithinPartitions("block", "is_query")
    found = map_rows(ordered, lambda batches: _search(batches, k), "query_id long, vec_id long, score long")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.distinct().withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
